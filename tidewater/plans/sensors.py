"""Jobs over sensor readings: routing, running values, alerts, latest values,
user functions and store payloads.

``seq`` is the arrival order; ``timestamp`` is in epoch seconds. Sensor ids are
compared exactly (case, spaces and other characters matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import java_double_text, java_hash_code, record_text, utf16_length
from tidewater.functions.time import epoch_day
from tidewater.operators import routing
from tidewater.operators.alerts import rising_alerts
from tidewater.operators.partitioning import spread
from tidewater.operators.sequence import DEFAULT_CHUNKING, Chunking, Measure, running
from tidewater.operators.windows import valid_value
from tidewater.operators import udfs
from tidewater.sources.tables import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def high_low_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading labelled ``high`` (above 30) or ``low``."""
    return routing.split_high_low(_readings(spark, data_dir)).select("seq", "id", "temperature", "route")


def low_temp_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading labelled ``low-temp`` (below 30) or ``main``."""
    return routing.side_output_low(_readings(spark, data_dir)).select("seq", "id", "temperature", "output")


def warning_connect(spark: SparkSession, data_dir: str) -> DataFrame:
    """High readings as warnings with their temperature, low ones as normal notices."""
    split = routing.split_high_low(_readings(spark, data_dir))
    return routing.warnings_from_split(split).select("seq", "id", "temp", "status")


def route_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading routed to the output named after its sensor id."""
    return routing.route_by(_readings(spark, data_dir), "id").select("seq", "id", "route")


SENSOR6_SQL = "SELECT id, temperature AS temp FROM sensor WHERE id = 'sensor_6'"
SENSOR6_SINK_SCHEMA = "id string, temp double"


def sensor6_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id`` and ``temp`` of sensor_6 readings, selected with SQL."""
    _readings(spark, data_dir).createOrReplaceTempView("sensor")
    return spark.sql(SENSOR6_SQL)


def sensor_count_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings and mean temperature."""
    return _readings(spark, data_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp"))


def sensor_avg_udaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: mean temperature from the sum-and-count user aggregate."""
    return _readings(spark, data_dir).groupBy("id").agg(udfs.avg_temp("temperature").alias("avgtemp"))


def sensor_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC day: readings, valid temperatures, min, max, mean, and
    readings above 30."""
    r = _readings(spark, data_dir).filter(F.col("timestamp").isNotNull())
    v = valid_value("temperature")
    return r.groupBy("id", epoch_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(v).alias("n_temps"),
        F.min(v).alias("min_temp"), F.max(v).alias("max_temp"), F.avg(v).alias("avg_temp"),
        F.count(F.when(routing.greater_than("temperature", 30.0), F.lit(1))).alias("high"))


def sensor_hash_code(spark: SparkSession, data_dir: str, factor: int = 13) -> DataFrame:
    """Each reading with ``id.hashCode() * factor`` as a 32-bit int."""
    return _readings(spark, data_dir).select(
        "seq", "id", F.col("timestamp").alias("ts"), java_hash_code("id", factor).alias("hash_code"))


def sensor_split_id_lateral(spark: SparkSession, data_dir: str, sep: str = "_") -> DataFrame:
    """Each reading joined laterally with the (word, numeric suffix) of its id."""
    r = _readings(spark, data_dir).select("seq", "id", F.col("timestamp").alias("ts"))
    return udfs.split_id_lateral(r, "id", sep).select("seq", "id", "ts", "word", "length")


def sensor_running_reduce(spark: SparkSession, data_dir: str,
                          chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Per sensor after each reading: running max of timestamp and, separately, of temperature."""
    r = _readings(spark, data_dir).filter(F.col("timestamp").isNotNull() & F.col("temperature").isNotNull())
    out = running(r.select("seq", "id", F.col("timestamp").alias("ts"), F.col("temperature").alias("t")),
                  ["id"], ["seq"],
                  {"timestamp": Measure("max", F.col("ts")), "temperature": Measure("max", F.col("t"))},
                  chunking=chunking)
    return out.select("seq", "id", "timestamp", "temperature")


def sensor_running_max(spark: SparkSession, data_dir: str,
                       chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Per sensor after each reading: running max temperature, timestamp of the first reading."""
    r = _readings(spark, data_dir).filter(F.col("temperature").isNotNull())
    out = running(r.select("seq", "id", F.col("timestamp").alias("ts"), F.col("temperature").alias("t")),
                  ["id"], ["seq"],
                  {"timestamp": Measure("first", F.col("ts")), "temperature": Measure("max", F.col("t"))},
                  chunking=chunking)
    return out.select("seq", "id", "timestamp", "temperature")


def sensor_retract_changelog(spark: SparkSession, data_dir: str,
                             chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Per-sensor count and mean as a retract changelog: each reading after the
    first retracts the previous result and adds the new one."""
    r = _readings(spark, data_dir).select("seq", "id", "temperature")
    measures = {
        "k": Measure("count", F.lit(1)),
        "n": Measure("count", F.col("temperature")),
        "s": Measure("sum", F.col("temperature")),
        "n_prev": Measure("count", F.col("temperature"), inclusive=False),
        "s_prev": Measure("sum", F.col("temperature"), inclusive=False),
    }
    run = running(r, ["id"], ["seq"], measures, chunking=chunking)
    add = F.struct(F.lit(True).alias("is_add"), F.col("k").alias("cnt"),
                   (F.col("s") / F.col("n")).alias("avg_temp"))
    retract = F.struct(F.lit(False).alias("is_add"), (F.col("k") - 1).alias("cnt"),
                       (F.col("s_prev") / F.col("n_prev")).alias("avg_temp"))
    changes = F.when(F.col("k") == 1, F.array(add)).otherwise(F.array(retract, add))
    return (run.select("id", F.col("k").alias("step"), F.explode(changes).alias("c"))
            .select("id", "step", "c.is_add", "c.cnt", "c.avg_temp"))


def rising_temp_alert(spark: SparkSession, data_dir: str, interval_s: int = 10,
                      chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Alert when a sensor's temperature kept rising for ``interval_s`` without a fall."""
    alerts = rising_alerts(_readings(spark, data_dir), "id", "timestamp", "temperature",
                           interval_s, chunking=chunking)
    return alerts.select(F.col("key").alias("id"), "alert_time")


def keyed_timer_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's id length in UTF-16 code units (timers emit nothing)."""
    return _readings(spark, data_dir).select("seq", utf16_length("id").alias("id_length"))


def record_text_print(spark: SparkSession, data_dir: str, label: str = "reduce") -> DataFrame:
    """Each reading as labelled record text."""
    return _readings(spark, data_dir).select(
        "seq", F.concat(F.lit(f"{label}> "), record_text()).alias("line"))


def sensor_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: the temperature of its last arrival (rows without one skipped)."""
    r = _readings(spark, data_dir).filter(F.col("temperature").isNotNull())
    return r.groupBy("id").agg(F.max_by("temperature", "seq").alias("temp"))


def sensor_latest_hash(spark: SparkSession, data_dir: str, hash_name: str = "sensor_temp") -> DataFrame:
    """Per sensor: the record text of its last arrival as a key-value hash field."""
    r = _readings(spark, data_dir)
    latest = r.groupBy("id").agg(F.max_by(F.struct("timestamp", "temperature"), "seq").alias("r"))
    return latest.select(F.lit(hash_name).alias("hash"), F.col("id").alias("field"),
                         record_text("id", "r.timestamp", "r.temperature").alias("value"))


def sensor_search_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One search document per reading, every field as text, keyed by the reading's seq."""
    r = _readings(spark, data_dir).filter(F.col("timestamp").isNotNull() & F.col("temperature").isNotNull())
    return r.select(F.col("seq").cast("string").alias("doc_id"), "id",
                    java_double_text("temperature").alias("temp"),
                    F.col("timestamp").cast("string").alias("ts"))


def task_tagged_readings(spark: SparkSession, data_dir: str, n_tasks: int = 10) -> DataFrame:
    """Each reading tagged with the index of the parallel task, out of ``n_tasks``, holding it."""
    return spread(_readings(spark, data_dir).select("seq", "id"), n_tasks, ["seq"])


def table_aggregate(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Per sensor, its ``n`` highest temperatures, one row each with its rank."""
    return udfs.top_n_per_group(_readings(spark, data_dir), "id", "temperature", n)


# --- reference SQL (DuckDB) ------------------------------------------------------------
# Independent statements of what the jobs above return, over views named after
# the landed tables. Tests run them in DuckDB and compare with the Spark jobs.

HIGH_LOW_ROUTES_SQL = """
SELECT seq, id, temperature,
       CASE WHEN temperature > 30 AND CAST(temperature AS VARCHAR) <> 'nan' THEN 'high' ELSE 'low' END AS route
FROM sensor_readings WHERE temperature IS NOT NULL
"""

LOW_TEMP_OUTPUTS_SQL = """
SELECT seq, id, temperature,
       CASE WHEN temperature < 30 AND CAST(temperature AS VARCHAR) <> 'nan' THEN 'low-temp' ELSE 'main' END AS output
FROM sensor_readings WHERE temperature IS NOT NULL
"""

TEMPERATURE_WARNINGS_SQL = """
SELECT seq, id,
       CASE WHEN temperature > 30 AND CAST(temperature AS VARCHAR) <> 'nan' THEN temperature END AS temp,
       CASE WHEN temperature > 30 AND CAST(temperature AS VARCHAR) <> 'nan' THEN 'high temp warning' ELSE 'normal' END AS status
FROM sensor_readings WHERE temperature IS NOT NULL
"""

SENSOR_ROUTES_SQL = "SELECT seq, id, id AS route FROM sensor_readings"

SENSOR6_TEMPERATURES_SQL = "SELECT id, temperature AS temp FROM sensor_readings WHERE id = 'sensor_6'"

SENSOR_COUNT_AND_MEAN_SQL = """
SELECT id, count(*) AS cnt, avg(temperature) AS avg_temp FROM sensor_readings GROUP BY id
"""

SENSOR_MEAN_SQL = "SELECT id, avg(temperature) AS avgtemp FROM sensor_readings GROUP BY id"

SENSOR_DAILY_SUMMARY_SQL = """
WITH r AS (
  SELECT id, CAST(to_timestamp(timestamp) AS DATE) AS day, temperature,
         CASE WHEN CAST(temperature AS VARCHAR) <> 'nan' THEN temperature END AS v
  FROM sensor_readings WHERE timestamp IS NOT NULL)
SELECT id, day, count(*) AS readings, count(v) AS n_temps, min(v) AS min_temp,
       max(v) AS max_temp, avg(v) AS avg_temp,
       count(*) FILTER (WHERE temperature > 30 AND CAST(temperature AS VARCHAR) <> 'nan') AS high
FROM r GROUP BY ALL
"""

SENSOR_RUNNING_MAXIMA_SQL = """
SELECT seq, id,
       max(timestamp) OVER w AS timestamp, max(temperature) OVER w AS temperature
FROM sensor_readings WHERE timestamp IS NOT NULL AND temperature IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SENSOR_RUNNING_MAX_FIRST_TIMESTAMP_SQL = """
SELECT seq, id,
       first_value(timestamp) OVER w AS timestamp, max(temperature) OVER w AS temperature
FROM sensor_readings WHERE temperature IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SENSOR_RETRACT_CHANGELOG_SQL = """
WITH r AS (
  SELECT id, row_number() OVER w AS k, count(temperature) OVER w AS n, sum(temperature) OVER w AS s
  FROM sensor_readings
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
p AS (SELECT *, lag(n) OVER (PARTITION BY id ORDER BY k) AS n_prev,
             lag(s) OVER (PARTITION BY id ORDER BY k) AS s_prev FROM r)
SELECT id, k AS step, true AS is_add, k AS cnt, CASE WHEN n > 0 THEN s / n END AS avg_temp FROM p
UNION ALL
SELECT id, k AS step, false AS is_add, k - 1 AS cnt,
       CASE WHEN n_prev > 0 THEN s_prev / n_prev END AS avg_temp FROM p WHERE k > 1
"""

SENSOR_ID_UTF16_LENGTHS_SQL = """
SELECT seq, CAST(length(id) + length(regexp_replace(id, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER)
       AS id_length
FROM sensor_readings
"""

SENSOR_LATEST_TEMPERATURE_SQL = """
SELECT id, arg_max(temperature, seq) AS temp FROM sensor_readings
WHERE temperature IS NOT NULL GROUP BY id
"""

SENSOR_ID_SPLIT_SQL = """
WITH p AS (
  SELECT seq, id, timestamp AS ts,
         string_split(regexp_replace(id, '_+$', ''), '_') AS pieces FROM sensor_readings)
SELECT seq, id, ts, pieces[1] AS word, TRY_CAST(pieces[2] AS INTEGER) AS length FROM p
WHERE id <> '' AND regexp_replace(id, '_+$', '') <> '' AND len(pieces) >= 2
  AND regexp_full_match(pieces[2], '[+-]?[0-9]+') AND TRY_CAST(pieces[2] AS INTEGER) IS NOT NULL
"""

SENSOR_TWO_HIGHEST_SQL = """
SELECT id, rank, temperature FROM (
    SELECT id, temperature, row_number() OVER (PARTITION BY id ORDER BY temperature DESC) AS rank
    FROM sensor_readings WHERE temperature IS NOT NULL) WHERE rank <= 2
"""
