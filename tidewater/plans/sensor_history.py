"""Jobs that turn raw sensor readings into a clean history, an even series and kiln firings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.sequence import DEFAULT_CHUNKING, Chunking, Measure, add_chunk, lookback, materialize, running
from tidewater.session import new_work_dir
from tidewater.sources.tables import read_table

HOUR_S = 3600
_FINITE = "temperature is not null and not isnan(temperature) and abs(temperature) < double('infinity')"


def sensor_hourly_levels(spark: SparkSession, data_dir: str, longest_s: int = 6 * HOUR_S,
                         chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Mean temperature of each sensor and hour, weighted by how long each reading held.

    A reading holds until the sensor's next one, six hours at most."""
    readings = read_table(spark, data_dir, "sensor_readings").filter(f"timestamp is not null and {_FINITE}")
    single = readings.groupBy("id", "timestamp").agg(F.max_by("temperature", "seq").alias("temperature"))
    # Latest first, so the reading before a row is the one that ends it.
    ended = lookback(single.withColumn("back", -F.col("timestamp")), ["id"], ["back"], 1,
                     lambda w: {"next": F.lag("timestamp").over(w)}, chunking=chunking)
    until = ended.filter("next is not null").withColumn("until", F.least("next", F.col("timestamp") + longest_s))
    start = F.floor(F.col("timestamp") / HOUR_S) * HOUR_S
    pieces = until.withColumn("hour_start", F.explode(F.sequence(start, F.col("until") - 1, F.lit(HOUR_S).cast("bigint"))))
    held = F.least("until", F.col("hour_start") + HOUR_S) - F.greatest("timestamp", "hour_start")
    return pieces.withColumn("held", held).groupBy("id", "hour_start").agg(
        F.sum("held").alias("held"), (F.sum(F.col("temperature") * F.col("held")) / F.sum("held")).alias("avg_temp"))


SENSOR_HOURS_BY_HELD_TIME_SQL = """
WITH single AS (
  SELECT id, "timestamp" AS t, arg_max(temperature, seq) AS temperature FROM sensor_readings
  WHERE "timestamp" IS NOT NULL AND isfinite(temperature) GROUP BY ALL),
ended AS (SELECT *, lead(t) OVER (PARTITION BY id ORDER BY t) AS next FROM single),
held AS (SELECT *, least(next, t + 21600) AS until FROM ended WHERE next IS NOT NULL),
hours AS (SELECT *, unnest(range(t - t % 3600, until, 3600)) AS hour_start FROM held),
parts AS (SELECT *, least(until, hour_start + 3600) - greatest(t, hour_start) AS n FROM hours)
SELECT id, hour_start, sum(n)::BIGINT AS held, sum(n * temperature) / sum(n) AS avg_temp FROM parts GROUP BY ALL
"""


def cleaned(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per real sensor and second, and the rows that can't be repaired with a ``reason``.

    Spaces around an id, its upper case, a ``-`` for the ``_`` and leading zeros are repaired.
    Deliveries of one second are merged; the last one counts."""
    digits = F.regexp_extract("id", r"\A *[sS][eE][nN][sS][oO][rR][_-]([0-9]+) *\z", 1)
    reason = (F.when(F.col("id").isNull() | (digits == ""), "id").when(F.col("timestamp").isNull(), "timestamp")
              .when(~F.coalesce(F.expr(_FINITE), F.lit(False)), "temperature"))
    judged = readings.withColumn("reason", reason)
    clean_id = F.concat(F.lit("sensor_"), F.regexp_replace(digits, "^0+(?=[0-9])", ""))
    good = judged.filter("reason is null").groupBy(clean_id.alias("id"), "timestamp").agg(
        F.max_by("temperature", "seq").alias("temperature"), F.count("*").alias("deliveries"),
        (F.min("temperature") != F.max("temperature")).alias("disputed"))
    return good, judged.filter("reason is not null")


def sensor_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean history and its quarantine, and return the history."""
    out = new_work_dir(spark, "sensor-history")
    for name, rows in zip(("history", "quarantine"), cleaned(read_table(spark, data_dir, "sensor_readings"))):
        rows.write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/history")


REPAIRED_SENSOR_SECONDS_SQL = """
WITH found AS (
  SELECT *, regexp_extract(id, '^ *[sS][eE][nN][sS][oO][rR][_-]([0-9]+) *$', 1) AS digits FROM sensor_readings)
SELECT 'sensor_' || CASE WHEN ltrim(digits, '0') = '' THEN '0' ELSE ltrim(digits, '0') END AS id, "timestamp",
       arg_max(temperature, seq) AS temperature, count(*) AS deliveries, count(DISTINCT temperature) > 1 AS disputed
FROM found WHERE digits <> '' AND "timestamp" IS NOT NULL AND isfinite(temperature) GROUP BY ALL
"""


def kiln_firings(spark: SparkSession, data_dir: str, silence_s: int = 300, chunking: Chunking = DEFAULT_CHUNKING
                 ) -> DataFrame:
    """Each kiln's firings, which end when it is silent for over five minutes, with duration,
    peak and fastest heating in degrees per minute.

    Of readings with one time the last delivery counts. Firings come from event time alone,
    so a late reading can join two of them."""
    readings = read_table(spark, data_dir, "kiln_readings").filter(f"timestamp is not null and {_FINITE}")
    single = readings.groupBy("id", "timestamp").agg(F.max_by("temperature", "seq").alias("temperature"))
    keys, order = ["id"], ["timestamp"]
    rows, n = add_chunk(single, "timestamp", chunking, keys=keys)
    rows = materialize(lookback(rows, keys, order, 1, lambda w: {
        "last_time": F.lag("timestamp").over(w), "last_temp": F.lag("temperature").over(w)}, n_chunks=n), n)
    passed = F.col("timestamp") - F.col("last_time")
    goes_on = F.coalesce(passed <= silence_s, F.lit(False))
    per_minute = F.when(goes_on, (F.col("temperature") - F.col("last_temp")) * 60 / passed)
    numbered = running(rows, keys, order, {"firing": Measure("sum", (~goes_on).cast("int"))}, n_chunks=n)
    return numbered.groupBy("id", "firing").agg(
        F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), F.count("*").alias("readings"),
        F.min_by("temperature", "timestamp").alias("first_temp"), F.max_by("temperature", "timestamp").alias("last_temp"),
        F.max("temperature").alias("peak_temp"),
        F.max_by("timestamp", F.struct("temperature", -F.col("timestamp"))).alias("peak_at"),
        F.max(per_minute).alias("fastest")).drop("firing")


FIRINGS_BETWEEN_SILENCES_SQL = """
WITH single AS (
  SELECT id, "timestamp" AS t, arg_max(temperature, seq) AS temp FROM kiln_readings
  WHERE "timestamp" IS NOT NULL AND isfinite(temperature) GROUP BY ALL),
steps AS (
  SELECT *, t - lag(t) OVER w AS passed, temp - lag(temp) OVER w AS change FROM single WINDOW w AS (PARTITION BY id ORDER BY t)),
numbered AS (
  SELECT *, count(*) FILTER (passed IS NULL OR passed > 300) OVER (PARTITION BY id ORDER BY t) AS firing FROM steps)
SELECT id, min(t) AS started, max(t) AS ended, count(*) AS readings, arg_min(temp, t) AS first_temp,
       arg_max(temp, t) AS last_temp, max(temp) AS peak_temp, arg_min(t, (-temp, t)) AS peak_at,
       max(change * 60 / passed) FILTER (passed <= 300) AS fastest
FROM numbered GROUP BY id, firing
"""
