"""Jobs over the host metrics table: windows, running counts, alerts, late data,
rollups and enrichment.

Each job takes a Spark session and the folder holding the landed tables and
returns the result as a DataFrame. ``upload_time`` (epoch milliseconds) is the
event time and ``seq`` the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import HOUR_MS, MINUTE_MS, floor_to
from tidewater.operators import windows as win
from tidewater.operators.enrich import latest_version, lookup_join
from tidewater.operators.lateness import label_late_rows, watermark_trace, with_prior_max
from tidewater.operators.alerts import jump_alerts
from tidewater.operators.partitioning import key_by
from tidewater.operators.sequence import (
    CHUNK, DEFAULT_CHUNKING, Chunking, Measure, add_chunk, lookback, materialize, running,
)
from tidewater.sources.tables import read_table


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "host_metrics")


# --- tumbling windows ----------------------------------------------------------

def tumble_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and one-second window: row count, sum of values, window end."""
    out = win.tumbling(_metrics(spark, data_dir), ["host_id"], "upload_time", 1000,
                       {"cnt": F.count(F.lit(1)), "sum_value": F.sum("metric_value")})
    return out.select("host_id", "window_end", "cnt", "sum_value")


TUMBLE_SUMMARY_SQL_TEXT = """
SELECT host_id, unix_millis(window.end) AS window_end, count(*) AS cnt,
       sum(metric_value) AS sum_value
FROM Metric
GROUP BY host_id, window(timestamp_millis(upload_time), '1 second')
"""


def tumble_summary_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary written as SQL over the registered ``Metric`` view."""
    _metrics(spark, data_dir).createOrReplaceTempView("Metric")
    return spark.sql(TUMBLE_SUMMARY_SQL_TEXT)


def tumble_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, rows in ten-second windows."""
    return win.tumbling(_metrics(spark, data_dir), ["host_id"], "upload_time", 10_000,
                        {"cnt": F.count(F.lit(1))})


def tumble_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and fifteen-second window: count, host and window start."""
    out = win.tumbling(_metrics(spark, data_dir), ["host_id"], "upload_time", 15_000,
                       {"cnt": F.count(F.lit(1))})
    return out.select("cnt", "host_id", "window_start")


_REST = ("endpoint_id", "metric_id", "collect_time", "agent", "aggregate", "upload_time",
         "metric_value_str")


def tumble_sum_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and fifteen-second window, the summed value in a metric record whose
    other fields come from the window's first arriving row."""
    out = win.tumbling(_metrics(spark, data_dir), ["host_id"], "upload_time", 15_000,
                       {"metric_value": F.sum("metric_value"),
                        "first": win.first_row_fields(_REST, "seq")})
    return out.select("host_id", "window_start", "metric_value",
                      *[F.col(f"first.{f}").alias(f) for f in _REST])


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and ten-second window on a long value: sum, min, max, integer mean
    (truncated toward zero) and window end. The long value is the metric value
    truncated toward zero; the key is the host id as text."""
    m = _metrics(spark, data_dir)
    rows = (m.filter(F.col("metric_value").isNotNull() & ~F.isnan("metric_value"))
            .select(F.col("host_id").cast("string").alias("key"),
                    F.col("metric_value").cast("bigint").alias("value"), "upload_time"))
    out = win.tumbling(rows, ["key"], "upload_time", 10_000,
                       {"sum": F.sum("value"), "min": F.min("value"), "max": F.max("value"),
                        "n": F.count(F.lit(1))})
    return out.select("key", "sum", "min", "max", F.expr("sum div n").alias("avg"), "window_end")


def window_evict_last(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per host and fifteen-second window, aggregate only the last ``n`` arrivals."""
    kept = win.keep_last_rows(_metrics(spark, data_dir), ["host_id"], "upload_time", 15_000, n)
    return kept.groupBy("host_id", "window_start").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("metric_value").alias("sum_value"))


# --- ordered per-host computations -------------------------------------------------

def host_running_count(spark: SparkSession, data_dir: str,
                       chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Number each host's rows 1, 2, 3 in arrival order."""
    m = _metrics(spark, data_dir).select("seq", "host_id")
    return running(m, ["host_id"], ["seq"], {"n": Measure("count", F.lit(1))}, chunking=chunking)


def over_rows_summary(spark: SparkSession, data_dir: str,
                      chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Per host in event-time order: count and sum over the row and the two before it."""
    m = _metrics(spark, data_dir).select("seq", "host_id", "upload_time", "metric_value")

    def frame(w):
        rows = w.rowsBetween(-2, 0)
        return {"cnt": F.count(F.lit(1)).over(rows), "sum_value": F.sum("metric_value").over(rows)}

    out = lookback(m, ["host_id"], ["upload_time", "seq"], 2, frame, chunking=chunking)
    return out.select("seq", "host_id", "upload_time", "cnt", "sum_value")


def count_window_avg(spark: SparkSession, data_dir: str, size: int = 20, slide: int = 3,
                     chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Per host, on every ``slide``-th row, the mean of its last up to ``size`` values.

    Hosts that fit in one chunk are numbered and averaged in one pass; only the rows of
    larger ones are stored in between."""
    m = (_metrics(spark, data_dir).filter(F.col("metric_value").isNotNull())
         .select("seq", "host_id", "metric_value"))
    chunked, n_chunks = add_chunk(m, "seq", chunking, keys=["host_id"])

    def frames(rows: DataFrame, n_chunks: int) -> DataFrame:
        numbered = materialize(running(rows, ["host_id"], ["seq"], {"n": Measure("count", F.lit(1))},
                                       n_chunks=n_chunks), n_chunks)
        return lookback(numbered, ["host_id"], ["seq"], size - 1,
                        lambda w: {"avg_value": F.avg("metric_value").over(w.rowsBetween(-(size - 1), 0))},
                        n_chunks=n_chunks)

    if n_chunks == 1:
        framed = frames(chunked, 1)
    else:
        framed = frames(chunked.filter(F.col(CHUNK) == 0), 1).unionByName(
            frames(chunked.filter(F.col(CHUNK) > 0), n_chunks))
    return (framed.filter(F.col("n") % slide == 0)
            .select("seq", "host_id", F.least(F.col("n"), F.lit(size)).cast("int").alias("n_rows"),
                    "avg_value"))


def temp_jump_alert(spark: SparkSession, data_dir: str, threshold: float = 10.0,
                    chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Per host, rows whose value moved by at least ``threshold`` from the previous one."""
    m = _metrics(spark, data_dir).select("seq", "host_id", "metric_value")
    alerts = jump_alerts(m, "host_id", "metric_value", threshold, chunking=chunking)
    return alerts.select("seq", F.col("host_id").cast("string").alias("host"),
                         "previous", F.col("metric_value").alias("current"))


def host_silence_gaps(spark: SparkSession, data_dir: str, min_gap_ms: int = 300_000,
                      chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Per host, quiet periods longer than ``min_gap_ms`` between consecutive samples.

    Rows are taken in (time, seq) order; repeated times give gaps of zero, so
    the gaps that pass the threshold are those between consecutive distinct
    times, each found once.
    """
    times = _metrics(spark, data_dir).select("host_id", "upload_time", "seq")
    with_prev = lookback(times, ["host_id"], ["upload_time", "seq"], 1,
                         lambda w: {"gap_start": F.lag("upload_time").over(w)}, chunking=chunking)
    return (with_prev.select("host_id", "gap_start", F.col("upload_time").alias("gap_end"),
                             (F.col("upload_time") - F.col("gap_start")).alias("gap_ms"))
            .filter(F.col("gap_ms") > min_gap_ms))


# --- watermarks and late rows --------------------------------------------------------

def metric_watermark_trace(spark: SparkSession, data_dir: str, delay_ms: int = 50,
                           chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Per arriving row: event time, watermark after it, and whether it was late."""
    m = _metrics(spark, data_dir).select("seq", "upload_time")
    return watermark_trace(m, delay_ms=delay_ms, chunking=chunking)


def late_arrival_report(spark: SparkSession, data_dir: str, delay_ms: int = 50,
                        chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Per host and hour: rows, late rows and the largest lateness in ms."""
    m = _metrics(spark, data_dir).select("seq", "host_id", "upload_time")
    traced = with_prior_max(m, chunking=chunking)
    late = F.col("upload_time") <= F.col("prior_max") - delay_ms
    return (traced.groupBy("host_id", floor_to("upload_time", HOUR_MS).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(late, F.lit(1))).alias("late_rows"),
                 F.max(F.when(late, F.col("prior_max") - F.col("upload_time"))).alias("max_lateness")))


def late_rows_from_trace(traced: DataFrame, size_ms: int = 15_000, lateness_ms: int = 60_000,
                         delay_ms: int = 50) -> DataFrame:
    """Label rows that carry ``prior_max`` (see ``streaming.jobs.trace_arrivals``)."""
    start = F.col("upload_time") - F.pmod(F.col("upload_time"), F.lit(size_ms))
    return (traced.withColumn("window_start", start)
            .withColumn("is_late", F.coalesce(
                F.col("window_start") + size_ms + lateness_ms <= F.col("prior_max") - delay_ms,
                F.lit(False))))


def allowed_lateness_from_trace(traced: DataFrame) -> DataFrame:
    """Final fifteen-second sums per host from traced rows, late rows left out."""
    kept = late_rows_from_trace(traced).filter(~F.col("is_late"))
    return kept.groupBy("host_id", "window_start").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("metric_value").alias("sum_value"))


def _labelled(spark, data_dir, chunking):
    m = _metrics(spark, data_dir).select("seq", "host_id", "upload_time", "metric_value")
    return label_late_rows(m, size_ms=15_000, lateness_ms=60_000, delay_ms=50, chunking=chunking)


def allowed_lateness(spark: SparkSession, data_dir: str,
                     chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Final fifteen-second sums per host with one minute of allowed lateness."""
    kept = _labelled(spark, data_dir, chunking).filter(~F.col("is_late"))
    return kept.groupBy("host_id", "window_start").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("metric_value").alias("sum_value"))


def late_rows_side(spark: SparkSession, data_dir: str,
                   chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """The rows that arrived after their window (plus lateness) had closed."""
    return (_labelled(spark, data_dir, chunking).filter(F.col("is_late"))
            .select("seq", "host_id", "upload_time", "window_start"))


# --- aggregates and rollups ----------------------------------------------------------

def host_group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest metric value per host (NaN counts as the largest)."""
    return _metrics(spark, data_dir).groupBy("host_id").agg(F.max("metric_value").alias("max_value"))


def host_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per host, metric and minute: rows, valid values, min, max, mean."""
    m = _metrics(spark, data_dir)
    v = win.valid_value("metric_value")
    return m.groupBy("host_id", "metric_id", floor_to("upload_time", MINUTE_MS).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(v).alias("n_values"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"), F.avg(v).alias("avg_value"))


def threshold_breach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, metric and hour: samples above the metric's high threshold."""
    m = (_metrics(spark, data_dir)
         .filter(F.col("metric_value").isNotNull() & ~F.isnan("metric_value"))
         .select("host_id", "metric_id", "upload_time", "metric_value"))
    defs = (read_table(spark, data_dir, "metric_defs").filter(F.col("high_threshold").isNotNull())
            .select("metric_id", "high_threshold"))
    joined = lookup_join(m, defs, "metric_id", how="inner")
    breaches = joined.filter(F.col("metric_value") > F.col("high_threshold"))
    return breaches.groupBy("host_id", "metric_id", floor_to("upload_time", HOUR_MS).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("breaches"), F.max("metric_value").alias("max_value"))


def _catalog(spark, data_dir):
    return latest_version(read_table(spark, data_dir, "host_catalog"))


def broadcast_host_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric row with host name, site and owner team from the inventory."""
    m = _metrics(spark, data_dir).select("seq", "host_id")
    cat = _catalog(spark, data_dir).select("host_id", "host_name", "site", "owner_team")
    return lookup_join(m, cat, "host_id", how="left").select(
        "seq", "host_id", "host_name", "site", "owner_team")


def side_file_metric_enrich(spark: SparkSession, data_dir: str, side_file: str | None = None) -> DataFrame:
    """Every metric row with name, unit and threshold from the metric dictionary.

    The dictionary is read from its own file (``side_file``, by default the
    landed ``metric_defs``) and shipped to every task as a broadcast.
    """
    m = _metrics(spark, data_dir).select("seq", "metric_id")
    reader = spark.read.schema(
        "metric_id bigint, metric_name string, unit string, high_threshold double, description string")
    defs = (reader.parquet(side_file) if side_file else read_table(spark, data_dir, "metric_defs")) \
        .select("metric_id", "metric_name", "unit", "high_threshold")
    return lookup_join(m, defs, "metric_id", how="left").select(
        "seq", "metric_id", "metric_name", "unit", "high_threshold")


def site_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and hour: rows and distinct reporting hosts."""
    m = _metrics(spark, data_dir).select("host_id", "upload_time")
    cat = _catalog(spark, data_dir).select("host_id", "site")
    joined = lookup_join(m, cat, "host_id", how="left")
    return joined.groupBy("site", floor_to("upload_time", HOUR_MS).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("host_id").alias("hosts"))


def key_by_repartition(spark: SparkSession, data_dir: str, n_tasks: int = 8) -> DataFrame:
    """Redistribute rows so each host's rows are held by one task; tag the task."""
    m = _metrics(spark, data_dir).select("seq", "host_id")
    return key_by(m, ["host_id"], n_tasks)


def proctime_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric rows with the wall-clock time at which they are processed."""
    return _metrics(spark, data_dir).withColumn("proctime", F.current_timestamp())


def metric_sql_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL projection of ids over the metric table registered as view ``Metric``."""
    _metrics(spark, data_dir).createOrReplaceTempView("Metric")
    return spark.sql(METRIC_PROJECTION_SQL)


METRIC_PROJECTION_SQL = "SELECT seq, host_id, endpoint_id, metric_id FROM Metric"


# --- reference SQL (DuckDB) ------------------------------------------------------------
# Independent statements of what the jobs above return, over views named after
# the landed tables. Tests run them in DuckDB and compare with the Spark jobs.

HOST_SECOND_SUMMARY_SQL = """
SELECT host_id, upload_time - upload_time % 1000 + 1000 AS window_end,
       count(*) AS cnt, sum(metric_value) AS sum_value
FROM host_metrics GROUP BY ALL
"""

HOST_TEN_SECOND_COUNTS_SQL = """
SELECT host_id, upload_time - upload_time % 10000 AS window_start,
       upload_time - upload_time % 10000 + 10000 AS window_end, count(*) AS cnt
FROM host_metrics GROUP BY ALL
"""

HOST_FIFTEEN_SECOND_COUNTS_SQL = """
SELECT count(*) AS cnt, host_id, upload_time - upload_time % 15000 AS window_start
FROM host_metrics GROUP BY host_id, window_start
"""

HOST_WINDOW_SUM_WITH_FIRST_ROW_SQL = """
WITH r AS (
  SELECT *, upload_time - upload_time % 15000 AS window_start,
         row_number() OVER (PARTITION BY host_id, upload_time - upload_time % 15000 ORDER BY seq) AS rk,
         sum(metric_value) OVER (PARTITION BY host_id, upload_time - upload_time % 15000) AS total
  FROM host_metrics)
SELECT host_id, window_start, total AS metric_value, endpoint_id, metric_id, collect_time, agent,
       aggregate, upload_time, metric_value_str
FROM r WHERE rk = 1
"""

HOST_LONG_VALUE_WINDOW_STATS_SQL = """
WITH v AS (
  SELECT CAST(host_id AS VARCHAR) AS key, CAST(trunc(metric_value) AS BIGINT) AS value,
         upload_time - upload_time % 10000 + 10000 AS window_end
  FROM host_metrics WHERE metric_value IS NOT NULL AND CAST(metric_value AS VARCHAR) <> 'nan')
SELECT key, CAST(sum(value) AS BIGINT) AS sum, min(value) AS min, max(value) AS max,
       CAST(trunc(sum(value) / count(*)) AS BIGINT) AS avg, window_end
FROM v GROUP BY key, window_end
"""

HOST_WINDOW_LAST_THREE_SQL = """
WITH r AS (
  SELECT host_id, upload_time - upload_time % 15000 AS window_start, metric_value,
         row_number() OVER (PARTITION BY host_id, upload_time - upload_time % 15000
                            ORDER BY seq DESC) AS rk
  FROM host_metrics)
SELECT host_id, window_start, count(*) AS cnt, sum(metric_value) AS sum_value
FROM r WHERE rk <= 3 GROUP BY ALL
"""

HOST_TEN_SECOND_MEANS_SQL = """
SELECT host_id, upload_time - upload_time % 10000 AS window_start,
       upload_time - upload_time % 10000 + 10000 AS window_end, avg(metric_value) AS avg_value
FROM host_metrics GROUP BY ALL
"""

HOST_ROW_NUMBERS_SQL = """
SELECT seq, host_id, row_number() OVER (PARTITION BY host_id ORDER BY seq) AS n FROM host_metrics
"""

HOST_LAST_THREE_ROWS_SQL = """
SELECT seq, host_id, upload_time,
       count(*) OVER w AS cnt, sum(metric_value) OVER w AS sum_value
FROM host_metrics
WINDOW w AS (PARTITION BY host_id ORDER BY upload_time, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

HOST_SLIDING_COUNT_WINDOW_MEANS_SQL = """
WITH r AS (
  SELECT seq, host_id, metric_value,
         row_number() OVER (PARTITION BY host_id ORDER BY seq) AS n,
         avg(metric_value) OVER (PARTITION BY host_id ORDER BY seq
                                 ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS avg_value
  FROM host_metrics WHERE metric_value IS NOT NULL)
SELECT seq, host_id, CAST(least(n, 20) AS INTEGER) AS n_rows, avg_value FROM r WHERE n % 3 = 0
"""

HOST_VALUE_JUMPS_SQL = """
WITH r AS (
  SELECT seq, host_id, metric_value AS current,
         lag(metric_value) OVER (PARTITION BY host_id ORDER BY seq) AS previous
  FROM host_metrics WHERE metric_value IS NOT NULL)
SELECT seq, CAST(host_id AS VARCHAR) AS host, previous, current FROM r
WHERE previous IS NOT NULL AND CAST(current - previous AS VARCHAR) <> 'nan' AND abs(current - previous) >= 10.0
"""

HOST_SILENCE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT host_id, upload_time FROM host_metrics),
g AS (SELECT host_id, lag(upload_time) OVER (PARTITION BY host_id ORDER BY upload_time) AS gap_start,
             upload_time AS gap_end FROM t)
SELECT host_id, gap_start, gap_end, gap_end - gap_start AS gap_ms FROM g
WHERE gap_end - gap_start > 300000
"""

_PRIOR_MAX_CTE = """
WITH p AS (
  SELECT *, max(upload_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max,
            max(upload_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto_max
  FROM host_metrics)
"""

ARRIVAL_WATERMARK_TRACE_SQL = _PRIOR_MAX_CTE + """
SELECT seq, make_timestamp(upload_time * 1000) AS event_time, upto_max - 50 AS watermark,
       coalesce(upload_time <= prior_max - 50, false) AS is_late
FROM p
"""

HOST_HOURLY_LATENESS_SQL = _PRIOR_MAX_CTE + """
SELECT host_id, upload_time - upload_time % 3600000 AS hour_start, count(*) AS n_rows,
       count(*) FILTER (WHERE upload_time <= prior_max - 50) AS late_rows,
       max(prior_max - upload_time) FILTER (WHERE upload_time <= prior_max - 50) AS max_lateness
FROM p GROUP BY ALL
"""

_LATE_WINDOW_CTE = _PRIOR_MAX_CTE + """
, l AS (
  SELECT *, upload_time - upload_time % 15000 AS window_start,
         coalesce(upload_time - upload_time % 15000 + 15000 + 60000 <= prior_max - 50, false) AS is_late
  FROM p)
"""

HOST_WINDOW_SUMS_WITH_LATENESS_SQL = _LATE_WINDOW_CTE + """
SELECT host_id, window_start, count(*) AS cnt, sum(metric_value) AS sum_value
FROM l WHERE NOT is_late GROUP BY ALL
"""

HOST_LATE_ROWS_SQL = _LATE_WINDOW_CTE + """
SELECT seq, host_id, upload_time, window_start FROM l WHERE is_late
"""

HOST_MAX_VALUE_SQL = "SELECT host_id, max(metric_value) AS max_value FROM host_metrics GROUP BY host_id"

HOST_METRIC_MINUTE_ROLLUP_SQL = """
WITH v AS (SELECT *, CASE WHEN CAST(metric_value AS VARCHAR) <> 'nan' THEN metric_value END AS v FROM host_metrics)
SELECT host_id, metric_id, upload_time - upload_time % 60000 AS minute_start,
       count(*) AS n_rows, count(v) AS n_values, min(v) AS min_value, max(v) AS max_value,
       avg(v) AS avg_value
FROM v GROUP BY ALL
"""

HOST_HOURLY_THRESHOLD_BREACHES_SQL = """
SELECT m.host_id, m.metric_id, m.upload_time - m.upload_time % 3600000 AS hour_start,
       count(*) AS breaches, max(m.metric_value) AS max_value
FROM host_metrics m JOIN metric_defs d ON m.metric_id = d.metric_id
WHERE d.high_threshold IS NOT NULL AND m.metric_value IS NOT NULL AND CAST(m.metric_value AS VARCHAR) <> 'nan'
  AND m.metric_value > d.high_threshold
GROUP BY ALL
"""

_LATEST_CATALOG_CTE = """
WITH c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY updated_at DESC,
             host_name ASC NULLS LAST, site ASC NULLS LAST, os ASC NULLS LAST,
             owner_team ASC NULLS LAST) AS v
    FROM host_catalog) WHERE v = 1)
"""

METRICS_WITH_HOST_INVENTORY_SQL = _LATEST_CATALOG_CTE + """
SELECT m.seq, m.host_id, c.host_name, c.site, c.owner_team
FROM host_metrics m LEFT JOIN c ON m.host_id = c.host_id
"""

METRICS_WITH_DICTIONARY_SQL = """
SELECT m.seq, m.metric_id, d.metric_name, d.unit, d.high_threshold
FROM host_metrics m LEFT JOIN metric_defs d ON m.metric_id = d.metric_id
"""

SITE_HOURLY_HOSTS_SQL = _LATEST_CATALOG_CTE + """
SELECT c.site, m.upload_time - m.upload_time % 3600000 AS hour_start, count(*) AS n_rows,
       count(DISTINCT m.host_id) AS hosts
FROM host_metrics m LEFT JOIN c ON m.host_id = c.host_id GROUP BY ALL
"""

METRIC_ID_PROJECTION_SQL = "SELECT seq, host_id, endpoint_id, metric_id FROM host_metrics"
