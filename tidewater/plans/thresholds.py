"""Jobs on host metrics against the high thresholds of the metric dictionary: incidents
that have happened, and how long it takes until the next one is due."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import HOUR_MS
from tidewater.operators.enrich import as_of_join, lookup_join
from tidewater.operators.sequence import DEFAULT_CHUNKING, Chunking, Measure, add_chunk, lookback, materialize, running
from tidewater.sources.tables import read_table


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric rows with a value, and the finite ``high_threshold`` of their metric."""
    limits = read_table(spark, data_dir, "metric_defs").select("metric_id", "high_threshold").filter(
        "not isnan(high_threshold) and abs(high_threshold) < double('infinity')")
    rows = read_table(spark, data_dir, "host_metrics").select("seq", "host_id", "metric_id", "upload_time", "metric_value")
    return lookup_join(rows.filter("metric_value is not null and not isnan(metric_value)"), limits, "metric_id", "inner")


def breach_incidents(spark: SparkSession, data_dir: str, chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Runs of a host's consecutive samples above a metric's threshold, with the site and the
    team that had the host when the run began."""
    keys, order = ["host_id", "metric_id"], ["upload_time", "seq"]
    rows, n = add_chunk(_samples(spark, data_dir).withColumn("over", F.expr("metric_value > high_threshold")),
                        "upload_time", chunking, keys=keys)
    rows = materialize(lookback(rows, keys, order, 1, lambda w: {"was_over": F.lag("over").over(w)}, n_chunks=n), n)
    starts = (F.col("over") & ~F.coalesce("was_over", F.lit(False))).cast("int")
    numbered = running(rows, keys, order, {"incident": Measure("sum", starts)}, n_chunks=n)
    place = F.struct(*order)
    incidents = numbered.filter("over").groupBy(*keys, "incident").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("samples"),
        F.max("metric_value").alias("peak"))
    newest = rows.groupBy(*keys).agg(F.max(place).alias("newest"))
    named = as_of_join(lookup_join(incidents, newest, keys).withColumn("began", F.timestamp_millis("first.upload_time")),
                       read_table(spark, data_dir, "host_catalog"), "host_id", "began", "updated_at",
                       ["host_name", "site", "os", "owner_team"])
    return named.select(
        "first.seq", *keys, F.col("first.upload_time").alias("started"), F.col("last.upload_time").alias("ended"),
        "samples", "peak", (F.col("last") == F.col("newest")).alias("ongoing"), "site", "owner_team")


INCIDENTS_WITH_OWNERS_SQL = """
WITH samples AS (
  SELECT m.*, metric_value > high_threshold AS over
  FROM host_metrics m JOIN metric_defs USING (metric_id)
  WHERE metric_value IS NOT NULL AND NOT isnan(metric_value) AND isfinite(high_threshold)),
numbered AS (
  SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY host_id, metric_id, over ORDER BY upload_time, seq) AS run,
         lead(seq) OVER w IS NULL AS newest
  FROM samples WINDOW w AS (PARTITION BY host_id, metric_id ORDER BY upload_time, seq)),
incidents AS (
  SELECT arg_min(seq, (upload_time, seq)) AS seq, host_id, metric_id, min(upload_time) AS started, max(upload_time) AS ended,
         count(*) AS samples, max(metric_value) AS peak, bool_or(newest) AS ongoing
  FROM numbered WHERE over GROUP BY host_id, metric_id, run)
SELECT i.*, c.site, c.owner_team
FROM incidents i LEFT JOIN LATERAL (
  SELECT site, owner_team FROM host_catalog h
  WHERE h.host_id = i.host_id AND epoch_us(updated_at) <= i.started * 1000
  ORDER BY updated_at DESC, host_name NULLS LAST, site NULLS LAST, os NULLS LAST, owner_team NULLS LAST LIMIT 1) c ON true
"""


def capacity_outlook(spark: SparkSession, data_dir: str, least_hours: int = 24, most_hours: int = 720) -> DataFrame:
    """Hours until the straight line through a host's metric reaches the high threshold.

    Spark's regression functions keep sums around the running means and merge them, so
    times in epoch milliseconds lose no precision and a host's rows are summed up in all
    tasks before they meet."""
    samples = _samples(spark, data_dir).filter("abs(metric_value) < double('infinity')").select(
        "host_id", "metric_id", "upload_time", "metric_value", "high_threshold").distinct()
    fits = samples.groupBy("host_id", "metric_id", "high_threshold").agg(
        F.count("*").alias("samples"), F.min("upload_time").alias("first_time"), F.max("upload_time").alias("last_time"),
        F.avg("upload_time").alias("mean_time"), F.avg("metric_value").alias("mean"),
        F.regr_slope("metric_value", "upload_time").alias("slope")).filter(
        F.col("last_time") - F.col("first_time") >= least_hours * HOUR_MS)
    level = F.col("mean") + F.col("slope") * (F.col("last_time") - F.col("mean_time"))
    hours = (F.col("high_threshold") - F.col("level")) / F.col("slope") / HOUR_MS
    return fits.withColumn("level", level).select(
        "host_id", "metric_id", "samples", "last_time", "level",
        F.when(F.col("level") >= F.col("high_threshold"), 0.0)
        .when(F.col("slope") > 0, F.when(hours <= most_hours, hours)).alias("hours_left"))


LINES_TO_THRESHOLDS_SQL = """
WITH samples AS (
  SELECT DISTINCT host_id, metric_id, upload_time, metric_value, high_threshold
  FROM host_metrics JOIN metric_defs USING (metric_id) WHERE isfinite(metric_value) AND isfinite(high_threshold)),
means AS (
  SELECT host_id, metric_id, max(upload_time) AS last_time, min(upload_time) AS first_time, avg(metric_value) AS y,
         (sum(upload_time - 1772000000000))::DOUBLE / count(*) AS x
  FROM samples GROUP BY ALL),
fits AS (
  SELECT host_id, metric_id, last_time, any_value(high_threshold) AS high, count(*) AS samples,
         sum((upload_time - 1772000000000 - x) * (metric_value - y)) / sum((upload_time - 1772000000000 - x) ** 2) AS slope,
         any_value(y) + slope * (last_time - 1772000000000 - any_value(x)) AS level
  FROM samples JOIN means USING (host_id, metric_id) WHERE last_time - first_time >= 86400000
  GROUP BY host_id, metric_id, last_time)
SELECT host_id, metric_id, samples, last_time, level,
       CASE WHEN level >= high THEN 0
            WHEN slope > 0 AND (high - level) / slope <= 2592000000 THEN (high - level) / slope / 3600000 END AS hours_left
FROM fits
"""
