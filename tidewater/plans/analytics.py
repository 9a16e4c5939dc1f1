"""Analytics jobs over host metrics: sketches, user window aggregates, keyed
collections, iteration, clustering and forecasting; plus literal-row lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import HOUR_MS, floor_to
from tidewater.operators import approx
from tidewater.operators.clustering import kmeans
from tidewater.operators.enrich import lookup_join
from tidewater.operators.forecast import forecast
from tidewater.operators.iterate import iterate
from tidewater.operators.sequence import DEFAULT_CHUNKING, Chunking, materialize
from tidewater.operators.udfs import MeanAccumulator, accumulate
from tidewater.session import shared_dir
from tidewater.sources.tables import read_table


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "host_metrics")


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: rows, and an estimate of distinct reporting hosts."""
    return approx.hourly_distinct(_metrics(spark, data_dir), "upload_time", "host_id")


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric and hour: value count and approximate p50, p95 and p99."""
    m = (_metrics(spark, data_dir)
         .filter(F.col("metric_value").isNotNull() & ~F.isnan("metric_value")))
    q = approx.quantiles("metric_value", [0.5, 0.95, 0.99])
    out = m.groupBy("metric_id", floor_to("upload_time", HOUR_MS).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("metric_id", "hour_start", "n", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def window_udf_mean(spark: SparkSession, data_dir: str, size_ms: int = 10_000) -> DataFrame:
    """Per host and ten-second window, the mean value from a user accumulator."""
    m = _metrics(spark, data_dir).select(
        "host_id", floor_to("upload_time", size_ms).alias("window_start"), "metric_value")
    means = accumulate(m, ["host_id", "window_start"], MeanAccumulator("metric_value"),
                       "double", "avg_value")
    return means.select("host_id", "window_start",
                        (F.col("window_start") + size_ms).alias("window_end"), "avg_value")


def keyed_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: row count, sum of valid values (summing state), the sorted list of
    metric kinds seen (list state) and rows per metric kind (map state)."""
    m = _metrics(spark, data_dir)
    valid = F.when(~F.isnan("metric_value"), F.col("metric_value"))
    per_kind = m.groupBy("host_id", "metric_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(valid).alias("s"))
    return per_kind.groupBy("host_id").agg(
        F.sum("n").alias("n_rows"), F.sum("s").alias("value_sum"),
        F.sort_array(F.collect_list("metric_id")).alias("metric_ids"),
        F.map_from_entries(F.collect_list(F.struct("metric_id", "n"))).alias("metric_counts"))


def iterate_table(spark: SparkSession, data_dir: str, times: int = 3, width: float = 3.0) -> DataFrame:
    """Robust centre per metric by iterated trimming: each step keeps the values
    within ``width`` standard deviations of the current centre and recomputes
    centre and spread from them."""
    values = (_metrics(spark, data_dir)
              .filter(F.col("metric_value").isNotNull() & ~F.isnan("metric_value"))
              .select("metric_id", "metric_value"))
    start = values.groupBy("metric_id").agg(
        F.avg("metric_value").alias("center"), F.stddev_pop("metric_value").alias("spread"),
        F.count(F.lit(1)).alias("n_kept"))

    def step(state: DataFrame) -> DataFrame:
        joined = lookup_join(values, state.select("metric_id", "center", "spread"), "metric_id", "inner")
        kept = joined.filter(F.abs(F.col("metric_value") - F.col("center")) <= width * F.col("spread"))
        return kept.groupBy("metric_id").agg(
            F.avg("metric_value").alias("center"), F.stddev_pop("metric_value").alias("spread"),
            F.count(F.lit(1)).alias("n_kept"))

    # Each step reads its input twice: to check its size, and to join it.
    return iterate(materialize(start), step, times, checkpoint_every=1)


def host_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One standardised profile vector per host, one dimension per known metric."""
    m = _metrics(spark, data_dir)
    metric_ids = [r[0] for r in read_table(spark, data_dir, "metric_defs")
                  .select("metric_id").orderBy("metric_id").collect()]
    valid = m.filter(F.col("metric_value").isNotNull() & ~F.isnan("metric_value")
                     & F.col("metric_id").isin(metric_ids))
    means = valid.groupBy("host_id", "metric_id").agg(F.avg("metric_value").alias("mean"))
    stats = means.groupBy("metric_id").agg(F.avg("mean").alias("mu"), F.stddev_pop("mean").alias("sd"))
    z = lookup_join(means, stats, "metric_id", "inner").select(
        "host_id", "metric_id",
        F.when(F.col("sd") > 0, (F.col("mean") - F.col("mu")) / F.col("sd")).otherwise(F.lit(0.0)).alias("z"))
    per_host = z.groupBy("host_id").agg(F.map_from_entries(F.collect_list(F.struct("metric_id", "z"))).alias("zm"))
    hosts = m.select("host_id").distinct()
    vec = F.array(*[F.coalesce(F.col("zm")[F.lit(i)], F.lit(0.0)) for i in metric_ids])
    return hosts.join(per_host, "host_id", "left").select("host_id", vec.alias("profile"))


def host_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Hosts grouped into ``k`` clusters of similar metric profiles (k-means)."""
    shared_dir(spark)
    profiles = host_profiles(spark, data_dir).checkpoint(eager=True)
    return kmeans(profiles, "host_id", "profile", k)


FORECAST_CUTOFF_MS = 1772539200000  # 2026-03-03 12:00 UTC: end of the training period


def metric_value_forecast(spark: SparkSession, data_dir: str, cutoff_ms: int = FORECAST_CUTOFF_MS,
                          chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Forecast every sample after ``cutoff_ms`` from earlier samples of its host and
    metric, with models fitted on the samples before it."""
    usable = (_metrics(spark, data_dir)
              .filter(F.col("metric_value").isNotNull() & ~F.isnan("metric_value"))
              .select("seq", "host_id", "metric_id", "upload_time", "metric_value"))
    scored = forecast(usable, ["host_id", "metric_id"], "metric_id", ["upload_time", "seq"],
                      "metric_value", F.col("upload_time") < cutoff_ms, chunking=chunking)
    return scored.filter(~F.col("is_train")).select("seq", "prediction")


def literal_rows_source(spark: SparkSession, data_dir: str,
                        rows: list[tuple[str, str]] | None = None) -> DataFrame:
    """Readings per sensor for a caller-given literal table of ``(id, label)`` rows."""
    rows = rows if rows is not None else [("sensor_1", "hot"), ("sensor_6", "watched"),
                                          ("sensor_7", "watched"), ("sensor_10", "watched")]
    literal = spark.createDataFrame(rows, "id string, label string")
    readings = read_table(spark, data_dir, "sensor_readings").groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"), F.max("temperature").alias("max_temp"))
    return literal.join(readings, "id", "left").select(
        "id", "label", F.coalesce("readings", F.lit(0)).alias("readings"), "max_temp")


# Reference SQL (DuckDB) over views named after the landed tables.

TRIMMED_METRIC_CENTRES_SQL = """
WITH v AS (SELECT metric_id, metric_value AS x FROM host_metrics
           WHERE metric_value IS NOT NULL AND NOT isnan(metric_value)),
a AS (SELECT metric_id, avg(x) AS c, stddev_pop(x) AS s FROM v GROUP BY metric_id),
b AS (SELECT metric_id, avg(x) AS c, stddev_pop(x) AS s FROM v JOIN a USING (metric_id)
      WHERE abs(x - c) <= 3 * s GROUP BY metric_id),
d AS (SELECT metric_id, avg(x) AS c, stddev_pop(x) AS s FROM v JOIN b USING (metric_id)
      WHERE abs(x - c) <= 3 * s GROUP BY metric_id)
SELECT metric_id, avg(x) AS center, stddev_pop(x) AS spread, count(*) AS n_kept
FROM v JOIN d USING (metric_id) WHERE abs(x - c) <= 3 * s GROUP BY metric_id
"""

LABELLED_SENSORS_SQL = """
SELECT l.id, l.label, count(r.seq) AS readings, max(r.temperature) AS max_temp
FROM (VALUES ('sensor_1', 'hot'), ('sensor_6', 'watched'), ('sensor_7', 'watched'), ('sensor_10', 'watched')) l(id, label)
LEFT JOIN sensor_readings r ON r.id = l.id GROUP BY l.id, l.label
"""
