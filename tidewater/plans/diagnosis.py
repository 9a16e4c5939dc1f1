"""Jobs that look for what is wrong: samples far from the usual, metrics that rise before
others do, and agents that deliver bad data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.time import DAY_MS, MINUTE_MS, floor_to
from tidewater.operators.enrich import lookup_join
from tidewater.operators.sequence import DEFAULT_CHUNKING, Chunking, lookback
from tidewater.sources.tables import read_table

_FINITE = "metric_value is not null and not isnan(metric_value) and abs(metric_value) < double('infinity')"


# --- samples far from their own history ---------------------------------------------------

def _summary(prefix: str, value: str, window) -> list[Column]:
    """What two parts of a history need to be merged: size, mean, variance and bounds."""
    return [f(value).over(window).alias(f"{prefix}_{name}") for name, f in
            (("n", F.count), ("mean", F.avg), ("var", F.var_pop), ("low", F.min), ("high", F.max))]


def metric_anomalies(spark: SparkSession, data_dir: str, deviations: float = 3.0, least_samples: int = 10) -> DataFrame:
    """Samples more than three standard deviations from the mean that the same host and metric
    had in the 24 hours before.

    Those 24 hours are the end of one day and the start of the next. Both are running
    summaries of a single day, one from midnight on and one back from midnight, so a row costs
    the same however many samples its history has, and nothing is ever subtracted from a sum.
    A task holds one day of one host's metric.
    """
    samples = read_table(spark, data_dir, "host_metrics").filter(_FINITE).groupBy(
        "host_id", "metric_id", "upload_time", "metric_value").agg(F.min("seq").alias("seq"))
    # In its own day a sample is history, with its value as ``known``. It also stands a day earlier,
    # at its own time of day, where it asks for what came since; only there it has a ``metric_value``.
    asks = F.col("asks")
    rows = samples.withColumn("asks", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "time", F.col("upload_time") - F.when(asks, DAY_MS).otherwise(0)).select(
        "host_id", "metric_id", floor_to("time", DAY_MS).alias("day"), "time",
        F.when(~asks, F.col("metric_value")).alias("known"), *(F.when(asks, F.col(c)).alias(c) for c in ("seq", "metric_value")))
    # A task sorts its rows twice and holds both orders at once, so it gets half the usual share.
    rows = rows.repartition(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), "host_id", "metric_id", "day")
    series = Window.partitionBy("host_id", "metric_id", "day")
    since = series.orderBy(F.desc("time")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # The samples that ask a day are all those of the next one, so their own past is here too.
    today = series.orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    both = rows.select("*", *_summary("old", "known", since)).filter("metric_value is not null").select(
        "*", *_summary("new", "metric_value", today)).select(
        "seq", "host_id", "metric_id", (F.col("time") + DAY_MS).alias("upload_time"), "metric_value",
        (F.col("new_n") + F.col("old_n")).alias("n"),
        F.least("new_low", "old_low").alias("low"), F.greatest("new_high", "old_high").alias("high"),
        (F.col("old_n") / (F.col("new_n") + F.col("old_n"))).alias("share"),
        *(F.coalesce(f"{a}_{c}", f"{b}_{c}").alias(f"{a}_{c}")
          for a, b in (("new", "old"), ("old", "new")) for c in ("mean", "var"))).filter(F.col("n") >= least_samples)
    share, apart = F.col("share"), F.col("old_mean") - F.col("new_mean")
    even = F.col("low") == F.col("high")
    spread = F.sqrt((1 - share) * F.col("new_var") + share * F.col("old_var") + share * (1 - share) * apart * apart)
    away = F.col("metric_value") - F.col("expected")
    return both.withColumn("expected", F.when(even, F.col("low")).otherwise(F.col("new_mean") + share * apart)).withColumn(
        "spread", F.when(even, 0.0).otherwise(spread)).filter(F.abs(away) > deviations * F.col("spread")).select(
        "seq", "host_id", "metric_id", "upload_time", "metric_value", "expected",
        F.when(F.col("spread") > 0, away / F.col("spread")).alias("score"))


SAMPLES_FAR_FROM_LAST_DAY_SQL = """
WITH samples AS (
  SELECT min(seq) AS seq, host_id, metric_id, upload_time, metric_value FROM host_metrics
  WHERE isfinite(metric_value) GROUP BY ALL),
history AS (
  SELECT *, count(*) OVER w AS n, avg(metric_value) OVER w AS mean, stddev_pop(metric_value) OVER w AS spread,
         min(metric_value) OVER w AS low, max(metric_value) OVER w AS high
  FROM samples WINDOW w AS (PARTITION BY host_id, metric_id ORDER BY upload_time
                            RANGE BETWEEN 86400000 PRECEDING AND 1 PRECEDING))
SELECT seq, host_id, metric_id, upload_time, metric_value, mean AS expected,
       CASE WHEN low < high THEN (metric_value - mean) / spread END AS score
FROM history
WHERE n >= 10 AND CASE WHEN low < high THEN abs(metric_value - mean) > 3 * spread ELSE metric_value <> low END
"""


# --- metrics that pass their threshold before others do --------------------------------------

def breach_precursors(spark: SparkSession, data_dir: str, within_ms: int = 5 * MINUTE_MS,
                      chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """For each pair of metrics, how often one passed its high threshold within five minutes
    before and after the other did on the same host.

    Time is cut into slots of those five minutes, and each metric keeps only its first and last
    onset of a slot. That is enough: the five minutes before an onset are the end of one slot
    and the start of the next. So an onset meets each other metric once, however often it rose.
    """
    limits = read_table(spark, data_dir, "metric_defs").select("metric_id", "high_threshold").filter(
        "not isnan(high_threshold) and abs(high_threshold) < double('infinity')")
    samples = read_table(spark, data_dir, "host_metrics").select(
        "host_id", "metric_id", "upload_time", "metric_value").filter(_FINITE)
    levels = lookup_join(samples, limits, "metric_id", "inner").groupBy("host_id", "metric_id", "upload_time").agg(
        F.max(F.col("metric_value") > F.col("high_threshold")).alias("high"))
    onsets = lookback(levels, ["host_id", "metric_id"], ["upload_time"], 1, lambda w: {"was_high": F.lag("high").over(w)},
                      chunking=chunking).filter("high and not coalesce(was_high, false)").select(
        "host_id", "metric_id", "upload_time", floor_to("upload_time", within_ms).alias("slot"))
    ends = onsets.groupBy("host_id", F.col("metric_id").alias("other_id"), "slot").agg(
        F.min("upload_time").alias("first"), F.max("upload_time").alias("last"))
    # What the onsets of a slot need to know of the slot before, their own and the next.
    seen = ends.select("host_id", "other_id", "first", "last", F.explode(F.array(*(
        F.struct(F.lit(-move).alias("place"), (F.col("slot") + move * within_ms).alias("slot")) for move in (1, 0, -1)))).alias("to"))
    around = seen.groupBy("host_id", "other_id", F.col("to.slot").alias("slot")).agg(*(
        F.max(F.when(F.col("to.place") == place, F.col(end))).alias(name) for name, place, end in (
            ("last_before", -1, "last"), ("first_here", 0, "first"), ("last_here", 0, "last"), ("first_after", 1, "first"))))
    time = F.col("upload_time")
    before = (F.col("first_here") < time) | (F.col("last_before") >= time - within_ms)
    after = (F.col("last_here") > time) | (F.col("first_after") <= time + within_ms)
    pairs = onsets.join(around, ["host_id", "slot"]).filter("metric_id <> other_id").groupBy("metric_id", "other_id").agg(
        F.count_if(before).alias("preceded"), F.count_if(after).alias("followed")).filter("preceded > 0 or followed > 0")
    return lookup_join(pairs, onsets.groupBy("metric_id").agg(F.count("*").alias("onsets")), "metric_id").select(
        "metric_id", "other_id", "onsets", "preceded", "followed")


ONSETS_AROUND_OTHER_ONSETS_SQL = """
WITH levels AS (
  SELECT host_id, metric_id, upload_time AS t, bool_or(metric_value > high_threshold) AS high
  FROM host_metrics JOIN metric_defs USING (metric_id) WHERE isfinite(metric_value) AND isfinite(high_threshold) GROUP BY ALL),
onsets AS (
  SELECT host_id, metric_id, t FROM levels
  QUALIFY high AND NOT coalesce(lag(high) OVER (PARTITION BY host_id, metric_id ORDER BY t), false)),
near AS (
  SELECT a.host_id, a.metric_id, a.t, b.metric_id AS other_id, bool_or(b.t < a.t) AS before, bool_or(b.t > a.t) AS after
  FROM onsets a JOIN onsets b
    ON a.host_id = b.host_id AND a.metric_id <> b.metric_id AND b.t BETWEEN a.t - 300000 AND a.t + 300000 AND a.t <> b.t
  GROUP BY ALL)
SELECT metric_id, other_id, (SELECT count(*) FROM onsets o WHERE o.metric_id = near.metric_id) AS onsets,
       count(*) FILTER (before) AS preceded, count(*) FILTER (after) AS followed
FROM near GROUP BY metric_id, other_id
"""


# --- what each agent delivers -------------------------------------------------------------------

def agent_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection agent and day: rows, hosts, repeated deliveries, missing values, unknown
    metrics and clocks that run ahead.

    Deliveries that differ in nothing but their position are first counted as one row, which is
    also what makes a hot agent small before its rows meet."""
    rows = read_table(spark, data_dir, "host_metrics")
    single = rows.groupBy(*(c for c in rows.columns if c != "seq")).agg(F.count("*").alias("copies"))
    defined = read_table(spark, data_dir, "metric_defs").select("metric_id", F.lit(True).alias("defined"))
    name = F.translate(F.trim("agent"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    day = F.date_from_unix_date((floor_to("upload_time", DAY_MS) / DAY_MS).cast("int"))

    def copies(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("copies")).otherwise(0))

    return lookup_join(single, defined, "metric_id").groupBy(
        F.when(name != "", name).alias("agent"), day.alias("day")).agg(
        F.sum("copies").alias("samples"), F.count_distinct("host_id").alias("hosts"),
        F.sum(F.col("copies") - 1).alias("resent"),
        copies("metric_value is null or isnan(metric_value)").alias("no_value"),
        copies("defined is null").alias("unknown_metric"), copies("collect_time > upload_time").alias("clock_ahead"))


AGENT_DAYS_SQL = """
WITH rows AS (
  SELECT *, row_number() OVER (PARTITION BY host_id, endpoint_id, metric_id, metric_value, collect_time, agent, aggregate,
                               upload_time, metric_value_str ORDER BY seq) > 1 AS again
  FROM host_metrics)
SELECT nullif(translate(trim(agent, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS agent,
       make_timestamp(upload_time * 1000)::DATE AS day, count(*) AS samples, count(DISTINCT host_id) AS hosts,
       count(*) FILTER (again) AS resent, count(*) FILTER (metric_value IS NULL OR isnan(metric_value)) AS no_value,
       count(*) FILTER (metric_id NOT IN (SELECT metric_id FROM metric_defs)) AS unknown_metric,
       count(*) FILTER (collect_time > upload_time) AS clock_ahead
FROM rows GROUP BY ALL
"""
