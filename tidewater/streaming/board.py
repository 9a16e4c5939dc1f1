"""A board of each site's totals for the day, kept while the day is still open.

The topic is read as a stream that runs until it is stopped. Each micro-batch adds its
messages to the facts of their days, and then sums up these days anew. So messages that
come late or twice correct their own day, and totals are there before a day ends. A batch
that is repeated after a failure replaces its first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.time import DAY_MS
from tidewater.operators.enrich import latest_version, lookup_join
from tidewater.sources.metric_topic import with_parsed
from tidewater.streaming.runner import foreach_batch

FACTS = "digest string, host_id bigint, upload_time bigint, broker_time timestamp, batch_id bigint, day date"


def message_facts(records: DataFrame) -> DataFrame:
    """``day, digest, host_id, upload_time, broker_time`` for each different payload that names a
    host and a time. The digest stands for the payload."""
    parsed = with_parsed(records, (("host_id", "bigint"), ("upload_time", "bigint"))).filter(
        "good and host_id is not null and upload_time is not null")
    day = F.date_from_unix_date(F.floor(F.col("upload_time") / DAY_MS).try_cast("int"))
    return parsed.groupBy(day.alias("day"), F.sha2("payload", 256).alias("digest"), "host_id", "upload_time").agg(
        F.min("broker_time").alias("broker_time"))


def board(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """``hour_end, site, day, messages, hosts, latest``: for each hour in which a site's day gained
    messages, the totals of all messages until then."""
    single = facts.groupBy("day", "digest", "host_id", "upload_time").agg(F.min("broker_time").alias("broker_time"))
    placed = lookup_join(single, latest_version(catalog).select("host_id", "site"), "host_id")
    by_host = placed.groupBy("site", "day", F.date_trunc("hour", "broker_time").alias("hour"), "host_id").agg(
        F.count("*").alias("messages"), F.max("upload_time").alias("latest"))
    first = F.row_number().over(Window.partitionBy("site", "day", "host_id").orderBy("hour")) == 1
    hours = by_host.withColumn("new", first.cast("int")).groupBy("site", "day", "hour").agg(
        F.sum("messages").alias("messages"), F.sum("new").alias("hosts"), F.max("latest").alias("latest"))
    until = Window.partitionBy("site", "day").orderBy("hour")
    return hours.select((F.col("hour") + F.expr("interval 1 hour")).alias("hour_end"), "site", "day", *(
        f(c).over(until).alias(c) for f, c in ((F.sum, "messages"), (F.sum, "hosts"), (F.max, "latest"))))


def keep_board(records: DataFrame, catalog: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
               ) -> StreamingQuery | None:
    """Keep the board under ``out`` up to date. With a ``trigger``, such as ``{"processingTime":
    "1 hour"}``, the query runs until it is stopped and is returned; else it ends when caught up."""
    spark = records.sparkSession

    def step(batch: DataFrame, number: int) -> None:
        message_facts(batch).write.mode("overwrite").partitionBy("day").parquet(f"{out}/facts/batch_id={number}")
        facts = spark.read.schema(FACTS).parquet(f"{out}/facts").filter(F.col("batch_id") <= number)
        days = [r["day"] for r in facts.filter(F.col("batch_id") == number).select("day").distinct().collect()]
        board(facts.filter(F.col("day").isin(days)), catalog).write.mode("overwrite").parquet(f"{out}/board/batch_id={number}")

    return foreach_batch(records, step, checkpoint, trigger=trigger)


def read_board(spark: SparkSession, out: str) -> DataFrame:
    """The board as it stands: of each day, what the last batch with messages for it gave."""
    rows = spark.read.parquet(f"{out}/board")
    last = rows.groupBy(F.col("day").alias("_day")).agg(F.max("batch_id").alias("_last"))
    return rows.join(F.broadcast(last), (F.col("day") == F.col("_day")) & (F.col("batch_id") == F.col("_last"))).drop(
        "_day", "_last", "batch_id")
