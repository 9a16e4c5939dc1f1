"""Jobs that run their streaming form over a landed table until caught up.

Each reads the table as a file stream, runs the streaming query with a
checkpoint under the session's shared folder, and returns what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_work_dir
from tidewater.sources.tables import read_table, read_table_stream
from tidewater.streaming import jobs
from tidewater.streaming.board import keep_board, read_board
from tidewater.streaming.event_time import Arrivals, LastRowsSummary, RisingAlerts, UpdatedAverages, feed_periods
from tidewater.streaming.notices import send_notices
from tidewater.streaming.runner import batch_folder_sink, foreach_batch, write_files


def metric_window_stream(spark: SparkSession, data_dir: str, size_ms: int = 1000,
                         delay: str = "300 milliseconds") -> DataFrame:
    """Per host and one-second window, count and sum appended once the 300 ms
    watermark closes the window (windows still open at the end are not emitted)."""
    work = new_work_dir(spark, "metric-window-stream")
    stream = read_table_stream(spark, data_dir, "host_metrics")
    write_files(jobs.metric_window_stream(stream, delay, size_ms), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def window_early_results(spark: SparkSession, data_dir: str, size_ms: int = 15_000,
                         delay: str = "50 milliseconds") -> DataFrame:
    """Fifteen-second window sums emitted in update mode: every micro-batch's
    partial results, with the batch that emitted them."""
    work = new_work_dir(spark, "window-early-results")
    stream = read_table_stream(spark, data_dir, "host_metrics")
    foreach_batch(jobs.window_early_results(stream, delay, size_ms),
                  batch_folder_sink(f"{work}/out"), f"{work}/checkpoint", output_mode="update")
    return spark.read.parquet(f"{work}/out")


def resumable_sensor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of the landed gateway lines, ingested as a stream that is stopped
    and resumed from its checkpoint: the second run adds only what is new."""
    work = new_work_dir(spark, "sensor-ingest")
    for _ in range(2):
        jobs.ingest_sensor_lines(read_table_stream(spark, data_dir, "sensor_lines"), f"{work}/out",
                                 f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out/readings").drop("batch_id")


def socket_text_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines consumed as an unbounded stream of ``value`` lines.

    The landed lines stand in for the socket, which cannot replay: they are
    read as a file stream, so the job can stop and resume."""
    work = new_work_dir(spark, "text-stream")
    stream = read_table_stream(spark, data_dir, "text_lines").select("line_id", F.col("line").alias("value"))
    write_files(stream, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


# Periods and the watermark after each: shared by the statements below.
_WATERMARKS_SQL = """
marks AS (
  SELECT period, max(max({time})) OVER (ORDER BY period) - {delay} AS after FROM rows GROUP BY period),
timed AS (
  SELECT rows.*, coalesce({time} <= (SELECT max(after) FROM marks WHERE marks.period < rows.period), false) AS late
  FROM rows)
"""

LAST_THREE_ROWS_PER_WATERMARK_SQL = f"""
WITH rows AS (SELECT *, seq // 1000000000000 AS period FROM host_metrics),
{_WATERMARKS_SQL.format(time="upload_time", delay=300)}
SELECT seq, host_id, upload_time, late, count(*) OVER w AS cnt, sum(metric_value) OVER w AS sum_value,
       (SELECT min(after) FROM marks WHERE after >= upload_time) AS released_at
FROM timed WHERE NOT late
WINDOW w AS (PARTITION BY host_id ORDER BY upload_time, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
UNION ALL
SELECT seq, host_id, upload_time, late, NULL, NULL, NULL FROM timed WHERE late
"""

TIMERS_PER_SENSOR_SQL = """
SELECT DISTINCT id, "timestamp" * 1000 + 1000 AS fire_time FROM sensor_readings WHERE "timestamp" IS NOT NULL
"""

UPDATED_SENSOR_MEANS_SQL = """
WITH parts AS (
  SELECT seq // 1000000000000 AS period, id, count(*) AS n, count(temperature) AS known, sum(temperature) AS total
  FROM sensor_readings GROUP BY ALL)
SELECT period, id, (sum(n) OVER w)::BIGINT AS cnt, sum(total) OVER w / sum(known) OVER w AS avg_temp
FROM parts WINDOW w AS (PARTITION BY id ORDER BY period)
"""


def over_rows_stream(spark: SparkSession, data_dir: str, delay_ms: int = 300) -> DataFrame:
    """Per host, count and sum over each metric row and the two before it in event time,
    given once the watermark passes the row. Late rows are listed without values."""
    work = new_work_dir(spark, "over-rows")
    rows = read_table(spark, data_dir, "host_metrics").select("seq", "host_id", "upload_time", "metric_value")
    summary = LastRowsSummary(Arrivals(spark, f"{work}/out", "upload_time", delay_ms), "host_id", "metric_value")
    summary.close(rows, feed_periods(rows, summary.step, f"{work}/checkpoint"))
    columns = ("seq", "host_id", "upload_time", "late", "cnt", "sum_value", "released_at")
    released = summary.arrivals.all("released").withColumn("late", F.lit(False)).select(*columns)
    return released.unionByName(summary.arrivals.late(rows).withColumn("late", F.lit(True)).select(*columns[:4]),
                                allowMissingColumns=True)


def rising_temp_alert_stream(spark: SparkSession, data_dir: str, interval_s: int = 10, delay_s: int = 10_800
                             ) -> DataFrame:
    """Kilns whose temperature rose for ten seconds without a fall, with the watermark
    that fired each alert."""
    work = new_work_dir(spark, "rising-alerts")
    rows = read_table(spark, data_dir, "kiln_readings").filter(
        "timestamp is not null and temperature is not null and not isnan(temperature)")
    alerts = RisingAlerts(Arrivals(spark, f"{work}/out", "timestamp", delay_s), "id", "temperature", interval_s)
    alerts.close(rows, feed_periods(rows, alerts.step, f"{work}/checkpoint"))
    return alerts.arrivals.all("alerts").select(F.col("key").alias("id"), "alert_time", "fired_at")


def sensor_count_avg_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each period, the sensors that reported in it with their count and mean so far."""
    work = new_work_dir(spark, "average-updates")
    averages = UpdatedAverages(spark, f"{work}/out")
    feed_periods(read_table(spark, data_dir, "sensor_readings"), averages.step, f"{work}/checkpoint")
    return averages.updates()


def keyed_timer_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timers that readings register one second after their time, each once per sensor."""
    work = new_work_dir(spark, "timers")
    write_files(jobs.keyed_timers(read_table_stream(spark, data_dir, "sensor_readings")), f"{work}/out",
                f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def site_day_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's messages, hosts and latest upload of a day, after every hour that added some."""
    work = new_work_dir(spark, "site-board")
    keep_board(read_table_stream(spark, data_dir, "metric_messages"), read_table(spark, data_dir, "host_catalog"),
               f"{work}/out", f"{work}/checkpoint")
    return read_board(spark, f"{work}/out")


def breach_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices for metrics above their high threshold, one every 30 minutes per host and metric
    at most, with the breaches held back since the notice before."""
    work = new_work_dir(spark, "breach-notices")
    send_notices(read_table_stream(spark, data_dir, "metric_messages"), read_table(spark, data_dir, "metric_defs"),
                 f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out/notices").drop("batch_id")
