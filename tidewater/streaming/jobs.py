"""Streaming forms of the jobs: the same results from inputs read as streams.

Each function takes a streaming frame shaped like a landed table (for example
from ``sources.tables.read_table_stream``) and returns a streaming frame, or runs
a complete ingest pipeline into tables under a given folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import java_split, utf16_length
from tidewater.operators import routing
from tidewater.operators.windows import tumbling, with_watermark
from tidewater.session import enable_stateful_streaming
from tidewater.sources import metric_topic
from tidewater.sources.sensor_csv import good_readings, number_lines, parse_lines, quarantined
from tidewater.streaming import processors as p
from tidewater.streaming.runner import batch_folder_sink, foreach_batch, path_exists


def _stateful(df: DataFrame) -> None:
    enable_stateful_streaming(df.sparkSession)


# --- per-record keyed state ---------------------------------------------------------

def host_running_count(metrics: DataFrame) -> DataFrame:
    _stateful(metrics)
    return p.count_stream(metrics.select("seq", "host_id"), ["host_id"], ["seq"],
                          ["seq", "host_id", "n"], "seq long, host_id long, n long")


def partition_running_count(records: DataFrame) -> DataFrame:
    _stateful(records)
    return p.count_stream(records.select("partition_no", "msg_offset"), ["partition_no"], ["msg_offset"],
                          ["partition_no", "msg_offset", "n"], "partition_no int, msg_offset long, n long")


def streaming_word_count(lines: DataFrame) -> DataFrame:
    _stateful(lines)
    toks = lines.select("line_id", F.posexplode(java_split("line", " ")).alias("pos", "word"))
    # Many small groups: the row-based fold has less per-group overhead here.
    return p.fold_stream(toks, ["word"], ["line_id", "pos"], "n long", (0,), p.word_count_step(),
                         "line_id long, pos int, word string, cnt long")


def temp_jump_alert(metrics: DataFrame, threshold: float = 10.0) -> DataFrame:
    _stateful(metrics)
    rows = metrics.filter(F.col("metric_value").isNotNull()).select("seq", "host_id", "metric_value")
    return p.fold_stream(rows, ["host_id"], ["seq"], "prev double", (None,), p.jump_step(threshold),
                         "seq long, host string, previous double, current double")


def sensor_running_reduce(readings: DataFrame) -> DataFrame:
    _stateful(readings)
    rows = readings.filter(F.col("timestamp").isNotNull() & F.col("temperature").isNotNull())
    return p.fold_stream(rows.select("seq", "id", "timestamp", "temperature"), ["id"], ["seq"],
                         "ts long, temp double", (None, None), p.running_max_step(),
                         "seq long, id string, timestamp long, temperature double")


def sensor_running_max(readings: DataFrame) -> DataFrame:
    _stateful(readings)
    rows = readings.filter(F.col("temperature").isNotNull())
    return p.fold_stream(rows.select("seq", "id", "timestamp", "temperature"), ["id"], ["seq"],
                         "first_ts long, seen boolean, temp double", (None, None, None),
                         p.running_max_first_step(),
                         "seq long, id string, timestamp long, temperature double")


def count_window_avg(metrics: DataFrame, size: int = 20, slide: int = 3) -> DataFrame:
    _stateful(metrics)
    rows = metrics.filter(F.col("metric_value").isNotNull()).select("seq", "host_id", "metric_value")
    return p.fold_stream(rows, ["host_id"], ["seq"], "n long, recent array<double>", (0, []),
                         p.count_window_step(size, slide),
                         "seq long, host_id long, n_rows int, avg_value double")


def sensor_retract_changelog(readings: DataFrame) -> DataFrame:
    _stateful(readings)
    return p.fold_stream(readings.select("seq", "id", "temperature"), ["id"], ["seq"],
                         "k long, n long, s double", (0, 0, None), p.retract_step(),
                         "id string, step long, is_add boolean, cnt long, avg_temp double")


def keyed_timer_lengths(readings: DataFrame) -> DataFrame:
    """Each reading's id length, whenever it arrives; ``keyed_timers`` has its timer."""
    return readings.select("seq", utf16_length("id").alias("id_length"))


def keyed_timers(readings: DataFrame) -> DataFrame:
    """The timers ``(id, fire_time)`` that readings register one second after their time
    (in epoch milliseconds). A sensor's timers form a set, so readings of the same second
    share one; those already past when they are registered count too."""
    timed = readings.filter("timestamp is not null")
    return timed.select("id", (F.col("timestamp") * 1000 + 1000).alias("fire_time")).dropDuplicates(["id", "fire_time"])


def keyed_collections(metrics: DataFrame) -> DataFrame:
    """Per host and micro-batch: running count, value sum, kinds seen and rows per kind."""
    _stateful(metrics)
    return metrics.select("host_id", "metric_id", "metric_value").groupBy("host_id").transformWithState(
        p.KeyedCollections(),
        "host_id long, n_rows long, value_sum double, metric_ids array<long>, metric_counts map<long,long>",
        "Append", "None")


# --- continuously updated tables (update mode) -------------------------------------------

def sensor_count_avg(readings: DataFrame) -> DataFrame:
    """Per sensor: readings and mean temperature, re-emitted for the sensors a
    micro-batch changed (run in update mode; ``runner.read_latest`` gives the table)."""
    return readings.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp"))


def metric_dedup(records: DataFrame) -> DataFrame:
    """Per distinct payload: its earliest copy and the number of copies so far (run
    in update mode; ``runner.read_latest`` keyed on payload gives the final rows)."""
    recs = records.filter(metric_topic.is_json_object(F.col("payload")))
    first = F.min_by(F.struct("partition_no", "msg_offset"),
                     F.struct("broker_time", "partition_no", "msg_offset"))
    return (recs.groupBy("payload").agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
            .select("f.partition_no", "f.msg_offset", "payload", "copies"))


def metric_topic_to_rollup(records: DataFrame) -> DataFrame:
    """Minute rollup per host and metric from the topic: object payloads only,
    re-sent copies dropped (streaming dedup on the payload text keeps every
    payload seen in state), invalid rows left out. Run in update mode;
    ``runner.read_latest`` on (host_id, metric_id, minute_start) gives the table."""
    from tidewater.functions.time import MINUTE_MS, floor_to
    objects = records.select("payload").filter(metric_topic.is_json_object(F.col("payload")))
    parsed = metric_topic.with_parsed(objects.dropDuplicates(["payload"]), metric_topic.METRIC_FIELDS)
    valid = parsed.filter(F.col("host_id").isNotNull() & F.col("metric_id").isNotNull()
                          & F.col("upload_time").isNotNull() & F.col("metric_value").isNotNull()
                          & ~F.isnan("metric_value"))
    return valid.groupBy("host_id", "metric_id", floor_to("upload_time", MINUTE_MS).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("metric_value").alias("avg_value"),
        F.max("metric_value").alias("max_value"))


def sensor_latest_hash(readings: DataFrame, client_factory, checkpoint: str,
                       hash_name: str = "sensor_temp") -> None:
    """Keep hash ``hash_name`` holding each sensor's latest reading as record text:
    an update-mode aggregate re-emits the sensors a micro-batch changed, and each
    batch sets those fields through the caller's client (a replay sets the same
    values again)."""
    from tidewater.functions.text import record_text
    from tidewater.sinks.stores import write_hash

    latest = readings.groupBy("id").agg(F.max_by(F.struct("timestamp", "temperature"), "seq").alias("r"))
    fields = latest.select(F.lit(hash_name).alias("hash"), F.col("id").alias("field"),
                           record_text("id", "r.timestamp", "r.temperature").alias("value"))
    foreach_batch(fields, lambda batch, _: write_hash(batch, client_factory), checkpoint,
                  output_mode="update")


def sensor_search_docs(readings: DataFrame, client_factory, checkpoint: str, index: str = "sensor",
                       doc_type: str = "readingdata") -> None:
    """Index one document per arriving reading in bulk, keyed by the reading's seq,
    so a replayed micro-batch overwrites its documents instead of adding copies."""
    from tidewater.functions.text import java_double_text
    from tidewater.sinks.stores import index_documents

    docs = (readings.filter(F.col("timestamp").isNotNull() & F.col("temperature").isNotNull())
            .select(F.col("seq").cast("string").alias("doc_id"), "id",
                    java_double_text("temperature").alias("temp"),
                    F.col("timestamp").cast("string").alias("ts")))
    foreach_batch(docs, lambda batch, _: index_documents(batch, client_factory, index, doc_type), checkpoint)


def relay_messages(records: DataFrame, out: str, checkpoint: str) -> None:
    """Publish each object payload as a compact seven-field JSON message, one per
    line, to message files under ``out`` (a topic stand-in; ``sinks.topic``
    sends to Kafka), each micro-batch committed once."""
    from tidewater.streaming.runner import write_files

    rows = metric_topic.parse_table_rows(records, keep=())
    write_files(rows.select(metric_topic.relay_value().alias("value")), out, checkpoint, fmt="text")


def route_files(readings: DataFrame, out: str, checkpoint: str) -> None:
    """Write every reading to the folder of its own sensor id, exactly once."""
    from tidewater.sinks.files import folder_name
    from tidewater.streaming.runner import write_files

    routed = routing.route_by(readings, "id").withColumn("route", folder_name(F.col("route")))
    write_files(routed, out, checkpoint, partition_by=["route"])


# --- windows and SQL on streams ------------------------------------------------------
# The caller states how late rows may be; ``event_time.Arrivals`` also keeps those that are later.

def metric_window_stream(metrics: DataFrame, delay: str, size_ms: int = 1000) -> DataFrame:
    """Per host and window: count and sum, appended once the watermark closes the window."""
    timed = with_watermark(metrics, "upload_time", delay)
    out = tumbling(timed, ["host_id"], "upload_time", size_ms,
                   {"cnt": F.count(F.lit(1)), "sum_value": F.sum("metric_value")})
    return out.select("host_id", "window_start", "window_end", "cnt", "sum_value")


def windowed(metrics: DataFrame, size_ms: int, aggs: dict, delay: str, keys=("host_id",)) -> DataFrame:
    """Any tumbling-window aggregate per key, appended once the watermark closes
    the window (for example counts, sums with the first row's fields, or
    sum/min/max/count for integer statistics)."""
    timed = with_watermark(metrics, "upload_time", delay)
    return tumbling(timed, list(keys), "upload_time", size_ms, aggs)


STREAM_SECOND_SUMMARY_SQL = """
SELECT host_id, unix_millis(window.end) AS window_end, count(*) AS cnt,
       sum(metric_value) AS sum_value
FROM Metric
GROUP BY host_id, window(event_time, '1 second')
"""


def tumble_summary_sql(spark: SparkSession, metrics: DataFrame, delay: str) -> DataFrame:
    """The one-second host summary written as SQL over the stream registered as
    view ``Metric`` (with its event time and watermark); append mode emits each
    window once it closes."""
    with_watermark(metrics, "upload_time", delay).createOrReplaceTempView("Metric")
    return spark.sql(STREAM_SECOND_SUMMARY_SQL)


def window_early_results(metrics: DataFrame, delay: str, size_ms: int = 15_000) -> DataFrame:
    """Window sums for update-mode output: each trigger re-emits the windows that
    changed, including ones the watermark has not closed yet (early results)."""
    timed = with_watermark(metrics, "upload_time", delay)
    return tumbling(timed, ["host_id"], "upload_time", size_ms,
                    {"cnt": F.count(F.lit(1)), "sum_value": F.sum("metric_value")})


def metric_sql_projection(spark: SparkSession, metrics: DataFrame) -> DataFrame:
    """Register the stream as view ``Metric`` and project ids with SQL."""
    metrics.createOrReplaceTempView("Metric")
    return spark.sql("SELECT seq, host_id, endpoint_id, metric_id FROM Metric")


def sensor6_csv_stream(spark: SparkSession, readings: DataFrame, out: str, checkpoint: str) -> None:
    """Select sensor_6 readings with SQL on the stream, check the declared sink
    schema, and append them to a headerless CSV folder exactly once."""
    from tidewater.plans.sensors import SENSOR6_SINK_SCHEMA, SENSOR6_SQL
    from tidewater.sinks.files import check_schema
    from tidewater.streaming.runner import write_files

    readings.createOrReplaceTempView("sensor")
    selected = spark.sql(SENSOR6_SQL)
    check_schema(selected, SENSOR6_SINK_SCHEMA)
    write_files(selected, out, checkpoint, fmt="csv", options={"header": "false"})


def proctime_column(metrics: DataFrame) -> DataFrame:
    """Add the processing time (constant within a micro-batch)."""
    return metrics.withColumn("proctime", F.current_timestamp())


# --- ingest pipelines -----------------------------------------------------------------

def read_gateway_files_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None
                              ) -> DataFrame:
    """Gateway CSV files under ``root`` as a stream of numbered lines.

    ``file_name`` is the path relative to ``root``; each file is read whole, so
    line numbers are exact.
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = (reader.load(root)
           .select(F.col("_metadata.file_path").alias("path"), "value"))
    return number_lines(raw, root)


def ingest_sensor_files(spark: SparkSession, root: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """``ingest_sensor_lines`` over gateway files; new files are picked up on resuming."""
    ingest_sensor_lines(read_gateway_files_stream(spark, root, max_files_per_trigger), out, checkpoint)


def ingest_sensor_lines(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Resumable ingest: typed readings to ``out/readings``, rejects to
    ``out/quarantine``; each micro-batch is parsed and committed once to both."""
    good_sink = batch_folder_sink(f"{out}/readings")
    bad_sink = batch_folder_sink(f"{out}/quarantine")

    def commit(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        try:
            good_sink(good_readings(parsed), batch_id)
            bad_sink(quarantined(parsed), batch_id)
        finally:
            parsed.unpersist()

    foreach_batch(lines, commit, checkpoint)


def trace_arrivals(metrics: DataFrame, out: str, checkpoint: str, time_col: str = "upload_time",
                   order_col: str = "seq") -> None:
    """Attach to every arriving row ``prior_max``, the largest ``time_col`` among
    all rows before it in ``order_col`` order, and append the rows to
    ``out/rows``.

    Earlier micro-batches are summarised by their maxima (``out/maxima``, one
    row per batch); rows earlier in the same batch by a prefix maximum. With
    batches arriving in order, the result equals the batch computation whatever
    the cuts. Late-row labels, allowed-lateness sums and watermark traces are
    then plain queries over ``out/rows`` (see ``plans.metrics``).
    """
    from tidewater.operators.lateness import with_prior_max

    spark = metrics.sparkSession
    rows_sink = batch_folder_sink(f"{out}/rows")
    maxima_sink = batch_folder_sink(f"{out}/maxima")

    def commit(batch: DataFrame, batch_id: int) -> None:
        earlier = None
        if path_exists(spark, f"{out}/maxima"):
            earlier = (spark.read.parquet(f"{out}/maxima").filter(F.col("batch_id") < batch_id)
                       .agg(F.max("batch_max")).first()[0])
        batch = batch.persist()
        try:
            traced = with_prior_max(batch, time_col, order_col)
            traced = traced.withColumn("prior_max", F.greatest(F.col("prior_max"),
                                                               F.lit(earlier).cast("long")))
            rows_sink(traced, batch_id)
            maxima_sink(batch.agg(F.max(time_col).alias("batch_max")), batch_id)
        finally:
            batch.unpersist()

    foreach_batch(metrics, commit, checkpoint)


def ingest_metric_topic(records: DataFrame, out: str, checkpoint: str) -> None:
    """Topic records to ``out/raw`` (unchanged), ``out/metrics`` (typed) and
    ``out/quarantine`` (not JSON objects), each micro-batch committed once."""
    sinks = {name: batch_folder_sink(f"{out}/{name}") for name in ("raw", "metrics", "quarantine")}

    def commit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            sinks["raw"](batch.select(*metric_topic.RAW_COLUMNS), batch_id)
            good, bad = metric_topic.parse_metrics(batch)
            sinks["metrics"](good, batch_id)
            sinks["quarantine"](bad, batch_id)
        finally:
            batch.unpersist()

    foreach_batch(records, commit, checkpoint)


def split_to_sinks(readings: DataFrame, out: str, checkpoint: str, router=routing.side_output_low,
                   route_col: str = "output", labels: tuple[str, ...] = ("main", "low-temp")) -> None:
    """Read readings once per micro-batch, label them with ``router`` and write
    each label to its own folder under ``out`` (for example the main and low-temp
    outputs, or with ``routing.split_high_low`` the high and low streams)."""
    sinks = {name: batch_folder_sink(f"{out}/{name}") for name in labels}

    def commit(batch: DataFrame, batch_id: int) -> None:
        routed = router(batch).persist()
        try:
            for name, sink in sinks.items():
                sink(routed.filter(F.col(route_col) == name).drop(route_col), batch_id)
        finally:
            routed.unpersist()

    foreach_batch(readings, commit, checkpoint)


