"""Streaming forms equal the batch forms, across batch cuts and restarts."""

from __future__ import annotations

import tempfile

from tests.compare import _close, _norm, _sort_key
from tests.streams import split_table, write_gateway_files
from tidewater.plans import ingest, metrics, sensors, text, topic
from tidewater.sources.tables import read_table_stream
from tidewater.streaming import jobs
from tidewater.streaming.runner import write_files


def _same(a, b):
    cols = a.columns
    x = sorted((tuple(_norm(r[c]) for c in cols) for r in a.collect()), key=_sort_key)
    y = sorted((tuple(_norm(r[c]) for c in cols) for r in b.select(*cols).collect()), key=_sort_key)
    assert len(x) == len(y)
    bad = [(g, r) for g, r in zip(x, y) if not all(_close(p, q) for p, q in zip(g, r))]
    assert not bad, bad[:5]


def _run(spark, stream, tmp=None):
    tmp = tmp or tempfile.mkdtemp(prefix="tidewater-out-")
    write_files(stream, f"{tmp}/out", f"{tmp}/ckpt")
    return spark.read.parquet(f"{tmp}/out"), tmp


def test_running_jobs_stream_equals_batch(spark, sf001):
    root = split_table(sf001, "host_metrics", "seq", 3)
    stream = read_table_stream(spark, root, "host_metrics", max_files_per_trigger=1)
    for stream_job, batch_job in [(jobs.host_running_count, metrics.host_running_count),
                                  (jobs.temp_jump_alert, metrics.temp_jump_alert),
                                  (jobs.count_window_avg, metrics.count_window_avg)]:
        got, _ = _run(spark, stream_job(stream))
        _same(got, batch_job(spark, sf001))


def test_sensor_folds_stream_equals_batch(spark, sf001):
    root = split_table(sf001, "sensor_readings", "seq", 3)
    stream = read_table_stream(spark, root, "sensor_readings", max_files_per_trigger=1)
    for stream_job, batch_job in [(jobs.sensor_running_reduce, sensors.sensor_running_reduce),
                                  (jobs.sensor_retract_changelog, sensors.sensor_retract_changelog)]:
        got, _ = _run(spark, stream_job(stream))
        _same(got, batch_job(spark, sf001))


def test_word_count_stream_equals_batch(spark, sf001):
    root = split_table(sf001, "text_lines", "line_id", 4)
    got, _ = _run(spark, jobs.streaming_word_count(read_table_stream(spark, root, "text_lines", 1)))
    _same(got, text.streaming_word_count(spark, sf001))


def test_partition_count_survives_restart(spark, sf001):
    root = split_table(sf001, "metric_messages", "msg_offset", 4, last=2)
    tmp = tempfile.mkdtemp(prefix="tidewater-out-")
    stream = read_table_stream(spark, root, "metric_messages", 1)
    _run(spark, jobs.partition_running_count(stream), tmp)
    split_table(sf001, "metric_messages", "msg_offset", 4, root=root, first=2)
    got, _ = _run(spark, jobs.partition_running_count(read_table_stream(spark, root, "metric_messages", 1)),
                  tmp)
    _same(got, topic.partition_running_count(spark, sf001))


def test_window_stream_drops_late_rows_like_the_watermark(spark):
    import os
    import time

    import pyarrow as pa
    import pyarrow.parquet as pq

    # Five micro-batches of (upload_time ms, value) for one host, made up for the test.
    batches = [[(10000, 1.0), (10999, 2.0)], [(12000, 4.0)], [(10500, 8.0)], [(10600, 16.0)],
               [(15000, 32.0)]]
    root = tempfile.mkdtemp(prefix="tidewater-late-")
    folder = f"{root}/host_metrics.parquet"
    os.makedirs(folder)
    seq = 0
    for i, rows in enumerate(batches):
        cols = {k: [] for k in ("seq", "host_id", "endpoint_id", "metric_id", "metric_value",
                                "collect_time", "agent", "aggregate", "upload_time", "metric_value_str")}
        for t, v in rows:
            seq += 1
            for k, x in zip(cols, (seq, 7, 1, 1, v, 0, "a", "true", t, None)):
                cols[k].append(x)
        types = {"metric_value": pa.float64(), "agent": pa.string(), "aggregate": pa.string(),
                 "metric_value_str": pa.string()}
        table = pa.table({k: pa.array(v, types.get(k, pa.int64())) for k, v in cols.items()})
        path = f"{folder}/b{i}.parquet"
        pq.write_table(table, path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
    stream = read_table_stream(spark, root, "host_metrics", 1)
    got, _ = _run(spark, jobs.metric_window_stream(stream, "300 milliseconds"))
    assert sorted((r["window_end"], r["sum_value"]) for r in got.collect()) == [(11000, 11.0), (13000, 4.0)]


def test_sensor_file_ingest_resumes_without_loss_or_doubles(spark, sf001):
    root = tempfile.mkdtemp(prefix="tidewater-gateway-")
    names = write_gateway_files(sf001, root, files=[])
    half = len(names) // 2
    write_gateway_files(sf001, root, files=names[:half])
    out, ckpt = tempfile.mkdtemp(prefix="tidewater-ingest-"), tempfile.mkdtemp(prefix="tidewater-ck-")
    jobs.ingest_sensor_files(spark, root, out, ckpt, max_files_per_trigger=2)
    write_gateway_files(sf001, root, files=names[half:])
    jobs.ingest_sensor_files(spark, root, out, ckpt, max_files_per_trigger=2)
    _same(spark.read.parquet(f"{out}/readings").drop("batch_id"), ingest.sensor_csv_ingest(spark, sf001))
    _same(spark.read.parquet(f"{out}/quarantine").drop("batch_id"), ingest.sensor_csv_quarantine(spark, sf001))


def test_topic_ingest_stream_equals_batch(spark, sf001):
    root = split_table(sf001, "metric_messages", "broker_time", 3)
    out, ckpt = tempfile.mkdtemp(prefix="tidewater-topic-"), tempfile.mkdtemp(prefix="tidewater-ck-")
    jobs.ingest_metric_topic(read_table_stream(spark, root, "metric_messages", 1), out, ckpt)
    _same(spark.read.parquet(f"{out}/raw").drop("batch_id"), topic.topic_raw_landing(spark, sf001))
    _same(spark.read.parquet(f"{out}/metrics").drop("batch_id"), topic.metric_json_ingest(spark, sf001))
    _same(spark.read.parquet(f"{out}/quarantine").drop("batch_id"), topic.metric_json_quarantine(spark, sf001))


def test_side_output_writes_both_sinks_from_one_read(spark, sf001):
    root = split_table(sf001, "sensor_readings", "seq", 2)
    out, ckpt = tempfile.mkdtemp(prefix="tidewater-side-"), tempfile.mkdtemp(prefix="tidewater-ck-")
    jobs.split_to_sinks(read_table_stream(spark, root, "sensor_readings", 1), out, ckpt)
    batch = sensors.low_temp_side_output(spark, sf001)
    cols = ["seq", "id", "temperature"]
    _same(spark.read.parquet(f"{out}/main").select(*cols), batch.filter("output = 'main'"))
    _same(spark.read.parquet(f"{out}/low-temp").select(*cols), batch.filter("output = 'low-temp'"))


def _run_update(spark, stream, keys):
    from tidewater.streaming.runner import batch_folder_sink, foreach_batch, read_latest
    tmp = tempfile.mkdtemp(prefix="tidewater-upd-")
    foreach_batch(stream, batch_folder_sink(f"{tmp}/out"), f"{tmp}/ckpt", output_mode="update")
    return read_latest(spark, f"{tmp}/out", keys)


def test_updated_sensor_table_ends_equal_to_batch(spark, sf001):
    root = split_table(sf001, "sensor_readings", "seq", 3)
    got = _run_update(spark, jobs.sensor_count_avg(read_table_stream(spark, root, "sensor_readings", 1)), ["id"])
    _same(got.select("id", "cnt", "avg_temp"), sensors.sensor_count_avg(spark, sf001))


def test_dedup_stream_ends_equal_to_whole_input_dedup(spark, sf001):
    root = split_table(sf001, "metric_messages", "broker_time", 3)
    got = _run_update(spark, jobs.metric_dedup(read_table_stream(spark, root, "metric_messages", 1)),
                      ["payload"])
    _same(got.select("partition_no", "msg_offset", "payload", "copies"), topic.metric_dedup_stream(spark, sf001))


def test_sql_projection_on_a_stream(spark, sf001):
    root = split_table(sf001, "host_metrics", "seq", 2)
    got, _ = _run(spark, jobs.metric_sql_projection(spark, read_table_stream(spark, root, "host_metrics", 1)))
    _same(got, metrics.metric_sql_projection(spark, sf001))


def test_lengths_are_given_for_every_reading(spark, sf001):
    root = split_table(sf001, "sensor_readings", "seq", 3)
    got, _ = _run(spark, jobs.keyed_timer_lengths(read_table_stream(spark, root, "sensor_readings", 1)))
    _same(got, sensors.keyed_timer_lengths(spark, sf001))


def test_keyed_collections_final_state_equals_batch(spark, sf001):
    from tidewater.plans import analytics
    from tidewater.streaming.runner import batch_folder_sink, foreach_batch, read_latest
    root = split_table(sf001, "host_metrics", "seq", 3)
    tmp = tempfile.mkdtemp(prefix="tidewater-coll-")
    foreach_batch(jobs.keyed_collections(read_table_stream(spark, root, "host_metrics", 1)),
                  batch_folder_sink(f"{tmp}/out"), f"{tmp}/ckpt")
    got = read_latest(spark, f"{tmp}/out", ["host_id"])
    want = {r["host_id"]: r for r in analytics.keyed_collections(spark, sf001).collect()}
    rows = got.collect()
    assert len(rows) == len(want)
    for r in rows:
        w = want[r["host_id"]]
        assert r["n_rows"] == w["n_rows"] and r["metric_ids"] == w["metric_ids"]
        assert dict(r["metric_counts"]) == dict(w["metric_counts"])
        assert (r["value_sum"] is None and w["value_sum"] is None) or abs(r["value_sum"] - w["value_sum"]) <= 1e-6 * max(1.0, abs(w["value_sum"]))


def _with_closing_row(spark, root, name, row):
    """Add a last file with one far-future row on a reserved key, which moves the
    watermark past every real row so all of them are released."""
    import os
    import time

    import pyarrow as pa
    import pyarrow.parquet as pq

    from tidewater.sources.tables import TABLE_SCHEMAS
    types = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string()}
    fields = [f.strip().split(" ") for f in TABLE_SCHEMAS[name].split(",")]
    table = pa.table({n: pa.array([v], types[t]) for (n, t), v in zip(fields, row)})
    path = f"{root}/{name}.parquet/zz-closing.parquet"
    pq.write_table(table, path)
    stamp = time.time()
    os.utime(path, (stamp, stamp))


def test_topic_rollup_stream_ends_equal_to_batch(spark, sf001):
    root = split_table(sf001, "metric_messages", "broker_time", 3)
    got = _run_update(spark, jobs.metric_topic_to_rollup(read_table_stream(spark, root, "metric_messages", 1)),
                      ["host_id", "metric_id", "minute_start"])
    _same(got.select("host_id", "metric_id", "minute_start", "cnt", "avg_value", "max_value"),
          topic.metric_topic_to_rollup(spark, sf001))


def test_traced_stream_gives_batch_lateness_whatever_the_cuts(spark, sf001):
    from pyspark.sql import functions as F
    for n_files in (2, 5):
        root = split_table(sf001, "host_metrics", "seq", n_files)
        out, ckpt = tempfile.mkdtemp(prefix="tidewater-trace-"), tempfile.mkdtemp(prefix="tidewater-ck-")
        jobs.trace_arrivals(read_table_stream(spark, root, "host_metrics", 1), out, ckpt)
        traced = spark.read.parquet(f"{out}/rows").drop("batch_id")
        _same(metrics.allowed_lateness_from_trace(traced), metrics.allowed_lateness(spark, sf001))
        late = metrics.late_rows_from_trace(traced).filter("is_late").select(
            "seq", "host_id", "upload_time", "window_start")
        _same(late, metrics.late_rows_side(spark, sf001))
        trace = traced.select("seq", F.timestamp_millis("upload_time").alias("event_time"),
                              F.coalesce(F.col("upload_time") <= F.col("prior_max") - 50, F.lit(False)).alias("is_late"))
        _same(trace, metrics.metric_watermark_trace(spark, sf001).drop("watermark"))


def test_window_aggregates_stream_equal_batch_when_nothing_is_late(spark, sf001):
    from pyspark.sql import functions as F
    from tidewater.operators.windows import first_row_fields
    root = split_table(sf001, "host_metrics", "upload_time, seq", 3)
    _with_closing_row(spark, root, "host_metrics", (-1, -1, None, 1, 0.0, None, None, None, 9_000_000_000_000, None))
    stream = lambda: read_table_stream(spark, root, "host_metrics", 1)
    got, _ = _run(spark, jobs.windowed(stream(), 10_000, {"cnt": F.count(F.lit(1))}, "300 milliseconds"))
    _same(got.filter("host_id <> -1"), metrics.tumble_count(spark, sf001))
    rest = ["endpoint_id", "metric_id", "collect_time", "agent", "aggregate", "upload_time", "metric_value_str"]
    got, _ = _run(spark, jobs.windowed(stream(), 15_000, {"metric_value": F.sum("metric_value"),
                                                           "first": first_row_fields(rest)}, "300 milliseconds"))
    got = got.filter("host_id <> -1").select("host_id", "window_start", "metric_value",
                                             *[F.col(f"first.{c}").alias(c) for c in rest])
    _same(got, metrics.tumble_sum_first(spark, sf001))


def test_running_max_stream_equals_batch(spark, sf001):
    root = split_table(sf001, "sensor_readings", "seq", 3)
    got, _ = _run(spark, jobs.sensor_running_max(read_table_stream(spark, root, "sensor_readings", 1)))
    _same(got, sensors.sensor_running_max(spark, sf001))


def _two_runs(spark, sf001, name, order, make_stream_job):
    """Run a stream over the first half of the files, stop, add the rest, resume."""
    root = split_table(sf001, name, order, 4, last=2)
    tmp = tempfile.mkdtemp(prefix="tidewater-restart-")
    _run(spark, make_stream_job(read_table_stream(spark, root, name, 1)), tmp)
    split_table(sf001, name, order, 4, root=root, first=2)
    got, _ = _run(spark, make_stream_job(read_table_stream(spark, root, name, 1)), tmp)
    return got


def test_keyed_state_survives_restart(spark, sf001):
    _same(_two_runs(spark, sf001, "host_metrics", "seq", jobs.host_running_count),
          metrics.host_running_count(spark, sf001))
    _same(_two_runs(spark, sf001, "host_metrics", "seq", jobs.temp_jump_alert),
          metrics.temp_jump_alert(spark, sf001))


def test_topic_ingest_resumes_without_loss_or_doubles(spark, sf001):
    root = split_table(sf001, "metric_messages", "broker_time", 4, last=2)
    out, ckpt = tempfile.mkdtemp(prefix="tidewater-topic-"), tempfile.mkdtemp(prefix="tidewater-ck-")
    jobs.ingest_metric_topic(read_table_stream(spark, root, "metric_messages", 1), out, ckpt)
    split_table(sf001, "metric_messages", "broker_time", 4, root=root, first=2)
    jobs.ingest_metric_topic(read_table_stream(spark, root, "metric_messages", 1), out, ckpt)
    _same(spark.read.parquet(f"{out}/raw").drop("batch_id"), topic.topic_raw_landing(spark, sf001))
    _same(spark.read.parquet(f"{out}/metrics").drop("batch_id"), topic.metric_json_ingest(spark, sf001))


def test_streaming_upsert_ends_with_the_latest_temperatures(spark, sf001):
    import uuid

    from pyspark.sql import functions as F

    from tidewater.sinks import jdbc
    from tidewater.streaming.runner import foreach_batch
    url = f"jdbc:derby:memory:tw{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    jdbc.execute(spark, url, props, "CREATE TABLE sensor_temp (id VARCHAR(512) PRIMARY KEY, temp DOUBLE, seq BIGINT)")
    root = split_table(sf001, "sensor_readings", "seq", 3)
    # Derby cannot store NaN and pads trailing spaces, so those readings stay out of this check.
    keep = lambda df: df.filter(F.col("temperature").isNotNull() & ~F.isnan("temperature")
                                & ~F.col("id").endswith(" ")).select("seq", "id", F.col("temperature").alias("temp"))
    sink = jdbc.upsert_batches(url, "sensor_temp", ["id"], ["temp"], "seq",
                               {**props, "createTableColumnTypes": "id VARCHAR(512)"})
    foreach_batch(keep(read_table_stream(spark, root, "sensor_readings", 1)), sink,
                  tempfile.mkdtemp(prefix="tidewater-ck-"))
    expected = keep(spark.read.parquet(f"{sf001}/sensor_readings.parquet")).groupBy("id").agg(
        F.max_by("temp", "seq").alias("temp"))
    _same(spark.read.jdbc(url, "sensor_temp", properties=props).toDF("id", "temp", "seq").drop("seq"), expected)


def test_sensor6_csv_stream(spark, sf001):
    from tidewater.sinks.files import read_csv_table
    root = split_table(sf001, "sensor_readings", "seq", 2)
    out, ckpt = tempfile.mkdtemp(prefix="tidewater-csv-") + "/t", tempfile.mkdtemp(prefix="tidewater-ck-")
    jobs.sensor6_csv_stream(spark, read_table_stream(spark, root, "sensor_readings", 1), out, ckpt)
    _same(read_csv_table(spark, out, sensors.SENSOR6_SINK_SCHEMA), sensors.sensor6_csv_sink(spark, sf001))


def test_sql_window_summary_on_a_stream(spark, sf001):
    root = split_table(sf001, "host_metrics", "upload_time, seq", 3)
    _with_closing_row(spark, root, "host_metrics", (-1, -1, None, 1, 0.0, None, None, None, 9_000_000_000_000, None))
    got, _ = _run(spark, jobs.tumble_summary_sql(spark, read_table_stream(spark, root, "host_metrics", 1), "300 milliseconds"))
    _same(got.filter("host_id <> -1"), metrics.tumble_summary(spark, sf001))


def test_relay_and_route_streams(spark, sf001):
    from tidewater.sinks.files import read_routes
    root = split_table(sf001, "metric_messages", "msg_offset", 2)
    out = tempfile.mkdtemp(prefix="tidewater-relay-") + "/messages"
    jobs.relay_messages(read_table_stream(spark, root, "metric_messages", 1), out,
                        tempfile.mkdtemp(prefix="tidewater-ck-"))
    lines = sorted(r[0] for r in spark.read.text(out).collect())
    assert lines == sorted(r["value"] for r in topic.metric_topic_relay(spark, sf001).collect())
    root = split_table(sf001, "sensor_readings", "seq", 2)
    routes = tempfile.mkdtemp(prefix="tidewater-routes-") + "/routes"
    jobs.route_files(read_table_stream(spark, root, "sensor_readings", 1), routes,
                     tempfile.mkdtemp(prefix="tidewater-ck-"))
    back = read_routes(spark, routes, "seq long, id string, timestamp long, temperature double, route string")
    _same(back.select("seq", "id", "route"), sensors.route_by_sensor(spark, sf001))


def test_high_and_low_streams_from_one_read(spark, sf001):
    from tidewater.operators import routing
    root = split_table(sf001, "sensor_readings", "seq", 2)
    out, ckpt = tempfile.mkdtemp(prefix="tidewater-hl-"), tempfile.mkdtemp(prefix="tidewater-ck-")
    jobs.split_to_sinks(read_table_stream(spark, root, "sensor_readings", 1), out, ckpt,
                        router=routing.split_high_low, route_col="route", labels=("high", "low"))
    batch = sensors.high_low_split(spark, sf001)
    cols = ["seq", "id", "temperature"]
    _same(spark.read.parquet(f"{out}/high").select(*cols), batch.filter("route = 'high'").select(*cols))
    _same(spark.read.parquet(f"{out}/low").select(*cols), batch.filter("route = 'low'").select(*cols))


def test_early_results_grow_while_the_stream_runs(spark, tmp_path):
    from tidewater.sources.tables import TABLE_SCHEMAS, read_table_stream
    from tidewater.streaming import jobs
    from tidewater.streaming.runner import batch_folder_sink, foreach_batch

    def land(value):  # made-up samples of one host within one window
        row = (1, 5, 1, 1, value, 1_000, "a", "true", 1_000_000, str(value))
        (spark.createDataFrame([row], TABLE_SCHEMAS["host_metrics"]).coalesce(1)
         .write.mode("append").parquet(str(tmp_path / "host_metrics.parquet")))

    out = str(tmp_path / "out")
    land(2.0)
    query = foreach_batch(
        jobs.window_early_results(read_table_stream(spark, str(tmp_path), "host_metrics"), "50 milliseconds"),
        batch_folder_sink(out), str(tmp_path / "ckpt"), output_mode="update", trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        land(3.0)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    rows = spark.read.parquet(out).orderBy("batch_id").collect()
    sums = [next(v for k, v in r.asDict().items() if "sum" in k) for r in rows]
    assert sums == [2.0, 5.0]
