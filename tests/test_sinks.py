"""Sinks: declared-schema CSV, day partitions, routes, JDBC, hash, search, topic files."""

from __future__ import annotations

import glob
import json
import time
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tests.test_streaming import _same
from tidewater.sinks import files, jdbc, stores, topic as topic_sink
from tidewater.plans import metrics, sensors, topic


def test_csv_sink_checks_schema_and_round_trips(spark, sf001):
    out = tempfile.mkdtemp(prefix="tidewater-csv-") + "/t"
    rows = sensors.sensor6_csv_sink(spark, sf001)
    files.write_csv_table(rows, out, sensors.SENSOR6_SINK_SCHEMA)
    _same(files.read_csv_table(spark, out, sensors.SENSOR6_SINK_SCHEMA), rows)
    with pytest.raises(files.SchemaMismatch):
        files.write_csv_table(rows.withColumn("extra", F.lit(1)), out, sensors.SENSOR6_SINK_SCHEMA)


def test_day_partitions_are_replaced_on_rerun(spark, sf001):
    out = tempfile.mkdtemp(prefix="tidewater-days-") + "/rollup"
    rollup = metrics.host_minute_rollup(spark, sf001)
    files.write_day_partitions(rollup, out, "minute_start")
    first_day = rollup.agg(F.min("minute_start")).first()[0]
    files.write_day_partitions(rollup.filter(F.col("minute_start") < first_day + 86_400_000
                                             - first_day % 86_400_000), out, "minute_start")
    _same(spark.read.parquet(out).drop("day"), rollup)


def test_routes_keep_odd_ids(spark, data_root):
    odd = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="tidewater-routes-") + "/routes"
    routed = sensors.route_by_sensor(spark, odd)
    files.write_routes(routed, out)
    back = files.read_routes(spark, out, "seq long, id string, route string")
    _same(back, routed)
    assert back.filter(F.col("route") != F.col("id")).count() == 0


def _derby():
    return f"jdbc:derby:memory:tw{uuid.uuid4().hex[:8]};create=true", {
        "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_jdbc_append_keeps_every_delivery(spark, sf001):
    url, props = _derby()
    rows = topic.metric_db_append(spark, sf001)
    ddl = ("CREATE TABLE t_metric (host_id BIGINT, endpoint_id BIGINT, metric_id BIGINT, "
           "metric_value DOUBLE, collect_time BIGINT, agent CLOB, aggregate BOOLEAN)")
    jdbc.append(rows, url, "t_metric", props, create_ddl=ddl)
    _same(spark.read.jdbc(url, "t_metric", properties=props).toDF(*rows.columns), rows)


def test_jdbc_upsert_last_arrival_wins_and_replay_is_idempotent(spark, sf001):
    url, props = _derby()
    jdbc.execute(spark, url, props, "CREATE TABLE sensor_temp (id VARCHAR(512) PRIMARY KEY, temp DOUBLE, seq BIGINT)")
    # Derby cannot store NaN and compares text with trailing spaces padded, so readings
    # with a NaN temperature or an id ending in a space stay out of this check.
    readings = (spark.read.parquet(f"{sf001}/sensor_readings.parquet")
                .filter(F.col("temperature").isNotNull() & ~F.isnan("temperature")
                        & ~F.col("id").endswith(" "))
                .select("seq", "id", F.col("temperature").alias("temp")))
    staging_props = {**props, "createTableColumnTypes": "id VARCHAR(512)"}
    half = readings.filter(F.col("seq") % 2 == 0)
    jdbc.upsert(half, url, "sensor_temp", ["id"], ["temp"], "seq", staging_props)
    jdbc.upsert(readings, url, "sensor_temp", ["id"], ["temp"], "seq", staging_props)
    older = readings.filter(F.col("seq") < readings.agg(F.avg("seq")).first()[0])
    jdbc.upsert(older, url, "sensor_temp", ["id"], ["temp"], "seq", staging_props)  # a replay changes nothing
    expected = readings.groupBy("id").agg(F.max_by("temp", "seq").alias("temp"))
    _same(spark.read.jdbc(url, "sensor_temp", properties=props).toDF("id", "temp", "seq").drop("seq"), expected)


class _RecordingClient:
    """Stands in for a store client: appends every call to a file in a folder."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
        self.fh = open(self.path, "a", encoding="utf-8")

    def hset_many(self, name, mapping):
        self.fh.write(json.dumps({"hash": name, "mapping": mapping, "at": time.time_ns()}) + "\n")

    def bulk(self, actions):
        for action, doc in actions:
            self.fh.write(json.dumps({"action": action, "doc": doc}) + "\n")

    def close(self):
        self.fh.close()


def _calls(folder):
    for path in sorted(glob.glob(f"{folder}/*.jsonl")):
        with open(path, encoding="utf-8") as fh:
            yield from (json.loads(line) for line in fh)


def test_hash_sink_sets_one_field_per_sensor(spark, sf001):
    folder = tempfile.mkdtemp(prefix="tidewater-hash-")
    rows = sensors.sensor_latest_hash(spark, sf001)
    for _ in range(2):
        stores.write_hash(rows, lambda: _RecordingClient(folder))
    state = {}
    for call in _calls(folder):
        state.setdefault(call["hash"], {}).update(call["mapping"])
    assert state == {"sensor_temp": {r["field"]: r["value"] for r in rows.collect()}}


def test_search_sink_sends_string_documents_with_ids(spark, sf001):
    folder = tempfile.mkdtemp(prefix="tidewater-search-")
    docs = sensors.sensor_search_docs(spark, sf001)
    stores.index_documents(docs, lambda: _RecordingClient(folder), index="sensor", doc_type="readingdata")
    calls = list(_calls(folder))
    assert len(calls) == docs.count()
    assert {c["action"]["index"]["_id"] for c in calls} == {r["doc_id"] for r in docs.collect()}
    assert all(c["action"]["index"]["_index"] == "sensor" and set(c["doc"]) == {"id", "temp", "ts"}
               and all(isinstance(v, str) for v in c["doc"].values()) for c in calls)


def test_relayed_messages_have_the_seven_fields(spark, sf001):
    out = tempfile.mkdtemp(prefix="tidewater-topic-") + "/messages"
    relay = topic.metric_topic_relay(spark, sf001)
    topic_sink.write_message_files(relay, out)
    lines = [r[0] for r in spark.read.text(out).collect()]
    assert len(lines) == relay.count()
    keys = {"host_id", "endpoint_id", "metric_id", "metric_value", "collect_time", "agent", "aggregate"}
    rows = {r["value"]: r for r in relay.collect()}
    for line in lines:
        msg = json.loads(line)
        assert set(msg) == keys
        r = rows[line]
        assert all(msg[k] == r[k] or (isinstance(r[k], float) and abs(msg[k] - r[k]) < 1e-9) for k in keys)


def test_jdbc_stream_append_survives_restart_and_replay(spark, sf001):
    from tests.streams import split_table
    from tidewater.sources.metric_topic import parse_table_rows
    from tidewater.sources.tables import read_table_stream
    from tidewater.streaming.runner import foreach_batch
    url, props = _derby()
    ddl = ("CREATE TABLE t_metric (host_id BIGINT, endpoint_id BIGINT, metric_id BIGINT, "
           "metric_value DOUBLE, collect_time BIGINT, agent CLOB, aggregate BOOLEAN)")
    sink = jdbc.append_batches(url, "t_metric", "topic", props, create_ddl=ddl)
    root = split_table(sf001, "metric_messages", "msg_offset", 4, last=2)
    ckpt = tempfile.mkdtemp(prefix="tidewater-ck-")
    rows = lambda: parse_table_rows(read_table_stream(spark, root, "metric_messages", 1), keep=())
    foreach_batch(rows(), sink, ckpt)
    split_table(sf001, "metric_messages", "msg_offset", 4, root=root, first=2)
    foreach_batch(rows(), sink, ckpt)
    # A replay of an already committed batch id changes nothing.
    sink(topic.metric_db_append(spark, sf001).limit(5), 0)
    got = spark.read.jdbc(url, "t_metric", properties=props)
    _same(got.toDF(*topic.metric_db_append(spark, sf001).columns), topic.metric_db_append(spark, sf001))


def test_console_prints_labelled_record_text(spark, capsys):
    from tests.tables import SIX_READINGS
    from tidewater.functions.text import record_text
    from tidewater.sinks.console import print_rows
    df = spark.createDataFrame([r[1:] for r in SIX_READINGS[:1]], "id string, timestamp long, temperature double")
    print_rows(df, record_text(), label="reduce")
    assert "reduce> SensorReading{id='sensor_1', timestamp=1547718199, temperature=35.8}" in capsys.readouterr().out


def test_hash_from_a_stream_ends_like_the_batch(spark, sf001):
    from tests.streams import split_table
    from tidewater.sources.tables import read_table_stream
    from tidewater.streaming import jobs
    folder = tempfile.mkdtemp(prefix="tidewater-hash-stream-")
    root = split_table(sf001, "sensor_readings", "seq", 3)
    jobs.sensor_latest_hash(read_table_stream(spark, root, "sensor_readings", 1),
                            lambda: _RecordingClient(folder), tempfile.mkdtemp(prefix="tidewater-ck-"))
    state = {}
    for call in sorted(_calls(folder), key=lambda c: c["at"]):
        state.setdefault(call["hash"], {}).update(call["mapping"])
    assert state == {"sensor_temp": {r["field"]: r["value"] for r in sensors.sensor_latest_hash(spark, sf001).collect()}}


def test_search_documents_from_a_stream(spark, sf001):
    from tests.streams import split_table
    from tidewater.sources.tables import read_table_stream
    from tidewater.streaming import jobs
    folder = tempfile.mkdtemp(prefix="tidewater-search-stream-")
    root = split_table(sf001, "sensor_readings", "seq", 3)
    jobs.sensor_search_docs(read_table_stream(spark, root, "sensor_readings", 1),
                            lambda: _RecordingClient(folder), tempfile.mkdtemp(prefix="tidewater-ck-"))
    got = {c["action"]["index"]["_id"]: c["doc"] for c in _calls(folder)}
    want = {r["doc_id"]: {"id": r["id"], "temp": r["temp"], "ts": r["ts"]}
            for r in sensors.sensor_search_docs(spark, sf001).collect()}
    assert got == want
