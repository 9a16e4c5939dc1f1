"""Golden cases: the six sample readings and boundary cases of each rule."""

from __future__ import annotations

import json

import pytest

from tests.tables import SIX_READINGS, metric_rows, write_tables
from tidewater.plans import metrics, sensors


@pytest.fixture(scope="module")
def six(spark):
    return write_tables(spark, {"sensor_readings": SIX_READINGS})


def _by_seq(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]


def test_routes(spark, six):
    assert _by_seq(sensors.high_low_split(spark, six), "seq", "route") == [
        (1, "high"), (2, "low"), (3, "low"), (4, "high"), (5, "high"), (6, "high")]
    assert [r[0] for r in sensors.warning_connect(spark, six).orderBy("seq").select("status").collect()] == [
        "high temp warning", "normal", "normal", "high temp warning", "high temp warning",
        "high temp warning"]


def test_count_avg_and_latest(spark, six):
    got = {r["id"]: (r["cnt"], round(r["avg_temp"], 6)) for r in sensors.sensor_count_avg(spark, six).collect()}
    assert got == {"sensor_1": (2, 36.3), "sensor_6": (1, 15.7), "sensor_7": (1, 6.7), "sensor_10": (2, 39.1)}
    latest = {r["id"]: r["temp"] for r in sensors.sensor_latest_upsert(spark, six).collect()}
    assert latest == {"sensor_1": 36.8, "sensor_6": 15.7, "sensor_7": 6.7, "sensor_10": 40.1}
    text = {r["field"]: r["value"] for r in sensors.sensor_latest_hash(spark, six).collect()}
    assert text["sensor_1"] == "SensorReading{id='sensor_1', timestamp=1547718234, temperature=36.8}"


def test_retract_changelog_counts(spark, six):
    rows = sensors.sensor_retract_changelog(spark, six).collect()
    assert sum(r["is_add"] for r in rows) == 6 and sum(not r["is_add"] for r in rows) == 2


def test_hash_split_and_docs(spark, six):
    assert _by_seq(sensors.sensor_hash_code(spark, six), "hash_code") == [
        (-772373508,), (-772373443,), (-772373430,), (1826225652,), (-772373508,), (1826225652,)]
    assert _by_seq(sensors.sensor_split_id_lateral(spark, six), "word", "length") == [
        ("sensor", 1), ("sensor", 6), ("sensor", 7), ("sensor", 10), ("sensor", 1), ("sensor", 10)]
    first = sensors.sensor_search_docs(spark, six).orderBy("doc_id").first()
    assert {"id": first["id"], "temp": first["temp"], "ts": first["ts"]} == json.loads(
        '{"id":"sensor_1","temp":"35.8","ts":"1547718199"}')


def test_running_reduce_keeps_independent_maxima(spark):
    d = write_tables(spark, {"sensor_readings": [(1, "s", 1, 40.0), (2, "s", 2, 10.0)]})
    assert _by_seq(sensors.sensor_running_reduce(spark, d), "timestamp", "temperature") == [
        (1, 40.0), (2, 40.0)]
    assert _by_seq(sensors.sensor_running_max(spark, d), "timestamp", "temperature") == [
        (1, 40.0), (1, 40.0)]


def test_upsert_last_arrival_wins(spark):
    d = write_tables(spark, {"sensor_readings": [(1, "s", 9, 1.0), (2, "s", 2, 5.0)]})
    assert [r["temp"] for r in sensors.sensor_latest_upsert(spark, d).collect()] == [5.0]


def test_over_rows_and_count_window(spark):
    d = write_tables(spark, {"host_metrics": metric_rows([1.0, 2.0, 4.0, 8.0])})
    assert _by_seq(metrics.over_rows_summary(spark, d), "cnt", "sum_value") == [
        (1, 1.0), (2, 3.0), (3, 7.0), (3, 14.0)]
    d = write_tables(spark, {"host_metrics": metric_rows([float(v) for v in range(1, 25)])})
    assert [r[0] for r in metrics.count_window_avg(spark, d).orderBy("seq").select("avg_value").collect()] == [
        2, 3.5, 5, 6.5, 8, 9.5, 11.5, 14.5]


def test_window_stats_integer_average(spark):
    d = write_tables(spark, {"host_metrics": metric_rows([-3.0, -4.0])})
    r = metrics.window_stats(spark, d).first()
    assert (r["sum"], r["min"], r["max"], r["avg"]) == (-7, -4, -3, -3)


def test_jump_alert(spark):
    d = write_tables(spark, {"host_metrics": metric_rows([10.0, 20.0, 29.5, 5.0, float("nan"), 50.0])})
    assert _by_seq(metrics.temp_jump_alert(spark, d), "host", "previous", "current") == [
        ("7", 10.0, 20.0), ("7", 29.5, 5.0)]


def _alerts(spark, rows, **kw):
    d = write_tables(spark, {"sensor_readings": [(i + 1, "s", t, v) for i, (t, v) in enumerate(rows)]})
    return sorted(r["alert_time"] for r in sensors.rising_temp_alert(spark, d, **kw).collect())


def test_rising_alert_cases(spark):
    rows = [(0, 1.0), (4, 2.0), (8, 1.0), (9, 3.0), (12, 3.0), (25, 4.0)]
    assert _alerts(spark, rows) == [19, 35]
    assert _alerts(spark, [(0, 5.0), (10, 4.0)]) == []
    assert _alerts(spark, [(100, 1.0)]) == [110]


def test_word_counts_of_the_sample_lines(spark):
    from tests.tables import HELLO_LINES
    from tidewater.plans import text
    d = write_tables(spark, {"text_lines": [(i + 1, "hello.txt", line) for i, line in enumerate(HELLO_LINES)]})
    counts = {r["word"]: r["cnt"] for r in text.batch_word_count(spark, d).collect()}
    assert counts == {"hello": 6, "world": 1, "flink": 1, "spark": 1, "scala": 1, "redis": 1, "kafka": 1}
    running = text.streaming_word_count(spark, d).orderBy("line_id", "pos").collect()
    assert len(running) == 12
    assert [r["cnt"] for r in running if r["word"] == "hello"] == [1, 2, 3, 4, 5, 6]


def test_sample_lines_as_csv(spark, six):
    from tidewater.plans import ingest
    lines = [(f"readings/2019-01-17/batch-0.csv", i + 1, f"{sid},{ts},{t}")
             for i, (_, sid, ts, t) in enumerate(SIX_READINGS)]
    d = write_tables(spark, {"sensor_lines": lines})
    assert [len(r["line"]) for r in sorted(ingest.prefix_filter(spark, d, "").collect(), key=lambda r: r["line_no"])] == [
        24, 24, 23, 25, 24, 25]
    assert ingest.comma_field_split(spark, d).count() == 18
    assert sorted(r["line_no"] for r in ingest.prefix_filter(spark, d).collect()) == [1, 4, 5, 6]
    readings = ingest.sensor_csv_ingest(spark, d).orderBy("line_no").collect()
    assert [(r["id"], r["timestamp"], r["temperature"]) for r in readings] == [(s, ts, t) for _, s, ts, t in SIX_READINGS]


def test_sensor6_selection(spark, six):
    assert [(r["id"], r["temp"]) for r in sensors.sensor6_csv_sink(spark, six).collect()] == [("sensor_6", 15.7)]


def test_routing_boundaries(spark):
    rows = [(1, "s", 1, 30.0), (2, "s", 2, float("nan")), (3, "s", 3, None), (4, "s", 4, 30.01), (5, "s", 5, 29.99)]
    d = write_tables(spark, {"sensor_readings": rows})
    assert _by_seq(sensors.high_low_split(spark, d), "seq", "route") == [
        (1, "low"), (2, "low"), (4, "high"), (5, "low")]
    assert _by_seq(sensors.low_temp_side_output(spark, d), "seq", "output") == [
        (1, "main"), (2, "main"), (4, "main"), (5, "low-temp")]
    assert _by_seq(sensors.warning_connect(spark, d), "seq", "status") == [
        (1, "normal"), (2, "normal"), (4, "high temp warning"), (5, "normal")]
