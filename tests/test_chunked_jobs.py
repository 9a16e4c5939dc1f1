"""Ordered jobs give the same rows when the order range is cut into many chunks.

Small chunks force the hot keys (host 7, sensor_1, the word hello) to be split
over many window partitions, which is the path large inputs take.
"""

from __future__ import annotations

import math
import random
import tempfile

import duckdb
import pytest

from tests.compare import assert_same_rows
from tidewater.operators.alerts import rising_alerts, rising_pieces
from tidewater.operators.sequence import Chunking
from tidewater.plans import diagnosis, metrics, sensor_history, sensors, text, thresholds, topic

SMALL = Chunking(rows_per_chunk=500)

CASES = [
    (metrics.host_running_count, metrics.HOST_ROW_NUMBERS_SQL),
    (metrics.over_rows_summary, metrics.HOST_LAST_THREE_ROWS_SQL),
    (metrics.count_window_avg, metrics.HOST_SLIDING_COUNT_WINDOW_MEANS_SQL),
    (metrics.temp_jump_alert, metrics.HOST_VALUE_JUMPS_SQL),
    (metrics.host_silence_gaps, metrics.HOST_SILENCE_GAPS_SQL),
    (metrics.metric_watermark_trace, metrics.ARRIVAL_WATERMARK_TRACE_SQL),
    (metrics.late_arrival_report, metrics.HOST_HOURLY_LATENESS_SQL),
    (metrics.allowed_lateness, metrics.HOST_WINDOW_SUMS_WITH_LATENESS_SQL),
    (metrics.late_rows_side, metrics.HOST_LATE_ROWS_SQL),
    (sensors.sensor_running_reduce, sensors.SENSOR_RUNNING_MAXIMA_SQL),
    (sensors.sensor_running_max, sensors.SENSOR_RUNNING_MAX_FIRST_TIMESTAMP_SQL),
    (sensors.sensor_retract_changelog, sensors.SENSOR_RETRACT_CHANGELOG_SQL),
    (topic.partition_running_count, topic.PARTITION_RUNNING_COUNTS_SQL),
    (text.streaming_word_count, text.RUNNING_WORD_COUNTS_SQL),
    (sensor_history.sensor_hourly_levels, sensor_history.SENSOR_HOURS_BY_HELD_TIME_SQL),
    (sensor_history.kiln_firings, sensor_history.FIRINGS_BETWEEN_SILENCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chunked_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir, chunking=SMALL), data_dir, sql)


@pytest.mark.parametrize("job,sql", [(thresholds.breach_incidents, thresholds.INCIDENTS_WITH_OWNERS_SQL),
                                     (diagnosis.breach_precursors, diagnosis.ONSETS_AROUND_OTHER_ONSETS_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_breaches_run_across_chunks(spark, data_root, folder, job, sql):
    # Some eighty rows are the most that one metric of a host has here.
    got = job(spark, f"{data_root}/{folder}", chunking=Chunking(rows_per_chunk=15))
    assert_same_rows(got, f"{data_root}/{folder}", sql)


def _brute_force_alerts(data_dir, interval=10, cancel_on_fall=True, table="sensor_readings"):
    rows = duckdb.sql(f"""
        SELECT id, timestamp, temperature FROM read_parquet('{data_dir}/{table}.parquet')
        WHERE timestamp IS NOT NULL AND temperature IS NOT NULL
        ORDER BY id, timestamp, seq""").fetchall()
    out, key, last, deadline = [], None, None, None
    for k, t, v in rows:
        if math.isnan(v):
            continue
        if k != key:
            if deadline is not None:
                out.append((key, deadline))
            key, last, deadline = k, -math.inf, None
        if deadline is not None and deadline < t:
            out.append((k, deadline))
            deadline = None
        if v > last and deadline is None:
            deadline = t + interval
        elif v < last and cancel_on_fall:
            deadline = None
        last = v
    if deadline is not None:
        out.append((key, deadline))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rising_alert_matches_sequential_fold(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = sorted((r["id"], r["alert_time"]) for r in
                 sensors.rising_temp_alert(spark, d, chunking=SMALL).collect())
    assert got == _brute_force_alerts(d)


def test_rising_alert_long_interval(spark, sf001):
    got = sorted((r["id"], r["alert_time"]) for r in
                 sensors.rising_temp_alert(spark, sf001, interval_s=3600).collect())
    assert got == _brute_force_alerts(sf001, interval=3600)


@pytest.mark.parametrize("interval,cancel_on_fall", [(10, True), (10, False), (1, True), (900, True)])
def test_one_long_rise_is_folded_in_parts(spark, sf001, interval, cancel_on_fall):
    # kiln_1 climbs for hours without a fall, so nothing but its deadlines cuts it.
    readings = spark.read.parquet(f"{sf001}/kiln_readings.parquet")
    args = "id", "timestamp", "temperature", interval
    got = sorted(tuple(r) for r in rising_alerts(
        readings, *args, cancel_on_fall=cancel_on_fall, chunking=SMALL).collect())
    assert got == _brute_force_alerts(sf001, interval, cancel_on_fall, "kiln_readings")
    sizes = rising_pieces(readings, *args, cancel_on_fall=cancel_on_fall, chunking=SMALL).filter(
        "key = 'kiln_1'").groupBy("key", "piece", "part").count()
    assert sizes.agg({"count": "max"}).first()[0] <= 3 * SMALL.rows_per_chunk


@pytest.mark.parametrize("seed", range(3))
def test_rises_over_tiny_chunks(spark, seed):
    # Deadlines outlast whole chunks here, and falls come at any place in them.
    rnd = random.Random(seed)
    folder, t, value, rows = tempfile.mkdtemp(prefix="tidewater-rises-"), 0, 0.0, []
    for seq in range(400):
        t += rnd.choice([0, 0, 1, 1, 2, 4])
        value += rnd.choice([1, 1, 1, 1, 1, 1, 1, 0, 0, -1]) if seq % 130 else 0
        rows.append((seq, rnd.choice(["a", "a", "a", "b"]), t, value))
    readings = spark.createDataFrame(rows, "seq long, id string, timestamp long, temperature double")
    readings.toPandas().to_parquet(f"{folder}/rises.parquet")
    for interval in (3, 25):
        got = sorted(tuple(r) for r in rising_alerts(
            readings, "id", "timestamp", "temperature", interval, chunking=Chunking(rows_per_chunk=6)).collect())
        assert got == _brute_force_alerts(folder, interval, table="rises")


def test_small_chunks_cut_the_hot_keys(spark, sf001):
    from tidewater.operators.sequence import add_chunk
    readings = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    chunked, n = add_chunk(readings, "seq", SMALL, keys=["id"])
    cut = {r["id"] for r in chunked.filter("_chunk > 0").select("id").distinct().collect()}
    assert n > 1 and "sensor_1" in cut
