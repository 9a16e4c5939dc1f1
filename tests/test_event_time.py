"""Event time over periods of arrivals: late rows, alerts, and runs that break off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidewater.plans import streams
from tidewater.sources.tables import read_table
from tidewater.streaming.event_time import PERIOD, Arrivals, LastRowsSummary, RisingAlerts, feed_periods


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (streams.over_rows_stream, streams.LAST_THREE_ROWS_PER_WATERMARK_SQL),
    (streams.keyed_timer_fires, streams.TIMERS_PER_SENSOR_SQL),
    (streams.sensor_count_avg_updates, streams.UPDATED_SENSOR_MEANS_SQL)])
def test_same_rows_as_sql(spark, data_root, folder, job, sql):
    assert_same_rows(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def alerts_by_hand(rows, interval, delay):
    """Alerts of ``(seq, id, time, value)`` rows, with the watermark that fired each."""
    marks, kept, newest = [], {}, None
    for period in sorted({r[0] // PERIOD for r in rows}):
        batch = [r for r in rows if r[0] // PERIOD == period]
        for r in batch:
            if not marks or r[2] > marks[-1]:
                kept.setdefault(r[1], []).append((r[2], r[0], r[3]))
        newest = max([r[2] for r in batch] + ([] if newest is None else [newest]))
        marks.append(newest - delay)
    fires = []
    for key, own in kept.items():
        last, deadline = float("-inf"), None
        for time, _, value in sorted(own):
            if deadline is not None and deadline < time:
                fires.append((key, deadline))
                deadline = None
            if value > last and deadline is None:
                deadline = time + interval
            elif value < last:
                deadline = None
            last = value
        if deadline is not None:
            fires.append((key, deadline))
    return {(key, d, next((m for m in marks if m >= d), None)) for key, d in fires}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_kiln_alerts(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    rows = [tuple(r) for r in read_table(spark, data, "kiln_readings").filter(
        "timestamp is not null and temperature is not null and not isnan(temperature)").collect()]
    got = streams.rising_temp_alert_stream(spark, data).collect()
    assert {tuple(r) for r in got} == alerts_by_hand(rows, 10, 10_800) and len(got) == len(set(got))


def test_state_and_timers_survive_a_failure(spark, tmp_path):
    # Made-up readings: a value that rises over four periods, one row that comes far too late.
    rows = [(p * PERIOD + i, "a", 100 * p + 20 * i, float(10 * p + i)) for p in range(4) for i in range(5)]
    rows += [(3 * PERIOD + 900, "a", 5, -1.0), (PERIOD + 900, "b", 130, 1.0)]
    df = spark.createDataFrame(rows, "seq bigint, id string, timestamp bigint, temperature double")
    breaks = [1, 2]

    def jobs():  # as a new process would make them
        return (RisingAlerts(Arrivals(spark, f"{tmp_path}/alerts", "timestamp", 30), "id", "temperature", 50),
                LastRowsSummary(Arrivals(spark, f"{tmp_path}/rows", "timestamp", 30), "id", "temperature"))

    def step(batch, number):
        summary.step(batch, number)
        if number in breaks:  # the batch is half done
            breaks.remove(number)
            raise RuntimeError("made-up failure")
        alerts.step(batch, number)

    for _ in range(2):
        alerts, summary = jobs()
        with pytest.raises(Exception, match="made-up failure"):
            feed_periods(df, step, f"{tmp_path}/checkpoint")
    alerts, summary = jobs()
    assert feed_periods(df, step, f"{tmp_path}/checkpoint") == 4
    alerts.close(df, 4)
    summary.close(df, 4)
    fired = {tuple(r) for r in alerts.arrivals.all("alerts").select("key", "alert_time", "fired_at").collect()}
    assert fired == alerts_by_hand(rows, 50, 30)
    released = summary.arrivals.all("released").select("seq", "cnt").collect()
    assert [r["seq"] for r in summary.arrivals.late(df).collect()] == [3 * PERIOD + 900]
    assert sorted(r["seq"] for r in released) == sorted(r[0] for r in rows if r[0] != 3 * PERIOD + 900)
    assert sorted(r["cnt"] for r in released) == [1, 1, 2] + [3] * 18


def test_empty_table(spark, tmp_path):
    df = spark.createDataFrame([], "seq bigint, id string, timestamp bigint, temperature double")
    alerts = RisingAlerts(Arrivals(spark, str(tmp_path / "out"), "timestamp", 30), "id", "temperature", 50)
    alerts.close(df, feed_periods(df, alerts.step, str(tmp_path / "checkpoint")))
    assert alerts.arrivals.all("alerts").count() == alerts.arrivals.late(df).count() == 0


def test_a_batch_is_read_once(spark, tmp_path):
    schema = "seq bigint, id string, timestamp bigint, temperature double"
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    def batch(rows):
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), schema)

    # Made-up readings. The second batch has one late row, and one without a time.
    summary = LastRowsSummary(Arrivals(spark, str(tmp_path), "timestamp", 30), "id", "temperature")
    summary.step(batch([(i, "a", 10 * i, 1.0) for i in range(10)]), 0)
    summary.step(batch([(10, "a", 100, 1.0), (11, "a", 5, 1.0), (12, None, 200, None), (13, "a", None, 1.0)]), 1)
    assert read.value == 14
    summary.release(summary.arrivals.rest(summary.columns(batch([])), 1), None, 2)
    got = {r["seq"]: (r["cnt"], r["sum_value"], r["released_at"]) for r in summary.arrivals.all("released").collect()}
    assert got == {i: (min(i + 1, 3), float(min(i + 1, 3)), 60 if i < 7 else 170) for i in range(11)} | {12: (1, None, None)}
    assert sorted(r["seq"] for r in summary.arrivals.late(batch([])).collect()) == [11, 13]
