"""Anomalies in a metric's history: which rows count, and how often they are read and moved."""

from __future__ import annotations

from tests.tables import metric_rows, write_tables
from tidewater.functions.time import DAY_MS
from tidewater.plans import diagnosis


def test_samples_are_read_once_and_meet_in_one_shuffle(spark):
    data = write_tables(spark, {"host_metrics": metric_rows([1.0, 2.0])})
    plan = diagnosis.metric_anomalies(spark, data)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 2  # one to merge repeated samples, one per host, metric and day


def test_history_spans_midnight_and_leaves_out_older_and_repeated_samples(spark):
    # Made-up samples: six before midnight, six after it, then a far value 24 hours after the first.
    steady = [10.0, 11.0, 10.0, 11.0, 10.0, 11.0] * 2
    rows = metric_rows([*steady, 50.0], start_time=DAY_MS - 6000, step_ms=1000)
    rows[-1] = (*rows[-1][:8], 2 * DAY_MS - 6000, None)
    again = [(r[0] + 100, *r[1:]) for r in rows]  # delivered twice
    data = write_tables(spark, {"host_metrics": rows + again})
    assert [tuple(r)[:6] for r in diagnosis.metric_anomalies(spark, data).collect()] == [
        (13, 7, 1, 2 * DAY_MS - 6000, 50.0, 10.5)]
    late = [*rows[:-1], (*rows[-1][:8], 2 * DAY_MS - 3000 + 1, None)]  # sees eight of them only
    assert diagnosis.metric_anomalies(spark, write_tables(spark, {"host_metrics": late})).count() == 0


def test_missing_hosts_and_times_are_groups_of_their_own(spark):
    values = [1.0, 2.0] * 10 + [90.0]
    no_host = [(r[0], None, *r[2:]) for r in metric_rows(values)]
    no_time = [(r[0] + 100, *r[1:8], None, None) for r in metric_rows([float(v) for v in range(12)] + [900.0])]
    found = diagnosis.metric_anomalies(spark, write_tables(spark, {"host_metrics": no_host + no_time})).collect()
    assert sorted((r["seq"], r["host_id"], r["upload_time"]) for r in found) == [(21, None, 1_000_020), (113, 7, None)]
