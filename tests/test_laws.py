"""Jobs whose output is bounded rather than fixed: sketches, clustering,
forecasting and row placement. Each is checked against exact computations."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from tidewater.plans import analytics, metrics, sensors, text


def _q(sql):
    return duckdb.sql(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_hosts_within_five_percent(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    exact = dict(_q(f"""SELECT upload_time - upload_time % 3600000, count(DISTINCT host_id)
                        FROM read_parquet('{sf001}/host_metrics.parquet') GROUP BY 1"""))
    rows = analytics.approx_distinct_hosts(spark, sf001).collect()
    assert len(rows) == len(exact)
    for r in rows:
        assert abs(r["hosts_est"] - exact[r["hour_start"]]) <= 0.05 * exact[r["hour_start"]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    values = {}
    for m, h, v in _q(f"""SELECT metric_id, upload_time - upload_time % 3600000, metric_value
                          FROM read_parquet('{sf001}/host_metrics.parquet')
                          WHERE metric_value IS NOT NULL"""):
        if not math.isnan(v):
            values.setdefault((m, h), []).append(v)
    rows = analytics.approx_metric_quantiles(spark, sf001).collect()
    assert len(rows) == len(values)
    for r in rows:
        vs = np.sort(np.array(values[(r["metric_id"], r["hour_start"])]))
        n = len(vs)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            below = np.searchsorted(vs, v, "left")
            at_or_below = np.searchsorted(vs, v, "right")
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n
            assert vs[0] <= v <= vs[-1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_words_error_bounds(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    counts = {r["word"]: r["cnt"] for r in text.batch_word_count(spark, sf001).collect()}
    total = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[19]
    rows = text.approx_top_words(spark, sf001).collect()
    assert len(rows) == 20
    got = {r["word"]: r["est_count"] for r in rows}
    assert all(abs(got[w] - counts[w]) <= 0.001 * total for w in got)
    assert all(w in got for w, c in counts.items() if c > c20 + 0.002 * total)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_are_a_fixpoint(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    profiles = {r["host_id"]: np.array(r["profile"]) for r in analytics.host_profiles(spark, sf001).collect()}
    rows = analytics.host_profile_clusters(spark, sf001).collect()
    assert sorted(r["host_id"] for r in rows) == sorted(profiles)
    members = {}
    for r in rows:
        members.setdefault(r["cluster"], []).append(r["host_id"])
    assert sorted(members) == [0, 1, 2, 3]
    centroids = {c: np.mean([profiles[h] for h in hs], axis=0) for c, hs in members.items()}
    for r in rows:
        d = {c: float(np.linalg.norm(profiles[r["host_id"]] - m)) for c, m in centroids.items()}
        assert math.isclose(r["distance"], d[r["cluster"]], rel_tol=1e-6, abs_tol=1e-9)
        assert d[r["cluster"]] <= min(d.values()) + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_latest_value(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    cutoff = analytics.FORECAST_CUTOFF_MS
    rows = _q(f"""SELECT seq, host_id, metric_id, upload_time, metric_value
                  FROM read_parquet('{sf001}/host_metrics.parquet')
                  WHERE metric_value IS NOT NULL AND NOT isnan(metric_value)
                  ORDER BY host_id, metric_id, upload_time, seq""")
    last, naive, test_seqs = {}, {}, set()
    for seq, h, m, t, v in rows:
        if math.isnan(v):
            continue
        if t >= cutoff:
            test_seqs.add(seq)
            if (h, m) in last:
                naive[seq] = (last[(h, m)], v)
        last[(h, m)] = v
    pred = {r["seq"]: r["prediction"] for r in analytics.metric_value_forecast(spark, sf001).collect()}
    assert set(pred) == test_seqs and all(p is not None for p in pred.values())
    ours = np.mean([abs(pred[s] - v) for s, (_, v) in naive.items()])
    base = np.mean([abs(p - v) for p, v in naive.values()])
    assert ours <= base


def test_key_by_places_each_host_on_one_task(spark, sf001):
    rows = metrics.key_by_repartition(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/host_metrics.parquet").count()
    tasks = {}
    for r in rows:
        tasks.setdefault(r["host_id"], set()).add(r["task"])
    assert all(len(t) == 1 for t in tasks.values())
    assert all(0 <= r["task"] < 8 for r in rows)


def test_task_tags_cover_every_reading_once(spark, sf001):
    rows = sensors.task_tagged_readings(spark, sf001).collect()
    seqs = [r["seq"] for r in rows]
    assert len(seqs) == len(set(seqs)) == spark.read.parquet(f"{sf001}/sensor_readings.parquet").count()
    assert {r["task"] for r in rows} <= set(range(10))


def test_custom_partition_rule(spark, sf001):
    df = text.custom_partition(spark, sf001)
    placed = df.selectExpr("*", "spark_partition_id() AS actual").collect()
    assert len(placed) == text.streaming_word_count(spark, sf001).count()
    for r in placed:
        assert r["part"] == r["actual"]
        if "hello" in r["word"]:
            assert r["part"] == 0
        assert 0 <= r["part"] < 8
    again = {(r["line_id"], r["pos"]): r["part"] for r in text.custom_partition(spark, sf001).collect()}
    assert all(again[(r["line_id"], r["pos"])] == r["part"] for r in placed)


def test_broadcast_only_under_the_size_bound(spark):
    from tidewater.operators.enrich import is_small, lookup_join
    small = spark.range(100).withColumnRenamed("id", "k")
    assert is_small(small, max_bytes=100 * 8) and not is_small(small, max_bytes=99 * 8)
    big = spark.range(1000).withColumnRenamed("id", "k")
    planned = lookup_join(big, small, "k", max_broadcast_bytes=100 * 8)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in planned.lower()
    not_planned = lookup_join(big, small, "k", max_broadcast_bytes=8)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in not_planned.lower()


def test_forecast_is_the_same_when_split_into_chunks(spark, sf001):
    from tidewater.operators.sequence import Chunking
    whole = {r["seq"]: r["prediction"] for r in analytics.metric_value_forecast(spark, sf001).collect()}
    split = {r["seq"]: r["prediction"] for r in analytics.metric_value_forecast(
        spark, sf001, chunking=Chunking(rows_per_chunk=2000)).collect()}
    assert whole.keys() == split.keys()
    assert all(math.isclose(whole[k], split[k], rel_tol=1e-9, abs_tol=1e-9) for k in whole)
