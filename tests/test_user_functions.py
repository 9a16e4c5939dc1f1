"""User accumulators, group table functions, per-task setup and declared-schema CSV reads."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile

import pyarrow as pa
import pytest

from tests.tables import write_tables
from tidewater.operators.udfs import MeanAccumulator, accumulate, group_table_function, map_with_setup
from tidewater.plans import topic


def test_accumulator_mean_equals_exact_mean(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 9), rnd.choice([None, float("nan"), rnd.uniform(-5, 5), rnd.uniform(0, 1)]))
            for _ in range(3000)]
    rows += [(42, None), (42, None)]  # a group with no values
    df = spark.createDataFrame(rows, "k long, v double").repartition(7)
    got = {r["k"]: r["m"] for r in accumulate(df, ["k"], MeanAccumulator("v"), "double", "m").collect()}
    for k in {r[0] for r in rows}:
        vals = [v for kk, v in rows if kk == k and v is not None]
        if not vals:
            assert got[k] is None
        elif any(math.isnan(v) for v in vals):
            assert math.isnan(got[k])
        else:
            assert math.isclose(got[k], sum(vals) / len(vals), rel_tol=1e-9, abs_tol=1e-12)


class _FlatMean(MeanAccumulator):
    """Fails when it has to merge more state rows at once than a task may hold."""

    def merge(self, states, keys):
        assert states.num_rows < 40 + 25
        return super().merge(states, keys)


@pytest.mark.parametrize("groups", [3, 900])
def test_accumulator_holds_few_states_at_a_time(spark, groups):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "25")
    try:
        rows = [(i % groups or None, "x" if i % 2 else None, float(i)) for i in range(6000)]
        df = spark.createDataFrame(rows, "k long, part string, v double").repartition(6)
        got = accumulate(df, ["k", "part"], _FlatMean("v"), "double", "m", max_states=40).collect()
    finally:
        spark.conf.set(name, before)
    values = {}
    for k, part, v in rows:
        values.setdefault((k, part), []).append(v)
    assert len(got) == len(values)
    assert {(r["k"], r["part"]): r["m"] for r in got} == {g: pytest.approx(sum(v) / len(v)) for g, v in values.items()}


def test_group_table_function_emits_several_rows_per_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", 2.0), ("b", 5.0)], "id string, t double")

    def top_two(table: pa.Table) -> pa.Table:
        t = table.sort_by([("t", "descending")]).slice(0, 2)
        return pa.table({"id": t.column("id"), "rank": pa.array(range(1, t.num_rows + 1), pa.int32()),
                         "t": t.column("t")})

    got = sorted(tuple(r) for r in group_table_function(df, ["id"], top_two, "id string, rank int, t double").collect())
    assert got == [("a", 1, 3.0), ("a", 2, 2.0), ("b", 1, 5.0)]


def test_map_with_setup_tears_down_once_per_task(spark):
    folder = tempfile.mkdtemp(prefix="tidewater-setup-")

    def setup():
        return {"path": os.path.join(folder, f"{os.getpid()}-{random.random()}"), "batches": 0}

    def process(state, batch):
        state["batches"] += 1
        return pa.RecordBatch.from_arrays([pa.compute.multiply(batch.column(0), 2)], names=["x2"])

    def teardown(state):
        with open(state["path"], "w") as fh:
            fh.write(str(state["batches"]))

    df = spark.range(1000).repartition(4)
    out = map_with_setup(df, setup, process, "x2 long", teardown)
    assert sorted(r[0] for r in out.collect()) == [2 * i for i in range(1000)]
    assert len(os.listdir(folder)) == 4


def test_record_fields_are_counted_by_a_decoder_per_task(spark):
    # Made-up payloads: objects, other JSON values and broken text.
    payloads = {'{"a": 1, "b": {"c": 2, "d": 3}}': 2, "{}": 0, "[1, 2]": None, "7": None, '{"a": 1': None, "": None,
                '{"a": 1, "a": 2}': 1, ' {"é": null}\n': 1}
    rows = [(0, i, dt.datetime(2026, 3, 2), None, text) for i, text in enumerate(payloads)]
    got = topic.map_with_setup(spark, write_tables(spark, {"metric_messages": rows})).orderBy("msg_offset").collect()
    assert [r["n_fields"] for r in got] == list(payloads.values())


def test_partial_merges_across_many_small_batches(spark):
    from tidewater.operators.text import approx_top_words, word_count
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "37")
    try:
        rnd = random.Random(5)
        lines = [(" ".join(rnd.choice(["hello", "a", "b", "c", "d", "é", ""]) for _ in range(rnd.randint(0, 9))),)
                 for _ in range(4000)]
        df = spark.createDataFrame(lines, "line string").repartition(3)
        exact = {r["word"]: r["cnt"] for r in word_count(df).collect()}
        approx = {r["word"]: r["est_count"] for r in approx_top_words(df, k=5).collect()}
        top = sorted(exact.items(), key=lambda kv: -kv[1])[:5]
        assert approx == dict(top)
        nums = spark.createDataFrame([(i % 13, float(i)) for i in range(5000)], "k long, v double").repartition(3)
        got = {r["k"]: r["m"] for r in accumulate(nums, ["k"], MeanAccumulator("v"), "double", "m").collect()}
        for k in range(13):
            vals = [float(i) for i in range(5000) if i % 13 == k]
            assert math.isclose(got[k], sum(vals) / len(vals), rel_tol=1e-12)
    finally:
        spark.conf.set(key, before)
