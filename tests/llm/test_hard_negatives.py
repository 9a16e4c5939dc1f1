"""Mined negatives against a comparison of all pairs; steps of the Hilbert curve."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import hard_negatives as mining
from tidewater.llm.hilbert import hilbert_places


def all_pairs(x: np.ndarray, labels: np.ndarray, anchors) -> set:
    v = np.floor(256 * x.astype("f8")).astype("i8")
    found = set()
    for a in anchors:
        score = v @ v[a]
        order = np.lexsort((np.arange(len(v)), -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:5], 1)}
    return found


@pytest.mark.parametrize("anchors_a_pass", [8192, 20])
def test_same_negatives_as_all_pairs(spark, monkeypatch, anchors_a_pass):
    monkeypatch.setattr(mining, "ANCHORS", anchors_a_pass)
    monkeypatch.setattr(mining, "HELD", 3_000)
    monkeypatch.setattr(mining, "BLOCK", 50)
    r = np.random.default_rng(6)
    x = (r.normal(size=(9, 6))[r.integers(0, 9, 1500)] + 0.4 * r.normal(size=(1500, 6))).astype("f4")
    x[200:700] = x[11]  # a third of the rows are one vector, so most scores tie
    labels = r.integers(0, 4, 1500)
    labels[1499] = 77  # alone with its label
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, labels))]
    # Made-up rows that take no part, and a repeated one.
    rows += [(3000, None, 1), (3030, x[0].tolist(), None), (3060, [float("nan")] * 6, 1), (3090, [], 1),
             (3120, [None] * 6, 2), (3150, [1.0], 2), (None, x[0].tolist(), 2), rows[30]]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").withColumn("part", F.lit("x"))
    got = mining.hard_negatives(df.repartition(4), F.col("id") % 30 == 0).collect()
    assert {tuple(g) for g in got} == all_pairs(x, labels, range(0, 1500, 30)) and len(got) == len(set(got))


def test_few_or_no_rows(spark):
    schema = "vec_id bigint, embedding array<double>, label string"
    assert mining.hard_negatives(spark.createDataFrame([], schema), F.col("id") == 0).collect() == []
    # Components too large for exact products in floating point.
    rows = [(0, [1e5, 1e5], "a"), (1, [1e5, 1e5], "a"), (2, [1e5, 99999.99], "b"), (3, [-1.0, 0.0], "b")]
    got = mining.hard_negatives(spark.createDataFrame(rows, schema), F.col("id") == 0).collect()
    assert [tuple(g) for g in got] == [(0, 1, 1, 2, 2 * 25600000 ** 2, 25600000 * (25600000 + 25599997))]


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (5, 2)])
def test_curve_visits_adjacent_cells(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    places = hilbert_places(cells, bits)
    assert len(set(places)) == len(cells)
    path = cells[sorted(range(len(cells)), key=places.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_distant_blocks_have_no_readers():
    import pyarrow as pa
    anchors = pa.table({"id": [1], "group": [5], "vector": pa.array([[10, -10]], pa.list_(pa.int32())),
                        "windows": [[{"name": 0, "low": 100, "high": 200}]]})
    search = mining.Search(anchors, False, 5)
    reach = lambda low, high, group=6: len(search.readers(group, group, np.array(low), np.array(high)))
    assert reach([0, 0], [9, 9]) == 0        # at most 90
    assert reach([0, -1], [9, 9]) == 1       # up to 100
    assert reach([15, -9], [30, -6]) == 0    # 210 at least
    assert reach([0, -1], [9, 9], group=5) == 0
