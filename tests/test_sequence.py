"""Chunked running aggregates and look-back frames equal plain windows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.tables import metric_rows, write_tables
from tidewater.operators.sequence import Chunking, Measure, add_chunk, lookback, running
from tidewater.plans import metrics

SMALL = Chunking(rows_per_chunk=37)


def _data(spark, n=900, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # key 0 is hot: about half of all rows
        key = 0 if rnd.random() < 0.5 else rnd.randint(1, 6)
        val = rnd.choice([None, float("nan"), rnd.uniform(-50, 50), rnd.uniform(-5, 5)])
        rows.append((i * 3 + rnd.randint(0, 2), key, val))
    return spark.createDataFrame(rows, "seq long, k long, v double")


def _collect(df, cols):
    out = {}
    for r in df.collect():
        out[r["seq"]] = tuple("NaN" if isinstance(r[c], float) and r[c] != r[c] else
                              (round(r[c], 6) if isinstance(r[c], float) else r[c]) for c in cols)
    return out


def test_running_matches_plain_window(spark):
    df = _data(spark)
    measures = {
        "n": Measure("count", F.lit(1)),
        "s": Measure("sum", F.col("v")),
        "mx": Measure("max", F.col("v")),
        "mn": Measure("min", F.col("v")),
        "first_v": Measure("first", F.col("v")),
        "n_before": Measure("count", F.col("v"), inclusive=False),
    }
    got = running(df, ["k"], ["seq"], measures, chunking=SMALL)
    w = Window.partitionBy("k").orderBy("seq")
    inc = w.rowsBetween(Window.unboundedPreceding, 0)
    exp = df.select("*", F.count(F.lit(1)).over(inc).alias("n"), F.sum("v").over(inc).alias("s"),
                    F.max("v").over(inc).alias("mx"), F.min("v").over(inc).alias("mn"),
                    F.first("v").over(inc).alias("first_v"),
                    F.count("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("n_before"))
    cols = ["n", "s", "mx", "mn", "first_v", "n_before"]
    assert got.count() == df.count()
    assert _collect(got, cols) == _collect(exp, cols)


def test_running_without_keys(spark):
    df = _data(spark, n=500, seed=3)
    got = running(df, [], ["seq"], {"m": Measure("max", F.col("v"), inclusive=False)}, chunking=SMALL)
    exp = df.select("*", F.max("v").over(
        Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    assert _collect(got, ["m"]) == _collect(exp, ["m"])


def test_lookback_matches_plain_window(spark):
    df = _data(spark, seed=11)

    def build(w):
        return {"c3": F.count("v").over(w.rowsBetween(-2, 0)),
                "s20": F.sum("v").over(w.rowsBetween(-19, 0)),
                "prev": F.lag("v").over(w)}

    got = lookback(df, ["k"], ["seq"], 19, build, chunking=SMALL)
    exp = df.select("*", *[c.alias(n) for n, c in build(Window.partitionBy("k").orderBy("seq")).items()])
    assert got.count() == df.count()
    assert _collect(got, ["c3", "s20", "prev"]) == _collect(exp, ["c3", "s20", "prev"])


def test_prechunked_running_then_lookback(spark):
    df = _data(spark, seed=5)
    chunked, n = add_chunk(df, "seq", SMALL)
    assert n > 1
    step = running(chunked, ["k"], ["seq"], {"n": Measure("count", F.lit(1))}, n_chunks=n)
    got = lookback(step, ["k"], ["seq"], 2, lambda w: {"p": F.lag("n", 2).over(w)}, n_chunks=n)
    w = Window.partitionBy("k").orderBy("seq")
    exp = df.select("*", F.row_number().over(w).alias("n"))
    exp = exp.select("*", F.lag("n", 2).over(w).alias("p"))
    assert _collect(got, ["n", "p"]) == _collect(exp, ["n", "p"])


def test_chunks_split_a_burst_evenly(spark):
    # Nine in ten rows fall in a narrow range of the order column.
    rows = [(i,) for i in range(9000)] + [(10_000_000 + i * 100_000,) for i in range(1000)]
    df = spark.createDataFrame(rows, "seq long")
    chunked, n = add_chunk(df, "seq", Chunking(rows_per_chunk=500))
    sizes = [r["count"] for r in chunked.groupBy("_chunk").count().collect()]
    assert n == 20 and sum(sizes) == 10_000 and max(sizes) <= 2 * 500


def test_only_hot_keys_are_cut(spark):
    rnd = random.Random(9)
    rows = [(i, 0 if i % 2 == 0 else rnd.randint(1, 300), rnd.uniform(0, 9)) for i in range(2000)]
    rows.append((5000, None, 1.0))  # a null key is a key like any other
    df = spark.createDataFrame(rows, "seq long, k long, v double")
    chunked, n = add_chunk(df, "seq", SMALL, keys=["k"])
    per_key = {}
    for r in chunked.select("k", "_chunk").distinct().collect():
        per_key.setdefault(r["k"], set()).add(r["_chunk"])
    assert n > 1 and len(per_key[0]) > 1
    assert all(chunks == {0} for k, chunks in per_key.items() if k != 0)
    got = running(df, ["k"], ["seq"], {"n": Measure("count", F.lit(1)), "s": Measure("sum", F.col("v"))},
                  chunking=SMALL)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    exp = df.select("*", F.count(F.lit(1)).over(w).alias("n"), F.sum("v").over(w).alias("s"))
    assert _collect(got, ["n", "s"]) == _collect(exp, ["n", "s"])
    framed = lookback(df, ["k"], ["seq"], 2, lambda w2: {"p": F.lag("v", 2).over(w2)}, chunking=SMALL)
    exp2 = df.select("*", F.lag("v", 2).over(Window.partitionBy("k").orderBy("seq")).alias("p"))
    assert _collect(framed, ["p"]) == _collect(exp2, ["p"])


def test_key_just_over_the_limit_gets_two_chunks(spark):
    # Key 1 spans the whole order range next to a key with many chunks.
    rows = [(i, 1 if i % 45 == 0 else 0) for i in range(1800)]
    df = spark.createDataFrame(rows, "seq long, k long")
    chunked, n = add_chunk(df, "seq", SMALL, keys=["k"])
    chunks = {r["k"]: r["n"] for r in chunked.groupBy("k").agg(F.countDistinct("_chunk").alias("n")).collect()}
    assert n > 20 and chunks[1] == 2 and chunks[0] > 20


def test_sizing_reads_the_input_once_when_no_key_is_hot(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = spark.sparkContext.parallelize([(i, i % 20) for i in range(300)], 2).map(counted)
    _, n = add_chunk(spark.createDataFrame(rows, "seq long, k long"), "seq", SMALL, keys=["k"])
    assert n == 1 and read.value == 300


def test_window_means_of_a_hot_group_without_host(spark):
    values = [float(i % 11) for i in range(200)]
    nobody = [(r[0], None, *r[2:]) for r in metric_rows(values)]
    others = [(1000 * h + r[0], h, *r[2:]) for h in range(1, 9) for r in metric_rows([*values[:20], None])]
    data = write_tables(spark, {"host_metrics": nobody + others})
    cut, whole = (sorted(tuple(r) for r in metrics.count_window_avg(spark, data, chunking=c).select(
        "seq", "n_rows", "avg_value").collect()) for c in (SMALL, Chunking()))
    assert cut == whole and len(cut) == 66 + 8 * 6
