"""One-step-ahead forecasts of keyed series from their own recent history.

For each row the candidates are built only from earlier rows of the same series
(a short look-back, chunked so hot series are split): the latest value, the
mean of the last two and three values, and a damped linear trend. A model is
fitted on the training period: per metric kind, the candidate with the lowest
mean absolute error, where an alternative must beat the latest value by a
margin. Rows with no history are the first of their series, so the series has
no training rows; they get the metric's training mean, else the overall one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.enrich import lookup_join
from tidewater.operators.sequence import (
    CHUNK, DEFAULT_CHUNKING, Chunking, add_chunk, lookback, materialize,
)

CANDIDATES = ("last", "mean2", "mean3", "trend")


def _candidates(value: str):
    def build(w):
        return {"p1": F.lag(value, 1).over(w), "p2": F.lag(value, 2).over(w),
                "p3": F.lag(value, 3).over(w)}
    return build


def _candidate_exprs() -> dict[str, Column]:
    p1, p2, p3 = F.col("p1"), F.col("p2"), F.col("p3")
    mean2 = F.when(p2.isNull(), p1).otherwise((p1 + p2) / 2)
    mean3 = F.when(p2.isNull(), p1).when(p3.isNull(), (p1 + p2) / 2).otherwise((p1 + p2 + p3) / 3)
    trend = F.when(p2.isNull(), p1).otherwise(p1 + 0.5 * (p1 - p2))
    return {"last": p1, "mean2": mean2, "mean3": mean3, "trend": trend}


def forecast(rows: DataFrame, series: Sequence[str], kind_col: str, order: Sequence[str],
             value: str, is_train: Column, margin: float = 0.02,
             chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Add ``prediction`` and ``is_train`` to every row of ``rows``.

    ``rows`` must hold only usable values; ``series`` are the key columns of one
    series (e.g. host and metric) and ``kind_col`` the column models are fitted per.
    """
    rows, n_chunks = add_chunk(rows, order[0], chunking, keys=list(series))
    hist = lookback(rows, list(series), list(order), 3, _candidates(value), n_chunks=n_chunks)
    # The history feeds the fit, the fallbacks and the scoring, so it is written once
    # rather than recomputed for each of them.
    cands = _candidate_exprs()
    hist = materialize(hist.select("*", *[c.alias(f"c_{n}") for n, c in cands.items()],
                                   is_train.alias("is_train")).drop(CHUNK))
    train = hist.filter(F.col("is_train") & F.col("p1").isNotNull())
    errors = train.groupBy(kind_col).agg(
        *[F.avg(F.abs(F.col(f"c_{n}") - F.col(value))).alias(f"e_{n}") for n in CANDIDATES])
    # The latest value wins unless an alternative is better by the margin.
    best = F.lit("last")
    best_err = F.col("e_last") * (1 - margin)
    for n in CANDIDATES[1:]:
        better = F.col(f"e_{n}") < best_err
        best = F.when(better, F.lit(n)).otherwise(best)
        best_err = F.when(better, F.col(f"e_{n}")).otherwise(best_err)
    choice = errors.select(kind_col, best.alias("model"))
    train_all = hist.filter(F.col("is_train"))
    kind_mean = train_all.groupBy(kind_col).agg(F.avg(value).alias("m_kind"))
    overall = train_all.agg(F.avg(value).alias("m_all"))
    out = lookup_join(hist, choice, kind_col, "left")
    out = lookup_join(out, kind_mean, kind_col, "left")
    out = out.withColumn("m_all", F.lit(overall.first()["m_all"]).cast("double"))
    picked = F.coalesce(*[F.when(F.col("model") == n, F.col(f"c_{n}")) for n in CANDIDATES],
                        F.col("c_last"))
    fallback = F.coalesce(F.col("m_kind"), F.col("m_all"))
    return out.withColumn("prediction", F.when(F.col("p1").isNotNull(), picked).otherwise(fallback))
