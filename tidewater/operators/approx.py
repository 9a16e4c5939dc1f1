"""Mergeable sketches for distinct counts and quantiles per time bucket.

Both are built from Spark's native aggregate functions, which keep a partial
sketch per task and merge sketches after the shuffle, so a busy hour or metric
never gathers raw values in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(c: str, lg_config_k: int = 14) -> Column:
    """HyperLogLog estimate of distinct values; 2^14 buckets give ~0.8% standard
    error, and small counts are exact."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_config_k)).cast("double")


def quantiles(c: str, probs: Sequence[float], accuracy: int = 10_000) -> Column:
    """Approximate quantiles whose rank error is at most ``1/accuracy`` of the count.

    Every returned value is one of the input values.
    """
    return F.percentile_approx(F.col(c), list(probs), accuracy)


def hourly_distinct(df: DataFrame, time_ms_col: str, value_col: str) -> DataFrame:
    """Per epoch hour: rows (exact) and an estimate of distinct ``value_col``."""
    hour = F.col(time_ms_col) - F.pmod(F.col(time_ms_col), F.lit(3_600_000))
    return df.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_rows"), distinct_estimate(value_col).alias("hosts_est"))
