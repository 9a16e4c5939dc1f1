"""Watermarks and late data over a table read in arrival order.

A bounded-delay watermark after a row is the largest event time seen so far
minus the delay. A row is late when its event time (or its window's end plus
the allowed lateness) is at or below the watermark left by the rows before it.

The running maximum runs over the whole input with no key, so it is computed
with the chunked scan: each order range takes its running maximum locally and
adds the maximum of all earlier ranges, which is a table of one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.sequence import DEFAULT_CHUNKING, Chunking, Measure, running


def with_prior_max(df: DataFrame, time_col: str = "upload_time", order_col: str = "seq",
                   name: str = "prior_max", include_current: str | None = None,
                   chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Add ``name``: the largest ``time_col`` among rows with a smaller ``order_col``
    (null for the first row); optionally also the maximum including the row."""
    measures = {name: Measure("max", F.col(time_col), inclusive=False)}
    if include_current:
        measures[include_current] = Measure("max", F.col(time_col), inclusive=True)
    return running(df, [], [order_col], measures, chunking=chunking)


def watermark_trace(df: DataFrame, time_col: str = "upload_time", order_col: str = "seq",
                    delay_ms: int = 50, chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Per row: event time, the watermark after it, and whether it arrived late."""
    traced = with_prior_max(df, time_col, order_col, "_prior", "_upto", chunking)
    return traced.select(
        order_col,
        F.timestamp_millis(F.col(time_col)).alias("event_time"),
        (F.col("_upto") - delay_ms).alias("watermark"),
        F.coalesce(F.col(time_col) <= F.col("_prior") - delay_ms, F.lit(False)).alias("is_late"))


def label_late_rows(df: DataFrame, size_ms: int, lateness_ms: int, delay_ms: int,
                    time_col: str = "upload_time", order_col: str = "seq",
                    chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Add ``window_start`` and ``is_late``: the row's window had closed, that is
    ``window_end + lateness <= prior max - delay``, when the row arrived."""
    traced = with_prior_max(df, time_col, order_col, "_prior", chunking=chunking)
    start = F.col(time_col) - F.pmod(F.col(time_col), F.lit(size_ms))
    return (traced.withColumn("window_start", start)
            .withColumn("is_late", F.coalesce(
                F.col("window_start") + size_ms + lateness_ms <= F.col("_prior") - delay_ms,
                F.lit(False)))
            .drop("_prior"))
