"""Event-time windows: tumbling aggregates, first-row records, eviction.

Windows are epoch-aligned and half-open, ``[start, end)``, and empty windows
produce no row. Batch frames group on an arithmetic bucket of the epoch value,
which is a plain bigint key; streaming frames group on ``window()`` of the
watermarked event-time column, which append mode requires. Both return the
window bounds as epoch milliseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import floor_to


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_rowtime(df: DataFrame, epoch_ms_col: str = "upload_time",
                 name: str = "event_time") -> DataFrame:
    """Declare the table's event-time column from an epoch-milliseconds field."""
    return df.withColumn(name, F.timestamp_millis(F.col(epoch_ms_col)))


def with_watermark(df: DataFrame, epoch_ms_col: str, delay: str,
                   name: str = "event_time") -> DataFrame:
    """Event time from epoch milliseconds plus a bounded-delay watermark."""
    return with_rowtime(df, epoch_ms_col, name).withWatermark(name, delay)


def tumbling(df: DataFrame, keys: Sequence[str], epoch_ms_col: str, size_ms: int,
             aggs: dict[str, Column], event_time_col: str = "event_time") -> DataFrame:
    """Aggregate per key and tumbling window of ``size_ms``.

    Output: keys, ``window_start``, ``window_end`` (epoch ms), then ``aggs``.
    On a stream the frame must carry ``event_time_col`` with a watermark.
    """
    named = [c.alias(n) for n, c in aggs.items()]
    if df.isStreaming:
        win = F.window(F.col(event_time_col), f"{size_ms} milliseconds")
        return (df.groupBy(*keys, win.alias("w")).agg(*named)
                .select(*keys, F.unix_millis("w.start").alias("window_start"),
                        F.unix_millis("w.end").alias("window_end"), *aggs.keys()))
    start = floor_to(epoch_ms_col, size_ms)
    return (df.groupBy(*keys, start.alias("window_start")).agg(*named)
            .select(*keys, "window_start", (F.col("window_start") + size_ms).alias("window_end"),
                    *aggs.keys()))


def first_row_fields(fields: Sequence[str], order_col: str = "seq") -> Column:
    """Aggregate returning the fields of the group's first row (smallest order
    value) as a struct; nulls in those fields are kept."""
    return F.min_by(F.struct(*[F.col(f) for f in fields]), F.col(order_col))


def keep_last_rows(df: DataFrame, keys: Sequence[str], epoch_ms_col: str, size_ms: int,
                   n: int, order_col: str = "seq") -> DataFrame:
    """Evict all but the last ``n`` arriving rows of each key and window.

    Adds ``window_start``. The window partition is one key's rows within one
    window, so its size is bounded by the window length, not by the key.
    """
    df = df.withColumn("window_start", floor_to(epoch_ms_col, size_ms))
    w = Window.partitionBy(*keys, "window_start").orderBy(F.col(order_col).desc())
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n).drop("_rank")


def valid_value(c) -> Column:
    """The value where it is neither null nor NaN, else null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)
