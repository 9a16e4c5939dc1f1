"""Stateful alerts per key: value jumps and sustained rises.

Both are defined over a key's rows in order. The jump alert only needs the
previous value, so it is a one-row look-back (chunked, so hot keys are split).
The rising alert keeps a deadline that re-arms, which is sequential; its rows
are cut after every fall and at every quiet gap longer than the interval,
because the deadline state is empty there, and each piece is folded on its own.
A rise that goes on over several chunks is cut further, where one deadline has
passed and the next one is yet to be set. Where that is depends on all rows before,
but a chunk can only be entered with a few different deadlines: for each of them the
chunk's own task finds the one that the chunk ends with, and following these few rows
from chunk to chunk gives the true ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.batches import split_last_group
from tidewater.operators.enrich import is_small
from tidewater.operators.sequence import (
    CHUNK, DEFAULT_CHUNKING, Chunking, Measure, add_chunk, lookback, materialize, running,
)


def jump_alerts(df: DataFrame, key_col: str, value_col: str, threshold: float,
                order_col: str = "seq", chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Rows whose value differs from the key's previous value by at least ``threshold``.

    Rows with a null value are dropped first; a key's first row never alerts; a
    NaN on either side never alerts. Output keeps all input columns plus
    ``previous``.
    """
    rows = df.filter(F.col(value_col).isNotNull())
    with_prev = lookback(rows, [key_col], [order_col], 1,
                         lambda w: {"previous": F.lag(value_col).over(w)}, chunking=chunking)
    diff = F.abs(F.col(value_col) - F.col("previous"))
    return with_prev.filter(F.col("previous").isNotNull() & ~F.isnan(diff) & (diff >= threshold))


#: Rows that a task gathers before it looks for alerts in them.
_FOLDED_ROWS = 1 << 16


def _piece_alerts(rows: pa.Table, interval: int) -> pa.RecordBatch:
    """Alerts of whole pieces, whose rows stand together and in order of time.

    Only a piece's last row can be a fall. A rise sets a deadline if it comes after the
    one before; with pieces set more than an interval apart, one chain of such rises
    runs through all of them.
    """
    t = rows["t"].to_numpy()
    rising = rows["dir"].to_numpy() > 0
    key = rows["key"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    starts = np.ones(len(t), bool)
    starts[1:] = (np.diff(key) != 0) | (np.diff(rows["piece"].to_numpy()) != 0) | (np.diff(rows["part"].to_numpy()) != 0)
    piece = np.cumsum(starts) - 1
    fall = np.full(len(t), np.iinfo("i8").max)
    fall[piece[~rising]] = t[~rising]
    at = np.flatnonzero(rising)
    t, piece = t[at], piece[at]
    apart = np.full(len(at), interval + 1)
    apart[1:] = np.where(np.diff(piece) == 0, np.minimum(np.diff(t), interval + 1), interval + 1)
    clock = np.cumsum(apart)
    following = np.searchsorted(clock, clock + interval, "right")
    sets = np.zeros(len(at) + 1, bool)
    sets[-1] = True
    new = np.flatnonzero(apart > interval)
    while len(new):
        sets[new] = True
        new = following[new]
        new = new[~sets[new]]
    sets = sets[:-1] & (t + interval < fall[piece])
    return pa.RecordBatch.from_arrays([rows["key"].combine_chunks().take(pa.array(at[sets])),
                                       pa.array(t[sets] + interval, pa.int64())], names=["key", "alert_time"])


def _fold_rising(interval: int):
    """Alerts of a task's pieces, given in order. Memory holds one piece and some rows."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, enough = [], 0, _FOLDED_ROWS
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size < enough:
                continue
            whole, last = split_last_group(pa.Table.from_batches(held), ["key", "piece", "part"])
            if whole.num_rows:
                yield _piece_alerts(whole, interval)
            held, size = last.to_batches(), last.num_rows
            enough = max(_FOLDED_ROWS, 2 * size)
        if size:
            yield _piece_alerts(pa.Table.from_batches(held), interval)

    return fold


def _deadlines_through_chunk(interval: int):
    """For one chunk of a rise: with which deadline it ends, by the one it starts with.

    The row with the largest ``after`` up to the starting deadline counts; without a
    deadline, the row where ``after`` is null. A null ``ends`` leaves the deadline as it is.
    A deadline was set before the chunk, so it lies within an interval of its first rise,
    and only the rises up to there need a row.
    """

    def steps(rows: pa.Table) -> pa.Table:
        t = np.unique(rows["t"].to_numpy()[rows["dir"].to_numpy() > 0])
        n = len(t)
        following = np.searchsorted(t, t + interval, "right")
        last = np.where(following < n, following, np.arange(n))
        while not np.array_equal(last, last[last]):
            last = last[last]
        entered = int(np.searchsorted(t, t[0] + interval)) if n else 0
        after = [None, *t[:entered].tolist()]
        ends = [*(t[last] + interval)[:entered + 1].tolist(), None][:len(after)]
        first = rows.slice(0, 1)
        return pa.table({name: pa.repeat(first[name][0], len(after)) for name in ("key", "piece", CHUNK)} | {
            "after": pa.array(after, pa.int64()), "ends": pa.array(ends, pa.int64())})

    return steps


def _follow_deadlines(steps: pa.Table) -> pa.Table:
    """The deadline that each chunk of one rise starts with, and the chunk that set it."""
    deadline = setter = None
    found, chunks = {}, {}
    for row in steps.select([CHUNK, "after", "ends"]).to_pylist():
        chunks.setdefault(row[CHUNK], []).append((row["after"], row["ends"]))
    for chunk in sorted(chunks):
        found[chunk] = deadline, setter
        fitting = [(after is not None, after or 0, ends) for after, ends in chunks[chunk]
                   if after is None or (deadline is not None and after <= deadline)]
        ends = max(fitting, key=lambda f: f[:2])[2]
        if ends is not None:
            deadline, setter = ends, chunk
    first = steps.slice(0, 1)
    return pa.table({name: pa.repeat(first[name][0], len(found)) for name in ("key", "piece")} | {
        CHUNK: pa.array(found, pa.int32()), "pending": pa.array([d for d, _ in found.values()], pa.int64()),
        "setter": pa.array([s for _, s in found.values()], pa.int32())})


def _cut_long_pieces(pieces: DataFrame, interval: int) -> DataFrame:
    """Add ``part``: rows of one piece in different parts can be folded apart.

    A row up to the deadline that its chunk starts with belongs to the chunk that set
    the deadline; the others begin anew.
    """
    long = pieces.groupBy("key", "piece").agg(F.min(CHUNK).alias("_a"), F.max(CHUNK).alias("_b")).filter(
        "_a < _b").select(F.col("key").alias("_key"), F.col("piece").alias("_piece"))
    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("piece") == F.col("_piece"))
    steps = pieces.join(F.broadcast(long) if is_small(long) else long, same, "left_semi").groupBy(
        "key", "piece", CHUNK).applyInArrow(
        _deadlines_through_chunk(interval), f"key string, piece long, {CHUNK} int, after long, ends long")
    starts = materialize(steps.groupBy("key", "piece").applyInArrow(
        _follow_deadlines, f"key string, piece long, {CHUNK} int, pending long, setter int"))
    starts = starts.select(F.col("key").alias("_key"), F.col("piece").alias("_piece"), F.col(CHUNK).alias("_at"),
                           "pending", "setter")
    joined = pieces.join(F.broadcast(starts) if is_small(starts) else starts, same & (F.col(CHUNK) == F.col("_at")), "left")
    part = F.when(F.col("t") <= F.col("pending"), F.col("setter")).otherwise(F.col(CHUNK))
    return joined.select("key", "piece", part.alias("part"), "t", "seq", "dir")


def rising_pieces(df: DataFrame, key_col: str, time_col: str, value_col: str, interval: int,
                  order_col: str = "seq", cancel_on_fall: bool = True,
                  chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Rises and falls (``dir`` 1 and -1) of each key, cut where no deadline is pending.

    Returns ``key, piece, part, t, seq, dir``. Rows with the same first three belong
    together; hardly more of them do than two chunks hold.
    """
    rows = (df.filter(F.col(time_col).isNotNull() & F.col(value_col).isNotNull()
                      & ~F.isnan(F.col(value_col)))
            .select(F.col(key_col).alias("key"), F.col(time_col).alias("t"),
                    F.col(order_col).alias("seq"), F.col(value_col).alias("v")))
    rows, n_chunks = add_chunk(rows, "t", chunking, keys=["key"])


    def neighbours(w):
        return {"v1": F.lag("v", 1).over(w), "v2": F.lag("v", 2).over(w), "t1": F.lag("t", 1).over(w)}

    # The deadline state is empty before a row when the row before it was a
    # fall (falls clear it) or came more than `interval` earlier (any deadline
    # set by then has expired and is emitted before this row). Such rows start
    # a new piece; pieces are folded independently.
    near = lookback(rows, ["key"], ["t", "seq"], 2, neighbours, n_chunks=n_chunks)
    direction = F.when(F.col("v1").isNull() | (F.col("v") > F.col("v1")), F.lit(1)) \
        .when(F.col("v") < F.col("v1"), F.lit(-1)).otherwise(F.lit(0))
    prev_fell = F.col("v2").isNotNull() & (F.col("v1") < F.col("v2"))
    cut = F.col("t1").isNull() | (F.col("t") - F.col("t1") > interval)
    if cancel_on_fall:
        cut = cut | prev_fell
    flagged = near.select("key", "t", "seq", CHUNK, direction.alias("dir"),
                          F.when(cut, F.lit(1)).otherwise(F.lit(0)).alias("_start"))
    # The running sum reads its input twice.
    flagged = materialize(flagged, n_chunks)
    pieces = running(flagged, ["key"], ["t", "seq"], {"piece": Measure("sum", F.col("_start"))},
                     n_chunks=n_chunks)
    # Equal values change nothing; falls only count where they cancel a deadline.
    counting = F.col("dir") != 0 if cancel_on_fall else F.col("dir") > 0
    pieces = pieces.filter(counting).select("key", "piece", CHUNK, "t", "seq", "dir")
    if n_chunks == 1:
        return pieces.withColumnRenamed(CHUNK, "part")
    return _cut_long_pieces(materialize(pieces, n_chunks), interval)


def rising_alerts(df: DataFrame, key_col: str, time_col: str, value_col: str,
                  interval: int, order_col: str = "seq", cancel_on_fall: bool = True,
                  chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Alert at ``deadline`` when a key's value rose and did not fall for ``interval``.

    Per key in (time, order) order, starting with ``last = -inf`` and no
    deadline: before each row, a deadline earlier than the row's time is
    emitted and cleared; then a rise sets a deadline ``time + interval`` if none
    is set, a fall clears it, an equal value does nothing. A deadline still set
    after the last row is emitted. Rows with null time or null/NaN value are
    dropped. Output: ``key``, ``alert_time``.

    Pieces of a key's rows that start with no deadline are folded independently, so
    the rows of one key, and those of one long rise, are spread over many tasks.
    """
    pieces = rising_pieces(df, key_col, time_col, value_col, interval, order_col, cancel_on_fall, chunking)
    return (pieces.repartition("key", "piece", "part")
            .sortWithinPartitions("key", "piece", "part", "t", "seq")
            .mapInArrow(_fold_rising(interval), "key string, alert_time long"))
