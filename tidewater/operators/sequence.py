"""Per-key computations in arrival or event-time order, safe for hot keys.

Running aggregates and short look-back frames (``lag``, ``ROWS BETWEEN k
PRECEDING AND CURRENT ROW``) are naturally written as a window partitioned by
the key. A single window partition is processed by one task, so a key holding a
third of all rows would put a third of the data into one task.

Both helpers here cut the order range into chunks of bounded size and treat
``(key, chunk)`` as the window partition:

* ``running`` aggregates whole chunks (a partial aggregate, so nothing large is
  shuffled), prefix-combines the chunk totals per key and adds each combined
  total as one extra row at the head of its chunk; a single window pass then
  gives every row its value.
* ``lookback`` copies the last ``k`` rows of each chunk (a per-task top-k before
  the shuffle) into the chunks that follow, so one window pass sees every row
  a chunk's first rows look back to.

Either way the input rows go through one shuffle, on ``(key, chunk)``.

When all rows fit in one chunk both reduce to the plain window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewater.operators.enrich import is_small

CHUNK = "_chunk"


@dataclass(frozen=True)
class Chunking:
    """How finely the order range is cut.

    A chunk holds about ``rows_per_chunk`` rows, and hardly more than twice as many.
    """
    rows_per_chunk: int = 1 << 20


DEFAULT_CHUNKING = Chunking()


def _range_starts(df: DataFrame, order_col: str, n: int) -> list[float]:
    """Where each of ``n`` ranges of the order column with about equally many rows
    starts, but for the first. Only that column is dealt out by range."""
    values = df.select(F.col(order_col).cast("double").alias("_v")).filter("_v is not null and not isnan(_v)")
    ranges = values.repartitionByRange(n, "_v").select("_v", F.spark_partition_id().alias("_range"))
    return sorted(r["_v"] for r in ranges.groupBy("_range").agg(F.min("_v").alias("_v")).collect())[1:]


def add_chunk(df: DataFrame, order_col: str, chunking: Chunking = DEFAULT_CHUNKING,
              min_chunks: int = 1, keys: Sequence[str] = ()) -> tuple[DataFrame, int]:
    """Add ``_chunk``: ranges of ``order_col`` holding about equally many rows.

    Returns the frame and the number of ranges. A row count sizes their number, and
    they hold about equally many rows, so a burst of rows in a narrow range is split as
    finely as any other; each row's range is found by binary search. Rows with a null
    order value come first. ``min_chunks`` spreads even small inputs over that many
    chunks (used when there is no key to spread the work).

    With ``keys``, only hot keys are cut: keys with more rows than one chunk holds. The
    rows of each are counted per range, and neighbouring ranges are joined until they
    fill a chunk, so a key gets as many chunks as its own size needs, from chunk 1 on.
    Every other key stays whole in chunk 0. One pass finds whether any key is hot.
    """
    keys = list(keys)
    whole = df.withColumn(CHUNK, F.lit(0)), 1
    if keys:
        sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        is_hot = F.col("_rows") > chunking.rows_per_chunk
        n, n_hot = sizes.agg(F.coalesce(F.sum("_rows"), F.lit(0)), F.count_if(is_hot)).first()
        if n_hot == 0:
            return whole
    else:
        n = df.count()
    n_chunks = max(1, min(max(min_chunks, math.ceil(n / chunking.rows_per_chunk)), n))
    if n_chunks == 1:
        return whole
    cut = df
    if keys:
        hot = materialize(sizes.filter(is_hot).select(*[F.col(k).alias(f"_hot_{k}") for k in keys]))
        cut = df.join(F.broadcast(hot) if is_small(hot) else hot,
                      [df[k].eqNullSafe(F.col(f"_hot_{k}")) for k in keys], "left_semi")
    splits = sorted(set(_range_starts(cut, order_col, n_chunks)))
    if not splits:
        return whole
    bucketizer = Bucketizer(splits=[-math.inf, *splits, math.inf], inputCol="_order_value",
                            outputCol="_bucket", handleInvalid="keep")

    def ranged(rows: DataFrame) -> DataFrame:
        return bucketizer.transform(rows.withColumn("_order_value", F.col(order_col).cast("double"))).withColumn(
            CHUNK, F.when(F.col(order_col).isNull(), F.lit(-1)).otherwise(F.col("_bucket").cast("int"))
        ).select(*df.columns, CHUNK)

    if not keys:
        return ranged(df), len(splits) + 1
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    # Few rows, but each use would count the whole input again.
    pieces = materialize(ranged(cut).groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias("_rows")).select(
        *[F.col(k).alias(f"_hot_{k}") for k in keys], F.col(CHUNK).alias("_range"),
        (F.floor(before / chunking.rows_per_chunk) + 1).cast("int").alias("_piece")))
    rows = ranged(df)
    same = [rows[k].eqNullSafe(F.col(f"_hot_{k}")) for k in keys] + [rows[CHUNK] == F.col("_range")]
    chunked = rows.join(F.broadcast(pieces) if is_small(pieces) else pieces, same, "left")
    return chunked.select(*df.columns, F.coalesce("_piece", F.lit(0)).alias(CHUNK)), len(splits) + 1


def materialize(df: DataFrame, n_chunks: int = 2) -> DataFrame:
    """Write an intermediate result once to the shared checkpoint folder when the
    input spans several chunks, so the branches of a following scan read it
    instead of recomputing it (a single chunk is cheap to recompute). Without a
    number of chunks it is always written."""
    if n_chunks <= 1:
        return df
    from tidewater.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _prepare(df: DataFrame, order: Sequence[str | Column], chunking: Chunking,
             n_chunks: int | None, keys: Sequence[str] = ()) -> tuple[DataFrame, int, bool]:
    """Returns (chunked frame, chunk count, whether this call added the column)."""
    if CHUNK in df.columns:
        return df, (n_chunks or 2), False
    if not isinstance(order[0], str):
        raise ValueError("the first order column must be given by name")
    # Without a key, the chunks are the only unit of parallelism.
    min_chunks = 1 if keys else df.sparkSession.sparkContext.defaultParallelism
    out, count = add_chunk(df, order[0], chunking, min_chunks, keys)
    return out, count, True


# --- running aggregates ------------------------------------------------------

@dataclass(frozen=True)
class Measure:
    """A running aggregate: ``kind`` in count, sum, max, min, first.

    ``inclusive=False`` gives the value over the rows strictly before the row.
    """
    kind: str
    expr: Column
    inclusive: bool = True


def _window_agg(kind: str, expr: Column, order: Sequence[Column]) -> Column:
    if kind == "count":
        return F.count(expr)
    if kind == "sum":
        return F.sum(expr)
    if kind == "max":
        return F.max(expr)
    if kind == "min":
        return F.min(expr)
    if kind == "first":
        return F.first(expr, ignorenulls=False)
    raise ValueError(f"unknown running aggregate {kind!r}")


def _offset(kind: str, total: Column, w: WindowSpec) -> Column:
    if kind in ("count", "sum"):
        return F.sum(total).over(w)
    if kind == "max":
        return F.max(total).over(w)
    if kind == "min":
        return F.min(total).over(w)
    return F.first(total, ignorenulls=True).over(w)


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
            measures: dict[str, Measure], chunking: Chunking = DEFAULT_CHUNKING,
            n_chunks: int | None = None) -> DataFrame:
    """Add one column per measure: its value over the key's rows up to each row.

    ``order`` must be unique within a key (for example a sequence number); the
    first order column must be numeric, and chunks are cut on it. A frame that
    already has ``_chunk`` (from ``add_chunk``) is used as cut, with ``n_chunks``.

    Each chunk after a key's first gets one extra row, sorted before its real
    rows, that carries the measures over all earlier chunks (from a partial
    aggregate per chunk and a window over that small table). One window pass
    over ``(key, chunk)`` then yields the running values; the input rows are
    shuffled once and nothing is joined.
    """
    order_c = _order_cols(order)
    keys = list(keys)
    df, count, added = _prepare(df, order, chunking, n_chunks, keys)
    cols = [c for c in df.columns if not (added and c == CHUNK)]
    if count == 1:
        w = Window.partitionBy(*keys).orderBy(*order_c)
        return df.select(*cols, *[
            _window_agg(m.kind, m.expr, order_c).over(_frame(w, m.inclusive)).alias(name)
            for name, m in measures.items()])
    part = keys + [CHUNK]
    # Counts are carried as sums of 0/1, and first values as one-field structs.
    folded = {name: ("sum", F.when(m.expr.isNotNull(), F.lit(1)).otherwise(F.lit(0)))
              if m.kind == "count" else
              ("first", F.struct(m.expr.alias("v"))) if m.kind == "first" else (m.kind, m.expr)
              for name, m in measures.items()}
    values = df.select(*df.columns, *[e.alias(f"_v_{n}") for n, (_, e) in folded.items()],
                       F.lit(1).alias("_real"))
    totals = values.groupBy(*part).agg(*[
        (F.min_by(F.col(f"_v_{n}"), F.struct(*order_c)) if kind == "first"
         else _window_agg(kind, F.col(f"_v_{n}"), order_c)).alias(f"_t_{n}")
        for n, (kind, _) in folded.items()])
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *part, F.count(F.lit(1)).over(earlier).alias("_earlier"),
        *[_offset(kind, F.col(f"_t_{n}"), earlier).alias(f"_v_{n}") for n, (kind, _) in folded.items()])
    fill = [F.lit(None).cast(df.schema[c].dataType).alias(c) for c in df.columns if c not in part]
    carried = carried.filter(F.col("_earlier") > 0).select(
        *part, *fill, *[f"_v_{n}" for n in folded], F.lit(0).alias("_real"))
    combined = values.unionByName(carried)
    w = Window.partitionBy(*part).orderBy(F.col("_real"), *order_c)
    out = combined.select("*", *[
        _window_agg(kind, F.col(f"_v_{n}"), order_c).over(_frame(w, measures[n].inclusive)).alias(f"_r_{n}")
        for n, (kind, _) in folded.items()]).filter(F.col("_real") == 1)
    return out.select(*cols, *[_finish(measures[n].kind, F.col(f"_r_{n}")).alias(n) for n in folded])


def _finish(kind: str, value: Column) -> Column:
    if kind == "count":
        return F.coalesce(value, F.lit(0)).cast("long")
    if kind == "first":
        return value["v"]
    return value


def _frame(w: WindowSpec, inclusive: bool) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)


# --- short look-back frames --------------------------------------------------

def lookback(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], k: int,
             build: Callable[[WindowSpec], dict[str, Column]],
             chunking: Chunking = DEFAULT_CHUNKING, n_chunks: int | None = None) -> DataFrame:
    """Add the columns ``build(w)`` returns, where every expression looks at most
    ``k`` rows back along ``w`` (a window ordered by ``order`` within the key).

    The last ``k`` rows of every chunk are copied into the chunks that follow
    (as far as they are among the ``k`` rows before a chunk's first row), so
    each chunk's window sees the rows its first rows look back to. Those copies
    are found with a rank filter that Spark applies per task before shuffling,
    and the one full shuffle is the window's own.
    """
    order_c = _order_cols(order)
    keys = list(keys)
    df, count, added = _prepare(df, order, chunking, n_chunks, keys)
    cols = [c for c in df.columns if not (added and c == CHUNK)]
    if count == 1:
        w = Window.partitionBy(*keys).orderBy(*order_c)
        return df.select(*cols, *[c.alias(n) for n, c in build(w).items()])
    last_first = Window.partitionBy(*keys, CHUNK).orderBy(*[o.desc_nulls_last() for o in order_c])
    ends = df
    if keys:  # only the keys that are cut have chunks that follow
        cut = df.filter(F.col(CHUNK) > 0).select(*[F.col(c).alias(f"_cut_{c}") for c in keys]).distinct()
        ends = df.join(F.broadcast(cut) if is_small(cut) else cut,
                       [F.col(c).eqNullSafe(F.col(f"_cut_{c}")) for c in keys], "left_semi")
    tails = ends.withColumn("_rd", F.row_number().over(last_first)).filter(F.col("_rd") <= k).drop("_rd")
    along = Window.partitionBy(*keys).orderBy(F.col(CHUNK), *order_c)
    ahead = F.array(*[F.lead(CHUNK, j).over(along) for j in range(1, k + 1)])
    targets = F.array_distinct(F.filter(ahead, lambda c: c.isNotNull() & (c != F.col(CHUNK))))
    carried = tails.withColumn("_targets", targets).select(
        *[c for c in df.columns if c != CHUNK], F.explode("_targets").alias(CHUNK))
    combined = (df.withColumn("_carried", F.lit(False))
                .unionByName(carried.withColumn("_carried", F.lit(True))))
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order_c)
    out = combined.select("*", *[c.alias(n) for n, c in build(w).items()])
    return out.filter(~F.col("_carried")).select(*cols, *build(w).keys())
