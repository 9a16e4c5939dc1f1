"""Hard negatives: rows of another label that score almost as high as a positive.

Candidates lie in Parquet blocks. They are sorted by label and then along a Hilbert curve,
so the rows of a block are close in every dimension, and each block has a zone map: the
smallest and largest value of each dimension. For an anchor these intervals bound the
score of every row in a block. Only blocks that can reach one of the anchor's score windows
are read for it.

Anchors are taken some thousands at a time. Every task keeps the best rows for each of
their windows, which narrows the windows as it goes on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.arrow import record_batch
from tidewater.llm.components import written
from tidewater.llm.hilbert import hilbert_places
from tidewater.llm.integer_vectors import integer_vectors, matrix
from tidewater.session import new_work_dir

BLOCK = 512
BITS = 4
#: Anchors whose windows are searched in one pass over the blocks.
ANCHORS = 8192
#: Rows found are cut to the best of each window when there are so many.
HELD = 1 << 20
LEAST, MOST = -(1 << 62), 1 << 62


def candidate_blocks(vectors: DataFrame, folder: str) -> DataFrame:
    """``vectors`` (``id, group, vector``) as stored blocks with their zone maps.

    Each folder ``part`` holds the blocks that one task made; folders without a needed
    block are not opened."""
    edges = vectors.agg(F.min(F.array_min("vector")).alias("low"), F.max(F.array_max("vector")).alias("high")).first()
    low, size = edges["low"] or 0, (edges["high"] or 0) - (edges["low"] or 0) + 1

    def places(column: pa.Array) -> pa.Array:
        return pa.array(hilbert_places((matrix(column) - low << BITS) // size, BITS), pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(start, BLOCK)
                x, groups = matrix(rows.column("vector")).astype("i4"), rows.column("group").to_numpy()
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "first_group": groups[0], "last_group": groups[-1], "low": x.min(axis=0),
                    "high": x.max(axis=0), "ids": rows.column("id").to_numpy(), "groups": groups, "vectors": x.ravel()}],
                    schema)

    numbers, values = pa.list_(pa.int64()), pa.list_(pa.int32())
    schema = pa.schema([("part", pa.int32()), ("first_group", pa.int64()), ("last_group", pa.int64()), ("low", values),
                        ("high", values), ("ids", numbers), ("groups", numbers), ("vectors", values)])
    order = ("group", "place", "id")
    placed = written(vectors.withColumn("place", F.arrow_udf(places, "binary")("vector")), folder, "placed")
    placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("place").mapInArrow(
        run, "part int, first_group bigint, last_group bigint, low array<int>, high array<int>, "
             "ids array<bigint>, groups array<bigint>, vectors array<int>").write.partitionBy("part").parquet(
        f"{folder}/blocks")
    return vectors.sparkSession.read.schema(
        "first_group bigint, last_group bigint, low array<int>, high array<int>, ids array<bigint>, "
        "groups array<bigint>, vectors array<int>, part int").parquet(f"{folder}/blocks")


class Search:
    """The score windows of some anchors, and the best ``k`` rows found in each.

    ``anchors`` has ``id, group, vector, windows``; a window is ``(name, low, high)`` and
    both ends belong to it. With ``same``, rows of the anchor's own group are sought (but
    not the anchor itself), otherwise those of all others."""

    def __init__(self, anchors: pa.Table, same: bool, k: int):
        rows = anchors.combine_chunks()
        windows = rows.column("windows").combine_chunks()
        self.same, self.k = same, k
        self.ids, self.groups = rows.column("id").to_numpy(), rows.column("group").to_numpy()
        self.x = matrix(rows.column("vector").combine_chunks()) if len(self.ids) else np.empty((0, 0), "i8")
        self.sizes = np.diff(windows.offsets.to_numpy())
        self.first = np.cumsum(self.sizes) - self.sizes
        members = windows.flatten()
        self.names, self.low, self.high = (members.field(c).to_numpy().copy() for c in ("name", "low", "high"))
        self.found = [np.empty((0, 3), "i8")]
        self._narrow()

    def _narrow(self) -> None:
        if len(self.ids):
            self.least = np.minimum.reduceat(self.low, self.first)
            self.most = np.maximum.reduceat(self.high, self.first)

    def readers(self, first_group: int, last_group: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The anchors for which a block with this zone map may hold something."""
        if not len(self.ids):
            return self.ids
        rising, falling = np.maximum(self.x, 0), np.minimum(self.x, 0)
        within = (rising @ high + falling @ low >= self.least) & (rising @ low + falling @ high <= self.most)
        if self.same:
            return np.flatnonzero(within & (first_group <= self.groups) & (self.groups <= last_group))
        return np.flatnonzero(within & ((first_group != self.groups) | (self.groups != last_group)))

    def read(self, readers: np.ndarray, ids: np.ndarray, groups: np.ndarray, x: np.ndarray) -> None:
        """Compare a block with its readers."""
        for start in range(0, len(readers), BLOCK):
            a = readers[start:start + BLOCK]
            own = self.x[a]
            exact = x.shape[1] * float(np.abs(own).max()) * float(np.abs(x).max()) < 2 ** 53
            scores = (own.astype("f8") @ x.T.astype("f8")).astype("i8") if exact else own @ x.T
            fits = (scores >= self.least[a, None]) & (scores <= self.most[a, None])
            fits &= (groups == self.groups[a, None]) == self.same
            if self.same:
                fits &= ids != self.ids[a, None]
            at, row = np.nonzero(fits)
            # Each of them may lie in several windows of its anchor.
            sizes = self.sizes[a[at]]
            window = np.repeat(self.first[a[at]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            score, other = np.repeat(scores[at, row], sizes), np.repeat(ids[row], sizes)
            inside = (self.low[window] <= score) & (score <= self.high[window])
            self.found.append(np.column_stack([window, score, other])[inside])
            if sum(map(len, self.found)) > HELD:
                self.best()

    def best(self) -> np.ndarray:
        """``(window, score, id)`` of the best rows so far. Full windows get narrower."""
        rows = np.concatenate(self.found)
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        starts = np.flatnonzero(np.diff(rows[:, 0], prepend=-1))
        rank = np.arange(len(rows)) - np.repeat(starts, np.diff(np.append(starts, len(rows))))
        last = rows[rank == self.k - 1]
        self.low[last[:, 0]] = np.maximum(self.low[last[:, 0]], last[:, 1])
        self._narrow()
        self.found = [rows[rank < self.k]]
        return self.found[0]


def best_in_windows(blocks: DataFrame, anchors: DataFrame, same: bool, k: int, folder: str) -> DataFrame:
    """``anchor, name, score, other``: the best ``k`` rows in each window of the anchors."""
    slices = max(1, -(-anchors.count() // ANCHORS))
    zone = ("first_group", "last_group", "low", "high")
    paths = []
    for number in range(slices):
        some = anchors.filter(F.pmod(F.xxhash64("id"), F.lit(slices)) == number).toArrow()

        def zones(batch: pa.RecordBatch) -> Iterator[tuple]:
            columns = [batch.column(c) for c in zone]
            for i in range(batch.num_rows):
                yield columns[0][i].as_py(), columns[1][i].as_py(), *(
                    c[i].values.to_numpy().astype("i8") for c in columns[2:])

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = Search(some, same, k)
            for batch in batches:
                needed = [len(search.readers(*z)) > 0 for z in zones(batch)]
                yield batch.select(["part"]).filter(pa.array(needed, pa.bool_()))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = Search(some, same, k)
            for batch in batches:
                for i, z in enumerate(zones(batch)):
                    readers = search.readers(*z)
                    if len(readers):
                        ids, groups, x = (batch.column(c)[i].values.to_numpy() for c in ("ids", "groups", "vectors"))
                        search.read(readers, ids, groups, x.astype("i8").reshape(len(ids), -1))
            window, score, other = search.best().T
            anchor = np.repeat(search.ids, search.sizes)
            yield record_batch([anchor[window], search.names[window], score, other], ["anchor", "name", "score", "other"])

        parts = [r["part"] for r in blocks.select("part", *zone).mapInArrow(choose, "part int").distinct().collect()]
        rank = F.row_number().over(Window.partitionBy("anchor", "name").orderBy(F.desc("score"), "other"))
        paths.append(f"{folder}/{'positives' if same else 'negatives'}-{number}")
        (blocks.filter(F.col("part").isin(parts)).select(*zone, "ids", "groups", "vectors")
         .mapInArrow(run, "anchor bigint, name bigint, score bigint, other bigint")
         .withColumn("rank", rank).filter(F.col("rank") <= k).write.parquet(paths[-1]))
    return blocks.sparkSession.read.parquet(*paths)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256) -> DataFrame:
    """For each row that ``is_anchor`` (an expression on ``id``) and each of its positives, the
    best negatives: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, embedding, label``. Scores are inner products of vectors of
    integers, ``floor(scale * x)`` each, and ties go to the smaller id. An anchor's positives
    are the best other rows with its label. A negative has another label and scores at
    most as high as the positive, and at least ``least_percent`` of that.

    Rows take no part if their id or label is null, or if their vector is null or empty,
    holds null or non-finite components or differs in length from most. Rows with one id
    count once, with the smallest vector. Other columns are ignored. Anchors without
    positives, and positives without negatives, give no rows.
    """
    folder = new_work_dir(rows.sparkSession, "hard-negatives")
    usable = integer_vectors(rows.select(F.col("vec_id").alias("id"), "label", "embedding").filter(
        "id is not null and label is not null"), F.col("embedding"), scale)
    vectors = written(usable.select("id", "vector", F.xxhash64("label").alias("group")).groupBy("id").agg(
        F.min(F.struct("vector", "group")).alias("v")).select("id", "v.group", "v.vector"), folder, "vectors")
    blocks = candidate_blocks(vectors, folder)
    anchors = vectors.filter(is_anchor)

    def window(name: Column, low: Column, high: Column) -> Column:
        return F.struct(name.cast("bigint").alias("name"), low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))

    everything = F.array(window(F.lit(0), F.lit(LEAST), F.lit(MOST)))
    near = best_in_windows(blocks, anchors.withColumn("windows", everything), True, positives, folder)
    score = F.col("score")
    lowest = F.expr(f"(cast(score as decimal(20, 0)) * {least_percent} + 99) div 100")
    windows = near.filter("score >= 0").groupBy(F.col("anchor").alias("id")).agg(F.collect_list(
        window(F.col("other"), lowest, score)).alias("windows"))
    far = best_in_windows(blocks, anchors.join(windows, "id"), False, negatives, folder)
    return far.select("anchor", F.col("name").alias("other"), "rank", F.col("other").alias("negative_id"),
                      F.col("score").alias("negative_score")).join(
        near.select("anchor", "other", F.col("score").alias("positive_score")), ["anchor", "other"]).select(
        F.col("anchor").alias("anchor_id"), F.col("other").alias("positive_id"), "rank", "negative_id",
        "positive_score", "negative_score")
