"""Vectors compressed to a few small codes, one for each part of their dimensions.

Each part has a codebook of at most 256 entries, and a vector keeps the number of the
nearest entry for each of its parts. Codebooks are fitted in rounds: every part goes to
its nearest entry, then each entry moves to the mean of its parts.

Distances are taken on a trie. The distinct parts are sorted, so those that start with the
same components stand together, and their common start is a node of the trie. A
depth-first walk carries the distances of the node to all entries along, so common
starts are added up once. At the leaves, the smallest distance decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrow import record_batch
from tidewater.llm.components import side, written
from tidewater.llm.integer_vectors import integer_vectors, matrix
from tidewater.session import new_work_dir
from tidewater.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: So many leaves below one node are finished together, level by level.
LEAVES = 512


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the sorted distinct ``parts`` its nearest entry and the squared distance.
    Of entries at the same distance, the first counts."""
    n, width = parts.shape
    nearest, distance = np.empty(n, "i8"), np.empty(n, "i8")
    # Whether a part leaves the path of the one before it at this level or above.
    leaves_path = np.ones((n, width), bool)
    leaves_path[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)

    def finish(first: int, last: int, level: int, sums: np.ndarray) -> None:
        sums, node = sums[None], np.zeros(last - first, "i8")
        for k in range(level, width):
            new = leaves_path[first:last, k].copy()
            new[0] = True
            starts = np.flatnonzero(new)
            sums = sums[node[starts]] + (parts[first + starts, k, None] - entries[:, k]) ** 2
            node = np.cumsum(new) - 1
        nearest[first:last] = best = sums.argmin(axis=1)
        distance[first:last] = np.take_along_axis(sums, best[:, None], 1)[:, 0]

    waiting = [(0, n, 0, np.zeros(len(entries), "i8"))] if n else []
    while waiting:
        first, last, level, sums = waiting.pop()
        # Distinct parts differ at the last level at the latest, so a single child never ends the walk.
        children = np.append(first + np.flatnonzero(leaves_path[first:last, level]), last)
        children[0] = first
        at = 0
        while at < len(children) - 1:
            end = int(np.searchsorted(children, children[at] + LEAVES, "right")) - 1
            if end > at:
                finish(int(children[at]), int(children[end]), level, sums)
            else:
                end = at + 1
                waiting.append((int(children[at]), int(children[end]), level + 1,
                                sums + (parts[children[at], level] - entries[:, level]) ** 2))
            at = end
    return nearest, distance


def _cut(length: int, parts: int) -> list[slice]:
    """Consecutive parts of equal length; the last ones are shorter if it doesn't divide."""
    width = -(-length // parts)
    return [slice(k * width, min(length, (k + 1) * width)) for k in range(parts) if k * width < length]


def distinct_parts(vectors: DataFrame, cuts: list[slice]) -> DataFrame:
    """``position, part, copies``, in the order of the parts so that tasks hold whole branches."""
    pieces = F.array(*(F.struct(F.lit(k).alias("position"), F.slice("vector", c.start + 1, c.stop - c.start).alias("part"))
                       for k, c in enumerate(cuts)))
    counted = vectors.select(F.inline(pieces)).groupBy("position", "part").agg(F.count("*").alias("copies"))
    return counted.repartitionByRange("position", "part").sortWithinPartitions("position", "part")


def moved_entries(parts: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round. Tasks return sums for each entry, not single parts;
    the driver gets one row for each entry. Entries without parts stay."""
    widest = max(c.shape[1] for c in codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(c), widest + 1), "i8") for c in codebooks]
        for batch in batches:
            positions = batch.column("position").to_numpy()
            for k in np.unique(positions):
                rows = batch.filter(pa.array(positions == k))
                x, copies = matrix(rows.column("part")), rows.column("copies").to_numpy()
                nearest, _ = nearest_entries(x, codebooks[k])
                np.add.at(sums[k][:, :x.shape[1]], nearest, x * copies[:, None])
                np.add.at(sums[k][:, -1], nearest, copies)
        for k, total in enumerate(sums):
            used = np.flatnonzero(total[:, -1])
            yield record_batch([np.full(len(used), k), used, *total[used].T], names)

    names = ["position", "entry", *(f"s{i}" for i in range(widest)), "copies"]
    totals = parts.mapInArrow(run, ", ".join(f"{n} bigint" for n in names)).groupBy("position", "entry").agg(
        *(F.sum(n).alias(n) for n in names[2:]))
    moved = [c.copy() for c in codebooks]
    for position, entry, *sums, copies in totals.collect():
        moved[position][entry] = np.array(sums[:moved[position].shape[1]]) // copies
    return moved


def fit_codebooks(vectors: DataFrame, folder: str, parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS) -> list[np.ndarray]:
    """One matrix of entries per part, from stored ``id, vector``.

    The first entries are the parts of the vectors with the smallest ids (fewer than
    ``entries`` if there are fewer vectors)."""
    start = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    if not start:
        return []
    first = np.array([r["vector"] for r in start], "i8")
    cuts = _cut(first.shape[1], parts)
    codebooks = [first[:, c] for c in cuts]
    distinct = written(distinct_parts(vectors, cuts), folder, "parts")
    for _ in range(rounds):
        codebooks = moved_entries(distinct, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``vectors`` (``id, label, vector``) as ``id, label, codes, error``: the nearest entry
    for each part, and the squared distances to them in total."""
    cuts = _cut(sum(c.shape[1] for c in codebooks), len(codebooks)) if codebooks else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector")) if batch.num_rows else np.empty((0, 0), "i8")
            codes, error = np.empty((len(x), len(cuts)), "i4"), np.zeros(len(x), "i8")
            for k, c in enumerate(cuts if len(x) else []):
                parts, place = np.unique(x[:, c], axis=0, return_inverse=True)
                nearest, distance = nearest_entries(parts, codebooks[k])
                codes[:, k] = nearest[place]
                error += distance[place]
            yield record_batch([batch.column("id"), batch.column("label"),
                                pa.array(list(codes), pa.list_(pa.int32())), error], ["id", "label", "codes", "error"])

    id_type, label_type = (vectors.schema[c].dataType.simpleString() for c in ("id", "label"))
    return vectors.select("id", "label", "vector").mapInArrow(
        run, f"id {id_type}, label {label_type}, codes array<int>, error bigint")


def compressed(rows: DataFrame, scale: int = 1024) -> tuple[DataFrame, list[np.ndarray]]:
    """The embeddings ``(vec_id, embedding, label)`` as ``id, label, codes, error``, and the
    codebooks that give the vectors back.

    Vectors that are null or empty, hold null or non-finite components or differ in
    length from most are left out. Repeated rows and null ids get a row each, and other
    columns are ignored. Without vectors there are no codebooks.
    """
    folder = new_work_dir(rows.sparkSession, "vector-codes")
    vectors = written(integer_vectors(rows.select(F.col("vec_id").alias("id"), "label", "embedding"),
                                      F.col("embedding"), scale).select("id", "label", "vector"), folder, "vectors")
    codebooks = fit_codebooks(vectors, folder)
    return written(encode(vectors, codebooks), folder, "codes"), codebooks


def vector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's code with its error and that of all vectors with its label."""
    codes, codebooks = compressed(read_table(spark, data_dir, "embeddings"))
    listed = ",".join(str(v) for c in codebooks for v in c.ravel().tolist())
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    return codes.join(side(by_label), F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias("vec_id"), F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256"))
