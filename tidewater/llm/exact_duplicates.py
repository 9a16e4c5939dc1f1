"""Exact deduplication of texts with an extendible-hash index on shared files.

Texts count as equal when they are the same after every run of blanks became one space.

1. Each task lists its own different texts once, with how many rows hold them. These
   entries lie in shared files, so a text that fills a third of all rows is reduced to
   about one entry for each task before anything is shuffled.
2. A directory splits the range of hash keys into buckets. It starts with one bucket and
   doubles while a bucket holds too many bytes, so crowded ranges are split further.
3. Each bucket has one owner task. It reads its entries in the order of their keys, and
   compares the bytes of those with equal keys: different texts with one key form a
   chain. Only keys that occur in several entries get this far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrow import BATCH_BYTES, slices
from tidewater.llm.components import side, written
from tidewater.session import new_work_dir
from tidewater.sources.tables import read_table

#: The directory has at most 2^16 slots; a bucket of one slot is not split further.
DEPTH = 16
BUCKET_BYTES = 16 << 20
#: A task keeps different texts of so many bytes to find repeats, then starts anew.
HELD_BYTES = 32 << 20


def normalised(text: bytes) -> bytes:
    """The text with each run of blanks (space, tab to carriage return) as one space."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return b" ".join([b""] * text[:1].isspace() + words + [b""] * text[-1:].isspace())


def _first(doc_id, row: int) -> tuple:
    """What the smallest id is found by: null ids come last, then the order of rows."""
    return doc_id is None, doc_id, row


def catalogue(docs: DataFrame, key_bytes: int = 8) -> DataFrame:
    """One row ``(entry, row, doc_id)`` per document, and one per entry, which also has
    ``key, digest, copies, n_bytes, text``; its ``doc_id`` and ``row`` are those of its first document.
    """
    id_type = docs.schema["doc_id"].dataType
    schema = (f"entry bigint, row bigint, doc_id {id_type.simpleString()}, "
              "key bigint, digest binary, copies bigint, n_bytes bigint, text binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = count(TaskContext.get().partitionId() << 36)
        entries: dict[bytes, list] = {}
        held = 0
        types = None

        def batch_of(columns: list) -> pa.RecordBatch:
            columns += [[None] * len(columns[0])] * (8 - len(columns))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[
                "entry", "row", "doc_id", "key", "digest", "copies", "n_bytes", "text"])

        def listed() -> Iterator[pa.RecordBatch]:
            part, size = [], 0
            for text, (entry, copies, (_, doc_id, row)) in entries.items():
                digest = hashlib.sha256(text).digest()
                key = int.from_bytes(digest[:key_bytes].ljust(8, b"\0"), "big", signed=True)
                part.append((entry, row, doc_id, key, digest, copies, len(text), text))
                size += len(text)
                if size > BATCH_BYTES:
                    yield batch_of([list(c) for c in zip(*part)])
                    part, size = [], 0
            if part:
                yield batch_of([list(c) for c in zip(*part)])

        for batch in batches:
            types = [pa.int64(), pa.int64(), batch.column("doc_id").type, pa.int64(), pa.binary(), pa.int64(),
                     pa.int64(), pa.binary()]
            for part in slices(batch, "text"):
                ids, own, numbers = part.column("doc_id").to_pylist(), [], []
                for doc_id, text in zip(ids, part.column("text").cast(pa.binary()).to_pylist()):
                    text, row = normalised(text or b""), next(rows)
                    entry = entries.get(text)
                    if entry is None:
                        entry = entries[text] = [row, 0, _first(doc_id, row)]
                        held += len(text) + 300
                    entry[1] += 1
                    entry[2] = min(entry[2], _first(doc_id, row))
                    own.append(entry[0])
                    numbers.append(row)
                yield batch_of([own, numbers, ids])
                if held > HELD_BYTES:
                    yield from listed()
                    entries, held = {}, 0
        yield from listed()

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def directory(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket of each slot, given the bytes in each of 2^n slots of the key range.

    All slots start in one bucket. While the directory doubles, overfull buckets are
    split in two halves and the others stay as they are."""
    slots = np.arange(len(sizes))
    depth = np.zeros(len(sizes), "i8")
    top = len(sizes).bit_length() - 1
    for level in range(top):
        held = np.repeat(sizes.reshape(1 << level, -1).sum(axis=1), len(sizes) >> level)
        depth[(depth == level) & (held > capacity)] += 1
    start = slots & -(1 << (top - depth))
    return np.cumsum(start == slots) - 1


def with_buckets(entries: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """The entries with the number of their ``bucket``, and how many buckets there are."""
    slot = F.shiftrightunsigned("key", 64 - DEPTH)
    sizes = np.zeros(1 << DEPTH, "i8")
    for row in entries.groupBy(slot.alias("slot")).agg(F.sum("n_bytes").alias("n")).collect():
        sizes[row["slot"]] = row["n"]
    buckets = directory(sizes, capacity)
    starts = [*np.flatnonzero(np.diff(buckets, prepend=-1)).tolist(), len(buckets)]
    slots = entries.sparkSession.createDataFrame(
        list(zip(range(len(starts)), starts, starts[1:])), "bucket int, start bigint, end bigint").select(
        "bucket", F.expr("explode(sequence(start, end - 1))").alias("slot"))
    return entries.withColumn("slot", slot).join(F.broadcast(slots), "slot").drop("slot"), len(starts) - 1


def resolved(entries: DataFrame, capacity: int) -> DataFrame:
    """``entry, keep_row, keep_id, group_size`` for each entry, compared with all others."""
    id_type = entries.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, chain, done, id_type = None, {}, [], None

        def close() -> None:
            for members, total, (_, doc_id, row) in chain.values():
                done.extend((entry, row, doc_id, total) for entry in members)
            chain.clear()

        def result() -> pa.RecordBatch:
            columns = [list(c) for c in zip(*done)] or [[]] * 4
            done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), id_type, pa.int64()))],
                names=["entry", "keep_row", "keep_id", "group_size"])

        for batch in batches:
            id_type = batch.column("doc_id").type
            for part in slices(batch, "text"):
                for k, entry, row, doc_id, copies, text in zip(*(part.column(c).to_pylist() for c in (
                        "key", "entry", "row", "doc_id", "copies", "text"))):
                    if k != key:
                        close()
                        key = k
                    same = chain.setdefault(text, [[], 0, _first(doc_id, row)])
                    same[0].append(entry)
                    same[1] += copies
                    same[2] = min(same[2], _first(doc_id, row))
                yield result()
        if chain:
            close()
            yield result()

    placed, n = with_buckets(entries, capacity)
    return (placed.repartitionById(n, F.col("bucket")).sortWithinPartitions("key")
            .select("key", "entry", "row", "doc_id", "copies", "text")
            .mapInArrow(run, f"entry bigint, keep_row bigint, keep_id {id_type}, group_size bigint"))


def exact_groups(docs: DataFrame, key_bytes: int = 8, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every row of ``(doc_id, text)`` as ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of the rows with equal texts that with the smallest id stays; ``keep_id`` names it.
    Null texts count as empty. Null ids come last; of rows that share the smallest id just
    one is ``kept``. The digest is that of the text with its blanks normalised. Other
    columns are ignored, and an empty table gives an empty result. ``key_bytes`` is how
    much of the digest serves as hash key.
    """
    folder = new_work_dir(docs.sparkSession, "exact-duplicates")
    rows = written(catalogue(docs, key_bytes), folder, "rows")
    entries = rows.filter("key is not null")
    repeated = written(entries.groupBy("key").count().filter("count > 1").select("key"), folder, "repeated")
    groups = written(resolved(entries.join(side(repeated), "key", "left_semi"), bucket_bytes), folder, "groups")
    own = entries.select("entry", "digest", F.struct(
        F.col("row").alias("keep_row"), F.col("doc_id").alias("keep_id"), F.col("copies").alias("group_size")).alias("own"))
    whole = own.join(side(groups.select("entry", F.struct("keep_row", "keep_id", "group_size").alias("all"))),
                     "entry", "left").select("entry", "digest", F.coalesce("all", "own").alias("group"))
    return rows.filter("key is null").select("entry", "row", "doc_id").join(whole, "entry").select(
        "doc_id", "group.keep_id", "group.group_size", (F.col("row") == F.col("group.keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal ones."""
    return exact_groups(read_table(spark, data_dir, "documents"))
