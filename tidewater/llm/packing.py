"""Packing of tokenised documents into training sequences of bounded length.

Documents longer than a sequence are cut into full pieces; nothing else is cut.
The pieces are then placed best-fit, longest first. The plan needs only the number
of pieces of each length, at most ``capacity`` counts however large the corpus is:
sequences with equal free space are handled as one range. Pieces take their place
by joining the plan on their rank among the pieces of their length.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.arrow import record_batch, slices
from tidewater.llm.bpe import Encoder, read_vocabulary, tokenizer_path
from tidewater.session import new_work_dir
from tidewater.sources.tables import read_table

CAPACITY = 4096
END_ID = 1
PLAN_SCHEMA = ("length int, first_rank bigint, pieces bigint, per_sequence bigint, "
               "first_sequence bigint, first_offset bigint")


def cut_documents(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY,
                  end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Encode each whole text, append ``end_id`` and cut it into pieces of ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32``, the number of the task that
    made the piece and, if asked for, its ``ids``. A null or empty text is one piece
    that holds only ``end_id``; repeated rows are packed as often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    kept = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "ids"][:6 + with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = Encoder.for_task(shared.value), TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch, "text"):
                rows, pieces = [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    ids = np.append(encoder.encode(text), np.array([end_id], "<u4"))
                    for k, start in enumerate(range(0, len(ids), capacity)):
                        cut = ids[start:start + capacity]
                        rows.append((i, k, start, len(cut), zlib.crc32(cut.tobytes()), task))
                        if with_ids:
                            pieces.append(cut.astype(np.int32))
                source, *numbers = zip(*rows)
                columns = [part.column("doc_id").take(pa.array(source)),
                           *(pa.array(x, t) for x, t in zip(numbers, (
                               pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32())))]
                yield record_batch(columns + [pa.array(pieces)] * with_ids, names)

    id_type = kept.schema["doc_id"].dataType.simpleString()
    return kept.mapInArrow(run, f"doc_id {id_type}, piece int, start bigint, length bigint, "
                                "ids_crc32 bigint, task int" + ", ids array<int>" * with_ids)


def best_fit_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple]:
    """Places for ``counts[length]`` pieces of each length, as rows of ``PLAN_SCHEMA``.

    Lengths are placed in falling order, each piece into the fullest sequence that
    still takes it. Sequences with equal free space form ranges of consecutive
    numbers, so one step fills a whole range, as often as the length fits. A row says:
    the pieces ranked from ``first_rank`` fill sequences from ``first_sequence`` on,
    ``per_sequence`` to each, side by side from ``first_offset``.
    """
    plan: list[tuple] = []
    free: dict[int, list[tuple[int, int]]] = {}  # free space -> [(first sequence, sequences)]
    sizes: list[int] = []  # the keys of free, in order
    used = 0

    def put_back(space: int, first: int, n: int) -> None:
        if n and space:
            if space not in free:
                bisect.insort(sizes, space)
                free[space] = []
            free[space].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                space = sizes[at]
                first, n = free[space].pop()
                if not free[space]:
                    del free[space], sizes[at]
            else:
                space, first, n = capacity, used, -(-left // (capacity // length))
                used += n
            each = space // length
            full = min(n, left // each)
            if full:
                plan.append((length, rank, full * each, each, first, capacity - space))
                put_back(space - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < n and left:
                plan.append((length, rank, left, left, first + full, capacity - space))
                put_back(space - left * length, first + full, 1)
                full, left = full + 1, 0
            put_back(space, first + full, n - full)
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with ``length`` and ``task``.

    Ranks within a length are counted per task and shifted by what earlier tasks
    hold, so no window sees more rows than one task made, however common a length is.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(best_fit_plan(counts, capacity), PLAN_SCHEMA)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (pieces.groupBy("length", "task").count()
              .select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("shift")))
    own = Window.partitionBy("length", "task").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("own_rank", F.row_number().over(own) - 1)
              .join(shifts, ["length", "task"])
              .withColumn("rank", F.col("own_rank") + F.col("shift")))
    # The plan has a few rows per length up to the capacity, whatever the input.
    placed = ranked.join(F.broadcast(plan.withColumnRenamed("length", "planned")),
                         (F.col("length") == F.col("planned")) & (F.col("rank") >= F.col("first_rank"))
                         & (F.col("rank") < F.col("first_rank") + F.col("pieces")))
    place = F.col("rank") - F.col("first_rank")
    return placed.select(
        *(c for c in pieces.columns if c != "task"),
        (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + place % F.col("per_sequence") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY,
                   with_ids: bool = False) -> DataFrame:
    """Cut and pack whole documents; the encoded pieces are written once to the
    shared folder, since both the plan and the ranks need them."""
    path = new_work_dir(docs.sparkSession, "packing") + "/pieces"
    cut_documents(docs, vocabulary_path, capacity, with_ids=with_ids).write.parquet(path)
    return pack(docs.sparkSession.read.parquet(path), capacity)


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())
