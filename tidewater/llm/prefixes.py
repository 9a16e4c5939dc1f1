"""The rarest shingles of each text, by the number of texts that have them.

Counting shingles and telling every text the counts of its own would move each shingle
several times, with the ids of its text. Instead, tasks read about two megabytes of text at a
time, a block, and send its different shingles to the bucket of their hash range, packed.
The bucket adds up the counts of all blocks and answers each block with those of its
shingles that more than one text has. A shingle that many texts of a block have is sent
once, so a very common one is no burden for its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrow import record_batch, slices
from tidewater.llm.screening import BLOCK_ROWS, most_alone
from tidewater.llm.shingles import shingle_set

BUCKET_SHINGLES = 1 << 20
BLOCK_BYTES = 2 << 20
#: Stands for the place of a shingle that several texts of a block have.
SHARED = 0xFFFF

#: A block's list of texts has ``set_ids`` and ``sizes``, and the places of shared shingles;
#: its other rows are for one bucket each.
_SENT = "block bigint, bucket int, set_ids binary, sizes binary, shingles binary, places binary, texts binary"
_FOUND = "set_id bigint, n int, share double, shingle bigint, at int"


def _names(schema: str) -> list[str]:
    return [f.split()[0] for f in schema.split(", ")]


def _sent(texts: DataFrame, buckets: int) -> DataFrame:
    """The shingles of each block of the texts ``(set_id, text)`` for each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 24
        for batch in batches:
            for part in (some.slice(i, BLOCK_ROWS) for some in slices(batch, "text", BLOCK_BYTES)
                         for i in range(0, some.num_rows, BLOCK_ROWS)):
                sets = [shingle_set(t.as_py()) for t in part.column("text")]
                sizes = np.array([len(s) for s in sets], "i4")
                values = np.concatenate(sets)
                order = np.argsort(values, kind="stable")
                values, place = values[order], np.repeat(np.arange(len(sets)), sizes)[order].astype("u2")
                starts = np.flatnonzero(np.diff(values, prepend=~values[:1]))
                count = np.diff(starts, append=len(values))
                shared = np.repeat(count > 1, count)
                rows = [(block, block % buckets, part.column("set_id").to_numpy().tobytes(), sizes.tobytes(),
                         values[shared].tobytes(), place[shared].tobytes(), None)]
                values, place = values[starts], np.where(count > 1, SHARED, place[starts]).astype("u2")
                bucket = (values >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                for b in np.flatnonzero(np.diff(cuts)):
                    by_place = np.argsort(place[cuts[b]:cuts[b + 1]], kind="stable") + cuts[b]
                    rows.append((block, int(b), None, None, values[by_place].tobytes(), place[by_place].tobytes(),
                                 count[by_place].astype("u4").tobytes()))
                types = [pa.int64(), pa.int32(), *[pa.binary()] * 5]
                yield record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], _names(_SENT))
                block += 1

    return texts.mapInArrow(run, _SENT)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A bucket's answers: the shingles that several texts have, and how many have them."""
    sent = []
    for batch in batches:
        lists = batch.filter(pa.compute.is_valid(batch.column("set_ids")))
        if lists.num_rows:
            yield lists
        sent += batch.filter(pa.compute.is_null(batch.column("set_ids"))).to_pylist()
    if sent:
        values = np.concatenate([np.frombuffer(r["shingles"], "u8") for r in sent])
        different, which = np.unique(values, return_inverse=True)
        texts = np.bincount(which, np.concatenate([np.frombuffer(r["texts"], "u4") for r in sent]), len(different)).astype("u4")[which]
        start = 0
        for r in sent:
            place = np.frombuffer(r["places"], "u2")
            own = slice(start, start + len(place))
            known = texts[own] > 1
            yield pa.RecordBatch.from_pylist([r | {
                "shingles": values[own][known].tobytes(), "places": place[known].tobytes(),
                "texts": texts[own][known].tobytes()}], batch.schema)
            start += len(place)


def _chosen(percent: int):
    def run(block: pa.Table) -> pa.Table:
        """The first shingles of each text of a block, from the answers of all buckets."""
        def joined(rows: list[dict], column: str, kind: str) -> np.ndarray:
            return np.concatenate([np.empty(0, kind), *(np.frombuffer(r[column], kind) for r in rows)])

        rows = block.to_pylist()
        texts_of = [r for r in rows if r["set_ids"] is not None]
        answers = [r for r in rows if r["set_ids"] is None]
        set_ids, n = joined(texts_of, "set_ids", "i8"), joined(texts_of, "sizes", "i4").astype("i8")
        values, place, texts = (joined(answers, c, k) for c, k in (("shingles", "u8"), ("places", "u2"), ("texts", "u4")))
        several = place == SHARED
        order = np.argsort(values[several])
        shared = joined(texts_of, "shingles", "u8")
        counts = texts[several][order][np.searchsorted(values[several][order], shared)]
        values = np.concatenate([values[~several], shared])
        texts = np.concatenate([texts[~several], counts])
        place = np.concatenate([place[~several], joined(texts_of, "places", "u2")]).astype("i8")
        order = np.lexsort((values, texts, place))
        values, place = values[order], place[order]
        common = np.bincount(place, minlength=len(n))
        at = np.arange(len(place)) - np.repeat(np.cumsum(common) - common, common) + (n - common)[place]
        first = at <= most_alone(n, percent)[place]
        place = place[first]
        return pa.table([set_ids[place], n[place].astype("i4"), (common / np.maximum(n, 1))[place],
                         values[first].view("i8"), at[first].astype("i4")], names=_names(_FOUND))

    return run


def rarest_shingles(texts: DataFrame, shingles: int, percent: int) -> DataFrame:
    """``set_id, n, share, shingle, at``: the rarest shingles of each text that others have too.

    ``at`` is the position in the order of the set, in which shingles of one text alone come
    first, and ``share`` the part of the set that others have. Texts whose first shingles are
    all their own have no rows. ``shingles`` is how many the texts ``(set_id, text)`` have."""
    buckets = max(texts.sparkSession.sparkContext.defaultParallelism, -(-shingles // BUCKET_SHINGLES))
    answers = _sent(texts, buckets).repartitionById(buckets, F.col("bucket")).mapInArrow(_counted, _SENT)
    return answers.groupBy("block").applyInArrow(_chosen(percent), _FOUND)
