"""Documents that may have near duplicates, found by shingles that occur elsewhere.

A set of n shingles that is linked with another one has at least three quarters of them in
common with it. So at most n / 4 of its shingles occur nowhere else, whichever part of all
shingles is looked at. Most documents have more than that in two fifths of the hash range,
which rules them out for certain; hardly anything has to be compared after that.

Tasks sort the shingles of some megabytes of text at a time and send each only once, as a
fingerprint of 32 bits, to the bucket of its hash range. Equal fingerprints of different
shingles only let a document stay that could have been ruled out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrow import record_batch, slices
from tidewater.llm.components import side, written
from tidewater.llm.shingles import mixed, shingle_set

#: The part of the hash range in which shingles are looked up elsewhere.
LOOKED_UP = 0.4
#: Bytes of text for each bucket; about 5 million fingerprints.
BUCKET_BYTES = 64 << 20
#: Places of sets within a block are 16-bit numbers.
BLOCK_ROWS = 1 << 15


def most_alone(n: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles of a set of ``n`` may occur nowhere else if it has links."""
    return n - -(-percent * n // 100)


def _listed(docs: DataFrame, buckets: int) -> DataFrame:
    """A row per document, ``doc_id, text_id, n_shingles, set_id, spot, looked_up, known``, and
    the fingerprints of each block of documents for each bucket, ``bucket, prints, places``.

    Equal sets in a block share a ``spot``. ``known`` of its ``looked_up`` shingles occur in
    other sets of the block."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, text_id bigint, n_shingles bigint, set_id bigint, spot bigint, looked_up int, known int, "
              "bucket int, prints binary, places binary")
    names = [f.split()[0] for f in schema.split(", ")]
    limit = np.uint64(int(LOOKED_UP * 2 ** 64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 24
        for batch in batches:
            for part in (some.slice(i, BLOCK_ROWS) for some in slices(batch, "text") for i in range(0, some.num_rows, BLOCK_ROWS)):
                places, sets, ids, sizes, own = {}, [], [], [], []
                for text in part.column("text"):
                    s = shingle_set(text.as_py())
                    set_id = int(mixed(np.array([mixed(s).sum() + np.uint64(len(s))]))[0].astype("i8")) if len(s) else None
                    if set_id not in places:
                        places[set_id] = len(sets)
                        sets.append(s[:np.searchsorted(s, limit)])
                    ids.append(set_id)
                    sizes.append(len(s))
                    own.append(places[set_id])
                looked_up = np.array([len(s) for s in sets])
                values = np.concatenate(sets)
                place = np.repeat(np.arange(len(sets)), looked_up)
                order = np.argsort(values, kind="stable")
                values, place = values[order], place[order]
                first = np.diff(values, prepend=~values[:1]) != 0
                again = ~first | ~np.append(first[1:], True)[:len(first)]
                known = np.bincount(place[again], minlength=len(sets))
                # A shingle that several sets of the block have is sent without a place.
                place[again] = len(sets)
                values, place = values[first], place[first]
                bucket = ((values >> np.uint64(32)) * np.uint64(buckets) // ((limit >> np.uint64(32)) + np.uint64(1))).astype("i8")
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                n, filled = part.num_rows, np.flatnonzero(np.diff(cuts))
                own, spots = np.array(own), (block << 16) + np.arange(len(sets))
                empty = [pa.nulls(n, t) for t in (pa.int32(), pa.binary(), pa.binary())]
                yield record_batch([part.column("doc_id"), part.column("text_id"), pa.array(sizes, pa.int64()),
                                    pa.array(ids, pa.int64()), spots[own], looked_up[own].astype("i4"),
                                    known[own].astype("i4"), *empty], names)
                columns = [[], [], []]
                for b in filled:
                    by_place = np.argsort(place[cuts[b]:cuts[b + 1]], kind="stable") + cuts[b]
                    columns[0].append(int(b))
                    # The bits below those that choose the bucket tell the shingles of a bucket apart.
                    columns[1].append(mixed(values[by_place]).astype("u4").tobytes())
                    columns[2].append(place[by_place].astype("u2").tobytes())
                m = len(filled)
                yield record_batch([pa.nulls(m, part.column("doc_id").type), *(pa.nulls(m, pa.int64()) for _ in range(3)),
                                    np.full(m, block << 16), pa.array([len(sets)] * m, pa.int32()), pa.nulls(m, pa.int32()),
                                    pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], names)
                block += 1

    return docs.mapInArrow(run, schema)


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From all fingerprints of a bucket, how many of each set occur in other blocks."""
    prints, places, spots, sizes = [], [], [], []
    for batch in batches:
        for p, q, spot, size in zip(*(batch.column(c).to_pylist() for c in ("prints", "places", "spot", "looked_up"))):
            prints.append(np.frombuffer(p, "u4"))
            places.append(np.frombuffer(q, "u2"))
            spots.append(spot)
            sizes.append(size)
    if prints:
        order = np.concatenate(prints)
        order.sort()
        repeated = np.unique(order[1:][order[1:] == order[:-1]])
        del order
        for values, place, spot, size in zip(prints, places, spots, sizes):
            at = np.minimum(np.searchsorted(repeated, values), max(0, len(repeated) - 1))
            found = repeated[at] == values if len(repeated) else np.zeros(len(values), bool)
            seen = np.bincount(place[found], minlength=size + 1)[:size]
            some = np.flatnonzero(seen)
            yield record_batch([spot + some, seen[some].astype("i4")], ["spot", "seen"])


def screened(docs: DataFrame, folder: str, percent: int) -> DataFrame:
    """``doc_id, text_id, n_shingles, set_id, possible`` for documents ``(doc_id, text)``.

    ``set_id`` is equal for equal sets of shingles and null for texts without words. Only
    documents that are ``possible`` can have links with other sets."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // BUCKET_BYTES))
    listed = written(_listed(docs.select("doc_id", "text", F.xxhash64("text").alias("text_id")), buckets), folder, "listed")
    sent = listed.filter("bucket is not null").select("bucket", "spot", "looked_up", "prints", "places")
    seen = written(sent.repartitionById(buckets, F.col("bucket")).mapInArrow(_seen, "spot bigint, seen int")
                   .groupBy("spot").agg(F.sum("seen").alias("seen")), folder, "seen")
    alone = F.col("looked_up") - F.col("known") - F.coalesce("seen", F.lit(0))
    n = F.col("n_shingles")
    return listed.filter("bucket is null").join(side(seen), "spot", "left").select(
        "doc_id", "text_id", "n_shingles", "set_id",
        ((n > 0) & (alone <= n - F.ceil(n * percent / 100))).alias("possible"))
