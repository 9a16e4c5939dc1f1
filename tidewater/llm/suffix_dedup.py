"""Removal of passages that occur earlier in the corpus, byte by byte.

A byte is removed when a string of 100 bytes that covers it also starts earlier: in a
document with a smaller id, or before it in the same one. Finding all such strings
takes suffix arrays, but not one over the whole corpus:

* Each 100-byte string has an anchor, the 24 bytes in it with the smallest hash. Equal
  strings have equal anchors, so only anchors that occur twice matter. Consecutive
  strings with one anchor travel together as a stretch of at most 176 bytes.
* Where equal stretches repeat, all but the first are removed as they are.
* Where an anchor occurs in different stretches, these are brought together by anchor.
  A suffix array of each shard, built by induced sorting, and its common prefixes show
  which strings agree and which of them is first.
* An anchor with very many different stretches would overfill a shard. Its strings are
  grouped by their bytes instead, which gives the same answer.

Texts are told apart by 64-bit hashes, stretches by two of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrow import record_batch, slices
from tidewater.llm.components import written
from tidewater.llm.shingles import mixed
from tidewater.llm.suffix_array import common_prefixes, suffix_array
from tidewater.operators.enrich import DEFAULT_MAX_BROADCAST_BYTES, is_small
from tidewater.session import new_work_dir
from tidewater.sources.tables import read_table

LENGTH = 100
ANCHOR = 24
#: Texts are scanned in blocks of so many bytes; stretches may end at a block's edge.
BLOCK = 1 << 20
#: Bytes of stretches in one suffix array, and different stretches of one anchor in it.
SHARD_BYTES = 2 << 20
CROWDED = 8000
_CODES = np.random.default_rng(21).integers(0, 1 << 64, 256, "u8")
_ODD = np.random.default_rng(22).integers(0, 1 << 63, 6, "u8") * 2 + 1


def stretches(text: bytes) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, start and length of each stretch of a text."""
    parts = [_block_stretches(text[i:i + BLOCK + LENGTH - 1], i)
             for i in range(0, max(1, len(text) - LENGTH + 1), BLOCK)]
    return tuple(np.concatenate(x) for x in zip(*parts))


def _block_stretches(text: bytes, offset: int) -> tuple[np.ndarray, ...]:
    windows = len(text) - LENGTH + 1
    if windows < 1:
        return np.empty(0, "u8"), np.empty(0, "u8"), np.empty(0, "i8"), np.empty(0, "i8")
    codes = _CODES[np.frombuffer(text, "u1")]
    grams, size, eights = codes, 1, None
    for factor in _ODD[:4]:
        grams = grams[:-size] * factor + grams[size:]
        size *= 2
        eights = grams if size == 8 else eights
    grams = mixed(grams[:len(text) - ANCHOR + 1] * _ODD[4] + eights[16:])
    width = LENGTH - ANCHOR + 1
    bits = np.uint64(21)
    least = (grams >> bits << bits) | np.arange(len(grams), dtype="u8")
    step = 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[:windows], least[width - step:][:windows])
    anchors = (least & np.uint64((1 << 21) - 1)).astype("i8")
    first = np.concatenate(([0], np.flatnonzero(np.diff(anchors)) + 1))
    lengths = np.diff(np.append(first, windows)) + LENGTH - 1
    # A stretch is named by its eights: hashes of all its bytes, weighted by place.
    place = np.multiply.accumulate(np.full(len(eights), _ODD[5]))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(eights * place)))
    content = (sums[first + lengths - 7] - sums[first]) * _inverse_powers(len(eights))[first]
    return grams[anchors[first]], mixed(content + lengths.astype("u8")), first + offset, lengths


def _inverse_powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, np.uint64(pow(int(_ODD[5]), -1, 1 << 64))))


def _position() -> Column:
    return F.struct("doc_id", "text_id", "start")


def repeated_in_shard(rows: list[dict]) -> tuple[list[int], list[int], list[int]]:
    """Strings in these stretches that also start earlier: stretch, first and end byte."""
    sizes = np.array([len(r["bytes"]) for r in rows])
    text = np.frombuffer(b"".join(r["bytes"] + b"\0" for r in rows) + b"\0", "u1").astype("u2") + 2
    edges = np.cumsum(sizes + 1) - 1
    text[edges], text[-1] = 1, 0
    order = suffix_array(text)
    group = np.cumsum(common_prefixes(text, order)[order] < LENGTH)
    begins = edges - sizes
    owner = np.minimum(np.searchsorted(edges, order), len(rows) - 1)
    whole = order + LENGTH <= edges[owner]
    order, group, owner = order[whole], group[whole], owner[whole]
    if not len(order):
        return [], [], []
    # Documents in order; within one of them, by the byte at which a string starts.
    keys = [(r["doc_id"] is not None, r["doc_id"] or 0, r["text_id"]) for r in rows]
    places = {k: i for i, k in enumerate(sorted(set(keys)))}
    document = np.array([places[k] for k in keys])
    starts = np.array([r["start"] for r in rows])
    at = (document[owner] << 40) + starts[owner] + order - begins[owner]
    cuts = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
    earliest = np.repeat(np.minimum.reduceat(at, cuts), np.diff(np.append(cuts, len(group))))
    again = np.sort(order[at > earliest])
    if not len(again):
        return [], [], []
    runs = np.flatnonzero(np.diff(again, prepend=-2) > 1)
    first, last = again[runs], again[np.append(runs[1:], len(again)) - 1]
    of = np.searchsorted(edges, first)
    shift = starts[of] - begins[of]
    return of.tolist(), (first + shift).tolist(), (last + shift + LENGTH).tolist()


def _different_stretches(texts: DataFrame, firsts: DataFrame, folder: str) -> DataFrame:
    """The bytes of the first occurrence of every stretch whose anchor has several."""
    several = firsts.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1")
    wanted = firsts.join(several, "anchor").groupBy("text_id").agg(F.collect_list(F.struct(
        "anchor", "start", "length", (F.col("n") > CROWDED).alias("crowded"))).alias("wanted"))
    cut = texts.join(wanted, "text_id").select("text_id", "doc_id", F.encode("text", "UTF-8").alias("all"),
                                               F.explode("wanted").alias("w"))
    return written(cut.select("text_id", "doc_id", "w.*", F.substring(
        "all", F.col("w.start").cast("int") + 1, F.col("w.length").cast("int")).alias("bytes")).drop("length")
        .dropDuplicates(["text_id", "start"]), folder, "stretches")


def _compared(different: DataFrame) -> DataFrame:
    """Repeated strings in different stretches of one anchor, as ``text_id, start, end``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def result() -> pa.RecordBatch:
            of, start, end = repeated_in_shard(held)
            return record_batch([pa.array([held[i]["text_id"] for i in of], pa.int64()),
                                 pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["text_id", "start", "end"])

        for batch in batches:
            for row in batch.to_pylist():
                if size >= SHARD_BYTES and row["anchor"] != held[-1]["anchor"]:
                    yield result()
                    held, size = [], 0
                held.append(row)
                size += len(row["bytes"])
        if held:
            yield result()

    shards = different.filter("not crowded").repartition("anchor").sortWithinPartitions("anchor")
    by_array = shards.mapInArrow(run, "text_id bigint, start bigint, end bigint")
    strings = different.filter("crowded").select("doc_id", "text_id", "start", "bytes", F.explode(
        F.sequence(F.lit(0), F.octet_length("bytes") - LENGTH)).alias("i")).select(
        "doc_id", "text_id", (F.col("start") + F.col("i")).alias("start"),
        F.substring("bytes", F.col("i") + 1, F.lit(LENGTH)).alias("string"))
    first = strings.groupBy("string").agg(F.min(_position()).alias("first"))
    by_bytes = strings.join(first, "string").filter(_position() != F.col("first")).select(
        "text_id", "start", (F.col("start") + LENGTH).alias("end"))
    return by_array.union(by_bytes)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """What to remove from each different text: ``text_id, first_id, spans``.

    ``first_id`` is the smallest document id with this text; in all other documents
    the whole text is a repetition. Texts from which nothing goes are left out.
    """
    folder = new_work_dir(docs.sparkSession, "suffix-dedup")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_id")).filter(
        F.octet_length("text") >= LENGTH)
    owners = written(docs.groupBy("text_id").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")),
                     folder, "owners")
    small = F.broadcast(owners) if is_small(owners) else owners
    texts = docs.join(small.select(F.col("text_id").alias("t"), "first_id"),
                      (F.col("text_id") == F.col("t")) & F.col("doc_id").eqNullSafe(F.col("first_id"))).select(
        "doc_id", "text_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [stretches(t.as_py().encode("utf-8", "replace")) for t in part.column("text")]
                source = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                anchor, content, start, length = (np.concatenate(x) for x in zip(*found))
                yield record_batch([part.column("doc_id").take(pa.array(source)),
                                    part.column("text_id").take(pa.array(source)), anchor.astype("i8"),
                                    content.astype("i8"), start.astype("i4"), length.astype("i2")],
                                   ["doc_id", "text_id", "anchor", "content", "start", "length"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(run, f"doc_id {id_type}, text_id bigint, anchor bigint, content bigint, "
                                  "start int, length smallint")
    twice = found.groupBy("anchor").count().filter("count > 1").select("anchor")
    common = written(found.join(twice, "anchor"), folder, "common")
    firsts = written(common.groupBy("anchor", "content").agg(F.min(F.struct(
        "doc_id", "text_id", "start", "length")).alias("f")).select("anchor", "f.*"), folder, "firsts")
    again = common.join(firsts.select("text_id", "start"), ["text_id", "start"], "left_anti").select(
        "text_id", F.col("start").cast("long").alias("start"), (F.col("start") + F.col("length")).cast("long").alias("end"))
    pieces = again.union(_compared(_different_stretches(texts, firsts, folder)))
    spans = pieces.groupBy("text_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("pieces"))
    merged = F.expr("""aggregate(pieces, cast(array() as array<struct<start:bigint,end:bigint>>), (a, p) ->
        case when size(a) = 0 or p.start > element_at(a, -1).end then concat(a, array(p))
             when p.end <= element_at(a, -1).end then a
             else concat(slice(a, 1, size(a) - 1), array(named_struct('start', element_at(a, -1).start, 'end', p.end))) end)""")
    spans = spans.select("text_id", merged.alias("spans"))
    return written(owners.join(spans, "text_id", "left").filter("n > 1 or spans is not null")
                   .select("text_id", "first_id", "spans"), folder, "spans")


def without_repeats(docs: DataFrame, cut: str = "cut") -> DataFrame:
    """Add a struct with ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    All rows and columns stay; an input column named like ``cut`` is replaced. Null
    texts count as empty. Rows that share an id and a text are one document, so they are
    no repetition of each other; documents that share only the id are ordered by a hash
    of their texts. Null ids come first.
    """
    spans = repeated_spans(docs)
    size = spans.agg(F.sum(64 + 32 * F.coalesce(F.size("spans"), F.lit(0)))).first()[0] or 0
    spans = spans.select(F.col("text_id").alias("__text"), F.col("first_id").alias("__first"),
                         F.col("spans").alias("__spans"))
    spans = F.broadcast(spans) if size <= DEFAULT_MAX_BROADCAST_BYTES else spans

    def remove(texts: pa.Array, copies: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, copy, removed in zip(texts, copies.to_pylist(), spans.to_pylist()):
            data = (text.as_py() or "").encode("utf-8", "replace")
            removed = [{"start": 0, "end": len(data)}] if copy else removed or []
            at, kept = 0, []
            for span in removed:
                kept.append(data[at:span["start"]])
                at = span["end"]
            kept = b"".join([*kept, data[at:]])
            rows.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": len(removed), "kept": kept})
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                         ("n_spans", pa.int64()), ("kept", pa.binary())]))

    remove_udf = F.arrow_udf(remove, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    joined = docs.withColumn("__id", F.xxhash64(text)).join(spans, F.col("__id") == F.col("__text"), "left")
    copy = F.col("__text").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("__first"))
    return joined.withColumn(cut, remove_udf(text, copy, F.col("__spans"))).drop("__id", "__text", "__first", "__spans")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that occur earlier."""
    c = F.col("cut")
    return without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", c["n_bytes"].alias("n_bytes"), c["n_removed"].alias("n_removed"),
        c["n_spans"].alias("n_spans"), F.sha2(c["kept"], 256).alias("kept_sha256"))
