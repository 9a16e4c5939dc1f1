"""Byte-pair encoding of whole documents with a published merge table.

The vocabulary file lists merges by rank. A word is cut into its characters, and
the adjacent pair of lowest rank is joined until no pair has a rank. For a word
this is done on two short arrays, the part boundaries with their symbols and the
ranks of adjacent parts: find the smallest rank, delete a boundary, refresh the
two ranks beside it. Words longer than ``SCAN_LIMIT`` parts keep the same order
of merges in a heap, so their cost stays near linear.

Results equal those of the ``tokenizers`` library for files of this kind: text
normalised (NFC, lower case), white space dropped, words split by the file's
pattern, bytes as symbols, a suffix at word ends, added tokens recognised in the
text. Null texts encode as empty ones.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrow import record_batch, slices
from tidewater.sources.tables import read_table

SCAN_LIMIT = 128
CACHED_WORDS = 300_000
NO_RANK = 1 << 30
# Python's str.split() also splits at these; the pattern's white space does not.
SEPARATORS = re.compile("[\x1c-\x1f]")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the rest follow from U+0100."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


def read_vocabulary(path: str) -> dict:
    """Plain lookup tables of a vocabulary file, ready to be sent to executors."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, ids = spec["model"], dict(spec["model"]["vocab"])
    pieces = spec["pre_tokenizer"].get("pretokenizers", [])
    suffix = model.get("end_of_word_suffix")
    if model["type"] != "BPE" or not suffix or [p["type"] for p in pieces] != ["Split", "ByteLevel"]:
        raise ValueError(f"{path}: not a byte-level BPE vocabulary with word ends")
    merges, joined = {}, []
    for rank, pair in enumerate(model["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges.setdefault((ids[left], ids[right]), rank)
        joined.append(ids[left + right])
    symbols = byte_symbols()
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [""] * (1 + max([*ids.values(), *added.values()]))
    for token, i in [*ids.items(), *added.items()]:
        tokens[i] = token
    return {"merges": merges, "joined": joined, "tokens": tokens, "added": added,
            "inner": [ids[s] for s in symbols], "last": [ids[s + suffix] for s in symbols],
            "pattern": pieces[0]["pattern"]["Regex"]}


def merge_by_scan(parts: list[int], merges: dict, joined: list[int]) -> list[int]:
    """Join adjacent parts, lowest rank first, leftmost among equals."""
    rank_of = merges.get
    ranks = [*map(rank_of, zip(parts, parts[1:]), repeat(NO_RANK))]
    while ranks and (rank := min(ranks)) != NO_RANK:
        i = ranks.index(rank)
        parts[i] = symbol = joined[rank]
        del parts[i + 1], ranks[i]
        if i < len(ranks):
            ranks[i] = rank_of((symbol, parts[i + 1]), NO_RANK)
        if i:
            ranks[i - 1] = rank_of((parts[i - 1], symbol), NO_RANK)
    return parts


def merge_by_heap(parts: list[int], merges: dict, joined: list[int]) -> list[int]:
    """The same merges for very long words: pairs wait in a heap, stale ones are skipped."""
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    heap = [(merges[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in merges]
    heapq.heapify(heap)
    end = len(parts)
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if parts[i] < 0 or j >= end or merges.get((parts[i], parts[j])) != rank:
            continue
        parts[i], parts[j], after[i] = joined[rank], -1, after[j]
        if after[i] < end:
            before[after[i]] = i
        for a in (before[i], i):
            if a >= 0 and after[a] < end and (r := merges.get((parts[a], parts[after[a]]))) is not None:
                heapq.heappush(heap, (r, a))
    return [p for p in parts if p >= 0]


class Recent(dict):
    """A cache of at most ``2 * size`` results: when it is full, the newer half becomes
    the older one, and what is still asked for moves over again."""

    def __init__(self, make, size: int = CACHED_WORDS):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key: str):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= SCAN_LIMIT:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class Encoder:
    """Token ids of texts, as little-endian 32-bit words.

    Words and whole pieces between white space are cached, since few of them make up
    most of any text. ``for_task`` keeps one encoder, and so its caches, for all tasks
    that a worker process runs with the same broadcast vocabulary.
    """

    def __init__(self, vocabulary: dict):
        self.vocabulary = vocabulary
        self.split = regex.compile(vocabulary["pattern"]).findall
        self.word = Recent(self._encode_word).__getitem__
        self.piece = Recent(self._encode_piece).__getitem__
        added = sorted(vocabulary["added"], key=len, reverse=True)
        self.added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None

    @classmethod
    def for_task(cls, vocabulary: dict) -> Encoder:
        if "encoder" not in vocabulary:
            vocabulary["encoder"] = cls(vocabulary)
        return vocabulary["encoder"]

    def _encode_word(self, word: str) -> bytes:
        v, symbols = self.vocabulary, word.encode("utf-8")
        parts = [*map(v["inner"].__getitem__, symbols)]
        parts[-1] = v["last"][symbols[-1]]
        merge = merge_by_scan if len(parts) <= SCAN_LIMIT else merge_by_heap
        return array("I", merge(parts, v["merges"], v["joined"])).tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
        piece = piece.lower()
        if piece.isalpha():
            return self.word(piece)
        return b"".join(map(self.word, self.split(piece)))

    def _plain(self, text: str) -> bytes:
        if SEPARATORS.search(text):
            pieces = regex.split(r"\s+", text)
        else:
            pieces = text.split()
        return b"".join(map(self.piece, pieces))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of one whole text."""
        if not text:
            return np.empty(0, "<u4")
        if self.added is None or not self.added.search(text):
            return np.frombuffer(self._plain(text), "<u4")
        special = self.vocabulary["added"]
        return np.frombuffer(b"".join(
            np.array([special[part]], "<u4").tobytes() if part in special else self._plain(part)
            for part in self.added.split(text)), "<u4")


def encode_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                     text_col: str = "text", outputs: Sequence[str] = ("ids",)) -> DataFrame:
    """Encode every whole text: ``id_col`` and the ``outputs`` asked for.

    ``ids`` are the token ids, ``n_tokens`` their number, ``decoded`` the text they
    decode to (tokens joined by blanks). One row for each input row, repeated rows
    and null ids included; other columns are dropped, so their names cannot clash.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = kept.schema["id"].dataType.simpleString()
    types = {"ids": "array<int>", "n_tokens": "bigint", "decoded": "string"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.for_task(shared.value)
        token = shared.value["tokens"].__getitem__
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                ids = [encoder.encode(t) for t in part.column("text").to_pylist()]
                made = {}
                if "ids" in outputs:
                    made["ids"] = pa.ListArray.from_arrays(
                        np.cumsum([0, *map(len, ids)], dtype=np.int32),
                        pa.array(np.concatenate(ids).astype(np.int32)))
                if "n_tokens" in outputs:
                    made["n_tokens"] = pa.array(map(len, ids), pa.int64())
                if "decoded" in outputs:
                    made["decoded"] = pa.array([" ".join(map(token, x.tolist())) for x in ids], pa.string())
                yield record_batch([part.column("id"), *(made[c] for c in outputs)], ["id", *outputs])

    schema = ", ".join([f"id {id_type}", *(f"{c} {types[c]}" for c in outputs)])
    return kept.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document its number of tokens and the SHA-256 of its ids (decimal, joined
    by blanks) and of the decoded text, to compare two encodings of one corpus."""
    encoded = encode_documents(docs, vocabulary_path, outputs=("ids", "n_tokens", "decoded"))
    return encoded.select(
        "doc_id", "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the word-level vocabulary."""
    return token_digests(read_table(spark, data_dir, "documents"), tokenizer_path())
