"""Encoding against the tokenizers library, text by text."""

from __future__ import annotations

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from tidewater.llm.bpe import (Encoder, encode_documents, merge_by_heap, merge_by_scan,
                               read_vocabulary, token_digests, tokenizer_path)

# Made-up texts for the test: odd white space, case, marks, added tokens, long words.
TEXTS = [
    "", " ", None, "Hello, WORLD! it's 1234 o'clock\t\n", "ΣΑΣ İstanbul straße été",
    "a<|endoftext|>b<|startoftext|>", "<|ENDOFTEXT|>", "x\x1cy\x1fz\x85w v", "́start ́",
    "日本語 текст 🙂🙂 ½ ²", "ab" * 3000, "a" * 5000, "don't'll've", "\x00\x01 nul", "ﬁ ǅ ẞ",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


def test_same_ids_as_library(library):
    encoder = Encoder(read_vocabulary(tokenizer_path()))
    rng = random.Random(5)
    alphabet = "abcdeéßΣ İ'’.,!?-_ \n\t019日🙂́‍\xa0stlmdrv"
    texts = [t or "" for t in TEXTS] + ["".join(rng.choices(alphabet, k=rng.randrange(60)))
                                        for _ in range(3000)]
    for text in texts:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text[:80]


def test_heap_and_scan_agree():
    v = read_vocabulary(tokenizer_path())
    rng = random.Random(6)
    for _ in range(300):
        parts = [v["inner"][ord(c)] for c in rng.choices("aaabthein", k=rng.randrange(1, 90))]
        assert (merge_by_heap(list(parts), v["merges"], v["joined"])
                == merge_by_scan(list(parts), v["merges"], v["joined"]))


def test_documents_with_odd_rows(spark, library):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "Null id", "x"), (0, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    got = token_digests(docs, tokenizer_path()).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for i, text, _ in rows[:-1]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert by_id[i].n_tokens == len(ids)
        assert by_id[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert by_id[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert encode_documents(docs, tokenizer_path(), outputs=("decoded",)).collect() == []
