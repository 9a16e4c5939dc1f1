"""Suffix arrays against sorting, and removed bytes against a plain search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidewater.llm import suffix_dedup
from tidewater.llm.suffix_array import common_prefixes, suffix_array
from tidewater.llm.suffix_dedup import without_repeats


def test_suffix_array_and_common_prefixes():
    r = np.random.default_rng(1)
    for _ in range(1500):
        text = np.append(r.integers(1, r.choice([2, 3, 6, 80]), r.integers(0, 80)), 0).astype("u2")
        plain = text.tolist()
        want = sorted(range(len(plain)), key=lambda i: plain[i:])
        order = suffix_array(text)
        assert order.tolist() == want
        found = common_prefixes(text, order)
        for a, b in zip(want, want[1:]):
            n = 0
            while plain[a + n] == plain[b + n]:
                n += 1
            assert found[b] == n


def _expected(rows):
    """Bytes removed from each document, found with a table of all strings."""
    seen, result = {}, {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if seen.setdefault(data[i:i + 100], (doc, i)) != (doc, i):
                gone[i:i + 100] = True
        result[doc] = (len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()),
                       bytes(np.frombuffer(data, "u1")[~gone]))
    return result


@pytest.mark.parametrize("crowded", [8000, 2])
def test_removed_bytes(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    monkeypatch.setattr(suffix_dedup, "BLOCK", 700)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 5000)
    rng = random.Random(9)

    def words(n):
        return " ".join("".join(rng.choices("abcdeé", k=rng.randrange(1, 9))) for _ in range(n))

    # Made-up texts: copies, shared passages in other surroundings, runs, edits.
    passages = [words(n) for n in (15, 25, 60, 200)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 101, "y" * 1500, "ab" * 400, "\0" * 150, "é" * 60]
    for _ in range(60):
        texts.append(words(rng.randrange(60)) + rng.choice(passages) + words(rng.randrange(30))
                     + rng.choice(["", rng.choice(passages)[rng.randrange(50):]]))
    texts += [texts[20], texts[20], texts[30][:-1] + "?", "?" + texts[31][1:], texts[40] + texts[40]]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, kept int").repartition(4)
    got = {r.doc_id: (r.cut.n_bytes, r.cut.n_removed, r.cut.n_spans, bytes(r.cut.kept))
           for r in without_repeats(docs).collect()}
    assert got == _expected(rows)


def test_repeated_rows_null_ids_and_empty_table(spark):
    schema, text = "doc_id bigint, text string", "".join(chr(97 + i * i % 26) + str(i) for i in range(90))
    docs = spark.createDataFrame([(4, text), (4, text), (7, text), (9, None)], schema)
    assert sorted((r.doc_id, r.cut.n_removed) for r in without_repeats(docs).collect()) == [
        (4, 0), (4, 0), (7, len(text)), (9, 0)]
    nulls = spark.createDataFrame([(None, text + "!"), (1, "?" + text)], schema)
    assert {r.doc_id: r.cut.n_removed for r in without_repeats(nulls).collect()} == {None: 0, 1: len(text)}
    assert without_repeats(spark.createDataFrame([], schema)).collect() == []
