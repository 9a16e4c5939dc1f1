"""Token totals and packing, against plain counts over small made-up texts."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidewater.llm.bpe import tokenizer_path
from tidewater.llm.packing import best_fit_plan, pack_documents
from tidewater.llm.token_counts import length_histogram, totals_by_limit


def _texts():
    rng = random.Random(3)
    words = "the of reader and packs in sequences a".split()
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 3, 3, 20, 40, 75]))) for _ in range(400)]
    return texts + [None, "", "the " * 1000]


def _docs(spark, texts):
    rows = [(i // 2, t, "extra") for i, t in enumerate(texts)] + [(None, "the", "extra")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, length string").repartition(5)


def test_packing_is_whole_and_tight(spark):
    texts, capacity = _texts(), 64
    docs = _docs(spark, texts)
    got = pack_documents(docs, tokenizer_path(), capacity, with_ids=True).collect()
    library = Tokenizer.from_file(tokenizer_path())
    expected = sorted((r.doc_id if r.doc_id is not None else -1,
                       tuple(library.encode(r.text or "", add_special_tokens=False).ids + [1]))
                      for r in docs.collect())
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == r.length
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= capacity
    pieces = sum(max(1, -(-len(ids) // capacity)) for _, ids in expected)
    assert len(got) == pieces
    assert sum(r.length for r in got) == sum(len(ids) for _, ids in expected)
    for r in got:
        own = [ids for i, ids in expected if i == (r.doc_id if r.doc_id is not None else -1)]
        assert any(tuple(r.ids) == ids[r.start:r.start + capacity] for ids in own)
        assert r.start == r.piece * capacity
    least = -(-sum(r.length for r in got) // capacity)
    assert len(sequences) <= least + 2


def test_plan_equals_best_fit_piece_by_piece():
    rng = random.Random(4)
    for _ in range(60):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(0, 120))]
        space: list[int] = []
        for n in sorted(lengths, reverse=True):
            fits = [i for i, s in enumerate(space) if s >= n]
            i = min(fits, key=lambda i: space[i]) if fits else len(space)
            if i == len(space):
                space.append(30)
            space[i] -= n
        plan = best_fit_plan({n: lengths.count(n) for n in lengths}, 30)
        used = {first + i for _, _, n, each, first, _ in plan for i in range(-(-n // each))}
        assert len(used) == len(space)


def test_totals_for_every_limit(spark):
    docs = _docs(spark, _texts())
    library = Tokenizer.from_file(tokenizer_path())
    lengths = [len(library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()]
    rows = totals_by_limit(length_histogram(docs, tokenizer_path())).collect()
    assert {r.n_tokens for r in rows} == set(lengths)
    for r in rows:
        assert r.documents == lengths.count(r.n_tokens)
        assert r.longer_documents == sum(n > r.n_tokens for n in lengths)
        assert r.kept_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.all_tokens == sum(lengths)
        assert abs(r.share_fitting - sum(n <= r.n_tokens for n in lengths) / len(lengths)) < 1e-12


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack_documents(docs, tokenizer_path()).collect() == []
    assert totals_by_limit(length_histogram(docs, tokenizer_path())).collect() == []
