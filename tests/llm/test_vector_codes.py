"""Codes and codebooks against plain loops over all entries."""

from __future__ import annotations

import math

import numpy as np

from tidewater.llm.vector_codes import compressed, nearest_entries


def by_hand(rows, scale=1024, parts=4, size=256, rounds=4):
    """``id: (codes, error)`` and the codebooks, from lists of ``(id, vector)``."""
    x = {i: [math.floor(scale * v) for v in vector] for i, vector in sorted(rows)}
    width = len(next(iter(x.values()))) // parts
    books = [[v[k * width:(k + 1) * width] for v in list(x.values())[:size]] for k in range(parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for k, book in enumerate(books):
            members = [[] for _ in book]
            for v in x.values():
                part = v[k * width:(k + 1) * width]
                members[best(part, book)[1]].append(part)
            books[k] = [[sum(c) // len(m) for c in zip(*m)] if m else entry for m, entry in zip(members, book)]
    codes = {}
    for i, v in x.items():
        found = [best(v[k * width:(k + 1) * width], book) for k, book in enumerate(books)]
        codes[i] = [e for _, e in found], sum(d for d, _ in found)
    return codes, books


def test_same_codes_as_plain_loops(spark):
    r = np.random.default_rng(2)
    x = (r.integers(-3, 4, (420, 8)) / 512 + r.integers(0, 2, (420, 8)) / 4096).astype("f4")  # many ties and common starts
    x[300:400] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    # Made-up unusable vectors.
    odd = [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (903, []), (904, [1.0]), (905, [float("inf")] * 8)]
    df = spark.createDataFrame([(*row, 1, "x") for row in rows + odd],
                               "vec_id bigint, embedding array<float>, label int, vector string")
    codes, books = compressed(df.repartition(5))
    expected, expected_books = by_hand(rows)
    assert {c.id: (c.codes, c.error) for c in codes.collect()} == expected
    assert [b.tolist() for b in books] == expected_books


def test_trie_walk_equals_all_distances():
    r = np.random.default_rng(4)
    for spread in (2, 5, 3000):
        parts = np.unique(r.integers(-spread, spread, (6000, 7)), axis=0)
        entries = r.integers(-spread, spread, (256, 7))
        every = ((parts[:, None] - entries) ** 2).sum(axis=2)
        nearest, distance = nearest_entries(parts, entries)
        assert (nearest == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_few_or_no_vectors(spark):
    schema = "vec_id bigint, embedding array<double>, label int"
    codes, books = compressed(spark.createDataFrame([], schema))
    assert codes.collect() == [] and books == []
    # Repeated rows, a missing id, a huge component and a length that four doesn't divide.
    rows = [(1, [0.5] * 6, None), (1, [0.5] * 6, None), (None, [1e300] + [0.0] * 5, 3)]
    codes, books = compressed(spark.createDataFrame(rows, schema))
    assert sorted((c.id or 0, c.error) for c in codes.collect()) == [(0, 0), (1, 0), (1, 0)]
    assert [b.shape for b in books] == [(3, 2), (3, 2), (3, 2)]
