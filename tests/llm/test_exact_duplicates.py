"""Groups of equal texts against a plain dictionary."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tidewater.llm.exact_duplicates import directory, exact_groups, normalised


def expected(rows) -> list[tuple]:
    texts = [re.sub("[\x20\x09-\x0D]+", " ", t or "") for _, t in rows]
    ids: dict[str, list] = {}
    for (i, _), t in zip(rows, texts):
        ids.setdefault(t, []).append(i)
    first = {t: min((i for i in known if i is not None), default=None) for t, known in ids.items()}
    return sorted(((i, first[t], len(ids[t]), hashlib.sha256(t.encode()).hexdigest())
                   for (i, _), t in zip(rows, texts)), key=str)


# Keys of no bytes put all texts on one chain; those of one byte collide often.
@pytest.mark.parametrize("key_bytes", [0, 1, 8])
def test_same_groups_as_a_dictionary(spark, key_bytes):
    r = random.Random(5)
    texts = [" ".join(r.choices(["ä", "b", "c\x0b", " ", "\n"], k=r.randint(0, 5))) for _ in range(700)]
    texts += ["the same line"] * 400 + [None, "", " ", "\t", "\x1c", "x" * 3_000_000, "x" * 3_000_000 + " ", "\0"]
    rows = list(enumerate(texts))
    r.shuffle(rows)
    # Made-up rows with repeated and missing ids.
    rows += [(3, "three"), (3, "three"), (None, "three"), (None, "alone"), (None, "alone")]
    docs = spark.createDataFrame([(*row, 1, "t") for row in rows], "doc_id bigint, text string, entry int, key string")
    got = exact_groups(docs.repartition(7), key_bytes, bucket_bytes=5_000).collect()
    assert sorted(((g.doc_id, g.keep_id, g.group_size, g.text_sha256) for g in got), key=str) == expected(rows)
    kept = [g for g in got if g.kept]
    assert all(g.doc_id == g.keep_id for g in kept)
    assert len(kept) == len({g.text_sha256 for g in kept}) == len({g.text_sha256 for g in got})


def test_empty_table(spark):
    assert exact_groups(spark.createDataFrame([], "doc_id string, text string")).collect() == []


def test_blanks():
    assert normalised(b" \t a\r\n\x0b b\x1c ") == b" a b\x1c "
    assert (normalised(b""), normalised(b"\n\n"), normalised(b"a")) == (b"", b" ", b"a")


def test_only_overfull_buckets_split():
    assert directory(np.array([1, 1, 1, 1, 9, 0, 0, 1]), 4).tolist() == [0, 0, 0, 0, 1, 2, 3, 3]
    assert directory(np.zeros(8, "i8"), 4).tolist() == [0] * 8
