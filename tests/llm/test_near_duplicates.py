"""Groups against a comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from tidewater.llm import near_duplicates
from tidewater.llm.near_duplicates import near_duplicate_groups


def _set(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    k = min(5, len(words))
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if words else set()


def _expected(rows):
    sets = [_set(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and sets[j] and 100 * common >= 75 * (len(a) + len(sets[j]) - common):
                root[find(i)] = find(j)
    groups = {}
    for i, (doc, _) in enumerate(rows):
        groups.setdefault(find(i), []).append(doc)
    return sorted((doc, len(sets[i]), min(groups[find(i)])) for i, (doc, _) in enumerate(rows))


def _rows(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=40))
    texts = [None, "", " \n", "One two", "one  TWO", "one two three", "É é", "é é", "x" * 200_000, "a b c d e"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([8, 30, 90, 200]))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 2, 12])):  # copies with a few changed words, also of copies
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            base = rng.choice([base, copy])
            texts.append(" ".join(copy))
    texts += [passage + " " + " ".join(rng.choices(words, k=rng.choice([3, 12, 60]))) for _ in range(40)]
    texts += [texts[-1]] * 5
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("seed", "centres"), [(1, 8), (2, 1)])
def test_same_groups_as_all_pairs(spark, monkeypatch, seed, centres):
    monkeypatch.setattr(near_duplicates, "CENTRES", centres)
    rows = _rows(seed)
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, n_shingles int").repartition(3)
    got = near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == _expected(rows)


def test_repeated_rows_null_ids_and_empty_table(spark):
    schema = "doc_id bigint, text string"
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b"), (None, "c"), (None, None)], schema)
    got = sorted(map(repr, (tuple(r) for r in near_duplicate_groups(docs).collect())))
    assert got == sorted(map(repr, [(3, 1, 3), (3, 1, 3), (None, 1, 3), (None, 1, None), (None, 0, None)]))
    assert near_duplicate_groups(spark.createDataFrame([], schema)).collect() == []


def test_large_group_without_links_needs_two_steps_and_moves_no_single_shingles(spark, monkeypatch):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(60):  # made-up copies with two changed words: close to the base, but not to each other
        copy = list(base)
        for k in rng.sample(range(5, 95), 2):
            copy[k] = f"x{i}-{k}"
        rows.append((i, " ".join(copy)))
    plans, write = {}, near_duplicates.written

    def written(df, folder, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, folder, name)

    monkeypatch.setattr(near_duplicates, "written", written)
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == _expected(rows)
    assert [name for name in plans if name.startswith("pairs-")] == ["pairs-0", "pairs-1"]
    assert not any(f"hashpartitioning({column}" in plans[name]
                   for name in ("texts", "prefixes") for column in ("shingle", "text_id"))
