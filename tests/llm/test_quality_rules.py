"""Counts against a plain implementation, and thresholds that follow each group."""

from __future__ import annotations

import math
import random
import re

from tidewater.llm.quality_rules import FENCE, LEAST_RANGE, PRIOR_DOCUMENTS, judge


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_counts_and_base_rules(spark):
    rng = random.Random(1)
    # Made-up texts: repeated passages and lines, odd white space, marks, none at all.
    texts = [None, "", " \n\t ", "\x0b a\x0cb\r\nc ", "a b c d e f g h a b c d e f g h", "x " * 50,
             "é ü | # <b> 🙂\n\n same\n same\nsame"]
    for _ in range(60):
        part = rng.choices(["one", "two", "three", "four#", "fi\nve", "\n"], k=rng.randrange(5, 40))
        texts.append(" ".join(part + rng.choices(["six", "seven", "\n"], k=rng.randrange(30)) + part[:rng.randrange(20)]))
    rows = [(i, t, None if i % 5 == 0 else "en", f"s{i % 3}", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_words int")
    got = {r.doc_id: r.verdict for r in judge(docs).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(texts):
        v, want = got[i], _counts(text)
        assert (v.n_words, v.word_chars, v.n_symbols, v.n_dup_lines, v.n_repeat_words) == want, text
        assert v.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (v.kept and v.base_failed)


def test_thresholds_follow_the_group(spark):
    rng = random.Random(2)

    def text(symbol_share):
        return " ".join(rng.choice(["reading", "panel", "of", "the", "valve"]) + str(rng.randrange(999))
                        + "#" * (rng.random() < symbol_share) for _ in range(60))

    rows = [(i, text(0.0), "en", "prose") for i in range(300)]
    rows += [(1000 + i, text(0.5), "en", "code") for i in range(300)]
    rows += [(5000, text(1.0), "en", "prose")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    rejected = {r.doc_id for r in judge(docs).filter("not verdict.kept").collect()}
    assert rejected == {5000}


def test_limits_against_sorted_rates(spark):
    # Made-up texts in groups of one to sixty, some of them full of symbols or of long words.
    rng = random.Random(7)
    groups = {("en", "wiki"): 60, ("en", "forum"): 25, ("en", None): 1, (None, "wiki"): 12, ("de", "forum"): 3}
    rows = []
    for group, size in groups.items():
        for _ in range(size):
            symbols, length = rng.choice([0, 0, 0.1, 0.3, 1.5]), rng.choice([1, 1, 1, 4])
            rows.append((len(rows), " ".join("abc" * length + "#" * (rng.random() < symbols) for _ in range(40)), *group))

    def rates(text):
        words, letters, symbols, again, _ = _counts(text)
        return symbols / letters, letters / words, again

    def limit(values, least):
        low, middle = (sorted(values)[math.ceil(q * len(values)) - 1] for q in (0.25, 0.5))
        return middle + (middle - low) + FENCE * max(2 * (middle - low), least)

    def blended(i, least, *widening):
        out = None
        for docs in reversed(widening):
            own, n = limit([rates(r[1])[i] for r in docs], least), len(docs)
            out = own if out is None else (n * own + PRIOR_DOCUMENTS * out) / (n + PRIOR_DOCUMENTS)
        return out

    want = {r[0] for r in rows if any(
        rates(r[1])[i] > blended(i, least, [x for x in rows if x[2:] == r[2:]], [x for x in rows if x[2] == r[2]], rows)
        for i, least in enumerate(LEAST_RANGE.values()))}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    assert 0 < len(want) < len(rows)
    assert {r.doc_id for r in judge(docs).filter("verdict.outlier").collect()} == want


def test_much_junk_does_not_hide_itself(spark):
    # Made-up texts: two of five in the source are full of symbols.
    rng = random.Random(4)
    rows = [(i, " ".join(f"{rng.choice(['panel', 'of', 'valve'])}{rng.randrange(999)}" + "#$" * (i % 5 < 2)
                         for _ in range(60)), "en", "forum") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    rejected = {r.doc_id for r in judge(docs).filter("not verdict.kept").collect()}
    assert rejected == {i for i in range(500) if i % 5 < 2}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string")
    assert judge(docs).collect() == []
