"""The byte network: exact maxima, held-out accuracy, and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import quality_model
from tidewater.llm.quality_model import CHUNK, STEP, ByteNetwork, fit, held_out, score_documents


def test_maxima_cover_the_whole_text(monkeypatch):
    net, r = ByteNetwork.fresh(), np.random.default_rng(0)
    monkeypatch.setattr(quality_model, "BLOCK_BYTES", 64)
    for n in (0, 1, 15, 16, 17, 19, 20, 21, 500):
        text = r.integers(0, 256, n, "u1")
        chunks = max(1, -(-max(0, n - CHUNK) // STEP) + 1)
        padded = np.concatenate([text.astype("i2"), np.full(2 * CHUNK, 256, "i2")])
        want = np.max([net.vectors[padded[i * STEP:i * STEP + CHUNK]].reshape(-1) @ net.filters
                       for i in range(chunks)], axis=0)
        assert np.allclose(net.maxima(text.tobytes())[0], want, atol=1e-4)
        assert (chunks - 1) * STEP + CHUNK >= n


def test_held_out_accuracy_and_odd_rows(spark):
    # Made-up texts: good ones are plain words, bad ones carry marks after each word.
    rng = random.Random(8)
    words = "the valve reader of kiln and a panel shows steady heat while air moves".split()
    rows, labels = [], []
    for i in range(900):
        bad = i % 3 == 0
        rows.append((i, " ".join(w + "%%" * (bad and k > 20) for k, w in enumerate(rng.choices(words, k=60)))))
        labels.append((i, int(not bad), 0))
    odd = [(10_000, None), (10_001, ""), (None, "x"), (5, rows[5][1]), (10_002, "heat " * 60_000)]
    docs = spark.createDataFrame([(a, b, 1) for a, b in rows + odd], "doc_id bigint, text string, score int")
    known = spark.createDataFrame(labels + [(77, None, 0), (None, 1, 0)], "doc_id bigint, quality int, toxic int")
    net = fit(docs, known, ~held_out(F.col("doc_id")))
    got = score_documents(docs, net).withColumn("h", held_out(F.col("doc_id"))).collect()
    assert len(got) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 for r in got)
    tested = [r for r in got if r.h and r.doc_id is not None and r.doc_id < 900]
    assert len(tested) > 200
    assert sum((r.score >= 0.5) == (r.doc_id % 3 != 0) for r in tested) >= 0.97 * len(tested)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert score_documents(docs, fit(docs, labels, F.lit(True))).collect() == []
