"""A small convolutional network over bytes that scores the quality of documents.

The text's UTF-8 bytes are read in overlapping chunks that cover all of it. Learned
filters look at every chunk; for each filter the strongest answer anywhere in the
document is kept, and these maxima are combined into one probability. Training and
scoring are plain numpy: the network is a few thousand numbers, is fitted on a
bounded sample of labelled documents, and is then applied to the whole corpus in
parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

CHUNK, STEP, DIMENSIONS, FILTERS = 16, 4, 6, 24
#: Labelled documents used to fit the network, half of each label if there are enough:
#: those with the smallest hashes. Scoring covers every document.
MAX_TRAINING_DOCUMENTS = 4000
EPOCHS, RATE, SEED = 6, 0.01, 11
#: Bytes whose chunks are held in memory at a time; longer texts go through in pieces.
BLOCK_BYTES = 1 << 16


@dataclass
class ByteNetwork:
    """Byte vectors, filters over chunks of them, and the weights of the maxima."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    @classmethod
    def fresh(cls, seed: int = SEED) -> ByteNetwork:
        r = np.random.default_rng(seed)
        return cls(r.normal(0, 0.5, (257, DIMENSIONS)).astype("f4"),
                   r.normal(0, 0.15, (CHUNK * DIMENSIONS, FILTERS)).astype("f4"),
                   np.zeros(FILTERS, "f4"), r.normal(0, 0.1, FILTERS).astype("f4"), 0.0)

    def maxima(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Per filter its strongest answer in the text, and the chunk that gave it.

        The text is padded (with a vector of its own) so that its last bytes, and an
        empty text, have a full chunk.
        """
        n = max(1, -(-max(0, len(text) - CHUNK) // STEP) + 1)
        data = np.full((n - 1) * STEP + CHUNK, 256, "i2")
        data[:len(text)] = np.frombuffer(text, "u1")
        best, where = np.full(FILTERS, -np.inf, "f4"), np.zeros(FILTERS, "i8")
        for first in range(0, n, BLOCK_BYTES // STEP):
            last = min(n, first + BLOCK_BYTES // STEP)
            block = self.vectors[data[first * STEP:(last - 1) * STEP + CHUNK]]
            chunks = np.lib.stride_tricks.as_strided(
                block, (last - first, CHUNK * DIMENSIONS), (STEP * DIMENSIONS * 4, 4))
            answers = chunks @ self.filters
            at = answers.argmax(axis=0)
            top = answers[at, np.arange(FILTERS)]
            better = top > best
            best[better], where[better] = top[better], at[better] + first
        return best, where

    def score(self, text: bytes) -> float:
        best, _ = self.maxima(text)
        return float(1 / (1 + np.exp(-(np.tanh(best + self.bias) @ self.weights + self.offset))))


def train(texts: list[bytes], labels: list[int], usual_share: float = 0.5, epochs: int = EPOCHS,
          seed: int = SEED) -> ByteNetwork:
    """Fit a network by Adam steps over small groups of documents in shuffled order.

    Both labels weigh the same in total; then the offset is moved so that scores are
    chances where ``usual_share`` of the documents has label 1. A maximum passes its error only to the
    chunk it came from, so a step is cheap however long the document is.
    """
    net, r = ByteNetwork.fresh(seed), np.random.default_rng(seed)
    y = np.array(labels, "f4")
    share = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
    weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share))
    names = ("vectors", "filters", "bias", "weights")
    first = {k: np.zeros_like(getattr(net, k)) for k in names} | {"offset": 0.0}
    second = {k: np.zeros_like(getattr(net, k)) for k in names} | {"offset": 0.0}
    step, batch = 0, 16
    for epoch in range(epochs):
        order = r.permutation(len(texts))
        for begin in range(0, len(order), batch):
            grad = {k: np.zeros_like(getattr(net, k)) for k in names} | {"offset": 0.0}
            rows = order[begin:begin + batch]
            for i in rows:
                text = texts[i]
                best, where = net.maxima(text)
                hidden = np.tanh(best + net.bias)
                p = 1 / (1 + np.exp(-(hidden @ net.weights + net.offset)))
                error = (p - y[i]) * weight[i] / len(rows)
                back = error * net.weights * (1 - hidden ** 2)
                data = np.full((FILTERS, CHUNK), 256, "i2")
                for f, w in enumerate(where):
                    piece = np.frombuffer(text[w * STEP:w * STEP + CHUNK], "u1")
                    data[f, :len(piece)] = piece
                seen = net.vectors[data].reshape(FILTERS, -1)
                grad["offset"] += error
                grad["weights"] += error * hidden
                grad["bias"] += back
                grad["filters"] += (seen * back[:, None]).T
                np.add.at(grad["vectors"], data.ravel(),
                          (net.filters.T * back[:, None]).reshape(-1, DIMENSIONS))
            step += 1
            rate = RATE * (1 - 0.8 * epoch / epochs)
            for k, g in grad.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                change = rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
                setattr(net, k, getattr(net, k) - change)
    usual = min(max(usual_share, 0.01), 0.99)
    net.offset += float(np.log(usual / (1 - usual)))
    return net


def training_rows(docs: DataFrame, labels: DataFrame, usable: Column,
                  limit: int = MAX_TRAINING_DOCUMENTS) -> list[tuple[str, int]]:
    """At most ``limit`` distinct labelled texts, at most half of them of each label."""
    known = (labels.filter(usable & F.col("quality").isin(0, 1)).select("doc_id", "quality")
             .dropDuplicates(["doc_id"]))
    chosen = [known.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit // 2)
              for q in (0, 1)]
    # The sample has at most `limit` rows of two numbers, so it can go to every task.
    few = F.broadcast(chosen[0].union(chosen[1]))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(few, "doc_id")
    return [(r["text"] or "", r["quality"])
            for r in texts.dropDuplicates(["doc_id"]).orderBy("doc_id").collect()]


def score_documents(docs: DataFrame, net: ByteNetwork, score: str = "score") -> DataFrame:
    """Add the probability of good quality to every document; null texts count as empty."""
    parts = (net.vectors, net.filters, net.bias, net.weights, net.offset)

    def scores(column: pa.Array) -> pa.Array:
        own = ByteNetwork(*parts)
        return pa.array([own.score((t.as_py() or "").encode("utf-8", "replace")) for t in column], pa.float64())

    return docs.withColumn(score, F.arrow_udf(scores, "double")(F.col("text").cast("string")))


def fit(docs: DataFrame, labels: DataFrame, usable: Column) -> ByteNetwork:
    """Fit the network on the ``usable`` labels; without any it scores by chance."""
    rows = training_rows(docs, labels, usable)
    share = labels.filter(usable & F.col("quality").isin(0, 1)).agg(F.avg("quality")).first()[0]
    return train([t.encode("utf-8", "replace") for t, _ in rows], [q for _, q in rows],
                 0.5 if share is None else share)


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by checksum of the id: never used for training."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def quality_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a network fitted on labels outside the held-out third."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    net = fit(docs, labels, ~held_out(F.col("doc_id")))
    return score_documents(docs.select("doc_id", "text"), net).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
