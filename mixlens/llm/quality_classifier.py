"""Document quality by supervised subword embeddings.

A text is a bag of hashed features: its words, its word pairs and its character n-grams.  All pairs of
a word with itself share one feature, which lets the model learn what stuttering means whatever the
word.  Each feature has a learned vector; a document is the mean of its
vectors (words and characters weigh the same) and a softmax layer turns it into class
probabilities.  Training is stochastic gradient descent in NumPy on a bounded sample of labelled
documents; scoring runs over all documents.  As the layer is linear, each feature's vector is reduced
to one number before scoring, so tasks receive about a megabyte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
ECHO = 0
#: Bytes looked at together; longer texts are read in pieces, all of which count.
PIECE = 1 << 20
BASE = 0x100000001B3


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


@cache
def power_tables() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, built where hashing runs."""
    return _powers(BASE, PIECE + 1), _powers(pow(BASE, -1, 1 << 64), PIECE + 1)


def _bucket(codes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (codes ^ (codes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15 + 2 * kind)
    return ((mixed >> np.uint64(40)) % np.uint64(BUCKETS - 1) + np.uint64(1)).astype(np.int64)


def features(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word features and character features of each piece of ``text``."""
    powers, inverses = power_tables()
    for at in range(0, len(text), PIECE):
        raw = np.frombuffer(text, np.uint8, min(PIECE, len(text) - at), at)
        blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
        codes = np.where(blank, 32, raw).astype(np.uint64) + np.uint64(1)
        edges = np.flatnonzero(np.diff(np.concatenate(([True], blank, [True]))))
        starts, stops = edges[::2], edges[1::2]
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers[:len(codes)], out=sums[1:])
        words = (sums[stops] - sums[starts]) * inverses[starts]
        pairs = words[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + words[1:]
        pair_ids = np.where(words[:-1] == words[1:], ECHO, _bucket(pairs, 2))
        grams = []
        for n in (2, 4):
            total = np.zeros(max(0, len(codes) - n + 1), np.uint64)
            for j in range(n):
                total = total * np.uint64(257) + codes[j:j + len(total)]
            grams.append(_bucket(total, 2 + n))
        yield np.concatenate((_bucket(words, 1), pair_ids)), np.concatenate(grams)


def weighted_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of a whole text and their weights, which add up to one."""
    weights = np.zeros(BUCKETS)
    for parts in zip(*features(text)):
        counts = np.bincount(np.concatenate(parts), minlength=BUCKETS)
        weights += counts / max(1, counts.sum()) / 2
    ids = np.flatnonzero(weights)
    return ids, weights[ids]


@dataclass(frozen=True)
class QualityModel:
    """What scoring needs: each feature's pull towards class 1, and the bias."""

    pull: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        sums, counts = np.zeros(2), np.zeros(2)
        for piece in features(text):
            for kind, ids in enumerate(piece):
                sums[kind] += self.pull[ids].sum(dtype=np.float64)
                counts[kind] += len(ids)
        mean = (sums / np.maximum(counts, 1)).mean()
        return float(1 / (1 + np.exp(-np.clip(mean + self.bias, -30, 30))))


def train(texts: list[bytes], labels: list[int], dim: int = 8, epochs: int = 6, rate: float = 20.0,
          seed: int = 7) -> QualityModel:
    """Fit embeddings and the softmax layer by stochastic gradient descent.

    Without labelled rows every score is 0.5.
    """
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, dim)).astype(np.float32)
    layer, bias = random.normal(0, 0.5, (dim, 2)), np.zeros(2)
    bags, steps = [weighted_features(t) for t in texts], epochs * len(texts)
    for step in range(steps):
        if step % len(texts) == 0:
            order = random.permutation(len(texts))
        k = order[step % len(texts)]
        ids, weights = bags[k]
        pace = rate * (1 - step / steps)
        mean = weights @ vectors[ids]
        logits = mean @ layer + bias
        odds = np.exp(logits - logits.max())
        error = odds / odds.sum() - (np.arange(2) == labels[k])
        back = layer @ error
        layer -= 0.01 * pace * np.outer(mean, error)
        bias -= 0.002 * pace * error
        vectors[ids] -= (pace * weights[:, None] * back).astype(np.float32)
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", max_rows: int = 4000) -> QualityModel:
    """Train on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Rows with a null id, label or text are left out; an id labelled both ways counts as 0.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    rows = (texts.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min("label").alias("label"),
            F.min("body").cast("binary").alias("body")).orderBy("id").collect())
    return train([bytes(r["body"]) for r in rows], [r["label"] for r in rows])


def score_documents(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher: class 1 likelier) of every document.

    Null and empty texts get the score of a text without features.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.pull, model.bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = QualityModel(*shared.value)
        for batch in batches:
            scores = [model.score(t or b"") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("body"))
    return source.mapInArrow(run, f"id {source.schema[0].dataType.simpleString()}, score double").withColumnRenamed(
        "id", id_col)
