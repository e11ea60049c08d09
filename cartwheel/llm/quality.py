"""A quality classifier over averaged vectors of words and character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import text as tx
from cartwheel.llm.learning import bounded_sample, in_fold

_GRAM = 4


def _features(text: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts and where those of each text begin.

    A text has one feature for each word, for each pair of neighbours (in any
    order, so that a word beside itself is always the same feature) and for each
    run of four bytes inside it, white space included.
    """
    words = tx.split(text)
    h, owner = words.hashes, words.texts()
    pair = np.flatnonzero(owner[1:] == owner[:-1]) if len(owner) > 1 else np.zeros(0, np.int64)
    data, n = words.data.astype(np.uint32), max(0, len(words.data) - _GRAM + 1)
    gram = np.zeros(n, np.uint32)
    for k in range(_GRAM):
        gram = gram << np.uint32(8) | data[k : k + n]
    gram = gram * np.uint32(2654435761)
    at = np.arange(n)
    inside = np.ones(n, bool)
    for k in range(1, _GRAM):
        crossed = words.offsets[1:-1] - k
        inside[crossed[(crossed >= 0) & (crossed < n)]] = False
    at, gram = at[inside], gram[inside]
    bits = int(buckets).bit_length() - 1
    found = np.concatenate([h >> np.uint64(64 - bits), tx.mix((h[pair] ^ h[pair + 1]) + np.uint64(1)) >> np.uint64(64 - bits), gram.astype(np.uint64) >> np.uint64(32 - bits)]).astype(np.int32)
    place = np.concatenate([words.starts, words.starts[pair], at])
    of = np.searchsorted(words.offsets, place, "right") - 1
    order = np.argsort(of.astype(np.int32), kind="stable")
    return found[order], np.r_[0, np.cumsum(np.bincount(of, minlength=len(text)))]


@dataclass
class QualityModel:
    """What each feature adds to the log-odds of good quality, and the log-odds of none."""

    weights: np.ndarray
    bias: float

    def scores(self, text: pa.Array) -> np.ndarray:
        found, first = _features(text, len(self.weights))
        total = np.r_[0.0, np.cumsum(self.weights[found], dtype=np.float64)][first]
        return 1 / (1 + np.exp(-np.clip(self.bias + np.diff(total) / np.maximum(1, np.diff(first)), -30, 30)))


def train(texts: pa.Array, labels: np.ndarray, buckets: int = 1 << 18, size: int = 8, epochs: int = 4, rate: float = 0.5) -> QualityModel:
    """Fit feature vectors and a softmax layer by stochastic gradient descent.

    A document's vector is the mean of its features' vectors. After training, the
    layer is folded into the vectors: the log-odds are linear in the mean, so one
    number for each feature gives the same scores as the vectors.
    """
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 1 / size, (buckets, size)).astype(np.float32)
    layer, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    rows = []
    for low in range(0, len(texts), 256):
        found, first = _features(texts.slice(low, 256), buckets)
        for a, b in zip(first[:-1], first[1:], strict=True):
            feature, times = np.unique(found[a:b], return_counts=True)
            rows.append((feature.astype(np.int32), (times / max(1, b - a)).astype(np.float32)))
    steps, step = epochs * len(rows), 0
    layer[:, 1] = rng.normal(0, 1, size)
    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            feature, share = rows[k]
            now = rate * (1 - step / steps)
            step += 1
            own = vectors[feature]
            mean = share @ own
            odds = np.exp((z := mean @ layer + bias) - z.max())
            error = odds / odds.sum()
            error[int(labels[k])] -= 1
            back = layer @ error
            layer -= now * np.outer(mean, error)
            bias -= now * 0.1 * error
            vectors[feature] = own - (now * 20 * share)[:, None] * back
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id", most: int = 8000) -> QualityModel:
    """Fit on about ``most`` labelled documents, read whole.

    Labels are 1 for good and 0 for bad; null labels are left out. A document with
    several labels counts once for each. Without labels every score is one half.
    """
    known = bounded_sample(labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).alias("_label")), key, most)
    rows = docs.select(key, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text")).join(F.broadcast(known), key).toArrow()
    if not rows.num_rows:
        return QualityModel(np.zeros(1 << 18, np.float32), 0.0)
    rows = rows.sort_by([(key, "ascending"), ("_text", "ascending"), ("_label", "ascending")])
    return train(rows["_text"].combine_chunks(), rows["_label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add score (the probability of good quality) and predicted (1 from ``threshold`` on, else 0).

    Null and empty texts have no features and get the score of the model's bias.
    """

    def score(text: pa.Array) -> list:
        found = model.scores(text)
        return [found, (found >= threshold).astype(np.int32)]

    return tx.annotate(docs, score, "score double, predicted int", text, keep)


def run_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").withColumn("held_out", in_fold("doc_id", 5, 0))
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~in_fold("doc_id", 5, 0))
    return score_quality(docs, learn_quality(docs, labels), keep=["doc_id", "held_out"])
