"""Language identification by rank-order profiles of letter n-grams."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm import text as tx
from cartwheel.llm.learning import bounded_sample, in_fold

UNKNOWN = "und"
#: Stands for anything between words. Not 0, or " a" would have the code of "a".
GAP = 1


@functools.cache
def _letters() -> np.ndarray:
    """By code point: itself for letters, GAP for anything else."""
    return np.fromiter((i if chr(i).isalpha() else GAP for i in range(0x110000)), np.uint64, 0x110000)


def _grams(text: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Whether each text has a letter, and the sorted codes of its n-grams of 1 to 3 characters.

    Case is ignored and everything but letters is a gap; n-grams have a gap only
    at their ends. A code holds three characters of 21 bits.
    """
    data, offsets = tx.utf8(pc.utf8_lower(text))
    begins = (data & 0xC0) != 0x80
    at = np.r_[0, np.cumsum(begins)][offsets]
    codes = _letters()[np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)]
    found = []
    for low, high in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        one = np.r_[np.uint64(GAP), codes[low:high], np.uint64(GAP)]
        a, b, c = one[:-2], one[1:-1], one[2:]
        letter = b > GAP
        two = (one[:-1] << np.uint64(21) | one[1:])[(one[:-1] > GAP) | (one[1:] > GAP)]
        three = (a << np.uint64(42) | b << np.uint64(21) | c)[letter]
        found.append(np.sort(np.concatenate([b[letter], two, three])))
    return np.fromiter((len(x) > 0 for x in found), bool, len(found)), found


def _counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1], True]) if len(grams) else np.zeros(1, np.int64)
    return grams[edge[:-1]], np.diff(edge)


@dataclass
class Profiles:
    """The most frequent n-grams of each language. ranks[language, i]: the rank of grams[i]."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, grams: np.ndarray) -> tuple[str, float]:
        """The language at the least out-of-place distance, and how clear the choice is.

        The distance adds, over the text's most frequent n-grams, how far the rank
        in the text is from that in the profile, or the profile's size for n-grams
        it lacks. The score is the second distance over the sum of the least two:
        one half for a tie, 1 for a perfect match.
        """
        own, counts = _counted(grams)
        top = counts.max(initial=0)  # numpy sorts small types much faster
        order = np.argsort((top - counts).astype(np.min_scalar_type(top)), kind="stable")[: self.size]
        at = np.minimum(np.searchsorted(self.grams, own[order]), len(self.grams) - 1)
        there = (self.grams[at] == own[order]) & (self.ranks[:, at] < self.size)
        distance = np.where(there, np.abs(self.ranks[:, at] - np.arange(len(order))), self.size).sum(axis=1)
        best = int(np.argmin(distance))
        rest = np.delete(distance, best).min(initial=self.size * len(order))
        return self.languages[best], float(rest / max(1, rest + distance[best]))


def learn_profiles(docs: DataFrame, language: str = "lang", text: str = "text", key: str = "doc_id", size: int = 400, most: int = 20_000) -> Profiles:
    """Profiles of the ``size`` most frequent n-grams of every language that ``docs`` names.

    Fits on about ``most`` documents (all, if there are fewer), read whole.
    """
    sample = bounded_sample(docs.where(F.col(f"`{language}`").isNotNull()), key, most)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch, 1):
                names, (_, grams) = np.array(part.column(0).to_pylist(), object), _grams(part.column(1))
                for name in dict.fromkeys(names):
                    own, counts = _counted(np.sort(np.concatenate([grams[k] for k in np.flatnonzero(names == name)])))
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(own)), pa.array(own.astype(np.int64)), pa.array(counts)], names=["language", "gram", "n"])

    grams = sample.select(F.col(f"`{language}`").cast("string"), F.col(f"`{text}`").cast("string")).mapInArrow(count, "language string, gram bigint, n bigint")
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram")) - 1
    top = grams.groupBy("language", "gram").agg(F.sum("n").alias("n")).withColumn("rank", rank).where(F.col("rank") < size).collect()
    languages, known = sorted({r["language"] for r in top}), np.unique(np.array([r["gram"] for r in top], np.uint64))
    ranks = np.full((len(languages), len(known)), size, np.int32)
    for r in top:
        ranks[languages.index(r["language"]), np.searchsorted(known, np.uint64(r["gram"]))] = r["rank"]
    return Profiles(languages, known, ranks, size)


def identify_language(docs: DataFrame, profiles: Profiles, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add lang_pred and score (0 to 1) of every whole text.

    Null texts, texts without a letter, and all texts if there are no profiles,
    get ``und`` and score 0. Equal distances go to the first language by name.
    """

    def identify(text: pa.Array) -> list:
        known, grams = _grams(text)
        found = [profiles.nearest(g) if k and profiles.languages else (UNKNOWN, 0.0) for k, g in zip(known, grams, strict=True)]
        return [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]

    return tx.annotate(docs, identify, "lang_pred string, score double", text, keep)


def run_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang").withColumn("held_out", in_fold("doc_id", 4, 2))
    profiles = learn_profiles(docs.where(~F.col("held_out") & F.col("doc_id").isNotNull()))
    return identify_language(docs, profiles, keep=["doc_id", "held_out"])
