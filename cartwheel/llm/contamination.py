"""Find benchmark passages inside training documents.

Each task sorts suffixes of its own texts into a suffix array and looks up every
suffix of the benchmark items in it by binary search. The benchmark is taken in
blocks; the matches of each are written before the next is read, and joined to the
documents at the end.
"""

from __future__ import annotations

import functools
import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import text as tx
from cartwheel.session import ensure_checkpoint_dir

_MATCH = "struct<item_id: string, start: bigint, length: bigint>"


class TestSuffixes:
    """All windows of ``size`` words of benchmark items, ready to be searched for.

    An item of fewer words, but not none, is a single shorter window.
    """

    __test__ = False

    def __init__(self, items: list[tuple[str, str]], size: int):
        words = tx.split(pa.array([t for _, t in items], pa.string()), tx.ALPHANUMERIC, lower=True)
        self.size, self.names = size, [n for n, _ in items]
        self.vocabulary = np.unique(words.hashes)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.vocabulary & np.uint64(len(self.maybe) - 1)).astype(np.int64)] = True
        ids = np.r_[np.searchsorted(self.vocabulary, words.hashes) + 1, np.zeros(size, np.int64)]
        counts = words.counts
        last = np.maximum(counts - size, 0) + (counts > 0)
        self.item = np.repeat(np.arange(len(items)), last)
        self.at = np.arange(last.sum()) - np.repeat(np.cumsum(last) - last, last)
        self.width = np.minimum(counts, size)[self.item]
        rows = ids[(words.first[:-1][self.item] + self.at)[:, None] + np.arange(size)]
        inside = np.arange(size) < self.width[:, None]
        self.low, self.high = self._keys(np.where(inside, rows, 0)), self._keys(np.where(inside, rows, 0xFFFFFFFF))
        self.least = int(self.width.min(initial=size))

    def _keys(self, ids: np.ndarray) -> np.ndarray:
        """Rows of word numbers as byte strings that compare in the same order."""
        return np.ascontiguousarray(ids.astype(">u4")).view(f"S{4 * self.size}").ravel()

    def search(self, text: pa.Array) -> tuple[np.ndarray, list[list[tuple[str, int, int]]]]:
        """Words of each text, and its longest verbatim matches as (item, first word, words)."""
        words = tx.split(text, tx.ALPHANUMERIC, lower=True)
        found: list[list[tuple[str, int, int]]] = [[] for _ in range(len(text))]
        n = len(words.hashes)
        # Only suffixes that begin with words of the benchmark can match: the array holds no others.
        known = np.r_[self.maybe[(words.hashes & np.uint64(len(self.maybe) - 1)).astype(np.int64)], np.zeros(self.size, bool)]
        start = known[:n].copy()
        for k in range(1, self.least):
            start &= known[k : n + k]
        start = np.flatnonzero(start)
        if not len(start) or not len(self.low):
            return words.counts, found
        owner = np.searchsorted(words.first, start, "right") - 1
        place = start[:, None] + np.arange(self.size)
        inside = place < words.first[owner + 1][:, None]
        hashes = words.hashes[np.minimum(place, n - 1)]
        ids = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        ids = np.where(inside & (self.vocabulary[ids] == hashes), ids + 1, 0)
        ids *= np.logical_and.accumulate(ids > 0, axis=1)
        keys = self._keys(ids)
        array = np.argsort(keys, kind="stable")
        keys = keys[array]
        low, high = np.searchsorted(keys, self.low), np.searchsorted(keys, self.high, "right")
        many = np.maximum(high - low, 0)
        window = np.repeat(np.arange(len(many)), many)
        hit = array[np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())]
        if not len(hit):
            return words.counts, found
        # Windows that continue each other in both text and item are one longer match.
        doc, item, p, q = owner[hit], self.item[window], start[hit], self.at[window]
        order = np.lexsort((p, p - q, item, doc))
        doc, item, p, q, width = doc[order], item[order], p[order], q[order], self.width[window][order]
        new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (p[1:] != p[:-1] + 1) | (q[1:] != q[:-1] + 1)])
        for a, b in zip(new, [*new[1:], len(doc)], strict=True):
            found[doc[a]].append((self.names[item[a]], int(p[a] - words.first[doc[a]]), int(b - a - 1 + width[a])))
        return words.counts, found


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    size: int = 10,
    text: str = "text",
    keep: list[str] | None = None,
    block_bytes: int = 1 << 24,
    most: int = 1_000_000,
) -> DataFrame:
    """Add n_words, n_hit, items, matches and contaminated to every document.

    A word is hit if it lies in a run of ``size`` words that also stands in a
    benchmark item (``item_id``, ``text``; shorter items count as a whole). Case of
    A-Z and signs between words are ignored. matches: the longest such runs, with
    their item, first word and number of words; items: their item_ids, sorted as
    text. Null and empty texts have no words, and items without words match nothing.

    The driver and every task hold one block of the benchmark in memory, of about
    ``block_bytes``. For each block all texts are read once. Up to ``most`` matches go
    to every task; only with more of them are the documents shuffled to meet theirs.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes) or 1
    new = ("n_words", "n_hit", "items", "matches", "contaminated")
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    folder = f"{ensure_checkpoint_dir(docs.sparkSession)}/matches-{uuid.uuid4().hex}"
    docs = docs.withColumn(text, F.col(f"`{text}`").cast("string")).withColumn("_digest", F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")), 256))
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        search = functools.partial(_search, TestSuffixes([tuple(r) for r in rows], size))
        found = tx.annotate(docs, search, f"_matches array<{_MATCH}>", text, ["_digest"]).where("size(_matches) > 0")
        found.dropDuplicates(["_digest"]).write.mode("append").parquet(folder)
        del rows, search, found
    # Equal texts have equal matches, so those are kept once for each text.
    every = docs.sparkSession.read.schema(f"_digest string, _matches array<{_MATCH}>").parquet(folder)
    few = (every.agg(F.sum(F.size("_matches"))).first()[0] or 0) <= most
    every = every.groupBy("_digest").agg(F.flatten(F.collect_list("_matches")).alias("matches"))
    found = tx.annotate(docs, _count_words, "n_words bigint", text, [*kept, "_digest"]).join(F.broadcast(every) if few else every, "_digest", "left")
    matches = F.array_sort(F.coalesce("matches", F.array().cast(f"array<{_MATCH}>")))
    hit = "size(array_distinct(flatten(transform(matches, m -> sequence(m.start, m.start + m.length - 1)))))"
    return found.withColumn("matches", matches).select(
        *(f"`{c}`" for c in kept), "n_words", F.expr(f"bigint({hit})").alias("n_hit"), F.expr("array_sort(array_distinct(matches.item_id))").alias("items"), "matches", (F.size("matches") > 0).alias("contaminated")
    )


def _count_words(text: pa.Array) -> list:
    return [tx.split(text, tx.ALPHANUMERIC).counts]


def _search(suffixes: TestSuffixes, text: pa.Array) -> list:
    _, found = suffixes.search(text)
    kind = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))
    return [pa.array([[{"item_id": i, "start": a, "length": n} for i, a, n in x] for x in found], kind)]


def run_contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and of how many items."""
    found = find_benchmark_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"), keep=["doc_id"])
    items = F.col("items")
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")
