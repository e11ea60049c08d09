"""Remove passages that repeat across documents, keeping the first copy.

Passages of a corpus that could repeat are brought together by content and each
task indexes its share of them in an FM-index; documents are streamed against
it to find which runs of words also stand in an earlier document.

To bring equal passages together without comparing all, every window of
``size`` words belongs to an anchor: the run of half as many words inside it
with the least hash. Equal windows have equal anchors, so only texts around
anchors that several documents share are looked at again.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import text as tx
from cartwheel.llm.fmindex import FMIndex
from cartwheel.session import ensure_checkpoint_dir

#: Words of one FM-index, at least; a task with more builds one after the other.
SHARD_WORDS = 1 << 20


def _runs(words: tx.Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows that share an anchor: first and last window, and the anchor.

    Windows are numbered by their first word. The leftmost of equal least hashes
    counts, so the anchor of a window depends on its words alone.
    """
    none = np.zeros(0, np.int64)
    width = size // 2
    n = len(words.hashes) - size + 1
    if n <= 0:
        return none, none, none
    owner = words.texts()
    # Rolling sums: a run of words is the sum of their hashes times powers of an odd number.
    up, down = tx.powers(len(words.hashes) + 1)
    total = np.r_[np.uint64(0), np.cumsum(words.hashes * up[:-1])]
    gram = tx.mix((total[width:] - total[:-width]) * down[: len(total) - width])
    low = np.uint64((1 << 32) - 1)
    least = gram & ~low | np.arange(len(gram), dtype=np.uint64)
    span, have = size - width + 1, 1
    while 2 * have <= span:
        least = np.minimum(least[:-have], least[have:])
        have *= 2
    if have < span:
        least = np.minimum(least[: have - span], least[span - have :])
    anchor = (least[:n] & low).astype(np.int64)
    window = np.flatnonzero(owner[:n] == owner[size - 1 :])
    if not len(window):
        return none, none, none
    new = np.flatnonzero(np.r_[True, (anchor[window[1:]] != anchor[window[:-1]]) | (owner[window[1:]] != owner[window[:-1]])])
    return window[new], window[np.r_[new[1:] - 1, len(window) - 1]], gram[anchor[window[new]]].astype(np.int64)


def _survey(size: int):
    """Words of each text, a checksum of them, and its anchors in order."""

    def survey(text: pa.Array) -> list:
        words = tx.split(text)
        first, _, anchor = _runs(words, size)
        digests = [hashlib.blake2b(words.hashes[a:b], digest_size=16).digest() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        to = np.searchsorted(first, words.first).astype(np.int32)
        return [words.counts, pa.array(digests, pa.binary()), pa.ListArray.from_arrays(pa.array(to), pa.array(anchor))]

    return survey


def _contexts(size: int):
    """For (text, runs chosen, whether to take their windows one by one): the words of each run of windows."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch, 2):
                words = tx.split(part.column(2))
                first, last, _ = _runs(words, size)
                to = np.searchsorted(first, words.first)
                rows = []
                for k, chosen in enumerate(part.column(3).to_pylist()):
                    for run in chosen:
                        a, b, base = int(first[to[k] + run["run"]]), int(last[to[k] + run["run"]]), int(words.first[k])
                        parts = [(w, w) for w in range(a, b + 1)] if run["single"] else [(a, b)]
                        rows += [(k, run["anchor"], run["single"], x - base, words.hashes[x : y + size].tobytes()) for x, y in parts]
                of = np.array([r[0] for r in rows], np.int64)
                columns = [part.column(0).take(pa.array(of)), part.column(1).take(pa.array(of))]
                columns += [pa.array([r[j] for r in rows], t) for j, t in ((1, pa.int64()), (2, pa.bool_()), (3, pa.int32()), (4, pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, names=["_row", "_id", "anchor", "single", "first", "words"])

    return cut


def _repeated(ids: np.ndarray, texts: list[bytes], size: int) -> list[list[int]]:
    """For each context, the windows that also stand in a context of a smaller id."""
    length = np.array([len(t) // 8 for t in texts])
    begin = np.cumsum(length + 1) - length - 1
    symbols = np.zeros(int(length.sum()) + len(texts), np.int64)
    inside = np.ones(len(symbols), bool)
    inside[begin + length] = False
    symbols[inside] = np.unique(np.frombuffer(b"".join(texts), np.uint64), return_inverse=True)[1] + 1
    index = FMIndex(symbols, int(length.max()))
    owner = np.repeat(ids, length + 1)[index.places]
    found: list[list[int]] = [[] for _ in texts]
    # A run of windows is tried as a whole; runs that don't repeat as a whole are halved.
    row, a, b = np.arange(len(texts)), begin.copy(), begin + length - size
    while len(row):
        low, high = index.search(symbols, a, b + size)
        several = high - low > 1
        earlier = np.zeros(len(row), bool)
        if several.any():
            pairs, back = np.unique(np.stack([low[several], high[several]], 1), axis=0, return_inverse=True)
            least = np.minimum.reduceat(np.r_[owner, owner[-1:]], pairs.ravel())[::2]
            earlier[several] = least[back.ravel()] < ids[row[several]]
        for r, x, y in zip(row[earlier], (a - begin[row])[earlier], (b - begin[row])[earlier], strict=True):
            found[r] += range(int(x), int(y) + 1)
        row, a, b = (x[~earlier & (b > a)] for x in (row, a, b))
        middle = (a + b) // 2
        row, a, b = np.r_[row, row], np.r_[a, middle + 1], np.r_[middle, b]
    return found


def _search_shards(size: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["content", "source", "windows"]

        def shard(rows: list[tuple]) -> pa.RecordBatch:
            found = _repeated(np.array([r[1] for r in rows], np.int64), [r[3] for r in rows], size)
            return pa.RecordBatch.from_arrays([pa.array([r[2] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array(found, pa.list_(pa.int32()))], names=names)

        rows, words = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if words > SHARD_WORDS and row[0] != rows[-1][0]:
                    yield shard(rows)
                    rows, words = [], 0
                rows.append(row)
                words += len(row[3]) // 8
        if rows:
            yield shard(rows)

    return search


def _without(size: int):
    """For (..., text, windows, whole): the columns before, words, words removed and the text left."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch, batch.num_columns - 3):
                *others, text, windows, whole = part.columns
                counts, removed, left = tx.split(text).counts, np.zeros(len(text), np.int64), text.to_pylist()
                for k in np.flatnonzero(pc.or_(whole, windows.is_valid()).to_numpy(zero_copy_only=False)):
                    kept = np.full(counts[k], not whole[k].as_py())
                    for w in windows[k].as_py() or ():
                        kept[w : w + size] = False
                    left[k] = b" ".join(itertools.compress(left[k].encode().split(), kept)).decode()
                    removed[k] = counts[k] - kept.sum()
                yield pa.RecordBatch.from_arrays([*others, pa.array(left, pa.string()), pa.array(counts), pa.array(removed)], names=[str(k) for k in range(len(others) + 3)])

    return remove


def remove_repeated_passages(docs: DataFrame, size: int = 50, text: str = "text", key: str = "doc_id", hot: int = 5000) -> DataFrame:
    """Remove passages of ``size`` words or more that earlier documents have.

    A word goes if it lies in a run of ``size`` words that also begins in a document
    with a smaller ``key`` (an integer); runs are looked for in the texts as they
    came. Returns key, text, n_words and n_removed. A text that loses words comes
    back as its other words, joined by spaces; other texts stay as they are.

    Rows with equal keys don't remove each other's words. Rows without a key remove
    nothing and lose nothing. Null texts have no words and stay null.

    Around anchors of more than ``hot`` places, windows are compared one by one, so
    that equal ones are merged before the shuffle and none gathers in one task.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own = docs.select(F.col(f"`{key}`").cast("bigint").alias("_id"), F.col(f"`{text}`").cast("string").alias("_text")).withColumn("_row", F.xxhash64("_id", "_text"))
    survey = tx.annotate(own, _survey(size), "n_words bigint, digest binary, anchors array<bigint>", "_text", ["_row", "_id"]).where(f"_id IS NOT NULL AND n_words >= {size}").checkpoint()

    # Of documents with the same words only the first can hold anything new; the others go whole.
    known = survey.join(survey.groupBy("digest").agg(F.min("_id").alias("_first")), "digest")
    copies = known.where("_id > _first").select("_row", F.lit(True).alias("whole"), F.lit(None).cast("array<int>").alias("windows")).distinct()
    places = known.where("_id = _first").select("_row", "_id", F.posexplode("anchors").alias("run", "anchor"))
    shared = places.groupBy("anchor").agg(F.min("_id").alias("a"), F.max("_id").alias("b"), F.count("*").alias("n")).where("a < b").select("anchor", (F.col("n") > hot).alias("single"))
    chosen = places.join(shared, "anchor").groupBy("_row").agg(F.collect_set(F.struct("run", "anchor", "single")).alias("runs"))
    near = own.join(chosen, "_row").select("_row", "_id", "_text", "runs")
    cut = near.mapInArrow(_contexts(size), "_row bigint, _id bigint, anchor bigint, single boolean, first int, words binary")
    cut = cut.withColumn("content", F.xxhash64("anchor", "words")).withColumn("shard", F.when(F.col("single"), F.col("content")).otherwise(F.col("anchor"))).checkpoint()

    contents = cut.groupBy("shard", "content").agg(F.min("_id").alias("source"), F.first("words").alias("words"))
    contents = contents.select("shard", "source", "content", "words").repartition("shard").sortWithinPartitions("shard", "source")
    found = contents.mapInArrow(_search_shards(size), "content bigint, source bigint, windows array<int>")
    # Whoever has the same words around an anchor as an earlier document has all their windows from it.
    every = F.expr(f"sequence(0, n - {size})")
    windows = (
        cut.select("_row", "_id", "first", "content", (F.octet_length("words") / 8).cast("int").alias("n"))
        .join(found, "content")
        .withColumn("windows", F.when(F.col("_id") > F.col("source"), every).otherwise(F.col("windows")))
        .where(F.size("windows") > 0)
        .groupBy("_row")
        .agg(F.array_distinct(F.flatten(F.collect_list(F.expr("transform(windows, w -> w + first)")))).alias("windows"))
    )
    marked = own.join(windows.select("_row", F.lit(False).alias("whole"), "windows").unionByName(copies), "_row", "left")
    marked = marked.select("_id", "_text", "windows", F.coalesce("whole", F.lit(False)))
    return marked.mapInArrow(_without(size), f"`{key}` bigint, `{text}` string, n_words bigint, n_removed bigint")


def _digest_words(text: pa.Array) -> list:
    return [pa.array([hashlib.sha256(b" ".join((t or "").encode().split())).hexdigest() for t in text.to_pylist()], pa.string())]


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 words that earlier ones have."""
    left = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return tx.annotate(left, _digest_words, "kept_sha256 string", keep=["doc_id", "n_words", "n_removed"])
