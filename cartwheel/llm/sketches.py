"""Near duplicates by bottom-k sketches.

A sketch holds the least hashes of a document's shingles, all from one hash
function. Of a pair's sketches, those up to the lesser of both last values are a
fair sample of the union of their sets, so the share in both estimates their
similarity. Exact similarity decides; the sketches only choose what is compared:

1. Documents with equal sets are one from here on.
2. Linked documents have a least number of sketch values in common, so they share
   one among the first few of each, in any fixed order of values. With rare ones
   first, few others do. Documents that share such a value meet in the shard of the
   first document that has it.
3. In a shard, inverted lists of the sketches give all overlaps. Only documents
   that could link with another go on to a comparison of whole sets.

An estimate rules out a pair only if a linked one would come out so low less than
once in 10^14 times.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.graph import connected_components
from cartwheel.llm import text as tx
from cartwheel.session import ensure_checkpoint_dir

_SHARD = ["leader", "chunk", "block"]
_PLACE = "leader bigint, chunk int, block int, query boolean, node bigint"
_LAST = np.uint64((1 << 64) - 1)


def least_shared(most: int, percent: int, chance: float = 1e-14) -> np.ndarray:
    """For samples of 0 to ``most`` values of a union: how many are in both sets of a linked pair, but for ``chance``."""
    p, found = percent / 100, [0]
    for m in range(1, most + 1):
        below = itertools.accumulate(math.comb(m, s) * p**s * (1 - p) ** (m - s) for s in range(m + 1))
        found.append(next(s for s, total in enumerate(below) if total >= chance))
    return np.array(found)


def least_overlap(n: int, kept: int, percent: int, least: np.ndarray) -> int:
    """How many values the sketch of a set of ``n`` shingles shares with that of any linked set."""
    smallest = -(-percent * n // 100)
    return smallest if 100 * n <= percent * kept else int(least[min(kept, smallest)])


def near_sketches(sizes: np.ndarray, sketches: list[np.ndarray], kept: int, percent: int, least: np.ndarray) -> np.ndarray:
    """Which pairs of sets could link by their sketches, as a symmetric table."""
    shared = overlaps(sketches)
    last = np.array([s[-1] if n > kept else _LAST for s, n in zip(sketches, sizes, strict=True)], np.uint64)
    upto = np.stack([np.searchsorted(s, last, "right") for s in sketches])
    union = upto + upto.T - shared
    whole = sizes <= kept
    exact = 100 * shared >= percent * union
    near = np.where(whole[:, None] & whole, exact, shared >= least[union])
    near &= 100 * np.minimum(sizes[:, None], sizes) >= percent * np.maximum(sizes[:, None], sizes)
    np.fill_diagonal(near, False)
    return near


def overlaps(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many values each pair of sorted sets shares, from the values' inverted lists, ``width`` at a time."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.r_[True, values[1:] != values[:-1]]
    number = np.cumsum(new) - 1
    several = np.bincount(number)[number] > 1
    owner, number = owner[several], np.cumsum(new[several]) - 1
    total = np.zeros((len(sets), len(sets)), np.int64)
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        part = slice(*np.searchsorted(number, [low, low + width]))
        table = np.zeros((len(sets), width), np.float32)
        table[owner[part], number[part] - low] = 1
        total += (table @ table.T).astype(np.int64)
    return total


def roots(links: np.ndarray) -> np.ndarray:
    """The first member that each is connected to by a symmetric table of links."""
    root = np.arange(len(links))
    while True:
        lower = np.minimum(root, np.where(links, root, len(links)).min(axis=1, initial=len(links)))
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _each_shard(function: Callable[[pa.Table], pa.Table | None]):
    """Apply ``function`` to the rows of each shard in a partition that is sorted by shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                rest.append(batch)
            if not rest:
                return
            rows = pa.Table.from_batches(rest).combine_chunks()
            keys = np.stack([rows[c].to_numpy() for c in _SHARD])
            edge = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0), True])
            if batch is not None:  # the last shard may go on in the next batch
                edge = edge[:-1]
            found = [function(rows.slice(a, b - a)) for a, b in itertools.pairwise(edge.tolist())]
            found = [x for x in found if x is not None]
            if found:
                yield from pa.concat_tables(found).combine_chunks().to_batches()
            rest = rows.slice(edge[-1]).to_batches()

    return run


def _asked(shard: pa.Table) -> np.ndarray:
    query = shard["query"].to_numpy()
    return query[:, None] | query


class _Search:
    """Finds links between documents that are placed in the same shard."""

    def __init__(self, own: DataFrame, sets: DataFrame, size: int, kept: int, percent: int, least: np.ndarray):
        self.own, self.sets, self.size, self.kept, self.percent, self.least = own, sets, size, kept, percent, least

    def _near(self, places: DataFrame) -> DataFrame:
        """The places of documents that could link with another of their shard."""
        kept, percent, least = self.kept, self.percent, self.least

        def choose(shard: pa.Table) -> pa.Table | None:
            if len(shard) < 2:
                return None
            sketch = shard["sketch"].combine_chunks()
            flat = sketch.flatten().to_numpy().view(np.uint64)
            sketches = np.split(flat, np.cumsum(sketch.value_lengths().to_numpy())[:-1])
            near = near_sketches(shard["n_shingles"].to_numpy(), sketches, kept, percent, least) & _asked(shard)
            return shard.select([*_SHARD, "query", "node"]).filter(pa.array(near.any(axis=1)))

        rows = places.join(self.sets.select("node", "n_shingles", "sketch"), "node").select(*_SHARD, "query", "node", "n_shingles", "sketch")
        return rows.repartition(*_SHARD).sortWithinPartitions(*_SHARD, "node").mapInArrow(_each_shard(choose), _PLACE)

    def links(self, places: DataFrame) -> DataFrame:
        """For documents of a shard that link with another: leader, node, _id, root, and whether linked to the leader.

        ``root`` is the _id of the first document of the shard that this one is connected to.
        """
        size, percent = self.size, self.percent
        near = self._near(places).groupBy("node").agg(F.collect_list(F.struct(*_SHARD, "query")).alias("places"))
        wanted = near.join(self.sets.select("node", "_id", F.col("digest").alias("_digest")), "node").checkpoint()
        kinds = {"leader": pa.int64(), "chunk": pa.int32(), "block": pa.int32(), "query": pa.bool_()}

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in tx.slices(batch, 0):
                    rows = part.select(["node", "_id", "_digest", "places"]).to_pylist()
                    found = [(p, r, own.tobytes()) for own, r in zip(tx.shingle_sets(part.column(0), size), rows, strict=True) if digest(own) == r["_digest"] for p in r["places"]]
                    columns = [pa.array([p[c] for p, _, _ in found], t) for c, t in kinds.items()]
                    columns += [pa.array([r[c] for _, r, _ in found], pa.int64()) for c in ("node", "_id")]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array([s for _, _, s in found], pa.binary())], names=[*kinds, "node", "_id", "shingles"])

        def compare(shard: pa.Table) -> pa.Table | None:
            node = shard["node"].to_numpy()
            shard = shard.filter(pa.array(np.r_[True, node[1:] != node[:-1]]))  # a repeated row came twice
            sets = [np.frombuffer(b, np.uint64) for b in shard["shingles"].to_pylist()]
            sizes, shared = np.array([len(s) for s in sets]), overlaps(sets)
            links = (100 * shared >= percent * (sizes[:, None] + sizes - shared)) & _asked(shard)
            np.fill_diagonal(links, False)
            root, own = roots(links), shard["_id"].to_numpy()
            leader = np.flatnonzero(shard["node"].to_numpy() == shard["leader"].to_numpy())
            joined = root == root[leader[0]] if len(leader) else np.zeros(len(root), bool)
            found = shard.select(["leader", "node", "_id"]).append_column("root", pa.array(own[root])).append_column("joined", pa.array(joined))
            return found.filter(pa.array(links.any(axis=1)))

        texts = tx.with_keys(self.own, wanted, "_id").join(wanted, "_id").select("_text", "node", "_id", "_digest", "places")
        sets = texts.mapInArrow(read, f"{_PLACE}, _id bigint, shingles binary")
        sets = sets.repartition(*_SHARD).sortWithinPartitions(*_SHARD, "node")
        return sets.mapInArrow(_each_shard(compare), "leader bigint, node bigint, _id bigint, root bigint, joined boolean")


def digest(own: np.ndarray) -> bytes | None:
    return hashlib.blake2b(own, digest_size=16).digest() if len(own) else None


def group_near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 85, kept: int = 64, text: str = "text", key: str = "doc_id", shard: int = 512
) -> DataFrame:
    """Group documents connected by links of ``percent`` Jaccard similarity or more.

    Words are runs of anything but white space, without regard to the case of A-Z;
    shingles are ``size`` neighbouring words, and a shorter text is one shingle.
    ``kept`` is the size of a sketch. Returns one row for each document: key,
    n_shingles, component_id (the smallest key reachable by links) and kept (whether
    that is its own). Documents without words link with nothing. Rows with the same
    key (an integer) are one document with several texts; rows without a key link
    with nothing, get no component and are kept.

    A shard of more than about ``shard`` documents is split. Each part has its leader;
    what doesn't link with the leader is then compared with all parts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    least = least_shared(2 * kept, percent)
    skip = [max(0, least_overlap(n, kept, percent, least) - 1) for n in range(2 * kept)]
    own = docs.select(F.col(f"`{key}`").cast("bigint").alias("_id"), F.col(f"`{text}`").cast("string").alias("_text"))

    def sketch(text: pa.Array) -> list:
        sets = tx.shingle_sets(text, size)
        first = [s[:kept] for s in sets]
        to = np.r_[0, np.cumsum([len(s) for s in first])].astype(np.int32)
        flat = np.concatenate([*first, np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64)
        return [np.array([len(s) for s in sets], np.int64), pa.array([digest(s) for s in sets], pa.binary()), pa.ListArray.from_arrays(pa.array(to), pa.array(flat))]

    survey = tx.annotate(own, sketch, "n_shingles bigint, digest binary, sketch array<bigint>", "_text", ["_id"]).checkpoint()
    sets = survey.where("_id IS NOT NULL AND digest IS NOT NULL").groupBy("digest")
    sets = sets.agg(F.min("_id").alias("_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    sets = sets.withColumn("node", F.monotonically_increasing_id()).checkpoint()

    # Values that only one set has come first in the order, and no other set shares them.
    behind = F.element_at(F.array(*map(F.lit, skip)), (F.least("n_shingles", F.lit(len(skip) - 1)) + 1).cast("int"))
    values = sets.select("node", behind.cast("int").alias("behind"), F.explode("sketch").alias("value"))
    often = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    order = F.struct(F.floor(F.log2("n")).cast("int").alias("often"), "value")
    shared = values.join(often, "value").groupBy("node").agg(F.sort_array(F.collect_list(order)).alias("x"), F.first("behind").alias("behind"))
    first = shared.select("node", F.explode(F.slice("x.value", 1, F.greatest(F.size("x") - F.col("behind"), F.lit(0)))).alias("value")).checkpoint()
    leaders = first.groupBy("value").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = first.join(leaders, "value").select("leader", "node").distinct()
    parts = members.groupBy("leader").agg(F.ceil(F.count("*") / shard).cast("int").alias("parts"))
    members = members.join(parts, "leader").checkpoint()

    search = _Search(own, sets, size, kept, percent, least)
    part = F.pmod(F.xxhash64("node"), "parts").cast("int")
    chunks = F.when(F.col("node") == F.col("leader"), F.expr("sequence(0, parts - 1)")).otherwise(F.array(part))
    found = search.links(members.select("leader", F.explode(chunks).alias("chunk"), F.lit(0).alias("block"), F.lit(True).alias("query"), "node")).checkpoint()
    links = found.select(F.col("_id").alias("a"), F.col("root").alias("b"))

    # Two documents of different parts may link with each other, but not with the leader.
    alone = members.where("parts > 1 AND node != leader").join(found.where("joined").select("leader", "node"), ["leader", "node"], "left_anti").checkpoint()
    if not alone.isEmpty():
        blocks = alone.groupBy("leader").agg(F.ceil(F.count("*") / shard).cast("int").alias("blocks"))
        every = lambda n: F.explode(F.expr(f"sequence(0, {n} - 1)"))
        asked = alone.join(blocks, "leader").select("leader", every("parts").alias("chunk"), F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"), F.lit(True).alias("query"), "node")
        rest = members.join(blocks, "leader").select("leader", part.alias("chunk"), every("blocks").alias("block"), F.lit(False).alias("query"), "node")
        both = asked.unionByName(rest).groupBy(*_SHARD, "node").agg(F.max("query").alias("query"))
        links = links.unionByName(search.links(both).select(F.col("_id").alias("a"), F.col("root").alias("b")))

    # Documents with equal sets, and rows with the same key, are connected too.
    same = survey.select("_id", "digest").join(sets.select("digest", F.col("_id").alias("_same")), "digest").where("_id != _same")
    groups = connected_components(links.unionByName(same.select(F.col("_id").alias("a"), F.col("_same").alias("b"))))
    component = F.coalesce("component", "_id")
    return survey.select("_id", "n_shingles").join(groups, F.col("_id") == F.col("node"), "left").select(
        F.col("_id").alias(key), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("_id"), F.lit(True)).alias("kept")
    )


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles, and the one of each to keep."""
    return group_near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
