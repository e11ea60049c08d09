"""Pack token sequences into as few training sequences of fixed capacity as possible.

Which pieces share a sequence depends only on how many pieces there are of each
length, so the packing is planned from that histogram, which has at most
``capacity`` entries whatever the size of the corpus. Pieces then take their
places in parallel, by their rank among pieces of equal length.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm import text as tx
from cartwheel.llm.tokens import TaskEncoder
from cartwheel.session import ensure_checkpoint_dir


@dataclass
class Plan:
    """Runs of places for pieces of one length.

    The pieces ranked from ``rank`` on go to the sequences from ``base`` on,
    ``copies`` in each, the first at ``offset``.
    """

    runs: dict[int, list[tuple[int, int, int, int]]] = field(default_factory=dict)
    sequences: int = 0


def plan_packing(counts: dict[int, int], capacity: int) -> Plan:
    """Place pieces of the given lengths by large-item matching, then best fit.

    Pieces above a third of the capacity fit at most twice into a sequence: from
    the longest on, each is matched with the longest such piece that still fits
    beside it. Shorter pieces, longest first, go where they leave the smallest
    gap; new sequences open when no gap is left for them. Equal pieces and equal
    sequences are handled as one, so the work doesn't grow with their number.
    """
    plan, left = Plan(), dict(counts)
    ranks: dict[int, int] = {}
    gaps: dict[int, list[tuple[int, int]]] = {}  # by gap: runs of sequences (first, how many)
    open_gaps: list[int] = []

    def place(length: int, base: int, bins: int, copies: int, offset: int) -> None:
        rank = ranks.get(length, 0)
        plan.runs.setdefault(length, []).append((rank, base, copies, offset))
        ranks[length] = rank + bins * copies

    def leave(gap: int, base: int, bins: int) -> None:
        if gap and bins:
            if gap not in gaps:
                gaps[gap] = []
                bisect.insort(open_gaps, gap)
            gaps[gap].append((base, bins))

    def new(bins: int) -> int:
        plan.sequences += bins
        return plan.sequences - bins

    large = sorted(n for n in left if 3 * n > capacity)
    for length in reversed(large):
        while left[length]:
            k = bisect.bisect_right(large, min(length, capacity - length)) - 1
            while k >= 0 and left[large[k]] < 1 + (large[k] == length):
                k -= 1
            if k < 0:
                base = new(left[length])
                place(length, base, left[length], 1, 0)
                leave(capacity - length, base, left[length])
                left[length] = 0
            elif large[k] == length:
                bins = left[length] // 2
                base = new(bins)
                place(length, base, bins, 2, 0)
                leave(capacity - 2 * length, base, bins)
                left[length] -= 2 * bins
            else:
                bins = min(left[length], left[large[k]])
                base = new(bins)
                place(length, base, bins, 1, 0)
                place(large[k], base, bins, 1, length)
                leave(capacity - length - large[k], base, bins)
                left[length] -= bins
                left[large[k]] -= bins

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        n = left[length]
        while n:
            k = bisect.bisect_left(open_gaps, length)
            if k < len(open_gaps):
                gap = open_gaps[k]
                base, bins = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], open_gaps[k]
            else:
                gap, bins = capacity, -(-n // (capacity // length))
                base = new(bins)
            copies = min(gap // length, n)
            full = min(bins, n // copies)
            place(length, base, full, copies, capacity - gap)
            leave(gap - copies * length, base, full)
            n -= full * copies
            if full < bins and 0 < n < copies:
                place(length, base + full, 1, n, capacity - gap)
                leave(gap - n * length, base + full, 1)
                full, n = full + 1, 0
            leave(gap, base + full, bins - full)
    return plan


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row for each piece of each document, with its length and a checksum of its ids.

    A document is the ids of its whole text and ``end_id``. Documents above
    ``capacity`` are cut into pieces of that length; the last may be shorter.
    ``_task`` and ``_place`` number the pieces of equal length within a task: done
    here, this takes no second Python process beside the one that holds the tokenizer.
    """

    encoder, seen = TaskEncoder(tokenizer), {}

    def run(text: pa.Array) -> list:
        own = encoder.get()
        begin, length, first = own.encode(text)
        ids, to = own.ids(begin, length), np.r_[0, np.cumsum(length)][first]
        task, rows = TaskContext.get().partitionId(), []
        for low, high in zip(to[:-1].tolist(), to[1:].tolist(), strict=True):
            doc = np.r_[ids[low:high], np.uint32(end_id)].astype("<u4")
            parts = [doc[at : at + capacity] for at in range(0, len(doc), capacity)]
            places = _next_places(seen, map(len, parts))
            rows.append([{"start": k * capacity, "length": len(part), "ids_crc32": zlib.crc32(part), "_task": task, "_place": place} for k, (part, place) in enumerate(zip(parts, places, strict=True))])
        return [pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("_task", pa.int32()), ("_place", pa.int64())])))]

    new = ("piece", "start", "length", "ids_crc32", "_task", "_place")
    kept = [c for c in (docs.columns if keep is None else keep)]
    found = tx.annotate(docs, run, "_pieces array<struct<start: bigint, length: bigint, ids_crc32: bigint, _task: int, _place: bigint>>", text, kept)
    return found.select(*(f"`{c}`" for c in kept if c not in new), F.posexplode("_pieces").alias("piece", "_piece")).select("*", "_piece.*").drop("_piece")


def _next_places(seen: dict[int, int], lengths: Iterable[int]) -> list[int]:
    """How many pieces of the same length came before each; ``seen`` counts on."""
    places = []
    for n in lengths:
        places.append(seen.get(n, 0))
        seen[n] = places[-1] + 1
    return places


def _numbered(pieces: DataFrame) -> DataFrame:
    """Number the pieces of equal length within each task: columns _task and _place."""
    schema = pieces.withColumns({"_task": F.lit(0), "_place": F.lit(0).cast("bigint")}).schema
    column = pieces.columns.index("length")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            place = pa.array(_next_places(seen, batch.column(column).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(batch.num_rows, task, np.int32)), place], names=schema.names)

    return pieces.mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece (a row with a ``length`` from 1 to ``capacity``) a sequence_id and an offset.

    Sequences are filled from offset 0 without holes. Columns of the input named
    sequence_id or offset are replaced; an empty table stays empty.
    """
    return _pack_numbered(_numbered(pieces.drop("sequence_id", "offset")), capacity)


def _pack_numbered(numbered: DataFrame, capacity: int) -> DataFrame:
    """``pack`` for pieces with a _task and a _place."""
    ensure_checkpoint_dir(numbered.sparkSession)
    # Numbers must not change when a task runs again, so the numbered pieces are written once.
    numbered = numbered.checkpoint()
    of_task = numbered.groupBy("_task", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in of_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = {n: tuple(np.array(x, np.int64) for x in zip(*r, strict=True)) for n, r in plan_packing(counts, capacity).runs.items()}
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = of_task.select("_task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_earlier"))
    ranked = numbered.join(earlier, ["_task", "length"]).select(*(f"`{c}`" for c in numbered.columns if c not in ("_task", "_place")), (F.col("_earlier") + F.col("_place")).alias("_rank"))
    schema = ranked.drop("_rank").withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema
    column = ranked.columns.index("length")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column(column).to_numpy(), batch.column(batch.num_columns - 1).to_numpy()
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for n in np.unique(length):
                at = np.flatnonzero(length == n)
                first, base, copies, start = runs[int(n)]
                k = np.searchsorted(first, rank[at], "right") - 1
                inside = rank[at] - first[k]
                sequence[at], offset[at] = base[k] + inside // copies[k], start[k] + inside % copies[k] * n
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], names=schema.names)

    return ranked.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Tokenize whole documents and pack them: a row for each piece with its place.

    A null or empty text is a document of ``end_id`` alone. Documents that occur
    twice are packed twice.
    """
    return _pack_numbered(tokenized_pieces(docs, tokenizer, capacity, end_id, text, keep).drop("sequence_id", "offset"), capacity)


def run_packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), path, keep=["doc_id"])
