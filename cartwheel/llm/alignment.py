"""How the tokens of two tokenizers line up over a corpus.

Both token sequences of a text cover the same bytes. Byte offsets where tokens of
both end cut them into groups, and overlapping tokens are linked. How often two
token ids are linked in the whole corpus tells which id of one vocabulary stands
for which of the other.

Text is cut into segments that both tokenizers treat alone: a new one starts at
each space that follows something visible. Segments repeat all the time, so each
is aligned once per block of texts. A block names its distinct id pairs once, so
that pairs, not links, are counted and looked up.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cartwheel.llm import text as tx
from cartwheel.session import ensure_checkpoint_dir

#: Blocks that a task holds at once when it writes or reads them.
_ROWS_AT_ONCE = 4
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


class Aligned(NamedTuple):
    """Aligned stretches of text, one after the other.

    Stretch k has the links link_from[k] to link_from[k + 1], each a pair of ids as
    a << 32 | b, and its groups are written in the bytes group_from[k] to
    group_from[k + 1]. ``sizes`` has its numbers of a tokens, b tokens, groups and
    links. A stretch that its tokens don't spell has nothing.
    """

    spelled: np.ndarray
    sizes: np.ndarray
    links: np.ndarray
    link_from: np.ndarray
    groups: np.ndarray
    group_from: np.ndarray

    def and_then(self, other: Aligned) -> Aligned:
        spelled, sizes, links, groups = (np.concatenate([getattr(self, c), getattr(other, c)]) for c in ("spelled", "sizes", "links", "groups"))
        link_from = np.r_[self.link_from, self.link_from[-1] + other.link_from[1:]]
        return Aligned(spelled, sizes, links, link_from, groups, np.r_[self.group_from, self.group_from[-1] + other.group_from[1:]])

    def take(self, k: np.ndarray) -> Aligned:
        links, groups = self.sizes[k, 3], np.diff(self.group_from)[k]
        return Aligned(
            self.spelled[k], self.sizes[k], self.links[_ranges(self.link_from[k], links)], _first(links), self.groups[_ranges(self.group_from[k], groups)], _first(groups)
        )


class Pieces(NamedTuple):
    """The bytes that each id of a vocabulary stands for; id k has data[start[k] : start[k] + size[k]]."""

    data: np.ndarray
    start: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, pieces: list[bytes]) -> Pieces:
        size = np.array([len(p) for p in pieces], np.int64)
        return cls(np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(size) - size, size)

    def read(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of ids in a row."""
        return self.data[_ranges(self.start[ids], self.size[ids])]


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places in ranges in a row."""
    to = np.cumsum(size)
    return np.repeat(start - to + size, size) + np.arange(to[-1] if len(to) else 0)


def _first(sizes: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(sizes)]


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes with.

    Visible Latin-1 characters stand for themselves, and the other bytes, in order, for those from U+0100.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class PairAligner:
    """Aligns a byte-level tokenizer (a, a .json file) with a sentencepiece model (b)."""

    def __init__(self, a: str, b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(a)
        self.a.no_padding()
        self.a.no_truncation()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=b)
        letters = byte_alphabet()
        pieces = [b""] * self.a.get_vocab_size()
        for piece, k in self.a.get_vocab(with_added_tokens=False).items():
            pieces[k] = bytes(letters[c] for c in piece) if all(c in letters for c in piece) else b""
        self.a_pieces = Pieces.of(pieces)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        bytes_ = [_BYTE_PIECE.fullmatch(p) for p in pieces]
        self.b_pieces = Pieces.of([bytes([int(m[1], 16)]) if m else p.replace("▁", " ").encode() for p, m in zip(pieces, bytes_, strict=True)])
        self.b_byte = np.array([m is not None for m in bytes_])
        self.numbers = Pieces.of([b"%d," % k for k in range(max(len(self.a_pieces.size), len(pieces)))])
        #: Pieces that go on after a space would make segments depend on each other.
        self.separable = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def align(self, stretches: pa.Array) -> Aligned:
        """Align stretches of text that each start with a space."""
        data, offsets = tx.utf8(stretches)
        texts = stretches.to_pylist()
        a, a_ends, a_text = self._byte_tokens(texts, data, offsets)
        b, b_ends, b_text = self._piece_tokens(texts, offsets)
        spelled = _spelled(a, a_text, self.a_pieces, data, offsets) & _spelled(b, b_text, self.b_pieces, data, offsets)
        a, a_ends, a_text = a[spelled[a_text]], a_ends[spelled[a_text]], a_text[spelled[a_text]]
        b, b_ends, b_text = b[spelled[b_text]], b_ends[spelled[b_text]], b_text[spelled[b_text]]

        # Between two neighbouring ends lies one token of each.
        both = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        again = both[1:] == both[:-1]
        ends, common = both[np.r_[~again, np.ones(min(1, len(both)), bool)]], both[1:][again]
        links = a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]
        count = lambda own: np.diff(np.searchsorted(own, offsets, "right"))
        sizes = np.stack([np.bincount(a_text, minlength=len(texts)), np.bincount(b_text, minlength=len(texts)), count(common), count(ends)], axis=1)

        # Groups are written as their a ids, then their b ids, each with the sign behind it.
        whole = np.r_[common, len(data) + 1]
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        ids, signs = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        a_place = np.arange(len(a)) + np.searchsorted(b_group, a_group)
        b_place = np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")
        ids[a_place], ids[b_place] = a, b
        signs[a_place[whole[a_group] == a_ends]] = ord("|")
        signs[b_place[whole[b_group] == b_ends]] = ord(";")
        written, to = self.numbers.read(ids), _first(self.numbers.size[ids])
        written[to[1:] - 1] = signs
        return Aligned(spelled, sizes, links, _first(sizes[:, 3]), written, to[_first(sizes[:, 0] + sizes[:, 1])])

    def _byte_tokens(self, texts: list[str], data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, where they end in ``data`` and their texts.

        The library's offsets count characters; a token that ends inside one is cut by its own bytes.
        """
        encode = lambda part: ((x.ids, x.offsets) for x in self.a.encode_batch(part, add_special_tokens=False))
        ids, spans, text = _joined(texts, encode)
        characters = np.r_[np.flatnonzero((data & 0xC0) != 0x80), len(data)]
        ends = characters[np.searchsorted(characters, offsets[text]) + spans[:, 1]]
        inside = np.r_[(spans[1:, 0] < spans[:-1, 1]) & (text[1:] == text[:-1]), np.zeros(min(1, len(text)), bool)]
        return ids, np.where(inside, _own_ends(ids, text, self.a_pieces, offsets), ends), text

    def _piece_tokens(self, texts: list[str], offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for pieces. The library's spans count bytes behind the first space; pieces of one byte are cut by it."""
        spans_of = lambda part: self.b.encode([t[1:] for t in part], return_type="offset_mapping", return_bytes=True, num_threads=1)
        ids, spans, text = _joined(texts, lambda part: ((x["ids"], x["offsets"]) for x in spans_of(part)))
        return ids, np.where(self.b_byte[ids], _own_ends(ids, text, self.b_pieces, offsets), offsets[text] + spans[:, 1] + 1), text


def _joined(texts: list[str], encode: Callable[[list[str]], Iterable[tuple[list[int], list[tuple[int, int]]]]], most: int = 1 << 13) -> list[np.ndarray]:
    """Ids and spans of the tokens of all texts, and their texts. What the library returns is held for ``most`` texts at once."""
    parts = [(np.zeros(0, np.int64), np.zeros((0, 2), np.int64), np.zeros(0, np.int64))]
    for low in range(0, len(texts), most):
        ids, spans = zip(*encode(texts[low : low + most]), strict=True)
        text = np.repeat(np.arange(low, low + len(ids)), [len(x) for x in ids])
        flat = np.fromiter(itertools.chain.from_iterable(itertools.chain.from_iterable(spans)), np.int64)
        parts.append((np.fromiter(itertools.chain.from_iterable(ids), np.int64), flat.reshape(-1, 2), text))
    return [np.concatenate(x) for x in zip(*parts, strict=True)]


def _own_ends(ids: np.ndarray, text: np.ndarray, pieces: Pieces, offsets: np.ndarray) -> np.ndarray:
    """Where tokens end in their texts by the bytes that they stand for."""
    to = np.cumsum(pieces.size[ids])
    before = _first(pieces.size[ids])[np.searchsorted(text, text)]
    return offsets[text] + to - before


def _spelled(ids: np.ndarray, text: np.ndarray, pieces: Pieces, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts are exactly the bytes of their tokens."""
    size = np.diff(offsets)
    right = np.bincount(text, pieces.size[ids], len(size)).astype(np.int64) == size
    own = data[_ranges(offsets[:-1][right], size[right])]
    wrong = np.repeat(np.flatnonzero(right), size[right])[own != pieces.read(ids[right[text]])]
    right[wrong] = False
    return right


def segments(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where segments start in texts that each begin with a space, in bytes, with the end of the data.

    The character before a space must surely be visible: an ASCII one or one of two bytes.
    """
    before = np.r_[np.zeros(2, np.uint8), data][: len(data) + 1]
    last, second = before[1:], before[:-1]
    visible = (last > 0x20) & (last < 0x7F) | (last >= 0x80) & (second >= 0xC3) & (second < 0xE0)
    start = np.r_[(data == 0x20) & visible[: len(data)], True]
    start[offsets] = True
    return np.flatnonzero(start)


class KnownSegments:
    """Aligns segments, and keeps what it found for up to about ``most`` of them."""

    def __init__(self, aligner: PairAligner, most: int = 500_000):
        self.aligner, self.most = aligner, most
        self._forget()

    def _forget(self) -> None:
        self.names = pa.array([], pa.string())
        self.found = self.aligner.align(self.names)

    def align(self, segments: pa.Array) -> Aligned:
        if len(self.names) > self.most:
            self._forget()
        place = pc.index_in(segments, value_set=self.names)
        new = segments.filter(place.is_null())
        place = place.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        place[place < 0] = len(self.names) + np.arange(len(new))
        self.names = pa.concat_arrays([self.names, new])
        self.found = self.found.and_then(self.aligner.align(new))
        return self.found.take(place)


@functools.lru_cache(1)
def _aligner(a: str, b: str) -> PairAligner:
    return PairAligner(a, b)


def _block(known: KnownSegments, text: pa.Array) -> dict[str, np.ndarray | list[str]]:
    """Align the texts of a block."""
    data, offsets = tx.utf8(text)
    size = np.diff(offsets)
    filled = np.flatnonzero(size)
    # Put a space before every text that isn't empty.
    spaced = np.insert(data, offsets[:-1][filled], 0x20)
    offsets = _first(size + (size > 0))
    edge = segments(spaced, offsets) if known.aligner.separable else np.unique(offsets)
    coded = tx.cut(spaced, edge[:-1], edge[1:]).dictionary_encode()
    segment, to = coded.indices.to_numpy(), np.searchsorted(edge, offsets)
    found = known.align(coded.dictionary)

    # A segment that isn't spelled by its tokens leaves the verdict to the whole text.
    doubtful = np.unique(np.repeat(np.arange(len(size)), np.diff(to))[~found.spelled[segment]])
    if len(doubtful):
        whole = known.aligner.align(tx.cut(spaced, offsets[doubtful], offsets[doubtful + 1]))
        parts = np.split(segment, to[1:-1])
        for k, text_ in enumerate(doubtful.tolist()):
            parts[text_] = np.array([len(found.spelled) + k], segment.dtype)
        segment, to = np.concatenate(parts), _first(np.array([len(p) for p in parts]))
        found = found.and_then(whole)

    totals = np.diff(np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(found.sizes[segment], axis=0)])[to], axis=0)
    pairs, place = np.unique(found.links, return_inverse=True)
    used = np.bincount(segment, minlength=len(found.spelled))
    times = np.bincount(place, np.repeat(used, found.sizes[:, 3]), len(pairs)).astype(np.int64)
    lengths = np.diff(found.group_from)[segment]
    written, ends = found.groups[_ranges(found.group_from[segment], lengths)].tobytes(), _first(lengths)[to].tolist()
    digests = [hashlib.sha256(written[a : b - 1]).hexdigest() if b > a else "" for a, b in itertools.pairwise(ends)]
    return {
        "n_a": totals[:, 0], "n_b": totals[:, 1], "n_groups": totals[:, 2], "n_links": totals[:, 3], "groups_sha256": digests,
        "text_from": to, "segment": segment, "segment_from": found.link_from, "place": place, "pair": pairs, "times": times,
    }


def align_tokens(docs: DataFrame, a: str, b: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Align the tokens of two tokenizers in every whole text.

    ``a`` is a byte-level .json file and encodes a space and the text; ``b`` is a
    sentencepiece model that adds such a space itself. Executors must be able to
    read both. Returns one row per document, in any order:

    key, n_a, n_b (tokens), n_groups, n_links,
    n_best (links whose ids are linked as often in the corpus as any with that b id),
    count_sum (how often each link's ids are linked in the corpus, summed), and
    groups_sha256 (a digest of the groups, written ``a1,a2|b1;a3|b2,b3``).

    A text that is null, empty or not spelled by its tokens has none: zeros and ''.
    Repeated rows count as often as they stand there.
    """
    folder = f"{ensure_checkpoint_dir(docs.sparkSession)}/alignment-{uuid.uuid4().hex}"
    source = docs.select(F.col(f"`{text}`").cast("string").alias("_text"), F.col(f"`{key}`").alias("_key"))
    kind = source.schema["_key"].dataType
    whole = ["n_a", "n_b", "n_groups", "n_links"]
    kinds = {"groups_sha256": pa.string(), **dict.fromkeys([*whole, "pair", "times"], pa.int64())}
    kinds |= dict.fromkeys(["text_from", "segment", "segment_from", "place"], pa.int32())
    names = {pa.string(): "string", pa.int64(): "bigint", pa.int32(): "int"}
    lists = StructType.fromDDL(", ".join(f"{name} array<{names[t]}>" for name, t in kinds.items()))
    schema = StructType([StructField("block", LongType()), StructField("_key", ArrayType(kind)), *lists.fields])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tx.give_back_memory()
        known, number = KnownSegments(_aligner(a, b)), itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for part in tx.slices(batch, 0, 2 * tx.SLICE_BYTES):
                found = _block(known, part.column(0))
                tx.give_back_memory()
                keys = part.column(1)
                columns = [pa.array([next(number)]), pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys)]
                for name, t in kinds.items():
                    values = pa.array(found[name], t)
                    columns.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    # A row is a block of several MB. Row groups are written and read as a whole, so each holds a few rows only.
    source.mapInArrow(encode, schema).write.option("parquet.block.row.count.limit", _ROWS_AT_ONCE).parquet(folder)
    blocks = docs.sparkSession.read.schema(schema).parquet(folder)
    counts = blocks.select(F.explode(F.arrays_zip("pair", "times")).alias("x")).groupBy("x.pair").agg(F.sum("x.times").alias("n"))
    same = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    counts = counts.withColumn("best", F.col("n") == F.max("n").over(same))
    looked = blocks.select("block", F.posexplode("pair").alias("at", "pair")).join(counts, "pair")
    looked = looked.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "n", "best"))).alias("x"))
    looked = looked.select("block", F.col("x.n").alias("n"), F.col("x.best").alias("best"))
    joined = blocks.drop("pair", "times").join(looked, "block", "left")

    fields = [c for c in joined.columns if c != "block"]
    result = StructType([StructField(key, kind), *(StructField(c, LongType()) for c in [*whole, "n_best", "count_sum"]), StructField("groups_sha256", StringType())])

    def finish(block: pa.Table) -> pa.Table:
        row = {name: block[name].chunk(0)[0].values for name in fields}
        place, segment = row["place"].to_numpy(), row["segment"].to_numpy()
        first, to = row["segment_from"].to_numpy(), row["text_from"].to_numpy()
        sums = []
        for values in (row["best"], row["n"]):
            values = np.zeros(0, np.int64) if values is None else values.to_numpy(zero_copy_only=False).astype(np.int64)
            each = np.diff(np.r_[0, np.cumsum(values[place])][first])
            sums.append(np.diff(np.r_[0, np.cumsum(each[segment])][to]))
        return pa.table([row["_key"], *(row[c] for c in whole), *map(pa.array, sums), row["groups_sha256"]], names=result.names)

    # One block at a time goes to Python, however many a task has.
    return joined.groupBy("block").applyInArrow(finish, result)


def run_token_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(
        spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    )
