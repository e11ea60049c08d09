"""Words of whole texts as numpy arrays: the shared kernel of the text operators.

Texts arrive in tasks as Arrow columns. ``split`` finds the words of all texts
of a column at once and gives each a 64-bit hash, so that operators compare,
count and sort words without creating Python strings.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text handled at once; arrays of a task take about 100 times as much.
SLICE_BYTES = 1 << 20
#: The same where nothing is summed up over a slice: several workers of an executor hold such arrays beside each other.
SMALL_SLICE_BYTES = SLICE_BYTES >> 2

_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _folded(codes: np.ndarray) -> np.ndarray:
    codes = codes.copy()
    codes[65:91] = codes[97:123]
    return codes


_FOLDED = _folded(_CODES)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true outside the given inclusive byte ranges."""
    table = np.ones(256, bool)
    for low, high in ranges:
        table[low : high + 1] = False
    return table


#: Words are runs of anything but ASCII white space.
NOT_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII letters and digits and of all other alphabets.
ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)) | (np.arange(256) - 65 < 26) & (np.arange(256) >= 65)
NOT_NEWLINE = byte_set((0x0A, 0x0A))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, kept for slices of the usual size."""

    kept: tuple[np.ndarray, np.ndarray] | None = None

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        usual = SLICE_BYTES + (SLICE_BYTES >> 2)
        if n > usual:
            return cls._computed(n)
        if cls.kept is None:
            cls.kept = cls._computed(usual)
        return cls.kept[0][:n], cls.kept[1][:n]

    @staticmethod
    def _computed(n: int) -> tuple[np.ndarray, np.ndarray]:
        up, down = (np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)]) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        return up, down


powers = _Powers.upto


@dataclass
class Words:
    """Words of several texts. Text i has the words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def strings(self, which: np.ndarray) -> pa.Array:
        """The chosen words as an Arrow string column."""
        return cut(self.data, self.starts[which], self.ends[which])


def cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Byte ranges of UTF-8 data as an Arrow string column."""
    to = np.r_[0, np.cumsum(ends - starts)]
    picked = data[np.repeat(starts - to[:-1], ends - starts) + np.arange(to[-1])]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(to.astype(np.int32)), pa.py_buffer(picked))


def utf8(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; null is empty."""
    if isinstance(text, pa.ChunkedArray):
        text = text.combine_chunks()
    if text.null_count:
        text = text.fill_null("")
    kind = np.int64 if pa.types.is_large_string(text.type) else np.int32
    _, offsets, data = text.buffers()
    if not len(text) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(text) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split(text: pa.Array, inside: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Find the maximal runs of ``inside`` bytes in every text and hash them.

    ``lower`` makes hashes ignore the case of A-Z. Words never span two texts.
    """
    data, offsets = utf8(text)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64), none.astype(np.uint64), offsets)
    word = inside[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(word & np.r_[True, ~word[:-1] | edge[1:-1]])
    ends = np.flatnonzero(word & np.r_[~word[1:] | edge[1:-1], True]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hash_ranges(data, starts, ends, lower), offsets)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hashes of byte ranges, each a function of the range's bytes alone."""
    up, down = _Powers.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if lower else _CODES)[data] * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of one text, and where each starts.

    A start counts words of all texts; texts with fewer words give nothing.
    """
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text = words.texts()
    at = np.flatnonzero(text[:n] == text[size - 1 :])
    h = np.zeros(n, np.uint64)
    for k in range(size):
        h = h * np.uint64(_BASE) + words.hashes[k : k + n]
    return mix(h[at]), at


def shingle_sets(text: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; shorter texts are one shingle."""
    words = split(text, lower=True)
    hashes, at = shingles(words, size)
    to = np.searchsorted(at, words.first)
    found = []
    for k, n in enumerate(words.counts.tolist()):
        own = hashes[to[k] : to[k + 1]]
        if 0 < n < size:
            own = np.frombuffer(hashlib.blake2b(words.hashes[words.first[k] : words.first[k + 1]], digest_size=8).digest(), np.uint64)
        own = np.sort(own)
        found.append(own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own)
    return found


def slices(batch: pa.RecordBatch, column: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``most`` bytes of text, one row at least."""
    _, offsets = utf8(batch.column(column))
    low = 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most, "right")) - 1)
        yield batch.slice(low, high - low)
        low = high


def with_keys(rows: DataFrame, keys: DataFrame, column: str, most: int = 2_000_000) -> DataFrame:
    """The rows whose ``column`` is among ``keys`` (a stored table of integers in a column of that name).

    Up to ``most`` different keys go to every task, so that rows without one aren't shuffled.
    """
    keys = keys.select(column).distinct()
    return rows.join(F.broadcast(keys) if keys.count() <= most else keys, column, "left_semi")


def give_back_memory() -> None:
    """Return what a Python worker has freed to the system: it lives on for other tasks, beside other workers."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries keep freed memory and have this
    if trim:
        trim(0)


def annotate(
    docs: DataFrame,
    function: Callable[[pa.Array], list],
    fields: str,
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns that ``function`` computes from the whole texts, many at a time.

    ``keep`` names the columns to return beside the new ones (default: all). A
    kept column with the name of a new one is replaced by it. Rows are neither
    dropped nor reordered, and nothing is shuffled.
    """
    new = StructType.fromDDL(fields)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    source = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").cast("string").alias("_text_read"))
    schema = StructType([*source.select(*(f"`{c}`" for c in kept)).schema.fields, *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        for batch in batches:
            for part in slices(batch, len(kept), SMALL_SLICE_BYTES):
                columns = [pa.array(x) if isinstance(x, np.ndarray) else x for x in function(part.column(len(kept)))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], names=schema.names)
        give_back_memory()

    return source.mapInArrow(run, schema)
