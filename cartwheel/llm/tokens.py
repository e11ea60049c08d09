"""Token counts of whole texts, as the tokenizers library gives them.

Encoding is by far the dearest step, and most of a corpus is words seen
before. ``PieceEncoder`` cuts texts at places where byte-pair tokenizers that
split at white space and punctuation always start a new piece, and encodes each
piece once. Huge texts are instead encoded in overlapping chunks, spliced where
both chunks provably agree.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm import text as tx

#: Characters that tokenizers' patterns take as white space.
WHITE = frozenset("\t\n\v\f\r \x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B))))
#: Texts with white space outside ASCII are encoded whole, since cuts beside it may change tokens.
_RARE_WHITE = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in sorted(WHITE) if c > "\x7f") + "]"

_SPACE, _LETTER, _SIGN, _OTHER = 0, 1, 2, 3


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER, np.uint8)
    for b in range(128):
        c = chr(b)
        kinds[b] = _SPACE if c in WHITE else _LETTER if c.isalnum() else _SIGN if c.isprintable() and c != "'" else _OTHER
    return kinds


_KINDS = _byte_kinds()


@functools.cache
def load_tokenizer(path: str):
    """The tokenizer of a .json file, loaded once in each process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


class PieceEncoder:
    """Token ids of whole texts from the ids of their pieces.

    A new piece starts where white space follows something visible, and between
    an ASCII letter or digit and an ASCII sign other than an apostrophe. No match
    of the usual split patterns crosses these places, so the ids of a text are
    those of its pieces. Recent pieces are kept in a table of ``slots`` entries.
    """

    def __init__(self, path: str, slots: int = 1 << 21, pool: int = 1 << 24):
        self.tokenizer = load_tokenizer(path)
        ids = lambda s: self.tokenizer.encode(s, add_special_tokens=False).ids
        self.lower = all(ids(chr(c)) == ids(chr(c + 32)) for c in range(65, 91))
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([_RARE_WHITE, *map(re.escape, special)])
        self.mask = np.uint64(slots - 1)
        self.room = pool
        self._clear()

    def _clear(self) -> None:
        slots = int(self.mask) + 1
        self.keys = np.zeros(slots, np.uint64)
        self.begin = np.zeros(slots, np.int64)
        self.length = np.zeros(slots, np.int32)
        self.pool = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Append the ids of texts to the pool; where each begins and its length."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        to = self.used + np.r_[0, np.cumsum(length)]
        if to[-1] > len(self.pool):
            self.pool = np.r_[self.pool[: self.used], np.zeros(max(to[-1], 2 * self.used) - self.used, np.uint32)]
        self.pool[self.used : to[-1]] = np.fromiter((i for x in ids for i in x), np.uint32, to[-1] - self.used)
        self.used = int(to[-1])
        return to[:-1], length

    def encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(begin, length, first): text i has the id runs first[i] to first[i + 1] of the pool."""
        if self.used > self.room:
            self._clear()
        data, offsets = tx.utf8(text)
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        kind = _KINDS[data]
        before, after = kind[:-1], kind[1:]
        edge = np.r_[True, (after == _SPACE) & (before != _SPACE) | (before + after == _LETTER + _SIGN) & (before != after) & (before != _SPACE) & (after != _SPACE), True]
        whole = np.flatnonzero(pc.match_substring_regex(text, self.whole).fill_null(False).to_numpy(zero_copy_only=False))
        for i in whole:
            edge[offsets[i] : offsets[i + 1]] = False
        edge[offsets] = True
        at = np.flatnonzero(edge)
        starts, ends = at[:-1], at[1:]
        hashes = tx.hash_ranges(data, starts, ends, self.lower)
        slot = (hashes & self.mask).astype(np.int64)
        begin, length = self.begin[slot], self.length[slot].astype(np.int64)
        missing = np.flatnonzero(self.keys[slot] != hashes)
        if len(missing):
            unique, one, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            one = missing[one]
            b, n = self._encode(tx.cut(data, starts[one], ends[one]).to_pylist())
            begin[missing], length[missing] = b[back], n[back]
            self.keys[slot[one]] = unique
            self.begin[slot[one]], self.length[slot[one]] = b, n
        return begin, length, np.searchsorted(starts, offsets)

    def ids(self, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The ids of runs of the pool, joined."""
        to = np.cumsum(length)
        return self.pool[np.repeat(begin - to + length, length) + np.arange(to[-1] if len(to) else 0)]


def count_in_chunks(tokenizer, text: str, size: int = 1 << 14, overlap: int = 256) -> int:
    """Tokens of a huge text, holding the tokens of two chunks at once.

    Chunks of ``size`` characters overlap. Two are spliced at a place inside the
    overlap where tokens of both begin and white space follows a visible
    character: no match of the split pattern crosses it, so nothing before it can
    change a token after it, and the reverse. Where an overlap has no such place,
    it is doubled; where a chunk has none at all, the chunk is.
    """

    def starts(low: int, high: int) -> np.ndarray:
        found = tokenizer.encode(text[low:high], add_special_tokens=False).offsets
        return low + np.fromiter((a for a, _ in found), np.int64, len(found))

    total, done, end = 0, 0, size
    here = starts(0, end)
    while end < len(text):
        width, splice = overlap, None
        while splice is None:
            low = max(done, end - width)
            if low == done:  # nothing in this chunk is stable: take more text from the same place
                end = done + 2 * (end - done)
                here = starts(done, end)
                break
            there = starts(low, low + size + width)
            common = np.intersect1d(here, there)
            splice = next((p for p in common[::-1].tolist() if low < p < end and text[p] in WHITE and text[p - 1] not in WHITE), None)
            width *= 2
        else:
            total += int(np.count_nonzero(here < splice))
            here, end, done = there[there >= splice], low + size + width // 2, splice
    return total + len(here)


def count_tokens(
    docs: DataFrame, tokenizer: str, limit: int, huge: int = 1 << 16, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of each whole text.

    ``tokenizer`` is a .json file that every executor can read. Texts of more than
    ``huge`` bytes are encoded in overlapping chunks. A null text counts as empty:
    no bytes, no tokens. Input columns named like a result are replaced.
    """

    encoder = TaskEncoder(tokenizer)

    def count(text: pa.Array) -> list:
        own = encoder.get()
        _, offsets = tx.utf8(text)
        size = np.diff(offsets)
        long = size > huge
        _, length, first = own.encode(pc.if_else(pa.array(~long), text, ""))
        tokens = np.diff(np.r_[0, np.cumsum(length)][first])
        for i in np.flatnonzero(long):
            tokens[i] = count_in_chunks(own.tokenizer, text[int(i)].as_py())
        return [size, tokens, tokens > limit]

    return tx.annotate(docs, count, "n_bytes bigint, n_tokens bigint, over_limit boolean", text, keep)


class TaskEncoder:
    """An encoder that each task makes when it needs one and gives back, with its tables, when it ends."""

    def __init__(self, path: str):
        self.path = path
        self.own: PieceEncoder | None = None

    def get(self) -> PieceEncoder:
        if self.own is None:
            self.own = PieceEncoder(self.path)
        return self.own


def run_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and which exceed a context of 1024 tokens."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), path, limit=1024, keep=["doc_id"])
