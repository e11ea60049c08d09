"""Find personal data in texts, also where it is disguised.

A plain search finds e-mail addresses, IP addresses, payment cards and phone
numbers. A second one reads the text through a transducer that undoes
look-alike letters, spelled digits and "at" and "dot" in words, and that knows
for each character which part of the source it came from. What it finds there
is reported at its place in the source.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm import text as tx

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Patterns enter a run of digits or spaces only at its start and give none of it back, so long runs take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other alphabets that look like Latin ones, and those.
LOOKALIKES = dict(zip("аАВеЕіІјЈКМНоОрРсСТуУхХѕЅΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "aABeEiIjJKMHoOpPcCTyYxXsSABEZHIKMNOPTYXo", strict=True))
#: Digits in words.
SPELLED = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}

_WORDS = "|".join(SPELLED)
_BRACKETED = r"(?:(?<!\s)\s++)?[\[({{<]\s*+{}\s*+[\])}}>]\s*+"
_AT, _DOT = _BRACKETED.format("(?:at|@)"), _BRACKETED.format(r"(?:dot|\.)")
_DISGUISE = re.compile(
    rf"(?P<at>{_AT}|(?<=[^\s])\s++at\s++(?=[^\s@]+?(?:{_DOT}|\s++dot\s++)[^\W\d_]{{2}}))"
    rf"|(?P<dot>{_DOT}|(?<=[^\s])\s++dot\s++(?=[^\s]))"
    rf"|(?P<plus>\bplus\s++(?=(?:{_WORDS})\b|\d))"
    rf"|(?P<digit>\b(?a:{_WORDS})\b)",
    re.IGNORECASE,
)
#: Whatever Undisguised changes has some of this; a fast search that needs no Python strings.
#: Its \b and \W know ASCII letters only, so they match wherever those above do, and more.
_CUE = rf"(?i)[^\x{{00}}-\x{{ff}}]|\b(?:dot|{_WORDS})\b|\bplus\W+[0-9]|[\[({{<]\W*(?:at|@|\.)\W*[\])}}>]"


def _luhn(digits: str) -> bool:
    own = [int(c) for c in reversed(digits)]
    return (sum(own[::2]) + sum(d * 2 - 9 * (d > 4) for d in own[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        low = at
        while low > done and text[low - 1] in _LOCAL:
            low -= 1
        end = at + 1
        if low < at and (m := _DOMAIN.match(text, at)):
            yield "email", low, m.end()
            end = done = m.end()
        at = text.find("@", end)


def find_plain(text: str) -> list[Span]:
    """Undisguised personal data, by kind and then place. Matches of one kind don't overlap.

    A match that fails its check (parts of an IP address up to 255; a card of 16 to
    19 digits with a right check digit; a phone number of 8 to 15 digits) is
    dropped whole.
    """
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(x := part.lstrip("0")) < 4 and int(x or 0) < 256 for part in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := digits(m)) <= 19 and _luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]
    return found


class _Letters(dict):
    """By code point: the ASCII character that one of another alphabet stands for, or itself."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        if 0xFF01 <= code <= 0xFF5E:
            self[code] = chr(code - 0xFEE0)
        elif code > 0xFF and unicodedata.category(char) == "Nd":
            self[code] = str(unicodedata.digit(char))
        else:
            self[code] = LOOKALIKES.get(char, char)
        return self[code]


_LETTERS = _Letters()


class Undisguised:
    """A text without disguises that knows where each part of it stands in the source.

    Letters are replaced one by one and keep their distances. Only words that shrink
    to one character are remembered: their place here, and their start and end there.
    """

    def __init__(self, source: str):
        out, done, length = [], 0, 0
        self.places, self.starts, self.ends = [], [], []
        for m in _DISGUISE.finditer(source):
            low, high = m.span()
            length += low - done
            out += [source[done:low].translate(_LETTERS), {"at": "@", "dot": ".", "plus": "+"}.get(m.lastgroup) or SPELLED[m[0].lower()]]
            self.places.append(length)
            self.starts.append(low)
            self.ends.append(high)
            length, done = length + 1, high
        self.text = "".join([*out, source[done:].translate(_LETTERS)])

    def source(self, place: int) -> tuple[int, int]:
        """Start and end in the source of the character at ``place``."""
        k = bisect_right(self.places, place) - 1
        if k < 0:
            return place, place + 1
        if self.places[k] == place:
            return self.starts[k], self.ends[k]
        start = self.ends[k] + place - self.places[k] - 1
        return start, start + 1


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """Personal data that shows only without disguises, at its place in the source.

    Finds that lie wholly inside one of the same kind in ``plain`` (as ``find_plain``
    lists them) are left out. One that reaches further is kept, as the plain one is
    only a part of it.
    """
    clear = Undisguised(text)
    found = [(kind, clear.source(a)[0], clear.source(b - 1)[1]) for kind, a, b in find_plain(clear.text)]
    spans = {kind: [(a, b) for k, a, b in plain if k == kind] for kind in KINDS}

    def known(kind: str, low: int, high: int) -> bool:
        before = bisect_right(spans[kind], low, key=lambda span: span[0])
        return before > 0 and high <= spans[kind][before - 1][1]

    return [x for x in found if not known(*x)]


def find_in_column(text: pa.Array) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Each text (null: empty) with its plain and its disguised personal data."""
    cues = pc.match_substring_regex(text, _CUE).fill_null(False).to_pylist()
    for own, cue in zip(text.to_pylist(), cues, strict=True):
        own = own or ""
        plain = find_plain(own)
        yield own, plain, find_disguised(own, plain) if cue else []


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:])))


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add counts of plain finds by kind, a checksum of them, and all spans.

    A span is kind:start:end in characters, the end exclusive. Null and empty texts
    have no spans. Input columns named like a result are replaced.
    """

    def find(text: pa.Array) -> list:
        rows = [
            (*(sum(k == x[0] for x in plain) for k in KINDS), hashlib.sha256(_listed(plain).encode()).hexdigest(), _listed(plain + more))
            for _, plain, more in find_in_column(text)
        ]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2
        return [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]

    return tx.annotate(docs, find, "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string", text, keep)


def mask(text: str, spans: list[Span]) -> str:
    """Replace spans by their kind in brackets; of overlapping ones, the first names the whole."""
    out, done = [], 0
    for kind, low, high in sorted(spans, key=lambda s: (s[1], -s[2])):
        if low >= done:
            out += [text[done:low], f"[{kind.upper()}]"]
        done = max(done, high)
    return "".join(out) + text[done:]


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace all personal data in a text column, disguised or not; null stays null."""

    def masked(column: pa.Array) -> list:
        known = column.is_valid().to_pylist()
        return [pa.array([mask(t, p + m) if k else None for k, (t, p, m) in zip(known, find_in_column(column), strict=True)], pa.string())]

    return tx.annotate(docs, masked, f"`{text}` string", text).select(*(f"`{c}`" for c in docs.columns))


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{root}/documents.parquet"), keep=["doc_id"])
