"""String rules of the shop, written as built-in Column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace (Java's UNICODE_CHARACTER_CLASS \s) plus the byte-order mark,
# which JavaScript's trim also strips.
_WS = r"[\s\x{FEFF}]"


def slug(c: Column) -> Column:
    """Lower-case, each run of whitespace (Unicode spaces included) to '-', no trimming."""
    return F.regexp_replace(F.lower(c), r"(?U)\s+", "-")


def js_trim(c: Column) -> Column:
    """JavaScript ``String.prototype.trim``: strips Unicode whitespace and line breaks."""
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+\z", "")


def like_pattern(search: str) -> str:
    """A substring ILIKE pattern for user text; '%' and '_' stay wildcards.

    A backslash escapes the next character, as in PostgreSQL; one before an
    ordinary character is dropped, since Spark refuses that escape.
    """
    cleaned = re.sub(r"\\(.?)", lambda m: m[0] if m[1] and m[1] in "%_\\" else m[1], search, flags=re.DOTALL)
    return f"%{cleaned}%"


def contains_ci(c: Column, search: str) -> Column:
    """Case-insensitive substring match of ``search`` in ``c``; NULL never matches."""
    return F.coalesce(c.ilike(like_pattern(search)), F.lit(False))


# An email: non-space, non-@ runs around one '@' and a later '.', ending the text.
EMAIL_PATTERN = r"(?U)^[^\s@]+@[^\s@]+\.[^\s@]+\z"


def is_email(c: Column) -> Column:
    return F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))


def nonempty(c: Column) -> Column:
    """True for a non-NULL, non-empty string."""
    return F.coalesce(F.length(c) > 0, F.lit(False))
