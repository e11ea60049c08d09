"""Choosing the rows that models learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` folds, by the CRC-32 of its key as text.

    A null key belongs to no fold, so that the column is never null.
    """
    return F.coalesce(F.crc32(F.col(f"`{key}`").cast("string")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """All rows, or above ``most`` rows a share of them that comes to about ``most``.

    The choice depends on a hash of ``key`` alone, so a rerun chooses the same.
    """
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(f"`{key}`"), F.lit(1_000_000)) < int(share * 1_000_000))
