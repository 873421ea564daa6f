"""Folds by id and bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``; NULL for a NULL id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, id_column: str, size: int) -> DataFrame:
    """About ``size`` rows, and never more than twice as many, chosen by a hash of their id.

    All rows are returned when there are no more than ``size``.
    """
    share = size / max(1, rows.count())
    if share >= 1:
        return rows
    place = F.pmod(F.xxhash64(F.col(id_column), F.lit("sample")), F.lit(1 << 30))
    return rows.where(place < int(share * (1 << 30))).limit(2 * size)
