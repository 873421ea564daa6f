"""Keyed tokens in place of values that name a customer or account.

A token is the HMAC-SHA-256 of the value: equal values get equal tokens in every run with the same
key, and without the key no token can be traced, not even by trying all possible values.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK = 64
LEAST_KEY = 16


def _pads(spark: SparkSession, key: bytes) -> list[Column]:
    """The inner and outer key blocks, as subqueries: literals would show in plans and event logs."""
    if len(key) < LEAST_KEY:
        raise ValueError(f"the key needs at least {LEAST_KEY} bytes, or it can be guessed")
    block = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    pads = tuple(bytearray(x ^ mark for x in block) for mark in (0x36, 0x5C))
    table = spark.createDataFrame([pads], "inner_pad binary, outer_pad binary")
    return [table.select(x).scalar() for x in table.columns]


def with_tokens(df: DataFrame, key: bytes, tokens: dict[str, tuple[str, str]]) -> DataFrame:
    """Replace columns by tokens: {column: (token column, what its values name)}.

    Columns that name the same kind of thing get the same tokens for the same text, so tables
    still join on them; other kinds get unrelated ones. Text counts exactly. NULL stays NULL.
    """
    inner, outer = _pads(df.sparkSession, key)

    def token(column: str, kind: str) -> Column:
        value = F.concat(F.lit(f"{kind}:").cast("binary"), F.col(column).cast("binary"))
        digest = F.unhex(F.sha2(F.concat(inner, value), 256))
        return F.sha2(F.concat(outer, digest), 256)

    return df.select([token(x, tokens[x][1]).alias(tokens[x][0]) if x in tokens else F.col(x) for x in df.columns])
