"""Telling rows that have a partner somewhere from those that surely have none.

Joins and windows move every row to the task of its key, also the many rows
that nothing else shares a key with. These can stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20  # of 64 bits; bounds the broadcast table, however many hashes it stands for


def key_hash(keys: list[str]) -> Column:
    """A hash of ``keys``, for :func:`split_by_hash`; rows with equal keys, NULLs included, have equal hashes."""
    return F.xxhash64(*keys).alias("hash")


def _word(hash: Column) -> Column:
    return F.pmod(F.shiftrightunsigned(hash, 6), F.lit(WORDS))


def _bit(hash: Column) -> Column:
    return hash.bitwiseAND(63).cast("int")


def split_by_hash(df: DataFrame, keys: list[str], hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows whose ``keys`` are surely not in ``hashes``, and all others.

    ``hashes`` has the :func:`key_hash` of the keys to look for as ``hash``. Each
    sets one bit of a table that is broadcast. Another key can share a bit, so the
    second part may hold rows without a partner, more of them the more hashes there
    are; the first never holds one with a partner.
    """
    flags = hashes.select(_word(F.col("hash")).alias("__word"), _bit(F.col("hash")).alias("__bit")).groupBy("__word").agg(
        F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits")
    )
    marked = df.withColumn("__hash", key_hash(keys)).join(F.broadcast(flags), _word(F.col("__hash")) == F.col("__word"), "left")
    found = F.coalesce(F.getbit("__bits", _bit(F.col("__hash"))) == 1, F.lit(False))
    return marked.where(~found).select(*df.columns), marked.where(found).select(*df.columns)
