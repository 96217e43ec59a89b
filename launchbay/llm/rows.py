"""Giving rows an identity, and hashing their words into fingerprints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchbay.session import materialize

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def number_rows(table: DataFrame) -> DataFrame:
    """Store ``(row, rec)``: every row of ``table`` whole, under an id.

    Ids of documents may be null or repeated. ``row`` never is, and since it
    is stored, each later pass over the table sees the same ids. Columns stay
    inside the struct ``rec``, where no name can clash.
    """
    return materialize(table.select(F.monotonically_increasing_id().alias("row"),
                                    F.struct("*").alias("rec")), "rows")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter alone."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def majority_fingerprint(hashes: DataFrame, *by: str) -> DataFrame:
    """SimHash: ``fingerprint`` for each group of ``hashes(*by, hash)``.

    A bit is 1 if it is set in over half of the group's hashes; a group with
    only null hashes gets 0. Each sum counts two bits, one in either half of
    a long, which is exact below 2^31 hashes in a group.
    """
    pair = F.lit((1 << 32) + 1)
    sums = [F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(pair)).alias(f"votes{bit}")
            for bit in range(32)]
    counted = hashes.groupBy(*by).agg(F.count("hash").alias("hashes"), *sums)

    def set_bit(bit: int) -> Column:
        votes = F.col(f"votes{bit % 32}")
        votes = F.shiftrightunsigned(votes, 32) if bit >= 32 else votes.bitwiseAND(F.lit((1 << 32) - 1))
        value = 1 << bit if bit < 63 else -(1 << 63)
        return F.when(votes * 2 > F.col("hashes"), F.lit(value)).otherwise(F.lit(0))

    return counted.select(*by, reduce(Column.bitwiseOR, map(set_bit, range(64))).alias("fingerprint"))
