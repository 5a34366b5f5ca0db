"""Bounded, repeatable samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key_col: str, most: int) -> DataFrame:
    """At most ``most`` rows, by the order of a hash of their key.

    Rows beyond the expected share are left out where they are read, so the tasks together send
    little more than the sample, however many they are.
    """
    total = rows.count()
    place = F.pmod(F.xxhash64(key_col), F.lit(1 << 30))
    if total > most:
        rows = rows.where(place < int((1.2 * most + 50) / total * (1 << 30)) + 1)
    return rows.orderBy(place, key_col).limit(most)
