"""Expressions over stats documents, which are MAP<STRING, BIGINT> columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_of(key: str | Column, n: str | Column) -> Column:
    """Aggregate: fold (key, n) rows into one map, entries sorted by key.

    Use only where each key occurs once per group.
    """
    return F.map_from_entries(F.array_sort(F.collect_list(F.struct(
        F.col(key) if isinstance(key, str) else key,
        F.col(n) if isinstance(n, str) else n))))


def canonical(stats: str | Column) -> Column:
    """Sorted entries of a map, so two maps compare equal iff they hold the same entries.

    Maps cannot be compared with ``=``; sorted entry arrays can. null stays
    null, so an empty map and a null map differ.
    """
    return F.array_sort(F.map_entries(F.col(stats) if isinstance(stats, str) else stats))


def same_stats(a: str | Column, b: str | Column) -> Column:
    """Null-safe equality of two documents as sets of entries."""
    return canonical(a).eqNullSafe(canonical(b))


def total_of(stats: str | Column) -> Column:
    """Sum of a document's counts; 0 for an empty map, null for null."""
    m = F.col(stats) if isinstance(stats, str) else stats
    return F.aggregate(F.map_values(m), F.lit(0).cast("bigint"), lambda acc, x: acc + x)
