"""Routing: give each record one branch from an ordered list of predicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def branch_label(cases: list[tuple[Column, str]], default: str | None = None) -> Column:
    """Name of the first branch whose predicate holds; ``default`` (or null, so the
    record is dropped) when none does. A predicate that is null counts as false.

    One ordered CASE expression keeps the branches disjoint even when predicates
    overlap.
    """
    label = None
    for predicate, name in cases:
        cond = F.coalesce(predicate, F.lit(False))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    if label is None:
        return F.lit(default)
    return label.otherwise(F.lit(default)) if default is not None else label


def route(df: DataFrame, cases: list[tuple[Column, str]], default: str | None = None, out: str = "branch") -> DataFrame:
    """Rows with their branch in ``out``; rows matching no branch and no default
    are dropped."""
    return df.withColumn(out, branch_label(cases, default)).where(F.col(out).isNotNull())
