"""Evaluating derived fields once per row.

Catalyst pushes a filter below the projection that computes the columns it
tests, substituting each column by its expression. For fields read from a
parsed JSON value that means re-parsing the value for every field the filter
touches. Emitting the fields through a generator stops this: filters on a
generator's output stay above it, so each field is computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_fields_once(df: DataFrame, keep: list[str], fields: dict[str, Column]) -> DataFrame:
    """``df``'s ``keep`` columns plus ``fields``, each evaluated once per row."""
    record = F.struct(*[expr.alias(name) for name, expr in fields.items()])
    return df.select(*keep, F.inline(F.array(record)))
