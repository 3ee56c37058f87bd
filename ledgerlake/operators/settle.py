"""Keep an expensive projection from being re-evaluated inside a later filter.

Catalyst pushes a filter below the projection that computes its columns and
inlines each column's expression at every reference.  For parse-heavy
columns (JSON payloads, split CSV lines) that multiplies the parsing work
per row.  Passing the rows through a one-element ``inline`` generator keeps
the parse in one projection - where common subexpressions are evaluated
once - and the filter above it.  The generator adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settle_columns(df: DataFrame) -> DataFrame:
    """``df`` unchanged, with its columns evaluated before any later filter."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
