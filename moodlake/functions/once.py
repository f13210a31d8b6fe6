"""Columns that are computed exactly once per row, whatever filters follow.

Spark pushes a filter below the projection that defines a column and inlines
the column's expression into the filter.  For costly expressions (JSON
parsing, chains of regular expressions, hashing) a filter such as
``hash IS NOT NULL`` then repeats the work, and may even sink below a shuffle
into the scan, where it runs with the scan's parallelism.  Producing the
columns through a one-element ``inline`` stops that: filters on them stay
above the generator and read the computed values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns`` (replacing same-named ones), each evaluated once per row."""
    keep = [c for c in df.columns if c not in columns]
    struct = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(struct)))
