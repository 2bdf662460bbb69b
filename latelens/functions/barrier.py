"""Stage boundaries the optimizer keeps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def emit(df: DataFrame, drop: list[str], **cols: Column) -> DataFrame:
    """Add computed columns through a one-row generator.

    The optimizer does not merge expressions across a generator, so whatever is
    emitted here is computed once per row however often later stages read its
    fields, instead of being inlined into every expression that uses it.
    """
    keep = [c for c in df.columns if c not in drop]
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))
