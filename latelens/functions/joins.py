"""Joining a computed lookup table to a large table, broadcast only when proven small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelens.session import materialize

# Size up to which a lookup table is broadcast, measured as the bytes of its rows
# written as JSON.  Settable per session with `latelens.broadcast.maxBytes`.
DEFAULT_MAX_BROADCAST_BYTES = 128 * 1024 * 1024


def row_bytes(df: DataFrame) -> int:
    """Bytes of all rows of `df` as JSON text: values, names and long texts all count."""
    size = F.octet_length(F.to_json(F.struct(*df.columns)))
    return df.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]


def fits_broadcast(computed: DataFrame) -> bool:
    """Whether a table that has been computed is within the session's bound for broadcasts."""
    limit = int(computed.sparkSession.conf.get("latelens.broadcast.maxBytes", str(DEFAULT_MAX_BROADCAST_BYTES)))
    return row_bytes(computed) <= limit


def join_lookup(big: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join `lookup` (unique on `keys`, nulls matching nulls) to `big`, keeping big's columns.

    The lookup is computed once into the shared checkpoint folder and measured.
    At or below the byte bound it is broadcast, so the large side never
    shuffles; above it the join is left to Spark (a sort-merge join whose
    skewed partitions adaptive execution splits).  The optimizer cannot make
    this choice up front, because the lookup's size is only known once it
    has been computed.
    """
    # Fresh names on the lookup side: it may derive from the same table as `big`.
    small = materialize(lookup.select(*[F.col(c).alias(f"_lk_{c}") for c in lookup.columns]))
    if fits_broadcast(small):
        small = F.broadcast(small)
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_lk_{k}"))
        cond = c if cond is None else cond & c
    values = [F.col(f"_lk_{c}").alias(c) for c in lookup.columns if c not in keys]
    return big.join(small, cond, how).select(*[F.col(c) for c in big.columns], *values)
