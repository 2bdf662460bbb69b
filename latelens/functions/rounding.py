"""Two-place rounding as the reports present it, and exact money sums.

Reports round in two ways.  Rates and headline figures round the exact binary
value of a double to two places (2.675 is stored as 2.67499.. and gives 2.67);
summary means are scaled by 100, rounded half to even and scaled back.  Neither
is Spark's ``round`` (half up on the decimal text) nor ``bround``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2_exact(c: Column) -> Column:
    """Round the exact binary value of a double to two places, ties to even."""
    return F.call_function("format_number", c, F.lit("0.00")).cast("double")


def round2_half_even_scaled(c: Column) -> Column:
    """Scale by 100, round half to even, scale back."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def money_parts(c: Column) -> tuple[Column, Column]:
    """A money column as an exact decimal, and as a double where it is too large to be money; else null."""
    usual = F.abs(c) < F.lit(1e18)
    return F.when(usual, c).cast("decimal(38,2)"), F.when(~usual, c.cast("double"))


def money_total(usual: Column, huge: Column) -> Column:
    """Sum of money_parts(), or of sums of them."""
    return F.coalesce(F.sum(usual), F.lit(0).cast("decimal(38,2)")).cast("double") + F.coalesce(F.sum(huge), F.lit(0.0))


def money_sum(c: Column) -> Column:
    """Sum of a money column that does not depend on row order.

    Values carry at most two decimals, so a decimal sum is exact and the same on
    every partitioning; nulls add nothing and an empty sum is 0.  Values too
    large to be money are added as doubles, so that none of them stops a job.
    """
    return money_total(*money_parts(c))


def safe_pct(n: Column, d: Column) -> Column:
    """100 * n / d, or 0.0 when d is 0; the division happens first."""
    return F.coalesce(F.try_divide(n.cast("double"), d.cast("double")) * F.lit(100.0), F.lit(0.0))
