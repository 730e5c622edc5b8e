"""Column expressions for totals and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions import ColumnOrName


def total(values: ColumnOrName) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator * 100` without rounding, or null if the denominator is 0."""
    return F.try_divide(numerator, denominator) * 100


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a percentage with two decimals, rounding the double's exact value half to even.

    Intended for values up to 100%. `round` and `bround` use the double's shortest decimal representation,
    so their results differ near ties: 1 of 32 must give 3.12, and 1 of 4000 must give 0.03.
    """
    return F.format_number(percent(numerator, denominator), 2).cast("double")
