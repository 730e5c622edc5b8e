"""Optimizer barriers that avoid recomputing expensive work, without caching.

The helpers wrap values in a single-element array and explode it. This has negligible overhead and
stays within whole-stage codegen, but blocks predicate pushdown and column pruning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but block predicate pushdown so that later filters do not recompute it."""
    # Compute the value in a projection first, since only projections get subexpression elimination.
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def filter_with_subexpression_reuse(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like `where`, but evaluate common subexpressions in the condition only once."""
    return with_column_no_pushdown(df, "_keep", condition).filter("_keep").drop("_keep")


def shared(shuffled: DataFrame) -> DataFrame:
    """Enable exchange reuse across branches of a query, so that their input is scanned once.

    Spark reuses a shuffle only between identical plans. Without this, each branch would push its
    own filters and projections down to the scan, and the plans would differ.
    """
    return shuffled.select(F.inline(F.array(F.struct("*"))))
