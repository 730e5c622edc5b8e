"""Top-k per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions import ColumnOrName


def top_k(
    df: DataFrame,
    partition_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    k: int,
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark also applies the limit
    before the shuffle. Each task then shuffles at most `k` rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)
