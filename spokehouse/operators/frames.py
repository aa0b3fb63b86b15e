"""Union and top-k helpers for DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokehouse.functions import ColumnOrName


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows with a leading 1-based rank. Each task emits at most ``k`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank), "*")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark applies the limit within each task before the shuffle, so large groups do not cause skew.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    ranked = df.withColumn("rank", F.row_number().over(window))
    return ranked.filter(col("rank") <= k).withColumn("rank", col("rank").cast("long"))
