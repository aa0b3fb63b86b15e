"""Column-level profiling for inspecting tables before modelling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from spokehouse.functions import coalesce_zero
from spokehouse.operators.frames import union_all


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute exact row, null, distinct and empty-string counts for every column.

    Each column is aggregated separately. With Parquet this reads no more data than one full scan,
    and it avoids the per-column row expansion caused by multiple distinct counts in one aggregate.
    """
    return union_all(
        _profile_column(df, source, column, dtype)
        for source, df in tables.items()
        for column, dtype in df.dtypes
    )


def _profile_column(df: DataFrame, source: str, column: str, dtype: str) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col("count"))))

    is_empty = col("value") == "" if dtype == "string" else lit(False)
    value_counts = df.groupBy(col(column).alias("value")).count()
    return value_counts.agg(
        lit(source).alias("source"),
        lit(column).alias("column_name"),
        coalesce_zero(F.sum("count")).alias("row_count"),
        count_rows_where(isnull("value")).alias("null_count"),
        count("value").alias("distinct_count"),
        count_rows_where(is_empty).alias("empty_count"),
    )
