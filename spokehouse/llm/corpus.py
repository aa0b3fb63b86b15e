"""Helpers for reading corpus tables and normalizing operator input."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8, translate

from spokehouse.functions import ColumnOrName


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def select_texts(docs: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and ``extra_cols``, dropping rows with a null id."""
    return drop_null_ids(docs).select(
        col("doc_id").cast("long").alias("doc_id"),
        to_utf8_or_empty("text").alias("text"),
        *extra_cols,
    )


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(col("doc_id").isNotNull())


def to_utf8_or_empty(col_name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with an empty string."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in ``fold``, using a CRC32 of its id for engine portability."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold
