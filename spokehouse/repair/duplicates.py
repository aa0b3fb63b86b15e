"""Deduplicate hires by rental id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from spokehouse.operators.lookup import broadcast_if_small
from spokehouse.sources.schemas import HIRE_COLUMNS

# Prefer the latest end_date, so completed hires rank above open ones. Other columns break ties.
_DEDUPE_ORDER_COLUMNS = (
    "end_date",
    *(name for name in HIRE_COLUMNS[1:] if name != "end_date"),
)


def dedupe_rentals(hires: DataFrame) -> DataFrame:
    """Keep the latest-ending record per rental id, with counts of copies and distinct versions.

    Nearly all ids are unique. Duplicates are detected from the id column alone, so full records
    are compared only for duplicated ids.
    """
    records = hires.select(*HIRE_COLUMNS)
    counts = records.groupBy("rental_id").count()
    duplicate_ids = broadcast_if_small(
        counts.filter(col("count") > 1).select("rental_id")
    )
    deduped = (
        records.join(duplicate_ids, "rental_id", "semi")
        .groupBy(*HIRE_COLUMNS)
        .count()
        .groupBy("rental_id")
        .agg(
            F.max(struct(*_DEDUPE_ORDER_COLUMNS)).alias("best"),
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
        )
        .select("rental_id", "best.*", "copies", "versions")
    )
    unique_rows = records.join(duplicate_ids, "rental_id", "anti")
    return unique_rows.withColumns({"copies": lit(1), "versions": lit(1)}).unionByName(
        deduped
    )
