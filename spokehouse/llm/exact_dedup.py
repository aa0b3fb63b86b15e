"""Exact deduplication with an extendible hash index built from native Spark expressions.

The low bits of a text's hash select a directory slot, which points to a bucket. A bucket with too
many keys is split on the next bit, doubling the directory. Duplicates share a key and cannot be
separated by splitting, so a bucket with too many rows gets overflow pages instead. Each page is
processed by one task, which compares texts byte for byte and resolves hash collisions by chaining.

Texts are shuffled once, and no task holds more than one page's worth of a duplicate group.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sha2,
    size,
    struct,
    when,
    xxhash64,
)

from spokehouse.functions import coalesce_zero
from spokehouse.llm.corpus import ascii_lower, select_texts
from spokehouse.llm.scratch import prevent_broadcast, stored
from spokehouse.operators.lookup import broadcast_if_small

# The directory has at most 2 ** MAX_DEPTH narrow rows, so it is safe to broadcast.
MAX_DEPTH = 20
# Ratio of a page's row capacity to a bucket's key capacity.
_PAGE_FACTOR = 2

Transform = Callable[[Column], Column]


class HashIndex(NamedTuple):
    """A persisted extendible hash index.

    Attributes:
        depth: Global depth, the number of low-order key bits used to select a slot.
        directory: Maps each ``slot`` to its ``bucket``, local ``depth`` and number of ``pages``.
        entries: One row per ``bucket``, ``page`` and ``key``, with the ``chain`` of distinct
            contents that hash to that key and their ``doc_ids``.
        normalise: Maps a text to the content used for comparison.
        key_of: Maps normalised content to its hash key.
    """

    depth: int
    directory: DataFrame
    entries: DataFrame
    normalise: Transform
    key_of: Transform


def build_index(
    docs: DataFrame,
    path: str | None = None,
    normalise: Transform = ascii_lower,
    bucket_keys: int = 512,
    key_of: Transform = xxhash64,
) -> HashIndex:
    """Index the normalised texts under a new ``path``, or in the shared scratch directory if unset.

    ``bucket_keys`` is increased if the corpus would otherwise exceed the maximum directory size.
    """
    keyed_docs = _add_hash_key(docs, normalise, key_of)
    key_counts = stored(keyed_docs.groupBy("key").agg(count("*").alias("rows")))
    depth, directory = _grow_directory(key_counts, bucket_keys)
    if path:
        directory = stored(directory, f"{path}/directory")

    group_cols = ("bucket", "page", "pages", "key")
    entries = (
        keyed_docs.join(
            broadcast(directory), _directory_slot(depth) == col("slot"), "left"
        )
        .withColumn("page", pmod(xxhash64("doc_id"), col("pages")))
        .repartition("bucket", "page")
        .groupBy(*group_cols, "content")
        .agg(collect_list("doc_id").alias("doc_ids"))
        .groupBy(*group_cols)
        .agg(collect_list(struct("content", "doc_ids")).alias("chain"))
    )
    entries = stored(entries, path and f"{path}/entries")
    return HashIndex(depth, directory, entries, normalise, key_of)


def open_index(
    spark: SparkSession,
    path: str,
    normalise: Transform = ascii_lower,
    key_of: Transform = xxhash64,
) -> HashIndex:
    """Load the index at ``path``. ``normalise`` and ``key_of`` must match those used to build it."""
    directory, entries = (
        spark.read.parquet(f"{path}/{part}") for part in ("directory", "entries")
    )
    return HashIndex(
        directory.count().bit_length() - 1, directory, entries, normalise, key_of
    )


def lookup_duplicates(index: HashIndex, docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` with the ``keep_id`` and ``group_size`` of its indexed duplicates.

    Use this to check a new batch against an indexed corpus; only texts with a matching key are
    compared. Unmatched texts get a null ``keep_id`` and size 0. Null texts are treated as empty,
    duplicate rows each produce an output row, and rows in ``docs`` are not compared with each other.
    """
    probes = _add_hash_key(docs, index.normalise, index.key_of)
    probe_keys = broadcast_if_small(probes.select("key").distinct())
    chain_entries = index.entries.join(probe_keys, "key", "semi").select(
        "key", inline("chain")
    )
    joined = probes.join(
        prevent_broadcast(_aggregate_groups(chain_entries)), ["key", "content"], "left"
    )
    return joined.select(
        "doc_id", "keep_id", coalesce_zero("group_size").alias("group_size")
    )


def get_duplicate_groups(index: HashIndex) -> DataFrame:
    """Return each indexed row with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The row with the largest id in each duplicate group is kept. Null and empty texts form one
    group. Duplicate input rows are counted and returned once per occurrence.
    """
    chain_entries = index.entries.select("pages", "key", inline("chain"))
    single_page = chain_entries.filter(col("pages") == 1).withColumns(
        {"keep_id": array_max("doc_ids"), "group_size": size("doc_ids").cast("long")}
    )
    multi_page = chain_entries.filter(col("pages") > 1)
    groups = single_page.unionByName(
        multi_page.join(_aggregate_groups(multi_page), ["key", "content"])
    )
    return (
        groups.withColumn("text_sha256", sha2("content", 256))
        .withColumn("doc_id", explode("doc_ids"))
        .withColumn("kept", col("doc_id") == col("keep_id"))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


def _add_hash_key(
    docs: DataFrame, normalise: Transform, key_of: Transform
) -> DataFrame:
    normalised = select_texts(docs).select(
        "doc_id", normalise(col("text")).cast("binary").alias("content")
    )
    return normalised.withColumn("key", key_of(col("content")).cast("long"))


def _aggregate_groups(chain_entries: DataFrame) -> DataFrame:
    """Compute ``keep_id`` and ``group_size`` for each distinct content across all pages."""
    group_stats = chain_entries.groupBy("key", "content").agg(
        F.max(array_max("doc_ids")).alias("keep_id"),
        F.sum(size("doc_ids")).alias("group_size"),
    )
    # Materialise the aggregate before joining so Spark can split skewed join keys.
    return stored(group_stats)


def _directory_slot(depth: int) -> Column:
    return col("key").bitwiseAND((1 << depth) - 1)


def _grow_directory(key_counts: DataFrame, bucket_keys: int) -> tuple[int, DataFrame]:
    """Double the directory until no bucket exceeds capacity, given the row count per key."""
    n_keys = key_counts.count()
    capacity = max(bucket_keys, (n_keys >> (MAX_DEPTH - 1)) + 1)
    # At any smaller depth, even the average bucket would exceed capacity.
    depth = max((n_keys // capacity).bit_length() - 1, 0)
    slots = key_counts.sparkSession.range(1 << depth, numPartitions=1).toDF("slot")
    directory = slots.withColumns({"bucket": col("slot"), "depth": lit(depth)})
    while True:
        bucket_stats = (
            key_counts.join(broadcast(directory), _directory_slot(depth) == col("slot"))
            .groupBy("bucket")
            .agg(
                (count("*") > capacity).alias("overfull"),
                ceil(F.sum("rows") / (_PAGE_FACTOR * capacity)).alias("pages"),
            )
        )
        directory = stored(directory.join(broadcast(bucket_stats), "bucket", "left"))
        if depth == MAX_DEPTH or directory.filter("overfull").isEmpty():
            return depth, directory.select("slot", "bucket", "depth", "pages").fillna(
                1, "pages"
            )
        directory = _double_directory(directory, depth)
        depth = depth + 1


def _double_directory(directory: DataFrame, depth: int) -> DataFrame:
    """Double the directory, splitting overfull buckets. Other slot pairs share their bucket."""
    slots = explode(array("slot", col("slot") + (1 << depth)))
    return directory.withColumn("slot", slots).select(
        "slot",
        when(col("overfull"), col("slot")).otherwise(col("bucket")).alias("bucket"),
        when(col("overfull"), depth + 1).otherwise(col("depth")).alias("depth"),
    )
