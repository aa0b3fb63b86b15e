"""Tests for the exact dedup index: duplicate grouping, key collisions, and bucket and page limits."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, flatten, length, size

from spokehouse.llm.exact_dedup import (
    build_index,
    get_duplicate_groups,
    lookup_duplicates,
    open_index,
)
from tests.compare import collect_sorted_tuples
from tests.llm.samples import EDGE_CASE_ROWS, create_corpus_df, drop_null_ids

ROWS = [
    *((n, f"text {n}") for n in range(250)),
    *((1_000 + n, "The HOT text" if n % 2 else "the hot TEXT") for n in range(400)),
    *[(2_000, "É"), (2_001, "é"), (2_002, "text 1 "), (2_003, "TEXT 1")],
    *EDGE_CASE_ROWS,
]


def expected_duplicate_groups():
    groups = defaultdict(list)
    for doc_id, text in drop_null_ids(ROWS):
        groups[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(doc_id)
    return sorted(
        (n, max(ids), len(ids), n == max(ids), sha)
        for sha, ids in groups.items()
        for n in ids
    )


def test_splits_overflowing_buckets_and_spills_duplicates_to_pages(spark, tmp_path):
    index = build_index(
        create_corpus_df(spark, ROWS), f"{tmp_path}/index", bucket_keys=16
    )
    assert (
        collect_sorted_tuples(get_duplicate_groups(index))
        == expected_duplicate_groups()
    )

    directory = collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/index/directory"))
    assert [slot for slot, *_ in directory] == list(range(2**index.depth))
    assert all(bucket == slot % 2**depth for slot, bucket, depth, _ in directory)
    assert len({depth for _, _, depth, _ in directory}) > 1
    entries = spark.read.parquet(f"{tmp_path}/index/entries")
    assert (
        entries.groupBy("bucket")
        .agg(count_distinct("key").alias("n"))
        .filter("n > 16")
        .isEmpty()
    )
    doc_count = F.sum(size(flatten("chain.doc_ids"))).alias("n")
    assert entries.groupBy("bucket", "page").agg(doc_count).filter("n > 64").isEmpty()


def test_resolves_key_collisions_by_chaining(spark):
    index = build_index(create_corpus_df(spark, ROWS), bucket_keys=4, key_of=length)
    assert (
        collect_sorted_tuples(get_duplicate_groups(index))
        == expected_duplicate_groups()
    )
    assert index.entries.agg(F.max(size("chain"))).first()[0] > 1
    colliding_docs = create_corpus_df(spark, [(1, "text 7"), (2, "text x")])
    assert collect_sorted_tuples(lookup_duplicates(index, colliding_docs)) == [
        (1, 7, 1),
        (2, None, 0),
    ]


def test_reopened_index_finds_duplicates_in_new_batch(spark, tmp_path):
    original_index = build_index(
        create_corpus_df(spark, ROWS), f"{tmp_path}/index", bucket_keys=64
    )
    index = open_index(spark, f"{tmp_path}/index")
    assert index.depth == original_index.depth
    assert (
        collect_sorted_tuples(get_duplicate_groups(index))
        == expected_duplicate_groups()
    )

    new_batch = [
        (1, "THE HOT TEXT"),
        *[(2, "new")] * 2,
        (3, None),
        (4, EDGE_CASE_ROWS[-1][1]),
        (None, ""),
    ]
    assert collect_sorted_tuples(
        lookup_duplicates(index, create_corpus_df(spark, new_batch))
    ) == [
        (1, 1_399, 400),
        (2, None, 0),
        (2, None, 0),
        (3, -1, 2),
        (4, 2**63 - 1, 1),
    ]
    assert lookup_duplicates(index, create_corpus_df(spark, [])).isEmpty()


def test_empty_corpus_builds_empty_index(spark, tmp_path):
    assert get_duplicate_groups(
        build_index(create_corpus_df(spark, []), f"{tmp_path}/index")
    ).isEmpty()
    index = open_index(spark, f"{tmp_path}/index")
    assert collect_sorted_tuples(
        lookup_duplicates(index, create_corpus_df(spark, [(1, "text")]))
    ) == [(1, None, 0)]
