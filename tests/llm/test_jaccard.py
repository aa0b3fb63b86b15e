"""Test that the similarity join finds the same pairs and groups as a brute-force comparison."""

import random

import pytest
from pyspark.sql.functions import col, lit, size, struct

from spokehouse.llm import jaccard, linking
from tests.compare import collect_as_map, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    replace_words,
    generate_random_text,
    drop_null_ids,
    words,
)


def test_groups_near_duplicates_chains_and_borderline_pairs(spark):
    base_text = generate_random_text(1, 120)
    chain_words = words(2, 300)
    borderline_words = words(3, 104)
    rows = [
        *(
            (n, replace_words(base_text, n % 120, 7 * n % 119, word=f"w{n}"))
            for n in range(150)
        ),
        *((200 + n, " ".join(chain_words[10 * n : 10 * n + 100])) for n in range(20)),
        (300, " ".join(borderline_words)),
        (301, " ".join(borderline_words[:84]).upper()),
        (302, "\n".join(borderline_words[-83:])),
        *[
            (310, "Four words only É"),
            (311, "four  WORDS only É"),
            (312, "four words only é"),
        ],
        (313, "a a a a a a a a"),
        (314, "a a a a a"),
        *EDGE_CASE_ROWS,
    ]
    distinct_rows = set(drop_null_ids(rows))
    component_by_id = brute_force.find_connected_components(
        dict(distinct_rows), brute_force.find_jaccard_pairs(distinct_rows)
    )
    expected = [
        (n, len(brute_force.build_shingles(text)), component_by_id[n])
        for n, text in drop_null_ids(rows)
    ]
    assert collect_sorted_tuples(
        jaccard.find_near_duplicate_groups(create_corpus_df(spark, rows))
    ) == sorted(expected)
    assert [component_by_id[n] for n in (219, 301, 302, 311, 312, 314, -1)] == [
        200,
        300,
        302,
        310,
        312,
        313,
        -1,
    ]


def test_keeps_one_row_per_group_with_duplicate_ids(spark):
    duplicate_text, unique_text, base_text = (
        generate_random_text(seed, 100) for seed in range(3)
    )
    rows = [
        (1, duplicate_text),
        (2, duplicate_text),
        (2, unique_text),
        (3, base_text),
        (3, replace_words(base_text, 99)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = create_corpus_df(spark, rows)
    deduped_df = jaccard.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    actual = collect_sorted_tuples(deduped_df, "doc_id", "text")
    assert [n for n, _ in actual] == [-5, -4, -3, -2, -1, 1, 2, 3, 2**63 - 1]
    assert (
        {(1, duplicate_text), (2, unique_text), *drop_null_ids(EDGE_CASE_ROWS)}
        < set(actual)
        < set(rows)
    )


@pytest.mark.parametrize(("width", "percent"), [(1, 50), (2, 75)])
def test_finds_all_similar_pairs_with_small_vocabulary(spark, width, percent):
    rng = random.Random(percent)
    templates = [rng.choices(words(0, 150), k=rng.randint(1, 90)) for _ in range(12)]
    rows = [
        (n, " ".join(w for w in rng.choice(templates) if rng.random() > 0.1 / width))
        for n in range(150)
    ]
    first_row_by_shingles = {
        frozenset(brute_force.build_shingles(text, width)): (n, text)
        for n, text in reversed(rows)
    }
    expected = brute_force.find_jaccard_pairs(
        first_row_by_shingles.values(), width, percent
    )
    pairs_df = jaccard.find_similar_pairs(
        create_corpus_df(spark, rows), jaccard.JaccardConfig(width, percent)
    )
    assert len(expected) > 100
    assert {
        (a, b): similarity for a, b, similarity in collect_sorted_tuples(pairs_df)
    } == expected


def test_extends_prefix_only_while_cost_is_low(spark):
    duplicate_rows = [(n, list(range(50))) for n in (0, 1)]
    rare_prefix_rows = [(n, [*range(100, 112), *range(200, 238)]) for n in (2, 3)]
    common_shingle_rows = [(n, list(range(200, 238))) for n in range(4, 200)]
    shingles_df = spark.createDataFrame(
        [*duplicate_rows, *rare_prefix_rows, *common_shingle_rows], ["node", "shingles"]
    )
    postings_df = jaccard.build_prefix_postings(
        shingles_df.withColumn("size", size("shingles")), jaccard.JaccardConfig()
    )
    prefix_lengths_df = (
        postings_df.groupBy("entry.node", "entry.matches")
        .count()
        .filter("node in (0, 2)")
    )
    assert collect_sorted_tuples(prefix_lengths_df) == [(0, 8, 18), (2, 2, 12)]


def test_connects_large_group_in_few_comparisons_when_centre_has_no_matches(spark):
    entry = struct(col("id").alias("node"), lit(True).alias("leads"))
    postings_df = spark.range(2_000).select(lit(1).alias("key"), entry.alias("entry"))
    comparison_counts = []

    def verify_pairs(pairs_df):
        comparison_counts.append(pairs_df.count())
        return pairs_df.filter("a > 0")

    components_df = linking.components(
        postings_df,
        lambda candidates_df: candidates_df.select(linking.node_pair()),
        verify_pairs,
    )
    assert collect_as_map(components_df, "node", "component") == dict.fromkeys(
        range(1, 2_000), 1
    )
    assert sum(comparison_counts) < 4_000


def test_empty_corpus_has_no_groups(spark):
    assert jaccard.find_near_duplicate_groups(create_corpus_df(spark, [])).isEmpty()
