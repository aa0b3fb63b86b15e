"""Tests that spaced-seed matching finds exactly the same overlaps as brute-force alignment."""

from itertools import combinations

import pytest

from spokehouse.llm.decontamination import (
    OverlapRule,
    flag_contamination,
    decontaminate,
    find_overlaps,
)
from tests.compare import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    replace_words,
    generate_random_text,
    drop_null_ids,
)

QUESTION = generate_random_text(1, 13)
ESSAY = generate_random_text(2, 40)
BRIEF = generate_random_text(3, 9)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, ESSAY),
    (2, ESSAY),
    (None, BRIEF),
    (4, "too short"),
    (5, None),
    (6, ""),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_corpus_df(spark, items, "item_id long, text string")


def test_matches_with_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        *(
            (
                doc_id,
                f"{generate_random_text(-doc_id, doc_id % 4)} {replace_words(QUESTION, *positions)}",
            )
            for doc_id, positions in enumerate(substitutions)
        ),
        (1_000, f"“{ESSAY.upper().replace(' ', ' — ')}” and {BRIEF}."),
        (1_001, replace_words(BRIEF, 8) + " too short"),
        (1_002, " ".join(ESSAY.split()[:7])),
        (1_003, " ".join(ESSAY.split()[7:14])),
        (1_004, f"{generate_random_text(4, 30_000)} {QUESTION}"),
        *EDGE_CASE_ROWS,
    ]
    expected_counts = [
        (
            doc_id,
            sum(
                brute_force.has_matching_window(text, item)
                for _, item in set(BENCHMARK_ITEMS)
            ),
        )
        for doc_id, text in drop_null_ids(rows)
    ]
    actual = flag_contamination(
        create_corpus_df(spark, rows), create_benchmark_df(spark)
    )
    assert collect_sorted_tuples(actual, "doc_id", "contaminated", "n_items") == sorted(
        (doc_id, count > 0, count) for doc_id, count in expected_counts
    )
    assert [doc_id for doc_id, count in expected_counts if count] == [
        *range(78),
        1_000,
        1_004,
    ]


def test_locates_overlap_and_drops_contaminated_document(spark):
    passage = " ".join(replace_words(ESSAY, 20).split()[10:35])
    docs = create_corpus_df(
        spark, [(1, f"one two three {passage} four"), (2, None), (None, "no id")]
    )
    assert collect_sorted_tuples(find_overlaps(docs, create_benchmark_df(spark))) == [
        (1, 2, -7, 3, 27)
    ]
    assert (
        decontaminate(docs, create_benchmark_df(spark)).collect()
        == docs.filter("doc_id = 2").collect()
    )


def test_handles_empty_benchmark_or_corpus(spark):
    docs = create_corpus_df(spark, [(1, ESSAY)])
    assert collect_sorted_tuples(
        flag_contamination(docs, create_benchmark_df(spark, []))
    ) == [(1, False, 0, 0)]
    assert flag_contamination(docs.limit(0), create_benchmark_df(spark)).isEmpty()


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss substitutions"):
        OverlapRule(masks=("111111",))
