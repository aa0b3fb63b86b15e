"""Test repeated substring removal against a brute-force count of every sliding window."""

import random

import pytest

from spokehouse.llm.suffix_dedup import remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    replace_words,
    generate_random_text,
    drop_null_ids,
)


def cut(spark, rows, min_length):
    deduped_rows = remove_repeated_substrings(
        create_corpus_df(spark, rows), min_length
    ).collect()
    assert all(
        r.n_bytes == len(r.kept) + sum(end - start for start, end in r.spans)
        for r in deduped_rows
    )
    return sorted(
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept))
        for row in deduped_rows
    )


def test_removes_shared_passages_duplicates_and_periodic_text(spark):
    at_threshold_text, below_threshold_text, shared_text, base_text = (
        generate_random_text(seed, 300) for seed in range(4)
    )
    rows = [
        (1, f"<{at_threshold_text[:400]}>"),
        (2, f"({at_threshold_text[:400]})"),
        (3, f"<{below_threshold_text[:399]}>"),
        (4, f"({below_threshold_text[:399]})"),
        (5, below_threshold_text[500:800]),
        (6, below_threshold_text[800:1100]),
        (7, below_threshold_text[500:1100]),
        (8, "z" * 400),
        (9, "y" * 401),
        (10, "aé" * 700 + generate_random_text(5, 20)),
        (11, base_text),
        (12, base_text),
        (13, replace_words(base_text, 100, 130, 250)),
        (14, generate_random_text(6, 90) + "!" + generate_random_text(6, 90)),
        *[(15, generate_random_text(7, 90))] * 2,
        (15, generate_random_text(8, 90)),
        *(
            (
                20 + n,
                f"{generate_random_text(n + 20, n)} {shared_text[n : 700 - n]} {generate_random_text(-n, 5)}",
            )
            for n in range(40)
        ),
        *EDGE_CASE_ROWS,
    ]
    actual = cut(spark, rows, 400)
    assert actual == sorted(brute_force.without_repeats(drop_null_ids(rows), 400))
    spans_by_id = {doc_id: spans for doc_id, spans, _ in actual}
    assert [spans_by_id[n] for n in (1, 3, 7, 8, 9)] == [
        [(1, 401)],
        [],
        [],
        [],
        [(0, 401)],
    ]


@pytest.mark.parametrize("length", [16, 53])
def test_matches_brute_force_on_highly_repetitive_corpus(spark, length):
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices("ab", k=rng.randint(1, length))) for _ in range(25)
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 12)))) for n in range(80)
    ]
    assert cut(spark, rows, length) == sorted(brute_force.without_repeats(rows, length))


def test_accepts_empty_corpus_and_rejects_length_below_minimum(spark):
    assert cut(spark, [], 400) == []
    with pytest.raises(ValueError, match="at least 16"):
        cut(spark, [], 15)
