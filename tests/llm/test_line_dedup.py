"""One occurrence of each group of similar lines stays, and nothing else changes."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from spokehouse.llm import line_dedup, linking, scratch
from spokehouse.llm.line_dedup import FuzzyMatchConfig, dedup_lines
from spokehouse.llm.scratch import iter_shards
from tests.compare import collect_as_map, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_corpus_df,
    replace_words,
    generate_random_text,
    drop_null_ids,
    words,
)

BASE = generate_random_text(1, 200)
OTHER = generate_random_text(2, 40)
ROWS = [
    (1, f"Accept all cookies.\n\n{BASE}\n---\nOnce\nonce!"),
    (2, f"{replace_words(BASE, 3)}\n\n---\n  ACCEPT all, cookies\r\nÉté"),
    (3, " ".join(reversed(BASE.split()))),
    (4, "été"),
    *((10 + n, replace_words(OTHER, *range(n)) + f"\nline {n}") for n in range(12)),
    (30, "The same id\nOnce"),
    (30, "Once\nbut another text"),
    *EDGE_CASE_ROWS[:-1],
]


@pytest.mark.parametrize(
    "fuzziness", [FuzzyMatchConfig(), FuzzyMatchConfig(percent=95)]
)
def test_the_result_is_that_of_comparing_all_lines(spark, fuzziness):
    def normal(line):
        return tuple(brute_force.split_alphanumeric_words(line))

    def are_linked(ours, theirs):
        longer = max(len(ours), len(theirs))
        return (
            100 * brute_force.word_edit_distance(ours, theirs)
            <= (100 - fuzziness.percent) * longer
        )

    split = {row: (row[1] or "").split("\n") for row in drop_null_ids(ROWS)}
    places = {
        (*row, n): normal(line)
        for row in split
        for n, line in enumerate(split[row])
        if normal(line)
    }
    links = [
        (a, b) for a, b in combinations(places, 2) if are_linked(places[a], places[b])
    ]
    gone = {
        place
        for place, first in brute_force.find_connected_components(places, links).items()
        if place != first
    }
    expected = []
    for row in drop_null_ids(ROWS):
        kept = [line for n, line in enumerate(split[row]) if (*row, n) not in gone]
        expected.append(
            (row[0], row[1] and "\n".join(kept), len(split[row]) - len(kept))
        )

    cleaned = dedup_lines(create_corpus_df(spark, ROWS), fuzziness).collect()
    assert sorted(
        (row.doc.doc_id, row.doc.text, row.n_removed) for row in cleaned
    ) == sorted(expected)
    assert {row.doc[2:] for row in cleaned} == {("extra",) * len(CONFLICTING_COLUMNS)}
    assert expected[:4] == [
        (1, f"Accept all cookies.\n\n{BASE}\n---\nOnce", 1),
        (2, "\n---\nÉté", 2),
        (3, ROWS[2][1], 0),
        (4, "", 1),
    ]


@pytest.mark.parametrize("percent", [80, 60])
def test_every_link_is_found_up_to_the_last_edit_allowed_and_none_beyond(
    spark, percent
):
    rng, lines, links = random.Random(1), [], []
    for family, length in enumerate([*range(1, 61)] * 6 + [399, 405]):
        # Some families have so few words that their blocks repeat within a line.
        vocabulary = [
            f"{word}{family}" for word in words(family, rng.choice([3, 500, 500]))
        ]
        original, first = rng.choices(vocabulary, k=length), len(lines)
        lines.append(original)
        for extra in (0, 1):
            copy = list(original)
            edits = length * (100 - percent) // 100 + extra
            for n in reversed(range(edits)):
                at = rng.randrange(n * length // edits, (n + 1) * length // edits)
                new = f"new{extra}x{family}"
                copy[at : at + 1] = rng.choice([[], [new], [new, copy[at]]])
            lines += [copy] if copy else []
        for a, b in combinations(range(first, len(lines)), 2):
            longer = max(len(lines[a]), len(lines[b]))
            if (
                100 * brute_force.word_edit_distance(lines[a], lines[b])
                <= (100 - percent) * longer
            ):
                links.append((a, b))

    firsts = brute_force.find_connected_components(range(len(lines)), links)
    cleaned = dedup_lines(
        create_corpus_df(spark, list(enumerate(map(" ".join, lines)))),
        FuzzyMatchConfig(percent),
    )
    assert collect_as_map(
        cleaned.select("doc.doc_id", "n_removed"), "doc_id", "n_removed"
    ) == {n: int(n != first) for n, first in firsts.items()}


@pytest.mark.parametrize("most_sifted", [0, 1_024])
def test_no_link_is_lost_when_every_block_has_a_crowd(spark, monkeypatch, most_sifted):
    monkeypatch.setattr(line_dedup, "_CROWD", 1)
    monkeypatch.setattr(line_dedup, "_ORDERING_LINES", 2)
    monkeypatch.setattr(line_dedup, "_MOST_SIFTED", most_sifted)
    test_every_link_is_found_up_to_the_last_edit_allowed_and_none_beyond(spark, 80)


def test_no_link_is_lost_when_every_step_runs_in_shares(spark, monkeypatch):
    def in_two(number, *sizes):
        return [pmod(number, lit(2)) == share for share in range(2)]

    monkeypatch.setattr(line_dedup, "_shares", in_two)
    monkeypatch.setattr(line_dedup, "_CROWD", 2)
    test_every_link_is_found_up_to_the_last_edit_allowed_and_none_beyond(spark, 80)


def test_no_link_is_lost_in_small_buckets_beside_frequent_runs(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_BUCKET_RUNS", 16)
    monkeypatch.setattr(line_dedup, "_SAMPLED_ONE_IN", 2)
    monkeypatch.setattr(line_dedup, "_FREQUENT", 2)
    monkeypatch.setattr(line_dedup, "_MOST_FREQUENT", 1_000)
    before = spark.conf.get(line_dedup._AGG_FALLBACK_THRESHOLD_CONF)
    test_every_link_is_found_up_to_the_last_edit_allowed_and_none_beyond(spark, 80)
    assert spark.conf.get(line_dedup._AGG_FALLBACK_THRESHOLD_CONF) == before


def test_near_copies_are_found_without_a_shuffled_row_per_word(spark, monkeypatch):
    write, shuffled = scratch._write, []

    def measuring(rows, *others):
        rows.collect()
        plan = spark._jvm.PythonSQLUtils.explainString(
            rows._jdf.queryExecution(), "formatted"
        )
        shuffled.extend(re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan))
        write(rows, *others)

    monkeypatch.setattr(scratch, "_write", measuring)
    lines = [generate_random_text(n, 200) for n in range(20)]
    lines += [replace_words(line, 3, 100) for line in lines]
    cleaned = dedup_lines(create_corpus_df(spark, list(enumerate(lines))))
    removed = cleaned.filter("n_removed > 0").select("doc.doc_id")
    assert collect_sorted_tuples(removed) == [(n,) for n in range(20, 40)]
    assert 0 < max(map(float, shuffled)) < 200 * len(lines) / 3


def test_more_rows_per_word_make_more_shares_and_more_words_do_not(spark):
    sizes = [(10**10, 10**9), (10**11, 10**10), (10**11, 10**9), (0, 0)]
    assert [len(line_dedup._shares(col("key"), *size)) for size in sizes] == [
        4,
        4,
        40,
        1,
    ]


def test_a_crowd_posts_no_word_that_only_one_of_its_lines_has(spark, monkeypatch):
    components, smallest = linking.components, []

    def measuring(postings, *steps):
        smallest.append(postings.groupBy("key").count().agg(F.min("count")).first()[0])
        return components(postings, *steps)

    monkeypatch.setattr(linking, "components", measuring)
    lines = [
        f"{generate_random_text(n, 24)} {generate_random_text('passage', 60)}"
        for n in range(100, 200)
    ]
    cleaned = dedup_lines(
        create_corpus_df(spark, list(enumerate([*lines, replace_words(lines[50], 3)])))
    )
    assert collect_sorted_tuples(
        cleaned.filter("n_removed > 0").select("doc.doc_id")
    ) == [(100,)]
    assert smallest == [2]


def test_only_the_list_of_cuts_is_on_disk_when_the_texts_are_cleaned(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(scratch, "shared_folder", lambda session: str(tmp_path))
    cleaned = dedup_lines(
        create_corpus_df(spark, [(1, BASE), (2, replace_words(BASE, 3))])
    )
    assert len(list(tmp_path.iterdir())) == 1
    assert collect_sorted_tuples(cleaned.select("doc.doc_id", "n_removed")) == [
        (1, 0),
        (2, 1),
    ]


def test_a_share_leaves_the_disk_when_the_next_is_read(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(scratch, "shared_folder", lambda session: str(tmp_path))
    rows = spark.range(4)
    assert [
        (collect_sorted_tuples(share), len(list(tmp_path.glob("*/share=*"))))
        for share in iter_shards(rows, rows.id, 3)
    ] == [([(0,), (3,)], 3), ([(1,)], 2), ([(2,)], 1)]
    assert not list(tmp_path.iterdir())


def test_lines_that_share_only_a_phrase_or_a_passage_are_not_paired(
    spark, compared_lines
):
    lines = [f"one of the {generate_random_text(n, 7)}" for n in range(100)]
    lines += [
        f"{generate_random_text(n, 24)} {generate_random_text('passage', 60)}"
        for n in range(100, 200)
    ]
    lines += [
        replace_words(lines[50], 4, 7),
        replace_words(lines[150], *range(0, 24, 2)),
    ]
    cleaned = dedup_lines(create_corpus_df(spark, list(enumerate(lines))))
    assert collect_sorted_tuples(
        cleaned.filter("n_removed > 0").select("doc.doc_id")
    ) == [(200,), (201,)]
    assert sum(compared_lines) < len(lines)


def test_a_very_long_line_is_matched_with_its_near_copy(spark):
    line = generate_random_text(3, 34_000)
    rows = [
        (1, line),
        (2, replace_words(line, 33_999)),
        (3, generate_random_text(4, 34_000)),
    ]
    assert collect_sorted_tuples(
        dedup_lines(create_corpus_df(spark, rows)).select("doc.doc_id", "n_removed")
    ) == [(1, 0), (2, 1), (3, 0)]


def test_an_empty_corpus_stays_empty(spark):
    assert dedup_lines(create_corpus_df(spark, [])).isEmpty()
