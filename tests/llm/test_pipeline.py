"""Test that each pipeline stage removes the content it targets and leaves the rest unchanged."""

import corpus_pipeline
from tests.compare import collect_as_map, collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    replace_words,
    generate_random_text,
    drop_null_ids,
)


def write_tables(spark, data_dir, documents, labels, benchmark):
    create_corpus_df(spark, documents).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_corpus_df(spark, benchmark, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_injected_documents_are_dropped_at_expected_stage(spark, tmp_path):
    question = generate_random_text("question", 20)
    clean_rows = [(n, generate_random_text(n, 100)) for n in range(100)]
    # The insult is made up for the test.
    toxic_rows = [
        (n, replace_words(generate_random_text(n, 100), 5, 30, 60, 90, word="grok"))
        for n in range(100, 120)
    ]
    injected_rows = [
        (200, clean_rows[0][1].upper()),
        (201, f"{clean_rows[1][1]}\nA line of its own"),
        (202, clean_rows[2][1].replace(" ", "\n", 50)),
        (203, f"{generate_random_text(203, 50)} {replace_words(question, 10)}"),
    ]
    labels = [(n, int(n >= 100)) for n in range(115)]
    write_tables(
        spark,
        tmp_path,
        [*clean_rows, *toxic_rows, *injected_rows, *EDGE_CASE_ROWS],
        labels,
        [(1, question)],
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    input_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [[None, *range(100, 120)], [200], [-4, 202], [203]]
    ):
        output_df = spark.read.parquet(f"{tmp_path}/out/{stage_name}")
        assert output_df.dtypes == input_df.dtypes
        assert collect_sorted_tuples(
            input_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        ) == [(n,) for n in dropped_ids]
        input_df = output_df
    assert collect_as_map(result_df, "doc_id", "text") == dict(
        [*clean_rows, *drop_null_ids(EDGE_CASE_ROWS), (201, "A line of its own")]
    )
    assert set(collect_sorted_tuples(result_df, "round_trip", "key")) == {
        (True, "extra")
    }


def test_drops_near_duplicate_with_one_word_changed_per_line(spark, tmp_path):
    lines = [generate_random_text(length, length) for length in range(15, 61, 5)]
    original = "\n".join(lines)
    near_duplicate = "\n".join(replace_words(line, 7) for line in lines)
    write_tables(spark, tmp_path, [(1, original), (2, near_duplicate)], [], [])
    assert collect_as_map(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "text"
    ) == {1: original}


def test_common_footer_does_not_cause_all_pairs_comparison(
    spark, tmp_path, compared_lines
):
    documents = [
        (n, f"{generate_random_text(n, 24)} {generate_random_text('footer', 60)}")
        for n in range(100)
    ]
    near_duplicate = (100, replace_words(documents[50][1], *range(0, 24, 2)))
    docs_df = create_corpus_df(spark, [*documents, near_duplicate])
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, str(tmp_path))
    assert collect_as_map(deduped_df, "doc_id", "text") == dict(documents)
    assert sum(compared_lines) < len(documents)


def test_empty_tables_return_empty_result(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
