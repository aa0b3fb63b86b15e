"""Test the job entry points on the sample corpus against SQL, brute force and held-out labels."""

import hashlib
import zlib

import duckdb
import pandas as pd
import pytest

from spokehouse.llm import jobs
from spokehouse.statements import load_statement
from tests.compare import collect_sorted_tuples
from tests.llm import brute_force


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def held_out(result_df, fold, num_folds):
    result_pdf = result_df.toPandas()
    assert list(result_pdf.held_out) == [
        zlib.crc32(b"%d" % n) % num_folds == fold for n in result_pdf.doc_id
    ]
    return result_pdf[result_pdf.held_out]


@pytest.mark.parametrize("job", [jobs.exact_duplicates, jobs.near_duplicates])
def test_duplicates_match_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(load_statement(job.__name__))
        actual_df = job(spark, sample_dir)
        assert (actual_df.columns, collect_sorted_tuples(actual_df)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )


def test_repeated_substrings_match_brute_force(spark, sample_root):
    data_dir = sample_root / "sf0.001"
    rows = table(data_dir, "documents")[["doc_id", "text"]].to_numpy().tolist()
    expected = [
        (
            n,
            len(text.encode()),
            len(text.encode()) - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for (n, spans, deduped_bytes), (_, text) in zip(
            brute_force.without_repeats(rows, 400), rows
        )
    ]
    assert collect_sorted_tuples(jobs.repeated_substrings(spark, data_dir)) == sorted(
        expected
    )


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, sample_dir):
    held_out_pdf = held_out(jobs.text_probabilities(spark, sample_dir), 1, 5)
    assert (
        held_out_pdf.score.sum() - held_out_pdf.base_score.sum()
    ) / held_out_pdf.n_tokens.sum() > 0.2


def test_language_detection_accuracy_on_held_out_texts(spark, sample_dir):
    held_out_pdf = held_out(jobs.languages(spark, sample_dir), 2, 4).merge(
        table(sample_dir, "documents")
    )
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.98


def test_toxicity_precision_and_recall_on_held_out_texts(spark, sample_root):
    data_dir = sample_root / "sf0.1"
    held_out_pdf = held_out(jobs.toxicity_scores(spark, data_dir), 2, 4).merge(
        table(data_dir, "labels")
    )
    true_positives = (held_out_pdf.predicted * held_out_pdf.toxic).sum()
    assert (
        true_positives / held_out_pdf.predicted.sum() > 0.95
        and true_positives / held_out_pdf.toxic.sum() > 0.85
    )
