"""Test that the per-class models are valid distributions and together detect unseen toxic texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from spokehouse.llm import kneser_ney, toxicity
from tests.compare import collect_sorted_tuples
from tests.llm.samples import EDGE_CASE_ROWS, create_corpus_df, drop_null_ids, words


def generate_comment(seed, length, insult=None):
    """Generate random text, replacing every twentieth word with a variant of `insult` if given."""
    rng = random.Random(seed)
    neutral_words = rng.choices(words(0, 300), k=length)
    return " ".join(
        f"{insult}{word[:2]}" if insult and i % 20 == 0 else word
        for i, word in enumerate(neutral_words)
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_bigram_probabilities_match_hand_computed_values():
    # Bigram (0, 1) occurs three times, and (0, 2) and (2, 1) once each.
    # The continuation count is therefore two for symbol 1 and one for symbol 2.
    model = kneser_ney.KneserNey(
        np.array([1, 2, 7]), np.array([3, 1, 1]), 2, np.full(3, 1 / 3)
    )
    assert model.probabilities(np.array([3, 4, 5])) == pytest.approx(
        [1 / 6, 7 / 12, 1 / 4]
    )
    assert model.probabilities(np.array([0, 1, 2])) == pytest.approx(
        [1 / 16, 25 / 32, 5 / 32]
    )


@pytest.mark.parametrize("seen", [0, 1, 60])
def test_trigram_probabilities_sum_to_one_for_any_context(seen):
    ngrams, counts = np.unique(
        np.random.default_rng(1).integers(0, 6**3, seen), return_counts=True
    )
    model = kneser_ney.KneserNey(
        ngrams, counts, 3, kneser_ney.compute_continuation_probs(ngrams, 6)
    )
    assert model.probabilities(np.arange(6**3)).reshape(-1, 6).sum(
        axis=1
    ) == pytest.approx(1)


def test_detects_unseen_variants_at_any_text_length_and_position(spark):
    train_rows = [
        (n, generate_comment(n, 100, "grok" if n % 10 == 0 else None))
        for n in range(400)
    ]
    labels = [
        *((n, int(n % 10 == 0)) for n in range(400)),
        (0, 0),
        (1, None),
        (None, 1),
        (-1, 0),
        (999, 1),
    ]
    model = toxicity.fit(
        create_corpus_df(spark, train_rows + EDGE_CASE_ROWS),
        create_labels_df(spark, labels),
        rows_per_class=200,
    )

    test_rows = [
        (1, generate_comment(501, 30, "GROKzz")),
        (2, generate_comment(502, 3_000) + " " + generate_comment(503, 20_000, "grok")),
        (3, generate_comment(504, 30)),
        (4, generate_comment(505, 20_000) + " grok"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = create_corpus_df(spark, test_rows)
    predictions = collect_sorted_tuples(model.score(docs_df))
    assert [(n, label) for n, _, label in predictions] == sorted(
        (n, int(n in (1, 2))) for n, _ in drop_null_ids(test_rows)
    )
    assert all(
        0 <= score <= 1 and (score >= 0.3) == label for _, score, label in predictions
    )
    assert collect_sorted_tuples(model.drop_toxic(docs_df)) == collect_sorted_tuples(
        docs_df.filter("doc_id not in (1, 2)")
    )
    assert model.score(docs_df.limit(0)).isEmpty()


def test_large_diverse_training_set_retains_all_cues_and_trigrams(spark):
    rng = random.Random(1)
    vocabularies = [
        [f"{label}{word}ending" for word in words(label, 8_000)] for label in (0, 1)
    ]
    train_rows = [
        (n, " ".join(rng.sample(vocabularies[n % 2], 8_000))) for n in range(140)
    ]
    model = toxicity.fit(
        create_corpus_df(spark, train_rows),
        create_labels_df(spark, [(n, n % 2) for n in range(140)]),
    )
    trigram_count = sum(
        class_model._levels[-1].counts.sum()
        for class_model in (model.ordinary, model.toxic)
    )
    assert trigram_count == 140 * 8_000
    assert set(model.cues.stems.to_pylist()) >= {
        f"{word} " for vocabulary in vocabularies for word in vocabulary
    }


def test_rejects_cue_vocabulary_too_large_for_64_bit_encoding():
    with pytest.raises(ValueError, match="64-bit"):
        toxicity._CueVocabulary(pa.repeat("stem", 1_700_000))


@pytest.mark.parametrize(("marks", "score"), [([], 0.0), ([(1, 1)], 1.0)])
def test_score_falls_back_to_toxic_prior_when_a_class_is_missing(spark, marks, score):
    docs_df = create_corpus_df(spark, [(1, "some words")])
    assert collect_sorted_tuples(
        toxicity.fit(docs_df, create_labels_df(spark, marks)).score(docs_df)
    ) == [(1, score, int(score))]
