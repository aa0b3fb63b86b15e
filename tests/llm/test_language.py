"""Test the language classifier's gradient and its predictions on unseen texts."""

import numpy as np
import pytest

from spokehouse.llm import language
from tests.compare import collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_random_text,
    drop_null_ids,
)

# Synthetic languages, each with its own alphabet.
ALPHABET_BY_LANGUAGE = {"north": "abcdefgh", "south": "efghijké", "east": "αβγδεζ"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = language.Network(
        *(w.astype(np.float64) for w in language.Network.random(3, rng))
    )
    windows = rng.integers(0, 256, (5, 20))
    labels = rng.integers(0, 3, 5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[labels, range(5)]).mean()

    for weights, gradient in zip(network, network.gradient(windows, labels)):
        initial_loss = compute_loss()
        direction = rng.normal(size=weights.shape) * (gradient != 0)
        weights += 1e-7 * direction
        assert (compute_loss() - initial_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def test_classifies_unseen_mixed_and_edge_case_texts(spark):
    train_rows = [
        (n, generate_random_text(n, 40, alphabet), lang)
        for lang, alphabet in ALPHABET_BY_LANGUAGE.items()
        for n in range(30)
    ]
    train_rows += [(90, None, "north"), (91, "123", "digits"), (92, "abc", None)]
    model = language.fit(
        create_corpus_df(spark, train_rows, LABELLED_SCHEMA), steps=100
    )
    assert model.languages == sorted(ALPHABET_BY_LANGUAGE)

    test_rows = [
        (n, generate_random_text(100 + n, 12, alphabet))
        for n, alphabet in enumerate(ALPHABET_BY_LANGUAGE.values())
    ]
    test_rows += [
        (
            3,
            generate_random_text(1, 2_000, ALPHABET_BY_LANGUAGE["north"])
            + generate_random_text(2, 9_000, ALPHABET_BY_LANGUAGE["south"]),
        ),
        (4, "1 + 2 🚲"),
    ]
    predictions = collect_sorted_tuples(
        model.predict(create_corpus_df(spark, test_rows + EDGE_CASE_ROWS))
    )
    assert [n for n, *_ in predictions] == sorted(
        n for n, _ in drop_null_ids(test_rows + EDGE_CASE_ROWS)
    )
    lang_by_id = {n: lang for n, lang, _ in predictions}
    assert [lang_by_id[n] for n in range(-3, 5)] == [
        "und",
        "und",
        "und",
        *ALPHABET_BY_LANGUAGE,
        "south",
        "und",
    ]
    assert all(
        score == 0 if lang == "und" else 1 / 3 <= score <= 1
        for _, lang, score in predictions
    )


def test_predicts_undetermined_without_training_labels(spark):
    model = language.fit(create_corpus_df(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_tuples(
        model.predict(create_corpus_df(spark, [(1, "words")]))
    ) == [(1, "und", 0.0)]
    assert model.predict(create_corpus_df(spark, [])).isEmpty()
