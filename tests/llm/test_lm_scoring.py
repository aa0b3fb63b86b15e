"""Test that language model scores are valid log probabilities based on exact counts and context."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from spokehouse.llm import lm_scoring, maxent
from tests.compare import collect_as_map, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_random_text,
    drop_null_ids,
)


def tokenize(text):
    return [*brute_force.split_on_whitespace(text), lm_scoring.END_TOKEN]


def test_next_symbol_probabilities_sum_to_one_for_any_history():
    rng = np.random.default_rng(1)
    model = maxent.MaxEnt.unigram(
        rng.random(maxent.NUM_SYMBOLS), maxent.FeatureConfig(bits=8)
    )
    model.weights[:] = rng.normal(size=model.weights.shape)
    for history in ([], [7], [255, 0, 31, 200]):
        sequences = np.array(
            [[*history, symbol] for symbol in range(maxent.NUM_SYMBOLS)], np.uint8
        )
        log_probs = model.log10_probabilities(
            sequences.ravel(), np.arange(257) * sequences.shape[1]
        )
        assert (10 ** log_probs.reshape(sequences.shape)[:, -1]).sum() == pytest.approx(
            1, abs=1e-5
        )


def test_counts_are_exact_outside_broadcast_vocabulary(spark):
    train_rows = [
        *((n, generate_random_text(n, 200, "abcé")) for n in range(20)),
        (20, "x" * 5_000),
        *EDGE_CASE_ROWS,
    ]
    test_rows = [*train_rows, (30, generate_random_text(99, 200, "abcdÉ").upper())]
    counts = Counter(
        token for _, text in drop_null_ids(train_rows) for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = sorted(
        (
            n,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts),
        )
        for n, text in drop_null_ids(test_rows)
        for token_counts in [[counts[token] for token in tokenize(text)]]
    )
    model = lm_scoring.fit(
        create_corpus_df(spark, train_rows), updates=2, head_words=100
    )
    actual = collect_sorted_tuples(model.score(create_corpus_df(spark, test_rows)))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx([row[4] for row in expected])
    assert all(-math.inf < row[5] < 0 for row in actual)


def test_model_uses_context_from_two_words_back(spark):
    rng = random.Random(1)
    fillers = ["red", "old", "big", "wet"]
    pairs = [("open", "close"), ("begin", "end"), ("up", "down")]
    train_rows = [
        (n, f" {rng.choice(fillers)} ".join(rng.choice(pairs))) for n in range(3_000)
    ]
    model = lm_scoring.fit(create_corpus_df(spark, train_rows))
    vocabulary = [*fillers, *(word for pair in pairs for word in pair)]
    texts = [f"{a} {b} {c}" for a in vocabulary for b in vocabulary for c in vocabulary]
    scores = collect_as_map(
        model.score(create_corpus_df(spark, list(enumerate(texts)))), "doc_id", "score"
    )
    assert (
        scores[texts.index("open old close")]
        > scores[texts.index("open old end")] + 0.5
    )
    assert 0.5 < sum(10**score for score in scores.values()) <= 1


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    model = lm_scoring.fit(create_corpus_df(spark, []), updates=1)
    assert collect_sorted_tuples(
        model.score(create_corpus_df(spark, [(1, "a b")]))
    ) == [pytest.approx((1, 3, 0, 0, 0, 0))]
    assert model.score(create_corpus_df(spark, [])).isEmpty()
