"""Train a language model on a corpus and score texts by their probability under it.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. The most
frequent tokens each get their own symbol; all others share a symbol with words of the same suffix.
``maxent`` predicts the symbol from its context, and a word's probability within its symbol is
proportional to its count plus a pseudocount of 0.5. Each shared symbol reserves another 0.5 for
out-of-vocabulary words.

The vocabulary is a table that grows with the corpus. Its fixed-size head (the most frequent words)
is broadcast, and the remaining words of each text are joined with the full table. This preserves
every count and avoids skew, since frequent words are never used as shuffle keys.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    right,
)

from spokehouse.functions import coalesce_zero
from spokehouse.llm import batches, maxent
from spokehouse.llm.corpus import select_texts
from spokehouse.llm.scratch import stored

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""
_PSEUDOCOUNT = 0.5
_SUFFIX_LENGTH = 2
_NUM_WORD_SYMBOLS = 96
_MAX_HEAD_WORD_LENGTH = 64
_SCORE_SCHEMA = "doc_id long, n_tokens long, known long, log_counts double, lift double, rare array<string>"


@dataclass(frozen=True)
class _Lexicon:
    """The head of the vocabulary, most frequent first, and the suffixes that have a symbol."""

    words: pa.Array
    counts: np.ndarray
    endings: pa.Array

    def read(
        self, texts: pa.Array
    ) -> tuple[batches.TokenizedTexts, np.ndarray, np.ndarray]:
        """Return the tokens, their symbols, and each distinct token's count in the head (or 0)."""
        tokens = _tokenize(texts)
        rank = pc.index_in(tokens.vocabulary, self.words).fill_null(-1).to_numpy()
        suffixes = pc.utf8_slice_codeunits(tokens.vocabulary, -_SUFFIX_LENGTH)
        suffix_ids = (
            pc.index_in(suffixes, self.endings).fill_null(len(self.endings)).to_numpy()
        )
        symbols = np.where(
            (rank >= 0) & (rank < _NUM_WORD_SYMBOLS),
            rank,
            _NUM_WORD_SYMBOLS + suffix_ids,
        )
        return (
            tokens,
            symbols.astype(np.uint8)[tokens.ids],
            np.append(self.counts, 0)[rank],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model.

    Attributes:
        vocabulary: Every training token as ``word`` with its ``count``.
        masses: The sum of smoothed word counts for each symbol.
    """

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: _Lexicon
    masses: np.ndarray
    symbols: maxent.MaxEnt

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` per row.

        Both scores are log10 probabilities: ``base_score`` uses only smoothed unigram counts, and
        ``score`` uses the full model. A null or empty text is scored as a single end token.
        Duplicate rows each produce an output row.
        """
        broadcast_model = batches.broadcast_by_value(
            docs.sparkSession, (self.lexicon, self.masses, self.symbols)
        )
        partial_scores = batches.map_batches(
            select_texts(docs),
            lambda b: _score_batch(b, *broadcast_model.value),
            _SCORE_SCHEMA,
        )
        partial_scores = stored(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        gain = log10(col("count") / _PSEUDOCOUNT + 1)
        rare_word_stats = (
            partial_scores.select("row", explode("rare").alias("word"))
            .join(self.vocabulary, "word")
            .groupBy("row")
            .agg(F.count("*").alias("rare_known"), F.sum(gain).alias("rare_gain"))
        )
        log_counts = col("log_counts") + coalesce_zero("rare_gain")
        total = self.train_tokens + _PSEUDOCOUNT * (self.distinct_tokens + 1)
        return partial_scores.join(rare_word_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("known") + coalesce_zero("rare_known")).alias("n_known"),
            lit(self.train_tokens).cast("long").alias("train_tokens"),
            (log_counts - col("n_tokens") * math.log10(total)).alias("base_score"),
            (log_counts + col("lift")).alias("score"),
        )


def fit(
    docs: DataFrame,
    features: maxent.FeatureConfig = maxent.FeatureConfig(),
    updates: int = 6,
    head_words: int = 1 << 18,
) -> LanguageModel:
    """Fit a language model on every token of every row, including duplicate rows.

    ``head_words`` limits the broadcast size and does not affect scores. With no training rows,
    every token is treated as the unknown token and has probability 1.
    """
    word, count = col("word"), col("count")
    batch_counts = batches.map_batches(
        select_texts(docs), _count_tokens, "word string, count long"
    )
    vocabulary = stored(batch_counts.groupBy(word).agg(F.sum(count).alias("count")))
    train_tokens, distinct_tokens = vocabulary.agg(
        coalesce_zero(F.sum(count)), F.count("*")
    ).first()

    short_words = vocabulary.filter(octet_length(word) <= _MAX_HEAD_WORD_LENGTH)
    head = stored(
        short_words.orderBy(count.desc(), word).limit(
            max(head_words, _NUM_WORD_SYMBOLS)
        )
    ).toArrow()
    head = head.sort_by([("count", "descending"), ("word", "ascending")])
    suffixes = (
        vocabulary.filter(~word.isin(head["word"][:_NUM_WORD_SYMBOLS].to_pylist()))
        .groupBy(right(word, lit(_SUFFIX_LENGTH)).alias("ending"))
        .agg(F.sum(count + _PSEUDOCOUNT).alias("mass"))
        .orderBy(desc("mass"), "ending")
        .limit(maxent.NUM_SYMBOLS - _NUM_WORD_SYMBOLS - 1)
        .toArrow()
    )
    lexicon = _Lexicon(
        head["word"].combine_chunks(),
        head["count"].to_numpy(),
        suffixes["ending"].combine_chunks(),
    )

    word_masses = lexicon.counts[:_NUM_WORD_SYMBOLS] + _PSEUDOCOUNT
    suffix_masses = suffixes["mass"].to_numpy()
    remaining_mass = (
        train_tokens
        + _PSEUDOCOUNT * distinct_tokens
        - word_masses.sum()
        - suffix_masses.sum()
    )
    masses = np.zeros(maxent.NUM_SYMBOLS)
    masses[: len(word_masses)] = word_masses
    masses[_NUM_WORD_SYMBOLS:][: len(suffix_masses) + 1] = (
        np.append(suffix_masses, remaining_mass) + _PSEUDOCOUNT
    )

    broadcast_lexicon = batches.broadcast_by_value(docs.sparkSession, lexicon)
    sequences = batches.map_batches(
        select_texts(docs),
        lambda b: _encode_batch(b, broadcast_lexicon.value),
        "symbols binary",
    )
    symbol_model = maxent.train(
        maxent.MaxEnt.unigram(masses, features), sequences, updates
    )
    return LanguageModel(
        vocabulary, train_tokens, distinct_tokens, lexicon, masses, symbol_model
    )


def _tokenize(texts: pa.Array) -> batches.TokenizedTexts:
    vocabulary, ids, offsets = batches.tokenize_whitespace(texts)
    return batches.TokenizedTexts(
        pa.concat_arrays([vocabulary, pa.array([END_TOKEN], vocabulary.type)]),
        np.insert(ids, offsets[1:], len(vocabulary)),
        offsets + np.arange(len(offsets)),
    )


def _count_tokens(batch: pa.RecordBatch) -> batches.Columns:
    tokens = _tokenize(batch["text"])
    return {"word": tokens.vocabulary, "count": np.bincount(tokens.ids)}


def _encode_batch(batch: pa.RecordBatch, lexicon: _Lexicon) -> batches.Columns:
    tokens, symbols, _ = lexicon.read(batch["text"])
    return {
        "symbols": [part.tobytes() for part in np.split(symbols, tokens.offsets[1:-1])]
    }


def _score_batch(
    batch: pa.RecordBatch, lexicon: _Lexicon, masses: np.ndarray, model: maxent.MaxEnt
) -> batches.Columns:
    """Compute partial scores per text, treating ``rare`` words (not in the head) as unknown."""
    (vocabulary, ids, offsets), symbols, counts = lexicon.read(batch["text"])
    is_rare = (counts == 0)[ids]
    rare_offsets = batches.sizes_to_offsets(is_rare)[offsets]
    log_masses = np.log10(np.maximum(masses, _PSEUDOCOUNT))[symbols]
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(offsets),
        "known": np.diff(offsets - rare_offsets),
        "log_counts": batches.segment_sums(
            np.log10(counts + _PSEUDOCOUNT)[ids], offsets
        ),
        "lift": batches.segment_sums(
            model.log10_probabilities(symbols, offsets) - log_masses, offsets
        ),
        "rare": batches.to_list_array(rare_offsets, vocabulary.take(ids[is_rare])),
    }
