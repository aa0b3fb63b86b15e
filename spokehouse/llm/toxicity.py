"""Toxicity scores from two Kneser-Ney trigram models, one of toxic and one of non-toxic text.

A text's evidence is its per-word log-likelihood ratio under the two models, which Platt scaling
converts to a probability. Both models back off to continuation counts pooled over the classes, so
an n-gram unseen in one class gets a low but nonzero probability there.

Toxic examples are scarce, and over a full vocabulary sampling noise would dominate the signal. The
vocabulary is therefore limited to cues: words and word prefixes whose rates differ significantly
between the classes. A rare word form maps to its most discriminative prefix, and all other words
map to a single out-of-vocabulary symbol.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    substring,
    when,
    xxhash64,
)

from spokehouse.llm import batches, kneser_ney
from spokehouse.llm.corpus import drop_null_ids, to_utf8_or_empty, select_texts
from spokehouse.llm.scratch import stored
from spokehouse.operators.frames import union_all, top_k_per_group

THRESHOLD = 0.3

_NGRAM_ORDER = 3
# Words are matched with a trailing space, so the longest prefix matches only the whole word.
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 32)
_MIN_RATE_RATIO = 8.0
# Added to each text's word count, so one word cannot dominate the score of a very short text.
_PRIOR_WORDS = 40
_SHINGLE_WIDTH = 5


@dataclass(frozen=True)
class _CueVocabulary:
    """The cues, most discriminative first. Symbol 0 is both out-of-vocabulary and start padding."""

    stems: pa.Array

    def __post_init__(self) -> None:
        if 2 * self.size**_NGRAM_ORDER > 2**63:
            raise ValueError(
                f"The trigrams of {len(self.stems)} cues do not fit 64-bit codes"
            )

    @property
    def size(self) -> int:
        return len(self.stems) + 1

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded n-gram ending at each word, and the offsets of the texts."""
        vocabulary, ids, offsets = batches.tokenize_alphanumeric(texts)
        padded_words = pc.binary_join_element_wise(vocabulary, " ", "")
        prefixes = (
            pc.utf8_slice_codeunits(padded_words, 0, length) for length in _STEM_LENGTHS
        )
        ranks = pc.min_element_wise(
            *(pc.index_in(stems, self.stems) for stems in prefixes)
        )
        symbols = (ranks.fill_null(-1).to_numpy().astype(np.int64) + 1)[ids]
        digits = (
            batches.segment_lag(symbols, offsets, d, 0) * self.size**d
            for d in range(_NGRAM_ORDER)
        )
        return sum(digits), offsets


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted language models of both classes, and the Platt scaling parameters."""

    cues: _CueVocabulary
    ordinary: kneser_ney.KneserNey
    toxic: kneser_ney.KneserNey
    slope: float = 0.0
    intercept: float = 0.0

    def evidence(self, spark: SparkSession) -> Column:
        """Return the per-word log-likelihood ratio of the ``text`` column."""
        batches.limit_arrow_batch_size(spark)
        broadcast_model = batches.broadcast_by_value(spark, self)

        @arrow_udf("double")
        def likelihood_ratio(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            ngrams, offsets = model.cues.grams(texts)
            codes, distinct_ngrams = pd.factorize(ngrams)
            log_ratios = np.log(
                model.toxic.probabilities(distinct_ngrams)
                / model.ordinary.probabilities(distinct_ngrams)
            )
            return pa.array(
                batches.segment_sums(log_ratios[codes], offsets)
                / (np.diff(offsets) + _PRIOR_WORDS)
            )

        # Mark as nondeterministic so the optimiser does not rerun the UDF for each use of the score.
        return likelihood_ratio.asNondeterministic()(to_utf8_or_empty("text"))

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` from 0 to 1 and ``predicted`` label.

        The score depends only on the row's text, and a text without words has zero evidence.
        Duplicate rows are preserved, and a score equal to the threshold counts as toxic.
        """
        scored = select_texts(docs).select(
            "doc_id", self._probability(docs.sparkSession).alias("score")
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter out rows predicted to be toxic, keeping all columns."""
        return drop_null_ids(docs).where(
            self._probability(docs.sparkSession) < threshold
        )

    def _probability(self, spark: SparkSession) -> Column:
        return 1 / (1 + exp(-(self.slope * self.evidence(spark) + self.intercept)))


def fit(
    docs: DataFrame, labels: DataFrame, rows_per_class: int = 20_000
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``rows_per_class`` documents per class are sampled by id hash and used in full. A
    document with both labels counts as toxic. If either class is missing, every score is the
    fraction of toxic labels, or 0 if there are no labels.

    The model stores every cue and trigram in the sample, so ``rows_per_class`` also controls its
    size. Raises ValueError above 1.66 million cues, where trigram codes overflow 64 bits.
    """
    toxic = col("toxic").cast("int")
    labelled = stored(
        labels.where(toxic.isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(toxic).alias("toxic"))
        .join(select_texts(docs), "doc_id", "semi")
    )
    class_sizes = np.array(
        labelled.agg(*(count_if(toxic == label) for label in (0, 1))).first()
    )
    sample = _sample_training_texts(select_texts(docs), labelled, rows_per_class)
    cues = _CueVocabulary(_select_cues(sample))

    partial_counts = batches.map_batches(
        sample, lambda b: _count_ngrams(b, cues), "code long, count long"
    )
    counts = stored(
        partial_counts.groupBy("code").agg(F.sum("count").alias("count"))
    ).toArrow()
    (ngrams, classes), counts = (
        np.divmod(counts["code"].to_numpy(), 2),
        counts["count"].to_numpy(),
    )
    backoff = kneser_ney.compute_continuation_probs(ngrams, cues.size)
    class_masks = (classes == label for label in (0, 1))
    models = (
        kneser_ney.KneserNey(ngrams[mask], counts[mask], _NGRAM_ORDER, backoff)
        for mask in class_masks
    )
    model = ToxicityModel(cues, *models)
    if not class_sizes.all():
        return replace(model, intercept=math.inf if class_sizes[1] else -math.inf)
    scored = sample.select(
        "toxic", model.evidence(docs.sparkSession).alias("evidence")
    ).toArrow()
    scored = scored.sort_by([("evidence", "ascending"), ("toxic", "ascending")])
    slope, intercept = _calibrate(
        scored["evidence"].to_numpy(), scored["toxic"].to_numpy(), class_sizes
    )
    return replace(model, slope=slope, intercept=intercept)


def _sample_training_texts(
    docs: DataFrame, labelled: DataFrame, rows_per_class: int
) -> DataFrame:
    """Sample each class and drop near-duplicates, so their neutral words do not become cues."""
    sample_order = [xxhash64("doc_id"), col("doc_id")]
    by_class = (labelled.where(col("toxic") == label) for label in (0, 1))
    sampled_labels = stored(
        union_all(
            rows.orderBy(*sample_order).limit(rows_per_class) for rows in by_class
        )
    )
    rows = docs.join(broadcast(sampled_labels), "doc_id")
    with_minhash = batches.map_batches(
        rows, _add_minhash, "doc_id long, text string, toxic int, sketch long"
    )
    return stored(
        top_k_per_group(with_minhash, ["toxic", "sketch"], ["doc_id", "text"], 1)
    )


def _select_cues(sample: DataFrame) -> pa.Array:
    """Select the stems that pass a likelihood-ratio test, corrected for multiple comparisons."""
    classes = ("ordinary", "toxic")
    sum_exprs = [F.sum(name).alias(name) for name in classes]
    partial_counts = batches.map_batches(
        sample, _count_document_frequencies, "word string, ordinary long, toxic long"
    )
    doc_frequencies = stored(partial_counts.groupBy("word").agg(*sum_exprs))
    num_tests, *totals = doc_frequencies.agg(
        count("*") * len(_STEM_LENGTHS), *sum_exprs
    ).first()
    if not all(totals):
        return pa.array([], pa.string())

    def compute_llr_term(name: str, total: int) -> Column:
        expected = (col("ordinary") + col("toxic")) * (total / sum(totals))
        return when(col(name) > 0, col(name) * log(col(name) / expected)).otherwise(0)

    padded_word = concat("word", lit(" "))
    stems = array_distinct(
        array(*(substring(padded_word, 1, length) for length in _STEM_LENGTHS))
    )
    # Smooth both rates by adding the rate of one occurrence in the pooled classes.
    rates = [
        col(name) / total + 1 / sum(totals) for name, total in zip(classes, totals)
    ]
    abs_log_ratio = F.abs(log(rates[1] / rates[0]))
    selected_stems = (
        doc_frequencies.withColumn("stem", explode(stems))
        .groupBy("stem")
        .agg(*sum_exprs)
        .where(sum(map(compute_llr_term, classes, totals)) >= math.log(num_tests))
        .where(abs_log_ratio >= math.log(_MIN_RATE_RATIO))
        .orderBy(abs_log_ratio.desc(), "stem")
    )
    return selected_stems.toArrow()["stem"].combine_chunks()


def _calibrate(
    evidence: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, reweighting the sample to the true class sizes."""
    sample_sizes = np.bincount(labels)
    weights = (class_sizes / class_sizes.sum() / sample_sizes)[labels]
    targets = np.array(
        [1 / (sample_sizes[0] + 2), (sample_sizes[1] + 1) / (sample_sizes[1] + 2)]
    )[labels]
    inputs = np.stack([evidence, np.ones(len(labels))])

    def loss(params: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, params @ inputs) - targets * (params @ inputs)
        )

    params, improvement = np.zeros(2), math.inf
    while improvement > 1e-12:
        predicted = (1 + np.tanh(params @ inputs / 2)) / 2
        hessian = (inputs * weights * predicted * (1 - predicted)) @ inputs.T
        step = np.linalg.pinv(hessian) @ inputs @ (weights * (targets - predicted))
        while (improvement := loss(params) - loss(params + step)) < 0:
            step /= 2
        params += step
    return float(params[0]), float(params[1])


def _add_minhash(batch: pa.RecordBatch) -> batches.Columns:
    """Add each text's MinHash (its smallest shingle hash), which near-duplicates usually share."""
    words = batches.tokenize_alphanumeric(batch["text"])
    hashes_per_text = np.split(words.hashes(), words.offsets[1:-1])
    minhashes = [
        batches.hash_ngrams(hashes, range(_SHINGLE_WIDTH)).min(initial=2**63 - 1)
        for hashes in hashes_per_text
    ]
    return dict(
        zip(batch.column_names, batch.columns), sketch=np.array(minhashes, np.int64)
    )


def _count_document_frequencies(batch: pa.RecordBatch) -> batches.Columns:
    """Count the texts in each class that contain each word."""
    vocabulary, ids, offsets = batches.tokenize_alphanumeric(batch["text"])
    rows, ids = np.divmod(
        pd.unique(batches.segment_ids(offsets) * len(vocabulary) + ids), len(vocabulary)
    )
    counts = np.bincount(
        2 * ids + batch["toxic"].to_numpy()[rows], minlength=2 * len(vocabulary)
    )
    return {"word": vocabulary, "ordinary": counts[::2], "toxic": counts[1::2]}


def _count_ngrams(batch: pa.RecordBatch, cues: _CueVocabulary) -> batches.Columns:
    """Count n-grams per class, keyed by the encoded n-gram with the class in the lowest bit."""
    ngrams, offsets = cues.grams(batch["text"])
    classes = np.repeat(batch["toxic"].to_numpy(), np.diff(offsets))
    return dict(
        zip(("code", "count"), np.unique(2 * ngrams + classes, return_counts=True))
    )
