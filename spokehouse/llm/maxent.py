"""A hashed maximum-entropy model of symbol sequences, with a class-factored softmax.

A symbol is predicted in two steps, its class and then its index within the class, so each step
normalises over only a few outcomes. The logits of a step are sums of weights, looked up by hashing
the active features: the n-grams and skip-grams that end at the symbol.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from spokehouse.llm import batches
from spokehouse.llm.scratch import stored

# Both the number of classes and the number of symbols per class, so that a symbol fits in a byte.
NUM_OUTCOMES = 16
NUM_SYMBOLS = NUM_OUTCOMES**2

_START_SYMBOL = NUM_SYMBOLS
_SYMBOL_BATCH_SIZE = 1 << 14
_PRIOR_PRECISION = 30.0
_CURVATURE_DECAY = 0.5


@dataclass(frozen=True)
class FeatureConfig:
    """The model's feature templates and hash table size.

    Attributes:
        templates: The lags of the context symbols in each feature. The default has the bigram, the
            trigram, and two bigrams that skip one and two words.
        bits: Each template has ``2 ** bits`` rows of weights per softmax step.
    """

    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    bits: int = 14


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy model with one row of weights per hashed feature.

    Attributes:
        bias: Context-independent logits: one row per class for its symbols, then a final row for
            the classes themselves.
    """

    features: FeatureConfig
    bias: np.ndarray
    weights: np.ndarray

    @classmethod
    def unigram(cls, frequencies: np.ndarray, features: FeatureConfig) -> "MaxEnt":
        """Build a unigram model with probabilities proportional to ``frequencies``."""
        by_class = np.maximum(frequencies, 1e-30).reshape(NUM_OUTCOMES, NUM_OUTCOMES)
        bias = np.vstack([by_class, by_class.sum(axis=1)])
        weights = np.zeros(
            (2 * len(features.templates), 1 << features.bits, NUM_OUTCOMES), np.float32
        )
        return cls(
            features,
            np.log(bias / bias.sum(axis=1)[:, None]).astype(np.float32),
            weights,
        )

    def log10_probabilities(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's log10 probability given the preceding symbols in its sequence."""
        log_probs = np.zeros(len(symbols))
        for batch_slice, _, outcomes, probabilities in self._steps(symbols, offsets):
            log_probs[batch_slice] += np.log10(
                probabilities[outcomes, np.arange(len(outcomes))]
            )
        return log_probs

    def add_counts(
        self, counts: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Accumulate observed feature counts in ``counts[0]`` and expected ones in ``counts[1]``.

        Both are indexed by ``[outcome, table, row]``.
        """
        num_buckets = 1 << self.features.bits
        for _, active_rows, outcomes, probabilities in self._steps(symbols, offsets):
            expected = probabilities.astype(np.float64)
            for table, rows in active_rows.items():
                flat_indices = (
                    outcomes * len(self.weights) + table
                ) * num_buckets + rows
                np.add.at(counts[0].ravel(), flat_indices, 1.0)
                for totals, values in zip(counts[1, :, table], expected):
                    totals += np.bincount(rows, values, num_buckets)

    def _steps(self, symbols: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (slice, active rows per table, true outcomes, softmax) for each batch and step."""
        templates = self.features.templates
        bits = self.features.bits
        symbols_u16 = symbols.astype(np.uint16)
        lagged = {
            d: batches.segment_lag(symbols_u16, offsets, d, _START_SYMBOL)
            for lags in templates
            for d in lags
        }
        for start in range(0, len(symbols), _SYMBOL_BATCH_SIZE):
            batch_slice = slice(start, start + _SYMBOL_BATCH_SIZE)
            classes, within_class_ids = np.divmod(
                symbols_u16[batch_slice].astype(np.int64), NUM_OUTCOMES
            )
            contexts = [
                sum(
                    lagged[d][batch_slice].astype(np.uint64) * (_START_SYMBOL + 1) ** i
                    for i, d in enumerate(lags)
                )
                for lags in templates
            ]
            steps = (np.full_like(classes, NUM_OUTCOMES), classes), (
                classes,
                within_class_ids,
            )
            for step, (parent_ids, outcomes) in enumerate(steps):
                logits = self.bias.take(parent_ids, axis=0)
                active_rows = {}
                for table, context in enumerate(contexts, step * len(templates)):
                    keys = context * (NUM_OUTCOMES + 1) + parent_ids.view(np.uint64)
                    active_rows[table] = (
                        keys * batches.HASH_MULTIPLIER >> (64 - bits)
                    ).view(np.int64)
                    logits += self.weights[table].take(active_rows[table], axis=0)
                # Transpose: gathering weights is fastest by row, normalising is fastest by column.
                probabilities = np.ascontiguousarray(logits.T)
                probabilities -= probabilities.max(axis=0)
                np.exp(probabilities, out=probabilities)
                probabilities /= probabilities.sum(axis=0)
                yield batch_slice, active_rows, outcomes, probabilities


def train(model: MaxEnt, sequences: DataFrame, num_updates: int) -> MaxEnt:
    """Train for one epoch on the ``symbols`` column (one byte per symbol).

    The sequences are split into ``num_updates`` shards, each giving one synchronous update. Tasks
    compute partial gradients over their partitions of the shard, and Spark sums them. Each weight
    then moves by its gradient divided by its recent curvature. Only fixed-size, per-weight arrays
    pass through the driver.
    """
    sequences = stored(
        sequences.withColumn("share", pmod(xxhash64("symbols"), lit(num_updates)))
    )
    # A symbol's features all move its logit at once, so damp each feature's step.
    damping = len(model.features.templates) / 2
    curvature = 0.0
    for shard in range(num_updates):
        observed, expected = _compute_feature_counts(
            model, sequences.filter(col("share") == shard)
        )
        curvature = _CURVATURE_DECAY * curvature + (observed + expected) / 2
        gradient = observed - expected - _PRIOR_PRECISION / num_updates * model.weights
        weights = model.weights + gradient / (damping * curvature + _PRIOR_PRECISION)
        model = MaxEnt(model.features, model.bias, weights.astype(np.float32))
    return model


def _compute_feature_counts(model: MaxEnt, sequences: DataFrame) -> np.ndarray:
    """Return the observed and expected feature counts for each weight."""
    broadcast_model = batches.broadcast_by_value(sequences.sparkSession, model)
    shape = (2, NUM_OUTCOMES, *model.weights.shape[:2])
    count_cols = [f"count_{i}" for i in range(2 * NUM_OUTCOMES)]

    def count_features(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in record_batches:
            texts = batch["symbols"].to_pylist()
            offsets = batches.sizes_to_offsets(list(map(len, texts)))
            broadcast_model.value.add_counts(
                counts, np.frombuffer(b"".join(texts), np.uint8), offsets
            )
        rows = np.flatnonzero(counts[0].any(axis=0))
        yield pa.record_batch(
            [rows, *counts.reshape(len(count_cols), -1)[:, rows]], ["row", *count_cols]
        )

    schema = ", ".join(["row long", *(f"{name} double" for name in count_cols)])
    totals = (
        sequences.select("symbols")
        .mapInArrow(count_features, schema)
        .groupBy("row")
        .sum(*count_cols)
    )
    rows, *sums = (column.to_numpy() for column in stored(totals).toArrow().columns)
    broadcast_model.destroy()
    counts = np.zeros(shape)
    counts.reshape(len(count_cols), -1)[:, rows] = sums
    return np.ascontiguousarray(np.moveaxis(counts, 1, -1))
