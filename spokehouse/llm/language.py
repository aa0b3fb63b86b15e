"""Language identification with a byte-level convolutional neural network.

Each text is split into fixed-length windows. The bytes are embedded, convolved with filters of
several widths, max-pooled and passed to a softmax over the languages. The network is small: it is
trained on a bounded sample and then applied to every window of every text, within the tasks that
read them.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from spokehouse.llm import batches
from spokehouse.llm.corpus import select_texts
from spokehouse.operators.frames import top_k_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_WINDOW = 128
_EMBEDDING = 8
_FILTERS_PER_WIDTH = 16
_KERNEL_WIDTHS = (2, 3, 5)
_PAD_ID = 256
_WINDOW_BATCH_SIZE = 64
_LETTER_PATTERN = r"\p{L}"
# All filters are padded to the maximum kernel width; this mask marks each filter's active weights.
_KERNEL_MASK = np.repeat(_KERNEL_WIDTHS, _FILTERS_PER_WIDTH)[
    :, None
] * _EMBEDDING > np.arange(max(_KERNEL_WIDTHS) * _EMBEDDING)


class Network(NamedTuple):
    """Network weights. Also used to hold their gradients, which have the same shapes."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, n_languages: int, rng: np.random.Generator) -> "Network":
        """Create a network with random weights and zero biases."""
        weights = (
            rng.normal(0, 0.5, (_EMBEDDING, _PAD_ID + 1)),
            rng.normal(0, 0.2, _KERNEL_MASK.shape) * _KERNEL_MASK,
            np.zeros((len(_KERNEL_MASK), 1)),
            rng.normal(0, 0.05, (n_languages, len(_KERNEL_MASK))),
            np.zeros((n_languages, 1)),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (languages, windows)."""
        return self._classify((self.filters @ self._patches(windows)).max(axis=0))[1]

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy loss.

        With max pooling, the gradient only flows through each filter's argmax position.
        """
        patches = self._patches(windows)
        window_indices = np.arange(len(windows))
        activations = self.filters @ patches
        max_positions = activations.argmax(axis=0)
        features, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[labels, window_indices] -= 1
        grad_logits /= len(windows)
        grad_pooled = (self.output.T @ grad_logits) * (features > 0)

        grad_embedding = np.zeros_like(self.embedding)
        byte_ids = windows[
            window_indices[:, None],
            max_positions[:, :, None] + np.arange(max(_KERNEL_WIDTHS)),
        ]
        grad_patches = grad_pooled[:, :, None] * self.filters[:, None, :]
        for row, values in zip(grad_embedding, grad_patches.reshape(-1, _EMBEDDING).T):
            row += np.bincount(byte_ids.ravel(), values, len(row))
        grad_filters = (
            np.einsum(
                "fn,fnk->fk", grad_pooled, patches[max_positions, :, window_indices]
            )
            * _KERNEL_MASK
        )
        grad_biases = [
            values.sum(axis=1, keepdims=True) for values in (grad_pooled, grad_logits)
        ]
        return Network(
            grad_embedding,
            grad_filters,
            grad_biases[0],
            grad_logits @ features.T,
            grad_biases[1],
        )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the embedded convolution patches as a strided view with overlapping memory.

        The shape is (positions, maximum kernel width * embedding size, windows).
        """
        embedded = self.embedding.take(windows.T, axis=1).transpose(1, 0, 2)
        views = sliding_window_view(
            embedded.reshape(-1, len(windows)), _KERNEL_MASK.shape[1], axis=0
        )
        return views[::_EMBEDDING].transpose(0, 2, 1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = self.output @ features + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=0))
        return features, exp_logits / exp_logits.sum(axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language labels of its output classes."""

    languages: list[str]
    network: Network

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, using only its text.

        The score is the language's mean probability over all windows, weighted by window length.
        Ties are broken by language name. Texts without letters get ``und`` with score 0, as do all
        texts if the training set was empty. Duplicate rows each produce an output row.
        """
        texts = select_texts(docs).withColumn(
            "has_letter", col("text").rlike(_LETTER_PATTERN)
        )
        return batches.map_batches(
            texts, self._predict, "doc_id long, lang_pred string, score double"
        )

    def _predict(self, batch: pa.RecordBatch) -> batches.Columns:
        windows, text_indices = _to_byte_windows(batch["text"])
        scores = np.zeros((len(batch), len(self.network.output)))
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            chunk = slice(start, start + _WINDOW_BATCH_SIZE)
            lengths = (windows[chunk] != _PAD_ID).sum(axis=1)
            np.add.at(
                scores,
                text_indices[chunk],
                (self.network.probabilities(windows[chunk]) * lengths).T,
            )
        is_classifiable = batch["has_letter"].to_numpy(zero_copy_only=False) & bool(
            self.languages
        )
        class_names = np.array([*self.languages, UNDETERMINED], object)
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": class_names[
                np.where(is_classifiable, scores.argmax(axis=1), -1)
            ],
            "score": is_classifiable
            * scores.max(axis=1)
            / np.maximum(scores.sum(axis=1), 1e-9),
        }


def fit(
    docs: DataFrame,
    texts_per_language: int = 1000,
    excerpt_bytes: int = 512,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Samples one excerpt of ``excerpt_bytes`` from each of up to ``texts_per_language`` texts per
    language. Raises ValueError for more than MAX_LANGUAGES languages. Texts and excerpts are
    selected by text hash, so the model does not depend on ids, row order or partitioning.
    """
    content = col("text").cast("binary")
    text_hash = col("draw")
    start = pmod(text_hash, greatest(length(content) - excerpt_bytes + 1, lit(1)))
    labelled = (
        select_texts(docs, col("lang").cast("string").alias("lang"))
        .filter(col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN))
        .withColumn("draw", xxhash64("text"))
        .select(
            "lang",
            text_hash,
            substring(content, start + 1, excerpt_bytes).alias("excerpt"),
        )
    )
    # Sample each hash bucket independently to avoid skew from sending a common language to one task.
    bucketed = labelled.withColumn("place", pmod(text_hash, lit(texts_per_language)))
    sample = top_k_per_group(bucketed, ["lang", "place"], ["draw"], 1)
    # One row beyond the limit is enough to detect too many languages.
    sample = sample.limit(MAX_LANGUAGES * texts_per_language + 1).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("place", "ascending")])
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")

    rng = np.random.default_rng(seed)
    network = Network.random(max(len(languages), 1), rng)
    if len(languages) > 1:
        windows, text_indices = _to_byte_windows(sample["excerpt"].combine_chunks())
        network = _train(network, windows, labels[text_indices], steps, rng)
    return LanguageModel(list(languages), network)


def _to_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded, fixed-length byte windows and return them with their text indices."""
    byte_arrays = [
        np.frombuffer(text, np.uint8) for text in texts.cast(pa.binary()).to_pylist()
    ]
    offsets = batches.sizes_to_offsets(
        [-(-len(text_bytes) // _WINDOW) for text_bytes in byte_arrays]
    )
    padded = np.full(offsets[-1] * _WINDOW, _PAD_ID, np.int16)
    for start, text_bytes in zip(offsets * _WINDOW, byte_arrays):
        padded[start : start + len(text_bytes)] = text_bytes
    return padded.reshape(-1, _WINDOW), batches.segment_ids(offsets)


def _train(
    network: Network,
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> Network:
    """Train with Adam and linear learning rate decay, sampling languages uniformly.

    ``windows`` must be sorted by language.
    """
    offsets = batches.sizes_to_offsets(np.bincount(labels))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_labels = rng.integers(len(offsets) - 1, size=_WINDOW_BATCH_SIZE)
        gradients = network.gradient(
            windows[rng.integers(offsets[batch_labels], offsets[batch_labels + 1])],
            batch_labels,
        )
        step_size = (
            0.02 * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
