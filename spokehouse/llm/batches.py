"""Helpers for size-limited Arrow batches and vectorized tokenization on executors."""

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 8 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Columns = dict[str, pa.Array | np.ndarray | list]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already sets a limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch; it must return columns matching the ``ddl`` schema."""
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(func(batch), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, so executors do not need to import it."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: text i has ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, deterministic across machines."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return pd.util.hash_array(vocab_bytes, categorize=False)[self.ids]


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split each text on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    )
    tokens = token_lists.values
    offsets = token_lists.offsets.to_numpy()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    if not is_non_empty.all():
        tokens = tokens.filter(is_non_empty)
        offsets = sizes_to_offsets(is_non_empty)[offsets]
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split each text into lowercase tokens of Unicode letters and digits."""
    tokens = tokenize_whitespace(texts)
    # The regex is slow, so apply it only once per distinct token that contains punctuation.
    lower_vocab = pc.utf8_lower(tokens.vocabulary)
    has_punct = pc.invert(pc.utf8_is_alnum(lower_vocab))
    cleaned = pc.replace_substring_regex(
        lower_vocab.filter(has_punct), r"[^\pL\pM\pN]+", " "
    )
    subtokens = tokenize_whitespace(
        pc.replace_with_mask(lower_vocab, has_punct, cleaned)
    )
    id_lists = to_list_array(subtokens.offsets, subtokens.ids).take(tokens.ids)
    return TokenizedTexts(
        subtokens.vocabulary,
        id_lists.values.to_numpy(),
        id_lists.offsets.to_numpy()[tokens.offsets],
    )


def hash_ngrams(hashes: np.ndarray, token_offsets: range | list[int]) -> np.ndarray:
    """Hash the tokens at ``token_offsets`` relative to each position, zero-padding the end."""
    padded = np.concatenate([hashes, np.zeros(max(token_offsets), np.uint64)])
    ngram_hashes = np.zeros(len(hashes), np.uint64)
    for offset in token_offsets:
        ngram_hashes += padded[offset : offset + len(hashes)]
        ngram_hashes *= HASH_MULTIPLIER
    return ngram_hashes


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment; empty segments sum to 0."""
    return np.bincount(segment_ids(offsets), values, len(offsets) - 1).astype(
        np.float64
    )


def segment_lag(
    values: np.ndarray, offsets: np.ndarray, lag: int, fill_value: int
) -> np.ndarray:
    """Lag values by ``lag`` positions within each segment, padding with ``fill_value``."""
    shifted = np.roll(values, lag)
    fill_indices = (offsets[:-1, None] + np.arange(lag)).ravel()
    shifted[fill_indices[fill_indices < len(values)]] = fill_value
    return shifted


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
