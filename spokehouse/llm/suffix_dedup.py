"""Exact substring deduplication by prefix doubling on a sparse suffix array.

One row per byte would be many times the corpus size, so only suffixes at anchors are ranked. An
anchor is a minimiser: the position with the smallest hash in a short range. It depends only on the
content, so equal strings have anchors at the same offsets. A phrase is the bytes from one anchor to
the next.

1. Rank suffixes by their first two phrases. Then sort the pairs of a suffix's rank and the rank
   2, 4, 8, ... phrases ahead, and rerank. A suffix drops out once its rank is unique, or once the
   rank covers its core: the part contained in every window that has this anchor as its first.
2. Windows can only be equal if their cores have the same rank. Compare the context bytes on either
   side of the core to determine whether each individual window is repeated.
3. Merge the repeated windows of each text into spans and remove them.

Identical texts are processed once. Suffixes are counted before any shuffle and duplicates are never
joined pairwise, so a passage may occur any number of times. Phrases and window contexts are compared
by 64-bit hashes; a collision could only matter between windows that are otherwise identical.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
)

from spokehouse.functions import coalesce_false
from spokehouse.llm import batches
from spokehouse.llm.corpus import select_texts
from spokehouse.llm.scratch import prevent_broadcast, stored
from spokehouse.operators.frames import union_all

_HASHED_BYTES = 8
# An anchor's windows are tracked in a 64-bit mask, which caps the minimiser width.
_MAX_STRETCH = 64
_INITIAL_PREFIX_LENGTH = 2
_CLASS_KEYS = ["need", "rank"]

_PARSED_SCHEMA = "doc_id long, digest binary, rank array<long>, need array<int>"
_CONTEXT_SCHEMA = "text long, need int, rank long, first int, windows int, before binary, after binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
)


def remove_repeated_substrings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs elsewhere.

    Returns each row's ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (0-based ``start``,
    exclusive ``end``) and the ``kept`` bytes, which may begin or end inside a character.

    Substrings never cross texts, may overlap, and are matched against the original input. All
    occurrences are removed, including the first, and duplicate rows count as repeats. Texts that
    are null, empty or shorter than ``length`` are left unchanged.
    """
    processor = _WindowProcessor(length)
    contents = select_texts(docs).select(
        "doc_id", col("text").cast("binary").alias("content")
    )
    contents = contents.withColumn("digest", unhex(sha2("content", 256)))
    parsed = batches.map_batches(
        contents.where(F.length("content") >= length), processor.parse, _PARSED_SCHEMA
    )
    parsed = stored(parsed.withColumn("text", monotonically_increasing_id()))
    distinct_texts = stored(
        parsed.groupBy("digest").agg(
            F.min("text").alias("text"),
            F.min("doc_id").alias("doc_id"),
            (count("*") > 1).alias("is_copied"),
        )
    )

    suffixes = parsed.join(prevent_broadcast(distinct_texts), "text", "semi").select(
        "text", posexplode(arrays_zip("need", "rank")).alias("at", "suffix")
    )
    cores = (
        _find_repeated_prefixes(suffixes.select("text", "at", "suffix.*"))
        .repartition("text")
        .groupBy("text")
        .agg(sort_array(collect_list(struct("at", *_CLASS_KEYS))).alias("cores"))
    )
    candidates = contents.join(
        prevent_broadcast(cores.join(distinct_texts, "text")), ["doc_id", "digest"]
    )
    repeats = _find_repeated_windows(
        stored(batches.map_batches(candidates, processor.sides, _CONTEXT_SCHEMA))
    )

    partial_duplicates = (
        distinct_texts.where(~col("is_copied")).join(repeats, "text").drop("text")
    )
    duplicate_digests = distinct_texts.where("is_copied").select("digest", "is_copied")
    exact_duplicates = (
        parsed.select("doc_id", "digest").join(duplicate_digests, "digest").distinct()
    )
    duplicates = stored(
        partial_duplicates.unionByName(exact_duplicates, allowMissingColumns=True)
    )
    rows = contents.join(prevent_broadcast(duplicates), ["doc_id", "digest"], "left")
    return batches.map_batches(
        rows.withColumn("is_copied", coalesce_false("is_copied")),
        processor.cut,
        _RESULT_SCHEMA,
    )


def _find_repeated_prefixes(suffixes: DataFrame) -> DataFrame:
    """Return the suffixes whose first ``need`` phrases are repeated, with that prefix's rank."""
    core_length = col("need")
    prefix_length = _INITIAL_PREFIX_LENGTH
    ranked = _rerank_suffixes(suffixes, ["rank"])
    finished = []
    while True:
        finished.append(ranked.where(core_length <= prefix_length))
        pending = ranked.where(core_length > prefix_length)
        if pending.isEmpty():
            return union_all(finished)
        # A suffix's final step uses a shorter offset, so the two halves of its prefix overlap.
        pending = pending.withColumn(
            "offset", least(core_length - prefix_length, lit(prefix_length))
        )
        pending = pending.withColumn("to", col("at") + col("offset"))
        next_ranks = ranked.where(core_length >= prefix_length).select(
            "text", "at", "rank"
        )
        pairs = pending.join(next_ranks.toDF("text", "to", "next"), ["text", "to"])
        ranked = _rerank_suffixes(stored(pairs.drop("to")), ["rank", "next", "offset"])
        prefix_length = 2 * prefix_length


def _rerank_suffixes(suffixes: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rank duplicate keys in sorted order, and drop suffixes whose key is unique."""
    duplicate_keys = (
        suffixes.groupBy(*key_cols).count().where(col("count") > 1).orderBy(*key_cols)
    )
    ranks = stored(
        duplicate_keys.select(
            *key_cols, monotonically_increasing_id().alias("new_rank")
        )
    )
    reranked = suffixes.join(prevent_broadcast(ranks), key_cols)
    return stored(reranked.select("text", "at", "need", col("new_rank").alias("rank")))


def _find_repeated_windows(contexts: DataFrame) -> DataFrame:
    """Return ``repeats`` per text: bit i of ``bits`` marks a repeated window at ``first + i``."""
    variants = stored(
        contexts.groupBy(*_CLASS_KEYS, "windows", "before", "after").agg(
            count("*").alias("copies"),
            F.min("text").alias("text"),
            F.min("first").alias("first"),
        )
    )
    # If every variant of a core is repeated, so is every window, and the core needs no check.
    cores_to_check = variants.where(col("copies") == 1).select(*_CLASS_KEYS).distinct()
    shift = col("shift")
    num_windows = col("windows")
    context_hash = xxhash64(
        "need",
        substring("before", shift + 1, F.length("before")),
        substring("after", 1, F.length("after") - num_windows + shift + 1),
    )
    unique_windows = (
        variants.join(prevent_broadcast(stored(cores_to_check)), _CLASS_KEYS, "semi")
        .withColumn("shift", explode(sequence(lit(0), num_windows - 1)))
        .groupBy("rank", context_hash)
        .agg(
            F.sum("copies").alias("copies"),
            *(F.min(c).alias(c) for c in ("text", "first", "shift")),
        )
        .where(col("copies") == 1)
        .select("text", "first", expr("shiftleft(1L, shift)").alias("bits"))
    )
    all_windows = contexts.select(
        "text", "first", expr("shiftrightunsigned(-1L, 64 - windows)").alias("bits")
    )
    return (
        all_windows.unionByName(unique_windows)
        .groupBy("text", "first")
        .agg(bit_xor("bits").alias("bits"))
        .where(col("bits") != 0)
        .repartition("text")
        .groupBy("text")
        .agg(sort_array(collect_list(struct("first", "bits"))).alias("repeats"))
    )


@dataclass(frozen=True)
class _WindowProcessor:
    """Per-text operations on sliding windows of ``length`` bytes."""

    length: int

    def __post_init__(self) -> None:
        if self.length < 2 * _HASHED_BYTES:
            raise ValueError(f"Repeats must be at least {2 * _HASHED_BYTES} bytes long")

    def parse(self, batch: pa.RecordBatch) -> batches.Columns:
        """Hash each anchor's first two phrases and count the phrases in its core."""
        phrases, core_lengths = [], []
        for content in batch["content"].to_pylist():
            anchors, _, core_ends = self._anchors(content)
            bounds = anchors.tolist()
            phrases += [content[start:end] for start, end in zip(bounds, bounds[1:])]
            core_lengths.append(
                (core_ends - np.arange(len(anchors)))[:-_INITIAL_PREFIX_LENGTH].astype(
                    np.int32
                )
            )
        hashes = pd.util.hash_array(np.array(phrases, object), categorize=False)
        ranks = batches.hash_ngrams(hashes, range(_INITIAL_PREFIX_LENGTH)).view(
            np.int64
        )
        starts = batches.sizes_to_offsets(
            [len(lengths) + _INITIAL_PREFIX_LENGTH - 1 for lengths in core_lengths]
        )
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "rank": [
                ranks[start : start + len(lengths)]
                for start, lengths in zip(starts, core_lengths)
            ],
            "need": core_lengths,
        }

    def sides(self, batch: pa.RecordBatch) -> batches.Columns:
        """Return each repeated core's window range and the context bytes before and after it."""
        cores = batch["cores"].flatten()
        offsets = batches.sizes_to_offsets(batch["cores"].value_lengths().to_numpy())
        anchor_indices = np.split(cores.field("at").to_numpy(), offsets[1:-1])
        window_starts = []
        window_counts = []
        before = []
        after = []
        for content, indices in zip(batch["content"].to_pylist(), anchor_indices):
            anchors, first_windows, core_ends = self._anchors(content)
            starts = first_windows[indices]
            stops = np.minimum(
                first_windows[indices + 1], len(content) - self.length + 1
            )
            window_starts.append(starts)
            window_counts.append(stops - starts)
            before += _slice_bytes(content, starts, anchors[indices])
            after += _slice_bytes(
                content, anchors[core_ends[indices]], stops - 1 + self.length
            )
        columns = {
            "text": batch["text"].take(batches.segment_ids(offsets)),
            **{name: cores.field(name) for name in _CLASS_KEYS},
            "first": pa.array(np.concatenate(window_starts)),
            "windows": pa.array(np.concatenate(window_counts)),
            "before": pa.array(before, pa.binary()),
            "after": pa.array(after, pa.binary()),
        }
        # Drop anchors too close to the end of the text to be the first anchor of any window.
        return {
            name: column.filter(np.concatenate(window_counts) > 0)
            for name, column in columns.items()
        }

    def cut(self, batch: pa.RecordBatch) -> batches.Columns:
        """Remove each text's repeated windows, returning the removed spans and remaining bytes."""
        contents = batch["content"].to_pylist()
        spans = []
        remaining_bytes = []
        for content, is_duplicate, repeats in zip(
            contents, batch["is_copied"], batch["repeats"]
        ):
            if is_duplicate.as_py():
                starts, ends = [0], [len(content)]
            else:
                starts, ends = (
                    self._spans(repeats.values) if repeats.is_valid else ([], [])
                )
            spans.append(list(zip(starts, ends)))
            remaining_bytes.append(
                b"".join(content[a:b] for a, b in zip([0, *ends], [*starts, None]))
            )
        sizes = list(map(len, contents))
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": sizes,
            "spans": spans,
            "kept": remaining_bytes,
        }

    def _spans(self, repeats: pa.StructArray) -> tuple[list[int], list[int]]:
        bits = np.unpackbits(
            repeats.field("bits").to_numpy().view(np.uint8), bitorder="little"
        )
        rows, shifts = np.nonzero(bits.reshape(-1, _MAX_STRETCH))
        starts = repeats.field("first").to_numpy()[rows] + shifts
        gaps = np.flatnonzero(np.diff(starts) > self.length)
        return (
            starts[[0, *gaps + 1]].tolist(),
            (starts[[*gaps, -1]] + self.length).tolist(),
        )

    def _anchors(self, content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's position, first window start, and core-ending anchor index."""
        minimiser_width = min(1 << ((self.length // 6).bit_length() - 1), _MAX_STRETCH)
        ngrams = np.ndarray(len(content) - _HASHED_BYTES + 1, "<u8", content, strides=1)
        # Pack the hash in the high 32 bits and the position in the low 32, so ties break leftmost.
        minimisers = (ngrams * batches.HASH_MULTIPLIER) >> 32 << 32
        minimisers |= np.arange(len(ngrams), dtype=np.uint64)
        for step in range(minimiser_width.bit_length() - 1):
            minimisers = np.minimum(minimisers[: -(1 << step)], minimisers[1 << step :])
        first_windows = np.flatnonzero(
            np.concatenate([[True], minimisers[1:] != minimisers[:-1]])
        )
        anchors = (minimisers[first_windows] & 0xFFFFFFFF).astype(np.int64)
        # The first and last anchors determined by a window are at least this far apart.
        min_core_bytes = self.length - _HASHED_BYTES - 2 * (minimiser_width - 1)
        return (
            anchors,
            first_windows,
            np.minimum(
                anchors.searchsorted(anchors + min_core_bytes), len(anchors) - 1
            ),
        )


def _slice_bytes(content: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
