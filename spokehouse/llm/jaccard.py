"""Exact Jaccard similarity join on word shingles, using adaptive prefix filtering.

Each document's shingles are sorted by ascending frequency. If two documents must share ``o``
shingles to be similar, their first ``size - o + m`` shingles have at least ``m`` in common. A larger
``m`` scans longer prefixes but leaves fewer candidate pairs to verify, so each document uses the
``m`` with the lowest estimated cost, and a pair must meet the smaller of its two values.

Two lossless pruning steps run first. Documents with identical shingle sets are deduplicated. Then
the same prefix filter, applied in hash order, drops documents that share too few shingles with the
rest of the corpus, so frequencies are only counted over the remaining documents.
"""

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from spokehouse.functions import coalesce_zero
from spokehouse.llm import batches, linking
from spokehouse.llm.corpus import drop_null_ids, to_utf8_or_empty, select_texts
from spokehouse.llm.scratch import prevent_broadcast, stored

# The prefilter requires one match for every this many shingles of required overlap.
_PREFILTER_SPACING = 20
# Cost of verifying one shingle of a candidate pair, relative to reading one posting.
_VERIFY_COST = 0.25
_DOCUMENT_KEYS = ["doc_id", "version"]
_PROFILE_SCHEMA = "doc_id long, version long, n_shingles long, digest binary, screen array<long>, may_miss int"


@dataclass(frozen=True)
class JaccardConfig:
    """Near-duplicate settings: shingle sets need a Jaccard similarity of at least ``percent`` %.

    Text is split on ASCII whitespace and ASCII-lowercased. A text with fewer than ``words`` words
    yields one shingle; a text without words yields none and never matches. Shingles are compared
    by their 64-bit hashes.

    Attributes:
        max_matches: Upper bound on the required prefix matches ``m``. Only affects performance.
    """

    words: int = 5
    percent: int = 80
    max_matches: int = 8

    def __post_init__(self) -> None:
        if min(self.words, self.max_matches) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words and max_matches must be positive, and percent 1 to 100"
            )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component. Duplicate rows each
    produce an output row, and rows with the same id but different texts are handled independently.
    """
    profiles, groups = _cluster_shingle_sets(docs, similarity)
    clustered = profiles.join(groups, "digest").withColumn(
        "component_id", col("first.doc_id")
    )
    empty_docs = profiles.filter(col("n_shingles") == 0).withColumn(
        "component_id", col("doc_id")
    )
    return (
        clustered.drop("first")
        .unionByName(empty_docs)
        .select("doc_id", "n_shingles", "component_id")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return all similar pairs of distinct shingle sets as ``doc_id``, ``other_id`` and ``jaccard``.

    Each set is identified by its smallest document id. Unlike the groups, this output can be
    quadratic in size.
    """
    _, distinct_sets, shingled = _deduplicate_shingle_sets(docs, similarity)
    postings = build_prefix_postings(shingled, similarity)
    candidates = _filter_candidate_pairs(
        linking.self_join_postings(postings), postings, similarity
    )
    pairs = _verified(candidates, shingled, similarity)
    for side in ("a", "b"):
        pairs = pairs.join(
            distinct_sets.select("node", "doc_id").toDF(side, f"{side}_id"), side
        )
    id_cols = ("a_id", "b_id")
    return pairs.select(
        least(*id_cols).alias("doc_id"), greatest(*id_cols).alias("other_id"), "jaccard"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep a single row with the smallest id from each near-duplicate group, preserving all columns.

    Rows with the same id are evaluated on their own texts, and the text hash breaks ties within a
    group. Texts without words belong to no group and are kept. Repeated rows are returned once.
    """
    profiles, groups = _cluster_shingle_sets(docs, similarity)
    empty_docs = profiles.filter(col("n_shingles") == 0).select(*_DOCUMENT_KEYS)
    keep_keys = stored(groups.select("first.*").unionByName(empty_docs).distinct())
    keyed_docs = drop_null_ids(docs).select(
        struct("*").alias("doc"),
        col("doc_id").cast("long").alias("doc_id"),
        _text_version_hash(),
    )
    return (
        keyed_docs.join(prevent_broadcast(keep_keys), _DOCUMENT_KEYS, "semi")
        .dropDuplicates(_DOCUMENT_KEYS)
        .select("doc.*")
    )


def build_prefix_postings(shingled: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Build one posting per shingle in the adaptive prefix of each ``node``'s ``shingles``."""
    size, sorted_shingles, slack, matches = map(
        col, ("size", "rarest", "slack", "matches")
    )
    tokens = shingled.select("node", "size", explode("shingles").alias("key"))
    n_other_sets = (F.count("*") - 1).alias("others")
    frequencies = stored(
        tokens.groupBy("key").agg(n_other_sets).filter(col("others") > 0)
    )

    def estimate_cost(n_matches: Column) -> Column:
        posting_counts = F.slice(sorted_shingles["others"], 1, slack + n_matches)
        n_postings = aggregate(posting_counts, lit(0.0), lambda acc, count: acc + count)
        # A candidate appears in `n_matches` posting lists, so at most n_postings / n_matches exist.
        return struct(
            (n_postings + _VERIFY_COST * size * n_postings / n_matches).alias("cost"),
            n_matches.alias("m"),
        )

    # Shingles unique to one set sort first but need no posting.
    min_overlap = _ceil_fraction(size, similarity.percent, 100)
    match_options = sequence(lit(1), least(min_overlap, lit(similarity.max_matches)))
    prefix_plans = (
        tokens.join(prevent_broadcast(frequencies), "key")
        .repartition("node")
        .groupBy("node", "size")
        .agg(sort_array(collect_list(struct("others", "key"))).alias("rarest"))
        .withColumns(
            {
                "private": size - F.size(sorted_shingles),
                "slack": F.size(sorted_shingles) - min_overlap,
            }
        )
        .filter(slack >= 0)
        .withColumn("matches", array_min(transform(match_options, estimate_cost))["m"])
    )
    prefix = posexplode(F.slice(sorted_shingles["key"], 1, slack + matches)).alias(
        "at", "key"
    )
    remaining = size - col("private") - col("at")
    # The smaller set in a pair must share a larger fraction, so a shorter prefix is sufficient.
    min_overlap_if_smaller = _min_overlap(size, size, similarity)
    entry = struct(
        (-remaining / size).alias("order"),
        "node",
        size,
        matches,
        remaining.alias("remaining"),
        (remaining >= min_overlap_if_smaller).alias("leads"),
    )
    postings = prefix_plans.select("node", size, "private", matches, prefix)
    return stored(postings.select("key", entry.alias("entry")))


def _text_version_hash() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return xxhash64(to_utf8_or_empty("text")).alias("version")


def _cluster_shingle_sets(
    docs: DataFrame, similarity: JaccardConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-row profiles and the group representative (``first``) for each set's ``digest``."""
    profiles, distinct_sets, shingled = _deduplicate_shingle_sets(docs, similarity)
    postings = build_prefix_postings(shingled, similarity)
    labels = linking.components(
        postings,
        lambda matches: _filter_candidate_pairs(matches, postings, similarity),
        lambda pairs: _verified(pairs, shingled, similarity).select("a", "b"),
    )
    members = distinct_sets.join(labels, "node")
    representatives = stored(
        members.groupBy("component").agg(F.min("first").alias("least"))
    )
    labelled_sets = distinct_sets.join(
        labels.join(representatives, "component"), "node", "left"
    )
    return profiles, stored(
        labelled_sets.select("digest", coalesce("least", "first").alias("first"))
    )


def _deduplicate_shingle_sets(
    docs: DataFrame, similarity: JaccardConfig
) -> tuple[DataFrame, ...]:
    """Return per-row profiles, one node per distinct set, and shingles of sets passing the prefilter."""
    profile_fn = partial(_profile_batch, similarity=similarity)
    profiles = batches.map_batches(
        select_texts(docs, _text_version_hash()), profile_fn, _PROFILE_SCHEMA
    )
    profiles = stored(profiles.withColumn("node", monotonically_increasing_id()))
    distinct_sets = stored(
        profiles.filter(col("n_shingles") > 0)
        .groupBy("digest", "may_miss")
        .agg(F.min("node").alias("node"), F.min(struct(*_DOCUMENT_KEYS)).alias("first"))
        .withColumn("doc_id", col("first.doc_id"))
    )
    unmatched_counts = (
        profiles.join(prevent_broadcast(distinct_sets), "node", "semi")
        .select("node", explode("screen").alias("key"))
        .groupBy("key")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .filter(col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("missed"))
    )
    eligible = stored(
        distinct_sets.join(unmatched_counts, "node", "left").filter(
            coalesce_zero("missed") <= col("may_miss")
        )
    )
    eligible_keys = prevent_broadcast(eligible.select("doc_id", "node", "digest"))
    eligible_docs = select_texts(docs).join(eligible_keys, "doc_id").distinct()
    shingle_fn = partial(_shingle_batch, similarity=similarity)
    shingled = batches.map_batches(
        eligible_docs, shingle_fn, "node long, size int, shingles array<long>"
    )
    return (
        profiles.select(*_DOCUMENT_KEYS, "n_shingles", "digest"),
        distinct_sets,
        stored(shingled),
    )


def _filter_candidate_pairs(
    matches: DataFrame, postings: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    """Keep pairs that pass the positional filter and have enough prefix matches.

    A match must occur early enough for the pair to reach its minimum overlap, so the extended part
    of a prefix only prunes candidates and never adds new ones.
    """
    min_overlap = _min_overlap(col("a.size"), col("b.size"), similarity)
    viable_matches = matches.filter(least("a.remaining", "b.remaining") >= min_overlap)
    pairs = viable_matches.select(linking.node_pair()).distinct()
    # Rebalance so the aggregate is not fused with the join and Spark can split a skewed node's pairs.
    prefixes = postings.groupBy("entry.node", "entry.matches").agg(collect_list("key"))
    prefixes = prevent_broadcast(prefixes.hint("rebalance"))
    for side in ("a", "b"):
        pairs = pairs.join(
            prefixes.toDF(side, f"{side}_matches", f"{side}_prefix"), side
        )
    prefix_overlap = F.size(array_intersect("a_prefix", "b_prefix"))
    return pairs.filter(prefix_overlap >= least("a_matches", "b_matches")).select(
        "a", "b"
    )


def _verified(
    pairs: DataFrame, shingled: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(
            prevent_broadcast(shingled.toDF(side, f"{side}_size", f"{side}_shingles")),
            side,
        )
    overlap = F.size(array_intersect("a_shingles", "b_shingles"))
    sizes = col("a_size"), col("b_size")
    jaccard = (overlap / (sizes[0] + sizes[1] - overlap)).alias("jaccard")
    return pairs.filter(overlap >= _min_overlap(*sizes, similarity)).select(
        "a", "b", jaccard
    )


def _min_overlap(size: Column, other_size: Column, similarity: JaccardConfig) -> Column:
    """Return the minimum overlap for sets of these sizes to meet the similarity threshold."""
    return _ceil_fraction(
        size + other_size, similarity.percent, 100 + similarity.percent
    )


def _ceil_fraction(size: Column, numerator: int, denominator: int) -> Column:
    return ceil(size.cast("long") * numerator / denominator).cast("int")


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = batches.tokenize_whitespace(texts)
    hashes = words.hashes()
    offsets = words.offsets.tolist()
    shingle_sets = []
    ngram_hashes = batches.hash_ngrams(hashes, range(width))
    for start, end in zip(offsets, offsets[1:]):
        if end - start < width:
            shingles = batches.hash_ngrams(hashes[start:end], range(width))[:1]
        else:
            shingles = np.sort(ngram_hashes[start : end - width + 1])
            shingles = shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
        shingle_sets.append(shingles.view(np.int64))
    return shingle_sets


def _digest_shingles(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None


def _profile_batch(batch: pa.RecordBatch, similarity: JaccardConfig) -> batches.Columns:
    """Compute each text's hash-ordered prefix and how many misses the prefilter allows in it."""

    def required_overlap(sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * similarity.percent // 100)

    shingle_sets = _build_shingle_sets(batch["text"], similarity.words)
    sizes = np.array(list(map(len, shingle_sets)), np.int64)
    min_overlaps = required_overlap(sizes)
    prefix_lengths = sizes - min_overlaps + 1 + min_overlaps // _PREFILTER_SPACING
    # The smallest possible similar set has `min_overlaps` shingles and requires the fewest matches.
    min_matches = 1 + required_overlap(min_overlaps) // _PREFILTER_SPACING
    return {
        "doc_id": batch["doc_id"],
        "version": batch["version"],
        "n_shingles": sizes,
        "digest": list(map(_digest_shingles, shingle_sets)),
        "screen": [
            shingles[:length] for shingles, length in zip(shingle_sets, prefix_lengths)
        ],
        "may_miss": prefix_lengths - min_matches,
    }


def _shingle_batch(batch: pa.RecordBatch, similarity: JaccardConfig) -> batches.Columns:
    """Return the shingle sets that match ``digest``, skipping other texts with the same id."""
    shingle_sets = _build_shingle_sets(batch["text"], similarity.words)
    digests = batch["digest"].to_pylist()
    rows = [
        row
        for row, shingles in enumerate(shingle_sets)
        if _digest_shingles(shingles) == digests[row]
    ]
    return {
        "node": batch["node"].to_numpy()[rows],
        "size": [len(shingle_sets[row]) for row in rows],
        "shingles": [shingle_sets[row] for row in rows],
    }
