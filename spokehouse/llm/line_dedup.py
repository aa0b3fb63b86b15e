"""Exact and fuzzy line-level deduplication of a corpus, using only native Spark expressions.

Each line is normalised to lowercase alphanumeric words. Two lines match if their word-level edit
distance (insertions, deletions and substitutions) is within a threshold. In each connected
component of matches, the first occurrence by document id and line number is kept.

Candidate generation has no false negatives. A line is split into more blocks of words than the
edits it allows. An edit changes at most one block, so by the pigeonhole principle, one of any
``edits + 1`` blocks appears unchanged in every similar line of equal or shorter length. Each line
selects its rarest blocks and is compared with the lines that contain one of them. A line is called
a leader of the blocks it selects.

To find the lines that contain a block, every word n-gram is packed into a long with its line id.
These are shuffled as one array per hash bucket and sorted, so the many unique n-grams are never
materialised as rows. Blocks that occur in the same set of lines are then merged, which can collapse
all the blocks of two near-duplicates into one.

Boilerplate and common passages occur in many dissimilar lines. Two more lossless filters prune
those candidates. Signature filter: an edit removes at most one word, so the number of words missing
from the other line cannot exceed the allowed edits, which is checked with a bitset of each line's
words. Prefix filter: under any fixed word order, similar lines share one of their first
``edits + 1`` words, which is used to split large candidate groups (the ``crowd`` column).

Chance block matches grow with the corpus. The block search therefore runs in shards, with the shard
count derived from each step's row count, to keep shuffle size proportional to the word count.
"""

import json
import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_remove,
    array_repeat,
    array_size,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    decode,
    desc,
    exists,
    explode,
    first,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from spokehouse.functions import coalesce_zero
from spokehouse.llm import linking
from spokehouse.llm.corpus import drop_null_ids, to_utf8_or_empty, select_texts
from spokehouse.llm.scratch import (
    configured,
    prevent_broadcast,
    iter_shards,
    short_lived,
    stored,
)
from spokehouse.operators.frames import union_all, top_k_per_group

_DOCUMENT_KEYS = ["doc_id", "version"]
_CONTENT_KEYS = ["sequence", "checksum"]
# Unrelated lines rarely share this many consecutive words, so wider blocks would gain little.
_MAX_BLOCK_WIDTH = 4
# At or above this word count, block width no longer depends on line length.
_FIXED_WIDTH_MIN_LENGTH = 100 * _MAX_BLOCK_WIDTH
# Exact deduplication runs before the word count is known, so its shard count is fixed.
_EXACT_DEDUP_SHARDS = 4
# The low bits of a line id store its length, capped at this value. A small cap is enough because
# short lines are the ones that select common blocks.
_LENGTH_TAG_MASK = 0b111111
# Shuffle budget per shard in later steps: bytes per corpus word, and the minimum in bytes.
_ROOM_PER_WORD, _LEAST_ROOM = 2.5, 32 << 20
# Approximate shuffle bytes for a word in a line, a packed n-gram, a line id listed for a block,
# and a block index row with its bitset.
_WORD_BYTES = 5
_RUN_BYTES = 8
_HIT_BYTES = 20
_HOLDER_BYTES = 150
# Target number of n-grams per bucket (sorted as one array) and per shuffle partition.
_BUCKET_RUNS, _PARTITION_RUNS = 1 << 16, 1 << 21
# Spark falls back to sort-based aggregation when a task has more groups than this setting allows.
_AGG_FALLBACK_THRESHOLD_CONF = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)
# Skew detection for n-grams that would overflow a bucket: the line sampling rate (1 in N), the
# minimum count in the sample, and the maximum number of hot keys to broadcast. Hot keys are
# processed row by row instead, which finds the same matches.
_SAMPLED_ONE_IN = 1_024
_FREQUENT = 32
_MOST_FREQUENT = 1 << 16
# Most near-duplicates are within this distance, which is far cheaper to check than the full limit.
_SMALL_EDIT_LIMIT = 16
# The long columns of a line's word bitset. They distinguish unrelated lines of about 200 words.
_BITSET_COLUMNS = [f"bits{n}" for n in range(4)]
# Signature pruning costs O(lines * leaders) per block. Blocks with more leaders than this skip it.
_MOST_SIFTED = 1_024
# Candidate groups with more lines than this are split by their rarest words.
_CROWD = 32
# Lines sampled per candidate group to determine its word order. Any order gives the same result.
_ORDERING_LINES = 128


@dataclass(frozen=True)
class FuzzyMatchConfig:
    """Similarity threshold for treating two lines as duplicates.

    Attributes:
        percent: Minimum edit similarity: the percentage of the longer line's words left unedited.
    """

    percent: int = 80

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be 1 to 100")

    def edits(self, max_length: Column) -> Column:
        """Return the maximum edit distance allowed, given the length of the longer line."""
        return floor(max_length.cast("long") * (100 - self.percent) / 100).cast("int")


def dedup_lines(
    docs: DataFrame, fuzziness: FuzzyMatchConfig = FuzzyMatchConfig()
) -> DataFrame:
    """Remove duplicate lines, returning a ``doc`` struct, ``n_lines`` and ``n_removed`` per row.

    Text is split on line feeds, and retained lines keep their order and original text. Lines with
    no words are always kept, so null and empty texts are returned unchanged. Rows with the same id
    and text count as one document and get the same result. Other columns pass through in ``doc``.
    """
    with short_lived() as store:
        duplicates = find_duplicate_lines(docs, fuzziness, store)
        removals = stored(
            duplicates.groupBy(*_DOCUMENT_KEYS).agg(collect_list("line").alias("cut"))
        )
    text = to_utf8_or_empty("doc.text")
    lines = col("lines")
    removed_indices = col("cut")
    joined = (
        drop_null_ids(docs)
        .select(struct("*").alias("doc"))
        .withColumns({"doc_id": col("doc.doc_id").cast("long"), "version": crc32(text)})
        .join(prevent_broadcast(removals), _DOCUMENT_KEYS, "left")
        .withColumn("lines", _evaluate_once(split(text, "\n")))
    )
    retained_indices = array_except(
        sequence(lit(0), F.size(lines) - 1), removed_indices
    )
    retained_text = array_join(transform(retained_indices, lambda i: lines[i]), "\n")
    cleaned = when(removed_indices.isNull(), col("doc.text")).otherwise(retained_text)
    return joined.select(
        col("doc").withField("text", cleaned).alias("doc"),
        F.size(lines).cast("long").alias("n_lines"),
        coalesce(array_size(removed_indices), lit(0)).cast("long").alias("n_removed"),
    )


def find_duplicate_lines(
    docs: DataFrame,
    fuzziness: FuzzyMatchConfig = FuzzyMatchConfig(),
    keep: linking.Step = stored,
) -> DataFrame:
    """Return the lines to remove: ``doc_id``, ``version`` (text checksum) and 0-based ``line``.

    ``keep`` materialises the tables the result depends on. All others are released on return.
    """
    split_docs = select_texts(docs).select(
        "doc_id", crc32("text").alias("version"), split("text", "\n").alias("lines")
    )
    location = struct(*_DOCUMENT_KEYS, "line")
    # Word arrays dominate storage, so each table keeps them only while they are needed.
    with short_lived() as store_for_linking:
        with short_lived() as store_for_encoding:
            with short_lived() as store_for_pruning:
                shards = iter_shards(
                    _hash_lines(split_docs), col("checksum"), _EXACT_DEDUP_SHARDS
                )
                lines, occurrences = [], []
                for shard_index, shard in enumerate(shards):
                    lines.append(
                        store_for_pruning(
                            _deduplicate_shard(shard, location, shard_index)
                        )
                    )
                    occurrences.append(keep(shard.drop("words")))
                lines_with_ids, id_bits = _assign_compact_ids(union_all(lines))
                n_words = _count_words(lines_with_ids)
                block_index, candidates = _find_candidate_blocks(
                    lines_with_ids, id_bits, n_words, fuzziness, store_for_encoding
                )
                distinct_lines = store_for_linking(
                    union_all(lines).select(*_CONTENT_KEYS, "node", "copies")
                )
            postings = _build_postings(
                block_index, candidates, n_words, fuzziness, store_for_linking
            )
            encoded_lines = store_for_linking(_spellings(candidates))
        labels = linking.components(
            postings,
            partial(_filter_candidate_pairs, fuzziness=fuzziness),
            partial(_similar, spelt=encoded_lines, fuzziness=fuzziness),
            store_for_linking,
        )
        first_occurrences = keep(
            distinct_lines.join(prevent_broadcast(labels), "node", "left")
            .filter((col("copies") > 1) | (col("component") != col("node")))
            .select(*_CONTENT_KEYS, coalesce("component", "node").alias("first"))
        )
    duplicates = (
        union_all(occurrences)
        .join(prevent_broadcast(first_occurrences), _CONTENT_KEYS)
        .filter(location != col("first"))
    )
    return duplicates.select(*_DOCUMENT_KEYS, "line")


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimiser cannot inline it at each use."""
    return explode(array(expr))


def _hash_lines(split_docs: DataFrame) -> DataFrame:
    """Compute two hashes of each line's word sequence and one per word, skipping wordless lines."""
    words = array_remove(split(lower("content"), r"(?U)\P{Alnum}"), "")
    return (
        split_docs.select(
            *_DOCUMENT_KEYS, posexplode_outer("lines").alias("line", "content")
        )
        .select(*_DOCUMENT_KEYS, "line", _evaluate_once(words).alias("words"))
        .filter(F.size("words") > 0)
        .select(
            *_DOCUMENT_KEYS,
            "line",
            xxhash64("words").alias("sequence"),
            F.hash("words").alias("checksum"),
            transform("words", lambda word: F.hash(word)).alias("words"),
        )
    )


def _deduplicate_shard(
    shard: DataFrame, location: Column, shard_index: int
) -> DataFrame:
    """Return the distinct lines of a shard, with ids that are unique across shards."""
    line_id = _EXACT_DEDUP_SHARDS * monotonically_increasing_id() + shard_index
    # A line's node is its first location, so a component's minimum node is the one to keep.
    return (
        shard.groupBy(*_CONTENT_KEYS)
        .agg(
            F.min(location).alias("node"),
            F.count("*").alias("copies"),
            first("words").alias("words"),
        )
        .withColumns({"id": line_id, "length": F.size("words")})
    )


def _assign_compact_ids(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the lines with compact ids (length tag in the low bits), and the id width in bits."""
    # monotonically_increasing_id reserves 33 bits for the row number within each partition.
    stride = lit(_EXACT_DEDUP_SHARDS << 33)
    partition = call_function("div", col("id"), stride)
    row = col("id") % stride
    n_partitions, max_rows = lines.agg(
        coalesce_zero(F.max(partition)) + 1, coalesce_zero(F.max(row)) + 1
    ).first()
    line_id = (partition * max_rows + row) * (_LENGTH_TAG_MASK + 1) + least(
        "length", lit(_LENGTH_TAG_MASK)
    )
    return (
        lines.withColumn("id", line_id),
        (n_partitions * max_rows * (_LENGTH_TAG_MASK + 1)).bit_length(),
    )


def _extract_length_tag(line_id: Column) -> Column:
    return line_id.bitwiseAND(_LENGTH_TAG_MASK)


def _block_widths(fuzziness: FuzzyMatchConfig) -> tuple[Column, Column]:
    """Return a line's block width and the widths of all lines that may probe it, by ``length``.

    A line that is too short to allow any edits has no blocks.
    """

    def block_width(length: int) -> int | None:
        max_edits = length * (100 - fuzziness.percent) // 100
        return min(length // (max_edits + 1), _MAX_BLOCK_WIDTH) if max_edits else None

    def probe_widths(length: int) -> list[int]:
        max_length = length * 100 // fuzziness.percent
        return sorted(
            {block_width(other) for other in range(length, max_length + 1)} - {None}
        )

    def lookup_by_length(values: list, element_type: str) -> Column:
        max_index = max(
            (n + 1 for n, value in enumerate(values) if value != values[-1]), default=0
        )
        table = from_json(
            lit(json.dumps(values[: max_index + 1])), f"array<{element_type}>"
        )
        return table[least("length", lit(max_index))]

    lengths = range(_FIXED_WIDTH_MIN_LENGTH + 1)
    block_table = list(map(block_width, lengths))
    probe_table = list(map(probe_widths, lengths))
    return lookup_by_length(block_table, "int"), lookup_by_length(
        probe_table, "array<int>"
    )


def _length_bounds(fuzziness: FuzzyMatchConfig) -> list[Column]:
    """Return aggregates for the ``shortest`` and ``longest`` candidate length of a group."""
    length = col("length")
    shortest = F.min(length - fuzziness.edits(length))
    return [shortest.alias("shortest"), F.max(length).alias("longest")]


def _is_within_length_bounds() -> Column:
    return col("length").between(col("shortest"), col("longest"))


def _may_be_within_length_bounds(line_id: Column) -> Column:
    """Check the length bounds using only the id's length tag. False positives are possible."""
    return _extract_length_tag(line_id).between(
        least("shortest", lit(_LENGTH_TAG_MASK)), col("longest")
    )


def _count_words(lines: DataFrame) -> int:
    return lines.agg(coalesce_zero(F.sum("length"))).first()[0]


def _shares(hash_col: Column, size: int, n_words: int) -> list[Column]:
    """Return shard filters that split ``size`` bytes to fit the corpus's shuffle budget."""
    n_shards = max(math.ceil(size / max(_ROOM_PER_WORD * n_words, _LEAST_ROOM)), 1)
    return [pmod(hash_col, lit(n_shards)) == shard for shard in range(n_shards)]


def _extract_ngrams(lines: DataFrame) -> DataFrame:
    """Return ``key``, first ``word``, line ``id`` and ``is_block`` per n-gram of a probe width."""
    words, length, width, pos = map(col, ("words", "length", "width", "at"))
    key = xxhash64(*(when(width > n, words[pos + n]) for n in range(_MAX_BLOCK_WIDTH)))
    is_block = width.eqNullSafe(col("own_width")) & (pos % width == 0)
    return (
        lines.withColumn("width", explode("sought_widths"))
        .withColumn("at", explode(sequence(lit(0), length - width, lit(1))))
        .select(
            key.alias("key"), words[pos].alias("word"), "id", is_block.alias("is_block")
        )
    )


def _find_shared_blocks(
    lines: DataFrame,
    id_bits: int,
    n_words: int,
    fuzziness: FuzzyMatchConfig,
    keep: linking.Step,
) -> DataFrame:
    """Return repeated blocks as ``key``, ``owners``, ``holders`` and ``count``.

    ``owners`` lists the ids of lines that have the n-gram as a block, once per occurrence.
    ``holders`` lists those that contain it at any offset. Frequent blocks get a row per occurrence.
    """
    hot_keys = keep(_find_frequent_ngrams(lines))
    ngrams = _extract_ngrams(lines)
    parts = []
    if not hot_keys.isEmpty():
        owners = array_repeat("id", col("is_block").cast("int")).alias("owners")
        hot_ngrams = ngrams.join(broadcast(hot_keys), "key")
        parts.append(
            keep(
                hot_ngrams.select("key", owners, array("id").alias("holders"), "count")
            )
        )
        ngrams = ngrams.join(broadcast(hot_keys), "key", "anti")

    spark = lines.sparkSession
    shard_filters = _shares(col("word"), n_words * _RUN_BYTES, n_words)
    n_buckets = n_words // len(shard_filters) // _BUCKET_RUNS + 1
    min_conf = {
        _AGG_FALLBACK_THRESHOLD_CONF: n_buckets + 1,
        "spark.sql.shuffle.partitions": n_buckets * _BUCKET_RUNS // _PARTITION_RUNS,
    }
    with configured(
        spark, {name: max(n, int(spark.conf.get(name))) for name, n in min_conf.items()}
    ):
        for shard_filter in shard_filters:
            ngram_groups = _group_duplicate_ngrams(
                ngrams.filter(shard_filter), id_bits, n_buckets
            )
            parts.append(keep(_unpack_shared_blocks(ngram_groups, id_bits, fuzziness)))
    return union_all(parts)


def _find_frequent_ngrams(lines: DataFrame) -> DataFrame:
    """Return the ``key`` and estimated ``count`` of n-grams that would overflow a bucket."""
    # Repetition within a single line says nothing about frequency in the rest of the corpus.
    is_frequent = (F.count("*") >= _FREQUENT) & (F.min("id") != F.max("id"))
    return (
        _extract_ngrams(lines.filter(col("sequence") % _SAMPLED_ONE_IN == 0))
        .groupBy("key")
        .agg(when(is_frequent, F.count("*") * _SAMPLED_ONE_IN).alias("count"))
        .filter(isnotnull("count"))
        .orderBy(desc("count"), "key")
        .limit(_MOST_FREQUENT)
    )


def _group_duplicate_ngrams(
    ngrams: DataFrame, id_bits: int, n_buckets: int
) -> DataFrame:
    """Collect the packed n-grams of each repeated key into an array ``equal``, sorted by line id.

    A packed n-gram holds the high bits of its key, its line id and an ``is_block`` bit. A collision
    on those high bits within a bucket only adds an extra candidate.
    """
    packed = col("packed")
    boundaries = col("ends")

    def is_boundary(pos: Column) -> Column:
        prev_key, key, next_key = (
            shiftright(get(packed, n), id_bits + 1) for n in (pos - 1, pos, pos + 1)
        )
        return key.eqNullSafe(prev_key) != key.eqNullSafe(next_key)

    def slice_group(n: Column) -> Column:
        return F.slice(packed, boundaries[n] + 1, boundaries[n + 1] - boundaries[n] + 1)

    high_bits = col("key").bitwiseAND(-1 << (id_bits + 1))
    packed_ngram = high_bits + 2 * col("id") + col("is_block").cast("long")
    # Each group of two or more equal keys has a start and an end, so boundaries come in pairs.
    boundary_indices = F.filter(sequence(lit(0), F.size(packed) - 1), is_boundary)
    groups = transform(sequence(lit(0), F.size(boundaries) - 2, lit(2)), slice_group)
    return (
        ngrams.groupBy(pmod("key", lit(n_buckets)))
        .agg(sort_array(collect_list(packed_ngram)).alias("packed"))
        .select(packed, _evaluate_once(boundary_indices).alias("ends"))
        .select(explode(when(F.size(boundaries) > 0, groups)).alias("equal"))
    )


def _unpack_shared_blocks(
    ngram_groups: DataFrame, id_bits: int, fuzziness: FuzzyMatchConfig
) -> DataFrame:
    """Unpack n-gram groups into blocks shared by multiple lines within the length bounds.

    Blocks that occur in the same set of lines get the same key.
    """

    def unpack_line_id(ngram: Column) -> Column:
        return shiftright(ngram, 1).bitwiseAND((1 << id_bits) - 1)

    def is_block(ngram: Column) -> Column:
        return ngram.bitwiseAND(1) == 1

    lengths = transform("owners", _extract_length_tag)
    shortest = array_min(lengths) - fuzziness.edits(array_min(lengths))
    line_ids = array_distinct(
        F.filter(transform("equal", unpack_line_id), _may_be_within_length_bounds)
    )
    count = F.size("holders").cast("long").alias("count")
    return (
        ngram_groups.filter(exists("equal", is_block))
        .withColumn(
            "owners",
            _evaluate_once(transform(F.filter("equal", is_block), unpack_line_id)),
        )
        .withColumns({"shortest": shortest, "longest": array_max(lengths)})
        .select("owners", _evaluate_once(line_ids).alias("holders"))
        .filter(F.size("holders") > 1)
        .select(xxhash64("holders").alias("key"), "owners", "holders", count)
    )


def _select_rarest_blocks(
    lines: DataFrame, blocks: DataFrame, fuzziness: FuzzyMatchConfig
) -> DataFrame:
    """Select each line's ``edits + 1`` rarest blocks, keeping those that also occur elsewhere."""
    shared = (
        blocks.select(explode("owners").alias("id"), "count", "key")
        .repartition("id")
        .groupBy("id")
        .agg(sort_array(collect_list(struct("count", "key"))).alias("rarest"))
    )
    n_unshared = floor(col("length") / col("own_width")).cast("int") - F.size("rarest")
    n_needed = greatest(fuzziness.edits(col("length")) + 1 - n_unshared, lit(0))
    return shared.join(prevent_broadcast(lines), "id").select(
        explode(array_distinct(F.slice("rarest.key", 1, n_needed))).alias("key"),
        "id",
        "length",
    )


def _build_postings(
    block_index: DataFrame,
    candidates: DataFrame,
    n_words: int,
    fuzziness: FuzzyMatchConfig,
    keep: linking.Step,
) -> DataFrame:
    """Build postings in which any two similar lines share a key, with the longer one as a leader.

    The line with the most exact duplicates is the centre. For a large candidate group, ``rank`` is
    the number of words that precede the key in the line's rarity order.
    """
    order = (-col("copies")).alias("order")
    entry = struct(order, "node", "length", "leads", "rank", *_BITSET_COLUMNS)
    with short_lived() as store:
        # Blocks from one passage occur in mostly the same lines, so they merge into one group.
        sizes = block_index.groupBy("key").agg(
            F.count("*").alias("size"), F.min("id").alias("crowd")
        )
        large_groups = store(sizes.filter(col("size") > _CROWD))
        block_index = block_index.join(prevent_broadcast(large_groups), "key", "left")
        parts = [
            block_index.filter(isnull("crowd")).select(
                "key", "id", "leads", lit(0).alias("rank")
            )
        ]
        members = store(
            block_index.filter(isnotnull("crowd"))
            .groupBy("id", "crowd")
            .agg(F.max("leads").alias("leads"))
            .join(prevent_broadcast(candidates.select("id", "length")), "id")
        )
        # A group's words are shuffled twice: to join its members and to compute its word order.
        for shard_filter in _shares(
            xxhash64("crowd"), 2 * _WORD_BYTES * _count_words(members), n_words
        ):
            with short_lived() as store_for_shard:
                keys = _select_rarest_words(
                    members.filter(shard_filter), candidates, fuzziness, store_for_shard
                )
                parts.append(store(_filter_pairable_keys(store_for_shard(keys))))
        return keep(
            union_all(parts)
            .join(prevent_broadcast(candidates), "id")
            .select("key", entry.alias("entry"))
        )


def _find_candidate_blocks(
    distinct_lines: DataFrame,
    id_bits: int,
    n_words: int,
    fuzziness: FuzzyMatchConfig,
    keep: linking.Step,
) -> tuple[DataFrame, DataFrame]:
    """Return the rarest blocks with their candidate line ids, and those lines with bitsets."""
    block_width, probe_widths = _block_widths(fuzziness)
    lines = distinct_lines.withColumns(
        {"own_width": block_width, "sought_widths": probe_widths}
    )
    parts = []
    with short_lived() as store:
        block_index = _build_block_index(lines, id_bits, n_words, fuzziness, store)
        signatures = store(_build_line_signatures(distinct_lines))
        for shard_filter in _shares(
            col("key"), block_index.count() * _HOLDER_BYTES, n_words
        ):
            with short_lived() as store_for_pruning:
                with_signatures = block_index.filter(shard_filter).join(
                    prevent_broadcast(signatures), "id"
                )
                within_bounds = with_signatures.filter(_is_within_length_bounds()).drop(
                    "shortest", "longest"
                )
                parts.append(
                    keep(
                        _prune_by_signature(store_for_pruning(within_bounds), fuzziness)
                    )
                )
        candidate_signatures = store(
            signatures.join(
                prevent_broadcast(union_all(parts).select("id").distinct()),
                "id",
                "semi",
            )
        )
        candidates = [
            keep(
                distinct_lines.filter(shard_filter).join(
                    prevent_broadcast(
                        candidate_signatures.filter(shard_filter).drop("length")
                    ),
                    "id",
                )
            )
            for shard_filter in _shares(xxhash64("id"), n_words * _WORD_BYTES, n_words)
        ]
    return union_all(parts), union_all(candidates)


def _build_block_index(
    lines: DataFrame,
    id_bits: int,
    n_words: int,
    fuzziness: FuzzyMatchConfig,
    keep: linking.Step,
) -> DataFrame:
    """Build an inverted index from each line's rarest blocks to the lines that contain them."""
    with short_lived() as store:
        blocks = _find_shared_blocks(lines, id_bits, n_words, fuzziness, store)
        n_hits = blocks.agg(coalesce_zero(F.sum(F.size("holders")))).first()[0]
        rarest_blocks = store(_select_rarest_blocks(lines, blocks, fuzziness))
        return union_all(
            keep(
                _collect_block_line_ids(
                    rarest_blocks.filter(shard_filter),
                    blocks.filter(shard_filter),
                    fuzziness,
                )
            )
            for shard_filter in _shares(col("key"), n_hits * _HIT_BYTES, n_words)
        )


def _build_line_signatures(distinct_lines: DataFrame) -> DataFrame:
    """Return each line's ``id``, ``length`` and word bitset."""
    bit = call_function("shiftleft", lit(1).cast("long"), pmod("word", lit(64)))
    column_index = pmod(shiftright("word", 6), lit(len(_BITSET_COLUMNS)))
    bits = [
        bit_or(coalesce_zero(when(column_index == n, bit))).alias(name)
        for n, name in enumerate(_BITSET_COLUMNS)
    ]
    return (
        distinct_lines.withColumn("word", explode("words"))
        .groupBy("id", "length")
        .agg(*bits)
    )


def _collect_block_line_ids(
    rarest_blocks: DataFrame, blocks: DataFrame, fuzziness: FuzzyMatchConfig
) -> DataFrame:
    """Return the line ids of each selected block, with its ``leaders`` count and length bounds."""
    block_stats = rarest_blocks.groupBy("key").agg(
        F.count("*").alias("leaders"), *_length_bounds(fuzziness)
    )
    block_lines = blocks.select("key", "holders").distinct()
    # Spark splits a skewed join partition only if no aggregate is fused with the join.
    matched = block_lines.join(prevent_broadcast(block_stats.hint("rebalance")), "key")
    leaders = rarest_blocks.select("key", "id", lit(True).alias("leads"))
    return (
        matched.select(
            *block_stats.columns,
            explode("holders").alias("id"),
            lit(False).alias("leads"),
        )
        .unionByName(leaders, allowMissingColumns=True)
        .groupBy("key", "id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("leads", "leaders", "shortest", "longest")
            )
        )
    )


def _prune_by_signature(
    block_index: DataFrame, fuzziness: FuzzyMatchConfig
) -> DataFrame:
    """Drop lines whose signature matches no other in their block, without materialising pairs."""
    is_prunable = col("leaders") <= _MOST_SIFTED
    line = struct("id", "length", "leads", lit(0).alias("rank"), *_BITSET_COLUMNS)
    leaders = block_index.filter(is_prunable & col("leads")).select(
        "key", line.alias("a")
    )
    candidates = block_index.filter(is_prunable).select(
        col("key").alias("held"), line.alias("b")
    )
    join_condition = (
        (col("key") == col("held"))
        & (col("a.length") >= col("b.length"))
        & (col("a.id") != col("b.id"))
        & _may_be_similar(fuzziness)
    )
    longer = leaders.join(prevent_broadcast(candidates), join_condition, "semi")
    shorter = candidates.join(prevent_broadcast(leaders), join_condition, "semi")
    return (
        block_index.filter(~is_prunable)
        .select("key", "id", "leads")
        .union(longer.select("key", "a.id", "a.leads"))
        .union(shorter.select("held", "b.id", "b.leads"))
        .distinct()
    )


def _select_rarest_words(
    members: DataFrame,
    candidates: DataFrame,
    fuzziness: FuzzyMatchConfig,
    store: linking.Step,
) -> DataFrame:
    """Return ``key`` and ``rank`` for each line's ``edits + 1`` rarest words within its group."""
    members = store(
        members.join(prevent_broadcast(candidates.select("id", "words")), "id")
    )
    sample = top_k_per_group(members, ["crowd"], [xxhash64("words")], _ORDERING_LINES)
    token_orders = store(
        _with_tokens(sample)
        .select("crowd", explode("tokens").alias("token"))
        .groupBy("crowd", "token")
        .count()
        .filter(col("count") > 1)
        .groupBy("crowd")
        .agg(
            sort_array(collect_list(struct("count", "token")))["token"].alias("common")
        )
    )
    common = coalesce("common", array().cast("array<long>"))
    ranked = concat(array_except("tokens", common), array_intersect(common, "tokens"))
    rarest = F.slice(ranked, 1, fuzziness.edits(F.size("tokens")) + 1)
    # With a non-outer explode, Spark would compute the keys twice to check they are non-empty.
    keys = posexplode_outer(transform(rarest, lambda token: xxhash64("crowd", token)))
    ordered = _with_tokens(
        members.join(prevent_broadcast(token_orders), "crowd", "left")
    )
    return ordered.select("id", "leads", keys.alias("rank", "key"))


def _filter_pairable_keys(keys: DataFrame) -> DataFrame:
    """Keep rows whose key can produce a pair. Most rare words occur in only one line."""
    can_pair = (F.count("*") > 1) & F.max("leads")
    pairable_keys = (
        keys.groupBy("key").agg(can_pair.alias("can_pair")).filter("can_pair")
    )
    return keys.join(prevent_broadcast(pairable_keys.hint("rebalance")), "key", "semi")


def _with_tokens(lines: DataFrame) -> DataFrame:
    """Add a sorted ``tokens`` array: each word hash with its occurrence number in the line."""
    words, starts = col("sorted"), col("starts")

    def is_run_start(pos: Column) -> Column:
        return ~words[pos].eqNullSafe(get(words, pos - 1))

    def number_occurrences(pos: Column, run_index: Column) -> Column:
        base = shiftleft(words[pos].cast("long"), 32)
        return sequence(
            base + 1, base + coalesce(get(starts, run_index + 1), F.size(words)) - pos
        )

    return (
        lines.withColumn("sorted", _evaluate_once(sort_array("words")))
        .withColumn(
            "starts",
            _evaluate_once(F.filter(sequence(lit(0), F.size(words) - 1), is_run_start)),
        )
        .withColumn(
            "tokens", _evaluate_once(flatten(transform(starts, number_occurrences)))
        )
    )


def _spellings(lines: DataFrame) -> DataFrame:
    """Encode each word as one character, so that ``levenshtein`` gives word-level distance."""

    def to_code_point_hex(word: Column) -> Column:
        return lpad(F.hex(pmod(word, lit(0x100000)) + 0x10000), 8, "0")

    hex_string = array_join(transform("words", to_code_point_hex), "")
    return lines.select("node", decode(unhex(hex_string), "UTF-32").alias("spelling"))


def _may_be_similar(fuzziness: FuzzyMatchConfig) -> Column:
    """Check whether ``a`` and ``b`` can share enough words, based on their ranks and bitsets."""
    max_length = greatest("a.length", "b.length")
    min_overlap = max_length - fuzziness.edits(max_length)

    def count_unmatched_bits(left: Column, right: Column) -> Column:
        return sum(
            bit_count(left[n].bitwiseAND(bitwise_not(right[n])))
            for n in _BITSET_COLUMNS
        )

    a, b = col("a"), col("b")
    return (
        (least(a["length"] - a["rank"], b["length"] - b["rank"]) >= min_overlap)
        & (a["length"] - count_unmatched_bits(a, b) >= min_overlap)
        & (b["length"] - count_unmatched_bits(b, a) >= min_overlap)
    )


def _filter_candidate_pairs(
    matches: DataFrame, fuzziness: FuzzyMatchConfig
) -> DataFrame:
    return (
        matches.filter(_may_be_similar(fuzziness))
        .select(linking.node_pair())
        .distinct()
    )


def _similar(
    pairs: DataFrame, spelt: DataFrame, fuzziness: FuzzyMatchConfig
) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(spelt.toDF(side, f"{side}_words"), side)
    max_edits = fuzziness.edits(greatest(F.length("a_words"), F.length("b_words")))

    def is_within_distance(threshold: Column) -> Column:
        return (
            call_function("levenshtein", col("a_words"), col("b_words"), threshold) >= 0
        )

    is_similar = is_within_distance(
        least(max_edits, lit(_SMALL_EDIT_LIMIT))
    ) | is_within_distance(max_edits)
    return pairs.filter(is_similar).select("a", "b")
