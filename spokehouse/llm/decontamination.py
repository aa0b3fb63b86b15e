"""Benchmark passages in a corpus, found by spaced seeds even where words were replaced.

A seed is the hash of the words under a mask, which ignores some positions. The masks are chosen so
that, wherever the substitutions fall in a window, one of them fits between. Seeds of the corpus
are joined with those of the benchmark, and the words around each hit are compared.

A bit set of the benchmark's seeds keeps nearly all other seeds out of the join. It is bounded in
size and never rejects a true hit.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    col,
    count_distinct,
    explode,
    expr,
    least,
    length,
    lit,
    reverse,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    zip_with,
)

from spokehouse.functions import coalesce_zero
from spokehouse.llm import batches
from spokehouse.llm.corpus import to_utf8_or_empty, select_texts
from spokehouse.llm.scratch import stored
from spokehouse.operators.lookup import broadcast_if_small

_SEED_SCHEMA = "id long, n_words int, position int, seed long, context array<long>"
# The bit set has about a thousand bits per seed, and 2 ** 28 bits (32 MiB) at most.
_SPARE_BITS, _MAX_BITS = 10, 28


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is ``window`` aligned words of which at most ``substitutions`` differ.

    Words are runs of letters and digits, compared in lower case. An item with fewer words than
    must agree counts if it appears whole; one that is shorter than every mask is no evidence.

    Attributes:
        masks: 1 marks a position that is hashed and 0 one that is ignored.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11010111", "11110011")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "A window has at most 32 words, and more words than substitutions"
            )
        placements = [
            {shift + place for place in places}
            for places in self.places
            for shift in range(self.window - places[-1])
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(f"The masks miss substitutions at positions {changed}")

    @property
    def places(self) -> list[list[int]]:
        """The hashed positions of each mask."""
        return [
            [at for at, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Every alignment of a document with a benchmark item (``item_id``, ``text``) that overlaps.

    Returns ``doc_id``, ``item_id``, the 0-based ``first_word`` and ``last_word`` of the document
    that agree with the item, and ``shift``, by which its word numbers exceed the item's.
    """
    items = benchmark.select(
        col("item_id").cast("long"), to_utf8_or_empty("text").alias("text")
    )
    wanted = stored(
        batches.map_batches(
            items, lambda batch: _extract_seeds(batch, rule), _SEED_SCHEMA
        )
    )
    screen = docs.sparkSession.sparkContext.broadcast(_build_seed_bitmap(wanted))
    found = batches.map_batches(
        select_texts(docs),
        lambda b: _extract_seeds(b, rule, screen.value),
        _SEED_SCHEMA,
    )

    agreement = col("agreement")
    hits = found.alias("doc").join(wanted.alias("item"), "seed")
    hits = hits.select(
        col("doc.id").alias("doc_id"),
        col("item.id").alias("item_id"),
        (col("doc.position") - col("item.position")).alias("shift"),
        (col("doc.position") - rule.window).alias("before"),
        least("item.n_words", lit(rule.window - rule.substitutions)).alias("needed"),
        # As a generator, the comparison is evaluated once instead of once per use.
        explode(array(_context_match_mask("doc.context", "item.context"))).alias(
            "agreement"
        ),
    )
    windows = [
        agreement.bitwiseAND(((1 << rule.window) - 1) << at)
        for at in range(rule.window)
    ]
    passed = [
        when(bit_count(bits) >= col("needed"), bits).otherwise(0) for bits in windows
    ]
    verified = hits.withColumn("agreement", reduce(Column.bitwiseOR, passed)).filter(
        agreement > 0
    )
    lowest, highest = (
        length(F.bin(bits)) for bits in (agreement.bitwiseAND(-agreement), agreement)
    )
    return verified.groupBy("doc_id", "item_id", "shift").agg(
        F.min(col("before") + lowest).alias("first_word"),
        F.max(col("before") + highest).alias("last_word"),
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Each document with ``contaminated``, ``n_items`` and its longest ``overlap_words``.

    Texts without words are clean, as is everything if the benchmark is empty. Items without an id
    count as one item, and repeated ones once. Rows that share a ``doc_id`` share their findings.
    """
    words = (col("last_word") - col("first_word") + 1).cast("long")
    findings = (
        find_overlaps(docs, benchmark, rule)
        .groupBy("doc_id")
        .agg(
            count_distinct(struct("item_id")).alias("items"),
            F.max(words).alias("words"),
        )
    )
    return (
        select_texts(docs)
        .join(findings, "doc_id", "left")
        .select(
            "doc_id",
            col("items").isNotNull().alias("contaminated"),
            coalesce_zero("items").alias("n_items"),
            coalesce_zero("words").alias("overlap_words"),
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """The rows, with all their columns, that ``contamination`` finds clean."""
    tainted = broadcast_if_small(
        find_overlaps(docs, benchmark, rule).select("doc_id").distinct()
    )
    return docs.filter(docs.doc_id.isNotNull()).join(
        tainted, docs.doc_id == tainted.doc_id, "anti"
    )


def _extract_seeds(
    batch: pa.RecordBatch, rule: OverlapRule, screen: np.ndarray | None = None
) -> batches.Columns:
    """The seeds that pass the screen, each with the words of every window that holds its start."""
    words = batches.tokenize_alphanumeric(batch["text"])
    hashes, offsets = words.hashes(), words.offsets
    found = []
    for places in rule.places:
        seeds = batches.hash_ngrams(hashes, places)
        at = (
            np.arange(len(seeds))
            if screen is None
            else _probe_seed_bitmap(seeds, screen)
        )
        row = np.searchsorted(offsets, at, "right") - 1
        inside = at + places[-1] < offsets[row + 1]
        found.append((at[inside], row[inside], seeds[at[inside]]))
    at, row, seeds = map(np.concatenate, zip(*found))

    around = at[:, None] + np.arange(1 - rule.window, rule.window)
    outside = (around < offsets[row, None]) | (around >= offsets[row + 1, None])
    context = pa.array(
        hashes.view(np.int64).take(around.ravel(), mode="clip"), mask=outside.ravel()
    )
    return {
        "id": batch.column(0).take(row),
        "n_words": np.diff(offsets)[row],
        "position": at - offsets[row],
        "seed": seeds.view(np.int64),
        "context": batches.to_list_array(
            np.arange(len(at) + 1) * around.shape[1], context
        ),
    }


def _build_seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """Bytes in which the bit numbered by the top bits of each seed is set."""
    bits = min(seeds.count().bit_length() + _SPARE_BITS, _MAX_BITS)
    cells = (
        seeds.select(shiftrightunsigned("seed", 64 - bits).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("cell"))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    screen = np.zeros(1 << (bits - 6), "<i8")
    screen[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return screen.view(np.uint8)


def _probe_seed_bitmap(seeds: np.ndarray, screen: np.ndarray) -> np.ndarray:
    bits = (seeds >> np.uint64(62 - len(screen).bit_length())).view(np.int64)
    cells = screen.take(bits >> 3)
    likely = np.flatnonzero(cells)
    return likely[(cells[likely] >> (bits[likely] & 7)) & 1 == 1]


def _context_match_mask(ours: str, theirs: str) -> Column:
    """A number whose bit i tells whether both contexts have the same word at place i."""
    equal = reverse(
        zip_with(ours, theirs, lambda a, b: coalesce_zero((a == b).cast("long")))
    )
    return aggregate(equal, lit(0).cast("long"), lambda bits, bit: bits * 2 + bit)
