"""Cluster similar items into connected components without an all-pairs comparison.

Potentially similar items share a blocking key. Each item is first compared with a single centre per
key, which is enough to connect a cluster of near-duplicates of any size. Connected items need no
further comparison, leaving only the pairs that share a key but not yet a component. All of those
are checked, so the components are the same as with an all-pairs comparison.

A posting is a ``key`` and an ``entry``: a struct with the item's ``node``, a ``leads`` flag and any
other fields the caller needs. The minimum entry of a key is its initial centre. Entries with
``leads`` set are called leaders, and a pair only needs comparing if it includes one.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from spokehouse.functions import coalesce_false
from spokehouse.llm.scratch import prevent_broadcast, stored
from spokehouse.operators.components import with_connected_component
from spokehouse.operators.frames import union_all

Step = Callable[[DataFrame], DataFrame]

# Initial budget of remaining pairs per posting, and its growth factor per iteration. New centres
# are tried while the budget is exceeded. It grows so that keys with many unrelated items quickly
# fall back to the exhaustive search.
_PAIRS_PER_POSTING, _RISE = 256, 8


def components(
    postings: DataFrame, propose: Step, confirm: Step, store: Step = stored
) -> DataFrame:
    """Return each matched ``node`` with its ``component``, the minimum node connected to it.

    Args:
        propose: Maps rows of entries ``a`` and ``b``, one per shared key, to distinct candidate
            pairs of nodes with ``a < b``.
        confirm: Filters candidate pairs to verified matches.
        store: Materialises the intermediate tables and the result.
    """
    node_type = postings.schema["entry"].dataType["node"].dataType
    labelled = postings.withColumn("component", lit(None).cast(node_type))
    labels, compared_pairs = None, []
    for iteration in count():
        size_aggs = F.count("*").alias("size"), count_if("entry.leads").alias("leading")
        component_sizes = (
            store(labelled.groupBy("key", "component").agg(*size_aggs))
            if iteration
            else None
        )
        pair_budget = _PAIRS_PER_POSTING * _RISE ** (iteration - 1)
        is_last = iteration > 0 and not _exceeds_pair_budget(
            component_sizes, pair_budget
        )
        matches = (
            _match_across_components(labelled, component_sizes)
            if is_last
            else _match_to_centres(labelled, iteration, store)
        )
        pairs = propose(matches)
        if compared_pairs:
            pairs = pairs.join(union_all(compared_pairs), ["a", "b"], "anti")
        compared_pairs.append(pairs if is_last else store(pairs))
        edges = store(confirm(compared_pairs[-1]))
        if labels is None or not edges.isEmpty():
            labels = _label_components(
                edges if labels is None else edges.union(labels), store
            )
        if is_last:
            return labels
        labelled = postings.join(
            prevent_broadcast(labels), col("entry.node") == col("node"), "left"
        )
        labelled = store(labelled.drop("node"))


def self_join_postings(postings: DataFrame) -> DataFrame:
    """Self-join postings on key into entry pairs ``a`` and ``b``. Quadratic in items per key."""
    leaders = postings.filter("entry.leads").select("key", col("entry").alias("a"))
    return leaders.join(postings.select("key", col("entry").alias("b")), "key").filter(
        _is_canonical_pair()
    )


def node_pair() -> list[Column]:
    """Return the nodes of entries ``a`` and ``b`` in ascending order."""
    return [
        least("a.node", "b.node").alias("a"),
        greatest("a.node", "b.node").alias("b"),
    ]


def _is_canonical_pair() -> Column:
    return ~col("b.leads") | (col("a.node") < col("b.node"))


def _not_yet_connected() -> Column:
    """Check that two items are not known to be connected. Unmatched items have a null component."""
    return ~coalesce_false(col("own") == col("component"))


def _match_to_centres(labelled: DataFrame, iteration: int, store: Step) -> DataFrame:
    sort_key = xxhash64("entry.node", lit(iteration)) if iteration else col("entry")
    centre = min_by(
        struct(col("entry").alias("a"), col("component").alias("own")), sort_key
    )
    centres = store(
        labelled.groupBy("key").agg(centre.alias("centre")).select("key", "centre.*")
    )
    matches = labelled.withColumnRenamed("entry", "b").join(
        prevent_broadcast(centres), "key"
    )
    return matches.filter(_not_yet_connected() & (col("a.node") != col("b.node")))


def _exceeds_pair_budget(component_sizes: DataFrame, pairs_per_posting: int) -> bool:
    size = col("size").cast("double")
    n_leaders = col("leading")
    n_connected = when(isnull("component"), 1).otherwise(size)
    n_pairs = F.sum(n_leaders) * F.sum(size) - F.sum(n_leaders * n_connected)
    excess = component_sizes.groupBy("key").agg(
        (n_pairs - pairs_per_posting * F.sum(size)).alias("excess")
    )
    return (excess.agg(F.sum("excess")).first()[0] or 0) > 0


def _match_across_components(
    labelled: DataFrame, component_sizes: DataFrame
) -> DataFrame:
    """Pair each leader with the entries that share its key but not its component."""
    leaders = labelled.filter("entry.leads").withColumnsRenamed(
        {"entry": "a", "component": "own"}
    )
    # Wrapping the component in a struct makes the join null-safe for items without a component.
    component_key = struct("component").alias("side")
    is_self_match = isnull("own") & isnull("component") & (col("size") == 1)
    probes = leaders.join(prevent_broadcast(component_sizes), "key").filter(
        _not_yet_connected() & ~is_self_match
    )
    probes = probes.select("key", component_key, "a")
    targets = labelled.select("key", component_key, col("entry").alias("b"))
    return probes.join(prevent_broadcast(targets), ["key", "side"]).filter(
        _is_canonical_pair()
    )


def _label_components(edges: DataFrame, store: Step) -> DataFrame:
    nodes = edges.select(explode(array("a", "b")).alias("node")).distinct()
    return store(with_connected_component(nodes, "node", edges, "component"))
