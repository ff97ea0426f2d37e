"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node is labelled with the lowest-ranked of itself and its neighbours under a random ordering,
and nodes with the same label are merged. On average this shrinks the graph by a constant factor regardless of its
shape, so a path of a million edges takes a few dozen iterations rather than a million. Iteration stops when no edges
remain.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyvault.operators.skew import HotKeys, salted_join
from tallyvault.sources.scratch import ScratchSpace


def find_connected_groups(
    df: DataFrame, member_col: str, link_col: str, scratch: ScratchSpace
) -> DataFrame:
    """Return each non-null member with its `group_id` (the smallest member of its group) and `group_size`.

    `member_col` must be a bigint column. Members are linked if they share a non-null `link_col` value, and a group
    is a connected component of the resulting graph.
    """
    memberships = scratch.store(
        df.dropna(subset=member_col)
        .select(col(member_col).alias("node"), link_col)
        .distinct()
    )
    # Linking all members that share a value to one hub member connects them without generating every pair.
    hubs = memberships.groupBy(link_col).agg(
        F.min("node").alias("other"), count("*").alias("members")
    )
    edges = salted_join(memberships, hubs.filter(col("members") > 1), link_col)
    labels = label_connected_components(edges, scratch)
    group_stats = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    node_groups = salted_join(labels, group_stats, "label")
    return (
        memberships.select("node")
        .distinct()
        .join(node_groups, "node", "left")
        .select(
            col("node").alias(member_col),
            coalesce("group_id", "node").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def label_connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each `node` that `edges` (`node`, `other`) link to another, with a `label` unique to its component."""
    label_stack: list[DataFrame] = []
    edges = scratch.store(_to_undirected_edges(edges))
    while not label_stack or not edges.isEmpty():
        labels = scratch.store(_min_neighbour_labels(edges, len(label_stack)))
        edges = scratch.store(
            _to_undirected_edges(
                _relabel(_relabel(edges, "node", labels, edges), "other", labels, edges)
            )
        )
        label_stack.append(labels)
    final_labels = label_stack.pop()
    for labels in reversed(label_stack):
        final_labels = scratch.store(_relabel(labels, "label", final_labels, labels))
    return final_labels


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        least("node", "other").alias("node"),
        greatest("node", "other").alias("other"),
    ]
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()


def _node_rank(column: str, iteration: int) -> Column:
    """Return the node rank for an iteration. Each ordering is used twice, enough to contract a star graph of any size.

    The first ordering is by node ID, because edges often form stars around the smallest member of a group.
    """
    return col(column) if iteration < 2 else xxhash64(column, lit(iteration // 2))


def _min_neighbour_labels(edges: DataFrame, iteration: int) -> DataFrame:
    node_ranks_lower = _node_rank("node", iteration) < _node_rank("other", iteration)
    candidate_labels = edges.select(
        when(node_ranks_lower, col("node")).otherwise(col("other")).alias("label"),
        explode(array("node", "other")).alias("node"),
    )
    return candidate_labels.groupBy("node").agg(
        min_by("label", _node_rank("label", iteration)).alias("label")
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, materialized_df: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its label, if it has one. Hot keys are detected from `materialized_df`."""
    label_lookup = labels.select(
        col("node").alias(column), col("label").alias("new_label")
    )
    joined = HotKeys(materialized_df, column).join(df, label_lookup, [column], "left")
    return joined.withColumn(column, coalesce("new_label", column)).drop("new_label")
