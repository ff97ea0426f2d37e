"""Find near-duplicate groups using bottom-k MinHash sketches (Broder, 1997; Cohen and Kaplan, 2007).

1. Documents with identical shingle sets are collapsed into one *node*, so exact duplicates add no further work.
2. Sketch values are indexed in inverted lists. Linked nodes share many values, so prefix filtering can drop each node
   from its longest lists, which come from boilerplate, while it still shares another list with every match.
3. Lists are never expanded into pairs. Each node is assigned to the *cluster* (`family`) of the most central node in
   its lists, and clusters are split into *cells* of bounded size. A node probes the cells of any other cluster it
   shares a list with. A cell with many probes is replicated across salt buckets (*lanes*), each of which receives a
   bounded share of them.
4. Within a cell, each pair's similarity is estimated from the sketch of its union and verified on the full sets. Only
   links that merge two groups are emitted.
5. A cluster spanning several cells is first compared against a few pivot members. Nodes that link to the pivots are
   already connected and need no pairwise comparison, so a group of near duplicates takes linear time.
6. If a large unconnected cluster remains, as with pages generated from one template, its sketches were too short to
   cover anything but boilerplate. The candidate nodes are then reindexed by the rarest shingles of their full sets,
   and those with too many unique shingles to link with each other are not compared. Neither step loses a link.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    flatten,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tallyvault.llm.documents import ROW_KEY_DDL, select_keyed_texts, row_key
from tallyvault.llm.sketch_cells import SimilarityConfig, link_lanes
from tallyvault.llm.tasks import map_batches, map_chunks, iter_chunks
from tallyvault.llm.words import sizes_to_offsets
from tallyvault.operators.bloom import Sieve
from tallyvault.operators.components import label_connected_components
from tallyvault.operators.joins import unique_column_name
from tallyvault.operators.skew import HotKeys, salted_join
from tallyvault.session import get_shuffle_partitions
from tallyvault.sources.scratch import ScratchSpace

# Cell capacity in nodes and in shingles. The node capacity is also the target number of probes per lane.
CELL_NODES = 512
CELL_SHINGLES = 1 << 20

# A multi-cell cluster is first compared against this many high-centrality members, plus as many arbitrary ones.
PIVOTS = 4

# Reindex if the members of any cluster left unconnected by the pivots fill more than this many cells.
CROWD_CELLS = 4


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_nodes: int = CELL_NODES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (minimum id in the connected component) and `kept` for each row.

    Words are split on ASCII whitespace and compared case-insensitively for A-Z. A text shorter than one shingle uses
    its whole word sequence as its only shingle. A null, empty or blank text has no shingles and matches nothing.
    Each row is evaluated on its own text, so duplicate rows get identical results. A null id is a group's minimum only
    if the group has no other id. Texts are compared in full regardless of length. Other columns are ignored, and empty
    input produces an empty result. `cell_nodes` affects only how the work is partitioned.
    """
    groups = _groups(docs, similarity, cell_nodes)
    return groups.select("row_key.doc_id", "n_shingles", "component_id").withColumn(
        "kept", col("doc_id").eqNullSafe(col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group, with all its columns: one with the minimum id, even if that id is duplicated."""
    key_col = unique_column_name(docs, "row_key")
    scratch = ScratchSpace(docs.sparkSession)
    should_drop = col("row_key") != col("keeper")
    key_counts = (
        _groups(docs, similarity, CELL_NODES)
        .groupBy("row_key", should_drop.alias("goes"))
        .count()
    )
    duplicate_keys = scratch.store(key_counts.filter(col("goes") | (col("count") > 1)))
    candidate_docs, unique_docs = Sieve(duplicate_keys, "row_key", scratch).split(
        docs.withColumn(key_col, row_key()), key_col
    )
    keys_to_drop = duplicate_keys.filter("goes").select(col("row_key").alias(key_col))
    return unique_docs.unionByName(
        candidate_docs.dropDuplicates([key_col]).join(
            keys_to_drop, key_col, "left_anti"
        )
    ).drop(key_col)


def _groups(
    docs: DataFrame, similarity: SimilarityConfig, cell_nodes: int
) -> DataFrame:
    """Return each row's `row_key`, `n_shingles`, and its group representative's key (`keeper`) and `component_id`."""
    result_scratch = ScratchSpace(docs.sparkSession)
    texts = select_keyed_texts(docs)
    sketch_schema = (
        f"row_key {ROW_KEY_DDL}, n_shingles long, digest binary, sketch array<long>"
    )
    sketches = result_scratch.store(
        map_chunks(texts, partial(_sketch_chunk, similarity=similarity), sketch_schema)
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        labelled_sets = result_scratch.store(
            _label_shingle_sets(texts, sketches, similarity, cell_nodes, scratch)
        )
    representatives = labelled_sets.groupBy("label").agg(_min_row_key().alias("keeper"))
    representative_by_digest = salted_join(
        labelled_sets, representatives, "label"
    ).select("digest", "keeper")
    representative = coalesce("keeper", "row_key")
    return salted_join(sketches, representative_by_digest, "digest", "left").select(
        "row_key",
        "n_shingles",
        representative.alias("keeper"),
        representative["doc_id"].alias("component_id"),
    )


def _label_shingle_sets(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    cell_nodes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the `digest`, minimum `row_key` and component `label` of each duplicated or linked shingle set."""
    nodes = scratch.store(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            _min_row_key(), first("sketch").alias("sketch"), count("*").alias("copies")
        )
        .withColumn("node", monotonically_increasing_id())
    )
    inverted_lists = _build_inverted_lists(
        nodes, "sketch", similarity.least_agreement, similarity.sketch_size, scratch
    )
    members = scratch.store(
        _build_cluster_members(
            texts, nodes, inverted_lists, similarity, cell_nodes, scratch
        )
    )
    pivot_links = scratch.store(_link_with_pivots(members, similarity, scratch))
    if _has_large_unconnected_cluster(members, pivot_links):
        inverted_lists, members = _reindex_by_full_sets(members, similarity, scratch)
        pivot_links = scratch.store(_link_with_pivots(members, similarity, scratch))
    cell_assignments, probes = _plan_cell_probes(
        members, pivot_links, inverted_lists, scratch
    )
    cell_links = _link_within_cells(
        members, cell_assignments, probes, similarity, cell_nodes, scratch
    )
    return (
        nodes.join(
            label_connected_components(pivot_links.union(cell_links), scratch),
            "node",
            "left",
        )
        .filter(col("label").isNotNull() | (col("copies") > 1))
        .select("digest", "row_key", coalesce("label", "node").alias("label"))
    )


def _min_row_key() -> Column:
    return F.min(struct(isnull("row_key.doc_id"), "row_key"))["row_key"].alias(
        "row_key"
    )


def _sketch_chunk(piece: pa.RecordBatch, similarity: SimilarityConfig) -> dict:
    shingle_sets = list(similarity.shingle_sets(piece["text"]))
    sketches = [shingles[: similarity.sketch_size] for shingles in shingle_sets]
    return {
        "row_key": piece["row_key"],
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "sketch": pa.ListArray.from_arrays(
            sizes_to_offsets([len(sketch) for sketch in sketches]),
            np.concatenate(sketches),
        ),
    }


def _build_inverted_lists(
    nodes: DataFrame,
    values_col: str,
    overlap_numerator: int,
    overlap_denominator: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Build prefix-filtered (`value`, `node`) postings, with each node's `shared` value count and `centrality`.

    Centrality measures how widely a node's values are shared. A match must share at least `overlap_numerator` /
    `overlap_denominator` of the values in `values_col`, which gives `min_overlap`. The rarest shared value cannot be
    among the `min_overlap` - 1 most frequent values of either node, so those postings can be dropped.
    """
    postings = nodes.select(
        "node",
        size(values_col).cast("long").alias("size"),
        explode(values_col).alias("value"),
    )
    list_lengths = (
        postings.groupBy("value")
        .agg(count("*").alias("length"))
        .filter(col("length") > 1)
    )
    rank_window = Window.partitionBy("node").orderBy(desc("length"), "value")
    node_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    min_overlap = col("size") * overlap_numerator / overlap_denominator
    return scratch.store(
        salted_join(postings, scratch.store(list_lengths), "value")
        .withColumn("centrality", F.sum(log("length")).over(node_window) / col("size"))
        .withColumn("shared", count("*").over(node_window))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") >= min_overlap)
        .select("value", "node", "centrality", "shared")
    )


def _assign_hubs(inverted_lists: DataFrame) -> DataFrame:
    """Return the nodes that share an inverted list, each with its cluster's `hub` (the most central node)."""
    hubs = inverted_lists.groupBy("value").agg(
        F.max(struct("centrality", "node")).alias("hub"), count("*").alias("length")
    )
    return (
        salted_join(inverted_lists, hubs.filter(col("length") > 1), "value")
        .groupBy("node")
        .agg(
            F.max("hub")["node"].alias("hub"),
            *[F.max(name).alias(name) for name in ("centrality", "shared")],
        )
    )


def _build_cluster_members(
    texts: DataFrame,
    nodes: DataFrame,
    inverted_lists: DataFrame,
    similarity: SimilarityConfig,
    cell_nodes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the nodes that share an inverted list, with their `hub`, `shingles` and `load` (cell capacity used)."""
    hub_assignments = scratch.store(
        _assign_hubs(inverted_lists).join(nodes.select("node", "row_key"), "node")
    )

    def add_shingle_sets(piece: pa.RecordBatch) -> dict:
        shingle_sets = [
            shingles.tobytes() for shingles in similarity.shingle_sets(piece["text"])
        ]
        return {
            **{name: piece[name] for name in ("node", "hub", "centrality")},
            "shingles": shingle_sets,
        }

    candidate_texts, _ = Sieve(hub_assignments, "row_key", scratch).split(
        texts, "row_key"
    )
    member_texts = (
        candidate_texts.dropDuplicates(["row_key"])
        .join(hub_assignments, "row_key")
        .drop("row_key")
    )
    members = map_chunks(
        member_texts,
        add_shingle_sets,
        "node long, hub long, centrality double, shingles binary",
    )
    # Use integer loads so that a cluster's total is deterministic across recomputation and summation order.
    load = greatest(lit(CELL_SHINGLES // cell_nodes), shiftright(length("shingles"), 3))
    return members.withColumns(
        {"load": least(load, lit(CELL_SHINGLES)), "apart": lit(False)}
    )


def _has_large_unconnected_cluster(members: DataFrame, pivot_links: DataFrame) -> bool:
    unconnected = (
        members.join(pivot_links, "node", "left_anti").groupBy("hub").agg(_cell_count())
    )
    return not unconnected.filter(col("cells") > CROWD_CELLS).isEmpty()


def _reindex_by_full_sets(
    members: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Rebuild the inverted lists from full shingle sets and return them with the members that still share one.

    Two members flagged `apart` cannot be linked: a link at threshold t requires an overlap of 2t / (1 + t) of the
    smaller set, and neither shares that fraction of its shingles with other nodes.
    """

    def decode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for piece in iter_chunks(batches, "shingles"):
            shingle_arrays = [
                np.frombuffer(shingles, np.int64)
                for shingles in piece["shingles"].to_pylist()
            ]
            yield {"node": piece["node"], "shingles": shingle_arrays}

    shingle_sets = map_batches(
        members.select("node", "shingles"),
        decode_shingles,
        "node long, shingles array<long>",
    )
    with ScratchSpace(members.sparkSession) as temp_scratch:
        inverted_lists = _build_inverted_lists(
            temp_scratch.store(shingle_sets),
            "shingles",
            similarity.percent,
            100,
            scratch,
        )
    n_shingles = shiftright(length("shingles"), 3).cast("long")
    has_low_overlap = (
        col("shared") * (100 + similarity.percent) < n_shingles * 2 * similarity.percent
    )
    reindexed_members = (
        members.select("node", "shingles", "load")
        .join(_assign_hubs(inverted_lists), "node")
        .withColumn("apart", has_low_overlap)
    )
    return inverted_lists, scratch.store(reindexed_members)


def _cell_count() -> Column:
    return ceil(F.sum("load") / CELL_SHINGLES).alias("cells")


def _home_cell_id() -> Column:
    return pmod(xxhash64("node"), col("cells"))


def _explode_indices(end: Column) -> Column:
    return explode(when(end > 0, sequence(lit(0), end - 1)))


def _link_with_pivots(
    members: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the links between each multi-cell cluster's members and its pivots."""
    pivot_candidates = array(
        max_by("node", struct("centrality", "node")), min_by("node", xxhash64("node"))
    )
    large_clusters = scratch.store(
        members.groupBy("hub", pmod(F.hash("node"), lit(PIVOTS)))
        .agg(F.sum("load").alias("load"), pivot_candidates.alias("chosen"))
        .groupBy("hub")
        .agg(
            _cell_count(),
            array_distinct(flatten(collect_list("chosen"))).alias("pivots"),
        )
        .filter(col("cells") > 1)
        .withColumns({"cell": col("hub"), "connected": lit(False)})
    )
    pivots = large_clusters.withColumn("node", explode("pivots")).join(
        members.select("node", "shingles"), "node"
    )
    large_cluster_members = salted_join(members, large_clusters.drop("pivots"), "hub")
    replicated_pivots = pivots.withColumn("lane", _explode_indices(col("cells")))
    return _compare(
        replicated_pivots,
        large_cluster_members.withColumn("lane", _home_cell_id()),
        similarity,
    )


def _plan_cell_probes(
    members: DataFrame,
    pivot_links: DataFrame,
    inverted_lists: DataFrame,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Return each node's home `cell` and probed cells, covering all candidate pairs not yet connected by a pivot."""
    pivot_by_node = pivot_links.groupBy("node").agg(F.min("other").alias("core"))
    is_connected = col("core").isNotNull()
    has_low_overlap = (col("apart") & ~is_connected).alias("apart")
    cluster_key = struct(
        is_connected.alias("connected"),
        has_low_overlap,
        coalesce("core", "hub").alias("hub"),
    )
    clustered_nodes = scratch.store(
        members.join(pivot_by_node, "node", "left").select(
            "node", "load", cluster_key.alias("family")
        )
    )
    # These structs sort by cell count first, so the smaller of two clusters probes the larger.
    home_cluster = struct("cells", "family").alias("home")
    cluster_sizes = clustered_nodes.groupBy("family").agg(_cell_count())
    cluster_assignments = scratch.store(
        salted_join(clustered_nodes, cluster_sizes, "family").select(
            "node", home_cluster
        )
    )

    postings = inverted_lists.select("value", "node").join(cluster_assignments, "node")
    target_clusters = postings.select("value", col("home").alias("host")).distinct()
    cross_cluster_probes = (
        HotKeys(inverted_lists, "value")
        .join(postings, target_clusters, ["value"])
        .filter(
            (col("host") > col("home"))
            & ~(col("host.family.apart") & col("home.family.apart"))
        )
        .select("node", "host.*")
        .distinct()
        .withColumn("place", _explode_indices(col("cells")))
    )
    node_clusters = cluster_assignments.select("node", "home.*")
    needs_comparison = ~col("family.connected") & ~col("family.apart")
    intra_cluster_probes = node_clusters.filter(needs_comparison).withColumn(
        "place", _explode_indices(_home_cell_id())
    )
    cell = struct("family", "place").alias("cell")
    probes = scratch.store(
        cross_cluster_probes.unionByName(intra_cluster_probes).select("node", cell)
    )
    return (
        node_clusters.withColumn("place", _home_cell_id()).select("node", cell),
        probes,
    )


def _link_within_cells(
    members: DataFrame,
    cell_assignments: DataFrame,
    probes: DataFrame,
    similarity: SimilarityConfig,
    cell_nodes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the links within each cell and with its probing nodes, skipping connected cells that have no probes."""
    lane_counts = scratch.store(
        probes.groupBy("cell").agg(ceil(count("*") / cell_nodes).alias("lanes"))
    )
    is_connected = col("cell.family.connected")
    lane_id = _explode_indices(coalesce("lanes", (~is_connected).cast("long")))
    residents = cell_assignments.join(lane_counts, "cell", "left").withColumn(
        "lane", lane_id
    )
    visitors = salted_join(probes, lane_counts, "cell").withColumn(
        "lane", pmod(F.hash("node"), col("lanes"))
    )
    shingle_sets = members.select("node", "shingles")
    sides_with_shingles = [
        side.withColumn("connected", is_connected).join(shingle_sets, "node")
        for side in (residents, visitors)
    ]
    return _compare(*sides_with_shingles, similarity)


def _compare(
    residents: DataFrame, visitors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Co-locate `residents` (build side) and `visitors` (probe side) by lane and return (`node`, `other`) links."""
    columns = [struct("cell", "lane").alias("lane"), "connected", "node", "shingles"]
    combined = residents.select(*columns, lit(False).alias("is_visitor")).union(
        visitors.select(*columns, lit(True))
    )
    # Use a fixed partition count, because a lane needs far more compute than its size in bytes suggests.
    # A cell's lanes go to consecutive partitions.
    num_partitions = get_shuffle_partitions(combined.sparkSession)
    partitioned = combined.repartitionById(
        num_partitions,
        pmod(F.hash("lane.cell") + col("lane.lane"), lit(num_partitions)).cast("int"),
    )
    sorted_df = partitioned.sortWithinPartitions("lane", "is_visitor", "node")
    return map_batches(
        sorted_df, partial(link_lanes, similarity=similarity), "node long, other long"
    )
