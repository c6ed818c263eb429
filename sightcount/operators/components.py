"""Connected components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from sightcount.operators.joins import fits_broadcast, join_lookup, join_salted
from sightcount.workspace import Materializer, materialize, scratch_tables

# Components with more nodes than this would overload a single task in the join that adds sizes.
LARGE_COMPONENT = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected component of an undirected graph with its smallest node.

    ``edges`` has columns ``a`` and ``b`` of the same type; an isolated node is a self-loop.
    Returns each ``node`` with its component's ``label`` and ``size``.

    First, every node merges into its smallest neighbour, if that is smaller. This fully labels any
    component that is a star centred on its smallest node, so only the edges between stars need
    further contraction. Isolated nodes are excluded from every iteration.
    """
    with scratch_tables(edges.sparkSession, "components") as store:
        edges = store(_normalize_edges(edges).distinct())
        non_loop_edges = edges.dropna()
        star_labels = store(
            non_loop_edges.groupBy(col("b").alias("node")).agg(
                F.min("a").alias("label")
            )
        )
        # The lookup is about as large as the edge list, so broadcasting it wouldn't move less data.
        contracted_labels = _label_by_contraction(
            relabel(non_loop_edges, ["a", "b"], star_labels, may_broadcast=False), store
        )

        labelled = relabel(star_labels, ["label"], contracted_labels).union(
            contracted_labels
        )
        nodes = labelled.unionByName(
            edges.selectExpr("a AS node"), allowMissingColumns=True
        )
        labels = materialize(
            nodes.groupBy("node").agg(F.min("label").alias("label")), "components"
        )
    return _with_component_sizes(labels.withColumn("label", coalesce("label", "node")))


def relabel(
    df: DataFrame, columns: Sequence[str], labels: DataFrame, may_broadcast: bool = True
) -> DataFrame:
    """Replace each ``node`` in ``columns`` with its ``label`` from the materialized ``labels``."""
    changed_labels = labels.filter(col("node") != col("label")).select("node", "label")
    use_broadcast = may_broadcast and fits_broadcast(changed_labels)
    result = df
    for column in columns:
        lookup = changed_labels.toDF(column, "_label")
        if use_broadcast:
            labelled = result.join(broadcast(lookup), column, "left")
        else:
            labelled = join_salted(result, lookup, [column], "left", keys_from=df)
        result = labelled.withColumn(column, coalesce("_label", column)).select(
            *df.columns
        )
    return result


def _label_by_contraction(edges: DataFrame, store: Materializer) -> DataFrame:
    """Return each non-isolated ``node`` with the smallest node of its component as ``label``.

    Applies randomised contraction (Bögeholz et al., 2020) until no edges remain: in each iteration,
    every node merges into the neighbour with the lowest hash. This removes a constant fraction of
    the nodes on average, even on a long path, so few iterations are needed and their cost falls
    geometrically.
    """
    edges = store(_deduplicate_edges(edges))
    merges = []
    while not edges.isEmpty():
        merges.append(store(_label_by_min_hash_neighbour(edges, seed=len(merges))))
        edges = store(_deduplicate_edges(relabel(edges, ["a", "b"], merges[-1])))
    if not merges:
        return edges.toDF("node", "label")

    labels = merges.pop()
    for merge in reversed(merges):
        labels = store(relabel(merge, ["label"], labels))
    min_nodes = store(labels.groupBy("label").agg(F.min("node").alias("name")))
    return store(
        join_lookup(labels, min_nodes, ["label"]).selectExpr("node", "name AS label")
    )


def _with_component_sizes(labels: DataFrame) -> DataFrame:
    """Add each component's ``size``, using outer joins that Spark prunes if it is unused."""
    sizes = labels.groupBy("label").count()
    large_sizes = sizes.filter(col("count") > LARGE_COMPONENT).toDF(
        "label", "large_size"
    )
    # Large components get their size from the broadcast join, so key them by node to avoid skew.
    join_key = when(isnull("large_size"), col("label")).otherwise(col("node"))
    return (
        labels.join(broadcast(large_sizes), "label", "left")
        .withColumn("route", join_key)
        .join(sizes.toDF("route", "small_size"), "route", "left")
        .select("node", "label", coalesce("large_size", "small_size").alias("size"))
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge so that ``a`` is the smaller node. Self-loops get a null ``b``."""
    larger_node = when(col("a") != col("b"), greatest("a", "b"))
    return edges.select(least("a", "b").alias("a"), larger_node.alias("b"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return _normalize_edges(edges).dropna().distinct()


def _label_by_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node among itself and its neighbours."""
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    sort_key = struct(xxhash64(lit(seed), "choice"), "choice")
    return candidates.groupBy("node").agg(F.min(sort_key)["choice"].alias("label"))
