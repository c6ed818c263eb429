"""Cluster ids into entities using connected components. Ids on the same face are linked transitively.

Each cluster is identified by its smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    posexplode,
)

from sightcount.functions.numbers import sum_columns
from sightcount.operators.components import connected_components, relabel
from sightcount.operators.decode import filter_readable, with_capture_date
from sightcount.operators.unnest import extract_identified_faces
from sightcount.sinks.files import replace_table
from sightcount.sinks.keyed_table import KeyedTable
from sightcount.sources.captures import read_archive, read_decoded
from sightcount.workspace import materialize, resolve_output_folder


def entity_id_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the mapping from each id in the archive to its cluster, with the cluster's size."""
    mapping = assign_cluster_ids(read_archive(spark, data_dir))
    return replace_table(
        mapping, f"{resolve_output_folder(spark, out_dir, 'clusters')}/clusters"
    )


def id_cluster_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge id links from the messages into the stored clusters, and return new or reassigned ids.

    The stored mapping is built from the archive unless it already exists in ``out_dir``.
    """
    path = f"{resolve_output_folder(spark, out_dir, 'cluster-update')}/mapping"
    table = KeyedTable(
        spark, path, "entity_id string, cluster_id string", ["entity_id"]
    )
    if table.version < 0:
        table.replace(assign_cluster_ids(read_archive(spark, data_dir)), version=0)

    live_captures = filter_readable(read_decoded(spark, data_dir))
    changes = materialize(
        compute_cluster_changes(table.read(), live_captures), "cluster-changes"
    )
    table.upsert(
        changes.withColumnRenamed("new_cluster_id", "cluster_id"), table.version + 1
    )
    return changes


def merged_entity_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by cluster, device and day, counting each face once rather than once per id."""
    group_keys = ["device_id", "capture_date"]
    captures = with_capture_date(filter_readable(read_decoded(spark, data_dir)))
    # Count each face only at its first id to avoid double-counting.
    id_counts = materialize(
        _explode_ids_with_anchor(captures)
        .groupBy(*group_keys, "anchor", "entity_id")
        .agg(count_if(col("place") == 0).alias("faces"), count("*").alias("sightings")),
        "listed-ids",
    )
    labels = connected_components(_to_edges(id_counts))
    dated_counts = id_counts.dropna(subset="capture_date").withColumnRenamed(
        "anchor", "cluster_id"
    )
    return (
        relabel(dated_counts, ["cluster_id"], labels)
        .groupBy("cluster_id", *group_keys)
        .agg(
            *sum_columns("faces", "sightings"), count_distinct("entity_id").alias("ids")
        )
    )


def assign_cluster_ids(captures: DataFrame) -> DataFrame:
    """Return each distinct ``entity_id`` in the captures with its ``cluster_id`` and ``cluster_size``."""
    components = connected_components(_build_face_edges(captures))
    return components.toDF("entity_id", "cluster_id", "cluster_size")


def compute_cluster_changes(mapping: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the ids that new captures add to the stored ``mapping`` or reassign to another cluster.

    Each stored cluster is represented as a star graph around its cluster id, so the original edges
    aren't needed. Singleton clusters are included only if their id appears in the captures.
    """
    old_mapping = mapping.selectExpr("entity_id", "cluster_id AS old_cluster_id")
    star_edges = mapping.selectExpr("cluster_id AS a", "entity_id AS b").filter(
        "a != b"
    )
    components = connected_components(_build_face_edges(captures).union(star_edges))
    return (
        components.selectExpr("node AS entity_id", "label AS new_cluster_id")
        .join(old_mapping.hint("merge"), "entity_id", "left")
        .filter(~col("new_cluster_id").eqNullSafe(col("old_cluster_id")))
        .select("entity_id", "old_cluster_id", "new_cluster_id")
    )


def _build_face_edges(captures: DataFrame) -> DataFrame:
    """Build edges from each face's smallest id to its other ids, or a self-loop if it has no others."""
    return (
        extract_identified_faces(captures)
        .withColumn("a", array_min("ids"))
        .select("a", explode_outer(array_remove("ids", col("a"))).alias("b"))
        .withColumn("b", coalesce("b", "a"))
    )


def _explode_ids_with_anchor(captures: DataFrame) -> DataFrame:
    """Explode each face's ids with the smallest as ``anchor``, giving a star graph instead of all pairs."""
    return (
        extract_identified_faces(captures)
        .withColumn("anchor", array_min("ids"))
        .select("*", posexplode("ids").alias("place", "entity_id"))
    )


def _to_edges(anchored_ids: DataFrame) -> DataFrame:
    return anchored_ids.select("anchor", "entity_id").toDF("a", "b")
