"""Traverse hierarchies stored as parent-child adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from sightcount.workspace import materialize


def find_ancestors(units_df: DataFrame, unit_col: str, parent_col: str) -> DataFrame:
    """Compute the transitive closure, pairing each ``unit`` with itself and every ``ancestor``.

    Traversal stops at a parent that is not a known unit. Units in a cycle are each other's ancestors.
    Each iteration quadruples the maximum path length, until no new pairs are found.
    """
    known_units_df = units_df.select(unit_col).toDF("ancestor")
    edges_df = units_df.select(unit_col, explode(array(unit_col, parent_col))).toDF(
        "unit", "ancestor"
    )
    paths_df = edges_df.join(known_units_df, "ancestor", "left_semi")
    path_count = None
    while True:
        paths_df = materialize(_double_paths(_double_paths(paths_df)), "ancestors")
        path_count, previous_count = paths_df.count(), path_count
        if path_count == previous_count:
            return paths_df


def _double_paths(paths_df: DataFrame) -> DataFrame:
    left_df = paths_df.withColumnRenamed("ancestor", "via")
    right_df = paths_df.withColumnRenamed("unit", "via")
    return left_df.join(right_df, "via").select("unit", "ancestor").distinct()
