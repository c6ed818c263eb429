"""Traffic metrics by reported organisation, by device owner and across the org hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    isnull,
    substring,
    when,
)

from sightcount.functions.faces import sighting_count
from sightcount.functions.numbers import sum_columns
from sightcount.operators.decode import filter_valid_dates, parse_organisations
from sightcount.operators.hierarchy import find_ancestors
from sightcount.operators.joins import join_lookup
from sightcount.operators.registry import with_owner
from sightcount.operators.unnest import explode_sightings
from sightcount.sources.captures import read_archive, read_dated_archive, read_decoded
from sightcount.sources.tables import ORG_UNITS, REGISTRY
from sightcount.workspace import materialize

# Placeholder meaning "all values" in a rolled-up dimension column.
WILDCARD = "*"

# Approximate maximum number of (unit, entity) pairs to deduplicate per task.
PAIRS_PER_TASK = 1_000_000


def org_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts for each organisation listed in a message, using ``""`` if none."""
    captures = filter_valid_dates(
        read_decoded(spark, data_dir, with_orgs=True)
    ).withColumn("org_id", explode_outer(parse_organisations()))
    return (
        explode_sightings(captures.fillna({"org_id": ""}))
        .groupBy("org_id", "capture_date")
        .agg(
            count("*").alias("sightings"),
            count_distinct("entity_id").alias("entities"),
            count_distinct("device_id").alias("devices"),
        )
        .join(ORG_UNITS.read(spark, data_dir), "org_id", "left")
        .select(
            "org_id", "capture_date", "org_name", "sightings", "entities", "devices"
        )
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly and all-time sightings and distinct entities per device, owner and overall."""
    org, device, month = dimensions = ["org_id", "device_id", "capture_month"]
    captures = read_dated_archive(spark, data_dir).withColumn(
        month, substring(col("capture_date").cast("string"), 1, len("yyyy-MM"))
    )
    # Pre-aggregate at the finest grain so far fewer rows are expanded into the six grouping sets.
    counts = explode_sightings(captures).groupBy(device, month, "entity_id").count()
    grouping_sets = [
        unit + period for unit in ([org, device], [org], []) for period in ([month], [])
    ]
    grain = when(isnull(org), "all").when(isnull(device), "org").otherwise("device")
    return (
        with_owner(counts, REGISTRY.read(spark, data_dir))
        .groupingSets(grouping_sets, *dimensions)
        .agg(
            F.sum("count").alias("sightings"),
            count_distinct("entity_id").alias("entities"),
        )
        .select(grain.alias("grain"), "*")
        .fillna(WILDCARD, dimensions)
    )


def org_tree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the archive along the org hierarchy, counting each capture once per ancestor unit."""
    units = ORG_UNITS.read(spark, data_dir)
    ancestors = find_ancestors(units, "org_id", "parent_org_id").toDF("named", "org_id")
    captures = read_archive(spark, data_dir)

    # Captures with the same org_ids have the same ancestors, so aggregate them before the join.
    counts_by_org_ids = (
        captures.select("capture_id", "org_ids", sighting_count().alias("sightings"))
        .distinct()
        .groupBy("org_ids")
        .agg(count("*").alias("captures"), *sum_columns("sightings"))
        .withColumn("named", explode("org_ids"))
    )
    totals = materialize(
        join_lookup(counts_by_org_ids, ancestors, ["named"])
        .drop("named")
        .distinct()
        .groupBy("org_id")
        .agg(*sum_columns("captures", "sightings")),
        "unit-volumes",
    )

    # Repartition by entity before joining ancestors so (unit, entity) pairs are counted locally.
    # A unit has no more entities than sightings, which gives an upper bound on the number of pairs.
    num_partitions = (
        totals.agg(F.sum("sightings")).first()[0] or 0
    ) // PAIRS_PER_TASK + 1
    org_entities = explode_sightings(
        captures.withColumn("named", explode(array_distinct("org_ids")))
    )
    org_entities = (
        org_entities.select("named", "entity_id")
        .distinct()
        .repartition(num_partitions, "entity_id")
    )
    entity_counts = (
        join_lookup(org_entities, ancestors, ["named"])
        .groupBy("org_id")
        .agg(count_distinct("entity_id").alias("entities"))
    )
    subtree_sizes = ancestors.groupBy("org_id").agg(count("*").alias("units"))
    return (
        subtree_sizes.join(totals, "org_id", "left")
        .join(entity_counts, "org_id", "left")
        .fillna(0)
    )
