"""Apply entity erasure requests to the stored daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, collect_set, lit, when

from sightcount.functions.faces import is_real_id
from sightcount.functions.numbers import sum_columns
from sightcount.operators.bloom import build_filter, split_by_filter
from sightcount.operators.counting import DAILY_KEY, count_daily_sightings
from sightcount.operators.decode import filter_valid_dates, filter_readable
from sightcount.operators.joins import join_lookup
from sightcount.plans.identity.clusters import assign_cluster_ids
from sightcount.sinks.files import (
    create_partitioned_writer,
    read_table,
    replace_partitions,
    rewrite_in_place,
)
from sightcount.sources.captures import read_archive, read_dated_archive, read_decoded
from sightcount.sources.tables import ERASURE_REQUESTS
from sightcount.workspace import (
    Folder,
    OwnedFolder,
    Materializer,
    resolve_output_folder,
    scratch_tables,
)

_COUNTS_SCHEMA = (
    "device_id string, entity_id string, erased boolean, num bigint, capture_date date"
)

# Maximum number of ids the broadcast Bloom filter is sized for (32 MB). Does not affect results.
FILTER_IDS = 2**24


def entity_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Erase each requested id, and all ids linked to it, from the stored daily counts.

    The table is built from the archive and the messages unless it already exists in ``out_dir``.
    Erased counts are merged into one row per date and device with an empty id, preserving device
    totals. Only partitions that contain an erased id are rewritten. Returns the updated table.
    """
    output_path = resolve_output_folder(spark, out_dir, "erasure")
    table_path = f"{output_path}/daily_counts"
    if not Folder(spark, table_path).is_complete():
        sources = read_dated_archive(spark, data_dir), filter_valid_dates(
            read_decoded(spark, data_dir)
        )
        counts = count_daily_sightings(
            _union_sources(sources, "capture_date", "device_id", "faces")
        )
        counts = counts.withColumn("erased", lit(False))
        OwnedFolder(
            spark, table_path, create_partitioned_writer(counts, "capture_date")
        )

    with scratch_tables(spark, "erasure-steps") as store:
        ids = _find_ids_to_erase(spark, data_dir, store)
        rewrite_in_place(
            Folder(spark, f"{output_path}/pending"),
            _COUNTS_SCHEMA,
            "capture_date",
            lambda: _rebuild_affected_partitions(
                read_table(spark, table_path, _COUNTS_SCHEMA), ids, store
            ),
            lambda df: replace_partitions(df, table_path, "capture_date"),
            laid_out=True,
        )
    return read_table(spark, table_path, _COUNTS_SCHEMA).select(
        *DAILY_KEY, "erased", "num"
    )


def _union_sources(sources: tuple[DataFrame, DataFrame], *columns: str) -> DataFrame:
    return DataFrame.union(*(captures.select(*columns) for captures in sources))


def _find_ids_to_erase(
    spark: SparkSession, data_dir: str, store: Materializer
) -> DataFrame:
    """Return the requested ids, even those no longer in any capture, and all ids in their clusters."""
    requested_ids = ERASURE_REQUESTS.read(spark, data_dir).select("entity_id")
    requested_ids = store(requested_ids.filter(is_real_id(col("entity_id"))).distinct())
    sources = read_archive(spark, data_dir), filter_readable(
        read_decoded(spark, data_dir)
    )
    # Skip faces with a single id, since they add no links to other ids.
    multi_id_faces = F.filter("faces", lambda ids: array_size(ids) > 1)
    clusters = assign_cluster_ids(
        _union_sources(sources, "faces").withColumn("faces", multi_id_faces)
    )
    clusters = clusters.select("entity_id", "cluster_id")
    matched_clusters = join_lookup(
        clusters, requested_ids, ["entity_id"], "left_semi"
    ).select("cluster_id")
    linked_ids = join_lookup(
        clusters, store(matched_clusters.distinct()), ["cluster_id"], "left_semi"
    )
    return store(linked_ids.select("entity_id").union(requested_ids).distinct())


def _rebuild_affected_partitions(
    counts: DataFrame, ids: DataFrame, store: Materializer
) -> DataFrame:
    """Return replacement rows, partitioned by date, for each date that contains any of ``ids``.

    Rows ruled out by a Bloom filter of the ids skip the shuffle. Only the remaining candidates are
    joined against the ids and re-aggregated.
    """
    bloom_filter = store(build_filter(ids, "entity_id", FILTER_IDS))
    unmatched, candidates = split_by_filter(
        counts.filter("NOT erased"), "entity_id", bloom_filter, broadcast=True
    )
    flagged = join_lookup(
        candidates, ids.withColumn("hit", lit(True)), ["entity_id"], "left"
    )
    is_erased = col("hit").isNotNull()
    masked_id = when(is_erased, "").otherwise(col("entity_id"))
    masked = store(
        flagged.withColumns({"erased": is_erased, "entity_id": masked_id}).drop("hit")
    )

    affected_dates = masked.filter("erased").agg(collect_set("capture_date")).first()[0]
    is_affected = col("capture_date").isin(affected_dates)
    reaggregated = (
        masked.unionByName(counts.filter("erased"))
        .filter(is_affected)
        .groupBy(*DAILY_KEY, "erased")
        .agg(*sum_columns("num"))
    )
    return unmatched.filter(is_affected).unionByName(
        reaggregated.hint("rebalance", "capture_date")
    )
