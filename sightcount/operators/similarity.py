"""An exact set-similarity join."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from sightcount.functions.numbers import sum_columns
from sightcount.operators.joins import join_lookup
from sightcount.workspace import materialize

# An element in more sets than this is frequent and is excluded from the direct self-join.
RARE_UP_TO = 32

# Joins on frequent elements use one salt bucket per this many sets, up to _MAX_SALT_BUCKETS.
SETS_PER_LANE = 256
_MAX_SALT_BUCKETS = 1_024

_PAIR_COLUMNS = ["set_a", "set_b", "size_a", "size_b"]


def find_similar_sets(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs of sets whose Jaccard similarity is at least ``threshold``.

    ``members_df`` has one row per ``set`` and ``element``. Returns each pair once, the smaller set
    first: ``set_a``, ``set_b``, ``size_a``, ``size_b`` and the intersection size ``shared``.

    Rare elements are self-joined directly, at a bounded cost per row. Frequent elements would pair
    nearly all sets, so they generate candidates only through the prefix filter of Xiao et al. (2008),
    which has no false negatives. They are then counted only for pairs that can still meet the threshold.
    """
    members_df = _with_set_statistics(materialize(members_df, "members"))
    rare_df = members_df.filter(col("frequency").isNull()).withColumn(
        "tail", col("size")
    )
    frequent_df = materialize(
        members_df.filter(col("frequency").isNotNull()), "frequent-members"
    )

    def is_similar(overlap: Column) -> Column:
        return _meets_threshold(
            overlap, threshold, col("size_a") + col("size_b") - overlap
        )

    rare_matches_df = _find_candidate_matches(
        rare_df, rare_df, ["element"], threshold
    ).withColumn("shared", lit(1))
    prefix_matches_df = _find_prefix_matches(frequent_df, threshold).withColumn(
        "shared", lit(0)
    )
    candidates_df = materialize(
        rare_matches_df.unionByName(prefix_matches_df)
        .groupBy(*_PAIR_COLUMNS, "room")
        .agg(*sum_columns("shared"))
        .filter(is_similar(col("shared") + col("room"))),
        "candidate-pairs",
    )

    frequent_matches_df = match_frequent_elements(candidates_df, frequent_df)
    return (
        candidates_df.select(*_PAIR_COLUMNS, "shared")
        .unionByName(frequent_matches_df.select(*_PAIR_COLUMNS, lit(1).alias("shared")))
        .groupBy(*_PAIR_COLUMNS)
        .agg(*sum_columns("shared"))
        .filter(is_similar(col("shared")))
    )


def match_frequent_elements(
    candidates_df: DataFrame, frequent_df: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and frequent element shared by both sets.

    If a set appears in many pairs, those pairs are salted and its elements replicated to each bucket.
    """
    left_df, right_df = (
        _select_with_suffix(frequent_df, suffix, ["element"], ["set"])
        for suffix in "ab"
    )
    buckets_df = candidates_df.groupBy("set_a").agg(
        _get_salt_bucket_count(F.count("*")).alias("lanes")
    )
    buckets_df = materialize(buckets_df, "lanes")
    salt, exploded_salts = _build_salt_columns(col("lanes"), "set_b")
    salted_df = join_lookup(candidates_df, buckets_df, ["set_a"]).withColumn(
        "lane", salt
    )
    replicated_df = (
        join_lookup(left_df, buckets_df, ["set_a"])
        .withColumn("lane", exploded_salts)
        .drop("lanes")
    )
    joined_df = salted_df.join(replicated_df.hint("merge"), ["set_a", "lane"])
    return joined_df.join(right_df, ["set_b", "element"], "left_semi")


def _get_salt_bucket_count(set_count: Column) -> Column:
    return least(ceil(set_count / SETS_PER_LANE), lit(_MAX_SALT_BUCKETS))


def _build_salt_columns(bucket_count: Column, hash_col: str) -> tuple[Column, Column]:
    """Return a hash-based salt for one side of a join, and a generator of all salts for the other."""
    return pmod(xxhash64(hash_col), bucket_count) + 1, explode(
        sequence(lit(1), bucket_count)
    )


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    """Check ``count / total >= threshold``, using integer arithmetic to avoid rounding."""
    return count * threshold.denominator >= total * threshold.numerator


def _with_set_statistics(members_df: DataFrame) -> DataFrame:
    """Add the set's ``size`` and number of ``frequent`` elements, and the element's ``frequency``.

    The frequency is null for a rare element.
    """
    frequencies_df = members_df.groupBy("element").agg(F.count("*").alias("frequency"))
    frequent_df = materialize(
        frequencies_df.filter(col("frequency") > RARE_UP_TO), "frequent-elements"
    )
    enriched_df = join_lookup(members_df, frequent_df, ["element"], "left")
    sizes_df = enriched_df.groupBy("set").agg(
        F.count("*").alias("size"), F.count("frequency").alias("frequent")
    )
    return join_lookup(enriched_df, materialize(sizes_df, "set-sizes"), ["set"])


def _select_with_suffix(
    df: DataFrame, suffix: str, keys: list[str], columns: list[str]
) -> DataFrame:
    return df.select(*keys, *(col(name).alias(f"{name}_{suffix}") for name in columns))


def _find_candidate_matches(
    smaller_sets_df: DataFrame,
    larger_sets_df: DataFrame,
    keys: list[str],
    threshold: Fraction,
) -> DataFrame:
    """Return one row per shared element of each pair of sets that could meet the threshold.

    The shorter ``tail`` is used as an upper bound on the overlap. ``room`` is the maximum number of
    frequent elements the two sets can share.
    """
    set_columns = ["set", "size", "frequent", "tail"]
    size_a, size_b = col("size_a"), col("size_b")
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (col("set_a") < col("set_b"))
    )
    max_overlap = least("tail_a", "tail_b")
    return (
        _select_with_suffix(smaller_sets_df, "a", keys, set_columns)
        .join(
            _select_with_suffix(larger_sets_df, "b", keys, set_columns).hint("merge"),
            keys,
        )
        .filter(
            is_ordered
            & _meets_threshold(max_overlap, threshold, size_a + size_b - max_overlap)
        )
        .select(*_PAIR_COLUMNS, least("frequent_a", "frequent_b").alias("room"))
    )


def _find_prefix_matches(frequent_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Find matches on elements that could be the rarest shared element of a similar pair.

    Every other shared element is at least as frequent. So for threshold ``t``, elements with this
    frequency or higher must make up at least ``t`` of the larger set and ``2t / (1 + t)`` of the smaller.
    """
    frequency_window = Window.partitionBy("set").orderBy(desc("frequency"))
    tail_sizes_df = (
        frequent_df.groupBy("set", "frequency")
        .count()
        .select("set", "frequency", F.sum("count").over(frequency_window).alias("tail"))
    )
    ranked_df = frequent_df.join(tail_sizes_df, ["set", "frequency"])

    def filter_prefix(min_fraction: Fraction) -> DataFrame:
        return ranked_df.filter(
            _meets_threshold(col("tail"), min_fraction, col("size"))
        )

    # Salt the join: one frequent element is enough to make tiny sets similar, so it can yield many pairs.
    salt, exploded_salts = _build_salt_columns(
        _get_salt_bucket_count(col("frequency")), "set"
    )
    smaller_sets_df = filter_prefix(2 * threshold / (1 + threshold)).withColumn(
        "lane", salt
    )
    larger_sets_df = filter_prefix(threshold).withColumn("lane", exploded_salts)
    return _find_candidate_matches(
        smaller_sets_df, larger_sets_df, ["element", "lane"], threshold
    )
