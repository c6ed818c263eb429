"""Corpus sampling to target token shares in several dimensions, using only built-in functions.

Token counts are aggregated per *cell*, a combination of dimension values. Iterative proportional
fitting, or raking (Deming and Stephan, 1940), then fits the cell weights to each dimension in turn.
Cells stay in a DataFrame because there may be as many cells as there are sources.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from sightcount.functions.binding import let
from sightcount.llm.frames import (
    join_lookup,
    deterministic_uniform,
    unpack_doc,
    text_or_empty,
)
from sightcount.workspace import materialize, scratch_tables

log = logging.getLogger(__name__)

# Keywords used to assign topics when the corpus has no topic labels.
TOPIC_WORDS = {
    "commerce": [
        "buy",
        "customer",
        "discount",
        "order",
        "payment",
        "price",
        "shipping",
    ],
    "law": [
        "contract",
        "copyright",
        "court",
        "liability",
        "license",
        "licensed",
        "rights",
    ],
    "science": [
        "equation",
        "experiment",
        "hypothesis",
        "molecule",
        "protein",
        "theorem",
    ],
    "software": [
        "api",
        "compiler",
        "database",
        "function",
        "password",
        "server",
        "token",
    ],
}
GENERAL_TOPIC = "general"


@dataclass(frozen=True)
class Target:
    """The target distribution of sampled tokens over the values of ``column``.

    Values listed in ``shares`` get the given share. All others, including null, split the remainder
    in proportion to their token count raised to ``exponent``: 1 preserves their proportions, and 0
    makes them uniform. The shares of values present in the data are then normalised to sum to one.
    """

    column: str
    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError(
                f"the shares of {self.column} must not be negative or exceed 1 in all"
            )


BALANCED = (
    Target("source", exponent=0.5),
    Target("lang", exponent=0.7),
    Target("topic", exponent=0.9),
)


def add_token_count_and_topic(
    docs: DataFrame, topic_words: Mapping[str, Sequence[str]] = TOPIC_WORDS
) -> DataFrame:
    """Add ``n_tokens``, the number of alphanumeric tokens in the text, and ``topic``.

    The topic is the one with the most distinct keyword matches, with ties broken by name, or
    ``general`` if no keyword matches. Null text is treated as empty.
    """

    def build_profile(words: Column) -> Column:
        all_keywords = lit(
            sorted({word for keywords in topic_words.values() for word in keywords})
        )
        topic = let(
            array_intersect(words, all_keywords),
            lambda matches: _assign_topic(matches, topic_words),
        )
        return struct(
            size(words).cast("bigint").alias("n_tokens"), topic.alias("topic")
        )

    words = regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    profiles = docs.select(
        struct("*").alias("doc"), inline(transform(array(words), build_profile))
    )
    return unpack_doc(profiles, n_tokens=profiles.n_tokens, topic=profiles.topic)


def mix_to_targets(
    docs: DataFrame,
    targets: Sequence[Target] = BALANCED,
    token_share: float = 0.5,
    seed: int = 0,
    tolerance: float = 0.002,
    max_iterations: int = 20,
) -> DataFrame:
    """Sample about ``token_share`` of the total ``n_tokens`` to match the target distributions.

    Raking stops when an iteration changes no probability by more than ``tolerance``. Sampling is
    without replacement, so a value with too few tokens is selected in full and misses its target.
    If targets conflict, the last one is matched most closely.

    Returns every row with ``probability`` and ``selected`` added or replaced. The random number
    depends only on ``seed`` and ``doc_id``, so it is shared by rows with the same id, including
    null. Rows without tokens have probability 0. Empty input gives an empty result.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be above 0 and at most 1")
    cell_key = array(*(col(target.column).cast("string") for target in targets))
    with scratch_tables(docs.sparkSession, "mixing") as store:
        token_count = F.sum(greatest("n_tokens", lit(0))).alias("tokens")
        cells = (
            docs.groupBy(cell_key.alias("key")).agg(token_count).filter("tokens > 0")
        )
        cells = store(cells.withColumn("weight", lit(float(token_share))))
        cells_with_targets = cells
        for dimension, target in enumerate(targets):
            token_targets = _compute_token_targets(
                cells, dimension, target, token_share
            )
            cells_with_targets = _join_on_dimension(
                cells_with_targets, dimension, token_targets
            )
        cells = store(cells_with_targets)

        for _ in range(max_iterations):
            raked_cells = cells.withColumn("before", _sampling_probability())
            for dimension in range(len(targets)):
                raked_cells = _rake(raked_cells, dimension)
            cells = store(raked_cells)
            if cells.filter(
                F.abs(_sampling_probability() - col("before")) > tolerance
            ).isEmpty():
                break
        else:
            log.warning("the mixture hasn't settled after %d sweeps", max_iterations)
        sampling_rates = materialize(
            cells.select("key", _sampling_probability().alias("rate")), "mixture"
        )

    probability = when(col("doc.n_tokens") > 0, col("rate")).otherwise(0.0)
    selected = deterministic_uniform(seed, "doc.doc_id") < probability
    keyed_docs = docs.select(cell_key.alias("key"), struct("*").alias("doc"))
    keyed_docs = join_lookup(
        keyed_docs, sampling_rates, "key", "left", spread_by=["doc.doc_id"]
    )
    return unpack_doc(keyed_docs, probability=probability, selected=selected)


def _assign_topic(
    matched_words: Column, topic_words: Mapping[str, Sequence[str]]
) -> Column:
    def make_sort_key(name: str, n_matches: Column) -> Column:
        return struct((-n_matches).alias("fewer"), lit(name).alias("name"))

    sort_keys = (
        make_sort_key(name, size(array_intersect(matched_words, lit(list(words)))))
        for name, words in topic_words.items()
    )
    return array_min(array(make_sort_key(GENERAL_TOPIC, lit(0.5)), *sort_keys))["name"]


def _sampling_probability() -> Column:
    return least("weight", lit(1.0))


def _dimension_value(dimension: int) -> Column:
    """Return a cell's value in one dimension, wrapped in an array to make joins null-safe."""
    return F.slice("key", dimension + 1, 1).alias("value")


def _compute_token_targets(
    cells: DataFrame, dimension: int, target: Target, token_share: float
) -> DataFrame:
    """Compute the number of tokens to sample for each ``value`` of a dimension."""
    token_counts = cells.groupBy(_dimension_value(dimension)).agg(
        F.sum("tokens").alias("tokens")
    )
    names = lit(list(target.shares))
    shares = lit(list(target.shares.values()))
    fixed_share = map_from_arrays(
        names.cast("array<string>"), shares.cast("array<double>")
    )
    fixed_share = try_element_at(fixed_share, col("value")[0])
    weight = when(fixed_share.isNull(), F.pow("tokens", target.exponent))

    sums = (
        zeroifnull(F.sum(column)) for column in (col("tokens"), fixed_share, weight)
    )
    total_tokens, total_fixed_share, total_weight = token_counts.agg(*sums).first()
    remainder = max(1 - sum(target.shares.values()), 0.0) if total_weight else 0.0
    share = coalesce(fixed_share, weight * (remainder / (total_weight or 1))) / (
        total_fixed_share + remainder or 1
    )
    return token_counts.select(
        "value", (share * token_share * total_tokens).alias(f"goal_{dimension}")
    )


def _rake(cells: DataFrame, dimension: int) -> DataFrame:
    """Scale the weights so that expected token counts match the targets of one dimension."""
    factor = try_divide(
        F.max(f"goal_{dimension}"), F.sum(col("tokens") * _sampling_probability())
    )
    factors = cells.groupBy(_dimension_value(dimension)).agg(
        zeroifnull(factor).alias("factor")
    )
    scaled_cells = _join_on_dimension(cells, dimension, factors).withColumn(
        "weight", expr("weight * factor")
    )
    return scaled_cells.drop("factor")


def _join_on_dimension(
    cells: DataFrame, dimension: int, lookup: DataFrame
) -> DataFrame:
    return (
        cells.select("*", _dimension_value(dimension))
        .join(lookup, "value")
        .drop("value")
    )
