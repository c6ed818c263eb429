"""Removing the lines that many documents share. Built-in functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    char_length,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from sightcount.functions.binding import let
from sightcount.llm.frames import (
    join_doc_results,
    get_shuffle_partitions,
    unpack_doc,
    text_or_empty,
)
from sightcount.workspace import materialize, scratch_tables

_LINE_HASH_COLUMNS = ["hash_high", "hash_low"]


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Drop each line that is found in ``min_docs`` documents, except from the last of them.

    Texts are split at line feeds. Lines are compared by their key: the line without ASCII white
    space at its ends and with A-Z in lower case. Keys of under ``min_chars`` code points always
    stay. The largest ``doc_id`` that holds a key keeps all of its lines with that key.

    Returns every row of ``docs`` with ``n_lines`` (before dropping), ``n_dropped`` and
    ``kept_text``, which replace any columns so named. A null or empty text is one empty line. Rows
    with the same ``doc_id`` count as one document, and each is returned. Rows without an id don't
    count, and lose all repeated lines. An empty table gives an empty result.
    """
    with scratch_tables(docs.sparkSession, "lines") as store:
        dropped = _find_duplicate_lines(store(_hash_lines(docs, min_chars)), min_docs)
        by_row = dropped.groupBy("doc_id", "key").agg(
            collect_set("place").alias("dropped")
        )
        by_row = materialize(by_row, "dropped-lines")

    text, dropped = text_or_empty("doc.text"), col("dropped")
    kept = let(split(text, "\n"), lambda lines: _reassemble(lines, dropped))
    return unpack_doc(
        join_doc_results(docs, xxhash64("text"), by_row),
        n_lines=size(split(text, "\n")).cast("bigint"),
        n_dropped=coalesce(array_size(dropped), lit(0)).cast("bigint"),
        kept_text=when(dropped.isNull(), text).otherwise(kept),
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """The row, place and 128-bit key hash of each long line. No text goes any further."""
    lines = posexplode_outer(split("text", "\n")).alias("place", "line")
    stripped = btrim("line", lit(string.whitespace))
    rows = docs.select("doc_id", xxhash64("text").alias("key"), "text")
    lines = rows.select("doc_id", "key", lines)
    lines = lines.withColumn("line", stripped).filter(char_length("line") >= min_chars)

    # On ASCII, lower() does the same as translate(), and much faster.
    folded = when(char_length("line") == octet_length("line"), lower("line")).otherwise(
        translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    halves = (xxhash64(lit(name), "line").alias(name) for name in _LINE_HASH_COLUMNS)
    return lines.withColumn("line", folded).select("doc_id", "key", "place", *halves)


def _find_duplicate_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """The lines to drop.

    Documents are dealt into lanes, and a key's verdict is sent to each lane that holds the key. So
    a line that is in every document is counted and joined by all tasks, not by one.
    """
    lanes = 4 * get_shuffle_partitions(lines)
    doc_id = col("doc_id")
    lines = lines.withColumn("lane", pmod(xxhash64(doc_id), lit(lanes)).cast("int"))
    repeated = (
        lines.select(*_LINE_HASH_COLUMNS, "lane", doc_id)
        .distinct()
        .groupBy(*_LINE_HASH_COLUMNS)
        .agg(
            count("doc_id").alias("docs"),
            F.max("doc_id").alias("keeper"),
            collect_set("lane").alias("lanes"),
        )
        .filter(col("docs") >= min_docs)
        .select(*_LINE_HASH_COLUMNS, "keeper", explode("lanes").alias("lane"))
    )
    return lines.join(repeated, [*_LINE_HASH_COLUMNS, "lane"]).filter(
        ~doc_id.eqNullSafe(col("keeper"))
    )


def _reassemble(lines: Column, dropped: Column) -> Column:
    kept = array_except(sequence(lit(0), size(lines) - 1), dropped)
    return array_join(transform(sort_array(kept), lambda place: lines[place]), "\n")
