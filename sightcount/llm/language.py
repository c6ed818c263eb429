"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is parsed into the longest phrases that also occur in a language's *exemplar* (reference
text). The phrase count times the bits needed to encode a phrase estimates the text's cross entropy
with that language. The language with the lowest estimate is predicted.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, ceil, col, count, struct

from sightcount.llm.frames import (
    count_by_class,
    random_excerpt,
    sample_per_class,
    unpack_doc,
    sanitize_utf8,
)
from sightcount.llm.kernels.arrays import (
    expand_counts,
    flatten_bytes,
    counts_to_offsets,
    text_blocks,
    translate_bytes,
)
from sightcount.llm.kernels.suffix_automaton import SuffixAutomaton
from sightcount.llm.kernels.words import normalize_texts

UNDETERMINED = "und"

_SPACE = ord(" ")
_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
# Texts are parsed in segments of this many bytes. Phrases never cross a segment boundary.
_SEGMENT_LENGTH = 256
_BLOCK_BYTES = 2**22
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language, ordered by descending document count."""

    automata: dict[str, SuffixAutomaton]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        scorable = scorable & bool(self.automata)
        data, offsets = _normalize_letters(texts)
        counts = -(-np.diff(offsets) // _SEGMENT_LENGTH)
        text_ids, segment_idx = expand_counts(counts)
        segment_offsets = np.append(
            offsets[text_ids] + segment_idx * _SEGMENT_LENGTH, len(data)
        )
        bits = np.zeros((max(len(self.automata), 1), len(text_ids)))
        for row, automaton in enumerate(self.automata.values()):
            bits[row] = (
                automaton.count_phrases(data, segment_offsets)
                * automaton.bits_per_phrase
            )

        def average_per_byte(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                values, counts_to_offsets(counts)[:-1], axis=-1
            ) / np.diff(offsets)

        entropies = average_per_byte(bits)
        odds = np.exp2(bits.min(axis=0) - bits)
        best_lang = entropies.argmin(axis=0)
        posteriors = odds[best_lang[text_ids], np.arange(len(text_ids))] / odds.sum(
            axis=0
        )
        columns = {
            "lang_pred": pa.array([UNDETERMINED, *self.automata]).take(
                scorable * (best_lang + 1)
            ),
            "score": pa.array(
                scorable * average_per_byte(posteriors * np.diff(segment_offsets))
            ),
            "bits_per_byte": pa.array(entropies.min(axis=0), mask=~scorable),
        }
        return pa.record_batch(columns).to_struct_array()


def train_language_model(
    labelled_df: DataFrame,
    sample_docs: int = 256,
    exemplar_bytes: int = 2**16,
    all_exemplar_bytes: int = 2**21,
) -> LanguageModel:
    """Build one automaton per language from ``text`` and ``lang``, each in a separate task.

    Each language's exemplar consists of excerpts from a sample of ``sample_docs`` documents. Its
    length is capped at ``exemplar_bytes`` or an equal share of ``all_exemplar_bytes``, which bounds
    the model size. Training fails if that share is under 1 KiB. Rows with a null language or no
    letters are excluded from the exemplars.
    """
    valid_df = labelled_df.select(
        "doc_id", sanitize_utf8().alias("text"), "lang"
    ).dropna(subset="lang")
    counts = count_by_class(valid_df, "lang", most_classes=all_exemplar_bytes // 2**10)
    exemplar_bytes = min(exemplar_bytes, all_exemplar_bytes // max(len(counts), 1))
    valid_df = valid_df.filter(col("text").rlike(r"\p{L}"))

    # Take twice an equal share from each document, since some are too short to fill their share.
    excerpt_length = ceil(
        2 * exemplar_bytes / count("*").over(Window.partitionBy("lang"))
    )
    sample_df = sample_per_class(
        valid_df, "lang", counts, sample_docs, by=["doc_id", "text"]
    )
    sample_df = sample_df.withColumn("text", random_excerpt(excerpt_length))

    def build(excerpts: pa.Table) -> pa.Table:
        unique_texts = dict.fromkeys(excerpts.sort_by("place")["text"].to_pylist())
        exemplar, _ = _normalize_letters(pa.array([" ".join(unique_texts)]))
        automaton = SuffixAutomaton(exemplar[:exemplar_bytes].tobytes())
        return pa.table(
            {"lang": excerpts["lang"][:1], "automaton": [cloudpickle.dumps(automaton)]}
        )

    automata_df = sample_df.groupBy("lang").applyInArrow(
        build, "lang string, automaton binary"
    )
    automata = dict(automata_df.collect())
    return LanguageModel(
        {lang: pickle.loads(automata[lang]) for lang in counts if lang in automata}
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its full ``text``, without a shuffle.

    Returns all rows of ``docs``, including duplicates, adding or overwriting these columns:
    ``lang_pred``; ``score``, the expected fraction of the text in that language, which is low for
    short or mixed-language texts; and ``bits_per_byte``, the cross entropy. Ties go to the language
    with the most training documents. The values are ``und``, 0 and null if the text is null or has
    no letters, or if the model has no languages.
    """

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [
            model.predict(texts[rows]) for rows in text_blocks(texts, _BLOCK_BYTES)
        ]
        return pa.concat_arrays(predictions)

    df = docs.select(struct("*").alias("doc"), predict(sanitize_utf8()).alias("found"))
    return unpack_doc(
        df, **{name: df.found[name] for name in df.schema["found"].dataType.names}
    )


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase alphabetic words, separated and surrounded by single spaces."""
    space = pa.scalar(" ", texts.type)
    padded = pc.binary_join_element_wise(
        space, normalize_texts(texts), space, pa.scalar("", texts.type)
    )
    data, offsets = flatten_bytes(padded)
    data = translate_bytes(data, _LETTER_OR_SPACE)
    is_extra_space = (data == _SPACE) & (np.roll(data, 1) == _SPACE)
    is_extra_space[offsets[:-1]] = False
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )
