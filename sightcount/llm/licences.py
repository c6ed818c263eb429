"""Licence notice detection: classify paragraphs by family, then confirm by template matching."""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, arrow_udf, coalesce, lit, struct, transform

from sightcount.llm.frames import (
    count_by_class,
    random_excerpt,
    sample_per_class,
    unpack_doc,
    sanitize_utf8,
)
from sightcount.llm.kernels.arrays import flatten_bytes, text_blocks
from sightcount.llm.kernels.sparse_regression import Classifier, Features, Vocabulary
from sightcount.llm.licence_notices import (
    GRANT_TEMPLATES,
    LICENCES,
    HARD_NEGATIVES,
    MENTION_TEMPLATES,
    Licence,
)

UNKNOWN = "unknown"

_PROPRIETARY = "proprietary"
_EXCERPT_CHARS = 1_500
_EXAMPLES_PER_FAMILY = 300
_SENTENCE_TERMINATORS = np.frombuffer(b".!?\n", np.uint8)

_FINDINGS_TYPE = (
    "array<struct<start: long, end: long, family: string, probability: double, licence: string,"
    " similarity: double, confirmed: boolean>>"
)
_ARROW_FINDING_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "family": pa.string(),
        "probability": pa.float64(),
        "licence": pa.string(),
        "similarity": pa.float64(),
        "confirmed": pa.bool_(),
    }
)


class LicenceModel:
    """A paragraph classifier and its licence templates. Model size is independent of the corpus."""

    def __init__(self, licences: Sequence[Licence], min_similarity: float):
        self.min_similarity = min_similarity
        self.families = [
            UNKNOWN,
            *dict.fromkeys(licence.family for licence in licences),
        ]
        self.licences, self.names, self.templates = zip(
            *_build_templates(licences), strict=True
        )
        self.labels = np.array(
            [self.families.index(licence.family) for licence in self.licences]
        )

        vocabulary = Vocabulary(
            pa.array([*self.templates, *self._mentions(), *HARD_NEGATIVES])
        )
        self.classifier = Classifier(vocabulary, len(self.families))
        template_features, name_features = (
            vocabulary.features(pa.array(texts))
            for texts in (self.templates, self.names)
        )
        self._parts = name_features, template_features.without(name_features)

    def train(self, background_texts: list[str]) -> None:
        """Train on augmented templates, using unmatched background paragraphs as negatives."""
        paragraphs = _split_paragraphs(pa.array(background_texts, pa.string()))[0]
        features = self.classifier.vocabulary.features(paragraphs)
        negatives = [
            text
            for row, text in enumerate(paragraphs.to_pylist())
            if self._similarities(features, row).max() < self.min_similarity
        ]
        examples = list(self._examples([*negatives, *HARD_NEGATIVES], random.Random(0)))
        random.Random(0).shuffle(examples)
        texts, labels = zip(*examples, strict=True)
        texts = pa.array(texts)
        labels = np.array(labels)
        n_held_out = len(examples) // 4
        self.classifier.fit(texts[n_held_out:], labels[n_held_out:])
        self.classifier.calibrate(texts[:n_held_out], labels[:n_held_out])

    def scan(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's findings, one per paragraph classified as a licence family."""
        paragraphs, text_indices, starts, ends = _split_paragraphs(texts)
        features = self.classifier.vocabulary.features(paragraphs)
        probabilities = self.classifier.probabilities(features)
        labels = probabilities.argmax(axis=1)
        findings = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(labels):
            in_family = self.labels == labels[row]
            similarities = np.where(in_family, self._similarities(features, row), -1)
            best_idx = similarities.argmax()
            confirmed = bool(similarities[best_idx] >= self.min_similarity)
            prediction = self.families[labels[row]], float(probabilities[row].max())
            match = (
                self.licences[best_idx].identifier,
                similarities[best_idx],
                confirmed,
            )
            findings[text_indices[row]].append(
                (starts[row], ends[row], *prediction, *match)
            )
        return pa.array(findings, pa.list_(_ARROW_FINDING_TYPE))

    def _similarities(self, features: Features, row: int) -> np.ndarray:
        """Return a row's n-gram containment per template: the lower of its name and body scores."""
        absent_mask = np.ones(len(self.classifier.weights))
        absent_mask[
            features.columns[slice(*np.searchsorted(features.rows, [row, row + 1]))]
        ] = 0
        return 1 - np.maximum(*(part.row_means(absent_mask) for part in self._parts))

    def _mentions(self) -> list[str]:
        names = dict.fromkeys(
            name for licence in self.licences for name in licence.names
        )
        return [
            template.format(name) for name in names for template in MENTION_TEMPLATES
        ]

    def _examples(
        self, negatives: list[str], rng: random.Random
    ) -> Iterator[tuple[str, int]]:
        words = " ".join(negatives).split()

        def augment(notice: str, rights_reserved: bool) -> str:
            if len(parts := notice.split()) > 8 and rng.random() < 0.3:
                parts[rng.randrange(len(parts) // 2)] = rng.choice(words)
            if rng.random() < 0.3:
                copyright_line = (
                    f"Copyright {rng.randrange(1990, 2030)} {rng.choice(words)}."
                )
                parts.insert(
                    0, copyright_line + " All rights reserved." * rights_reserved
                )
            if rng.random() < 0.4:
                parts = [rng.choice(negatives), *parts, rng.choice(negatives)]
            return " ".join(parts)

        for label in range(1, len(self.families)):
            templates = [
                self.templates[i] for i in np.flatnonzero(self.labels == label)
            ]
            for i in range(max(_EXAMPLES_PER_FAMILY, len(templates))):
                yield augment(
                    templates[i % len(templates)], rights_reserved=rng.random() < 0.5
                ), label

        # The unknown class must also cover grants of licences outside the known families.
        unknown_grants = [
            rng.choice(GRANT_TEMPLATES).format(
                " ".join(rng.choices(words, k=2)) + suffix
            )
            for suffix in ("", " License", " Public License, version 2.0")
            for _ in range(_EXAMPLES_PER_FAMILY // 2)
        ]
        for text in (*unknown_grants, *self._mentions(), *10 * HARD_NEGATIVES):
            yield augment(text, rights_reserved=False), 0
        yield from ((text, 0) for text in negatives)


def train_licence_model(
    docs: DataFrame,
    licences: Sequence[Licence] = LICENCES,
    sample_size: int = 400,
    min_similarity: float = 0.8,
) -> LicenceModel:
    """Train on the licence templates, drawing negatives from ``sample_size`` document excerpts."""
    texts = docs.select(
        "doc_id", sanitize_utf8().alias("text"), lit("prose").alias("kind")
    )
    class_counts = count_by_class(texts, "kind", most_classes=1)
    sample = sample_per_class(
        texts, "kind", class_counts, sample_size, by=["doc_id", "text"]
    )
    excerpts = sample.select("place", random_excerpt(lit(_EXCERPT_CHARS)))
    model = LicenceModel(licences, min_similarity)
    model.train([text for _, text in sorted(excerpts.collect())])
    return model


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Classify every paragraph of each ``text``, without a shuffle.

    A paragraph ends at a blank line or a line ending in a sentence terminator. Returns every row of
    ``docs``, including duplicates, with these columns added or replaced:

    ``findings``
        One entry per paragraph classified as a notice: its ``start`` and ``end`` byte offsets, the
        predicted ``family`` and its ``probability``, the closest ``licence`` in that family, its
        ``similarity``, and whether the template match ``confirmed`` the prediction.
    ``family``, ``licence``, ``probability``
        Taken from the most probable confirmed finding. Licence grants rank above proprietary
        notices, and ties go to the earliest. If none is confirmed, as for null or empty text,
        ``family`` is ``unknown`` and the others are null.
    """

    @arrow_udf(_FINDINGS_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.scan(texts[rows]) for rows in text_blocks(texts)]
        )

    scanned_docs = docs.select(
        struct("*").alias("doc"), scan(sanitize_utf8()).alias("findings")
    )
    ranked_findings = transform(
        F.filter("findings", lambda finding: finding.confirmed),
        lambda finding: struct(
            finding.family == _PROPRIETARY, -finding.probability, finding.alias("it")
        ),
    )
    best_finding = array_min(ranked_findings)["it"]
    return unpack_doc(
        scanned_docs,
        findings=scanned_docs.findings,
        family=coalesce(best_finding.family, lit(UNKNOWN)),
        licence=best_finding.licence,
        probability=best_finding.probability,
    )


def _build_templates(licences: Sequence[Licence]) -> list[tuple[Licence, str, str]]:
    """Return a (licence, identifying phrase, full text) tuple for each template.

    Sorted by descending phrase length, so the more specific template wins when two match fully.
    """
    templates = [
        (licence, text, text) for licence in licences for text in licence.passages
    ]
    templates += [
        (licence, name, grant.format(name))
        for licence in licences
        if licence.family != _PROPRIETARY
        for name in (licence.identifier, *licence.names)
        for grant in GRANT_TEMPLATES
    ]
    return sorted(templates, key=lambda template: -len(template[1]))


def _split_paragraphs(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return all paragraphs, their text indices, and their start and end byte offsets per text."""
    data, offsets = flatten_bytes(texts)
    newlines = np.flatnonzero(data == ord("\n"))
    line_ends = newlines - 1 - (data[newlines - 1] == ord("\r"))
    in_same_text = line_ends >= offsets[np.searchsorted(offsets, newlines, "right") - 1]
    ends_paragraph = np.isin(data[line_ends[in_same_text]], _SENTENCE_TERMINATORS)
    bounds = np.union1d(offsets, newlines[in_same_text][ends_paragraph] + 1)
    text_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    buffers = pa.py_buffer(bounds), pa.py_buffer(data)
    paragraphs = pa.LargeStringArray.from_buffers(len(text_indices), *buffers)
    return (
        paragraphs,
        text_indices,
        bounds[:-1] - offsets[text_indices],
        bounds[1:] - offsets[text_indices],
    )
