"""Detect licence notices with a paragraph classifier, and verify them against the licence templates.

The classifier is a multinomial logistic regression on binary word unigram and bigram features. Its classes are the
licence families, ordinary prose (``none``) and notices of unlisted licences (``unknown``). It is trained on noisy
copies of the templates embedded in paragraphs sampled from the corpus, so no manual labelling is needed.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    get,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tillflow.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    find,
    from_binary_array,
    parent_indices,
    row_hashes,
    row_sums,
    sliding_windows,
)
from tillflow.llm.license_templates import NOTICE_TEMPLATES, standard_templates
from tillflow.llm.runtime import (
    make_arrow_udf,
    prepare_session,
    flatten_structs,
    sanitize_text,
)
from tillflow.llm.words import split_terms

NONE, UNKNOWN = "none", "unknown"
_FINDINGS_TYPE = "array<struct<family string, probability double, similarity double, start long, end long>>"
_LEGAL_TERMS_PATTERN = r"(?i)licen[cs]|copyright|rights|permi(ssion|tted)|public domain|proprietary|prohibited|\bunder\b"
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\n"))
_FILTER_BITS = 18


@dataclass(frozen=True)
class LicenseModel:
    """Classifier parameters and template weights. ``labels`` starts with ``none`` and ``unknown``; ``grams`` is sorted.

    ``templates`` maps each family to a matrix of n-gram weights with one row per template. Each row sums to 1.
    """

    labels: list[str]
    grams: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    templates: dict[str, np.ndarray]
    temperature: float = 1.0
    min_probability: float = 0.5

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return class probabilities, with one row per paragraph and one column per label."""
        logits = (
            row_sums(self.weights[features], offsets) + self.intercepts
        ) / self.temperature
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    prose_sample_size: int = 2_000,
    examples_per_label: int = 300,
    unknown_error_rate: float = 0.01,
) -> LicenseModel:
    """Fit and calibrate a model on each family's ``templates``, which default to the standard templates.

    Up to ``prose_sample_size`` corpus lines, sampled by hash, serve as ordinary prose. A separate calibration set
    determines the temperature and a probability threshold that at most ``unknown_error_rate`` of unlisted licences reach.
    """
    templates = templates or standard_templates()
    labels = [NONE, UNKNOWN, *templates]
    prose = _sample_prose(docs, prose_sample_size)
    template_texts = pa.array(
        [template for family in templates.values() for template in family]
    )
    vocabulary = np.unique(_hash_ngrams(template_texts)[1])

    texts, targets = _generate_training_examples(
        templates, prose, examples_per_label, random.Random(0)
    )
    weights, intercepts = _fit_classifier(
        docs.sparkSession,
        *_extract_features(texts, vocabulary),
        targets,
        len(vocabulary),
    )
    model = LicenseModel(
        labels,
        vocabulary,
        weights,
        intercepts,
        _compute_template_weights(templates, vocabulary),
    )

    texts, targets = _generate_training_examples(
        templates, prose, examples_per_label, random.Random(1)
    )
    features = _extract_features(texts, vocabulary)
    rows = np.arange(len(targets))
    candidates = (
        replace(model, temperature=float(temperature))
        for temperature in np.geomspace(0.25, 4, 17)
    )
    model = max(
        candidates,
        key=lambda candidate: np.log(
            candidate.probabilities(*features)[rows, targets] + 1e-12
        ).sum(),
    )
    false_match_probs = model.probabilities(*features)[
        targets == labels.index(UNKNOWN), 2:
    ].max(axis=1)
    return replace(
        model,
        min_probability=max(
            float(np.quantile(false_match_probs, 1 - unknown_error_rate)),
            model.min_probability,
        ),
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.6
) -> DataFrame:
    """Scan every paragraph of ``text`` and add the ``license``, ``licenses`` and ``findings`` columns.

    A paragraph ends at a blank line or at a line break after a sentence. Each paragraph not classified as prose yields
    a finding with its byte range. A finding is assigned a family only if it meets the model's probability threshold and
    contains at least ``min_similarity`` of one of that family's templates; otherwise it is ``unknown``. ``licenses``
    lists the identified families. ``license`` is the first one in the text, falling back to ``unknown`` if there are
    findings and ``none`` if not (including null and empty texts). Other columns pass through, unless they share a name
    with a new column.
    """
    broadcast_model = prepare_session(docs.sparkSession).sparkContext.broadcast(model)
    scan_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: _detect_licenses(texts, broadcast_model.value, min_similarity),
        _FINDINGS_TYPE,
    )
    scanned = docs.select(
        struct("*").alias("row"), scan_udf(sanitize_text()).alias("findings")
    )
    known_families = array_remove("findings.family", UNKNOWN)
    primary_license = coalesce(
        get(known_families, 0), get("findings.family", 0), lit(NONE)
    )
    new_fields = struct(
        primary_license.alias("license"),
        sort_array(array_distinct(known_families)).alias("licenses"),
        "findings",
    )
    return flatten_structs(scanned.select("row", new_fields.alias("added")))


def _sample_prose(docs: DataFrame, sample_size: int) -> list[str]:
    """Sample one line each from up to ``sample_size`` documents. Long lines and legal text are dropped as poor examples."""
    lines = docs.select(
        split(sanitize_text(), "\n").alias("lines"), xxhash64("text").alias("key")
    )
    candidates = lines.select(
        "key", get("lines", pmod("key", size("lines")).cast("int")).alias("line")
    )
    short_line = when(octet_length("line").between(1, 2_000), col("line")).alias("line")
    sample = candidates.select("key", short_line).orderBy("key").limit(sample_size)
    return sorted(
        {
            row.line
            for row in sample.filter(~col("line").rlike(_LEGAL_TERMS_PATTERN)).collect()
        }
    ) or [""]


def _generate_training_examples(
    templates: Mapping[str, Sequence[str]],
    prose: list[str],
    count: int,
    rng: random.Random,
) -> tuple[pa.Array, np.ndarray]:
    """Return synthetic paragraphs and their label indices."""
    template_words = [
        word
        for family in templates.values()
        for template in family
        for word in template.split()
    ]
    boilerplate_words = sorted(
        {word for template in NOTICE_TEMPLATES for word in template.split()}
    )

    def augment_notice(notice: str) -> str:
        words = notice.split()
        protected = [
            len(words) < 5 or (len(words) < 12 and word not in boilerplate_words)
            for word in words
        ]
        noisy_words = [
            word if is_protected or rng.random() > 0.15 else "perhaps"
            for word, is_protected in zip(words, protected)
        ]
        copyright_lines = ["Copyright the authors. All rights reserved."] * (
            bool(notice) and rng.random() < 0.15
        )
        # Add isolated legal terms to all classes, and licence names to prose, so the model relies on word combinations.
        distractors = rng.choices(
            boilerplate_words if notice else template_words,
            k=rng.randrange(4 if notice else 12),
        )
        context = [
            *rng.choices(prose, k=rng.randrange(3)),
            *(f"{word} perhaps" for word in distractors),
            *copyright_lines,
        ]
        return " ".join([*context, *noisy_words])

    unlisted = [
        template.format(name)
        for template in NOTICE_TEMPLATES
        for name in ("the Other License", "the Other Public License")
    ]
    unlisted += [
        template.format("the Other License, Version 2.0")
        for template in NOTICE_TEMPLATES
    ]
    notices_by_label = [
        [""] * 5 * count,
        *(rng.choices(notices, k=count) for notices in (unlisted, *templates.values())),
    ]
    texts = [
        augment_notice(notice) for notices in notices_by_label for notice in notices
    ]
    return pa.array(texts), parent_indices(
        np.array([len(notices) for notices in notices_by_label])
    )


def _fit_classifier(
    spark: SparkSession,
    features: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
    num_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    rows = [
        (float(label), SparseVector(num_features, indices, np.ones(len(indices))))
        for label, indices in zip(targets, np.split(features, offsets[1:-1]))
    ]
    train_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), ["label", "features"]
    )
    model = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=50
    ).fit(train_df)
    return (
        np.ascontiguousarray(model.coefficientMatrix.toArray().T, np.float32),
        model.interceptVector.toArray(),
    )


def _compute_template_weights(
    templates: Mapping[str, Sequence[str]], vocabulary: np.ndarray
) -> dict[str, np.ndarray]:
    """Weight n-grams by inverse family frequency, so a licence's name counts more than shared boilerplate."""
    presence = {}
    for family, template_texts in templates.items():
        features, offsets = _extract_features(pa.array(template_texts), vocabulary)
        presence[family] = np.zeros((len(template_texts), len(vocabulary)), np.float32)
        presence[family][parent_indices(np.diff(offsets)), features] = 1
    family_freq = sum(matrix.max(axis=0) for matrix in presence.values())
    return {
        family: matrix / family_freq / (matrix / family_freq).sum(axis=1, keepdims=True)
        for family, matrix in presence.items()
    }


def _hash_ngrams(paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph index and hash of every unigram and bigram."""
    terms = split_terms(paragraphs)
    rows = parent_indices(terms.counts)
    hashes = terms.hashes()
    same_row = rows[1:] == rows[:-1]
    return np.concatenate([rows, rows[1:][same_row]]), np.concatenate(
        [hashes, row_hashes(sliding_windows(hashes, 2))[same_row]]
    )


def _extract_features(
    paragraphs: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vocabulary indices of each paragraph's n-grams, as a flat array and its offsets."""
    rows, hashes = _hash_ngrams(paragraphs)
    # Most n-grams are out of vocabulary, and a hash prefix filter rejects them more cheaply than a search.
    prefix_filter = np.zeros(2**_FILTER_BITS, bool)
    prefix_filter[vocabulary >> (64 - _FILTER_BITS)] = True
    candidates = np.flatnonzero(
        prefix_filter[(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
    )
    features = find(vocabulary, hashes[candidates])
    pairs = np.sort((rows[candidates] << 32 | features)[features >= 0])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs & 0xFFFFFFFF, lengths_to_offsets(
        np.bincount(pairs >> 32, minlength=len(paragraphs))
    )


def _find_paragraph_boundaries(
    data: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    newlines = np.flatnonzero(data[2:] == ord("\n")) + 2
    preceding_bytes = np.where(
        data[newlines - 1] == ord("\r"), data[newlines - 2], data[newlines - 1]
    )
    return np.union1d(text_offsets, newlines[_ENDS_SENTENCE[preceding_bytes]] + 1)


def _detect_licenses(
    texts: pa.Array, model: LicenseModel, min_similarity: float
) -> pa.ListArray:
    data, text_offsets = from_binary_array(texts)
    boundaries = _find_paragraph_boundaries(data, text_offsets)
    features, offsets = _extract_features(
        to_binary_array(data, boundaries).view(pa.string()), model.grams
    )
    probabilities = model.probabilities(features, offsets)
    notices = np.flatnonzero(probabilities[:, 0] < 0.5)
    predictions = probabilities[notices, 1:].argmax(axis=1) + 1
    probability = probabilities[notices, predictions]
    similarity = np.zeros(len(notices))
    families = []

    for i, (paragraph, label) in enumerate(zip(notices, predictions)):
        family = model.labels[label]
        if family != UNKNOWN:
            paragraph_features = features[offsets[paragraph] : offsets[paragraph + 1]]
            similarity[i] = min(
                model.templates[family][:, paragraph_features].sum(axis=1).max(), 1
            )
        is_confirmed = (
            probability[i] >= model.min_probability and similarity[i] >= min_similarity
        )
        families.append(family if is_confirmed else UNKNOWN)

    rows = np.searchsorted(text_offsets, boundaries[notices], "right") - 1
    start = boundaries[notices] - text_offsets[rows]
    end = boundaries[notices + 1] - text_offsets[rows]
    columns = [pa.array(families, pa.string()), probability, similarity, start, end]
    findings = pa.StructArray.from_arrays(
        columns, ["family", "probability", "similarity", "start", "end"]
    )
    return to_list_array(
        findings, lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    )
