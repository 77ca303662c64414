"""Identify a text's language by selecting the Kneser-Ney character model with the lowest cross-entropy.

Spark counts the n-grams of all labelled texts in five folds. Cross-validation then calibrates two values: the inverse
temperature that converts cross-entropy margins to probabilities, and the tolerance for cross-entropy above a language's
median. ``least_tolerance`` sets a lower bound on that tolerance. Texts that exceed the tolerance, such as those in a
language absent from the training data, are rejected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    broadcast,
    col,
    create_map,
    desc,
    lit,
    octet_length,
    percentile,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tillflow.llm.arrays import (
    to_list_array,
    factorize,
    from_list_array,
    parent_indices,
)
from tillflow.llm.kneser_ney import (
    CharacterModel,
    extract_character_ngrams,
    cross_entropies,
)
from tillflow.llm.runtime import (
    make_arrow_udf,
    is_sampled,
    map_batches,
    prepare_session,
    write_to_scratch,
    sanitize_text,
    with_struct_fields,
)
from tillflow.operators.relational import union_all

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
_FOLD_COLUMNS = [f"fold_{fold}" for fold in range(5)]
_INVERSE_TEMPERATURES = np.geomspace(0.01, 10, 61)
# Histogram resolution for quantiles. Histogram size depends on the cross-entropy range, not on the corpus size.
_STEPS_PER_BIT = 10_000
# Text length at which sampling noise in cross-entropy equals the content-driven variation among long texts.
_SHRINKAGE_LENGTH = 200


@dataclass(frozen=True)
class LanguageModels:
    """One character model per language, plus calibration parameters. Uncalibrated models have infinite tolerance.

    ``tolerance`` is the rejection threshold: the greater of ``calibrated_tolerance`` and the minimum set in training.
    """

    order: int
    languages: list[str]
    models: list[CharacterModel]
    usual_bits: np.ndarray
    tolerance: float = math.inf
    sharpness: float = 1.0
    calibrated_tolerance: float = math.inf


def train_language_models(
    labelled: DataFrame,
    order: int = 4,
    sample_bytes: int | None = None,
    max_grams: int = 2_000_000,
    false_rejections: float = 0.001,
    least_tolerance: float = 1.5,
) -> LanguageModels:
    """Train one model per language from ``text`` and ``lang``. Rows with no label or no letters are ignored.

    Each model is trained on all distinct, untruncated texts in its language, or on a sample of about ``sample_bytes``
    bytes if set. The ``max_grams`` budget is split evenly across languages, each keeping its most frequent n-grams,
    which bounds the data collected and broadcast. All training texts are also used to calibrate the tolerance, for a
    false rejection rate of about ``false_rejections`` on in-distribution texts.

    ``least_tolerance`` is the minimum tolerance in bits per character. Overriding a tighter calibration rejects fewer
    texts: it keeps the outliers of a clean corpus, but also texts in unknown languages that score as well. Set it to 0
    to rely on calibration alone.
    """
    labelled = labelled.filter(col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    sizes = (
        labelled.groupBy("lang")
        .agg(F.sum(octet_length("text")))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    if not sizes:
        return LanguageModels(order, [], [], np.empty(0))

    if sample_bytes is not None:
        fractions = [
            lit(value)
            for lang, size in sizes
            for value in (lang, sample_bytes / max(size, 1))
        ]
        labelled = labelled.filter(
            is_sampled("text", create_map(*fractions)[col("lang")])
        )
    texts = labelled.distinct().withColumn(
        "fold", pmod(xxhash64("text", lit(1)), lit(len(_FOLD_COLUMNS)))
    )
    counts = _top_ngrams(texts, order, max_grams // len(sizes))
    if not len(counts):
        return LanguageModels(order, [], [], np.empty(0))

    trained = _estimate_models(counts, counts["total"], order)
    cv_scores = _cross_validate(texts, counts, order)
    median_bits, threshold = _fit_rejection_threshold(
        cv_scores, len(trained.languages), false_rejections
    )
    return replace(
        trained,
        usual_bits=median_bits,
        tolerance=max(threshold, least_tolerance),
        sharpness=_fit_inverse_temperature(cv_scores),
        calibrated_tolerance=threshold,
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, its ``cross_entropy`` in bits and ``rejected`` to every row.

    Predictions use only ``text``, without truncation. Rejected texts still get the closest language, and ties are
    broken alphabetically. Null texts and texts without letters are labelled ``und``, scored 0 and rejected. If no
    languages were trained, all other texts are also ``und`` but are not rejected. Existing columns are preserved unless
    they share a name with an output column.
    """
    models_bc = prepare_session(docs.sparkSession).sparkContext.broadcast(models)
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    predict_udf = make_arrow_udf(
        docs.sparkSession, lambda texts: _predict(texts, models_bc.value), schema
    )
    return with_struct_fields(docs, predict_udf(sanitize_text()))


def drop_rejected(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Drop the rows that :func:`identify_languages` rejects and return the rest unchanged."""
    predictions = identify_languages(
        docs.select(struct("*").alias("document"), "text"), models
    )
    return predictions.filter(~col("rejected")).select("document.*")


def _top_ngrams(texts: DataFrame, order: int, max_per_language: int) -> pa.Table:
    """Return each language's most frequent n-grams with their per-fold and ``total`` counts."""
    schema = ", ".join(
        ["lang string, gram string", *(f"{fold} long" for fold in _FOLD_COLUMNS)]
    )
    counts = map_batches(texts, partial(_count_ngrams, order=order), schema).groupBy(
        "lang", "gram"
    )
    counts = counts.agg(*[F.sum(fold).alias(fold) for fold in _FOLD_COLUMNS])
    counts = write_to_scratch(counts.withColumn("total", sum(map(col, _FOLD_COLUMNS))))

    # Each language is ranked in a single task, so first prune n-grams too rare to rank within the limit.
    window = Window.partitionBy("lang")
    num_preceding = F.sum("count").over(window.orderBy(desc("total"))) - col("count")
    top_freqs = (
        counts.groupBy("lang", "total")
        .count()
        .withColumn("ahead", num_preceding)
        .filter(col("ahead") < max_per_language)
    )
    rank = row_number().over(window.orderBy(desc("total"), "gram"))
    ranked = counts.join(
        broadcast(top_freqs), ["lang", "total"], "left_semi"
    ).withColumn("rank", rank)
    return ranked.filter(col("rank") <= max_per_language).drop("rank").toArrow()


def _count_ngrams(batch: pa.RecordBatch, order: int) -> dict:
    ngrams = extract_character_ngrams(batch["text"], order)
    row_idx = parent_indices(np.diff(ngrams.bounds))
    group_ids, unique_idx = factorize(
        factorize(batch["lang"])[0].astype(np.int64)[row_idx] << 32 | ngrams.codes
    )
    counts = np.bincount(
        batch["fold"].to_numpy()[row_idx] * len(unique_idx) + group_ids,
        minlength=len(_FOLD_COLUMNS) * len(unique_idx),
    )
    ngram_strings = ngrams.distinct[ngrams.codes[unique_idx]].view(f"U{order}").ravel()
    keys = {
        "lang": batch["lang"].take(row_idx[unique_idx]),
        "gram": pa.array(ngram_strings.tolist(), pa.string()),
    }
    return keys | dict(zip(_FOLD_COLUMNS, counts.reshape(len(_FOLD_COLUMNS), -1)))


def _estimate_models(
    ngrams: pa.Table, counts: pa.ChunkedArray, order: int
) -> LanguageModels:
    languages = sorted(ngrams["lang"].unique().to_pylist())
    models = []
    ngram_counts = ngrams.select(["lang", "gram"]).append_column("n", counts)
    for language in languages:
        lang_ngrams = ngram_counts.filter(
            (pc.field("lang") == language) & (pc.field("n") > 0)
        )
        code_points = (
            np.array(lang_ngrams["gram"].to_pylist(), f"U{order}")
            .view(np.uint32)
            .reshape(-1, order)
        )
        models.append(CharacterModel.estimate(code_points, lang_ngrams["n"].to_numpy()))
    return LanguageModels(order, languages, models, np.zeros(len(languages)))


def _cross_validate(texts: DataFrame, counts: pa.Table, order: int) -> DataFrame:
    """Return the label index (``truth``), ``length`` and out-of-fold ``bits`` for each text that contains a letter."""

    def score_fold(fold: int) -> DataFrame:
        fold_models = _estimate_models(
            counts, pc.subtract(counts["total"], counts[_FOLD_COLUMNS[fold]]), order
        )
        models_bc = texts.sparkSession.sparkContext.broadcast(fold_models)

        def score_batch(batch: pa.RecordBatch) -> dict:
            ngrams = extract_character_ngrams(batch["text"], order)
            bits = cross_entropies(models_bc.value.models, ngrams)
            entropy_lists = to_list_array(
                bits.ravel(), np.arange(len(bits) + 1) * bits.shape[1]
            )
            labels = pc.index_in(batch["lang"], pa.array(models_bc.value.languages))
            return {
                "truth": labels,
                "length": np.diff(ngrams.bounds),
                "bits": entropy_lists,
            }

        return map_batches(
            texts.filter(col("fold") == fold),
            score_batch,
            "truth int, length long, bits array<double>",
        )

    return write_to_scratch(
        union_all([score_fold(fold) for fold in range(len(_FOLD_COLUMNS))]).filter(
            col("length") > 0
        )
    )


def _fit_inverse_temperature(cv_scores: DataFrame) -> float:
    """Grid-search the inverse temperature (``sharpness``) that maximises the likelihood of the labels."""

    def sum_log_likelihoods(batch: pa.RecordBatch) -> dict:
        bits = from_list_array(batch["bits"])[0].to_numpy().reshape(len(batch), -1)
        lengths = batch["length"].to_numpy()
        label_idx = (np.arange(len(batch)), batch["truth"].to_numpy())
        scores = (
            _log_probabilities(bits, lengths, candidate)
            for candidate in _INVERSE_TEMPERATURES
        )
        label_ll, uniform_ll = zip(
            *[
                (log_probs[label_idx].sum(), log_probs.mean(axis=1).sum())
                for log_probs in scores
            ]
        )
        return {
            "sharpness": _INVERSE_TEMPERATURES,
            "texts": np.full(len(label_ll), len(batch)),
            "own": label_ll,
            "even": uniform_ll,
        }

    grouped = map_batches(
        cv_scores,
        sum_log_likelihoods,
        "sharpness double, texts long, own double, even double",
    ).groupBy("sharpness")
    # Smooth the labels as in Platt scaling, so that a perfectly classified corpus doesn't push every score to 1.
    smoothing = 1 / (F.sum("texts") + 2)
    log_likelihoods = grouped.agg(
        ((1 - smoothing) * F.sum("own") + smoothing * F.sum("even")).alias("fit")
    )
    return log_likelihoods.orderBy(desc("fit"), "sharpness").first()["sharpness"]


def _fit_rejection_threshold(
    cv_scores: DataFrame, num_languages: int, false_rejections: float
) -> tuple[np.ndarray, float]:
    """Return each language's median cross-entropy and the ``1 - false_rejections`` quantile of excess cross-entropy.

    Only correctly classified texts are used.
    """
    correct_df = cv_scores.filter(
        array_position("bits", array_min("bits")) == col("truth") + 1
    )
    correct_df = correct_df.select("truth", "length", array_min("bits").alias("least"))
    histograms = correct_df.groupBy(
        "truth", F.round(col("least") * _STEPS_PER_BIT).alias("step")
    ).count()
    medians = dict(
        histograms.groupBy("truth").agg(percentile("step", 0.5, col("count"))).collect()
    )
    median_bits = (
        np.array([medians.get(label, np.inf) for label in range(num_languages)])
        / _STEPS_PER_BIT
    )
    if not medians:
        return median_bits, math.inf

    def bin_excess_entropy(batch: pa.RecordBatch) -> dict:
        labels, lengths, min_bits = (column.to_numpy() for column in batch.columns)
        return {
            "step": np.ceil(
                _excess_cross_entropy(min_bits, median_bits[labels], lengths)
                * _STEPS_PER_BIT
            ).astype(np.int64)
        }

    histogram = (
        map_batches(correct_df, bin_excess_entropy, "step long")
        .groupBy("step")
        .count()
        .toArrow()
        .sort_by("step")
    )
    cum_counts = np.cumsum(histogram["count"].to_numpy())
    quantile_idx = np.searchsorted(
        cum_counts,
        math.ceil((cum_counts[-1] - 1) * (1 - false_rejections)),
        side="right",
    )
    return median_bits, histogram["step"][quantile_idx].as_py() / _STEPS_PER_BIT


def _log_probabilities(
    bits: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return per-language log probabilities. Logits scale with sqrt(length) because characters aren't independent."""
    logits = (
        sharpness * np.sqrt(lengths)[:, None] * (bits.min(axis=1, keepdims=True) - bits)
    )
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _excess_cross_entropy(
    bits: np.ndarray, usual: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return (bits - usual) / np.sqrt(1 + _SHRINKAGE_LENGTH / np.maximum(lengths, 1))


def _predict(texts: pa.Array, trained: LanguageModels) -> pa.StructArray:
    ngrams = extract_character_ngrams(texts, trained.order)
    lengths = np.diff(ngrams.bounds)
    scorable = (lengths > 0) & bool(trained.languages)
    best_idx = np.full(len(texts), -1)
    score = np.zeros(len(texts))
    min_bits = np.zeros(len(texts))
    rejected = lengths == 0
    if scorable.any():
        bits = cross_entropies(trained.models, ngrams)[scorable]
        lengths = lengths[scorable]
        best_idx[scorable], min_bits[scorable] = bits.argmin(axis=1), bits.min(axis=1)
        score[scorable] = np.exp(
            _log_probabilities(bits, lengths, trained.sharpness).max(axis=1)
        )
        rejected[scorable] = (
            _excess_cross_entropy(
                min_bits[scorable], trained.usual_bits[best_idx[scorable]], lengths
            )
            > trained.tolerance
        )
    predicted_langs = pa.array([UNDETERMINED, *trained.languages]).take(best_idx + 1)
    columns = [predicted_langs, score, pa.array(min_bits, mask=~scorable), rejected]
    return pa.StructArray.from_arrays(
        columns, ["lang_pred", "score", "cross_entropy", "rejected"]
    )
