"""Language identification by lowest cross-entropy under per-language character models."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    col,
    exp,
    get,
    lit,
    log,
    make_valid_utf8,
    percentile_approx,
    pmod,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from wardlight.llm.arrays import to_list_array, segment_sums
from wardlight.llm.kneser_ney import (
    CharacterModel,
    Grams,
    compute_ngram_probabilities,
    train_models,
)
from wardlight.llm.runtime import Store, let, make_text_udf, workspace

UNDETERMINED = "und"

_MEASURES_TYPE = "struct<has_letter: boolean, length: long, entropies: array<double>>"
_CALIBRATION_FOLDS = 10
_SHARPNESS_GRID = [2.0**power for power in range(-3, 4)]
# Text length, in symbols, at which cross-entropy has twice the variance it has for long texts.
_SHRINKAGE_LENGTH = 100


def _compute_cross_entropies(
    models: list[CharacterModel], order: int, texts: pa.Array
) -> pa.Array:
    """Compute each text's cross-entropy under each model, in bits per symbol."""
    ngrams = Grams.of(texts, order)
    lengths = np.diff(ngrams.offsets)
    entropies = np.zeros((len(texts), len(models)))
    for column, probs in zip(
        entropies.T, compute_ngram_probabilities(models, ngrams.distinct)
    ):
        log_likelihoods = segment_sums(
            np.log2(probs).take(ngrams.numbers), ngrams.offsets, float
        )
        column[:] = -log_likelihoods / np.maximum(lengths, 1)
    entropy_lists = to_list_array(
        np.arange(len(texts) + 1) * len(models), entropies.ravel()
    )
    field_names = ["has_letter", "length", "entropies"]
    return pa.StructArray.from_arrays(
        [ngrams.has_letter, lengths, entropy_lists], field_names
    )


def _select_for_best_language(metrics: Column, values: list) -> Column:
    best_position = array_position(
        metrics["entropies"], array_min(metrics["entropies"])
    )
    return get(lit(values), (best_position - 1).cast("int"))


def _confidence(metrics: Column, entropy: Column, sharpness: float) -> Column:
    """Return the softmax probability, over all languages, of the language with ``entropy``."""
    scale = sharpness * sqrt(metrics["length"])
    odds = transform(metrics["entropies"], lambda other: exp(scale * (entropy - other)))
    return 1 / aggregate(odds, lit(0.0), lambda acc, x: acc + x)


def _excess_entropy(metrics: Column, typical_entropies: list[float]) -> Column:
    """Return the cross-entropy above the best language's typical value, shrunk for short texts."""
    excess = array_min(metrics["entropies"]) - _select_for_best_language(
        metrics, typical_entropies
    )
    return excess * sqrt(metrics["length"] / (metrics["length"] + _SHRINKAGE_LENGTH))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trained language models with calibrated confidence scores and a rejection threshold."""

    languages: list[str]
    measure: Callable[[Column], Column]
    typical_entropies: list[float]
    sharpness: float
    max_surprise: float

    def identify(self, text: Column) -> Column:
        """Return a struct of lang, score (0 to 1), cross_entropy and rejected for each text.

        The prediction uses the full text and nothing else. Ties go to the language that sorts
        first. A text that fits its best language poorly is rejected, but keeps that label. A null
        text or one without letters is ``und``, scores 0 and is rejected. If no models were trained,
        all other texts are also ``und``, but are not rejected. There is no shuffle, and duplicate
        rows, extra columns and empty tables need no special handling.
        """
        return let(self.measure(text), self._verdict)

    def _verdict(self, metrics: Column) -> Column:
        def build_prediction(*values: Column) -> Column:
            field_names = ("lang", "score", "cross_entropy", "rejected")
            return struct(
                *(lit(value).alias(name) for name, value in zip(field_names, values))
            )

        undetermined = build_prediction(
            UNDETERMINED, 0.0, lit(None).cast("double"), ~metrics["has_letter"]
        )
        if not self.languages:
            return undetermined
        min_entropy = array_min(metrics["entropies"])
        prediction = build_prediction(
            _select_for_best_language(metrics, self.languages),
            _confidence(metrics, min_entropy, self.sharpness),
            min_entropy,
            _excess_entropy(metrics, self.typical_entropies) > self.max_surprise,
        )
        return when(metrics["has_letter"], prediction).otherwise(undetermined)


def _calibrate(
    holdout_df: DataFrame, languages: list[str], false_rejection_rate: float
) -> tuple[list[float], float, float]:
    """Return the median cross-entropies, lowest-log-loss sharpness and rejection threshold."""
    metrics = col("measures")
    label_position = array_position(lit(languages).cast("array<string>"), col("lang"))
    label_entropy = get(metrics["entropies"], (label_position - 1).cast("int"))
    holdout_df = holdout_df.filter(metrics["has_letter"] & label_entropy.isNotNull())
    losses = [
        F.sum(-log(_confidence(metrics, label_entropy, candidate) + 1e-9))
        for candidate in _SHARPNESS_GRID
    ]
    lang_stats = (
        holdout_df.groupBy("lang")
        .agg(percentile_approx(label_entropy, 0.5), *losses)
        .collect()
    )
    if not lang_stats:
        return [0.0] * len(languages), 1.0, math.inf
    medians = {row[0]: row[1] for row in lang_stats}
    typical_entropies = [medians.get(lang, max(medians.values())) for lang in languages]
    sharpness = _SHARPNESS_GRID[
        np.sum([row[2:] for row in lang_stats], axis=0).argmin()
    ]
    quantile = percentile_approx(
        _excess_entropy(metrics, typical_entropies), 1 - false_rejection_rate, 10**5
    )
    return typical_entropies, sharpness, holdout_df.agg(quantile).first()[0]


def train_identifier(
    docs_df: DataFrame,
    order: int = 4,
    max_grams: int = 2_000_000,
    false_rejection_rate: float = 0.001,
    min_threshold: float = 1.0,
) -> LanguageIdentifier:
    """Train on all rows of ``docs_df`` with a non-null ``text`` and ``lang``, including duplicates.

    90% of the texts train character n-gram models of ``order`` (at least 2), with at most
    ``max_grams`` entries in total. The rest are held out to calibrate the rejection threshold to
    ``false_rejection_rate`` on known languages. Texts within ``min_threshold`` bits per symbol of
    the typical cross-entropy are never rejected. Duplicate texts go to the same split. Without
    holdout texts, the threshold is infinite.
    """
    spark = docs_df.sparkSession
    text = make_valid_utf8(col("text").cast("string")).alias("text")
    examples_df = docs_df.select(col("lang").cast("string"), text).dropna()
    in_calibration_fold = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0

    def fit(is_holdout: Column, store: Store) -> tuple[list[str], Callable, DataFrame]:
        models = train_models(examples_df.filter(~is_holdout), order, max_grams, store)
        broadcast_models = spark.sparkContext.broadcast(list(models.values()))
        metrics_udf = make_text_udf(
            spark,
            lambda texts: _compute_cross_entropies(
                broadcast_models.value, order, texts
            ),
            _MEASURES_TYPE,
        )
        holdout_df = examples_df.filter(is_holdout).select(
            "lang", metrics_udf(col("text")).alias("measures")
        )
        return list(models), metrics_udf, store(holdout_df)

    with workspace(spark) as store:
        languages, metrics_udf, holdout_df = fit(in_calibration_fold, store)
        # If all texts of a rare language were held out, refit with them in the training set.
        if holdout_df.filter(~col("lang").isin(languages)).count():
            languages, metrics_udf, holdout_df = fit(
                in_calibration_fold & col("lang").isin(languages), store
            )
        typical_entropies, sharpness, threshold = _calibrate(
            holdout_df, languages, false_rejection_rate
        )
    return LanguageIdentifier(
        languages,
        metrics_udf,
        typical_entropies,
        sharpness,
        max(threshold, min_threshold),
    )


def identify_out_of_fold(docs_df: DataFrame, **options) -> Column:
    """Split ``docs_df`` into two folds and predict each ``text`` with the other fold's models.

    A model memorizes its training texts, so it would accept even mislabelled gibberish among
    them. ``options`` are passed to ``train_identifier``.
    """
    text = col("text").cast("string")
    in_first_fold = F.hash(text) % 2 == 0
    first_prediction, second_prediction = (
        train_identifier(docs_df.filter(~in_fold), **options).identify(
            when(in_fold, text)
        )
        for in_fold in (in_first_fold, ~in_first_fold)
    )
    return when(in_first_fold, first_prediction).otherwise(second_prediction)
