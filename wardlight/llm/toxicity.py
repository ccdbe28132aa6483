"""Clause-level toxicity scoring, and supervised training of the grammar's lexicon and weights.

A match's score is its lexicon entry's weight times its context factors. A clause's score is the
sum of its match scores, and a text's log-odds are a bias plus the sum of its clause scores.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    log,
    make_valid_utf8,
    xxhash64,
)

from wardlight.llm.arrays import from_list_array, offsets_to_segment_ids, run_start_mask
from wardlight.llm.runtime import (
    Batches,
    Store,
    map_batches,
    partial_sums,
    make_text_udf,
    workspace,
)
from wardlight.llm.texts import slice_by_bytes
from wardlight.llm.toxicity_grammar import Context, Lexicon, Tokens

# Untrained, one untargeted insult scores as non-toxic. Two, a targeted one or a threat score as toxic.
_PRIOR_BIAS = -3.0
_PRIOR_INSULT = 2.0
_PRIOR_THREAT = 6.0
_PRIOR_FACTORS = {
    Context.REPORTED: 0.3,
    Context.NEGATED: 0.2,
    Context.AIMED: 2.0,
    Context.WITHOUT_INTENT: 0.4,
}
# L2 regularization strengths towards the priors: for the bias and entry weights, and for log factors.
_ENTRY_PULL, _FACTOR_PULL = 0.1, 2.0
_TRAINING_STEPS = 300
_MIN_TOXIC_TEXTS = 2

# Indicator matrix with one row per context bitmask and one column per factor.
_CONTEXT_INDICATORS = np.array(
    [[bool(mask & flag) for flag in Context] for mask in range(2 ** len(Context))]
)

_CLAUSE_ARROW_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)
_RESULT_TYPE = (
    "struct<score: double, clauses: array<struct<start: int, end: int, score: double>>>"
)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with per-entry weights, per-context log factors and a bias."""

    lexicon: Lexicon
    weights: np.ndarray
    log_factors: np.ndarray
    bias: float

    @classmethod
    def untrained(cls, lexicon: Lexicon | None = None) -> "ToxicityModel":
        """Return the built-in English model with hand-set weights. Learned terms get zero weight."""
        lexicon = lexicon or Lexicon()
        weights = np.zeros(len(lexicon.entries))
        weights[: len(lexicon.built_in)] = _PRIOR_INSULT
        weights[Lexicon.THREAT] = _PRIOR_THREAT
        return cls(
            lexicon,
            weights,
            np.log([_PRIOR_FACTORS[flag] for flag in Context]),
            _PRIOR_BIAS,
        )

    def score_texts(self, texts: pa.Array) -> pa.Array:
        factors = np.exp(_CONTEXT_INDICATORS @ self.log_factors)
        log_odds = np.full(len(texts), self.bias)
        clauses = [[] for _ in range(len(texts))]
        for (text_index, start, end), matches in groupby(
            self.lexicon.matches(texts), lambda m: m[:3]
        ):
            score = sum(
                self.weights[match.entry] * factors[match.context] for match in matches
            )
            log_odds[text_index] += score
            if score > 0:
                clauses[text_index].append((start, end, score))
        columns = [_sigmoid(log_odds), pa.array(clauses, pa.list_(_CLAUSE_ARROW_TYPE))]
        return pa.StructArray.from_arrays(columns, ["score", "clauses"])

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of ``score`` (0 to 1) and the contributing ``clauses`` (start, end, score).

        Offsets are in code points. A text with no matches, including null or empty text, is scored
        from the bias alone. Rows are scored independently without a shuffle, so duplicate rows,
        extra columns and empty tables need no special handling. Long texts are never truncated.
        """
        return make_text_udf(spark, self.score_texts, _RESULT_TYPE)(text)


def _iter_labelled_slices(batches: Batches) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            yield batch["text"][row_slice], batch["toxic"][row_slice].to_numpy()


def _count_terms(batches: Batches) -> Iterator[pa.Table]:
    """Yield the document frequency of each word and stem, overall and among toxic texts."""
    for texts, labels in _iter_labelled_slices(batches):
        tokens = Tokens.of(texts)
        pairs = np.sort(offsets_to_segment_ids(tokens.offsets) << 32 | tokens.numbers)
        word_text_ids, word_ids = np.divmod(pairs[run_start_mask(pairs)], 2**32)
        for terms in tokens.terms():
            terms = terms.fill_null("").dictionary_encode()
            pairs = np.sort(word_text_ids << 32 | terms.indices.to_numpy()[word_ids])
            term_text_ids, term_ids = np.divmod(pairs[run_start_mask(pairs)], 2**32)
            counts = [
                np.bincount(term_ids),
                np.bincount(term_ids, labels[term_text_ids]).astype(np.int64),
            ]
            yield pa.table([terms.dictionary, *counts], ["term", "texts", "toxic"])


def _select_terms(examples_df: DataFrame, max_terms: int, store: Store) -> list[str]:
    """Return the terms significantly overrepresented in toxic texts, most significant first."""
    base_rate = examples_df.agg(avg("toxic")).first()[0]
    if base_rate is None or base_rate in (0, 1):
        return []
    partial_df = map_batches(
        examples_df,
        lambda batches: partial_sums(_count_terms(batches), ["term"]),
        "term string, texts long, toxic long",
    )
    n_texts, n_toxic = col("texts"), col("toxic")
    counts_df = partial_df.groupBy("term").agg(
        F.sum(n_texts).alias("texts"), F.sum(n_toxic).alias("toxic")
    )
    counts_df = store(
        counts_df.filter((n_toxic >= _MIN_TOXIC_TEXTS) & (col("term") != ""))
    )
    # Log-likelihood ratio (LLR) test. The threshold grows with the number of terms tested but stays
    # lenient, because training gives no weight to redundant terms.
    toxic_rate = n_toxic / n_texts
    non_toxic_llr = (n_texts - n_toxic) * coalesce(
        log((1 - toxic_rate) / (1 - base_rate)), lit(0)
    )
    llr = n_toxic * log(toxic_rate / base_rate) + non_toxic_llr
    is_significant = (toxic_rate >= base_rate + (1 - base_rate) / 4) & (
        llr >= math.log(counts_df.count() + 1) / 2
    )
    ranked_df = counts_df.filter(is_significant).orderBy(
        llr.desc(), length("term").desc(), "term"
    )
    return [row.term for row in ranked_df.limit(max_terms).collect()]


def _count_matches(examples_df: DataFrame, lexicon: Lexicon) -> pa.Table:
    """Count ``texts`` by label and sparse feature vector: (entry, context) IDs and their counts."""

    def extract_features(batches: Batches) -> Iterator[dict]:
        for texts, labels in _iter_labelled_slices(batches):
            counters = [Counter() for _ in range(len(texts))]
            for match in lexicon.matches(texts):
                counters[match.text][
                    match.entry * len(_CONTEXT_INDICATORS) + match.context
                ] += 1
            counts = [
                [counter[feature_id] for feature_id in sorted(counter)]
                for counter in counters
            ]
            yield {
                "toxic": labels,
                "kinds": list(map(sorted, counters)),
                "times": counts,
            }

    features_df = map_batches(
        examples_df, extract_features, "toxic int, kinds array<int>, times array<int>"
    )
    return (
        features_df.groupBy(*features_df.columns)
        .agg(count("*").alias("texts"))
        .toArrow()
    )


def _fit_weights(prior: ToxicityModel, rows: pa.Table) -> ToxicityModel:
    """Minimize log loss with Adam, starting from ``prior`` and keeping entry weights non-negative."""
    offsets, feature_ids = from_list_array(rows["kinds"])
    row_ids = offsets_to_segment_ids(offsets)
    counts = pc.list_flatten(rows["times"]).to_numpy()
    entries, contexts = np.divmod(feature_ids, len(_CONTEXT_INDICATORS))
    labels = rows["toxic"].to_numpy()
    sample_weights = rows["texts"].to_numpy()
    n_entries = len(prior.weights)
    prior_params = np.concatenate([prior.weights, prior.log_factors, [prior.bias]])
    l2_strength = np.full(len(prior_params), _ENTRY_PULL)
    l2_strength[n_entries:-1] = _FACTOR_PULL
    params = prior_params.copy()
    first_moment = 0.0
    second_moment = 0.0
    for step in range(_TRAINING_STEPS):
        scaled_counts = (
            counts * np.exp(_CONTEXT_INDICATORS @ params[n_entries:-1])[contexts]
        )
        scores = scaled_counts * params[entries]
        errors = sample_weights * (
            _sigmoid(params[-1] + np.bincount(row_ids, scores, len(rows))) - labels
        )
        entry_grad = np.bincount(entries, errors[row_ids] * scaled_counts, n_entries)
        factor_grad = (
            np.bincount(contexts, errors[row_ids] * scores, len(_CONTEXT_INDICATORS))
            @ _CONTEXT_INDICATORS
        )
        grad = np.concatenate(
            [entry_grad, factor_grad, [errors.sum()]]
        ) + l2_strength * (params - prior_params)
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        params -= (
            0.2
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / np.sqrt(second_moment + 1e-6)
        )
        params[:n_entries] = np.maximum(params[:n_entries], 0)
    return ToxicityModel(
        prior.lexicon, params[:n_entries], params[n_entries:-1], float(params[-1])
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 1000,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    At most ``max_examples`` labels are sampled by doc_id hash, and at most ``max_terms`` words and
    stems are added to the lexicon. These limits bound the data broadcast and collected.
    Null IDs, labels and texts are ignored. Duplicate texts count once, and are toxic if any copy
    is labelled toxic. Returns the untrained model if there are no examples.
    """
    valid_labels_df = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    max_label = F.max(col("toxic").cast("int")).alias("toxic")
    sampled_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(max_label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts_df = docs.select(
        "doc_id", make_valid_utf8(col("text").cast("string")).alias("text")
    )
    labelled_df = texts_df.dropna().join(broadcast(sampled_df), "doc_id")
    with workspace(docs.sparkSession) as store:
        examples_df = store(labelled_df.groupBy("text").agg(max_label))
        prior = ToxicityModel.untrained(
            Lexicon(_select_terms(examples_df, max_terms, store))
        )
        return _fit_weights(prior, _count_matches(examples_df, prior.lexicon))
