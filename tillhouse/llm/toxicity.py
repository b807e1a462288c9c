"""A toxicity classifier trained to be invariant to the identity group a sentence mentions.

The model is a logistic regression on the density of predictive words and word stems. Abusive text
often names identity groups, so a naive model learns to flag the identity terms themselves. To
counter this, identity terms in the labelled sentences are swapped for others in the same category,
and any change in the logit is penalised (counterfactual logit pairing; Garg et al., 2019).

Feature selection and vectorization run in Spark; only the bounded sample's sparse matrix is
collected for training. Scoring is a single scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit

from tillhouse.functions.statistics import binomial_deviance
from tillhouse.llm.arrays import sizes_to_bounds, segment_ids
from tillhouse.llm.batches import Batches, map_chunks, map_texts
from tillhouse.llm.identities import (
    IDENTITY_TERMS,
    SWAPS_PER_TEXT,
    make_counterfactuals,
)
from tillhouse.llm.optimize import minimize
from tillhouse.llm.selection import labelled_sample
from tillhouse.llm.sparse import SPARSE_VECTOR_TYPE, SparseMatrix
from tillhouse.llm.words import Words
from tillhouse.runtime.scratch import staged

THRESHOLD = 0.7
STEM_LENGTHS = (4, 5, 6, 7)


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits for the sample and the model, and the weight of each loss term.

    A feature must be overrepresented in toxic texts with a G statistic of at least `min_evidence`.
    `toxic_weight` is the class weight of the rare toxic examples. `ridge` shrinks feature weights
    towards a shared weight, so an insult seen only alongside others is still predictive on its own.
    """

    max_documents: int = 12_000
    max_features: int = 1024
    min_evidence: float = 11.0
    toxic_weight: float = 3.0
    ridge: float = 0.1
    counterfactual_weight: float = 15.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per feature: a lowercase word, or a stem such as `idio*`.

    Each word is counted towards the first feature it matches.
    """

    features: Sequence[str]
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score the whole text from 0 to 1. A null or empty text is scored on the bias alone."""

        def score_batch(texts: pa.Array) -> pa.Array:
            logits = _vectorize(texts, self.features).times(self.weights) + self.bias
            return pa.array(_sigmoid(logits))

        return map_texts(text, score_batch, "double")


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score >= threshold`, else 0) for each row.

    The score depends only on the text, which is never truncated, so duplicate rows and rows with a
    null id are scored too. Null text is treated as empty, other columns are ignored, and empty
    input returns no rows.
    """
    scored_df = docs.select("doc_id", model.score("text").alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on at most `config.max_documents` documents whose `toxic` label is 1 or 0.

    Texts are deduplicated. Unless both classes are present, all texts get the same score.
    """
    with staged(
        labelled_sample(docs, labels, "toxic", config.max_documents)
    ) as sample_df:
        g_statistics = _select_features(sample_df, config)
        features = list(g_statistics)

        def compute_counterfactual_deltas(texts: pa.Array) -> pa.Array:
            counts, originals, counterfactuals = make_counterfactuals(
                texts, config.identity_terms
            )
            deltas = _vectorize(counterfactuals, features).minus(
                _vectorize(originals, features)
            )
            return pa.ListArray.from_arrays(
                sizes_to_bounds(counts).astype(np.int32), deltas.to_arrow()
            )

        vector = map_texts(
            "text",
            lambda texts: _vectorize(texts, features).to_arrow(),
            SPARSE_VECTOR_TYPE,
        )
        examples = sample_df.select("label", vector.alias("vector")).toArrow()
        delta_vector = explode(
            map_texts(
                "text", compute_counterfactual_deltas, f"array<{SPARSE_VECTOR_TYPE}>"
            )
        )
        feature_deltas = sample_df.select(delta_vector.alias("vector")).toArrow()

    # Features near the selection threshold get only a small fraction of the shared weight.
    confidence = 1 - np.exp(
        1 - np.array(list(g_statistics.values())) / config.min_evidence
    )
    matrices = (
        SparseMatrix.of_arrow(table["vector"]) for table in (examples, feature_deltas)
    )
    return ToxicityModel(
        features, *_fit(*matrices, examples["label"].to_numpy(), confidence, config)
    )


def _select_features(sample_df: DataFrame, config: TrainingConfig) -> dict[str, float]:
    """Return the features overrepresented in toxic texts with their G statistics, highest first."""

    def count_candidates(batches: Batches) -> Batches:
        for chunk in batches:
            words, labels = _extract_terms(chunk["text"]), chunk["label"].to_numpy()
            for candidates in map(pc.dictionary_encode, _candidate_features(words)):
                counts, n_features = _count_features(words, candidates.indices), len(
                    candidates.dictionary
                )
                # Use sublinear term frequency, since repeats within a text are less informative.
                log_counts = counts._replace(values=np.log2(1 + counts.values))
                toxic_tf, total_tf = (
                    log_counts.totals(mask, n_features)
                    for mask in (labels, np.ones_like(labels))
                )
                columns = {
                    "toxic": toxic_tf.astype(float),
                    "uses": total_tf.astype(float),
                }
                yield pa.record_batch({"feature": candidates.dictionary, **columns})

    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "uses")]
    partial_counts = map_chunks(
        sample_df, count_candidates, "feature string, toxic double, uses double"
    )
    with staged(partial_counts.groupBy("feature").agg(*sum_exprs)) as feature_counts:
        toxic_total, overall_total = feature_counts.agg(*sum_exprs).first()
        base_rate = lit(round(toxic_total / overall_total, 9) if overall_total else 1.0)
        g_statistic = F.round(
            binomial_deviance(col("toxic"), col("uses"), base_rate), 6
        )
        ranked_df = (
            feature_counts.where(col("toxic") > base_rate * col("uses"))
            .select("feature", g_statistic.alias("evidence"))
            .where(col("evidence") >= config.min_evidence)
            .orderBy(desc("evidence"), F.length("feature").desc(), "feature")
        )
        return dict(ranked_df.take(config.max_features))


def _extract_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric terms."""
    return Words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )


def _candidate_features(words: Words) -> list[pa.Array]:
    """Return the distinct words and their stems of each length, null where a word is too short."""
    vocabulary = words.vocabulary.cast(pa.string())
    eligible_by_length = (
        pc.if_else(pc.utf8_length(vocabulary).to_numpy() >= length, vocabulary, None)
        for length in STEM_LENGTHS
    )
    return [vocabulary] + [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(eligible_words, 0, length), "*", ""
        )
        for eligible_words, length in zip(eligible_by_length, STEM_LENGTHS)
    ]


def _count_features(words: Words, word_to_feature: pa.Array) -> SparseMatrix:
    feature_indices = word_to_feature.fill_null(-1).to_numpy()[words.codes]
    packed_coords = (segment_ids(words.counts) << 32 | feature_indices)[
        feature_indices >= 0
    ]
    packed_coords, counts = np.unique(packed_coords, return_counts=True)
    return SparseMatrix(
        len(words.counts), packed_coords >> 32, packed_coords & 0xFFFFFFFF, counts
    )


def _vectorize(texts: pa.Array, features: Sequence[str]) -> SparseMatrix:
    """Compute each feature's density per text, from 0 to 1; one word in fifty gives about 0.75.

    Text lengths are smoothed by adding 100 words, so a single word cannot dominate a short text.
    The scale saturates, so a heavily repeated word cannot dominate a long one.
    """
    words = _extract_terms(texts)
    feature_names = pa.array(features, pa.string())
    feature_indices = (
        pc.index_in(names, value_set=feature_names)
        for names in _candidate_features(words)
    )
    counts = _count_features(words, pc.min_element_wise(*feature_indices))
    return counts._replace(
        values=np.tanh(50 * counts.values / (words.counts[counts.rows] + 100))
    )


def _fit(
    examples: SparseMatrix,
    deltas: SparseMatrix,
    labels: np.ndarray,
    confidence: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize log loss plus the pairing and ridge penalties."""
    pairing_weight = config.counterfactual_weight / SWAPS_PER_TEXT
    sample_weights = np.where(labels, config.toxic_weight, 1.0)
    # Parameter layout: per-feature weights, then the shared weight, then the bias.
    ridge = config.ridge * np.append(np.ones_like(confidence), [0.03, 0])

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:-2] + parameters[-2] * confidence
        logits = examples.times(weights) + parameters[-1]
        logit_deltas = deltas.times(weights)
        loss = sample_weights @ (np.logaddexp(0, logits) - labels * logits)
        loss += pairing_weight * logit_deltas @ logit_deltas + ridge @ parameters**2
        residuals = sample_weights * (_sigmoid(logits) - labels)
        gradient = examples.totals(residuals, len(confidence))
        gradient = gradient + 2 * pairing_weight * deltas.totals(
            logit_deltas, len(confidence)
        )
        return (
            loss,
            np.append(gradient, [gradient @ confidence, residuals.sum()])
            + 2 * ridge * parameters,
        )

    solution = minimize(objective, np.zeros(len(ridge)), max_steps=400)
    return solution[:-2] + solution[-2] * confidence, float(solution[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
