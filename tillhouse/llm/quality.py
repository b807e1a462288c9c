"""Filter documents by quality, using a CRF to label each line as content or boilerplate.

Two heuristic rules reject texts that are too short or too repetitive. For the rest, Viterbi
decoding labels each line, and a document is kept if enough of its characters are in content lines.
Evaluation is a single scan with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, posexplode, xxhash64

from tillhouse.llm.arrays import RaggedArray, make_struct_array
from tillhouse.llm.batches import map_texts
from tillhouse.llm.crf import LinearChainCRF
from tillhouse.llm.lines import Lines
from tillhouse.llm.selection import labelled_sample

_RUN_LINES = 4
_CHAIN_LINES = 24
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, content_share double, content_lines array<boolean>"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for a text's word count, phrase repetition and content share."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5

    def base_failed(self, metrics: Column) -> Column:
        n_words = metrics["n_words"]
        n_repeats = metrics["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeats > self.max_repeat_percent * n_words
        )

    def kept(self, metrics: Column) -> Column:
        return ~self.base_failed(metrics) & (
            metrics["content_share"] >= self.min_content_share
        )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_lines: int = 12_000,
) -> LinearChainCRF | None:
    """Train a content/boilerplate line classifier on documents whose `quality` is 1 or 0.

    Each line inherits its document's label. Short runs of lines from different documents are
    concatenated into chains, so that the training data includes label transitions. At most
    `max_lines` lines from at most `max_documents` documents are collected to the driver.
    Returns None unless the sample contains lines of both labels.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        lines = Lines(texts)
        features = lines.features()
        rows = RaggedArray(
            features.ravel(), np.arange(len(features) + 1) * features.shape[1]
        )
        return pa.ListArray.from_arrays(
            pa.array(lines.bounds, pa.int32()), rows.to_lists()
        )

    lines = labelled_sample(docs, labels, "quality", max_documents).select(
        "label",
        xxhash64("text", "label").alias("document"),
        posexplode(map_texts("text", extract_features, "array<array<double>>")).alias(
            "line", "features"
        ),
    )
    run_hash = xxhash64("document", floor(col("line") / _RUN_LINES))
    sample = (
        lines.orderBy(run_hash, "line")
        .limit(max_lines)
        .select("label", "features")
        .toArrow()
    )
    if len(sample["label"].unique()) < 2:
        return None
    chain_length = min(_CHAIN_LINES, len(sample))
    n_chains = len(sample) // chain_length
    sample = sample[: n_chains * chain_length]
    features = RaggedArray.of_lists(sample["features"].combine_chunks()).values
    return LinearChainCRF.fit(
        features.reshape(n_chains, chain_length, -1),
        sample["label"].to_numpy().reshape(n_chains, chain_length),
    )


def evaluate_quality(
    docs: DataFrame, model: LinearChainCRF | None, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, the metrics below, `base_failed` and `kept` for each row.

        n_words         number of words, split on ASCII whitespace
        word_chars      number of code points in words
        n_symbols       number of characters from `#*$%&|<>`
        n_dup_lines     number of non-blank lines that duplicate an earlier line
        n_repeat_words  number of words in a trigram that occurs more than once
        content_share   fraction of `word_chars` that is in content lines
        content_lines   whether each non-blank line is content

    If `model` is None, every line counts as content. A null or blank text has zero metrics and is
    not kept. Duplicate rows and rows with a null id are evaluated like any other, and decoding
    ties resolve to content. Texts are never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    metrics = col("measured")
    return docs.select("doc_id", _compute_metrics(model).alias("measured")).select(
        "doc_id",
        "measured.*",
        rules.base_failed(metrics).alias("base_failed"),
        rules.kept(metrics).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, model: LinearChainCRF | None, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all columns unchanged."""
    return docs.where(rules.kept(_compute_metrics(model)))


def _compute_metrics(model: LinearChainCRF | None) -> Column:
    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        lines = Lines(texts)
        if model is None:
            is_content = np.ones(len(lines.flat), bool)
        else:
            is_content = model.decode(lines.features(), lines.bounds)
        word_chars = lines.per_text(lines.word_chars)
        return make_struct_array(
            n_words=lines.per_text(lines.n_words),
            word_chars=word_chars,
            n_symbols=lines.per_text(lines.kinds["symbol"]),
            n_dup_lines=lines.per_text(lines.is_duplicate),
            n_repeat_words=lines.per_text(lines.n_repeat_words),
            content_share=lines.per_text(lines.word_chars * is_content)
            / np.maximum(word_chars, 1),
            content_lines=RaggedArray(is_content, lines.bounds).to_lists(),
        )

    return map_texts("text", compute_batch_metrics, _METRICS_SCHEMA)
