"""Queries that run each operator on a corpus folder, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    to_json,
    transform,
)

from tillhouse.llm.chat import format_conversations
from tillhouse.llm.decontamination import contamination
from tillhouse.llm.near_duplicates import similarity_groups
from tillhouse.llm.packing import split_into_pieces, pack_pieces
from tillhouse.llm.quality import fit_line_model, evaluate_quality
from tillhouse.llm.secrets import PATTERN_KINDS, find_secrets
from tillhouse.llm.substrings import remove_repeated_passages
from tillhouse.llm.tables import load_corpus_encoder, read_corpus_table
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tillhouse.llm.urls import UrlRule, classify_urls
from tillhouse.runtime.scratch import resolve_storage_root

PACKING_END_ID = 0
TOKEN_FILE_END_ID = 1

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def packing_layout(
    docs: DataFrame, tokenizer: str | None = None, ids: bool = False
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum.

    If `ids` is true, the output also includes each piece's token ids.
    """
    pieces = split_into_pieces(
        docs, load_corpus_encoder(docs.sparkSession, PACKING_END_ID, tokenizer)
    )
    with_checksum = pieces.withColumn("ids_crc32", crc32("ids"))
    return pack_pieces(with_checksum if ids else with_checksum.drop("ids"))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the best-fit packing of all documents, with a checksum of each piece's token ids."""
    return packing_layout(_documents(spark, folder), tokenizer)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates using a Jaccard similarity threshold of 0.75 on 5-word shingles."""
    return similarity_groups(_documents(spark, folder))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a digest of the matched item ids."""
    overlap = contamination(
        _documents(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def stored_tokens(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write token files to `<root>/tokens`, then read them back and summarize each document."""
    output_path = f"{resolve_storage_root(spark, root)}/tokens"
    encoder = load_corpus_encoder(spark, TOKEN_FILE_END_ID, tokenizer)
    write_token_files(_documents(spark, folder), encoder, output_path)
    return (
        read_token_files(spark, output_path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a line model on the quality labels and return each document's metrics and flags."""
    docs = _documents(spark, folder)
    model = fit_line_model(docs, read_corpus_table(spark, folder, "labels"))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(docs, model)
    return evaluated.select(
        "doc_id", *metric_columns, "base_failed", "kept", "content_share"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with fixed-pattern counts and digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        fields = ("kind", "start", "end")
        entries = transform(
            secrets, lambda secret: concat_ws(":", *(secret[key] for key in fields))
        )
        return array_join(entries, ",")

    return find_secrets(_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the `held_out` third."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = _documents(spark, folder)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, folder, "labels").where(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def training_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format the maximal conversations as ChatML text, with their loss spans as JSON."""
    formatted = format_conversations(read_corpus_table(spark, folder, "conversations"))
    return formatted.withColumn("loss_spans", to_json("loss_spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and remaining-text digest."""
    return remove_repeated_passages(_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching rule or terms."""
    classified = classify_urls(read_corpus_table(spark, folder, "pages"), URL_RULES)
    return classified.withColumn("terms", array_join("terms", ","))


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")
