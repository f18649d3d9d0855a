"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url, html). See each operator for how it handles edge cases.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import find_benchmark_items
from tillhouse.llm.jaccard import cluster_near_duplicates
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.packing import tokenize_and_chunk, pack_pieces
from tillhouse.llm.quality import score_quality, train_quality_network
from tillhouse.llm.secrets import PATTERNS, find_secrets
from tillhouse.llm.substrings import remove_repeated_passages
from tillhouse.llm.toxicity import score_toxicity, train_toxicity_chain
from tillhouse.llm.training import in_fold
from tillhouse.llm.warc import WarcArchive, header_field
from tillhouse.storage.scratch import output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive at `target`, then read back the record metadata, verifying the payloads."""
    archive = WarcArchive(output_folder(spark, target))
    archive.add_pages(read_table(spark, data_dir, "pages"))
    return archive.records().select(
        header_field("Page-ID").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        header_field("WARC-Type").alias("record_type"),
        header_field("Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a third of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    network = train_quality_network(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(documents, network).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and report duplication metrics for each document."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    has_repeats = (F.col("repeated_bytes") > 0).alias("has_repeats")
    return deduplicated.select(
        "doc_id", has_repeats, "repeated_bytes", "removed_bytes", "n_chunks", "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's insult, contempt and toxicity probabilities and its predicted label."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    chain = train_toxicity_chain(documents, read_table(spark, data_dir, "labels"))
    return score_toxicity(documents, chain).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), count_links=True
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the packed training sequences, with a checksum in place of its token ids."""
    chunks = build_token_chunks(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def build_token_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None, **options: int
) -> DataFrame:
    """Tokenize and chunk documents using the vocabulary in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    vocab_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_and_chunk(documents, vocab_path, END_OF_DOCUMENT_ID, **options)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext findings, plus the spans of all secrets, encoded or not."""
    findings = find_secrets(read_table(spark, data_dir, "documents"))
    plaintext_secrets = F.filter("secrets", lambda secret: F.size(secret.codecs) == 0)
    return findings.select(
        "doc_id",
        *(
            _count_secrets(plaintext_secrets, kind).alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(_format_secret_spans(plaintext_secrets), 256).alias("base_sha256"),
        _format_secret_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item ids and maximum similarity."""
    results = find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return results.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
        F.col("matches.item_id").alias("item_ids"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _count_secrets(secrets: Column, kind: str) -> Column:
    return F.size(F.filter(secrets, lambda secret: secret.kind == kind)).cast("long")


def _format_secret_spans(secrets: Column) -> Column:
    spans = F.transform(
        secrets, lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end)
    )
    return F.array_join(spans, ",")
