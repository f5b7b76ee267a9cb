"""Queries that run each corpus operator on the full tables in a data directory and return auditable results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    when,
)

from shelfledger.llm.compression_classifier import CompressionClassifier
from shelfledger.llm.corpus import is_held_out, read_table, split_words
from shelfledger.llm.jaccard_join import find_near_duplicate_groups
from shelfledger.llm.language_id import LanguageIdentifier
from shelfledger.llm.line_quality import clean_documents
from shelfledger.llm.mixing import plan_mix, assign_cyclic_weights
from shelfledger.llm.packing import pack_documents
from shelfledger.llm.substring_dedup import remove_repeated_passages
from shelfledger.llm.suffix_dedup import remove_repeated_bytes
from shelfledger.llm.warc import WebArchive
from shelfledger.operators.joins import lookup
from shelfledger.storage.scratch import materialize, resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (3, 1, 2)


def pack_with_defaults(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` env variable."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(
        docs, tokenizer_file, END_OF_DOCUMENT_ID, sequence_length=2048
    )


def plan_default_mix(docs: DataFrame) -> DataFrame:
    """Plan a data mix with a budget of 1.5 times the corpus word count and at most two epochs per document."""
    return plan_mix(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget_share=1.5,
        max_epochs=2,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    pieces = pack_with_defaults(read_table(spark, data_dir, "documents"), tokenizer_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read the archive back, and return each record's payload metadata with revisits resolved."""
    archive = WebArchive(
        spark, resolve_output_folder(spark, archive_dir, "archive").uri
    )
    archive.write(read_table(spark, data_dir, "pages"))
    records = materialize(
        archive.read().select(
            "page_id",
            "record_type",
            "payload_digest",
            coalesce("refers_to_record", "record_id").alias("response"),
            length("payload").cast("bigint").alias("stored_bytes"),
        )
    )
    responses = records.filter("record_type = 'response'").selectExpr(
        "response", "page_id AS response_page_id", "stored_bytes AS payload_bytes"
    )
    refers_to = when(col("record_type") == "revisit", col("response_page_id")).alias(
        "refers_to"
    )
    resolved = lookup(records, responses.distinct(), "response")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes filtering after line-level cleaning."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    cleaned = clean_documents(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", *metric_cols, "base_failed", "kept", "lost_chars")


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for deduplicating 100-byte substrings, keeping the first occurrence."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing word 13-grams that also occur in an earlier document."""
    digest = sha2(concat_ws(" ", split_words("text")), 256).alias("kept_sha256")
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=13
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.3
) -> DataFrame:
    """Fit a quality classifier on the training split's labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    classifier = CompressionClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= min_score).cast("int").alias("predicted")
    return classifier.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix takes from each document, along with its source's target."""
    plan = plan_default_mix(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language identifier on the training split and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    predicted = LanguageIdentifier.fit(docs.filter(~is_held_out())).predict(docs)
    return predicted.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )
