"""Shared helpers for the corpus operators: table access, word tokenization, and training data selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    lit,
    regexp_extract_all,
    xxhash64,
)

from shelfledger.operators.keyed import top_n_per_key

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def select_valid_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows that cannot be compared because either is null."""
    return docs.select(col("doc_id").cast("bigint").alias("doc_id"), "text").dropna()


def join_on_doc_id(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join to a narrow table with one row per ``doc_id``. A shuffle hash join avoids sorting or spilling the text."""
    return docs.join(lookup_df.hint("shuffle_hash"), "doc_id", how)


def is_held_out(id_column: str = "doc_id", num_folds: int = 5) -> Column:
    """Flag one in ``num_folds`` documents as held out, by id checksum. Documents with a null id are always held out."""
    return coalesce(
        crc32(col(id_column).cast("string").cast("binary")) % num_folds == 0, lit(True)
    )


def sample_ids_per_label(
    df: DataFrame, label_column: str, ids_per_label: int, max_labels: int
) -> DataFrame:
    """Sample up to ``ids_per_label`` document ids by hash for each of the ``max_labels`` most frequent labels.

    A hash threshold first downsamples each label to about twice that size, so a frequent label cannot skew one task.
    """
    ids_df = df.select("doc_id", label_column).dropna()
    label_counts_df = (
        ids_df.groupBy(label_column)
        .count()
        .orderBy(desc("count"), label_column)
        .limit(max_labels)
    )
    hash_fraction = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates_df = ids_df.join(broadcast(label_counts_df), label_column).filter(
        hash_fraction * col("count") <= 2 * ids_per_label
    )
    return top_n_per_key(
        candidates_df.select(ids_df.columns).distinct(),
        [label_column],
        [hash_fraction, "doc_id"],
        ids_per_label,
    ).drop("rank")
