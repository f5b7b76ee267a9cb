"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
the ``documents`` schema; extra columns are dropped, and empty input gives empty output. The first stage filters out
null and blank texts, and the second removes duplicate rows. A null source is treated as its own source. Rows with a
null id are never compared, so deduplication keeps them. See each operator's docstring for its tie-breaking rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from shelfledger.llm.corpus import read_table
from shelfledger.llm.execution import run_with_shuffle_cleanup
from shelfledger.llm.jaccard_join import drop_near_duplicates
from shelfledger.llm.language_id import LanguageIdentifier
from shelfledger.llm.mixing import apply_mix
from shelfledger.llm.queries import plan_default_mix, pack_with_defaults
from shelfledger.llm.substring_dedup import remove_repeated_passages
from shelfledger.storage.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match no labelled language, and fill null ``lang`` with the prediction.

    If no document has a language label, the score threshold is disabled and all documents are kept.
    """
    identifier = LanguageIdentifier.fit(docs)
    identified_df = identifier.predict(docs).filter(
        col("lang_score") >= (MIN_LANGUAGE_SCORE if identifier.languages else 0)
    )
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def keep_first_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8, passes=2).select(
        DOCUMENT_COLUMNS
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 50+ words from all but their first document, and drop documents this empties."""
    deduplicated_df = remove_repeated_passages(docs, window=50).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return deduplicated_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document appears zero, one or two times.

    Each partition is sorted by mix position, which interleaves sources and keeps copies of a document far apart.
    """
    return (
        apply_mix(docs, plan_default_mix(docs))
        .sortWithinPartitions("position")
        .select(DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2048-token sequence."""
    return pack_with_defaults(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_first_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``sf_dir``. Each result is written as Parquet and read again."""

    def apply_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return run_with_shuffle_cleanup(spark, apply_stages)
