"""Load review text and comments, which are not stored in the review fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from shelfledger.functions.reuse import evaluate_once
from shelfledger.functions.strict_json import (
    is_json_object,
    item_texts,
    parse_json_object,
)
from shelfledger.plans import star
from shelfledger.plans.table_loads import ALL_RUNS
from shelfledger.schemas import (
    BIGINT,
    INT,
    REVIEW_FEED,
    REVIEW_SCHEMA,
    STRING,
    TableSpec,
    struct_of,
)
from shelfledger.sources.dataset import Dataset
from shelfledger.sources.documents import successful_response_body
from shelfledger.storage.keyed_table import KeyedTable
from shelfledger.storage.scratch import resolve_output_folder

_MESSAGE_SCHEMA = struct_of(message_number=INT, sender=STRING, content=STRING)
_COMMENT_SCHEMA = struct_of(**{"from": STRING}, content=STRING)
_REVIEW_WITH_TEXT_SCHEMA = StructType([*REVIEW_SCHEMA, StructField("content", STRING)])
_REVIEW_WITH_COMMENTS_SCHEMA = StructType(
    [*_REVIEW_WITH_TEXT_SCHEMA, StructField("comments", ArrayType(_COMMENT_SCHEMA))]
)
_PAGE_SCHEMA = struct_of(data=ArrayType(_REVIEW_WITH_COMMENTS_SCHEMA))

# Each thread is one row, so upserting a newer version of a review replaces all its messages at once.
THREADS = TableSpec(
    "review_threads",
    struct_of(review_id=BIGINT, product_id=BIGINT, messages=ArrayType(_MESSAGE_SCHEMA)),
    key=("review_id",),
)


def load_review_threads(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each review with its comments, and return one row per message.

    Message 0 is the review itself. Comments are numbered by their 1-based position in the review's comment array.
    """
    threads = KeyedTable(
        resolve_output_folder(spark, warehouse_dir, "warehouse"), THREADS
    )
    threads.create()
    threads.upsert(
        build_thread_rows(Dataset(spark, data_dir).responses_to_parse(REVIEW_FEED)),
        ALL_RUNS,
    )
    messages = threads.read().select("*", inline("messages"))
    return messages.select(
        "review_id", "message_number", "product_id", "sender", "content"
    )


def build_thread_rows(responses: DataFrame) -> DataFrame:
    """Build one thread row per valid review, skipping comments that are not JSON objects."""
    reviews = posexplode(_parse_page_reviews(successful_response_body())).alias(
        "index", "review"
    )
    review_message = _message_struct(
        lit(0), lit(None).cast(STRING), col("review.content")
    )
    comments = array_compact(transform("review.comments", _comment_to_message))
    return (
        responses.select("run_date", "fetch_id", reviews)
        .filter("review.id IS NOT NULL")
        .withColumns(
            {
                "position": col("index") + 1,
                "messages": concat(array(review_message), comments),
            }
        )
        .withColumn("messages", coalesce("messages", array(review_message)))
        .select(
            col("review.id").alias("review_id"),
            "review.product_id",
            "messages",
            star.source_order_column(),
        )
    )


def _parse_page_reviews(body: Column) -> Column:
    """Parse a page's reviews and comments, replacing any that do not match the schema with null.

    Each page is parsed once, directly into typed records. Only malformed pages fall back to per-element parsing.
    """
    raw_reviews = item_texts(when(is_json_object(body), body), "data")
    return coalesce(
        parse_json_object(body, _PAGE_SCHEMA)["data"],
        transform(raw_reviews, _parse_review_leniently),
    )


def _parse_review_leniently(text: Column) -> Column:
    comments = transform(
        item_texts(text, "comments"),
        lambda comment: parse_json_object(comment, _COMMENT_SCHEMA),
    )
    return evaluate_once(
        parse_json_object(text, _REVIEW_WITH_TEXT_SCHEMA),
        lambda review: review.withField("comments", comments),
    )


def _comment_to_message(comment: Column, index: Column) -> Column:
    return when(
        comment.isNotNull(),
        _message_struct(index + 1, comment["from"], comment["content"]),
    )


def _message_struct(*values: Column) -> Column:
    return struct(
        *(
            value.alias(name)
            for name, value in zip(_MESSAGE_SCHEMA.fieldNames(), values, strict=True)
        )
    )
