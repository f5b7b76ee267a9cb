"""Parse raw responses and validate each record against its declared schema.

Validation is a single pass with no shuffle. Every record is returned with either its typed fields or a ``reason`` and
its ``raw_text``, so malformed input cannot fail a job. Responses are not deduplicated here: most consumers keep only
the latest record per key anyway, and the others deduplicate after the large bodies have been dropped.

Reject reasons, in order of precedence:

* ``no_response``: the request timed out.
* ``bad_status``: the status is not 200.
* ``not_json``: the body is not a single JSON object.
* ``no_data``: a page has no ``data`` array.
* ``wrong_type``: a record is not an object that matches its schema.
* ``null_id``: a record has no id.
"""

from __future__ import annotations

from functools import cache
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    forall,
    isnotnull,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from shelfledger.functions.calendar import epoch_to_utc_timestamp
from shelfledger.functions.reuse import evaluate_once
from shelfledger.functions.strict_json import (
    is_json_object,
    item_texts,
    parse_json_fields,
    parse_json_object,
)
from shelfledger.schemas import (
    BIGINT,
    LISTING_ENTRY_SCHEMA,
    LISTING_FEED,
    PRODUCT_FEED,
    REJECTS,
    REVIEW_FEED,
    STRING,
    Feed,
    struct_of,
)

# Per-feed mapping from flattened column name to field path in the source document.
_FLAT_FIELDS = {
    LISTING_FEED: {"product_id": "id"},
    PRODUCT_FEED: {
        "product_id": "id",
        "name": "name",
        "price": "price",
        "list_price": "list_price",
        "original_price": "original_price",
        "description": "description",
        "category_id": "categories.id",
        "brand_name": "brand.name",
        "category_name": "categories.name",
        "stock_qty": "stock_item.qty",
        "quantity_sold": "quantity_sold",
        "seller_id": "current_seller.id",
        "seller_link": "current_seller.link",
        "seller_logo": "current_seller.logo",
        "seller_name": "current_seller.name",
        "store_id": "current_seller.store_id",
    },
    REVIEW_FEED: {
        "review_id": "id",
        "customer_id": "customer_id",
        "product_id": "product_id",
        "seller_id": "seller.id",
        "rating": "rating",
        "thank_count": "thank_count",
        "created_at": "created_at",
        "author_id": "created_by.id",
        "author_name": "created_by.name",
        "author_fullname": "created_by.full_name",
        "author_region": "created_by.region",
        "author_created_time": "created_by.created_time",
    },
}
_EPOCH_COLUMNS = ("created_at", "author_created_time")

# Reject reasons that apply to a single record in an otherwise valid response.
RECORD_REJECT_REASONS = ("wrong_type", "null_id")


def flat_columns(feed: Feed) -> list[str]:
    """Return the flattened column names of a feed's records. The first is the record id."""
    return list(_FLAT_FIELDS[feed])


def flat_fields(feed: Feed, struct_column: str) -> dict[str, Column]:
    """Flatten a struct column with the feed's record schema into typed columns. A null parent yields null."""
    fields = {
        name: col(f"{struct_column}.{path}")
        for name, path in _FLAT_FIELDS[feed].items()
    }
    return {
        name: epoch_to_utc_timestamp(value) if name in _EPOCH_COLUMNS else value
        for name, value in fields.items()
    }


def judge_records(responses: DataFrame, feed: Feed) -> DataFrame:
    """Validate responses, returning one row per product, page element, fully rejected response or empty page.

    Columns: the response columns except ``body``, with ``feed.subject`` renamed to ``requested_id``; ``feed``;
    ``position`` (1-based on a page, 0 for a whole response); ``reason``; ``raw_text``; ``is_good``; the typed fields.
    """
    if feed.paged:
        pages_df = judge_pages(responses, feed.shape)
        metadata_columns = [name for name in responses.columns if name != "body"]
        records_df = pages_df.select(
            "*", posexplode_outer("elements").alias("index", "element")
        ).selectExpr(
            *metadata_columns,
            "coalesce(index + 1, 0) AS position",
            "coalesce(reason, element.reason) AS reason",
            "coalesce(raw_text, element.raw_text) AS raw_text",
            "element.record",
        )
    else:
        records_df = _validate_bodies(responses, feed.shape).withColumn(
            "position", lit(0)
        )
    return (
        records_df.withColumnRenamed(feed.subject, "requested_id")
        .withColumns(
            {
                "feed": lit(feed.name),
                "is_good": isnotnull("record.id"),
                **flat_fields(feed, "record"),
            }
        )
        .drop("record")
    )


def parse_valid_records(responses: DataFrame, feed: Feed) -> DataFrame:
    """Parse raw responses and return the valid records, typed and flattened."""
    return get_valid_records(judge_records(responses, feed))


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that match their schema and have an id."""
    return validated_df.filter("is_good").drop("is_good", "reason", "raw_text")


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the responses and records that failed validation, as rows of the reject table."""
    return validated_df.filter("reason IS NOT NULL").select(REJECTS.columns)


def validate_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Validate any feed's responses, returning one row each. ``reason`` is null for a valid page or product.

    A page's validity does not depend on its elements, so only their ids are parsed.
    """
    return (
        judge_pages(responses, LISTING_ENTRY_SCHEMA)
        if feed.paged
        else _validate_bodies(responses, feed.shape)
    )


def judge_pages(responses: DataFrame, shape: StructType) -> DataFrame:
    """Validate each page, replacing ``body`` with ``reason``, ``raw_text``, ``last_page`` and validated ``elements``."""
    reason = "WHEN parsed IS NULL THEN 'not_json' WHEN parsed.elements IS NULL THEN 'no_data'"
    return _with_validation_result(responses, _parse_page(shape), reason, "parsed.*")


def _validate_bodies(responses: DataFrame, shape: StructType) -> DataFrame:
    reason = """
        WHEN NOT parsed.is_object THEN 'not_json'
        WHEN parsed.record IS NULL THEN 'wrong_type'
        WHEN parsed.record.id IS NULL THEN 'null_id'
    """
    return _with_validation_result(
        responses, _parse_body(shape), reason, "parsed.record"
    )


def _with_validation_result(
    responses: DataFrame, parsed: Column, body_reasons: str, output_expr: str
) -> DataFrame:
    reason = f"""
        CASE WHEN status_code IS NULL THEN 'no_response' WHEN status_code != {HTTPStatus.OK.value} THEN 'bad_status'
        {body_reasons} END
    """
    # The generator blocks predicate pushdown. With a plain projection, each pushed filter would reparse the body.
    return responses.select("*", explode(array(parsed)).alias("parsed")).selectExpr(
        *(name for name in responses.columns if name != "body"),
        f"{reason} AS reason",
        f"if({reason} IS NULL, NULL, body) AS raw_text",
        output_expr,
    )


@cache
def _parse_body(shape: StructType) -> Column:
    """Parse the body into a typed ``record`` and an ``is_object`` flag. Reparse only if it fails the schema."""
    body = successful_response_body()
    return evaluate_once(
        parse_json_object(body, shape),
        lambda record: struct(
            record.alias("record"),
            (record.isNotNull() | is_json_object(body)).alias("is_object"),
        ),
    )


@cache
def _parse_page(shape: StructType) -> Column:
    """Parse a page into ``last_page`` and validated ``elements``, or null if the body is not a JSON object.

    A page is parsed once, directly into typed records. Only pages with errors fall back to per-element parsing,
    so that one invalid element does not cause the others to be rejected.
    """
    body = successful_response_body()

    def validate_page(page: Column) -> Column:
        all_valid = forall(page["data"], lambda record: record["id"].isNotNull())
        null_string = lit(None).cast(STRING)
        elements = transform(
            page["data"],
            lambda record: _element_struct(record, null_string, null_string),
        )
        return when(all_valid, _page_struct(page, elements)).when(
            is_json_object(body), _parse_page_leniently(body, shape)
        )

    return evaluate_once(parse_json_object(body, _page_schema(shape)), validate_page)


def _parse_page_leniently(body: Column, shape: StructType) -> Column:
    def validate_element(element_json: Column) -> Column:
        return evaluate_once(
            parse_json_object(element_json, shape),
            lambda record: _element_struct(
                record,
                when(record.isNull(), "wrong_type").when(
                    record["id"].isNull(), "null_id"
                ),
                when(record["id"].isNull(), coalesce(element_json, lit("null"))),
            ),
        )

    return _page_struct(
        parse_json_fields(body, _page_schema(STRING)),
        transform(item_texts(body, "data"), validate_element),
    )


def _page_schema(element_type: DataType) -> StructType:
    return struct_of(data=ArrayType(element_type), paging=struct_of(last_page=BIGINT))


def _page_struct(page: Column, elements: Column) -> Column:
    return struct(
        page["paging"]["last_page"].alias("last_page"), elements.alias("elements")
    )


def _element_struct(record: Column, reason: Column, raw_text: Column) -> Column:
    return struct(
        record.alias("record"), reason.alias("reason"), raw_text.alias("raw_text")
    )


def successful_response_body() -> Column:
    """Return the response body if the status is 200, otherwise null."""
    return when(col("status_code") == HTTPStatus.OK.value, col("body"))
