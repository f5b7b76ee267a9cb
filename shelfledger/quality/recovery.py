"""Recovery of product documents quarantined because a field's type changed upstream."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    isnotnull,
    lit,
    regexp_replace,
    size,
    when,
)

from shelfledger.functions.reuse import evaluate_once
from shelfledger.functions.strict_json import extract_raw_fields, item_texts
from shelfledger.operators.joins import lookup
from shelfledger.operators.keyed import find_new_rows, union_all
from shelfledger.schemas import PRODUCT_FEED, PRODUCT_SCHEMA, REJECTS, TableSpec
from shelfledger.sources.dataset import Dataset
from shelfledger.sources.documents import (
    get_valid_records,
    flat_columns,
    parse_valid_records,
    get_rejected_records,
)
from shelfledger.storage.keyed_table import KeyedTable
from shelfledger.storage.scratch import (
    leaving_no_steps,
    materialize,
    resolve_output_folder,
)
from shelfledger.storage.tables import DELETED

RECOVERED_TABLE = "recovered_products"

_PRICE_FIELDS = ("price", "list_price", "original_price")
_REPORTED = ("product_id", *_PRICE_FIELDS, "quantity_sold", "category_id", "brand_name")


@leaving_no_steps
def recover_quarantined_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Repair the product documents that were rejected as ``wrong_type``, and report which were recovered.

    Recovered documents are parsed, flattened and moved from the reject table to ``recovered_products``; the rest stay
    with their raw text. ``fills_gap`` flags a recovered document whose run had no valid one for that product.
    """
    folder = resolve_output_folder(spark, warehouse_dir, "warehouse")
    validated = Dataset(spark, data_dir).judged(PRODUCT_FEED)
    validated = materialize(
        validated.select(*REJECTS.columns, "is_good", "requested_id", "product_id")
    )
    quarantine_table = KeyedTable(folder, REJECTS)
    quarantine_table.create()

    def read_type_mismatches() -> DataFrame:
        return quarantine_table.read().filter(
            f"feed = '{PRODUCT_FEED.name}' AND reason = 'wrong_type'"
        )

    requests = (
        validated.filter("reason = 'wrong_type'")
        .select("fetch_id", "requested_id")
        .distinct()
    )
    recovered_table = KeyedTable(
        folder,
        TableSpec(
            RECOVERED_TABLE,
            _recover_rejects(read_type_mismatches(), requests).schema,
            ("fetch_id",),
        ),
    )
    recovered_table.create()
    quarantine_table.insert_absent(
        find_new_rows(
            get_rejected_records(validated), recovered_table.read(), ["fetch_id"]
        ),
        "quarantined",
    )
    recovered_table.insert_absent(
        materialize(_recover_rejects(read_type_mismatches(), requests)), "repaired"
    )
    rejects_to_delete = read_type_mismatches().join(
        recovered_table.read(), "fetch_id", "left_semi"
    )
    quarantine_table.upsert(
        rejects_to_delete.withColumns(
            {"raw_text": lit(None).cast("string"), DELETED: lit(True)}
        ),
        "released",
    )

    valid_counts = get_valid_records(validated).groupBy(PRODUCT_FEED.collection).count()
    return (
        union_all(
            [
                recovered_table.read(),
                read_type_mismatches().select("fetch_id", "run_date"),
            ]
        )
        .transform(lookup, valid_counts, PRODUCT_FEED.collection)
        .withColumn("recovered", isnotnull("product_id"))
        .selectExpr(
            "fetch_id",
            "run_date",
            "recovered",
            *_REPORTED,
            "recovered AND count IS NULL AS fills_gap",
        )
    )


def repair_body(body: Column) -> Column:
    """Revert known upstream type changes in a product document, applying each rule once.

    * A ``quantity_sold`` object is replaced by its ``value``.
    * A price string of digits, with at most one decimal point between them, is converted to a number.
    * A single-element ``categories`` array is replaced by that element.
    * A ``brand`` string is wrapped in an object as its ``name``.
    """

    def repair_field(name: str, value: Column) -> Column:
        if name == "quantity_sold":
            return when(
                value.startswith("{"), extract_raw_fields(value, ["value"])["value"]
            ).otherwise(value)
        if name in _PRICE_FIELDS:
            return regexp_replace(value, r'\A"(?:0(?=\d))*+(\d++(?:\.\d++)?)"\z', "$1")
        if name == "categories":
            items = when(value.startswith("["), item_texts(body, name))
            return evaluate_once(
                items,
                lambda elements: when(size(elements) == 1, elements[0]).otherwise(
                    value
                ),
            )
        if name == "brand":
            return when(
                value.startswith('"'), format_string('{"name":%s}', value)
            ).otherwise(value)
        return value

    field_names = PRODUCT_SCHEMA.fieldNames()
    template = "{" + ",".join(f'"{name}":%s' for name in field_names) + "}"
    return evaluate_once(
        extract_raw_fields(body, field_names),
        lambda fields: format_string(
            template, *(repair_field(name, fields[name]) for name in field_names)
        ),
    )


def _recover_rejects(rejects: DataFrame, requests: DataFrame) -> DataFrame:
    """Repair and reparse rejected documents, returning those that are now valid products."""
    responses = rejects.join(requests, "fetch_id", "left").select(
        "fetch_id",
        "run_date",
        col("requested_id").alias(PRODUCT_FEED.subject),
        lit(HTTPStatus.OK.value).alias("status_code"),
        repair_body(col("raw_text")).alias("body"),
    )
    output_cols = ["fetch_id", "run_date", "requested_id", *flat_columns(PRODUCT_FEED)]
    return parse_valid_records(responses, PRODUCT_FEED).select(output_cols)
