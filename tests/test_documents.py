"""Tests for validating individual responses. The malformed documents are synthetic."""

from __future__ import annotations

import json
import math

from shelfledger.plans.collection import collect_product_reviews, crawl_listing_ids
from shelfledger.plans.export import export_product_documents
from shelfledger.plans.parsing import parse_product_documents
from shelfledger.quality.document_shapes import infer_document_schema
from shelfledger.schemas import PRODUCT_FEED, PRODUCTS, REVIEW_FEED
from shelfledger.sources.dataset import Dataset
from tests.support import DAY, make_page, read_rows, collect_records, response, tuples

PRODUCT_VALIDATION_CASES = {
    '{"id":1}': None,
    ' {\n"id": 1, "unknown": [1, {"id": "x"}], "current_seller": null}\n': None,
    '{"id":9223372036854775807,"price":1e3}': None,
    '{"id":9223372036854775808}': "wrong_type",
    '{"id":1.0}': "wrong_type",
    '{"id":"1"}': "wrong_type",
    '{"id":1,"price":"9"}': "wrong_type",
    '{"id":1,"price":"NaN"}': "wrong_type",
    '{"id":1,"price":""}': "wrong_type",
    '{"id":1,"categories":[{"id":5}]}': "wrong_type",
    '{"id":1,"quantity_sold":{"value":3}}': "wrong_type",
    '{"id":1,"stock_item":{"qty":true}}': "wrong_type",
    '{"code":404,"error":"not found"}': "null_id",
    '{"ID":1}': "null_id",
    '{"id":1': "not_json",
    '{"id":1} and more': "not_json",
    '{"id":1},{"id":2}': "not_json",
    '{"id":1}],"x":[1': "not_json",
    '{"id":1}],"closed":true} junk': "not_json",
    '{"id":1},{}],"items":[{"id":2}': "not_json",
    '[{"id":1}]': "not_json",
    "{'id':1}": "not_json",
    "null": "not_json",
    "": "not_json",
    None: "not_json",
}


def test_product_validation_reports_first_matching_reject_reason(spark, make_dir):
    responses = [
        response(fetch_id, body)
        for fetch_id, body in enumerate(PRODUCT_VALIDATION_CASES)
    ]
    responses += [
        response(100, None, status_code=None),
        response(101, '{"id":1}', status_code=500),
    ]
    validated_df = Dataset(spark, make_dir(product_responses=responses)).judged(
        PRODUCT_FEED
    )
    reasons = [*PRODUCT_VALIDATION_CASES.values(), "no_response", "bad_status"]
    assert tuples(
        validated_df.select("fetch_id", "is_good", "reason", "raw_text"), by_first=True
    ) == [
        (row["fetch_id"], reason is None, reason, row["body"] if reason else None)
        for row, reason in zip(responses, reasons, strict=True)
    ]


def test_string_fields_unescape_text_and_keep_other_values_as_json(spark, make_dir):
    body = r'{"id":1,"name":"Trà \"x\"\n🔥","description":12,"brand":{"name":[1,2]},"price":25990001}'
    (product,) = collect_records(
        Dataset(spark, make_dir(product_responses=[response(1, body)])).good(
            PRODUCT_FEED
        )
    )
    assert (product["name"], product["description"], product["brand_name"]) == (
        'Trà "x"\n🔥',
        "12",
        "[1,2]",
    )
    assert product["price"] == 25990001


def test_numbers_in_string_fields_preserve_original_formatting(spark, make_dir):
    values = [
        "25990001.5",
        "12345678901234567890.5",
        "1.50",
        "1e999",
        "-0",
        r'{"id":[2e3,"\"1.0"],"price":0.10}',
    ]
    products = [
        response(id_, f'{{"id":{id_},"name":{value},"price":2.50}}')
        for id_, value in enumerate(values)
    ]
    reviews = ",".join(
        f'{{"id":{id_},"created_by":{{"name":{value}}}}}'
        for id_, value in enumerate(values)
    )
    pages = [
        response(1, f'{{"data":[{reviews}]}}'),
        response(2, f'{{"data":[{reviews},7]}}'),
    ]
    data = Dataset(spark, make_dir(product_responses=products, review_responses=pages))
    assert tuples(data.good(PRODUCT_FEED).select("product_id", "name", "price")) == [
        (id_, value, 2.5) for id_, value in enumerate(values)
    ]
    assert tuples(data.good(REVIEW_FEED).select("review_id", "author_name")) == sorted(
        [*enumerate(values)] * 2
    )


def test_double_encoded_review_on_page_with_duplicate_keys_is_rejected_before_and_after_schema_inference(
    spark, make_dir
):
    data_dir = make_dir(
        review_responses=[response(1, r'{"data":[{"id":1,"x":1,"x":2},"{\"id\":4}"]}')]
    )

    def get_validation_results() -> list[tuple]:
        return tuples(
            Dataset(spark, data_dir).judged(REVIEW_FEED).select("position", "reason"),
            by_first=True,
        )

    initial_results = get_validation_results()
    initial_conf = spark.conf.getAll
    assert ("x",) in tuples(infer_document_schema(spark, data_dir).select("path"))
    assert (
        initial_results == get_validation_results() == [(1, None), (2, "wrong_type")]
        and spark.conf.getAll == initial_conf
    )


def test_invalid_array_element_does_not_affect_other_elements_or_positions(
    spark, make_dir
):
    body = make_page(
        {"id": 1},
        None,
        {"id": 3, "rating": 4.5},
        '{"id":4}',
        {"rating": 5},
        {"id": 6},
        last_page="2",
    )
    validated_rows = collect_records(
        Dataset(spark, make_dir(review_responses=[response(1, body)])).judged(
            REVIEW_FEED
        )
    )
    assert [
        (row["position"], row["review_id"], row["reason"]) for row in validated_rows
    ] == [
        (1, 1, None),
        (2, None, "wrong_type"),
        (3, None, "wrong_type"),
        (4, None, "wrong_type"),
        (5, None, "null_id"),
        (6, 6, None),
    ]
    assert [
        json.loads(row["raw_text"]) for row in validated_rows if row["reason"]
    ] == body["data"][1:5]


def test_parsing_writes_rejects_with_raw_text_to_separate_partition(
    spark, make_dir, folder
):
    responses = [response(1, {"id": 7}), response(2, "<html>")] * 2
    assert (
        parse_product_documents(
            spark, make_dir(product_responses=responses), folder.uri
        ).count()
        == 1
    )
    rejects_df = spark.read.parquet((folder / "is_good=false").uri)
    assert tuples(rejects_df.select("fetch_id", "reason", "raw_text")) == [
        (2, "not_json", "<html>")
    ]


def test_failed_pages_are_recorded(spark, make_dir, folder):
    pages = [
        response(1, make_page({"id": 7}, last_page=3)),
        response(2, "busy", status_code=503, page=2),
        response(3, make_page({"id": 8}), page=3),
    ]
    data_dir = make_dir(listing_responses=pages, review_responses=pages)
    assert tuples(
        crawl_listing_ids(spark, data_dir, folder.uri).select(
            "product_id", "first_page"
        )
    ) == [(7, 1), (8, 3)]
    assert tuples(spark.read.parquet((folder / "failed_pages").uri)) == [
        (DAY, 1, 2, 1, 503, "bad_status")
    ]
    assert collect_product_reviews(spark, data_dir, folder.uri).isEmpty()
    assert tuples(spark.read.parquet((folder / "incomplete_products").uri)) == [
        (DAY, 1, 3, 2)
    ]


def test_exported_documents_round_trip_without_data_loss(spark, awkward_dir, make_dir):
    def nullify_non_finite(value: object) -> object:
        return None if isinstance(value, float) and not math.isfinite(value) else value

    expected = sorted(
        tuple(map(nullify_non_finite, row.values()))
        for row in read_rows(awkward_dir, "stored_products")
    )
    exported_df = export_product_documents(spark, awkward_dir)
    assert tuples(exported_df.drop("document"), by_first=True) == expected

    documents = [json.loads(row["document"]) for row in collect_records(exported_df)]
    reloaded = Dataset(
        spark,
        make_dir(product_responses=map(response, range(len(documents)), documents)),
    )
    assert (
        tuples(reloaded.good(PRODUCT_FEED).select(PRODUCTS.columns), by_first=True)
        == expected
    )
