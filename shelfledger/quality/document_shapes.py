"""Schema inference and schema drift detection for incoming documents.

Every document is scanned. Spark's variant type describes each one's schema as a short string (its ``layout``), such as
``OBJECT<brand: OBJECT<name: STRING>, id: BIGINT>``. There are few distinct schemas, so documents are counted per
schema first, and only the schema strings are parsed into fields.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_sort,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    forall,
    from_json,
    inline,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from shelfledger.functions.strict_json import is_json_object
from shelfledger.operators.keyed import union_all
from shelfledger.schemas import PRODUCT_FEED, REVIEW_FEED, Feed
from shelfledger.session import clone_session
from shelfledger.sources.dataset import Dataset
from shelfledger.storage.scratch import materialize_result

_DOCUMENT_FEEDS = (PRODUCT_FEED, REVIEW_FEED)

_FIELDS_TYPE = "array<struct<path: array<string>, kind: string>>"

# Normalized type name for each variant type. Only a 64-bit number without fraction or exponent is a BIGINT.
_TYPE_NAMES = {
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "OBJECT": "struct",
    "ARRAY": "array",
    "VOID": "null",
}

# Observed types that are compatible with each declared type.
_COMPATIBLE_TYPES = {
    LongType: ["null", "bigint"],
    DoubleType: ["null", "bigint", "double"],
    StructType: ["null", "struct"],
    StringType: sorted(set(_TYPE_NAMES.values())),
}

# A schema token: a type with optional field name and opening bracket, or a closing bracket. Names may be backquoted.
_TOKEN_PATTERN = r"(?:(`(?:[^`]++|``)*+`|\w+): )?([A-Z]+)<?|>"


def infer_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field path in product and review documents with its narrowest type, document count and null count.

    Nested objects are traversed to any depth; arrays are not traversed.
    """
    schema_profiles = profile_document_schemas(Dataset(spark, data_dir))
    fields = col("fields")

    def get_types_at_path(path: Column) -> Column:
        # A field name containing a dot can have the same dotted path as a nested field.
        return F.filter(fields, lambda field: _dotted_path(field["path"]) == path)[
            "kind"
        ]

    paths = array_distinct(transform(fields["path"], _dotted_path))
    observed_paths = schema_profiles.withColumn("path", explode(paths)).withColumn(
        "kinds", get_types_at_path(col("path"))
    )
    type_names = array_sort(
        array_remove(array_distinct(flatten(collect_set("kinds"))), "null")
    )
    data_type = when(size(type_names) == 1, type_names[0]).when(
        type_names == lit(["bigint", "double"]), "double"
    )
    return observed_paths.groupBy("feed", "path").agg(
        data_type.otherwise("string").alias("data_type"),
        F.sum("documents").alias("documents"),
        F.sum(
            when(array_contains("kinds", "null"), col("documents")).otherwise(0)
        ).alias("null_documents"),
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ``absent``, ``mistyped`` and ``unexpected`` fields per run and feed, with affected document counts."""
    schema_profiles = profile_document_schemas(Dataset(spark, data_dir))
    issues = union_all(
        schema_profiles.filter(col("feed") == feed.name).select(
            "*", inline(_find_schema_issues(col("fields"), feed.shape))
        )
        for feed in _DOCUMENT_FEEDS
    )
    run_key = ["run_date", "feed"]
    run_totals = schema_profiles.groupBy(run_key).agg(
        F.sum("documents").alias("run_documents")
    )
    return (
        issues.groupBy(*run_key, "path", "issue")
        .agg(F.sum("documents").alias("documents"))
        .join(run_totals, run_key)
    )


def profile_document_schemas(data: Dataset) -> DataFrame:
    """Count ``documents`` per run, feed and schema, and list their ``fields`` as (path, kind) structs."""
    # As in the typed parse, duplicate JSON keys resolve to the last value.
    lenient_data = Dataset(
        clone_session(data.spark, {"spark.sql.variant.allowDuplicateKeys": "true"}),
        data.root.uri,
    )
    documents = union_all(
        _infer_document_schemas(lenient_data.responses_to_parse(feed), feed)
        for feed in _DOCUMENT_FEEDS
    )
    schema_counts = (
        documents.distinct()
        .groupBy("run_date", "feed", "layout")
        .agg(count("*").alias("documents"))
    )
    object_schemas = materialize_result(data.spark, lambda: schema_counts).filter(
        col("layout").startswith("OBJECT")
    )
    return object_schemas.withColumn(
        "fields", _parse_schema_fields(col("layout"))
    ).drop("layout")


def _infer_document_schemas(responses: DataFrame, feed: Feed) -> DataFrame:
    body = try_parse_json(when(is_json_object(col("body")), col("body")))
    documents = (
        try_variant_get(body, "$.data", "array<variant>") if feed.paged else array(body)
    )
    return (
        responses.filter(col("status_code") == HTTPStatus.OK.value)
        .select(
            "run_date", "fetch_id", posexplode(documents).alias("index", "document")
        )
        .withColumns({"feed": lit(feed.name), "layout": schema_of_variant("document")})
        .drop("document")
    )


def _parse_schema_fields(layout: Column) -> Column:
    """Parse a schema string into fields using a stack of parent names. Array elements are unnamed, so push null."""

    def consume_token(state: Column, token: Column) -> Column:
        raw_name = nullif(regexp_extract(token, _TOKEN_PATTERN, 1), lit(""))
        name = replace(regexp_replace(raw_name, r"\A`|`\z", ""), lit("``"), lit("`"))
        type_name = map_from_arrays(
            lit(list(_TYPE_NAMES)), lit(list(_TYPE_NAMES.values()))
        )[regexp_extract(token, _TOKEN_PATTERN, 2)]
        pushed_stack = array_append(state["open"], name)
        path = F.slice(pushed_stack, 2, size(state["open"]))
        is_field = name.isNotNull() & forall(path, lambda part: part.isNotNull())
        updated_fields = array_append(
            state["fields"], struct(path.alias("path"), type_name.alias("kind"))
        )
        popped_stack = _parent_path(state["open"])
        return struct(
            when(token == ">", popped_stack)
            .when(token.endswith("<"), pushed_stack)
            .otherwise(state["open"])
            .alias("open"),
            when(is_field, updated_fields).otherwise(state["fields"]).alias("fields"),
        )

    initial_state = struct(
        array().cast("array<string>").alias("open"),
        array().cast(_FIELDS_TYPE).alias("fields"),
    )
    return aggregate(
        regexp_extract_all(layout, lit(_TOKEN_PATTERN), 0), initial_state, consume_token
    )["fields"]


def _find_schema_issues(fields: Column, expected_schema: StructType) -> Column:
    """Compare observed fields with the expected schema and return the distinct (path, issue) structs."""
    # Every combination of a declared path and a compatible type.
    compatible_fields = from_json(
        lit(json.dumps(list(_iter_compatible_fields(expected_schema)))), _FIELDS_TYPE
    )
    declared_paths = array_distinct(compatible_fields["path"])
    observed_struct_paths = F.filter(fields, lambda field: field["kind"] == "struct")[
        "path"
    ]
    matched_parent_paths = array_intersect(
        transform(declared_paths, _parent_path), observed_struct_paths
    )

    def should_validate(path: Column) -> Column:
        return (size(path) == 1) | array_contains(
            matched_parent_paths, _parent_path(path)
        )

    def build_issues(issue: str, paths: Column) -> Column:
        paths_in_scope = F.filter(paths, should_validate)
        return transform(
            paths_in_scope,
            lambda path: struct(
                _dotted_path(path).alias("path"), lit(issue).alias("issue")
            ),
        )

    return array_distinct(
        concat(
            build_issues("absent", array_except(declared_paths, fields["path"])),
            build_issues(
                "mistyped",
                array_intersect(
                    declared_paths, array_except(fields, compatible_fields)["path"]
                ),
            ),
            build_issues("unexpected", array_except(fields["path"], declared_paths)),
        )
    )


def _iter_compatible_fields(
    schema: StructType, parent: tuple[str, ...] = ()
) -> Iterator[dict]:
    for field in schema:
        path = (*parent, field.name)
        yield from (
            {"path": path, "kind": type_name}
            for type_name in _COMPATIBLE_TYPES[type(field.dataType)]
        )
        if isinstance(field.dataType, StructType):
            yield from _iter_compatible_fields(field.dataType, path)


def _parent_path(path: Column) -> Column:
    return F.slice(path, 1, size(path) - 1)


def _dotted_path(path: Column) -> Column:
    return array_join(path, ".")
