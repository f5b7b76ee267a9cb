"""Strict JSON parsing: exactly one well-formed object, no type coercion, and numeric literals preserved verbatim."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StructField, StructType

from shelfledger.functions.reuse import evaluate_once
from shelfledger.schemas import BOOLEAN, STRING, struct_of

_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_misfit",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Randomly generated so that it cannot collide with document content.
_SENTINEL = f"_{uuid.uuid4().hex}"

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|"{_STRING_CONTENT_PATTERN}")*+)([-\d][-+.\deE]*+)'
)
# Matches string fields in which Spark may have reformatted a number while converting a non-string value.
_MAYBE_REFORMATTED_PATTERN = (
    r'\A(?:(?:-?\d++\.\d++(?:E-?\d++)?|"-?Infinity"|0)\z|[\[{])'
)


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse the text into a struct, or return null unless it is a single JSON object that matches ``schema``.

    String fields accept any value. Non-string values are returned as JSON text with their original number formatting.
    """

    def reparse_if_needed(record: Column) -> Column:
        reparsed = when(
            _may_be_reformatted(record, schema),
            _parse_preserving_number_text(text, schema),
        )
        return reparsed.otherwise(record.dropFields(_SENTINEL))

    return evaluate_once(_parse_with_envelope(text, schema), reparse_if_needed)


def is_json_object(text: Column) -> Column:
    """Check that the text is a single well-formed JSON object."""
    return _parse_with_envelope(text, struct_of()).isNotNull()


def parse_json_fields(text: Column, schema: StructType) -> Column:
    """Parse a JSON object, returning null for each field whose type does not match ``schema``."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def extract_raw_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Extract fields of a well-formed object as a struct of raw JSON: strings stay quoted, null if missing or null."""
    fields = parse_json_fields(
        _add_type_markers(text),
        struct_of(**{f"s{name}": STRING for name in field_names}),
    )
    raw_values = transform(
        evaluate_once(
            fields, lambda x: array(*(x[f"s{name}"] for name in field_names))
        ),
        _strip_type_markers,
    )
    return evaluate_once(
        raw_values,
        lambda x: struct(
            *(x[index].alias(name) for index, name in enumerate(field_names))
        ),
    )


def item_texts(text: Column, field_name: str) -> Column:
    """Return the raw JSON of each element in a field of a well-formed object, or null if the field is not an array."""
    fields = parse_json_fields(
        _add_type_markers(text), struct_of(**{f"s{field_name}": ArrayType(STRING)})
    )
    return transform(fields[f"s{field_name}"], _strip_type_markers)


def _parse_with_envelope(text: Column, schema: StructType) -> Column:
    """Parse the text into a struct with an extra sentinel field, or return null if it is invalid.

    ``from_json`` stops after the first value and ignores trailing content, so the text is parsed as the first element
    of a two-element array. Input that closes the array early cannot reopen it or forge the second element, since both
    require the sentinel key.
    """
    item_schema = StructType([*schema, StructField(_SENTINEL, BOOLEAN)])
    envelope_schema = struct_of(**{_SENTINEL: ArrayType(item_schema)}, _misfit=STRING)
    parsed = parse_json_fields(
        concat(lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')),
        envelope_schema,
    )
    return evaluate_once(
        parsed,
        lambda x: when(
            x["_misfit"].isNull() & get(x[_SENTINEL], 1)[_SENTINEL], x[_SENTINEL][0]
        ),
    )


def _may_be_reformatted(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return exists(
            value, lambda item: _may_be_reformatted(item, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        non_numeric_fields = [
            field for field in data_type if not isinstance(field.dataType, NumericType)
        ]
        return reduce(
            or_,
            (
                _may_be_reformatted(value[field.name], field.dataType)
                for field in non_numeric_fields
            ),
            lit(False),
        )
    return value.rlike(_MAYBE_REFORMATTED_PATTERN)


def _add_type_markers(text: Column) -> Column:
    """Prefix keys and strings in well-formed JSON with ``s``, and convert numbers to strings prefixed with ``n``.

    This keeps each value's type identifiable when it is read as a string, and avoids converting numbers to doubles.
    """
    strings_marked = regexp_replace(text, f'"({_STRING_CONTENT_PATTERN})"', '"s$1"')
    return regexp_replace(strings_marked, _NEXT_NUMBER_PATTERN, '$1"n$2"')


def _strip_type_markers(value: Column) -> Column:
    """Restore the JSON text of a type-marked value that was read as a string."""
    token = when(
        value.rlike(r"\A[sn]"), regexp_replace(to_json(array(value)), r"\A\[|\]\z", "")
    )
    return regexp_replace(
        coalesce(token, value),
        f'"n([^"]++)"|(")s({_STRING_CONTENT_PATTERN}")',
        "$1$2$3",
    )


def _parse_preserving_number_text(text: Column, schema: StructType) -> Column:
    """Parse a validated record, preserving number formatting by encoding numbers as sentinel-delimited strings."""

    def to_string_schema(data_type: DataType) -> DataType:
        if isinstance(data_type, StructType):
            return struct_of(
                **{field.name: to_string_schema(field.dataType) for field in data_type}
            )
        return (
            ArrayType(to_string_schema(data_type.elementType))
            if isinstance(data_type, ArrayType)
            else STRING
        )

    def get_numeric_fields(data_type: DataType, name: str) -> list[str]:
        if isinstance(data_type, StructType):
            return [
                leaf_name
                for field in data_type
                for leaf_name in get_numeric_fields(field.dataType, field.name)
            ]
        if isinstance(data_type, ArrayType):
            return get_numeric_fields(data_type.elementType, name)
        return [] if data_type == STRING else [name]

    number_pattern = f"{_SENTINEL}([^_]++){_SENTINEL}"
    encoded_json = to_json(
        parse_json_fields(
            regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2{_SENTINEL}"'),
            to_string_schema(schema),
        )
    )
    names_pattern = "|".join(get_numeric_fields(schema, ""))
    numeric_field_pattern = f'("(?:{names_pattern})":)"{number_pattern}"'
    return parse_json_fields(
        regexp_replace(
            encoded_json,
            rf'{numeric_field_pattern}|\\"{number_pattern}\\"|{number_pattern}',
            "$1$2$3$4",
        ),
        schema,
    )
