"""Text normalization for comparisons that ignore case, whitespace and Unicode form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    java_method,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

from shelfledger.functions.reuse import evaluate_once


def normalize_nfc(text: Column) -> Column:
    """Normalize to Unicode NFC. Spark has no built-in for this but bundles ICU, so the text stays in the JVM."""

    def compose(value: Column) -> Column:
        has_non_ascii = octet_length(value) > length(value)
        composed = java_method(
            lit("com.ibm.icu.text.Normalizer"), lit("compose"), value, lit(False)
        )
        return when(has_non_ascii, composed).otherwise(value)

    return evaluate_once(text, compose)


def normalize_for_matching(text: Column) -> Column:
    """Lowercase, trim, collapse whitespace and apply NFC, keeping accents and punctuation. Blank text becomes null."""
    collapsed = trim(regexp_replace(lower(text), r"[ \t\n\r]+", " "))
    return normalize_nfc(nullif(collapsed, lit("")))


def words(text: Column) -> Column:
    """Tokenize text into lowercase, NFC-normalized alphanumeric words. Null text gives an empty array."""
    normalized = normalize_nfc(lower(coalesce(text, lit(""))))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def strip_tags(html: Column) -> Column:
    """Replace each HTML tag with a space."""
    return regexp_replace(html, r"</?[A-Za-z][^<>]*>", " ")
