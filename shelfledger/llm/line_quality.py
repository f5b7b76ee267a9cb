"""Line-level quality filtering, built from native Spark expressions.

Each line is checked against punctuation, navigation and boilerplate rules, following C4 (Raffel et al., 2020) and
RefinedWeb (Penedo et al., 2023). Failing lines are removed. A document is rejected if too much of it is removed, or
if it is too short or too repetitive. All checks run per row, in a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    btrim,
    col,
    concat_ws,
    exists,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfledger.functions.reuse import evaluate_once
from shelfledger.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    null_to_empty,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Sentence-ending punctuation in Latin, CJK, Arabic and Indic scripts.
_SENTENCE_END_PATTERN = r"[.!?…。！？؟।]"
_REPEATED_PUNCTUATION_PATTERN = r"[!?]{2,}"
# Characters that separate the entries of menus and breadcrumb trails.
_MENU_SEPARATOR_PATTERN = r"[|»›•·]| > "
_MENU_ENTRIES = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``clean_documents``. Boilerplate phrases and menu entries must be lowercase."""

    max_marks_per_word: float = 0.5
    """Punctuation: a line fails if symbols and repeated marks per word exceed this, or it has no sentence terminator."""
    max_words_per_entry: int = 3
    """Navigation: a line fails if its delimited entries average at most this many words, or it is a known menu entry."""
    menu_entries: tuple[str, ...] = _MENU_ENTRIES
    max_boilerplate_words: int = 30
    """Boilerplate: a line with at most this many words fails if it contains a boilerplate phrase."""
    boilerplate_phrases: tuple[str, ...] = _BOILERPLATE_PHRASES
    max_lost_percent: int = 50
    """A document is rejected if failing lines contain more than this percentage of its word characters."""
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text``, a ``kept`` flag and the following quality metrics for the original ``text``.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by a repeated n-gram of ``repeat_window`` words;
    * ``base_failed``: whether the text has too few words or too many repeated words;
    * ``failed_rules`` (the first rule each removed line failed) and ``lost_chars`` (``word_chars`` of those lines).

    Existing columns with these names are replaced. Null text is treated as empty and rejected. Blank lines are never
    removed. Other columns, null or not, are ignored, and duplicate rows get the same result.
    """
    text = null_to_empty("text")
    # Store the expensive structs in output columns temporarily, so Spark computes each once for all derived columns.
    struct_df = docs.withColumns(
        {
            "n_words": evaluate_once(
                split_words(text),
                lambda words: _compute_word_metrics(words, rules.repeat_window),
            ),
            "clean_text": evaluate_once(
                _validate_lines(text, rules), _compute_line_metrics
            ),
        }
    )
    metrics_df = struct_df.withColumns(
        {
            name: col("n_words")[name]
            for name in ("n_words", "word_chars", "n_repeat_words")
        }
        | {
            name: col("clean_text")[name]
            for name in ("clean_text", "n_dup_lines", "failed_rules", "lost_chars")
        }
        | {"n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)).cast("bigint")}
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    within_loss_limit = 100 * col("lost_chars") <= rules.max_lost_percent * col(
        "word_chars"
    )
    flagged_df = metrics_df.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | too_repetitive
    )
    return flagged_df.withColumn("kept", ~col("base_failed") & within_loss_limit)


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule a line fails (``navigation``, ``boilerplate`` or ``punctuation``), or null if it passes."""

    def count_matches(pattern: str) -> Column:
        return regexp_count(line, lit(pattern))

    def is_menu(n_separators: Column, n_words: Column) -> Column:
        return (n_separators > 0) & (
            n_words - n_separators <= rules.max_words_per_entry * (n_separators + 1)
        )

    def has_boilerplate(lowercase_line: Column) -> Column:
        phrases = lit(list(rules.boilerplate_phrases)).cast("array<string>")
        return exists(phrases, lambda phrase: lowercase_line.contains(phrase))

    def apply_rules(n_words: Column) -> Column:
        entry = lower(btrim(line, lit(" \t\r.!…")))
        return (
            when(n_words == 0, None)
            .when(
                evaluate_once(
                    count_matches(_MENU_SEPARATOR_PATTERN),
                    lambda n_separators: is_menu(n_separators, n_words),
                ),
                "navigation",
            )
            .when(
                (n_words <= rules.max_words_per_entry)
                & entry.isin(*rules.menu_entries),
                "navigation",
            )
            .when(
                (n_words <= rules.max_boilerplate_words)
                & evaluate_once(lower(line), has_boilerplate),
                "boilerplate",
            )
            .when(~line.rlike(_SENTENCE_END_PATTERN), "punctuation")
            .when(
                count_matches(f"{SYMBOL_PATTERN}|{_REPEATED_PUNCTUATION_PATTERN}")
                > rules.max_marks_per_word * n_words,
                "punctuation",
            )
        )

    return evaluate_once(count_matches(WORD_PATTERN), apply_rules)


def _validate_lines(text: Column, rules: QualityRules) -> Column:
    return transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("text"), first_failed_rule(line, rules).alias("failed")
        ),
    )


def _compute_line_metrics(lines: Column) -> Column:
    failed_lines = F.filter(lines, lambda line: line.failed.isNotNull())
    non_blank_lines = F.filter(lines.text, lambda text: text.rlike(WORD_PATTERN))
    n_duplicates = evaluate_once(
        non_blank_lines, lambda texts: size(texts) - size(array_distinct(texts))
    )
    return struct(
        array_join(F.filter(lines, lambda line: line.failed.isNull()).text, "\n").alias(
            "clean_text"
        ),
        n_duplicates.cast("bigint").alias("n_dup_lines"),
        failed_lines.failed.alias("failed_rules"),
        length(
            regexp_replace(array_join(failed_lines.text, ""), WHITESPACE_PATTERN, "")
        )
        .cast("bigint")
        .alias("lost_chars"),
    )


def _compute_word_metrics(words: Column, width: int) -> Column:
    def build_ngram(start: Column) -> Column:
        ngram = concat_ws(" ", *(get(words, start + offset) for offset in range(width)))
        return struct(ngram.alias("words"), start.alias("start"))

    hashes = evaluate_once(
        transform(words, lambda word: xxhash64(word)),
        lambda word_hashes: _ngram_hashes(word_hashes, width),
    )
    candidates = transform(evaluate_once(hashes, _find_candidate_starts), build_ngram)
    repeat_starts = sort_array(
        _find_duplicates_by_key(candidates, lambda ngram: ngram.words).start
    )
    return struct(
        size(words).cast("bigint").alias("n_words"),
        length(concat_ws("", words)).cast("bigint").alias("word_chars"),
        evaluate_once(
            repeat_starts, lambda starts: _count_covered_positions(starts, width)
        )
        .cast("bigint")
        .alias("n_repeat_words"),
    )


def _ngram_hashes(word_hashes: Column, width: int) -> Column:
    ngram_count = greatest(size(word_hashes) - width + 1, lit(0))
    hashes = F.slice(word_hashes, 1, ngram_count)
    for offset in range(1, width):
        next_hashes = F.slice(word_hashes, offset + 1, ngram_count)
        hashes = zip_with(
            hashes,
            next_hashes,
            lambda acc, word_hash: shiftleft(acc, 1).bitwiseXOR(word_hash),
        )
    return hashes


def _find_candidate_starts(hashes: Column) -> Column:
    """Return the start positions of n-grams whose low 32 hash bits collide. Only these are compared as text."""
    packed = transform(
        hashes, lambda ngram_hash, start: shiftleft(ngram_hash, 32).bitwiseOR(start)
    )
    candidates = _find_duplicates_by_key(packed, lambda value: shiftright(value, 32))
    starts = transform(
        candidates, lambda value: value.bitwiseAND(2**31 - 1).cast("int")
    )
    return when(size(array_distinct(hashes)) < size(hashes), starts).otherwise(array())


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate key. ``key`` must be the leading sort key of the items."""

    def find_adjacent_duplicates(sorted_items: Column, keys: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda _, i: get(keys, i).isin(get(keys, i - 1), get(keys, i + 1)),
        )

    return evaluate_once(
        sort_array(items),
        lambda sorted_items: evaluate_once(
            transform(sorted_items, key),
            lambda keys: find_adjacent_duplicates(sorted_items, keys),
        ),
    )


def _count_covered_positions(starts: Column, width: int) -> Column:
    """Count the distinct positions covered by n-grams beginning at ``starts``, which must be sorted."""
    increments = transform(
        starts, lambda start, index: least(start - get(starts, index - 1), lit(width))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
