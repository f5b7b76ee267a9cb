from __future__ import annotations

import hashlib
import random

import pytest

from shelfledger.llm.queries import repeated_words_report
from shelfledger.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm.support import (
    sort_rows,
    random_text,
    generate_edge_case_corpus,
    create_texts_df,
    with_conflicting_columns,
    words,
)
from tests.support import read_rows, collect_records, tuples


def brute_force(rows, width):
    """Yield the document ID, word count, removed word count and remaining words for each row."""
    seen, removed_by_doc = set(), {}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        tokens = words(text)
        ngrams = [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]
        removed_by_doc[doc_id] = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(width)
        }
        seen.update(ngrams)
    for doc_id, text in rows:
        tokens, removed_positions = words(text), removed_by_doc.get(doc_id, ())
        yield doc_id, len(tokens), len(removed_positions), [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]


@pytest.mark.parametrize("width", [2, 13, 50])
def test_edge_cases_match_brute_force(spark, width):
    rows = generate_edge_case_corpus(seed=width)
    docs = with_conflicting_columns(
        create_texts_df(spark, rows),
        "node",
        "start",
        "cuts",
        "removed_spans",
        "n_words",
    )
    result = collect_records(remove_repeated_passages(docs, width))
    actual = (
        (row["doc_id"], row["n_words"], row["n_removed"], words(row["text"]))
        for row in result
    )
    assert sort_rows(actual) == sort_rows(brute_force(rows, width))
    assert sum(row["text"] is None for row in result) == sum(
        text is None for _, text in rows
    )
    assert {row["start"] for row in result} == {"mine"}


def test_reports_long_passage_as_single_span_with_source_location(spark):
    passage = random_text(random.Random(2), 2000)
    rows = [
        (7, f"a b c {passage} d"),
        *((doc_id, f"own{doc_id} {passage} end{doc_id}") for doc_id in range(10, 40)),
    ]
    spans_df = find_repeated_passages(create_texts_df(spark, rows), 13)
    assert spans_df.columns == [
        "doc_id",
        "start",
        "end",
        "source_doc_id",
        "source_start",
    ]
    assert tuples(spans_df) == [(doc_id, 1, 2001, 7, 3) for doc_id in range(10, 40)]


def test_preserves_line_breaks_and_spacing_in_remaining_text(spark):
    rows = [
        (1, "a b c x a b c"),
        (2, " one  two\na\tb c\nthree\n"),
        (3, "four a b c  "),
    ]
    deduplicated_df = remove_repeated_passages(create_texts_df(spark, rows), 3).select(
        "doc_id", "text"
    )
    assert tuples(deduplicated_df) == [
        (1, "a b c x a b c"),
        (2, " one  two\nthree\n"),
        (3, "four "),
    ]


def test_report_matches_brute_force_on_realistic_documents(spark, shop_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(shop_dir, "documents")]
    assert tuples(repeated_words_report(spark, shop_dir)) == [
        (*fields, hashlib.sha256(" ".join(kept_words).encode()).hexdigest())
        for *fields, kept_words in sorted(brute_force(rows, 13))
    ]
