from __future__ import annotations

import re
from collections import Counter
from statistics import fmean

from pyspark.sql.functions import col

from shelfledger.llm.line_quality import (
    QualityRules,
    clean_documents,
    first_failed_rule,
)
from shelfledger.llm.queries import quality_verdicts
from tests.llm.support import (
    generate_edge_case_corpus,
    create_texts_df,
    with_conflicting_columns,
    words,
)
from tests.support import final_plan, read_rows, collect_records

# Synthetic lines mapped to the first rule they fail, or None if they pass.
LINES = {
    "The river rose overnight, and the ferry stayed in port.": None,
    '"Is it safe?" she asked': None,
    "川の水が増えた。": None,
    "It costs $5 & is 10% off for all of this week.": None,
    "In a shell the sign | passes what one command prints on to the next.": None,
    " \t": None,
    "Home | News | Sport and games | Contact.": "navigation",
    "Shop > Kitchen > Kettles": "navigation",
    "  Read more... ": "navigation",
    "Copyright 2020 Example. All Rights Reserved.": "boilerplate",
    "a heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today.": "punctuation",
}


def expected_metrics(text):
    tokens = words(text)
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 10
        or 100 * len(repeated_positions) > 20 * len(tokens),
    }


def test_reports_first_failed_rule_per_line(spark):
    result_df = create_texts_df(spark, enumerate(LINES)).select(
        "text", first_failed_rule(col("text"))
    )
    assert dict(result_df.collect()) == LINES


def test_edge_case_metrics_match_brute_force(spark):
    rows = [
        *generate_edge_case_corpus(seed=3),
        (1, "a\n\n \na\na\r\n \n#a<>"),
        (2, "x x x x x"),
        (3, "x x x x x x"),
    ]
    actual = collect_records(
        clean_documents(
            with_conflicting_columns(
                create_texts_df(spark, rows), "n_words", "kept", "words", "start"
            )
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert expected_metrics(row["text"]).items() <= row.items()
        assert row["kept"] in (False, not row["base_failed"]) and row["words"] == "mine"


def test_removes_failing_lines_and_rejects_documents_over_loss_limit(spark):
    valid_line = "aa bb cc dd ee ff gg hh ii j."
    nav_line = "x | y | z"
    docs = create_texts_df(
        spark, [(1, f"{nav_line}\n{valid_line}\n"), (2, f"{valid_line}\n{nav_line}z")]
    )
    cleaned_df = clean_documents(docs, QualityRules(max_lost_percent=20)).orderBy(
        "doc_id"
    )
    assert list(
        map(
            tuple,
            cleaned_df.select(
                "clean_text", "failed_rules", "lost_chars", "kept"
            ).collect(),
        )
    ) == [
        (f"{valid_line}\n", ["navigation"], 5, True),
        (valid_line, ["navigation"], 6, False),
    ]


def test_verdicts_match_labels_on_realistic_documents_without_python_udfs_or_shuffle(
    spark, shop_dir
):
    verdicts_df = quality_verdicts(spark, shop_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", final_plan(verdicts_df))
    verdicts_by_id = {row["doc_id"]: row for row in collect_records(verdicts_df)}
    for row in read_rows(shop_dir, "documents"):
        assert (
            expected_metrics(row["text"]).items()
            <= verdicts_by_id[row["doc_id"]].items()
        )
    labels = [
        row
        for row in read_rows(shop_dir, "labels")
        if not verdicts_by_id[row["doc_id"]]["base_failed"]
    ]
    for quality in (0, 1):
        assert (
            fmean(
                verdicts_by_id[row["doc_id"]]["kept"] == quality
                for row in labels
                if row["quality"] == quality
            )
            > 0.95
        )
