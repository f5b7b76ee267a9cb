from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfledger.llm.queries import repeated_bytes_report
from shelfledger.llm.suffix_dedup import longest_previous_factors, remove_repeated_bytes
from tests.llm.support import (
    sort_rows,
    random_text,
    generate_edge_case_corpus,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_records, tuples


def brute_force(rows, length):
    """Yield the document ID, byte count, remaining bytes and removed spans for each row."""
    seen, removal_masks = set(), {}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        data = (text or "").encode()
        mask = removal_masks[doc_id] = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                mask[i : i + length] = b"x" * length
            seen.add(data[i : i + length])
    for doc_id, text in rows:
        data = (text or "").encode()
        mask = removal_masks.get(doc_id, bytes(len(data)))
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, mask, strict=True) if not is_removed
        )
        yield doc_id, len(data), kept_bytes, [
            match.span() for match in re.finditer(b"x+", mask)
        ]


def outcome(row):
    assert row["n_removed"] == row["n_bytes"] - len(row["kept_bytes"])
    return (
        row["doc_id"],
        row["n_bytes"],
        row["kept_bytes"],
        [tuple(span.values()) for span in row["removed_spans"]],
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=4),
        min_size=1,
        max_size=60,
    )
)
def test_factors_match_longest_common_prefix_with_earlier_suffixes(suffixes):
    expected = [
        max(
            (len(os.path.commonprefix([suffix, earlier])) for earlier in suffixes[:i]),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert longest_previous_factors(np.array(suffixes, np.uint8)).tolist() == expected


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(100, 2**18), (100, 80), (9, 500)]
)
def test_edge_cases_match_brute_force_regardless_of_bucket_size(
    spark, length, bucket_bytes
):
    rows = generate_edge_case_corpus(seed=length + bucket_bytes)
    docs = with_conflicting_columns(
        create_texts_df(spark, rows),
        "key",
        "start",
        "runs",
        "bytes",
        "removed_spans",
        "N_BYTES",
    )
    result = collect_records(remove_repeated_bytes(docs, length, bucket_bytes))
    assert sort_rows(map(outcome, result)) == sort_rows(brute_force(rows, length))
    assert (
        {row["key"] for row in result}
        == {row["odd.name"] for row in result}
        == {"mine"}
    )


def test_match_requires_minimum_length_within_single_document(spark):
    text = random_text(random.Random(1), 100).replace("é", "e")
    rows = [
        (1, text[:150]),
        (2, text[150:300]),
        (3, text[100:200]),
        (4, f"<{text[:99]}>"),
        (5, f"[{text[:100]}]"),
    ]
    result = remove_repeated_bytes(create_texts_df(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert tuples(result) == [(1, 0), (2, 0), (3, 0), (4, 0), (5, 100)]


def test_report_matches_brute_force_on_realistic_documents(spark, shop_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(shop_dir, "documents")]
    assert tuples(repeated_bytes_report(spark, shop_dir)) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, kept_bytes, spans in sorted(brute_force(rows, 100))
    ]
