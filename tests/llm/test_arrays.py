from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfledger.llm.arrays import Words, chunk_slices, rolling_hashes, rolling_min
from shelfledger.llm.spans import Spans
from tests.llm.support import words

TEXTS = st.lists(st.none() | st.text("ab é\n\t\x00 ", max_size=12), max_size=6)
SPANS = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 6)), max_size=8
)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(TEXTS)
def test_tokenization_matches_regex_reference(texts):
    tokenized = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = [word.decode() for word in tokenized.spellings.to_pylist()]
    assert [tokens[start:end] for start, end in pairwise(tokenized.offsets)] == [
        words(text) for text in texts
    ]
    assert len(set(tokenized.hashes())) == len(set(tokens))


@hypothesis_settings
@given(TEXTS, st.integers(1, 20))
def test_chunk_slices_cover_each_text_exactly_once(texts, size):
    assert [
        text
        for chunk in chunk_slices(pa.array(texts, pa.string()), size)
        for text in texts[chunk]
    ] == texts


@hypothesis_settings
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 14))
def test_rolling_min_matches_reference_and_hashes_identify_windows(values, window_size):
    windows = [
        tuple(values[i : i + window_size]) for i in range(len(values) - window_size + 1)
    ]
    symbols = np.array(values, np.uint8)
    assert rolling_min(symbols, window_size).tolist() == [
        min(window) for window in windows
    ]
    hashes = rolling_hashes(symbols, window_size).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@hypothesis_settings
@given(SPANS, SPANS)
def test_merged_spans_are_maximal_intervals_of_set_difference(included, excluded):
    def make_spans(rows):
        doc_indices, starts, lengths = np.array(rows, np.int64).reshape(-1, 3).T
        return Spans(doc_indices, starts, starts + lengths)

    def to_positions(spans):
        return [
            (doc_index, pos)
            for doc_index, start, end in zip(*spans, strict=True)
            for pos in range(start, end)
        ]

    merged = make_spans(included).merged(without=make_spans(excluded))
    expected = set(to_positions(make_spans(included))) - set(
        to_positions(make_spans(excluded))
    )
    assert to_positions(merged) == sorted(expected)
    assert len(merged.owners) == sum(
        (doc_index, pos - 1) not in expected for doc_index, pos in expected
    )
    assert to_positions(Spans.of(merged.as_lists(3))) == to_positions(merged)
