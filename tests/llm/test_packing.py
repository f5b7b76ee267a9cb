from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfledger.llm import tokenizing
from shelfledger.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from shelfledger.llm.queries import TOKENIZER_FILE, packed_pieces
from shelfledger.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    random_text,
    generate_edge_case_corpus,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_records, tuples


def tokenizer_file(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def group_contiguous_pieces(pieces, key_col, offset_col):
    """Group pieces by ``key_col``, assert they are contiguous, and return the ordered groups and their total lengths."""
    groups, lengths = defaultdict(list), Counter()
    for piece in sorted(pieces, key=itemgetter(offset_col)):
        assert piece[offset_col] == lengths[piece[key_col]] and piece["length"] > 0
        lengths[piece[key_col]] += piece["length"]
        groups[piece[key_col]].append(piece)
    return groups, lengths


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_despite_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = tokenizing.Encoder(tokenizer.to_str())
    special_texts = ["it 's a<|endoftext|>b <|endoftext|>", "bell\x07 \x07 rings"]
    for texts in (
        EDGE_CASE_TEXTS,
        [None],
        special_texts,
        [random_text(random.Random(1), 900)],
        EDGE_CASE_TEXTS,
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected


def test_encoder_matches_tokenizer_on_random_unicode_text():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rng = random.Random(2)
    characters = [*map(chr, range(0x480)), *"aeEsStT'.,!#  " * 100]
    texts = ["".join(rng.choices(characters, k=60)) for _ in range(2000)]
    ids, offsets = tokenizing.Encoder(tokenizer.to_str()).encode(pa.array(texts))
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_packer_minimizes_sum_of_squares_and_breaks_ties_by_highest_fill_level():
    capacity, rng, level_counts = 12, random.Random(3), Counter()
    packer = SumOfSquaresPacker(capacity, max_padding=0, max_open=10**6)

    def simulate_placement(level, length):
        updated_counts = level_counts + Counter([level + length]) - Counter([level])
        return Counter(
            {fill: count for fill, count in updated_counts.items() if fill < capacity}
        )

    for i in range(2000):
        length = rng.choice([2, 3, 5, 7, 8, 12])
        candidates = [
            level for level in (0, *level_counts) if level + length <= capacity
        ]
        best_level = min(
            candidates,
            key=lambda level: (
                sum(count**2 for count in simulate_placement(level, length).values()),
                -level,
            ),
        )
        assert packer.best_level(length) == best_level
        completed = list(packer.add(Piece(i, i, length, 0, as_bytes([0] * length))))
        assert len(completed) == (best_level + length == capacity)
        level_counts = simulate_placement(best_level, length)


def test_edge_cases_round_trip_through_packing(spark):
    rows = generate_edge_case_corpus(seed=1)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    docs = with_conflicting_columns(
        create_texts_df(spark, rows), "start", "ids", "sequence_id"
    )
    pieces = collect_records(
        pack_documents(
            docs, tokenizer_file(), end_id=1, sequence_length=100, max_open=5
        )
    )
    pieces_by_row, _ = group_contiguous_pieces(pieces, "row_id", "start")
    assert sort_rows(
        (doc_pieces[0]["doc_id"], b"".join(piece["ids"] for piece in doc_pieces))
        for doc_pieces in pieces_by_row.values()
    ) == sort_rows(
        (doc_id, as_bytes([*tokenizer.encode(text or "").ids, 1]))
        for doc_id, text in rows
    )
    assert (
        max(group_contiguous_pieces(pieces, "sequence_id", "offset")[1].values()) == 100
    )


def test_packs_realistic_documents_with_little_padding_and_few_splits(spark, shop_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = collect_records(packed_pieces(spark, shop_dir))
    tokens_by_doc = {
        row["doc_id"]: [*tokenizer.encode(row["text"]).ids, 1]
        for row in read_rows(shop_dir, "documents")
    }
    assert group_contiguous_pieces(pieces, "doc_id", "start")[1] == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    for piece in pieces:
        tokens = tokens_by_doc[piece["doc_id"]]
        assert piece["doc_tokens"] == len(tokens)
        assert piece["ids_crc32"] == zlib.crc32(
            as_bytes(tokens[piece["start"] :][: piece["length"]])
        )
    _, sequence_lengths = group_contiguous_pieces(pieces, "sequence_id", "offset")
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.995 * 2048 * len(sequence_lengths)
    assert len(pieces) < 1.2 * sum(
        -(-len(tokens) // 2048) for tokens in tokens_by_doc.values()
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [
        (1, 1, 2, as_bytes([8, 9])),
        (1, 0, 1, as_bytes([70_000])),
        (2, 0, 4, as_bytes([1, 2, 3, 4])),
    ]
    pieces = create_small_dataframe(
        spark, rows, "sequence_id bigint, offset bigint, length bigint, ids binary"
    )
    assert tuples(assemble_sequences(pieces, pad_id=5, sequence_length=8)) == [
        (1, as_bytes([70_000, 8, 9, 5, 5, 5, 5, 5]), 3, [0, 1]),
        (2, as_bytes([1, 2, 3, 4]), 4, [0]),
    ]
