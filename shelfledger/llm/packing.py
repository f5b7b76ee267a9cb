"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Each document first fills as many complete sequences as possible. The remainder is placed, unsplit, at the fill level
that minimises the sum of squared open-sequence counts per level. This keeps gaps of all sizes available, so later
documents often fit one exactly.

Each task packs its own partition in a streaming pass. There is no shuffle and no sequence spans two tasks, so a
retried task replaces only its own sequences.
"""

from __future__ import annotations

import os
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    expr,
    lit,
    rpad,
    sort_array,
    when,
)

from shelfledger.llm.arrays import chunk_slices
from shelfledger.llm.execution import ColumnBatch, map_partitions
from shelfledger.llm.tokenizing import TOKEN_ID_DTYPE, shared_encoder

_NUMERIC_COLUMNS = (
    "doc_id",
    "row_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_TOKENIZE_CHUNK_BYTES = 2**21
_IDS_PER_TASK = 2**33


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, encoded as little-endian 32-bit integers."""

    doc_id: int | None
    row_id: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_ID_DTYPE.itemsize

    def part(self, start: int, end: int) -> Piece:
        ids = self.ids[start * TOKEN_ID_DTYPE.itemsize : end * TOKEN_ID_DTYPE.itemsize]
        return self._replace(start=self.start + start, ids=ids)


class SumOfSquaresPacker:
    """Online bin packer that tracks one task's open sequences by fill level."""

    def __init__(self, capacity: int, max_padding: int, max_open: int) -> None:
        self._capacity = capacity
        self._max_padding = max_padding
        self._max_open = max_open
        self._counts = np.zeros(capacity, np.int32)
        self._open: dict[int, list[list[Piece]]] = defaultdict(list)

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Pack a document and yield any sequences that are closed as a result."""
        for start in range(0, document.length, self._capacity):
            piece = document.part(start, start + self._capacity)
            level = self.best_level(piece.length)
            sequence = [*self._take(level), piece] if level else [piece]
            level += piece.length
            if level == self._capacity:
                yield sequence
            else:
                self._open[level].append(sequence)
                self._counts[level] += 1
        if self._counts.sum() > self._max_open:
            yield from self.finish()

    def best_level(self, length: int) -> int:
        """Return the fill level at which adding a piece minimises the sum of squares, or 0 for a new sequence.

        Ties go to the highest level. Removing a sequence from a level with n sequences changes the sum by 1 - 2n,
        and adding one changes it by 2n + 1. Empty and full sequences are not counted.
        """
        eligible_counts = self._counts[: self._capacity - length + 1]
        deltas = np.where(eligible_counts > 0, 1 - 2 * eligible_counts, np.inf)
        deltas[0] = 0
        deltas[:-1] += 2 * self._counts[length:] + 1
        return len(deltas) - 1 - int(deltas[::-1].argmin())

    def finish(self) -> Iterator[list[Piece]]:
        """Flush all open sequences, splitting the emptiest ones to fill gaps larger than ``max_padding``."""
        fullest_first = deque(
            sequence
            for level in sorted(self._open, reverse=True)
            for sequence in self._open[level]
        )
        self._open.clear()
        self._counts[:] = 0
        while fullest_first:
            sequence = fullest_first.popleft()
            gap = self._capacity - sum(piece.length for piece in sequence)
            while gap > self._max_padding and fullest_first:
                emptiest = fullest_first[-1]
                piece = emptiest.pop()
                sequence.append(piece.part(0, gap))
                if piece.length > gap:
                    emptiest.append(piece.part(gap, piece.length))
                elif not emptiest:
                    fullest_first.pop()
                gap -= sequence[-1].length
            yield sequence

    def _take(self, level: int) -> list[Piece]:
        self._counts[level] -= 1
        return self._open[level].pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    max_padding: int = 16,
    max_open: int = 4096,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the ids into sequences. Each token is in exactly one piece.

    Returns one row per piece: ``doc_id``, ``row_id`` (unique per input row), ``start`` and ``length`` within the
    document, ``doc_tokens``, ``sequence_id`` (unique, not consecutive), ``offset`` within the sequence, and ``ids``
    encoded as little-endian 32-bit integers.

    A task flushes its open sequences at the end of its partition or when it has more than ``max_open``. In each flush,
    at most one sequence needs more than ``max_padding`` padding tokens. Null or empty text produces only the end id,
    a null ``doc_id`` stays null, and duplicate rows are each packed separately. Other columns are ignored.
    """
    if sequence_length < 1 or max_padding < 0:
        raise ValueError(
            "sequence_length must be positive and max_padding not negative"
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        # Default to single-threaded tokenization, since Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = shared_encoder(tokenizer_json)
        packer = SumOfSquaresPacker(sequence_length, max_padding, max_open)
        first_id = TaskContext.get().partitionId() * _IDS_PER_TASK
        row_ids = count(first_id)
        sequence_ids = count(first_id)
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in chunk_slices(batch["text"], _TOKENIZE_CHUNK_BYTES)
        ):
            ids, offsets = encoder.encode(chunk["text"])
            completed = []
            for doc_id, tokens in zip(
                chunk["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]), strict=True
            ):
                completed += packer.add(
                    Piece(
                        doc_id,
                        next(row_ids),
                        len(tokens) + 1,
                        0,
                        tokens.tobytes() + end_bytes,
                    )
                )
            yield _sequences_to_columns(completed, sequence_ids)
        yield _sequences_to_columns(packer.finish(), sequence_ids)

    schema = ", ".join([*(f"{name} bigint" for name in _NUMERIC_COLUMNS), "ids binary"])
    return map_partitions(docs.select("doc_id", "text"), pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``n_tokens`` before padding, and piece start ``offsets``.

    A sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    n_tokens = col("n_tokens")
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(sequence_length).cast("int")
    )
    padding = lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(
            expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list("offset")).alias("offsets"),
        )
        .withColumn(
            "ids", rpad("ids", padded_length * TOKEN_ID_DTYPE.itemsize, padding)
        )
    )


def _sequences_to_columns(
    sequences: Iterable[list[Piece]], sequence_ids: Iterator[int]
) -> ColumnBatch:
    columns = defaultdict(list)
    for sequence in sequences:
        position = {"sequence_id": next(sequence_ids), "offset": 0}
        for piece in sequence:
            for name, value in (
                piece._asdict() | position | {"length": piece.length}
            ).items():
                columns[name].append(value)
            position["offset"] += piece.length
    return columns
