"""Text quality scoring based on compression with Zstandard dictionaries trained on good and bad text.

Each text is compressed with both dictionaries, in chunks so that a long text cannot act as its own dictionary. Its
``advantage`` is the bytes saved by the good dictionary over the bad one, per input byte. Isotonic regression
(Zadrozny and Elkan, 2002) on held-out labelled texts calibrates the advantage to a probability.

Fitting uses a bounded sample. Scoring reads every text in full, in a single scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from shelfledger.llm.corpus import sample_ids_per_label
from shelfledger.llm.execution import ColumnBatch, map_chunks, with_computed_columns

_MAX_CHUNK_BYTES = 1024
_COMPRESSION_LEVEL = 3
_MIN_TRAINING_SAMPLES = 5
_CALIBRATION_FOLDS = 3
# Short texts give noisy estimates, so smooth each advantage with a prior worth this many bytes of typical text.
_PRIOR_BYTES = 100


class _IsotonicBlock(NamedTuple):
    """A pooled block of labelled texts with advantages from ``low`` to ``high``."""

    low: float
    high: float
    good: int
    size: int


@dataclass(frozen=True)
class CompressionClassifier:
    good_dictionary: bytes
    bad_dictionary: bytes
    typical_advantage: float = 0.0
    calibration: tuple[tuple[float, float], ...] = ((0.0, 0.5),)
    """Breakpoints of the non-decreasing, piecewise linear mapping from advantage to score."""

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        documents_per_label: int = 2000,
        chunks_per_document: int = 3,
        dictionary_bytes: int = 2**15,
    ) -> CompressionClassifier:
        """Train on ``text`` from ``docs`` and ``quality`` from ``labels`` (1 good, 0 bad), joined on ``doc_id``.

        Samples up to ``documents_per_label`` documents per label by id hash, and up to ``chunks_per_document`` evenly
        spaced chunks of at most 1 KB from each. Null ids, other labels and empty texts are ignored, and duplicate
        rows count once. With too few calibration examples, every score is 0.5.
        """
        sample_df = _sample_training_documents(
            docs, labels, documents_per_label, chunks_per_document
        )
        # Assign folds by content hash so that duplicates of training texts cannot leak into the calibration set.
        is_calibration = pmod(xxhash64("pieces"), lit(_CALIBRATION_FOLDS)) == 0
        examples = sorted(
            sample_df.select(
                "doc_id", "quality", "pieces", is_calibration.alias("calibrates")
            ).collect()
        )

        good_chunks, bad_chunks = (
            [
                bytes(chunk)
                for row in examples
                if row.quality == quality and not row.calibrates
                for chunk in row.pieces
            ]
            for quality in (1, 0)
        )
        model = cls(
            _train_dictionary(good_chunks, dictionary_bytes),
            _train_dictionary(bad_chunks, dictionary_bytes),
        )
        calibration_rows = [row for row in examples if row.calibrates]
        if not calibration_rows:
            return model
        chunked_texts = [row.pieces for row in calibration_rows]
        quality_labels = np.array([row.quality for row in calibration_rows])
        model = replace(
            model, typical_advantage=float(np.median(model._advantages(chunked_texts)))
        )
        return replace(
            model,
            calibration=_fit_isotonic_regression(
                model._advantages(chunked_texts), quality_labels
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``advantage`` and ``score`` columns, where ``score`` is the probability (0 to 1) that ``text`` is good.

        Existing columns with these names are replaced. The score depends only on the text, so duplicate rows score
        the same. Null or empty texts fall back to the prior, the median advantage of the calibration set.
        """
        return with_computed_columns(
            docs, self._scores, "score double, advantage double"
        )

    def _scores(self, texts: pa.Array) -> ColumnBatch:
        advantages = self._advantages(
            [
                _split_into_chunks(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        )
        return {
            "score": np.interp(advantages, *np.transpose(self.calibration)),
            "advantage": advantages,
        }

    def _advantages(self, chunked_texts: Sequence[Sequence[bytes]]) -> np.ndarray:
        def compute_compressed_sizes(dictionary: bytes) -> np.ndarray:
            compress = zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_content_size=False,
                write_dict_id=False,
            ).compress
            return np.array(
                [
                    sum(len(compress(chunk)) for chunk in chunks)
                    for chunks in chunked_texts
                ],
                float,
            )

        bytes_saved = compute_compressed_sizes(
            self.bad_dictionary
        ) - compute_compressed_sizes(self.good_dictionary)
        lengths = np.array([sum(map(len, chunks)) for chunks in chunked_texts])
        return (bytes_saved + _PRIOR_BYTES * self.typical_advantage) / (
            lengths + _PRIOR_BYTES
        )


def _sample_training_documents(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_label: int,
    chunks_per_document: int,
) -> DataFrame:
    def sample_chunks(batch: pa.RecordBatch) -> ColumnBatch:
        chunked_texts = map(
            _split_into_chunks, batch["text"].cast(pa.large_binary()).to_pylist()
        )
        sampled_chunks = [
            chunks[:: -(-len(chunks) // chunks_per_document)]
            for chunks in chunked_texts
        ]
        return {
            "doc_id": batch["doc_id"],
            "quality": batch["quality"],
            "pieces": sampled_chunks,
        }

    sampled_ids_df = sample_ids_per_label(
        labels.filter("quality IN (0, 1)"), "quality", documents_per_label, max_labels=2
    )
    texts_df = (
        docs.select("doc_id", "text")
        .filter("text != ''")
        .join(broadcast(sampled_ids_df), "doc_id")
    )
    chunks_df = map_chunks(
        texts_df, sample_chunks, "doc_id bigint, quality int, pieces array<binary>"
    )
    return chunks_df.groupBy("doc_id", "quality").agg(F.min("pieces").alias("pieces"))


def _split_into_chunks(text: bytes | None) -> list[bytes]:
    """Split a text into evenly sized chunks of at most ``_MAX_CHUNK_BYTES``."""
    if not text:
        return []
    num_chunks = -(-len(text) // _MAX_CHUNK_BYTES)
    return [
        text[start:end]
        for start, end in pairwise(
            len(text) * i // num_chunks for i in range(num_chunks + 1)
        )
    ]


def _train_dictionary(samples: list[bytes], dictionary_bytes: int) -> bytes:
    """Train a Zstandard dictionary, or return the concatenated samples if there is too little data for the trainer."""
    content = b"".join(samples)
    if len(content) <= _MIN_TRAINING_SAMPLES * _MAX_CHUNK_BYTES:
        return content
    return zstandard.train_dictionary(
        dictionary_bytes, samples, k=200, d=6, split_point=1.0, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _fit_isotonic_regression(
    values: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, float], ...]:
    """Fit a non-decreasing curve with the pool adjacent violators algorithm, smoothed to avoid exactly 0 and 1."""
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    blocks: list[_IsotonicBlock] = []
    for value, good_count, count in zip(
        unique_values,
        np.bincount(inverse_indices, labels),
        np.bincount(inverse_indices),
        strict=True,
    ):
        block = _IsotonicBlock(float(value), float(value), int(good_count), int(count))
        while blocks and blocks[-1].good * block.size >= block.good * blocks[-1].size:
            previous = blocks.pop()
            block = _IsotonicBlock(
                previous.low,
                block.high,
                previous.good + block.good,
                previous.size + block.size,
            )
        blocks.append(block)
    smoothing = 1 / (len(values) + 2)
    return tuple(
        (bound, smoothing + (1 - 2 * smoothing) * block.good / block.size)
        for block in blocks
        for bound in (block.low, block.high)
    )
