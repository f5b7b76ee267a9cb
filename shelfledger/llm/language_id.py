"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and store one
bit per language in each cell, so a single lookup returns a bitmask of all languages that contain an n-gram. Counting
the set bits per language gives each filter's hit rate for a text. Hit rates are corrected for false positives, and
the language with the highest score is predicted.

Fitting counts the n-grams of a bounded sample with Spark. Prediction reads every character of every text in a single
scan with no shuffle. The filters use 1 MB per eight languages.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, desc

from shelfledger.llm.arrays import CHUNK_BYTES, lengths_to_offsets, rolling_hashes
from shelfledger.llm.corpus import sample_ids_per_label
from shelfledger.llm.execution import ColumnBatch, map_chunks, with_computed_columns
from shelfledger.operators.keyed import top_n_per_key

UNDETERMINED = "und"

_NGRAM_SIZES = (2, 3, 5)
_BLOOM_INDEX_BITS = 20
_BLOOM_HASH_COUNT = 2
_WORD_BOUNDARY = ord(" ")
# An n-gram is characteristic of a language if its rate is at least this fraction of its highest rate in any language.
# This prevents quotations and mislabelled documents from adding one language's n-grams to another's filter.
_MIN_RELATIVE_RATE = 0.2
_MASK_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


@dataclass(frozen=True, eq=False)
class LanguageIdentifier:
    languages: tuple[str, ...]
    masks: np.ndarray
    """Bit ``b`` of ``masks[row, cell]`` belongs to the filter for the language at index ``8 * row + b``."""
    false_positive_rates: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        documents_per_language: int = 2000,
        ngrams_per_language: int = 50_000,
        max_languages: int = 256,
    ) -> LanguageIdentifier:
        """Fit the model on ``text`` and ``lang``, ignoring rows with a null ``text``, ``lang`` or ``doc_id``.

        Up to ``documents_per_language`` ids are sampled by hash for each of the ``max_languages`` most frequent
        languages. Each filter stores its language's ``ngrams_per_language`` most frequent characteristic n-grams.
        """
        labelled_docs = docs.select("doc_id", "lang", "text").dropna()
        sampled_ids = sample_ids_per_label(
            docs, "lang", documents_per_language, max_languages
        )
        sample = labelled_docs.join(
            broadcast(sampled_ids), ["doc_id", "lang"], "left_semi"
        ).select("lang", "text")

        counts = map_chunks(
            sample, _count_ngrams, "lang string, gram bigint, count bigint"
        )
        counts = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
        characteristic_ngrams = (
            counts.join(broadcast(totals), "lang")
            .withColumn("rate", col("count") / col("total"))
            .withColumn("highest_rate", F.max("rate").over(Window.partitionBy("gram")))
            .filter(col("rate") >= _MIN_RELATIVE_RATE * col("highest_rate"))
        )
        top_ngrams = top_n_per_key(
            characteristic_ngrams,
            ["lang"],
            [desc("count"), "gram"],
            ngrams_per_language,
        )
        ngram_table = (
            top_ngrams.groupBy("lang")
            .agg(collect_list("gram").alias("grams"))
            .toArrow()
        )
        ngrams = (
            ngram_list.values.to_numpy().view(np.uint64)
            for ngram_list in ngram_table["grams"]
        )
        return cls.of(dict(zip(ngram_table["lang"].to_pylist(), ngrams, strict=True)))

    @classmethod
    def of(cls, ngrams_by_language: Mapping[str, np.ndarray]) -> LanguageIdentifier:
        """Build the Bloom filters from each language's n-gram hashes."""
        languages = tuple(sorted(ngrams_by_language))
        masks = np.zeros((-(-len(languages) // 8), 2**_BLOOM_INDEX_BITS), np.uint8)
        fill_ratios = np.zeros(len(languages))
        for lang_index, language in enumerate(languages):
            row = masks[lang_index // 8]
            bit = 1 << lang_index % 8
            for indices in _bloom_indices(ngrams_by_language[language]):
                row[indices] |= bit
            fill_ratios[lang_index] = np.count_nonzero(row & bit) / (len(row) + 1)
        return cls(languages, masks, fill_ratios**_BLOOM_HASH_COUNT)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred`` and its corrected n-gram hit rate ``lang_score`` (0 to 1).

        Existing columns with these names are replaced. Only ``text`` is used, so duplicate rows get the same result.
        The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties go to the language that sorts first.
        """
        return with_computed_columns(
            docs, self._predictions, "lang_pred string, lang_score double"
        )

    def _predictions(self, texts: pa.Array) -> ColumnBatch:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "lang_score": np.zeros(len(texts)),
            }
        hits = np.zeros((len(texts), len(self.masks), 8), np.int64)
        totals = np.zeros(len(texts), np.int64)
        for text_indices, ngrams in _iter_ngram_hashes(texts):
            probe_indices, histogram_offsets = (
                _bloom_indices(ngrams),
                text_indices * 256,
            )
            totals += np.bincount(text_indices, minlength=len(texts))
            for row_index, row in enumerate(self.masks):
                masks = np.bitwise_and.reduce(
                    [row[indices] for indices in probe_indices]
                )
                mask_counts = np.bincount(
                    histogram_offsets + masks, minlength=len(texts) * 256
                ).reshape(-1, 256)
                hits[:, row_index] += mask_counts @ _MASK_TO_BITS
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )
        scores = (hit_rates - self.false_positive_rates) / (
            1 - self.false_positive_rates
        )
        best_indices = np.where(totals > 0, scores.argmax(axis=1), len(self.languages))
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_indices),
            "lang_score": scores.max(axis=1).clip(0, 1),
        }


def _count_ngrams(batch: pa.RecordBatch) -> ColumnBatch:
    languages = batch["lang"].dictionary_encode()
    lang_indices = languages.indices.to_numpy()
    partial_counts = []
    for text_indices, ngrams in _iter_ngram_hashes(batch["text"]):
        ngram_langs = lang_indices[text_indices]
        for lang_index in range(len(languages.dictionary)):
            unique_ngrams, counts = np.unique(
                ngrams[ngram_langs == lang_index].view(np.int64), return_counts=True
            )
            partial_counts.append(
                np.stack(
                    [np.full(len(unique_ngrams), lang_index), unique_ngrams, counts]
                )
            )
    lang_indices, ngrams, counts = np.concatenate(partial_counts, axis=1)
    return {
        "lang": languages.dictionary.take(lang_indices),
        "gram": ngrams,
        "count": counts,
    }


def _iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of text indices and n-gram hashes, after lowercasing and collapsing non-letter runs to a space."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])[:-1]
    code_points = _build_lowercase_table()[
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    ]
    keep_mask = code_points != _WORD_BOUNDARY
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets] = True
    symbols = code_points[keep_mask]
    all_text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32),
        np.add.reduceat(keep_mask, offsets, dtype=np.int64),
    )
    for start, ngram_size in product(range(0, len(symbols), CHUNK_BYTES), _NGRAM_SIZES):
        chunk = slice(start, start + CHUNK_BYTES + ngram_size - 1)
        ngrams = rolling_hashes(symbols[chunk], ngram_size)
        text_indices = all_text_indices[chunk].astype(np.int64)
        within_text = text_indices[: len(ngrams)] == text_indices[ngram_size - 1 :]
        yield text_indices[: len(ngrams)][within_text], ngrams[within_text]


def _bloom_indices(ngrams: np.ndarray) -> list[np.ndarray]:
    return [
        (ngrams >> probe * _BLOOM_INDEX_BITS & 2**_BLOOM_INDEX_BITS - 1).view(np.int64)
        for probe in range(_BLOOM_HASH_COUNT)
    ]


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to the word boundary."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(char.lower()[0]) if char.isalpha() else _WORD_BOUNDARY
            for char in characters
        ),
        np.uint32,
    )
