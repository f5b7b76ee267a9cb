from __future__ import annotations

import random
import shutil
import zlib
from pathlib import Path
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfledger.llm.compression_classifier import CompressionClassifier
from shelfledger.llm.queries import quality_scores
from shelfledger.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_records, tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def random_spam_text(rng, count):
    return " ".join(
        f"{rng.choice(['BUY', 'WIN', 'NOW'])}{rng.choice('#$!') * 3}"
        for _ in range(count)
    )


def test_holdout_scores_are_accurate_and_calibrated_without_label_leakage(
    spark, shop_dir, tmp_path
):
    scores = tuples(quality_scores(spark, shop_dir))
    labels = read_rows(shop_dir, "labels")
    for doc_id, is_holdout, score, predicted in scores:
        assert is_holdout == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0
        ) and predicted == (score >= 0.3)
    holdout = {doc_id: score for doc_id, is_holdout, score, _ in scores if is_holdout}
    scores_and_labels = [
        (holdout[row["doc_id"]], row["quality"])
        for row in labels
        if row["doc_id"] in holdout
    ]
    for label in (0, 1):
        assert (
            fmean(
                (score >= 0.3) == label
                for score, quality in scores_and_labels
                if quality == label
            )
            > 0.85
        )
    assert fmean((score - quality) ** 2 for score, quality in scores_and_labels) < 0.03

    flipped_labels = [
        row | {"quality": 1 - row["quality"]} if row["doc_id"] in holdout else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copyfile(Path(shop_dir, "documents.parquet"), tmp_path / "documents.parquet")
    assert tuples(quality_scores(spark, str(tmp_path))) == scores


def test_scores_edge_case_rows_using_full_text(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, random_text(rng, 80, 50) if doc_id % 2 else random_spam_text(rng, 80))
        for doc_id in range(60)
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(70)),
        (1, 1),
        (None, 1),
        (2, None),
        (3, 7),
    ]
    mostly_spam = f"{random_text(rng, 2000, 50)} {random_spam_text(rng, 100_000)}"
    rows += [
        *enumerate(EDGE_CASE_TEXTS, start=100),
        rows[1],
        (None, rows[1][1]),
        (60, None),
        (200, mostly_spam),
    ]
    docs = with_conflicting_columns(
        create_texts_df(spark, rows), "score", "quality", "pieces"
    )
    scored = collect_records(
        CompressionClassifier.fit(
            docs, create_small_dataframe(spark, labels, LABELS_SCHEMA)
        ).score(docs)
    )
    assert len(scored) == len(rows) and all(0 <= row["score"] <= 1 for row in scored)
    score_by_id = {row["doc_id"]: row["score"] for row in scored}
    assert (
        score_by_id[None] == score_by_id[1] > 0.8
        and score_by_id[200] < 0.2
        and score_by_id[100] == score_by_id[101]
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.5, 0.5), ([(doc_id, 1) for doc_id in range(30)], 0.7, 1)],
)
def test_empty_or_single_class_labels_give_similar_scores(spark, labels, low, high):
    docs = create_texts_df(spark, [(doc_id, f"text {doc_id}") for doc_id in range(30)])
    scored_df = CompressionClassifier.fit(
        docs, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    ).score(docs)
    assert all(low <= row["score"] <= high for row in collect_records(scored_df))
