from __future__ import annotations

import random
import zlib
from statistics import fmean

import numpy as np

from shelfledger.llm.language_id import LanguageIdentifier
from shelfledger.llm.queries import predicted_languages
from shelfledger.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_texts_df,
    with_conflicting_columns,
    write_documents,
)
from tests.support import read_rows, collect_records, tuples


def random_language_text(rng, language_index, count):
    """Generate ``count`` words in a synthetic language with a unique six-letter alphabet."""
    alphabet = [chr(0x4E00 + 6 * language_index + i) for i in range(6)]
    return " ".join("".join(rng.choices(alphabet, k=3)) for _ in range(count))


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, shop_dir, tmp_path
):
    predictions = tuples(predicted_languages(spark, shop_dir))
    docs = read_rows(shop_dir, "documents")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in predictions
    )
    held_out_preds = {
        doc_id: language for doc_id, held_out, language, _ in predictions if held_out
    }
    assert (
        fmean(
            held_out_preds[doc["doc_id"]] == doc["lang"]
            for doc in docs
            if doc["doc_id"] in held_out_preds
        )
        > 0.97
    )

    relabelled = [
        doc | {"lang": "xx"} if doc["doc_id"] in held_out_preds else doc for doc in docs
    ]
    assert (
        tuples(predicted_languages(spark, write_documents(tmp_path, relabelled)))
        == predictions
    )


def test_identifies_more_than_eight_languages_and_handles_edge_cases(spark):
    rng = random.Random(1)
    labelled = [
        (doc_id, random_language_text(rng, doc_id % 11, 100), f"l{doc_id % 11}")
        for doc_id in range(44)
    ]
    mostly_l9_text = (
        f"{random_language_text(rng, 1, 5000)} {random_language_text(rng, 9, 100_000)}"
    )
    edge_cases = [
        (doc_id, text, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, mostly_l9_text], start=100)
    ]
    rows = [
        *labelled,
        *edge_cases,
        labelled[0],
        (None, labelled[3][1], None),
        (200, None, "l1"),
        (201, "42", "digits"),
    ]
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string, lang string"),
        "lang_pred",
        "gram",
    )
    predictions = collect_records(LanguageIdentifier.fit(docs).predict(docs))
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == has_letter and 0 <= row[
            "lang_score"
        ] <= has_letter
    preds_by_text = {row["text"]: row["lang_pred"] for row in predictions}
    assert (
        all(preds_by_text[text] == language for _, text, language in labelled)
        and preds_by_text[mostly_l9_text] == "l9"
    )


def test_saturated_filter_false_positives_do_not_inflate_score(spark):
    random_hashes = np.random.default_rng(1).integers(0, 2**64, 700_000, np.uint64)
    model = LanguageIdentifier.of({"crowded": random_hashes})
    assert model.false_positive_rates[0] > 0.5
    text = "".join(
        random.Random(1).choices(
            [chr(code) for code in range(0x4E00, 0x5E00)], k=20_000
        )
    )
    assert (
        model.predict(create_texts_df(spark, [(1, text)])).first()["lang_score"] < 0.02
    )
