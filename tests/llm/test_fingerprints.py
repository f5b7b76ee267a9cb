from __future__ import annotations

import random
import re
from statistics import fmean

import pytest

from shelfledger.llm.fingerprints import (
    MinHasher,
    fingerprint_to_hex,
    with_fingerprints,
)
from shelfledger.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    mutate_text,
    random_text,
    create_texts_df,
    with_conflicting_columns,
    words,
)
from tests.support import final_plan, collect_records


def jaccard(*texts):
    left, right = (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in map(words, texts)
    )
    return len(left & right) / len(left | right)


@pytest.mark.parametrize(
    "hasher", [MinHasher(), MinHasher(bins=512, bits=1), MinHasher(bins=128, bits=32)]
)
def test_jaccard_estimates_are_unbiased_for_sparse_and_full_bins(spark, hasher):
    rng = random.Random(4)
    texts = [
        (word_count, random_text(rng, word_count))
        for word_count in (9, 40, 1200)
        for _ in range(30)
    ]
    rows = [
        (word_count, text, mutate_text(rng, text, word_count // 9))
        for word_count, text in texts
    ]
    estimate = hasher.similarity(hasher.fingerprint("one"), hasher.fingerprint("other"))
    actual = collect_records(
        create_small_dataframe(
            spark, rows, "count int, one string, other string"
        ).withColumn("estimate", estimate)
    )
    for word_count in (9, 40, 1200):
        errors = [
            row["estimate"] - jaccard(row["one"], row["other"])
            for row in actual
            if row["count"] == word_count
        ]
        assert abs(fmean(errors)) < 0.025 and max(map(abs, errors)) < 0.2


def test_edge_case_fingerprints_match_iff_tokens_match(spark):
    long_text = random_text(random.Random(1), 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "one\n",
        long_text,
        f"{long_text[:300_000]} {random_text(random.Random(2), 20_000)}",
    ]
    rows = [*enumerate(texts), *enumerate(texts), (None, "one")]
    result_df = with_fingerprints(
        with_conflicting_columns(create_texts_df(spark, rows), "fingerprint")
    )
    actual = collect_records(
        result_df.withColumn("hex", fingerprint_to_hex("fingerprint"))
    )
    assert len(actual) == len(rows) and all(
        re.fullmatch("[0-9a-f]{256}", row["hex"]) for row in actual
    )
    pairs = {(tuple(words(row["text"])), row["hex"]) for row in actual}
    assert (
        len(pairs)
        == len({tokens for tokens, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )


def test_unrelated_single_word_texts_have_low_similarity(spark):
    hasher = MinHasher()
    pairs = spark.range(100).selectExpr(
        "string(id) AS one", "string(id + 1000) AS other"
    )
    estimates = pairs.select(
        hasher.similarity(hasher.fingerprint("one"), hasher.fingerprint("other"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", final_plan(estimates))
    assert all(0 <= estimate < 0.1 for (estimate,) in estimates.collect())


@pytest.mark.parametrize(
    "settings", [{"bins": 100}, {"bins": 8}, {"bits": 3}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MinHasher(**settings)
