"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfledger.session import create_small_dataframe

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 34 ?!",
    "nul\x00inside and\x00 after\x00",
    "no break space\x1cand\x85next line",
    "İstanbul ΟΔΟΣ Straße é ́e 漢字かな 🙂🙂",
    "  leading and trailing  ",
    "a" * 700,
    "ab " * 400,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, count: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(count))


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random words replaced, dropped or duplicated."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        i = rng.randrange(len(tokens))
        tokens[i : i + 1] = rng.choice(
            [[f"x{rng.randrange(10**6)}"], [""], [tokens[i]] * 2]
        )
    return " ".join(tokens)


def generate_edge_case_corpus(seed: int) -> list[tuple[int | None, str | None]]:
    """Generate ``(doc_id, text)`` rows covering edge cases.

    Includes exact and near duplicates, shared and overlapping passages, unusual and long texts, duplicate rows and
    null IDs.
    """
    rng = random.Random(seed)
    originals = [
        random_text(rng, rng.choice([3, 12, 13, 14, 40, 90, 300])) for _ in range(30)
    ]
    passage = random_text(rng, 60)
    long_text = random_text(rng, 90_000)
    texts = [
        *originals,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[-3000:],
        mutate_text(rng, long_text, 5),
    ]
    texts += [
        mutate_text(rng, rng.choice(originals), rng.randrange(6)) for _ in range(80)
    ]
    texts += [
        f"{random_text(rng, rng.randrange(30))}\n{passage} {random_text(rng, 9)}"
        for _ in range(30)
    ]
    texts += [random_text(rng, 150, vocabulary=2) for _ in range(15)]
    texts += [
        f"{passage} {passage}",
        passage.replace(" ", " \t"),
        passage.upper(),
        passage.replace("w", "W"),
    ]
    rows = list(
        zip(
            [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)],
            texts,
            strict=True,
        )
    )
    rows += [*rows[:8], (None, passage), (None, passage), (None, None)]
    rng.shuffle(rows)
    return rows


def create_texts_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_dataframe(spark, list(rows), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal or output columns."""
    return df.withColumns({name: lit("mine") for name in [*column_names, "odd.name"]})


def write_documents(folder: Path, rows: Iterable[Mapping]) -> str:
    pq.write_table(
        pa.Table.from_pylist(list(rows), DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    return str(folder)


def sort_rows(rows: Iterable) -> list:
    return sorted(rows, key=repr)
