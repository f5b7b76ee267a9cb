from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from shelfledger.llm import queries
from shelfledger.llm.corpus import read_table
from shelfledger.session import create_small_dataframe
from shelfledger.storage.scratch import materialize, shared_folder
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    mutate_text,
    random_text,
    with_conflicting_columns,
    write_documents,
)
from tests.support import collect_records


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {doc_id: random_text(rng, 200) for doc_id in range(40)}
    passage = random_text(rng, 51)
    clean_texts |= {
        40: f"{random_text(rng, 200)} {passage}",
        41: random_text(rng, 30_000),
    }
    unique_text = random_text(rng, 200)
    texts = clean_texts | dict(enumerate([*EDGE_CASE_TEXTS[:3], "12 34 ?!"], start=50))
    texts |= {
        60: clean_texts[1],
        61: mutate_text(rng, clean_texts[2], 2),
        70: f"{passage}\n{unique_text}",
        71: passage,
    }
    rows = [
        {
            "doc_id": id_,
            "text": text,
            "lang": "xx",
            "source": (None, "a", "b")[id_ % 3],
            "n_chars": len(text or ""),
        }
        for id_, text in texts.items()
    ]
    rows[5] |= {"lang": None, "n_chars": None}
    rows += [
        rows[6],
        {"doc_id": None, "text": clean_texts[7]},
        {"doc_id": 54, "text": "совсем другой язык"},
    ]
    data_dir = write_documents(tmp_path, rows)

    docs = read_table(spark, data_dir, "documents")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert (
            docs.toArrow().schema.types == DOCUMENTS_SCHEMA.types
            and docs.columns == DOCUMENTS_SCHEMA.names
        )
        docs = materialize(
            stage(
                spark,
                with_conflicting_columns(docs, "lang_score", "n_removed", "position"),
                data_dir,
            )
        )
        outputs.append(collect_records(docs))
    lang_filtered, doc_deduped, passage_deduped, mixed, packed = (
        Counter(row["doc_id"] for row in output) for output in outputs
    )

    assert Counter(row["doc_id"] for row in rows) - lang_filtered == Counter(
        [50, 51, 52, 53, 54]
    )
    assert {row["lang"] for row in outputs[0]} == {"xx"}
    assert lang_filtered - doc_deduped == Counter(
        [6, 60, 61]
    ) and doc_deduped - passage_deduped == Counter([71])
    assert {row["doc_id"]: row["text"] for row in outputs[2]} == clean_texts | {
        70: unique_text,
        None: clean_texts[7],
    }
    assert all(row["n_chars"] in (None, len(row["text"])) for row in outputs[2])
    assert mixed != passage_deduped and mixed <= passage_deduped + passage_deduped
    assert (
        Counter(row["doc_id"] for row in outputs[4] if row["start"] == 0)
        == mixed
        <= packed
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-corpus")
    create_small_dataframe(spark, [], "doc_id bigint, quality int").write.parquet(
        str(folder / "labels.parquet")
    )
    create_small_dataframe(
        spark, [], "page_id bigint, url string, html string"
    ).write.parquet(str(folder / "pages.parquet"))
    return write_documents(folder, [])


def test_pipeline_handles_empty_corpus_without_leaking_scratch_data_or_config(
    spark, empty_corpus
):
    initial_entries = set(shared_folder(spark).names())
    initial_conf = spark.conf.getAll
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
    assert (
        len(set(shared_folder(spark).names()) - initial_entries) == 1
        and spark.conf.getAll == initial_conf
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.quality_verdicts,
        queries.repeated_bytes_report,
        queries.quality_scores,
    ],
)
def test_standalone_operators_return_no_rows_for_empty_tables(
    spark, empty_corpus, query
):
    assert query(spark, empty_corpus).collect() == []
