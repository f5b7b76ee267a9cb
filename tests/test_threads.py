"""Tests for parsing review threads. All reviews and comments, valid or malformed, are synthetic."""

from __future__ import annotations

from pyspark.sql.functions import raise_error

from shelfledger.plans import threads
from shelfledger.plans.threads import load_review_threads
from tests.support import make_page, response, tuples

# Maps a review's JSON fields (excluding id) to its expected messages.
MESSAGE_CASES = {
    '"content": null, "comments": null': [(0, None, None)],
    r'"content": "Trà \"x\"\n", "comments": []': [(0, None, 'Trà "x"\n')],
    '"content": "", "comments": [null, {}, {"from": "a"}]': [
        (0, None, ""),
        (2, None, None),
        (3, "a", None),
    ],
    '"content": 1.50, "comments": [{"from": -0, "content": {"id": 2e3}}]': [
        (0, None, "1.50"),
        (1, "-0", '{"id":2e3}'),
    ],
    '"content": "[1.0]", "comments": [{"from": true, "content": "0"}]': [
        (0, None, "[1.0]"),
        (1, "true", "0"),
    ],
    '"comments": [7, [{"from": "a"}], "", {"from": "b"}]': [
        (0, None, None),
        (4, "b", None),
    ],
    '"comments": {"from": "a"}': [(0, None, None)],
    '"rating": "5", "comments": [{"from": "a"}]': [],
}


def test_valid_page_skips_per_item_parsing(spark, make_dir, monkeypatch):
    monkeypatch.setattr(
        threads,
        "item_texts",
        lambda text, name: raise_error(text).cast("array<string>"),
    )
    body = make_page(
        {
            "id": 1,
            "content": "good",
            "comments": [{"from": "seller", "content": "thanks"}],
        },
        {"id": 2},
    )
    messages_df = load_review_threads(
        spark, make_dir(review_responses=[response(1, body), response(2, make_page())])
    )
    expected = {(1, 0, None, "good"), (1, 1, "seller", "thanks"), (2, 0, None, None)}
    assert set(tuples(messages_df.drop("product_id"))) == expected


def test_thread_is_unaffected_by_malformed_item_on_same_page(spark, make_dir):
    bodies = [
        None,
        "",
        "{}",
        '{"data": {"id": 1}}',
        '{"data": [{"id": 1}]} x',
        '[{"data": [{"id": 1}]}]',
    ]
    expected = []
    for sibling in ("null", '{"id": null}', '"text"', '{"id": "1"}'):
        for fields, messages in MESSAGE_CASES.items():
            id_ = len(bodies)
            bodies.append(
                f'{{"data": [{sibling}, {{"id": {id_}, "content": "old"}}, {{"id": {id_}, {fields}}}]}}'
            )
            expected += [(id_, *message) for message in messages or [(0, None, "old")]]
    responses = [
        *map(response, range(len(bodies)), bodies),
        response(-1, make_page({"id": 1}), status_code=500),
    ]
    actual = tuples(
        load_review_threads(spark, make_dir(review_responses=responses * 2)).drop(
            "product_id"
        )
    )
    assert sorted(actual, key=lambda message: message[:2]) == expected
