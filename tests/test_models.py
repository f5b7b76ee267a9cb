"""Test models against holdout data and brute-force references, and check for data leakage."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from collections.abc import Callable
from operator import itemgetter

import numpy as np
import pytest

from shelfledger.catalog import JOBS
from shelfledger.functions.calendar import python_date_to_id
from shelfledger.models import (
    categories,
    demand,
    matching,
    ratings,
    recommendations,
    segments,
    suspicion,
)
from shelfledger.models.evaluation import Evaluation
from tests.support import (
    assert_results_equal,
    make_date_rows,
    day,
    expected_result,
    read_rows,
    collect_records,
    sample_dir,
    tuples,
    measure_stage_metrics,
)

MODELS = sorted(
    name
    for name, job in JOBS.items()
    if job.__module__.startswith("shelfledger.models")
)


@pytest.fixture(scope="module")
def large_shop_dir() -> str:
    """Return a sample dataset with enough history for meaningful holdout metrics."""
    return sample_dir("sf0.1")


@pytest.fixture
def edited(make_dir, awkward_dir) -> Callable[[str, Callable[[dict], dict]], str]:
    """Return a helper that copies the edge-case stored tables, applying per-row overrides to one of them."""

    def write_tables(table: str, get_overrides: Callable[[dict], dict]) -> str:
        tables = {
            name: read_rows(awkward_dir, name)
            for name in ("stored_products", "stored_dates", table)
        }
        return make_dir(
            **tables | {table: [row | get_overrides(row) for row in tables[table]]}
        )

    return write_tables


@pytest.mark.parametrize("name", MODELS)
def test_models_handle_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).isEmpty()


def test_bias_adjusted_ratings_match_reference_implementation(spark, awkward_dir):
    reviews = map(
        itemgetter("customer_id", "product_id", "rating"),
        read_rows(awkward_dir, "stored_reviews"),
    )
    reviews = [
        review for review in reviews if None not in review and 1 <= review[2] <= 5
    ]
    mean = statistics.fmean(review[2] for review in reviews)

    def compute_biases(
        key_index: int, other_biases: dict[int, float]
    ) -> dict[int, float]:
        residuals = defaultdict(list)
        for review in reviews:
            residuals[review[key_index]].append(
                review[2] - mean - other_biases.get(review[1 - key_index], 0)
            )
        return {
            id_: sum(values) / (len(values) + 5) for id_, values in residuals.items()
        }

    customer_biases = {}
    for _ in range(10):
        product_biases = compute_biases(1, customer_biases)
        customer_biases = compute_biases(0, product_biases)
    result = dict(
        tuples(
            ratings.bias_adjusted_ratings(spark, awkward_dir).select(
                "product_id", "adjusted_rating"
            )
        )
    )
    assert result == pytest.approx(
        {id_: mean + bias for id_, bias in product_biases.items()}, rel=1e-9
    )


def test_predicted_ratings_beat_mean_baseline(spark, large_shop_dir, folder):
    rows = collect_records(
        ratings.predict_review_ratings(spark, large_shop_dir, folder.uri)
    )
    rmse = math.sqrt(
        statistics.fmean((row["predicted_rating"] - row["rating"]) ** 2 for row in rows)
    )
    report = Evaluation.read(folder)
    assert all(1 <= row["predicted_rating"] <= 5 for row in rows)
    assert report.model == pytest.approx(rmse) and rmse < 0.95 * report.baseline


def test_holdout_ratings_do_not_leak_into_predictions(spark, awkward_dir, edited):
    def invert_holdout_rating(row: dict) -> dict:
        is_holdout = (row["date_id"] or 0) >= python_date_to_id(ratings.REVIEW_CUTOFF)
        return {"rating": 6 - row["rating"]} if is_holdout and row["rating"] else {}

    data_dirs = (awkward_dir, edited("stored_reviews", invert_holdout_rating))
    assert_results_equal(
        *(
            ratings.predict_review_ratings(spark, data_dir).drop("rating")
            for data_dir in data_dirs
        )
    )


def test_predicts_neutral_rating_without_training_data(spark, make_dir):
    review = {"review_id": 1, "rating": 5, "date_id": python_date_to_id(day(0))}
    data_dir = make_dir(stored_reviews=[review], stored_dates=make_date_rows(day(0), 1))
    assert tuples(ratings.predict_review_ratings(spark, data_dir)) == [
        (1, None, None, 5, 3.0)
    ]


def test_recommendations_beat_popularity_baseline(spark, large_shop_dir, folder):
    recommendations.recommend_products(spark, large_shop_dir, folder.uri)
    report = Evaluation.read(folder)
    assert report.test_rows >= 500 and report.model > report.baseline


def test_recommendations_beat_popularity_in_disjoint_markets_with_shared_categories(
    spark, shop_dir, make_dir, folder
):
    def replicate_across_markets(table: str, *id_columns: str) -> list[dict]:
        rows = [
            row
            for row in read_rows(shop_dir, table)
            if all(row[name] for name in id_columns)
        ]
        return [
            row | {name: 100 * row[name] + market for name in id_columns}
            for row in rows
            for market in range(12)
        ]

    data_dir = make_dir(
        stored_reviews=replicate_across_markets(
            "stored_reviews", "review_id", "customer_id", "product_id"
        ),
        stored_products=replicate_across_markets("stored_products", "product_id"),
        stored_dates=read_rows(shop_dir, "stored_dates"),
    )
    recommendations.recommend_products(spark, data_dir, folder.uri)
    report = Evaluation.read(folder)
    assert report.model > 2 * report.baseline


def test_recommendations_are_top_scoring_unreviewed_products(spark, awkward_dir):
    cutoff = day(-50)
    category_map = {
        row["product_id"]: row["category_id"]
        for row in read_rows(awkward_dir, "stored_products")
    }
    reviews = expected_result("dated_reviews", awkward_dir).to_pylist()
    history = {
        (row["customer_id"], row["product_id"])
        for row in reviews
        if row["date"] < cutoff
    }
    history = {pair for pair in history if None not in pair}
    popularity = Counter(product for _, product in history)
    category_popularity = Counter(category_map.get(product) for _, product in history)
    customer_category_counts = Counter(
        (customer, category_map.get(product))
        for customer, product in history
        if category_map.get(product)
    )
    peer_group = dict(sorted(history, key=lambda pair: (popularity[pair[1]], pair[1])))
    for edges in (history, {(product, customer) for customer, product in history}):
        votes = Counter((target, peer_group[source]) for source, target in edges)
        peer_group = dict(
            choice
            for _, choice in sorted((count, choice) for choice, count in votes.items())
        )

    def compute_score(customer: int, product: int) -> float:
        smoothing = recommendations.SMOOTHING_REVIEW_COUNT
        affinity = (
            customer_category_counts[customer, category_map.get(product)]
            / category_popularity[category_map.get(product)]
        )
        peer_products = [
            reviewed
            for peer, reviewed in history
            if peer_group[peer] == peer_group[customer]
        ]
        peer_share = peer_products.count(product) / (
            len(peer_products) + recommendations.PEER_SHRINKAGE
        )
        return max(
            popularity[product] * (affinity + smoothing / len(history)),
            smoothing * peer_share,
        )

    recommended = defaultdict(dict)
    for customer, rank, product, score in tuples(
        recommendations.recommend_products(spark, awkward_dir, cutoff=cutoff)
    ):
        recommended[customer][product] = score
        assert rank == len(recommended[customer]) and (customer, product) not in history
        assert score == pytest.approx(compute_score(customer, product))
    for customer in {customer for customer, _ in history}:
        scores = sorted(
            compute_score(customer, product)
            for product in popularity
            if (customer, product) not in history
        )
        assert list(recommended[customer].values()) == pytest.approx(scores[::-1][:10])


@pytest.mark.parametrize("tables", ["shop_dir", "large_shop_dir"])
def test_category_classifier_halves_baseline_error_rate(spark, request, folder, tables):
    rows = collect_records(
        categories.classify_product_category(
            spark, request.getfixturevalue(tables), folder.uri
        )
    )
    hits = [
        row["predicted_category_id"] == row["category_id"]
        for row in rows
        if row["split"] == "test"
    ]
    report = Evaluation.read(folder)
    assert all(0 <= row["confidence"] <= 1 for row in rows)
    assert (
        report.model == pytest.approx(statistics.fmean(hits))
        and 1 - report.model <= (1 - report.baseline) / 2
    )


def test_category_predictions_ignore_holdout_labels_and_name_case(
    spark, awkward_dir, edited
):
    before = categories.classify_product_category(spark, awkward_dir)
    holdout_ids = {
        row["product_id"] for row in collect_records(before) if row["split"] == "test"
    }

    def get_overrides(row: dict) -> dict:
        category_id = 9 if row["product_id"] in holdout_ids else row["category_id"]
        return {"name": row["name"] and row["name"].upper(), "category_id": category_id}

    after = categories.classify_product_category(
        spark, edited("stored_products", get_overrides)
    )
    assert holdout_ids
    assert_results_equal(after.drop("category_id"), before.drop("category_id"))


@pytest.mark.parametrize("known, predicted", [(7, 7), (None, None)])
def test_category_prediction_is_constant_with_fewer_than_two_classes(
    spark, make_dir, known, predicted
):
    products = [
        {"product_id": 1, "category_id": known, "name": "kettle"},
        {"product_id": 2},
    ]
    result = categories.classify_product_category(
        spark, make_dir(stored_products=products)
    )
    assert (
        tuples(result.select("predicted_category_id", "confidence"))
        == [(predicted, 0.0)] * 2
    )


def test_sales_forecast_is_robust_to_counter_outlier(spark, make_dir):
    days = make_date_rows(day(-40), 40)
    prices = [
        {
            "product_id": id_,
            "date_id": row["date_id"],
            "quantity_sold": id_ * day_index,
            "stock_qty": 500,
        }
        for id_ in (1, 2, 3)
        for day_index, row in enumerate(days)
    ]
    prices.append(prices[20] | {"quantity_sold": 9000})
    result = demand.forecast_units_sold(
        spark, make_dir(stored_prices=prices, stored_dates=days)
    )
    assert [forecast for _, forecast, _ in tuples(result)] == pytest.approx(
        [7, 14, 21], abs=0.01
    )


def test_sales_forecast_beats_median_baseline(spark, large_shop_dir, folder):
    rows = collect_records(
        demand.forecast_units_sold(spark, large_shop_dir, folder.uri)
    )
    forecast, actual = np.array(
        [(row["forecast_units"], row["actual_units"]) for row in rows], dtype=float
    ).T
    errors = [
        np.nanmean(abs(prediction - actual))
        for prediction in (forecast, np.nanmedian(actual))
    ]
    report = Evaluation.read(folder)
    assert np.isfinite(forecast).all() and forecast.min() >= 0
    assert [report.model, report.baseline] == pytest.approx(errors) and errors[
        0
    ] <= 0.8 * errors[1]


def test_stockout_risk_meets_auc_threshold(spark, large_shop_dir, folder):
    rows = collect_records(demand.predict_stockouts(spark, large_shop_dir, folder.uri))
    positives, negatives = (
        np.array([row["risk"] for row in rows if row["ran_out"] is label])
        for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert all(0 <= row["risk"] <= 1 for row in rows)
    assert Evaluation.read(folder).model == pytest.approx(auc) and auc >= 0.75


@pytest.mark.parametrize(
    "name, prediction",
    [("forecast_units_sold", "forecast_units"), ("predict_stockouts", "risk")],
)
def test_holdout_readings_do_not_leak_into_predictions(
    spark, awkward_dir, edited, name, prediction
):
    def get_overrides(row: dict) -> dict:
        is_holdout = (row["date_id"] or 0) > python_date_to_id(demand.READING_CUTOFF)
        return {"quantity_sold": 10_000, "stock_qty": 500} if is_holdout else {}

    before, after = (
        JOBS[name](spark, data_dir)
        for data_dir in (awkward_dir, edited("stored_prices", get_overrides))
    )
    assert tuples(before) != tuples(after)
    assert_results_equal(
        after.select("product_id", prediction), before.select("product_id", prediction)
    )


def test_five_segments_explain_at_least_half_of_variance(spark, shop_dir, folder):
    rows = collect_records(segments.segment_reviewers(spark, shop_dir, folder.uri))
    features = np.array(
        [
            (math.log(row["reviews"]), row["avg_rating"], math.log1p(row["avg_thanks"]))
            for row in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row["segment"] for row in rows])
    clusters = [features[labels == label] for label in range(5)]
    assert (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        <= (features**2).sum() / 2
    )
    for row in collect_records(spark.read.parquet((folder / "segments").uri)):
        assert row["customers"] == len(clusters[row["segment"]])
        assert row["centre"] == pytest.approx(clusters[row["segment"]].mean(axis=0))


def test_customers_with_identical_features_share_a_segment(spark, make_dir):
    reviews = [
        {"review_id": id_, "customer_id": id_, "rating": 4, "thank_count": -id_ or None}
        for id_ in range(3)
    ]
    result = segments.segment_reviewers(spark, make_dir(stored_reviews=reviews))
    assert tuples(result) == [(id_, 1, 4.0, 0.0, 0) for id_ in range(3)]


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, make_dir):
    reviews = [
        {"review_id": id_, "customer_id": id_, "rating": 1 + id_ % 2}
        for id_ in range(4)
    ]
    result = segments.segment_reviewers(spark, make_dir(stored_reviews=reviews))
    assert tuples(result.select("customer_id", "segment")) == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 1),
    ]


def test_injected_campaign_scores_higher_than_all_organic_reviews(spark, make_dir):
    days = make_date_rows(day(-199), 200)
    organic = [(n % 50, n % 7, 3 + n % 3, days[n % 200]["date_id"]) for n in range(300)]
    injected = [
        (author, id_, 5, days[150 + id_]["date_id"])
        for author in range(90, 98)
        for id_ in range(3)
    ]
    columns = ("review_id", "customer_id", "product_id", "rating", "date_id")
    reviews = [
        (id_, *review) for id_, review in enumerate([*injected, *organic, (None,) * 4])
    ]
    data_dir = make_dir(
        stored_reviews=[dict(zip(columns, row, strict=True)) for row in reviews],
        stored_dates=days,
    )
    result = tuples(
        suspicion.score_suspicious_reviews(spark, data_dir).select(
            "review_id", "suspicion"
        )
    )
    scores = [score for _, score in result]
    assert len(scores) == len(reviews) and scores[-1] == 0
    assert 0 <= max(scores[len(injected) :]) < min(scores[: len(injected)]) <= 1


def test_matching_links_reworded_listings_but_not_different_models(spark, make_dir):
    kettle = "boils water fast with a steel body"
    lamp = "bright light with a long arm"
    listings = [
        ("Acme Steel Kettle K200", kettle, 30.0),
        ("kettle  steel ACME (K200)", None, 25.0),
        ("Acme Steel Kettle K200 genuine", f"<p>{kettle}</p>", math.nan),
        ("Acme Steel Kettle K300", kettle, 10.0),
        ("Acme Steel Lamp K200", lamp, 5.0),
        *((f"Brand{number} genuine thing", "", 1.0) for number in range(20)),
        ("", "", 1.0),
        (None, None, 1.0),
    ]
    products = [
        {"product_id": id_, "name": name, "description": description, "price": price}
        for id_, (name, description, price) in enumerate(listings, start=1)
    ]
    result = matching.match_similar_products(spark, make_dir(stored_products=products))
    assert tuples(result.select("product_id", "match_id", "cheapest_product_id")) == [
        (1, 1, 2),
        (2, 1, 2),
        (3, 1, 2),
    ]


def test_matching_agrees_with_a_hand_labelled_catalogue(spark, make_dir):
    kettle = "boils water fast with a steel body"
    flask = "keeps drinks hot for twelve hours"
    # Synthetic (name, brand, category, description) listings. Each inner list describes the same item.
    items = [
        [
            ("Kettle K200", "Acme", 1, kettle),
            ("Kettle K-200", "ACME", 1, kettle),
            ("Kettle K200 new 2024", "Acme", 1, kettle),
            ("K 200 kettle", None, 1, "a quick way to make tea"),
        ],
        [("Kettle K300", "Acme", 1, kettle)],
        [("Kettle K200", "Other", 1, kettle)],
        [
            ("Flask 500ml", "Acme", 1, flask),
            ("Flask 500 ml", "Acme", 1, flask),
            ("Hot flask 500ML", "Acme", 2, flask),
        ],
        [("Flask 750 ml", "Acme", 1, flask)],
        [("Case", "Fone", 3, "soft cover for phones")],
        [("Case", "Tower", 4, "computer tower with three fans")],
        [("Cable", None, 3, "charges phones")],
        [("Cable", None, 5, "steel rope to tow cars")],
        [
            ("Blue cotton shirt", "Wear", 6, "light and soft"),
            ("Shirt, cotton (blue)", "Wear", 6, "made by hand"),
        ],
    ]
    listings = [
        (label, listing)
        for label, item_listings in enumerate(items)
        for listing in item_listings
    ]
    columns = ("name", "brand_name", "category_id", "description")
    products = [
        dict(zip(columns, listing, strict=True), product_id=id_)
        for id_, (_, listing) in enumerate(listings)
    ]
    matched_df = matching.match_similar_products(
        spark, make_dir(stored_products=products)
    )
    labels = [label for label, _ in listings]
    assert tuples(matched_df.select("product_id", "match_id")) == [
        (id_, labels.index(label))
        for id_, label in enumerate(labels)
        if labels.count(label) > 1
    ]


def test_matching_finds_every_relisting_under_the_same_name(spark, shop_dir):
    match_ids = dict(
        tuples(
            matching.match_similar_products(spark, shop_dir).select(
                "product_id", "match_id"
            )
        )
    )
    for offer in expected_result("same_product_offers", shop_dir).to_pylist():
        assert match_ids[offer["product_id"]] == match_ids[offer["cheapest_product_id"]]


@pytest.mark.parametrize(
    ("name", "brand"), [("{line} k{id}", "Acme"), ("{line}", "brand {id}")]
)
def test_blocking_on_model_code_or_brand_avoids_all_pairs_shuffle(
    spark, make_dir, name, brand
):
    base_name = (
        "large red steel kettle with lid and long cord for home office garden or travel"
    )
    products = [
        {
            "product_id": id_,
            "name": name.format(line=base_name, id=id_),
            "brand_name": brand.format(id=id_),
        }
        for id_ in range(1000)
    ]
    data_dir = make_dir(stored_products=products)
    assert measure_stage_metrics(
        spark, lambda: matching.match_similar_products(spark, data_dir)
    )["shuffled"] < math.comb(1000, 2)


def test_moderately_similar_names_are_candidates_only_if_descriptions_overlap(
    spark, make_dir
):
    def make_listing(id_: int) -> dict:
        unique_token = "".join(chr(ord("a") + int(digit)) for digit in f"{id_:04}")
        name = (
            f"large red steel kettle with lid and long cord for travel {unique_token}"
        )
        return {
            "product_id": id_,
            "name": name,
            "description": " ".join(f"w{id_}x{index}" for index in range(4)),
        }

    products = [make_listing(id_) for id_ in range(1000)]
    products[1]["description"] = "w0x0 w0x1 w0x2 other"
    data_dir = make_dir(stored_products=products)
    results = []
    metrics = measure_stage_metrics(
        spark, lambda: results.append(matching.match_similar_products(spark, data_dir))
    )
    assert tuples(results[0].select("product_id", "match_id")) == [(0, 0), (1, 0)]
    assert metrics["shuffled"] < math.comb(1000, 2)
