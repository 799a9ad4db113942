"""Tests for model quality on held-out data and for the absence of data leakage."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from orderloom.models import (
    categories,
    forecast,
    freight,
    jobs,
    low_scores,
    recommendations,
)
from orderloom.operators.frames import create_literal_df
from orderloom.schema import FACT_ORDER
from orderloom.sources.extract import Extract
from orderloom.sources.layout import ITEMS, PRODUCTS
from orderloom.storage.scratch import materialize
from tests.small_shop import make_extract
from tests.support import (
    assert_same_rows,
    sort_rows,
    read_data_folder,
    to_tuples,
    write_data_folder,
)

PURCHASES_SCHEMA = "buyer_id string, product_id string, file_pos long"


@pytest.fixture
def tables(data_dir) -> dict[str, list[tuple]]:
    return read_data_folder(data_dir)


def with_fact_value(tables, order_ids, column: str, value) -> dict[str, list[tuple]]:
    idx, order_ids = FACT_ORDER.columns.index(column), set(order_ids)
    fact_rows = [
        (*row[:idx], value, *row[idx + 1 :]) if row[0] in order_ids else row
        for row in tables["stored_fact_order"]
    ]
    return tables | {"stored_fact_order": fact_rows}


def test_low_score_model_meets_auc_threshold_without_leakage(
    spark, data_dir, tables, tmp_path
):
    predictions_df = jobs.predict_low_review_score(spark, data_dir)
    order_ids, is_low, probabilities = zip(*sort_rows(predictions_df))
    pos_probs, neg_probs = (
        np.array([p for p, label in zip(probabilities, is_low) if label is target])
        for target in (True, False)
    )
    auc = (np.sign(pos_probs[:, None] - neg_probs).mean() + 1) / 2
    assert auc >= 0.72
    assert low_scores.quality(predictions_df).first().area_under_roc == pytest.approx(
        auc
    )

    altered_dir = write_data_folder(
        tmp_path, with_fact_value(tables, order_ids, "score", 1)
    )
    assert [
        row[2] for row in sort_rows(jobs.predict_low_review_score(spark, altered_dir))
    ] == pytest.approx(probabilities)


def test_freight_model_beats_median_baseline_without_leakage(
    spark, data_dir, tables, tmp_path
):
    estimates = sort_rows(jobs.estimate_freight(spark, data_dir))
    held_out = {
        order_id: (float(value), estimate)
        for order_id, value, estimate in estimates
        if value is not None
    }
    labeled = [
        (row[0], row[4]) for row in tables["stored_fact_order"] if row[4] is not None
    ]
    median = np.median(
        [float(value) for order_id, value in labeled if order_id not in held_out]
    )
    actual, predicted = np.array(list(held_out.values())).T
    assert np.abs(actual - predicted).mean() <= 0.9 * np.abs(actual - median).mean()
    assert len(estimates) - len(held_out) == len(tables["stored_fact_order"]) - len(
        labeled
    )

    altered_dir = write_data_folder(
        tmp_path, with_fact_value(tables, held_out, "freight_value", Decimal(999))
    )
    rerun_rows = sort_rows(jobs.estimate_freight(spark, altered_dir))
    assert [row[2] for row in rerun_rows] == pytest.approx(
        [row[2] for row in estimates]
    )


def test_category_model_beats_majority_baseline_without_leakage(
    spark, data_dir, tables, tmp_path
):
    predictions = sort_rows(jobs.infer_product_category(spark, data_dir))
    held_out = {product: actual for product, actual, _ in predictions if actual}
    num_correct = sum(actual == predicted for _, actual, predicted in predictions)
    assert num_correct - max(Counter(held_out.values()).values()) > 0.2 * len(held_out)

    products = [
        (pos, key, "other" if key in held_out else category)
        for pos, key, category in tables["raw_products"]
    ]
    rerun_df = jobs.infer_product_category(
        spark, write_data_folder(tmp_path, tables | {"raw_products": products})
    )
    assert [row[2] for row in sort_rows(rerun_df)] == [row[2] for row in predictions]


def test_forecast_beats_trailing_mean_baseline_without_leakage(
    spark, data_dir, tables, tmp_path
):
    date_by_time_id = {row[0]: row[6] for row in tables["stored_dim_time"]}
    state_by_customer = {row[0]: row[2] for row in tables["stored_dim_customer"]}
    order_counts = Counter(
        (state_by_customer.get(row[8]), date_by_time_id.get(row[7]))
        for row in tables["stored_fact_order"]
    )
    forecasts = sort_rows(jobs.forecast_state_orders(spark, data_dir))
    test_days = {day for _, day, _, _ in forecasts}

    def baseline(state: str) -> float:
        return (
            sum(
                order_counts[state, min(test_days) - timedelta(lag)]
                for lag in range(1, 29)
            )
            / 28
        )

    assert len(test_days) == 28 and all(
        actual == order_counts[state, day] for state, day, actual, _ in forecasts
    )
    assert sum((row[2] - row[3]) ** 2 for row in forecasts) < sum(
        (row[2] - baseline(row[0])) ** 2 for row in forecasts
    )

    held_out_ids = [
        row[0]
        for row in tables["stored_fact_order"]
        if date_by_time_id.get(row[7]) in test_days
    ]
    altered_dir = write_data_folder(
        tmp_path,
        with_fact_value(
            tables, held_out_ids, "order_customer_id", next(iter(state_by_customer))
        ),
    )
    rerun_rows = sort_rows(jobs.forecast_state_orders(spark, altered_dir))
    assert [row[3] for row in rerun_rows] == pytest.approx(
        [row[3] for row in forecasts]
    )


def test_segments_are_compact_clusters_of_standardised_features(
    spark, data_dir, tables
):
    totals = defaultdict(lambda: np.zeros(3))
    for row in tables["stored_fact_order"]:
        totals[row[8]] += (1, float(row[2] or 0), row[6] or 0)
    log_totals = np.log1p(
        np.maximum([totals[customer] for customer in sorted(filter(None, totals))], 0)
    )
    customers = sort_rows(jobs.segment_customers(spark, data_dir))
    points = np.array([row[1:4] for row in customers])
    segments = np.array([row[4] for row in customers])
    assert points == pytest.approx(
        (log_totals - log_totals.mean(0)) / log_totals.std(0)
    )

    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == segments
    ).mean() >= 0.9


@pytest.mark.parametrize("distinct_points", [1, 5])
def test_few_distinct_points_each_get_their_own_segment(
    spark, tmp_path, distinct_points
):
    values = [
        Decimal(value)
        for value in ("10.00", "10.01", "10.50", "900", "90000")[:distinct_points]
    ]
    fact_rows = [
        (f"o{i}", None, value, *[None] * 5, f"c{i}", *[None] * 3)
        for i, value in enumerate(values * 7)
    ]
    customers_df = jobs.segment_customers(
        spark, write_data_folder(tmp_path, {"stored_fact_order": fact_rows})
    )
    assert sort_rows(customers_df.groupBy("segment_no").count()) == [
        (segment, 7) for segment in range(distinct_points)
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.predict_low_review_score,
        jobs.estimate_freight,
        jobs.forecast_state_orders,
        jobs.segment_customers,
    ],
)
def test_messy_data_gives_finite_predictions(spark, messy_dir, as_if_huge, job):
    predictions = np.array(
        [row[-1] for row in to_tuples(job(spark, messy_dir))], dtype=float
    )
    assert (
        len(predictions) and np.isfinite(predictions).all() and (predictions >= 0).all()
    )


def test_recommendations_beat_popularity_baseline_on_held_out_purchases(
    spark, data_dir
):
    rng, histories = Random(0), defaultdict(list)
    for row in sort_rows(
        recommendations.purchases(Extract.from_parquet(spark, data_dir))
    ):
        histories[row[0]].append(row)
    eval_buyers = [
        buyer
        for buyer, rows in histories.items()
        if len(rows) > 1 and rng.random() < 0.3
    ]
    held_out = {
        histories[buyer].pop(rng.randrange(len(histories[buyer])))[:2]
        for buyer in eval_buyers
    }
    train_rows = [row for rows in histories.values() for row in rows]
    purchased = {row[:2] for row in train_rows}

    recommendations_df = recommendations.recommend(
        create_literal_df(spark, train_rows, PURCHASES_SCHEMA)
    )
    recommended = set(to_tuples(recommendations_df.select("buyer_id", "product_id")))

    assert not recommended & purchased and len(recommended) == 10 * len(histories)
    best_sellers = [
        product
        for product, _ in Counter(product for _, product in purchased).most_common()
    ]
    candidates = {
        buyer: [
            product for product in best_sellers if (buyer, product) not in purchased
        ]
        for buyer in eval_buyers
    }
    assert len(recommended & held_out) > 1.3 * sum(
        product in candidates[buyer][:10] for buyer, product in held_out
    )


def make_purchases_df(spark, histories: dict[str, Sequence[str]]):
    rows = [
        (buyer, product)
        for buyer, purchased in histories.items()
        for product in purchased
    ]
    return create_literal_df(
        spark, [(*row, position) for position, row in enumerate(rows)], PURCHASES_SCHEMA
    )


def test_hit_rates_count_held_out_last_purchases(spark):
    histories = {f"regular{i}": ["a", "b", f"last{i}"] for i in range(9)} | {
        "tested": "ab"
    }
    histories |= {f"single{i}": ["c" if i < 12 else f"rare{i}"] for i in range(200)}
    hit_rates_df = recommendations.hit_rates(
        make_purchases_df(spark, histories), count=1
    )
    assert_same_rows(hit_rates_df, [("popularity", 10, 0.0), ("personal", 10, 0.1)])


def test_recommend_links_non_adjacent_purchases_and_excludes_purchased_products(
    spark, as_if_huge
):
    histories = {
        f"b{i}": ["a", *(f"filler{i}.{j}" for j in range(4)), "b"] for i in range(40)
    }
    histories |= {f"single{i}": ["best-seller"] for i in range(50)} | {"newcomer": "a"}
    catalogue = sorted(
        {product for purchased in histories.values() for product in purchased}
    )
    recommendations_df = recommendations.recommend(
        make_purchases_df(spark, histories | {"reseller": catalogue[:-1]}), count=2
    )
    top_product_by_buyer = dict(
        to_tuples(
            recommendations_df.filter("rank_no = 1").select("buyer_id", "product_id")
        )
    )
    assert (top_product_by_buyer["newcomer"], top_product_by_buyer["reseller"]) == (
        "b",
        catalogue[-1],
    )


def assert_matches_brute_force_ranking(
    spark, histories, buyer_factors, products, transition_probs
):
    model = recommendations._RecommenderModel(
        create_literal_df(
            spark,
            [
                (buyer, len(purchased), buyer_factors[buyer].tolist())
                for buyer, purchased in histories.items()
            ],
            "buyer_id string, purchases long, tastes array<float>",
        ),
        create_literal_df(
            spark,
            [
                (product, popularity, item_factors.tolist())
                for product, (popularity, item_factors) in products.items()
            ],
            "product_id string, popularity double, appeal array<float>",
        ),
        create_literal_df(
            spark,
            [(*pair, probability) for pair, probability in transition_probs.items()],
            "product_id string, successor string, chance double",
        ),
    )
    expected = []
    for buyer, purchased in sorted(histories.items()):
        scores = {
            product: buyer_factors[buyer] @ item_factors
            + recommendations.POPULARITY_WEIGHT * popularity
            + recommendations.SUCCESSION_WEIGHT
            * sum(transition_probs.get((prev, product), 0) for prev in purchased)
            for product, (popularity, item_factors) in products.items()
            if product not in purchased
        }
        top_k = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:10]
        expected += [(buyer, rank_no, *entry) for rank_no, entry in enumerate(top_k, 1)]

    actual = sorted(
        to_tuples(recommendations._best(make_purchases_df(spark, histories), model, 10))
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-5
    )


def test_successors_beyond_top_ten_are_recommended_and_fully_scored(spark):
    zero_factors = np.zeros(recommendations.NUM_LATENT_FACTORS)
    antecedents = [f"first{i}" for i in range(5)]
    transition_probs = {
        (prev, f"{prev}.{i}"): 0.1 - i / 1000 for prev in antecedents for i in range(10)
    }
    transition_probs |= {(prev, "eleventh"): 0.05 for prev in antecedents} | {
        ("first0", "popular00"): 0.0001
    }
    products = {
        product: (0.001, zero_factors) for pair in transition_probs for product in pair
    }
    products |= {f"popular{i:02}": (0.1, zero_factors) for i in range(50)}
    histories = {
        "owns ten": ["first0", *(f"first0.{i}" for i in range(10))],
        "owns firsts": antecedents,
    }
    assert_matches_brute_force_ranking(
        spark,
        histories,
        dict.fromkeys(histories, zero_factors),
        products,
        transition_probs,
    )


def test_recommendations_equal_those_from_scoring_every_product(spark, as_if_huge):
    rng = np.random.default_rng(0)
    product_ids = [f"p{i}" for i in range(300)]

    def sample_factors() -> np.ndarray:
        return rng.normal(size=recommendations.NUM_LATENT_FACTORS) * 10 ** rng.uniform(
            -2, -0.3
        )

    def sample_products(count: int) -> list[str]:
        return rng.choice(product_ids, count, replace=False).tolist()

    products = {
        product: (0.1 / (i + 1), sample_factors())
        for i, product in enumerate(product_ids)
    }
    transition_probs = {
        (product, successor): 10 ** rng.uniform(-4, -1.5)
        for product in product_ids
        for successor in sample_products(60)
        if successor != product
    }
    histories = {
        f"b{i}": sample_products(count)
        for i, count in enumerate([*[1, 2, 5, 20] * 15, 285, 297, 300])
    }
    assert_matches_brute_force_ranking(
        spark,
        histories,
        {buyer: sample_factors() for buyer in histories},
        products,
        transition_probs,
    )


@pytest.mark.parametrize(("box_products", "row_entries"), [(8, 10**6), (32, 40)])
def test_recommendations_do_not_depend_on_batch_sizes(
    spark, as_if_huge, monkeypatch, box_products, row_entries
):
    monkeypatch.setattr(recommendations, "BOX_PRODUCTS", box_products)
    monkeypatch.setattr(recommendations, "ROW_ENTRIES", row_entries)
    monkeypatch.setattr(recommendations, "GROUP_BUYERS", 3)
    test_recommendations_equal_those_from_scoring_every_product(spark, as_if_huge)


@pytest.mark.parametrize("job", [recommendations.recommend, recommendations.hit_rates])
def test_successors_are_not_materialized_as_individual_rows(spark, monkeypatch, job):
    rng = Random(0)
    product_ids = [f"p{i}" for i in range(300)]
    row_counts = []
    histories = {f"b{i}": rng.sample(product_ids, 8) for i in range(500)}

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    assert job(make_purchases_df(spark, histories)).count() > 0
    assert max(row_counts) < 30 * len(histories)


def test_hit_rates_search_once_and_match_full_recommendation_lists(spark, monkeypatch):
    rng = Random(1)
    product_ids = [f"p{i:02}" for i in range(25)]
    buyer_counts = []
    original_search = recommendations._best
    histories = {
        f"b{i}": rng.sample(product_ids, (1, 2, 6, 20)[i % 4]) for i in range(80)
    } | {"rare": ["p00", "new"]}
    held_out = {
        buyer: purchased[-1]
        for buyer, purchased in histories.items()
        if len(purchased) > 1
    }
    train = {
        buyer: purchased[:-1] or purchased for buyer, purchased in histories.items()
    }
    sales = Counter(product for purchased in train.values() for product in purchased)
    ranking = sorted(sales, key=lambda product: (-sales[product], product))
    popular = {
        (buyer, product)
        for buyer in train
        for product in [p for p in ranking if p not in train[buyer]][:5]
    }
    personal = set(
        to_tuples(
            recommendations.recommend(make_purchases_df(spark, train), 5).select(
                "buyer_id", "product_id"
            )
        )
    )

    def search_spy(purchases_df, model, count):
        buyer_counts.append(model.buyers.count())
        return original_search(purchases_df, model, count)

    monkeypatch.setattr(recommendations, "_best", search_spy)
    assert_same_rows(
        recommendations.hit_rates(make_purchases_df(spark, histories), 5),
        [
            (name, len(held_out), len(recommended & held_out.items()) / len(held_out))
            for name, recommended in {
                "personal": personal,
                "popularity": popular,
            }.items()
        ],
    )
    assert buyer_counts == [len(held_out)]


@pytest.mark.parametrize("row_entries", [10**6, 60])
def test_hit_rates_prune_buyers_with_no_possible_hit(spark, monkeypatch, row_entries):
    rng = Random(2)
    product_ids = [f"p{i:02}" for i in range(60)]
    buyer_counts = []
    histories = {
        f"b{i}": rng.sample(product_ids, (2, 3, 6, 12)[i % 4]) for i in range(200)
    }
    train_df = make_purchases_df(
        spark, {buyer: purchased[:-1] for buyer, purchased in histories.items()}
    )
    recommended = set(
        to_tuples(
            recommendations.recommend(train_df, 5).select("buyer_id", "product_id")
        )
    )
    hits = sum(
        (buyer, purchased[-1]) in recommended for buyer, purchased in histories.items()
    )
    original_search = recommendations._liked_enough

    def search_spy(screened_df, catalogue):
        buyer_counts.append(screened_df.filter("part = 0").count())
        return original_search(screened_df, catalogue)

    monkeypatch.setattr(recommendations, "_liked_enough", search_spy)
    monkeypatch.setattr(recommendations, "BOX_PRODUCTS", 32)
    monkeypatch.setattr(recommendations, "ROW_ENTRIES", row_entries)
    hit_rates_df = recommendations.hit_rates(make_purchases_df(spark, histories), 5)
    assert_same_rows(
        hit_rates_df.filter("model = 'personal'"), [("personal", 200, hits / 200)]
    )
    assert 0 < hits <= buyer_counts[0] < 200


def test_product_that_ships_free_is_estimated_near_zero(spark):
    schema = "order_id string, order_product_id string, freight_value double, product_price double"
    rows = [
        (f"o{i}", *(("free", 0.0) if i % 2 else (f"p{i % 20}", 20.0 + i % 3)), 50.0)
        for i in range(1200)
    ]
    orders_df = create_literal_df(spark, rows, schema).withColumns(
        dict.fromkeys(freight.ATTRIBUTES, lit("any"))
    )
    estimates = {
        order_id: estimate
        for order_id, _, estimate in to_tuples(
            freight.FreightModel.train(orders_df).predict(orders_df)
        )
    }
    assert estimates["o1"] < 0.2 and 19 < estimates["o0"] < 22


def test_seller_with_many_categories_still_informs_prediction(spark, as_if_huge):
    listings = [
        *((f"c{i}", "wide") for i in range(500)),
        ("c7", "wide"),
        *[("toys", "other")] * 3,
        (None, "wide"),
    ]
    products = [(f"p{i}", category) for i, (category, _) in enumerate(listings)]
    amounts = [
        (Decimal(1), None) if category else (None, Decimal(1))
        for category, _ in listings
    ]
    items = [
        ("o", 1, f"p{i}", seller, None, *amounts[i])
        for i, (_, seller) in enumerate(listings)
    ]
    extract = make_extract(spark, {PRODUCTS: products, ITEMS: items})
    features_df = categories.build_product_features(extract.products, extract.items)
    predictions_df = categories.predict(
        features_df.dropna(subset="known_category"),
        features_df.filter("known_category IS NULL"),
    )
    assert to_tuples(predictions_df.select("predicted_category")) == [("c7",)]


def test_forecast_uses_older_history_and_phases_in_trend(spark):
    start = date(2020, 1, 1)

    def forecast_last_week_mean(orders_by_lag: dict[int, int]) -> float:
        rows = [
            ("SP", start - timedelta(lag), orders)
            for lag, orders in orders_by_lag.items()
        ]
        daily_df = create_literal_df(
            spark, rows, "customer_state string, order_date date, orders long"
        )
        return np.mean(
            [row[2] for row in sort_rows(forecast.forecast(daily_df, start, 28))[-7:]]
        )

    trailing_year = dict.fromkeys(range(1, 365), 100)
    assert forecast_last_week_mean(trailing_year) == pytest.approx(100)
    assert (
        forecast_last_week_mean(trailing_year | dict.fromkeys(range(365, 730), 98))
        > 100.1
    )
    mean_55d, mean_56d = (
        forecast_last_week_mean({lag: 1000 - lag for lag in range(1, days + 1)})
        for days in (55, 56)
    )
    assert mean_55d > 985 and abs(mean_56d - mean_55d) < 1
