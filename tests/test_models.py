"""Evaluate models on held-out data and independently recompute their non-prediction columns."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.compare import run_sql
from tests.helpers import (
    TransactionHeader,
    ItemRecord,
    TransactionLine,
    to_multiset,
    write_extracts,
    create_df,
    rows,
)
from tests.odd_rows import HEADERS, ITEMS, LINES
from tillworks.definitions import with_shared_views
from tillworks.models.categories import item_category_fill, predict_categories
from tillworks.models.forecasts import item_demand_forecast, outlet_traffic_forecast
from tillworks.models.lapse import customer_lapse_risk
from tillworks.models.recommendations import item_recommendations
from tillworks.models.segments import customer_segments
from tillworks.sources.tables import read_table

CUTOFF = date(2024, 6, 3)


def select(input_dir, query):
    return [
        tuple(row.values())
        for row in run_sql(input_dir, with_shared_views(query)).to_pylist()
    ]


def total_absolute_error(result, column):
    return sum(abs(row[column] - row.actual) for row in result)


@pytest.fixture(scope="module")
def past_dir(spark, tmp_path_factory):
    """Write the edge-case receipts, keeping only headers with a sale date before the cutoff."""
    past_headers = [
        header
        for header in HEADERS
        if header.sold_at and header.sold_at.date() < CUTOFF
    ]
    return write_extracts(
        tmp_path_factory.mktemp("past"), pos_transactions=past_headers, pos_lines=LINES
    )


@pytest.mark.parametrize(
    ("job", "key", "prediction"),
    [
        (outlet_traffic_forecast, ["outlet_id", "business_date"], "forecast"),
        (item_demand_forecast, ["item_id"], "forecast"),
        (customer_lapse_risk, ["customer_id"], "risk"),
        (item_recommendations, ["customer_id", "item_rank"], "item_id"),
    ],
)
def test_future_sales_do_not_leak_into_predictions(
    spark, odd_dir, past_dir, job, key, prediction
):
    def get_predictions(input_dir):
        return {
            row[:-1]: row[-1]
            for row in rows(job(spark, input_dir, CUTOFF), *key, prediction)
        }

    assert get_predictions(odd_dir) == pytest.approx(get_predictions(past_dir))


def test_traffic_forecast_beats_mean_baseline(spark, medium_dir):
    result = outlet_traffic_forecast(spark, medium_dir).collect()
    assert total_absolute_error(result, "forecast") < 0.95 * total_absolute_error(
        result, "baseline"
    )
    actual = sum(row.actual for row in result)
    assert sum(row.forecast for row in result) == pytest.approx(actual, rel=0.1)


def test_traffic_forecast_handles_edge_cases(spark, odd_dir):
    valid_headers = [
        row for row in HEADERS if row.outlet_id is not None and row.sold_at
    ]
    daily_counts = Counter((row.outlet_id, row.sold_at.date()) for row in valid_headers)
    train_counts = Counter(
        outlet for outlet, day in daily_counts.elements() if day < CUTOFF
    )
    n_days = (CUTOFF - min(day for _, day in daily_counts)).days
    horizon = [CUTOFF + timedelta(offset) for offset in range(14)]

    result = outlet_traffic_forecast(spark, odd_dir, CUTOFF).collect()
    expected = [
        (id_, day, daily_counts[id_, day], train_counts[id_] / n_days)
        for id_ in train_counts
        for day in horizon
    ]
    assert to_multiset(*[row[:4] for row in result]) == to_multiset(*expected)
    assert all(0 <= row.forecast < len(HEADERS) for row in result)


def test_demand_forecast_beats_last_week_baseline(spark, medium_dir):
    result = item_demand_forecast(spark, medium_dir).collect()
    assert total_absolute_error(result, "forecast") < 0.85 * total_absolute_error(
        result, "last_week"
    )


def test_demand_forecast_handles_edge_cases(spark, odd_dir):
    expected = select(
        odd_dir,
        f"""SELECT item_id, sum(if(week_start = DATE '{CUTOFF}', quantity, 0)),
                   sum(if(week_start = DATE '{CUTOFF}' - 7, quantity, 0))
            FROM purchases GROUP BY item_id HAVING min(sold_at) < DATE '{CUTOFF}'""",
    )
    result = item_demand_forecast(spark, odd_dir, CUTOFF).collect()
    assert to_multiset(*[row[:3] for row in result]) == to_multiset(*expected)
    assert all(0 <= row.forecast < float("inf") for row in result)


def test_lapsed_customers_have_higher_risk_scores(spark, medium_dir):
    result = customer_lapse_risk(spark, medium_dir).collect()
    lapsed_scores, retained_scores = (
        [row.risk for row in result if row.lapsed == flag] for flag in (True, False)
    )
    assert np.greater.outer(lapsed_scores, retained_scores).mean() > 0.8


def test_lapse_risk_handles_edge_cases(spark, odd_dir):
    expected = select(
        odd_dir,
        f"""SELECT customer_id, count_if(ahead < 0) AS n, min(-ahead) FILTER (ahead < 0),
                   NOT bool_or(ahead BETWEEN 0 AND 27)
            FROM (SELECT customer_id, business_date - DATE '{CUTOFF}' AS ahead FROM headers)
            WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING n > 0""",
    )
    result = customer_lapse_risk(spark, odd_dir).collect()
    assert to_multiset(*[row[:4] for row in result]) == to_multiset(*expected)
    assert all(0 <= row.risk <= 1 for row in result)


def evaluate_offers(spark, input_dir):
    """Validate recommendations and return (item, hit) pairs for them and a best-seller baseline."""
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    query = "SELECT customer_id, item_id, business_date FROM purchases WHERE customer_id NOT NULL"
    for customer, item, day in select(input_dir, query):
        (train_items if day < CUTOFF else test_items)[customer].add(item)
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline = {
        c: [item for item in best_sellers if item not in train_items[c]][:10]
        for c in train_items
    }

    recommendations = item_recommendations(spark, input_dir).collect()
    expected_ranks = [
        (customer, n + 1)
        for customer in baseline
        for n in range(len(baseline[customer]))
    ]
    assert to_multiset(*[row[:2] for row in recommendations]) == to_multiset(
        *expected_ranks
    )
    assert len({(row.customer_id, row.item_id) for row in recommendations}) == len(
        recommendations
    )
    for customer, _, item, hit in recommendations:
        assert item in buyer_counts and item not in train_items[customer]
        assert hit == (item in test_items[customer])
    return [row[2:] for row in recommendations], [
        (i, i in test_items[c]) for c in baseline for i in baseline[c]
    ]


def test_recommendations_approach_baseline_hit_rate_with_higher_coverage(
    spark, medium_dir
):
    recommendations, baseline = evaluate_offers(spark, medium_dir)
    assert sum(hit for _, hit in recommendations) >= 0.9 * sum(
        hit for _, hit in baseline
    )
    assert len(dict(recommendations)) >= 2 * len(dict(baseline))


def test_recommendations_handle_edge_cases(spark, odd_dir):
    assert all(evaluate_offers(spark, odd_dir))


def check_unexplained_variance_ratio(spark, input_dir, target):
    """Verify squared centroid distances and return their sum divided by the total sum of squares."""
    counts = defaultdict(Counter)
    query = """SELECT customer_id, category FROM sales JOIN items USING (item_id)
               WHERE quantity > 0 AND customer_id NOT NULL AND category NOT NULL"""
    for customer, category in select(input_dir, query):
        counts[customer][category] += 1
    categories = sorted(set().union(*counts.values()))

    result = customer_segments(spark, input_dir, target).collect()
    assert to_multiset(*[row[:2] for row in result]) == to_multiset(
        *[(c, counts[c].total()) for c in counts]
    )
    profiles = np.array(
        [[counts[c][name] / n for name in categories] for c, n, *_ in result]
    )
    segments = np.array([row.segment for row in result])
    centroids = defaultdict(lambda: np.zeros(len(categories)))
    for row in read_table(spark, target, "segment_profiles").collect():
        centroids[row.segment][categories.index(row.category)] = row.mean_share
    assert sorted(centroids) == list(range(6))
    for segment, centroid in centroids.items():
        assert centroid == pytest.approx(profiles[segments == segment].mean(axis=0))
    distances = ((profiles - [centroids[segment] for segment in segments]) ** 2).sum(
        axis=1
    )
    assert [row.distance for row in result] == pytest.approx(distances)
    return distances.sum() / ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_segments_meet_explained_variance_threshold(spark, medium_dir, target):
    assert check_unexplained_variance_ratio(spark, medium_dir, target) < 0.7


def test_segments_handle_edge_cases(spark, odd_dir, target):
    assert check_unexplained_variance_ratio(spark, odd_dir, target) < 1


def test_segmentation_and_classification_scale_to_5000_categories(spark, inbox, target):
    items = [
        ItemRecord(n, n, f"fine sort{n % 5000}", category=f"c{n % 5000}")
        for n in range(30_000)
    ]
    headers = [
        TransactionHeader(customer_id, customer_id=customer_id)
        for customer_id in range(100)
    ]
    lines = [TransactionLine(n % 100, n, n) for n in range(5000)]
    lines += [TransactionLine(n % 100, -n, n % 100 % 6) for n in range(1, 5000)]
    write_extracts(inbox, item_records=items, pos_transactions=headers, pos_lines=lines)
    assert check_unexplained_variance_ratio(spark, inbox, target) < 0.3
    held_out = item_category_fill(spark, inbox).filter("data_role = 'test'").collect()
    assert np.mean([row.predicted == row.category for row in held_out]) > 0.95


def test_recommends_remaining_items_when_customer_bought_most_of_catalog(spark, inbox):
    headers = [
        TransactionHeader(customer_id, customer_id=customer_id)
        for customer_id in (1, 2)
    ]
    lines = [
        TransactionLine(customer_id, item, item)
        for customer_id, n in [(1, 1000), (2, 997)]
        for item in range(n)
    ]
    recommendations_df = item_recommendations(
        spark, write_extracts(inbox, pos_transactions=headers, pos_lines=lines)
    )
    assert rows(recommendations_df, "customer_id", "item_id") == to_multiset(
        (2, 997), (2, 998), (2, 999)
    )


def test_predicts_most_likely_category_even_if_no_token_ranks_it_first(spark):
    schema = "item_id BIGINT, item_name STRING, category STRING"
    labeled_items = (
        [("oat", "cereal")] * 5 + [("milk", "dairy")] * 5 + [("oat milk", "vegan")] * 4
    )
    train_df = create_df(
        spark, schema, [(n, *item) for n, item in enumerate(labeled_items)]
    )
    items_df = create_df(
        spark, schema, [(1, "Oat milk", None), (2, "milk", None), (3, "new", None)]
    )
    result_df = predict_categories(train_df, items_df)
    assert rows(result_df, "item_id", "predicted") == to_multiset(
        (1, "vegan"), (2, "dairy"), (3, "cereal")
    )


def test_category_predictions_meet_holdout_accuracy_threshold(spark, medium_dir):
    labeled_items = (
        item_category_fill(spark, medium_dir).dropna(subset="category").collect()
    )
    is_correct = [
        row.predicted == row.category
        for row in labeled_items
        if row.data_role == "test"
    ]
    assert 0.15 <= len(is_correct) / len(labeled_items) <= 0.25
    assert np.mean(is_correct) > 0.6


def test_category_predictions_depend_only_on_name_and_training_data(
    spark, odd_dir, inbox
):
    latest_items = {item.item_id: item for item in sorted(ITEMS)}
    result_df = item_category_fill(spark, odd_dir)
    predictions = result_df.collect()
    prediction_by_name = {}
    assert sorted(row.item_id for row in predictions) == sorted(latest_items)
    for item_id, category, data_role, predicted in predictions:
        assert category == latest_items[item_id].category
        assert (data_role == "fill") == (category is None)
        name = (latest_items[item_id].item_name or "").strip(" ").encode().lower()
        assert prediction_by_name.setdefault(name, predicted) == predicted
    assert set(prediction_by_name.values()) <= {
        row.category for row in predictions if row.data_role == "train"
    }

    held_out_ids = {row.item_id for row in predictions if row.data_role == "test"}
    relabeled_items = [
        item._replace(category="other") if item[1] in held_out_ids else item
        for item in ITEMS
    ]
    rerun_df = item_category_fill(
        spark, write_extracts(inbox, item_records=relabeled_items)
    )
    assert rows(rerun_df, "item_id", "predicted") == rows(
        result_df, "item_id", "predicted"
    )
