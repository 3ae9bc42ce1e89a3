"""Evaluate the ML models on held-out sales against simple baselines."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from fechadia.models import anomalies, churn, demand, recommendations, segments
from fechadia.plans import learning
from fechadia.plans.learning import LAST_QUARTER
from fechadia.sources.tables import TABLE_SCHEMAS, read_table
from tests.support import (
    assert_rows,
    make_register_df,
    collect_row_counts,
    make_sale,
    make_sales_df,
    run_duckdb_query,
    write_tables,
)


@pytest.fixture(params=["awkward_dir", "larger_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def history_only_dir(tmp_path_factory, larger_dir):
    history = run_duckdb_query(
        larger_dir, f"FROM vendas WHERE data_venda < '{LAST_QUARTER}'"
    )
    return write_tables(tmp_path_factory.mktemp("history"), {"vendas": history})


@pytest.fixture(scope="module")
def peak_day_dir(tmp_path_factory, larger_dir):
    """Write a skewed dataset with a third of all sales on one day of the training period."""
    sales = run_duckdb_query(larger_dir, "FROM vendas")
    sales[::3] = [(*row[:4], date(2023, 8, 15), row[5]) for row in sales[::3]]
    return write_tables(
        tmp_path_factory.mktemp("peak"),
        dict.fromkeys(TABLE_SCHEMAS, []) | {"vendas": sales},
    )


def compute_roc_auc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    negatives = np.sort(scores[~labels])
    positives = scores[labels]
    negatives_below = (
        sum(np.searchsorted(negatives, positives, side) for side in ("left", "right"))
        / 2
    )
    return negatives_below.mean() / len(negatives)


def test_every_buyer_has_features_and_segment(spark, data_dir):
    features_sql = """
        SELECT cliente_id, count(DISTINCT data_venda) AS days, avg(valor), count(*) / days
        FROM vendas WHERE valor > 0 AND cliente_id IS NOT NULL AND data_venda IS NOT NULL
        GROUP BY 1 ORDER BY 1"""
    actual = sorted(learning.customer_segments(spark, data_dir).collect())
    assert [row[:4] for row in actual] == list(
        map(pytest.approx, run_duckdb_query(data_dir, features_sql))
    )
    assert {row.segment for row in actual} == set(range(5))


@pytest.mark.parametrize("tables", ["sample_dir", "larger_dir"])
def test_segments_are_compact_and_converged(spark, request, tables):
    rows = np.array(
        learning.customer_segments(spark, request.getfixturevalue(tables)).collect()
    )
    log_features = np.log1p(rows[:, 1:4])
    labels = rows[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(labels)), labels].sum() <= (points**2).sum() / 2
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95


def test_saved_model_assigns_segments_to_new_customers(spark, tmp_path):
    def build_features(*amounts):
        sales = [
            make_sale(customer=customer_id, amount=amount)
            for customer_id, amount in enumerate(amounts)
        ]
        return segments.build_customer_features(make_sales_df(spark, *sales))

    training_df = build_features("1.00", "1.10", "900.00", "990.00")
    segments.train_segments(training_df, str(tmp_path), segments=2)
    assigned_df = segments.assign_segments(
        build_features("1.00", "2.00", "500.00"), str(tmp_path)
    )
    low_segment, new_low_segment, new_high_segment = (
        row.segment for row in sorted(assigned_df.collect())
    )
    assert low_segment == new_low_segment != new_high_segment


def test_constant_feature_does_not_collapse_segments(spark, tmp_path):
    features_df = spark.range(4 * 2112, numPartitions=4).selectExpr(
        "6 AS sale_days", "1.0D + id % 4597 AS mean_valor", "1.0D AS rows_per_day"
    )
    # At this partition size, floating-point error gives the constant feature a nonzero stddev.
    assert features_df.selectExpr("stddev_pop(log1p(sale_days))").first()[0] > 0
    segments.train_segments(features_df, str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).first().weights[::2] == [0, 0]
    assigned_pdf = segments.assign_segments(features_df, str(tmp_path)).toPandas()
    log_amounts = np.log1p(assigned_pdf.mean_valor)
    assert set(assigned_pdf.segment) == set(range(5))
    assert (
        log_amounts - log_amounts.groupby(assigned_pdf.segment).transform("mean")
    ).var() <= log_amounts.var() / 2


def test_churn_training_labels_use_all_sales_including_peak_day(spark, peak_day_dir):
    purchase_days_df = churn.get_purchase_days(
        read_table(spark, peak_day_dir, "vendas")
    )
    training_df = churn.build_training_examples(
        purchase_days_df,
        LAST_QUARTER,
        92,
        churn.count_daily_buyers(purchase_days_df, LAST_QUARTER),
    )
    labels_sql = f"""
        SELECT cliente_id, cutoff, NOT bool_or(data_venda BETWEEN cutoff AND cutoff + 91)
        FROM vendas, (SELECT DATE '{LAST_QUARTER}' - unnest([92, 138, 184]) AS cutoff)
        WHERE cliente_id IS NOT NULL GROUP BY 1, 2 HAVING min(data_venda) < cutoff"""
    assert_rows(
        training_df.select("cliente_id", "cutoff", "churned"),
        run_duckdb_query(peak_day_dir, labels_sql),
    )


def test_every_existing_customer_has_churn_label_and_probability(spark, data_dir):
    labels_sql = f"""
        SELECT cliente_id,
               DATE '{LAST_QUARTER}' - max(data_venda) FILTER (data_venda < '{LAST_QUARTER}'),
               NOT bool_or(data_venda BETWEEN '{LAST_QUARTER}' AND '2023-12-31')
        FROM vendas WHERE cliente_id IS NOT NULL
        GROUP BY 1 HAVING min(data_venda) < '{LAST_QUARTER}'"""
    predictions_df = learning.customer_churn_model(spark, data_dir)
    assert_rows(
        predictions_df.drop("churn_probability"), run_duckdb_query(data_dir, labels_sql)
    )
    assert all(0 <= row.churn_probability <= 1 for row in predictions_df.collect())


@pytest.mark.parametrize("tables", ["larger_dir", "peak_day_dir"])
def test_churn_model_matches_recency_auc_and_beats_constant_baseline(
    spark, request, tables
):
    predictions_df = learning.customer_churn_model(
        spark, request.getfixturevalue(tables)
    )
    _, recency, churned, probability = map(np.array, zip(*predictions_df.collect()))
    assert (
        compute_roc_auc(probability, churned)
        >= compute_roc_auc(recency, churned) - 0.02
    )
    assert ((probability - churned) ** 2).mean() <= 0.8 * churned.var()


def test_churn_model_has_no_future_data_leakage(spark, larger_dir, history_only_dir):
    predictions_df = learning.customer_churn_model(spark, larger_dir)
    history_only_df = learning.customer_churn_model(spark, history_only_dir)
    assert_rows(
        history_only_df.drop("churned"),
        collect_row_counts(predictions_df.drop("churned")),
    )


def test_every_existing_product_has_four_weeks_of_forecasts(spark, data_dir):
    sales = run_duckdb_query(data_dir, "SELECT produto_id, data_venda FROM vendas")
    daily_demand = Counter(row for row in sales if None not in row)
    last_week_start = date(2023, 9, 24)
    expected = [
        (
            product,
            day,
            daily_demand[product, day],
            daily_demand[product, last_week_start + timedelta(offset % 7)],
        )
        for product in {product for product, day in daily_demand if day < LAST_QUARTER}
        for offset in range(28)
        for day in [LAST_QUARTER + timedelta(offset)]
    ]
    forecasts_df = learning.product_demand_forecast(spark, data_dir)
    assert_rows(forecasts_df.drop("forecast"), expected)
    assert all(0 <= row.forecast < math.inf for row in forecasts_df.collect())


@pytest.mark.parametrize("tables", ["larger_dir", "peak_day_dir"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, tables):
    rows = learning.product_demand_forecast(
        spark, request.getfixturevalue(tables)
    ).collect()
    actual, naive, forecast = np.array([row[2:] for row in rows]).T
    assert np.linalg.norm(forecast - actual) <= 0.9 * np.linalg.norm(naive - actual)


def test_forecast_has_no_future_data_leakage(spark, larger_dir, history_only_dir):
    forecasts_df = learning.product_demand_forecast(spark, larger_dir)
    history_only_df = learning.product_demand_forecast(spark, history_only_dir)
    assert_rows(
        history_only_df.drop("actual"), collect_row_counts(forecasts_df.drop("actual"))
    )


def test_forecast_uses_old_sales_and_is_robust_to_single_day_spike(spark):
    def run_forecast(spike_size):
        days = [LAST_QUARTER - timedelta(weeks=60 + n) for n in range(5)]
        sales = [
            make_sale(product=product, day=day)
            for day in days + days[:1] * spike_size
            for product in (1, 1, 2)
        ]
        forecasts_df = demand.forecast_demand(
            make_sales_df(spark, *sales), LAST_QUARTER, 1
        )
        return dict(forecasts_df.select("produto_id", "forecast").collect())

    assert [run_forecast(spike_size) for spike_size in (0, 2, 100)] == [
        pytest.approx({1: 2, 2: 1})
    ] * 3


def split_purchases_at_cutoff(data_dir):
    history = defaultdict(set)
    holdout = defaultdict(set)
    for row in run_duckdb_query(
        data_dir, "SELECT cliente_id, produto_id, data_venda FROM vendas"
    ):
        if None not in row:
            customer, product, day = row
            (history if day < LAST_QUARTER else holdout)[customer].add(product)
    return history, holdout


def test_recommends_top_five_unpurchased_products_per_existing_customer(
    spark, data_dir
):
    history, _ = split_purchases_at_cutoff(data_dir)
    catalogue = set().union(*history.values())
    recs_by_customer = defaultdict(list)
    for row in sorted(learning.product_recommendations(spark, data_dir).collect()):
        recs_by_customer[row.cliente_id].append(row)
    assert set(recs_by_customer) <= set(history)
    for customer, purchased in history.items():
        rows, unpurchased = recs_by_customer[customer], catalogue - purchased
        assert [row.place for row in rows] == list(
            range(1, min(5, len(unpurchased)) + 1)
        )
        assert len({row.produto_id for row in rows} & unpurchased) == len(rows)
        assert rows == sorted(rows, key=lambda row: (-row.score, row.produto_id))


def test_recommendations_beat_popularity_baseline_without_data_leakage(
    spark, larger_dir, history_only_dir
):
    history, holdout = split_purchases_at_cutoff(larger_dir)
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        not holdout[customer].isdisjoint(
            [p for p in popular_products if p not in purchased][:5]
        )
        for customer, purchased in history.items()
    )
    recs = collect_row_counts(learning.product_recommendations(spark, larger_dir))
    hits = {
        customer for customer, _, product, _ in recs if product in holdout[customer]
    }
    assert len(hits) >= 1.2 * baseline_hits
    assert_rows(learning.product_recommendations(spark, history_only_dir), recs)


def test_scoring_products_in_slices_gives_same_recommendations(
    spark, tmp_path, sample_dir
):
    history_df = recommendations.purchase_history(
        read_table(spark, sample_dir, "vendas")
    )
    recommendations.train_recommender(history_df, str(tmp_path))
    expected = collect_row_counts(
        recommendations.recommend(history_df, str(tmp_path), 5)
    )
    assert_rows(
        recommendations.recommend(history_df, str(tmp_path), 5, slice_bytes=3000),
        expected,
    )


def test_unknown_product_amount_is_scored_against_global_distribution(spark, tmp_path):
    normal_sales = [
        make_sale(n, product=[10, None][n % 2], amount=f"{40 + n % 20}.00")
        for n in range(200)
    ]
    anomalies.train_anomaly_model(
        make_sales_df(spark, *normal_sales), make_register_df(spark), str(tmp_path)
    )
    cases = [
        (product, amount) for product in (None, 99) for amount in ("50.00", "201782.00")
    ]
    sales_df = make_sales_df(
        spark, *[make_sale(n, 1, *case) for n, case in enumerate(cases)]
    )
    scores = [
        row.anomaly_score
        for row in sorted(anomalies.score_sales(sales_df, str(tmp_path)).collect())
    ]
    assert min(scores[1::2]) > max(scores[::2]) + 10


def test_every_sale_has_finite_anomaly_score(spark, data_dir):
    scored = learning.sale_anomaly_scores(spark, data_dir).collect()
    sales = run_duckdb_query(data_dir, "SELECT * EXCLUDE (recebido_em) FROM vendas")
    assert Counter(row[:5] for row in scored) == Counter(sales)
    assert all(0 <= row.anomaly_score < math.inf and row.main_cause for row in scored)


def test_detects_injected_100x_amount_outliers(spark, tmp_path, larger_dir):
    sales = run_duckdb_query(larger_dir, "FROM vendas")
    purchases = [row for row in sales if None not in row and 0 < row[3] < 10_000]
    sampled = random.Random(0).sample(purchases, 200)
    outliers = [(-1, *row[1:3], row[3] * 100, *row[4:]) for row in sampled]
    customers = run_duckdb_query(larger_dir, "FROM clientes")
    write_tables(tmp_path, {"vendas": sales + outliers, "clientes": customers})
    scored = learning.sale_anomaly_scores(spark, str(tmp_path)).collect()
    is_injected = [row.venda_id == -1 for row in scored]
    assert compute_roc_auc([row.anomaly_score for row in scored], is_injected) > 0.99
    assert (
        Counter(row.main_cause for row in scored if row.venda_id == -1)["amount"] > 190
    )


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (learning.customer_segments, 1),
        (learning.customer_churn_model, 1),
        (learning.product_demand_forecast, 28),
        (learning.product_recommendations, 0),
        (learning.sale_anomaly_scores, 1),
    ],
)
def test_models_train_on_single_sale(spark, tmp_path, query, rows):
    data_dir = write_tables(
        tmp_path, {"vendas": [make_sale()], "clientes": [(2, "Ana", None)]}
    )
    assert len(query(spark, data_dir).collect()) == rows
