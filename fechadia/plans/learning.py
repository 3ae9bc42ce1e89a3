"""Machine learning queries: segmentation, churn, forecasting, recommendations and anomalies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fechadia.models import anomalies, churn, demand, recommendations, segments
from fechadia.sources.tables import read_table
from fechadia.storage.workspace import checkpoint_to_workspace, new_workspace_path

# Predictions use the sales before the last quarter, which is held out for evaluation.
LAST_QUARTER = date(2023, 10, 1)
LAST_QUARTER_DAYS = 92


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a five-segment model; return each customer's features and segment."""
    features = checkpoint_to_workspace(
        segments.build_customer_features(read_table(spark, data_dir, "vendas"))
    )
    model_path = new_workspace_path(spark, "segment-model")
    segments.train_segments(features, model_path)
    return segments.assign_segments(features, model_path)


def customer_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted churn probability and actual label for the last quarter."""
    purchase_days = checkpoint_to_workspace(
        churn.get_purchase_days(read_table(spark, data_dir, "vendas"))
    )
    feature_args = (
        purchase_days,
        LAST_QUARTER,
        LAST_QUARTER_DAYS,
        churn.count_daily_buyers(purchase_days, LAST_QUARTER),
    )
    model_path = new_workspace_path(spark, "churn-model")
    churn.train_churn(churn.build_training_examples(*feature_args), model_path)
    predictions = churn.predict_churn(
        churn.customer_activity(*feature_args), model_path
    )
    return predictions.select(
        "cliente_id", "recency_days", "churned", "churn_probability"
    )


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily forecast and actual sales by product for the last quarter's first four weeks."""
    return demand.forecast_demand(
        read_table(spark, data_dir, "vendas"), LAST_QUARTER, 28
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products that each customer had not bought before the last quarter."""
    training_sales = read_table(spark, data_dir, "vendas").filter(
        F.col("data_venda") < LAST_QUARTER
    )
    history = checkpoint_to_workspace(recommendations.purchase_history(training_sales))
    model_path = new_workspace_path(spark, "recommender")
    recommendations.train_recommender(history, model_path)
    return recommendations.recommend(history, model_path, k=5)


def sale_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit customer and product baselines, then score each sale for fraud or error review."""
    sales = read_table(spark, data_dir, "vendas")
    model_path = new_workspace_path(spark, "anomaly-model")
    anomalies.train_anomaly_model(
        sales, read_table(spark, data_dir, "clientes"), model_path
    )
    return anomalies.score_sales(sales, model_path)
