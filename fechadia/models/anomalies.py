"""Anomaly scoring: the negative log-likelihood of each sale, in nats, given its product and customer.

The score is a sum of independent components, so the largest is reported as the main cause:

- ``amount``: the log-scale deviation from the product's typical amount, adjusted for how far above
  or below typical the customer usually spends; an unknown or null product falls back to the
  typical amount across all sales;
- ``kind``: the rarity of a refund, zero or null amount for this customer;
- ``buyer``, ``delay``, ``fields``: the rarity across all sales of the customer's registration
  status, the arrival delay and the number of null fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from fechadia.functions.dates import arrival_delay
from fechadia.functions.money import sum_or_zero
from fechadia.operators.skew import lookup_join
from fechadia.schemas import BOOLEAN, INT, LONG, SALE_SCHEMA, STRING, TICKET, record
from fechadia.storage.datasets import publish, read_published

_PRODUCT_PROFILE_SCHEMA = record(
    produto_id=LONG, centre=DoubleType(), spread=DoubleType()
)
_CUSTOMER_PROFILE_SCHEMA = record(
    cliente_id=LONG, registered=BOOLEAN, shift=DoubleType(), kinds=ArrayType(LONG)
)
_FEATURE_COUNT_SCHEMA = record(trait=STRING, value=INT, sales=LONG)

_PURCHASE, _ZERO, _REFUND, _NO_AMOUNT = _KINDS = range(4)

# The 10th and 90th percentiles of a normal distribution are 2.563 standard deviations apart.
_NORMAL_INTERDECILE_RANGE = 2.563
_MIN_SPREAD = 0.25
# Number of sales at which a customer's own history has the same weight as the global prior.
_PRIOR_SALES = 20
# Heavy-tailed Student's t: large orders are rare, but far more common than a normal model predicts.
_TAIL_DEGREES_OF_FREEDOM = 6


def train_anomaly_model(
    sales: DataFrame, registered_customers: DataFrame, model_path: str
) -> None:
    """Compute and publish product profiles, customer profiles and global feature counts.

    Quantiles and clipped means make the profiles robust to outliers in the training data.
    """
    spark = sales.sparkSession
    publish(_build_product_profiles(sales), f"{model_path}/products")
    product_profiles = read_published(
        spark, f"{model_path}/products", _PRODUCT_PROFILE_SCHEMA
    )
    publish(
        _build_customer_profiles(sales, registered_customers, product_profiles),
        f"{model_path}/customers",
    )
    customer_profiles = read_published(
        spark, f"{model_path}/customers", _CUSTOMER_PROFILE_SCHEMA
    )
    publish(_count_feature_values(sales, customer_profiles), f"{model_path}/traits")


def score_sales(sales: DataFrame, model_path: str) -> DataFrame:
    """Return each sale with its expected amount (``usual_valor``), ``anomaly_score`` and ``main_cause``."""
    spark = sales.sparkSession
    product_profiles = read_published(
        spark, f"{model_path}/products", _PRODUCT_PROFILE_SCHEMA
    )
    customer_profiles = read_published(
        spark, f"{model_path}/customers", _CUSTOMER_PROFILE_SCHEMA
    )
    # Safe to collect: every feature has low cardinality, so there are only a few dozen rows.
    feature_counts = read_published(
        spark, f"{model_path}/traits", _FEATURE_COUNT_SCHEMA
    ).collect()

    def smoothed_probability(feature: str) -> Column:
        counts = {
            row.value: row.sales for row in feature_counts if row.trait == feature
        }
        count_cases = [
            F.when(F.col(feature) == value, count) for value, count in counts.items()
        ]
        return (F.coalesce(*count_cases, F.lit(0)) + 1.0) / (sum(counts.values()) + 1)

    expected_log_amount = F.col("centre") + F.coalesce("shift", F.lit(0.0))
    z_score = F.coalesce(
        (_log_amount() - expected_log_amount) / F.col("spread"), F.lit(0.0)
    )
    sale_count = F.coalesce(_customer_sale_count(), F.lit(0))
    kind_count = F.coalesce(F.col("kinds")[F.col("kind")], F.lit(0))
    components = {
        "amount": (_TAIL_DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log1p(z_score**2 / _TAIL_DEGREES_OF_FREEDOM),
        "kind": -F.ln(
            (kind_count + _PRIOR_SALES * smoothed_probability("kind"))
            / (sale_count + _PRIOR_SALES)
        ),
        **{
            feature: -F.ln(smoothed_probability(feature))
            for feature in ("buyer", "delay", "fields")
        },
    }
    causes = [
        F.when(F.col(name) == F.greatest(*components), name) for name in components
    ]

    with_profiles = lookup_join(
        _with_amount_profile(sales, product_profiles), customer_profiles, "cliente_id"
    )
    with_features = with_profiles.withColumns(
        _sale_features() | {"buyer": _buyer_category()}
    )
    return with_features.withColumns(components).select(
        *SALE_SCHEMA.names,
        F.exp(expected_log_amount).try_cast(TICKET).alias("usual_valor"),
        sum(map(F.col, components), F.lit(0.0)).alias("anomaly_score"),
        F.coalesce(*causes).alias("main_cause"),
    )


def _build_product_profiles(sales: DataFrame) -> DataFrame:
    """Compute each product's median log amount and spread, widening the spread for small samples.

    The row with a null ``produto_id`` holds the global profile across all sales.
    """
    deciles = F.percentile_approx(_log_amount(), [0.1, 0.5, 0.9], 1000)
    spread = F.greatest(
        (deciles[2] - deciles[0]) / _NORMAL_INTERDECILE_RANGE, F.lit(_MIN_SPREAD)
    )
    return (
        sales.filter(F.col("valor") > 0)
        .withColumn(
            "produto_id",
            F.explode(F.array_distinct(F.array("produto_id", F.lit(None)))),
        )
        .groupBy("produto_id")
        .agg(deciles[1].alias("centre"), (spread + 1 / F.count("*")).alias("spread"))
    )


def _with_amount_profile(sales: DataFrame, product_profiles: DataFrame) -> DataFrame:
    global_profile = (
        product_profiles.filter(F.isnull("produto_id"))
        .select("centre", "spread")
        .first()
    )
    with_profiles = lookup_join(sales, product_profiles, "produto_id")
    return (
        with_profiles.fillna(global_profile.asDict())
        if global_profile
        else with_profiles
    )


def _build_customer_profiles(
    sales: DataFrame, registered_customers: DataFrame, product_profiles: DataFrame
) -> DataFrame:
    residual = _log_amount() - F.col("centre")
    limit = 3 * F.col("spread")
    clipped = F.when(F.abs(residual) > limit, F.signum(residual) * limit).otherwise(
        residual
    )
    with_profiles = _with_amount_profile(sales, product_profiles)
    customer_stats = with_profiles.groupBy("cliente_id").agg(
        (F.sum(clipped) / (F.count(clipped) + _PRIOR_SALES)).alias("shift"),
        F.array([F.count_if(_amount_category() == kind) for kind in _KINDS]).alias(
            "kinds"
        ),
    )
    registered_ids = registered_customers.select(
        "cliente_id", F.lit(True).alias("registered")
    ).distinct()
    return customer_stats.join(registered_ids, "cliente_id", "full")


def _count_feature_values(sales: DataFrame, customer_profiles: DataFrame) -> DataFrame:
    joint_counts = sales.groupBy(
        [value.alias(name) for name, value in _sale_features().items()]
    ).count()
    feature_counts = joint_counts.unpivot("count", None, "trait", "value").union(
        customer_profiles.select(
            _customer_sale_count(), F.lit("buyer"), _buyer_category()
        )
    )
    return feature_counts.groupBy("trait", "value").agg(
        sum_or_zero("count").alias("sales")
    )


def _log_amount() -> Column:
    """Return the log of the absolute amount, so refunds score by magnitude; null for zero or null."""
    return F.ln(F.abs(F.col("valor").cast("double")))


def _amount_category() -> Column:
    amount = F.col("valor")
    by_sign = (
        F.when(amount > 0, _PURCHASE).when(amount == 0, _ZERO).when(amount < 0, _REFUND)
    )
    return by_sign.otherwise(_NO_AMOUNT)


def _buyer_category() -> Column:
    return F.when(F.isnull("cliente_id"), 0).when(F.col("registered"), 1).otherwise(2)


def _customer_sale_count() -> Column:
    return sum((F.col("kinds")[kind] for kind in _KINDS), F.lit(0))


def _sale_features() -> dict[str, Column]:
    """Return the categorical features. Delays use log2 buckets, negative for arrivals before the sale."""
    delay = arrival_delay()
    delay_bucket = F.signum(delay) * F.ceil(F.log2(F.abs(delay) + 1))
    null_flags = [
        F.isnull(name).cast("int") for name in ("venda_id", "produto_id", "data_venda")
    ]
    return {
        "kind": _amount_category(),
        "delay": F.coalesce(delay_bucket.cast("int"), F.lit(0)),
        "fields": sum(null_flags, F.lit(0)),
    }
