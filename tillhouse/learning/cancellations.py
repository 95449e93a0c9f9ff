"""Predicts an order's cancellation probability at the time it is placed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import CANCELLED, COMPLETED
from tillhouse.functions.dates import midnight
from tillhouse.functions.money import discount_share
from tillhouse.learning.regression import fit_hashed_logistic_regression
from tillhouse.operators.versions import get_earliest_records, get_latest_records
from tillhouse.settings import DEFAULT_RUN_DATE, months_before
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop

CATEGORICAL_FEATURES = (
    "payment_method",
    "traffic_source",
    "device_type",
    "shipping_address_country",
)


def cancellation_risk(
    spark: SparkSession, source_dir: str, cut: date = months_before(DEFAULT_RUN_DATE, 3)
) -> DataFrame:
    """Train on orders placed before `cut` and predict each later order's cancellation probability."""
    return score_cancellations(Shop(spark, source_dir).orders(), cut)


def score_cancellations(orders: DataFrame, cut: date) -> DataFrame:
    """Score orders placed on or after `cut` with a model trained on earlier orders.

    Features come from an order's earliest version, excluding status, and the label from its latest.
    Every categorical value gets a weight, however rare. `was_cancelled` is null for an order that is
    neither completed nor cancelled yet.
    """
    status = F.col("status")
    label = F.when(status.isin(CANCELLED, COMPLETED), status == CANCELLED).alias(
        "was_cancelled"
    )
    numeric_features = {
        "log_amount": F.log1p(F.greatest("total_amount", F.lit(0))),
        "discount_share": discount_share(),
        "is_guest": F.isnull("customer_id").cast("double"),
    }
    is_scored = (F.col("order_date") >= midnight(cut)).alias("is_scored")
    dataset = checkpointed(
        get_earliest_records(orders, "order_id")
        .withColumns(numeric_features)
        .select("order_id", is_scored, *CATEGORICAL_FEATURES, *numeric_features)
        .join(
            get_latest_records(orders, "order_id").select("order_id", label), "order_id"
        )
    )

    train_df = dataset.filter(~F.col("is_scored") & F.isnotnull("was_cancelled"))
    predict = fit_hashed_logistic_regression(
        train_df, list(numeric_features), CATEGORICAL_FEATURES, "was_cancelled"
    )
    predictions = predict(dataset.filter("is_scored"))
    return predictions.select(
        "order_id", F.col("chance").alias("cancel_probability"), "was_cancelled"
    )
