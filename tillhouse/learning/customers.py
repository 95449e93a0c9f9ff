"""Customer churn and spend prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import customer_sales
from tillhouse.functions.money import MONEY_TYPE
from tillhouse.learning.habits import (
    build_purchase_features,
    predict_totals,
    build_snapshots,
    get_training_dates,
)
from tillhouse.learning.regression import fit_logistic_regression
from tillhouse.settings import DEFAULT_RUN_DATE
from tillhouse.sources.shop import Shop

PREDICTION_HORIZON_DAYS = 90


def churn_probability(
    spark: SparkSession,
    source_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    horizon: int = PREDICTION_HORIZON_DAYS,
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the next 90 days."""
    return predict_churn(
        customer_sales(Shop(spark, source_dir).orders()), run_date, horizon
    )


def predict_churn(
    sales: DataFrame, run_date: date, horizon: int = PREDICTION_HORIZON_DAYS
) -> DataFrame:
    """Return churn probabilities as of `run_date`, with holdout results for evaluation.

    The holdout repeats training and scoring one horizon earlier, using no later data, and is
    returned alongside each customer's actual outcome.
    """
    holdout_date = run_date - timedelta(days=horizon)
    training_dates = {
        day: get_training_dates(day, horizon) for day in (run_date, holdout_date)
    }
    snapshot_dates = [
        *training_dates,
        *training_dates[run_date],
        *training_dates[holdout_date],
    ]
    snapshots = build_snapshots(
        _select_purchases(sales), "customer_id", snapshot_dates, horizon
    )
    churned = F.col("next_count") == 0

    def fit_and_score(as_of: date, output_column: str) -> DataFrame:
        train_df = snapshots.filter(F.col("as_of").isin(training_dates[as_of]))
        probability = fit_logistic_regression(
            train_df, build_purchase_features(as_of), churned
        )
        return snapshots.filter(F.col("as_of") == as_of).withColumn(
            output_column, probability
        )

    current = fit_and_score(run_date, "churn_probability").select(
        "customer_id", "churn_probability"
    )
    holdout = fit_and_score(holdout_date, "holdout_probability").select(
        "customer_id", "holdout_probability", churned.alias("holdout_churned")
    )
    return current.join(holdout, "customer_id", "left")


def customer_value_prediction(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_RUN_DATE - timedelta(days=PREDICTION_HORIZON_DAYS),
    horizon: int = PREDICTION_HORIZON_DAYS,
) -> DataFrame:
    """Predict each customer's spend over the 90 days starting at `as_of`."""
    return predict_spend(
        customer_sales(Shop(spark, source_dir).orders()), as_of, horizon
    )


def predict_spend(
    sales: DataFrame, as_of: date, horizon: int = PREDICTION_HORIZON_DAYS
) -> DataFrame:
    """Return each customer's predicted spend, past spend and actual spend observed so far."""
    return predict_totals(
        _select_purchases(sales), "customer_id", as_of, horizon
    ).select(
        "customer_id",
        F.col("past_total").cast(MONEY_TYPE).alias("past_spend"),
        F.col("next_total").cast(MONEY_TYPE).alias("actual_spend"),
        F.col("predicted_total").alias("predicted_spend"),
    )


def _select_purchases(sales: DataFrame) -> DataFrame:
    return sales.select("customer_id", "order_day", F.col("net").alias("size"))
