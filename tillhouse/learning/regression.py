"""Regression models trained on the cluster with MLlib and scored as native column expressions."""

import json
from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# L2 regularisation strength, expressed as an equivalent number of training examples.
PRIOR_EXAMPLES = 1.0

# Partial sums are merged in a non-deterministic order, which affects a coefficient's last digits.
# Coefficients are rounded so that the same input gives the same scores.
COEFFICIENT_DIGITS = 6

# Keeps predictions finite for features far outside the training range.
MAX_LOG_COUNT = 40.0

NUM_HASH_FEATURES = 2**16


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return a column with the probability that `label` is true."""
    log_odds = _fit_linear_predictor(train_df, features, label, "binomial")
    return 1 / (1 + F.exp(-log_odds))


def fit_hashed_logistic_regression(
    train_df: DataFrame,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
    label_column: str,
) -> Callable[[DataFrame], DataFrame]:
    """Fit a logistic regression and return a function that adds the probability as `chance`.

    Categorical values are hashed into a fixed number of features, so any cardinality is supported.
    Regularisation shrinks the weights of rare values, and null and unseen values have no weight.
    """
    count, positives = train_df.agg(F.count("*"), F.count_if(label_column)).first()
    if positives in (0, count):
        return lambda df: df.withColumn(
            "chance", F.lit((positives + 0.5) / (count + 1))
        )

    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES,
        inputCols=[*numeric_columns, *categorical_columns],
        outputCol="features",
    )
    model = LogisticRegression(
        regParam=PRIOR_EXAMPLES / count, standardization=False
    ).fit(
        hasher.transform(
            train_df.withColumn("label", F.col(label_column).cast("double"))
        )
    )
    coefficients = model.coefficients.toArray().round(COEFFICIENT_DIGITS).tolist()
    weights = F.from_json(F.lit(json.dumps(coefficients)), "array<double>")
    sparse = F.unwrap_udt(F.col("features"))
    terms = F.zip_with(
        sparse["indices"], sparse["values"], lambda index, value: weights[index] * value
    )
    log_odds = F.aggregate(
        terms, F.lit(round(model.intercept, COEFFICIENT_DIGITS)), lambda acc, x: acc + x
    )
    return lambda df: hasher.transform(df).withColumn(
        "chance", 1 / (1 + F.exp(-log_odds))
    )


def fit_poisson_regression(
    train_df: DataFrame, features: Sequence[Column], count: Column, exposure: Column
) -> Column:
    """Fit a Poisson regression and return the expected `count` for a positive `exposure`.

    Large counts are overdispersed. At full weight, a single reseller or best seller would dominate
    the fit, so sample weights saturate as exposure grows.
    """
    weight = exposure / (1 + exposure / 10)
    log_rate = _fit_linear_predictor(
        train_df, features, count / exposure, "poisson", weight
    )
    return exposure * F.exp(F.least(log_rate, F.lit(MAX_LOG_COUNT)))


def _fit_linear_predictor(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: str,
    weight: Column | float = 1.0,
) -> Column:
    """Fit a generalised linear model and return its linear predictor as a column expression.

    `train_df` is scanned once per iteration, so checkpoint it if it is expensive to compute.
    """
    feature_columns = {
        f"feature_{index}": feature.cast("double")
        for index, feature in enumerate(features)
    }
    dataset = train_df.withColumns(
        feature_columns | {"label": label.cast("double"), "weight": F.lit(weight)}
    )
    stats = dataset.agg(
        F.count("*").alias("examples"),
        F.zeroifnull(F.sum("label")).alias("label_sum"),
        *(
            (F.min(name) < F.max(name)).alias(name)
            for name in [*feature_columns, "label"]
        ),
    ).first()

    varying_features = [name for name in feature_columns if stats[name]]
    if not (varying_features and stats.label):
        # If the label or all features are constant, predict the mean, smoothed away from 0 and 1.
        mean = (stats.label_sum + 0.5) / (stats.examples + 1)
        return F.log(F.lit(mean / (1 - mean) if family == "binomial" else mean))

    model = GeneralizedLinearRegression(
        family=family,
        weightCol="weight",
        regParam=PRIOR_EXAMPLES / stats.examples,
        tol=1e-4,
    ).fit(
        VectorAssembler(inputCols=varying_features, outputCol="features").transform(
            dataset
        )
    )
    terms = zip(
        varying_features,
        model.coefficients.toArray().round(COEFFICIENT_DIGITS).tolist(),
        strict=True,
    )
    intercept = F.lit(round(model.intercept, COEFFICIENT_DIGITS))
    return sum(
        (feature_columns[name] * coefficient for name, coefficient in terms), intercept
    )
