"""K-means customer clustering, as an alternative to rule-based segmentation."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.customers.segments import days_since
from tillhouse.facts import customer_sales, aggregate_customer_purchases
from tillhouse.settings import DEFAULT_RUN_DATE
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop

RFM_FEATURES = ("recency_days", "total_orders", "total_spent")
POINTS_PER_TASK, FEWEST_TASKS = 500_000, 8
SEEDS = range(5)

# Floating-point summation order varies between runs. Rounding makes the clusters reproducible.
ROUNDING_DIGITS = 9


def customer_clusters(
    spark: SparkSession,
    source_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    clusters: int = 5,
) -> DataFrame:
    """Cluster customers by recency, frequency and spend."""
    return cluster_customers(
        customer_sales(Shop(spark, source_dir).orders()), run_date, clusters
    )


def cluster_customers(sales: DataFrame, run_date: date, clusters: int = 5) -> DataFrame:
    """Return each customer's RFM features and `cluster_id`, numbered by ascending spend."""
    recency = days_since("last_order_date", run_date)
    totals = aggregate_customer_purchases(sales).withColumn("recency_days", recency)
    customers = checkpointed(totals.select("customer_id", *RFM_FEATURES))
    features = _standardise_log_features(customers)
    points = customers.groupBy(*features).count().toDF(*RFM_FEATURES, "customers")
    centroids = _fit_centroids(checkpointed(points), clusters)
    return customers.withColumn("cluster_id", _nearest_centroid(features, centroids))


def _standardise_log_features(customers: DataFrame) -> list[Column]:
    """Standardise the RFM features on a log scale, so a few outliers don't dominate the clusters."""
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_FEATURES]
    stats = customers.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    rounded_stats = (
        [round(value or 0.0, ROUNDING_DIGITS) for value in pair] for pair in stats
    )
    return [
        (col - mean) / (stddev or 1.0)
        for col, (mean, stddev) in zip(log_features, rounded_stats, strict=True)
    ]


def _fit_centroids(points: DataFrame, clusters: int) -> list[list[float]]:
    """Run k-means on distinct points, each weighted by its customer count."""
    num_points = points.count()
    if num_points <= clusters:
        centroids = [list(row) for row in points.select(*RFM_FEATURES).collect()]
        return sorted(centroids or [[0.0] * len(RFM_FEATURES)], key=_spend_sort_key)

    # MLlib samples initial centroids by position, so partitioning and row order must be deterministic.
    partitioned = points.repartition(
        max(num_points // POINTS_PER_TASK, FEWEST_TASKS), *RFM_FEATURES
    )
    assembler = VectorAssembler(inputCols=list(RFM_FEATURES), outputCol="features")
    vectors = assembler.transform(partitioned.sortWithinPartitions(*RFM_FEATURES))
    for seed in SEEDS:
        model = KMeans(
            k=clusters,
            weightCol="customers",
            seed=seed,
            initSteps=4,
            maxIter=200,
            tol=2e-3,
        ).fit(vectors)
        # K-means occasionally leaves a cluster empty; if so, retry with the next seed.
        if sum(size > 0 for size in model.summary.clusterSizes) == clusters:
            break
    return sorted(
        (c.round(ROUNDING_DIGITS).tolist() for c in model.clusterCenters()),
        key=_spend_sort_key,
    )


def _spend_sort_key(centre: list[float]) -> list[float]:
    return centre[::-1]


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    def squared_distance(centre: list[float]) -> Column:
        return sum(
            (feature - coord) ** 2
            for feature, coord in zip(features, centre, strict=True)
        )

    distances = F.array(*map(squared_distance, centroids))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
