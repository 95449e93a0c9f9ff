"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path
of n nodes takes about log n iterations, the number of edges never grows, and a node's neighbours
are only aggregated, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import create_scratch_folder, materialize_to_parquet


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component`, identified by its smallest node id.

    `links` is an edge list with two columns of node ids. Direction and duplicates are ignored.
    """
    folder = create_scratch_folder(links.sparkSession, "components").discard_at_exit()
    node_cols = links.columns
    links = links.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    links = materialize_to_parquet(
        links.filter(F.col("high") != F.col("low")).distinct(), folder
    )
    while not _is_star_forest(links):
        links = materialize_to_parquet(_small_star(_large_star(links)), folder)
    roots = links.select("low", "low").distinct()
    return links.union(roots).toDF("node", "component")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("high", "low")
    joined = lookup_join(links, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    is_smallest = F.col("low") == F.col("smallest")
    return (
        lookup_join(links, _min_neighbours(links), ["high"])
        .select(
            F.when(is_smallest, F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("smallest").alias("low"),
        )
        .distinct()
    )


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()
