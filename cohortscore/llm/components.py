"""Connected components of an edge list, using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscore.llm.corpus import stored
from cohortscore.operators.joins import join_lookup


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``component_id``, the smallest reachable id. Component roots are omitted.

    ``pairs_df`` must have two non-null id columns. The iteration count is logarithmic in component size.
    Adjacency lists are never collected, so nodes of any degree are supported.
    """
    src, dst = (F.col(name) for name in pairs_df.columns)
    edges_df = pairs_df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    while True:
        edges_df = stored(
            edges_df.filter(F.col("high") != F.col("low")).distinct(), "links"
        )
        if _is_star_forest(edges_df):
            return edges_df.select(
                F.col("high").alias("doc_id"), F.col("low").alias("component_id")
            )
        edges_df = _small_star(_large_star(edges_df))


def _get_min_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_lookup(
        edges_df, _get_min_neighbours(edges_df, "low"), ["low"], "left"
    )
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join_lookup(edges_df, _get_min_neighbours(edges_df, "high"), ["high"])
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(new_high.alias("high"), F.col("lowest").alias("low"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees_df.filter("is_high = 1 and links > 1").count() == 0
