"""Connected components by alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in
MapReduce and Beyond" (SoCC 2014). The number of iterations is logarithmic in path length, and
the number of edges never grows. A node's neighbours are aggregated to their minimum and joined
back rather than collected, so one giant component doesn't become a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.operators.joins import null_safe_join
from airstrata.sources.scratch import eager_checkpoint


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` must have columns ``a`` and ``b`` of the same orderable type.
    """
    directed_df = edges_df.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    components_df = eager_checkpoint(directed_df.distinct())
    while not _has_converged(components_df):
        components_df = eager_checkpoint(_small_star(_large_star(components_df)))
    return components_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = null_safe_join(edges_df, min_neighbours_df, ["root"], "left")
    return joined_df.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        null_safe_join(edges_df, _min_neighbours(edges_df), ["node"])
        .selectExpr("IF(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("smallest"))


def _has_converged(edges_df: DataFrame) -> bool:
    """Check that every non-root node has exactly one edge, pointing directly to a root."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, root, 0) AS (node, is_source)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("is_source").alias("sources"), F.count("*").alias("links")
    )
    return degrees_df.filter("sources > 0 AND links > 1").isEmpty()
