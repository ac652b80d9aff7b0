"""Connected components of nodes linked by shared group membership."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, count, explode

from portillon.operators.joins import lookup
from portillon.sources.scratch import create_scratch_folder
from portillon.sources.sinks import overwrite


def connected_components(memberships_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node reachable through shared groups.

    ``memberships_df`` has a ``node`` column; its other columns form the group key. The root node of each component
    is omitted. The graph is flattened by alternating large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014), so a chain converges in a logarithmic number of
    iterations and the edge count never grows. No step collects a node's adjacency list. Iterations alternate
    between two checkpoint directories, so shared storage never holds more than two edge sets.
    """
    scratch_dir = create_scratch_folder(memberships_df.sparkSession)
    checkpoint_dirs = cycle((f"{scratch_dir}/even", f"{scratch_dir}/odd"))
    group_keys = [name for name in memberships_df.columns if name != "node"]
    members_df = memberships_df.dropna().distinct()
    min_nodes_df = members_df.groupBy(*group_keys).agg(F.min("node").alias("low"))
    edges_df = _checkpoint_edges(
        lookup(members_df, min_nodes_df, group_keys, how="inner").withColumnRenamed(
            "node", "high"
        ),
        next(checkpoint_dirs),
    )
    while not _is_star_forest(edges_df):
        edges_df = _checkpoint_edges(
            _small_star(_large_star(edges_df)), next(checkpoint_dirs)
        )
    return edges_df.select(col("high").alias("node"), col("low").alias("component"))


def _checkpoint_edges(edges_df: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Write the distinct ``high``-to-``low`` edges, without self-loops, to truncate lineage between iterations."""
    return overwrite(
        edges_df.select("high", "low").filter("high != low").distinct(), checkpoint_dir
    )


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbour, if it has one."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("high", "low")
    return lookup(edges_df, min_neighbours_df, ["low"]).select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    return lookup(
        edges_df, _find_min_neighbours(edges_df), ["high"], how="inner"
    ).select(explode(array("high", "low")).alias("high"), col("lowest").alias("low"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether the graph is a star forest: every node with an edge to a lower node has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        count("*").alias("degree"), bool_or("points_down").alias("points_down")
    )
    return nodes_df.filter("points_down AND degree > 1").isEmpty()
