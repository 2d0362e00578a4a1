"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step computes a per-node minimum, partially aggregated before the shuffle, and joins it back with
high-degree nodes salted. The edge count never grows, and the number of iterations is roughly
logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnery.operators.joins import lookup
from limnery.runtime.store import drop_staged, stage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for each id connected to a smaller id, given a two-column edge list.

    ``root`` is the smallest id in the component. Self-loops and edges with a null endpoint are ignored.
    """
    endpoints = edges_df.toDF("one", "other").filter(F.col("one") != F.col("other"))
    edges = stage(
        endpoints.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
        ).distinct()
    )
    while not _has_converged(edges):
        large_star_edges = stage(_large_star(edges))
        drop_staged(edges)
        edges = stage(_small_star(large_star_edges))
        drop_staged(large_star_edges)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller still."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return lookup(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup(edges, min_neighbours, ["node"])
        .select(new_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("is_leaf") == 1) & (F.col("edges") > 1)).isEmpty()
