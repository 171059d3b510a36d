"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from behaviorhour.llm.staging import staged


def _nearest(edges: DataFrame) -> DataFrame:
    """The smallest ``b`` of each ``a``."""
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node below the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _nearest(both).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours below the smallest of them."""
    joined = edges.join(_nearest(edges), "a")
    return (
        joined.select(F.inline(F.array(
            F.struct("a", F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
        )))
        .where("a > b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it can reach.

    ``edges`` has the integer columns ``a`` and ``b``; self loops, repeated
    edges and edges with a null end are ignored. Returns ``node`` and
    ``component`` for each node that is not itself the smallest of its
    component; a node that is missing from the result is its own component.

    Large and small stars alternate until nothing changes, which takes a
    number of steps logarithmic in the graph's size, however long its paths.
    Each step is written to the shared checkpoint folder.
    """
    current = staged(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b AND a IS NOT NULL AND b IS NOT NULL")
        .distinct(),
        "edges",
    )
    state = None
    while True:
        mark = current.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.sum(F.col("b").cast("decimal(38,0)"))
        ).first()
        if mark == state or mark[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = mark
        current = staged(_small_star(_large_star(current).distinct()).distinct(), "edges")
