"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixgrid.llm.storage import stored


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Every neighbour of a node linked to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = both.join(smallest, "a")
    return (joined.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                                            F.struct("a", F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a > b").distinct())


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)`` for every node with an edge to another one; root is the smallest node reachable.

    Nodes are integers. Each round links every node's neighbourhood to its smallest member, which
    at least halves the length of chains; rounds end when every component is a star. Self-loops,
    repeated edges and rows with a null end do nothing; without edges the result is empty.
    """
    links = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("a > b").distinct())
    while True:
        # All components are stars when no node has two smaller neighbours and no root has a smaller one.
        counts = links.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        roots = links.select(F.col("b").alias("a")).distinct()
        if not (counts.where("n > 1").select("a").unionByName(counts.join(roots, "a", "left_semi").select("a"))
                .limit(1).count()):
            break
        links = stored(_toward_smallest(links))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
