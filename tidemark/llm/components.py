"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import written


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    With ``larger_only`` just the neighbours above the node move; otherwise
    the node and its neighbours below it move.  Both keep every component
    connected, and a node with many neighbours costs one row per neighbour.
    """
    both = links.select("a", "b") if not larger_only else links.select("a", "b").union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = both.join(smallest, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component): every linked node with the smallest node it can reach.

    ``links`` has two columns of the same type; order, repeats, self-links
    and nulls do not matter.  Nodes without a link to another node are
    absent.  Alternates two star contractions until nothing moves, which
    takes a number of rounds that grows with the logarithm of the longest
    chain; each round is a table in the shared folder.
    """
    a, b = links.columns[:2]
    state = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("a != b").distinct()
    state = written(state, "links")
    before = None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(state.select("b", "b").distinct())
        before = mark
        state = written(_towards_smallest(_towards_smallest(state, True), False), "links")
