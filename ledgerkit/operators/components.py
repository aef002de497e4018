"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.sources.warehouse import ensure_checkpoint_dir


def _pull_to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Move each node's links to the smallest node among it and its neighbours.

    With ``larger_only`` only the links to larger neighbours move; otherwise those to smaller
    neighbours do, and the node itself is linked too. The minimum combines before its shuffle,
    and the join can split a node with very many links.
    """
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    side = both if larger_only else both.where("b < a")
    smallest = side.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    if larger_only:
        moved = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = side.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            smallest.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Component of every linked node: node, component (the smallest node in it).

    Links are pulled towards the smallest node, to larger and to smaller neighbours in turn,
    until every node links straight to its component. The rounds grow with the logarithm of
    the graph's size, also on long chains; each is written out, so lost executors cost little.
    Links to null or to the node itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()).where("a > b").distinct().checkpoint()
    state = None
    while True:
        links = _pull_to_smallest(_pull_to_smallest(links, True), False).checkpoint()
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
