"""Connected components of links between numbered nodes, as repeated grouped minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecon.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node reachable.

    Each round hangs the larger neighbours of a node on its smallest neighbour,
    then the smaller ones, until every component is a star around its smallest
    node. The number of rounds grows with the logarithm of the longest chain;
    no component is ever gathered in one place. Self-links and nulls are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.filter("a <> b").distinct(), "links")
    before = None
    while (state := _state(links)) != before:
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both, both.filter("b > a"), own=False)
        links = stored(_hang(large, large, own=True), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _hang(neighbours: DataFrame, moved: DataFrame, own: bool) -> DataFrame:
    """Links (larger, smaller) from each moved neighbour b of a, or a itself, to the least of a and its neighbours."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    hung = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if own:
        hung = hung.unionByName(least.select("a", F.col("least").alias("b")))
    return hung.filter("a <> b").distinct()


def _state(links: DataFrame):
    return links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(20,0)"))).first()
