"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.store import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to their smallest one: larger neighbours, or the others and the node."""
    if large:
        sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    if large:
        found = sides.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = sides.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        found = found.unionByName(least.select("a", F.col("least").alias("b")))
    return found.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node, named by its smallest node.

    ``links`` has columns ``a`` and ``b`` of a type with an order.  Returns ``node`` and ``component`` for every
    node that is linked with another one.  Alternates large and small stars until nothing changes, with the links
    kept in shared storage between the rounds.  Each star is found by a minimum per node, so a node with very many
    links is reduced before the shuffle.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "components")
    state = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    before = None
    while before != (now := links.select(state.alias("state")).first().state):
        before = now
        links = stored(_star(_star(links, large=True), large=False), "components")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
