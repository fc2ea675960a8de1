"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shopflow.llm.staging import stage


def _summary(links: DataFrame) -> Row:
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component), one row per node of ``links`` (a, b); component is the
    smallest node reachable. Rows with a null end or equal ends link nothing.

    Alternates two rewrites until nothing changes: a node's larger neighbours, then its
    smaller ones, are linked to its smallest neighbour instead. Nodes meet their smallest
    neighbour in a join with an aggregate that is combined before the shuffle, so no node's
    neighbours are ever gathered in one place. The number of rounds grows with the
    logarithm of the longest path.
    """
    a, b, least = F.col("a"), F.col("b"), F.col("least")
    links = stage(links.where(a != b)
                  .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
                  "links")
    before, after = None, _summary(links)
    while after != before:
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        smallest = both.groupBy("a").agg(F.min(F.least(a, b)).alias("least"))
        larger = (both.where(b > a).join(smallest, "a")
                  .select(b.alias("a"), least.alias("b")).distinct())
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        links = stage(larger.join(smallest, "a")
                      .select(F.when(b == least, a).otherwise(b).alias("a"), least.alias("b"))
                      .distinct(), "links")
        before, after = after, _summary(links)
    return (links.select(a.alias("node"), b.alias("component"))
            .unionByName(links.select(b.alias("node"), b.alias("component")).distinct()))
