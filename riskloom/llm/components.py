"""Connected components of a link table, without collecting it or any group of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from riskloom.llm.tables import Tables


def components(links: DataFrame, a: str, b: str, tables: Tables) -> DataFrame:
    """(node, root): the smallest node that links lead to, for every node of a link.

    Each round points all neighbours of a node at the smallest of them, first
    from larger nodes, then from smaller ones, until every component is a
    star around its smallest node. Rounds grow with the logarithm of the
    longest path. Every round is written and read back, so that lost
    executors cost no earlier round. Links may repeat, point either way, or
    join a node to itself.
    """

    def store(edges: DataFrame) -> tuple[DataFrame, tuple]:
        kept = tables.write(edges.where("u > v").distinct())
        return kept, kept.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    edges, state = store(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")))
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        wide = tables.write(large.where("u > v").distinct())
        least = wide.groupBy("u").agg(F.min("v").alias("m"))
        small = wide.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges, now = store(small.unionByName(least.select("u", F.col("m").alias("v"))))
        if now == state:
            roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
        state = now
