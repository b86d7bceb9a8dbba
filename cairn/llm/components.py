"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.tables import new_location, write_and_reload


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, root)`` for every linked node but the roots; a root is its component's smallest node.

    Links move towards smaller nodes in two alternating steps until nothing changes:
    every node first hands its smallest neighbour to its larger neighbours, then to its
    smaller ones. The number of rounds grows with the logarithm of the longest chain. Each round is a
    minimum per node and a join, and is stored, so a lost executor repeats one round only."""
    spark = links.sparkSession
    edges = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).where("u > v").distinct()
    edges, seen = write_and_reload(edges, new_location(spark, "links")), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        edges = write_and_reload(edges, new_location(spark, "links"))
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.withColumnRenamed("m", "v")).distinct())
        edges = write_and_reload(edges, new_location(spark, "links"))
