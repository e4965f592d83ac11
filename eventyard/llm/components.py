"""Tables written between steps, and connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new folder and read them back: later steps start there, also after a lost executor."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def components(links: DataFrame, folder: str) -> DataFrame:
    """Component of every node of ``links`` (columns a, b): rows of id and component, its smallest id.

    Each round hangs the larger neighbours of a node on its smallest neighbour, then its smaller ones.
    The graph turns into stars, in a number of rounds that grows with the logarithm of its size.
    ``folder`` is a new folder that all executors share. Null ends and links to itself are ignored.
    """

    def smallest(edges: DataFrame) -> DataFrame:
        """Edges (a, b) with the smallest b of each a, or a itself."""
        least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        return edges.join(least, "a")

    def checksum(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0")
    before, now, turn = None, checksum(edges), 0
    while now != before and now[0]:
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        found = smallest(edges.select("a", "b"))
        edges = found.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        edges = stored(edges, f"{folder}/{turn}")
        before, now = now, checksum(edges)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
