"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxfit.llm.frames import settle


def _stars(edges: DataFrame) -> bool:
    """Whether every id of ``edges`` (a, b) has either one edge, which leads to ``b``, or only edges that lead to it."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("up")),
                                          F.struct(F.col("b").alias("id"), F.lit(0).alias("up")))).alias("e")).select("e.*")
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.count(F.lit(1)).alias("n")).where("up > 0 and n > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id that its links lead to.

    Kiveris et al., "Connected components in MapReduce and beyond" (2014): in turn, every node
    links its larger neighbours, then its smaller ones, to the smallest of all, until each
    component is a star. The table of links never grows. Ids without a link are not returned.
    """
    edges = settle(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _stars(edges):
        both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
        least = settle(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")))
        large = settle(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = settle(large.groupBy("a").agg(F.min("b").alias("m")))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = settle(small.select("e.*").where("a != b").distinct())
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
