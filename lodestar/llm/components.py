"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved


def _star(links: DataFrame, small: bool) -> DataFrame:
    """One step: tie each node's neighbours (larger ones, or smaller ones) to its minimum.

    The minimum is a partial aggregate and the join can be split, so a node with very many
    links does not load one task.
    """
    if small:
        sides = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    else:
        sides = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    lowest = sides.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    tied = sides.join(lowest, "node")
    if small:
        out = tied.select(F.col("other").alias("a"), F.col("root").alias("b")).unionByName(
            lowest.select(F.col("node").alias("a"), F.col("root").alias("b")))
    else:
        out = tied.where(F.col("other") > F.col("node")).select(
            F.col("other").alias("a"), F.col("root").alias("b"))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; ``root`` is the smallest node it can reach.

    ``links`` has two bigint columns ``a`` and ``b`` in any direction; repeats and links of
    a node to itself do no harm. Each round is written to the shared work folder. Rounds
    end when every node hangs directly on a root, after about log2 of the longest path.
    """
    links = saved(links.where(F.col("a") != F.col("b")).select("a", "b").distinct())
    while True:
        links = saved(_star(_star(links, small=False), small=True))
        parents = links.select(F.col("b").alias("a")).distinct()
        several = links.groupBy("a").count().where("count > 1")
        if links.join(parents, "a", "left_semi").isEmpty() and several.isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
