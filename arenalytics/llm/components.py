"""Connected components of a link table, with Spark joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import ensure_checkpoint_dir


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every linked node.

    Each pass re-hangs all neighbours of a node under the smallest of them, first the larger
    neighbours, then the smaller ones, until only stars are left. The number of passes grows
    with the logarithm of the longest chain. Links with a null end are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
             .where(f"{left} is not null and {right} is not null and a > b").distinct().checkpoint())
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = _hang(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        down = _hang(hung.distinct())
        edges = (down.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(down.select("a", F.col("least").alias("b"))).distinct().checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))


def _hang(pairs: DataFrame) -> DataFrame:
    """Each pair (a, b) with ``least``, the smallest b of its a."""
    return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("least")), "a")
