"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.session import checkpointed


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b"), F.col("a")))


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest of them all."""
    pairs = _both_ways(links) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    met = pairs.join(least, pairs["a"] == least["node"])
    moved = met.where(F.col("b") > F.col("a")) if larger else met
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (moved if larger else moved.union(least.select("node", "least"))).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each node of ``links`` (``a``, ``b``) is connected to.

    Large-star and small-star steps take turns until the links no longer change;
    each turn is written to the checkpoint folder.  Returns ``node`` and
    ``component``; nodes without links don't appear.
    """
    links = checkpointed(links.where("a != b").select("a", "b"))
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = checkpointed(_star(_star(links, larger=True), larger=False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b"), F.col("b")).distinct()
    )


def join_with_hot_keys(rows: DataFrame, table: DataFrame, key: str, share: int = 1_000) -> DataFrame:
    """Left join of ``rows`` with ``table``, which tells in ``rows`` how many rows each key has there.

    Keys that hold more than one row in ``share`` are fewer than ``share``, so
    their part of ``table`` is broadcast; only the other rows are shuffled.
    """
    total = table.agg(F.sum("rows")).first()[0] or 0
    hot = F.broadcast(table.where(F.col("rows") * share > total))
    rest = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(rest.join(table.where(F.col("rows") * share <= total), key, "left"))
