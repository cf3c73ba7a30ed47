"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetrail.session import stage_table


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has columns ``u, v``; rows with a null end or equal ends add
    nothing. Alternating large-star and small-star rounds reach the answer in a
    logarithmic number of rounds, without passing a component through one task
    as a list. Raises ``RuntimeError`` if ``max_rounds`` rounds do not settle it.
    Returns ``node, component``.
    """
    current = stage_table(_undirected(links), "component-links")
    before = _fingerprint(current)
    for _ in range(max_rounds):
        if not before[0]:
            break
        current = stage_table(_small_star(_large_star(current)), "component-links")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    roots = current.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    return roots.select("node", F.least("node", "component").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and order-free hash sum; both stay the same once no link changes."""
    hashed = F.xxhash64("u", "v").cast("decimal(20,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def _undirected(links: DataFrame) -> DataFrame:
    ends = F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))))
    return links.filter(F.col("u") != F.col("v")).select(ends.alias("e")).select("e.u", "e.v").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbor of a node to the smallest node around it."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (links.filter(F.col("v") > F.col("u")).join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbors to the smallest of them."""
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u != v").distinct()
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    spokes = down.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    return _undirected(spokes)
