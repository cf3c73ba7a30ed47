"""Join helpers: broadcast only a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup side may hold to be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts rows in place; for a stored table that reads no columns.
    """
    return df.count() <= max_rows


def replicated_join(big: DataFrame, small: DataFrame, on: list[str], salt_from: str,
                    salts: int, how: str = "inner") -> DataFrame:
    """Join on keys with few distinct values by spreading each key over salts.

    ``big`` rows get a salt derived from ``salt_from``; ``small`` rows are
    copied once per salt. Each key's work then splits across ``salts`` tasks.
    """
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_from)), F.lit(salts)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"),
                                                                 F.lit(salts - 1).cast("long"))))
    return salted_big.join(salted_small, on + ["_salt"], how).drop("_salt")


# Rows that one key of a balanced join may produce in one task.
DEFAULT_TASK_ROWS = 10_000_000


def balanced_join(left: DataFrame, right: DataFrame, on: str | list[str], spread_by: list[str],
                  task_rows: int = DEFAULT_TASK_ROWS) -> DataFrame:
    """Inner join that spreads each key over as many tasks as the rows it produces need.

    A key with m rows on the left and n on the right produces m x n rows. Its left rows
    are dealt out by ``spread_by`` and its right rows copied to every share; all
    other keys join as usual. Both sides are read twice, so they should be stored.
    """
    on = [on] if isinstance(on, str) else on
    counts = (left.groupBy(*on).agg(F.count(F.lit(1)).alias("_left"))
              .join(right.groupBy(*on).agg(F.count(F.lit(1)).alias("_right")), on))
    shares = F.ceil(F.col("_left").cast("double") * F.col("_right") / task_rows)
    heavy = counts.select(*on, shares.alias("_shares")).filter(F.col("_shares") > 1)
    if heavy.isEmpty():
        return left.join(right, on)
    n = F.coalesce(F.col("_shares"), F.lit(1))
    dealt = left.join(heavy, on, "left").withColumn("_share", F.pmod(F.xxhash64(*spread_by), n)).drop("_shares")
    copied = (right.join(heavy, on, "left").withColumn("_share", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)))
              .drop("_shares"))
    return dealt.join(copied, [*on, "_share"]).drop("_share")


def joined_rows(left: DataFrame, right: DataFrame, on: str) -> int:
    """How many rows the two tables make when joined by ``on``, from the counts of each key."""
    counts = (left.groupBy(on).agg(F.count(F.lit(1)).alias("_left"))
              .join(right.groupBy(on).agg(F.count(F.lit(1)).alias("_right")), on))
    return counts.agg(F.sum(F.col("_left") * F.col("_right"))).first()[0] or 0
