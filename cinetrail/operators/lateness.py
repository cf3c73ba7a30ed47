"""Rating events that arrived after newer events.

Arrival order is file order: the file, then the row's index inside it. A row
is late when some earlier-arriving row has a later timestamp; its lateness is
the newest earlier timestamp minus its own. Rows are cut into fixed blocks of
arrival order; the running maximum is taken inside each block and combined
with the maxima of earlier blocks, so no task scans the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per arrival block; the per-block summary has one row per block.
ARRIVAL_BLOCK = 1 << 22


def late_ratings(ratings: DataFrame, block: int = ARRIVAL_BLOCK) -> DataFrame:
    """Late rows: ``arrival, userId, movieId, rating, timestamp, newest_before, late_seconds``.

    ``ratings`` must be read straight from its files (the file-metadata
    columns give the arrival order); ``arrival`` numbers rows 1..n.
    """
    scan = ratings.select("userId", "movieId", "rating", "timestamp",
                          F.col("_metadata.file_path").alias("_file"),
                          F.col("_metadata.row_index").alias("_row"))
    scan = scan.withColumn("_block", F.floor(F.col("_row") / block))
    blocks = scan.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.max("timestamp").alias("_max"))
    earlier = (Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1))
    # One row per block of arrival order, so this ordered pass stays small.
    offsets = blocks.select("_file", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
                            F.max("_max").over(earlier).alias("_max_before"))
    within = Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest(F.max("timestamp").over(within), F.col("_max_before"))
    in_block = F.col("_row") - F.col("_block") * block
    return (scan.join(F.broadcast(offsets), ["_file", "_block"])
            .select((F.col("_offset") + in_block + 1).cast("long").alias("arrival"),
                    "userId", "movieId", "rating", "timestamp", newest.alias("newest_before"))
            .filter(F.col("timestamp") < F.col("newest_before"))
            .withColumn("late_seconds", F.col("newest_before") - F.col("timestamp")))
