"""A store of the nine tables that takes one delivery after another.

Each delivery gives the store's next version, published when all of it is there:

* ``tables/<table>``: the rows that pass the load checks, typed;
* ``quarantine/<table>``: the others with every failed check;
* ``verdicts/<table>``: both as delivered, from which the next delivery is judged;
* ``log``: the counts of every delivery so far.

Checks always span all deliveries. A quarantined row is released once its parent
arrives, and a stored row is withdrawn when it loses its parent or a delivered row
takes its key. Tables and quarantine are those of one quarantine load of all
rows, down to the surrogate ids. As a late rating shifts the ids behind it, each
delivery writes the tables anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetrail.plans.load import REASONS, checked_table, write_judged
from cinetrail.schemas import RAW_SCHEMAS, TABLE_ORDER
from cinetrail.sources.snapshot import current_version, new_release

# Tables whose delivered rows replace all earlier rows of the same key; in the others rows are added.
REPLACED_BY = {"movies": "movie_id"}

LOG_SCHEMA = "delivery string, table_name string, n_before bigint, n_released bigint, n_after bigint"


def apply_delivery(spark: SparkSession, delivery: dict[str, DataFrame], store: str, delivery_id: str) -> DataFrame:
    """Add a delivery of raw tables to ``store``: ``table_name, n_before, n_released, n_after``.

    ``n_before`` and ``n_after`` count the typed rows, ``n_released`` those that were in
    quarantine before. The first delivery founds the store; tables may be
    missing in any delivery. A ``delivery_id`` that the store has already taken
    changes nothing and returns the counts of that time. After a failure readers keep the
    earlier version, and a rerun applies the delivery whole.
    """
    current = current_version(spark, store)
    log = spark.createDataFrame([], LOG_SCHEMA) if current is None else spark.read.parquet(f"{current}/log")
    if log.filter(F.col("delivery") == delivery_id).isEmpty():
        with new_release(spark, store) as target:
            kept, counts = {}, []
            for name in TABLE_ORDER:
                stored = None if current is None else spark.read.parquet(f"{current}/verdicts/{name}")
                rows = _all_rows(spark, name, stored, delivery.get(name))
                checked_table(name, rows, kept, by_stage=True).write.parquet(f"{target}/verdicts/{name}")
                judged = spark.read.parquet(f"{target}/verdicts/{name}")
                kept[name] = write_judged(name, judged, RAW_SCHEMAS[name].fieldNames(), target)
                good = F.size(REASONS) == 0
                after, released = judged.agg(F.count_if(good), F.count_if(good & F.col("_held"))).first()
                before = 0 if stored is None else stored.filter(good).count()
                counts.append((delivery_id, name, before, released, after))
            # One row for each table and delivery.
            log.unionByName(spark.createDataFrame(counts, LOG_SCHEMA)).coalesce(1).write.parquet(f"{target}/log")
        log = spark.read.parquet(f"{target}/log")
    return log.filter(F.col("delivery") == delivery_id).drop("delivery")


def _all_rows(spark: SparkSession, name: str, stored: DataFrame | None, new: DataFrame | None) -> DataFrame:
    """Stored and delivered rows, with ``_held`` for those that are in quarantine so far.

    Repeats count once, except in ratings.
    """
    columns = RAW_SCHEMAS[name].fieldNames()
    new = spark.createDataFrame([], RAW_SCHEMAS[name]) if new is None else new.select(*columns)
    delivered = new.withColumn("_held", F.lit(False)).withColumn("_replaced", F.lit(False))
    if stored is None:
        rows = delivered
    else:
        earlier = stored.select(*columns, (F.size(REASONS) > 0).alias("_held"))
        if name in REPLACED_BY:
            key = REPLACED_BY[name]
            taken = new.select(key).distinct().withColumn("_taken", F.lit(True))
            earlier = earlier.join(taken, key, "left").withColumn("_replaced", F.col("_taken").isNotNull()).drop("_taken")
        else:
            earlier = earlier.withColumn("_replaced", F.lit(False))
        rows = earlier.unionByName(delivered)
    if name == "ratings":
        return rows.drop("_replaced")
    # A replaced row that is delivered again as it was stays the same row.
    return (rows.groupBy(*columns).agg(F.max("_held").alias("_held"), F.min("_replaced").alias("_replaced"))
            .filter(~F.col("_replaced")).drop("_replaced"))
