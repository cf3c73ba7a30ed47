"""Per-user rating histories, positioned without one task holding a very long one.

A history is one user's rating rows, repeats kept, ordered by time, then movie
id, then rating (ascending, nulls last). Rows with a null user form one null
user. The sequential model needs, for every row, its position ``rn`` in the
history and the row that follows it.

Most users have few rows: theirs are shuffled once by user and numbered there. A few
users, such as the null user or a bulk load, can hold a large share of all
rows, which would all meet in one task. Their work is split in three steps:

1. Identical rows are collapsed to one key row with a multiplicity ``mult``;
   partial aggregation does this before the shuffle, so copies never pile up.
2. Key rows are positioned within (user, time chunk) partitions. A chunk is a
   fixed span of days, so it preserves history order and a user's rows spread
   over as many tasks as the user has active chunks.
3. One small row per chunk (row count, first row) is ordered per user to give
   chunk offsets, user totals and the row that follows each chunk. A user has
   at most one chunk per span of days, so this table stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType, TimestampType

from cinetrail.functions.columns import epoch_to_utc

_UN, _UK = "_user_null", "_user_key"
USER_KEYS = [_UN, _UK]
SECONDS_PER_DAY = 86400

# Rows larger than this many copies are expanded in blocks spread across tasks.
EXPAND_BLOCK = 1 << 16

# Users with more rows than this are positioned in chunks of days.
USER_WINDOW_ROWS = 1 << 20


def rating_events(ratings: DataFrame) -> DataFrame:
    """Normalize raw or typed ratings to ``user_id, movie_id, rating, ts``.

    Raw ratings carry ``userId, movieId, rating, timestamp`` (epoch seconds);
    typed ratings carry ``user_id, movie_id, rating, rated_at``.
    """
    cols = set(ratings.columns)
    if "userId" in cols:
        return ratings.select(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"),
                              F.col("rating"), F.col("timestamp").alias("ts"))
    if "rated_at" in cols:
        return ratings.select("user_id", "movie_id", "rating", F.col("rated_at").alias("ts"))
    return ratings.select("user_id", "movie_id", "rating", "ts")


def as_utc_timestamp(events: DataFrame, column: str = "ts") -> Column:
    """A column holding event times as a zoneless timestamp.

    ``events.ts`` tells the stored kind; epoch seconds are converted.
    """
    kind = events.schema["ts"].dataType
    if isinstance(kind, TimestampNTZType):
        return F.col(column)
    if isinstance(kind, TimestampType):
        return F.col(column).cast("timestamp_ntz")
    return epoch_to_utc(F.col(column))


def _chunk_of(events: DataFrame, chunk_days: int) -> Column:
    kind = events.schema["ts"].dataType
    if isinstance(kind, LongType) or kind.typeName() in ("integer", "long"):
        return F.floor(F.col("ts") / F.lit(SECONDS_PER_DAY * chunk_days))
    if isinstance(kind, TimestampType):
        return F.floor(F.unix_seconds(F.col("ts")) / F.lit(SECONDS_PER_DAY * chunk_days))
    return F.floor(F.unix_date(F.to_date(F.col("ts"))) / F.lit(chunk_days))


def history_order() -> list[Column]:
    return [F.col("ts").asc(), F.col("movie_id").asc_nulls_last(), F.col("rating").asc_nulls_last()]


def user_from_keys() -> Column:
    return F.when(~F.col(_UN), F.col(_UK)).alias("user_id")


def positioned_keys(events: DataFrame, chunk_days: int = 1, with_null_user: bool = True,
                    window_rows: int = USER_WINDOW_ROWS) -> DataFrame:
    """One row per distinct history row with its place in the history.

    Callers that leave out the null user say so here instead of filtering the result.
    Rows without a time have no place and are left out. Users with over
    ``window_rows`` rows are positioned in chunks of ``chunk_days`` days; neither value changes
    the result.

    Columns: ``_user_null, _user_key, ts, movie_id, rating, mult,
    rn_first`` (position of the first copy, from 1), ``user_rows`` (history
    length), ``next_movie, next_ts`` (the row after the last copy) and
    ``has_next``.
    """
    if not with_null_user:
        events = events.filter(F.col("user_id").isNotNull())
    rows = (events.filter(F.col("ts").isNotNull())
            .select(F.col("user_id").isNull().alias(_UN), F.coalesce(F.col("user_id"), F.lit(0)).alias(_UK),
                    "ts", "movie_id", "rating"))
    # Each has over window_rows rows, so they are few.
    long = rows.groupBy(*USER_KEYS).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > window_rows).drop("n")
    found = long.collect()
    if not found:
        return _positions_by_user(rows)
    long = F.broadcast(rows.sparkSession.createDataFrame(found, long.schema))
    return (_positions_by_user(rows.join(long, USER_KEYS, "left_anti"))
            .unionByName(_positions_by_chunk(rows.join(long, USER_KEYS, "left_semi"), chunk_days)))


def _positions_by_user(rows: DataFrame) -> DataFrame:
    """Positions of users whose rows fit one task; one shuffle serves copies, order and totals."""
    keyed = (rows.repartition(*USER_KEYS).groupBy(*USER_KEYS, "ts", "movie_id", "rating")
             .agg(F.count(F.lit(1)).alias("mult")))
    history = Window.partitionBy(*USER_KEYS).orderBy(*history_order())
    before = F.sum("mult").over(history.rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("mult").over(history.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return keyed.select(*USER_KEYS, "ts", "movie_id", "rating", "mult",
                        (F.coalesce(before, F.lit(0)) + 1).alias("rn_first"), total.alias("user_rows"),
                        F.lead("movie_id").over(history).alias("next_movie"), F.lead("ts").over(history).alias("next_ts")
                        ).withColumn("has_next", F.col("next_ts").isNotNull())


def _positions_by_chunk(rows: DataFrame, chunk_days: int) -> DataFrame:
    """Positions of users with very many rows, spread over tasks by chunks of days."""
    keyed = (rows.withColumn("chunk", _chunk_of(rows, chunk_days))
             .groupBy(_UN, _UK, "chunk", "ts", "movie_id", "rating")
             .agg(F.count(F.lit(1)).alias("mult")))

    in_chunk = Window.partitionBy(_UN, _UK, "chunk").orderBy(*history_order())
    local = (keyed
             .withColumn("before", F.coalesce(
                 F.sum("mult").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("next_movie_in_chunk", F.lead("movie_id").over(in_chunk))
             .withColumn("next_ts_in_chunk", F.lead("ts").over(in_chunk)))

    chunk_order = Window.partitionBy(_UN, _UK).orderBy("chunk")
    chunks = (local
              .groupBy(_UN, _UK, "chunk")
              .agg(F.sum("mult").alias("chunk_rows"),
                   F.max(F.when(F.col("before") == 0, F.struct(F.col("movie_id"), F.col("ts")))).alias("first"))
              .withColumn("chunk_offset", F.coalesce(
                  F.sum("chunk_rows").over(chunk_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("user_rows", F.sum("chunk_rows").over(Window.partitionBy(_UN, _UK)))
              .withColumn("next_first", F.lead("first").over(chunk_order))
              .select(_UN, _UK, "chunk", "chunk_offset", "user_rows", "next_first"))

    in_chunk_next = F.col("next_ts_in_chunk").isNotNull()
    return (local.join(chunks, [_UN, _UK, "chunk"])
            .select(_UN, _UK, "ts", "movie_id", "rating", "mult",
                    (F.col("chunk_offset") + F.col("before") + 1).alias("rn_first"),
                    "user_rows",
                    F.when(in_chunk_next, F.col("next_movie_in_chunk"))
                     .otherwise(F.col("next_first.movie_id")).alias("next_movie"),
                    F.coalesce(F.col("next_ts_in_chunk"), F.col("next_first.ts")).alias("next_ts"))
            .withColumn("has_next", F.col("next_ts").isNotNull()))


def expand_positions(df: DataFrame, start: str, count: str, position: str,
                     key_cols: list[str], block: int = EXPAND_BLOCK) -> DataFrame:
    """Emit one row per position ``start .. start + count - 1`` of each row.

    Rows with more than ``block`` positions are first cut into blocks that are
    redistributed by ``key_cols`` and block number, so expanding one huge
    group of copies is shared by many tasks.
    """
    s, n = F.col(start), F.col(count)
    small = df.filter(n <= block).withColumn(position, F.explode(F.sequence(s, s + n - 1)))
    blocks = (df.filter(n > block)
              .withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / block))))
              .repartition(*[F.col(c) for c in key_cols], F.col("_block")))
    lo = s + F.col("_block") * block
    hi = F.least(s + n - 1, lo + block - 1)
    big = blocks.withColumn(position, F.explode(F.sequence(lo, hi))).drop("_block")
    return small.unionByName(big)


def weighted_pairs(positioned: DataFrame) -> DataFrame:
    """Consecutive pairs ``(i, j)`` of non-null users with their counts ``w``.

    Copies of one row pair with themselves ``mult - 1`` times; the last copy
    pairs once with the next row of the history.
    """
    pairs = F.inline(F.array(
        F.struct(F.col("movie_id").alias("i"), F.col("movie_id").alias("j"),
                 (F.col("mult") - 1).alias("w")),
        F.struct(F.col("movie_id").alias("i"), F.col("next_movie").alias("j"),
                 F.when(F.col("has_next"), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("w"))))
    return (positioned.filter(~F.col(_UN))
            .select(F.col(_UK).alias("user_id"), pairs)
            .filter(F.col("w") > 0))
