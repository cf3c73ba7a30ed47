"""Loading the nine raw tables into typed tables.

Strict load: every table is checked before any is written, and nothing is
written when a row breaks a check. Quarantine load: exact repeats are dropped
(except in ratings), failing rows are written aside with their reasons, and
references are checked against the parent rows that were kept, so parents are
loaded before children.

Checks: (a) a required value is null; (b) a key is held by two or more rows;
(c) a non-null reference has no parent; (d) a value is outside its domain.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetrail.functions.columns import epoch_to_utc, rating_decimal
from cinetrail.operators.integrity import KEYS, REFERENCES, domain_rules, required_columns
from cinetrail.operators.joins import fits_broadcast
from cinetrail.operators.row_ids import assign_row_ids, ratings_order
from cinetrail.schemas import TABLE_ORDER
from cinetrail.session import stage_table
from cinetrail.sources.tables import read_all, read_all_csv
from cinetrail.sources.text_files import clean_text_in_place

REASONS = "reasons"


class LoadRejected(Exception):
    """Raised by the strict load when a row breaks a check; carries the counts."""

    def __init__(self, counts: DataFrame):
        super().__init__("rows break load checks; nothing was written")
        self.counts = counts


def _row_checks(name: str, df: DataFrame) -> list[Column]:
    """Reasons from checks (a) and (d), which look at one row at a time."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in required_columns(name, df)]
    checks += [F.when(pred, F.lit(f"domain:{rule}")) for t, rule, pred in domain_rules() if t == name]
    return checks


def _flag_duplicate_keys(name: str, df: DataFrame, sound: Column) -> tuple[DataFrame, list[Column]]:
    """Check (b). A sound row's key must be shared by another sound row, any other row's by any row."""
    checks = []
    for n, key in enumerate(KEYS.get(name, [])):
        flag = f"_dup{n}"
        dups = (df.dropna(subset=key).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.count_if(sound).alias("_sound"))
                .filter(F.col("_n") > 1).select(*key, (F.col("_sound") > 1).alias(flag)))
        df = df.join(dups, key, "left")
        checks.append(F.when(F.col(flag) | (F.col(flag).isNotNull() & ~sound), F.lit("key:" + ",".join(key))))
    return df, checks


def _flag_orphans(name: str, df: DataFrame, parents: dict[str, DataFrame]) -> tuple[DataFrame, list[Column]]:
    checks = []
    for n, (child, ccol, parent, pcol) in enumerate(REFERENCES):
        if child != name:
            continue
        flag = f"_ref{n}"
        keys = (parents[parent].select(F.col(pcol).alias(ccol)).filter(F.col(ccol).isNotNull()).distinct()
                .withColumn(flag, F.lit(True)))
        if fits_broadcast(parents[parent]):
            keys = F.broadcast(keys)
        df = df.join(keys, ccol, "left")
        checks.append(F.when(F.col(ccol).isNotNull() & F.col(flag).isNull(), F.lit(f"ref:{ccol}->{parent}")))
    return df, checks


def _failed(checks: list[Column]) -> Column:
    if not checks:
        return F.array().cast("array<string>")
    return F.filter(F.array(*checks), lambda r: r.isNotNull())


def checked_table(name: str, df: DataFrame, parents: dict[str, DataFrame], by_stage: bool = False) -> DataFrame:
    """All rows of a raw table with ``reasons``, the list of failed checks.

    With ``by_stage``, a row that passes checks (a) and (d) fails its key check
    only against other such rows.
    """
    row_checks = _row_checks(name, df)
    sound = F.size("_row_reasons") == 0 if by_stage else F.lit(True)
    flagged, key_checks = _flag_duplicate_keys(name, df.withColumn("_row_reasons", _failed(row_checks)), sound)
    flagged, ref_checks = _flag_orphans(name, flagged, parents)
    return flagged.select(*df.columns, F.concat("_row_reasons", _failed(key_checks + ref_checks)).alias(REASONS))


def typed_table(name: str, df: DataFrame) -> DataFrame:
    """Convert checked raw rows of one table to its typed layout."""
    if name == "movies":
        return df.select("movie_id", "title", F.trim(F.col("release_year")).try_cast("int").alias("release_year"))
    if name == "ratings":
        with_ids = assign_row_ids(df, "rating_id", ratings_order())
        return with_ids.select("rating_id", F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"),
                               rating_decimal("rating").alias("rating"), epoch_to_utc("timestamp").alias("rated_at"))
    if name == "user_tags":
        order = [F.col(c).asc_nulls_last() for c in ("timestamp", "userId", "movieId", "tag")]
        with_ids = assign_row_ids(df, "user_tag_id", order)
        return with_ids.select("user_tag_id", F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"),
                               F.col("tag").alias("tag_text"), epoch_to_utc("timestamp").alias("tagged_at"))
    if name == "genome_scores":
        order = [F.col(c).asc_nulls_last() for c in ("movie_id", "tag_id", "relevance")]
        with_ids = assign_row_ids(df, "genome_score_id", order)
        return with_ids.select("genome_score_id", "movie_id", "tag_id", "relevance")
    return df


def load_dataset(spark: SparkSession, raw_folder: str, out_folder: str) -> DataFrame:
    """Strict load: ``table_name, n_rows, n_bad, written`` per table.

    Writes the typed tables to ``<out_folder>/<table>`` only when no row of
    any table is bad; otherwise writes nothing and raises ``LoadRejected``
    carrying the counts.
    """
    raw = read_all(spark, raw_folder)
    counts = reduce(DataFrame.unionByName, [
        checked_table(name, raw[name], raw)
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
             F.count_if(F.size(REASONS) > 0).cast("long").alias("n_bad"))
        .select(F.lit(name).alias("table_name"), "n_rows", "n_bad")
        for name in TABLE_ORDER])
    rows = counts.collect()
    ok = all(r["n_bad"] == 0 for r in rows)
    result = spark.createDataFrame([(r["table_name"], r["n_rows"], r["n_bad"], ok) for r in rows],
                                   "table_name string, n_rows bigint, n_bad bigint, written boolean")
    if not ok:
        raise LoadRejected(result)
    for name in TABLE_ORDER:
        typed_table(name, raw[name]).write.mode("overwrite").parquet(f"{out_folder}/{name}")
    return result


def load_with_quarantine(spark: SparkSession, raw_folder: str, out_folder: str) -> DataFrame:
    """``quarantine_load`` of the Parquet tables in ``raw_folder``."""
    return quarantine_load(read_all(spark, raw_folder), out_folder)


def import_csv_delivery(spark: SparkSession, csv_folder: str, out_folder: str, sep: str = ",",
                        encoding: str = "UTF-8") -> DataFrame:
    """``quarantine_load`` of a delivery of nine headered files ``<table>.csv``.

    The movies file first loses every '.0' that ends a number, so that the year '1995.0'
    is valid; it is cleaned where it lies. The other files stay as they are. A
    missing file is an error, and then nothing is changed.
    """
    read_all_csv(spark, csv_folder, sep, encoding)
    clean_text_in_place(spark, f"{csv_folder.rstrip('/')}/movies.csv", encoding=encoding)
    return quarantine_load(read_all_csv(spark, csv_folder, sep, encoding), out_folder)


def quarantine_load(raw: dict[str, DataFrame], out_folder: str) -> DataFrame:
    """Quarantine load: ``table_name, n_rows, n_repeats, n_quarantined, n_kept``.

    Kept rows go to ``<out_folder>/tables/<table>`` as typed tables and failing
    rows, with ``table_name`` and all ``reasons``, to ``<out_folder>/quarantine/<table>``.
    """
    kept: dict[str, DataFrame] = {}
    stats = []
    for name in TABLE_ORDER:
        df = raw[name]
        copies = F.count(F.lit(1)).alias("_copies")
        distinct = df.withColumn("_copies", F.lit(1)) if name == "ratings" else df.groupBy(*df.columns).agg(copies)
        # Each table is read and judged once; all that follows reads the stored verdicts.
        checked = stage_table(checked_table(name, distinct, kept, by_stage=True), f"checked-{name}")
        kept[name] = write_judged(name, checked, df.columns, out_folder)
        n_rows, n_distinct, n_kept = checked.agg(F.coalesce(F.sum("_copies"), F.lit(0)), F.count(F.lit(1)),
                                                 F.count_if(F.size(REASONS) == 0)).first()
        stats.append((name, n_rows, n_rows - n_distinct, n_distinct - n_kept, n_kept))
    return checked.sparkSession.createDataFrame(
        stats, "table_name string, n_rows bigint, n_repeats bigint, n_quarantined bigint, n_kept bigint")


def write_judged(name: str, checked: DataFrame, columns: list[str], out_folder: str) -> DataFrame:
    """Write rows without ``reasons`` as a typed table and the others to the quarantine; return the former, raw."""
    good = F.size(REASONS) == 0
    kept = checked.filter(good).select(*columns)
    typed_table(name, kept).write.mode("overwrite").parquet(f"{out_folder}/tables/{name}")
    (checked.filter(~good).select(F.lit(name).alias("table_name"), *columns, REASONS)
     .write.mode("overwrite").parquet(f"{out_folder}/quarantine/{name}"))
    return kept


def read_typed(spark: SparkSession, out_folder: str) -> dict[str, DataFrame]:
    """The typed tables written by a quarantine load."""
    return {name: spark.read.parquet(f"{out_folder}/tables/{name}") for name in TABLE_ORDER}
