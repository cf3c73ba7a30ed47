"""Free-text tags brought to one spelling and counted per movie."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetrail.operators.joins import fits_broadcast
from cinetrail.session import stage_table

# Unicode white space; Python's own class has four separators more.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
# Spellings that are sent to every task; a few can be thousands of characters long.
MOST_SPELLINGS = 200_000
_ACCENTS = dict.fromkeys(range(0x300, 0x370))


def user_tag_vocabulary(user_tags: DataFrame) -> DataFrame:
    """``movie_id, tag, n_rows, n_users``: rows and distinct users of each folded tag.

    Tags that differ only in case, accents or spacing count as one; null tags and
    those that end up empty are left out. Each distinct spelling is folded once.
    """
    def fold(tags: pd.Series) -> pd.Series:
        def one(tag: str) -> str:
            bare = unicodedata.normalize("NFD", tag.casefold()).translate(_ACCENTS)
            return _WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", bare)).strip(" ")

        return tags.map(one)

    rows = user_tags.filter(F.col("tag").isNotNull()).select(
        F.col("movieId").alias("movie_id"), F.col("tag").alias("spelling"), "userId")
    counted = rows.groupBy("movie_id", "spelling", "userId").agg(F.count(F.lit(1)).alias("n"))
    spellings = stage_table(rows.select("spelling").distinct().withColumn("tag", F.pandas_udf(fold, "string")("spelling")),
                            "tag-spellings")
    if fits_broadcast(spellings, MOST_SPELLINGS):
        spellings = F.broadcast(spellings)
    folded = counted.join(spellings, "spelling").filter(F.col("tag") != "")
    # Summed per user first, so a popular tag's users never meet in one task.
    per_user = folded.groupBy("movie_id", "tag", "userId").agg(F.sum("n").alias("n"))
    return per_user.groupBy("movie_id", "tag").agg(F.sum("n").alias("n_rows"), F.count("userId").alias("n_users"))
