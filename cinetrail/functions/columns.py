"""Column expressions: time conversion, year parsing, labels and cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch origin as a zoneless timestamp; adding seconds to it never consults the
# session time zone.
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# A '.0' preceded by a digit and not followed by one (any Unicode digit).
ZERO_FRACTION_PATTERN = r"(?U)(?<=\d)\.0(?!\d)"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_utc(seconds) -> Column:
    """Epoch seconds as a zoneless UTC timestamp, whatever the session zone."""
    return F.timestamp_add("SECOND", col_of(seconds), F.expr(_EPOCH_NTZ))


def release_year_int(year) -> Column:
    """Stored year text trimmed, minus one trailing '.0', as an integer, else null."""
    text = F.regexp_replace(F.trim(col_of(year)), r"\.0$", "")
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def movie_label(title, movie_id) -> Column:
    """Printable label: the title, or the movie id as decimal text."""
    return F.coalesce(col_of(title), col_of(movie_id).cast("string"))


def strip_zero_fraction(text) -> Column:
    """Delete every '.0' that ends a number ('1995.0' -> '1995', '4.05' stays)."""
    return F.regexp_replace(col_of(text), ZERO_FRACTION_PATTERN, "")


def strip_zero_fraction_naive(text) -> Column:
    """Delete every literal '.0', left to right without overlap ('4.05' -> '45')."""
    return F.replace(col_of(text), F.lit(".0"), F.lit(""))


def rating_decimal(rating) -> Column:
    """Rating rounded half away from zero to one decimal as decimal(2,1).

    Null when the input is null or when the rounded magnitude is 10 or more,
    which does not fit the type.
    """
    rounded = F.round(col_of(rating).try_cast("double"), 1)
    return F.when(F.abs(rounded) < 10, rounded.try_cast("decimal(2,1)"))
