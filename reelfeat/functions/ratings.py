"""Column expressions that parse and validate the rating feed.

A feed row is *valid* when ``movie_id`` and ``ts`` are present and ``rating``,
trimmed of spaces, is a plain decimal numeral (digits, optionally a point and
digits) whose value is one of 0.5, 1.0, ..., 5.0.  Everything stays a built-in
expression so the checks run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z anchors at the very end; $ would also accept a trailing line break.
PLAIN_NUMERAL = r"^[0-9]+(\.[0-9]+)?\z"
SIGNED_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1

# Rejection reasons, in the order they are tested.
REASONS = ("no_movie", "no_time", "no_rating", "bad_rating", "out_of_range")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Strip leading and trailing spaces (only U+0020, like the feed's padding)."""
    return F.trim(_col(c))


def is_plain_numeral(c: str | Column) -> Column:
    return trimmed(c).rlike(PLAIN_NUMERAL)


def numeral_value(c: str | Column) -> Column:
    """Value of a plain numeral, null for anything else."""
    t = trimmed(c)
    return F.when(t.rlike(PLAIN_NUMERAL), t.try_cast("double"))


# The accepted rating values: 0.5 to 5.0 in half steps.
HALF_STEPS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def is_half_step(v: Column) -> Column:
    """True for 0.5, 1.0, ..., 5.0."""
    return v.isin(HALF_STEPS)


def rating_value(c: str | Column = "rating") -> Column:
    """The numeric rating of a valid rating text, else null."""
    v = numeral_value(c)
    return F.when(is_half_step(v), v)


def is_valid_rating_row(rating: str = "rating", movie: str = "movie_id",
                        ts: str = "ts") -> Column:
    """Row-level validity of the feed (see module docstring)."""
    return (F.col(movie).isNotNull() & F.col(ts).isNotNull()
            & F.coalesce(is_half_step(numeral_value(rating)), F.lit(False)))


def rejection_reason(rating: str = "rating", movie: str = "movie_id",
                     ts: str = "ts") -> Column:
    """First failing check of a feed row, null when the row is valid."""
    v = numeral_value(rating)
    return (F.when(F.col(movie).isNull(), F.lit("no_movie"))
            .when(F.col(ts).isNull(), F.lit("no_time"))
            .when(F.col(rating).isNull(), F.lit("no_rating"))
            .when(v.isNull(), F.lit("bad_rating"))
            .when(~is_half_step(v), F.lit("out_of_range")))


def to_int32(c: str | Column) -> Column:
    """A 64-bit ID as a 32-bit integer, null when null or out of range."""
    x = _col(c)
    return F.when(x.between(INT32_MIN, INT32_MAX), x.cast("int"))


def lenient_number(c: str | Column) -> Column:
    """Rating text read as a number: signed decimal with optional exponent or 'NaN'.

    Outer spaces are ignored; no range check; anything else gives null.
    """
    t = trimmed(c)
    return (F.when(t == "NaN", F.lit(float("nan")))
            .when(t.rlike(SIGNED_DECIMAL), t.try_cast("double")))


def whole_number(c: str | Column) -> Column:
    """Rating text read as a whole number ('4', ' 4 '); decimals and words give null."""
    t = trimmed(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("int"))
