"""Parsing of quoted measure texts and exact means.

Landed readings carry their measures as JSON strings ("21.41"), sometimes padded
with blanks, sometimes as junk ("n/a", "NaN", "").  A measure is usable only when,
after trimming blanks, it is a plain decimal numeral: optional sign, digits,
optional fraction.  Everything else parses to NULL in the lenient load and fails
the whole load in the strict one.

Means are computed from exact decimal sums so that the result does not depend on
the order in which partial sums are merged. Numerals of more than 20 digits before
the point or 8 after it, which no probe sends in good health, are added up as
DOUBLE beside the exact sum: they count too, with the precision of a DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, one or more digits, and an optional fraction of one or more digits.
PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

# Numerals that are added up exactly, and their type.
EXACT_DECIMAL = r"\A[+-]?[0-9]{1,20}(\.[0-9]{1,8})?\z"
UNITS = "decimal(28,8)"
# A sum: of exact values, and of all others.
SUMS = "STRUCT<exact: DECIMAL(38,8), rest: DOUBLE>"

MEASURE_COLUMNS = ("ambient_temperature", "humidity", "photosensor")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(c) -> Column:
    """True when the trimmed text is a plain decimal numeral; NULL input gives False."""
    return F.coalesce(F.trim(_col(c)).rlike(PLAIN_DECIMAL), F.lit(False))


def parse_measure(c) -> Column:
    """Lenient parse of a measure text to DOUBLE: numerals give their value, anything else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def parse_measure_strict(c) -> Column:
    """Strict parse: NULL stays NULL, a non-numeral raises an error that fails the load."""
    t = F.trim(_col(c))
    return (F.when(t.isNull(), F.lit(None).cast("double"))
            .when(t.rlike(PLAIN_DECIMAL), t.cast("double"))
            .otherwise(F.raise_error(F.concat(F.lit("unparseable measure: "), t)).cast("double")))


def _addend(exact: Column, rest: Column) -> Column:
    return F.struct(exact.cast("decimal(38,8)").alias("exact"), rest.cast("double").alias("rest"))


def as_units(c) -> Column:
    """A DOUBLE measure as a value for ``total``; NULL stays NULL."""
    exact = _col(c).try_cast(UNITS)
    fits = exact.cast("double") == _col(c)
    return F.when(fits, _addend(exact, F.lit(None))).when(_col(c).isNotNull(), _addend(F.lit(None), _col(c)))


def parse_measure_units(c) -> Column:
    """Lenient parse of a measure text straight to a value for ``total``."""
    t = F.trim(_col(c))
    return (F.when(t.rlike(EXACT_DECIMAL), _addend(t.try_cast(UNITS), F.lit(None)))
            .when(t.rlike(PLAIN_DECIMAL), _addend(F.lit(None), t.try_cast("double"))))


def total(value) -> Column:
    """The sum of values, or of sums that were stored earlier."""
    v = _col(value)
    return _addend(F.sum(v["exact"]), F.sum(v["rest"]))


def exact_mean(units) -> Column:
    """Mean of the non-NULL values of a units column; NULL when there are none."""
    return mean_from_parts(total(units), F.count(_col(units)))


def mean_from_parts(sum_col, count_col) -> Column:
    """Mean from a sum and the number of its values: the exact part is rounded once, at the end."""
    s = _col(sum_col)
    both = F.when(s["rest"].isNull(), s["exact"].cast("double")).otherwise(F.coalesce(s["exact"].cast("double"), F.lit(0.0)) + s["rest"])
    return F.try_divide(both, _col(count_col))


def truncate_utf8(c, max_bytes: int = 256) -> Column:
    """Cut a string to the longest prefix of whole characters within ``max_bytes`` UTF-8 bytes.

    A UTF-8 character is at most four bytes, so the answer is one of the byte
    prefixes of length max_bytes, max_bytes-1, max_bytes-2 or max_bytes-3; the
    longest one that is valid UTF-8 wins.  Strings already short enough are kept.
    """
    s = _col(c)
    b = F.encode(s, "UTF-8")
    candidates = [F.try_validate_utf8(F.substring(b, 1, max_bytes - i).cast("string"))
                  for i in range(4)]
    return F.when(F.octet_length(s) <= max_bytes, s).otherwise(F.coalesce(*candidates))
