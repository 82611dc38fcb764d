"""Time expressions that never consult the session time zone.

Readings carry event time as epoch seconds (BIGINT, possibly past 2038).  All
calendar work happens on UTC wall-clock values, computed arithmetically so the
result is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz_zero() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_to_timestamp(c) -> Column:
    """Epoch seconds to TIMESTAMP_NTZ holding the UTC wall-clock time."""
    return F.timestamp_add("SECOND", _col(c), epoch_ntz_zero())


def epoch_day(c) -> Column:
    """Whole days since 1970-01-01 (UTC) of an epoch-second value (floor, exact for BIGINT)."""
    x = _col(c)
    return ((x - F.pmod(x, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("bigint")


def epoch_to_date(c) -> Column:
    """Epoch seconds to the UTC calendar date."""
    return F.date_from_unix_date(epoch_day(c).cast("int"))


def epoch_hour_of_day(c) -> Column:
    """UTC hour of day 0-23."""
    return (F.pmod(_col(c), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def truncate_epoch(c, seconds: int) -> Column:
    """Epoch seconds rounded down to a multiple of ``seconds``."""
    x = _col(c)
    return x - F.pmod(x, F.lit(seconds))


def ts_epoch_seconds(c) -> Column:
    """Whole epoch seconds of a TIMESTAMP (fraction dropped)."""
    return F.unix_seconds(_col(c))


def ntz_epoch_seconds(c) -> Column:
    """Epoch seconds of a TIMESTAMP_NTZ read as UTC."""
    return F.timestamp_diff("SECOND", epoch_ntz_zero(), _col(c))


def ts_hour(c) -> Column:
    """A TIMESTAMP truncated to its UTC hour (still a TIMESTAMP)."""
    return F.timestamp_seconds(truncate_epoch(F.unix_seconds(_col(c)), SECONDS_PER_HOUR))


def ts_date(c) -> Column:
    """UTC date of a TIMESTAMP."""
    return epoch_to_date(F.unix_seconds(_col(c)))


def calendar_parts(ts_ntz) -> dict[str, Column]:
    """Calendar parts of a UTC wall-clock TIMESTAMP_NTZ; weekday counts Sunday = 0."""
    t = _col(ts_ntz)
    return {
        "month": F.month(t),
        "date": F.dayofmonth(t),
        "year": F.year(t),
        "hour": F.hour(t),
        "minute": F.minute(t),
        "second": F.second(t),
        "weekday": (F.dayofweek(t) - 1).cast("int"),
    }
