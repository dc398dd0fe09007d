"""Date and clock parsing as Column expressions.

Every parser returns null on bad input instead of failing, so one malformed
value never stops a job. All results are zone-less (DATE or TIMESTAMP_NTZ) and
built from integer parts and intervals, so they do not depend on the session
time zone.

Each parsed sub-expression appears once in the tree it builds: validity is
checked on the input text, never by repeating the parse, so generated code
stays small however the pieces are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.lookups import MAX_DATE_YEAR, MIN_DATE_YEAR


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _year_ok(text: Column, start: int) -> Column:
    return F.substring(text, start, 4).try_cast("int").between(MIN_DATE_YEAR, MAX_DATE_YEAR)


def _int(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def _day(text: Column, y: int, m: int, d: int) -> Column:
    """Midnight of the calendar date spelled at the given offsets, null if impossible."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(_int(text, y, 4), _int(text, m, 2), _int(text, d, 2), zero, zero, zero)


def parse_compact_date(c) -> Column:
    """`yyyyMMdd` text to DATE; sentinels, impossible dates and far years give null."""
    text = _col(c)
    return F.when(text.rlike(r"^\d{8}\z") & _year_ok(text, 1), _day(text, 1, 5, 7).cast("date"))


def parse_mixed_date(c) -> Column:
    """Issue dates whose format varies by row, to TIMESTAMP_NTZ.

    Accepted shapes, each of which must fit the whole value: `MM/dd/yyyy`,
    `yyyy-MM-dd` and `yyyy-MM-ddTHH:mm:ss.SSS`. Years outside 1678..2261 give
    null, as do impossible dates such as 02/31.
    """
    text = _col(c)
    us = F.when(text.rlike(r"^\d{2}/\d{2}/\d{4}\z") & _year_ok(text, 7), _day(text, 7, 1, 4))
    iso = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z") & _year_ok(text, 1), _day(text, 1, 6, 9))
    t_shape = r"^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}\z"
    iso_t = F.when(
        text.rlike(t_shape) & _year_ok(text, 1),
        F.try_make_timestamp_ntz(
            _int(text, 1, 4), _int(text, 6, 2), _int(text, 9, 2), _int(text, 12, 2), _int(text, 15, 2),
            F.substring(text, 18, 6).try_cast("decimal(16,6)"),
        ),
    )
    return F.coalesce(us, iso, iso_t)


# A 12-hour clock after upper-casing and appending M: hour 00..12, minute 00..59.
_CLOCK_SHAPE = r"^(0\d|1[0-2])[0-5]\d[AP]M\z"


def clock_minutes(c) -> Column:
    """Minutes after midnight of a 12-hour `hhmmA`/`hhmmP` clock, or null.

    The value is upper-cased and an `M` appended; hour 00 reads as 12, so
    `0030A` is 00:30 and `0030P` 12:30. Hours above 12 or minutes above 59
    are invalid.
    """
    text = F.concat(F.upper(_col(c)), F.lit("M"))
    pm = F.when(F.substring(text, 5, 1) == "P", F.lit(12)).otherwise(F.lit(0))
    return F.when(text.rlike(_CLOCK_SHAPE), ((_int(text, 1, 2) % 12) + pm) * 60 + _int(text, 3, 2))


def _minutes_interval(minutes: Column) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), minutes)


def parse_clock_time(c) -> Column:
    """12-hour clock text to `HH:mm:ss`, null when invalid."""
    return F.date_format(_epoch() + _minutes_interval(clock_minutes(c)), "HH:mm:ss")


def combine_date_time(day, clock) -> Column:
    """Date plus a 12-hour clock value to TIMESTAMP_NTZ; null if either is null."""
    return _col(day).cast("date").cast("timestamp_ntz") + _minutes_interval(clock_minutes(clock))


def parse_stream_timestamp(c) -> Column:
    """`yyyy-MM-dd HH:mm:ss` text to TIMESTAMP_NTZ, null when it does not fit."""
    text = _col(c)
    shape = r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
    return F.when(
        text.rlike(shape) & _year_ok(text, 1),
        F.try_make_timestamp_ntz(
            _int(text, 1, 4), _int(text, 6, 2), _int(text, 9, 2), _int(text, 12, 2), _int(text, 15, 2),
            _int(text, 18, 2).cast("decimal(16,6)"),
        ),
    )


def hour_or_noon(ts) -> Column:
    """Hour of a timestamp, 12 when the timestamp is null."""
    return F.coalesce(F.hour(_col(ts)), F.lit(12))
