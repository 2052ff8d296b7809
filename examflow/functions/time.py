"""Time arithmetic on instants, independent of the session time zone.

Calendar fields (date, hour of day) are taken in UTC from the microsecond count
since the epoch, so results do not change with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Valid client time text: yyyy-M-d, optionally followed by 'T' or one space and
# H:mm[:ss[.ffffff]], then optionally 'Z' or an offset such as +05:30.
CLIENT_TIME_PATTERN = (r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})"
                       r"(?:[T ]([0-9]{1,2}:[0-9]{1,2})(:[0-9]{1,2}(?:\.[0-9]{1,6})?)?"
                       r"(Z|[+-][0-9]{2}:[0-9]{2})?)?$")


def floor_div(value: Column, divisor: int) -> Column:
    """Integer floor division of a long column by a positive constant, exactly."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def hour_of_day(ts: Column) -> Column:
    """UTC hour of day (0-23) of an instant."""
    return floor_div(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR).cast("int")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from start to end (negative when end precedes start)."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    d = micros_between(start, end)
    return F.when(d >= 0, floor_div(d, MICROS_PER_SECOND)).otherwise(
        -floor_div(-d, MICROS_PER_SECOND))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from start to end with microsecond precision, as a double."""
    return micros_between(start, end).cast("double") / MICROS_PER_SECOND


def parse_client_time(text: Column) -> Column:
    """Parse client time text into an instant; null when the text is not a valid time.

    Text without 'Z' or an offset is read as UTC; an offset is converted to UTC.
    One regular expression validates the text; the canonical form that the
    timestamp cast needs (seconds present, a zone always given, so the result does
    not depend on the session time zone) is then assembled with plain string
    functions. Impossible dates or clock values (Feb 30, 24:00, second 60) give null.
    """
    n = F.length(text)
    utc_suffix = text.endswith("Z")
    offset = (F.substring(text, -6, 1).isin("+", "-") & (F.substring(text, -3, 1) == ":")
              & ~F.substring(text, -6, 6).contains("T"))
    zone = F.when(utc_suffix, F.lit("Z")).when(offset, F.substring(text, -6, 6)).otherwise(F.lit("Z"))
    local = (F.when(utc_suffix, text.substr(F.lit(1), n - 1))
             .when(offset, text.substr(F.lit(1), n - 6)).otherwise(text))
    colons = F.length(local) - F.length(F.translate(local, ":", ""))
    canonical = (F.when(colons == 0, F.concat(local, F.lit(" 00:00:00")))
                 .when(colons == 1, F.concat(local, F.lit(":00")))
                 .otherwise(local))
    return F.when(text.rlike(CLIENT_TIME_PATTERN),
                  F.concat(canonical, zone).try_cast("timestamp"))
