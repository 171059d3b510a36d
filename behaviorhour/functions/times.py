"""Event time text, hour buckets and hour labels.

Time text is ``yyyy-MM-dd HH:mm:ss`` without a zone and is read leniently:
blanks and tabs may precede each number, fields may be unpadded, text after
the seconds is ignored and out-of-range fields roll over (February 30 is
March 2, hour 24 is midnight of the next day). The wall-clock value is built
with integer date arithmetic, so the result never depends on the session
time zone; a named zone is applied explicitly.

An hour bucket key is the event's epoch seconds truncated toward zero to a
multiple of 3600. Buckets align to epoch hours in every zone, and key 0 is
reserved for "no valid time".
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lenient layout of the time text: year, month, day, hour, minute, second.
TIME_TEXT = (
    r"^[ \t]*([0-9]{4})-[ \t]*([0-9]{1,2})-[ \t]*([0-9]{1,2})"
    r" [ \t]*([0-9]{1,2}):[ \t]*([0-9]{1,2}):[ \t]*([0-9]{1,2})(?![0-9])"
)

UTC = "UTC"
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_utc(zone) -> bool:
    return zone is None or zone.upper() in ("UTC", "Z", "GMT", "+00:00", "UTC+0")


# The canonical layout, which most writers produce, and where each field sits
# in it (1-based start and length, as in substring).
CANONICAL_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
CANONICAL_FIELDS = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]


def time_fields(text) -> list:
    """Year, month, day, hour, minute and second of the time text as INTs, or nulls.

    Canonical text is cut at fixed positions after one cheap anchored match;
    only other text goes through the lenient pattern. For canonical text
    both give the same fields, so the shortcut never changes a result.
    """
    text = _col(text)
    canonical = text.rlike(CANONICAL_TEXT)
    return [
        F.when(canonical, F.substring(text, pos, length))
        .otherwise(F.regexp_extract(text, TIME_TEXT, i))
        .try_cast("int")
        for i, (pos, length) in enumerate(CANONICAL_FIELDS, start=1)
    ]


def wall_seconds(text) -> Column:
    """Seconds from 1970-01-01 00:00:00 of the wall-clock time in the text, or null.

    January 1 of the year, plus (month - 1) months, plus (day - 1) days, plus
    the time of day, so out-of-range fields roll over.
    """
    y, mo, d, h, mi, s = time_fields(text)
    first_of_month = F.add_months(F.make_date(y, F.lit(1), F.lit(1)), mo - 1)
    days = F.unix_date(F.date_add(first_of_month, d - 1)).cast("bigint")
    return days * SECONDS_PER_DAY + h * SECONDS_PER_HOUR + mi * 60 + s


def event_seconds(text, zone: str = UTC) -> Column:
    """Epoch seconds of the time text read as local time in ``zone``, or null."""
    wall = wall_seconds(text)
    if _is_utc(zone):
        return wall
    return F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(wall), zone))


def event_time(text, zone: str = UTC) -> Column:
    """The time text as a TIMESTAMP, or null where it does not parse."""
    return F.timestamp_seconds(event_seconds(text, zone))


def hour_of(seconds) -> Column:
    """Epoch seconds truncated toward zero to a multiple of 3600; null stays null.

    The quotient of two integers below 2**53 is exact enough in a double
    that the cast, which truncates toward zero, never lands on the wrong hour.
    """
    seconds = _col(seconds)
    return (seconds / SECONDS_PER_HOUR).cast("bigint") * SECONDS_PER_HOUR


def hour_key(text, zone: str = UTC) -> Column:
    """The hour bucket key of the time text, 0 when it does not parse.

    A real time within an hour of the epoch also truncates to 0, which keeps
    0 meaning "invalid".
    """
    return F.coalesce(hour_of(event_seconds(text, zone)), F.lit(0).cast("bigint"))


def hour_labels(key, zone: str = UTC) -> dict:
    """``hour_start``, ``day_time`` and ``hour_time`` of a bucket key in ``zone``.

    All three are null for key 0. The labels are computed from the local
    wall-clock seconds of the bucket start with integer arithmetic, so they
    do not depend on the session time zone.
    """
    key = _col(key)
    if _is_utc(zone):
        wall = key
    else:
        wall = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(key), zone))
    day_number = F.floor(wall / SECONDS_PER_DAY).cast("int")
    second_of_day = F.pmod(wall, F.lit(SECONDS_PER_DAY))
    hour = F.floor(second_of_day / SECONDS_PER_HOUR).cast("int")
    minute = F.floor(F.pmod(second_of_day, F.lit(SECONDS_PER_HOUR)) / 60).cast("int")
    second = F.pmod(second_of_day, F.lit(60)).cast("int")
    day_text = F.date_from_unix_date(day_number).cast("string")

    def two(c):
        return F.lpad(c.cast("string"), 2, "0")

    start = F.concat_ws(
        " ", day_text, F.concat_ws(":", two(hour), two(minute), two(second))
    )
    valid = key != F.lit(0)
    return {
        "hour_start": F.when(valid, start),
        "day_time": F.when(valid, day_text),
        "hour_time": F.when(valid, hour),
    }
