"""Parsing log times and deriving UTC calendar values.

Log times are naive wall-clock times read as UTC.  Parsing is strict: a text
that does not name a real time (February 30th, second 60, hour 24) gives null.
Calendar helpers work on epoch seconds, so they give UTC days and hours
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats used by the logs.
PACKED = r"^([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})\z"          # yyyyMMddHHmmss
ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"       # yyyy-MM-dd HH:mm:ss
# yyyy年M月d日,<weekday>,H:m:s with one- or two-digit month, day and time fields;
# the weekday text is ignored.
CN_WEEKDAY = (r"^([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日,[^,]*,"
              r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z")

SECONDS_PER_DAY = 86400


def _from_parts(text: Column, pattern: str, parts: list[Column]) -> Column:
    """Timestamp from year..second parts, once ``text`` matches ``pattern``."""
    nums = [p.try_cast("int") for p in parts]
    stamp = F.try_make_timestamp(*nums, F.lit("UTC"))
    # make_timestamp rolls second 60 into the next minute; that is not a real time.
    return F.when(text.rlike(pattern) & (nums[5] < 60), stamp)


def _substrings(text: Column, spans: list[tuple[int, int]]) -> list[Column]:
    return [F.substring(text, pos, length) for pos, length in spans]


def parse_packed(text: Column) -> Column:
    """``yyyyMMddHHmmss`` (UTC) to a timestamp, null if not a real time."""
    spans = [(1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2)]
    return _from_parts(text, PACKED, _substrings(text, spans))


def parse_iso(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (UTC) to a timestamp, null if not a real time."""
    spans = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]
    return _from_parts(text, ISO, _substrings(text, spans))


def parse_cn_weekday(text: Column) -> Column:
    """``yyyy年M月d日,星期X,H:m:s`` (UTC) to a timestamp, null if not a real time."""
    # Once the pattern matches, dropping the weekday (which may itself hold
    # 日, as in 星期日) and splitting on the separators gives
    # [year, month, day, '', hour, minute, second].
    pieces = F.split(F.regexp_replace(text, ",[^,]*,", ","), "[年月日,:]", -1)
    parts = [F.get(pieces, i) for i in (0, 1, 2, 4, 5, 6)]
    return _from_parts(text, CN_WEEKDAY, parts)


def floor_div(col: Column, divisor: int) -> Column:
    """Integer division rounding toward minus infinity (exact below 2**53)."""
    col = col.cast("bigint")
    return ((col - F.pmod(col, F.lit(divisor))) / divisor).cast("bigint")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_seconds(ts), SECONDS_PER_DAY).cast("int"))


def utc_floor(ts: Column, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(floor_div(F.unix_seconds(ts), seconds) * seconds)


def utc_hour(ts: Column) -> Column:
    return utc_floor(ts, 3600)


def day_start(day: Column, offset_days: int = 0) -> Column:
    """Midnight UTC at the start of ``day`` plus ``offset_days`` calendar days."""
    return F.timestamp_seconds(
        (F.unix_date(day).cast("bigint") + offset_days) * SECONDS_PER_DAY)
