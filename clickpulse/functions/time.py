"""Time expressions over epoch numbers.

Calendar days and local date-times are computed by arithmetic on the epoch
value and a fixed UTC offset, so results do not depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def offset_ms(tz: str) -> int:
    """Fixed offset of a zone written 'UTC', 'UTC+8', '+08:00' or '-05:30', in milliseconds."""
    z = tz.strip().upper().removeprefix("UTC").removeprefix("GMT")
    if not z:
        return 0
    sign = -1 if z[0] == "-" else 1
    z = z.lstrip("+-")
    hours, _, minutes = z.partition(":")
    return sign * (int(hours) * 3_600_000 + int(minutes or 0) * 60_000)


def calendar_ms(ms: Column) -> Column:
    """Epoch milliseconds of the years 1 to 9999; null for times that no date can show."""
    return F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), ms)


def epoch_ms_to_day(ms: Column, tz: str = "UTC+8") -> Column:
    """'yyyy-MM-dd' calendar day of an epoch-millisecond time at a fixed offset."""
    local = ms + F.lit(offset_ms(tz))
    return F.date_format(F.date_from_unix_date(F.floor(local / F.lit(MS_PER_DAY)).cast("int")), "yyyy-MM-dd")


def epoch_s_to_day(s: Column, tz: str = "UTC+8") -> Column:
    """'yyyy-MM-dd' calendar day of an epoch-second time at a fixed offset."""
    return epoch_ms_to_day(s * F.lit(1000), tz)


def local_datetime(ms: Column, tz: str = "UTC") -> Column:
    """Wall-clock time at a fixed offset as TIMESTAMP_NTZ, from epoch milliseconds."""
    local = ms + F.lit(offset_ms(tz))
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (local / F.lit(1000)).cast("decimal(18,3)"))


def format_epoch_ms(ms: Column, fmt: str = "yyyy-MM-dd HH:mm:ss", tz: str = "UTC") -> Column:
    """Render epoch milliseconds as text at a fixed offset; milliseconds are dropped, not rounded."""
    return F.date_format(local_datetime(ms, tz), fmt)


def hour_floor_text(s: Column) -> Column:
    """'yyyy-MM-dd HH:00:00' of the UTC hour holding an epoch-second time."""
    return format_epoch_ms(F.floor(s / F.lit(3600)) * F.lit(3_600_000), "yyyy-MM-dd HH:00:00")



def reformat_datetime_text(text: Column, fmt: str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Re-render a local date-time written as ``pattern`` in ``fmt``; text that does not parse gives null.

    The text is parsed and rendered in the same session zone, so its wall-clock value is kept. Impossible
    dates (month 13, 30 February) do not parse.
    """
    return F.date_format(F.try_to_timestamp(text, F.lit(pattern)), fmt)
