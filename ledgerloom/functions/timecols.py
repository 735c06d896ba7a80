"""Local calendar columns computed independently of the session time zone.

Timestamps are instants. A local date or hour is taken from the instant
shifted by the zone's offset at that instant, using only micros
arithmetic, so results never depend on spark.sql.session.timeZone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000


def local_micros(ts: Column, tz: str) -> Column:
    """Wall-clock micros since the epoch of `ts` in zone `tz`."""
    return F.unix_micros(F.from_utc_timestamp(ts, tz))


def offset_seconds(ts: Column, tz: str) -> Column:
    return F.call_function("div", local_micros(ts, tz) - F.unix_micros(ts), F.lit(1_000_000))


def local_date(ts: Column, tz: str = "UTC") -> Column:
    """Calendar date of `ts` in `tz`."""
    days = F.floor(local_micros(ts, tz) / F.lit(DAY_MICROS)).cast("int")
    return F.date_from_unix_date(days)


def local_hour(ts: Column, tz: str = "UTC") -> Column:
    """Hour of day (0-23) of `ts` in `tz`."""
    m = F.pmod(local_micros(ts, tz), F.lit(DAY_MICROS))
    return F.call_function("div", m, F.lit(HOUR_MICROS)).cast("int")


def lookback_start(as_of: Column, days: int) -> Column:
    """as_of − days × 24 hours."""
    return as_of - F.make_dt_interval(F.lit(days))


def offset_text(ts: Column, tz: str) -> Column:
    """'+HH:MM' / '-HH:MM' offset of `tz` at `ts`."""
    off = offset_seconds(ts, tz)
    mins = F.call_function("div", F.abs(off), F.lit(60))
    return F.format_string(
        "%s%02d:%02d",
        F.when(off < 0, F.lit("-")).otherwise(F.lit("+")),
        F.call_function("div", mins, F.lit(60)),
        F.pmod(mins, F.lit(60)),
    )


def timestamp_text(ts: Column, tz: str = "UTC") -> Column:
    """'yyyy-MM-dd HH:mm:ss[.ffffff]+HH:MM' of `ts` in `tz`.

    Microseconds are shown only when non-zero, as Python's datetime
    isoformat does.
    """
    lm = local_micros(ts, tz)
    day_us = F.pmod(lm, F.lit(DAY_MICROS))
    secs = F.call_function("div", day_us, F.lit(1_000_000))
    frac = F.pmod(day_us, F.lit(1_000_000))
    base = F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(local_date(ts, tz), "yyyy-MM-dd"),
        F.call_function("div", secs, F.lit(3600)),
        F.pmod(F.call_function("div", secs, F.lit(60)), F.lit(60)),
        F.pmod(secs, F.lit(60)),
    )
    with_frac = F.when(frac == 0, base).otherwise(F.format_string("%s.%06d", base, frac))
    return F.when(ts.isNull(), F.lit(None)).otherwise(F.concat(with_frac, offset_text(ts, tz)))


def local_wallclock(ts: Column, tz: str = "UTC") -> Column:
    """The local wall-clock time of `ts` in `tz` as a timestamp_ntz."""
    lm = local_micros(ts, tz)
    d = local_date(ts, tz)
    day_us = F.pmod(lm, F.lit(DAY_MICROS))
    secs = (day_us % F.lit(60_000_000)).cast("decimal(8,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return F.make_timestamp_ntz(
        F.year(d),
        F.month(d),
        F.dayofmonth(d),
        F.call_function("div", day_us, F.lit(HOUR_MICROS)).cast("int"),
        F.pmod(F.call_function("div", day_us, F.lit(60_000_000)), F.lit(60)).cast("int"),
        secs.cast("decimal(8,6)"),
    )
