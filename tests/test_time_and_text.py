"""Local calendar columns and display text against Python's own formatting."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.text import hour_label, money_label, plain_amount, trim_decimal
from ledgerloom.functions.timecols import local_date, local_hour, local_wallclock, timestamp_text

UTC = dt.timezone.utc
INSTANTS = [
    dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=UTC),
    dt.datetime(2025, 3, 9, 6, 59, 59, 999999, tzinfo=UTC),
    dt.datetime(2025, 3, 9, 7, 0, 0, 1, tzinfo=UTC),
    dt.datetime(2025, 11, 2, 5, 30, 0, tzinfo=UTC),
    dt.datetime(2025, 6, 30, 16, 0, 0, 500000, tzinfo=UTC),
    dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
]


@pytest.mark.parametrize("tz", ["UTC", "Asia/Manila", "America/New_York", "Asia/Kolkata"])
@pytest.mark.parametrize("session_tz", ["UTC", "Europe/Berlin"])
def test_local_parts_ignore_session_zone(spark, tz, session_tz):
    spark.conf.set("spark.sql.session.timeZone", session_tz)
    try:
        df = spark.createDataFrame([(i,) for i in INSTANTS], "ts timestamp")
        got = df.select(
            local_date(F.col("ts"), tz).alias("d"),
            local_hour(F.col("ts"), tz).alias("h"),
            timestamp_text(F.col("ts"), tz).alias("t"),
            F.date_format(local_wallclock(F.col("ts"), tz), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("w"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for inst, row in zip(INSTANTS, got):
        local = inst.astimezone(ZoneInfo(tz))
        assert row.d == local.date()
        assert row.h == local.hour
        assert row.t == local.isoformat(sep=" ")
        assert row.w == local.strftime("%Y-%m-%d %H:%M:%S.%f")


def test_labels(spark):
    df = spark.createDataFrame(
        [(h, Decimal(a), Decimal(q)) for h, a, q in [(0, "1234.5", "2.000"), (11, "-3.6", "0.125"), (12, "0.005", "10.500"), (23, "1000000", "1.000")]],
        "h int, a decimal(12,3), q decimal(10,3)",
    )
    got = df.select(
        hour_label(F.col("h")).alias("hl"),
        money_label(F.col("a"), F.lit("₱")).alias("ml"),
        plain_amount(F.col("a")).alias("pa"),
        trim_decimal(F.col("q")).alias("tq"),
    ).collect()
    assert [r.hl for r in got] == ["12AM", "11AM", "12PM", "11PM"]
    assert [r.ml for r in got] == ["₱1,234.50", "-₱3.60", "₱0.01", "₱1,000,000.00"]
    assert [r.pa for r in got] == ["1234.50", "-3.60", "0.01", "1000000.00"]
    assert [r.tq for r in got] == ["2", "0.125", "10.5", "1"]
