from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.functions import cutoffs as cf

# (as_of UTC, first day, 6 months as_coded, 6 months calendar, 3 days as_coded, 3 days calendar);
# every cutoff is 17:30:00 UTC on the date shown.
VECTORS = [
    ("2025-09-30 17:29:59", False, "2025-03-01", "2025-02-28", "2025-09-27", "2025-09-26"),
    ("2025-09-30 17:35:00", True, "2025-04-01", "2025-03-31", "2025-09-28", "2025-09-27"),
    ("2025-10-01 17:30:00", False, "2025-04-01", "2025-03-31", "2025-09-29", "2025-09-28"),
    ("2024-02-29 17:35:00", True, "2023-09-01", "2023-08-31", "2024-02-27", "2024-02-26"),
    ("2024-12-31 17:35:00", True, "2024-07-01", "2024-06-30", "2024-12-29", "2024-12-28"),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_cutoff_vectors_in_any_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for as_of, first, m_code, m_cal, d_code, d_cal in VECTORS:
            t = cf.iso_instant(F.lit(as_of.replace(" ", "T") + "Z"))
            row = spark.range(1).select(
                cf.is_first_day(t).alias("first"),
                F.unix_micros(cf.month_cutoff(t, 6)).alias("mc"),
                F.unix_micros(cf.month_cutoff(t, 6, boundary=cf.CALENDAR)).alias("ml"),
                F.unix_micros(cf.day_cutoff(t, 3)).alias("dc"),
                F.unix_micros(cf.day_cutoff(t, 3, boundary=cf.CALENDAR)).alias("dl")).first()
            expect = [int(datetime.fromisoformat(d + "T17:30:00+00:00").timestamp()) * 1_000_000
                      for d in (m_code, m_cal, d_code, d_cal)]
            assert row["first"] == first, as_of
            assert [row["mc"], row["ml"], row["dc"], row["dl"]] == expect, as_of
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("months,days,mode,period", [
    (None, None, "months", 6), (None, "", "months", 6), ("2.9", None, "months", 2),
    ("0", None, "months", 6), ("-1", None, "months", 6), ("abc", None, "months", 6),
    ("NaN", None, "months", 6), ("Infinity", None, "months", 6), ("", None, "months", 6),
    (" 12 ", None, "months", 12), ("12", "10", "days", 10), ("12", "0", "days", 3),
    ("12", "abc", "days", 3), ("1e1", None, "months", 10), ("2.9d", None, "months", 6),
])
def test_period_resolution(spark, months, days, mode, period):
    r = spark.range(1).select(cf.resolve_period(F.lit(months).cast("string"),
                                                F.lit(days).cast("string")).alias("p")).first()["p"]
    assert (r["mode"], r["period"]) == (mode, period)


def test_boundary_is_checked():
    with pytest.raises(ValueError):
        cf.month_cutoff(F.lit(None), 6, boundary="sideways")
