"""Ages, exact rounding and birthday dates against direct Python computations."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from roomledger.functions import age_years, date_before_t, exact_mean_2dp


def python_age(born: dt.date, day: dt.date) -> int:
    """Completed years, truncated toward zero, a 29 February birthday advancing on 1 March."""
    if born > day:
        return -python_age(day, born)
    years = day.year - born.year
    if (day.month, day.day) < (born.month, born.day):
        years -= 1
    return years


def test_age_years_matches_calendar_rule(spark):
    days = [dt.date(2023, 2, 28), dt.date(2024, 2, 29), dt.date(2023, 3, 1), dt.date(2000, 1, 1)]
    births = [
        dt.date(y, m, d)
        for y in (1952, 2000, 2003, 2004, 2022, 2023, 2024, 2025)
        for m, d in ((1, 1), (2, 28), (2, 29), (3, 1), (6, 15), (12, 31))
        if not (m == 2 and d == 29 and y % 4)
    ]
    rows = [(b, d) for b in births for d in days]
    frame = spark.createDataFrame(rows, "born date, day date")
    got = frame.select("born", "day", age_years(F.col("born"), F.col("day")).alias("age")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row["age"] == python_age(row["born"], row["day"]), (row["born"], row["day"])


def test_exact_mean_rounds_half_away_from_zero(spark):
    cases = [(4201, 201), (67, 3), (1, 8), (5, 8), (-5, 8), (-67, 3), (0, 5), (2_000_000_005, 20_000_000), (400_000_011, 8), (7, 1)]
    frame = spark.createDataFrame(cases, "total bigint, n bigint")
    got = [r[0] for r in frame.select(exact_mean_2dp(F.col("total"), F.col("n"))).collect()]
    want = [
        (decimal.Decimal(t) / decimal.Decimal(n)).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
        for t, n in cases
    ]
    assert got == want


def test_birthday_is_the_text_before_t(spark):
    cases = {
        "2004-01-07T23:30:00-08:00": dt.date(2004, 1, 7),
        "2000-02-29T00:00:00.000000": dt.date(2000, 2, 29),
        "2004-1-7": dt.date(2004, 1, 7),
        "2004-02-30": None,
        "2004": None,
        "15/06/2004": None,
        "": None,
        " 2004-01-07": None,
        "2004-01-07\n": None,
        "2001-02-29": None,
    }
    frame = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["d"] for r in frame.select("t", date_before_t(F.col("t")).alias("d")).collect()}
    assert got == cases
