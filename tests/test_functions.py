"""Column helpers against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import exact_ratio, file_slug, money_compact, money_full, months_apart, title_case, utc_date


def _python_ratio(n: Decimal, d: Decimal, places: int, factor: int) -> Decimal | None:
    if d == 0:
        return None
    q = Decimal(factor) * n / d
    exact = (Decimal(factor) * n * 10**places) / d
    # Decimal division above is inexact for long expansions; round the
    # integer-scaled quotient from the exact fraction instead.
    num, den = Decimal(factor) * n * 10**places, d
    sign = -1 if (num < 0) != (den < 0) else 1
    num, den = abs(num), abs(den)
    whole = (2 * num + den) // (2 * den)
    del q, exact
    return (sign * whole).scaleb(-places)


def test_exact_ratio_matches_exact_fractions(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        n = Decimal(rng.randint(-10**12, 10**12)).scaleb(-2)
        d = Decimal(rng.choice([0, rng.randint(-10**9, 10**9), rng.randint(1, 9)])).scaleb(-2)
        rows.append((n, d))
    # Ties: exactly half a cent away from zero in both directions.
    rows += [(Decimal("0.05"), Decimal("10.00")), (Decimal("-0.05"), Decimal("10.00")), (Decimal("1.00"), Decimal("8.00"))]
    schema = T.StructType([T.StructField("n", T.DecimalType(22, 2)), T.StructField("d", T.DecimalType(22, 2))])
    df = spark.createDataFrame(rows, schema)
    got = df.select(
        "n",
        "d",
        exact_ratio("n", "d", 2, num_scale=2, den_scale=2, factor=100).alias("pct"),
        exact_ratio("n", "d", 1, num_scale=2, den_scale=2).alias("one"),
    ).collect()
    for r in got:
        assert r["pct"] == _python_ratio(r["n"], r["d"], 2, 100), r
        assert r["one"] == _python_ratio(r["n"], r["d"], 1, 1), r


def test_exact_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 1000), (-5, 1000), (1, 0), (None, 3)], "n long, d long")
    got = [r[0] for r in df.select(exact_ratio("n", "d", 2, num_scale=0)).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.01"), Decimal("-0.01"), None, None]
    expected = Decimal(1) / Decimal(8)
    assert expected.quantize(Decimal("0.01"), ROUND_HALF_UP) == Decimal("0.13")


def test_title_case_words_of_any_script(spark):
    # Made-up names with odd casing, punctuation and spacing.
    cases = {
        "o'BRIEN": "O'Brien",
        "mary-jane": "Mary-Jane",
        "ÉLISE": "Élise",
        "\tanna": "\tAnna",
        "van der BERG": "Van Der Berg",
        "x2y 3RD": "X2y 3rd",
        "": "",
        "--": "--",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", title_case("s").alias("t")).collect()}
    for raw, want in cases.items():
        assert got[raw] == want
    assert got[None] is None


def test_money_text(spark):
    rows = [
        (Decimal("1234.5"),),
        (Decimal("-1234.5"),),
        (Decimal("999990"),),
        (Decimal("1234567.89"),),
        (Decimal("1234999.99"),),
        (Decimal("999.5"),),
        (Decimal("998.5"),),
        (Decimal("0"),),
        (None,),
    ]
    df = spark.createDataFrame(rows, "x decimal(22,2)")
    got = [(r[0], r[1]) for r in df.select(money_full("x"), money_compact("x")).collect()]
    assert got == [
        ("$1,234.50", "$1.2K"),
        ("$-1,234.50", "$-1.2K"),
        ("$999,990.00", "$1000.0K"),
        ("$1,234,567.89", "$1.23M"),
        ("$1,234,999.99", "$1.23M"),
        ("$999.50", "$1,000"),
        ("$998.50", "$998"),
        ("$0.00", "$0"),
        (None, None),
    ]


def test_dates(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 1, 23, 30), dt.date(2024, 1, 31), dt.date(2023, 11, 2))],
        "ts timestamp, a date, b date",
    )
    r = df.select(utc_date("ts").alias("d"), months_apart("a", "b").alias("m")).first()
    assert r["d"] == dt.date(2024, 3, 1)
    assert r["m"] == 2


def test_file_slug():
    assert file_slug("02 Monthly Revenue Trend") == "02_monthly_revenue_trend"
    assert file_slug("03 Month-over-Month Revenue Growth") == "03_month_over_month_revenue_growth"
    assert file_slug("__A  b!!") == "a_b"
