"""Exact percentages, rounding and text cleansing."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotaline.functions.expressions import clean_text, exact_mean, exact_mean_decimal, pct


def _one(spark, expr, n, d, types="n decimal(28,2), d decimal(28,2)"):
    df = spark.createDataFrame([(n, d)], types)
    return df.select(expr(F.col("n"), F.col("d")).alias("x")).collect()[0]["x"]


@pytest.mark.parametrize("n, d, expected", [
    (2, 64, 3.13),            # 3.125 rounds half away from zero
    (-2, 64, -3.13),          # negative ties round away from zero too
    (1, 8, 12.5),
    (1, 3, 33.33),
    (2, 3, 66.67),
    (0, 5, 0.0),
    (5, 0, None),             # zero divisor
    (None, 5, None),
    (5, None, None),
])
def test_pct_of_counts(spark, n, d, expected):
    got = _one(spark, pct, n, d, "n bigint, d bigint")
    assert got == expected


def test_pct_is_exact_on_money(spark):
    # 0.1249996% must round to 0.12, not 0.13 as a double-rounded division would.
    got = _one(spark, pct, Decimal("1249996.00"), Decimal("1000000000000.00"))
    assert got == 0.0
    got = _one(spark, pct, 1249996, 1000000000, "n bigint, d bigint")
    assert got == 0.12
    got = _one(spark, pct, Decimal("12499.96"), Decimal("10000000.00"))
    assert got == 0.12


def test_tiny_negative_is_plain_zero(spark):
    got = _one(spark, pct, Decimal("-0.01"), Decimal("1000000.00"))
    assert got == 0.0 and str(got) == "0.0"
    got = _one(spark, pct, Decimal("0.00"), Decimal("-5.00"))
    assert str(got) == "0.0"


def test_pct_one_decimal(spark):
    assert _one(spark, lambda n, d: pct(n, d, 1), Decimal("88000"), Decimal("90000")) == 97.8
    assert _one(spark, lambda n, d: pct(n, d, 1), Decimal("105"), Decimal("100")) == 105.0


def test_exact_means(spark):
    df = spark.createDataFrame([(Decimal("10.01"), 2), (Decimal("-10.01"), 2)],
                               "s decimal(28,2), n bigint")
    rows = df.select(exact_mean_decimal("s", "n", 2, "decimal(22,2)").alias("m"),
                     exact_mean("s", "n", 1).alias("m1")).collect()
    assert [r["m"] for r in rows] == [Decimal("5.01"), Decimal("-5.01")]
    assert [r["m1"] for r in rows] == [5.0, -5.0]


def test_clean_text_strips_unicode_space(spark):
    # Names padded with spaces, tabs and no-break spaces, made up for the test.
    values = [" Ana ", "\tBo\t", " Cy ", "   ", "", None, "NA", "Dé E"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["c"] for r in df.select(clean_text("v").alias("c")).collect()]
    assert got == ["Ana", "Bo", "Cy", None, None, None, "NA", "Dé E"]


def test_utc_semantics_do_not_follow_the_session_zone(spark):
    from datetime import datetime, timezone
    from quotaline.functions.expressions import utc_date, utc_instant, utc_midnight
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(datetime(2024, 12, 16, 2, 30, tzinfo=timezone.utc),
                                     "2024-03-01 10:00:00")], "t timestamp, s string")
        row = df.select(utc_date("t").alias("d"),
                        F.unix_micros(utc_midnight(F.lit("2024-12-16").cast("date"))).alias("m"),
                        utc_instant(F.to_timestamp("s")).alias("u")).first()
        assert str(row["d"]) == "2024-12-16"
        assert row["m"] == int(datetime(2024, 12, 16, tzinfo=timezone.utc).timestamp()) * 10 ** 6
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert df.select(utc_instant(F.to_timestamp("s")).alias("u")).first()["u"] \
            == datetime(2024, 3, 1, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
