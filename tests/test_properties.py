"""Properties: exact rounding against Python fractions, and laws of the reports."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotaline.functions.expressions import pct
from quotaline.plans import jobs


def _expected(n: int, d: int, scale: int):
    if d == 0:
        return None
    exact = Fraction(n * 100 * 10 ** scale, d)
    # Half away from zero on the exact fraction.
    mag = abs(exact)
    rounded = int(mag) + (1 if mag - int(mag) >= Fraction(1, 2) else 0)
    return (rounded if exact >= 0 else -rounded) / 10 ** scale


cents = st.integers(min_value=-10 ** 13, max_value=10 ** 13)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=200, max_size=200))
def test_pct_equals_exact_fraction_rounding(spark, pairs):
    rows = [(Decimal(n) / 100, Decimal(d) / 100) for n, d in pairs]
    rows += [(Decimal(1), Decimal(8)), (Decimal("-0.05"), Decimal("4.00"))]
    df = spark.createDataFrame(rows, "n decimal(18,2), d decimal(18,2)")
    got = [r["p"] for r in df.select(pct("n", "d").alias("p")).collect()]
    for (n, d), p in zip(rows, got):
        want = _expected(int(n * 100), int(d * 100), 2)
        assert p == want, (n, d, p, want)
        if want is not None:
            assert Decimal(str(p)) == Decimal(str(want)).quantize(Decimal("0.01"),
                                                                   rounding=ROUND_HALF_UP)


def test_cohort_horizons_are_nested(spark, sf_root):
    bad = jobs.deal_cohorts_job(spark, sf_root).where(
        ~((F.col("closed_30d") <= F.col("closed_60d")) & (F.col("closed_60d") <= F.col("closed_90d"))
          & (F.col("closed_90d") <= F.col("total_closed"))
          & (F.col("total_closed") <= F.col("deals_created"))))
    assert bad.count() == 0


def test_last_ytd_equals_the_year_total(spark, sf_root):
    mb = jobs.monthly_bookings_job(spark, sf_root)
    totals = mb.groupBy("rep_id", "yr").agg(F.sum("monthly_value").alias("total"),
                                            F.max(F.struct("mn", "region")).alias("last"))
    last = mb.join(totals, ["rep_id", "yr"]).where(
        (F.col("mn") == F.col("last.mn")) & (F.col("region") == F.col("last.region")))
    assert last.where(F.col("ytd_bookings") != F.col("total")).count() == 0
    assert last.count() == totals.count()


def test_feed_profile_conserves_lines(spark, sf_root):
    prof = jobs.activity_feed_profile_job(spark, sf_root)
    assert prof.where(F.col("lines") != F.col("repeated") + F.col("excluded") + F.col("kept")) \
        .count() == 0
    raw = spark.read.parquet(f"{sf_root}/rep_activity.parquet").count()
    assert prof.agg(F.sum("lines")).first()[0] == raw


def test_results_ignore_partitioning(spark, sf_root):
    base = jobs.weekly_activity_trend_job(spark, sf_root)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = jobs.weekly_activity_trend_job(spark, sf_root)
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
