"""Approximate reports against brute-force exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotaline.operators.cleansing import active_deals, ingest_activity
from quotaline.plans import jobs
from quotaline.sources.tables import Tables


@pytest.mark.parametrize("sub", ["sf0.01", "sf0.1"])
def test_accounts_touched_error_bounds(spark, data_dir, sub):
    root = f"{data_dir}/{sub}"
    est = jobs.approx_accounts_touched_job(spark, root)
    exact = (ingest_activity(Tables(spark, root).rep_activity)
             .groupBy("rep_id", "week_start_date")
             .agg(F.count_distinct("account_id").alias("exact"),
                  F.count(F.lit(1)).alias("rows")))
    both = est.join(exact, ["rep_id", "week_start_date"], "full_outer")
    err = F.abs(F.col("accounts_touched") - F.col("exact")) / F.greatest(F.col("exact"), F.lit(1))
    stats = both.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("accounts_touched").isNull() | F.col("exact").isNull())
                     .alias("missing"),
                     F.count_if(F.col("activity_rows") != F.col("rows")).alias("bad_rows"),
                     F.count_if(err <= 0.05).alias("within5"),
                     F.max(err).alias("worst")).first()
    assert stats["missing"] == 0 and stats["bad_rows"] == 0
    assert stats["within5"] >= 0.95 * stats["n"]
    assert stats["worst"] <= 0.15


def test_deal_size_quantiles_follow_the_rank_rule(spark, sf_root):
    est = jobs.approx_deal_size_quantiles_job(spark, sf_root)
    t = Tables(spark, sf_root)
    won = (active_deals(t.deals)
           .where((F.col("booking_status") == "Closed Won") & F.col("booking_date").isNotNull()
                  & F.col("booking_value").isNotNull())
           .select("region", F.year("booking_date").alias("yr"),
                   F.quarter("booking_date").alias("qtr"), "booking_value"))
    w = Window.partitionBy("region", "yr", "qtr").orderBy("booking_value")
    ranked = won.withColumns({"lo": F.rank().over(w), "hi": F.count(F.lit(1)).over(
        w.rangeBetween(Window.unboundedPreceding, Window.currentRow)),
        "n": F.count(F.lit(1)).over(Window.partitionBy("region", "yr", "qtr"))})
    # Each value occupies ranks lo..hi; the estimate must sit within the allowed
    # distance of ceil(q * n).
    for q, col in ((0.5, "p50"), (0.9, "p90")):
        cand = ranked.join(est, ["region", "yr", "qtr"]).where(
            F.col("booking_value") == F.col(col))
        target = F.ceil(F.lit(q) * F.col("n"))
        slack = F.greatest(F.lit(1), F.ceil(F.col("n") * F.lit(0.01)))
        ok = cand.where((F.col("lo") - slack <= target) & (target <= F.col("hi") + slack))
        assert ok.select("region", "yr", "qtr").distinct().count() == est.count()
    assert est.agg(F.sum("deals")).first()[0] == won.count()
    assert math.isfinite(est.agg(F.max("p90")).first()[0])


def test_large_sets_stay_within_bounds(spark):
    from quotaline.operators.activity import approx_accounts_touched
    ids = spark.range(0, 3_000_000)
    big = ids.select(F.lit("R1").alias("rep_id"),
                     F.expr("date_add(date'2024-01-01', cast(id % 6 as int) * 7)")
                     .alias("week_start_date"),
                     F.concat(F.lit("A"), F.col("id").cast("string")).alias("account_id"))
    est = approx_accounts_touched(big)
    err = F.abs(F.col("accounts_touched") - F.lit(500_000)) / F.lit(500_000)
    assert est.where(err > 0.05).count() == 0
