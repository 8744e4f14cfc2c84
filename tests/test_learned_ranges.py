"""Learned ranges against sorting all earlier values, and runs that read only new deliveries."""

from __future__ import annotations

import math
import random
import tempfile
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from quotaline.operators.cleansing import ACTIVITY_MEASURES, activity_for_reports
from quotaline.plans.ranges import check_learned_ranges_job, check_new_deliveries
from quotaline.sources.tables import Tables

import rows as R
from rows import money


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_ranges_and_counts_against_sorting(spark, data_dir, sub):
    t = Tables(spark, f"{data_dir}/{sub}")
    files = t.feed_arrivals.select(F.col("file_name").alias("source_file"), "cycle_date").distinct()
    rows = activity_for_reports(t.rep_activity).join(files, "source_file").select("cycle_date", *ACTIVITY_MEASURES).toPandas()
    got = {(r["cycle_date"], r["measure"]): r for r in check_learned_ranges_job(spark, f"{data_dir}/{sub}").collect()}
    cycles = sorted(rows["cycle_date"].unique())
    assert set(got) == {(c, m) for c in cycles for m in ACTIVITY_MEASURES}
    for (cycle, measure), r in got.items():
        own = rows.loc[rows["cycle_date"] == cycle, measure]
        past = rows.loc[rows["cycle_date"] < cycle, measure]
        assert (r["row_count"], r["history_rows"]) == (len(own), len(past))
        if not len(past):
            assert (r["low"], r["high"], r["outside"], r["status"]) == (None, None, 0, "No baseline")
            continue
        for q, found in ((0.005, r["low"]), (0.995, r["high"])):
            first, last = int((past < found).sum()) + 1, int((past <= found).sum())
            slack, rank = max(1, 0.002 * len(past)), math.ceil(q * len(past))
            assert first <= last and first - slack <= rank <= last + slack
        outside = int(((own < r["low"]) | (own > r["high"])).sum())
        assert (r["outside"], r["status"]) == (outside, "ALERT" if outside * 100 > 3 * len(own) else "OK")


def test_a_shifted_delivery_is_flagged_without_reading_earlier_files(spark):
    rng = random.Random(5)
    monday = date(2024, 1, 1)

    def delivery(week: int, shift: int = 0):
        return R.activity(spark, [{"activity_id": i, "source_file": f"f{week}", "calls_made": rng.randrange(10) + shift,
                                   "booking_value": money(rng.randrange(100))} for i in range(200)])

    arrivals = R.arrivals(spark, [{"file_name": f"f{week}", "cycle_date": monday + timedelta(7 * week)} for week in range(3)])
    folder = tempfile.mkdtemp(prefix="ranges-")
    first = check_new_deliveries(spark, delivery(0).union(delivery(1)), arrivals.where("file_name <> 'f2'"), folder)
    assert {r["status"] for r in first.collect()} == {"No baseline", "OK"}
    second = check_new_deliveries(spark, delivery(2, shift=5), arrivals, folder)  # the earlier files are gone
    assert {r["history_rows"] for r in second.collect()} == {400}
    assert [(r["rule"], r["action"], r["record_key"]) for r in spark.read.parquet(f"{folder}/exception_log").collect()] == [
        ("learned_range:calls_made", "flag", "2024-01-15")]
    assert check_new_deliveries(spark, delivery(2), arrivals, folder).count() == 0
