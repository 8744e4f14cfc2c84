"""Late deliveries, failed writes, empty feeds and extreme figures on hand-made rows."""

from __future__ import annotations

import os
import tempfile
import time
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from quotaline.operators.bookings import consistent_performers
from quotaline.operators.quality import check_min_rows, stage_row_counts
from quotaline.sources.sinks import write_exceptions, write_reports

import rows as R
from rows import money


def _land(df, folder: str, age_days: float) -> None:
    df.coalesce(1).write.mode("append").parquet(folder)
    when = time.time() - age_days * 86400
    for name in os.listdir(folder):
        path = f"{folder}/{name}"
        if name.endswith(".parquet") and abs(os.path.getmtime(path) - time.time()) < 3600:
            os.utime(path, (when, when))


def test_failed_report_leaves_earlier_reports(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    good = spark.createDataFrame([("a", 1)], "k string, v int")
    write_reports({"one": good, "two": good}, f"{root}/live", f"{root}/run1")
    bad = good.withColumn("v", F.raise_error(F.lit("made-up failure")).cast("int"))
    with pytest.raises(Exception, match="made-up failure"):
        write_reports({"one": good.withColumn("v", F.lit(2)), "two": bad}, f"{root}/live", f"{root}/run2")
    for name in ("one", "two"):
        assert [tuple(r) for r in spark.read.parquet(f"{root}/live/{name}").collect()] == [("a", 1)]


def test_rerun_without_exceptions_leaves_none(spark):
    root = tempfile.mkdtemp(prefix="log-")
    log = spark.createDataFrame([("feed", "rule")], "source string, rule string")
    write_exceptions(log, root, "run-1")
    path = write_exceptions(log, root, "run-2")
    write_exceptions(log.where("false"), root, "run-2")
    assert [r["run_id"] for r in spark.read.parquet(path).collect()] == ["run-1"]


def test_empty_feed_alerts(spark):
    feed, reps = R.activity(spark, []), R.reps(spark, [{"rep_id": "R1"}])
    assert {(r["row_count"], r["status"]) for r in check_min_rows(feed, reps).collect()} == {(0, "ALERT")}
    stages = stage_row_counts(feed, reps).collect()
    assert [r["validation_status"] for r in stages] == ["Source stage", "OK", "OK", "OK"]


@pytest.mark.parametrize("won, target, expected", [
    ((60830, 60830, 60230), 60000, 101.1),  # 101.05 exactly, though each ratio is periodic
    ((100_000_000,) * 3, 1, 10_000_000_000.0),
])
def test_attainment_is_exact(spark, won, target, expected):
    deals = R.deals(spark, [{"deal_id": i, "rep_id": "R1", "booking_status": "Closed Won", "booking_value": money(v),
                             "booking_date": date(2024, i, 15)} for i, v in enumerate(won, 1)])
    quota = R.quota(spark, [{"rep_id": "R1", "quota_year": 2024, "quota_month": i, "monthly_quota": money(target)}
                            for i in (1, 2, 3)])
    out = consistent_performers(deals, quota, R.reps(spark, [{"rep_id": "R1"}]), date(2024, 12, 31)).collect()
    assert [r["avg_attainment_pct"] for r in out] == [expected]
