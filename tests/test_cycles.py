"""Reporting cycles end to end: publish, hold, and the log of every run."""

from __future__ import annotations

import os
import tempfile
from datetime import date

from pyspark.sql import functions as F

from quotaline.plans import cycles
from quotaline.sources.tables import TABLES, table_path

import rows as R
from rows import utc


def _snapshot(folder: str) -> dict[str, float]:
    out = {}
    for base, _, files in os.walk(folder):
        for f in files:
            path = os.path.join(base, f)
            out[path] = os.path.getmtime(path)
    return out


def test_held_cycle_leaves_published_reports_untouched(spark, data_dir):
    root = tempfile.mkdtemp(prefix="cycle-root-")
    src = f"{data_dir}/sf0.001"
    for name in TABLES:
        if name != "feed_arrivals":
            spark.read.parquet(table_path(src, name)).write.parquet(table_path(root, name))
    activity = spark.read.parquet(table_path(root, "rep_activity"))
    counts = {r["source_file"]: r["count"] for r in activity.groupBy("source_file").count().collect()}
    on_time, late = "rep_activity_20241230_b0000.csv", "rep_activity_20241223_b0000.csv"
    # A made-up manifest: one file on time for 2024-12-30, one late for 2024-12-23.
    R.arrivals(spark, [
        {"file_name": on_time, "cycle_date": date(2024, 12, 30), "due_at": utc(2024, 12, 30, 6),
         "arrived_at": utc(2024, 12, 30, 5), "declared_rows": counts.get(on_time, 0)},
        {"file_name": late, "cycle_date": date(2024, 12, 23), "due_at": utc(2024, 12, 23, 6),
         "arrived_at": utc(2024, 12, 23, 9), "declared_rows": counts.get(late, 0)},
    ]).write.parquet(table_path(root, "feed_arrivals"))

    out = tempfile.mkdtemp(prefix="cycle-out-")
    first = cycles.weekly_cycle(spark, root, out, cycle_date=date(2024, 12, 30), run_id="run-a")
    assert first.publish
    assert "weekly_rep_activity_dashboard" in first.written
    dashboard = spark.read.option("header", True).csv(first.written["weekly_rep_activity_dashboard"])
    assert dashboard.count() > 0 and "attainment_pct" in dashboard.columns
    before = _snapshot(f"{out}/reports")

    second = cycles.weekly_cycle(spark, root, out, cycle_date=date(2024, 12, 23), run_id="run-b")
    assert not second.publish
    held = {r["dimension"]: r for r in second.gate}
    assert held["timeliness"]["status"] == "fail" and held["timeliness"]["action"] == "hold"
    assert set(second.written) == {"exception_log"}
    assert _snapshot(f"{out}/reports") == before

    log = spark.read.parquet(f"{out}/exception_log")
    runs = {r["run_id"] for r in log.select("run_id").distinct().collect()}
    assert runs == {"run-a", "run-b"}
    excluded = activity.where(F.col("record_status").isin("Test", "Deleted")).distinct().count()
    logged = log.where((F.col("run_id") == "run-b") & (F.col("source") == "rep_activity")
                       & (F.col("rule") == "excluded_status")).count()
    assert logged == excluded
    run_b_rows = log.where(F.col("run_id") == "run-b").count()

    # Rerunning the same cycle replaces its own log rows and keeps the other run's.
    again = cycles.weekly_cycle(spark, root, out, cycle_date=date(2024, 12, 23), run_id="run-b")
    assert not again.publish
    fresh = spark.read.parquet(f"{out}/exception_log")
    assert fresh.where(F.col("run_id") == "run-b").count() == run_b_rows
    assert fresh.where(F.col("run_id") == "run-a").count() > 0


def test_monthly_cycle_merges_deal_changes_and_publishes(spark, data_dir):
    root = tempfile.mkdtemp(prefix="monthly-root-")
    src = f"{data_dir}/sf0.001"
    for name in TABLES:
        if name != "feed_arrivals":
            spark.read.parquet(table_path(src, name)).write.parquet(table_path(root, name))
    # A made-up manifest with nothing due in the cycle: every check that holds passes.
    R.arrivals(spark, [{"file_name": "elsewhere.csv", "cycle_date": date(2024, 6, 3),
                        "arrived_at": utc(2024, 6, 3, 5)}]).write.parquet(
        table_path(root, "feed_arrivals"))
    out = tempfile.mkdtemp(prefix="monthly-out-")
    result = cycles.monthly_cycle(spark, root, out, cycle_date=date(2025, 1, 1), run_id="m-1")
    assert result.publish
    for name in ("monthly_bookings_file", "monthly_forecasting_file", "monthly_commission_register"):
        assert name in result.written
        assert spark.read.option("header", True).csv(result.written[name]).count() > 0
    merged = spark.read.parquet(f"{out}/runs/m-1/cleansed/deals")
    assert merged.count() == merged.select("deal_id").distinct().count()
    assert merged.count() >= spark.read.parquet(table_path(root, "deals")).count()


def test_monthly_reports_are_published_in_reading_order(spark, data_dir):
    out = tempfile.mkdtemp(prefix="cycle-out-")
    done = cycles.monthly_cycle(spark, f"{data_dir}/sf0.001", out, fmt="parquet")
    assert done.publish

    def rows(name: str, *columns: str) -> list[tuple]:
        files = sorted(f for f in os.listdir(done.written[name]) if f.endswith(".parquet"))
        return [tuple(r) for f in files for r in spark.read.parquet(f"{done.written[name]}/{f}").select(*columns).collect()]

    for name, columns in (("monthly_bookings_file_cohorts", ("cohort_yr", "cohort_mn")),
                          ("monthly_bookings_file_region_quarter", ("region", "yr", "qtr")),
                          ("monthly_commission_register_flat_rate", ("rep_id", "month"))):
        found = rows(name, *columns)
        assert found and found == sorted(found), name
