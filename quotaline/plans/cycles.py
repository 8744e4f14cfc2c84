"""The weekly and monthly reporting cycles.

A cycle ingests its feeds once, writes the cleansed tables under its run
folder and reads them back, so every check and report shares one cleansed
copy instead of re-reading and re-deduplicating the raw feed (and lineage is
cut at that point). The checks feed the validation gate; only its four-row
verdict is collected on the Spark driver. The exception log is always
written, under the run's id; the reports are written, overwritten, only
when the gate publishes, so a held cycle leaves earlier reports untouched.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaline.operators import activity as act
from quotaline.operators import bookings as bk
from quotaline.operators import commission as cm
from quotaline.operators import quality as qa
from quotaline.operators import reconcile as rc
from quotaline.functions.expressions import kept_status, line_copies
from quotaline.operators.cleansing import (active_deals, cleanse_activity_lines,
                                           cleanse_sponsorship_lines, ingest_commission,
                                           distinct_forecasts, ingest_forecast)
from quotaline.operators.deal_changes import conform_deal_changes, merge_deal_changes
from quotaline.session import new_work_dir
from quotaline.sources.sinks import write_exceptions, write_reports, write_table
from quotaline.sources.tables import Tables

WEEKLY_CYCLE = date(2024, 12, 30)
MONTHLY_CYCLE = date(2025, 1, 1)


@dataclass
class CycleResult:
    """What a cycle decided and wrote: the gate's rows and each output's path."""

    run_id: str
    out_root: str
    gate: list[dict]
    publish: bool
    written: dict[str, str] = field(default_factory=dict)


def run_at_for(cycle_date: date) -> datetime:
    """Checks of a cycle look at the feeds as of midnight UTC after its date."""
    return datetime.combine(cycle_date + timedelta(days=1), time(0), tzinfo=timezone.utc)


def _gate(completeness: DataFrame, timeliness: DataFrame, ranges: DataFrame,
          reconciliation: DataFrame, arrivals: DataFrame, cycle_date: date) -> list[dict]:
    verdict = qa.validation_gate(completeness, timeliness, ranges, reconciliation, arrivals,
                                 cycle_date)
    return [r.asDict() for r in verdict.collect()]


@dataclass
class Staged:
    """The cleansed inputs of one run, written once under its folder."""

    kept: DataFrame            # cleansed activity rows
    activity_excluded: DataFrame
    sponsorships: DataFrame    # cleansed sponsorship rows
    sponsorship_excluded: DataFrame
    deals: DataFrame
    checks: dict


def _stage(spark: SparkSession, t: Tables, run_dir: str, cycle_date: date,
           deals: DataFrame | None = None) -> Staged:
    """Write distinct feed lines once, derive kept and excluded rows and the four checks.

    The activity feed is de-duplicated in one shuffle and written with its copy
    count, partitioned by whether the line is kept; kept rows are cleansed on
    read (a projection), excluded rows feed the exception log, and per-file
    line counts for the completeness check come from the same table.
    """
    lines_path = write_table(line_copies(t.rep_activity).withColumn("kept", kept_status()),
                             f"{run_dir}/staged/rep_activity_lines", partition_by=["kept"])
    is_kept = F.col("kept").cast("boolean")  # partition values read back as text
    lines = spark.read.parquet(lines_path)
    kept = cleanse_activity_lines(lines.where(is_kept))
    activity_excluded = lines.where(~is_kept).drop("kept", "copies")
    spons_path = write_table(line_copies(t.sponsorships).withColumn("kept", kept_status()),
                             f"{run_dir}/staged/sponsorship_lines", partition_by=["kept"])
    spons_lines = spark.read.parquet(spons_path)
    spons = cleanse_sponsorship_lines(spons_lines.where(is_kept))
    spons_excluded = spons_lines.where(~is_kept).drop("kept", "copies")
    activity_counts = (lines.groupBy("source_file").agg(F.sum("copies").alias("loaded_rows"))
                       .withColumn("table_feed", F.lit("rep_activity")))
    change_counts = (t.deal_changes.groupBy("source_file")
                     .agg(F.count(F.lit(1)).alias("loaded_rows"))
                     .withColumn("table_feed", F.lit("revenue_bookings")))
    deals = active_deals(t.deals if deals is None else deals)
    booked = bk.booked_revenue_by_account(deals, t.accounts)
    checks = {
        "completeness": qa.completeness_of(t.feed_arrivals,
                                           activity_counts.unionByName(change_counts)),
        "timeliness": qa.check_timeliness(t.feed_arrivals, run_at_for(cycle_date)),
        "ranges": act.check_ranges(kept),
        "reconciliation": rc.reconcile_revenue(spons, booked),
    }
    return Staged(kept, activity_excluded, spons, spons_excluded, deals, checks)


def _exceptions(staged: Staged, changes_rejected: DataFrame, quota: DataFrame) -> DataFrame:
    return qa.exception_log(
        activity_excluded=staged.activity_excluded,
        sponsorship_excluded=staged.sponsorship_excluded,
        changes_rejected=changes_rejected, duplicate_quota=cm.duplicate_quota_keys(quota),
        reconciliation=staged.checks["reconciliation"], activity_kept=staged.kept)


def _gate_of(staged: Staged, arrivals: DataFrame, cycle_date: date) -> list[dict]:
    c = staged.checks
    return _gate(c["completeness"], c["timeliness"], c["ranges"], c["reconciliation"],
                 arrivals, cycle_date)


def weekly_cycle(spark: SparkSession, root: str, out_root: str,
                 cycle_date: date = WEEKLY_CYCLE, run_id: str | None = None,
                 fmt: str = "csv") -> CycleResult:
    """Monday cycle: ingest weekly feeds, check, publish the two weekly reports."""
    run_id = run_id or f"weekly-{cycle_date.isoformat()}-{uuid.uuid4().hex[:8]}"
    run_dir = f"{out_root}/runs/{run_id}"
    t = Tables(spark, root)
    staged = _stage(spark, t, run_dir, cycle_date)
    kept, deals = staged.kept, staged.deals
    gate = _gate_of(staged, t.feed_arrivals, cycle_date)
    publish = all(r["publish"] for r in gate)
    rejected = conform_deal_changes(t.deal_changes).rejected
    result = CycleResult(run_id, out_root, gate, publish)
    result.written["exception_log"] = write_exceptions(
        _exceptions(staged, rejected, t.quota), out_root, run_id)
    if publish:
        reps = t.reps
        reports = {
            "weekly_rep_activity_dashboard": (act.weekly_rep_dashboard(kept, reps),
                                              ["week_start_date", "rep_id"]),
            "weekly_rep_activity_dashboard_kpis": (act.weekly_rep_kpis(kept, reps, cycle_date),
                                                   [F.desc("week_start_date"),
                                                    F.desc("total_closed")]),
            "weekly_rep_activity_dashboard_leaderboard": (
                act.rep_leaderboard(kept, reps, cycle_date), ["manager_name", "team_rank"]),
            "weekly_sales_progression_tracker": (act.weekly_activity_trend(kept, reps),
                                                 ["rep_id", F.desc("week_start_date")]),
            "weekly_sales_progression_tracker_declines": (
                act.declining_activity(kept, reps, cycle_date), ["rep_id"]),
            "weekly_sales_progression_tracker_stale_deals": (
                bk.stale_open_deals(deals, act.account_engagement(kept), cycle_date),
                [F.desc_nulls_first("days_since_activity"), "deal_id"]),
        }
        result.written.update(write_reports(reports, f"{out_root}/reports", f"{out_root}/runs/{run_id}/reports", fmt))
    return result


def monthly_cycle(spark: SparkSession, root: str, out_root: str,
                  cycle_date: date = MONTHLY_CYCLE, run_id: str | None = None,
                  fmt: str = "csv") -> CycleResult:
    """First-working-day cycle: ingest monthly feeds, check, publish three reports.

    The deal export is conformed and merged into the deal snapshot; the
    merged table, written once under the run, feeds the bookings and
    commission reports.
    """
    run_id = run_id or f"monthly-{cycle_date.isoformat()}-{uuid.uuid4().hex[:8]}"
    run_dir = f"{out_root}/runs/{run_id}"
    t = Tables(spark, root)
    changes = conform_deal_changes(t.deal_changes)
    merged_path = write_table(merge_deal_changes(t.deals, changes.accepted, t.reps),
                              f"{run_dir}/cleansed/deals")
    staged = _stage(spark, t, run_dir, cycle_date, deals=spark.read.parquet(merged_path))
    write_table(ingest_forecast(t.forecasts), f"{run_dir}/cleansed/forecasts")
    commission_path = write_table(ingest_commission(t.commission_feed),
                                  f"{run_dir}/cleansed/commission_feed")
    deals = staged.deals
    gate = _gate_of(staged, t.feed_arrivals, cycle_date)
    publish = all(r["publish"] for r in gate)
    result = CycleResult(run_id, out_root, gate, publish)
    result.written["exception_log"] = write_exceptions(
        _exceptions(staged, changes.rejected, t.quota), out_root, run_id)
    if publish:
        reps, quota = t.reps, t.quota
        forecasts = distinct_forecasts(t.forecasts)  # a missing figure stays missing in the variances
        as_of = cycle_date - timedelta(days=1)
        reports = {
            "monthly_bookings_file": (bk.monthly_bookings(deals, quota, reps),
                                      ["yr", "mn", F.desc("monthly_value")]),
            "monthly_bookings_file_team_share": (bk.team_bookings_share(deals, reps, as_of),
                                                 ["manager_name", "team_rank"]),
            "monthly_bookings_file_cohorts": (bk.deal_cohorts(deals), ["cohort_yr", "cohort_mn"]),
            "monthly_bookings_file_region_quarter": (bk.region_quarter_rollup(deals),
                                                     ["region", "yr", "qtr"]),
            "monthly_forecasting_file": (cm.forecast_variance(forecasts),
                                         [F.desc("forecast_month"),
                                          F.desc(F.abs(F.col("cy_variance_pct")))]),
            "monthly_forecasting_file_managers": (cm.manager_forecast_rollup(forecasts),
                                                  ["manager_name", "forecast_month"]),
            "monthly_commission_register": (cm.commission_register(deals, reps),
                                            ["yr", "mn", F.desc("commission_earned")]),
            "monthly_commission_register_consistent": (
                bk.consistent_performers(deals, quota, reps, as_of),
                [F.desc("avg_attainment_pct"), "rep_id"]),
            "monthly_commission_register_flat_rate": (
                cm.flat_rate_commission(spark.read.parquet(commission_path)), ["rep_id", "month"]),
        }
        result.written.update(write_reports(reports, f"{out_root}/reports", f"{out_root}/runs/{run_id}/reports", fmt))
    return result


def publish_reports(spark: SparkSession, root: str, out_root: str,
                    cycle_date: date = WEEKLY_CYCLE, fmt: str = "csv",
                    monthly_date: date = MONTHLY_CYCLE) -> CycleResult:
    """The five named reports, written with headers only when the gate publishes.

    The monthly reports also need the gate of the monthly delivery, due by ``monthly_date``.
    """
    run_id = f"publish-{cycle_date.isoformat()}-{uuid.uuid4().hex[:8]}"
    t = Tables(spark, root)
    staged = _stage(spark, t, f"{out_root}/runs/{run_id}", cycle_date)
    kept, deals = staged.kept, staged.deals
    gate = _gate_of(staged, t.feed_arrivals, cycle_date)
    publish = all(r["publish"] for r in gate)
    result = CycleResult(run_id, out_root, gate, publish)
    if publish:
        reps, quota = t.reps, t.quota
        reports = {
            "weekly_rep_activity_dashboard": (act.weekly_rep_dashboard(kept, reps),
                                              ["week_start_date", "rep_id"]),
            "weekly_sales_progression_tracker": (act.weekly_activity_trend(kept, reps),
                                                 ["rep_id", F.desc("week_start_date")]),
            "monthly_bookings_file": (bk.monthly_bookings(deals, quota, reps),
                                      ["yr", "mn", F.desc("monthly_value")]),
            "monthly_forecasting_file": (cm.forecast_variance(distinct_forecasts(t.forecasts)),
                                         [F.desc("forecast_month"),
                                          F.desc(F.abs(F.col("cy_variance_pct")))]),
            "monthly_commission_register": (cm.commission_register(deals, reps),
                                            ["yr", "mn", F.desc("commission_earned")]),
        }
        if not all(r["publish"] for r in _gate_of(staged, t.feed_arrivals, monthly_date)):
            reports = {name: r for name, r in reports.items() if not name.startswith("monthly_")}
        result.written.update(write_reports(reports, f"{out_root}/reports", f"{out_root}/runs/{run_id}/reports", fmt))
    return result


def _outcome(spark: SparkSession, result: CycleResult) -> DataFrame:
    """The gate's rows with the run id, the verdict and the outputs written."""
    outputs = sorted(result.written)
    rows = [(r["dimension"], r["failed_count"], r["action"], r["status"], result.publish,
             result.run_id, outputs) for r in result.gate]
    return spark.createDataFrame(
        rows, "dimension string, failed_count bigint, action string, status string, "
              "publish boolean, run_id string, outputs array<string>")


def weekly_reporting_cycle_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the weekly cycle into a fresh folder under the session's checkpoint root."""
    return _outcome(spark, weekly_cycle(spark, root, new_work_dir(spark, "weekly-cycle")))


def monthly_reporting_cycle_job(spark: SparkSession, root: str) -> DataFrame:
    return _outcome(spark, monthly_cycle(spark, root, new_work_dir(spark, "monthly-cycle")))


def publish_reports_job(spark: SparkSession, root: str) -> DataFrame:
    return _outcome(spark, publish_reports(spark, root, new_work_dir(spark, "publish")))
