"""Physical plans: no Python in the hot path, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from quotaline.plans import jobs

BATCH_JOBS = sorted(n for n in dir(jobs) if n.endswith("_job"))
LEARNED = {"deal_win_probability_job", "next_month_bookings_forecast_job"}


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in BATCH_JOBS if n not in LEARNED])
def test_plan_has_no_python_and_no_cartesian(spark, sf_root, name):
    plan = _plan(getattr(jobs, name)(spark, sf_root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_trailing_week_filter_reaches_the_scan(spark, sf_root):
    plan = _plan(jobs.weekly_rep_kpis_job(spark, sf_root))
    pushed = plan.split("PushedFilters: ")[1].split("], ReadSchema")[0]
    assert "GreaterThan(week_start_date,2024-12-02)" in pushed
    assert "Or(IsNull(record_status),Not(In(record_status, [Deleted,Test])))" in pushed


def test_year_filter_is_a_pushed_range(spark, sf_root):
    plan = _plan(jobs.team_bookings_share_job(spark, sf_root))
    assert "GreaterThanOrEqual(booking_date,2024-01-01)" in plan
    assert "LessThan(booking_date,2025-01-01)" in plan


def test_scans_read_only_the_columns_used(spark, sf_root):
    plan = _plan(jobs.region_quarter_rollup_job(spark, sf_root))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "notes" not in schema and "rep_name" not in schema
    assert "booking_value" in schema and "region" in schema


def test_windows_run_on_aggregated_rows(spark, sf_root):
    # The organisation-wide rank has no partition key; it must sit above the
    # per-rep aggregate, never directly over the activity scan.
    plan = _plan(jobs.rep_leaderboard_job(spark, sf_root))
    window_at = plan.index("Window [rank(")
    assert "HashAggregate" in plan[window_at:]


def test_counting_accounts_at_every_level_repeats_no_rows(spark, sf_root):
    # Distinct counts of several columns in one aggregate copy every row for each of them.
    assert "Expand" not in _plan(jobs.leadership_rollup_job(spark, sf_root))


def test_deal_merge_passes_no_table_through_the_driver(spark, sf_root):
    assert "BroadcastExchange" not in _plan(jobs.merge_deal_changes_job(spark, sf_root))
