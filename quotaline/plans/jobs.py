"""Ready-to-run jobs: each reads the tables under ``root`` and returns one report.

Every job takes ``(spark, root)``, where ``root`` holds one Parquet table per
feed (``<root>/<table>.parquet``), and returns a lazy DataFrame; nothing is
computed until the caller writes or collects it. Parameters keep the
operators' defaults; call the operators directly to change them.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from quotaline.operators import activity as act
from quotaline.operators import bookings as bk
from quotaline.operators import commission as cm
from quotaline.operators import history as hi
from quotaline.operators import models as ml
from quotaline.operators import quality as qa
from quotaline.operators import reconcile as rc
from quotaline.operators.cleansing import (active_deals, activity_for_reports,
                                           distinct_forecasts, ingest_activity,
                                           ingest_commission, ingest_forecast,
                                           ingest_sponsorships, split_activity,
                                           split_sponsorships)
from quotaline.operators.deal_changes import (conform_deal_changes, merge_deal_changes,
                                              stage_transitions)
from quotaline.functions.expressions import distinct_lines
from quotaline.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _activity(t: Tables) -> DataFrame:
    return activity_for_reports(t.rep_activity)


def _deals(t: Tables) -> DataFrame:
    return active_deals(t.deals)


# Cleansing --------------------------------------------------------------

def ingest_activity_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleansed activity: distinct kept lines, names trimmed, measures zero-filled."""
    return ingest_activity(_t(spark, root).rep_activity)


def ingest_commission_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_commission(_t(spark, root).commission_feed)


def ingest_forecast_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_forecast(_t(spark, root).forecasts)


def ingest_sponsorship_export_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_sponsorships(_t(spark, root).sponsorships)


def ingest_deal_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return conform_deal_changes(_t(spark, root).deal_changes).accepted


def merge_deal_changes_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return merge_deal_changes(t.deals, conform_deal_changes(t.deal_changes).accepted, t.reps)


def stage_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    return stage_transitions(conform_deal_changes(_t(spark, root).deal_changes).accepted)


# Weekly activity reports -------------------------------------------------

def weekly_rep_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return act.weekly_rep_kpis(_activity(t), t.reps)


def rep_leaderboard_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return act.rep_leaderboard(_activity(t), t.reps)


def weekly_activity_trend_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return act.weekly_activity_trend(_activity(t), t.reps)


def declining_activity_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return act.declining_activity(_activity(t), t.reps)


def weekly_rep_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return act.weekly_rep_summary(_activity(t), t.reps)


def weekly_rep_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return act.weekly_rep_dashboard(_activity(t), t.reps)


def rep_week_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return act.rep_week_rollup(_activity(_t(spark, root)))


def activity_with_quota_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return act.activity_with_quota(_activity(t), t.quota, t.reps)


def account_engagement_job(spark: SparkSession, root: str) -> DataFrame:
    return act.account_engagement(_activity(_t(spark, root)))


def manager_weekly_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return act.manager_weekly_rollup(_activity(t), t.reps)


def decline_streaks_job(spark: SparkSession, root: str) -> DataFrame:
    return act.decline_streaks(_activity(_t(spark, root)))


def approx_accounts_touched_job(spark: SparkSession, root: str) -> DataFrame:
    return act.approx_accounts_touched(_activity(_t(spark, root)))


def late_activity_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return act.late_activity_rows(_activity(_t(spark, root)))


def check_ranges_job(spark: SparkSession, root: str) -> DataFrame:
    return act.check_ranges(_activity(_t(spark, root)))


def unmatched_activity_quota_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return act.unmatched_activity_quota(_activity(t), t.quota)


# Bookings reports ---------------------------------------------------------

def monthly_bookings_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return bk.monthly_bookings(_deals(t), t.quota, t.reps)


def team_bookings_share_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return bk.team_bookings_share(_deals(t), t.reps)


def deal_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return bk.deal_cohorts(_deals(_t(spark, root)))


def lapsed_reps_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return bk.lapsed_reps(_deals(t), t.reps)


def consistent_performers_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return bk.consistent_performers(_deals(t), t.quota, t.reps)


def stale_open_deals_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return bk.stale_open_deals(_deals(t), act.account_engagement(_activity(t)))


def region_quarter_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return bk.region_quarter_rollup(_deals(_t(spark, root)))


def booked_revenue_by_account_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return bk.booked_revenue_by_account(_deals(t), t.accounts)


def deal_age_job(spark: SparkSession, root: str) -> DataFrame:
    return bk.deal_age(_deals(_t(spark, root)))


def quota_attainment_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return bk.quota_attainment(t.quota, _deals(t), t.reps)


def win_rate_by_region_quarter_job(spark: SparkSession, root: str) -> DataFrame:
    return bk.win_rate_by_region_quarter(_deals(_t(spark, root)))


def deal_region_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return bk.deal_region_mismatch(_deals(t), t.reps)


def yoy_team_bookings_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return bk.yoy_team_bookings(_deals(t), t.reps)


def approx_deal_size_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return bk.approx_deal_size_quantiles(_deals(_t(spark, root)))


def open_deal_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return bk.open_deal_coverage(_deals(t), t.quota, t.reps)


def rep_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return bk.rep_scorecard(_activity(t), _deals(t), t.quota, t.reps)


def manager_team_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return bk.manager_team_summary(rep_scorecard_job(spark, root))


# Commission and forecasts -------------------------------------------------

def commission_register_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cm.commission_register(_deals(t), t.reps)


def flat_rate_commission_job(spark: SparkSession, root: str) -> DataFrame:
    return cm.flat_rate_commission(ingest_commission(_t(spark, root).commission_feed))


def forecast_variance_job(spark: SparkSession, root: str) -> DataFrame:
    return cm.forecast_variance(distinct_forecasts(_t(spark, root).forecasts))


def forecast_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return cm.forecast_summary(distinct_forecasts(_t(spark, root).forecasts))


def manager_forecast_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return cm.manager_forecast_rollup(distinct_forecasts(_t(spark, root).forecasts))


def revenue_progression_job(spark: SparkSession, root: str) -> DataFrame:
    return cm.revenue_progression(distinct_forecasts(_t(spark, root).forecasts))


def forecast_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return cm.forecast_metrics(distinct_forecasts(_t(spark, root).forecasts))


def forecast_accuracy_by_manager_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cm.forecast_accuracy_by_manager(cm.forecast_variance(distinct_forecasts(t.forecasts)),
                                           t.reps)


def commission_vs_bookings_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cm.commission_vs_bookings(distinct_lines(t.commission_feed), _deals(t))


def quota_feed_consistency_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cm.quota_feed_consistency(t.quota, distinct_lines(t.commission_feed))


def duplicate_quota_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return cm.duplicate_quota_keys(_t(spark, root).quota)


# Reconciliation and accounts ---------------------------------------------

def _booked(t: Tables) -> DataFrame:
    return bk.booked_revenue_by_account(_deals(t), t.accounts)


def reconcile_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rc.reconcile_revenue(ingest_sponsorships(t.sponsorships), _booked(t))


def revenue_mismatches_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rc.revenue_mismatches(ingest_sponsorships(t.sponsorships), _booked(t))


def sponsorship_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return rc.sponsorship_summary(ingest_sponsorships(_t(spark, root).sponsorships))


def unknown_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rc.unknown_accounts(t.accounts, ingest_sponsorships(t.sponsorships), _deals(t),
                               _activity(t))


def account_overview_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return rc.account_overview(t.accounts, ingest_sponsorships(t.sponsorships), _deals(t),
                               act.account_engagement(_activity(t)))


# Quality checks -----------------------------------------------------------

def check_timeliness_job(spark: SparkSession, root: str) -> DataFrame:
    return qa.check_timeliness(_t(spark, root).feed_arrivals)


def check_completeness_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return qa.check_completeness(t.feed_arrivals, t.rep_activity, t.deal_changes)


def stage_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return qa.stage_row_counts(t.rep_activity, t.reps)


def check_min_rows_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return qa.check_min_rows(t.rep_activity, t.reps)


def repeated_feed_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return qa.repeated_feed_rows(_t(spark, root).rep_activity)


def activity_feed_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return qa.activity_feed_profile(_t(spark, root).rep_activity)


def validation_gate_job(spark: SparkSession, root: str,
                        cycle_date: date = qa.DEFAULT_CYCLE) -> DataFrame:
    """The publish-or-hold verdict for one cycle; run_at is midnight UTC after it."""
    t = _t(spark, root)
    run_at = datetime.combine(cycle_date + timedelta(days=1), time(0), tzinfo=timezone.utc)
    return qa.validation_gate(
        completeness=qa.check_completeness(t.feed_arrivals, t.rep_activity, t.deal_changes),
        timeliness=qa.check_timeliness(t.feed_arrivals, run_at),
        ranges=act.check_ranges(_activity(t)),
        reconciliation=rc.reconcile_revenue(ingest_sponsorships(t.sponsorships), _booked(t)),
        arrivals=t.feed_arrivals, cycle_date=cycle_date)


def exception_log_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    activity = split_activity(t.rep_activity)
    spons = split_sponsorships(t.sponsorships)
    return qa.exception_log(
        activity_excluded=activity.excluded,
        sponsorship_excluded=spons.excluded,
        changes_rejected=conform_deal_changes(t.deal_changes).rejected,
        duplicate_quota=cm.duplicate_quota_keys(t.quota),
        reconciliation=rc.reconcile_revenue(spons.kept, _booked(t)),
        activity_kept=activity.kept)


# Deals, accounts and deliveries over time ---------------------------------------

def open_deal_movement_job(spark: SparkSession, root: str) -> DataFrame:
    return hi.open_deal_movement(conform_deal_changes(_t(spark, root).deal_changes).accepted)


def deal_touchpoints_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return hi.deal_touchpoints(_deals(t), _activity(t))


def commission_adjustments_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return hi.commission_adjustments(t.deals, conform_deal_changes(t.deal_changes).accepted, t.reps)


def feed_volume_check_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return hi.feed_volume_check(t.feed_arrivals, qa.loaded_rows(t.rep_activity, t.deal_changes))


def match_unknown_sponsors_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return hi.match_unknown_sponsors(ingest_sponsorships(t.sponsorships), t.accounts)


def leadership_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return hi.leadership_rollup(_activity(t), t.reps)


# Learned scores -------------------------------------------------------------

def deal_win_probability_job(spark: SparkSession, root: str) -> DataFrame:
    """Open deals scored by a model trained on closed deals and account activity."""
    t = _t(spark, root)
    return ml.deal_win_probability(_deals(t), _activity(t), t.accounts)


def next_month_bookings_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """A learned next-month bookings forecast per rep beside the CY and FB forecasts."""
    t = _t(spark, root)
    return ml.next_month_bookings_forecast(_deals(t), _activity(t), t.quota,
                                           distinct_forecasts(t.forecasts))


# Further reports ------------------------------------------------------------

def pipeline_by_stage_job(spark: SparkSession, root: str) -> DataFrame:
    """Open pipeline by region and stage."""
    return bk.pipeline_by_stage(_deals(_t(spark, root)))


def forecast_bias_by_rep_job(spark: SparkSession, root: str) -> DataFrame:
    """Per rep, how far CY and FB forecasts run above or below actuals."""
    return cm.forecast_bias_by_rep(distinct_forecasts(_t(spark, root).forecasts))


def rep_quota_pacing_job(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date won bookings per rep against the pro-rated monthly quota."""
    t = _t(spark, root)
    return bk.rep_quota_pacing(_deals(t), t.quota, t.reps)
