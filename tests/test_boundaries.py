"""Thresholds, ties and edge rows of the reports, on hand-made rows."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from quotaline.operators import activity as act
from quotaline.operators import bookings as bk
from quotaline.operators import commission as cm
from quotaline.operators import quality as qa
from quotaline.operators.cleansing import ingest_activity, split_activity

import rows as R
from rows import money, utc

AS_OF = date(2024, 12, 30)


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_kpi_bands_use_the_rounded_close_rate(spark):
    week = date(2024, 12, 23)
    a = R.activity(spark, [
        {"rep_id": "HI", "calls_made": 100, "deals_closed": 15, "week_start_date": week},
        {"rep_id": "OK", "calls_made": 100, "deals_closed": 8, "week_start_date": week},
        {"rep_id": "UP", "calls_made": 25000, "deals_closed": 3749, "week_start_date": week},
        {"rep_id": "LO", "calls_made": 100, "deals_closed": 7, "week_start_date": week},
        {"rep_id": "ZERO", "calls_made": 0, "deals_closed": 0, "week_start_date": week},
        # Exactly 28 days before as_of: outside the trailing four weeks.
        {"rep_id": "OLD", "calls_made": 10, "week_start_date": AS_OF - timedelta(days=28)},
        {"rep_id": "IN", "calls_made": 10, "week_start_date": AS_OF - timedelta(days=21)},
    ])
    reps = R.reps(spark, [{"rep_id": "HI"}, {"rep_id": "OK"}])
    out = _by(act.weekly_rep_kpis(a, reps, AS_OF), "rep_id")
    assert out["HI"]["performance_band"] == "High Performer"
    assert out["OK"]["performance_band"] == "On Track"
    assert out["UP"]["call_to_close_pct"] == 15.0          # 14.996 rounds up a band
    assert out["UP"]["performance_band"] == "High Performer"
    assert out["LO"]["performance_band"] == "Needs Support"
    assert out["ZERO"]["call_to_close_pct"] is None
    assert out["ZERO"]["performance_band"] == "Needs Support"
    assert "OLD" not in out and "IN" in out
    assert out["OK"]["rep_name"] == "Rep 1" and out["UP"]["rep_name"] is None


def test_activity_drop_is_strictly_below_seventy_percent(spark):
    weeks = [date(2024, 1, 1) + timedelta(days=7 * i) for i in range(4)]
    a = R.activity(spark, [
        {"rep_id": "A", "week_start_date": weeks[0], "calls_made": 100},
        {"rep_id": "A", "week_start_date": weeks[1], "calls_made": 70},   # exactly 70%
        {"rep_id": "A", "week_start_date": weeks[3], "calls_made": 48},   # gap skipped
        {"rep_id": "B", "week_start_date": weeks[0], "calls_made": 100},
        {"rep_id": "B", "week_start_date": weeks[1], "calls_made": 69},
    ])
    out = {(r["rep_id"], r["week_start_date"]): r
           for r in act.weekly_activity_trend(a, R.reps(spark, [{"rep_id": "A"}])).collect()}
    assert out[("A", weeks[0])]["activity_flag"] == "Normal"
    assert out[("A", weeks[0])]["prev_calls"] is None
    assert out[("A", weeks[1])]["activity_flag"] == "Normal"
    assert out[("A", weeks[3])]["prev_calls"] == 70
    assert out[("A", weeks[3])]["activity_flag"] == "Activity Drop - Review"
    assert out[("B", weeks[1])]["activity_flag"] == "Activity Drop - Review"


def test_declining_needs_two_consecutive_drops(spark):
    weeks = [AS_OF - timedelta(days=7 * i) for i in (3, 2, 1)]
    a = R.activity(spark, [
        {"rep_id": "D", "week_start_date": weeks[0], "calls_made": 30},
        {"rep_id": "D", "week_start_date": weeks[1], "calls_made": 20},
        {"rep_id": "D", "week_start_date": weeks[2], "calls_made": 10},
        {"rep_id": "E", "week_start_date": weeks[0], "calls_made": 30},
        {"rep_id": "E", "week_start_date": weeks[1], "calls_made": 20},
        {"rep_id": "E", "week_start_date": weeks[2], "calls_made": 20},  # equal weeks
        {"rep_id": "F", "week_start_date": weeks[1], "calls_made": 20},
        {"rep_id": "F", "week_start_date": weeks[2], "calls_made": 10},  # only two weeks
    ])
    out = act.declining_activity(a, R.reps(spark, [{"rep_id": "D"}]), AS_OF)
    assert [(r["rep_id"], r["flag"]) for r in out.collect()] == [
        ("D", "Activity declining 3+ consecutive weeks")]
    streaks = _by(act.decline_streaks(a), "rep_id")
    assert streaks["D"]["longest_streak"] == 2 and streaks["D"]["streak_end"] == weeks[2]
    assert streaks["E"]["longest_streak"] == 1 and streaks["E"]["streak_end"] == weeks[1]
    assert streaks["F"]["weeks"] == 2


def test_monthly_bookings_ytd_growth_and_bands(spark):
    d = R.deals(spark, [
        {"booking_date": date(2023, 12, 10), "booking_value": money(1000)},
        {"booking_date": date(2024, 1, 10), "booking_value": money(800)},
        {"booking_date": date(2024, 2, 10), "booking_value": money(1000)},
        {"booking_date": date(2024, 3, 10), "booking_value": money(799.95)},
        {"booking_date": date(2024, 3, 11), "booking_value": money(0.01)},
        {"booking_date": date(2024, 4, 10), "booking_value": money(5)},
        {"booking_date": date(2024, 4, 11), "booking_status": "Closed Lost"},
        {"booking_date": None},
    ])
    q = R.quota(spark, [
        {"quota_year": 2023, "quota_month": 12, "monthly_quota": money(2000)},
        {"quota_year": 2024, "quota_month": 1, "monthly_quota": money(1000)},
        {"quota_year": 2024, "quota_month": 2, "monthly_quota": money(1000)},
        {"quota_year": 2024, "quota_month": 2, "monthly_quota": money(500)},   # duplicate key
        {"quota_year": 2024, "quota_month": 3, "monthly_quota": money(1000)},
        {"quota_year": 2024, "quota_month": 4, "monthly_quota": money(0)},
    ])
    out = {(r["yr"], r["mn"]): r for r in
           bk.monthly_bookings(d, q, R.reps(spark, [{"rep_id": "R1"}])).collect()}
    assert set(out) == {(2023, 12), (2024, 1), (2024, 2), (2024, 3), (2024, 4)}
    assert out[(2023, 12)]["attainment_band"] == "Below Target"
    assert out[(2024, 1)]["ytd_bookings"] == Decimal("800.00")         # restarts in January
    assert out[(2024, 1)]["mom_growth_pct"] == -20.0                    # runs across years
    assert out[(2024, 1)]["attainment_band"] == "At Risk"               # exactly 80%
    assert out[(2024, 2)]["quota_attainment_pct"] == 100.0              # largest quota line
    assert out[(2024, 2)]["attainment_band"] == "On Target"
    assert out[(2024, 3)]["quota_attainment_pct"] == 80.0               # 79.996 rounded
    assert out[(2024, 3)]["attainment_band"] == "At Risk"
    assert out[(2024, 3)]["deal_count"] == 2
    assert out[(2024, 3)]["avg_deal_size"] == Decimal("399.98")
    assert out[(2024, 4)]["quota_attainment_pct"] is None               # zero quota
    assert out[(2024, 4)]["attainment_band"] == "Below Target"
    assert out[(2024, 4)]["ytd_bookings"] == Decimal("2604.96")


def test_cohort_horizons_are_inclusive_and_cumulative(spark):
    created = date(2024, 1, 1)
    ages = [-1, 30, 31, 60, 90, 91]
    d = R.deals(spark, [{"created_date": created, "booking_date": created + timedelta(days=a)}
                        for a in ages] + [
        {"created_date": created, "booking_status": "Open", "booking_date": None},
        {"created_date": date(2024, 2, 1), "booking_status": "Closed Lost"},
    ])
    out = {(r["cohort_yr"], r["cohort_mn"]): r for r in bk.deal_cohorts(d).collect()}
    jan = out[(2024, 1)]
    assert (jan["closed_30d"], jan["closed_60d"], jan["closed_90d"], jan["total_closed"],
            jan["deals_created"]) == (2, 4, 5, 6, 7)
    assert jan["avg_days_to_close"] == round(sum(ages) / 6, 1)
    assert jan["win_rate_pct"] == 85.71
    feb = out[(2024, 2)]
    assert feb["total_closed"] == 0 and feb["avg_days_to_close"] is None
    assert feb["win_rate_pct"] == 0.0


def test_lapsed_reps_roll_back_a_year_in_q1(spark):
    d = R.deals(spark, [
        {"rep_id": "A", "booking_date": date(2023, 11, 5)},
        {"rep_id": "B", "booking_date": date(2023, 12, 5)},
        {"rep_id": "B", "booking_date": date(2024, 3, 30)},   # still to come, same quarter
        {"rep_id": "GONE", "booking_date": date(2023, 12, 5)},
    ])
    out = bk.lapsed_reps(d, R.reps(spark, [{"rep_id": "A"}, {"rep_id": "B"}]), date(2024, 2, 15))
    assert [r["rep_id"] for r in out.collect()] == ["A"]


def test_commission_tiers_apply_to_the_whole_month(spark):
    d = R.deals(spark, [
        {"rep_id": "T1", "booking_value": money(19999.99)},
        {"rep_id": "T2", "booking_value": money(20000)},
        {"rep_id": "T3", "booking_value": money(50000)},
        {"rep_id": "T4", "booking_value": money(100000)},
        {"rep_id": "T5", "booking_value": money(100000)},
        {"rep_id": "T1", "booking_value": money(1000), "booking_date": date(2024, 2, 1)},
    ])
    reps = R.reps(spark, [{"rep_id": r} for r in ("T1", "T2", "T3", "T4", "T5")])
    out = {(r["rep_id"], r["mn"]): r for r in cm.commission_register(d, reps).collect()}
    assert out[("T1", 1)]["commission_earned"] == Decimal("800.00")     # 4%
    assert out[("T2", 1)]["commission_earned"] == Decimal("1200.00")    # 6%
    assert out[("T3", 1)]["commission_earned"] == Decimal("4500.00")    # 9%
    assert out[("T4", 1)]["commission_earned"] == Decimal("12000.00")   # 12%
    assert out[("T1", 2)]["ytd_commission"] == Decimal("840.00")
    ranks = sorted(r["team_commission_rank"] for (rep, mn), r in out.items() if mn == 1)
    assert ranks == [1, 1, 2, 3, 4]                                     # dense rank
    assert out[("T1", 2)]["pct_of_monthly_commission"] == 100.0


def test_stale_deal_health_bounds(spark):
    last = {"A30": 30, "A31": 31, "A60": 60, "A61": 61}
    a = ingest_activity(R.activity(spark, [
        {"account_id": acc, "activity_date": AS_OF - timedelta(days=n), "activity_type": "meeting"}
        for acc, n in last.items()]))
    d = R.deals(spark, [{"account_id": acc, "booking_status": "Open"} for acc in last] + [
        {"account_id": "NONE", "booking_status": "On Hold"},
        {"account_id": "NONE", "booking_status": None},
        {"account_id": "NONE", "booking_status": "Closed Won"},
    ])
    out = {r["account_id"]: r for r in
           bk.stale_open_deals(d, act.account_engagement(a), AS_OF).collect()}
    assert set(out) == {"A31", "A60", "A61", "NONE"}
    assert out["A31"]["pipeline_health"] == "Stale 30-60 days - needs follow-up"
    assert out["A60"]["pipeline_health"] == "Stale 30-60 days - needs follow-up"
    assert out["A61"]["pipeline_health"] == "Stale >60 days - likely lost"
    assert out["NONE"]["pipeline_health"] == "No activity recorded - at risk"
    assert out["NONE"]["meetings_held"] is None and out["A61"]["meetings_held"] == 1


def test_forecast_accuracy_bounds(spark):
    f = R.forecasts(spark, [
        {"rep_id": "P5", "cy_forecast": money(100), "actual_bookings": money(105)},
        {"rep_id": "P15", "cy_forecast": money(100), "actual_bookings": money(85)},
        {"rep_id": "P16", "cy_forecast": money(100), "actual_bookings": money(115.01)},
        {"rep_id": "ZERO", "cy_forecast": money(0), "actual_bookings": money(5)},
        {"rep_id": "NULL", "cy_forecast": None, "actual_bookings": money(5)},
        {"rep_id": "NOACT", "cy_forecast": money(5), "actual_bookings": None},
        {"rep_id": "NEG", "cy_forecast": money(-100), "actual_bookings": money(500)},
    ])
    out = _by(cm.forecast_variance(f), "rep_id")
    assert out["P5"]["forecast_accuracy"] == "Accurate (<5% variance)"
    assert out["P15"]["forecast_accuracy"] == "Acceptable (5-15% variance)"
    assert out["P15"]["cy_variance_abs"] == Decimal("-15.00")
    bad = "Inaccurate (>15% variance) - review forecast methodology"
    assert [out[k]["forecast_accuracy"] for k in ("P16", "ZERO", "NULL", "NOACT")] == [bad] * 4
    assert out["NEG"]["forecast_accuracy"] == "Accurate (<5% variance)"
    assert out["ZERO"]["cy_variance_pct"] is None


def test_flat_rate_status_on_rounded_attainment(spark):
    c = R.commission(spark, [
        {"rep_id": "ON", "quota": money(100000), "actual_bookings": money(105040)},
        {"rep_id": "OVER", "quota": money(100000), "actual_bookings": money(105050)},
        {"rep_id": "LOW", "quota": money(90000), "actual_bookings": money(85000)},
        {"rep_id": "TRACK", "quota": money(90000), "actual_bookings": money(88000)},
        {"rep_id": "NOQ", "quota": money(0), "actual_bookings": money(5)},
    ])
    out = _by(cm.flat_rate_commission(c), "rep_id")
    assert out["ON"]["attainment_pct"] == 105.0 and out["ON"]["status"] == "On Track"
    assert out["OVER"]["attainment_pct"] == 105.1 and out["OVER"]["status"] == "Overachieved"
    assert out["LOW"]["status"] == "Below Quota"
    assert out["TRACK"]["commission_earned"] == Decimal("6160.00")
    assert out["NOQ"]["status"] == "Below Quota"


def test_stage_counts_classify_change(spark):
    lines = ([{"activity_id": i} for i in range(93)]
             + [{"activity_id": 200 + i, "calls_made": 9999} for i in range(5)]
             + [{"activity_id": 300, "record_status": "Test"}]
             + [{"activity_id": 400, "rep_id": "UNKNOWN"}])
    raw = R.activity(spark, lines)
    reps = R.reps(spark, [{"rep_id": "R1"}])
    out = _by(qa.stage_row_counts(raw, reps), "stage")
    assert out["raw_extract"]["row_count"] == 100
    assert out["raw_extract"]["validation_status"] == "Source stage"
    assert out["after_join"]["row_count"] == 99
    assert out["after_join"]["validation_status"] == "OK"                 # exactly 1%
    assert out["after_validation"]["row_count"] == 94
    assert out["after_validation"]["validation_status"].startswith("ALERT")
    assert out["final_output"]["row_count"] == 93
    assert out["final_output"]["validation_status"].startswith("WARNING")
    assert out["final_output"]["delta_pct"] == -1.06
    mins = _by(qa.check_min_rows(raw, reps, {"final_output": 94}), "stage")
    assert mins["final_output"]["status"] == "ALERT" and mins["raw_extract"]["status"] == "OK"


def test_split_conserves_every_line(spark):
    base = {"activity_id": 1, "rep_name": " Ana "}
    raw = R.activity(spark, [base, base, base,
                             {"activity_id": 2, "record_status": None},
                             {"activity_id": 3, "record_status": "Deleted"},
                             {"activity_id": 3, "record_status": "Deleted"},
                             {"activity_id": 4, "record_status": "Pending", "calls_made": None}])
    split = split_activity(raw)
    kept, excluded = split.kept.count(), split.excluded.count()
    repeats = split.copies.selectExpr("sum(copies - 1)").first()[0]
    assert (kept, excluded, repeats) == (3, 1, 3)
    assert kept + excluded + repeats == raw.count()
    rows = _by(split.kept, "activity_id")
    assert rows[1]["rep_name"] == "Ana" and rows[4]["calls_made"] == 0
    assert rows[2]["record_status"] is None


def test_timeliness_edges(spark):
    arr = R.arrivals(spark, [
        {"file_name": "ontime", "arrived_at": utc(2024, 12, 30, 6)},
        {"file_name": "late", "arrived_at": utc(2024, 12, 30, 7, 30, 59)},
        {"file_name": "missing", "arrived_at": None},
        {"file_name": "future", "arrived_at": None, "due_at": utc(2025, 4, 1)},
    ])
    out = _by(qa.check_timeliness(arr), "file_name")
    assert set(out) == {"late", "missing"}
    assert out["late"]["minutes_late"] == 90 and out["late"]["status"] == "Late"
    assert out["missing"]["minutes_late"] is None and out["missing"]["action"] == "hold"


def test_any_stages_can_be_counted_and_classified(spark):
    base = spark.range(1000)
    stages = {"read": base, "joined": base.where("id < 990"), "checked": base.where("id < 940"),
              "grown": base.union(spark.range(5))}
    out = _by(qa.classify_stage_changes(qa.counts_of_stages(stages)), "stage")
    assert out["read"]["validation_status"] == "Source stage"
    assert out["joined"]["validation_status"] == "OK"                  # exactly 1% down
    assert out["checked"]["validation_status"].startswith("ALERT")      # 5.05% down
    assert out["grown"]["validation_status"].startswith("ALERT")        # growth counts
    assert out["grown"]["delta_pct"] == 6.91


def test_quota_pacing_is_exact_at_the_boundary(spark):
    d = R.deals(spark, [
        {"rep_id": "EVEN", "booking_date": date(2024, 12, 10), "booking_value": money(3000)},
        {"rep_id": "SHORT", "booking_date": date(2024, 12, 10), "booking_value": money(2999.99)},
        {"rep_id": "EVEN", "booking_date": date(2024, 12, 31), "booking_value": money(500)},
    ])
    q = R.quota(spark, [{"rep_id": r, "quota_year": 2024, "quota_month": 12,
                         "monthly_quota": money(3100)} for r in ("EVEN", "SHORT", "NONE")])
    out = _by(bk.rep_quota_pacing(d, q, R.reps(spark, [{"rep_id": "EVEN"}]), AS_OF), "rep_id")
    assert out["EVEN"]["prorated_quota"] == Decimal("3000.00")   # 3,100 x 30 / 31
    assert out["EVEN"]["pacing_pct"] == 100.0 and out["EVEN"]["on_pace"] is True
    assert out["EVEN"]["mtd_won"] == Decimal("3000.00")          # the 31st is after as_of
    assert out["SHORT"]["on_pace"] is False and out["SHORT"]["pacing_pct"] == 100.0
    assert out["NONE"]["mtd_won"] == Decimal("0.00") and out["NONE"]["pacing_pct"] == 0.0


def test_overall_rank_shares_ties_and_puts_nulls_last(spark):
    values = [None, None, -5, 0, 0, 3, 100, 100, 101, 10**15, 10**15 + 1]
    df = spark.createDataFrame([(i, None if v is None else Decimal(v)) for i, v in enumerate(values)],
                               "id int, value decimal(28,2)")
    ranks = {r["id"]: r["place"] for r in act.with_overall_rank(df, "value", "place").collect()}
    known = [v for v in values if v is not None]
    assert ranks == {i: 1 + (len(known) if v is None else sum(k > v for k in known))
                     for i, v in enumerate(values)}
