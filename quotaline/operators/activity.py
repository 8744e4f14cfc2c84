"""Weekly activity reports over the cleansed activity feed.

Each report first aggregates the fact rows to the rep-week (or rep) grain;
Spark combines those sums map-side, so a rep holding a third of all rows
still ships one partial row per task. Rep names are attached afterwards by
joining the small aggregated side to the rep master, and windows run only
on aggregated rows partitioned by rep.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaline.functions.expressions import (as_date, band, pct, shape, to_date_param,
                                             utc_date, utc_midnight)

DEFAULT_AS_OF = date(2024, 12, 30)

KPI_BANDS = ((15, "High Performer"), (8, "On Track"))
DECLINE_FLAG = "Activity declining 3+ consecutive weeks"
DROP_FLAG = "Activity Drop - Review"

# Inclusive bounds per measure for the range check.
DEFAULT_RANGES = {
    "calls_made": (0, 500),
    "meetings_booked": (0, 100),
    "proposals_sent": (0, 100),
    "deals_closed": (0, 100),
    "booking_value": (0, 10_000_000),
}


def with_rep_names(df: DataFrame, reps: DataFrame, names=("rep_name", "manager_name")) -> DataFrame:
    """Attach names from the rep master by rep_id (null when the rep is unknown)."""
    return df.join(reps.select("rep_id", *names), "rep_id", "left")


def trailing_weeks(activity: DataFrame, as_of: date | str, weeks: int) -> DataFrame:
    """Rows whose week started less than ``weeks`` weeks before ``as_of``; no upper bound."""
    start = to_date_param(as_of) - timedelta(days=7 * weeks)
    return activity.where(F.col("week_start_date") > as_date(start))


def _weekly_totals(activity: DataFrame, keys: list[str]) -> DataFrame:
    return activity.groupBy(*keys).agg(
        F.sum("calls_made").alias("total_calls"),
        F.sum("meetings_booked").alias("total_meetings"),
        F.sum("proposals_sent").alias("total_proposals"),
        F.sum("deals_closed").alias("total_closed"),
        F.sum("booking_value").alias("total_booking_value"))


def weekly_rep_kpis(activity: DataFrame, reps: DataFrame, as_of: date | str = DEFAULT_AS_OF,
                    weeks: int = 4) -> DataFrame:
    """Rep-week totals of the trailing weeks with funnel rates and a band."""
    totals = _weekly_totals(trailing_weeks(activity, as_of, weeks), ["rep_id", "week_start_date"])
    out = with_rep_names(totals, reps).withColumns({
        "call_to_meeting_pct": pct("total_meetings", "total_calls"),
        "call_to_close_pct": pct("total_closed", "total_calls"),
        "proposal_to_close_pct": pct("total_closed", "total_proposals"),
    }).withColumn("performance_band", band(F.col("call_to_close_pct"), KPI_BANDS, "Needs Support"))
    return shape(out, "rep_id string, rep_name string, manager_name string, "
                      "week_start_date date, total_calls bigint, total_meetings bigint, "
                      "total_proposals bigint, total_closed bigint, "
                      "total_booking_value decimal(28,2), call_to_meeting_pct double, "
                      "call_to_close_pct double, proposal_to_close_pct double, "
                      "performance_band string")


def weekly_rep_summary(activity: DataFrame, reps: DataFrame, as_of: date | str = DEFAULT_AS_OF,
                       weeks: int = 4) -> DataFrame:
    """The narrow form of :func:`weekly_rep_kpis`."""
    return weekly_rep_kpis(activity, reps, as_of, weeks).select(
        "rep_id", "rep_name", "manager_name", "total_calls", "total_meetings",
        "total_proposals", "total_closed", "call_to_close_pct", "week_start_date")


def with_overall_rank(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add the descending rank of ``value`` among all rows; ties share a rank, nulls come last.

    Rows are ranked within narrow ranges of the value, each about 1.5% wide, and
    the number of rows in higher ranges is added. Only the ranges, a few thousand
    whatever the number of rows, are ever put in one order.
    """
    number = F.col(value).cast("double")
    step = F.coalesce(F.floor(F.signum(number) * F.log1p(F.abs(number)) * 64), F.lit(-1 << 40))
    ranged = df.withColumn("_range", step)
    above = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(above), F.lit(0)).alias("_above"))
    within = F.rank().over(Window.partitionBy("_range").orderBy(F.desc(value)))
    return (ranged.withColumn("_within", within).join(offsets, "_range")
            .withColumn(name, F.col("_above") + F.col("_within")).drop("_range", "_within", "_above"))


def rep_leaderboard(activity: DataFrame, reps: DataFrame, as_of: date | str = DEFAULT_AS_OF,
                    weeks: int = 4) -> DataFrame:
    """Rank reps on booking value within their team and across the organisation.

    Reps without a booking value rank last, together.
    """
    per_rep = trailing_weeks(activity, as_of, weeks).groupBy("rep_id").agg(
        F.sum("deals_closed").alias("total_closed"),
        F.sum("booking_value").alias("total_value"),
        F.sum("calls_made").alias("_calls"))
    named = with_rep_names(per_rep, reps)
    team = Window.partitionBy("manager_name")
    out = named.withColumns({
        "close_rate": pct("total_closed", "_calls"),
        "team_rank": F.rank().over(team.orderBy(F.desc("total_value"))),
        "pct_of_team_bookings": pct("total_value", F.sum("total_value").over(team)),
    })
    out = with_overall_rank(out, "total_value", "org_rank")
    return shape(out, "rep_id string, rep_name string, manager_name string, "
                      "total_closed bigint, total_value decimal(28,2), close_rate double, "
                      "team_rank int, org_rank int, pct_of_team_bookings double")


def weekly_activity_trend(activity: DataFrame, reps: DataFrame,
                          drop_ratio: float = 0.7) -> DataFrame:
    """Week-over-week change per rep over all history, flagging sharp drops.

    The previous values are those of the rep's nearest earlier week present;
    missing weeks are skipped, not treated as zero.
    """
    weekly = activity.groupBy("rep_id", "week_start_date").agg(
        F.sum("calls_made").alias("calls"), F.sum("deals_closed").alias("closed"),
        F.sum("booking_value").alias("value"))
    w = Window.partitionBy("rep_id").orderBy("week_start_date")
    out = weekly.withColumns({
        "prev_calls": F.lag("calls").over(w),
        "prev_closed": F.lag("closed").over(w),
        "prev_value": F.lag("value").over(w),
    }).withColumns({
        "calls_wow_delta": F.col("calls") - F.col("prev_calls"),
        "closed_wow_delta": F.col("closed") - F.col("prev_closed"),
        "value_wow_growth_pct": pct(F.col("value") - F.col("prev_value"), F.col("prev_value")),
        "activity_flag": F.when(F.col("calls") < F.col("prev_calls")
                                * F.lit(Decimal(str(drop_ratio))), DROP_FLAG)
                          .otherwise("Normal"),
    })
    out = with_rep_names(out, reps, names=("rep_name",))
    return shape(out, "rep_id string, rep_name string, week_start_date date, calls bigint, "
                      "closed bigint, value decimal(28,2), prev_calls bigint, "
                      "prev_closed bigint, prev_value decimal(28,2), calls_wow_delta bigint, "
                      "closed_wow_delta bigint, value_wow_growth_pct double, "
                      "activity_flag string")


def _weekly_calls(activity: DataFrame) -> DataFrame:
    return activity.groupBy("rep_id", "week_start_date").agg(F.sum("calls_made").alias("calls"))


def declining_activity(activity: DataFrame, reps: DataFrame, as_of: date | str = DEFAULT_AS_OF,
                       weeks: int = 4) -> DataFrame:
    """Reps whose weekly calls fell in two consecutive observed weeks.

    ``weeks`` limits history to the trailing weeks before ``as_of``; 0 keeps all.
    """
    rows = trailing_weeks(activity, as_of, weeks) if weeks else activity
    w = Window.partitionBy("rep_id").orderBy("week_start_date")
    flagged = (_weekly_calls(rows)
               .withColumns({"p1": F.lag("calls", 1).over(w), "p2": F.lag("calls", 2).over(w)})
               .where((F.col("calls") < F.col("p1")) & (F.col("p1") < F.col("p2")))
               .select("rep_id").distinct())
    out = with_rep_names(flagged, reps, names=("rep_name",)).withColumn("flag", F.lit(DECLINE_FLAG))
    return shape(out, "rep_id string, rep_name string, flag string")


def decline_streaks(activity: DataFrame) -> DataFrame:
    """Longest run of consecutive weekly call declines per rep.

    A week is a drop when its calls are below the rep's previous present week.
    Runs are numbered by a running count of non-drop weeks, so every drop in
    one run shares a number; the longest run wins, the latest on ties.
    """
    w = Window.partitionBy("rep_id").orderBy("week_start_date")
    marked = _weekly_calls(activity).withColumn(
        "drop", F.coalesce(F.col("calls") < F.lag("calls").over(w), F.lit(False)))
    marked = marked.withColumn(
        "run", F.sum(F.when(F.col("drop"), 0).otherwise(1))
        .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = marked.groupBy("rep_id", "run").agg(
        F.count(F.lit(1)).alias("weeks"), F.count_if("drop").alias("length"),
        F.max(F.when(F.col("drop"), F.col("week_start_date"))).alias("end"))
    longest = F.max(F.when(F.col("length") > 0, F.struct("length", "end")))
    out = runs.groupBy("rep_id").agg(F.sum("weeks").alias("weeks"), longest.alias("best")).select(
        "rep_id", "weeks",
        F.coalesce(F.col("best.length"), F.lit(0)).alias("longest_streak"),
        F.col("best.end").alias("streak_end"))
    return shape(out, "rep_id string, weeks bigint, longest_streak int, streak_end date")


def weekly_rep_dashboard(activity: DataFrame, reps: DataFrame,
                         weekly_quota: str = "50000.00") -> DataFrame:
    """Weekly rep totals with revenue against a fixed weekly quota, all weeks."""
    totals = _weekly_totals(activity, ["rep_id", "week_start_date"])
    quota = F.lit(weekly_quota).cast("decimal(18,2)")
    out = with_rep_names(totals, reps).withColumns({
        "call_to_close_pct": pct("total_closed", "total_calls"),
        "revenue": F.col("total_booking_value"),
        "quota": quota,
        "attainment_pct": pct("total_booking_value", quota, 1),
    })
    return shape(out, "rep_id string, rep_name string, manager_name string, "
                      "total_calls bigint, total_meetings bigint, total_proposals bigint, "
                      "total_closed bigint, call_to_close_pct double, revenue decimal(28,2), "
                      "quota decimal(18,2), attainment_pct double, week_start_date date")


def rep_week_rollup(activity: DataFrame) -> DataFrame:
    """Leadership totals by rep, manager and week, names as they stand in the feed."""
    out = activity.groupBy("rep_id", "rep_name", "manager_name", "week_start_date").agg(
        F.sum("calls_made").alias("calls"), F.sum("meetings_booked").alias("meetings"),
        F.sum("deals_closed").alias("closed"), F.sum("booking_value").alias("revenue"))
    return shape(out, "rep_id string, rep_name string, manager_name string, "
                      "week_start_date date, calls bigint, meetings bigint, closed bigint, "
                      "revenue decimal(28,2)")


def quota_months(quota: DataFrame) -> DataFrame:
    """One row per rep-month: the largest non-null quota among its lines."""
    return quota.groupBy("rep_id", "quota_year", "quota_month").agg(
        F.max("monthly_quota").alias("quota"))


def activity_with_quota(activity: DataFrame, quota: DataFrame, reps: DataFrame,
                        start: date | str = date(2023, 1, 1),
                        end: date | str = date(2024, 12, 31)) -> DataFrame:
    """One row per rep with its activity totals beside its quota total.

    Both sides are aggregated to the rep before the full outer join, so
    monthly quota lines never multiply activity rows; reps missing on
    either side are kept and marked.
    """
    start, end = to_date_param(start), to_date_param(end)
    acts = (activity.where(F.col("activity_date").between(as_date(start), as_date(end)))
            .groupBy("rep_id").agg(
                F.sum("calls_made").alias("calls"), F.sum("meetings_booked").alias("meetings"),
                F.sum("proposals_sent").alias("proposals"),
                F.sum("deals_closed").alias("closed"),
                F.sum("booking_value").alias("booking_value"))
            .withColumn("has_activity", F.lit(True)))
    first_day = F.make_date("quota_year", "quota_month", F.lit(1))
    quotas = (quota.where(first_day.between(as_date(start), as_date(end)))
              .transform(quota_months)
              .groupBy("rep_id").agg(F.sum("quota").alias("quota_total"))
              .withColumn("has_quota", F.lit(True)))
    both = acts.join(quotas, "rep_id", "full_outer")
    out = with_rep_names(both, reps).withColumns({
        **{c: F.coalesce(F.col(c), F.lit(0)) for c in ("calls", "meetings", "proposals", "closed")},
        "booking_value": F.coalesce(F.col("booking_value"), F.lit(0).cast("decimal(28,2)")),
        "has_activity": F.coalesce(F.col("has_activity"), F.lit(False)),
        "has_quota": F.coalesce(F.col("has_quota"), F.lit(False)),
    })
    return shape(out, "rep_id string, rep_name string, manager_name string, calls bigint, "
                      "meetings bigint, proposals bigint, closed bigint, "
                      "booking_value decimal(28,2), quota_total decimal(28,2), "
                      "has_activity boolean, has_quota boolean")


def account_engagement(activity: DataFrame) -> DataFrame:
    """Per account: last activity, meetings, proposals, all activities and reps."""
    out = activity.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.max("activity_date").alias("last_activity_date"),
        F.count_if(F.col("activity_type") == "meeting").alias("meetings_held"),
        F.count_if(F.col("activity_type") == "proposal_sent").alias("proposals_sent"),
        F.count(F.lit(1)).alias("total_activities"),
        F.count_distinct("rep_id").alias("active_reps"))
    return shape(out, "account_id string, last_activity_date date, meetings_held bigint, "
                      "proposals_sent bigint, total_activities bigint, active_reps bigint")


def manager_weekly_rollup(activity: DataFrame, reps: DataFrame) -> DataFrame:
    """Team-week activity and conversion, teams taken from the rep master.

    Facts are reduced to rep-weeks first; the distinct-rep count is then a
    plain count of those rows.
    """
    per_rep = activity.groupBy("rep_id", "week_start_date").agg(
        F.sum("calls_made").alias("calls"), F.sum("meetings_booked").alias("meetings"),
        F.sum("proposals_sent").alias("proposals"), F.sum("deals_closed").alias("closed"),
        F.sum("booking_value").alias("revenue"))
    team = with_rep_names(per_rep, reps, names=("manager_name",))
    out = team.groupBy("manager_name", "week_start_date").agg(
        F.count(F.lit(1)).alias("active_reps"), F.sum("calls").alias("calls"),
        F.sum("meetings").alias("meetings"), F.sum("proposals").alias("proposals"),
        F.sum("closed").alias("closed"), F.sum("revenue").alias("revenue"))
    out = out.withColumn("call_to_close_pct", pct("closed", "calls"))
    return shape(out, "manager_name string, week_start_date date, active_reps bigint, "
                      "calls bigint, meetings bigint, proposals bigint, closed bigint, "
                      "revenue decimal(28,2), call_to_close_pct double")


def approx_accounts_touched(activity: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct accounts per rep-week, exact row counts.

    Uses Spark's HLL sketches (Apache DataSketches): a sketch keeps small sets
    as exact hash coupons and switches to 2**lg_k registers only when a
    rep-week grows large (about 0.8% standard error at lg_k 14), so a handful
    of accounts is counted exactly and a large set within a small error.
    Sketches merge map-side; the shuffle carries one bounded sketch per
    rep-week and task whatever the volume.
    """
    out = activity.groupBy("rep_id", "week_start_date").agg(
        F.count(F.lit(1)).alias("activity_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", lg_k)).alias("accounts_touched"))
    return shape(out, "rep_id string, week_start_date date, activity_rows bigint, "
                      "accounts_touched bigint")


def late_cutoff(days_after_week: int) -> Column:
    """Midnight UTC of week_start_date + days."""
    return utc_midnight(F.date_add("week_start_date", days_after_week))


def is_late(days_after_week: int = 14) -> Column:
    return F.col("loaded_at") >= late_cutoff(days_after_week)


def late_activity_rows(activity: DataFrame) -> DataFrame:
    """Rows delivered in a later file than the one right after their week."""
    out = activity.where(is_late(14)).groupBy("source_file", "week_start_date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(F.datediff(utc_date("loaded_at"), F.date_add("week_start_date", 7)))
        .alias("max_days_late"))
    return shape(out, "source_file string, week_start_date date, late_rows bigint, "
                      "max_days_late int")


def range_violations(ranges: dict | None = None) -> Column:
    """Array of (column_name, value) for each measure outside its bounds."""
    ranges = ranges or DEFAULT_RANGES
    items = []
    for name, (lo, hi) in ranges.items():
        c = F.col(name)
        bad = (c < F.lit(lo)) | (c > F.lit(hi))
        items.append(F.when(bad, F.struct(F.lit(name).alias("column_name"),
                                          c.cast("string").alias("value"))))
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def check_ranges(activity: DataFrame, ranges: dict | None = None) -> DataFrame:
    """One row per kept row and measure outside its inclusive bounds.

    Built in one pass: each row carries an array of its violations, which is
    exploded; rows stay in the flow (this only reports them).
    """
    out = (activity.select("activity_id", "source_file",
                           F.explode(range_violations(ranges)).alias("v"))
           .select("activity_id", "source_file", "v.column_name", "v.value"))
    return shape(out, "activity_id bigint, source_file string, column_name string, value string")


def unmatched_activity_quota(activity: DataFrame, quota: DataFrame) -> DataFrame:
    """Rep-months with activity but no quota line (a null quota counts as present)."""
    acts = activity.groupBy("rep_id", F.year("activity_date").alias("activity_year"),
                            F.month("activity_date").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("activity_rows"))
    keys = quota.select("rep_id", F.col("quota_year").alias("activity_year"),
                        F.col("quota_month").alias("activity_month")).distinct()
    out = acts.join(keys, ["rep_id", "activity_year", "activity_month"], "left_anti")
    return shape(out, "rep_id string, activity_year int, activity_month int, "
                      "activity_rows bigint")



def audited_join(left: DataFrame, right: DataFrame, on: list[str]):
    """Left join that also returns what did not match on either side.

    Returns ``(joined, unmatched_left, orphan_right)``: every left row once per
    match (or once with nulls), the left rows without a partner, and the right
    rows no left row used. The audit sides are anti joins, so nothing is
    collected; ``right`` should be unique on ``on`` for the join not to fan out.
    """
    joined = left.join(right, on, "left")
    unmatched_left = left.join(right.select(*on), on, "left_anti")
    orphan_right = right.join(left.select(*on), on, "left_anti")
    return joined, unmatched_left, orphan_right
