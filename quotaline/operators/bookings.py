"""Deal and bookings reports over the CRM deal snapshot.

Every report starts from deals whose record status is not excluded; "won"
means ``booking_status = 'Closed Won'``. Date filters are written as
half-open ranges on the raw column so the Parquet scan can skip row
groups. Facts are aggregated to rep-month (or account, region-quarter)
rows before any join, and quota is reduced to one row per rep-month first
so duplicate quota lines cannot multiply bookings.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaline.functions.expressions import (LOST, WON, as_date, band, between_dates,
                                              exact_mean, exact_mean_decimal, is_open, pct,
                                              quarter_bounds, ratio_units,
                                              shape, wide_quotient,
                                              to_date_param, year_bounds)
from quotaline.operators.activity import DEFAULT_AS_OF, quota_months, with_rep_names

ATTAINMENT_BANDS = ((100, "On Target"), (80, "At Risk"))
LAPSED_STATUS = "Closed last quarter but not this quarter - performance review needed"
CONSISTENT_FLAG = "Consistent performer - hit target every month"
NO_ACTIVITY = "No activity recorded - at risk"
STALE_LOST = "Stale >60 days - likely lost"
STALE_FOLLOW_UP = "Stale 30-60 days - needs follow-up"


def won(deals: DataFrame) -> DataFrame:
    return deals.where(F.col("booking_status") == WON)


def monthly_bookings(deals: DataFrame, quota: DataFrame, reps: DataFrame) -> DataFrame:
    """Monthly won bookings per rep and region with YTD, attainment and growth.

    Rows of a rep are ordered by (yr, mn, region); YTD restarts each year
    while month-over-month growth runs across years.
    """
    monthly = (won(deals).where(F.col("booking_date").isNotNull())
               .groupBy("rep_id", "region", F.year("booking_date").alias("yr"),
                        F.month("booking_date").alias("mn"))
               .agg(F.sum("booking_value").alias("monthly_value"),
                    F.count(F.lit(1)).alias("deal_count"),
                    F.sum("booking_value").alias("_sum"),
                    F.count("booking_value").alias("_n")))
    q = quota_months(quota).select("rep_id", F.col("quota_year").alias("yr"),
                                   F.col("quota_month").alias("mn"), "quota")
    rep_order = Window.partitionBy("rep_id").orderBy("yr", "mn", "region")
    year_order = (Window.partitionBy("rep_id", "yr").orderBy("mn", "region")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev = F.lag("monthly_value").over(rep_order)
    out = (monthly.join(q, ["rep_id", "yr", "mn"], "left")
           .withColumns({
               "avg_deal_size": exact_mean_decimal("_sum", "_n", 2, "decimal(22,2)"),
               "ytd_bookings": F.sum("monthly_value").over(year_order),
               "quota_attainment_pct": pct("monthly_value", "quota"),
               "mom_growth_pct": pct(F.col("monthly_value") - prev, prev),
           })
           .withColumn("attainment_band",
                       band(F.col("quota_attainment_pct"), ATTAINMENT_BANDS, "Below Target")))
    out = with_rep_names(out, reps)
    return shape(out, "rep_id string, rep_name string, manager_name string, region string, "
                      "yr int, mn int, monthly_value decimal(28,2), deal_count bigint, "
                      "avg_deal_size decimal(22,2), ytd_bookings decimal(38,2), "
                      "quota_attainment_pct double, mom_growth_pct double, "
                      "attainment_band string")


def team_bookings_share(deals: DataFrame, reps: DataFrame,
                        as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    """Each rep's won bookings in as_of's calendar year, shares and team rank."""
    start, end = year_bounds(to_date_param(as_of))
    per_rep = (won(deals).where(between_dates("booking_date", start, end))
               .groupBy("rep_id").agg(F.sum("booking_value").alias("total_bookings")))
    overall = per_rep.agg(F.sum("total_bookings")).scalar()
    named = with_rep_names(per_rep, reps)
    team = Window.partitionBy("manager_name")
    out = named.withColumns({
        "team_total": F.sum("total_bookings").over(team),
        "_org_total": overall,
        "team_rank": F.rank().over(team.orderBy(F.desc("total_bookings"))),
    }).withColumns({
        "pct_of_team": pct("total_bookings", "team_total"),
        "pct_of_org": pct("total_bookings", "_org_total"),
    })
    return shape(out, "manager_name string, rep_id string, rep_name string, "
                      "total_bookings decimal(28,2), team_total decimal(38,2), "
                      "pct_of_team double, pct_of_org double, team_rank int")


def deal_age_days() -> F.Column:
    return F.datediff("booking_date", "created_date")


def deal_cohorts(deals: DataFrame, horizons: tuple[int, int, int] = (30, 60, 90)) -> DataFrame:
    """Deals by creation month: wins within each horizon, days to close, win rate."""
    age = deal_age_days()
    is_won = F.col("booking_status") == WON
    h1, h2, h3 = horizons
    out = (deals.groupBy(F.year("created_date").alias("cohort_yr"),
                         F.month("created_date").alias("cohort_mn"))
           .agg(F.count(F.lit(1)).alias("deals_created"),
                F.count_if(is_won & (age <= h1)).alias("closed_30d"),
                F.count_if(is_won & (age <= h2)).alias("closed_60d"),
                F.count_if(is_won & (age <= h3)).alias("closed_90d"),
                F.count_if(is_won).alias("total_closed"),
                F.sum(F.when(is_won, age)).alias("_age_sum"),
                F.count(F.when(is_won, age)).alias("_age_n"))
           .withColumns({
               "avg_days_to_close": exact_mean("_age_sum", "_age_n", 1),
               "win_rate_pct": pct("total_closed", "deals_created"),
           }))
    return shape(out, "cohort_yr int, cohort_mn int, deals_created bigint, closed_30d bigint, "
                      "closed_60d bigint, closed_90d bigint, total_closed bigint, "
                      "avg_days_to_close double, win_rate_pct double")


def lapsed_reps(deals: DataFrame, reps: DataFrame, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    """Reps with a win last calendar quarter and none in the current quarter."""
    as_of = to_date_param(as_of)
    cur_start, cur_end = quarter_bounds(as_of)
    prev_start, prev_end = quarter_bounds(as_of, -1)
    w = won(deals)
    prev = w.where(between_dates("booking_date", prev_start, prev_end)).select("rep_id").distinct()
    cur = w.where(between_dates("booking_date", cur_start, cur_end)).select("rep_id").distinct()
    out = (prev.join(cur, "rep_id", "left_anti")
           .join(reps.select("rep_id", "rep_name", "manager_name"), "rep_id")
           .withColumn("status", F.lit(LAPSED_STATUS)))
    return shape(out, "rep_id string, rep_name string, manager_name string, status string")


def consistent_performers(deals: DataFrame, quota: DataFrame, reps: DataFrame,
                          as_of: date | str = DEFAULT_AS_OF, min_months: int = 3) -> DataFrame:
    """Reps on quota in every month of the year in which they won deals.

    Attainment is the mean of the monthly ratios: each ratio is taken to nine
    decimals and their mean to eight, where cut-off thirds add up again, and
    that is rounded to one.
    """
    start, end = year_bounds(to_date_param(as_of))
    actual = (won(deals).where(between_dates("booking_date", start, end))
              .groupBy("rep_id", F.year("booking_date").alias("yr"),
                       F.month("booking_date").alias("mn"))
              .agg(F.sum("booking_value").alias("actual")))
    q = (quota_months(quota).where(F.col("quota").isNotNull())
         .select("rep_id", F.col("quota_year").alias("yr"), F.col("quota_month").alias("mn"),
                 "quota"))
    months = (actual.join(q, ["rep_id", "yr", "mn"])
              .join(reps.select("rep_id", "rep_name", "manager_name"), "rep_id"))
    scale = 10 ** 9
    ratio = F.when(F.col("quota") != 0, ratio_units("actual", "quota", 100 * scale))
    per_rep = months.groupBy("rep_id", "rep_name", "manager_name").agg(
        F.count(F.lit(1)).alias("months_with_data"),
        F.count_if(F.col("actual") >= F.col("quota")).alias("months_on_target"),
        F.sum(ratio).alias("_ratio_sum"),
        F.count(ratio).alias("_ratio_n"))
    out = (per_rep.where((F.col("months_on_target") == F.col("months_with_data"))
                         & (F.col("months_with_data") >= min_months))
           .withColumns({
               "avg_attainment_pct": wide_quotient(
                   wide_quotient(F.col("_ratio_sum"), F.col("_ratio_n") * F.lit(10), 1),
                   F.lit(scale // 100), 1).cast("double") / F.lit(10.0),
               "recognition_flag": F.lit(CONSISTENT_FLAG)}))
    return shape(out, "rep_id string, rep_name string, manager_name string, "
                      "months_with_data bigint, months_on_target bigint, "
                      "avg_attainment_pct double, recognition_flag string")


def stale_open_deals(deals: DataFrame, engagement: DataFrame,
                     as_of: date | str = DEFAULT_AS_OF, stale: int = 30,
                     lost: int = 60) -> DataFrame:
    """Open deals on accounts with no activity, or none for more than ``stale`` days."""
    days = F.datediff(as_of_col(as_of), F.col("last_activity_date"))
    out = (deals.where(is_open())
           .join(engagement.select("account_id", "last_activity_date", "meetings_held",
                                   "proposals_sent"), "account_id", "left")
           .withColumn("days_since_activity", days)
           .where(F.col("last_activity_date").isNull() | (F.col("days_since_activity") > stale))
           .withColumn("pipeline_health",
                       F.when(F.col("last_activity_date").isNull(), NO_ACTIVITY)
                       .when(F.col("days_since_activity") > lost, STALE_LOST)
                       .otherwise(STALE_FOLLOW_UP)))
    return shape(out, "account_id string, deal_id bigint, booking_value decimal(18,2), "
                      "stage string, created_date date, last_activity_date date, "
                      "days_since_activity int, meetings_held bigint, proposals_sent bigint, "
                      "pipeline_health string")


def as_of_col(as_of: date | str) -> F.Column:
    return as_date(to_date_param(as_of))


def region_quarter_rollup(deals: DataFrame) -> DataFrame:
    """Won revenue, deal count and largest deal by region and calendar quarter."""
    out = (won(deals).where(F.col("booking_date").isNotNull())
           .groupBy("region", F.year("booking_date").alias("yr"),
                    F.quarter("booking_date").alias("qtr"))
           .agg(F.sum("booking_value").alias("revenue"), F.count(F.lit(1)).alias("deal_count"),
                F.max("booking_value").alias("largest_deal")))
    return shape(out, "region string, yr int, qtr int, revenue decimal(28,2), "
                      "deal_count bigint, largest_deal decimal(18,2)")


def booked_revenue_by_account(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Won revenue per account, named from the account master."""
    per = won(deals).groupBy("account_id").agg(F.sum("booking_value").alias("booked_revenue"),
                                               F.count(F.lit(1)).alias("won_deals"))
    out = per.join(accounts.select("account_id", "account_name"), "account_id", "left")
    return shape(out, "account_id string, account_name string, booked_revenue decimal(28,2), "
                      "won_deals bigint")


def deal_age(deals: DataFrame) -> DataFrame:
    """Days from creation to close per deal, and whether it is closed."""
    out = deals.select("deal_id", "booking_status", deal_age_days().alias("deal_age_days"),
                       F.coalesce(F.col("booking_status").isin(WON, LOST), F.lit(False))
                       .alias("is_closed"))
    return shape(out, "deal_id bigint, booking_status string, deal_age_days int, "
                      "is_closed boolean")


def won_by_rep_month(deals: DataFrame) -> DataFrame:
    return (won(deals).where(F.col("booking_date").isNotNull())
            .groupBy("rep_id", F.year("booking_date").alias("yr"),
                     F.month("booking_date").alias("mn"))
            .agg(F.sum("booking_value").alias("won_bookings"),
                 F.count(F.lit(1)).alias("won_deals")))


def quota_attainment(quota: DataFrame, deals: DataFrame, reps: DataFrame) -> DataFrame:
    """Every rep-month with a quota line, against its won bookings."""
    q = quota_months(quota)
    actual = won_by_rep_month(deals).select(
        "rep_id", F.col("yr").alias("quota_year"), F.col("mn").alias("quota_month"),
        F.col("won_bookings").alias("actual"))
    out = (q.join(actual, ["rep_id", "quota_year", "quota_month"], "left")
           .withColumn("actual", F.coalesce("actual", F.lit(0).cast("decimal(28,2)")))
           .withColumns({"attainment_pct": pct("actual", "quota"),
                         "met": F.col("actual") >= F.col("quota")}))
    out = with_rep_names(out, reps)
    return shape(out, "rep_id string, rep_name string, manager_name string, quota_year int, "
                      "quota_month int, quota decimal(18,2), actual decimal(28,2), "
                      "attainment_pct double, met boolean")


def win_rate_by_region_quarter(deals: DataFrame) -> DataFrame:
    """Won and lost closed deals and win rate by region and quarter of close."""
    is_won = F.col("booking_status") == WON
    out = (deals.where(F.col("booking_status").isin(WON, LOST)
                       & F.col("booking_date").isNotNull())
           .groupBy("region", F.year("booking_date").alias("yr"),
                    F.quarter("booking_date").alias("qtr"))
           .agg(F.count_if(is_won).alias("won"), F.count_if(~is_won).alias("lost"),
                F.sum(F.when(is_won, F.col("booking_value"))).alias("won_value"))
           .withColumn("win_rate_pct", pct("won", F.col("won") + F.col("lost"))))
    return shape(out, "region string, yr int, qtr int, won bigint, lost bigint, "
                      "win_rate_pct double, won_value decimal(28,2)")


def deal_region_mismatch(deals: DataFrame, reps: DataFrame) -> DataFrame:
    """Deals booked under a region other than their rep's home region."""
    out = (deals.join(reps.select("rep_id", F.col("region").alias("rep_region")), "rep_id")
           .where(~F.col("region").eqNullSafe(F.col("rep_region")))
           .withColumnRenamed("region", "deal_region"))
    return shape(out, "deal_id bigint, rep_id string, deal_region string, rep_region string, "
                      "booking_status string, booking_value decimal(18,2)")


def yoy_team_bookings(deals: DataFrame, reps: DataFrame,
                      as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    """Won bookings per team and month this year against the same month last year."""
    cur_year = to_date_param(as_of).year
    start, end = date(cur_year - 1, 1, 1), date(cur_year + 1, 1, 1)
    per_rep = (won(deals).where(between_dates("booking_date", start, end))
               .groupBy("rep_id", F.year("booking_date").alias("yr"),
                        F.month("booking_date").alias("mn"))
               .agg(F.sum("booking_value").alias("v")))
    team = with_rep_names(per_rep, reps, names=("manager_name",))
    zero = F.lit(0).cast("decimal(28,2)")
    out = (team.groupBy("manager_name", "mn")
           .agg(F.sum(F.when(F.col("yr") == cur_year, F.col("v"))).alias("bookings_cur"),
                F.sum(F.when(F.col("yr") == cur_year - 1, F.col("v"))).alias("bookings_prev"))
           .withColumns({"bookings_cur": F.coalesce("bookings_cur", zero),
                         "bookings_prev": F.coalesce("bookings_prev", zero)}))
    out = out.withColumn("growth_pct", pct(F.col("bookings_cur") - F.col("bookings_prev"),
                                           F.col("bookings_prev")))
    return shape(out, "manager_name string, mn int, bookings_cur decimal(28,2), "
                      "bookings_prev decimal(28,2), growth_pct double")


def approx_deal_size_quantiles(deals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of won deal size by region and quarter.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    deals / accuracy) and merges it map-side, so a hot region never gathers
    its values in one task.
    """
    out = (won(deals).where(F.col("booking_date").isNotNull()
                            & F.col("booking_value").isNotNull())
           .groupBy("region", F.year("booking_date").alias("yr"),
                    F.quarter("booking_date").alias("qtr"))
           .agg(F.count(F.lit(1)).alias("deals"),
                F.percentile_approx("booking_value", [0.5, 0.9], accuracy).alias("q"))
           .select("region", "yr", "qtr", "deals", F.col("q")[0].alias("p50"),
                   F.col("q")[1].alias("p90")))
    return shape(out, "region string, yr int, qtr int, deals bigint, p50 decimal(18,2), "
                      "p90 decimal(18,2)")


def open_deal_coverage(deals: DataFrame, quota: DataFrame, reps: DataFrame,
                       as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    """Open pipeline closing this quarter against the quota still to book."""
    as_of = to_date_param(as_of)
    q_start, q_end = quarter_bounds(as_of)
    first = F.make_date("quota_year", "quota_month", F.lit(1))
    q = (quota_months(quota).where(between_dates(first, q_start, q_end))
         .groupBy("rep_id").agg(F.sum("quota").alias("quarter_quota")))
    in_quarter = between_dates("booking_date", q_start, q_end)
    to_date_won = (F.col("booking_status") == WON) & (F.col("booking_date") >= as_date(q_start)) \
        & (F.col("booking_date") <= as_date(as_of))
    per = (deals.where(in_quarter)
           .groupBy("rep_id")
           .agg(F.sum(F.when(to_date_won, F.col("booking_value"))).alias("won_to_date"),
                F.sum(F.when(is_open(), F.col("booking_value"))).alias("open_value")))
    zero = F.lit(0).cast("decimal(28,2)")
    out = (reps.select("rep_id", "manager_name")
           .join(q, "rep_id", "left").join(per, "rep_id", "left")
           .withColumns({"won_to_date": F.coalesce("won_to_date", zero),
                         "open_value": F.coalesce("open_value", zero)})
           .withColumn("remaining", F.col("quarter_quota") - F.col("won_to_date")))
    out = out.withColumn("coverage_ratio",
                         F.when(F.col("remaining") > 0,
                                F.col("open_value").cast("double")
                                / F.col("remaining").cast("double")))
    return shape(out, "rep_id string, manager_name string, quarter_quota decimal(28,2), "
                      "won_to_date decimal(28,2), remaining decimal(29,2), "
                      "open_value decimal(28,2), coverage_ratio double")


def rep_scorecard(activity: DataFrame, deals: DataFrame, quota: DataFrame,
                  reps: DataFrame) -> DataFrame:
    """Monthly rep scorecard: logged activity, won bookings and quota attainment.

    The three sides are reduced to rep-month rows and then full-outer joined
    on (rep_id, yr, mn), each a small shuffle keyed the same way.
    """
    acts = (activity.groupBy("rep_id", F.year("activity_date").alias("yr"),
                             F.month("activity_date").alias("mn"))
            .agg(F.sum("calls_made").alias("calls"), F.sum("meetings_booked").alias("meetings"),
                 F.sum("deals_closed").alias("closed_logged")))
    wins = won_by_rep_month(deals)
    q = quota_months(quota).select("rep_id", F.col("quota_year").alias("yr"),
                                   F.col("quota_month").alias("mn"), "quota")
    keys = ["rep_id", "yr", "mn"]
    both = acts.join(wins, keys, "full_outer").join(q, keys, "full_outer")
    out = both.withColumns({
        **{c: F.coalesce(c, F.lit(0)) for c in ("calls", "meetings", "closed_logged",
                                                "won_deals")},
        "won_bookings": F.coalesce("won_bookings", F.lit(0).cast("decimal(28,2)")),
    }).withColumn("attainment_pct", pct("won_bookings", "quota"))
    out = with_rep_names(out, reps)
    return shape(out, "rep_id string, rep_name string, manager_name string, yr int, mn int, "
                      "calls bigint, meetings bigint, closed_logged bigint, "
                      "won_bookings decimal(28,2), won_deals bigint, quota decimal(18,2), "
                      "attainment_pct double")


def manager_team_summary(scorecard: DataFrame) -> DataFrame:
    """Monthly team totals per manager from the rep scorecard."""
    out = (scorecard.groupBy("manager_name", "yr", "mn")
           .agg(F.count(F.lit(1)).alias("reps"), F.sum("calls").alias("calls"),
                F.sum("won_bookings").alias("won_bookings"),
                F.sum("won_deals").alias("won_deals"), F.sum("quota").alias("team_quota"))
           .withColumn("attainment_pct", pct("won_bookings", "team_quota")))
    return shape(out, "manager_name string, yr int, mn int, reps bigint, calls bigint, "
                      "won_bookings decimal(38,2), won_deals bigint, "
                      "team_quota decimal(28,2), attainment_pct double")


def pipeline_by_stage(deals: DataFrame, as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    """Open pipeline by region and stage: count, value, age and this quarter's share.

    Age is days from creation to ``as_of``; the quarter value sums open deals
    expected to close (booking_date) in as_of's calendar quarter.
    """
    as_of = to_date_param(as_of)
    q_start, q_end = quarter_bounds(as_of)
    age = F.datediff(as_date(as_of), F.col("created_date"))
    out = (deals.where(is_open())
           .groupBy("region", "stage")
           .agg(F.count(F.lit(1)).alias("open_deals"),
                F.sum("booking_value").alias("open_value"),
                F.sum(age).alias("_age_sum"), F.count(age).alias("_age_n"),
                F.sum(F.when(between_dates("booking_date", q_start, q_end),
                             F.col("booking_value"))).alias("closing_this_quarter"))
           .withColumn("avg_age_days", exact_mean("_age_sum", "_age_n", 1)))
    return shape(out, "region string, stage string, open_deals bigint, "
                      "open_value decimal(28,2), avg_age_days double, "
                      "closing_this_quarter decimal(28,2)")


def rep_quota_pacing(deals: DataFrame, quota: DataFrame, reps: DataFrame,
                     as_of: date | str = DEFAULT_AS_OF) -> DataFrame:
    """Month-to-date won bookings against the month's quota pro-rated to as_of.

    One row per rep with a quota line for as_of's month. The pro-rated quota is
    quota x elapsed days / days in the month (rounded to cents); pacing_pct
    compares won bookings with it exactly, and on_pace is true when they reach it.
    """
    as_of = to_date_param(as_of)
    start = date(as_of.year, as_of.month, 1)
    nxt = date(as_of.year + as_of.month // 12, as_of.month % 12 + 1, 1)
    elapsed, days = as_of.day, (nxt - start).days
    q = (quota_months(quota)
         .where((F.col("quota_year") == as_of.year) & (F.col("quota_month") == as_of.month))
         .select("rep_id", "quota"))
    mtd = (won(deals).where((F.col("booking_date") >= as_date(start))
                            & (F.col("booking_date") <= as_date(as_of)))
           .groupBy("rep_id").agg(F.sum("booking_value").alias("mtd_won")))
    scaled_quota = F.col("quota") * F.lit(elapsed)
    scaled_won = F.col("mtd_won") * F.lit(days)
    out = (q.join(mtd, "rep_id", "left")
           .withColumn("mtd_won", F.coalesce("mtd_won", F.lit(0).cast("decimal(28,2)")))
           .withColumns({
               "days_elapsed": F.lit(elapsed), "days_in_month": F.lit(days),
               "prorated_quota": exact_mean_decimal(scaled_quota, F.lit(days), 2,
                                                    "decimal(18,2)"),
               "pacing_pct": pct(scaled_won, scaled_quota),
               "on_pace": scaled_won >= scaled_quota,
           }))
    out = with_rep_names(out, reps)
    return shape(out, "rep_id string, rep_name string, manager_name string, "
                      "quota decimal(18,2), mtd_won decimal(28,2), days_elapsed int, "
                      "days_in_month int, prorated_quota decimal(18,2), pacing_pct double, "
                      "on_pace boolean")
