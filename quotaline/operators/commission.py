"""Commission and forecast reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaline.functions.expressions import pct, shape
from quotaline.operators.activity import with_rep_names
from quotaline.operators.bookings import won

# Whole-amount commission tiers: (minimum monthly bookings, rate), highest first.
DEFAULT_TIERS = ((100_000, "0.12"), (50_000, "0.09"), (20_000, "0.06"))
BASE_RATE = "0.04"

ACCURATE = "Accurate (<5% variance)"
ACCEPTABLE = "Acceptable (5-15% variance)"
INACCURATE = "Inaccurate (>15% variance) - review forecast methodology"


def tier_rate(amount: F.Column, tiers=DEFAULT_TIERS, base: str = BASE_RATE) -> F.Column:
    """The one rate that applies to the whole amount, as an exact decimal."""
    expr = None
    for floor, rate in tiers:
        r = F.lit(Decimal(rate))
        expr = F.when(amount >= floor, r) if expr is None else expr.when(amount >= floor, r)
    return expr.otherwise(F.lit(Decimal(base)))


def commission_register(deals: DataFrame, reps: DataFrame, tiers=DEFAULT_TIERS,
                        base: str = BASE_RATE) -> DataFrame:
    """Monthly tiered commission per rep with YTD, share of the month and team rank.

    Commission stays exact (six decimals) through the running sum, the share
    and the rank; only the outputs are rounded to cents.
    """
    monthly = (won(deals).where(F.col("booking_date").isNotNull())
               .groupBy("rep_id", F.year("booking_date").alias("yr"),
                        F.month("booking_date").alias("mn"))
               .agg(F.sum("booking_value").alias("b")))
    named = with_rep_names(monthly, reps)
    c = F.col("b") * tier_rate(F.col("b"), tiers, base)
    ytd = (Window.partitionBy("rep_id", "yr").orderBy("mn")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    month = Window.partitionBy("yr", "mn")
    team = Window.partitionBy("manager_name", "yr", "mn").orderBy(F.desc("c"))
    out = (named.withColumn("c", c)
           .withColumns({
               "ytd": F.sum("c").over(ytd),
               "pct_of_monthly_commission": pct("c", F.sum("c").over(month)),
               "team_commission_rank": F.dense_rank().over(team),
           })
           .withColumns({"monthly_bookings": F.col("b"),
                         "commission_earned": F.round("c", 2),
                         "ytd_commission": F.round("ytd", 2)}))
    return shape(out, "rep_id string, rep_name string, manager_name string, yr int, mn int, "
                      "monthly_bookings decimal(28,2), commission_earned decimal(28,2), "
                      "ytd_commission decimal(38,2), pct_of_monthly_commission double, "
                      "team_commission_rank int")


def flat_rate_commission(feed: DataFrame, over: float = 105, on_track: float = 95) -> DataFrame:
    """Commission at each rep's own rate, attainment against quota and a status."""
    out = feed.withColumns({
        "attainment_pct": pct("actual_bookings", "quota", 1),
        "commission_earned": F.round(F.col("actual_bookings") * F.col("commission_rate"), 2),
    })
    att = F.col("attainment_pct")
    out = out.withColumn("status", F.when(att > over, "Overachieved")
                         .when(att >= on_track, "On Track").otherwise("Below Quota"))
    return shape(out, "rep_id string, rep_name string, manager_name string, month date, "
                      "quota decimal(18,2), actual_bookings decimal(18,2), "
                      "attainment_pct double, commission_rate decimal(5,4), "
                      "commission_earned decimal(18,2), status string")


def accuracy_band(actual: str, forecast: str, accurate: int = 5, acceptable: int = 15) -> F.Column:
    """Band on the unrounded abs(actual - forecast) x 100 / forecast.

    Compared by cross-multiplying, exact: a negative forecast makes the ratio
    negative (accurate); a zero or null forecast or a null actual is inaccurate.
    """
    a, f = F.col(actual), F.col(forecast)
    gap = F.abs(a - f) * F.lit(100)
    defined = a.isNotNull() & f.isNotNull() & (f != 0)
    return (F.when(~defined, INACCURATE)
            .when(f < 0, ACCURATE)
            .when(gap <= f * F.lit(accurate), ACCURATE)
            .when(gap <= f * F.lit(acceptable), ACCEPTABLE)
            .otherwise(INACCURATE))


def forecast_variance(forecasts: DataFrame, accurate: int = 5, acceptable: int = 15) -> DataFrame:
    """Signed and percentage variance of actuals against the CY and FB forecasts."""
    out = forecasts.withColumns({
        "cy_variance_abs": F.col("actual_bookings") - F.col("cy_forecast"),
        "fb_variance_abs": F.col("actual_bookings") - F.col("fb_forecast"),
    }).withColumns({
        "cy_variance_pct": pct("cy_variance_abs", "cy_forecast"),
        "fb_variance_pct": pct("fb_variance_abs", "fb_forecast"),
        "forecast_accuracy": accuracy_band("actual_bookings", "cy_forecast", accurate, acceptable),
    })
    return shape(out, "rep_id string, rep_name string, manager_name string, "
                      "forecast_month date, cy_forecast decimal(18,2), fb_forecast decimal(18,2), "
                      "actual_bookings decimal(18,2), cy_variance_abs decimal(19,2), "
                      "cy_variance_pct double, fb_variance_abs decimal(19,2), "
                      "fb_variance_pct double, forecast_accuracy string")


def forecast_summary(forecasts: DataFrame) -> DataFrame:
    return forecast_variance(forecasts).select(
        "rep_id", "rep_name", "forecast_month", "cy_forecast", "fb_forecast",
        "actual_bookings", "cy_variance_pct", "fb_variance_pct")


def fraction(n: F.Column, d: F.Column) -> F.Column:
    """n / d as an unrounded double; null when d is zero or either is null."""
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def manager_forecast_rollup(forecasts: DataFrame) -> DataFrame:
    """Forecast and actual totals per manager and month, mean actual/CY ratio."""
    ratio = fraction(F.col("actual_bookings"), F.col("cy_forecast"))
    out = forecasts.groupBy("manager_name", "forecast_month").agg(
        F.sum("cy_forecast").alias("total_cy_forecast"),
        F.sum("actual_bookings").alias("total_actual"),
        F.avg(ratio).alias("avg_attainment"))
    return shape(out, "manager_name string, forecast_month date, "
                      "total_cy_forecast decimal(28,2), total_actual decimal(28,2), "
                      "avg_attainment double")


def revenue_progression(forecasts: DataFrame) -> DataFrame:
    """Month-over-month change and running calendar-year total of actual bookings."""
    per = forecasts.groupBy("rep_id", "forecast_month").agg(
        F.sum("actual_bookings").alias("amount"))
    w = Window.partitionBy("rep_id").orderBy("forecast_month")
    ytd = (Window.partitionBy("rep_id", F.year("forecast_month")).orderBy("forecast_month")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = per.withColumns({
        "mom_revenue_change": F.col("amount") - F.lag("amount").over(w),
        "running_ytd_bookings": F.sum("amount").over(ytd),
    })
    return shape(out, "rep_id string, forecast_month date, amount decimal(28,2), "
                      "mom_revenue_change decimal(29,2), running_ytd_bookings decimal(38,2)")


def forecast_metrics(forecasts: DataFrame) -> DataFrame:
    """Row-level attainment, variance and variance ratio, as fractions."""
    variance = F.col("actual_bookings") - F.col("cy_forecast")
    out = forecasts.withColumns({
        "attainment": fraction(F.col("actual_bookings"), F.col("cy_forecast")),
        "cy_variance": variance,
        "cy_variance_ratio": fraction(variance, F.col("cy_forecast")),
    })
    return shape(out, "rep_id string, forecast_month date, cy_forecast decimal(18,2), "
                      "actual_bookings decimal(18,2), attainment double, "
                      "cy_variance decimal(19,2), cy_variance_ratio double")


def forecast_accuracy_by_manager(variance: DataFrame, reps: DataFrame) -> DataFrame:
    """Counts of accurate, acceptable and inaccurate lines per team and month."""
    per_rep = variance.groupBy("rep_id", "forecast_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("forecast_accuracy") == ACCURATE).alias("accurate"),
        F.count_if(F.col("forecast_accuracy") == ACCEPTABLE).alias("acceptable"),
        F.count_if(F.col("forecast_accuracy") == INACCURATE).alias("inaccurate"))
    team = with_rep_names(per_rep, reps, names=("manager_name",))
    out = (team.groupBy("manager_name", "forecast_month")
           .agg(*[F.sum(c).alias(c) for c in ("lines", "accurate", "acceptable", "inaccurate")])
           .withColumn("pct_accurate", pct("accurate", "lines")))
    return shape(out, "manager_name string, forecast_month date, lines bigint, accurate bigint, "
                      "acceptable bigint, inaccurate bigint, pct_accurate double")


def commission_vs_bookings(feed_lines: DataFrame, deals: DataFrame,
                           tolerance: str = "500.00") -> DataFrame:
    """The commission feed's monthly actuals against won deals, rep by rep."""
    feed = (feed_lines.groupBy("rep_id", "month")
            .agg(F.sum("actual_bookings").alias("feed_actual"))
            .withColumns({"yr": F.year("month"), "mn": F.month("month")}))
    wins = (won(deals).where(F.col("booking_date").isNotNull())
            .groupBy("rep_id", F.year("booking_date").alias("yr"),
                     F.month("booking_date").alias("mn"))
            .agg(F.sum("booking_value").alias("deals_actual")))
    tol = F.lit(Decimal(tolerance))
    out = (feed.join(wins, ["rep_id", "yr", "mn"], "left")
           .withColumn("deals_actual", F.coalesce("deals_actual", F.lit(0).cast("decimal(28,2)")))
           .withColumn("difference", F.col("feed_actual") - F.col("deals_actual"))
           .withColumn("status", F.when(F.col("feed_actual").isNull(), "Missing actual")
                       .when(F.abs("difference") <= tol, "Match").otherwise("Mismatch")))
    return shape(out, "rep_id string, month date, feed_actual decimal(28,2), "
                      "deals_actual decimal(28,2), difference decimal(29,2), status string")


def quota_feed_consistency(quota: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Rep-months where the quota table and the commission feed disagree or are absent."""
    table = (quota.groupBy("rep_id", F.col("quota_year").alias("yr"),
                           F.col("quota_month").alias("mn"))
             .agg(F.max("monthly_quota").alias("table_quota"))
             .withColumn("_t", F.lit(True)))
    feed = (feed_lines.groupBy("rep_id", F.year("month").alias("yr"), F.month("month").alias("mn"))
            .agg(F.max("quota").alias("feed_quota"))
            .withColumn("_f", F.lit(True)))
    both = table.join(feed, ["rep_id", "yr", "mn"], "full_outer")
    t, f = F.col("table_quota"), F.col("feed_quota")
    status = (F.when(F.col("_t").isNull(), "Missing in quota table")
              .when(F.col("_f").isNull(), "Missing in commission feed")
              .when(t.isNull() | f.isNull(), "Null quota")
              .when(t == f, "Match").otherwise("Differs"))
    out = (both.withColumns({"status": status, "difference": f - t})
           .where(F.col("status") != "Match"))
    return shape(out, "rep_id string, yr int, mn int, table_quota decimal(18,2), "
                      "feed_quota decimal(18,2), difference decimal(19,2), status string")


def duplicate_quota_keys(quota: DataFrame) -> DataFrame:
    """Rep-months carrying two or more quota lines."""
    out = (quota.groupBy("rep_id", "quota_year", "quota_month")
           .agg(F.count(F.lit(1)).alias("line_count"),
                F.count_distinct("monthly_quota").alias("distinct_quotas"),
                F.min("monthly_quota").alias("min_quota"),
                F.max("monthly_quota").alias("max_quota"))
           .where(F.col("line_count") >= 2))
    return shape(out, "rep_id string, quota_year int, quota_month int, line_count bigint, "
                      "distinct_quotas bigint, min_quota decimal(18,2), max_quota decimal(18,2)")



def forecast_bias_by_rep(forecasts: DataFrame) -> DataFrame:
    """Whether each rep's CY and FB forecasts run high or low, over all months.

    Only lines with both an actual and the forecast count. Bias is the
    aggregate variance pct(sum(actual) - sum(forecast), sum(forecast)); the
    over-forecast share is the percentage of lines forecasting above actual.
    """
    a = F.col("actual_bookings")
    both_cy = a.isNotNull() & F.col("cy_forecast").isNotNull()
    both_fb = a.isNotNull() & F.col("fb_forecast").isNotNull()
    out = forecasts.groupBy("rep_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(both_cy, a)).alias("_a_cy"), F.sum(F.when(both_cy, F.col("cy_forecast")))
        .alias("_cy"), F.count_if(both_cy).alias("_n_cy"),
        F.count_if(both_cy & (F.col("cy_forecast") > a)).alias("cy_over_lines"),
        F.sum(F.when(both_fb, a)).alias("_a_fb"), F.sum(F.when(both_fb, F.col("fb_forecast")))
        .alias("_fb"), F.count_if(both_fb).alias("_n_fb"),
        F.count_if(both_fb & (F.col("fb_forecast") > a)).alias("fb_over_lines"))
    out = out.withColumns({
        "cy_bias_pct": pct(F.col("_a_cy") - F.col("_cy"), F.col("_cy")),
        "fb_bias_pct": pct(F.col("_a_fb") - F.col("_fb"), F.col("_fb")),
        "cy_over_share_pct": pct("cy_over_lines", "_n_cy"),
        "fb_over_share_pct": pct("fb_over_lines", "_n_fb"),
    })
    return shape(out, "rep_id string, lines bigint, cy_over_lines bigint, fb_over_lines bigint, "
                      "cy_bias_pct double, fb_bias_pct double, cy_over_share_pct double, "
                      "fb_over_share_pct double")
