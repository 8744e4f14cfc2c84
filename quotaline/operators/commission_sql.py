"""Reference SQL (DuckDB) for the commission and forecast reports (default parameters)."""

from quotaline.functions.sqltext import ACTIVE_DEALS, CLEAN_FORECASTS, clean, pct, with_ctes

COMMISSION_REGISTER = with_ctes(ACTIVE_DEALS, """
monthly AS (
  SELECT d.rep_id, r.rep_name, r.manager_name, CAST(year(d.booking_date) AS INTEGER) AS yr,
         CAST(month(d.booking_date) AS INTEGER) AS mn, sum(d.booking_value) AS b
  FROM active_deals d LEFT JOIN reps r ON r.rep_id = d.rep_id
  WHERE d.booking_status = 'Closed Won' AND d.booking_date IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
)""", """
earned AS (
  SELECT *, b * CASE WHEN b >= 100000 THEN 0.12 WHEN b >= 50000 THEN 0.09
                     WHEN b >= 20000 THEN 0.06 ELSE 0.04 END AS c
  FROM monthly
)""") + f"""
SELECT rep_id, rep_name, manager_name, yr, mn, b AS monthly_bookings,
       round(c, 2) AS commission_earned,
       round(sum(c) OVER (PARTITION BY rep_id, yr ORDER BY mn
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS ytd_commission,
       {pct('c', 'sum(c) OVER (PARTITION BY yr, mn)')} AS pct_of_monthly_commission,
       dense_rank() OVER (PARTITION BY manager_name, yr, mn ORDER BY c DESC)
         AS team_commission_rank
FROM earned
"""

_COMMISSION_LINES = f"""
commission_lines AS (
  SELECT rep_id, {clean('rep_name')} AS rep_name, {clean('manager_name')} AS manager_name,
         month, coalesce(quota, 0.00) AS quota, coalesce(actual_bookings, 0.00) AS actual_bookings,
         commission_rate
  FROM (SELECT DISTINCT * FROM commission_feed) d
)"""

INGEST_COMMISSION_FEED = with_ctes(_COMMISSION_LINES) + "SELECT * FROM commission_lines"

FLAT_RATE_COMMISSION = with_ctes(_COMMISSION_LINES) + f"""
SELECT rep_id, rep_name, manager_name, month, quota, actual_bookings,
       {pct('actual_bookings', 'quota', 1)} AS attainment_pct, commission_rate,
       CAST(round(actual_bookings * commission_rate, 2) AS DECIMAL(18,2)) AS commission_earned,
       CASE WHEN {pct('actual_bookings', 'quota', 1)} > 105 THEN 'Overachieved'
            WHEN {pct('actual_bookings', 'quota', 1)} >= 95 THEN 'On Track'
            ELSE 'Below Quota' END AS status
FROM commission_lines
"""

_ACCURACY = """
CASE WHEN actual_bookings IS NULL OR cy_forecast IS NULL OR cy_forecast = 0
       THEN 'Inaccurate (>15% variance) - review forecast methodology'
     WHEN cy_forecast < 0 THEN 'Accurate (<5% variance)'
     WHEN abs(actual_bookings - cy_forecast) * 100 <= 5 * cy_forecast
       THEN 'Accurate (<5% variance)'
     WHEN abs(actual_bookings - cy_forecast) * 100 <= 15 * cy_forecast
       THEN 'Acceptable (5-15% variance)'
     ELSE 'Inaccurate (>15% variance) - review forecast methodology' END"""

FORECAST_VARIANCE = with_ctes(CLEAN_FORECASTS) + f"""
SELECT rep_id, rep_name, manager_name, forecast_month, cy_forecast, fb_forecast,
       actual_bookings, actual_bookings - cy_forecast AS cy_variance_abs,
       {pct('actual_bookings - cy_forecast', 'cy_forecast')} AS cy_variance_pct,
       actual_bookings - fb_forecast AS fb_variance_abs,
       {pct('actual_bookings - fb_forecast', 'fb_forecast')} AS fb_variance_pct,
       {_ACCURACY} AS forecast_accuracy
FROM clean_forecasts
"""

FORECAST_SUMMARY = f"""
SELECT rep_id, rep_name, forecast_month, cy_forecast, fb_forecast, actual_bookings,
       cy_variance_pct, fb_variance_pct
FROM ({FORECAST_VARIANCE}) v
"""

INGEST_FORECAST_FEED = with_ctes(CLEAN_FORECASTS) + """
SELECT rep_id, rep_name, manager_name, forecast_month, coalesce(cy_forecast, 0.00) AS cy_forecast,
       coalesce(fb_forecast, 0.00) AS fb_forecast,
       coalesce(actual_bookings, 0.00) AS actual_bookings, product_type, region
FROM clean_forecasts
"""

MANAGER_FORECAST_ROLLUP = with_ctes(CLEAN_FORECASTS) + """
SELECT manager_name, forecast_month, sum(cy_forecast) AS total_cy_forecast,
       sum(actual_bookings) AS total_actual,
       avg(CASE WHEN cy_forecast <> 0
                THEN CAST(actual_bookings AS DOUBLE) / CAST(cy_forecast AS DOUBLE) END)
         AS avg_attainment
FROM clean_forecasts GROUP BY manager_name, forecast_month
"""

REVENUE_PROGRESSION = with_ctes(CLEAN_FORECASTS, """
per AS (
  SELECT rep_id, forecast_month, sum(actual_bookings) AS amount
  FROM clean_forecasts GROUP BY rep_id, forecast_month
)""") + """
SELECT rep_id, forecast_month, amount,
       amount - lag(amount) OVER (PARTITION BY rep_id ORDER BY forecast_month)
         AS mom_revenue_change,
       sum(amount) OVER (PARTITION BY rep_id, year(forecast_month) ORDER BY forecast_month
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS running_ytd_bookings
FROM per
"""

FORECAST_METRICS = with_ctes(CLEAN_FORECASTS) + """
SELECT rep_id, forecast_month, cy_forecast, actual_bookings,
       CASE WHEN cy_forecast <> 0
            THEN CAST(actual_bookings AS DOUBLE) / CAST(cy_forecast AS DOUBLE) END AS attainment,
       actual_bookings - cy_forecast AS cy_variance,
       CASE WHEN cy_forecast <> 0 THEN CAST(actual_bookings - cy_forecast AS DOUBLE)
                                       / CAST(cy_forecast AS DOUBLE) END AS cy_variance_ratio
FROM clean_forecasts
"""

FORECAST_ACCURACY_BY_MANAGER = f"""
SELECT manager_name, forecast_month, lines, accurate, acceptable, inaccurate,
       {pct('accurate', 'lines')} AS pct_accurate
FROM (
  SELECT r.manager_name, v.forecast_month, count(*) AS lines,
         count(*) FILTER (WHERE v.forecast_accuracy = 'Accurate (<5% variance)') AS accurate,
         count(*) FILTER (WHERE v.forecast_accuracy = 'Acceptable (5-15% variance)')
           AS acceptable,
         count(*) FILTER (WHERE v.forecast_accuracy LIKE 'Inaccurate%') AS inaccurate
  FROM ({FORECAST_VARIANCE}) v LEFT JOIN reps r ON r.rep_id = v.rep_id
  GROUP BY r.manager_name, v.forecast_month
) t
"""

COMMISSION_VS_BOOKINGS = with_ctes(ACTIVE_DEALS, """
feed AS (
  SELECT rep_id, month, sum(actual_bookings) AS feed_actual
  FROM (SELECT DISTINCT * FROM commission_feed) d GROUP BY rep_id, month
)""", """
wins AS (
  SELECT rep_id, year(booking_date) AS yr, month(booking_date) AS mn,
         sum(booking_value) AS deals_actual
  FROM active_deals WHERE booking_status = 'Closed Won' AND booking_date IS NOT NULL
  GROUP BY 1, 2, 3
)""") + """
SELECT f.rep_id, f.month, f.feed_actual, coalesce(w.deals_actual, 0) AS deals_actual,
       f.feed_actual - coalesce(w.deals_actual, 0) AS difference,
       CASE WHEN f.feed_actual IS NULL THEN 'Missing actual'
            WHEN abs(f.feed_actual - coalesce(w.deals_actual, 0)) <= 500 THEN 'Match'
            ELSE 'Mismatch' END AS status
FROM feed f LEFT JOIN wins w
  ON w.rep_id = f.rep_id AND w.yr = year(f.month) AND w.mn = month(f.month)
"""

QUOTA_FEED_CONSISTENCY = with_ctes("""
t AS (
  SELECT rep_id, quota_year AS yr, quota_month AS mn, max(monthly_quota) AS table_quota
  FROM quota GROUP BY 1, 2, 3
)""", """
f AS (
  SELECT rep_id, CAST(year(month) AS INTEGER) AS yr, CAST(month(month) AS INTEGER) AS mn,
         max(quota) AS feed_quota
  FROM (SELECT DISTINCT * FROM commission_feed) d GROUP BY 1, 2, 3
)""", """
both_sides AS (
  SELECT coalesce(t.rep_id, f.rep_id) AS rep_id, coalesce(t.yr, f.yr) AS yr,
         coalesce(t.mn, f.mn) AS mn, t.table_quota, f.feed_quota,
         f.feed_quota - t.table_quota AS difference,
         CASE WHEN t.rep_id IS NULL THEN 'Missing in quota table'
              WHEN f.rep_id IS NULL THEN 'Missing in commission feed'
              WHEN t.table_quota IS NULL OR f.feed_quota IS NULL THEN 'Null quota'
              WHEN t.table_quota = f.feed_quota THEN 'Match' ELSE 'Differs' END AS status
  FROM t FULL OUTER JOIN f ON f.rep_id = t.rep_id AND f.yr = t.yr AND f.mn = t.mn
)""") + "SELECT * FROM both_sides WHERE status <> 'Match'"

DUPLICATE_QUOTA_KEYS = """
SELECT rep_id, quota_year, quota_month, count(*) AS line_count,
       count(DISTINCT monthly_quota) AS distinct_quotas, min(monthly_quota) AS min_quota,
       max(monthly_quota) AS max_quota
FROM quota GROUP BY rep_id, quota_year, quota_month HAVING count(*) >= 2
"""

FORECAST_BIAS_BY_REP = with_ctes(CLEAN_FORECASTS, """
sums AS (
  SELECT rep_id, count(*) AS lines,
         sum(actual_bookings) FILTER (WHERE actual_bookings IS NOT NULL
                                      AND cy_forecast IS NOT NULL) AS a_cy,
         sum(cy_forecast) FILTER (WHERE actual_bookings IS NOT NULL) AS cy,
         count(*) FILTER (WHERE actual_bookings IS NOT NULL AND cy_forecast IS NOT NULL) AS n_cy,
         count(*) FILTER (WHERE cy_forecast > actual_bookings) AS cy_over_lines,
         sum(actual_bookings) FILTER (WHERE actual_bookings IS NOT NULL
                                      AND fb_forecast IS NOT NULL) AS a_fb,
         sum(fb_forecast) FILTER (WHERE actual_bookings IS NOT NULL) AS fb,
         count(*) FILTER (WHERE actual_bookings IS NOT NULL AND fb_forecast IS NOT NULL) AS n_fb,
         count(*) FILTER (WHERE fb_forecast > actual_bookings) AS fb_over_lines
  FROM clean_forecasts GROUP BY rep_id
)""") + f"""
SELECT rep_id, lines, cy_over_lines, fb_over_lines, {pct('a_cy - cy', 'cy')} AS cy_bias_pct,
       {pct('a_fb - fb', 'fb')} AS fb_bias_pct, {pct('cy_over_lines', 'n_cy')} AS cy_over_share_pct,
       {pct('fb_over_lines', 'n_fb')} AS fb_over_share_pct
FROM sums
"""

ORACLES = {
    "forecast_bias_by_rep": FORECAST_BIAS_BY_REP,
    "commission_register": COMMISSION_REGISTER,
    "ingest_commission_feed": INGEST_COMMISSION_FEED,
    "flat_rate_commission": FLAT_RATE_COMMISSION,
    "forecast_variance": FORECAST_VARIANCE,
    "forecast_summary": FORECAST_SUMMARY,
    "ingest_forecast_feed": INGEST_FORECAST_FEED,
    "manager_forecast_rollup": MANAGER_FORECAST_ROLLUP,
    "revenue_progression": REVENUE_PROGRESSION,
    "forecast_metrics": FORECAST_METRICS,
    "forecast_accuracy_by_manager": FORECAST_ACCURACY_BY_MANAGER,
    "commission_vs_bookings": COMMISSION_VS_BOOKINGS,
    "quota_feed_consistency": QUOTA_FEED_CONSISTENCY,
    "duplicate_quota_keys": DUPLICATE_QUOTA_KEYS,
}
