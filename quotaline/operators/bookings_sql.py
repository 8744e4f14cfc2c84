"""Reference SQL (DuckDB) for the deal and bookings reports (default parameters)."""

from quotaline.functions.sqltext import (ACTIVE_DEALS, BOOKED_BY_ACCOUNT, CLEAN_ACTIVITY,
                                         QUOTA_MONTHS, exact_mean, exact_mean_decimal, pct,
                                         ratio_units, with_ctes)

_WON = "booking_status = 'Closed Won'"
_OPEN = "booking_status IS NOT NULL AND booking_status NOT IN ('Closed Won', 'Closed Lost')"

MONTHLY_BOOKINGS = with_ctes(ACTIVE_DEALS, QUOTA_MONTHS, f"""
monthly AS (
  SELECT rep_id, region, CAST(year(booking_date) AS INTEGER) AS yr,
         CAST(month(booking_date) AS INTEGER) AS mn, sum(booking_value) AS monthly_value,
         count(*) AS deal_count, count(booking_value) AS n
  FROM active_deals WHERE {_WON} AND booking_date IS NOT NULL GROUP BY 1, 2, 3, 4
)""", f"""
measured AS (
  SELECT m.*, q.quota,
         {exact_mean_decimal('m.monthly_value', 'm.n', 2, 'DECIMAL(22,2)')} AS avg_deal_size,
         sum(m.monthly_value) OVER (PARTITION BY m.rep_id, m.yr ORDER BY m.mn, m.region
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS ytd_bookings,
         lag(m.monthly_value) OVER (PARTITION BY m.rep_id ORDER BY m.yr, m.mn, m.region)
           AS prev_value
  FROM monthly m LEFT JOIN quota_months q
    ON q.rep_id = m.rep_id AND q.quota_year = m.yr AND q.quota_month = m.mn
)""") + f"""
SELECT x.rep_id, r.rep_name, r.manager_name, x.region, x.yr, x.mn, x.monthly_value,
       x.deal_count, x.avg_deal_size, x.ytd_bookings,
       {pct('x.monthly_value', 'x.quota')} AS quota_attainment_pct,
       {pct('x.monthly_value - x.prev_value', 'x.prev_value')} AS mom_growth_pct,
       CASE WHEN {pct('x.monthly_value', 'x.quota')} >= 100 THEN 'On Target'
            WHEN {pct('x.monthly_value', 'x.quota')} >= 80 THEN 'At Risk'
            ELSE 'Below Target' END AS attainment_band
FROM measured x LEFT JOIN reps r ON r.rep_id = x.rep_id
"""

TEAM_BOOKINGS_SHARE = with_ctes(ACTIVE_DEALS, f"""
per_rep AS (
  SELECT d.rep_id, r.rep_name, r.manager_name, sum(d.booking_value) AS total_bookings
  FROM active_deals d LEFT JOIN reps r ON r.rep_id = d.rep_id
  WHERE {_WON} AND d.booking_date >= DATE '2024-01-01' AND d.booking_date < DATE '2025-01-01'
  GROUP BY d.rep_id, r.rep_name, r.manager_name
)""", """
shared AS (
  SELECT *, sum(total_bookings) OVER (PARTITION BY manager_name) AS team_total,
         sum(total_bookings) OVER () AS org_total,
         rank() OVER (PARTITION BY manager_name ORDER BY total_bookings DESC) AS team_rank
  FROM per_rep
)""") + f"""
SELECT manager_name, rep_id, rep_name, total_bookings, team_total,
       {pct('total_bookings', 'team_total')} AS pct_of_team,
       {pct('total_bookings', 'org_total')} AS pct_of_org, team_rank
FROM shared
"""

DEAL_COHORTS = with_ctes(ACTIVE_DEALS, f"""
aged AS (
  SELECT *, datediff('day', created_date, booking_date) AS age, {_WON} AS is_won
  FROM active_deals
)""", """
cohorts AS (
  SELECT CAST(year(created_date) AS INTEGER) AS cohort_yr,
         CAST(month(created_date) AS INTEGER) AS cohort_mn, count(*) AS deals_created,
         count(*) FILTER (WHERE is_won AND age <= 30) AS closed_30d,
         count(*) FILTER (WHERE is_won AND age <= 60) AS closed_60d,
         count(*) FILTER (WHERE is_won AND age <= 90) AS closed_90d,
         count(*) FILTER (WHERE is_won) AS total_closed,
         sum(age) FILTER (WHERE is_won) AS age_sum,
         count(age) FILTER (WHERE is_won) AS age_n
  FROM aged GROUP BY 1, 2
)""") + f"""
SELECT cohort_yr, cohort_mn, deals_created, closed_30d, closed_60d, closed_90d, total_closed,
       {exact_mean('age_sum', 'age_n', 1)} AS avg_days_to_close,
       {pct('total_closed', 'deals_created')} AS win_rate_pct
FROM cohorts
"""

LAPSED_REPS = with_ctes(ACTIVE_DEALS) + f"""
SELECT r.rep_id, r.rep_name, r.manager_name,
       'Closed last quarter but not this quarter - performance review needed' AS status
FROM (SELECT DISTINCT rep_id FROM active_deals
      WHERE {_WON} AND booking_date >= DATE '2024-07-01' AND booking_date < DATE '2024-10-01') p
JOIN reps r ON r.rep_id = p.rep_id
WHERE p.rep_id NOT IN (SELECT rep_id FROM active_deals WHERE {_WON}
                       AND booking_date >= DATE '2024-10-01' AND booking_date < DATE '2025-01-01')
"""

CONSISTENT_PERFORMERS = with_ctes(ACTIVE_DEALS, QUOTA_MONTHS, f"""
actual AS (
  SELECT rep_id, CAST(year(booking_date) AS INTEGER) AS yr,
         CAST(month(booking_date) AS INTEGER) AS mn, sum(booking_value) AS actual
  FROM active_deals
  WHERE {_WON} AND booking_date >= DATE '2024-01-01' AND booking_date < DATE '2025-01-01'
  GROUP BY 1, 2, 3
)""", f"""
months AS (
  SELECT a.rep_id, r.rep_name, r.manager_name, a.actual, q.quota,
         CASE WHEN q.quota <> 0 THEN {ratio_units('a.actual', 'q.quota', 100 * 10 ** 9)} END
           AS ratio
  FROM actual a
  JOIN quota_months q ON q.rep_id = a.rep_id AND q.quota_year = a.yr AND q.quota_month = a.mn
  JOIN reps r ON r.rep_id = a.rep_id
  WHERE q.quota IS NOT NULL
)""", """
per_rep AS (
  SELECT rep_id, rep_name, manager_name, count(*) AS months_with_data,
         count(*) FILTER (WHERE actual >= quota) AS months_on_target,
         sum(ratio) AS ratio_sum, count(ratio) AS ratio_n
  FROM months GROUP BY rep_id, rep_name, manager_name
)""") + f"""
SELECT rep_id, rep_name, manager_name, months_with_data, months_on_target,
       {exact_mean('ratio_sum', 'ratio_n * 1000000000', 1)} AS avg_attainment_pct,
       'Consistent performer - hit target every month' AS recognition_flag
FROM per_rep WHERE months_on_target = months_with_data AND months_with_data >= 3
"""

_ENGAGEMENT = """
engagement AS (
  SELECT account_id, max(activity_date) AS last_activity_date,
         count(*) FILTER (WHERE activity_type = 'meeting') AS meetings_held,
         count(*) FILTER (WHERE activity_type = 'proposal_sent') AS proposals_sent
  FROM clean_activity WHERE account_id IS NOT NULL GROUP BY account_id
)"""

STALE_OPEN_DEALS = with_ctes(CLEAN_ACTIVITY, ACTIVE_DEALS, _ENGAGEMENT) + f"""
SELECT d.account_id, d.deal_id, d.booking_value, d.stage, d.created_date, e.last_activity_date,
       CAST(datediff('day', e.last_activity_date, DATE '2024-12-30') AS INTEGER)
         AS days_since_activity,
       e.meetings_held, e.proposals_sent,
       CASE WHEN e.last_activity_date IS NULL THEN 'No activity recorded - at risk'
            WHEN datediff('day', e.last_activity_date, DATE '2024-12-30') > 60
              THEN 'Stale >60 days - likely lost'
            ELSE 'Stale 30-60 days - needs follow-up' END AS pipeline_health
FROM active_deals d LEFT JOIN engagement e ON e.account_id = d.account_id
WHERE {_OPEN}
  AND (e.last_activity_date IS NULL
       OR datediff('day', e.last_activity_date, DATE '2024-12-30') > 30)
"""

REGION_QUARTER_ROLLUP = with_ctes(ACTIVE_DEALS) + f"""
SELECT region, CAST(year(booking_date) AS INTEGER) AS yr,
       CAST(quarter(booking_date) AS INTEGER) AS qtr, sum(booking_value) AS revenue,
       count(*) AS deal_count, max(booking_value) AS largest_deal
FROM active_deals WHERE {_WON} AND booking_date IS NOT NULL GROUP BY 1, 2, 3
"""

BOOKED_REVENUE_BY_ACCOUNT = with_ctes(ACTIVE_DEALS, BOOKED_BY_ACCOUNT) + \
    "SELECT * FROM booked_by_account"

DEAL_AGE = with_ctes(ACTIVE_DEALS) + """
SELECT deal_id, booking_status,
       CAST(datediff('day', created_date, booking_date) AS INTEGER) AS deal_age_days,
       coalesce(booking_status IN ('Closed Won', 'Closed Lost'), FALSE) AS is_closed
FROM active_deals
"""

_WON_MONTHS = f"""
won_months AS (
  SELECT rep_id, CAST(year(booking_date) AS INTEGER) AS yr,
         CAST(month(booking_date) AS INTEGER) AS mn, sum(booking_value) AS won_bookings,
         count(*) AS won_deals
  FROM active_deals WHERE {_WON} AND booking_date IS NOT NULL GROUP BY 1, 2, 3
)"""

QUOTA_ATTAINMENT = with_ctes(ACTIVE_DEALS, QUOTA_MONTHS, _WON_MONTHS) + f"""
SELECT q.rep_id, r.rep_name, r.manager_name, q.quota_year, q.quota_month, q.quota,
       coalesce(w.won_bookings, 0) AS actual,
       {pct('coalesce(w.won_bookings, 0)', 'q.quota')} AS attainment_pct,
       coalesce(w.won_bookings, 0) >= q.quota AS met
FROM quota_months q
LEFT JOIN won_months w ON w.rep_id = q.rep_id AND w.yr = q.quota_year AND w.mn = q.quota_month
LEFT JOIN reps r ON r.rep_id = q.rep_id
"""

WIN_RATE_BY_REGION_QUARTER = with_ctes(ACTIVE_DEALS) + f"""
SELECT region, yr, qtr, won, lost, {pct('won', 'won + lost')} AS win_rate_pct, won_value
FROM (
  SELECT region, CAST(year(booking_date) AS INTEGER) AS yr,
         CAST(quarter(booking_date) AS INTEGER) AS qtr,
         count(*) FILTER (WHERE {_WON}) AS won,
         count(*) FILTER (WHERE booking_status = 'Closed Lost') AS lost,
         sum(booking_value) FILTER (WHERE {_WON}) AS won_value
  FROM active_deals
  WHERE booking_status IN ('Closed Won', 'Closed Lost') AND booking_date IS NOT NULL
  GROUP BY 1, 2, 3
) c
"""

DEAL_REGION_MISMATCH = with_ctes(ACTIVE_DEALS) + """
SELECT d.deal_id, d.rep_id, d.region AS deal_region, r.region AS rep_region, d.booking_status,
       d.booking_value
FROM active_deals d JOIN reps r ON r.rep_id = d.rep_id
WHERE d.region IS DISTINCT FROM r.region
"""

YOY_TEAM_BOOKINGS = with_ctes(ACTIVE_DEALS, f"""
team AS (
  SELECT r.manager_name, CAST(year(d.booking_date) AS INTEGER) AS yr,
         CAST(month(d.booking_date) AS INTEGER) AS mn, d.booking_value
  FROM active_deals d LEFT JOIN reps r ON r.rep_id = d.rep_id
  WHERE {_WON} AND d.booking_date >= DATE '2023-01-01' AND d.booking_date < DATE '2025-01-01'
)""", """
sums AS (
  SELECT manager_name, mn,
         coalesce(sum(booking_value) FILTER (WHERE yr = 2024), 0) AS bookings_cur,
         coalesce(sum(booking_value) FILTER (WHERE yr = 2023), 0) AS bookings_prev
  FROM team GROUP BY manager_name, mn
)""") + f"""
SELECT manager_name, mn, bookings_cur, bookings_prev,
       {pct('bookings_cur - bookings_prev', 'bookings_prev')} AS growth_pct
FROM sums
"""

OPEN_DEAL_COVERAGE = with_ctes(ACTIVE_DEALS, QUOTA_MONTHS, """
q AS (
  SELECT rep_id, sum(quota) AS quarter_quota FROM quota_months
  WHERE make_date(quota_year, quota_month, 1) >= DATE '2024-10-01'
    AND make_date(quota_year, quota_month, 1) < DATE '2025-01-01'
  GROUP BY rep_id
)""", f"""
p AS (
  SELECT rep_id,
         sum(booking_value) FILTER (WHERE {_WON} AND booking_date <= DATE '2024-12-30')
           AS won_to_date,
         sum(booking_value) FILTER (WHERE {_OPEN}) AS open_value
  FROM active_deals
  WHERE booking_date >= DATE '2024-10-01' AND booking_date < DATE '2025-01-01'
  GROUP BY rep_id
)""") + """
SELECT r.rep_id, r.manager_name, q.quarter_quota, coalesce(p.won_to_date, 0) AS won_to_date,
       q.quarter_quota - coalesce(p.won_to_date, 0) AS remaining,
       coalesce(p.open_value, 0) AS open_value,
       CASE WHEN q.quarter_quota - coalesce(p.won_to_date, 0) > 0
            THEN CAST(coalesce(p.open_value, 0) AS DOUBLE)
                 / CAST(q.quarter_quota - coalesce(p.won_to_date, 0) AS DOUBLE) END
         AS coverage_ratio
FROM reps r LEFT JOIN q ON q.rep_id = r.rep_id LEFT JOIN p ON p.rep_id = r.rep_id
"""

_SCORECARD = with_ctes(CLEAN_ACTIVITY, ACTIVE_DEALS, QUOTA_MONTHS, _WON_MONTHS, """
acts AS (
  SELECT rep_id, CAST(year(activity_date) AS INTEGER) AS yr,
         CAST(month(activity_date) AS INTEGER) AS mn, sum(calls_made) AS calls,
         sum(meetings_booked) AS meetings, sum(deals_closed) AS closed_logged
  FROM clean_activity GROUP BY 1, 2, 3
)""", """
keys AS (
  SELECT rep_id, yr, mn FROM acts UNION SELECT rep_id, yr, mn FROM won_months
  UNION SELECT rep_id, quota_year, quota_month FROM quota_months
)""", f"""
scorecard AS (
  SELECT k.rep_id, r.rep_name, r.manager_name, k.yr, k.mn, coalesce(a.calls, 0) AS calls,
         coalesce(a.meetings, 0) AS meetings, coalesce(a.closed_logged, 0) AS closed_logged,
         coalesce(w.won_bookings, 0) AS won_bookings, coalesce(w.won_deals, 0) AS won_deals,
         q.quota, {pct('coalesce(w.won_bookings, 0)', 'q.quota')} AS attainment_pct
  FROM keys k
  LEFT JOIN acts a ON a.rep_id = k.rep_id AND a.yr = k.yr AND a.mn = k.mn
  LEFT JOIN won_months w ON w.rep_id = k.rep_id AND w.yr = k.yr AND w.mn = k.mn
  LEFT JOIN quota_months q ON q.rep_id = k.rep_id AND q.quota_year = k.yr
    AND q.quota_month = k.mn
  LEFT JOIN reps r ON r.rep_id = k.rep_id
)""")

REP_SCORECARD = _SCORECARD + "\nSELECT * FROM scorecard"

MANAGER_TEAM_SUMMARY = _SCORECARD + f"""
SELECT manager_name, yr, mn, reps, calls, won_bookings, won_deals, team_quota,
       {pct('won_bookings', 'team_quota')} AS attainment_pct
FROM (SELECT manager_name, yr, mn, count(*) AS reps, sum(calls) AS calls,
             sum(won_bookings) AS won_bookings, sum(won_deals) AS won_deals,
             sum(quota) AS team_quota
      FROM scorecard GROUP BY manager_name, yr, mn) t
"""

PIPELINE_BY_STAGE = with_ctes(ACTIVE_DEALS) + f"""
SELECT region, stage, open_deals, open_value,
       {exact_mean('age_sum', 'age_n', 1)} AS avg_age_days, closing_this_quarter
FROM (
  SELECT region, stage, count(*) AS open_deals, sum(booking_value) AS open_value,
         sum(datediff('day', created_date, DATE '2024-12-30')) AS age_sum,
         count(created_date) AS age_n,
         sum(booking_value) FILTER (WHERE booking_date >= DATE '2024-10-01'
                                    AND booking_date < DATE '2025-01-01') AS closing_this_quarter
  FROM active_deals WHERE {_OPEN}
  GROUP BY region, stage
) p
"""

# as_of 2024-12-30: 30 of December's 31 days have elapsed.
REP_QUOTA_PACING = with_ctes(ACTIVE_DEALS, QUOTA_MONTHS, f"""
paced AS (
  SELECT q.rep_id, q.quota, coalesce(w.mtd_won, 0) AS mtd_won
  FROM quota_months q
  LEFT JOIN (SELECT rep_id, sum(booking_value) AS mtd_won FROM active_deals
             WHERE {_WON} AND booking_date >= DATE '2024-12-01'
               AND booking_date <= DATE '2024-12-30'
             GROUP BY rep_id) w ON w.rep_id = q.rep_id
  WHERE q.quota_year = 2024 AND q.quota_month = 12
)""") + f"""
SELECT p.rep_id, r.rep_name, r.manager_name, p.quota, p.mtd_won, 30 AS days_elapsed,
       31 AS days_in_month,
       {exact_mean_decimal('p.quota * 30', '31', 2, 'DECIMAL(18,2)')} AS prorated_quota,
       {pct('p.mtd_won * 31', 'p.quota * 30')} AS pacing_pct,
       p.mtd_won * 31 >= p.quota * 30 AS on_pace
FROM paced p LEFT JOIN reps r ON r.rep_id = p.rep_id
"""

ORACLES = {
    "rep_quota_pacing": REP_QUOTA_PACING,
    "pipeline_by_stage": PIPELINE_BY_STAGE,
    "monthly_bookings": MONTHLY_BOOKINGS,
    "team_bookings_share": TEAM_BOOKINGS_SHARE,
    "deal_cohorts": DEAL_COHORTS,
    "lapsed_reps": LAPSED_REPS,
    "consistent_performers": CONSISTENT_PERFORMERS,
    "stale_open_deals": STALE_OPEN_DEALS,
    "region_quarter_rollup": REGION_QUARTER_ROLLUP,
    "booked_revenue_by_account": BOOKED_REVENUE_BY_ACCOUNT,
    "deal_age": DEAL_AGE,
    "quota_attainment": QUOTA_ATTAINMENT,
    "win_rate_by_region_quarter": WIN_RATE_BY_REGION_QUARTER,
    "deal_region_mismatch": DEAL_REGION_MISMATCH,
    "yoy_team_bookings": YOY_TEAM_BOOKINGS,
    "open_deal_coverage": OPEN_DEAL_COVERAGE,
    "rep_scorecard": REP_SCORECARD,
    "manager_team_summary": MANAGER_TEAM_SUMMARY,
}
