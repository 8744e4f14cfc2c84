"""Reference SQL (DuckDB) for the weekly activity reports.

Each constant states in plain SQL what the report of the same name in
:mod:`quotaline.operators.activity` returns with its default parameters;
the test suite runs both over the same tables and compares.
"""

from quotaline.functions.sqltext import CLEAN_ACTIVITY, QUOTA_MONTHS, pct, with_ctes

# as_of 2024-12-30, four trailing weeks: week_start_date > 2024-12-02.
_RECENT = "week_start_date > DATE '2024-12-02'"

_WEEK_TOTALS = f"""
week_totals AS (
  SELECT rep_id, week_start_date,
         sum(calls_made) AS total_calls, sum(meetings_booked) AS total_meetings,
         sum(proposals_sent) AS total_proposals, sum(deals_closed) AS total_closed,
         sum(booking_value) AS total_booking_value
  FROM clean_activity GROUP BY rep_id, week_start_date
)"""

_RECENT_TOTALS = _WEEK_TOTALS.replace("week_totals AS", "recent_totals AS").replace(
    "FROM clean_activity GROUP", f"FROM clean_activity WHERE {_RECENT} GROUP")

WEEKLY_REP_KPIS = with_ctes(CLEAN_ACTIVITY, _RECENT_TOTALS, f"""
kpis AS (
  SELECT t.rep_id, r.rep_name, r.manager_name, t.week_start_date, t.total_calls,
         t.total_meetings, t.total_proposals, t.total_closed, t.total_booking_value,
         {pct('t.total_meetings', 't.total_calls')} AS call_to_meeting_pct,
         {pct('t.total_closed', 't.total_calls')} AS call_to_close_pct,
         {pct('t.total_closed', 't.total_proposals')} AS proposal_to_close_pct
  FROM recent_totals t LEFT JOIN reps r ON r.rep_id = t.rep_id
)""") + """
SELECT *, CASE WHEN call_to_close_pct >= 15 THEN 'High Performer'
               WHEN call_to_close_pct >= 8 THEN 'On Track'
               ELSE 'Needs Support' END AS performance_band
FROM kpis
"""

WEEKLY_REP_SUMMARY = f"""
SELECT rep_id, rep_name, manager_name, total_calls, total_meetings, total_proposals,
       total_closed, call_to_close_pct, week_start_date
FROM ({WEEKLY_REP_KPIS}) k
"""

REP_LEADERBOARD = with_ctes(CLEAN_ACTIVITY, f"""
per_rep AS (
  SELECT a.rep_id, sum(deals_closed) AS total_closed, sum(booking_value) AS total_value,
         sum(calls_made) AS calls
  FROM clean_activity a WHERE {_RECENT} GROUP BY a.rep_id
)""") + f"""
SELECT p.rep_id, r.rep_name, r.manager_name, p.total_closed, p.total_value,
       {pct('p.total_closed', 'p.calls')} AS close_rate,
       rank() OVER (PARTITION BY r.manager_name ORDER BY p.total_value DESC) AS team_rank,
       rank() OVER (ORDER BY p.total_value DESC) AS org_rank,
       {pct('p.total_value', 'sum(p.total_value) OVER (PARTITION BY r.manager_name)')}
         AS pct_of_team_bookings
FROM per_rep p LEFT JOIN reps r ON r.rep_id = p.rep_id
"""

WEEKLY_ACTIVITY_TREND = with_ctes(CLEAN_ACTIVITY, """
weekly AS (
  SELECT rep_id, week_start_date, sum(calls_made) AS calls, sum(deals_closed) AS closed,
         sum(booking_value) AS value
  FROM clean_activity GROUP BY rep_id, week_start_date
)""", """
lagged AS (
  SELECT *, lag(calls) OVER w AS prev_calls, lag(closed) OVER w AS prev_closed,
         lag(value) OVER w AS prev_value
  FROM weekly WINDOW w AS (PARTITION BY rep_id ORDER BY week_start_date)
)""") + f"""
SELECT l.rep_id, r.rep_name, l.week_start_date, l.calls, l.closed, l.value, l.prev_calls,
       l.prev_closed, l.prev_value, l.calls - l.prev_calls AS calls_wow_delta,
       l.closed - l.prev_closed AS closed_wow_delta,
       {pct('l.value - l.prev_value', 'l.prev_value')} AS value_wow_growth_pct,
       CASE WHEN l.calls < 0.7 * l.prev_calls THEN 'Activity Drop - Review' ELSE 'Normal' END
         AS activity_flag
FROM lagged l LEFT JOIN reps r ON r.rep_id = l.rep_id
"""

DECLINING_ACTIVITY = with_ctes(CLEAN_ACTIVITY, f"""
weekly AS (
  SELECT rep_id, week_start_date, sum(calls_made) AS calls
  FROM clean_activity WHERE {_RECENT} GROUP BY rep_id, week_start_date
)""", """
lagged AS (
  SELECT *, lag(calls, 1) OVER w AS p1, lag(calls, 2) OVER w AS p2
  FROM weekly WINDOW w AS (PARTITION BY rep_id ORDER BY week_start_date)
)""") + """
SELECT DISTINCT l.rep_id, r.rep_name, 'Activity declining 3+ consecutive weeks' AS flag
FROM lagged l LEFT JOIN reps r ON r.rep_id = l.rep_id
WHERE l.calls < l.p1 AND l.p1 < l.p2
"""

DECLINE_STREAKS = with_ctes(CLEAN_ACTIVITY, """
weekly AS (
  SELECT rep_id, week_start_date, sum(calls_made) AS calls
  FROM clean_activity GROUP BY rep_id, week_start_date
)""", """
marked AS (
  SELECT *, coalesce(calls < lag(calls) OVER (PARTITION BY rep_id ORDER BY week_start_date),
                     FALSE) AS is_drop
  FROM weekly
)""", """
numbered AS (
  SELECT *, sum(CASE WHEN is_drop THEN 0 ELSE 1 END)
              OVER (PARTITION BY rep_id ORDER BY week_start_date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM marked
)""", """
runs AS (
  SELECT rep_id, run, count(*) AS len, max(week_start_date) AS run_end
  FROM numbered WHERE is_drop GROUP BY rep_id, run
)""", """
best AS (
  SELECT rep_id, len, run_end,
         row_number() OVER (PARTITION BY rep_id ORDER BY len DESC, run_end DESC) AS rn
  FROM runs
)""") + """
SELECT w.rep_id, w.weeks, CAST(coalesce(b.len, 0) AS INTEGER) AS longest_streak,
       b.run_end AS streak_end
FROM (SELECT rep_id, count(*) AS weeks FROM weekly GROUP BY rep_id) w
LEFT JOIN best b ON b.rep_id = w.rep_id AND b.rn = 1
"""

WEEKLY_REP_DASHBOARD = with_ctes(CLEAN_ACTIVITY, _WEEK_TOTALS) + f"""
SELECT t.rep_id, r.rep_name, r.manager_name, t.total_calls, t.total_meetings,
       t.total_proposals, t.total_closed, {pct('t.total_closed', 't.total_calls')}
         AS call_to_close_pct,
       t.total_booking_value AS revenue, CAST(50000.00 AS DECIMAL(18,2)) AS quota,
       {pct('t.total_booking_value', 'CAST(50000.00 AS DECIMAL(18,2))', 1)} AS attainment_pct,
       t.week_start_date
FROM week_totals t LEFT JOIN reps r ON r.rep_id = t.rep_id
"""

REP_WEEK_ROLLUP = with_ctes(CLEAN_ACTIVITY) + """
SELECT rep_id, rep_name, manager_name, week_start_date, sum(calls_made) AS calls,
       sum(meetings_booked) AS meetings, sum(deals_closed) AS closed,
       sum(booking_value) AS revenue
FROM clean_activity GROUP BY rep_id, rep_name, manager_name, week_start_date
"""

ACTIVITY_WITH_QUOTA = with_ctes(CLEAN_ACTIVITY, QUOTA_MONTHS, """
acts AS (
  SELECT rep_id, sum(calls_made) AS calls, sum(meetings_booked) AS meetings,
         sum(proposals_sent) AS proposals, sum(deals_closed) AS closed,
         sum(booking_value) AS booking_value
  FROM clean_activity
  WHERE activity_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
  GROUP BY rep_id
)""", """
quotas AS (
  SELECT rep_id, sum(quota) AS quota_total FROM quota_months
  WHERE make_date(quota_year, quota_month, 1) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
  GROUP BY rep_id
)""") + """
SELECT coalesce(a.rep_id, q.rep_id) AS rep_id, r.rep_name, r.manager_name,
       coalesce(a.calls, 0) AS calls, coalesce(a.meetings, 0) AS meetings,
       coalesce(a.proposals, 0) AS proposals, coalesce(a.closed, 0) AS closed,
       coalesce(a.booking_value, 0) AS booking_value, q.quota_total,
       a.rep_id IS NOT NULL AS has_activity, q.rep_id IS NOT NULL AS has_quota
FROM acts a FULL OUTER JOIN quotas q ON q.rep_id = a.rep_id
LEFT JOIN reps r ON r.rep_id = coalesce(a.rep_id, q.rep_id)
"""

ACCOUNT_ENGAGEMENT = with_ctes(CLEAN_ACTIVITY) + """
SELECT account_id, max(activity_date) AS last_activity_date,
       count(*) FILTER (WHERE activity_type = 'meeting') AS meetings_held,
       count(*) FILTER (WHERE activity_type = 'proposal_sent') AS proposals_sent,
       count(*) AS total_activities, count(DISTINCT rep_id) AS active_reps
FROM clean_activity WHERE account_id IS NOT NULL GROUP BY account_id
"""

MANAGER_WEEKLY_ROLLUP = with_ctes(CLEAN_ACTIVITY) + f"""
SELECT manager_name, week_start_date, active_reps, calls, meetings, proposals, closed,
       revenue, {pct('closed', 'calls')} AS call_to_close_pct
FROM (
  SELECT r.manager_name, a.week_start_date, count(DISTINCT a.rep_id) AS active_reps,
         sum(a.calls_made) AS calls, sum(a.meetings_booked) AS meetings,
         sum(a.proposals_sent) AS proposals, sum(a.deals_closed) AS closed,
         sum(a.booking_value) AS revenue
  FROM clean_activity a LEFT JOIN reps r ON r.rep_id = a.rep_id
  GROUP BY r.manager_name, a.week_start_date
) m
"""

LATE_ACTIVITY_ROWS = with_ctes(CLEAN_ACTIVITY) + """
SELECT source_file, week_start_date, count(*) AS late_rows,
       CAST(max(datediff('day', week_start_date + 7,
                         CAST(timezone('UTC', loaded_at) AS DATE))) AS INTEGER) AS max_days_late
FROM clean_activity
WHERE timezone('UTC', loaded_at) >= CAST(week_start_date + 14 AS TIMESTAMP)
GROUP BY source_file, week_start_date
"""

_VIOLATIONS = """
violations AS (
  SELECT activity_id, source_file, column_name, value FROM (
    SELECT activity_id, source_file, 'calls_made' AS column_name,
           CAST(calls_made AS VARCHAR) AS value
    FROM clean_activity WHERE calls_made NOT BETWEEN 0 AND 500
    UNION ALL
    SELECT activity_id, source_file, 'meetings_booked', CAST(meetings_booked AS VARCHAR)
    FROM clean_activity WHERE meetings_booked NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT activity_id, source_file, 'proposals_sent', CAST(proposals_sent AS VARCHAR)
    FROM clean_activity WHERE proposals_sent NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT activity_id, source_file, 'deals_closed', CAST(deals_closed AS VARCHAR)
    FROM clean_activity WHERE deals_closed NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT activity_id, source_file, 'booking_value', CAST(booking_value AS VARCHAR)
    FROM clean_activity WHERE booking_value NOT BETWEEN 0 AND 10000000
  ) v
)"""

CHECK_RANGES = with_ctes(CLEAN_ACTIVITY, _VIOLATIONS) + "SELECT * FROM violations"

UNMATCHED_ACTIVITY_QUOTA = with_ctes(CLEAN_ACTIVITY) + """
SELECT a.rep_id, a.activity_year, a.activity_month, a.activity_rows
FROM (SELECT rep_id, CAST(year(activity_date) AS INTEGER) AS activity_year,
             CAST(month(activity_date) AS INTEGER) AS activity_month, count(*) AS activity_rows
      FROM clean_activity GROUP BY 1, 2, 3) a
WHERE NOT EXISTS (SELECT 1 FROM quota q WHERE q.rep_id = a.rep_id
                  AND q.quota_year = a.activity_year AND q.quota_month = a.activity_month)
"""

INGEST_ACTIVITY_FEED = with_ctes(CLEAN_ACTIVITY) + "SELECT * FROM clean_activity"

ORACLES = {
    "weekly_rep_kpis": WEEKLY_REP_KPIS,
    "weekly_rep_summary": WEEKLY_REP_SUMMARY,
    "rep_leaderboard": REP_LEADERBOARD,
    "weekly_activity_trend": WEEKLY_ACTIVITY_TREND,
    "declining_activity": DECLINING_ACTIVITY,
    "decline_streaks": DECLINE_STREAKS,
    "weekly_rep_dashboard": WEEKLY_REP_DASHBOARD,
    "rep_week_rollup": REP_WEEK_ROLLUP,
    "activity_with_quota": ACTIVITY_WITH_QUOTA,
    "account_engagement": ACCOUNT_ENGAGEMENT,
    "manager_weekly_rollup": MANAGER_WEEKLY_ROLLUP,
    "late_activity_rows": LATE_ACTIVITY_ROWS,
    "check_ranges": CHECK_RANGES,
    "unmatched_activity_quota": UNMATCHED_ACTIVITY_QUOTA,
    "ingest_activity_feed": INGEST_ACTIVITY_FEED,
}
