"""Reference SQL (DuckDB) for the data-quality checks and the gate (default parameters)."""

from quotaline.functions.sqltext import CLEAN_ACTIVITY, KEPT, clean, pct, with_ctes
from quotaline.operators.commission_sql import DUPLICATE_QUOTA_KEYS
from quotaline.operators.deal_changes_sql import TYPED_CHANGES
from quotaline.operators.activity_sql import CHECK_RANGES
from quotaline.operators.reconcile_sql import RECONCILE_REVENUE

_ALL_COLUMNS = ("activity_id, source_file, loaded_at, rep_id, rep_name, manager_name, account_id, "
                "activity_date, week_start_date, activity_type, calls_made, meetings_booked, "
                "proposals_sent, deals_closed, booking_value, record_status, notes")

_IN_RANGE = ("calls_made BETWEEN 0 AND 500 AND meetings_booked BETWEEN 0 AND 100 "
             "AND proposals_sent BETWEEN 0 AND 100 AND deals_closed BETWEEN 0 AND 100 "
             "AND booking_value BETWEEN 0 AND 10000000")


def timeliness_sql(run_at: str = "2025-03-01 00:00:00") -> str:
    """Late or missing files as of ``run_at`` (UTC)."""
    return f"""
SELECT file_name, feed_name, cycle_date, due_at, arrived_at,
       CASE WHEN arrived_at > due_at
            THEN (epoch_us(arrived_at) - epoch_us(due_at)) // 60000000 END AS minutes_late,
       CASE WHEN arrived_at > due_at THEN 'Late' ELSE 'Missing' END AS status, 'hold' AS action
FROM feed_arrivals
WHERE arrived_at > due_at
   OR (arrived_at IS NULL AND due_at <= timezone('UTC', TIMESTAMP '{run_at}'))
"""


CHECK_TIMELINESS = timeliness_sql()

CHECK_COMPLETENESS = """
WITH loaded AS (
  SELECT source_file AS file_name, count(*) AS loaded_rows, 'rep_activity' AS table_feed
  FROM rep_activity GROUP BY source_file
  UNION ALL
  SELECT source_file, count(*), 'revenue_bookings' FROM deal_changes GROUP BY source_file
),
files AS (
  SELECT f.file_name, f.feed_name, f.cycle_date, f.declared_rows,
         coalesce(l.loaded_rows, 0) AS loaded_rows
  FROM feed_arrivals f LEFT JOIN loaded l ON l.file_name = f.file_name
  WHERE f.arrived_at IS NOT NULL
  UNION ALL
  SELECT l.file_name, l.table_feed, NULL, NULL, l.loaded_rows FROM loaded l
  WHERE l.file_name NOT IN (SELECT file_name FROM feed_arrivals)
)
SELECT file_name, feed_name, cycle_date, declared_rows, loaded_rows,
       declared_rows - loaded_rows AS diff_rows,
       CASE WHEN declared_rows IS NULL THEN 'Unexpected file'
            WHEN abs(declared_rows - loaded_rows) > 0 * declared_rows THEN 'ALERT'
            ELSE 'OK' END AS status,
       CASE WHEN declared_rows IS NULL OR abs(declared_rows - loaded_rows) > 0 * declared_rows
            THEN 'hold' ELSE 'none' END AS action
FROM files
"""

_STAGES = with_ctes(CLEAN_ACTIVITY, f"""
counts AS (
  SELECT (SELECT count(*) FROM rep_activity) AS raw_extract,
         (SELECT count(*) FROM clean_activity) AS after_join,
         (SELECT count(*) FROM clean_activity WHERE {_IN_RANGE}) AS after_validation,
         (SELECT count(*) FROM clean_activity
          WHERE {_IN_RANGE} AND rep_id IN (SELECT rep_id FROM reps)) AS final_output
)""", """
stages AS (
  SELECT 'raw_extract' AS stage, 1 AS stage_order, raw_extract AS row_count FROM counts
  UNION ALL SELECT 'after_join', 2, after_join FROM counts
  UNION ALL SELECT 'after_validation', 3, after_validation FROM counts
  UNION ALL SELECT 'final_output', 4, final_output FROM counts
)""")

STAGE_ROW_COUNTS = _STAGES + f""",
compared AS (
  SELECT stage, stage_order, row_count, lag(row_count) OVER (ORDER BY stage_order) AS prev_count
  FROM stages
)
SELECT stage, row_count, prev_count, row_count - prev_count AS rows_delta,
       {pct('row_count - prev_count', 'prev_count')} AS delta_pct,
       CASE WHEN prev_count IS NULL THEN 'Source stage'
            WHEN prev_count = 0 THEN 'OK'
            WHEN abs(row_count - prev_count) * 100 > 5 * prev_count
              THEN 'ALERT: >5% row change - investigate'
            WHEN abs(row_count - prev_count) * 100 > 1 * prev_count
              THEN 'WARNING: >1% row change - review'
            ELSE 'OK' END AS validation_status
FROM compared ORDER BY stage_order
"""

CHECK_MIN_ROWS = _STAGES + """
SELECT stage, row_count, CAST(1 AS BIGINT) AS minimum_rows,
       CASE WHEN row_count < 1 THEN 'ALERT' ELSE 'OK' END AS status
FROM stages ORDER BY stage_order
"""

REPEATED_FEED_ROWS = f"""
SELECT activity_id, source_file, count(*) AS copies
FROM rep_activity GROUP BY {_ALL_COLUMNS} HAVING count(*) >= 2
"""

ACTIVITY_FEED_PROFILE = f"""
WITH copies AS (
  SELECT {_ALL_COLUMNS}, count(*) AS n FROM rep_activity GROUP BY ALL
),
flags AS (
  SELECT source_file, n, {KEPT} AS kept,
         (calls_made IS NULL OR meetings_booked IS NULL OR proposals_sent IS NULL
          OR deals_closed IS NULL OR booking_value IS NULL) AS has_null,
         NOT (coalesce(calls_made, 0) BETWEEN 0 AND 500
              AND coalesce(meetings_booked, 0) BETWEEN 0 AND 100
              AND coalesce(proposals_sent, 0) BETWEEN 0 AND 100
              AND coalesce(deals_closed, 0) BETWEEN 0 AND 100
              AND coalesce(booking_value, 0) BETWEEN 0 AND 10000000) AS bad,
         timezone('UTC', loaded_at) >= CAST(week_start_date + 14 AS TIMESTAMP) AS late
  FROM copies
)
SELECT source_file, sum(n) AS lines, sum(n - 1) AS repeated,
       count(*) FILTER (WHERE NOT kept) AS excluded, count(*) FILTER (WHERE kept) AS kept,
       count(*) FILTER (WHERE kept AND has_null) AS null_measures,
       count(*) FILTER (WHERE kept AND bad) AS out_of_range,
       count(*) FILTER (WHERE kept AND late) AS late
FROM flags GROUP BY source_file
"""


def gate_sql(cycle_date: str = "2024-12-30", run_at: str = "2024-12-31 00:00:00") -> str:
    """The four-dimension verdict of the cycle ``cycle_date``."""
    cd = f"DATE '{cycle_date}'"
    return f"""
SELECT dimension, failed_count, action,
       CASE WHEN failed_count > 0 THEN 'fail' ELSE 'pass' END AS status,
       NOT bool_or(action = 'hold' AND failed_count > 0) OVER () AS publish
FROM (
  SELECT 'completeness' AS dimension,
         (SELECT count(*) FROM ({CHECK_COMPLETENESS}) c
          WHERE action = 'hold' AND cycle_date = {cd}) AS failed_count, 'hold' AS action
  UNION ALL
  SELECT 'timeliness', (SELECT count(*) FROM ({timeliness_sql(run_at)}) t
                        WHERE cycle_date = {cd}), 'hold'
  UNION ALL
  SELECT 'accuracy', (SELECT count(*) FROM ({CHECK_RANGES}) v
                      WHERE source_file IN (SELECT file_name FROM feed_arrivals
                                            WHERE cycle_date = {cd})), 'continue'
  UNION ALL
  SELECT 'consistency', (SELECT count(*) FROM ({RECONCILE_REVENUE}) r), 'continue'
) d
"""


VALIDATION_GATE = gate_sql()

# The exception log without its free-form record: source, rule, action and key
# of every offending line (one row per distinct line and rule).
EXCEPTION_LOG_KEYS = with_ctes(CLEAN_ACTIVITY, TYPED_CHANGES) + f""",
ranges AS (
  SELECT * FROM (
    SELECT *, 'calls_made' AS column_name FROM clean_activity
    WHERE calls_made NOT BETWEEN 0 AND 500
    UNION ALL SELECT *, 'meetings_booked' FROM clean_activity
    WHERE meetings_booked NOT BETWEEN 0 AND 100
    UNION ALL SELECT *, 'proposals_sent' FROM clean_activity
    WHERE proposals_sent NOT BETWEEN 0 AND 100
    UNION ALL SELECT *, 'deals_closed' FROM clean_activity
    WHERE deals_closed NOT BETWEEN 0 AND 100
    UNION ALL SELECT *, 'booking_value' FROM clean_activity
    WHERE booking_value NOT BETWEEN 0 AND 10000000
  ) v
)
SELECT 'rep_activity' AS source, 'excluded_status' AS rule, 'reject' AS action,
       CAST(activity_id AS VARCHAR) AS record_key
FROM (SELECT DISTINCT * FROM rep_activity WHERE record_status IN ('Test', 'Deleted')) a
UNION ALL
SELECT 'sponsorships', 'excluded_status', 'reject', {clean('account_id')}
FROM (SELECT DISTINCT * FROM sponsorships WHERE record_status IN ('Test', 'Deleted')) s
UNION ALL
SELECT 'deal_changes', rule, 'reject', Opp_ID FROM ruled WHERE rule IS NOT NULL
UNION ALL
SELECT 'quota', 'duplicate_key', 'flag', rep_id || '|' || quota_year || '|' || quota_month
FROM ({DUPLICATE_QUOTA_KEYS}) q
UNION ALL
SELECT 'reconcile_revenue', reconciliation_status, 'flag', account_id
FROM ({RECONCILE_REVENUE}) r
UNION ALL
SELECT 'rep_activity', 'out_of_range:' || column_name, 'flag', CAST(activity_id AS VARCHAR)
FROM ranges
"""

ORACLES = {
    "check_timeliness": CHECK_TIMELINESS,
    "check_completeness": CHECK_COMPLETENESS,
    "stage_row_counts": STAGE_ROW_COUNTS,
    "check_min_rows": CHECK_MIN_ROWS,
    "repeated_feed_rows": REPEATED_FEED_ROWS,
    "activity_feed_profile": ACTIVITY_FEED_PROFILE,
    "validation_gate": VALIDATION_GATE,
}
