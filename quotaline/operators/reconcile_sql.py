"""Reference SQL (DuckDB) for reconciliation, sponsorship and account reports."""

from quotaline.functions.sqltext import (ACTIVE_DEALS, BOOKED_BY_ACCOUNT, CLEAN_ACTIVITY,
                                         CLEAN_SPONSORSHIPS, clean, pct, with_ctes)

_SPONSORED = """
sponsored AS (
  SELECT account_id, sum(sponsorship_revenue) AS s, min(account_name) AS s_name
  FROM clean_sponsorships GROUP BY account_id
)"""

RECONCILE_REVENUE = with_ctes(CLEAN_SPONSORSHIPS, ACTIVE_DEALS, BOOKED_BY_ACCOUNT, _SPONSORED,
                              f"""
joined AS (
  SELECT coalesce(s.account_id, b.account_id) AS account_id,
         coalesce(s.s_name, b.account_name) AS account_name,
         s.s AS revenue_in_sponsorship, b.booked_revenue AS revenue_in_bookings,
         abs(coalesce(s.s, 0) - coalesce(b.booked_revenue, 0)) AS discrepancy_amount,
         {pct('abs(coalesce(s.s, 0) - coalesce(b.booked_revenue, 0))',
              'coalesce(b.booked_revenue, s.s)')} AS discrepancy_pct,
         s_present, b_present
  FROM (SELECT *, TRUE AS s_present FROM sponsored) s
  FULL OUTER JOIN (SELECT *, TRUE AS b_present FROM booked_by_account) b
    ON b.account_id = s.account_id
)""") + """
SELECT account_id, account_name, revenue_in_sponsorship, revenue_in_bookings,
       discrepancy_amount, discrepancy_pct,
       CASE WHEN s_present IS NULL THEN 'Missing in sponsorship export'
            WHEN b_present IS NULL THEN 'Missing in bookings system'
            WHEN discrepancy_amount > 10000 THEN 'Large variance - investigate'
            ELSE 'Minor variance - review' END AS reconciliation_status
FROM joined
WHERE s_present IS NULL OR b_present IS NULL
   OR abs(revenue_in_sponsorship - revenue_in_bookings) > 500
"""

REVENUE_MISMATCHES = with_ctes(CLEAN_SPONSORSHIPS, ACTIVE_DEALS, BOOKED_BY_ACCOUNT,
                               _SPONSORED) + """
SELECT s.account_id, s.s_name AS account_name, s.s AS revenue_in_sponsorship_export,
       b.booked_revenue AS revenue_in_bookings_system, abs(s.s - b.booked_revenue) AS discrepancy
FROM sponsored s JOIN booked_by_account b ON b.account_id = s.account_id
WHERE abs(s.s - b.booked_revenue) > 500
"""

SPONSORSHIP_SUMMARY = with_ctes(CLEAN_SPONSORSHIPS) + """
SELECT event_name, sponsorship_level, count(DISTINCT account_id) AS sponsors,
       count(*) AS placements, sum(sponsorship_revenue) AS revenue,
       count(*) FILTER (WHERE speaking_session) AS speaking_sessions,
       sum(booth_size_sqft) AS total_booth_sqft
FROM clean_sponsorships GROUP BY event_name, sponsorship_level
"""

INGEST_SPONSORSHIP_EXPORT = with_ctes(CLEAN_SPONSORSHIPS) + "SELECT * FROM clean_sponsorships"

UNKNOWN_ACCOUNTS = with_ctes(CLEAN_SPONSORSHIPS, ACTIVE_DEALS, CLEAN_ACTIVITY, f"""
refs AS (
  SELECT 'sponsorships' AS source, account_id, sponsorship_revenue AS amount
  FROM clean_sponsorships
  UNION ALL SELECT 'deals', {clean('account_id')}, booking_value FROM active_deals
  UNION ALL SELECT 'rep_activity', account_id, booking_value FROM clean_activity
)""") + """
SELECT source, account_id, count(*) AS ref_rows, sum(amount) AS revenue
FROM refs
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts)
GROUP BY source, account_id
"""

ACCOUNT_OVERVIEW = with_ctes(CLEAN_SPONSORSHIPS, ACTIVE_DEALS, BOOKED_BY_ACCOUNT,
                             CLEAN_ACTIVITY) + """
SELECT a.account_id, a.account_name, a.region,
       coalesce(s.revenue, 0) AS sponsorship_revenue, coalesce(s.events, 0) AS events,
       coalesce(b.booked_revenue, 0) AS booked_revenue, coalesce(b.won_deals, 0) AS won_deals,
       coalesce(o.open_deals, 0) AS open_deals, coalesce(o.open_value, 0) AS open_value,
       e.last_activity_date,
       CAST(datediff('day', e.last_activity_date, DATE '2024-12-30') AS INTEGER)
         AS days_since_activity
FROM accounts a
LEFT JOIN (SELECT account_id, sum(sponsorship_revenue) AS revenue,
                  count(DISTINCT event_name) AS events
           FROM clean_sponsorships GROUP BY account_id) s ON s.account_id = a.account_id
LEFT JOIN booked_by_account b ON b.account_id = a.account_id
LEFT JOIN (SELECT account_id, count(*) AS open_deals, sum(booking_value) AS open_value
           FROM active_deals
           WHERE booking_status IS NOT NULL
             AND booking_status NOT IN ('Closed Won', 'Closed Lost')
           GROUP BY account_id) o ON o.account_id = a.account_id
LEFT JOIN (SELECT account_id, max(activity_date) AS last_activity_date
           FROM clean_activity WHERE account_id IS NOT NULL GROUP BY account_id) e
  ON e.account_id = a.account_id
"""

ORACLES = {
    "reconcile_revenue": RECONCILE_REVENUE,
    "revenue_mismatches": REVENUE_MISMATCHES,
    "sponsorship_summary": SPONSORSHIP_SUMMARY,
    "ingest_sponsorship_export": INGEST_SPONSORSHIP_EXPORT,
    "unknown_accounts": UNKNOWN_ACCOUNTS,
    "account_overview": ACCOUNT_OVERVIEW,
}
