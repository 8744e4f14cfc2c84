"""Reference SQL (DuckDB) for the reports over time (default parameters)."""

from quotaline.functions.sqltext import ACTIVE_DEALS, CLEAN_ACTIVITY, KEPT, pct, with_ctes
from quotaline.operators.deal_changes_sql import TYPED_CHANGES

_LAST = ("modified_at DESC, booking_value DESC NULLS LAST, booking_status DESC NULLS LAST, booking_date DESC NULLS LAST, "
         "rep_id DESC NULLS LAST, region DESC NULLS LAST")
_OPEN = "coalesce({0}booking_status NOT IN ('Closed Won', 'Closed Lost'), FALSE)"

# Every deal's state at every month's end, spelled out month by month.
OPEN_DEAL_MOVEMENT = "WITH " + TYPED_CHANGES.strip() + f""",
dated AS (SELECT * FROM accepted WHERE modified_at IS NOT NULL),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(modified_at)), date_trunc('month', max(modified_at)),
                                INTERVAL 1 MONTH)) AS month FROM dated
),
final AS (SELECT deal_id, region FROM dated QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY {_LAST}) = 1),
states AS (
  SELECT m.month, f.region, d.deal_id, d.booking_value, d.booking_status
  FROM months m JOIN dated d ON d.modified_at < m.month + INTERVAL 1 MONTH JOIN final f ON f.deal_id = d.deal_id
  QUALIFY row_number() OVER (PARTITION BY m.month, d.deal_id ORDER BY {_LAST.replace('region', 'd.region')}) = 1
),
steps AS (
  SELECT n.month, n.region, n.booking_status, CASE WHEN {_OPEN.format('n.')} THEN n.booking_value END AS after,
         CASE WHEN {_OPEN.format('o.')} THEN o.booking_value END AS before
  FROM states n LEFT JOIN states o ON o.deal_id = n.deal_id AND o.month = n.month - INTERVAL 1 MONTH
),
regions AS (SELECT DISTINCT region FROM final)
SELECT r.region, CAST(year(m.month) AS INTEGER) AS yr, CAST(month(m.month) AS INTEGER) AS mn,
       coalesce(sum(before), 0) AS opening_value,
       coalesce(sum(after) FILTER (WHERE before IS NULL), 0) AS entered_value,
       coalesce(sum(after - before), 0) AS revalued,
       coalesce(sum(before) FILTER (WHERE after IS NULL AND booking_status = 'Closed Won'), 0) AS won_value,
       coalesce(sum(before) FILTER (WHERE after IS NULL AND booking_status IS DISTINCT FROM 'Closed Won'), 0) AS lost_value,
       coalesce(sum(after), 0) AS closing_value, count(after) AS open_deals
FROM regions r CROSS JOIN months m LEFT JOIN steps s ON s.region IS NOT DISTINCT FROM r.region AND s.month = m.month
GROUP BY r.region, m.month
"""

DEAL_TOUCHPOINTS = with_ctes(CLEAN_ACTIVITY, ACTIVE_DEALS) + """
SELECT d.deal_id, d.account_id, d.rep_id, d.booking_status, d.booking_value, count(a.activity_id) AS touches,
       count(*) FILTER (WHERE a.activity_type = 'meeting') AS meetings,
       count(*) FILTER (WHERE a.activity_type = 'proposal_sent') AS proposals,
       count(*) FILTER (WHERE a.rep_id = d.rep_id) AS own_touches,
       min(a.activity_date) AS first_touch, max(a.activity_date) AS last_touch
FROM active_deals d
LEFT JOIN clean_activity a ON a.account_id = d.account_id AND a.activity_date BETWEEN d.created_date AND d.booking_date
WHERE d.booking_status IN ('Closed Won', 'Closed Lost') AND d.booking_date IS NOT NULL
GROUP BY ALL
"""

_RATE = "CASE WHEN {0} >= 100000 THEN 0.12 WHEN {0} >= 50000 THEN 0.09 WHEN {0} >= 20000 THEN 0.06 ELSE 0.04 END"
_MONTHS = f"""SELECT rep_id, CAST(year(booking_date) AS INTEGER) AS yr, CAST(month(booking_date) AS INTEGER) AS mn,
         sum(coalesce(booking_value, 0)) AS b
  FROM {{}} WHERE booking_status = 'Closed Won' AND booking_date IS NOT NULL AND {KEPT} GROUP BY 1, 2, 3"""

COMMISSION_ADJUSTMENTS = "WITH " + TYPED_CHANGES.strip() + f""",
latest AS (SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY {_LAST}) = 1),
taken AS (
  SELECT c.* FROM latest c LEFT JOIN deals d ON d.deal_id = c.deal_id
  WHERE d.deal_id IS NULL OR d.updated_at < timezone('UTC', c.modified_at)
),
merged AS (
  SELECT deal_id, rep_id, booking_date, booking_value, booking_status, record_status FROM deals
  WHERE deal_id NOT IN (SELECT deal_id FROM taken)
  UNION ALL SELECT deal_id, rep_id, booking_date, booking_value, booking_status, record_status FROM taken
),
before AS ({_MONTHS.format('deals')}),
after AS ({_MONTHS.format('merged')}),
months_of_both AS (
  SELECT coalesce(x.rep_id, y.rep_id) AS rep_id, coalesce(x.yr, y.yr) AS yr, coalesce(x.mn, y.mn) AS mn,
         coalesce(x.b, 0) AS bb, coalesce(y.b, 0) AS ba
  FROM before x FULL JOIN after y ON x.rep_id IS NOT DISTINCT FROM y.rep_id AND x.yr = y.yr AND x.mn = y.mn
)
SELECT rep_id, yr, mn, bb AS bookings_before, ba AS bookings_after, round(bb * {_RATE.format('bb')}, 2) AS commission_before,
       round(ba * {_RATE.format('ba')}, 2) AS commission_after,
       round(ba * {_RATE.format('ba')} - bb * {_RATE.format('bb')}, 2) AS adjustment
FROM months_of_both WHERE bb <> ba
"""

FEED_VOLUME_CHECK = f"""
WITH loaded AS (
  SELECT source_file, count(*) AS n FROM (SELECT source_file FROM rep_activity UNION ALL SELECT source_file FROM deal_changes)
  GROUP BY source_file
),
cycles AS (
  SELECT feed_name, cycle_date, coalesce(sum(n), 0) AS loaded_rows
  FROM (SELECT DISTINCT feed_name, cycle_date, file_name FROM feed_arrivals) f LEFT JOIN loaded l ON l.source_file = f.file_name
  GROUP BY feed_name, cycle_date
),
expected AS (
  SELECT *, median(loaded_rows) OVER (PARTITION BY feed_name ORDER BY cycle_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS e
  FROM cycles
)
SELECT feed_name, cycle_date, loaded_rows, e AS expected_rows, {pct('loaded_rows - e', 'e')} AS deviation_pct,
       CASE WHEN e IS NULL THEN 'No baseline' WHEN abs(loaded_rows - e) > 0.25 * e THEN 'ALERT' ELSE 'OK' END AS status,
       CASE WHEN abs(loaded_rows - e) > 0.25 * e THEN 'hold' ELSE 'none' END AS action
FROM expected
"""

_LEVELS = " UNION ALL ".join(f"SELECT '{level}' AS level, {member} AS member, * FROM named" for level, member in (
    ("rep", "rep_id"), ("team", "team"), ("region", "area"), ("company", "CAST(NULL AS VARCHAR)")))

LEADERSHIP_ROLLUP = with_ctes(CLEAN_ACTIVITY, """
named AS (SELECT a.*, r.manager_name AS team, r.region AS area FROM clean_activity a LEFT JOIN reps r ON r.rep_id = a.rep_id)""") + f"""
SELECT level, member, week_start_date, count(DISTINCT rep_id) AS active_reps, count(DISTINCT account_id) AS accounts,
       sum(calls_made) AS calls, sum(meetings_booked) AS meetings, sum(proposals_sent) AS proposals, sum(deals_closed) AS closed,
       sum(booking_value) AS revenue, {pct('sum(deals_closed)', 'sum(calls_made)')} AS call_to_close_pct
FROM ({_LEVELS}) GROUP BY level, member, week_start_date
"""

ORACLES = {
    "open_deal_movement": OPEN_DEAL_MOVEMENT,
    "deal_touchpoints": DEAL_TOUCHPOINTS,
    "commission_adjustments": COMMISSION_ADJUSTMENTS,
    "feed_volume_check": FEED_VOLUME_CHECK,
    "leadership_rollup": LEADERSHIP_ROLLUP,
}
