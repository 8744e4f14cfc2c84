"""SQL text fragments for the DuckDB reference queries.

Each report ships a plain SQL statement that states what it returns; the
test suite runs that statement in DuckDB over the same Parquet tables and
compares. These helpers spell the shared formulas once, in DuckDB's dialect.
"""

from __future__ import annotations

UNIT_SCALE = 6


def units(x: str) -> str:
    return f"CAST(CAST({x} AS DECIMAL(38,{UNIT_SCALE})) * {10 ** UNIT_SCALE} AS HUGEINT)"


def rounded_quotient(n: str, d: str, factor: int) -> str:
    """round(n * factor / d) half away from zero on whole numbers n, d."""
    return (f"(CAST(sign({n}) AS INTEGER) * CAST(sign(nullif({d}, 0)) AS INTEGER) * "
            f"((2 * abs({n}) * {factor} + abs(nullif({d}, 0))) // (2 * abs(nullif({d}, 0)))))")


def pct(n: str, d: str, scale: int = 2) -> str:
    q = rounded_quotient(units(n), units(d), 10 ** (scale + 2))
    return f"(CAST({q} AS DOUBLE) / {float(10 ** scale)})"


def exact_mean(total: str, count: str, scale: int) -> str:
    q = rounded_quotient(units(total), units(count), 10 ** scale)
    return f"(CAST({q} AS DOUBLE) / {float(10 ** scale)})"


def exact_mean_decimal(total: str, count: str, scale: int, out_type: str) -> str:
    q = rounded_quotient(units(total), units(count), 10 ** scale)
    return f"CAST(CAST({q} AS DECIMAL(38,0)) / {10 ** scale} AS {out_type})"


def ratio_units(n: str, d: str, factor: int) -> str:
    return rounded_quotient(units(n), units(d), factor)


def clean(x: str) -> str:
    """Trim leading and trailing Unicode white space; empty becomes NULL."""
    stripped = f"regexp_replace({x}, '^[\\s\\v\\x{{85}}\\pZ]+|[\\s\\v\\x{{85}}\\pZ]+$', '', 'g')"
    return f"nullif({stripped}, '')"


KEPT = "coalesce(record_status NOT IN ('Test', 'Deleted'), TRUE)"

# Cleansed activity: verbatim repeats once, excluded statuses out, names
# trimmed, null measures zero.
CLEAN_ACTIVITY = f"""
clean_activity AS (
  SELECT activity_id, source_file, loaded_at, rep_id,
         {clean('rep_name')} AS rep_name, {clean('manager_name')} AS manager_name,
         {clean('account_id')} AS account_id, activity_date, week_start_date, activity_type,
         coalesce(calls_made, 0) AS calls_made, coalesce(meetings_booked, 0) AS meetings_booked,
         coalesce(proposals_sent, 0) AS proposals_sent, coalesce(deals_closed, 0) AS deals_closed,
         coalesce(booking_value, 0.00) AS booking_value, record_status, notes
  FROM (SELECT DISTINCT * FROM rep_activity) d
  WHERE {KEPT}
)"""

ACTIVE_DEALS = f"""
active_deals AS (
  SELECT * FROM deals WHERE {KEPT}
)"""

QUOTA_MONTHS = """
quota_months AS (
  SELECT rep_id, quota_year, quota_month, max(monthly_quota) AS quota
  FROM quota GROUP BY rep_id, quota_year, quota_month
)"""

CLEAN_FORECASTS = f"""
clean_forecasts AS (
  SELECT rep_id, {clean('rep_name')} AS rep_name, {clean('manager_name')} AS manager_name,
         forecast_month, cy_forecast, fb_forecast, actual_bookings, product_type, region
  FROM (SELECT DISTINCT * FROM forecasts) d
)"""

CLEAN_SPONSORSHIPS = f"""
clean_sponsorships AS (
  SELECT {clean('account_id')} AS account_id, {clean('account_name')} AS account_name,
         sponsorship_level, event_name, coalesce(sponsorship_revenue, 0.00) AS sponsorship_revenue,
         coalesce(booth_size_sqft, 0) AS booth_size_sqft,
         CASE WHEN lower({clean('speaking_session')}) IN ('yes', 'y') THEN TRUE
              WHEN lower({clean('speaking_session')}) IN ('no', 'n') THEN FALSE
         END AS speaking_session,
         region, consecutive_years, record_status
  FROM (SELECT DISTINCT * FROM sponsorships) d
  WHERE {KEPT}
)"""

BOOKED_BY_ACCOUNT = """
booked_by_account AS (
  SELECT d.account_id, a.account_name, d.booked_revenue, d.won_deals
  FROM (SELECT account_id, sum(booking_value) AS booked_revenue, count(*) AS won_deals
        FROM active_deals WHERE booking_status = 'Closed Won' GROUP BY account_id) d
  LEFT JOIN accounts a ON a.account_id = d.account_id
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)
