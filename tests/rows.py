"""Builders for small hand-made feed tables in the production schemas.

Every value here is made up for the tests; names and ids only need to be
distinct, amounts are chosen to land on the thresholds under test.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

ACTIVITY = ("activity_id bigint, source_file string, loaded_at timestamp, rep_id string, "
            "rep_name string, manager_name string, account_id string, activity_date date, "
            "week_start_date date, activity_type string, calls_made int, meetings_booked int, "
            "proposals_sent int, deals_closed int, booking_value decimal(18,2), "
            "record_status string, notes string")
DEALS = ("deal_id bigint, account_id string, rep_id string, rep_name string, "
         "manager_name string, region string, created_date date, booking_date date, "
         "booking_value decimal(18,2), booking_status string, stage string, "
         "product_type string, record_status string, updated_at timestamp")
REPS = "rep_id string, rep_name string, manager_name string, region string, hire_date date"
QUOTA = "rep_id string, quota_year int, quota_month int, monthly_quota decimal(18,2)"
FORECASTS = ("rep_id string, rep_name string, manager_name string, forecast_month date, "
             "cy_forecast decimal(18,2), fb_forecast decimal(18,2), "
             "actual_bookings decimal(18,2), product_type string, region string")
SPONSORSHIPS = ("account_id string, account_name string, sponsorship_level string, "
                "event_name string, sponsorship_revenue decimal(18,2), booth_size_sqft int, "
                "speaking_session string, region string, consecutive_years int, "
                "record_status string")
ACCOUNTS = ("account_id string, account_name string, region string, industry string, "
            "created_date date")
COMMISSION = ("rep_id string, rep_name string, manager_name string, month date, "
              "quota decimal(18,2), actual_bookings decimal(18,2), "
              "commission_rate decimal(5,4)")
ARRIVALS = ("file_name string, feed_name string, cycle_date date, due_at timestamp, "
            "arrived_at timestamp, declared_rows bigint")


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def _fields(schema: str) -> list[str]:
    return [part.strip().split()[0] for part in schema.split(", ")]


def table(spark, schema: str, rows: list[dict], defaults: dict):
    names = _fields(schema)
    data = []
    for i, row in enumerate(rows):
        full = {**defaults, **row}
        data.append(tuple(full.get(n, None) if not callable(full.get(n)) else full[n](i)
                          for n in names))
    return spark.createDataFrame(data, schema)


def activity(spark, rows: list[dict]):
    defaults = {
        "activity_id": lambda i: 1000 + i, "source_file": "f1.csv",
        "loaded_at": utc(2024, 12, 30, 5), "rep_id": "R1", "rep_name": "Rep One",
        "manager_name": "Mgr A", "account_id": "A1", "activity_date": date(2024, 12, 23),
        "week_start_date": date(2024, 12, 23), "activity_type": "call", "calls_made": 0,
        "meetings_booked": 0, "proposals_sent": 0, "deals_closed": 0,
        "booking_value": money(0), "record_status": "Active",
    }
    return table(spark, ACTIVITY, rows, defaults)


def deals(spark, rows: list[dict]):
    defaults = {
        "deal_id": lambda i: 1 + i, "account_id": "A1", "rep_id": "R1", "region": "NA",
        "created_date": date(2024, 1, 1), "booking_date": date(2024, 1, 15),
        "booking_value": money(1000), "booking_status": "Closed Won", "stage": "Closed",
        "product_type": "Booth", "record_status": "Active", "updated_at": utc(2024, 2, 1),
    }
    return table(spark, DEALS, rows, defaults)


def reps(spark, rows: list[dict]):
    defaults = {"rep_name": lambda i: f"Rep {i}", "manager_name": "Mgr A", "region": "NA",
                "hire_date": date(2020, 1, 1)}
    return table(spark, REPS, rows, defaults)


def quota(spark, rows: list[dict]):
    return table(spark, QUOTA, rows, {"rep_id": "R1", "quota_year": 2024, "quota_month": 1})


def forecasts(spark, rows: list[dict]):
    defaults = {"rep_id": lambda i: f"R{i}", "rep_name": "Rep", "manager_name": "Mgr A",
                "forecast_month": date(2024, 1, 31), "product_type": "Booth", "region": "NA"}
    return table(spark, FORECASTS, rows, defaults)


def sponsorships(spark, rows: list[dict]):
    defaults = {"account_name": "Acme", "sponsorship_level": "Gold", "event_name": "Expo",
                "booth_size_sqft": 100, "speaking_session": "Yes", "region": "NA",
                "consecutive_years": 1, "record_status": "Active"}
    return table(spark, SPONSORSHIPS, rows, defaults)


def accounts(spark, rows: list[dict]):
    defaults = {"account_name": lambda i: f"Account {i}", "region": "NA", "industry": "Media",
                "created_date": date(2020, 1, 1)}
    return table(spark, ACCOUNTS, rows, defaults)


def commission(spark, rows: list[dict]):
    defaults = {"rep_id": "R1", "rep_name": "Rep One", "manager_name": "Mgr A",
                "month": date(2024, 1, 31), "commission_rate": Decimal("0.0700")}
    return table(spark, COMMISSION, rows, defaults)


def arrivals(spark, rows: list[dict]):
    defaults = {"file_name": lambda i: f"file{i}.csv", "feed_name": "rep_activity",
                "cycle_date": date(2024, 12, 30), "due_at": utc(2024, 12, 30, 6),
                "declared_rows": 1}
    return table(spark, ARRIVALS, rows, defaults)
