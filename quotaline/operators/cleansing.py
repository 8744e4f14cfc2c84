"""Conforming and cleansing the raw feeds.

Every feed goes through the same steps: verbatim repeats are kept once,
lines with an excluded record status are routed to the exception log,
names are stripped of Unicode white space (blank becomes null) and the
named measures are zero-filled. Nothing else changes here; range checks
flag rows later without removing them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.functions.expressions import (clean_text, distinct_lines, fill_zero, hash_text,
                                             kept_status, line_copies)

ACTIVITY_COUNTS = ("calls_made", "meetings_booked", "proposals_sent", "deals_closed")
ACTIVITY_MEASURES = ACTIVITY_COUNTS + ("booking_value",)

ACTIVITY_COLUMNS = ("activity_id", "source_file", "loaded_at", "rep_id", "rep_name",
                    "manager_name", "account_id", "activity_date", "week_start_date",
                    "activity_type", "calls_made", "meetings_booked", "proposals_sent",
                    "deals_closed", "booking_value", "record_status", "notes")


def cleanse_activity_lines(lines: DataFrame) -> DataFrame:
    """Trim names and zero-fill measures of already de-repeated, kept lines."""
    out = lines.withColumns({c: clean_text(c) for c in
                                      ("rep_name", "manager_name", "account_id")})
    out = fill_zero(out, ints=ACTIVITY_COUNTS, decimals=("booking_value",))
    return out.select(*ACTIVITY_COLUMNS)


def ingest_activity(raw: DataFrame) -> DataFrame:
    """Cleansed activity: one row per distinct kept line.

    Repeats are removed on the raw line (all columns, nulls equal) before
    trimming, so two lines that differ only in padding both stay.
    """
    return cleanse_activity_lines(distinct_lines(raw).where(kept_status()))


def activity_for_reports(raw: DataFrame) -> DataFrame:
    """Cleansed activity without ``notes``, for reports that never read it.

    Lines are de-repeated on every other column plus a SHA-256 digest of
    ``notes``, so the free-text column is hashed where it is read and never
    crosses the shuffle; two lines merge only if their notes are equal (or
    collide in SHA-256). Otherwise identical to :func:`ingest_activity`.
    """
    lines = distinct_lines(hash_text(raw, ["notes"])).where(kept_status())
    return cleanse_activity_lines(lines).drop("notes")


@dataclass
class FeedSplit:
    """A feed split into the rows kept and the rows routed to the log."""

    kept: DataFrame
    excluded: DataFrame
    copies: DataFrame  # distinct raw lines with their number of occurrences


def split_activity(raw: DataFrame) -> FeedSplit:
    """One pass that yields kept rows, excluded lines and copy counts."""
    copies = line_copies(raw)
    kept = cleanse_activity_lines(copies.where(kept_status()).drop("copies"))
    excluded = copies.where(~kept_status()).drop("copies")
    return FeedSplit(kept=kept, excluded=excluded, copies=copies)


def active_deals(deals: DataFrame) -> DataFrame:
    """Deals whose record status is not excluded (null status stays)."""
    return deals.where(kept_status())


def cleanse_commission_lines(lines: DataFrame) -> DataFrame:
    """Trim names and zero-fill amounts of already de-repeated lines."""
    out = lines.withColumns({c: clean_text(c) for c in ("rep_name", "manager_name")})
    out = fill_zero(out, decimals=("quota", "actual_bookings"))
    return out.select("rep_id", "rep_name", "manager_name", "month", "quota",
                      "actual_bookings", "commission_rate")


def ingest_commission(raw: DataFrame) -> DataFrame:
    return cleanse_commission_lines(distinct_lines(raw))


def distinct_forecasts(raw: DataFrame) -> DataFrame:
    """Forecast lines once each with trimmed names; amounts keep their nulls."""
    return trim_forecast_lines(distinct_lines(raw))


def trim_forecast_lines(lines: DataFrame) -> DataFrame:
    out = lines.withColumns({c: clean_text(c) for c in ("rep_name", "manager_name")})
    return out.select("rep_id", "rep_name", "manager_name", "forecast_month", "cy_forecast",
                      "fb_forecast", "actual_bookings", "product_type", "region")


def cleanse_forecast_lines(lines: DataFrame) -> DataFrame:
    """Trim names and zero-fill amounts of already de-repeated lines."""
    return fill_zero(trim_forecast_lines(lines),
                     decimals=("cy_forecast", "fb_forecast", "actual_bookings"))


def ingest_forecast(raw: DataFrame) -> DataFrame:
    """Conformed forecast table: as :func:`distinct_forecasts`, null amounts 0.00."""
    return cleanse_forecast_lines(distinct_lines(raw))


def speaking_flag(c: str = "speaking_session") -> F.Column:
    v = F.lower(clean_text(c))
    return F.when(v.isin("yes", "y"), F.lit(True)).when(v.isin("no", "n"), F.lit(False))


SPONSORSHIP_COLUMNS = ("account_id", "account_name", "sponsorship_level", "event_name",
                       "sponsorship_revenue", "booth_size_sqft", "speaking_session", "region",
                       "consecutive_years", "record_status")


def cleanse_sponsorship_lines(lines: DataFrame) -> DataFrame:
    """Trim ids and names, read the speaking flag, zero-fill revenue and booth size."""
    kept = lines.withColumns({"account_id": clean_text("account_id"),
                              "account_name": clean_text("account_name"),
                              "speaking_session": speaking_flag()})
    kept = fill_zero(kept, ints=("booth_size_sqft",), decimals=("sponsorship_revenue",))
    return kept.select(*SPONSORSHIP_COLUMNS)


def split_sponsorships(raw: DataFrame) -> FeedSplit:
    copies = line_copies(raw)
    lines = copies.drop("copies")
    return FeedSplit(kept=cleanse_sponsorship_lines(lines.where(kept_status())),
                     excluded=lines.where(~kept_status()), copies=copies)


def ingest_sponsorships(raw: DataFrame) -> DataFrame:
    return split_sponsorships(raw).kept


@dataclass
class Conformed:
    """Rows in the declared types, and the fields that failed their cast."""

    rows: DataFrame
    failures: DataFrame  # one row per failed field: the line as JSON, column, raw text


def conform(df: DataFrame, spec: dict[str, str], renames: dict[str, str] | None = None) -> Conformed:
    """Keep the declared columns, rename them and cast each with ``try_cast``.

    ``spec`` maps output column to Spark type; ``renames`` maps output column
    to its source column when the names differ. A non-null value whose cast
    fails becomes null in ``rows`` and is reported in ``failures``, so no
    value disappears unlogged.
    """
    renames = renames or {}
    src = {out: renames.get(out, out) for out in spec}
    rows = df.select(*[F.col(src[out]).try_cast(t).alias(out) for out, t in spec.items()])
    checks = [F.when(F.col(src[out]).isNotNull() & F.col(src[out]).try_cast(t).isNull(),
                     F.struct(F.lit(out).alias("column_name"),
                              F.col(src[out]).cast("string").alias("raw_value")))
              for out, t in spec.items()]
    line = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    failures = (df.select(line.alias("record"),
                          F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("f"))
                .select("record", "f.column_name", "f.raw_value"))
    return Conformed(rows=rows, failures=failures)
