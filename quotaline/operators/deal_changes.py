"""The raw monthly deal export: conforming, merging and stage movement."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaline.functions.expressions import (EXCLUDED_STATUSES, clean_text, distinct_lines,
                                             utc_instant)

RAW_COLUMNS = ("Opp_ID", "Acct_ID", "Owner_ID", "Opp_Amt", "Create_Date", "Close_Date",
               "Opp_Status", "Opp_Stage", "Region", "record_status", "Modified_At",
               "source_file")

AMOUNT = r"^-?[0-9]+(\.[0-9]{1,2})?$"
DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

CHANGE_COLUMNS = ("deal_id", "account_id", "rep_id", "booking_value", "created_date",
                  "booking_date", "booking_status", "stage", "region", "record_status",
                  "modified_at", "source_file")



def accepted_columns() -> list:
    """Typed columns of an accepted change, from the output of :func:`conform_lines`."""
    return ["deal_id", "account_id", "rep_id", "booking_value", "created_date", "booking_date",
            "booking_status", "stage", F.col("_region").alias("region"),
            F.col("_status").alias("record_status"),
            "modified_at", F.col("_source_file").alias("source_file")]


DEAL_COLUMNS = ("deal_id", "account_id", "rep_id", "rep_name", "manager_name", "region",
                "created_date", "booking_date", "booking_value", "booking_status", "stage",
                "product_type", "record_status", "updated_at")


def _parsed_day(c: F.Column) -> F.Column:
    return F.when(c.rlike(DAY), F.try_to_date(c, "yyyy-MM-dd"))


@dataclass
class ConformedChanges:
    accepted: DataFrame  # typed changes, one row per accepted distinct line
    rejected: DataFrame  # trimmed raw fields plus the failed rule


def conform_lines(lines: DataFrame) -> DataFrame:
    """Trim and type each export line and name the rule it fails (null when accepted).

    Fields are trimmed of Unicode white space, blank becomes null. A line is
    rejected when its id is not all digits, a non-null amount or date does not
    parse in its one allowed format, or its status is excluded (that rule
    wins when both apply). Works on batch and streaming DataFrames alike.
    """
    t = lines.select(*[clean_text(c).alias(c) for c in RAW_COLUMNS])
    amount_ok = F.col("Opp_Amt").rlike(AMOUNT)
    typed = t.withColumns({
        "deal_id": F.when(F.col("Opp_ID").rlike(r"^[0-9]+$"), F.col("Opp_ID").try_cast("bigint")),
        "booking_value": F.when(F.col("Opp_Amt").isNull(), F.lit(0).cast("decimal(18,2)"))
                          .when(amount_ok, F.col("Opp_Amt").try_cast("decimal(18,2)")),
        "created_date": _parsed_day(F.col("Create_Date")),
        "booking_date": _parsed_day(F.col("Close_Date")),
        "modified_at": F.when(F.col("Modified_At").rlike(INSTANT), utc_instant(
            F.try_to_timestamp(F.col("Modified_At"), F.lit("yyyy-MM-dd HH:mm:ss")))),
    })
    bad_format = (F.col("deal_id").isNull()
                  | F.col("booking_value").isNull()
                  | (F.col("Create_Date").isNotNull() & F.col("created_date").isNull())
                  | (F.col("Close_Date").isNotNull() & F.col("booking_date").isNull())
                  | (F.col("Modified_At").isNotNull() & F.col("modified_at").isNull()))
    excluded = F.coalesce(F.col("record_status").isin(*EXCLUDED_STATUSES), F.lit(False))
    ruled = typed.withColumn(
        "rule", F.when(excluded, "excluded_status").when(bad_format, "bad_format"))
    return ruled.select(
        *RAW_COLUMNS, "rule", "deal_id", F.col("Acct_ID").alias("account_id"),
        F.col("Owner_ID").alias("rep_id"), "booking_value", "created_date", "booking_date",
        F.col("Opp_Status").alias("booking_status"), F.col("Opp_Stage").alias("stage"),
        F.col("Region").alias("_region"), F.col("record_status").alias("_status"),
        "modified_at", F.col("source_file").alias("_source_file"))


def conform_deal_changes(raw: DataFrame) -> ConformedChanges:
    """Type the all-text export; quarantine lines failing a format or status rule.

    Verbatim repeats are kept once, on the raw line, before conforming.
    """
    ruled = conform_lines(distinct_lines(raw.select(*RAW_COLUMNS)))
    accepted = ruled.where(F.col("rule").isNull()).select(*accepted_columns())
    rejected = ruled.where(F.col("rule").isNotNull()).select(*RAW_COLUMNS, "rule")
    return ConformedChanges(accepted=accepted, rejected=rejected)


# Fields that break ties between changes of one deal with the same modified_at,
# after the count of filled fields: the most complete change wins, then the
# greatest value field by field, so reruns always pick the same change.
TIE_FIELDS = ("source_file", "booking_value", "stage", "region", "booking_status", "rep_id",
              "account_id", "created_date", "booking_date", "record_status")


def change_order() -> list:
    """Sort key of a deal's changes: time, completeness, then :data:`TIE_FIELDS`."""
    filled = sum((F.col(c).isNotNull().cast("int") for c in TIE_FIELDS[1:]), F.lit(0))
    return [F.col("modified_at"), filled.alias("_filled"), *[F.col(c) for c in TIE_FIELDS]]


def latest_change_agg() -> F.Column:
    """Aggregate picking the last change by :func:`change_order` as a struct."""
    payload = F.struct(*[c for c in CHANGE_COLUMNS if c != "deal_id"])
    return F.max_by(payload, F.struct(*change_order())).alias("c")


def latest_changes(accepted: DataFrame) -> DataFrame:
    """The latest change per deal (one row per deal).

    ``max_by`` is an ordinary aggregate, so it combines map-side before the
    shuffle and a deal with many changes costs one row per partition.
    """
    return accepted.groupBy("deal_id").agg(latest_change_agg()).select("deal_id", "c.*")


def merge_deal_changes(deals: DataFrame, accepted: DataFrame, reps: DataFrame,
                       source: str | None = None) -> DataFrame:
    """Upsert the latest accepted change of each deal into the deal snapshot.

    A change replaces the deal when the deal is new or its ``updated_at`` is
    earlier than the change; names follow the (possibly new) owner from the
    rep master and ``product_type`` is kept. One full outer join on the
    unique deal id chooses every column at once, so no deal is lost or
    duplicated and the change side is computed once; reapplying the same
    changes gives the same table. With ``source``, a column of that name holds the
    file of the change that a row came from, and null for rows of ``deals``.
    """
    # Names join the changes, which are fewer than the deals. Broadcast, all reps would pass through the driver.
    names = reps.groupBy("rep_id").agg(F.collect_list(F.struct(
        F.col("rep_name").alias("_n_name"), F.col("manager_name").alias("_n_manager"))).alias("_names"))
    latest = latest_changes(accepted).join(names.hint("merge"), "rep_id", "left")
    d = deals.select(*DEAL_COLUMNS).alias("d")
    c = latest.alias("c")
    joined = d.join(c, F.col("d.deal_id") == F.col("c.deal_id"), "full_outer")
    take = F.col("c.deal_id").isNotNull() & (
        F.col("d.deal_id").isNull()
        | F.coalesce(F.col("d.updated_at") < F.col("c.modified_at"), F.lit(False)))
    from_change = {"deal_id": "deal_id", "account_id": "account_id", "rep_id": "rep_id",
                   "region": "region", "created_date": "created_date",
                   "booking_date": "booking_date", "booking_value": "booking_value",
                   "booking_status": "booking_status", "stage": "stage",
                   "record_status": "record_status", "updated_at": "modified_at"}
    picked = joined.select(
        take.alias("_take"),
        *[F.when(take, F.col(f"c.{src}")).otherwise(F.col(f"d.{out}")).alias(out)
          for out, src in from_change.items()],
        F.col("d.rep_name").alias("_old_rep_name"),
        F.col("d.manager_name").alias("_old_manager_name"),
        F.col("d.product_type").alias("product_type"),
        F.when(take, F.coalesce("c.source_file", F.lit(""))).alias("_source"),
        F.when(take, F.col("c._names")).alias("_names"))
    named = picked.select("*", F.inline_outer("_names"))
    return named.select(
        *[F.when(F.col("_take"), F.col("_n_name")).otherwise(F.col("_old_rep_name"))
          .alias("rep_name") if x == "rep_name" else
          F.when(F.col("_take"), F.col("_n_manager")).otherwise(F.col("_old_manager_name"))
          .alias("manager_name") if x == "manager_name" else F.col(x)
          for x in DEAL_COLUMNS], *([F.col("_source").alias(source)] if source else []))


def stage_transitions(accepted: DataFrame) -> DataFrame:
    """Counts of consecutive stage changes per (from_stage, to_stage).

    Each deal's changes are ordered by ``modified_at`` (ties broken as in
    :func:`change_order`); a transition is a consecutive pair whose stages
    differ, null being a value of its own.
    The window shuffles by deal, so one deal's history sits in one task.
    """
    w = Window.partitionBy("deal_id").orderBy(*change_order())
    pairs = (accepted
             .withColumn("from_stage", F.lag("stage").over(w))
             .withColumn("_n", F.row_number().over(w))
             .where((F.col("_n") > 1) & ~F.col("from_stage").eqNullSafe(F.col("stage"))))
    return (pairs.groupBy("from_stage", F.col("stage").alias("to_stage"))
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("deal_id").alias("deals")))
