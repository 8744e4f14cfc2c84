"""Data-quality checks, the publish-or-hold gate and the exception log.

Checks return DataFrames of findings; only the gate's four-row verdict is
ever brought back to the Spark driver. Row counts for the stage checks are
taken in one aggregation pass over the feed.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaline.functions.expressions import (clean_text, hash_text, kept_status, line_copies,
                                             pct, shape, utc_literal)
from quotaline.operators.activity import range_violations, is_late
from quotaline.operators.cleansing import ACTIVITY_MEASURES

DEFAULT_RUN_AT = datetime(2025, 3, 1, tzinfo=timezone.utc)
DEFAULT_CYCLE = date(2024, 12, 30)

STAGES = ("raw_extract", "after_join", "after_validation", "final_output")
ALERT = "ALERT: >5% row change - investigate"
WARNING = "WARNING: >1% row change - review"


def check_timeliness(arrivals: DataFrame, run_at: datetime | str = DEFAULT_RUN_AT) -> DataFrame:
    """Files that arrived after their deadline, or not at all by ``run_at``."""
    late = F.col("arrived_at") > F.col("due_at")
    missing = F.col("arrived_at").isNull() & (F.col("due_at") <= utc_literal(run_at))
    minutes = F.floor((F.unix_micros("arrived_at") - F.unix_micros("due_at")) / F.lit(60_000_000))
    out = (arrivals.where(late | missing)
           .withColumns({"minutes_late": F.when(late, minutes),
                         "status": F.when(late, "Late").otherwise("Missing"),
                         "action": F.lit("hold")}))
    return shape(out, "file_name string, feed_name string, cycle_date date, due_at timestamp, "
                      "arrived_at timestamp, minutes_late bigint, status string, action string")


def loaded_rows(activity_raw: DataFrame, changes_raw: DataFrame) -> DataFrame:
    """Lines per source file in the two file-fed tables, repeats included."""
    a = (activity_raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("loaded_rows"))
         .withColumn("table_feed", F.lit("rep_activity")))
    c = (changes_raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("loaded_rows"))
         .withColumn("table_feed", F.lit("revenue_bookings")))
    return a.unionByName(c)


def check_completeness(arrivals: DataFrame, activity_raw: DataFrame, changes_raw: DataFrame,
                       tolerance: str = "0") -> DataFrame:
    """Loaded lines per arrived file against the sender's declared count."""
    return completeness_of(arrivals, loaded_rows(activity_raw, changes_raw), tolerance)


def completeness_of(arrivals: DataFrame, loaded: DataFrame, tolerance: str = "0") -> DataFrame:
    """Completeness from per-file line counts (source_file, loaded_rows, table_feed)."""
    loaded = loaded.withColumnRenamed("source_file", "file_name")
    arrived = arrivals.where(F.col("arrived_at").isNotNull()).select(
        "file_name", "feed_name", "cycle_date", "declared_rows")
    known = arrived.join(loaded.select("file_name", "loaded_rows"), "file_name", "left") \
        .withColumn("loaded_rows", F.coalesce("loaded_rows", F.lit(0).cast("bigint")))
    unexpected = (loaded.join(arrivals.select("file_name"), "file_name", "left_anti")
                  .select("file_name", F.col("table_feed").alias("feed_name"),
                          F.lit(None).cast("date").alias("cycle_date"),
                          F.lit(None).cast("bigint").alias("declared_rows"), "loaded_rows"))
    both = known.unionByName(unexpected)
    diff = F.col("declared_rows") - F.col("loaded_rows")
    status = (F.when(F.col("declared_rows").isNull(), "Unexpected file")
              .when(F.abs(diff) > F.lit(Decimal(tolerance)) * F.col("declared_rows"), "ALERT")
              .otherwise("OK"))
    out = (both.withColumns({"diff_rows": diff, "status": status})
           .withColumn("action", F.when(F.col("status") == "OK", "none").otherwise("hold")))
    return shape(out, "file_name string, feed_name string, cycle_date date, "
                      "declared_rows bigint, loaded_rows bigint, diff_rows bigint, "
                      "status string, action string")


def stage_counts(activity_raw: DataFrame, reps: DataFrame, ranges: dict | None = None) -> DataFrame:
    """Row counts at the four stages of the activity flow, as one row.

    One pass: the raw lines are grouped to distinct lines with their copy
    counts, flagged (kept, in range, rep known) and summed. The rep master
    is reduced to distinct ids before the join, so no line is multiplied.
    """
    copies = line_copies(hash_text(activity_raw, ["notes"]), "_copies")
    filled = copies.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(copies.schema[c].dataType))
                                 for c in ACTIVITY_MEASURES})
    known = reps.select("rep_id").distinct().withColumn("_known", F.lit(True))
    flagged = filled.join(known, "rep_id", "left").withColumns({
        "_kept": kept_status(),
        "_valid": F.size(range_violations(ranges)) == 0,
    })
    ok = F.col("_kept")
    return flagged.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("raw_extract"),
        F.count_if(ok).alias("after_join"),
        F.count_if(ok & F.col("_valid")).alias("after_validation"),
        F.count_if(ok & F.col("_valid") & F.col("_known").isNotNull()).alias("final_output"))


def _stage_rows(counts: DataFrame) -> DataFrame:
    pairs = ", ".join(f"'{s}', {i + 1}, {s}" for i, s in enumerate(STAGES))
    return counts.selectExpr(f"stack({len(STAGES)}, {pairs}) AS (stage, stage_order, row_count)")


def stage_row_counts(activity_raw: DataFrame, reps: DataFrame, warn: int = 1, alert: int = 5,
                     ranges: dict | None = None) -> DataFrame:
    """Stage counts of the activity flow with the change from each previous stage."""
    return classify_stage_changes(_stage_rows(stage_counts(activity_raw, reps, ranges)),
                                  warn, alert)


def counts_of_stages(stages: dict[str, DataFrame]) -> DataFrame:
    """(stage, stage_order, row_count) for any named DataFrames, in the given order.

    Each count is a global aggregate (partial counts per task, one final row).
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("stage"), F.lit(i + 1).alias("stage_order"), "row_count")
             for i, (name, df) in enumerate(stages.items())]
    return reduce(DataFrame.unionByName, parts)


def classify_stage_changes(rows: DataFrame, warn: int = 1, alert: int = 5) -> DataFrame:
    """Classify the change between consecutive stages of (stage, stage_order, row_count).

    The change is judged unrounded on its absolute value, so growth alerts too;
    the window runs over the stage rows only.
    """
    prev = F.lag("row_count").over(Window.orderBy("stage_order"))
    out = rows.withColumn("prev_count", prev).withColumn(
        "rows_delta", F.col("row_count") - F.col("prev_count"))
    change = F.abs(F.col("rows_delta")) * F.lit(100)
    out = out.withColumns({
        "delta_pct": pct("rows_delta", "prev_count"),
        "validation_status": F.when(F.col("prev_count").isNull(), "Source stage")
        .when(F.col("prev_count") == 0, "OK")
        .when(change > F.col("prev_count") * F.lit(alert), ALERT)
        .when(change > F.col("prev_count") * F.lit(warn), WARNING)
        .otherwise("OK"),
    })
    return shape(out.orderBy("stage_order"),
                 "stage string, row_count bigint, prev_count bigint, rows_delta bigint, "
                 "delta_pct double, validation_status string")


def check_min_rows(activity_raw: DataFrame, reps: DataFrame,
                   minimums: dict[str, int] | None = None) -> DataFrame:
    """One row per stage; ALERT when it holds fewer rows than its minimum."""
    minimums = {s: 1 for s in STAGES} | (minimums or {})
    rows = _stage_rows(stage_counts(activity_raw, reps))
    mins = F.create_map(*[x for s in STAGES for x in (F.lit(s), F.lit(minimums[s]))])
    out = rows.withColumn("minimum_rows", mins[F.col("stage")].cast("bigint")).withColumn(
        "status", F.when(F.col("row_count") < F.col("minimum_rows"), "ALERT").otherwise("OK"))
    return shape(out.orderBy("stage_order"),
                 "stage string, row_count bigint, minimum_rows bigint, status string")


def repeated_feed_rows(activity_raw: DataFrame) -> DataFrame:
    """Lines delivered more than once verbatim, with their copy counts."""
    out = line_copies(hash_text(activity_raw, ["notes"])).where(F.col("copies") >= 2)
    return shape(out, "activity_id bigint, source_file string, copies bigint")


def activity_feed_profile(activity_raw: DataFrame, ranges: dict | None = None) -> DataFrame:
    """Per weekly file: lines, repeats, exclusions, kept rows and their defects."""
    copies = line_copies(hash_text(activity_raw, ["notes"]), "_copies")
    kept = kept_status()
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ACTIVITY_MEASURES])
    filled = copies.withColumns({"_kept": kept, "_null": any_null})
    filled = filled.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(filled.schema[c].dataType))
                                 for c in ACTIVITY_MEASURES})
    filled = filled.withColumns({"_bad": F.size(range_violations(ranges)) > 0,
                                 "_late": is_late(14)})
    k = F.col("_kept")
    out = filled.groupBy("source_file").agg(
        F.sum("_copies").alias("lines"),
        F.sum(F.col("_copies") - 1).alias("repeated"),
        F.count_if(~k).alias("excluded"),
        F.count_if(k).alias("kept"),
        F.count_if(k & F.col("_null")).alias("null_measures"),
        F.count_if(k & F.col("_bad")).alias("out_of_range"),
        F.count_if(k & F.col("_late")).alias("late"))
    return shape(out, "source_file string, lines bigint, repeated bigint, excluded bigint, "
                      "kept bigint, null_measures bigint, out_of_range bigint, late bigint")


def cycle_files(arrivals: DataFrame, cycle_date: date) -> DataFrame:
    return arrivals.where(F.col("cycle_date") == F.lit(cycle_date)).select(
        F.col("file_name").alias("source_file"))


def validation_gate(completeness: DataFrame, timeliness: DataFrame, ranges: DataFrame,
                    reconciliation: DataFrame, arrivals: DataFrame,
                    cycle_date: date = DEFAULT_CYCLE) -> DataFrame:
    """Four dimensions folded into one publish-or-hold verdict.

    Completeness and timeliness hold the cycle when they fail; accuracy and
    consistency only flag. ``publish`` is the same on all four rows.
    """
    cd = F.lit(cycle_date)
    parts = [
        completeness.where((F.col("action") == "hold") & (F.col("cycle_date") == cd))
        .agg(F.count(F.lit(1)).alias("failed_count"))
        .select(F.lit("completeness").alias("dimension"), "failed_count",
                F.lit("hold").alias("action")),
        timeliness.where(F.col("cycle_date") == cd).agg(F.count(F.lit(1)).alias("failed_count"))
        .select(F.lit("timeliness").alias("dimension"), "failed_count",
                F.lit("hold").alias("action")),
        ranges.join(cycle_files(arrivals, cycle_date), "source_file", "left_semi")
        .agg(F.count(F.lit(1)).alias("failed_count"))
        .select(F.lit("accuracy").alias("dimension"), "failed_count",
                F.lit("continue").alias("action")),
        reconciliation.agg(F.count(F.lit(1)).alias("failed_count"))
        .select(F.lit("consistency").alias("dimension"), "failed_count",
                F.lit("continue").alias("action")),
    ]
    rows = reduce(DataFrame.unionByName, parts).withColumn(
        "status", F.when(F.col("failed_count") > 0, "fail").otherwise("pass"))
    holds = F.max(((F.col("action") == "hold") & (F.col("status") == "fail")).cast("int")) \
        .over(Window.partitionBy())
    out = rows.withColumn("publish", holds == 0)
    return shape(out, "dimension string, failed_count bigint, action string, status string, "
                      "publish boolean")


def log_rows(df: DataFrame, source: F.Column, rule: F.Column, action: str,
             key: F.Column) -> DataFrame:
    """Rows of ``df`` as exception-log rows: source, rule, action, key and JSON record.

    Helper columns whose names start with ``_`` are left out of the record.
    """
    payload = F.to_json(F.struct(*[F.col(c) for c in df.columns if not c.startswith("_")]))
    return df.select(source.alias("source"), rule.alias("rule"), F.lit(action).alias("action"),
                     key.alias("record_key"), payload.alias("record"))


def exception_log(activity_excluded: DataFrame, sponsorship_excluded: DataFrame,
                  changes_rejected: DataFrame, duplicate_quota: DataFrame,
                  reconciliation: DataFrame, activity_kept: DataFrame,
                  ranges: dict | None = None) -> DataFrame:
    """Every rejected, quarantined or flagged row of a cycle, one schema.

    ``record`` carries the offending row as JSON text so the log keeps one
    fixed layout whatever the source. Range findings are taken from the kept
    activity rows directly, one per row and violated measure, so the record
    is the whole offending row. Every part already holds one row per distinct
    offending line and rule (the feeds were de-repeated on the raw line), so
    the parts are stacked without another shuffle.
    """
    excluded = F.lit("excluded_status")
    findings = (activity_kept.select("*", F.explode(range_violations(ranges)).alias("_v"))
                .withColumn("_rule", F.concat(F.lit("out_of_range:"), F.col("_v.column_name")))
                .drop("_v"))
    parts = [
        log_rows(activity_excluded, F.lit("rep_activity"), excluded, "reject",
                 F.col("activity_id").cast("string")),
        log_rows(sponsorship_excluded, F.lit("sponsorships"), excluded, "reject",
                 clean_text("account_id")),
        log_rows(changes_rejected, F.lit("deal_changes"), F.col("rule"), "reject",
                 F.col("Opp_ID")),
        log_rows(duplicate_quota, F.lit("quota"), F.lit("duplicate_key"), "flag",
                 F.concat_ws("|", "rep_id", "quota_year", "quota_month")),
        log_rows(reconciliation, F.lit("reconcile_revenue"), F.col("reconciliation_status"),
                 "flag", F.col("account_id")),
        log_rows(findings, F.lit("rep_activity"), F.col("_rule"), "flag",
                 F.col("activity_id").cast("string")),
    ]
    return reduce(DataFrame.unionByName, parts)
