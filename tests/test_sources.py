"""Feed files in and out: CSV reading, conforming, audited joins, report writing, CSV streams."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from quotaline.operators.activity import audited_join
from quotaline.operators.cleansing import conform
from quotaline.sources.sinks import write_exceptions, write_report
from quotaline.sources.tables import read_feed

import rows as R


def _write(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_read_feed_keeps_bad_lines_aside(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    # A made-up commission feed with one line whose amount is not a number.
    _write(f"{folder}/commission.csv",
           "rep_id,month,quota\nR1,2024-01-31,1000.00\nR2,2024-01-31,lots\n")
    schema = "rep_id string, month date, quota decimal(18,2)"
    df = read_feed(spark, folder, schema)
    rows = {r["rep_id"]: r for r in df.collect()}
    assert rows["R1"]["quota"] == Decimal("1000.00") and rows["R1"]["_corrupt_record"] is None
    assert rows["R2"]["_corrupt_record"] == "R2,2024-01-31,lots"


def test_conform_reports_every_failed_cast(spark):
    raw = spark.createDataFrame([("1", "12.50", "2024-01-31"), ("x", "n/a", "31/01/2024"),
                                 (None, None, None)], "Opp_ID string, Opp_Amt string, d string")
    out = conform(raw, {"deal_id": "bigint", "amount": "decimal(18,2)", "d": "date"},
                  {"deal_id": "Opp_ID", "amount": "Opp_Amt"})
    assert out.rows.columns == ["deal_id", "amount", "d"]
    assert out.rows.where(F.col("deal_id") == 1).first()["amount"] == Decimal("12.50")
    failed = sorted((r["column_name"], r["raw_value"]) for r in out.failures.collect())
    assert failed == [("amount", "n/a"), ("d", "31/01/2024"), ("deal_id", "x")]


def test_audited_join_reports_both_sides(spark):
    left = spark.createDataFrame([("R1", 1), ("R2", 2), ("R3", 3)], "rep_id string, n int")
    right = spark.createDataFrame([("R1", "Ann"), ("R9", "Zed")], "rep_id string, name string")
    joined, unmatched, orphans = audited_join(left, right, ["rep_id"])
    assert joined.count() == 3
    assert sorted(r["rep_id"] for r in unmatched.collect()) == ["R2", "R3"]
    assert [r["rep_id"] for r in orphans.collect()] == ["R9"]


def test_reports_and_log_overwrite_in_place(spark):
    root = tempfile.mkdtemp(prefix="reports-")
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    path = write_report(df, root, "r", "csv")
    write_report(df.union(df), root, "r", "csv")
    back = spark.read.option("header", True).csv(path)
    assert back.columns == ["k", "v"] and back.count() == 2
    log = spark.createDataFrame([("s", "rule", "flag", "k", "{}")],
                                "source string, rule string, action string, record_key string, "
                                "record string")
    write_exceptions(log, root, "run-1")
    write_exceptions(log.union(log), root, "run-2")
    write_exceptions(log, root, "run-2")
    counts = {r["run_id"]: r["count"] for r in
              spark.read.parquet(f"{root}/exception_log").groupBy("run_id").count().collect()}
    assert counts == {"run-1": 1, "run-2": 1}


def test_csv_deal_export_stream_matches_batch_merge(spark):
    from quotaline.operators.deal_changes import conform_deal_changes, merge_deal_changes
    from quotaline.streaming.deal_state import current_deals, start_deal_state
    work = tempfile.mkdtemp(prefix="deal-csv-")
    os.makedirs(f"{work}/landing")
    # A made-up raw export: padded id, a comma amount (rejected), a US date (rejected),
    # a blank close date, a newer change to deal 1 and a brand-new deal 9.
    _write(f"{work}/landing/export.csv",
           "Opp_ID,Acct_ID,Owner_ID,Opp_Amt,Create_Date,Close_Date,Opp_Status,Opp_Stage,Region,"
           "record_status,Modified_At,source_file\n"
           " 1 ,A1,R1,100.00,2024-01-01,2024-02-01,Closed Won,Closed,NA,Active,2024-03-01 10:00:00,f1\n"
           "2,A2,R1,\"1,000.00\",2024-01-01,,Open,Proposal,NA,Active,2024-03-01 10:00:00,f1\n"
           "3,A3,R2,5,01/05/2024,,Open,Proposal,EMEA,Active,2024-03-01 10:00:00,f1\n"
           "1,A1,R2,120.50,2024-01-01,2024-02-03,Closed Won,Closed,NA,Active,2024-03-02 09:00:00,f1\n"
           "9,A9,R9,n/a,2024-02-01,,Open,Prospecting,LATAM,Active,2024-03-02 09:00:00,f1\n"
           "10,A9,R9,,2024-02-01,,Open,Prospecting,LATAM,Test,2024-03-02 09:00:00,f1\n")
    schema = ("Opp_ID string, Acct_ID string, Owner_ID string, Opp_Amt string, Create_Date string, "
              "Close_Date string, Opp_Status string, Opp_Stage string, Region string, "
              "record_status string, Modified_At string, source_file string")
    raw = spark.read.option("header", True).schema(schema).csv(f"{work}/landing")
    deals = R.deals(spark, [{"deal_id": 1, "updated_at": R.utc(2024, 2, 15)},
                            {"deal_id": 2, "updated_at": R.utc(2024, 4, 1)}])
    reps = R.reps(spark, [{"rep_id": "R1"}, {"rep_id": "R2"}])
    queries = start_deal_state(spark, f"{work}/landing", raw.schema, f"{work}/changes",
                               f"{work}/rejected", f"{work}/ckpt", fmt="csv")
    for q in queries:
        q.awaitTermination()
    streamed = current_deals(spark, deals, f"{work}/changes", reps)
    batch = merge_deal_changes(deals, conform_deal_changes(raw).accepted, reps)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    got = {r["deal_id"]: r for r in streamed.collect()}
    assert got[1]["booking_value"] == Decimal("120.50") and got[1]["rep_name"] == "Rep 1"
    assert got[2]["updated_at"] == deals.where("deal_id = 2").first()["updated_at"]
    assert 9 not in got and 10 not in got and 3 not in got
    rules = sorted(r["rule"] for r in spark.read.parquet(f"{work}/rejected").collect())
    assert rules == ["bad_format", "bad_format", "bad_format", "excluded_status"]
