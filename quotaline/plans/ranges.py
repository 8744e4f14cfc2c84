"""Deliveries checked against the ranges that earlier ones set, which are kept between runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quotaline.operators import learned_ranges as lr
from quotaline.operators.cleansing import activity_for_reports
from quotaline.session import new_work_dir
from quotaline.sources.sinks import write_exceptions, write_table
from quotaline.sources.tables import Tables, read_if_any


def check_new_deliveries(spark: SparkSession, activity_raw: DataFrame, arrivals: DataFrame, folder: str,
                         run_id: str | None = None) -> DataFrame:
    """Check the cycles that ``folder`` doesn't know yet, then keep their sketches there.

    Alerts go to the exception log in ``folder``, under the run's id. Only the files of those cycles are read. The sketches are added last and all at once, so a
    failed run changes nothing. One run at a time.
    """
    known = read_if_any(spark, f"{folder}/sketches", lr.SKETCHES)
    new = arrivals.join(known.select("cycle_date"), "cycle_date", "left_anti")
    lines = activity_raw.join(new.select(new["file_name"].alias("source_file")).distinct(), "source_file", "left_semi")
    work = new_work_dir(spark, "learned-ranges")

    def written(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(write_table(df, f"{work}/{name}"))

    measures = written(lr.delivered_measures(activity_for_reports(lines.select(activity_raw.columns)), new), "measures")
    sketches = written(lr.measure_sketches(measures), "sketches")
    ranges = written(lr.learned_ranges(known.unionByName(sketches)), "ranges")
    checked = written(lr.check_learned_ranges(measures, ranges), "checked")
    write_exceptions(lr.range_alerts(checked), folder, run_id or f"ranges-{uuid.uuid4().hex[:8]}")
    sketches.coalesce(1).write.mode("append").parquet(f"{folder}/sketches")
    return checked


def check_learned_ranges_job(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery's activity measures against the range that earlier deliveries set."""
    t = Tables(spark, root)
    return check_new_deliveries(spark, t.rep_activity, t.feed_arrivals, new_work_dir(spark, "range-history"))
