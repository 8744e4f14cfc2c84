"""Ranges that activity measures kept to in earlier deliveries.

What a delivery adds to the ranges is one quantile sketch per measure. Sketches merge, so a new
delivery is held against all earlier ones without reading them again.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaline.functions.expressions import shape
from quotaline.operators.cleansing import ACTIVITY_MEASURES
from quotaline.operators.quality import log_rows

SKETCH_SIZE = 4096  # keeps the rank of a quantile within 0.1% of the rows
LOW, HIGH = 0.005, 0.995
SKETCHES = ", ".join(["cycle_date date, row_count bigint", *(f"{m} binary" for m in ACTIVITY_MEASURES)])


def delivered_measures(activity: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The cycle and the measures, in hundredths, of each cleansed activity row from an expected file."""
    files = arrivals.select(F.col("file_name").alias("source_file"), "cycle_date").distinct()
    return activity.join(files, "source_file").select(
        "cycle_date", *[(F.col(m) * 100).cast("bigint").alias(m) for m in ACTIVITY_MEASURES])


def measure_sketches(measures: DataFrame) -> DataFrame:
    """One row per cycle with its number of rows and a sketch of each measure."""
    return measures.groupBy("cycle_date").agg(F.count(F.lit(1)).alias("row_count"), *[
        F.kll_sketch_agg_bigint(m, SKETCH_SIZE).alias(m) for m in ACTIVITY_MEASURES])


def learned_ranges(sketches: DataFrame) -> DataFrame:
    """For each cycle, the number of earlier rows and per measure a struct of their ``low`` and ``high`` quantile.

    The window passes over one row per cycle.
    """
    earlier = Window.orderBy("cycle_date").rowsBetween(Window.unboundedPreceding, -1)
    merged = sketches.select("cycle_date", "row_count", F.coalesce(F.sum("row_count").over(earlier), F.lit(0)).alias("history_rows"),
                             *[F.kll_merge_agg_bigint(m, SKETCH_SIZE).over(earlier).alias(m) for m in ACTIVITY_MEASURES])
    bounds = {m: F.when(F.col("history_rows") > 0, F.struct(
        F.kll_sketch_get_quantile_bigint(m, F.lit(LOW)).alias("low"),
        F.kll_sketch_get_quantile_bigint(m, F.lit(HIGH)).alias("high"))) for m in ACTIVITY_MEASURES}
    return merged.withColumns(bounds)


def check_learned_ranges(measures: DataFrame, ranges: DataFrame, max_pct: str = "3") -> DataFrame:
    """How many values of each cycle leave the learned range; ALERT above ``max_pct`` percent of its rows.

    ``ranges`` holds one row per cycle, so Spark sends it to the measures; they are counted where they are read.
    """
    bounds = ranges.select("cycle_date", *[F.col(m).alias(f"{m}_range") for m in ACTIVITY_MEASURES])
    outside = measures.join(bounds, "cycle_date").groupBy("cycle_date").agg(*[
        F.count_if((F.col(m) < F.col(f"{m}_range.low")) | (F.col(m) > F.col(f"{m}_range.high"))).alias(f"{m}_outside")
        for m in ACTIVITY_MEASURES])
    found = F.array(*[F.struct(F.lit(m).alias("measure"), *[(F.col(f"{m}.{side}").cast("decimal(20,0)") / 100).alias(side)
                                                            for side in ("low", "high")], F.col(f"{m}_outside").alias("outside"))
                      for m in ACTIVITY_MEASURES])
    out = ranges.join(outside, "cycle_date").select("cycle_date", "row_count", "history_rows", F.inline(found))
    alert = F.col("outside") * 100 > F.lit(Decimal(max_pct)) * F.col("row_count")
    out = out.withColumn("status", F.when(F.col("history_rows") == 0, "No baseline").when(alert, "ALERT").otherwise("OK"))
    out = out.withColumn("action", F.when(F.col("status") == "ALERT", "flag").otherwise("none"))
    return shape(out, "cycle_date date, measure string, row_count bigint, history_rows bigint, low decimal(18,2), "
                      "high decimal(18,2), outside bigint, status string, action string")


def range_alerts(checked: DataFrame) -> DataFrame:
    """The alerts as exception-log rows; the delivery itself flows on."""
    return log_rows(checked.where("status = 'ALERT'"), F.lit("rep_activity"), F.concat(F.lit("learned_range:"), F.col("measure")),
                    "flag", F.col("cycle_date").cast("string"))
