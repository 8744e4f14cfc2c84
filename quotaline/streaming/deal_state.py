"""Keeping the deal table current from the deal export, as a stream of changes.

Each line of the export is conformed and checked exactly as in the batch
path. Accepted changes feed a streaming aggregation that keeps, per deal,
the change with the latest ``modified_at`` (``max_by``), so the result does
not depend on batch boundaries or on the order in which a deal's changes
arrive, and a replayed line changes nothing. The state store holds one row
per changed deal. Every micro-batch writes the deals it touched and the
lines it rejected under its batch id (idempotent on replay); the current
deal table is the snapshot merged with the latest change of each deal.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quotaline.operators.deal_changes import (accepted_columns, conform_lines,
                                              latest_change_agg, latest_changes,
                                              merge_deal_changes)
from quotaline.streaming.activity_files import file_stream, new_lines, read_batches, write_batch_partition


def start_deal_state(spark: SparkSession, landing: str, schema: StructType, changes: str,
                     rejected: str, checkpoint: str, max_files_per_trigger: int | None = None,
                     available_now: bool = True,
                     fmt: str = "parquet") -> tuple[StreamingQuery, StreamingQuery]:
    """Start the two streams: latest change per deal, and the rejected lines.

    ``fmt`` is the landing files' format (Parquet, or CSV with a header row).
    """
    ruled = conform_lines(file_stream(spark, landing, schema, max_files_per_trigger, fmt))
    accepted = ruled.where(F.col("rule").isNull()).select(*accepted_columns())
    latest = accepted.groupBy("deal_id").agg(latest_change_agg()).select("deal_id", "c.*")

    def write_latest(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, changes, batch_id)

    def write_rejected(batch: DataFrame, batch_id: int) -> None:
        # A rejected line is logged once, however often it is delivered.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch_partition(_rejected_log(new_lines(batch, batch_id, f"{checkpoint}/rejected/lines")), rejected, batch_id)
        finally:
            batch.unpersist()

    def start(df: DataFrame, fn, mode: str, name: str) -> StreamingQuery:
        w = (df.writeStream.outputMode(mode).foreachBatch(fn)
             .option("checkpointLocation", f"{checkpoint}/{name}"))
        return (w.trigger(availableNow=True) if available_now else w).start()

    raw_cols = schema.fieldNames()
    q1 = start(latest, write_latest, "update", "latest")
    q2 = start(ruled.where(F.col("rule").isNotNull()).select(*raw_cols, "rule"),
               write_rejected, "append", "rejected")
    return q1, q2


def _rejected_log(batch: DataFrame) -> DataFrame:
    record = F.to_json(F.struct(*[F.col(c) for c in batch.columns if c != "rule"]))
    return batch.select(F.lit("deal_changes").alias("source"), F.col("rule"),
                        F.lit("reject").alias("action"), F.col("Opp_ID").alias("record_key"),
                        record.alias("record")).dropDuplicates()


def latest_changes_so_far(spark: SparkSession, changes: str) -> DataFrame:
    """The latest change per deal across all batches written so far."""
    return latest_changes(read_batches(spark, changes))


def current_deals(spark: SparkSession, deals: DataFrame, changes: str,
                  reps: DataFrame) -> DataFrame:
    """The deal snapshot with every streamed change applied."""
    return merge_deal_changes(deals, latest_changes_so_far(spark, changes), reps)

