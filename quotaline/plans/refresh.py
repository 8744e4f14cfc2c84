"""Lasting cleansed tables that grow with each delivery.

A :class:`CleansedStore` is a folder with one cleansed table per feed, the current
deal table and the excluded lines. Each refresh reads only files that no earlier one
has read, leaves out lines that were delivered before, and writes what is left into
folders of its own. Nothing counts until the last step appends one small file with the
refresh's number to the commit record. Readers follow that record, so they see a refresh
as a whole or not at all, and a failed one changes nothing. One refresh runs at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quotaline.functions.expressions import clean_text, kept_status, line_digest
from quotaline.operators import cleansing as cl
from quotaline.operators import deal_changes as dc
from quotaline.operators.quality import log_rows
from quotaline.session import new_work_dir
from quotaline.sources.sinks import write_table
from quotaline.sources.tables import load_table, read_if_any

COMMITS = ("run bigint, feed string, files array<string>, lines_read bigint, kept bigint, excluded bigint, "
           "repeated bigint")
DEALS = "deals"
BROADCAST_HASHES = 5_000_000  # hashes of repeated lines sent to every executor, about 200 MB

#: Kept rows and excluded lines, as exception-log rows, of distinct lines.
Split = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def _by_status(cleanse: Callable[[DataFrame], DataFrame], source: str, key: str) -> Split:
    def split(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        log = log_rows(lines.where(~kept_status()), F.lit(source), F.lit("excluded_status"), "reject",
                       clean_text(F.col(key).cast("string")))
        return cleanse(lines.where(kept_status())), log

    return split


def _all_kept(cleanse: Callable[[DataFrame], DataFrame], source: str) -> Split:
    def split(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        return cleanse(lines), log_rows(lines.where("false"), F.lit(source), F.lit(""), "reject", F.lit(""))

    return split


def _by_rule(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    ruled = dc.conform_lines(lines)
    rejected = ruled.where(F.col("rule").isNotNull()).select(*dc.RAW_COLUMNS, F.col("rule").alias("_rule"))
    return (ruled.where(F.col("rule").isNull()).select(*dc.accepted_columns()),
            log_rows(rejected, F.lit("deal_changes"), F.col("_rule"), "reject", F.col("Opp_ID")))


FEEDS: dict[str, Split] = {
    "rep_activity": _by_status(cl.cleanse_activity_lines, "rep_activity", "activity_id"),
    "sponsorships": _by_status(cl.cleanse_sponsorship_lines, "sponsorships", "account_id"),
    "deal_changes": _by_rule,
    "forecasts": _all_kept(cl.cleanse_forecast_lines, "forecasts"),
    "commission_feed": _all_kept(cl.cleanse_commission_lines, "commission_feed"),
}


class CleansedStore:
    """The cleansed tables under ``root``, a folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @cached_property
    def commits(self) -> list[Row]:
        """One row per refresh and feed that it took in, in order."""
        return read_if_any(self.spark, f"{self.root}/commits", COMMITS).orderBy("run", "feed").collect()

    def _folders(self, kind: str, feed: str) -> list[str]:
        return [f"{self.root}/{kind}/{feed}/run={c.run}" for c in self.commits if c.feed == feed]

    def table(self, feed: str) -> DataFrame:
        """The cleansed rows of a feed, or the current deal table."""
        folders = self._folders("tables", feed)
        return self.spark.read.parquet(*(folders[-1:] if feed == DEALS else folders)).drop("_change_file")

    def exceptions(self, feed: str) -> DataFrame:
        """The excluded and rejected lines of a feed, as exception-log rows."""
        return self.spark.read.parquet(*self._folders("exceptions", feed))

    def counts(self) -> DataFrame:
        """Per feed: lines read, kept, excluded and repeated over all refreshes."""
        rows = self.spark.createDataFrame([c for c in self.commits if c.feed != DEALS], COMMITS)
        names = ("lines_read", "kept", "excluded", "repeated")
        return rows.groupBy("feed").agg(*[F.sum(n).alias(n) for n in names])

    def refresh(self, feeds: dict[str, DataFrame], deals: DataFrame, reps: DataFrame) -> None:
        """Take in the files of each feed that are new, and apply new deal changes to the deal table.

        ``feeds`` maps the names in :data:`FEEDS` to tables read from files. ``deals`` is the
        snapshot that the deal table starts from; later refreshes start from the stored deal table.
        """
        run = max((c.run for c in self.commits), default=0) + 1
        with ThreadPoolExecutor(len(feeds)) as pool:  # small feeds would leave the cluster idle one by one
            taken = list(pool.map(lambda name: self._take_in(run, name, feeds[name]), feeds))
        done = [c for c in taken if c]
        if any(c["feed"] == "deal_changes" for c in done) or not self._folders("tables", DEALS):
            self._merge_deals(run, deals, reps, any(c["feed"] == "deal_changes" for c in done))
            done.append({"run": run, "feed": DEALS, "files": [], "lines_read": 0, "kept": 0, "excluded": 0, "repeated": 0})
        if done:
            rows = [tuple(c[name] for name in ("run", "feed", "files", "lines_read", "kept", "excluded", "repeated")) for c in done]
            self.spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
            del self.commits

    def _take_in(self, run: int, name: str, feed: DataFrame) -> dict | None:
        """Write the new lines of one feed; None if there are no new files."""
        known = {file for c in self.commits if c.feed == name for file in c.files}
        files = sorted(set(feed.inputFiles()) - known)
        earlier = self._folders("lines", name)
        if not files and earlier:
            return None
        # Spark lists local paths as file:/// and names them file:/ in the metadata of rows.
        new = feed.where(F.col("_metadata.file_path").isin([f.replace("file:///", "file:/", 1) for f in files]))
        work = new_work_dir(self.spark, f"refresh-{name}")
        lines = self.spark.read.parquet(write_table(self._distinct_lines(new, work), f"{work}/lines"))
        lines = lines.withColumn("_line", line_digest(feed.schema))
        if earlier:
            # The written lines have a known size: while they are few, history is scanned but not shuffled.
            again = self.spark.read.parquet(*earlier).join(lines.select("_line"), "_line", "left_semi")
            lines = lines.join(again, "_line", "left_anti")
        kept, excluded = FEEDS[name](lines)
        paths = [write_table(part, f"{self.root}/{kind}/{name}/run={run}")
                 for kind, part in (("tables", kept), ("exceptions", excluded), ("lines", lines.select("_line")))]
        n_read, n_kept, n_excluded = new.count(), *(self.spark.read.parquet(p).count() for p in paths[:2])
        return {"run": run, "feed": name, "files": files, "lines_read": n_read, "kept": n_kept, "excluded": n_excluded,
                "repeated": n_read - n_kept - n_excluded}

    def _distinct_lines(self, new: DataFrame, work: str, most: int = BROADCAST_HASHES) -> DataFrame:
        """Each line once. Few lines repeat, so short hashes are shuffled and whole lines only where these repeat.

        With more than ``most`` repeated hashes, all lines are shuffled.
        """
        hashed = new.withColumn("_hash", F.xxhash64(*new.columns))
        repeated = self.spark.read.parquet(write_table(
            hashed.groupBy("_hash").count().where("count > 1").select("_hash"), f"{work}/repeated"))

        def once(lines: DataFrame) -> DataFrame:
            return lines.withColumn("_line", line_digest(new.schema)).dropDuplicates(["_line"]).select(new.columns)

        if repeated.count() > most:
            return once(new)
        few = F.broadcast(repeated)
        return hashed.join(few, "_hash", "left_anti").select(new.columns).union(once(hashed.join(few, "_hash", "left_semi")))

    def _merge_deals(self, run: int, snapshot: DataFrame, reps: DataFrame, changed: bool) -> None:
        """Write the deal table with this refresh's changes; only deals that they touch are merged anew.

        A stored deal that came from a change competes with the new ones as a change, so the
        order of deliveries doesn't matter.
        """
        stored = self._folders("tables", DEALS)
        current = (self.spark.read.parquet(stored[-1]) if stored
                   else snapshot.select(*dc.DEAL_COLUMNS, F.lit(None).cast("string").alias("_change_file")))
        out = current
        if changed:
            new = self.spark.read.parquet(f"{self.root}/tables/deal_changes/run={run}")
            touched = new.select("deal_id").distinct()
            old = current.join(touched, "deal_id", "left_semi")
            from_change = old.where(F.col("_change_file").isNotNull())
            before = from_change.withColumnsRenamed({"updated_at": "modified_at", "_change_file": "source_file"})
            merged = dc.merge_deal_changes(old.where(F.col("_change_file").isNull()),
                                           new.unionByName(before.select(*dc.CHANGE_COLUMNS)), reps, source="_change_file")
            types = from_change.select("deal_id", F.col("product_type").alias("_type"))
            merged = merged.join(types, "deal_id", "left").withColumn("product_type", F.coalesce("product_type", "_type"))
            out = current.join(touched, "deal_id", "left_anti").unionByName(merged.drop("_type"))
        write_table(out, f"{self.root}/tables/{DEALS}/run={run}")


def refresh_cleansed_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Take every feed under ``root`` into a new store; lines read, kept, excluded and repeated per feed."""
    store = CleansedStore(spark, new_work_dir(spark, "cleansed-tables"))
    store.refresh({name: load_table(spark, root, name) for name in FEEDS}, load_table(spark, root, "deals"),
                  load_table(spark, root, "reps"))
    return store.counts()
