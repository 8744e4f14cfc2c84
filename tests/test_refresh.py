"""Lasting cleansed tables: deliveries in any order, reruns and failed runs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from quotaline.plans import jobs, refresh
from quotaline.sources.tables import load_table


def same(a, b) -> bool:
    b = b.select(*a.columns)
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


INGESTS = {"rep_activity": jobs.ingest_activity_feed_job, "sponsorships": jobs.ingest_sponsorship_export_job,
           "deal_changes": jobs.ingest_deal_changes_job, "forecasts": jobs.ingest_forecast_feed_job,
           "commission_feed": jobs.ingest_commission_feed_job, "deals": jobs.merge_deal_changes_job}


def land(spark, root: str, landing: str, part: int, parts: int) -> None:
    """Append one delivery of each feed to the landing folder; repeated lines can fall into any."""
    for name in refresh.FEEDS:
        df = load_table(spark, root, name)
        (df.withColumn("_n", F.pmod(F.monotonically_increasing_id(), F.lit(parts))).where(F.col("_n") == part).drop("_n")
         .coalesce(1).write.mode("append").parquet(f"{landing}/{name}.parquet"))


def take_in(spark, store, landing: str, root: str) -> None:
    store.refresh({name: load_table(spark, landing, name) for name in refresh.FEEDS},
                  load_table(spark, root, "deals"), load_table(spark, root, "reps"))


@pytest.mark.parametrize("sub, order", [("odd", (2, 0, 1)), ("sf0.001", (1, 0))])
def test_deliveries_in_any_order_give_the_ingested_tables(spark, data_dir, sub, order):
    root = f"{data_dir}/{sub}"
    landing, folder = (tempfile.mkdtemp(prefix="refresh-") for _ in range(2))
    store = refresh.CleansedStore(spark, folder)
    for part in order:
        land(spark, root, landing, part, len(order))
        take_in(spark, store, landing, root)
    runs = len(store.commits)
    take_in(spark, store, landing, root)  # nothing new
    assert len(store.commits) == runs
    for name, ingest in INGESTS.items():
        assert same(store.table(name), ingest(spark, root)), name
    for r in store.counts().collect():
        assert r["lines_read"] == r["kept"] + r["excluded"] + r["repeated"] == load_table(spark, root, r["feed"]).count()
        assert r["kept"] == INGESTS[r["feed"]](spark, root).count()
        assert store.exceptions(r["feed"]).count() == r["excluded"]
    assert same(store.counts(), refresh.refresh_cleansed_tables_job(spark, root))


def test_a_failed_run_changes_nothing_and_a_later_one_reads_only_new_files(spark, data_dir, monkeypatch):
    root = f"{data_dir}/odd"
    landing, folder = (tempfile.mkdtemp(prefix="refresh-") for _ in range(2))
    land(spark, root, landing, 0, 2)
    take_in(spark, refresh.CleansedStore(spark, folder), landing, root)
    before = {name: refresh.CleansedStore(spark, folder).table(name).count() for name in INGESTS}
    land(spark, root, landing, 1, 2)

    def broken(self, *_):
        raise RuntimeError("lost")

    with monkeypatch.context() as m:
        m.setattr(refresh.CleansedStore, "_merge_deals", broken)
        with pytest.raises(RuntimeError):
            take_in(spark, refresh.CleansedStore(spark, folder), landing, root)
    store = refresh.CleansedStore(spark, folder)
    assert {name: store.table(name).count() for name in INGESTS} == before
    take_in(spark, store, landing, root)
    second = [c for c in store.commits if c.run == 2 and c.feed != "deals"]
    assert {len(c.files) for c in second} == {1} and all(same(store.table(n), f(spark, root)) for n, f in INGESTS.items())


def test_only_lines_whose_hash_repeats_are_shuffled_whole(spark):
    store, rows = refresh.CleansedStore(spark, tempfile.mkdtemp(prefix="refresh-")), "id int, name string, note string"
    # The third and fourth line have the same hash, as it passes over nulls.
    lines = spark.createDataFrame([(1, "a", "b"), (2, "a", None), (3, "a", None), (3, None, "a"), (1, "a", "b")], rows)
    for most in (10, 0):  # few enough repeats to broadcast, and too many
        found = store._distinct_lines(lines, f"{store.root}/{most}", most)
        assert sorted(map(str, found.collect())) == sorted(map(str, set(lines.collect())))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert ("Union" in plan[:plan.index("Exchange hashpartitioning")]) == (most > 0)
