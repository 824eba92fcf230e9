"""Incremental ingest gives the same clean store as one batch ingest of every delivery."""

import tempfile

import pytest
from pyspark.sql import functions as F

from legwise.operators.bars import CLEAN_BAR_COLUMNS, clean_option_bars
from legwise.session import cut_lineage
from legwise.sources import clean_store
from legwise.sources.clean_store import CleanStore, read_clean_option_bars
from legwise.sources.tables import read_table
from legwise.streaming import ingest
from legwise.streaming.ingest import start_option_bar_ingest

from .builders import books, option_bars
from .compare import diff


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_three_deliveries_equal_one_batch_ingest(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    raw = read_table(spark, data_dir, "option_bars")
    books = read_table(spark, data_dir, "books")
    lo, hi = raw.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    cuts = [lo + (hi - lo) * k // 3 for k in range(4)]
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    delivery = f"{scratch}/delivery"
    # Three deliveries in delivery order; re-sent bars of the first part arrive in a later one.
    for k in range(3):
        part = raw.where((F.col("ingest_seq") >= cuts[k]) & ((F.col("ingest_seq") < cuts[k + 1]) | F.lit(k == 2)))
        part.coalesce(1).write.mode("append").parquet(delivery)
    store = CleanStore(f"{scratch}/store")
    q = start_option_bar_ingest(spark, delivery, books, store, f"{scratch}/progress", available_now=True,
                                max_files_per_trigger=1)
    q.awaitTermination(600)
    assert q.exception() is None
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) == 3

    got = read_clean_option_bars(spark, store).select(*CLEAN_BAR_COLUMNS).toPandas()
    want = clean_option_bars(raw, books).select(*CLEAN_BAR_COLUMNS).toPandas()
    assert not diff(got, want)
    quarantined = spark.read.parquet(store.quarantine)
    assert quarantined.select("batch_id").distinct().count() <= 3


def test_a_backlog_of_many_files_is_one_batch(spark):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    bars = [("2024-01-01", f"IDX{100 + i}CE", "10:00:59", 1.0, 1.0, "CE", i) for i in range(40)]
    rows = option_bars(spark, bars).withColumn("file_id", F.col("ingest_seq"))
    rows.repartitionByRange(20, "ingest_seq").write.parquet(f"{scratch}/delivery")
    store = CleanStore(f"{scratch}/store")
    q = start_option_bar_ingest(spark, f"{scratch}/delivery", books(spark), store, f"{scratch}/progress",
                                available_now=True)
    q.awaitTermination(600)
    assert [p["numInputRows"] for p in q.recentProgress if p["numInputRows"] > 0] == [40]
    assert read_clean_option_bars(spark, store).count() == 40


def test_merged_bars_are_not_stored_beside_the_store_unless_the_session_changes(spark, monkeypatch):
    written = []
    monkeypatch.setattr(ingest, "cut_lineage", lambda df: written.append(df.count()) or cut_lineage(df))
    monkeypatch.setattr(clean_store, "DAY_ROWS", 3)  # so that several tasks share a day
    store = CleanStore(tempfile.mkdtemp(prefix="stream-test-"))
    bars = [("2024-01-01", f"IDX{100 + i}CE", time, 1.0, 1.0, "CE", 2 * i + late)
            for i in range(10) for late, time in enumerate(["10:00:59", "15:25:59"])]
    ingest.merge_batch(option_bars(spark, bars), 0, books(spark), store)
    corrected = ("2024-01-01", "IDX100CE", "10:00:59", 2.0, 2.0, "CE", 100)
    ingest.merge_batch(option_bars(spark, [corrected]), 1, books(spark), store)
    assert written == [20, 1, 0]  # the delivered rows, and no bars that change tables
    assert sorted(r["close"] for r in read_clean_option_bars(spark, store).collect()) == [1.0] * 9 + [2.0]
    ingest.merge_batch(option_bars(spark, [corrected]), 2, books(spark), store, ("15:00:59", "15:30:59"))
    assert written[3:] == [1, 20]
    assert {(r["bar_time"], r["close"]) for r in read_clean_option_bars(spark, store).collect()} == {("15:25:59", 1.0)}
    off_session = spark.read.parquet(store.off_session_bars).where("ticker IS NOT NULL")
    assert sorted(r["close"] for r in off_session.collect()) == [1.0] * 9 + [2.0]
