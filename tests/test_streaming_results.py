"""Streams keep their accounts and daily results right across batches, corrections, failures and restarts."""

import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from legwise.operators.bars import DEFAULT_ENTRY_TIME, DEFAULT_EXIT_TIME
from legwise.plans import performance
from legwise.plans.ledger import build_ledger, check_store_covers, session_span
from legwise.sources.clean_store import read_manifest
from legwise.streaming import daily_results
from legwise.streaming.accounts import ingest_manifest

from .builders import books, d, market, option_bars, scenario, scenarios

CE, PE = "IDX100CE", "IDX90PE"
FIRST, SECOND = "2024-01-01", "2024-01-02"


def day(date, seq, close=40.0):
    """Entry and exit bars of a call and a put, and one bar after the session."""
    bars = [(date, CE, "09:20:59", 50, 50), (date, CE, "15:20:59", close, close), (date, CE, "15:25:59", 41, 41),
            (date, PE, "09:20:59", 49, 49), (date, PE, "15:20:59", 45, 45)]
    return [(*b[:3], float(b[3]), float(b[4]), b[1][-2:], seq + i) for i, b in enumerate(bars)]


# Per source file its bars. File 12 corrects bars of file 11, in and after the session;
# file 13 is older than both and arrives last, with a row that is no option.
DELIVERIES = {
    11: day(FIRST, 100) + day(SECOND, 110),
    12: [(FIRST, CE, "15:20:59", 70.0, 70.0, "CE", 200), (FIRST, CE, "15:25:59", 42.0, 42.0, "CE", 201)],
    13: [(FIRST, CE, "15:20:59", 10.0, 10.0, "CE", 50), (SECOND, "IDXFUT", "09:20:59", 10.0, 10.0, None, 51),
         (SECOND, PE, "12:00:59", 99.0, 50.0, "PE", 52)],
}


def deliver(spark, folder, file_id):
    rows = option_bars(spark, DELIVERIES[file_id]).withColumn("file_id", F.lit(file_id).cast("bigint"))
    rows.coalesce(1).write.mode("append").parquet(folder)


def test_results_after_corrections_a_failure_and_restarts(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="stream-results-")
    store = daily_results.ResultStore(f"{root}/store")
    scen = scenarios(spark, scenario(1), scenario(2, sl=3.0, costs=False))

    def run():
        q = daily_results.start_daily_results(spark, f"{root}/delivery", books(spark), scen, store,
                                              f"{root}/progress", available_now=True, max_files_per_trigger=1)
        q.awaitTermination()

    deliver(spark, f"{root}/delivery", 11)
    run()
    deliver(spark, f"{root}/delivery", 12)
    with monkeypatch.context() as patched:
        patched.setattr(daily_results, "update_days", lambda *_: 1 / 0)
        with pytest.raises(StreamingQueryException):
            run()
    # The failed batch, already merged into the bars, runs again before the next one.
    deliver(spark, f"{root}/delivery", 13)
    run()

    files = {r["file_id"]: tuple(r)[1:] for r in ingest_manifest(spark, store.bars).collect()}
    session = (DEFAULT_ENTRY_TIME, DEFAULT_EXIT_TIME)
    assert files == {11: (10, 0, 2, 1, 7, d(FIRST), d(SECOND), *session),
                     12: (2, 0, 0, 1, 1, d(FIRST), d(FIRST), *session),
                     13: (3, 1, 1, 0, 1, d(SECOND), d(SECOND), *session)}
    check_store_covers(read_manifest(spark, store.bars), session_span(scen))

    every = option_bars(spark, [row for rows in DELIVERIES.values() for row in rows])
    whole = performance.analyse(build_ledger(market(spark, every, scen=scen)).ledger, scen)
    want = {tuple(r) for r in performance.equity_curve(whole).collect()}
    got = daily_results.daily_results(spark, store, scen).collect()
    assert {(r[0], r[1], r[2], r["daily_pnl"], r["nav"], r["drawdown_pct"]) for r in got} == want
    assert {(r[1], r[2], r["legs"], r["stop_exits"], r["last_seq"]) for r in got} == {
        (1, d(FIRST), 2, 0, 201), (2, d(FIRST), 2, 0, 201), (1, d(SECOND), 2, 1, 114), (2, d(SECOND), 2, 0, 114)}


def test_a_backlog_of_many_files_is_one_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-results-")
    rows = option_bars(spark, DELIVERIES[11] + day("2024-01-03", 120) + day("2024-01-04", 130))
    rows.repartitionByRange(20, "ingest_seq").write.parquet(f"{root}/delivery")
    store, scen = daily_results.ResultStore(f"{root}/store"), scenarios(spark)
    q = daily_results.start_daily_results(spark, f"{root}/delivery", books(spark), scen, store, f"{root}/progress",
                                          available_now=True)
    q.awaitTermination()
    assert [p["numInputRows"] for p in q.recentProgress if p["numInputRows"] > 0] == [20]
    assert daily_results.daily_results(spark, store, scen).count() == 4
