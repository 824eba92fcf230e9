"""Refreshing a clean store: what stale files change, and what stays."""

import datetime as dt

from pyspark.sql import functions as F

from legwise.schemas import BAR_FILES
from legwise.session import new_output_dir
from legwise.sources import clean_store

from .builders import books, option_bars

BUILT, LATER = dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 6)


def bar_files(spark, second_modified):
    """Two files; the second one may have changed after the store was built."""
    rows = [(f, "options", 1, f"/in/{f}.csv", t, BUILT, "09:20:59", "15:20:59")
            for f, t in ((1, BUILT), (2, second_modified))]
    return spark.createDataFrame(rows, BAR_FILES)


def bars(spark, rows, file_id):
    return option_bars(spark, rows).withColumns({"file_id": F.lit(file_id).cast("bigint"),
                                                 "ingest_seq": F.col("ingest_seq") + 100 * file_id})


def held(spark, store):
    return {(str(r.trade_date), r.ticker, r.close) for r in clean_store.read_clean_option_bars(spark, store).collect()}


def test_refresh_changes_only_what_a_stale_file_delivers(spark):
    """Both files share 2 January; the second one also had 3 January and a rejected row, and now has others."""
    store, book = clean_store.CleanStore(new_output_dir(spark, "refresh-test")), books(spark)
    first = bars(spark, [("2024-01-02", "IDX100CE", "10:00:59", 5.0, 5.0), ("2024-01-04", "IDX100CE", "10:00:59", 9.0, 9.0)], 1)
    old = bars(spark, [("2024-01-02", "IDX100PE", "10:00:59", 6.0, 6.0), ("2024-01-03", "IDX100PE", "10:00:59", 7.0, 7.0),
                       ("2024-01-03", "BAD", "10:00:59", 1.0, 1.0)], 2)
    clean_store.ingest_option_bars(spark, first.unionByName(old), book, store, bar_files(spark, BUILT))
    assert len(held(spark, store)) == 4

    new = bars(spark, [("2024-01-02", "IDX100PE", "10:00:59", 6.5, 6.5), ("2024-01-02", "WORSE", "10:00:59", 1.0, 1.0)], 2)
    plan = clean_store.refresh_clean_bars(spark, first.unionByName(new), book, bar_files(spark, LATER), store)
    assert {r.file_id: r.action for r in plan.collect()} == {1: "reuse", 2: "rebuild"}
    assert held(spark, store) == {("2024-01-02", "IDX100CE", 5.0), ("2024-01-04", "IDX100CE", 9.0),
                                  ("2024-01-02", "IDX100PE", 6.5)}
    assert [r.ticker for r in clean_store.read_quarantine(spark, store).collect()] == ["WORSE"]

    state = clean_store.file_state(bar_files(spark, LATER), clean_store.read_manifest(spark, store))
    assert {r.action for r in clean_store.refresh_plan(state).collect()} == {"reuse"}
