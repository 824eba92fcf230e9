"""Loading bar tables and saving runs: repeated, failed, empty and truncating loads."""

import pytest
from pyspark.sql import functions as F

from legwise import jobs
from legwise.plans import performance
from legwise.plans.ledger import build_ledger
from legwise.session import cut_lineage, local_work_dir, new_output_dir
from legwise.sources import warehouse
from legwise.sources.tables import read_table

from .builders import books, market, option_bars, scenarios

BARS = [("2024-01-02", "IDX100CE", "09:20:59", 50.0, 50.0), ("2024-01-02", "IDX100CE", "15:20:59", 45.0, 40.0)]


@pytest.fixture
def wh(spark):
    return warehouse.Warehouse(new_output_dir(spark, "warehouse-test"))


def save(spark, wh, run_id):
    t = market(spark, option_bars(spark, BARS))
    ledger = cut_lineage(build_ledger(t).ledger)
    ids = ledger.select("book_id", "scenario_id").distinct().withColumn("run_id", F.lit(run_id).cast("bigint"))
    return warehouse.save_run(spark, wh, ledger, performance.analyse(ledger, t.scenarios), t.scenarios, t.books, ids), ledger, ids


def test_trades_of_a_failed_save_never_count(spark, wh):
    ledger, ids = save(spark, warehouse.Warehouse(new_output_dir(spark, "other")), 1)[1:]
    warehouse._append(spark, wh, warehouse.TRADES_TABLE, warehouse.conform_trades(ledger, ids), "failed-save")
    assert warehouse.committed_trades(spark, wh).count() == 0
    headers = save(spark, wh, 1)[0]
    assert headers.count() == 1 and warehouse.committed_trades(spark, wh).count() == 1
    with pytest.raises(warehouse.DuplicateKeyError):
        save(spark, wh, 1)
    save(spark, wh, 2)
    assert warehouse.committed_trades(spark, wh).count() == 2


def test_loads_refuse_stored_keys_and_truncate(spark, data_root, wh):
    folder = f"{data_root}/sf0.001"
    n = {r.table_name: r.rows_written for r in jobs.load_bar_tables(spark, folder, root=wh.root).collect()}
    assert set(n) == {"options_bars", "spot_bars"} and min(n.values()) > 0
    with pytest.raises(warehouse.DuplicateKeyError):
        jobs.load_bar_tables(spark, folder, which="spot", root=wh.root)
    jobs.load_bar_tables(spark, folder, which="spot", truncate=True, root=wh.root)
    assert warehouse.read_stored(spark, wh, "spot_bars").count() == n["spot_bars"]
    assert warehouse.read_stored(spark, wh, "options_bars").count() == n["options_bars"]


def test_empty_load_reports_no_rows(spark, data_root, wh):
    empty = jobs.conform_option_bars(spark, f"{data_root}/sf0.001").limit(0)
    assert warehouse.load_bar_tables(spark, wh, empty, None).first().rows_written == 0


def test_price_beyond_the_stored_type_is_an_error(spark):
    from legwise.operators.bars import clean_option_bars
    clean = clean_option_bars(option_bars(spark, [("2024-01-02", "IDX100CE", "10:00:59", 1e12, 1.0)]), books(spark))
    with pytest.raises(Exception, match="high does not fit"):
        warehouse.conform_option_bars(clean).collect()


def test_default_run_is_saved_when_asked(spark, data_root):
    counts = {r.table_name: r.row_count for r in jobs.load_warehouse(spark, f"{data_root}/sf0.001", include_trades=True).collect()}
    assert counts["backtest_runs"] == read_table(spark, f"{data_root}/sf0.001", "books").count()
    assert counts["trades"] >= counts["backtest_runs"]


def test_published_tables_hold_the_values_of_their_jobs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    paths = {r.table_name: r.path for r in jobs.performance_tables(spark, folder).collect()}
    for name in ("run_summary", "cost_comparison"):
        stored = sorted(map(str, spark.read.parquet(paths[name]).collect()))
        assert stored == sorted(map(str, getattr(jobs, name)(spark, folder).collect()))
    listing = {r.table_name: r.rows_written for r in jobs.run_backtest(spark, folder, scenario_id=1).collect()}
    assert listing["run_summary"] == listing["parameter_sweep"] > 0


def test_cluster_needs_a_shared_work_folder():
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            local_work_dir(master)
