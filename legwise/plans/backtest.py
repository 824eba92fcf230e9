"""Whole runs: build and store the ledger, compute and publish every table.

``run_backtest`` is the entry point a data team schedules: it reads the
inputs, writes the quarantine and the ledger (partitioned by book and
scenario), computes every statistics table from the stored ledger, and
publishes them, skipping empty ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwise.operators.bars import clean_spot_bars, quarantine_option_bars
from legwise.plans.ledger import SessionSpan, build_ledger, session_span
from legwise.plans.performance import Analysis, analyse, performance_tables
from legwise.plans.sweep import parameter_sweep, sweep_matrix
from legwise.session import new_output_dir
from legwise.sources.paths import delete_path
from legwise.sources.tables import MarketTables


@dataclass(frozen=True)
class StoredLedger:
    path: str
    ledger: DataFrame
    quarantine_path: str


def write_ledger(spark: SparkSession, t: MarketTables, out_dir: str, span: SessionSpan | None = None) -> StoredLedger:
    """Quarantine unparsable bars, then write the ledger partitioned by book and scenario."""
    q_path = f"{out_dir}/quarantine"
    quarantine_option_bars(t.option_bars, t.books).write.mode("overwrite").parquet(q_path)
    parts = build_ledger(t, span)
    path = f"{out_dir}/ledger"
    (parts.ledger.repartition("book_id", "scenario_id").sortWithinPartitions("book_id", "scenario_id", "leg_seq")
     .write.mode("overwrite").partitionBy("book_id", "scenario_id").parquet(path))
    # Read back with the ledger's own schema: partition folders would otherwise
    # come back with inferred (narrower) types.
    stored = spark.read.schema(parts.ledger.schema).parquet(path).select(*parts.ledger.columns)
    return StoredLedger(path, stored, q_path)


def export_results(tables: dict[str, DataFrame], out_dir: str, fmt: str = "parquet") -> list[tuple[str, int, str]]:
    """Write each table once to ``<out_dir>/<name>``; returns (name, rows, path) of those with rows.

    An empty table's folder is removed again.
    """
    written = []
    for name, df in tables.items():
        path = f"{out_dir}/{name}"
        df.write.format(fmt).option("header", "true").save(path)
        rows = df.sparkSession.read.schema(df.schema).format(fmt).option("header", "true").load(path).count()
        if rows:
            written.append((name, rows, path))
        else:
            delete_path(df.sparkSession, path)
    return written


def listing(spark: SparkSession, written: list[tuple[str, int, str]]) -> DataFrame:
    return spark.createDataFrame(written, "table_name string, rows_written bigint, path string")


def publishable_tables(spark: SparkSession, t: MarketTables, stored: StoredLedger,
                       span: SessionSpan) -> tuple[Analysis, dict[str, DataFrame]]:
    a = analyse(stored.ledger, t.scenarios, span.scenarios_small)
    spot = clean_spot_bars(t.spot_bars)
    tables = {"ledger": stored.ledger}
    tables.update(performance_tables(a, spot, t.scenarios, span.entry_minutes, stored.ledger,
                                     span.scenarios_small))
    sweep = parameter_sweep(a, t.scenarios)
    tables["parameter_sweep"] = sweep
    tables["sweep_matrix"] = sweep_matrix(sweep, t.scenarios)
    return a, tables


def run_backtest(spark: SparkSession, t: MarketTables, out_dir: str | None = None) -> DataFrame:
    """Ledger, statistics and publication for the scenarios in ``t``.

    Returns the listing of published tables (name, rows, path).
    """
    out_dir = out_dir or new_output_dir(spark, "backtest")
    span = session_span(t.scenarios, t.books)
    stored = write_ledger(spark, t, out_dir, span)
    _, tables = publishable_tables(spark, t, stored, span)
    return listing(spark, export_results(tables, f"{out_dir}/tables"))


def for_scenario(t: MarketTables, scenario_id: int) -> MarketTables:
    """The same inputs restricted to one parameter set."""
    return MarketTables(t.option_bars, t.spot_bars, t.books,
                        t.scenarios.where(F.col("scenario_id") == F.lit(scenario_id)))
