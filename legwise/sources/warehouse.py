"""Stored tables: option and spot bars, backtest run headers and their trades.

Tables are Parquet folders under one warehouse root. Every load goes into
its own ``load_id=<id>`` partition, so rows written by a load can be counted
from file metadata, an append never rewrites earlier loads, and a truncate is
an overwrite of the whole table. Saved runs are written trades first and
header last, both under the save's load id. Readers join them on it, so a run
is visible only once its header (the commit marker) exists, and trades that a
failed save left behind never count.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legwise.functions.calendar import is_wednesday
from legwise.functions.numeric import r2, r4
from legwise.schemas import STORED_OPTION_BARS, STORED_RUNS, STORED_SPOT_BARS, STORED_TRADES
from legwise.sources.paths import path_exists

OPTIONS_TABLE = "options_bars"
SPOT_TABLE = "spot_bars"
RUNS_TABLE = "backtest_runs"
TRADES_TABLE = "trades"

OPTION_BAR_KEY = ["book_id", "trade_date", "ticker", "bar_time"]
PRICES = ["open", "high", "low", "close"]
SPOT_BAR_KEY = ["book_id", "trade_date", "bar_minute"]

# So many keys are compared in one task of an audit.
KEYS_PER_TASK = 500_000


class DuplicateKeyError(ValueError):
    """A load would store a key that the table already holds."""


def _price(c: str) -> F.Column:
    """Half-even to 4 places, stored as NUMERIC(12,4); a price that does not fit is an error."""
    stored = r4(c).try_cast("decimal(12,4)")
    return F.when(F.col(c).isNotNull() & stored.isNull(), F.raise_error(F.format_string("%s does not fit: %s", F.lit(c), c))
                  .cast("decimal(12,4)")).otherwise(stored)


def conform_option_bars(clean: DataFrame) -> DataFrame:
    """Clean bars in the stored layout; call_put falls back to the ticker's option type."""
    return clean.select(
        "trade_date", "ticker", "bar_time", *[_price(c).alias(c) for c in PRICES],
        F.coalesce(F.col("call_put"), F.col("option_type")).alias("call_put"), "strike", "option_type",
        "bar_minute", "book_id")


def conform_spot_bars(clean_spot: DataFrame) -> DataFrame:
    return clean_spot.select(
        "book_id", "trade_date", "bar_minute", "ts", *[_price(c).alias(c) for c in PRICES[:3]],
        _price("underlying_close").alias("close"))


def conform_trades(ledger: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Ledger legs in the stored trade layout, stamped with the caller's run_id.

    ``run_ids`` has (book_id, scenario_id, run_id). All values and NULLs are
    kept; a missing exit reason stays NULL.
    """
    return ledger.join(run_ids, ["book_id", "scenario_id"]).select(
        F.col("run_id").cast("bigint"), "book_id", "scenario_id", F.col("trade_date").alias("entry_date"),
        "entry_time", "exit_date", "exit_time", F.col("ticker").alias("option_ticker"),
        F.col("strike").alias("strike_price"), "option_type", "entry_price", "exit_price", "quantity",
        "entry_value", "exit_value", "gross_pnl", "cumulative_pnl", "available_capital", "underlying_close",
        "exit_reason", "is_expiry_day", "pct_pnl")


@dataclass(frozen=True)
class Warehouse:
    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"


_SCHEMAS = {OPTIONS_TABLE: STORED_OPTION_BARS, SPOT_TABLE: STORED_SPOT_BARS,
            RUNS_TABLE: STORED_RUNS, TRADES_TABLE: STORED_TRADES}


def create_tables(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Create the four stored tables where absent; returns the names created."""
    created = []
    for name, schema in _SCHEMAS.items():
        if not path_exists(spark, wh.path(name)):
            spark.createDataFrame([], schema).write.parquet(wh.path(name))
            created.append(name)
    return created


def read_stored(spark: SparkSession, wh: Warehouse, table: str) -> DataFrame:
    schema = _SCHEMAS[table]
    if not path_exists(spark, wh.path(table)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(wh.path(table))


def _load(spark: SparkSession, wh: Warehouse, table: str, rows: DataFrame, key: Sequence[str],
          truncate: bool) -> int:
    target = wh.path(table)
    if not truncate and path_exists(spark, target):
        clash = rows.select(*key).join(read_stored(spark, wh, table).select(*key), list(key), "left_semi")
        if clash.limit(1).count() > 0:
            raise DuplicateKeyError(f"{table}: the load repeats keys that are already stored")
    return _append(spark, wh, table, rows, uuid.uuid4().hex, truncate).count()


def _append(spark: SparkSession, wh: Warehouse, table: str, rows: DataFrame, load_id: str,
            truncate: bool = False) -> DataFrame:
    """Write ``rows`` as one load and return them as stored (none if there were none)."""
    (rows.withColumn("load_id", F.lit(load_id)).write.mode("overwrite" if truncate else "append")
     .partitionBy("load_id").parquet(wh.path(table)))
    return _with_load_id(spark, wh, table).where(F.col("load_id") == load_id).drop("load_id")


def _with_load_id(spark: SparkSession, wh: Warehouse, table: str) -> DataFrame:
    schema = T.StructType([*_SCHEMAS[table].fields, T.StructField("load_id", T.StringType())])
    if not path_exists(spark, wh.path(table)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(wh.path(table))


def load_bar_tables(spark: SparkSession, wh: Warehouse, options: DataFrame | None, spot: DataFrame | None,
                    truncate: bool = False) -> DataFrame:
    """Append or truncate-and-load conformed bars; one row per table with rows written.

    Without ``truncate`` a key already stored is a :class:`DuplicateKeyError`.
    """
    out = []
    if options is not None:
        out.append((OPTIONS_TABLE, _load(spark, wh, OPTIONS_TABLE, options, OPTION_BAR_KEY, truncate)))
    if spot is not None:
        out.append((SPOT_TABLE, _load(spark, wh, SPOT_TABLE, spot, SPOT_BAR_KEY, truncate)))
    return spark.createDataFrame(out, "table_name string, rows_written bigint")


def run_headers(ledger: DataFrame, a, scenarios: DataFrame, books: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Run header rows: parameters, day and leg counts, CAGR %, max drawdown %, final NAV, Sharpe."""
    from legwise.operators import risk
    from legwise.plans.performance import sharpe

    c = risk.cagr_expr(F.col("final_nav"), F.col("base_nav"), F.col("first_date"), F.col("last_date"))
    legs = ledger.groupBy("book_id", "scenario_id").agg(F.count("*").alias("total_trades"))
    return (a.extent.join(legs, ["book_id", "scenario_id"]).join(sharpe(a), ["book_id", "scenario_id"])
            .join(run_ids, ["book_id", "scenario_id"])
            .join(scenarios.select("scenario_id", "target_premium", "entry_time", "exit_time", "sl_multiplier",
                                   "starting_capital"), "scenario_id")
            .join(books.select("book_id", "lot_size"), "book_id")
            .select(F.col("run_id").cast("bigint"), "book_id", "scenario_id", F.current_timestamp().alias("run_at"),
                    "target_premium", "entry_time", "exit_time", "sl_multiplier", "lot_size", "starting_capital",
                    "trading_days", "total_trades", r4(c * F.lit(100.0)).alias("cagr_pct"),
                    r4("max_dd").alias("max_dd_pct"), r4("final_nav").alias("final_nav"), "sharpe"))


def save_run(spark: SparkSession, wh: Warehouse, ledger: DataFrame, a, scenarios: DataFrame,
             books: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Store trades, then headers (the commit marker). A stored run_id fails the save.

    Returns the header rows as stored.
    """
    create_tables(spark, wh)
    stored = read_stored(spark, wh, RUNS_TABLE).select("run_id")
    if run_ids.select("run_id").join(stored, "run_id", "left_semi").limit(1).count() > 0:
        raise DuplicateKeyError(f"{RUNS_TABLE}: run_id already stored")
    load_id = uuid.uuid4().hex
    _append(spark, wh, TRADES_TABLE, conform_trades(ledger, run_ids), load_id)
    return _append(spark, wh, RUNS_TABLE, run_headers(ledger, a, scenarios, books, run_ids), load_id)


def committed_trades(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Stored trades of the saves that have stored their headers."""
    runs = _with_load_id(spark, wh, RUNS_TABLE).select("run_id", "load_id")
    return _with_load_id(spark, wh, TRADES_TABLE).join(runs, ["run_id", "load_id"], "left_semi").drop("load_id")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per named table, one aggregate per table combined by union."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def _repeated_keys(keys: DataFrame) -> DataFrame:
    """``n`` for each key (row of ``keys``) that occurs more than once.

    Nearly every key is one of its own, so what a task holds grows with its rows:
    the number of tasks follows the number of rows.
    """
    tasks = max(keys.sparkSession.sparkContext.defaultParallelism, keys.count() // KEYS_PER_TASK + 1)
    return (keys.repartition(tasks, *keys.columns).groupBy(*keys.columns).agg(F.count("*").alias("n"))
            .where(F.col("n") > 1))


def audit_table_keys(option_bars: DataFrame, spot_bars: DataFrame, saved_runs: DataFrame,
                     saved_trades: DataFrame) -> DataFrame:
    """Key violations: null or duplicate bar keys, orphan trades, repeated trades.

    One row per (table, problem) with at least one case. For duplicates,
    every row of a key seen twice or more counts.
    """
    null_key = option_bars.where(F.col("trade_date").isNull() | F.col("ticker").isNull() | F.col("bar_time").isNull())
    dup_opt = _repeated_keys(option_bars.select(*OPTION_BAR_KEY))
    spot_key = spot_bars.select("book_id", F.to_date("ts").alias("d"), F.date_format("ts", "HH:mm").alias("m"))
    dup_spot = _repeated_keys(spot_key)
    orphan = saved_trades.join(saved_runs.select("run_id"), "run_id", "left_anti")
    dup_trade = _repeated_keys(saved_trades.drop("trade_id"))

    def rows(df: DataFrame, table: str, problem: str, weighted: bool) -> DataFrame:
        v = F.sum("n") if weighted else F.count("*")
        return df.agg(F.coalesce(v, F.lit(0)).cast("bigint").alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(problem).alias("problem"), "violations")

    parts = [rows(null_key, "option_bars", "null_key", False), rows(dup_opt, "option_bars", "duplicate_key", True),
             rows(dup_spot, "spot_bars", "duplicate_key", True), rows(orphan, "saved_trades", "orphan_trade", False),
             rows(dup_trade, "saved_trades", "duplicate_trade", True)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violations") > 0)


RESTORED_COLUMNS = ["trade_id", "run_id", "entry_date", "option_type", "option_ticker", "entry_price",
                    "exit_price", "gross_pnl", "exit_reason", "is_expiry_day", "pct_pnl"]


def restore_ledger(saved_runs: DataFrame, saved_trades: DataFrame) -> DataFrame:
    """Restored legs in their published columns (see :func:`restore_trades`)."""
    return restore_trades(saved_runs, saved_trades).select(*RESTORED_COLUMNS)


def restore_trades(saved_runs: DataFrame, saved_trades: DataFrame) -> DataFrame:
    """Saved trades of stored runs as ledger legs with filled-in columns.

    Orphan trades are skipped; a trade loaded twice (equal in every column but
    trade_id) is kept once under its smallest trade_id. A missing or 'nan'
    reason becomes 'Scheduled Exit' when the exit price exists, else NULL.
    """
    t = saved_trades.join(saved_runs.select("run_id"), "run_id", "left_semi")
    cols = [c for c in saved_trades.columns if c != "trade_id"]
    t = t.groupBy(*cols).agg(F.min("trade_id").alias("trade_id"))
    missing = F.col("exit_reason").isNull() | (F.col("exit_reason") == "nan")
    reason = (F.when(missing & F.col("exit_price").isNull(), F.lit(None).cast("string"))
              .when(missing, F.lit("Scheduled Exit")).otherwise(F.col("exit_reason")))
    pct = F.coalesce(F.col("pct_pnl"), F.when(F.col("entry_value") != 0,
                                               r2(F.col("gross_pnl") / F.col("entry_value") * F.lit(100.0))))
    return t.select("trade_id", "run_id", "entry_date", "option_type", "option_ticker", "entry_price",
                    "exit_price", "gross_pnl", reason.alias("exit_reason"),
                    F.coalesce(F.col("is_expiry_day"), is_wednesday("entry_date")).alias("is_expiry_day"),
                    pct.alias("pct_pnl"), "quantity", "entry_value", "exit_value", "entry_time", "exit_time",
                    "strike_price", "cumulative_pnl", "available_capital", "underlying_close")
