"""Ready-to-run jobs: each reads the input tables of a folder and returns one table.

Every function takes ``(spark, data_dir)``; ``data_dir`` holds
``option_bars``, ``spot_bars``, ``books``, ``scenarios``, ``bar_files``,
``saved_runs`` and ``saved_trades`` as Parquet. All books and all scenarios
of the folder are processed in one plan. Jobs that store data (ingest,
loads, saved runs, exports) write into a fresh folder under the session's
checkpoint folder and return what they stored or a report of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from legwise.operators import (
    attribution, confidence, equity, excursion, explore, gaps, restatement, risk, stops, volatility,
)
from legwise.operators.bars import (
    DEFAULT_ENTRY_TIME, DEFAULT_EXIT_TIME, clean_option_bars, clean_spot_bars, quarantine_option_bars,
)
from legwise.operators.benchmark import benchmark_nav as _benchmark_nav
from legwise.operators.similar_days import similar_days as _similar_days
from legwise.operators.valuation import RUN_KEY
from legwise.plans import backtest, overfitting, performance, portfolio, restored, sweep, trading_costs
from legwise.plans.ledger import LedgerParts, SessionSpan, build_ledger, check_store_covers, session_span
from legwise.plans.walk_forward import walk_forward as _walk_forward
from legwise.session import cut_lineage, new_output_dir
from legwise.sources import clean_store, warehouse
from legwise.sources.tables import MarketTables, read_market, read_table
from legwise.streaming import accounts, daily_results, ingest

LEG_KEY = ["book_id", "scenario_id", "trade_date", "option_type"]


def _parts(spark: SparkSession, data_dir: str) -> tuple[MarketTables, LedgerParts]:
    t = read_market(spark, data_dir)
    return t, build_ledger(t)


def _analysis(spark: SparkSession, data_dir: str) -> tuple[MarketTables, performance.Analysis, SessionSpan]:
    """Ledger statistics inputs. The ledger (at most two rows per book, scenario and
    day) is checkpointed once, since every statistics branch reads it."""
    t, p = _parts(spark, data_dir)
    return t, performance.analyse(cut_lineage(p.ledger), t.scenarios, p.span.scenarios_small), p.span


def default_run_ids(runs: DataFrame) -> DataFrame:
    """Caller-side run ids used by the ready-made jobs: book_id in the upper, scenario_id in the lower 32 bits."""
    return runs.select(*RUN_KEY).distinct().withColumn(
        "run_id", F.shiftleft(F.col("book_id"), 32) + F.col("scenario_id"))


# --- ingestion and stored tables -------------------------------------------------------------


def ingest_option_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean option bars stored by date (quarantine and manifest written beside them)."""
    store = clean_store.CleanStore(new_output_dir(spark, "clean-store"))
    return clean_store.ingest_option_bars(spark, read_table(spark, data_dir, "option_bars"),
                                          read_table(spark, data_dir, "books"), store,
                                          read_table(spark, data_dir, "bar_files"))


def bar_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw option bars that ingestion rejects, with the reason."""
    return quarantine_option_bars(read_table(spark, data_dir, "option_bars"), read_table(spark, data_dir, "books"))


def ingest_spot_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    store = clean_store.CleanStore(new_output_dir(spark, "clean-store"))
    return clean_store.ingest_spot_bars(spark, read_table(spark, data_dir, "spot_bars"), store)


def refresh_clean_bars(spark: SparkSession, data_dir: str, entry_time: str = DEFAULT_ENTRY_TIME,
                       exit_time: str = DEFAULT_EXIT_TIME, force: bool = False) -> DataFrame:
    """Store the files whose cache state is current, then build the stale ones into that store."""
    store = clean_store.CleanStore(new_output_dir(spark, "clean-store"))
    raw = read_table(spark, data_dir, "option_bars")
    books = read_table(spark, data_dir, "books")
    files = read_table(spark, data_dir, "bar_files")
    plan = clean_store.refresh_plan(files, entry_time, exit_time, force)
    current = raw.join(plan.where(F.col("action") == clean_store.REUSE), "file_id", "left_semi")
    clean_store.ingest_option_bars(spark, current, books, store, files, session=(entry_time, exit_time))
    return clean_store.refresh_clean_bars(spark, raw, books, files, store, entry_time, exit_time, force)


def _finish(query: StreamingQuery) -> None:
    """Wait for a stream that ends by itself; its error, if any, is raised here."""
    query.awaitTermination()


def _deliveries(data_dir: str) -> str:
    """The option bars as a stream reads them: a pattern, since the table may be one file or a folder of them."""
    return f"{data_dir.rstrip('/')}/option_bars.parquet*"


def stream_ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the option bars as a stream and account for every delivered row, per source file."""
    root = new_output_dir(spark, "stream-ingest")
    store = clean_store.CleanStore(f"{root}/store")
    _finish(ingest.start_option_bar_ingest(spark, _deliveries(data_dir), read_table(spark, data_dir, "books"), store,
                                           f"{root}/progress", available_now=True))
    return accounts.ingest_manifest(spark, store)


def stream_daily_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily results of every run, kept by a stream that rebuilds only days with new option bars."""
    root = new_output_dir(spark, "stream-results")
    store = daily_results.ResultStore(f"{root}/store")
    scenarios = read_table(spark, data_dir, "scenarios")
    _finish(daily_results.start_daily_results(spark, _deliveries(data_dir), read_table(spark, data_dir, "books"),
                                              scenarios, store, f"{root}/progress", available_now=True))
    return daily_results.daily_results(spark, store, scenarios)


def conform_option_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.conform_option_bars(
        clean_option_bars(read_table(spark, data_dir, "option_bars"), read_table(spark, data_dir, "books")))


def conform_spot_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.conform_spot_bars(clean_spot_bars(read_table(spark, data_dir, "spot_bars")))


def load_bar_tables(spark: SparkSession, data_dir: str, which: str = "both", truncate: bool = False,
                    root: str | None = None) -> DataFrame:
    """Load conformed bars (``which``: options, spot or both) into the warehouse at ``root``, or a fresh one."""
    if which not in ("options", "spot", "both"):
        raise ValueError(f"unknown tables: {which}")
    wh = warehouse.Warehouse(root or new_output_dir(spark, "warehouse"))
    return warehouse.load_bar_tables(spark, wh, conform_option_bars(spark, data_dir) if which != "spot" else None,
                                     conform_spot_bars(spark, data_dir) if which != "options" else None, truncate)


def load_warehouse(spark: SparkSession, data_dir: str, include_trades: bool = False,
                   truncate: bool = False) -> DataFrame:
    """Create the stored tables, load bars, optionally save the default run, report counts."""
    wh = warehouse.Warehouse(new_output_dir(spark, "warehouse"))
    warehouse.create_tables(spark, wh)
    warehouse.load_bar_tables(spark, wh, conform_option_bars(spark, data_dir), conform_spot_bars(spark, data_dir),
                              truncate=truncate)
    if include_trades:
        t = read_market(spark, data_dir)
        t1 = backtest.for_scenario(t, 1)
        _save_all_runs(spark, wh, t1)
    stored = {name: warehouse.read_stored(spark, wh, name) for name in (
        warehouse.OPTIONS_TABLE, warehouse.SPOT_TABLE, warehouse.RUNS_TABLE)}
    return warehouse.table_counts(stored | {warehouse.TRADES_TABLE: warehouse.committed_trades(spark, wh)})


def audit_table_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.audit_table_keys(*(read_table(spark, data_dir, n) for n in (
        "option_bars", "spot_bars", "saved_runs", "saved_trades")))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.table_counts({n: read_table(spark, data_dir, n) for n in (
        "option_bars", "spot_bars", "saved_runs", "saved_trades")})


def bar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_option_bars(read_table(spark, data_dir, "option_bars"), read_table(spark, data_dir, "books"))
    return explore.bar_profile(clean, clean_spot_bars(read_table(spark, data_dir, "spot_bars")))


def reconcile_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.reconcile_pnl(read_table(spark, data_dir, "saved_trades"))


def restore_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.restore_ledger(read_table(spark, data_dir, "saved_runs"),
                                    read_table(spark, data_dir, "saved_trades"))


def restored_run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of stored runs, recomputed from their restored trades."""
    return restored.restored_run_statistics(*(read_table(spark, data_dir, n) for n in (
        "saved_runs", "saved_trades", "scenarios")))


def implied_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied volatility of every clean option bar."""
    books = read_table(spark, data_dir, "books")
    return volatility.implied_volatility(clean_option_bars(read_table(spark, data_dir, "option_bars"), books),
                                         clean_spot_bars(read_table(spark, data_dir, "spot_bars")), books)


def volatility_smile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book's volatility smile minute by minute."""
    t = read_market(spark, data_dir)
    return volatility.volatility_smile(volatility.with_volatility(
        clean_option_bars(t.option_bars, t.books), clean_spot_bars(t.spot_bars), t.books))


# --- the ledger and its steps -----------------------------------------------------------------


def select_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    _, p = _parts(spark, data_dir)
    return p.legs.select(*LEG_KEY, "ticker", "strike", "entry_time", "entry_price")


def first_stop_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    _, p = _parts(spark, data_dir)
    return (p.exits.where(F.col("stop_time").isNotNull())
            .select(*LEG_KEY, "stop_time", "stop_price"))


def resolve_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    _, p = _parts(spark, data_dir)
    return p.exits.select(*LEG_KEY, "ticker", "exit_time", "exit_price", "exit_reason")


def leg_values(spark: SparkSession, data_dir: str) -> DataFrame:
    _, p = _parts(spark, data_dir)
    return p.values.select(*LEG_KEY, "quantity", "entry_value", "exit_value", "gross_pnl", "slippage_cost",
                           "brokerage", "net_pnl", "pct_pnl")


def cumulative_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    _, p = _parts(spark, data_dir)
    return p.values.select("book_id", "scenario_id", "trade_date", "option_type", "leg_seq", "cumulative_pnl")


def available_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    _, p = _parts(spark, data_dir)
    return p.values.groupBy(*RUN_KEY, "trade_date").agg(F.first("available_capital").alias("available_capital"))


def leg_context(spark: SparkSession, data_dir: str) -> DataFrame:
    _, p = _parts(spark, data_dir)
    return p.full.select(*LEG_KEY, "underlying_close", "moneyness", "margin_exceeded", "is_expiry_day")


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full ledger, written partitioned by book and scenario (quarantine beside it)."""
    t = read_market(spark, data_dir)
    return backtest.write_ledger(spark, t, new_output_dir(spark, "ledger")).ledger


def ledger_from_clean_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade ledger built from a clean store instead of raw bars.

    The store is ingested once with the scenarios' session; the ledger then
    reads de-duplicated bars, so no bar is shuffled. Later backtests and
    sweeps over the same store repeat only the second step.
    """
    t = read_market(spark, data_dir)
    span = session_span(t.scenarios, t.books)
    store = clean_store.CleanStore(new_output_dir(spark, "clean-store"))
    clean_store.ingest_option_bars(spark, t.option_bars, t.books, store, read_table(spark, data_dir, "bar_files"),
                                   session=(span.first_entry, span.last_exit))
    check_store_covers(clean_store.read_manifest(spark, store), span)
    return build_ledger(t, span, clean_bars=clean_store.read_clean_option_bars(spark, store)).ledger


def conform_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    _, p = _parts(spark, data_dir)
    return warehouse.conform_trades(p.ledger, default_run_ids(p.ledger))


def _save_all_runs(spark: SparkSession, wh: warehouse.Warehouse, t: MarketTables) -> DataFrame:
    p = build_ledger(t)
    ledger = cut_lineage(p.ledger)
    a = performance.analyse(ledger, t.scenarios, p.span.scenarios_small)
    return warehouse.save_run(spark, wh, ledger, a, t.scenarios, t.books, default_run_ids(ledger))


def save_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every run (book x scenario with legs) into a fresh warehouse; return the headers."""
    return _save_all_runs(spark, warehouse.Warehouse(new_output_dir(spark, "warehouse")), read_market(spark, data_dir))


def legs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    _, p = _parts(spark, data_dir)
    return explore.legs_per_day(p.ledger)


def sample_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    _, p = _parts(spark, data_dir)
    return explore.sample_trades(p.ledger, n=10)


def filter_trades(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """Ledger legs, all or those that ``selection`` names (see :func:`legwise.operators.explore.filter_trades`)."""
    _, p = _parts(spark, data_dir)
    return explore.filter_trades(p.ledger, **selection)


def restated_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs that changed because the vendor re-sent corrected option bars."""
    t, last = _parts(spark, data_dir)
    return restatement.restated_trades(build_ledger(t, last.span, first_copies=True).values, last.values)


def intraday_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's open position moved for and against the seller."""
    _, p = _parts(spark, data_dir)
    return excursion.intraday_extremes(p.values, p.paths)


def trailing_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leg with a stop that follows the premium down, next to the fixed stop."""
    t, p = _parts(spark, data_dir)
    return stops.trailing_stop(cut_lineage(p.exits), p.paths, t.books, p.span.books_small)


def stop_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """What holding on would have earned for each stopped leg, and how far the index had moved."""
    t, p = _parts(spark, data_dir)
    return stops.stop_review(cut_lineage(p.exits), clean_spot_bars(t.spot_bars), t.books, p.span.books_small)


def data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes without a bar of a held contract, told apart by whether all bars arrived."""
    t, p = _parts(spark, data_dir)
    accepted = clean_option_bars(t.option_bars, t.books, session=None, books_small=p.span.books_small)
    return gaps.data_gaps(p.exits, p.paths, accepted, read_table(spark, data_dir, "bar_deliveries"))


# --- daily series and run figures ---------------------------------------------------------------


def daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.daily_pnl(_analysis(spark, data_dir)[1])


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.equity_curve(_analysis(spark, data_dir)[1])


def drawdown_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every drawdown of every run: peak, trough and recovery dates and depth."""
    return equity.drawdown_periods(_analysis(spark, data_dir)[1].series)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.daily_returns(_analysis(spark, data_dir)[1])


def cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.cagr(_analysis(spark, data_dir)[1])


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.max_drawdown(_analysis(spark, data_dir)[1])


def sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.sharpe(_analysis(spark, data_dir)[1])


def sortino(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.sortino(_analysis(spark, data_dir)[1])


def calmar(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.calmar(_analysis(spark, data_dir)[1])


def profit_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.profit_factor(_analysis(spark, data_dir)[1])


def expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.expectancy(_analysis(spark, data_dir)[1])


def max_loss_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.max_loss_streak(_analysis(spark, data_dir)[1])


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity.monthly_returns(_analysis(spark, data_dir)[1].series, anchor="base", carry_forward=False, places=4)


def monthly_returns_from_first_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity.monthly_returns(_analysis(spark, data_dir)[1].series, anchor="first_nav", carry_forward=True,
                                  places=2)


def rolling_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity.rolling_sharpe(_analysis(spark, data_dir)[1].returns)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity.rolling_volatility(_analysis(spark, data_dir)[1].returns)


def daily_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _analysis(spark, data_dir)[1]
    return risk.daily_risk_summary(a.daily, a.returns, a.legs)


def trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.trade_stats(_analysis(spark, data_dir)[1].legs)


def margin_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.margin_utilization(_analysis(spark, data_dir)[1].legs)


def pnl_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.pnl_histogram(_analysis(spark, data_dir)[1].legs)


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.return_histogram(_analysis(spark, data_dir)[1].returns)


def extreme_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.extreme_trades(_analysis(spark, data_dir)[1].legs, k=5)


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.extreme_days(_analysis(spark, data_dir)[1].daily, k=5)


def equity_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.equity_head_tail(performance.equity_curve(_analysis(spark, data_dir)[1]), n=10)


def run_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total P&L and worst drawdown of each run with the limits that luck alone explains."""
    a = _analysis(spark, data_dir)[1]
    return confidence.run_confidence(a.series, a.extent)


def portfolio_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scenario on all books from one account: daily results and the most money tied up."""
    _, p = _parts(spark, data_dir)
    return portfolio.portfolio_results(cut_lineage(p.values), p.paths)


# --- attribution and benchmark ----------------------------------------------------------------------


def win_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.win_loss(_analysis(spark, data_dir)[1].legs)


def expiry_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.expiry_split(_analysis(spark, data_dir)[1].legs)


def cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    t, a, span = _analysis(spark, data_dir)
    return attribution.cost_comparison(a.legs, t.scenarios, span.scenarios_small)


def weekday_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.weekday_attribution(_analysis(spark, data_dir)[1].legs)


def side_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.side_contribution(_analysis(spark, data_dir)[1].legs)


def pnl_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.pnl_by_side(_analysis(spark, data_dir)[1].legs)


def exit_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.exit_reason_mix(_analysis(spark, data_dir)[1].legs)


def moneyness_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.moneyness_attribution(_analysis(spark, data_dir)[1].legs)


def spot_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.spot_volatility(_analysis(spark, data_dir)[1].legs)


def vol_regime_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    legs = _analysis(spark, data_dir)[1].legs
    return attribution.vol_regime_attribution(legs, attribution.spot_volatility(legs))


def similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trading day of a book the 5 days of any book whose index moved most alike."""
    return _similar_days(clean_spot_bars(read_table(spark, data_dir, "spot_bars")))


def benchmark_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    scenarios = read_table(spark, data_dir, "scenarios")
    span = session_span(scenarios)
    return _benchmark_nav(clean_spot_bars(read_table(spark, data_dir, "spot_bars")), scenarios,
                          span.entry_minutes, span.scenarios_small)


def benchmark_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t, a, span = _analysis(spark, data_dir)
    return performance.benchmark(a, clean_spot_bars(t.spot_bars), t.scenarios, span.entry_minutes,
                                 span.scenarios_small)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t, a, span = _analysis(spark, data_dir)
    bench = performance.benchmark(a, clean_spot_bars(t.spot_bars), t.scenarios, span.entry_minutes,
                                  span.scenarios_small)
    return performance.run_summary(a, bench)


# --- sweeps and whole runs -----------------------------------------------------------------------


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every book under every scenario; the sweep table is written and read back."""
    t, a, _ = _analysis(spark, data_dir)
    path = new_output_dir(spark, "sweep")
    sweep.parameter_sweep(a, t.scenarios).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sweep_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    t, a, _ = _analysis(spark, data_dir)
    return sweep.sweep_matrix(sweep.parameter_sweep(a, t.scenarios), t.scenarios)


def _grid(spark: SparkSession, data_dir: str, premiums: Sequence[float] = (),
          multipliers: Sequence[float] = ()) -> MarketTables:
    """The market under a sweep grid; results do not depend on spot, which is left out."""
    t = read_market(spark, data_dir)
    return MarketTables(t.option_bars, t.spot_bars.limit(0), t.books, sweep.sweep_grid(spark, premiums, multipliers))


def custom_sweep(spark: SparkSession, data_dir: str, premiums: Sequence[float] = (),
                 multipliers: Sequence[float] = ()) -> DataFrame:
    """Every book under each pair of the given target premiums and stop multipliers (by default the usual grid)."""
    t = _grid(spark, data_dir, premiums, multipliers)
    a = performance.analyse(cut_lineage(build_ledger(t).ledger), t.scenarios)
    return sweep.parameter_sweep(a, t.scenarios).drop("scenario_id")


def stop_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book, the share of legs that stop out at each stop multiplier of the usual grid."""
    return sweep.stop_sensitivity(build_ledger(_grid(spark, data_dir)).exits)


def slippage_sensitivity(spark: SparkSession, data_dir: str, rates: Sequence[float] = ()) -> DataFrame:
    """The result of every run at each slippage rate (by default from none to 2%)."""
    t, p = _parts(spark, data_dir)
    return trading_costs.slippage_sensitivity(cut_lineage(p.exits), t.books, rates, p.span.books_small)


def capacity_curve(spark: SparkSession, data_dir: str, lots: Sequence[int] = ()) -> DataFrame:
    """How many lots each run could trade before its orders outgrow the market."""
    t, p = _parts(spark, data_dir)
    return trading_costs.capacity_curve(p.exits, t.option_bars, t.books, lots, p.span.books_small)


def walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's parameter set chosen from earlier results, and what it earned."""
    t, a, _ = _analysis(spark, data_dir)
    return _walk_forward(a.daily, t.scenarios)


def sweep_overfitting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book, how often the best parameter set of some days disappoints on the other days."""
    t, a, _ = _analysis(spark, data_dir)
    return overfitting.sweep_overfitting(a.daily, t.scenarios)


def _statistics(spark: SparkSession, data_dir: str) -> tuple[performance.Analysis, dict[str, DataFrame]]:
    t, a, span = _analysis(spark, data_dir)
    return a, performance.performance_tables(a, clean_spot_bars(t.spot_bars), t.scenarios, span.entry_minutes, a.legs,
                                             span.scenarios_small)


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures of every statistics and attribution table of each run in one long table."""
    a, tables = _statistics(spark, data_dir)
    return performance.performance_report(tables, a.extent)


def performance_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every statistics and attribution table; returns the listing (name, rows, path)."""
    _, tables = _statistics(spark, data_dir)
    return backtest.listing(spark, backtest.export_results(tables, new_output_dir(spark, "performance")))


def run_backtest(spark: SparkSession, data_dir: str, scenario_id: int = 1) -> DataFrame:
    """One parameter set end to end: ledger, statistics, published tables; returns the listing."""
    t = backtest.for_scenario(read_market(spark, data_dir), scenario_id)
    return backtest.run_backtest(spark, t)


def export_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every table of every run (empty ones skipped); returns the listing."""
    return backtest.run_backtest(spark, read_market(spark, data_dir))
