"""Reference SQL of the queries (DuckDB dialect), collected from beside their code."""

from legwise.plans import ledger_sql, performance_sql, studies_sql
from legwise.sources import sources_sql
from legwise.streaming import streaming_sql

ORACLE_SQL: dict[str, str] = {
    "select_strikes": ledger_sql.SELECT_STRIKES_SQL,
    "first_stop_breach": ledger_sql.FIRST_STOP_BREACH_SQL,
    "resolve_exits": ledger_sql.RESOLVE_EXITS_SQL,
    "leg_values": ledger_sql.LEG_VALUES_SQL,
    "cumulative_pnl": ledger_sql.CUMULATIVE_PNL_SQL,
    "available_capital": ledger_sql.AVAILABLE_CAPITAL_SQL,
    "leg_context": ledger_sql.LEG_CONTEXT_SQL,
    "trade_ledger": ledger_sql.TRADE_LEDGER_SQL,
    "ledger_from_clean_store": ledger_sql.TRADE_LEDGER_SQL,
    "legs_per_day": ledger_sql.LEGS_PER_DAY_SQL,
    "sample_trades": ledger_sql.SAMPLE_TRADES_SQL,
    "filter_trades": ledger_sql.FILTER_TRADES_SQL,
    "conform_trades": ledger_sql.CONFORM_TRADES_SQL,
    "restated_trades": ledger_sql.RESTATED_TRADES_SQL,
    "intraday_extremes": ledger_sql.INTRADAY_EXTREMES_SQL,
    "custom_sweep": performance_sql.CUSTOM_SWEEP_SQL,
    "drawdown_periods": performance_sql.DRAWDOWN_PERIODS_SQL,
    "stop_sensitivity": performance_sql.STOP_SENSITIVITY_SQL,
    "walk_forward": performance_sql.WALK_FORWARD_SQL,
    "benchmark_metrics": performance_sql.BENCHMARK_METRICS_SQL,
    "benchmark_nav": performance_sql.BENCHMARK_NAV_SQL,
    "cagr": performance_sql.CAGR_SQL,
    "calmar": performance_sql.CALMAR_SQL,
    "cost_comparison": performance_sql.COST_COMPARISON_SQL,
    "daily_pnl": performance_sql.DAILY_PNL_SQL,
    "daily_returns": performance_sql.DAILY_RETURNS_SQL,
    "daily_risk_summary": performance_sql.DAILY_RISK_SUMMARY_SQL,
    "equity_curve": performance_sql.EQUITY_CURVE_SQL,
    "equity_head_tail": performance_sql.EQUITY_HEAD_TAIL_SQL,
    "exit_reason_mix": performance_sql.EXIT_REASON_MIX_SQL,
    "expectancy": performance_sql.EXPECTANCY_SQL,
    "expiry_split": performance_sql.EXPIRY_SPLIT_SQL,
    "extreme_days": performance_sql.EXTREME_DAYS_SQL,
    "extreme_trades": performance_sql.EXTREME_TRADES_SQL,
    "margin_utilization": performance_sql.MARGIN_UTILIZATION_SQL,
    "max_drawdown": performance_sql.MAX_DRAWDOWN_SQL,
    "max_loss_streak": performance_sql.MAX_LOSS_STREAK_SQL,
    "moneyness_attribution": performance_sql.MONEYNESS_ATTRIBUTION_SQL,
    "monthly_returns_from_first_nav": performance_sql.MONTHLY_RETURNS_FROM_FIRST_NAV_SQL,
    "monthly_returns": performance_sql.MONTHLY_RETURNS_SQL,
    "parameter_sweep": performance_sql.PARAMETER_SWEEP_SQL,
    "pnl_by_side": performance_sql.PNL_BY_SIDE_SQL,
    "pnl_histogram": performance_sql.PNL_HISTOGRAM_SQL,
    "profit_factor": performance_sql.PROFIT_FACTOR_SQL,
    "return_histogram": performance_sql.RETURN_HISTOGRAM_SQL,
    "rolling_sharpe": performance_sql.ROLLING_SHARPE_SQL,
    "rolling_volatility": performance_sql.ROLLING_VOLATILITY_SQL,
    "run_summary": performance_sql.RUN_SUMMARY_SQL,
    "sharpe": performance_sql.SHARPE_SQL,
    "side_contribution": performance_sql.SIDE_CONTRIBUTION_SQL,
    "sortino": performance_sql.SORTINO_SQL,
    "spot_volatility": performance_sql.SPOT_VOLATILITY_SQL,
    "sweep_matrix": performance_sql.SWEEP_MATRIX_SQL,
    "trade_stats": performance_sql.TRADE_STATS_SQL,
    "vol_regime_attribution": performance_sql.VOL_REGIME_ATTRIBUTION_SQL,
    "weekday_attribution": performance_sql.WEEKDAY_ATTRIBUTION_SQL,
    "win_loss": performance_sql.WIN_LOSS_SQL,
    "audit_table_keys": sources_sql.AUDIT_TABLE_KEYS_SQL,
    "bar_profile": sources_sql.BAR_PROFILE_SQL,
    "bar_quarantine": sources_sql.BAR_QUARANTINE_SQL,
    "conform_option_bars": sources_sql.CONFORM_OPTION_BARS_SQL,
    "conform_spot_bars": sources_sql.CONFORM_SPOT_BARS_SQL,
    "ingest_option_bars": sources_sql.INGEST_OPTION_BARS_SQL,
    "ingest_spot_bars": sources_sql.INGEST_SPOT_BARS_SQL,
    "load_bar_tables": sources_sql.LOAD_BAR_TABLES_SQL,
    "load_warehouse": sources_sql.LOAD_WAREHOUSE_SQL,
    "reconcile_pnl": sources_sql.RECONCILE_PNL_SQL,
    "refresh_clean_bars": sources_sql.REFRESH_CLEAN_BARS_SQL,
    "restore_ledger": sources_sql.RESTORE_LEDGER_SQL,
    "table_counts": sources_sql.TABLE_COUNTS_SQL,
    "capacity_curve": studies_sql.CAPACITY_CURVE_SQL,
    "slippage_sensitivity": studies_sql.SLIPPAGE_SENSITIVITY_SQL,
    "data_gaps": studies_sql.DATA_GAPS_SQL,
    "portfolio_results": studies_sql.PORTFOLIO_RESULTS_SQL,
    "stop_review": studies_sql.STOP_REVIEW_SQL,
    "sweep_overfitting": studies_sql.SWEEP_OVERFITTING_SQL,
    "trailing_stop": studies_sql.TRAILING_STOP_SQL,
    "stream_daily_results": streaming_sql.STREAM_DAILY_RESULTS_SQL,
    "stream_ingest_manifest": streaming_sql.STREAM_INGEST_MANIFEST_SQL,
}
