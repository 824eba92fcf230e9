"""Declared schemas of the input tables and of the stored tables.

Inputs are always read with these schemas instead of inferring types, so a
drifting source file fails loudly instead of changing column types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType, TimestampType,
)


def _s(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


OPTION_BARS = _s(
    ("book_id", LongType()), ("trade_date", DateType()), ("ticker", StringType()),
    ("bar_time", StringType()), ("open", DoubleType()), ("high", DoubleType()),
    ("low", DoubleType()), ("close", DoubleType()), ("call_put", StringType()),
    ("volume", LongType()), ("open_interest", LongType()), ("file_id", LongType()),
    ("ingest_seq", LongType()),
)

SPOT_BARS = _s(
    ("book_id", LongType()), ("row_no", LongType()), ("ts", TimestampNTZType()),
    ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()),
    ("close", DoubleType()), ("file_id", LongType()), ("ingest_seq", LongType()),
)

BOOKS = _s(
    ("book_id", LongType()), ("underlying", StringType()), ("ticker_prefix", StringType()),
    ("strike_step", IntegerType()), ("lot_size", IntegerType()), ("expiry_weekday", IntegerType()),
    ("exchange", StringType()), ("listed_from", DateType()),
)

SCENARIOS = _s(
    ("scenario_id", LongType()), ("target_premium", DoubleType()), ("entry_time", StringType()),
    ("exit_time", StringType()), ("sl_multiplier", DoubleType()), ("lots", IntegerType()),
    ("starting_capital", DoubleType()), ("base_nav", DoubleType()), ("realism_enabled", BooleanType()),
    ("slippage_pct", DoubleType()), ("brokerage_per_leg", DoubleType()), ("risk_free_rate", DoubleType()),
    ("note", StringType()),
)

BAR_FILES = _s(
    ("file_id", LongType()), ("kind", StringType()), ("book_id", LongType()),
    ("file_path", StringType()), ("modified_at", TimestampNTZType()), ("cached_at", TimestampNTZType()),
    ("cached_entry_time", StringType()), ("cached_exit_time", StringType()),
)

BAR_DELIVERIES = _s(
    ("delivery_id", LongType()), ("book_id", LongType()), ("trade_date", DateType()),
    ("first_minute", StringType()), ("last_minute", StringType()), ("bars_sent", LongType()),
    ("arrived_at", TimestampNTZType()),
)

SAVED_RUNS = _s(
    ("run_id", LongType()), ("book_id", LongType()), ("scenario_id", LongType()),
    ("run_at", TimestampNTZType()), ("target_premium", DoubleType()), ("entry_time", StringType()),
    ("exit_time", StringType()), ("sl_multiplier", DoubleType()), ("lot_size", IntegerType()),
    ("starting_capital", DoubleType()), ("label", StringType()),
)

SAVED_TRADES = _s(
    ("trade_id", LongType()), ("run_id", LongType()), ("entry_date", DateType()),
    ("entry_time", StringType()), ("exit_date", DateType()), ("exit_time", StringType()),
    ("option_ticker", StringType()), ("strike_price", IntegerType()), ("option_type", StringType()),
    ("entry_price", DoubleType()), ("exit_price", DoubleType()), ("quantity", IntegerType()),
    ("entry_value", DoubleType()), ("exit_value", DoubleType()), ("gross_pnl", DoubleType()),
    ("cumulative_pnl", DoubleType()), ("available_capital", DoubleType()),
    ("underlying_close", DoubleType()), ("exit_reason", StringType()),
    ("is_expiry_day", BooleanType()), ("pct_pnl", DoubleType()),
)

INPUT_SCHEMAS = {
    "option_bars": OPTION_BARS,
    "spot_bars": SPOT_BARS,
    "books": BOOKS,
    "scenarios": SCENARIOS,
    "bar_files": BAR_FILES,
    "bar_deliveries": BAR_DELIVERIES,
    "saved_runs": SAVED_RUNS,
    "saved_trades": SAVED_TRADES,
}

# Stored-table layouts: prices as NUMERIC(12,4), money as NUMERIC(14,2) etc.
# Clean option bars as the clean store holds them (trade_date is its
# partition folder, typed here instead of inferred).
CLEAN_OPTION_BARS = _s(
    ("ticker", StringType()), ("bar_time", StringType()), ("bar_minute", StringType()),
    ("strike", IntegerType()), ("option_type", StringType()), ("call_put", StringType()),
    ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()), ("close", DoubleType()),
    ("ingest_seq", LongType()), ("book_id", LongType()), ("file_id", LongType()), ("trade_date", DateType()),
)

PRICE = DecimalType(12, 4)

STORED_OPTION_BARS = _s(
    ("trade_date", DateType()), ("ticker", StringType()), ("bar_time", StringType()),
    ("open", PRICE), ("high", PRICE), ("low", PRICE), ("close", PRICE),
    ("call_put", StringType()), ("strike", IntegerType()), ("option_type", StringType()),
    ("bar_minute", StringType()), ("book_id", LongType()),
)

STORED_SPOT_BARS = _s(
    ("book_id", LongType()), ("trade_date", DateType()), ("bar_minute", StringType()),
    ("ts", TimestampNTZType()), ("open", PRICE), ("high", PRICE), ("low", PRICE), ("close", PRICE),
)

STORED_RUNS = _s(
    ("run_id", LongType()), ("book_id", LongType()), ("scenario_id", LongType()),
    ("run_at", TimestampType()), ("target_premium", DoubleType()), ("entry_time", StringType()),
    ("exit_time", StringType()), ("sl_multiplier", DoubleType()), ("lot_size", IntegerType()),
    ("starting_capital", DoubleType()), ("trading_days", LongType()), ("total_trades", LongType()),
    ("cagr_pct", DoubleType()), ("max_dd_pct", DoubleType()), ("final_nav", DoubleType()),
    ("sharpe", DoubleType()),
)

STORED_TRADES = _s(
    ("run_id", LongType()), ("book_id", LongType()), ("scenario_id", LongType()),
    ("entry_date", DateType()), ("entry_time", StringType()), ("exit_date", DateType()),
    ("exit_time", StringType()), ("option_ticker", StringType()), ("strike_price", IntegerType()),
    ("option_type", StringType()), ("entry_price", DoubleType()), ("exit_price", DoubleType()),
    ("quantity", IntegerType()), ("entry_value", DoubleType()), ("exit_value", DoubleType()),
    ("gross_pnl", DoubleType()), ("cumulative_pnl", DoubleType()), ("available_capital", DoubleType()),
    ("underlying_close", DoubleType()), ("exit_reason", StringType()), ("is_expiry_day", BooleanType()),
    ("pct_pnl", DoubleType()),
)
