"""Reference SQL (DuckDB) for ingestion, stored-table and saved-run queries."""

from legwise.functions.sqltext import r2, r4
from legwise.plans.ledger_sql import LEDGER_CTES

# Raw option bars that ingestion rejects.
BAR_QUARANTINE_SQL = LEDGER_CTES + """
SELECT ingest_seq, book_id, trade_date, ticker, bar_time, call_put, reason FROM tagged WHERE reason IS NOT NULL"""

_CLEAN = """
SELECT book_id, trade_date, ticker, bar_time, bar_minute, strike, option_type, call_put, open, high, low, close,
       ingest_seq
FROM bars_all WHERE bar_time BETWEEN '09:20:59' AND '15:20:59'"""

# Clean option bars of the default session.
INGEST_OPTION_BARS_SQL = LEDGER_CTES + _CLEAN

# Latest copy of every spot minute.
INGEST_SPOT_BARS_SQL = LEDGER_CTES + """
SELECT book_id, trade_date, bar_minute, ts, open, high, low, underlying_close FROM spot_all"""

# Clean bars in the stored option-bar layout.
CONFORM_OPTION_BARS_SQL = LEDGER_CTES + f""",
clean AS ({_CLEAN})
SELECT trade_date, ticker, bar_time, CAST({r4('open')} AS DECIMAL(12,4)) AS open,
       CAST({r4('high')} AS DECIMAL(12,4)) AS high, CAST({r4('low')} AS DECIMAL(12,4)) AS low,
       CAST({r4('close')} AS DECIMAL(12,4)) AS close, coalesce(call_put, option_type) AS call_put, strike,
       option_type, bar_minute, book_id
FROM clean"""

# Clean spot in the stored spot-bar layout.
CONFORM_SPOT_BARS_SQL = LEDGER_CTES + f"""
SELECT book_id, trade_date, bar_minute, ts, CAST({r4('open')} AS DECIMAL(12,4)) AS open,
       CAST({r4('high')} AS DECIMAL(12,4)) AS high, CAST({r4('low')} AS DECIMAL(12,4)) AS low,
       CAST({r4('underlying_close')} AS DECIMAL(12,4)) AS close
FROM spot_all"""

# Per book: clean bar count, days, first and last bar time, clean spot rows.
BAR_PROFILE_SQL = LEDGER_CTES + f""",
clean AS ({_CLEAN}),
sp AS (SELECT book_id, count(*) AS n FROM spot_all GROUP BY 1)
SELECT c.book_id, count(*) AS bar_count, count(DISTINCT c.trade_date) AS trade_days,
       min(c.bar_time) AS first_bar_time, max(c.bar_time) AS last_bar_time,
       CAST(coalesce(any_value(sp.n), 0) AS BIGINT) AS spot_rows
FROM clean c LEFT JOIN sp ON sp.book_id = c.book_id GROUP BY c.book_id"""

# Key violations in raw bars and saved trades.
AUDIT_TABLE_KEYS_SQL = """
WITH v AS (
  SELECT 'option_bars' AS table_name, 'null_key' AS problem,
         CAST(count(*) AS BIGINT) AS violations
  FROM option_bars WHERE trade_date IS NULL OR ticker IS NULL OR bar_time IS NULL
  UNION ALL
  SELECT 'option_bars', 'duplicate_key', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM option_bars GROUP BY book_id, trade_date, ticker, bar_time HAVING count(*) > 1)
  UNION ALL
  SELECT 'spot_bars', 'duplicate_key', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM spot_bars GROUP BY book_id, CAST(ts AS DATE), strftime(ts, '%H:%M')
        HAVING count(*) > 1)
  UNION ALL
  SELECT 'saved_trades', 'orphan_trade', CAST(count(*) AS BIGINT)
  FROM saved_trades t WHERE NOT EXISTS (SELECT 1 FROM saved_runs r WHERE r.run_id = t.run_id)
  UNION ALL
  SELECT 'saved_trades', 'duplicate_trade', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM saved_trades
        GROUP BY run_id, entry_date, entry_time, exit_date, exit_time, option_ticker, strike_price, option_type,
                 entry_price, exit_price, quantity, entry_value, exit_value, gross_pnl, cumulative_pnl,
                 available_capital, underlying_close, exit_reason, is_expiry_day, pct_pnl
        HAVING count(*) > 1))
SELECT * FROM v WHERE violations > 0"""

# Raw row count of each input table.
TABLE_COUNTS_SQL = """
SELECT 'option_bars' AS table_name, count(*) AS row_count FROM option_bars
UNION ALL SELECT 'spot_bars', count(*) FROM spot_bars
UNION ALL SELECT 'saved_runs', count(*) FROM saved_runs
UNION ALL SELECT 'saved_trades', count(*) FROM saved_trades"""

# Booked gross P&L of saved trades against price x quantity.
RECONCILE_PNL_SQL = f"""
SELECT trade_id, run_id, {r2('(entry_price - exit_price) * quantity')} AS expected_gross, gross_pnl AS booked_gross,
       gross_pnl IS NULL OR abs({r2('(entry_price - exit_price) * quantity')} - gross_pnl) > 0.01::DOUBLE AS mismatch
FROM saved_trades WHERE exit_price IS NOT NULL"""

# Saved trades of stored runs, each trade once, with filled-in columns.
RESTORE_LEDGER_SQL = f"""
WITH t AS (
  SELECT min(trade_id) AS trade_id, run_id, entry_date, entry_time, exit_date, exit_time, option_ticker,
         strike_price, option_type, entry_price, exit_price, quantity, entry_value, exit_value, gross_pnl,
         cumulative_pnl, available_capital, underlying_close, exit_reason, is_expiry_day, pct_pnl
  FROM saved_trades s WHERE EXISTS (SELECT 1 FROM saved_runs r WHERE r.run_id = s.run_id)
  GROUP BY ALL)
SELECT trade_id, run_id, entry_date, option_type, option_ticker, entry_price, exit_price, gross_pnl,
       CASE WHEN (exit_reason IS NULL OR exit_reason = 'nan') AND exit_price IS NULL THEN NULL
            WHEN (exit_reason IS NULL OR exit_reason = 'nan') THEN 'Scheduled Exit' ELSE exit_reason END AS exit_reason,
       coalesce(is_expiry_day, isodow(entry_date) = 3) AS is_expiry_day,
       coalesce(pct_pnl, CASE WHEN entry_value <> 0 THEN {r2('gross_pnl / entry_value * 100')} END) AS pct_pnl
FROM t"""

# Per option source file: rebuild or reuse its clean bars (default session, not forced).
REFRESH_CLEAN_BARS_SQL = """
SELECT file_id, book_id,
       CASE WHEN cached_at IS NULL OR modified_at > cached_at
                 OR coalesce(cached_entry_time = '09:20:59', false) = false
                 OR coalesce(cached_exit_time = '15:20:59', false) = false
            THEN 'rebuild' ELSE 'reuse' END AS action
FROM bar_files WHERE kind = 'options'"""

# Rows written by a first load of both bar tables.
LOAD_BAR_TABLES_SQL = LEDGER_CTES + f""",
clean AS ({_CLEAN})
SELECT 'options_bars' AS table_name, count(*) AS rows_written FROM clean
UNION ALL SELECT 'spot_bars', count(*) FROM spot_all"""

# Table counts after loading bars into empty storage without saving a run.
LOAD_WAREHOUSE_SQL = LEDGER_CTES + f""",
clean AS ({_CLEAN})
SELECT 'options_bars' AS table_name, count(*) AS row_count FROM clean
UNION ALL SELECT 'spot_bars', count(*) FROM spot_all
UNION ALL SELECT 'backtest_runs', 0
UNION ALL SELECT 'trades', 0"""

