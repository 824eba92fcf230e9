"""Reference SQL (DuckDB) for what the streams keep: the same results, stated over whole tables."""

from legwise.functions.sqltext import r4
from legwise.operators.bars import DEFAULT_ENTRY_TIME, DEFAULT_EXIT_TIME
from legwise.plans.performance_sql import RUN_CTES

_IN_SESSION = f"bar_time BETWEEN '{DEFAULT_ENTRY_TIME}' AND '{DEFAULT_EXIT_TIME}'"

# What became of every delivered option bar, per source file.
STREAM_INGEST_MANIFEST_SQL = RUN_CTES + f""",
fates AS (
  SELECT file_id, trade_date,
    CASE WHEN reason IS NOT NULL THEN 'rejected'
         WHEN row_number() OVER (PARTITION BY reason IS NULL, book_id, trade_date, ticker, bar_time
                                 ORDER BY ingest_seq DESC) > 1 THEN 'superseded'
         WHEN NOT ({_IN_SESSION}) THEN 'off_session' ELSE 'kept' END AS fate
  FROM tagged)
SELECT file_id, count(*) AS delivered_rows, count_if(fate = 'rejected') AS rejected_rows,
       count_if(fate = 'superseded') AS superseded_rows, count_if(fate = 'off_session') AS off_session_rows,
       count_if(fate = 'kept') AS kept_rows, min(trade_date) FILTER (fate = 'kept') AS first_date,
       max(trade_date) FILTER (fate = 'kept') AS last_date,
       '{DEFAULT_ENTRY_TIME}' AS entry_time, '{DEFAULT_EXIT_TIME}' AS exit_time
FROM fates GROUP BY file_id"""

# Daily results of every run with the latest delivered row behind them.
STREAM_DAILY_RESULTS_SQL = RUN_CTES + f"""
SELECT s.book_id, s.scenario_id, s.trade_date, l.legs, l.stop_exits, s.daily_pnl, {r4('s.nav')} AS nav,
       {r4('s.drawdown_pct')} AS drawdown_pct, q.last_seq
FROM series s
JOIN (SELECT book_id, scenario_id, trade_date, count(*) AS legs, count_if(exit_reason = 'Stop Loss') AS stop_exits
      FROM ledger GROUP BY ALL) l USING (book_id, scenario_id, trade_date)
JOIN (SELECT book_id, trade_date, max(ingest_seq) AS last_seq FROM tagged WHERE reason IS NULL GROUP BY ALL) q
  USING (book_id, trade_date)"""
