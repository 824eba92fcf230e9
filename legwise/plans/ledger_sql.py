"""Reference SQL (DuckDB) for the ledger and its steps.

``LEDGER_CTES`` states the whole ledger as common table expressions over
the input tables (``option_bars``, ``spot_bars``, ``books``,
``scenarios``); each query constant appends its final SELECT. Tests compare
the Spark jobs with these queries.
"""

from legwise.functions.sqltext import cents, from_cents, no_nan, r2, r4

LEDGER_CTES = f"""
WITH tagged AS (
  SELECT o.*, b.ticker_prefix, substr(o.ticker, length(b.ticker_prefix) + 1) AS body,
         CASE WHEN b.book_id IS NULL THEN 'unknown_book'
              WHEN NOT coalesce(starts_with(o.ticker, b.ticker_prefix)
                   AND regexp_full_match(substr(o.ticker, length(b.ticker_prefix) + 1), '[0-9]+(CE|PE)'), false)
              THEN 'bad_ticker' END AS reason
  FROM option_bars o LEFT JOIN books b ON o.book_id = b.book_id
),
bars_all AS (
  SELECT book_id, trade_date, ticker, bar_time, substr(bar_time, 1, 5) AS bar_minute,
         TRY_CAST(substr(body, 1, length(body) - 2) AS INTEGER) AS strike, right(ticker, 2) AS option_type,
         call_put, {no_nan('open')} AS open, {no_nan('high')} AS high, {no_nan('low')} AS low,
         {no_nan('close')} AS close, ingest_seq
  FROM tagged WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY book_id, trade_date, ticker, bar_time ORDER BY ingest_seq DESC) = 1
),
spot_all AS (
  SELECT book_id, CAST(ts AS DATE) AS trade_date, strftime(ts, '%H:%M') AS bar_minute, ts,
         {no_nan('open')} AS open, {no_nan('high')} AS high, {no_nan('low')} AS low,
         {no_nan('close')} AS underlying_close
  FROM spot_bars
  QUALIFY row_number() OVER (PARTITION BY book_id, CAST(ts AS DATE), strftime(ts, '%H:%M')
                             ORDER BY ingest_seq DESC) = 1
),
sel_keys AS (SELECT DISTINCT entry_time, target_premium FROM scenarios),
picks AS (
  SELECT c.book_id, c.trade_date, c.call_put AS option_type, c.ticker, c.strike, k.entry_time, k.target_premium,
         c.close AS entry_price
  FROM bars_all c JOIN sel_keys k ON c.bar_time = k.entry_time
  WHERE c.call_put IN ('CE', 'PE')
  QUALIFY row_number() OVER (
    PARTITION BY c.book_id, c.trade_date, c.call_put, k.entry_time, k.target_premium
    ORDER BY abs(c.close - k.target_premium) ASC NULLS LAST,
             CASE WHEN c.call_put = 'CE' THEN -c.strike ELSE c.strike END ASC NULLS LAST, c.ticker ASC) = 1
),
legs AS (
  SELECT p.book_id, s.scenario_id, p.trade_date, p.option_type, p.ticker, p.strike, p.entry_time, p.entry_price,
         s.exit_time AS session_exit, s.sl_multiplier, s.lots, s.starting_capital, s.base_nav, s.realism_enabled,
         s.slippage_pct, s.brokerage_per_leg, s.risk_free_rate, p.entry_price * s.sl_multiplier AS stop_price
  FROM picks p JOIN scenarios s ON s.entry_time = p.entry_time AND s.target_premium = p.target_premium
),
stops AS (
  SELECT l.book_id, l.scenario_id, l.trade_date, l.option_type, min(c.bar_time) AS stop_time
  FROM legs l JOIN bars_all c ON c.book_id = l.book_id AND c.trade_date = l.trade_date AND c.ticker = l.ticker
  WHERE c.bar_time > l.entry_time AND c.bar_time <= l.session_exit AND c.high >= l.stop_price
  GROUP BY 1, 2, 3, 4
),
sched AS (
  SELECT l.book_id, l.scenario_id, l.trade_date, l.option_type, c.close AS exit_close
  FROM legs l JOIN bars_all c ON c.book_id = l.book_id AND c.trade_date = l.trade_date AND c.ticker = l.ticker
   AND c.bar_time = l.session_exit
),
exits AS (
  SELECT l.*, st.stop_time,
    CASE WHEN st.stop_time IS NOT NULL THEN st.stop_time WHEN sc.book_id IS NOT NULL THEN l.session_exit END AS exit_time,
    CASE WHEN st.stop_time IS NOT NULL THEN l.stop_price WHEN sc.book_id IS NOT NULL THEN sc.exit_close END AS exit_price,
    CASE WHEN st.stop_time IS NOT NULL THEN 'Stop Loss' WHEN sc.book_id IS NOT NULL THEN 'Scheduled Exit' END
      AS exit_reason
  FROM legs l
  LEFT JOIN stops st ON st.book_id = l.book_id AND st.scenario_id = l.scenario_id AND st.trade_date = l.trade_date
   AND st.option_type = l.option_type
  LEFT JOIN sched sc ON sc.book_id = l.book_id AND sc.scenario_id = l.scenario_id AND sc.trade_date = l.trade_date
   AND sc.option_type = l.option_type
),
valued AS (
  SELECT e.*, CAST(e.lots * b.lot_size AS INTEGER) AS quantity FROM exits e JOIN books b ON b.book_id = e.book_id
),
valued2 AS (
  SELECT *, {r2(r2('entry_price') + ' * quantity')} AS entry_value, {r2(r2('exit_price') + ' * quantity')} AS exit_value
  FROM valued
),
valued3 AS (SELECT *, {r2('entry_value - exit_value')} AS gross_pnl FROM valued2),
valued4 AS (
  SELECT *,
    CASE WHEN entry_value <> 0 THEN {r2('gross_pnl / entry_value * 100')} END AS pct_pnl,
    CASE WHEN coalesce(realism_enabled, false) AND exit_reason = 'Stop Loss'
         THEN {r2('exit_price * slippage_pct * quantity')} ELSE 0.0::DOUBLE END AS slippage_cost,
    CASE WHEN coalesce(realism_enabled, false) THEN brokerage_per_leg ELSE 0.0::DOUBLE END AS brokerage
  FROM valued3
),
valued5 AS (
  SELECT *, CASE WHEN coalesce(realism_enabled, false) THEN {r2('gross_pnl - slippage_cost - brokerage')}
                 ELSE gross_pnl END AS net_pnl
  FROM valued4
),
ordered AS (
  SELECT *,
    row_number() OVER (PARTITION BY book_id, scenario_id ORDER BY trade_date, option_type DESC) AS leg_seq,
    CASE WHEN net_pnl IS NOT NULL THEN {r2(from_cents('sum(' + cents('net_pnl') + ') OVER (PARTITION BY book_id, scenario_id ORDER BY trade_date, option_type DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)'))} END AS cumulative_pnl,
    {r2('starting_capital + ' + from_cents('sum(coalesce(' + cents('net_pnl') + ', 0)) OVER (PARTITION BY book_id, scenario_id ORDER BY trade_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)'))} AS available_capital,
    {from_cents('sum(' + cents('entry_value') + ') OVER (PARTITION BY book_id, scenario_id, trade_date)')} AS day_margin
  FROM valued5
),
ledger_full AS (
  SELECT o.*, s.underlying_close,
    CASE WHEN s.underlying_close > 0 THEN {r4("CASE WHEN o.option_type = 'CE' THEN (s.underlying_close - o.strike) / s.underlying_close ELSE (o.strike - s.underlying_close) / s.underlying_close END")} END AS moneyness,
    o.day_margin > o.starting_capital AS margin_exceeded,
    isodow(o.trade_date) = 3 AS is_expiry_day
  FROM ordered o LEFT JOIN spot_all s ON s.book_id = o.book_id AND s.trade_date = o.trade_date
   AND s.bar_minute = substr(o.entry_time, 1, 5)
),
ledger AS (
  SELECT book_id, scenario_id, CAST(leg_seq AS BIGINT) AS leg_seq, trade_date, entry_time, trade_date AS exit_date,
         exit_time, ticker, strike, option_type, {r2('entry_price')} AS entry_price, {r2('exit_price')} AS exit_price,
         quantity, entry_value, exit_value, gross_pnl, net_pnl, slippage_cost, brokerage, cumulative_pnl,
         available_capital, underlying_close, moneyness, margin_exceeded, exit_reason, is_expiry_day, pct_pnl
  FROM ledger_full
)"""

LEG_KEY = "book_id, scenario_id, trade_date, option_type"

# Per book, scenario, day and side: the contract sold at entry.
SELECT_STRIKES_SQL = LEDGER_CTES + f"""
SELECT {LEG_KEY}, ticker, strike, entry_time, entry_price FROM legs"""

# First bar of each leg whose high reaches the stop price.
FIRST_STOP_BREACH_SQL = LEDGER_CTES + f"""
SELECT {LEG_KEY}, stop_time, stop_price FROM exits WHERE stop_time IS NOT NULL"""

# Exit time, price and reason of every leg.
RESOLVE_EXITS_SQL = LEDGER_CTES + f"""
SELECT {LEG_KEY}, ticker, exit_time, exit_price, exit_reason FROM exits"""

# Values, costs and P&L of every leg.
LEG_VALUES_SQL = LEDGER_CTES + f"""
SELECT {LEG_KEY}, quantity, entry_value, exit_value, gross_pnl, slippage_cost, brokerage, net_pnl, pct_pnl
FROM valued5"""

# Running net P&L in ledger order.
CUMULATIVE_PNL_SQL = LEDGER_CTES + f"""
SELECT {LEG_KEY}, CAST(leg_seq AS BIGINT) AS leg_seq, cumulative_pnl FROM ordered"""

# Capital after each day's net P&L.
AVAILABLE_CAPITAL_SQL = LEDGER_CTES + """
SELECT DISTINCT book_id, scenario_id, trade_date, available_capital FROM ordered"""

# Spot, moneyness, margin and expiry flags of every leg.
LEG_CONTEXT_SQL = LEDGER_CTES + f"""
SELECT {LEG_KEY}, underlying_close, moneyness, margin_exceeded, is_expiry_day FROM ledger_full"""

# The published 27-column ledger.
TRADE_LEDGER_SQL = LEDGER_CTES + """
SELECT * FROM ledger"""

# Days with one leg and days with two.
LEGS_PER_DAY_SQL = LEDGER_CTES + """
SELECT book_id, scenario_id, legs, count(*) AS days
FROM (SELECT book_id, scenario_id, trade_date, CAST(count(*) AS INTEGER) AS legs FROM ledger GROUP BY 1, 2, 3)
GROUP BY 1, 2, 3"""

# First ten legs of every run.
SAMPLE_TRADES_SQL = LEDGER_CTES + """
SELECT book_id, scenario_id, leg_seq, trade_date, option_type, ticker, entry_price, exit_price, exit_reason, net_pnl
FROM ledger WHERE leg_seq <= 10"""

# Default selection of legs: every side, reason and day.
FILTER_TRADES_SQL = LEDGER_CTES + """
SELECT book_id, scenario_id, trade_date, option_type, leg_seq, exit_reason, net_pnl FROM ledger"""

# The ledger in the stored trade layout with the default run ids.
CONFORM_TRADES_SQL = LEDGER_CTES + """
SELECT book_id * 4294967296 + scenario_id AS run_id, book_id, scenario_id, trade_date AS entry_date,
       entry_time, exit_date, exit_time, ticker AS option_ticker, strike AS strike_price, option_type, entry_price,
       exit_price, quantity, entry_value, exit_value, gross_pnl, cumulative_pnl, available_capital,
       underlying_close, exit_reason, is_expiry_day, pct_pnl
FROM ledger"""


_VERSION = """
SELECT book_id, scenario_id, trade_date, option_type, ticker, exit_reason, exit_time,
       """ + r2("entry_price") + " AS entry, " + r2("exit_price") + """ AS exit,
       CASE WHEN coalesce(realism_enabled, false) THEN net_pnl ELSE gross_pnl END AS pnl
FROM valued5"""
_FIRST_COPIES = LEDGER_CTES.replace("PARTITION BY book_id, trade_date, ticker, bar_time ORDER BY ingest_seq DESC",
                                    "PARTITION BY book_id, trade_date, ticker, bar_time ORDER BY ingest_seq")

# Legs that differ when the first instead of the last copy of every bar counts.
RESTATED_TRADES_SQL = f"""
SELECT {LEG_KEY}, f.ticker AS first_ticker, l.ticker AS last_ticker, f.exit_reason AS first_exit_reason,
       l.exit_reason AS last_exit_reason, f.pnl AS first_pnl, l.pnl AS last_pnl, {r2('l.pnl - f.pnl')} AS pnl_change
FROM ({_FIRST_COPIES}{_VERSION}) f FULL JOIN ({LEDGER_CTES}{_VERSION}) l USING ({LEG_KEY})
WHERE (f.ticker, f.entry, f.exit_time, f.exit, f.exit_reason)
      IS DISTINCT FROM (l.ticker, l.entry, l.exit_time, l.exit, l.exit_reason)"""

# Lowest and highest worth of each day's position while it was open.
INTRADAY_EXTREMES_SQL = LEDGER_CTES + f""",
held AS (SELECT * FROM valued5 WHERE entry_price IS NOT NULL),
seen AS (
  SELECT h.book_id, h.scenario_id, h.trade_date, h.option_type, c.bar_time, c.close
  FROM held h JOIN bars_all c ON c.book_id = h.book_id AND c.trade_date = h.trade_date AND c.ticker = h.ticker
  WHERE c.bar_time BETWEEN h.entry_time AND h.session_exit),
timed AS (
  SELECT h.*, t.bar_time FROM held h
  JOIN (SELECT DISTINCT book_id, scenario_id, trade_date, bar_time FROM seen) t USING (book_id, scenario_id, trade_date)),
worth AS (
  SELECT t.book_id, t.scenario_id, t.trade_date, t.bar_time,
    CASE WHEN t.bar_time >= t.exit_time AND t.gross_pnl IS NOT NULL THEN t.gross_pnl
         ELSE {r2('(t.entry_price - last_value(s.close IGNORE NULLS) OVER so_far) * t.quantity')} END AS w
  FROM timed t LEFT JOIN seen s USING (book_id, scenario_id, trade_date, option_type, bar_time)
  WINDOW so_far AS (PARTITION BY t.book_id, t.scenario_id, t.trade_date, t.option_type ORDER BY t.bar_time
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pos AS (SELECT book_id, scenario_id, trade_date, bar_time, {r2('sum(w)')} AS pnl FROM worth GROUP BY ALL),
ends AS (SELECT *, min(pnl) OVER p AS lo, max(pnl) OVER p AS hi FROM pos
         WINDOW p AS (PARTITION BY book_id, scenario_id, trade_date))
SELECT book_id, scenario_id, trade_date, any_value(lo) AS worst_pnl, min(bar_time) FILTER (pnl = lo) AS worst_time,
       any_value(hi) AS best_pnl, min(bar_time) FILTER (pnl = hi) AS best_time
FROM ends GROUP BY book_id, scenario_id, trade_date"""
