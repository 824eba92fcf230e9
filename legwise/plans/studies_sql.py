"""Reference SQL (DuckDB) for studies over the ledger: stops, gaps, the joint account and the sweep's overfitting."""

from legwise.functions.sqltext import cents, from_cents, r2, r4
from legwise.plans.performance_sql import RUN_CTES

_LEG = "book_id, scenario_id, trade_date, option_type"


def _valued(source: str) -> str:
    """P&L of the legs in ``source``, which has exit_price and exit_reason, by the rules of the ledger."""
    gross = r2(r2(r2("entry_price") + " * quantity") + " - " + r2(r2("exit_price") + " * quantity"))
    slippage = f"CASE WHEN exit_reason = 'Stop Loss' THEN {r2('exit_price * slippage_pct * quantity')} ELSE 0 END"
    return f"""
  SELECT {_LEG}, CASE WHEN coalesce(realism_enabled, false) THEN {r2(f'{gross} - {slippage} - brokerage_per_leg')}
                      ELSE {gross} END AS pnl
  FROM {source}"""


# Every leg under a stop that follows the premium down.
TRAILING_STOP_SQL = RUN_CTES + f""",
watched AS (
  SELECT v.*, c.bar_time, c.high, v.sl_multiplier * least(v.entry_price, min(c.low) OVER (
           PARTITION BY v.book_id, v.scenario_id, v.trade_date, v.option_type ORDER BY c.bar_time
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS stop
  FROM valued5 v JOIN bars_all c ON c.book_id = v.book_id AND c.trade_date = v.trade_date AND c.ticker = v.ticker
   AND c.bar_time > v.entry_time AND c.bar_time <= v.session_exit
  WHERE v.entry_price IS NOT NULL),
hits AS (SELECT {_LEG}, min(bar_time) AS hit_time, arg_min(stop, bar_time) AS hit_price FROM watched
         WHERE high >= stop GROUP BY ALL),
trailed AS (
  SELECT v.* REPLACE (coalesce(h.hit_time, v.exit_time) AS exit_time, coalesce(h.hit_price, v.exit_price) AS exit_price,
                      CASE WHEN h.hit_time IS NOT NULL THEN 'Stop Loss' ELSE v.exit_reason END AS exit_reason)
  FROM valued5 v LEFT JOIN hits h USING ({_LEG}))
SELECT {_LEG}, t.exit_time, t.exit_price, t.exit_reason, p.pnl, f.pnl AS fixed_pnl
FROM trailed t JOIN ({_valued('trailed')}) p USING ({_LEG}) JOIN ({_valued('valued5')}) f USING ({_LEG})"""

# Stopped legs with the result of holding on, and the index at entry and stop.
STOP_REVIEW_SQL = RUN_CTES + f""",
stopped AS (SELECT * FROM valued5 WHERE exit_reason = 'Stop Loss'),
held AS (
  SELECT s.* REPLACE (c.close AS exit_price, 'Scheduled Exit' AS exit_reason)
  FROM stopped s LEFT JOIN bars_all c ON c.book_id = s.book_id AND c.trade_date = s.trade_date AND c.ticker = s.ticker
   AND c.bar_time = s.session_exit),
known AS (SELECT book_id, trade_date + CAST(bar_minute AS TIME) AS at, underlying_close AS spot FROM spot_all
          WHERE underlying_close IS NOT NULL),
points AS (
  SELECT {_LEG}, trade_date + CAST(substr(entry_time, 1, 5) AS TIME) AS entry_at,
         trade_date + CAST(substr(stop_time, 1, 5) AS TIME) AS stop_at FROM stopped),
entered AS (SELECT m.*, CASE WHEN k.at >= m.entry_at - INTERVAL 5 MINUTE THEN k.spot END AS entry_spot
            FROM points m ASOF LEFT JOIN known k ON k.book_id = m.book_id AND k.at <= m.entry_at),
moved AS (SELECT m.*, CASE WHEN k.at >= m.stop_at - INTERVAL 5 MINUTE THEN k.spot END AS stop_spot
          FROM entered m ASOF LEFT JOIN known k ON k.book_id = m.book_id AND k.at <= m.stop_at)
SELECT {_LEG}, s.stop_time, p.pnl, h.pnl AS held_pnl, {r2('p.pnl - h.pnl')} AS saved_pnl, m.entry_spot, m.stop_spot,
       CASE WHEN m.entry_spot > 0 AND m.stop_spot > 0 THEN (m.stop_spot - m.entry_spot) / m.entry_spot * 100 END
         AS spot_move_pct
FROM stopped s JOIN ({_valued('stopped')}) p USING ({_LEG}) JOIN ({_valued('held')}) h USING ({_LEG})
JOIN moved m USING ({_LEG})"""

# Minutes of held contracts without a bar, by whether the delivery that should hold it is complete.
DATA_GAPS_SQL = RUN_CTES + f""",
held AS (
  SELECT DISTINCT book_id, trade_date, ticker, unnest(generate_series(
    CAST(substr(entry_time, 1, 2) AS INT) * 60 + CAST(substr(entry_time, 4, 2) AS INT),
    CAST(substr(coalesce(exit_time, session_exit), 1, 2) AS INT) * 60
      + CAST(substr(coalesce(exit_time, session_exit), 4, 2) AS INT))) AS m
  FROM exits),
minutes AS (SELECT *, format('{{:02d}}:{{:02d}}', m // 60, m % 60) AS bar_minute FROM held),
gaps AS (
  SELECT h.*, h.m - row_number() OVER (PARTITION BY book_id, trade_date, ticker ORDER BY m) AS run
  FROM minutes h ANTI JOIN (SELECT * FROM bars_all WHERE bar_time BETWEEN '09:20:59' AND '15:20:59') c
    USING (book_id, trade_date, ticker, bar_minute)),
complete AS (
  SELECT d.* FROM bar_deliveries d
  WHERE bars_sent <= (SELECT count(*) FROM bars_all c WHERE c.book_id = d.book_id AND c.trade_date = d.trade_date
                      AND c.bar_minute BETWEEN d.first_minute AND d.last_minute)),
kinds AS (
  SELECT g.*, EXISTS (SELECT 1 FROM complete d WHERE d.book_id = g.book_id AND d.trade_date = g.trade_date
                      AND g.bar_minute BETWEEN d.first_minute AND d.last_minute) AS thin
  FROM gaps g),
runs AS (SELECT book_id, trade_date, max(n) AS longest FROM (
           SELECT book_id, trade_date, count(*) AS n FROM gaps GROUP BY book_id, trade_date, ticker, run) GROUP BY ALL),
counts AS (SELECT book_id, trade_date, count_if(thin) AS thin, count_if(NOT thin) AS missing FROM kinds GROUP BY ALL)
SELECT h.book_id, h.trade_date, h.held_minutes, coalesce(c.thin, 0) AS thin_minutes,
       coalesce(c.missing, 0) AS missing_minutes, coalesce(r.longest, 0) AS longest_gap
FROM (SELECT book_id, trade_date, count(*) AS held_minutes FROM held GROUP BY ALL) h
LEFT JOIN counts c USING (book_id, trade_date) LEFT JOIN runs r USING (book_id, trade_date)"""

# Results at several slippage rates, with costs charged to every scenario.
SLIPPAGE_SENSITIVITY_SQL = RUN_CTES + f""",
rates AS (SELECT unnest([0, 0.0025, 0.005, 0.01, 0.02])::DOUBLE AS rate),
charged AS (
  SELECT v.* EXCLUDE (slippage_cost), rate,
         CASE WHEN exit_reason = 'Stop Loss' THEN {r2('exit_price * rate * quantity')} ELSE 0 END AS slippage_cost
  FROM valued4 v CROSS JOIN rates),
costed AS (SELECT *, {r2('gross_pnl - slippage_cost - brokerage_per_leg')} AS cost_pnl FROM charged),
by_day AS (
  SELECT book_id, scenario_id, rate, trade_date, any_value(starting_capital) AS capital, any_value(base_nav) AS base,
         coalesce(sum({cents('cost_pnl')}), 0) AS c, sum({cents('slippage_cost')}) AS slip
  FROM costed GROUP BY ALL),
navs AS (SELECT *, base + {from_cents('sum(c) OVER w')} / capital * base AS nav FROM by_day
         WINDOW w AS (PARTITION BY book_id, scenario_id, rate ORDER BY trade_date
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
tops AS (SELECT *, max(nav) OVER (PARTITION BY book_id, scenario_id, rate ORDER BY trade_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS top FROM navs),
ends AS (
  SELECT book_id, scenario_id, rate, sum(slip) AS slip, sum(c) AS c, arg_max(nav, trade_date) AS nav, any_value(base) AS base,
         min(CASE WHEN top <> 0 THEN (nav - top) / top * 100 END) AS dd,
         date_diff('day', min(trade_date), max(trade_date)) / 365.25::DOUBLE AS years
  FROM tops GROUP BY ALL)
SELECT book_id, scenario_id, rate AS slippage_pct, {r2(from_cents('slip'))} AS total_slippage,
       {r2(from_cents('c'))} AS total_pnl, {r4('nav')} AS final_nav,
       {r2('CASE WHEN years = 0 THEN 0 WHEN nav > 0 THEN pow(nav / base, 1 / years) - 1 END * 100')} AS cagr_pct,
       {r2('dd')} AS max_dd_pct
FROM ends"""

# How many legs could be filled at growing numbers of lots.
CAPACITY_CURVE_SQL = RUN_CTES + f""",
traded AS (
  SELECT book_id, trade_date, ticker, bar_time, arg_max(coalesce(volume, 0), ingest_seq) AS volume
  FROM tagged WHERE reason IS NULL GROUP BY ALL),
sizes AS (
  SELECT e.book_id, e.scenario_id, b.lot_size, coalesce(i.volume, 0) AS entry_volume, coalesce(o.volume, 0) AS exit_volume,
         e.exit_time IS NOT NULL AS closed
  FROM exits e JOIN books b ON b.book_id = e.book_id
  LEFT JOIN traded i ON i.book_id = e.book_id AND i.trade_date = e.trade_date AND i.ticker = e.ticker AND i.bar_time = e.entry_time
  LEFT JOIN traded o ON o.book_id = e.book_id AND o.trade_date = e.trade_date AND o.ticker = e.ticker AND o.bar_time = e.exit_time)
SELECT book_id, scenario_id, lots, count(*) AS legs,
       count_if(closed AND 10 * lots * lot_size <= least(entry_volume, exit_volume)) AS fillable_legs,
       count_if(closed AND 10 * lots * lot_size <= least(entry_volume, exit_volume)) / count(*) AS fillable_share
FROM sizes CROSS JOIN (SELECT unnest([1, 2, 5, 10, 20, 50]) AS lots) GROUP BY ALL"""

_ACCOUNT = "PARTITION BY scenario_id ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

# All books from one account per scenario, with the highest cost of its open legs each day.
PORTFOLIO_RESULTS_SQL = RUN_CTES + f""",
times AS (SELECT DISTINCT trade_date, bar_time FROM bars_all),
open_legs AS (
  SELECT v.*, t.bar_time, last_value(c.close IGNORE NULLS) OVER (
           PARTITION BY v.book_id, v.scenario_id, v.trade_date, v.option_type ORDER BY t.bar_time
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS latest
  FROM valued5 v JOIN times t ON t.trade_date = v.trade_date AND t.bar_time BETWEEN v.entry_time AND v.session_exit
   AND (v.exit_time IS NULL OR t.bar_time < v.exit_time)
  LEFT JOIN bars_all c ON c.book_id = v.book_id AND c.trade_date = v.trade_date AND c.ticker = v.ticker
   AND c.bar_time = t.bar_time),
costs AS (SELECT scenario_id, trade_date, bar_time, {r2('sum(quantity * coalesce(latest, 0))')} AS cost
          FROM open_legs GROUP BY ALL),
peaks AS (SELECT scenario_id, trade_date, max(cost) AS peak_cost FROM costs GROUP BY ALL),
capitals AS (SELECT scenario_id, any_value(starting_capital) * count(DISTINCT book_id) AS capital,
                    any_value(base_nav) AS base FROM legs_p GROUP BY ALL),
days AS (SELECT scenario_id, trade_date, count(DISTINCT book_id) AS books, count(*) AS legs,
                coalesce(sum({cents('pnl')}), 0) AS c FROM legs_p GROUP BY ALL),
navs AS (SELECT d.*, base + {from_cents(f'sum(c) OVER ({_ACCOUNT})')} / capital * base AS nav
         FROM days d JOIN capitals USING (scenario_id)),
tops AS (SELECT *, max(nav) OVER ({_ACCOUNT}) AS top FROM navs)
SELECT scenario_id, trade_date, n.books, n.legs, {from_cents('n.c')} AS daily_pnl, {r4('n.nav')} AS nav,
       {r4('CASE WHEN n.top <> 0 THEN (n.nav - n.top) / n.top * 100 END')} AS drawdown_pct, p.peak_cost,
       (SELECT min(bar_time) FROM costs c WHERE c.scenario_id = n.scenario_id AND c.trade_date = n.trade_date
        AND c.cost = p.peak_cost) AS peak_time
FROM tops n JOIN peaks p USING (scenario_id, trade_date)"""

# How often the best scenario of half of the days does worse than the median on the other half.
SWEEP_OVERFITTING_SQL = RUN_CTES + f""",
numbered AS (SELECT book_id, trade_date, row_number() OVER (PARTITION BY book_id ORDER BY trade_date) - 1 AS i,
                    count(*) OVER (PARTITION BY book_id) AS n
             FROM (SELECT DISTINCT book_id, trade_date FROM daily)),
blocks AS (SELECT *, 8 * i // n AS block FROM numbered WHERE n >= 8),
splits AS (SELECT s FROM range(256) t(s) WHERE bit_count(CAST(s AS INT)) = 4),
results AS (
  SELECT book_id, s, d.scenario_id, any_value(b.n) AS n,
         coalesce(sum(daily_cents) FILTER ((s >> block) & 1 = 1), 0) / 100 / any_value(c.lots) AS past,
         coalesce(sum(daily_cents) FILTER ((s >> block) & 1 = 0), 0) / 100 / any_value(c.lots) AS future
  FROM daily d JOIN blocks b USING (book_id, trade_date) JOIN scenarios c ON c.scenario_id = d.scenario_id CROSS JOIN splits
  GROUP BY book_id, s, d.scenario_id),
ranked AS (SELECT *, median(future) OVER (PARTITION BY book_id, s) AS middle, count(*) OVER (PARTITION BY book_id, s) AS k,
                  row_number() OVER (PARTITION BY book_id, s ORDER BY past DESC, scenario_id) AS place FROM results)
SELECT book_id, any_value(n) AS days, any_value(k) AS candidates, count_if(future < middle) AS overfit_splits,
       count_if(future < middle) / 70 AS overfit_share, avg(past) AS past_pnl, avg(future) AS future_pnl
FROM ranked WHERE place = 1 GROUP BY book_id"""
