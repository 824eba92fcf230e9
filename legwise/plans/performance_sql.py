"""Reference SQL (DuckDB) for the statistics, attribution, benchmark and sweep tables.

Each constant extends the ledger CTEs with the run-level series: legs with
their P&L basis (``legs_p``), daily P&L (``daily``), the equity series
(``series``), returns (``rets``) and the run extent (``extent``).
"""

from legwise.functions.sqltext import cents, from_cents, r2, r4
from legwise.plans.ledger_sql import LEDGER_CTES

_W = "PARTITION BY book_id, scenario_id ORDER BY trade_date"

RUN_CTES = LEDGER_CTES + f""",
legs_p AS (
  SELECT l.*, s.realism_enabled, s.starting_capital, s.base_nav, s.risk_free_rate,
         CASE WHEN coalesce(s.realism_enabled, false) THEN l.net_pnl ELSE l.gross_pnl END AS pnl
  FROM ledger l JOIN scenarios s ON s.scenario_id = l.scenario_id
),
daily AS (
  SELECT book_id, scenario_id, trade_date, any_value(starting_capital) AS starting_capital,
         any_value(base_nav) AS base_nav, any_value(risk_free_rate) AS risk_free_rate,
         coalesce(sum({cents('pnl')}), 0) AS daily_cents
  FROM legs_p GROUP BY book_id, scenario_id, trade_date
),
series1 AS (
  SELECT *, {from_cents('daily_cents')} AS daily_pnl,
         base_nav + {from_cents(f'sum(daily_cents) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')}
           / starting_capital * base_nav AS nav,
         row_number() OVER ({_W}) AS day_no
  FROM daily
),
series2 AS (
  SELECT *, max(nav) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_nav FROM series1
),
series AS (
  SELECT *, CASE WHEN peak_nav <> 0 THEN (nav - peak_nav) / peak_nav * 100 END AS drawdown_pct FROM series2
),
rets AS (
  SELECT * FROM (
    SELECT *, CASE WHEN lag(nav) OVER ({_W}) <> 0 THEN nav / lag(nav) OVER ({_W}) - 1 END AS ret FROM series)
  WHERE day_no > 1
),
extent AS (
  SELECT book_id, scenario_id, any_value(base_nav) AS base_nav, min(trade_date) AS first_date,
         max(trade_date) AS last_date, arg_max(nav, trade_date) AS final_nav, min(drawdown_pct) AS max_dd,
         count(*) AS trading_days
  FROM series GROUP BY book_id, scenario_id
),
cagr_t AS (
  SELECT *,
    CASE WHEN date_diff('day', first_date, last_date) = 0 THEN 0.0::DOUBLE
         WHEN final_nav <= 0 THEN NULL
         ELSE pow(final_nav / base_nav,
                  1.0::DOUBLE / (CAST(date_diff('day', first_date, last_date) AS DOUBLE) / 365.25::DOUBLE)) - 1
    END AS cagr
  FROM extent
),
moments AS (
  SELECT book_id, scenario_id, avg(ret) AS m, stddev_samp(ret) AS sd, count(ret) AS n,
         stddev_samp(CASE WHEN ret < 0 THEN ret END) AS nsd, count(CASE WHEN ret < 0 THEN ret END) AS nn
  FROM rets GROUP BY book_id, scenario_id
),
ratios AS (
  SELECT e.book_id, e.scenario_id,
    CASE WHEN coalesce(m.n, 0) >= 2 AND m.sd > 0 THEN {r4('m.m / m.sd * sqrt(252)')} ELSE 0.0::DOUBLE END AS sharpe,
    CASE WHEN coalesce(m.nn, 0) >= 2 AND m.nsd > 0 THEN {r4('m.m / m.nsd * sqrt(252)')} ELSE 0.0::DOUBLE END AS sortino
  FROM extent e LEFT JOIN moments m ON m.book_id = e.book_id AND m.scenario_id = e.scenario_id
),
outc AS (
  SELECT book_id, scenario_id, count(*) AS legs, count_if(pnl > 0) AS wins, count_if(pnl <= 0) AS losses,
         coalesce(sum(CASE WHEN pnl > 0 THEN {cents('pnl')} END), 0) AS win_c,
         coalesce(sum(CASE WHEN pnl <= 0 THEN {cents('pnl')} END), 0) AS loss_c,
         coalesce(sum({cents('pnl')}), 0) AS pnl_c,
         count_if(exit_reason = 'Stop Loss') AS stop_exits, count_if(exit_reason = 'Scheduled Exit') AS scheduled_exits,
         count(DISTINCT CASE WHEN margin_exceeded THEN trade_date END) AS margin_exceeded_days
  FROM legs_p GROUP BY book_id, scenario_id
),
outc2 AS (
  SELECT *, CASE WHEN wins > 0 THEN {from_cents('win_c')} / wins END AS avg_win,
            CASE WHEN losses > 0 THEN abs({from_cents('loss_c')} / losses) END AS avg_loss,
            wins / legs AS p
  FROM outc
),
streak_islands AS (
  SELECT book_id, scenario_id, coalesce(pnl <= 0, false) AS loss,
         sum(CASE WHEN coalesce(pnl <= 0, false) THEN 0 ELSE 1 END)
           OVER (PARTITION BY book_id, scenario_id ORDER BY trade_date, option_type
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM legs_p
),
streak AS (
  SELECT book_id, scenario_id, CAST(max(run) AS INTEGER) AS max_loss_streak
  FROM (SELECT book_id, scenario_id, island, count_if(loss) AS run FROM streak_islands GROUP BY 1, 2, 3)
  GROUP BY 1, 2
)"""

DAILY_PNL_SQL = RUN_CTES + """
SELECT book_id, scenario_id, trade_date, daily_pnl FROM series"""

EQUITY_CURVE_SQL = RUN_CTES + f"""
SELECT book_id, scenario_id, trade_date, daily_pnl, {r4('nav')} AS nav, {r4('drawdown_pct')} AS drawdown_pct
FROM series"""

DAILY_RETURNS_SQL = RUN_CTES + """
SELECT book_id, scenario_id, trade_date, ret FROM rets"""

CAGR_SQL = RUN_CTES + f"""
SELECT book_id, scenario_id, cagr, {r2('cagr * 100')} AS cagr_pct FROM cagr_t"""

MAX_DRAWDOWN_SQL = RUN_CTES + f"""
SELECT book_id, scenario_id, {r2('max_dd')} AS max_dd_pct FROM extent"""

SHARPE_SQL = RUN_CTES + """
SELECT book_id, scenario_id, sharpe FROM ratios"""

SORTINO_SQL = RUN_CTES + """
SELECT book_id, scenario_id, sortino FROM ratios"""

_CALMAR = f"""CASE WHEN max_dd = 0 THEN 0.0::DOUBLE WHEN cagr IS NULL THEN NULL
          ELSE {r4('cagr / abs(max_dd / 100)')} END"""

CALMAR_SQL = RUN_CTES + f"""
SELECT book_id, scenario_id, {_CALMAR} AS calmar FROM cagr_t"""

_PROFIT_FACTOR = f"""CASE WHEN loss_c = 0 THEN 'inf'::DOUBLE
          ELSE {r4(from_cents('win_c') + ' / abs(' + from_cents('loss_c') + ')')} END"""

PROFIT_FACTOR_SQL = RUN_CTES + f"""
SELECT book_id, scenario_id, {_PROFIT_FACTOR} AS profit_factor FROM outc"""

_EXPECTANCY = f"""CASE WHEN wins > 0 AND losses > 0 THEN {r2('avg_win * p - avg_loss * (1 - p)')} END"""

EXPECTANCY_SQL = RUN_CTES + f"""
SELECT book_id, scenario_id, {_EXPECTANCY} AS expectancy FROM outc2"""

MAX_LOSS_STREAK_SQL = RUN_CTES + """
SELECT book_id, scenario_id, max_loss_streak FROM streak"""

_MONTHS = """,
mon AS (SELECT book_id, scenario_id, CAST(date_trunc('month', trade_date) AS TIMESTAMP) AS ms,
               arg_max(nav, trade_date) AS month_nav FROM series GROUP BY 1, 2, 3),
mb AS (SELECT book_id, scenario_id, any_value(base_nav) AS base_nav, arg_min(nav, trade_date) AS first_nav,
              CAST(min(date_trunc('month', trade_date)) AS TIMESTAMP) AS m0,
              CAST(max(date_trunc('month', trade_date)) AS TIMESTAMP) AS m1
       FROM series GROUP BY 1, 2),
spine AS (SELECT book_id, scenario_id, base_nav, first_nav,
                 unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS ms FROM mb),
mj AS (SELECT s.*, m.month_nav FROM spine s LEFT JOIN mon m
       ON m.book_id = s.book_id AND m.scenario_id = s.scenario_id AND m.ms = s.ms)"""

MONTHLY_RETURNS_SQL = RUN_CTES + _MONTHS + f"""
SELECT book_id, scenario_id, strftime(ms, '%Y-%m') AS month, month_nav,
       {r4("(month_nav / (CASE WHEN row_number() OVER w = 1 THEN base_nav ELSE lag(month_nav) OVER w END) - 1) * 100")} AS return_pct
FROM mj WINDOW w AS (PARTITION BY book_id, scenario_id ORDER BY ms)"""

MONTHLY_RETURNS_FROM_FIRST_NAV_SQL = RUN_CTES + _MONTHS + f""",
mc AS (SELECT book_id, scenario_id, ms, first_nav,
              last_value(month_nav IGNORE NULLS) OVER (PARTITION BY book_id, scenario_id ORDER BY ms
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month_nav FROM mj)
SELECT book_id, scenario_id, strftime(ms, '%Y-%m') AS month, month_nav,
       {r2("(month_nav / (CASE WHEN row_number() OVER w = 1 THEN first_nav ELSE lag(month_nav) OVER w END) - 1) * 100")} AS return_pct
FROM mc WINDOW w AS (PARTITION BY book_id, scenario_id ORDER BY ms)"""

_W20 = f"({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"

ROLLING_SHARPE_SQL = RUN_CTES + f"""
SELECT book_id, scenario_id, trade_date,
       CASE WHEN count(ret) OVER {_W20} = 20 AND stddev_samp(ret) OVER {_W20} <> 0
            THEN avg(ret) OVER {_W20} / stddev_samp(ret) OVER {_W20} * sqrt(252) END AS rolling_sharpe
FROM rets"""

ROLLING_VOLATILITY_SQL = RUN_CTES + f"""
SELECT book_id, scenario_id, trade_date,
       CASE WHEN count(ret) OVER {_W20} = 20 THEN stddev_samp(ret) OVER {_W20} * sqrt(252) * 100 END
         AS rolling_vol_pct
FROM rets"""

DAILY_RISK_SUMMARY_SQL = RUN_CTES + f""",
dd AS (SELECT book_id, scenario_id, count(*) AS days, sum(daily_cents) AS sc, max(daily_pnl) AS best,
              min(daily_pnl) AS worst, count_if(daily_pnl > 0) AS pos FROM series GROUP BY 1, 2),
rs AS (SELECT book_id, scenario_id, stddev_samp(ret) AS sd FROM rets GROUP BY 1, 2)
SELECT dd.book_id, dd.scenario_id, rs.sd * sqrt(252) * 100 AS ann_vol_pct,
       {from_cents('dd.sc')} / dd.days AS mean_daily_pnl, dd.best AS best_day_pnl, dd.worst AS worst_day_pnl,
       dd.pos / dd.days * 100 AS positive_day_pct, st.max_loss_streak, o.margin_exceeded_days
FROM dd LEFT JOIN rs USING (book_id, scenario_id) LEFT JOIN outc o USING (book_id, scenario_id)
LEFT JOIN streak st USING (book_id, scenario_id)"""

TRADE_STATS_SQL = RUN_CTES + """
SELECT book_id, scenario_id, wins / legs * 100 AS win_rate_pct, coalesce(avg_win, 0.0::DOUBLE) AS avg_win,
       coalesce(avg_loss, 0.0::DOUBLE) AS avg_loss,
       CASE WHEN coalesce(avg_loss, 0) = 0 THEN 'inf'::DOUBLE ELSE coalesce(avg_win, 0.0::DOUBLE) / avg_loss END
         AS payoff,
       stop_exits / legs * 100 AS stop_hit_pct, stop_exits, scheduled_exits, margin_exceeded_days
FROM outc2"""

MARGIN_UTILIZATION_SQL = RUN_CTES + f"""
SELECT book_id, scenario_id, trade_date,
       {r2(from_cents('sum(' + cents('entry_value') + ')') + ' / any_value(starting_capital) * 100')} AS margin_pct
FROM legs_p GROUP BY book_id, scenario_id, trade_date"""


def _histogram(source: str, value: str, count_name: str) -> str:
    return f""",
hv AS (SELECT book_id, scenario_id, {value} AS x FROM {source} WHERE {value} IS NOT NULL),
hb AS (SELECT book_id, scenario_id, min(x) AS lo, max(x) AS hi FROM hv GROUP BY 1, 2),
hx AS (SELECT v.book_id, v.scenario_id, hb.lo, hb.hi,
              CASE WHEN hb.lo = hb.hi THEN 1
                   ELSE least(CAST(floor(30 * (v.x - hb.lo) / (hb.hi - hb.lo)) AS INTEGER) + 1, 30) END AS bin
       FROM hv v JOIN hb ON hb.book_id = v.book_id AND hb.scenario_id = v.scenario_id)
SELECT book_id, scenario_id, bin,
       CASE WHEN lo = hi THEN lo ELSE lo + (bin - 1) * ((hi - lo) / 30) END AS bin_lo,
       CASE WHEN lo = hi THEN hi ELSE lo + bin * ((hi - lo) / 30) END AS bin_hi, count(*) AS {count_name}
FROM hx GROUP BY book_id, scenario_id, lo, hi, bin"""


PNL_HISTOGRAM_SQL = RUN_CTES + _histogram("legs_p", "pnl", "legs")

RETURN_HISTOGRAM_SQL = RUN_CTES + _histogram("rets", "ret * 100", "days")

EXTREME_TRADES_SQL = RUN_CTES + """
SELECT * FROM (
  SELECT book_id, scenario_id, 'top' AS side_list,
         CAST(row_number() OVER (PARTITION BY book_id, scenario_id ORDER BY pnl DESC, leg_seq) AS INTEGER) AS rank,
         leg_seq, trade_date, option_type, ticker, pnl FROM legs_p WHERE pnl IS NOT NULL
  QUALIFY rank <= 5
  UNION ALL
  SELECT book_id, scenario_id, 'bottom' AS side_list,
         CAST(row_number() OVER (PARTITION BY book_id, scenario_id ORDER BY pnl ASC, leg_seq) AS INTEGER) AS rank,
         leg_seq, trade_date, option_type, ticker, pnl FROM legs_p WHERE pnl IS NOT NULL
  QUALIFY rank <= 5)"""

EXTREME_DAYS_SQL = RUN_CTES + """
SELECT * FROM (
  SELECT book_id, scenario_id, 'top' AS side_list,
         CAST(row_number() OVER (PARTITION BY book_id, scenario_id ORDER BY daily_pnl DESC, trade_date) AS INTEGER)
           AS rank, trade_date, daily_pnl FROM series QUALIFY rank <= 5
  UNION ALL
  SELECT book_id, scenario_id, 'bottom' AS side_list,
         CAST(row_number() OVER (PARTITION BY book_id, scenario_id ORDER BY daily_pnl ASC, trade_date) AS INTEGER)
           AS rank, trade_date, daily_pnl FROM series QUALIFY rank <= 5)"""

EQUITY_HEAD_TAIL_SQL = RUN_CTES + f"""
SELECT * FROM (
  SELECT book_id, scenario_id, 'head' AS part, trade_date, {r4('nav')} AS nav, {r4('drawdown_pct')} AS drawdown_pct
  FROM series QUALIFY row_number() OVER (PARTITION BY book_id, scenario_id ORDER BY trade_date) <= 10
  UNION ALL
  SELECT book_id, scenario_id, 'tail' AS part, trade_date, {r4('nav')} AS nav, {r4('drawdown_pct')} AS drawdown_pct
  FROM series QUALIFY row_number() OVER (PARTITION BY book_id, scenario_id ORDER BY trade_date DESC) <= 10)"""

_SEGMENTED = """,
seg AS (SELECT *, option_type AS segment FROM legs_p UNION ALL SELECT *, 'Combined' AS segment FROM legs_p),
runs AS (SELECT DISTINCT book_id, scenario_id FROM legs_p)"""

WIN_LOSS_SQL = RUN_CTES + _SEGMENTED + f""",
agg AS (SELECT book_id, scenario_id, segment, count(*) AS legs, count_if(pnl > 0) AS winners,
               count_if(pnl <= 0) AS losers,
               {from_cents('sum(' + cents('pct_pnl') + ')')} / count(pct_pnl) AS ap FROM seg GROUP BY 1, 2, 3),
sp AS (SELECT r.book_id, r.scenario_id, s.segment FROM runs r,
       (VALUES ('CE'), ('PE'), ('Combined')) AS s(segment))
SELECT sp.book_id, sp.scenario_id, sp.segment, coalesce(a.legs, 0) AS legs, coalesce(a.winners, 0) AS winners,
       coalesce(a.losers, 0) AS losers,
       CASE WHEN coalesce(a.legs, 0) > 0 THEN {r2('a.winners / a.legs * 100')} ELSE 0.0::DOUBLE END AS win_pct,
       CASE WHEN coalesce(a.legs, 0) > 0 THEN {r2('a.losers / a.legs * 100')} ELSE 0.0::DOUBLE END AS loss_pct,
       CASE WHEN coalesce(a.legs, 0) > 0 THEN {r2('a.ap')} ELSE 0.0::DOUBLE END AS avg_pct_pnl
FROM sp LEFT JOIN agg a ON a.book_id = sp.book_id AND a.scenario_id = sp.scenario_id AND a.segment = sp.segment"""

EXPIRY_SPLIT_SQL = RUN_CTES + _SEGMENTED + f""",
agg AS (SELECT book_id, scenario_id, segment,
               CASE WHEN is_expiry_day THEN 'Expiry Days (Wed)' ELSE 'Non-Expiry Days' END AS day_type,
               count(*) AS legs, {from_cents('sum(' + cents('pct_pnl') + ')')} / count(pct_pnl) AS ap,
               {from_cents('sum(' + cents('net_pnl') + ')')} / count(net_pnl) AS an
        FROM seg GROUP BY 1, 2, 3, 4),
sp AS (SELECT r.book_id, r.scenario_id, s.segment, d.day_type FROM runs r,
       (VALUES ('CE'), ('PE'), ('Combined')) AS s(segment),
       (VALUES ('Expiry Days (Wed)'), ('Non-Expiry Days')) AS d(day_type))
SELECT sp.book_id, sp.scenario_id, sp.segment, sp.day_type, coalesce(a.legs, 0) AS legs,
       CASE WHEN coalesce(a.legs, 0) > 0 THEN {r2('a.ap')} ELSE 0.0::DOUBLE END AS avg_pct_pnl,
       CASE WHEN coalesce(a.legs, 0) > 0 THEN {r2('a.an')} ELSE 0.0::DOUBLE END AS avg_net_pnl
FROM sp LEFT JOIN agg a ON a.book_id = sp.book_id AND a.scenario_id = sp.scenario_id AND a.segment = sp.segment
 AND a.day_type = sp.day_type"""

_MONEY_AGG = f"""count(pnl) AS legs, {r2(from_cents('coalesce(sum(' + cents('pnl') + '), 0)'))} AS total_pnl,
       {r2(from_cents('sum(' + cents('pnl') + ')') + ' / count(pnl)')} AS avg_pnl"""

WEEKDAY_ATTRIBUTION_SQL = RUN_CTES + f"""
SELECT book_id, scenario_id, CAST(isodow(trade_date) - 1 AS INTEGER) AS weekday_no, dayname(trade_date) AS weekday,
       {_MONEY_AGG}
FROM legs_p GROUP BY 1, 2, 3, 4"""

SIDE_CONTRIBUTION_SQL = RUN_CTES + f""",
sd AS (SELECT book_id, scenario_id, trade_date,
              coalesce(sum(CASE WHEN option_type = 'CE' THEN {cents('pnl')} END), 0) AS ce,
              coalesce(sum(CASE WHEN option_type = 'PE' THEN {cents('pnl')} END), 0) AS pe
       FROM legs_p GROUP BY 1, 2, 3)
SELECT book_id, scenario_id, trade_date, {r2(from_cents('ce'))} AS ce_pnl, {r2(from_cents('pe'))} AS pe_pnl,
       {r2(from_cents('ce + pe'))} AS combined_pnl
FROM sd"""

PNL_BY_SIDE_SQL = RUN_CTES + f"""
SELECT book_id, scenario_id, option_type, {r2(from_cents('coalesce(sum(' + cents('pnl') + '), 0)'))} AS total_pnl
FROM legs_p GROUP BY 1, 2, 3"""

EXIT_REASON_MIX_SQL = RUN_CTES + """
SELECT book_id, scenario_id, exit_reason, count(*) AS legs,
       CAST(row_number() OVER (PARTITION BY book_id, scenario_id ORDER BY count(*) DESC, exit_reason) AS INTEGER)
         AS rank
FROM legs_p WHERE exit_reason IS NOT NULL GROUP BY 1, 2, 3"""

MONEYNESS_ATTRIBUTION_SQL = RUN_CTES + f"""
SELECT book_id, scenario_id, option_type,
       CASE WHEN moneyness IS NULL THEN 'Far OTM (>3%)' WHEN moneyness < 0.01 THEN 'ATM (0-1%)'
            WHEN moneyness < 0.03 THEN 'Near OTM (1-3%)' ELSE 'Far OTM (>3%)' END AS bucket,
       {_MONEY_AGG}
FROM legs_p GROUP BY 1, 2, 3, 4"""

_SPOT_VOL = f""",
sv_day AS (SELECT book_id, scenario_id, trade_date, arg_min(underlying_close, leg_seq) AS s0
           FROM legs_p WHERE underlying_close IS NOT NULL GROUP BY 1, 2, 3),
sv_all AS (SELECT d.book_id, d.scenario_id, d.trade_date, v.s0
           FROM (SELECT DISTINCT book_id, scenario_id, trade_date FROM legs_p) d
           LEFT JOIN sv_day v ON v.book_id = d.book_id AND v.scenario_id = d.scenario_id AND v.trade_date = d.trade_date),
sv_ff AS (SELECT *, last_value(s0 IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spot
          FROM sv_all),
sv_ret AS (SELECT *, CASE WHEN lag(spot) OVER ({_W}) <> 0 THEN spot / lag(spot) OVER ({_W}) - 1 END AS r FROM sv_ff),
sv AS (SELECT book_id, scenario_id, trade_date, spot,
              CASE WHEN count(r) OVER {_W20} >= 5 THEN stddev_samp(r) OVER {_W20} END AS vol FROM sv_ret)"""

SPOT_VOLATILITY_SQL = RUN_CTES + _SPOT_VOL + """
SELECT book_id, scenario_id, trade_date, spot, vol FROM sv"""

VOL_REGIME_ATTRIBUTION_SQL = RUN_CTES + _SPOT_VOL + f""",
q AS (SELECT book_id, scenario_id, quantile_cont(vol, 0.33) AS q1, quantile_cont(vol, 0.66) AS q2
      FROM sv WHERE vol IS NOT NULL GROUP BY 1, 2),
reg AS (SELECT sv.book_id, sv.scenario_id, sv.trade_date,
               CASE WHEN sv.vol <= q.q1 THEN 'Low Vol' WHEN sv.vol <= q.q2 THEN 'Mid Vol' ELSE 'High Vol' END AS regime
        FROM sv JOIN q ON q.book_id = sv.book_id AND q.scenario_id = sv.scenario_id WHERE sv.vol IS NOT NULL)
SELECT l.book_id, l.scenario_id, r.regime, count(DISTINCT l.trade_date) AS days,
       {r2(from_cents('coalesce(sum(' + cents('l.pnl') + '), 0)'))} AS total_pnl,
       {r2(from_cents('sum(' + cents('l.pnl') + ')') + ' / count(l.pnl)')} AS avg_pnl
FROM legs_p l JOIN reg r ON r.book_id = l.book_id AND r.scenario_id = l.scenario_id AND r.trade_date = l.trade_date
GROUP BY 1, 2, 3"""

COST_COMPARISON_SQL = RUN_CTES + f""",
lb AS (SELECT *, 'gross' AS basis, gross_pnl AS v FROM legs_p
       UNION ALL SELECT *, 'net' AS basis, net_pnl AS v FROM legs_p WHERE coalesce(realism_enabled, false)),
bd AS (SELECT book_id, scenario_id, basis, trade_date, any_value(starting_capital) AS cap, any_value(base_nav) AS base,
              coalesce(sum({cents('v')}), 0) AS dc FROM lb GROUP BY 1, 2, 3, 4),
bs AS (SELECT *, base + {from_cents('sum(dc) OVER (PARTITION BY book_id, scenario_id, basis ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} / cap * base AS nav
       FROM bd),
bs2 AS (SELECT *, max(nav) OVER (PARTITION BY book_id, scenario_id, basis ORDER BY trade_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pk FROM bs),
be AS (SELECT book_id, scenario_id, basis, any_value(base) AS base, min(trade_date) AS d0, max(trade_date) AS d1,
              arg_max(nav, trade_date) AS fn, min(CASE WHEN pk <> 0 THEN (nav - pk) / pk * 100 END) AS mdd
       FROM bs2 GROUP BY 1, 2, 3),
bt AS (SELECT book_id, scenario_id, basis, {r2(from_cents('coalesce(sum(' + cents('v') + '), 0)'))} AS total_pnl,
              count(DISTINCT CASE WHEN margin_exceeded THEN trade_date END) AS margin_exceeded_days
       FROM lb GROUP BY 1, 2, 3)
SELECT bt.book_id, bt.scenario_id, bt.basis, bt.total_pnl, {r4('be.fn')} AS final_nav,
       {r2("(CASE WHEN date_diff('day', be.d0, be.d1) = 0 THEN 0.0::DOUBLE WHEN be.fn <= 0 THEN NULL ELSE pow(be.fn / be.base, 1.0::DOUBLE / (CAST(date_diff('day', be.d0, be.d1) AS DOUBLE) / 365.25::DOUBLE)) - 1 END) * 100")} AS cagr_pct,
       {r2('be.mdd')} AS max_dd_pct, bt.margin_exceeded_days
FROM bt JOIN be ON be.book_id = bt.book_id AND be.scenario_id = bt.scenario_id AND be.basis = bt.basis"""

_BENCH = f""",
mins AS (SELECT DISTINCT substr(entry_time, 1, 5) AS minute FROM scenarios),
priced AS (SELECT * FROM spot_all WHERE underlying_close IS NOT NULL),
at_min AS (SELECT p.book_id, m.minute, p.trade_date, p.underlying_close AS price
           FROM priced p JOIN mins m ON p.bar_minute = m.minute),
covered AS (SELECT DISTINCT book_id, minute FROM at_min),
first_day AS (SELECT book_id, trade_date, arg_min(underlying_close, ts) AS price FROM priced GROUP BY 1, 2),
fallback AS (SELECT f.book_id, m.minute, f.trade_date, f.price FROM first_day f CROSS JOIN mins m
             WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.book_id = f.book_id AND c.minute = m.minute)),
prices AS (SELECT * FROM at_min UNION ALL SELECT * FROM fallback),
bench AS (SELECT p.book_id, s.scenario_id, p.trade_date,
                 s.base_nav * p.price / first_value(p.price) OVER (PARTITION BY p.book_id, s.scenario_id
                   ORDER BY p.trade_date) AS bench_nav
          FROM prices p JOIN scenarios s ON substr(s.entry_time, 1, 5) = p.minute),
bj AS (SELECT s.book_id, s.scenario_id, s.trade_date, s.risk_free_rate, s.nav, b.bench_nav,
              CASE WHEN lag(s.nav) OVER w <> 0 THEN s.nav / lag(s.nav) OVER w - 1 END AS sr,
              CASE WHEN lag(b.bench_nav) OVER w <> 0 THEN b.bench_nav / lag(b.bench_nav) OVER w - 1 END AS br
       FROM series s JOIN bench b ON b.book_id = s.book_id AND b.scenario_id = s.scenario_id
        AND b.trade_date = s.trade_date
       WINDOW w AS (PARTITION BY s.book_id, s.scenario_id ORDER BY s.trade_date)),
bj2 AS (SELECT *, CASE WHEN sr IS NOT NULL AND br IS NOT NULL THEN sr END AS s2,
                  CASE WHEN sr IS NOT NULL AND br IS NOT NULL THEN br END AS b2 FROM bj),
bagg AS (SELECT book_id, scenario_id, any_value(risk_free_rate) AS rf, count(*) AS shared,
                covar_samp(s2, b2) AS cv, var_samp(b2) AS vb, avg(s2) AS ms, avg(b2) AS mb,
                avg(s2 - b2) AS mt, stddev_samp(s2 - b2) AS st
         FROM bj2 GROUP BY 1, 2),
blast AS (SELECT book_id, scenario_id, arg_max(bench_nav, trade_date) AS bench_last FROM bench GROUP BY 1, 2),
bm AS (
  SELECT a.book_id, a.scenario_id, CASE WHEN a.vb > 0 THEN a.cv / a.vb ELSE 0.0::DOUBLE END AS beta, a.*
  FROM bagg a WHERE a.shared >= 2),
bmetrics AS (
  SELECT bm.book_id, bm.scenario_id, {r4('bm.beta')} AS beta,
         {r4('252 * (bm.ms - bm.rf / 252 - bm.beta * (bm.mb - bm.rf / 252))')} AS alpha,
         CASE WHEN bm.st > 0 THEN {r4('bm.mt / bm.st * sqrt(252)')} ELSE 0.0::DOUBLE END AS info_ratio,
         {r4('c.final_nav')} AS strategy_final_nav, {r4('bl.bench_last')} AS bench_final_nav,
         {r2('c.cagr * 100')} AS strategy_cagr_pct,
         {r2("(CASE WHEN date_diff('day', c.first_date, c.last_date) = 0 THEN 0.0::DOUBLE WHEN bl.bench_last <= 0 THEN NULL ELSE pow(bl.bench_last / c.base_nav, 1.0::DOUBLE / (CAST(date_diff('day', c.first_date, c.last_date) AS DOUBLE) / 365.25::DOUBLE)) - 1 END) * 100")} AS bench_cagr_pct
  FROM bm JOIN blast bl ON bl.book_id = bm.book_id AND bl.scenario_id = bm.scenario_id
  JOIN cagr_t c ON c.book_id = bm.book_id AND c.scenario_id = bm.scenario_id)"""

BENCHMARK_NAV_SQL = RUN_CTES + _BENCH + """
SELECT book_id, scenario_id, trade_date, bench_nav FROM bench"""

BENCHMARK_METRICS_SQL = RUN_CTES + _BENCH + """
SELECT * FROM bmetrics"""

RUN_SUMMARY_SQL = RUN_CTES + _BENCH + f""",
costs AS (SELECT book_id, scenario_id, coalesce(sum({cents('gross_pnl')}), 0) AS gc,
                 coalesce(sum({cents('slippage_cost')}), 0) AS slc, coalesce(sum({cents('brokerage')}), 0) AS brc,
                 any_value(realism_enabled) AS realism_enabled, any_value(starting_capital) AS starting_capital
          FROM legs_p GROUP BY 1, 2)
SELECT c.book_id, c.scenario_id, k.starting_capital, c.base_nav, {r4('c.final_nav')} AS final_nav,
       {r2(from_cents('o.pnl_c'))} AS total_pnl, {r2('c.cagr * 100')} AS cagr_pct, {r2('c.max_dd')} AS max_dd_pct,
       ra.sharpe, ra.sortino,
       CASE WHEN c.max_dd = 0 THEN 0.0::DOUBLE WHEN c.cagr IS NULL THEN NULL
            ELSE {r4('c.cagr / abs(c.max_dd / 100)')} END AS calmar,
       CASE WHEN o.loss_c = 0 THEN 'inf'::DOUBLE
            ELSE {r4(from_cents('o.win_c') + ' / abs(' + from_cents('o.loss_c') + ')')} END AS profit_factor,
       CASE WHEN o.wins > 0 AND o.losses > 0 THEN {r2('o.avg_win * o.p - o.avg_loss * (1 - o.p)')} END AS expectancy,
       st.max_loss_streak, c.trading_days, o.legs, o.stop_exits, o.scheduled_exits, k.realism_enabled,
       CASE WHEN coalesce(k.realism_enabled, false) THEN {r2(from_cents('k.gc'))} END AS total_gross,
       CASE WHEN coalesce(k.realism_enabled, false) THEN {r2(from_cents('k.slc'))} END AS total_slippage,
       CASE WHEN coalesce(k.realism_enabled, false) THEN {r2(from_cents('k.brc'))} END AS total_brokerage,
       b.beta, b.alpha, b.info_ratio, b.bench_final_nav, b.bench_cagr_pct
FROM cagr_t c JOIN outc2 o USING (book_id, scenario_id) JOIN costs k USING (book_id, scenario_id)
JOIN ratios ra USING (book_id, scenario_id) LEFT JOIN streak st USING (book_id, scenario_id)
LEFT JOIN bmetrics b USING (book_id, scenario_id)"""

PARAMETER_SWEEP_SQL = RUN_CTES + f""",
sweep AS (
  SELECT c.book_id, c.scenario_id, s.target_premium, s.sl_multiplier, {r2('c.cagr * 100')} AS cagr_pct,
         {r2('c.max_dd')} AS max_dd_pct, {r2(from_cents('o.pnl_c'))} AS total_pnl, {r4('c.final_nav')} AS final_nav,
         o.legs
  FROM cagr_t c JOIN outc o USING (book_id, scenario_id) JOIN scenarios s ON s.scenario_id = c.scenario_id)
SELECT * FROM sweep"""

SWEEP_MATRIX_SQL = PARAMETER_SWEEP_SQL.replace("\nSELECT * FROM sweep", "") + """,
cell AS (
  SELECT w.* FROM sweep w JOIN scenarios s ON s.scenario_id = w.scenario_id
  WHERE s.entry_time = '09:20:59' AND s.exit_time = '15:20:59' AND s.lots = 1 AND NOT coalesce(s.realism_enabled, false)
  QUALIFY row_number() OVER (PARTITION BY w.book_id, w.target_premium, w.sl_multiplier ORDER BY w.scenario_id) = 1)
SELECT book_id, target_premium,
       max(CASE WHEN sl_multiplier = 1.3::DOUBLE THEN cagr_pct END) AS sl_1_3,
       max(CASE WHEN sl_multiplier = 1.5::DOUBLE THEN cagr_pct END) AS sl_1_5,
       max(CASE WHEN sl_multiplier = 1.7::DOUBLE THEN cagr_pct END) AS sl_1_7,
       max(CASE WHEN sl_multiplier = 2.0::DOUBLE THEN cagr_pct END) AS sl_2_0
FROM cell GROUP BY book_id, target_premium"""


_GRID = """scenarios AS (
  SELECT row_number() OVER (ORDER BY p, m) AS scenario_id, p AS target_premium, '09:20:59' AS entry_time,
         '15:20:59' AS exit_time, m AS sl_multiplier, 1 AS lots, 100000.0::DOUBLE AS starting_capital,
         100.0::DOUBLE AS base_nav, true AS realism_enabled, 0.005::DOUBLE AS slippage_pct,
         20.0::DOUBLE AS brokerage_per_leg, 0.06::DOUBLE AS risk_free_rate
  FROM (SELECT unnest([40, 45, 50, 55, 60])::DOUBLE AS p), (SELECT unnest([1.3, 1.5, 1.7, 2.0])::DOUBLE AS m)
)"""


def _under_grid(sql: str) -> str:
    """The same query over the default sweep grid instead of the scenarios table."""
    return sql.replace("WITH tagged", f"WITH {_GRID},\ntagged", 1)


# Results of every book under each pair of premium and multiplier.
CUSTOM_SWEEP_SQL = _under_grid(PARAMETER_SWEEP_SQL).replace("SELECT * FROM sweep", "SELECT * EXCLUDE (scenario_id) FROM sweep")

# Share of legs that stop out per book and multiplier.
STOP_SENSITIVITY_SQL = _under_grid(LEDGER_CTES) + """
SELECT book_id, sl_multiplier, count(*) AS legs, count(stop_time) AS stopped_legs,
       count(stop_time) / count(*) AS stop_share
FROM exits GROUP BY book_id, sl_multiplier"""

# Unbroken runs of days below the NAV peak.
DRAWDOWN_PERIODS_SQL = RUN_CTES + f""",
marked AS (
  SELECT *, lag(trade_date) OVER ({_W}) AS before, lead(trade_date) OVER ({_W}) AS after,
         count(CASE WHEN peak_nav - nav < 1e-9 THEN 1 END) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS episode
  FROM series),
under AS (
  SELECT *, min(nav) OVER (PARTITION BY book_id, scenario_id, episode) AS low
  FROM marked WHERE peak_nav - nav >= 1e-9)
SELECT book_id, scenario_id, min(before) AS peak_date, min(trade_date) FILTER (nav - low < 1e-9) AS trough_date,
       CASE WHEN NOT bool_or(after IS NULL) THEN max(after) END AS recovery_date,
       CASE WHEN max(peak_nav) > 0 THEN (min(nav) - max(peak_nav)) / max(peak_nav) * 100 END AS depth_pct
FROM under GROUP BY book_id, scenario_id, episode"""

# The best parameter set of all earlier months, and what it earned in each month.
WALK_FORWARD_SQL = RUN_CTES + """,
monthly AS (
  SELECT book_id, scenario_id, strftime(trade_date, '%Y-%m') AS month, sum(daily_cents) AS c
  FROM daily GROUP BY ALL),
tried AS (
  SELECT m.book_id, m.month, s.scenario_id, s.target_premium, s.sl_multiplier,
         (SELECT sum(c) FROM monthly p WHERE p.book_id = m.book_id AND p.scenario_id = s.scenario_id
            AND p.month < m.month) / 100 / s.lots AS past_pnl,
         coalesce((SELECT sum(c) FROM monthly p WHERE p.book_id = m.book_id AND p.scenario_id = s.scenario_id
            AND p.month = m.month), 0) / 100 / s.lots AS month_pnl
  FROM (SELECT DISTINCT book_id, month FROM monthly) m, scenarios s),
ranked AS (
  SELECT *, max(month_pnl) OVER (PARTITION BY book_id, month) AS best_pnl,
         row_number() OVER (PARTITION BY book_id, month ORDER BY past_pnl DESC, scenario_id) AS n
  FROM tried WHERE past_pnl IS NOT NULL)
SELECT book_id, month, scenario_id, target_premium, sl_multiplier, past_pnl, month_pnl, best_pnl FROM ranked WHERE n = 1"""
