"""legwise: intraday option-strategy backtests as Spark DataFrame jobs.

The library evaluates a short-strangle strategy over one-minute option bars:
each day it sells the call and the put whose entry-time price is nearest a
target premium and buys each back at a stop-loss or at a scheduled exit time.
From the resulting trade ledger it derives NAV, drawdown, risk ratios, P&L
attribution, benchmark comparisons and parameter sweeps.

Every step is a ``DataFrame -> DataFrame`` transformation built from native
Spark column expressions, so many underlyings ("books"), years and parameter
sets ("scenarios") run as one distributed plan. Parameters travel as rows of a
scenario table, never as driver-side loops.
"""

__version__ = "0.1.0"
