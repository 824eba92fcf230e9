"""Valuing legs, running P&L, capital, margin and market context.

Every leg is a short sale: gross P&L is entry value minus exit value. Values
round prices to cents first, then round the product (half to even, as on
doubles). Costs (slippage on stop exits, brokerage on every leg) apply only
when the scenario has ``realism_enabled``.

Running sums are taken over whole cents (bigint), so totals do not depend on
the order in which Spark combines partial sums. Windows are partitioned by
(book, scenario); each such partition holds at most two legs per trading
day, so its size is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwise.functions.calendar import is_wednesday
from legwise.functions.numeric import cents, from_cents, r2, r4
from legwise.functions.timeofday import minute_key
from legwise.operators.exits import STOP_LOSS
from legwise.session import broadcast_if_small

RUN_KEY = ["book_id", "scenario_id"]


def leg_values(legs: DataFrame, books: DataFrame, books_small: bool | None = None) -> DataFrame:
    """Quantity, entry/exit value, gross, costs, net and % P&L per leg.

    ``legs`` carry the resolved exit and the scenario parameters.
    """
    lots = broadcast_if_small(books.select("book_id", "lot_size"), small=books_small)
    realism = F.coalesce(F.col("realism_enabled"), F.lit(False))
    q = F.col("quantity")
    df = legs.join(lots, "book_id").withColumn("quantity", (F.col("lots") * F.col("lot_size")).cast("int"))
    df = df.withColumns({
        "entry_value": r2(r2("entry_price") * q),
        "exit_value": r2(r2("exit_price") * q),
        "slippage_cost": F.when(realism & (F.col("exit_reason") == STOP_LOSS),
                                r2(F.col("exit_price") * F.col("slippage_pct") * q)).otherwise(F.lit(0.0)),
        "brokerage": F.when(realism, F.col("brokerage_per_leg")).otherwise(F.lit(0.0)),
    })
    df = df.withColumn("gross_pnl", r2(F.col("entry_value") - F.col("exit_value")))
    return df.withColumns({
        "pct_pnl": r2(F.try_divide(F.col("gross_pnl"), F.col("entry_value")) * F.lit(100.0)),
        "net_pnl": F.when(realism, r2(F.col("gross_pnl") - F.col("slippage_cost") - F.col("brokerage")))
                    .otherwise(F.col("gross_pnl")),
    })


def ledger_order_window() -> Window:
    """Ledger order within a run: trade date, then PE before CE."""
    return Window.partitionBy(*RUN_KEY).orderBy(F.col("trade_date").asc(), F.col("option_type").desc())


def running_pnl(values: DataFrame) -> DataFrame:
    """``leg_seq``, ``cumulative_pnl``, ``available_capital`` and ``day_margin``.

    cumulative_pnl sums non-null net P&L in ledger order and is NULL on a leg
    without net P&L. available_capital is starting capital plus all net P&L
    up to the end of the leg's day (a RANGE frame over the date), so both
    legs of a day share it. day_margin is the day's total entry value.
    """
    by_leg = ledger_order_window()
    through_leg = by_leg.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_day = Window.partitionBy(*RUN_KEY).orderBy("trade_date")
    through_day = by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = by_day.rangeBetween(Window.currentRow, Window.currentRow)
    net_cents = cents("net_pnl")
    return values.withColumns({
        "leg_seq": F.row_number().over(by_leg).cast("bigint"),
        "cumulative_pnl": F.when(F.col("net_pnl").isNotNull(), r2(from_cents(F.sum(net_cents).over(through_leg)))),
        "available_capital": r2(F.col("starting_capital")
                                + from_cents(F.sum(F.coalesce(net_cents, F.lit(0))).over(through_day))),
        "day_margin": from_cents(F.sum(cents("entry_value")).over(same_day)),
    })


def leg_context(legs: DataFrame, clean_spot: DataFrame) -> DataFrame:
    """Spot at the entry minute, moneyness, margin flag and expiry flag.

    Spot is matched exactly on (book, date, entry minute); a missing minute
    leaves NULL. Moneyness is positive in the money for both sides and NULL
    unless spot > 0. The margin flag only marks days whose total entry value
    exceeds starting capital; no trade is blocked.
    """
    spot = clean_spot.select("book_id", "trade_date", F.col("bar_minute").alias("_minute"), "underlying_close")
    df = legs.withColumn("_minute", minute_key("entry_time")).join(
        spot, ["book_id", "trade_date", "_minute"], "left").drop("_minute")
    s = F.col("underlying_close")
    k = F.col("strike").cast("double")
    money = F.when(s > 0, F.when(F.col("option_type") == "CE", (s - k) / s).otherwise((k - s) / s))
    return df.withColumns({
        "moneyness": r4(money),
        "margin_exceeded": F.col("day_margin") > F.col("starting_capital"),
        "is_expiry_day": is_wednesday("trade_date"),
    })


LEDGER_COLUMNS = [
    "book_id", "scenario_id", "leg_seq", "trade_date", "entry_time", "exit_date", "exit_time", "ticker",
    "strike", "option_type", "entry_price", "exit_price", "quantity", "entry_value", "exit_value",
    "gross_pnl", "net_pnl", "slippage_cost", "brokerage", "cumulative_pnl", "available_capital",
    "underlying_close", "moneyness", "margin_exceeded", "exit_reason", "is_expiry_day", "pct_pnl",
]


def ledger_columns(legs: DataFrame) -> DataFrame:
    """The 27 published ledger columns; prices shown rounded to cents."""
    return legs.select(
        "book_id", "scenario_id", "leg_seq", "trade_date", "entry_time",
        F.col("trade_date").alias("exit_date"), "exit_time", "ticker", "strike", "option_type",
        r2("entry_price").alias("entry_price"), r2("exit_price").alias("exit_price"), "quantity",
        "entry_value", "exit_value", "gross_pnl", "net_pnl", "slippage_cost", "brokerage", "cumulative_pnl",
        "available_capital", "underlying_close", "moneyness", "margin_exceeded", "exit_reason",
        "is_expiry_day", "pct_pnl")
