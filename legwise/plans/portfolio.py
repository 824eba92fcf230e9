"""All books traded from one account per scenario: its results, and the most money tied up at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwise.functions.numeric import cents, from_cents, r2, r4
from legwise.operators.bars import CONTRACT_DAY
from legwise.operators.equity import equity_series, pnl_basis
from legwise.operators.exits import price_paths

ACCOUNT_DAY = ["scenario_id", "trade_date"]
# Costs are summed in millionths, so that no order of adding changes them.
MILLION = 1_000_000


def cost_changes(legs: DataFrame, bars: DataFrame) -> DataFrame:
    """(scenario_id, trade_date, bar_time, change): how the cost of buying back open legs moves.

    A leg costs its quantity times its latest close from its entry until just
    before its exit. Each new close changes the sum by the difference to the one
    before, and the exit takes the last one out, so legs need not meet.
    """
    open_bars = F.filter("path", lambda b: (b["bar_time"] >= F.col("entry_time")) & b["close"].isNotNull()
                         & F.when(F.col("exit_time").isNull(), b["bar_time"] <= F.col("session_exit"))
                         .otherwise(b["bar_time"] < F.col("exit_time")))
    held = (legs.join(price_paths(bars, ["close"]), CONTRACT_DAY)
            .select(*ACCOUNT_DAY, "exit_time", "quantity", open_bars.alias("seen")))
    costs = held.select(*ACCOUNT_DAY, F.concat("seen.bar_time", F.array("exit_time")).alias("times"), F.transform(
        "seen", lambda b: F.rint(b["close"] * F.col("quantity") * MILLION).cast("bigint")).alias("costs"))
    nothing = F.array(F.lit(0).cast("bigint"))
    changes = F.zip_with(F.concat("costs", nothing), F.concat(nothing, "costs"), lambda now, before: now - before)
    events = costs.select(*ACCOUNT_DAY, F.explode(F.arrays_zip("times", changes.alias("changes"))).alias("event"))
    return events.select(*ACCOUNT_DAY, F.col("event.times").alias("bar_time"), F.col("event.changes").alias("change"))


def peak_costs(legs: DataFrame, bars: DataFrame) -> DataFrame:
    """Per account and day the highest cost of its open legs, and when it was first reached."""
    entries = legs.select(*ACCOUNT_DAY, F.col("entry_time").alias("bar_time"), F.lit(0).cast("bigint").alias("change"))
    changes = (cost_changes(legs, bars).where(F.col("bar_time").isNotNull()).unionByName(entries)
               .groupBy(*ACCOUNT_DAY, "bar_time").agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy(*ACCOUNT_DAY).orderBy("bar_time").rowsBetween(Window.unboundedPreceding, 0)
    cost = r2(F.sum("change").over(so_far) / F.lit(float(MILLION)))
    return (changes.select(*ACCOUNT_DAY, "bar_time", cost.alias("cost"))
            .groupBy(*ACCOUNT_DAY).agg(F.min(F.struct((-F.col("cost")).alias("order"), "bar_time", "cost")).alias("peak"))
            .select(*ACCOUNT_DAY, F.col("peak.cost").alias("peak_cost"), F.col("peak.bar_time").alias("peak_time")))


def portfolio_results(legs: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per account and day, from valued legs of all books and the bars of their contracts.

    The account starts with the scenario's capital for each book that it trades.
    """
    capital = legs.groupBy("scenario_id").agg(
        (F.first("starting_capital") * F.count_distinct("book_id")).alias("starting_capital"),
        F.first("base_nav").alias("base_nav"))
    daily = (legs.groupBy(*ACCOUNT_DAY)
             .agg(F.count_distinct("book_id").alias("books"), F.count("*").alias("legs"),
                  F.coalesce(F.sum(cents(pnl_basis())), F.lit(0)).alias("daily_cents"))
             .withColumn("daily_pnl", from_cents("daily_cents")).join(capital, "scenario_id"))
    return equity_series(daily, ["scenario_id"]).join(peak_costs(legs, bars), ACCOUNT_DAY).select(
        *ACCOUNT_DAY, "books", "legs", "daily_pnl", r4("nav").alias("nav"), r4("drawdown_pct").alias("drawdown_pct"),
        "peak_cost", "peak_time")
