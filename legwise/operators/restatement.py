"""What corrected bars changed: the legs before and after the vendor re-sent them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwise.functions.numeric import r2
from legwise.operators.equity import pnl_basis

LEG_KEY = ["book_id", "scenario_id", "trade_date", "option_type"]


def restated_trades(first: DataFrame, last: DataFrame) -> DataFrame:
    """Legs that differ between two versions of valued legs in contract, entry or exit.

    Prices are compared in cents. A leg that one version lacks differs too; its
    columns of that version are NULL.
    """
    compared = F.struct("ticker", r2("entry_price").alias("entry"), "exit_time", r2("exit_price").alias("exit"),
                        "exit_reason")

    def version(legs: DataFrame, name: str) -> DataFrame:
        return legs.select(*LEG_KEY, compared.alias(f"_{name}"), F.col("ticker").alias(f"{name}_ticker"),
                           F.col("exit_reason").alias(f"{name}_exit_reason"), pnl_basis().alias(f"{name}_pnl"))

    both = version(first, "first").join(version(last, "last"), LEG_KEY, "full")
    return both.where(~F.col("_first").eqNullSafe(F.col("_last"))).select(
        *LEG_KEY, "first_ticker", "last_ticker", "first_exit_reason", "last_exit_reason", "first_pnl", "last_pnl",
        r2(F.col("last_pnl") - F.col("first_pnl")).alias("pnl_change"))
