"""Strike selection: which contracts are sold each day.

Per book, scenario, trade date and side the contract whose close at the
scenario's entry time is nearest the target premium is sold. The choice only
depends on (entry_time, target_premium), so it is ranked once per distinct
pair and then fanned out to every scenario sharing it: a stop-multiplier
grid does not multiply the ranking work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwise.session import broadcast_if_small

SIDES = ["CE", "PE"]

LEG_KEY = ["book_id", "scenario_id", "trade_date", "option_type"]


def rank_entry_candidates(entry_bars: DataFrame, selection_keys: DataFrame, keys_small: bool | None = None) -> DataFrame:
    """Best contract per (book, date, side, entry_time, target_premium).

    Distance is abs(close - target), unrounded and unbounded; a NULL close
    ranks last. Ties go to the higher strike for calls and the lower strike
    for puts, then to the smaller ticker, so the pick is deterministic.
    Side is the bar's ``call_put`` text; only exactly 'CE' or 'PE' count.
    """
    keys = broadcast_if_small(selection_keys, small=keys_small)
    cand = (entry_bars.where(F.col("call_put").isin(SIDES))
            .join(keys, entry_bars["bar_time"] == keys["entry_time"])
            .withColumn("dist", F.abs(F.col("close") - F.col("target_premium"))))
    tie = F.when(F.col("call_put") == "CE", -F.col("strike")).otherwise(F.col("strike"))
    best_first = (Window.partitionBy("book_id", "trade_date", "call_put", "entry_time", "target_premium")
                  .orderBy(F.col("dist").asc_nulls_last(), tie.asc_nulls_last(), F.col("ticker").asc()))
    return (cand.withColumn("_rank", F.row_number().over(best_first))
            .where(F.col("_rank") == 1)
            .select("book_id", "trade_date", F.col("call_put").alias("option_type"), "ticker", "strike",
                    "entry_time", "target_premium", F.col("close").alias("entry_price")))


def select_strikes(entry_bars: DataFrame, scenarios: DataFrame, scenarios_small: bool | None = None) -> DataFrame:
    """One leg per (book, scenario, date, side) that has an entry-time bar.

    ``entry_bars`` are clean bars restricted to the scenarios' entry times.
    The scenario's parameters are carried on the leg for the later steps; its
    scheduled exit time becomes ``session_exit``.
    """
    picks = rank_entry_candidates(entry_bars, scenarios.select("entry_time", "target_premium").distinct(),
                                  scenarios_small)
    params = scenarios.drop("note").withColumnRenamed("exit_time", "session_exit")
    return picks.join(broadcast_if_small(params, small=scenarios_small), ["entry_time", "target_premium"])
