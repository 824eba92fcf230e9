"""How often the parameter set that was best on some days disappoints on the others."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwise.functions.numeric import from_cents

BLOCKS = 8
# Each choice of half of the blocks as the past, one bit for each block.
SPLITS = [sum(1 << b for b in past) for past in combinations(range(BLOCKS), BLOCKS // 2)]


def sweep_overfitting(daily: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per book the share of splits whose best scenario does worse than the median afterwards.

    ``daily`` has daily_cents per book, scenario and trading day. Days are cut into
    blocks first, and every split adds up the few sums per block instead of days.
    Results are per lot; equal ones go to the smallest scenario_id.
    """
    by_date = Window.partitionBy("book_id").orderBy("trade_date")
    days = daily.select("book_id", "trade_date").distinct()
    counts = days.groupBy("book_id").agg(F.count("*").alias("days")).where(F.col("days") >= BLOCKS)
    blocks = (days.withColumn("day", F.row_number().over(by_date) - 1).join(counts, "book_id")
              .withColumn("block", F.floor(BLOCKS * F.col("day") / F.col("days"))))
    sums = [F.coalesce(F.sum(F.when(F.col("block") == b, F.col("daily_cents"))), F.lit(0)).alias(f"block_{b}")
            for b in range(BLOCKS)]
    candidates = (daily.join(blocks, ["book_id", "trade_date"]).groupBy("book_id", "days", "scenario_id").agg(*sums)
                  .join(scenarios.select("scenario_id", "lots"), "scenario_id"))

    def result(past: bool) -> Column:
        chosen = [F.when((F.col("past").bitwiseAND(1 << b) != 0) == F.lit(past), F.col(f"block_{b}")).otherwise(0)
                  for b in range(BLOCKS)]
        return from_cents(sum(chosen[1:], chosen[0])) / F.col("lots")

    results = (candidates.withColumn("past", F.explode(F.array(*map(F.lit, SPLITS))))
               .select("book_id", "days", "past", "scenario_id", result(True).alias("past_pnl"),
                       result(False).alias("future_pnl")))
    choice = F.min(F.struct((0 - F.col("past_pnl")).alias("order"), "scenario_id", "past_pnl", "future_pnl"))
    splits = results.groupBy("book_id", "days", "past").agg(
        choice.alias("choice"), F.median("future_pnl").alias("median"), F.count("*").alias("candidates"))
    overfit = F.count_if(F.col("choice.future_pnl") < F.col("median"))
    return splits.groupBy("book_id", "days").agg(
        F.first("candidates").alias("candidates"), overfit.alias("overfit_splits"),
        (overfit / len(SPLITS)).alias("overfit_share"), F.avg("choice.past_pnl").alias("past_pnl"),
        F.avg("choice.future_pnl").alias("future_pnl"))
