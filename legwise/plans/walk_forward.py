"""Choosing parameters month by month from earlier results only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwise.functions.numeric import from_cents


def walk_forward(daily: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per book and month, the parameter set with the best result so far and what it then earned.

    ``daily`` has daily_cents per book, scenario and trading day. Results are
    per lot. A scenario is a candidate once it has traded in an earlier month;
    equal results go to the smallest scenario_id. The tables here have one row
    per book, scenario and month.
    """
    month = F.date_format("trade_date", "yyyy-MM")
    monthly = daily.groupBy("book_id", "scenario_id", month.alias("month")).agg(F.sum("daily_cents").alias("cents"))
    traded = monthly.groupBy("book_id", "scenario_id").agg(F.min("month").alias("first_month"))
    every = traded.join(monthly.select("book_id", "month").distinct(), "book_id").where("month >= first_month")
    before = (Window.partitionBy("book_id", "scenario_id").orderBy("month")
              .rowsBetween(Window.unboundedPreceding, -1))
    lots = scenarios.select("scenario_id", "lots", "target_premium", "sl_multiplier")
    candidates = (every.join(monthly, ["book_id", "scenario_id", "month"], "left").join(lots, "scenario_id")
                  .withColumn("month_pnl", from_cents(F.coalesce("cents", F.lit(0))) / F.col("lots"))
                  .withColumn("past_pnl", from_cents(F.sum("cents").over(before)) / F.col("lots"))
                  .where("month > first_month"))
    of_month = Window.partitionBy("book_id", "month")
    best_first = of_month.orderBy(F.desc("past_pnl"), "scenario_id")
    return (candidates.withColumn("best_pnl", F.max("month_pnl").over(of_month))
            .withColumn("_rank", F.row_number().over(best_first)).where("_rank = 1")
            .select("book_id", "month", "scenario_id", "target_premium", "sl_multiplier", "past_pnl", "month_pnl",
                    "best_pnl"))
