"""Minutes without a bar of a held contract: a thin market, or a delivery that lacks bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwise.functions.timeofday import minute_of_day
from legwise.operators.bars import CONTRACT_DAY

BOOK_DAY = ["book_id", "trade_date"]


def complete_stretches(accepted: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per book and day ``complete``, the stretches (from, to) of which all bars arrived.

    ``accepted`` are the different bars that arrived at any time of the day. They
    are counted by minute before they meet the deliveries.
    """
    arrived = accepted.groupBy(*BOOK_DAY, minute_of_day("bar_time").alias("minute")).agg(F.count("*").alias("bars"))
    stretches = deliveries.select("delivery_id", *BOOK_DAY, "bars_sent", minute_of_day("first_minute").alias("from"),
                                  minute_of_day("last_minute").alias("to"))
    within = F.when(F.col("minute").between(F.col("from"), F.col("to")), F.col("bars")).otherwise(0)
    counted = (stretches.join(arrived, BOOK_DAY, "left").groupBy(*stretches.columns)
               .agg(F.coalesce(F.sum(within), F.lit(0)).alias("arrived")).where(F.col("arrived") >= F.col("bars_sent")))
    return counted.groupBy(*BOOK_DAY).agg(F.collect_list(F.struct("from", "to")).alias("complete"))


def longest_run(minutes: str) -> Column:
    """Length of the longest stretch of consecutive numbers in a sorted array."""
    start = F.struct(F.lit(-2).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("longest"))

    def following(so_far: Column, minute: Column) -> Column:
        run = F.when(minute == so_far["last"] + 1, so_far["run"] + 1).otherwise(1)
        return F.struct(minute.alias("last"), run.alias("run"), F.greatest(so_far["longest"], run).alias("longest"))

    return F.aggregate(minutes, start, following, lambda end: end["longest"])


def data_gaps(exits: DataFrame, bars: DataFrame, accepted: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per book and day with legs: minutes held, gaps of either kind and the longest gap.

    ``exits`` are resolved legs, ``bars`` the clean bars of their contracts. A
    minute counts once however many legs hold the contract then. The minutes of a
    contract and day are arrays, so gaps are found without a row for each minute.
    """
    span = F.struct(minute_of_day("entry_time").alias("from"),
                    minute_of_day(F.coalesce("exit_time", "session_exit")).alias("to"))
    spans = exits.select(*CONTRACT_DAY, span.alias("span")).where("span.from <= span.to")
    held = spans.groupBy(*CONTRACT_DAY).agg(F.collect_set("span").alias("spans")).withColumn(
        "held", F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["from"], s["to"])))))
    seen = bars.groupBy(*CONTRACT_DAY).agg(F.collect_set(minute_of_day("bar_minute")).alias("seen"))
    missed = F.array_sort(F.array_except("held", F.coalesce("seen", F.array().cast("array<int>"))))
    gaps = (held.join(seen, CONTRACT_DAY, "left").select(*BOOK_DAY, F.size("held").alias("n_held"), missed.alias("gaps"))
            .join(complete_stretches(accepted, deliveries), BOOK_DAY, "left"))
    thin = F.size(F.filter("gaps", lambda m: F.exists("complete", lambda s: m.between(s["from"], s["to"]))))
    counted = gaps.select(*BOOK_DAY, "n_held", F.size("gaps").alias("n_gaps"), longest_run("gaps").alias("run"),
                          F.when(F.col("complete").isNull(), 0).otherwise(thin).alias("n_thin"))
    return counted.groupBy(*BOOK_DAY).agg(
        F.sum("n_held").alias("held_minutes"), F.sum("n_thin").alias("thin_minutes"),
        F.sum(F.col("n_gaps") - F.col("n_thin")).alias("missing_minutes"),
        F.max("run").cast("bigint").alias("longest_gap"))
