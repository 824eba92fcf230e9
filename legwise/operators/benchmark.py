"""Buy-and-hold benchmark of the underlying and its comparison with the strategy.

The benchmark NAV spans every clean spot date of the book, sampled once a
day at the scenario's entry minute. When no date of the book has a price at
that minute, each date's earliest non-null close is used instead (an
all-or-nothing fallback per book and minute).

Scenario parameters reach the spot rows through the distinct entry minutes
(a handful of values), exploded onto the daily fallback rows, and a
broadcast join on the minute; no cross product of books and scenarios is
materialised beyond one row per book, scenario and date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwise.functions.numeric import r2, r4
from legwise.functions.timeofday import minute_key
from legwise.operators.risk import cagr_expr
from legwise.session import broadcast_if_small

RUN_KEY = ["book_id", "scenario_id"]
ANNUALISATION_DAYS = 252.0


def _sqrt252() -> Column:
    return F.sqrt(F.lit(ANNUALISATION_DAYS))


def daily_benchmark_prices(clean_spot: DataFrame, minutes: Sequence[str]) -> DataFrame:
    """(book, minute, date, price) for every book and requested entry minute."""
    priced = clean_spot.where(F.col("underlying_close").isNotNull())
    at_minute = (priced.where(F.col("bar_minute").isin(list(minutes)))
                 .select("book_id", F.col("bar_minute").alias("minute"), "trade_date",
                         F.col("underlying_close").alias("price")))
    covered = at_minute.select("book_id", "minute").distinct()
    first_of_day = priced.groupBy("book_id", "trade_date").agg(
        F.min_by("underlying_close", "ts").alias("price"))
    fallback = (first_of_day.withColumn("minute", F.explode(F.array(*[F.lit(m) for m in minutes])))
                .join(covered, ["book_id", "minute"], "left_anti"))
    return at_minute.unionByName(fallback.select("book_id", "minute", "trade_date", "price"))


def benchmark_nav(clean_spot: DataFrame, scenarios: DataFrame, minutes: Sequence[str],
                  scenarios_small: bool | None = None) -> DataFrame:
    """bench_nav = base_nav x price / first date's price, per book, scenario and date."""
    params = broadcast_if_small(scenarios.select("scenario_id", "base_nav", minute_key("entry_time").alias("minute")),
                                small=scenarios_small)
    prices = daily_benchmark_prices(clean_spot, minutes).join(params, "minute")
    w = Window.partitionBy(*RUN_KEY).orderBy("trade_date")
    first_price = F.first("price").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return prices.select(*RUN_KEY, "trade_date", (F.col("base_nav") * F.col("price") / first_price).alias("bench_nav"))


def benchmark_metrics(series: DataFrame, bench: DataFrame, extent: DataFrame) -> DataFrame:
    """Beta, alpha, information ratio and final NAVs / CAGRs against buy-and-hold.

    Returns are taken after the inner join on date; only dates where both
    returns exist are used. Runs with under two shared dates have no row.
    """
    j = series.select(*RUN_KEY, "trade_date", "nav", "risk_free_rate").join(bench, [*RUN_KEY, "trade_date"])
    w = Window.partitionBy(*RUN_KEY).orderBy("trade_date")
    j = (j.withColumn("s", F.try_divide(F.col("nav"), F.lag("nav").over(w)) - F.lit(1.0))
         .withColumn("b", F.try_divide(F.col("bench_nav"), F.lag("bench_nav").over(w)) - F.lit(1.0)))
    both = F.col("s").isNotNull() & F.col("b").isNotNull()
    s = F.when(both, F.col("s"))
    b = F.when(both, F.col("b"))
    agg = j.groupBy(*RUN_KEY, "risk_free_rate").agg(
        F.count("*").alias("shared"), F.covar_samp(s, b).alias("cov"), F.var_samp(b).alias("var_b"),
        F.avg(s).alias("mean_s"), F.avg(b).alias("mean_b"),
        F.avg(s - b).alias("mean_t"), F.stddev_samp(s - b).alias("std_t"))
    last_bench = bench.groupBy(*RUN_KEY).agg(F.max_by("bench_nav", "trade_date").alias("bench_last"))
    beta = F.when(F.col("var_b") > 0, F.col("cov") / F.col("var_b")).otherwise(F.lit(0.0))
    f = F.col("risk_free_rate") / F.lit(252.0)
    alpha = F.lit(252.0) * (F.col("mean_s") - f - F.col("beta") * (F.col("mean_b") - f))
    info = F.when(F.col("std_t") > 0, F.col("mean_t") / F.col("std_t") * _sqrt252()).otherwise(F.lit(0.0))
    cagr_s = cagr_expr(F.col("final_nav"), F.col("base_nav"), F.col("first_date"), F.col("last_date"))
    cagr_b = cagr_expr(F.col("bench_last"), F.col("base_nav"), F.col("first_date"), F.col("last_date"))
    return (agg.where(F.col("shared") >= 2).withColumn("beta", beta)
            .join(last_bench, RUN_KEY).join(extent, RUN_KEY)
            .select(*RUN_KEY, r4("beta").alias("beta"), r4(alpha).alias("alpha"), r4(info).alias("info_ratio"),
                    r4("final_nav").alias("strategy_final_nav"), r4("bench_last").alias("bench_final_nav"),
                    r2(cagr_s * F.lit(100.0)).alias("strategy_cagr_pct"),
                    r2(cagr_b * F.lit(100.0)).alias("bench_cagr_pct")))
