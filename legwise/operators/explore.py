"""Exploration tables: selections, top-k lists, histograms, profiles, checks.

Top-k lists use ``row_number`` per run, which Spark turns into a
group-limited window (only k rows per run survive each partition), and the
limit is the feature itself (a k-best report), not a cap on the data.
Histograms are bin tables (bin number, edges, count) computed as one
aggregate per run after a per-run min/max.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwise.functions.numeric import cents, from_cents, r2

RUN_KEY = ["book_id", "scenario_id"]
HISTOGRAM_BINS = 30


def filter_trades(ledger: DataFrame, sides: Sequence[str] = (), reasons: Sequence[str] = (),
                  day_type: str = "all") -> DataFrame:
    """Legs by side, exit reason and day type; an empty list means no filter.

    A non-empty reason list drops open legs (their reason is NULL).
    ``day_type`` is 'all', 'expiry' or 'non_expiry'.
    """
    df = ledger
    if sides:
        df = df.where(F.col("option_type").isin(list(sides)))
    if reasons:
        df = df.where(F.col("exit_reason").isin(list(reasons)))
    if day_type == "expiry":
        df = df.where(F.col("is_expiry_day"))
    elif day_type == "non_expiry":
        df = df.where(~F.col("is_expiry_day"))
    elif day_type != "all":
        raise ValueError(f"day_type must be 'all', 'expiry' or 'non_expiry', not {day_type!r}")
    return df.select(*RUN_KEY, "trade_date", "option_type", "leg_seq", "exit_reason", "net_pnl")


def sample_trades(ledger: DataFrame, n: int = 10) -> DataFrame:
    """The first n legs of every run, in ledger order."""
    return ledger.where(F.col("leg_seq") <= n).select(
        *RUN_KEY, "leg_seq", "trade_date", "option_type", "ticker", "entry_price", "exit_price",
        "exit_reason", "net_pnl")


def extreme_trades(legs: DataFrame, k: int = 5) -> DataFrame:
    """k largest ('top') and k smallest ('bottom') legs by pnl; ties to the earlier leg."""
    priced = legs.where(F.col("pnl").isNotNull())
    cols = [*RUN_KEY, "leg_seq", "trade_date", "option_type", "ticker", "pnl"]
    out = None
    for label, order in (("top", F.col("pnl").desc()), ("bottom", F.col("pnl").asc())):
        w = Window.partitionBy(*RUN_KEY).orderBy(order, F.col("leg_seq").asc())
        part = (priced.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                .select(*RUN_KEY, F.lit(label).alias("side_list"), "rank", *cols[2:]))
        out = part if out is None else out.unionByName(part)
    return out


def extreme_days(daily: DataFrame, k: int = 5) -> DataFrame:
    """k best ('top') and k worst ('bottom') days by daily pnl; ties to the earlier date."""
    out = None
    for label, order in (("top", F.col("daily_pnl").desc()), ("bottom", F.col("daily_pnl").asc())):
        w = Window.partitionBy(*RUN_KEY).orderBy(order, F.col("trade_date").asc())
        part = (daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                .select(*RUN_KEY, F.lit(label).alias("side_list"), "rank", "trade_date", "daily_pnl"))
        out = part if out is None else out.unionByName(part)
    return out


def equity_head_tail(curve: DataFrame, n: int = 10) -> DataFrame:
    """First and last n equity rows per run; with under 2n days a row is in both."""
    out = None
    for label, order in (("head", F.col("trade_date").asc()), ("tail", F.col("trade_date").desc())):
        w = Window.partitionBy(*RUN_KEY).orderBy(order)
        part = (curve.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
                .select(*RUN_KEY, F.lit(label).alias("part"), "trade_date", "nav", "drawdown_pct"))
        out = part if out is None else out.unionByName(part)
    return out


def legs_per_day(ledger: DataFrame) -> DataFrame:
    """How many days of a run have one leg and how many have two."""
    per_day = ledger.groupBy(*RUN_KEY, "trade_date").agg(F.count("*").cast("int").alias("legs"))
    return per_day.groupBy(*RUN_KEY, "legs").agg(F.count("*").alias("days"))


def margin_utilization(legs: DataFrame) -> DataFrame:
    """Daily entry value as a percentage of starting capital (legs carry run parameters)."""
    d = legs.groupBy(*RUN_KEY, "trade_date", "starting_capital").agg(F.sum(cents("entry_value")).alias("_c"))
    return d.select(*RUN_KEY, "trade_date",
                    r2(from_cents("_c") / F.col("starting_capital") * F.lit(100.0)).alias("margin_pct"))


def histogram(df: DataFrame, value: Column, count_name: str, bins: int = HISTOGRAM_BINS,
              keys: Sequence[str] = RUN_KEY) -> DataFrame:
    """Equal-width bins from the run's min to max; the maximum falls in the last bin.

    When min = max every value is in bin 1, the only bin. Only non-empty
    bins are returned, with their edges and counts.
    """
    v = df.select(*keys, value.alias("_x")).where(F.col("_x").isNotNull())
    bounds = v.groupBy(*keys).agg(F.min("_x").alias("lo"), F.max("_x").alias("hi"))
    lo, hi = F.col("lo"), F.col("hi")
    raw_bin = F.floor(F.lit(bins) * (F.col("_x") - lo) / (hi - lo)).cast("int") + F.lit(1)
    b = F.when(lo == hi, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    counted = v.join(bounds, list(keys)).groupBy(*keys, "lo", "hi", b.alias("bin")).agg(F.count("*").alias(count_name))
    width = (hi - lo) / F.lit(float(bins))
    return counted.select(
        *keys, "bin",
        F.when(lo == hi, lo).otherwise(lo + (F.col("bin") - 1) * width).alias("bin_lo"),
        F.when(lo == hi, hi).otherwise(lo + F.col("bin") * width).alias("bin_hi"),
        count_name)


def pnl_histogram(legs: DataFrame) -> DataFrame:
    return histogram(legs, F.col("pnl"), "legs")


def return_histogram(returns: DataFrame) -> DataFrame:
    return histogram(returns, F.col("ret") * F.lit(100.0), "days")


def reconcile_pnl(saved_trades: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Booked gross P&L of stored trades against (entry - exit) x quantity."""
    t = saved_trades.where(F.col("exit_price").isNotNull())
    expected = r2((F.col("entry_price") - F.col("exit_price")) * F.col("quantity"))
    booked = F.col("gross_pnl")
    return t.select("trade_id", "run_id", expected.alias("expected_gross"), booked.alias("booked_gross"),
                    (booked.isNull() | (F.abs(expected - booked) > F.lit(tolerance))).alias("mismatch"))


def bar_profile(clean_bars: DataFrame, clean_spot: DataFrame) -> DataFrame:
    """Per book: clean bar count, distinct days, first and last bar time, clean spot rows."""
    bars = clean_bars.groupBy("book_id").agg(
        F.count("*").alias("bar_count"), F.count_distinct("trade_date").alias("trade_days"),
        F.min("bar_time").alias("first_bar_time"), F.max("bar_time").alias("last_bar_time"))
    spot = clean_spot.groupBy("book_id").agg(F.count("*").alias("spot_rows"))
    return bars.join(spot, "book_id", "left").withColumn("spot_rows", F.coalesce(F.col("spot_rows"), F.lit(0)).cast("bigint"))
