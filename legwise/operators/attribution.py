"""P&L attribution: by side, day type, weekday, volatility regime, moneyness.

Each table is one grouped aggregate over the ledger legs (with ``pnl``).
Fixed label sets (three segments, six segment x day-type cells) are produced
from a per-run spine built with ``explode``, so empty cells get zeros without
any cross join. Legs are fanned out to their own side plus 'Combined' with
``explode`` as well, so both levels come from a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwise.functions.calendar import weekday_name, weekday_no
from legwise.functions.numeric import cents, from_cents, r2, r4
from legwise.operators.equity import daily_pnl, equity_series, with_run_params
from legwise.operators.risk import cagr_expr, run_extent

RUN_KEY = ["book_id", "scenario_id"]
SEGMENTS = ["CE", "PE", "Combined"]
# Day-type labels of the expiry split: expiry flag -> label.
EXPIRY_DAY = "Expiry Days (Wed)"
NON_EXPIRY_DAY = "Non-Expiry Days"
# Moneyness bucket labels and cut points (on the rounded moneyness).
ATM = "ATM (0-1%)"
NEAR_OTM = "Near OTM (1-3%)"
FAR_OTM = "Far OTM (>3%)"
# Volatility regime labels and quantile cut points.
LOW_VOL, MID_VOL, HIGH_VOL = "Low Vol", "Mid Vol", "High Vol"
REGIME_QUANTILES = [0.33, 0.66]


def _sum_money(c) -> F.Column:
    """Exact sum of a two-decimal column, 0 when nothing is summed."""
    return from_cents(F.coalesce(F.sum(cents(c)), F.lit(0)))


def _avg_money(c) -> F.Column:
    return F.try_divide(from_cents(F.sum(cents(c))), F.count(c))


def _avg_pct(c) -> F.Column:
    """Mean of a two-decimal percentage, summed exactly in hundredths."""
    return _avg_money(c)


def _with_segment(legs: DataFrame) -> DataFrame:
    return legs.withColumn("segment", F.explode(F.array(F.col("option_type"), F.lit("Combined"))))


def win_loss(legs: DataFrame) -> DataFrame:
    """Winners, losers, shares and mean % P&L for CE, PE and Combined (always 3 rows)."""
    agg = _with_segment(legs).groupBy(*RUN_KEY, "segment").agg(
        F.count("*").alias("legs"), F.count_if(F.col("pnl") > 0).alias("winners"),
        F.count_if(F.col("pnl") <= 0).alias("losers"), _avg_pct("pct_pnl").alias("_avg_pct"))
    spine = legs.select(*RUN_KEY).distinct().select(*RUN_KEY, F.explode(F.array(*[F.lit(s) for s in SEGMENTS])).alias("segment"))
    df = spine.join(agg, [*RUN_KEY, "segment"], "left")
    n = F.coalesce(F.col("legs"), F.lit(0))
    return df.select(
        *RUN_KEY, "segment", n.alias("legs"),
        F.coalesce(F.col("winners"), F.lit(0)).alias("winners"), F.coalesce(F.col("losers"), F.lit(0)).alias("losers"),
        F.when(n > 0, r2(F.col("winners") / n * F.lit(100.0))).otherwise(F.lit(0.0)).alias("win_pct"),
        F.when(n > 0, r2(F.col("losers") / n * F.lit(100.0))).otherwise(F.lit(0.0)).alias("loss_pct"),
        F.when(n > 0, r2("_avg_pct")).otherwise(F.lit(0.0)).alias("avg_pct_pnl"))


def expiry_split(legs: DataFrame) -> DataFrame:
    """Legs, mean % P&L and mean net P&L per side x (expiry, non-expiry) day; always 6 rows."""
    day_type = F.when(F.col("is_expiry_day"), F.lit(EXPIRY_DAY)).otherwise(F.lit(NON_EXPIRY_DAY))
    agg = (_with_segment(legs).withColumn("day_type", day_type)
           .groupBy(*RUN_KEY, "segment", "day_type")
           .agg(F.count("*").alias("legs"), _avg_pct("pct_pnl").alias("_pct"), _avg_money("net_pnl").alias("_net")))
    cells = [F.struct(F.lit(s).alias("segment"), F.lit(d).alias("day_type"))
             for s in SEGMENTS for d in (EXPIRY_DAY, NON_EXPIRY_DAY)]
    spine = (legs.select(*RUN_KEY).distinct().select(*RUN_KEY, F.explode(F.array(*cells)).alias("c"))
             .select(*RUN_KEY, "c.segment", "c.day_type"))
    df = spine.join(agg, [*RUN_KEY, "segment", "day_type"], "left")
    n = F.coalesce(F.col("legs"), F.lit(0))
    return df.select(*RUN_KEY, "segment", "day_type", n.alias("legs"),
                     F.when(n > 0, r2("_pct")).otherwise(F.lit(0.0)).alias("avg_pct_pnl"),
                     F.when(n > 0, r2("_net")).otherwise(F.lit(0.0)).alias("avg_net_pnl"))


def weekday_attribution(legs: DataFrame) -> DataFrame:
    """Count, total and mean pnl by weekday of entry (Monday = 0, weekends kept)."""
    return (legs.groupBy(*RUN_KEY, weekday_no("trade_date").alias("weekday_no"),
                         weekday_name("trade_date").alias("weekday"))
            .agg(F.count("pnl").alias("legs"), r2(_sum_money("pnl")).alias("total_pnl"),
                 r2(_avg_money("pnl")).alias("avg_pnl")))


def side_contribution(legs: DataFrame) -> DataFrame:
    """Daily pnl split into CE and PE columns, plus their sum."""
    ce = F.coalesce(F.sum(F.when(F.col("option_type") == "CE", cents("pnl"))), F.lit(0))
    pe = F.coalesce(F.sum(F.when(F.col("option_type") == "PE", cents("pnl"))), F.lit(0))
    d = legs.groupBy(*RUN_KEY, "trade_date").agg(ce.alias("_ce"), pe.alias("_pe"))
    return d.select(*RUN_KEY, "trade_date", r2(from_cents("_ce")).alias("ce_pnl"),
                    r2(from_cents("_pe")).alias("pe_pnl"),
                    r2(from_cents(F.col("_ce") + F.col("_pe"))).alias("combined_pnl"))


def pnl_by_side(legs: DataFrame) -> DataFrame:
    return legs.groupBy(*RUN_KEY, "option_type").agg(r2(_sum_money("pnl")).alias("total_pnl"))


def exit_reason_mix(legs: DataFrame) -> DataFrame:
    """Legs per exit reason, most frequent first (rank 1), NULL reasons left out."""
    c = legs.where(F.col("exit_reason").isNotNull()).groupBy(*RUN_KEY, "exit_reason").agg(F.count("*").alias("legs"))
    w = Window.partitionBy(*RUN_KEY).orderBy(F.col("legs").desc(), F.col("exit_reason").asc())
    return c.withColumn("rank", F.row_number().over(w))


def moneyness_bucket(m) -> F.Column:
    """Buckets read moneyness as distance out of the money, so a negative
    (out-of-the-money) value lands in ATM and a missing one in Far OTM."""
    m = F.col(m) if isinstance(m, str) else m
    return (F.when(m.isNull(), F.lit(FAR_OTM)).when(m < 0.01, F.lit(ATM))
            .when(m < 0.03, F.lit(NEAR_OTM)).otherwise(F.lit(FAR_OTM)))


def moneyness_attribution(legs: DataFrame) -> DataFrame:
    return (legs.groupBy(*RUN_KEY, "option_type", moneyness_bucket("moneyness").alias("bucket"))
            .agg(F.count("pnl").alias("legs"), r2(_sum_money("pnl")).alias("total_pnl"),
                 r2(_avg_money("pnl")).alias("avg_pnl")))


def spot_volatility(legs: DataFrame, window_days: int = 20, min_returns: int = 5) -> DataFrame:
    """Rolling sample std of day-over-day spot returns seen by the ledger.

    The day's spot is its first non-null ``underlying_close`` in ledger
    order; a day without one repeats the last earlier value. Not annualised.
    """
    uc = F.col("underlying_close")
    day = legs.groupBy(*RUN_KEY, "trade_date").agg(
        F.min_by(uc, F.when(uc.isNotNull(), F.col("leg_seq"))).alias("_spot"))
    w = Window.partitionBy(*RUN_KEY).orderBy("trade_date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_n = w.rowsBetween(-(window_days - 1), Window.currentRow)
    df = (day.withColumn("spot", F.last("_spot", ignorenulls=True).over(upto))
          .withColumn("_ret", F.try_divide(F.col("spot"), F.lag("spot").over(w)) - F.lit(1.0)))
    vol = F.when(F.count("_ret").over(last_n) >= min_returns, F.stddev_samp("_ret").over(last_n))
    return df.select(*RUN_KEY, "trade_date", "spot", vol.alias("vol"))


def vol_regime_attribution(legs: DataFrame, vol: DataFrame) -> DataFrame:
    """Leg pnl by Low/Mid/High spot-volatility day, cut at the 0.33 / 0.66 quantiles.

    Quantiles are exact (linear interpolation) over the run's non-null
    volatilities; the cut points therefore look at the whole sample.
    """
    v = vol.where(F.col("vol").isNotNull())
    q = v.groupBy(*RUN_KEY).agg(F.percentile("vol", F.array(*[F.lit(x) for x in REGIME_QUANTILES])).alias("_q"))
    regime = (F.when(F.col("vol") <= F.col("_q")[0], F.lit(LOW_VOL))
              .when(F.col("vol") <= F.col("_q")[1], F.lit(MID_VOL)).otherwise(F.lit(HIGH_VOL)))
    days = v.join(q, RUN_KEY).select(*RUN_KEY, "trade_date", regime.alias("regime"))
    return (legs.join(days, [*RUN_KEY, "trade_date"])
            .groupBy(*RUN_KEY, "regime")
            .agg(F.count_distinct("trade_date").alias("days"), r2(_sum_money("pnl")).alias("total_pnl"),
                 r2(_avg_money("pnl")).alias("avg_pnl")))


def cost_comparison(ledger: DataFrame, scenarios: DataFrame, scenarios_small: bool | None = None) -> DataFrame:
    """Results on the gross basis and, when costs are on, on the net basis.

    The ledger is unpivoted to a ``basis`` key, and the ordinary daily,
    equity and extent steps run with (book, scenario, basis) as run key.
    """
    legs = with_run_params(ledger, scenarios, scenarios_small)
    realism = F.coalesce(F.col("realism_enabled"), F.lit(False))
    bases = F.when(realism, F.array(F.lit("gross"), F.lit("net"))).otherwise(F.array(F.lit("gross")))
    long = (legs.withColumn("basis", F.explode(bases))
            .withColumn("value", F.when(F.col("basis") == "gross", F.col("gross_pnl")).otherwise(F.col("net_pnl"))))
    keys = [*RUN_KEY, "basis"]
    totals = long.groupBy(*keys).agg(
        r2(_sum_money("value")).alias("total_pnl"),
        F.count_distinct(F.when(F.col("margin_exceeded"), F.col("trade_date"))).alias("margin_exceeded_days"))
    ext = run_extent(equity_series(daily_pnl(long, keys, "value"), keys), keys)
    c = cagr_expr(F.col("final_nav"), F.col("base_nav"), F.col("first_date"), F.col("last_date"))
    res = ext.select(*keys, r4("final_nav").alias("final_nav"), r2(c * F.lit(100.0)).alias("cagr_pct"),
                     r2("max_dd").alias("max_dd_pct"))
    return totals.join(res, keys).select(*keys, "total_pnl", "final_nav", "cagr_pct", "max_dd_pct",
                                         "margin_exceeded_days")
