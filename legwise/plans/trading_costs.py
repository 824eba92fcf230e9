"""What a run would earn at other costs, and how large it could trade."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwise.functions.numeric import cents, from_cents, r2, r4
from legwise.operators.bars import BAR_KEY, clean_option_bars
from legwise.operators.equity import daily_pnl, equity_series
from legwise.operators.risk import cagr_expr, run_extent
from legwise.operators.valuation import leg_values
from legwise.session import broadcast_if_small, cut_lineage

RUN_KEY = ["book_id", "scenario_id"]
DEFAULT_RATES = [0.0, 0.0025, 0.005, 0.01, 0.02]
DEFAULT_LOTS = [1, 2, 5, 10, 20, 50]
# An order may take this part of a bar's volume: one in ten.
VOLUME_PER_ORDER = 10


def slippage_sensitivity(exits: DataFrame, books: DataFrame, rates: Sequence[float] = (),
                         books_small: bool | None = None) -> DataFrame:
    """The result of every run at several slippage rates, from one set of resolved legs.

    Every scenario pays slippage and brokerage here. A rate that is listed twice
    counts once.
    """
    keys = [*RUN_KEY, "slippage_pct"]
    each = F.explode(F.array(*[F.lit(float(r)) for r in sorted(set(rates or DEFAULT_RATES))]))
    legs = leg_values(exits.withColumns({"slippage_pct": each, "realism_enabled": F.lit(True)}), books, books_small)
    daily = cut_lineage(daily_pnl(legs, keys, "net_pnl").join(
        legs.groupBy(*keys, "trade_date").agg(F.sum(cents("slippage_cost")).alias("slippage")), [*keys, "trade_date"]))
    sums = daily.groupBy(*keys).agg(F.sum("slippage").alias("slippage"), F.sum("daily_cents").alias("pnl"))
    growth = cagr_expr(F.col("final_nav"), F.col("base_nav"), F.col("first_date"), F.col("last_date"))
    return run_extent(equity_series(daily, keys), keys).join(sums, keys).select(
        *keys, r2(from_cents("slippage")).alias("total_slippage"), r2(from_cents("pnl")).alias("total_pnl"),
        r4("final_nav").alias("final_nav"), r2(growth * 100).alias("cagr_pct"), r2("max_dd").alias("max_dd_pct"))


def capacity_curve(exits: DataFrame, raw: DataFrame, books: DataFrame, lots: Sequence[int] = (),
                   books_small: bool | None = None) -> DataFrame:
    """Share of each run's legs whose orders are small enough for the market, at several numbers of lots.

    A leg is fillable if its order takes at most a tenth of the volume of the bars
    at which it is entered and left. Only these bars are read for their volume.
    """
    legs = cut_lineage(exits.select(*RUN_KEY, "trade_date", "ticker", "entry_time", "exit_time"))
    moments = legs.select("book_id", "trade_date", "ticker", F.explode(F.array("entry_time", "exit_time")).alias("bar_time"))
    traded = raw.join(broadcast_if_small(moments.where("bar_time IS NOT NULL").distinct()), BAR_KEY, "left_semi")
    volumes = clean_option_bars(traded, books, session=None, books_small=books_small, extra=["volume"]).select(
        *BAR_KEY, F.coalesce("volume", F.lit(0)).alias("volume"))
    for point in ("entry", "exit"):
        at = volumes.withColumnsRenamed({"bar_time": f"{point}_time", "volume": f"{point}_volume"})
        legs = legs.join(at, ["book_id", "trade_date", "ticker", f"{point}_time"], "left")
    sizes = legs.join(broadcast_if_small(books.select("book_id", "lot_size"), small=books_small), "book_id").withColumn(
        "lots", F.explode(F.array(*[F.lit(n) for n in sorted(set(lots or DEFAULT_LOTS))])))
    order = F.col("lots").cast("bigint") * F.col("lot_size") * VOLUME_PER_ORDER
    fillable = F.count_if((order <= F.col("entry_volume")) & (order <= F.col("exit_volume")))
    return sizes.groupBy(*RUN_KEY, "lots").agg(F.count("*").alias("legs"), fillable.alias("fillable_legs"),
                                               (fillable / F.count("*")).alias("fillable_share"))
