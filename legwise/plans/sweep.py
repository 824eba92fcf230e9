"""Parameter sweeps: every book under every parameter set in one plan.

The grid is a scenario table, so the bars are scanned once however many
cells it has; strike ranking is shared by all cells with the same entry time
and premium, exit resolution by all cells with the same stop. The sweep table
is one row per (book, scenario) with legs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwise.functions.numeric import from_cents, r2, r4
from legwise.operators import risk
from legwise.operators.bars import DEFAULT_ENTRY_TIME, DEFAULT_EXIT_TIME
from legwise.plans.performance import Analysis
from legwise.schemas import SCENARIOS

RUN_KEY = ["book_id", "scenario_id"]
# Default sweep grid: target premiums x stop-loss multipliers.
DEFAULT_PREMIUMS = [40.0, 45.0, 50.0, 55.0, 60.0]
DEFAULT_MULTIPLIERS = [1.3, 1.5, 1.7, 2.0]
# The session, lot count and cost setting of the published sweep matrix.
MATRIX_ENTRY_TIME = DEFAULT_ENTRY_TIME
MATRIX_EXIT_TIME = DEFAULT_EXIT_TIME


def multiplier_label(m: float) -> str:
    """Column name of a stop multiplier in the sweep matrix: 1.3 -> 'sl_1_3'."""
    return "sl_" + repr(float(m)).replace(".", "_")


# Everything else of a parameter set, unless a scenario says otherwise.
DEFAULT_PARAMETERS = {
    "entry_time": DEFAULT_ENTRY_TIME, "exit_time": DEFAULT_EXIT_TIME, "lots": 1, "starting_capital": 100_000.0,
    "base_nav": 100.0, "realism_enabled": True, "slippage_pct": 0.005, "brokerage_per_leg": 20.0,
    "risk_free_rate": 0.06, "note": None,
}


def sweep_grid(spark: SparkSession, premiums: Sequence[float] = (), multipliers: Sequence[float] = ()) -> DataFrame:
    """Scenario rows for every pair of target premium and stop multiplier, otherwise with the default parameters.

    An empty list means the default grid's values; repeated values count once.
    """
    pairs = product(sorted(set(map(float, premiums or DEFAULT_PREMIUMS))),
                    sorted(set(map(float, multipliers or DEFAULT_MULTIPLIERS))))
    rows = [{"scenario_id": i, "target_premium": p, "sl_multiplier": m, **DEFAULT_PARAMETERS}
            for i, (p, m) in enumerate(pairs, 1)]
    return spark.createDataFrame([[r[c] for c in SCENARIOS.names] for r in rows], SCENARIOS)


def stop_sensitivity(exits: DataFrame) -> DataFrame:
    """Share of legs that stop out, per book and stop multiplier, from the resolved legs of a sweep grid."""
    counts = exits.groupBy("book_id", "sl_multiplier").agg(
        F.count("*").alias("legs"), F.count("stop_time").alias("stopped_legs"))
    return counts.withColumn("stop_share", F.col("stopped_legs") / F.col("legs"))


def parameter_sweep(a: Analysis, scenarios: DataFrame) -> DataFrame:
    """Headline results of every (book, scenario) with legs."""
    o = risk.leg_outcomes(a.legs).select(*RUN_KEY, "legs", "pnl_cents")
    c = risk.cagr_expr(F.col("final_nav"), F.col("base_nav"), F.col("first_date"), F.col("last_date"))
    grid = scenarios.select("scenario_id", "target_premium", "sl_multiplier")
    return (a.extent.join(o, RUN_KEY).join(grid, "scenario_id")
            .select(*RUN_KEY, "target_premium", "sl_multiplier", r2(c * F.lit(100.0)).alias("cagr_pct"),
                    r2("max_dd").alias("max_dd_pct"), r2(from_cents("pnl_cents")).alias("total_pnl"),
                    r4("final_nav").alias("final_nav"), "legs"))


def sweep_matrix(sweep: DataFrame, scenarios: DataFrame,
                 multipliers: Sequence[float] = DEFAULT_MULTIPLIERS) -> DataFrame:
    """CAGR % as premium rows x stop-multiplier columns, per book.

    Only scenarios with the standard session, one lot and costs off enter;
    when several fill one cell, the smallest scenario_id counts.
    """
    eligible = scenarios.where((F.col("entry_time") == MATRIX_ENTRY_TIME) & (F.col("exit_time") == MATRIX_EXIT_TIME)
                               & (F.col("lots") == 1) & ~F.coalesce(F.col("realism_enabled"), F.lit(False)))
    s = sweep.join(eligible.select("scenario_id"), "scenario_id", "left_semi")
    label = None
    for m in multipliers:
        cond = F.col("sl_multiplier") == F.lit(float(m))
        label = F.when(cond, F.lit(multiplier_label(m))) if label is None else label.when(cond, F.lit(multiplier_label(m)))
    labels = [multiplier_label(m) for m in multipliers]
    s = s.withColumn("_label", label)
    out = s.groupBy("book_id", "target_premium").pivot("_label", labels).agg(F.min_by("cagr_pct", "scenario_id"))
    return out.select("book_id", "target_premium", *[F.col(c).cast("double").alias(c) for c in labels])
