"""Implied volatility of option bars (Black-Scholes, European options, no dividends)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legwise.functions.timeofday import seconds_of_day

INTEREST = 0.06
LOWEST, HIGHEST = 0.01, 5.0
LEAST_TIME_VALUE = 0.05
EXPIRY_TIME = "15:30:00"
SECONDS_PER_YEAR = 365 * 86400.0
# A volatility is found when a step changes it by less.
PRECISION = 1e-12
MOST_STEPS = 60

_erfc = np.frompyfunc(math.erfc, 1, 1)


def _normal(x: np.ndarray) -> np.ndarray:
    """Cumulative standard normal distribution."""
    return _erfc(-x / math.sqrt(2)).astype(float) / 2


def option_price(side: np.ndarray, spot: np.ndarray, strike: np.ndarray, years: np.ndarray,
                 volatility: np.ndarray) -> np.ndarray:
    """Price of calls (side 1) and puts (side -1)."""
    paid = strike * np.exp(-INTEREST * years)
    spread = volatility * np.sqrt(years)
    d1 = np.log(spot / paid) / spread + spread / 2
    return side * (spot * _normal(side * d1) - paid * _normal(side * (d1 - spread)))


def price_slope(spot: np.ndarray, strike: np.ndarray, years: np.ndarray, volatility: np.ndarray) -> np.ndarray:
    """How fast the price grows with the volatility."""
    spread = volatility * np.sqrt(years)
    d1 = (np.log(spot / strike) + INTEREST * years) / spread + spread / 2
    return spot * np.sqrt(years / (2 * math.pi)) * np.exp(-d1 * d1 / 2)


def solve_volatility(side: np.ndarray, spot: np.ndarray, strike: np.ndarray, years: np.ndarray,
                     price: np.ndarray) -> np.ndarray:
    """The volatility that gives each price; NaN where none from LOWEST to HIGHEST does.

    Newton's method, which needs a handful of steps. Where a step would leave the
    range that is known to hold the solution, that range is halved instead.
    """
    found = np.full(len(price), np.nan)
    low, high = np.full(len(price), LOWEST), np.full(len(price), HIGHEST)
    left = np.flatnonzero((option_price(side, spot, strike, years, low) <= price)
                          & (option_price(side, spot, strike, years, high) >= price))
    # At the money the price is nearly proportional to the volatility.
    guess = np.clip(np.maximum(price / spot * np.sqrt(2 * math.pi / years), np.sqrt(2 * np.abs(
        np.log(spot / strike) + INTEREST * years) / years)), LOWEST, HIGHEST)
    for _ in range(MOST_STEPS):
        if not len(left):
            break
        known, now = (side[left], spot[left], strike[left], years[left]), guess[left]
        error = option_price(*known, now) - price[left]
        low[left], high[left] = np.where(error > 0, low[left], now), np.where(error > 0, now, high[left])
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            step = now - error / price_slope(*known[1:], now)
        inside = (step >= low[left]) & (step <= high[left])
        guess[left] = np.where(inside, step, (low[left] + high[left]) / 2)
        found[left] = guess[left]
        left = left[np.abs(guess[left] - now) > PRECISION]
    return found


@F.arrow_udf(T.DoubleType())
def _implied(side: pa.Array, spot: pa.Array, strike: pa.Array, years: pa.Array, price: pa.Array) -> pa.Array:
    given = [c.to_numpy(zero_copy_only=False).astype(float) for c in (side, spot, strike, years, price)]
    side, spot, strike, years, price = given
    with np.errstate(invalid="ignore"):
        floor = np.maximum(side * (spot - strike * np.exp(-INTEREST * years)), 0)
        usable = np.flatnonzero((price > 0) & (spot > 0) & (strike > 0) & (years > 0) & (price - floor >= LEAST_TIME_VALUE))
    found = np.full(len(price), np.nan)
    found[usable] = solve_volatility(*(g[usable] for g in given))
    return pa.array(found, from_pandas=True)


def with_volatility(clean: DataFrame, clean_spot: DataFrame, books: DataFrame) -> DataFrame:
    """Clean bars with strike, spot, time to expiry in years and implied volatility.

    Options expire on the book's weekday, on the trading day itself at the
    earliest. The volatility is NULL without a positive price of option and
    spot, with hardly any time value, or outside LOWEST to HIGHEST.
    """
    spot = clean_spot.select("book_id", "trade_date", "bar_minute", "underlying_close")
    days = F.pmod(F.col("expiry_weekday") - F.weekday("trade_date"), F.lit(7))
    seconds = days * 86400 + seconds_of_day(F.lit(EXPIRY_TIME)) - seconds_of_day("bar_time")
    side = F.when(F.col("option_type") == "CE", 1.0).otherwise(-1.0)
    return (clean.join(spot, ["book_id", "trade_date", "bar_minute"], "left")
            .join(books.select("book_id", "expiry_weekday"), "book_id")
            .withColumn("years", seconds / F.lit(SECONDS_PER_YEAR))
            .select("book_id", "trade_date", "ticker", "bar_time", "option_type", "strike", "underlying_close", "years",
                    _implied(side, "underlying_close", F.col("strike").cast("double"), "years", "close").alias("iv")))


def implied_volatility(clean: DataFrame, clean_spot: DataFrame, books: DataFrame) -> DataFrame:
    """The volatility of every clean bar (see :func:`with_volatility`)."""
    return with_volatility(clean, clean_spot, books).drop("option_type", "strike")


# Distances from the index, as ln(strike / spot), at which the smile is read.
SMILE_AT = {"atm_iv": 0.0, "put_iv": -0.01, "call_iv": 0.01}


def volatility_smile(volatilities: DataFrame) -> DataFrame:
    """Per book, date and bar time a curve through the volatilities of out-of-the-money contracts.

    iv = a + b x + c x^2 with x = ln(strike / spot), by least squares. Its
    coefficients follow from the variances and covariances of x, x^2 and iv, which
    Spark adds up without gathering the contracts. A value beyond the contracts'
    own range of x is NULL, and all are with fewer than three strikes.
    """
    x, y = F.col("x"), F.col("iv")
    call = F.col("option_type") == "CE"
    out_of_money = F.when(call, F.col("strike") >= F.col("underlying_close")).otherwise(
        F.col("strike") < F.col("underlying_close"))
    rows = (volatilities.where(y.isNotNull() & out_of_money)
            .withColumn("x", F.log(F.col("strike") / F.col("underlying_close"))).withColumn("x2", x * x))
    sums = rows.groupBy("book_id", "trade_date", "bar_time").agg(
        F.count("*").alias("contracts"), F.count_distinct("strike").alias("strikes"), F.min("x").alias("least"),
        F.max("x").alias("most"), F.avg("x").alias("mx"), F.avg("x2").alias("mx2"), F.avg("iv").alias("my"),
        F.covar_pop("x", "x").alias("xx"), F.covar_pop("x", "x2").alias("xx2"), F.covar_pop("x2", "x2").alias("x2x2"),
        F.covar_pop("x", "iv").alias("xy"), F.covar_pop("x2", "iv").alias("x2y"))
    spread = F.col("xx") * F.col("x2x2") - F.col("xx2") * F.col("xx2")
    fitted = sums.withColumns({
        "b": F.try_divide(F.col("xy") * F.col("x2x2") - F.col("x2y") * F.col("xx2"), spread),
        "c": F.try_divide(F.col("x2y") * F.col("xx") - F.col("xy") * F.col("xx2"), spread)})

    def value(at: float) -> Column:
        curve = F.col("my") + F.col("b") * (at - F.col("mx")) + F.col("c") * (at * at - F.col("mx2"))
        return F.when((F.col("strikes") >= 3) & F.lit(at).between(F.col("least"), F.col("most")), curve)

    return fitted.select("book_id", "trade_date", "bar_time", "contracts",
                         *[value(at).alias(name) for name, at in SMILE_AT.items()])
