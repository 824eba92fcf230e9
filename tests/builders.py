"""Builders of small input tables for tests (rows are written by each test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from legwise.schemas import BOOKS, OPTION_BARS, SCENARIOS, SPOT_BARS
from legwise.sources.tables import MarketTables

PREFIX = "IDX"


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def option_bars(spark: SparkSession, rows, book_id: int = 1):
    """rows: (date, ticker, time, high, close[, call_put[, ingest_seq]]); open/low derived."""
    out = []
    for i, r in enumerate(rows):
        date, ticker, time, high, close = r[:5]
        side = r[5] if len(r) > 5 else ticker[-2:]
        seq = r[6] if len(r) > 6 else i
        out.append((book_id, d(date), ticker, time, close, high, close, close, side, 1, None, 1, seq))
    return spark.createDataFrame(out, OPTION_BARS)


def spot_bars(spark: SparkSession, rows, book_id: int = 1):
    """rows: (timestamp text, close[, ingest_seq])."""
    out = []
    for i, r in enumerate(rows):
        ts = dt.datetime.fromisoformat(r[0])
        seq = r[2] if len(r) > 2 else 10_000 + i
        out.append((book_id, i, ts, r[1], r[1], r[1], r[1], 2, seq))
    return spark.createDataFrame(out, SPOT_BARS)


def books(spark: SparkSession, prefix: str = PREFIX, lot_size: int = 15, book_id: int = 1):
    return spark.createDataFrame([(book_id, "Test Index", prefix, 100, lot_size, 2, "XTST", d("2020-01-01"))], BOOKS)


def scenario(scenario_id: int = 1, premium: float = 50.0, entry: str = "09:20:59", exit_: str = "15:20:59",
             sl: float = 1.5, lots: int = 1, capital: float = 100000.0, base: float = 100.0,
             costs: bool = True, slippage: float = 0.005, brokerage: float = 20.0, rf: float = 0.06):
    return (scenario_id, premium, entry, exit_, sl, lots, capital, base, costs, slippage, brokerage, rf, None)


def scenarios(spark: SparkSession, *rows):
    return spark.createDataFrame(list(rows) or [scenario()], SCENARIOS)


def market(spark: SparkSession, bars, spot=None, scen=None, book=None) -> MarketTables:
    return MarketTables(
        option_bars=bars,
        spot_bars=spot if spot is not None else spot_bars(spark, []),
        books=book if book is not None else books(spark),
        scenarios=scen if scen is not None else scenarios(spark),
    )
