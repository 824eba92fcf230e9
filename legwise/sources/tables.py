"""Reading the input tables of a data folder with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from legwise.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class MarketTables:
    """The inputs of a backtest: raw option bars, raw spot bars, books, scenarios."""

    option_bars: DataFrame
    spot_bars: DataFrame
    books: DataFrame
    scenarios: DataFrame


def read_market(spark: SparkSession, data_dir: str) -> MarketTables:
    return MarketTables(
        option_bars=read_table(spark, data_dir, "option_bars"),
        spot_bars=read_table(spark, data_dir, "spot_bars"),
        books=read_table(spark, data_dir, "books"),
        scenarios=read_table(spark, data_dir, "scenarios"),
    )
