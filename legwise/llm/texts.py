"""Shared helpers of the corpus operators: reading tables, fresh column names, stored intermediates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwise.session import write_table

# Words are runs of anything but ASCII white space, as bytes.split() cuts them.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fresh_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name (in any case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def column(df: DataFrame, name: str) -> Column:
    """The column of exactly this name, also if it holds dots."""
    return df[f"`{name}`"]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps then read files instead of repeating the work before them,
    and losing an executor costs no more than its running tasks.
    """
    return write_table(df.sparkSession, df, name)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
