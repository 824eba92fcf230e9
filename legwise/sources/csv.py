"""Vendor CSV deliveries read into the raw bar layouts.

Option files carry a header with at least ``Date, Ticker, Time, Open, High,
Low, Close, Call/Put`` (other columns are ignored); spot files carry
``ts, o, h, l, c`` after an unnamed row-number column, which becomes
``row_no``. Files that are read together must have the same header; a file whose
header differs fails the read. Each file's book and file id come from
``bar_files`` (matched on the file path, scheme ignored). A file that is not
listed there, or a price that is not a number, fails the read as well, so that
nothing is lost without notice. Empty prices are NULL.

Delivery order: a later line re-sends an earlier bar, and a later file corrects
earlier ones, so ``ingest_seq`` must follow both. Files are numbered by
``modified_at``. Within a file, one task reads a split in line order, so the
split's start offset plus the row position within the task orders the lines
without any global sort: a line is longer than one byte, so a split holds fewer
rows than bytes. The file number takes the bits above FILE_BITS (files up to
1 TiB).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

OPTION_CSV_COLUMNS = ["Date", "Ticker", "Time", "Open", "High", "Low", "Close", "Call/Put"]
SPOT_CSV_COLUMNS = ["ts", "o", "h", "l", "c"]

FILE_BITS = 40
TASK_ROW_BITS = 33


def _line_order() -> Column:
    """Delivery order of a line within its file (see the module notes)."""
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << TASK_ROW_BITS) - 1))
    return F.col("_metadata.file_block_start") + row


def _read_text_csv(spark: SparkSession, paths: str | list[str], columns: list[str]) -> DataFrame:
    names = spark.read.option("header", "true").csv(paths).columns
    # An unnamed column gets a name from Spark, but is still unnamed in the headers to compare with.
    header = StructType([StructField("" if n == "_c0" else n, StringType()) for n in names])
    df = spark.read.schema(header).option("header", "true").option("enforceSchema", "false").csv(paths).toDF(*names)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"CSV file lacks columns {missing}; found {df.columns}")
    return df


def path_key(c: Column) -> Column:
    """A file path without its scheme, so ``file:/a``, ``file:///a`` and ``/a`` match."""
    return F.regexp_replace(c, r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/")


def _with_file(rows: DataFrame, bar_files: DataFrame, kind: str) -> DataFrame:
    """Rows with their file's id and book, and ``ingest_seq`` across files."""
    arrival = F.row_number().over(Window.orderBy(F.col("modified_at").asc_nulls_first(), "file_id")).cast("bigint")
    files = bar_files.where(F.col("kind") == kind).select(path_key(F.col("file_path")).alias("file_path"), "file_id",
                                                          "book_id", arrival.alias("_arrival"))
    unlisted = F.raise_error(F.concat(F.lit("not listed in bar_files: "), "file_path")).cast("bigint")
    return (rows.join(files, "file_path", "left")
            .withColumn("file_id", F.when(F.col("_arrival").isNull(), unlisted).otherwise(F.col("file_id")))
            .withColumn("ingest_seq", F.shiftleft(F.col("_arrival"), FILE_BITS) + F.col("_line")))


def _num(c: str) -> Column:
    text = F.nullif(F.trim(F.col(f"`{c}`")), F.lit(""))
    number = text.try_cast("double")
    bad = F.raise_error(F.concat(F.lit(f"{c} is not a number: "), text)).cast("double")
    return F.when(text.isNotNull() & number.isNull(), bad).otherwise(number)


def read_option_bars_csv(spark: SparkSession, paths: str | list[str], bar_files: DataFrame) -> DataFrame:
    """Option bar CSV files as raw ``option_bars`` rows (volume and open interest NULL)."""
    df = _read_text_csv(spark, paths, OPTION_CSV_COLUMNS)
    rows = df.select(
        path_key(F.col("_metadata.file_path")).alias("file_path"),
        F.to_date(F.col("Date")).alias("trade_date"), F.col("Ticker").alias("ticker"),
        F.col("Time").alias("bar_time"), _num("Open").alias("open"), _num("High").alias("high"),
        _num("Low").alias("low"), _num("Close").alias("close"), F.col("`Call/Put`").alias("call_put"),
        F.lit(None).cast("bigint").alias("volume"), F.lit(None).cast("bigint").alias("open_interest"),
        _line_order().alias("_line"))
    return _with_file(rows, bar_files, "options").select(
        "book_id", "trade_date", "ticker", "bar_time", "open", "high", "low", "close", "call_put",
        "volume", "open_interest", "file_id", "ingest_seq")


def read_spot_bars_csv(spark: SparkSession, paths: str | list[str], bar_files: DataFrame) -> DataFrame:
    """Spot CSV files as raw ``spot_bars`` rows."""
    df = _read_text_csv(spark, paths, SPOT_CSV_COLUMNS)
    row_no = F.col(df.columns[0]).try_cast("bigint") if df.columns[0] not in SPOT_CSV_COLUMNS else F.lit(None)
    rows = df.select(
        path_key(F.col("_metadata.file_path")).alias("file_path"), row_no.cast("bigint").alias("row_no"),
        F.to_timestamp_ntz(F.col("ts")).alias("ts"), _num("o").alias("open"), _num("h").alias("high"),
        _num("l").alias("low"), _num("c").alias("close"), _line_order().alias("_line"))
    return _with_file(rows, bar_files, "spot").select(
        "book_id", "row_no", "ts", "open", "high", "low", "close", "file_id", "ingest_seq")
