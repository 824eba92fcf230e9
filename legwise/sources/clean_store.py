"""The clean-bar store: cleaned option and spot bars written once, read many times.

Layout: ``<store>/option_bars`` and ``<store>/quarantine`` (rejected raw rows
with their reason) partitioned by ``trade_date``, each row with the file it came
from; ``<store>/spot_bars`` partitioned by ``trade_date``; ``<store>/manifest``
records, per source file, when it was built and with which session bounds. A
store fed by a stream (:mod:`legwise.streaming.ingest`) has ``off_session_bars``
and ``accounts`` in place of the manifest, both by ``trade_date`` too.

When source files change, the dates they touch, before or now, are built again
from all files and replaced with dynamic partition overwrite; other dates are
neither read nor rewritten. Every replaced date gets a marker row without a
ticker, which readers skip, so that a date is replaced even by no rows.

Writes use a rebalance hint on the partition column so adaptive execution
sizes output files (splitting a heavy day, merging light ones) and rows are
sorted within files for row-group pruning on book, ticker and time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legwise.operators.bars import (
    CLEAN_BAR_COLUMNS, DEFAULT_ENTRY_TIME, DEFAULT_EXIT_TIME, clean_option_bars, clean_spot_bars,
    quarantine_option_bars,
)
from legwise.schemas import CLEAN_OPTION_BARS
from legwise.session import cut_lineage
from legwise.sources.paths import path_exists

# Bars of one day that a task replaces, on average; the contracts of heavier days are shared by several tasks.
DAY_ROWS = 2_000_000

REBUILD = "rebuild"
REUSE = "reuse"


@dataclass(frozen=True)
class CleanStore:
    root: str

    @property
    def option_bars(self) -> str:
        return f"{self.root}/option_bars"

    @property
    def spot_bars(self) -> str:
        return f"{self.root}/spot_bars"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def manifest(self) -> str:
        return f"{self.root}/manifest"

    @property
    def off_session_bars(self) -> str:
        return f"{self.root}/off_session_bars"

    @property
    def accounts(self) -> str:
        return f"{self.root}/accounts"


def write_dates(rows: DataFrame, path: str, order: Sequence[str], dates: DataFrame | None = None,
                light: bool = False) -> None:
    """Write ``rows`` by trade_date: the whole table, or just ``dates``, each of which is replaced.

    The days of a ``light`` table have few rows each. Creating its files takes
    longer than writing them, so all tasks share the days.
    """
    if dates is not None:
        rows = rows.unionByName(dates.select("trade_date"), allowMissingColumns=True)
    spread = (rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, "trade_date") if light
              else rows.hint("rebalance", "trade_date"))
    (spread.sortWithinPartitions("trade_date", *order)
     .write.mode("overwrite").option("partitionOverwriteMode", "static" if dates is None else "dynamic")
     .partitionBy("trade_date").parquet(path))


def write_latest_bars(bars: DataFrame, path: str, dates: DataFrame, most_rows: int) -> None:
    """Replace ``dates`` of a table of option bars by the latest copy of each of ``bars``.

    The copies are told apart in the order in which bars are written, so bars
    are shuffled and sorted once. They may come from the very days that are
    replaced: their folders are exchanged when all new files are complete.
    ``most_rows`` is about the number of bars of the heaviest day.
    """
    rows = bars.unionByName(dates.select("trade_date"), allowMissingColumns=True).withColumn(
        "_part", F.pmod(F.hash("book_id", "ticker"), F.lit(1 + most_rows // DAY_ROWS)))
    # Small tasks end together; they do not make more files, as a day's bars stay in one place.
    spark = bars.sparkSession
    n_tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    order = ["trade_date", "_part", "book_id", "ticker", "bar_time"]
    latest_first = Window.partitionBy(*order).orderBy(F.col("ingest_seq").desc())
    (rows.repartition(n_tasks, "trade_date", "_part").withColumn("_copy", F.row_number().over(latest_first)).where(F.col("_copy") == 1)
     .sortWithinPartitions(*order).drop("_part", "_copy")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("trade_date").parquet(path))


def _write_option_tables(raw: DataFrame, books: DataFrame, store: CleanStore, session: tuple[str, str],
                         dates: DataFrame | None = None) -> None:
    write_dates(quarantine_option_bars(raw, books, extra=["file_id"]), store.quarantine, ["ingest_seq"], dates,
                light=True)
    write_dates(clean_option_bars(raw, books, session, extra=["file_id"]), store.option_bars,
                ["book_id", "ticker", "bar_time"], dates)


def manifest_rows(raw: DataFrame, bar_files: DataFrame | None, session: tuple[str, str]) -> DataFrame:
    """One manifest row per source file present in ``raw``."""
    files = raw.groupBy("file_id", "book_id").agg(F.count("*").alias("raw_rows"))
    if bar_files is not None:
        files = files.join(bar_files.select("file_id", "file_path", "modified_at"), "file_id", "left")
    else:
        files = files.withColumn("file_path", F.lit(None).cast("string")).withColumn(
            "modified_at", F.lit(None).cast("timestamp_ntz"))
    return files.select("file_id", "book_id", "file_path", "modified_at", "raw_rows",
                        F.localtimestamp().alias("cached_at"),
                        F.lit(session[0]).alias("cached_entry_time"), F.lit(session[1]).alias("cached_exit_time"))


def ingest_option_bars(spark: SparkSession, raw: DataFrame, books: DataFrame, store: CleanStore,
                       bar_files: DataFrame | None = None,
                       session: tuple[str, str] = (DEFAULT_ENTRY_TIME, DEFAULT_EXIT_TIME)) -> DataFrame:
    """Quarantine bad rows, write clean bars and the manifest; return the stored clean bars.

    ``raw`` must have been read with the declared schema
    (:func:`legwise.sources.tables.read_table` or :mod:`legwise.sources.csv`).
    """
    _write_option_tables(raw, books, store, session)
    manifest_rows(raw, bar_files, session).write.mode("overwrite").parquet(store.manifest)
    return read_clean_option_bars(spark, store)


def read_clean_option_bars(spark: SparkSession, store: CleanStore) -> DataFrame:
    return _stored_bars(spark, store).select(*CLEAN_BAR_COLUMNS)


def _stored_bars(spark: SparkSession, store: CleanStore) -> DataFrame:
    return spark.read.schema(CLEAN_OPTION_BARS).parquet(store.option_bars).where(F.col("ticker").isNotNull())


def read_quarantine(spark: SparkSession, store: CleanStore) -> DataFrame:
    """Rejected raw rows with their reason and file."""
    return spark.read.parquet(store.quarantine).where(F.col("reason").isNotNull())


def ingest_spot_bars(spark: SparkSession, raw_spot: DataFrame, store: CleanStore) -> DataFrame:
    """Write the latest copy of every spot minute, partitioned by date; return it."""
    (clean_spot_bars(raw_spot).hint("rebalance", "trade_date")
     .sortWithinPartitions("trade_date", "book_id", "bar_minute")
     .write.mode("overwrite").partitionBy("trade_date").parquet(store.spot_bars))
    return read_clean_spot_bars(spark, store)


def read_clean_spot_bars(spark: SparkSession, store: CleanStore) -> DataFrame:
    return spark.read.parquet(store.spot_bars).select(
        "book_id", "trade_date", "bar_minute", "ts", "open", "high", "low", "underlying_close")


def refresh_plan(files: DataFrame, entry_time: str = DEFAULT_ENTRY_TIME,
                 exit_time: str = DEFAULT_EXIT_TIME, force: bool = False) -> DataFrame:
    """Per option source file: 'rebuild' or 'reuse' its clean bars.

    Rebuild when forced, never cached, modified after caching, or cached
    with other session bounds (a missing bound counts as different).
    ``files`` has the bar_files layout (see :func:`file_state`).
    """
    stale = (F.lit(bool(force)) | F.col("cached_at").isNull() | (F.col("modified_at") > F.col("cached_at"))
             | ~F.coalesce(F.col("cached_entry_time") == F.lit(entry_time), F.lit(False))
             | ~F.coalesce(F.col("cached_exit_time") == F.lit(exit_time), F.lit(False)))
    return (files.where(F.col("kind") == "options")
            .select("file_id", "book_id", F.when(F.coalesce(stale, F.lit(True)), F.lit(REBUILD))
                    .otherwise(F.lit(REUSE)).alias("action")))


def refresh_clean_bars(spark: SparkSession, raw: DataFrame, books: DataFrame, bar_files: DataFrame,
                       store: CleanStore, entry_time: str = DEFAULT_ENTRY_TIME,
                       exit_time: str = DEFAULT_EXIT_TIME, force: bool = False) -> DataFrame:
    """Rebuild what stale files have changed, then record them in the manifest.

    ``raw`` holds the bars of all files. Dates on which a stale file has rows
    now, or had some when the store was built, are built again from all files;
    bars of reused files therefore stay as they are. Returns the plan.
    """
    plan = refresh_plan(bar_files, entry_time, exit_time, force)
    stale = plan.where(F.col("action") == REBUILD).select("file_id")
    delivered = raw.join(stale, "file_id", "left_semi")
    held = [df.join(stale, "file_id", "left_semi").select("trade_date")
            for df in (_stored_bars(spark, store), read_quarantine(spark, store))]
    dates = cut_lineage(delivered.select("trade_date").unionByName(held[0]).unionByName(held[1]).distinct())
    session = (entry_time, exit_time)
    _write_option_tables(raw.join(dates, "trade_date", "left_semi"), books, store, session, dates)
    known = spark.read.parquet(store.manifest).join(stale, "file_id", "left_anti")
    manifest = cut_lineage(known.unionByName(manifest_rows(delivered, bar_files, session)))
    manifest.write.mode("overwrite").parquet(store.manifest)
    return plan


def read_manifest(spark: SparkSession, store: CleanStore) -> DataFrame:
    """Per source file of the store: when it was built, from which file version and with which session.

    The rows of a streamed store come from its accounts; a stream knows no file versions.
    """
    if not path_exists(spark, store.accounts):
        return spark.read.parquet(store.manifest)
    return spark.read.parquet(store.accounts).where("file_id IS NOT NULL").groupBy("file_id", "book_id").agg(
        F.lit(None).cast("string").alias("file_path"), F.lit(None).cast("timestamp_ntz").alias("modified_at"),
        F.sum(F.col("delivered_before") + F.col("delivered_now")).alias("raw_rows"),
        F.max("cached_at").alias("cached_at"), F.max("cached_entry_time").alias("cached_entry_time"),
        F.min("cached_exit_time").alias("cached_exit_time"))


def bars_of_dates(spark: SparkSession, path: str, dates: Sequence[date]) -> DataFrame:
    """Stored bars of a few dates; the folders of other dates are not read."""
    return (spark.read.schema(CLEAN_OPTION_BARS).parquet(path)
            .where(F.col("trade_date").isin(list(dates)) & F.col("ticker").isNotNull()))


def file_state(bar_files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Current files with what the store knows of them, as :func:`refresh_plan` takes it."""
    built = manifest.select("file_id", "cached_at", "cached_entry_time", "cached_exit_time")
    return bar_files.drop("cached_at", "cached_entry_time", "cached_exit_time").join(built, "file_id", "left")
