"""Daily results of every run, kept up to date while option bars and corrections arrive.

After each batch of the ingest stream the legs of just those books and days are
built again that got new bars. Their bars come from the clean store, of which
only the folders of these days are read. The results table has one row per run
and trading day, so NAV and drawdown, which a late correction changes for all
later days as well, are summed up when the results are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from legwise.functions.numeric import cents, from_cents, r4
from legwise.operators.bars import tag_option_bars
from legwise.operators.equity import RUN_KEY, equity_series, pnl_basis, with_run_params
from legwise.operators.exits import STOP_LOSS
from legwise.plans.ledger import SessionSpan, build_ledger, session_span
from legwise.schemas import INPUT_SCHEMAS
from legwise.session import broadcast_if_small, cut_lineage
from legwise.sources.clean_store import CleanStore, bars_of_dates, write_dates
from legwise.sources.paths import path_exists
from legwise.sources.tables import MarketTables
from legwise.streaming.ingest import start_option_bar_ingest

BOOK_DAY = ["book_id", "trade_date"]
DAY_COLUMNS = [*RUN_KEY, "trade_date", "legs", "stop_exits", "daily_cents", "last_seq"]


@dataclass(frozen=True)
class ResultStore:
    root: str

    @property
    def bars(self) -> CleanStore:
        return CleanStore(f"{self.root}/bars")

    @property
    def days(self) -> str:
        return f"{self.root}/days"


def update_days(rows: DataFrame, books: DataFrame, scenarios: DataFrame, span: SessionSpan, store: ResultStore) -> None:
    """Build the results of every book and day that ``rows``, just merged into the store, have bars of."""
    spark = rows.sparkSession
    touched = cut_lineage(tag_option_bars(rows, books).where(F.col("reject_reason").isNull())
                          .select(*BOOK_DAY).distinct())
    days = cut_lineage(touched.select("trade_date").distinct())
    dates = [r["trade_date"] for r in days.collect()]
    if not dates:
        return
    pairs = broadcast_if_small(touched)
    in_session, off_session = (bars_of_dates(spark, path, dates).join(pairs, BOOK_DAY, "left_semi")
                               for path in (store.bars.option_bars, store.bars.off_session_bars))
    no_bars = {name: spark.createDataFrame([], INPUT_SCHEMAS[name]) for name in ("option_bars", "spot_bars")}
    legs = build_ledger(MarketTables(books=books, scenarios=scenarios, **no_bars), span, clean_bars=in_session).values
    last = (in_session.select(*BOOK_DAY, "ingest_seq").unionByName(off_session.select(*BOOK_DAY, "ingest_seq"))
            .groupBy(*BOOK_DAY).agg(F.max("ingest_seq").alias("last_seq")))
    results = (legs.groupBy(*RUN_KEY, "trade_date")
               .agg(F.count("*").alias("legs"), F.count_if(F.col("exit_reason") == STOP_LOSS).alias("stop_exits"),
                    F.coalesce(F.sum(cents(pnl_basis())), F.lit(0)).alias("daily_cents"))
               .join(last, BOOK_DAY).select(*DAY_COLUMNS))
    if path_exists(spark, store.days):
        known = spark.read.parquet(store.days).where(F.col("trade_date").isin(dates) & F.col("book_id").isNotNull())
        results = results.unionByName(known.join(pairs, BOOK_DAY, "left_anti").select(*DAY_COLUMNS))
    write_dates(results, store.days, RUN_KEY, days, light=True)


def daily_results(spark: SparkSession, store: ResultStore, scenarios: DataFrame) -> DataFrame:
    """One row per run and day with legs: their number, the stopped ones, P&L, NAV and drawdown.

    ``last_seq`` is the latest delivered row that the day's results know of.
    """
    days = spark.read.parquet(store.days).where(F.col("book_id").isNotNull())
    series = equity_series(with_run_params(days, scenarios).withColumn("daily_pnl", from_cents("daily_cents")))
    return series.select(*RUN_KEY, "trade_date", "legs", "stop_exits", "daily_pnl", r4("nav").alias("nav"),
                         r4("drawdown_pct").alias("drawdown_pct"), "last_seq")


def start_daily_results(spark: SparkSession, delivery_path: str, books: DataFrame, scenarios: DataFrame,
                        store: ResultStore, progress_path: str, available_now: bool = False,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that ingests delivered option bars and keeps the daily results with them.

    The store belongs to one set of scenarios; a new set needs a new store.
    """
    books, scenarios = cut_lineage(books), cut_lineage(scenarios)
    span = session_span(scenarios, books)
    return start_option_bar_ingest(
        spark, delivery_path, books, store.bars, progress_path, available_now, (span.first_entry, span.last_exit),
        max_files_per_trigger, then=lambda rows: update_days(rows, books, scenarios, span, store))
