"""What became of every delivered option bar, per source file, kept up to date by the ingest stream.

The store's accounts have one row per trading day, file and book. Each batch
replaces the rows of the days it touches and no others, so its cost grows with
the batch and not with the history.

Two kinds of counts need different care. How many bars of a file are in the
store can change with any later delivery that corrects them, so it is counted
again from the day's bars. How many rows a file delivered only ever grows, and
a batch that failed half-way runs again: its rows are therefore kept apart
(``_now``) from those of all batches before it (``_before``), and a repeated
batch replaces its own share instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwise.operators.bars import tag_option_bars
from legwise.sources.clean_store import CleanStore, bars_of_dates, write_dates
from legwise.sources.paths import path_exists

ACCOUNT_KEY = ["trade_date", "file_id", "book_id"]
COUNTS = ["delivered_before", "rejected_before", "delivered_now", "rejected_now", "off_session_rows", "kept_rows"]


def _counts(rows: DataFrame, **counts: Column) -> DataFrame:
    """``counts`` per account, and 0 for every other count."""
    return rows.groupBy(*ACCOUNT_KEY).agg(*[counts.get(c, F.lit(0)).cast("bigint").alias(c) for c in COUNTS])


def update_accounts(raw: DataFrame, batch_id: int, books: DataFrame, store: CleanStore, session: tuple[str, str],
                    days: DataFrame, dates: Sequence[date]) -> None:
    """Account for ``raw``, the rows of a batch that touch ``days``, after its bars were merged into the store."""
    spark = raw.sparkSession
    parts = [_counts(tag_option_bars(raw, books), delivered_now=F.count("*"),
                     rejected_now=F.count_if(F.col("reject_reason").isNotNull())),
             _counts(bars_of_dates(spark, store.option_bars, dates), kept_rows=F.count("*")),
             _counts(bars_of_dates(spark, store.off_session_bars, dates), off_session_rows=F.count("*"))]
    if path_exists(spark, store.accounts):
        known = (spark.read.parquet(store.accounts)
                 .where(F.col("trade_date").isin(list(dates)) & F.col("file_id").isNotNull()))

        def earlier(count: str) -> Column:
            before_last = F.when(F.col("batch_id") != batch_id, F.col(f"{count}_now")).otherwise(0)
            return F.sum(F.col(f"{count}_before") + before_last)

        parts.append(_counts(known, delivered_before=earlier("delivered"), rejected_before=earlier("rejected")))
    accounts = parts[0]
    for part in parts[1:]:
        accounts = accounts.unionByName(part)
    accounts = accounts.groupBy(*ACCOUNT_KEY).agg(*[F.sum(c).alias(c) for c in COUNTS]).withColumns({
        "batch_id": F.lit(batch_id).cast("bigint"), "cached_at": F.localtimestamp(),
        "cached_entry_time": F.lit(session[0]), "cached_exit_time": F.lit(session[1])})
    write_dates(accounts, store.accounts, ["file_id"], days, light=True)


def ingest_manifest(spark: SparkSession, store: CleanStore) -> DataFrame:
    """One row per delivered file: what became of its rows, and the dates of those in the store.

    Every row counts once: rejected, superseded by a later copy of its bar from
    any file, outside the session, or kept.
    """
    delivered = F.sum(F.col("delivered_before") + F.col("delivered_now"))
    rejected = F.sum(F.col("rejected_before") + F.col("rejected_now"))
    off, kept = F.sum("off_session_rows"), F.sum("kept_rows")
    kept_date = F.when(F.col("kept_rows") > 0, F.col("trade_date"))
    return (spark.read.parquet(store.accounts).where(F.col("file_id").isNotNull()).groupBy("file_id")
            .agg(delivered.alias("delivered_rows"), rejected.alias("rejected_rows"),
                 (delivered - rejected - off - kept).alias("superseded_rows"), off.alias("off_session_rows"),
                 kept.alias("kept_rows"), F.min(kept_date).alias("first_date"), F.max(kept_date).alias("last_date"),
                 F.max("cached_entry_time").alias("entry_time"), F.max("cached_exit_time").alias("exit_time")))
