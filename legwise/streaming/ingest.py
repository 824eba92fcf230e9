"""Incremental ingestion of newly delivered option bar files into the clean store.

Vendors keep delivering files: new days, and re-sent bars that correct bars
delivered earlier. A file-source stream picks up each new file once; every
micro-batch is merged into the clean store with the rule of the batch
ingest, so after any sequence of deliveries the store holds exactly what a
batch ingest of all delivered rows would produce:

- rows are validated against the books (unknown book, malformed ticker) and
  rejected rows are written to the quarantine, one folder per micro-batch;
- only bars inside the session are kept;
- of all copies of a bar key, delivered in any batch, the one with the
  highest ``ingest_seq`` wins.

Merge plan per micro-batch: the batch is validated, the stored bars of the
dates it touches are read back (partition filters on the store), both are
de-duplicated together in the order in which they are written, and the touched
partitions are replaced with dynamic partition overwrite. Untouched
partitions are never read or rewritten, so the cost of a batch grows with its
own days, not with the store. Bars outside the session are kept in a table of
their own, which shows whether a later copy supersedes one; the fate of every
delivered row is accounted for (:mod:`legwise.streaming.accounts`). Re-running
a batch after a failure gives the same store (the merge is idempotent and the
quarantine folder of a batch is overwritten). A store and the stream's progress
folder belong together: one without the other would count rows twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from legwise.operators.bars import (
    DEFAULT_ENTRY_TIME, DEFAULT_EXIT_TIME, quarantine_option_bars, valid_option_bars,
)
from legwise.schemas import INPUT_SCHEMAS
from legwise.session import cut_lineage, scratch_tables
from legwise.sources.clean_store import CleanStore, bars_of_dates, write_latest_bars
from legwise.sources.paths import path_exists
from legwise.streaming.accounts import update_accounts


# A batch takes all waiting files up to this size. Every batch replaces the days that it touches as a whole, so
# the fewer batches a backlog is cut into, the less is written again.
BATCH_BYTES = 4 << 30


def delivered_option_bars(spark: SparkSession, delivery_path: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw option bars from the Parquet files appearing under ``delivery_path``, a folder or a pattern.

    Batches are bounded by size, or by their number of files if one is given.
    """
    bound = (("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None
             else ("maxFilesPerTrigger", max_files_per_trigger))
    return spark.readStream.schema(INPUT_SCHEMAS["option_bars"]).option(*bound).parquet(delivery_path)


def merge_batch(batch: DataFrame, batch_id: int, books: DataFrame, store: CleanStore,
                session: tuple[str, str] = (DEFAULT_ENTRY_TIME, DEFAULT_EXIT_TIME)) -> DataFrame:
    """Merge one micro-batch of raw bars into the clean store (see the module notes).

    Returns the batch's rows, stored.
    """
    spark = batch.sparkSession
    # The batch is read several times (quarantine, clean bars, accounts), so it is cut once.
    raw = cut_lineage(batch)
    (quarantine_option_bars(raw, books).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(store.quarantine))
    delivered = {r["trade_date"]: r["count"] for r in raw.groupBy("trade_date").count().collect()}
    if not delivered:
        return raw
    dates, most_rows = list(delivered), max(delivered.values())
    days = spark.createDataFrame([(d,) for d in dates], "trade_date date")
    in_session = F.col("bar_time").between(*session)
    tables = {store.option_bars: in_session, store.off_session_bars: ~in_session}
    stored = {path: bars_of_dates(spark, path, dates) for path in tables if path_exists(spark, path)}
    bars = valid_option_bars(raw, books, extra=["file_id"])
    if stored:
        # Bars change tables if the stream goes on with another session; they are kept before either is written.
        moved = [rows.where(~tables[path]) for path, rows in stored.items()]
        bars = bars.unionByName(cut_lineage(reduce(DataFrame.unionByName, moved)))
        counts = reduce(DataFrame.unionByName, [rows.select("trade_date") for rows in stored.values()])
        most_rows += counts.groupBy("trade_date").count().agg(F.max("count")).first()[0] or 0
    for path, belongs in tables.items():
        every = bars.unionByName(stored[path]) if path in stored else bars
        write_latest_bars(every.where(belongs), path, days, most_rows)
    update_accounts(raw, batch_id, books, store, session, days, dates)
    return raw


def start_option_bar_ingest(spark: SparkSession, delivery_path: str, books: DataFrame, store: CleanStore,
                            progress_path: str, available_now: bool = False,
                            session: tuple[str, str] = (DEFAULT_ENTRY_TIME, DEFAULT_EXIT_TIME),
                            max_files_per_trigger: int | None = None,
                            then: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Start the ingest stream; ``progress_path`` keeps which files were merged.

    ``then`` is called with the rows of each batch once they are in the store.
    It runs again with the same rows if it, or the session, fails.

    With ``available_now`` the query merges every file present, in batches,
    and stops; otherwise it keeps watching the delivery folder.
    """
    books = cut_lineage(books)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # A batch runs in a session of its own. There, the many small folders of the store are listed by few tasks.
        batch.sparkSession.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                                    spark.sparkContext.defaultParallelism)
        with scratch_tables(spark):
            rows = merge_batch(batch, batch_id, books, store, session)
            if then is not None:
                then(rows)

    writer = (delivered_option_bars(spark, delivery_path, max_files_per_trigger).writeStream
              .foreachBatch(merge)
              .option("checkpointLocation", progress_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
