"""Cleaning raw option and spot bars.

Vendor deliveries contain re-sent bars (same key, later in delivery order),
bars outside the trading session, futures and padded tickers. Cleaning
validates tickers against the book's prefix, keeps the latest delivered copy
of every bar key, and derives strike, option type and the minute key.

Scale notes: the only large shuffle of the whole backtest is the
de-duplication here. It is hash-partitioned on (book, date, ticker), a
prefix of the bar key, so that the later join of held contracts to their
bars (same three keys) reuses the partitioning instead of shuffling the bars
again. Every partition key is fine-grained (one contract-day holds at most
one row per minute plus re-sends), so a hot book spreads over many keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwise.functions.timeofday import minute_key
from legwise.session import broadcast_if_small

# Default trading session of the clean-bar store, as HH:MM:SS text bounds.
DEFAULT_ENTRY_TIME = "09:20:59"
DEFAULT_EXIT_TIME = "15:20:59"

BAR_KEY = ["book_id", "trade_date", "ticker", "bar_time"]
CONTRACT_DAY = ["book_id", "trade_date", "ticker"]
SPOT_KEY = ["book_id", "trade_date", "bar_minute"]

CLEAN_BAR_COLUMNS = ["book_id", "trade_date", "ticker", "bar_time", "bar_minute", "strike",
                     "option_type", "call_put", "open", "high", "low", "close", "ingest_seq"]

# The side suffixes a ticker may end with.
OPTION_SIDES = ["CE", "PE"]


def _no_nan(c: str) -> Column:
    """NaN prices become NULL: in Spark NaN compares greater than any number."""
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)


def tag_option_bars(raw: DataFrame, books: DataFrame, books_small: bool | None = None) -> DataFrame:
    """Raw bars with ``reject_reason`` (NULL when usable), strike and option type.

    ``unknown_book`` when book_id is not in books, else ``bad_ticker`` when
    the ticker is not exactly the book's prefix, digits, then CE or PE
    (case-sensitive, no trimming). Prefixes may end in digits themselves,
    which is why the prefix is matched literally and only the rest by pattern.
    """
    prefixes = broadcast_if_small(books.select("book_id", "ticker_prefix"), small=books_small)
    t = F.col("ticker")
    body = t.substr(F.length("ticker_prefix") + 1, F.length(t))
    digits = body.substr(F.lit(1), F.length(body) - 2)
    # prefix, then one or more ASCII digits, then CE or PE: checked with plain
    # string functions (no regular expression per row).
    valid = (t.startswith(F.col("ticker_prefix")) & (F.length(body) >= 3)
             & F.substring(body, -2, 2).isin(OPTION_SIDES)
             & (F.translate(digits, "0123456789", "") == F.lit("")))
    reason = (F.when(F.col("ticker_prefix").isNull(), F.lit("unknown_book"))
              .when(~F.coalesce(valid, F.lit(False)), F.lit("bad_ticker")))
    ok = reason.isNull()
    return raw.join(prefixes, "book_id", "left").withColumns({
        "reject_reason": reason,
        "strike": F.when(ok, digits.try_cast("int")),
        "option_type": F.when(ok, F.substring(t, -2, 2)),
    })


def quarantine_option_bars(raw: DataFrame, books: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Every rejected raw row (repeats included) with its reason; ``extra`` names more raw columns to keep."""
    return (tag_option_bars(raw, books).where(F.col("reject_reason").isNotNull())
            .select("ingest_seq", "book_id", "trade_date", "ticker", "bar_time", "call_put",
                    F.col("reject_reason").alias("reason"), *extra))


def _clean_columns(extra: Sequence[str]) -> list[str | Column]:
    return ["book_id", "trade_date", "ticker", "bar_time", minute_key("bar_time").alias("bar_minute"), "strike",
            "option_type", "call_put", *map(_no_nan, ["open", "high", "low", "close"]), "ingest_seq", *extra]


def valid_option_bars(raw: DataFrame, books: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Validated bars of any time with all copies of each; otherwise like :func:`clean_option_bars`."""
    return tag_option_bars(raw, books).where(F.col("reject_reason").isNull()).select(*_clean_columns(extra))


def clean_option_bars(raw: DataFrame, books: DataFrame,
                      session: tuple[str, str] | None = (DEFAULT_ENTRY_TIME, DEFAULT_EXIT_TIME),
                      bar_times: Sequence[str] | None = None, books_small: bool | None = None,
                      extra: Sequence[str] = (), first_copies: bool = False) -> DataFrame:
    """Validated, de-duplicated bars: the latest ``ingest_seq`` of every bar key wins.

    With ``first_copies`` the earliest one does, which shows the data before
    any correction.

    ``session`` keeps ``lo <= bar_time <= hi`` as text; ``bar_times`` keeps
    only the listed times. Both act on a key column, so they are applied
    before de-duplication, where they reach the Parquet scan as pushed
    filters. ``extra`` names more raw columns to keep.
    """
    df = raw
    if session is not None:
        lo, hi = session
        df = df.where(F.col("bar_time").between(F.lit(lo), F.lit(hi)))
    if bar_times is not None:
        df = df.where(F.col("bar_time").isin(list(bar_times)))
    # Shuffle first on the contract-day, so validation runs in parallel tasks
    # after the exchange; rejected rows are a tiny share of the shuffle.
    df = df.select("book_id", "trade_date", "ticker", "bar_time", "open", "high", "low", "close", "call_put",
                   "ingest_seq", *extra).repartition(*CONTRACT_DAY)
    accepted = tag_option_bars(df, books, books_small).where(F.col("reject_reason").isNull())
    order = F.col("ingest_seq").asc() if first_copies else F.col("ingest_seq").desc()
    return (accepted
            .withColumn("_copy", F.row_number().over(Window.partitionBy(*BAR_KEY).orderBy(order)))
            .where(F.col("_copy") == 1)
            .select(*_clean_columns(extra)))


def clean_spot_bars(raw_spot: DataFrame, minutes: Sequence[str] | None = None) -> DataFrame:
    """Latest delivered spot bar per (book, date, minute), full OHLC.

    No session filter. ``minutes`` optionally keeps only some ``HH:mm``
    minutes (a key column, so it is applied before de-duplication).
    """
    df = (raw_spot.withColumn("trade_date", F.to_date("ts"))
          .withColumn("bar_minute", F.date_format("ts", "HH:mm")))
    if minutes is not None:
        df = df.where(F.col("bar_minute").isin(list(minutes)))
    latest_first = Window.partitionBy(*SPOT_KEY).orderBy(F.col("ingest_seq").desc())
    return (df.withColumn("_copy", F.row_number().over(latest_first))
            .where(F.col("_copy") == 1)
            .select("book_id", "trade_date", "bar_minute", "ts", _no_nan("open"), _no_nan("high"),
                    _no_nan("low"), _no_nan("close").alias("underlying_close")))
