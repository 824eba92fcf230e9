"""For each trading day the days on which the index moved most alike, of any book.

Days are compared minute by minute, so comparing all pairs grows with the square
of their number. Instead, days of similar level are kept in blocks. A block knows
the range of its days' averages in each part of the day; from two such ranges
follows a distance that no pair of their days can be closer than. A day whose
nearest days in its own block are closer than that need not meet the other block.
Nothing is estimated: the days found are the nearest of all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwise.functions.timeofday import minute_of_day
from legwise.session import cut_lineage

FIRST_MINUTE, LAST_MINUTE = 9 * 60 + 20, 15 * 60 + 20
MINUTES = np.arange(FIRST_MINUTE, LAST_MINUTE + 1)
# Parts of the day whose averages bound distances.
PARTS = np.linspace(0, len(MINUTES), 17).astype(int)[:-1]
WEIGHTS = np.diff(PARTS, append=len(MINUTES)) / len(MINUTES)

# Days in a block, and the most blocks there are: their ranges (256 bytes each) are sent to every task.
BLOCK_DAYS = 256
MOST_BLOCKS = 50_000
# Rounding must not make a bound larger than the distance it bounds.
MARGIN = 1e-9

PATHS = "book_id long, trade_date date, level double, path binary"
BLOCKS = "block long, books binary, dates binary, paths binary, reach binary, low binary, high binary"
MATCHES = "book_id long, trade_date date, match_book_id long, match_date date, distance double"


def day_path(minutes: list[int], closes: list[float]) -> np.ndarray:
    """Change in percent since the first minute, for every minute; a missing one takes the last known close."""
    known = np.searchsorted(minutes, MINUTES, side="right") - 1
    path = np.array(closes, float)[np.maximum(known, 0)]
    return (path / path[0] - 1) * 100


def build_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [day_path(m.as_py(), c.as_py()) for m, c in zip(batch.column(2), batch.column(3))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([p.mean() for p in paths], pa.float64()),
             pa.array([p.tobytes() for p in paths], pa.binary())], ["book_id", "trade_date", "level", "path"])


def distances(path: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(others - path).mean(axis=1))


def averages(paths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(paths, PARTS, axis=1) / (WEIGHTS * len(MINUTES))


def least_distance(low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """What days with averages from ``low`` to ``high`` are at least apart from those of each other range."""
    apart = np.maximum(np.maximum(lows - high, low - highs), 0)
    return np.sqrt((np.square(apart) * WEIGHTS).sum(axis=-1)) - MARGIN


def build_blocks(size: int, nearest: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of ``size`` days; ``reach`` is how far each day's nearest ones in its block are."""
    def block(rows: list[tuple], number: int) -> pa.RecordBatch:
        books, dates, paths = (np.array(c) for c in zip(*rows))
        means = averages(paths)
        reach = np.full(len(rows), np.inf)
        if len(rows) > nearest:
            reach = np.array([np.partition(distances(p, paths), nearest)[nearest] for p in paths])
        values = [a.tobytes() for a in (books, dates, paths, reach, means.min(axis=0), means.max(axis=0))]
        key = (TaskContext.get().partitionId() << 32) + number
        return pa.RecordBatch.from_arrays([pa.array([key]), *(pa.array([v], pa.binary()) for v in values)],
                                          [c.split()[0] for c in BLOCKS.split(", ")])

    rows, number = [], 0
    for batch in batches:
        dates = batch.column(1).cast(pa.int32()).to_pylist()
        for book, date, path in zip(batch.column(0).to_pylist(), dates, batch.column(3)):
            rows.append((book, date, np.frombuffer(path.as_py())))
            if len(rows) == size:
                yield block(rows, number)
                rows, number = [], number + 1
    if rows:
        yield block(rows, number)


def blocks_in_reach(keys: np.ndarray, lows: np.ndarray, highs: np.ndarray,
                    batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block those that may hold a day nearer than the ones it has itself."""
    for batch in batches:
        for key, reach, low, high in zip(*(c.to_pylist() for c in batch.columns)):
            bound = least_distance(np.frombuffer(low), np.frombuffer(high), lows, highs)
            near = keys[bound <= np.frombuffer(reach).max()]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(near), key)), pa.array(near)], ["block", "other"])


def compare_blocks(nearest: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest days that each day of a block has in another one."""
    for batch in batches:
        for row in batch.to_pylist():
            books, dates, other_books, other_dates = (
                np.frombuffer(row[c], np.int64) for c in ("books", "dates", "other_books", "other_dates"))
            paths, others = (np.frombuffer(row[c]).reshape(-1, len(MINUTES)) for c in ("paths", "other_paths"))
            means = averages(paths)
            bound = least_distance(means, means, np.frombuffer(row["low"]), np.frombuffer(row["high"]))
            found = []
            for i in np.flatnonzero(bound <= np.frombuffer(row["reach"])):
                apart = distances(paths[i], others)
                apart[(other_books == books[i]) & (other_dates == dates[i])] = np.inf
                best = np.lexsort((other_dates, other_books, apart))[:nearest]
                found += [(books[i], dates[i], other_books[j], other_dates[j], apart[j]) for j in best if apart[j] < np.inf]
            columns = [np.array(c) for c in zip(*found)] or [np.array([], int)] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0]), pa.array(columns[1].astype(np.int32)).cast(pa.date32()), pa.array(columns[2]),
                 pa.array(columns[3].astype(np.int32)).cast(pa.date32()), pa.array(columns[4].astype(float))],
                [c.split()[0] for c in MATCHES.split(", ")])


def similar_days(clean_spot: DataFrame, nearest: int = 5, block_days: int = BLOCK_DAYS) -> DataFrame:
    """The ``nearest`` days of every book and day, by the distance of their intraday changes.

    Closes that are missing or not positive don't count. Equal distances go to the
    smaller book_id, then to the earlier date.
    """
    minute = minute_of_day("bar_minute")
    closes = (clean_spot.where(minute.between(FIRST_MINUTE, LAST_MINUTE) & (F.col("underlying_close") > 0))
              .groupBy("book_id", "trade_date")
              .agg(F.sort_array(F.collect_list(F.struct(minute.alias("minute"), "underlying_close"))).alias("closes"))
              .select("book_id", "trade_date", "closes.minute", "closes.underlying_close"))
    days = cut_lineage(closes.mapInArrow(build_paths, PATHS))
    size = max(block_days, days.count() // MOST_BLOCKS)
    blocks = cut_lineage(days.repartitionByRange("level", "book_id", "trade_date").sortWithinPartitions("level")
                         .mapInArrow(partial(build_blocks, size, nearest), BLOCKS))
    ranges = blocks.select("block", "low", "high").collect()
    lows, highs = (np.array([np.frombuffer(r[c]) for r in ranges]).reshape(-1, len(PARTS)) for c in ("low", "high"))
    pairs = blocks.select("block", "reach", "low", "high").mapInArrow(
        partial(blocks_in_reach, np.array([r["block"] for r in ranges], np.int64), lows, highs), "block long, other long")
    others = blocks.select(F.col("block").alias("other"), F.col("books").alias("other_books"),
                           F.col("dates").alias("other_dates"), F.col("paths").alias("other_paths"), "low", "high")
    matches = (pairs.join(blocks.drop("low", "high"), "block").join(others, "other")
               .mapInArrow(partial(compare_blocks, nearest), MATCHES))
    best_first = Window.partitionBy("book_id", "trade_date").orderBy("distance", "match_book_id", "match_date")
    return (matches.withColumn("match_rank", F.row_number().over(best_first)).where(F.col("match_rank") <= nearest)
            .select("book_id", "trade_date", "match_rank", "match_book_id", "match_date", "distance"))
