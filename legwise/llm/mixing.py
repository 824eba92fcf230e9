"""Mixing sources to target weights by balanced sampling (the cube method).

Every source has a target in words. Target over size is the expected number of
times that each of its documents is taken: its whole part is certain, the
fraction is the chance of one more copy. The cube method turns these chances
into yes or no while keeping the number of documents and of words on target: it
moves the chances of three documents at a time along the direction that changes
neither total until one of them reaches 0 or 1. Large sources are worked on in
cells; each cell leaves two undecided documents at most, which meet again in
larger circles until each source has one cell left, whose last few documents
are settled together so that the words come nearest to the target.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legwise.llm.texts import column, fresh_name, stored, word_count

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
CELL_DOCUMENTS = 4096
LANDING_DOCUMENTS = 12


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of every source: source, source_size, n_documents, target.

    Sources in code point order, a null source last, weigh 5, 2, 1 and so on
    in turn, and share 150% of all words by weight. No target goes beyond
    twice the size of its source; what is above goes to the others by weight.
    ``sizes`` has source and size; the work here is on one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_documents"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (turn % len(WEIGHTS) + 1).cast("int"))
    most = MOST_REPEATS * F.col("source_size")
    # From the source that is filled first: what is left for it and all later ones, per weight.
    by_fill = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    later = by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rate = ((TOTAL_SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(earlier), F.lit(0)))
            / F.sum("weight").over(later))
    filled = sources.withColumn("weight", weight).withColumn("rate", rate)
    final = F.min(F.when(most > F.col("weight") * F.col("rate"), F.struct(most / F.col("weight"), "rate"))).over(everything)
    return filled.select("source", "source_size", "n_documents", F.least(
        most.cast("double"), F.coalesce(F.col("weight") * final["rate"], F.lit(0.0))).alias("target"))


def flight(chance: np.ndarray, rows: np.ndarray, words: np.ndarray, rng: random.Random) -> np.ndarray:
    """Move chances to 0 or 1, keeping sums of chance * rows and chance * words; two at most stay between."""
    p, c, z = chance.tolist(), rows.tolist(), words.tolist()
    active: list[int] = []
    for i in range(len(p)):
        if 0 < p[i] < 1:
            active.append(i)
        while len(active) == 3 or len(active) == 2 and i == len(p) - 1:
            a, b = active[:2]
            if len(active) == 3:
                d = active[2]
                move = (c[b] * z[d] - c[d] * z[b], c[d] * z[a] - c[a] * z[d], c[a] * z[b] - c[b] * z[a])
                if not any(move):
                    move = (c[b], -c[a], 0)
            elif c[a] * z[b] == c[b] * z[a]:
                move = (c[b], -c[a])
            else:
                break
            up = min((1 - p[k]) / m if m > 0 else p[k] / -m for k, m in zip(active, move) if m)
            down = min(p[k] / m if m > 0 else (1 - p[k]) / -m for k, m in zip(active, move) if m)
            step = up if rng.random() * (up + down) < down else -down
            for k, m in zip(active, move):
                p[k] += step * m
                if p[k] < 1e-9 or p[k] > 1 - 1e-9:
                    p[k] = round(p[k])
            active = [k for k in active if 0 < p[k] < 1]
    return np.array(p, dtype=float)


def land(chance: np.ndarray, rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Settle the few undecided documents together, nearest to the documents and words their chances promise."""
    p = chance.copy()
    open_ = np.flatnonzero((p > 0) & (p < 1))
    if len(open_):
        take = (np.arange(2 ** len(open_))[:, None] >> np.arange(len(open_)) & 1).astype(float)
        off = [np.abs((take - p[open_]) @ x[open_]) / max(x[open_].mean(), 1) for x in (rows, words)]
        p[open_] = take[np.argmin(off[0] + len(open_) * off[1])]
    return p


def _round(undecided: DataFrame, number: int, last: bool) -> DataFrame:
    """One flight in every cell (and the landing, in the last round); ``chance`` is updated."""

    def decide(key: tuple, cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("doc_id", "ascending"), ("size", "ascending"), ("chance", "ascending")])
        rng = random.Random(zlib.crc32(repr((number, *(k.as_py() for k in key))).encode()))
        order = list(range(cell.num_rows))
        rng.shuffle(order)
        cell = cell.take(order)
        rows, size = (cell[c].to_numpy().astype(float) for c in ("rows", "size"))
        chance = cell["chance"].to_numpy().copy()
        flown = max(0, len(order) - LANDING_DOCUMENTS) if last else len(order)
        chance[:flown] = flight(chance[:flown], rows[:flown], (rows * size)[:flown], rng)
        if last:
            chance = land(chance, rows, rows * size)
        return cell.set_column(cell.schema.get_field_index("chance"), "chance", pa.array(chance))

    return undecided.groupBy("source", "cell").applyInArrow(decide, undecided.schema)


def plan_mix(sizes: DataFrame) -> DataFrame:
    """How often the mix takes each document.

    ``sizes`` has doc_id, source and size. One row per distinct document:
    doc_id, source, size, rows (how many rows are equal in these), source_size,
    target and copies (0 to 2). Equal rows are taken equally often. The result
    depends on the rows only, not on their order or partitions.
    """
    rows = stored(sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")), "mix-documents")
    targets = source_targets(rows.select("source", (F.col("size") * F.col("rows")).alias("size")))
    targets = targets.withColumnRenamed("source", "target_source")
    expected = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    spread = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "size")
    state = (rows.join(targets, F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")
             .withColumn("whole", F.floor(expected + 1e-12).cast("int"))
             .withColumn("chance", F.greatest(expected - F.col("whole"), F.lit(0.0)))
             .withColumn("cell", F.pmod(spread, F.ceil(F.col("n_documents") / CELL_DOCUMENTS))))
    decided, number = [], 0
    largest = targets.agg(F.max("n_documents")).first()[0] or 0
    while True:
        last = largest <= CELL_DOCUMENTS
        state = stored(_round(state, number, last), "mix-round")
        between = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided.append(state.filter(~between))
        if last:
            break
        left = Window.partitionBy("source")
        number += 1
        state = state.filter(between)
        largest = state.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        state = (state.withColumn("n_documents", F.count("*").over(left))
                 .withColumn("cell", F.pmod(F.xxhash64("doc_id", "size", F.lit(number)),
                                            F.ceil(F.col("n_documents") / CELL_DOCUMENTS))))
    result = decided[0]
    for more in decided[1:]:
        result = result.unionByName(more)
    return result.select("doc_id", "source", "size", "rows", "source_size", "target",
                         (F.col("whole") + F.col("chance").cast("int")).alias("copies"))


def _sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("source").cast(T.StringType()).alias("source"), word_count(F.col("text")).alias("size"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target and taken.

    size counts the words of the whole text (null: 0), taken the words that the
    mix takes, repeats included. A null source is a source of its own; an
    empty table gives an empty result; other columns are ignored.
    """
    plan = plan_mix(_sizes(docs))
    return plan.select("doc_id", "source", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"),
                       F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row")).drop("row")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with their columns unchanged."""
    plan = plan_mix(_sizes(docs)).filter("copies > 0").select("doc_id", "source", "size", "copies")
    size, copies = fresh_name(docs, "size"), fresh_name(docs, "copies")
    sized = docs.withColumn(size, word_count(column(docs, "text")))
    joined = sized.join(plan, sized["doc_id"].eqNullSafe(plan["doc_id"])
                        & sized["source"].cast("string").eqNullSafe(plan["source"]) & (sized[size] == plan["size"]))
    return (joined.select(*[sized[f"`{c}`"] for c in docs.columns],
                          F.explode(F.sequence(F.lit(1), plan["copies"])).alias(copies)).drop(copies))
