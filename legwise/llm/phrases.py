"""Frequent phrases of each language, found one length after the other.

The corpus is a relation of word occurrences, sorted by document and position.
Neighbouring occurrences of frequent phrases of length k are joined to those of
length k + 1, grouped and counted, and only the frequent groups are extended
further. The relation is stored as runs: a row holds the words of occurrences
that follow each other without a gap, so the join of neighbours is a merge of
the run with itself, one position on, and needs no shuffle.

The semi-join with the frequent groups uses a bit table of fixed size, which
fits every task however many groups there are. Two phrases may share a bit; that
lets an infrequent one live a little longer, and the exact count of the next
length removes it. Results don't depend on the size of the table.

What is shuffled are phrases with their number in a chunk of text, never single
occurrences, so a word that makes up a tenth of all text is no hot key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwise.llm.texts import column, stored

LONGEST = 4
LEAST_COUNT = 30
NO_LANGUAGE = "und"
# Ends of pieces: no phrase goes across them.
PIECE_END = r"[.,;:!?\n\x0B\f\r]+"
BREAK = "."

# A phrase inside a longer one that occurs this often compared to it, in percent, is not reported.
CONTAINED_PERCENT = 80
SCORE_SCALE = 2_000_000

# Text that is counted together before anything is shuffled.
CHUNK_BYTES = 2 << 20
# Bits of the table of frequent phrases (16 MB), and of the parts in which Spark builds it.
SLOT_BITS = 27
PART_BITS = 15
MIX = np.uint64(0x9E3779B97F4A7C15)

COUNTED = "lang string, phrase string, slot long, n long"
RUNS = "lang string, text string"


def in_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows regrouped into tables with up to CHUNK_BYTES of text; a longer text has one of its own."""
    held: list[pa.RecordBatch] = []
    room = CHUNK_BYTES
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
        start, used = 0, 0
        while start < batch.num_rows:
            stop = max(int(np.searchsorted(ends, used + room, side="right")), start if held else start + 1)
            if stop > start:
                held.append(batch.slice(start, stop - start))
                room, used = room - (int(ends[stop - 1]) - used), int(ends[stop - 1])
            if stop < batch.num_rows:
                yield pa.Table.from_batches(held).combine_chunks()
                held, room = [], CHUNK_BYTES
                # Idle workers stay alive, so what they don't need goes back to the system.
                pa.default_memory_pool().release_unused()
            start = stop
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


class Occurrences:
    """The words of a chunk in order, as numbers, and where phrases of a given length start."""

    def __init__(self, chunk: pa.Table) -> None:
        text = pc.replace_substring_regex(pc.ascii_lower(chunk["text"].combine_chunks()), PIECE_END, f" {BREAK} ")
        words = pc.ascii_split_whitespace(pc.binary_join_element_wise(text, BREAK, " "))
        coded = words.flatten().dictionary_encode()
        self.words: pa.Array = coded.dictionary
        codes = coded.indices.to_numpy(zero_copy_only=False)
        rows = pc.list_parent_indices(words).to_numpy(zero_copy_only=False)
        present = codes != self.words.index("").as_py()
        self.codes = codes[present].astype(np.int64)
        languages = chunk["lang"].combine_chunks().dictionary_encode()
        self.languages: pa.Array = languages.dictionary
        self.lang = languages.indices.to_numpy(zero_copy_only=False)[rows[present]].astype(np.int64)
        ends = self.codes == self.words.index(BREAK).as_py()
        self.next_end = np.flatnonzero(ends)[np.cumsum(ends) - ends]

    def starts(self, length: int) -> np.ndarray:
        return np.flatnonzero(self.next_end - np.arange(len(self.codes)) >= length)

    def slots(self, starts: np.ndarray, length: int) -> np.ndarray:
        """The bit of each phrase: the same in every chunk."""
        def hashed(values: pa.Array) -> np.ndarray:
            return pd.util.hash_array(values.to_numpy(zero_copy_only=False).astype(object), categorize=False)

        words, mixed = hashed(self.words), hashed(self.languages)[self.lang[starts]]
        for i in range(length):
            mixed = (mixed ^ words[self.codes[starts + i]]) * MIX
            mixed ^= mixed >> np.uint64(32)
        return ((mixed * MIX) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def counted_phrases(length: int, seen: Occurrences) -> pa.RecordBatch:
    """Every phrase of the given length in a chunk, with its number there."""
    starts = seen.starts(length)
    group = seen.lang[starts]
    for i in range(length):
        group, _ = pd.factorize(group * len(seen.words) + seen.codes[starts + i])
    counts = np.bincount(group)
    example = np.zeros(len(counts), np.int64)
    example[group] = starts
    words = [seen.words.take(pa.array(seen.codes[example + i])) for i in range(length)]
    return pa.RecordBatch.from_arrays(
        [seen.languages.take(pa.array(seen.lang[example])), pc.binary_join_element_wise(*words, " "),
         pa.array(seen.slots(example, length)), pa.array(counts.astype(np.int64))], ["lang", "phrase", "slot", "n"])


def joined_neighbours(length: int, frequent: np.ndarray, seen: Occurrences) -> pa.RecordBatch:
    """Runs of two or more neighbouring occurrences of frequent phrases of the given length."""
    starts = seen.starts(length)
    slots = seen.slots(starts, length)
    starts = starts[(frequent[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1]
    # Phrases of neighbouring positions in one piece belong to one run.
    new = np.diff(starts, prepend=-2) != 1
    if len(starts):
        new[1:] |= seen.next_end[starts[1:]] != seen.next_end[starts[:-1]]
    first = np.flatnonzero(new)
    size = np.diff(first, append=len(starts))
    first, size = starts[first[size > 1]], size[size > 1] + length - 1
    offsets = np.concatenate([[0], np.cumsum(size)])
    places = np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], size)
    runs = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), seen.words.take(pa.array(seen.codes[places])))
    return pa.RecordBatch.from_arrays([seen.languages.take(pa.array(seen.lang[first])), pc.binary_join(runs, " ")],
                                      ["lang", "text"])


# What a chunk needs is freed before the next one is read: only results leave these functions.


def count_phrases(length: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (counted_phrases(length, Occurrences(chunk)) for chunk in in_chunks(batches))


def join_neighbours(length: int, frequent: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.frombuffer(frequent.value, np.uint8)
    return (joined_neighbours(length, table, Occurrences(chunk)) for chunk in in_chunks(batches))


def bit_table(counted: DataFrame) -> bytes:
    """One bit for each slot that a phrase of ``counted`` has; its size is fixed by SLOT_BITS."""
    parts = (counted.groupBy(F.shiftright("slot", PART_BITS).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND((1 << PART_BITS) - 1)).alias("bits")))
    size = 1 << PART_BITS - 3
    table = bytearray(1 << SLOT_BITS - 3)
    for row in parts.toLocalIterator():
        table[row["part"] * size:(row["part"] + 1) * size] = row["bits"]
    return bytes(table)


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> list[DataFrame]:
    """For each length from 1 on, lang, phrase and n; single words are all there, phrases from ``least`` on."""
    spark = docs.sparkSession
    runs = docs.select(F.coalesce(column(docs, "lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                       F.coalesce(column(docs, "text"), F.lit("")).alias("text"))
    found: list[DataFrame] = []
    for length in range(1, longest + 1):
        if found:
            table = spark.sparkContext.broadcast(bit_table(found[-1].where(F.col("n") >= least)))
            runs = stored(runs.mapInArrow(partial(join_neighbours, length - 1, table), RUNS), f"runs-{length - 1}")
            table.unpersist()
        counted = (runs.mapInArrow(partial(count_phrases, length), COUNTED)
                   .groupBy("lang", "phrase", "slot").agg(F.sum("n").alias("n")))
        found.append(stored(counted.where(F.col("n") >= (least if found else 1)), f"phrases-{length}"))
    return found



def find_collocations(docs: DataFrame, most: int = 2000, least: int = LEAST_COUNT,
                      longest: int = LONGEST) -> DataFrame:
    """The ``most`` tightest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts
    do where it is cut at its weakest point, ``n`` the number of words of the
    language. Phrases that nearly always belong to a longer one are left out.
    A null text is empty, a null language is one of its own; repeated rows count
    each time, other columns are ignored and an empty table gives an empty result.
    """
    found = phrase_counts(docs, least, longest)
    total = found[0].groupBy("lang").agg(F.sum("n").alias("n_words"))
    frequent = found[0].where(F.col("n") >= least)
    for longer in found[1:]:
        frequent = frequent.unionByName(longer)
    frequent = stored(frequent.select("lang", "phrase", "n", F.split("phrase", " ").alias("words")), "frequent-phrases")
    phrases = frequent.where(F.size("words") > 1).withColumnRenamed("n", "a")

    size = F.size("words")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("head"),
        F.array_join(F.slice("words", F.col("cut") + 1, size), " ").alias("tail"))
    heads = frequent.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = frequent.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    score = F.expr(f"CAST({SCORE_SCALE} AS DECIMAL(8)) * CAST(a AS DECIMAL(19)) DIV (CAST(l AS DECIMAL(19)) + r)")
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")))

    # Every phrase of two or more words inside a longer one, with the count of the most frequent such.
    places = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda at: F.array_join(F.slice("words", at, k), " "))))
    inside = (phrases.where(size > 2).select("lang", F.explode(places).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(inside, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < CONTAINED_PERCENT * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))

    # Ranked in shares first, so that no task sorts all phrases of a language.
    best_first = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    leading = (kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best_first)))
               .where(F.col("rank") <= most))
    return (leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best_first)).cast("long"))
            .where(F.col("rank") <= most).join(total, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score"))
