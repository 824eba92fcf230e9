"""Exact join of documents whose word n-grams overlap, by partitioning the universe of n-grams.

Two sets with a Jaccard similarity of at least t differ in a limited number of
n-grams, which follows from their size. The hash values of all n-grams are cut
into segments, more of them than there can be differences, so that similar sets
agree on at least one whole segment. A set is therefore indexed by the contents
of its segments. How the segments are cut is decided by cost for every band of
set sizes: small sets get few large segments and are also indexed with each one
n-gram left out, so that a segment may bear one difference; larger sets get some
segments to spare, so that those with hardly any content need not be indexed.

Sets that share a key, directly or through others, form a cluster. Only within
clusters are the sets themselves compared, exactly, in pairs of blocks of
bounded size. Equal sets are one throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legwise.llm.components import connected_components
from legwise.llm.texts import column, fresh_name, stored

BAND_GROWTH = 1.25
MOST_SEGMENTS_WITH_DELETIONS = 2
# How likely unrelated sets agree on a segment falls by about this factor with every n-gram in it.
CHANCE = 0.05
CACHED_WORDS = 400_000

# A block of sets to compare holds about so many n-grams; every set counts for some more.
BLOCK_NGRAMS = 1_000_000
SET_OVERHEAD = 600

U64 = np.uint64
FACTOR = U64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (the finishing steps of splitmix64)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


class WordHashes(dict):
    """Hash values of words; remembers the frequent ones."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def ngram_set(text: str | None, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hash values of the distinct word n-grams of a whole text, letters A-Z lower-cased.

    A text with fewer than n words is one n-gram, one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    values = np.fromiter(map(hashes.__getitem__, words), U64, len(words))
    n = min(n, len(words))
    if not n:
        return values
    grams = np.zeros(len(words) - n + 1, U64)
    for i in range(n):
        grams = grams * FACTOR + values[i:len(values) - n + i + 1]
    return np.unique(_mix(grams))


class SegmentIndex:
    """Index keys of sets, such that sets with a similarity of ``percent`` or more share a key."""

    def __init__(self, percent: int):
        self.percent = percent

    @cache
    def band(self, number: int) -> tuple[int, int]:
        """Smallest and largest set size of a band."""
        low = self.band(number - 1)[1] + 1 if number else 1
        return low, int(low * BAND_GROWTH)

    @cache
    def segments(self, number: int) -> tuple[int, int, bool]:
        """(segments, how many of them are indexed, with deletions) for pairs whose smaller set is in a band.

        Unrelated sets agree by chance on segments with hardly any content. The
        number of segments is that for which the indexed ones, the fullest of
        each set, have the fewest of these agreements.
        """
        low, high = self.band(number)
        differences = (100 - self.percent) * high // self.percent
        if differences < 2 * MOST_SEGMENTS_WITH_DELETIONS:
            return differences // 2 + 1, differences // 2 + 1, differences > 0

        def agreements(m: int) -> float:
            below, found = m - differences - 1, 0.0  # segments that need not be indexed, emptiest first
            expected = m * math.exp(-low / m)
            for content in count():
                spared = min(below, expected)
                below -= spared
                found += (expected - spared) * CHANCE**content
                if CHANCE**content < 1e-9:
                    return found
                expected *= low / m / (content + 1)

        return min(range(differences + 1, 3 * differences), key=agreements), differences + 1, False

    def _bands(self, size: int) -> Iterator[int]:
        """The set's own band, and lower ones whose sets can be similar to it."""
        for number in count():
            low, high = self.band(number)
            if low > size:
                return
            if size * self.percent <= high * 100:
                yield number

    def keys(self, grams: np.ndarray) -> np.ndarray:
        if not len(grams):
            return grams
        values = _mix(grams ^ FACTOR)
        sums = np.concatenate([np.zeros(1, U64), np.cumsum(values)])
        found = []
        for number in self._bands(len(grams)):
            m, indexed, deletions = self.segments(number)
            if m == 1 and not deletions:
                continue  # only equal sets are similar here
            edges = np.array([i * 2**64 // m for i in range(1, m)], U64)
            cuts = np.concatenate([[0], np.searchsorted(grams, edges), [len(grams)]])
            place = (np.arange(m).astype(U64) + U64(number) * U64(1 << 32)) * FACTOR
            whole = sums[cuts[1:]] - sums[cuts[:-1]] + place
            sizes = np.diff(cuts)
            if deletions:
                found += [whole, np.repeat(whole, sizes) - values]
            else:
                # Similar sets agree on all segments but as many as there are differences. So in any order that
                # both share, here by content, they agree on one of the first segments, one more than that.
                found.append(whole[np.lexsort((whole, -sizes))[:indexed]])
        return np.unique(_mix(np.concatenate(found))) if found else grams[:0]


def _fingerprint(grams: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63 if len(grams) else None


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*values, np.zeros(0, U64)]).view(np.int64)))


def _text_udfs(n: int, percent: int):
    """Functions of a text column: (set size and id), (id and index keys), and the set if it has a given id."""
    hashes, index = WordHashes(), SegmentIndex(percent)
    numbers = T.ArrayType(T.LongType())

    def summary(texts: pa.Array) -> pa.Array:
        sets = [ngram_set(t.as_py(), n, hashes) for t in texts]
        return pa.StructArray.from_arrays([pa.array(map(len, sets), pa.int64()),
                                           pa.array(map(_fingerprint, sets), pa.int64())], ["n_shingles", "set_id"])

    def keys(texts: pa.Array) -> pa.Array:
        sets = [ngram_set(t.as_py(), n, hashes) for t in texts]
        return pa.StructArray.from_arrays([pa.array(map(_fingerprint, sets), pa.int64()),
                                           _lists([index.keys(grams) for grams in sets])], ["set_id", "keys"])

    def wanted_set(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        sets = [ngram_set(t.as_py(), n, hashes) for t in texts]
        return _lists([grams if _fingerprint(grams) == i else grams[:0] for grams, i in zip(sets, wanted.to_pylist())])

    return (F.arrow_udf(summary, T.StructType().add("n_shingles", "long").add("set_id", "long")),
            F.arrow_udf(keys, T.StructType().add("set_id", "long").add("keys", numbers)),
            F.arrow_udf(wanted_set, numbers))


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Intersection size of every set on the left with every set on the right."""
    grams, where = np.unique(np.concatenate(left + right), return_inverse=True)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in left + right])
    twice = np.bincount(where) > 1
    owner, where = owner[twice[where]], (np.cumsum(twice) - 1)[where[twice[where]]]
    order = np.argsort(where, kind="stable")
    owner, where = owner[order], where[order]
    counts = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for first in range(0, int(twice.sum()), width):
        part = slice(*np.searchsorted(where, [first, first + width]))
        member = np.zeros((len(left) + len(right), width), np.float32)
        member[owner[part], where[part] - first] = 1
        counts += member[:len(left)] @ member[len(left):].T
    return counts


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect what a symmetric matrix of links connects, and no more of them than needed."""
    edges, new = [], np.ones(len(linked), bool)
    for start in range(len(linked)):
        if not new[start]:
            continue
        new[start], todo = False, [start]
        while todo:
            for j in np.flatnonzero(linked[todo.pop()] & new).tolist():
                new[j] = False
                todo.append(j)
                edges.append((start, j))
    return edges


def _compare(percent: int):
    """Links between the sets of two blocks, or within one, as a few edges."""

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        ids, block = rows["set_id"].to_numpy(), rows["block"].to_numpy()
        lists = rows["values"].combine_chunks()
        offsets, content = lists.offsets.to_numpy(), lists.values.to_numpy()
        sets = [content[a:b] for a, b in zip(offsets, offsets[1:])]
        a, b = (np.flatnonzero(block == k.as_py()) for k in key[1:])
        shared = shared_counts([sets[i] for i in a], [sets[i] for i in b])
        size = np.array([len(s) for s in sets])
        close = 100 * shared >= percent * (size[a][:, None] + size[b] - shared)
        linked = np.zeros((len(ids), len(ids)), bool)
        linked[np.ix_(a, b)] = close
        edges = np.array(spanning_links(linked | linked.T), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[edges[:, 0]], "b": ids[edges[:, 1]]})

    return compare


def find_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Documents are linked when 100 * shared n-grams >= ``percent`` * all n-grams
    of both. component_id is the smallest doc_id that can be reached by links.
    Texts that are null or have no words have no n-grams and stay alone, as do
    documents without doc_id unless linked ones have an id. Repeated rows are
    linked; other columns are ignored; an empty table gives an empty result.
    """
    summarise, with_keys, wanted_set = _text_udfs(n, percent)
    known = stored(docs.select("doc_id", summarise("text").alias("s")).select("doc_id", "s.*"), "ngram-sets")
    indexed = (docs.select(with_keys("text").alias("s")).select("s.set_id", F.explode("s.keys").alias("key")))
    first = F.min("set_id").over(Window.partitionBy("key"))
    clusters = connected_components(indexed.select(F.col("set_id").alias("a"), first.alias("b")))

    one_each = known.filter("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"))
    so_far = F.sum(F.col("size") + SET_OVERHEAD).over(
        Window.partitionBy("component").orderBy("size", "set_id").rowsBetween(Window.unboundedPreceding, 0))
    members = stored(clusters.join(one_each, clusters["node"] == one_each["set_id"])
                     .select("component", "set_id", "doc_id", "size", F.floor(so_far / BLOCK_NGRAMS).alias("block")),
                     "set-clusters")
    blocks = members.groupBy("component", "block").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    other = blocks.select("component", F.col("block").alias("second"), F.col("low").alias("second_low"))
    pairs = (blocks.join(other, "component")
             .filter((F.col("block") <= F.col("second")) & (percent * F.col("second_low") <= 100 * F.col("high")))
             .select("component", F.col("block").alias("first"), "second"))
    visits = (pairs.select("component", "first", "second",
                           F.explode(F.array_distinct(F.array("first", "second"))).alias("block")))
    # Few documents are members, so these make the hash table that all texts stream past.
    texts = docs.select(F.col("doc_id").alias("text_id"), "text")
    sets = (texts.join(members.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("text_id")))
            .select("component", "block", "set_id", wanted_set("text", "set_id").alias("values"))
            .filter(F.size("values") > 0))
    links = (sets.join(visits, ["component", "block"]).groupBy("component", "first", "second")
             .applyInArrow(_compare(percent), "a long, b long"))

    groups = connected_components(links)
    grouped = stored(known.join(groups, known["set_id"] == groups["node"], "left")
                     .select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component")), "similar")
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(smallest, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those similar to a document with a smaller doc_id; columns unchanged.

    Rows that repeat a doc_id count as one document and stay or go together.
    """
    found = find_similar(docs, n, percent)
    gone = fresh_name(docs, "similar_id")
    copies = found.filter("doc_id != component_id").select(F.col("doc_id").alias(gone)).distinct()
    return docs.join(copies, column(docs, "doc_id") == copies[gone], "left_anti")
