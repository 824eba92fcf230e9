"""Removal of passages that also occur in an earlier document, found by sorting suffixes.

A byte goes if it lies in a string of WINDOW bytes that also starts in a
document with a smaller id. Sorting every suffix of the corpus would bring equal
strings together; it is enough, though, to sort those around anchors. The anchor
of a string is its GRAM-byte piece with the smallest hash value. Equal strings
have equal anchors, and neighbouring strings mostly share theirs. So the work is
divided by anchor, and anchors found in one text only are dropped at once. Each
string is looked at under its own anchor alone.

The suffixes around shared anchors are put in order as in deep-shallow sorting:
a multikey sort, eight bytes at a time, down to a shallow depth, then blind
tries for the groups that still hold different suffixes with a long common
beginning.

Equal texts count once: all but the earliest copy are removed as a whole. Texts
are compressed before they are shuffled. The bytes around an anchor are sorted
once, however many documents share them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legwise.llm.texts import column, fresh_name, stored

WINDOW = 50
GRAM = 24
REACH = WINDOW - GRAM       # how far a string can go beyond its anchor on either side
SHALLOW = 32                # depth of the multikey sort
GROUP_BYTES = 4_000_000     # text whose anchors are worked on together, on average
HASH_BITS = 48              # enough to tell anchors apart; strings are compared as they are

DOCUMENT = ["doc_id", "text_a", "text_b"]  # tells rows with equal ids apart by two hash values of their texts

U64 = np.uint64
FACTOR = 0x100000001B3


def _sliding(best, values: np.ndarray, width: int) -> np.ndarray:
    """best (np.minimum or np.maximum) of every ``width`` neighbours, by doubling."""
    span = 1
    while 2 * span <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return best(values[:len(values) - rest], values[rest:]) if rest else values


def _gram_hashes(data: bytes) -> np.ndarray:
    """Hash value of the GRAM bytes from each position on, put together from pieces of 1, 2, 4 ... bytes."""
    piece, span, whole, length = np.frombuffer(data, np.uint8).astype(U64) + U64(1), 1, None, 0
    while span <= GRAM:
        if GRAM & span:
            if whole is None:
                whole = piece
            else:
                behind = whole[span:]
                whole = piece[:len(behind)] * U64(pow(FACTOR, length, 2**64)) + behind
            length += span
        piece, span = piece[:-span] * U64(pow(FACTOR, span, 2**64)) + piece[span:], 2 * span
    whole = (whole ^ (whole >> U64(31))) * U64(0x9E3779B97F4A7C15)
    return (whole ^ (whole >> U64(29))) & U64(2**HASH_BITS - 1)


def _anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hash values of the anchors of all strings of WINDOW bytes, and the smallest value in each string."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = _gram_hashes(data)
    smallest = _sliding(np.minimum, grams, REACH + 1)
    where = np.flatnonzero(grams == _sliding(np.maximum, np.pad(smallest, REACH), REACH + 1))
    return where, grams[where].view(np.int64), smallest.view(np.int64)


def stretches(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start of the first and last string of each anchor, its distance from the first one, and its hash value.

    Where a string holds its smallest value twice, the first place is its anchor,
    so equal strings have theirs at the same place.
    """
    where, grams, smallest = _anchors(data)
    if not len(where):
        return where, where, where, grams
    # The next anchor from each string's start on.
    owner = np.repeat(np.arange(len(where)), np.diff(where, prepend=-1))[:len(smallest)]
    open_ = np.flatnonzero(grams[owner] != smallest)
    while len(open_):
        owner[open_] += 1
        open_ = open_[grams[owner[open_]] != smallest[open_]]
    first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    own = owner[first]
    return first, np.append(first[1:], len(owner)) - 1, where[own] - first, grams[own]


class BlindTrie:
    """Orders strings of one length; inner nodes know only at which byte their branches part."""

    def __init__(self, first: bytes):
        self.root: list | bytes = first

    def add(self, text: bytes) -> None:
        node = self.root
        while isinstance(node, list):  # any leaf below shows how far the common beginning goes
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if node == text:
            return
        part = next(i for i, (a, b) in enumerate(zip(node, text)) if a != b)
        above, below = None, self.root
        while isinstance(below, list) and below[0] < part:
            above, below = below, below[1][text[below[0]]]
        if isinstance(below, list) and below[0] == part:
            below[1][text[part]] = text
            return
        new = [part, {node[part]: below, text[part]: text}]
        if above:
            above[1][text[above[0]]] = new
        else:
            self.root = new

    def in_order(self) -> list[bytes]:
        found, todo = [], [self.root]
        while todo:
            node = todo.pop()
            if isinstance(node, list):
                todo += [node[1][b] for b in sorted(node[1], reverse=True)]
            else:
                found.append(node)
        return found


def _numbered(changes: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([[True], changes])) - 1


def suffix_ranks(data: np.ndarray, starts: np.ndarray, length: int = WINDOW) -> np.ndarray:
    """Rank of each suffix by its first ``length`` bytes; equal strings get equal ranks.

    ``data`` is readable for eight bytes beyond every suffix.
    """
    if not len(starts):
        return starts
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view(">u8").ravel().astype(U64)

    def word(at: np.ndarray, size: int = 8) -> np.ndarray:
        """The ``size`` bytes from each position on as one number that sorts like them."""
        return words[at] >> U64(64 - 8 * size)

    rank = np.zeros(len(starts), np.int64)
    open_ = np.arange(len(starts))
    for depth in range(0, SHALLOW, 8):
        key, group = word(starts[open_] + depth), rank[open_]
        order = np.lexsort((key, group))
        key, group, open_ = key[order], group[order], open_[order]
        number = _numbered((key[1:] != key[:-1]) | (group[1:] != group[:-1]))
        # Ranks leave room: a group's members are ranked from its own rank on.
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        base = np.repeat(first, np.diff(np.append(first, len(group))))
        starts_at = np.searchsorted(number, number)
        rank[open_] = group + starts_at - base
        size = np.bincount(number)
        open_ = open_[size[number] > 1]
        if not len(open_):
            return rank
    tails = np.stack([word(starts[open_] + d, min(8, length - d)) for d in range(SHALLOW, length, 8)])
    group = rank[open_]
    edge = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    same = np.concatenate([[True], (tails[:, 1:] == tails[:, :-1]).all(axis=0)])
    same[edge] = True
    mixed = ~np.logical_and.reduceat(same, edge)
    for a, b in zip(edge[mixed], np.append(edge[1:], len(group))[mixed]):
        members = open_[a:b]
        texts = [data[s + SHALLOW:s + length].tobytes() for s in starts[members]]
        trie = BlindTrie(texts[0])
        for text in texts[1:]:
            trie.add(text)
        place = {text: i for i, text in enumerate(trie.in_order())}
        rank[members] += [place[text] for text in texts]
    return rank


def _pieces(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its size says, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def covered(contexts: list[bytes], doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of what earlier documents have of each context, all of whose strings share an anchor; 0, 0 for none."""
    sizes = np.fromiter(map(len, contexts), np.int64, len(contexts))
    data = np.frombuffer(b"".join(contexts) + bytes(8), np.uint8)
    n_strings = sizes - WINDOW + 1
    row = np.repeat(np.arange(len(contexts)), n_strings)
    rank = suffix_ranks(data, _pieces(np.cumsum(sizes) - sizes, n_strings))
    earliest = np.full(len(rank), np.iinfo(np.int64).max)
    np.minimum.at(earliest, rank, doc[row])
    gone = np.flatnonzero(earliest[rank] < doc[row])
    place = _pieces(np.zeros_like(sizes), n_strings)[gone]
    lowest, end = np.full(len(contexts), WINDOW), np.zeros(len(contexts), np.int64)
    np.minimum.at(lowest, row[gone], place)
    np.maximum.at(end, row[gone], place + WINDOW)
    return np.where(end > 0, lowest, 0), end


def _find_covered(rows: pa.Table) -> pa.Table:
    """What earlier documents have of each distinct context of one group, for those that matter to any document."""
    # The first byte only tells where the anchor lies.
    start, end = covered([c[1:] for c in rows["context"].to_pylist()], rows["first"].to_numpy())
    matters = (end > 0) | (rows["first"].to_numpy() < rows["last"].to_numpy())
    return pa.table({"context": rows["context"], "first": rows["first"], "from": start, "to": end}).filter(pa.array(matters))


def _raw(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


@F.arrow_udf(T.ArrayType(T.LongType()))
def _grams(texts: pa.Array) -> pa.Array:
    return pa.array((np.unique(_anchors(_raw(t.as_py()))[1]) for t in texts), pa.list_(pa.int64()))


@F.arrow_udf(T.BinaryType())
def _packed_text(texts: pa.Array) -> pa.Array:
    return pa.array((zstandard.compress(_raw(t.as_py())) for t in texts), pa.binary())


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns documents and the anchors that others share into a row per anchor, with the bytes of all its strings.

    One more byte in front tells where the anchor lies in them.
    """
    for batch in batches:
        found, n_bytes = [], 0
        for *same, text, shared in zip(*batch.columns):
            data = zstandard.decompress(text.as_py())
            first, last, shift, grams = stretches(data)
            wanted = np.sort(shared.values.to_numpy())
            chosen = wanted[np.minimum(np.searchsorted(wanted, grams), len(wanted) - 1)] == grams
            first, sizes, shift = first[chosen], (last - first)[chosen] + WINDOW + 1, shift[chosen]
            around = np.frombuffer(b" " + data, np.uint8)[_pieces(first, sizes)]
            around[np.cumsum(sizes) - sizes] = shift
            found.append(([x.as_py() for x in same], first, sizes, around))
            n_bytes += len(around)
            if n_bytes >= GROUP_BYTES:
                yield _context_rows(found)
                found, n_bytes = [], 0
        if found:
            yield _context_rows(found)


def _context_rows(found: list[tuple[list[int], np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One batch of the contexts of several documents, as a batch for each would cost more than finding them."""
    same, first, sizes, around = zip(*found)
    counts = list(map(len, first))
    ends = np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32)
    contexts = pa.Array.from_buffers(pa.binary(), len(ends) - 1,
                                     [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(np.concatenate(around).tobytes())])
    repeated = [pa.array(np.repeat(np.array(values, np.int64), counts)) for values in zip(*same)]
    return pa.RecordBatch.from_arrays([*repeated, pa.array(np.concatenate(first)), contexts],
                                      [*DOCUMENT, "position", "context"])


def distinct_contexts(around: DataFrame, n_groups: int) -> DataFrame:
    """Each context once, with its earliest and last document, however many documents share it."""
    anchor = F.substring("context", F.ascii(F.substring("context", 1, 1).cast("string")) + 2, F.lit(GRAM))
    return (around.groupBy("context").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
            .select(F.pmod(F.xxhash64(anchor), F.lit(n_groups)).alias("group"), "context", "first", "last"))


def _two_hashes(name: str, a: str, b: str) -> list[Column]:
    """128 bits that stand for a text, which are much shorter to shuffle."""
    return [F.xxhash64(name).alias(a), F.xxhash64(F.lit(1), name).alias(b)]


def _documents(docs: DataFrame, *more: Column) -> DataFrame:
    """Each document's id and the hash values of its text, by which rows with equal ids are told apart."""
    return docs.select("doc_id", *_two_hashes("text", "text_a", "text_b"), *more)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Stretches to remove: doc_id, text_a, text_b and spans, an array of (start, end) in bytes that may overlap."""
    known = docs.filter("doc_id IS NOT NULL")
    size = F.octet_length("text")
    ids = stored(_documents(known, size.cast("long").alias("size")).filter(F.col("size") >= WINDOW).distinct(), "documents")
    n_bytes = ids.agg(F.sum("size")).first()[0] or 0
    earliest = stored(ids.groupBy("text_a", "text_b").agg(F.min("doc_id").alias("doc_id")), "distinct-texts")
    copies = (ids.join(earliest.withColumnRenamed("doc_id", "first"), ["text_a", "text_b"]).filter("doc_id > first")
              .select(*DOCUMENT, F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end"))).alias("spans")))

    grams = known.select(F.xxhash64("text").alias("text_a"), F.explode(_grams("text")).alias("gram"))
    same = Window.partitionBy("gram")
    shared = (grams.withColumn("low", F.min("text_a").over(same)).withColumn("high", F.max("text_a").over(same))
              .filter("low != high").groupBy("text_a").agg(F.collect_set("gram").alias("grams"))
              .join(earliest, "text_a"))
    around = stored(_documents(known, _packed_text("text").alias("packed")).join(shared, DOCUMENT)
                    .select(*DOCUMENT, "packed", "grams")
                    .mapInArrow(_surroundings, "doc_id long, text_a long, text_b long, position long, context binary"),
                    "anchors")
    # Stored in steps, so that the shuffled files of one step can go before the next one.
    fates = stored(distinct_contexts(around, 1 + n_bytes // GROUP_BYTES).groupBy("group")
                   .applyInArrow(_find_covered, "context binary, first long, from long, to long")
                   .select("first", "from", "to", *_two_hashes("context", "a", "b")), "covered-contexts")
    # A later document with the same context has all of it from the earliest one.
    later, whole = F.col("doc_id") > F.col("first"), F.col("size").cast("long")
    found = (around.select(*DOCUMENT, "position", (F.octet_length("context") - 1).alias("size"),
                           *_two_hashes("context", "a", "b"))
             .join(fates, ["a", "b"])
             .select(*DOCUMENT, "position", F.when(later, 0).otherwise(F.col("from")).alias("from"),
                     F.when(later, whole).otherwise(F.col("to")).alias("to"))
             .filter("to > 0")
             .groupBy(*DOCUMENT)
             .agg(F.collect_list(F.struct((F.col("position") + F.col("from")).alias("start"),
                                          (F.col("position") + F.col("to")).alias("end"))).alias("spans")))
    return stored(found.unionByName(copies), "repeated-passages")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


KEPT = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                  ("kept_sha256", pa.string())])
KEPT_TYPE = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                          T.StructField("n_spans", T.LongType()), T.StructField("kept_sha256", T.StringType())])


def _kept(data: bytes, spans: pa.Scalar) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of a text, and the stretches removed from it."""
    gone = merged([(s["start"], s["end"]) for s in spans.as_py() or ()])
    edges = [0, *(x for span in gone for x in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), gone


@F.arrow_udf(KEPT_TYPE)
def _digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts, spans):
        left, gone = _kept(zstandard.decompress(text.as_py()), found)
        removed = sum(b - a for a, b in gone)
        out.append({"n_bytes": len(left) + removed, "n_removed": removed, "n_spans": len(gone),
                    "kept_sha256": hashlib.sha256(left).hexdigest()})
    return pa.array(out, KEPT)


@F.arrow_udf(T.BinaryType())
def _left(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array((_kept(_raw(t.as_py()), s)[0] for t, s in zip(texts, spans)), pa.binary())


def summarise_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and kept_sha256 (of the bytes that stay).

    Texts count as UTF-8 bytes, a null text as empty. Documents of less than
    WINDOW bytes and documents without doc_id stay whole and remove nothing
    elsewhere. Rows that share a doc_id remove nothing from each other. Other
    columns are ignored; an empty table gives an empty result.
    """
    texts = _documents(docs, _packed_text("text").alias("packed"))
    return (texts.join(repeated_passages(docs), DOCUMENT, "left")
            .select("doc_id", _digest("packed", "spans").alias("kept")).select("doc_id", "kept.*"))


def without_repeats(docs: DataFrame, kept: str = "kept_bytes") -> DataFrame:
    """``docs`` and one more column: the UTF-8 bytes of text without repeated passages (see summarise_repeats)."""
    names = {c: fresh_name(docs, f"repeats_{c}") for c in [*DOCUMENT, "spans"]}
    found = repeated_passages(docs).withColumnsRenamed(names)
    text = column(docs, "text")
    own = [column(docs, "doc_id"), F.xxhash64(text), F.xxhash64(F.lit(1), text)]
    joined = docs.join(found, [value == found[names[c]] for c, value in zip(DOCUMENT, own)], "left")
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], _left(text, F.col(names["spans"])).alias(kept))
