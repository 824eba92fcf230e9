"""Packing tokenised documents into training sequences of a fixed length.

How documents fit together depends only on how many pieces there are of each
length, and there are no more lengths than a sequence has tokens. So the plan is
made once for this small table of counts: a pattern of lengths that fill a
sequence well is repeated as often as the counts allow. The pieces themselves
never meet: each one finds its sequence and offset from its length and its
number among the pieces of that length.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legwise.llm.texts import stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
RANKS_FILE = "byte_bpe_50k.tiktoken"
VOCABULARY_FILE = "byte_bpe_50k.json"

# The vocabulary's own way of cutting texts into pieces that are tokenised alone.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same cut for the standard library's faster matcher; its classes agree
# with those above unless a text has one of the unusual characters.
FAST_SPLIT = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""")
UNUSUAL = re.compile("[\x1c-\x1f²³¹¼-¾ɐ-￿\U00010000-\U0010ffff]")

CACHED_PIECES = 400_000


class Tokenizer(dict):
    """Token ids of texts as little-endian unsigned 32-bit numbers; remembers the ids of frequent words.

    Where a text holds one of the tokens added to the vocabulary, such as an
    end-of-text mark, it gets that token's id and the texts around it are
    tokenised on their own.
    """

    def __init__(self, folder: str):
        super().__init__()
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.join(folder, VOCABULARY_FILE), encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self.added = {text: np.array([i], dtype="<u4").tobytes() for text, i in added.items()}
        self.at_added = re.compile(f"({'|'.join(map(re.escape, added)) or '(?!)'})")
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self[piece] = self._ids(piece)
        return ids

    def _ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(self.added.get(part) or self._encode_plain(part) for part in self.at_added.split(text))

    def _encode_plain(self, text: str) -> bytes:
        if UNUSUAL.search(text):
            return self._ids(text)
        return b"".join(map(self.__getitem__, FAST_SPLIT.findall(text)))


PIECES = [("piece", T.IntegerType(), pa.int32()), ("start", T.LongType(), pa.int64()),
          ("length", T.LongType(), pa.int64()), ("ids_crc32", T.LongType(), pa.int64()),
          ("task", T.IntegerType(), pa.int32()), ("place", T.LongType(), pa.int64())]


def cut(n_tokens: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: all full but the first."""
    first = (n_tokens - 1) % size + 1
    return [(0, first), *((start, size) for start in range(first, n_tokens, size))]


def tokenised_pieces(docs: DataFrame, tokenizer_dir: str, size: int) -> DataFrame:
    """A row per piece, numbered within its task among the pieces of the same length (``place``)."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = Tokenizer(tokenizer_dir), TaskContext.get().partitionId()
        so_far: Counter[int] = Counter()
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for batch in batches:
            source, rows = [], []
            for i, text in enumerate(batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + end
                for piece, (start, length) in enumerate(cut(len(ids) // 4, size)):
                    source.append(i)
                    rows.append((piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), task,
                                 so_far[length]))
                    so_far[length] += 1
            columns = zip(*rows) if rows else [[] for _ in PIECES]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), *map(pa.array, columns, (t for *_, t in PIECES))],
                ["doc_id", *(name for name, *_ in PIECES)])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           *(T.StructField(name, t) for name, t, _ in PIECES)])
    return docs.select("doc_id", "text").mapInArrow(tokenise, schema)


@dataclass
class PackingPlan:
    """Where pieces go, by (length, number among the pieces of that length).

    Entry i serves the numbers from ``first[i]`` on of pieces of its length:
    ``each[i]`` of them side by side from ``offset[i]`` in every sequence from
    ``sequence[i]`` on.
    """

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    n_sequences: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = self.length.astype(np.int64) << 44 | self.first
        i = np.searchsorted(keys, length.astype(np.int64) << 44 | number, side="right") - 1
        n = number - self.first[i]
        return self.sequence[i] + n // self.each[i], self.offset[i] + n % self.each[i] * length


def _best_pair(free: np.ndarray, most: int, more_than: int) -> tuple[int, int] | None:
    """Two free lengths with the largest sum above ``more_than`` and up to ``most``."""
    lengths = np.flatnonzero(free[:most])
    if not len(lengths):
        return None
    at_most = np.zeros(most + 1, dtype=np.int64)
    at_most[lengths] = lengths
    at_most = np.maximum.accumulate(at_most)
    partner = at_most[np.minimum(most - lengths, lengths)]
    alone = (partner == lengths) & (free[lengths] < 2)
    partner[alone] = at_most[lengths[alone] - 1]
    total = np.where(partner > 0, lengths + partner, 0)
    i = int(total.argmax())
    return (int(lengths[i]), int(partner[i])) if total[i] > more_than else None


def plan_packing(counts: dict[int, int], size: int) -> PackingPlan:
    """Best-two-fit over a table of piece counts by length.

    A sequence takes the longest piece that fits, again and again. Then its
    smallest piece gives way to two free ones if these fill the gap better.
    The same sequence is made as often as pieces allow before the next one is
    looked for, so the work depends on the number of lengths only.
    """
    left = np.zeros(size + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    used: defaultdict[int, int] = defaultdict(int)
    entries, n_sequences = [], 0
    while left.any():
        free, gap, chosen = left.copy(), size, Counter()
        for length in np.flatnonzero(left)[::-1].tolist():
            if n := min(gap // length, int(free[length])):
                chosen[length] += n
                free[length] -= n
                gap -= n * length
        smallest = min(chosen)
        if gap and (pair := _best_pair(free, gap + smallest, smallest)):
            chosen[smallest] -= 1
            chosen.update(pair)
        chosen = +chosen
        times = min(int(left[length]) // n for length, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            entries.append((length, used[length], n, n_sequences, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
        n_sequences += times
    table = np.array(sorted(entries), dtype=np.int64).reshape(-1, 5)
    return PackingPlan(*table.T, n_sequences)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into few sequences of at most ``size`` tokens.

    A document is its token ids and a final 0; a null text counts as empty.
    Only documents longer than a sequence are cut, and then only their first
    piece may be shorter than a sequence. One row per piece: doc_id, piece,
    start (its place in the document), length, ids_crc32 (of its ids as
    little-endian unsigned 32-bit numbers), sequence_id and offset. Sequences
    are filled from offset 0 without gaps. Repeated rows are packed each, other
    columns are ignored, and an empty table gives an empty result.

    ``tokenizer_dir`` holds the vocabulary; it defaults to TOKENIZER_DIR.
    """
    pieces = stored(tokenised_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], size), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_packing(counts, size)

    @F.arrow_udf(T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        found = plan.place(length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], ["sequence_id", "offset"])

    placed = pieces.join(before, ["length", "task"]).withColumn("at", place("length", F.col("before") + F.col("place")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
