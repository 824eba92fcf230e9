"""Scoring texts with a small language model that sees both sides of every word.

A network predicts each token from the two tokens before and the two after it.
The sum of the log probabilities that it gives to the tokens which are really
there, the pseudo-log-likelihood, tells how much a text reads like the corpus.

A word is one token if the corpus has it often enough. All others are spelled
out in shorter pieces, so no two words look alike. Vocabulary and network grow
with the corpus. Tokens are the leaves of a Huffman tree, and a probability is a
product of choices on the way to the leaf: it costs a few steps however many
tokens there are, and all probabilities sum to one.

The network is trained where the texts are, at every token of every document:
each task improves a copy on its own documents, and the copies are averaged.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legwise.llm.texts import stored

# Token 0 lies around a text, then come the single bytes, longer pieces and words.
BYTES = 256
PIECE = 3
# A token must occur this share of the square root of all words: the vocabulary grows about like that root.
OFTEN = 0.01

SIDE = 2  # tokens seen on each side
HIDDEN = 32
WIDTH = HIDDEN + 1  # the last hidden value is always 1
ROUNDS = 2
BATCH = 512
RATE = 0.05
CHUNK = 4096
BLOCK = 1024  # rows of parameters that are averaged together

OFFSETS = [o for o in range(-SIDE, SIDE + 1) if o]
TOKEN = np.dtype("<u4")


class Vocabulary(dict):
    """Tokens of each word, found by its lower-case bytes; words that are not listed are spelled out."""

    def __init__(self, pieces: list[bytes], words: list[bytes]):
        numbers = np.arange(1 + BYTES + len(pieces) + len(words), dtype=TOKEN)
        tokens = [n.tobytes() for n in numbers]
        self.letters = tokens[1:1 + BYTES]
        self.pieces = dict(zip(pieces, tokens[1 + BYTES:]))
        super().__init__(zip(words, tokens[1 + BYTES + len(pieces):]))

    def __reduce__(self):
        return Vocabulary, (list(self.pieces), list(self))

    def __missing__(self, word: bytes) -> bytes:
        parts = (word[i:i + PIECE] for i in range(0, len(word), PIECE))
        return b"".join(self.pieces.get(p) or b"".join(self.letters[b] for b in p) for p in parts)

    def tokens(self, text: str | None) -> tuple[bytes, int]:
        """Tokens of a text and its number of words."""
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        return b"".join(map(self.__getitem__, words)), len(words)


def learn_vocabulary(docs: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """The vocabulary of all documents and how often each token occurs; counts are summed up within tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter[bytes] = Counter()
            for text in batch.column(0):
                words.update((text.as_py() or "").encode("utf-8", "surrogatepass").lower().split())
            yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.binary()), pa.array(words.values(), pa.int64())],
                                             ["word", "n"])

    counts = stored(docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word")
                    .agg(F.sum("n").alias("n")), "word-counts")
    least = max(2, OFTEN * (counts.agg(F.sum("n")).first()[0] or 0)**0.5)
    parts = F.expr(f"transform(sequence(0, octet_length(word) - 1, {PIECE}), i -> substring(word, i + 1, {PIECE}))")
    pieces = (counts.filter(F.col("n") < least).select(F.explode(parts).alias("word"), "n").groupBy("word")
              .agg(F.sum("n").alias("n")).filter(F.octet_length("word") > 1))
    often = [sorted((bytes(r.word), r.n) for r in found.filter(F.col("n") >= least).collect()) for found in (pieces, counts)]
    n = np.concatenate([np.ones(1 + BYTES), *([n for _, n in found] for found in often)])
    return Vocabulary(*([word for word, _ in found] for found in often)), n


def huffman_tree(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The way up from each node, and the log odds of the second branch at each inner node.

    Nodes are the tokens, then inner nodes. The way up is twice the number of
    the inner node above, plus 1 from a second branch; it is -1 at the root.
    """
    n = len(counts)
    up, odds = np.full(2 * n - 1, -1, np.int32), np.zeros(n - 1, np.float32)
    heap = [(c, i) for i, c in enumerate(counts.tolist())]
    heapq.heapify(heap)
    for inner in range(n - 1):
        (a, first), (b, second) = heapq.heappop(heap), heap[0]
        heapq.heapreplace(heap, (a + b, n + inner))
        up[first], up[second] = 2 * inner, 2 * inner + 1
        odds[inner] = np.log(b / a)
    return up, odds


class WindowNetwork:
    """Two tokens on each side, one hidden layer, a choice at each inner node of the tree.

    All parameters are rows of one table: a vector for each node of the tree,
    then the weights between the vectors around a token and the hidden layer.
    """

    def __init__(self, up: np.ndarray, odds: np.ndarray):
        self.up, self.n_tokens = up, len(odds) + 1
        self.depth, node = np.zeros(self.n_tokens, np.int32), np.arange(self.n_tokens)
        while (below := up[node] >= 0).any():
            self.depth += below
            node = np.where(below, self.n_tokens + (up[node] >> 1), node)
        random = np.random.default_rng(1)
        self.table = random.normal(0, 0.1, (len(up) + len(OFFSETS) * WIDTH + 1, WIDTH)).astype(np.float32)
        self.table[self.n_tokens:len(up)] = 0
        self.table[self.n_tokens:len(up), HIDDEN] = odds

    def _hidden(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seen = self.table[around].reshape(len(around), -1)
        hidden = np.ones((len(around), WIDTH), np.float32)
        weights = self.table[len(self.up):, :HIDDEN]
        hidden[:, :HIDDEN] = np.tanh(seen @ weights[:-1] + weights[-1])
        return seen, hidden

    def _deepest_first(self, around: np.ndarray, middle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(-self.depth[middle])
        return order, around[order], middle[order]

    def _choices(self, middle: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Level by level: how many tokens have a choice there, at which nodes, and whether it is the second branch.

        Tokens come deepest first, so those that are left are always the first ones.
        """
        left = len(middle) - np.searchsorted(self.depth[middle][::-1], np.arange(self.depth.max(initial=0)), side="right")
        node = middle
        for n in left[left > 0].tolist():
            way = self.up[node[:n]]
            node = self.n_tokens + (way >> 1)
            yield n, node, way & 1

    def log_probabilities(self, around: np.ndarray, middle: np.ndarray) -> np.ndarray:
        found = np.zeros(len(middle), np.float32)
        for i in range(0, len(middle), CHUNK):
            order, near, tokens = self._deepest_first(around[i:i + CHUNK], middle[i:i + CHUNK])
            hidden, sums = self._hidden(near)[1], np.zeros(len(order), np.float32)
            for n, node, second in self._choices(tokens):
                score = np.einsum("ij,ij->i", hidden[:n], self.table.take(node, axis=0))
                sums[:n] -= np.logaddexp(0, np.where(second, -score, score))
            found[i + order] = sums
        return found

    def start_learning(self) -> None:
        self.table = self.table.copy()
        self.slopes = np.zeros_like(self.table)
        self.squares = np.full(len(self.table), 1e-1, np.float32)
        self.seen = np.zeros(len(self.table), np.int64)

    def learn(self, around: np.ndarray, middle: np.ndarray) -> None:
        """One step of gradient descent with a rate of its own for each row of parameters (Adagrad)."""
        _, around, middle = self._deepest_first(around, middle)
        seen, hidden = self._hidden(around)
        back, rows, slopes = np.zeros_like(hidden), [around.ravel()], []
        for n, node, second in self._choices(middle):
            vectors = self.table.take(node, axis=0)
            score = np.einsum("ij,ij->i", hidden[:n], vectors)
            error = (1 / (1 + np.exp(-score)) - second).astype(np.float32)[:, None]
            back[:n] += error * vectors
            rows.append(node)
            slopes.append(error * hidden[:n])
        back = back[:, :HIDDEN] * (1 - hidden[:, :HIDDEN]**2)
        weights = self.slopes[len(self.up):, :HIDDEN]
        weights[:-1], weights[-1] = seen.T @ back, back.sum(axis=0)
        slopes.insert(0, (back @ self.table[len(self.up):-1, :HIDDEN].T).reshape(-1, WIDTH))
        every = np.concatenate(rows).astype(np.int64)
        np.add.at(self.slopes.reshape(-1), (every[:, None] * WIDTH + np.arange(WIDTH)).ravel(), np.concatenate(slopes).ravel())
        self._step(*np.unique(every, return_counts=True))
        self._step(np.arange(len(self.up), len(self.table)), len(middle))

    def _step(self, rows: np.ndarray, times: np.ndarray | int) -> None:
        slopes = self.slopes.take(rows, axis=0)
        self.slopes[rows] = 0
        self.seen[rows] += times
        self.squares[rows] += np.einsum("ij,ij->i", slopes, slopes) / WIDTH
        slopes *= (RATE / np.sqrt(self.squares[rows]))[:, None]
        self.table[rows] -= slopes


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The tokens around each token, and the token itself, of all texts in a row; texts do not see each other."""
    gap = bytes(SIDE * TOKEN.itemsize)
    line = np.frombuffer(gap + gap.join(texts) + gap, TOKEN).astype(np.int32)
    where = np.flatnonzero(line)
    return np.column_stack([line[where + o] for o in OFFSETS]), line[where]


CHANGES = "block long, rows binary, seen binary, changes binary"


def _changes(block: int, rows: np.ndarray, seen: np.ndarray, changes: np.ndarray) -> dict:
    return {"block": block, "rows": rows.astype("<i4").tobytes(), "seen": seen.astype("<i8").tobytes(),
            "changes": changes.astype("<f2").tobytes()}


def _average(copies: pa.Table) -> pa.Table:
    """Changes of one block of parameters, averaged over tasks by how often they have seen each row."""
    rows, seen, changes = (np.frombuffer(b"".join(copies[name].to_pylist()), kind)
                           for name, kind in (("rows", "<i4"), ("seen", "<i8"), ("changes", "<f2")))
    found, place = np.unique(rows, return_inverse=True)
    times, total = np.zeros(len(found), np.int64), np.zeros((len(found), WIDTH))
    np.add.at(times, place, seen)
    np.add.at(total, place, changes.reshape(-1, WIDTH) * seen[:, None].astype(float))
    return pa.Table.from_pylist([_changes(copies["block"][0].as_py(), found, times, total / times[:, None])], copies.schema)


def _train(tokens: DataFrame, network: WindowNetwork, number: int) -> None:
    """Improves the network by one pass over every token of all documents."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = network.table
        network.start_learning()
        random = np.random.default_rng(number)
        for batch in batches:
            around, middle = windows([t.as_py() for t in batch.column(0)])
            order = random.permutation(len(middle))
            for i in range(0, len(order), BATCH):
                network.learn(around[order[i:i + BATCH]], middle[order[i:i + BATCH]])
        for block in range(0, len(start), BLOCK):
            rows = block + np.flatnonzero(network.seen[block:block + BLOCK])
            if len(rows):
                yield pa.RecordBatch.from_pylist([_changes(block // BLOCK, rows, network.seen[rows],
                                                           network.table[rows] - start[rows])])

    copies = tokens.select("tokens").mapInArrow(train, CHANGES)
    for r in copies.groupBy("block").applyInArrow(_average, CHANGES).collect():
        network.table[np.frombuffer(r.rows, "<i4")] += np.frombuffer(r.changes, "<f2").reshape(-1, WIDTH)


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_tokens (words), log_likelihood (the sum) and mean_log_probability of a word.

    The model is trained on the documents themselves. Null and empty texts have
    no words, a sum of 0 and a null mean. Repeated rows score alike, other
    columns are ignored and an empty table gives an empty result.
    """
    vocabulary, counts = learn_vocabulary(docs)

    @F.arrow_udf(T.StructType([T.StructField("tokens", T.BinaryType()), T.StructField("n_tokens", T.LongType())]))
    def tokenise(texts: pa.Array) -> pa.Array:
        tokens, n = zip(*(vocabulary.tokens(t.as_py()) for t in texts)) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(tokens, pa.binary()), pa.array(n, pa.int64())], ["tokens", "n_tokens"])

    tokens = stored(docs.select("doc_id", tokenise("text").alias("found")).select("doc_id", "found.*"), "word-tokens")
    network = WindowNetwork(*huffman_tree(counts))
    for number in range(ROUNDS):
        _train(tokens, network, number)

    @F.arrow_udf(T.DoubleType())
    def likelihood(texts: pa.Array) -> pa.Array:
        found = [t.as_py() for t in texts]
        sums = np.concatenate([[0], np.cumsum(network.log_probabilities(*windows(found)), dtype=float)])
        ends = np.cumsum([0, *(len(t) // TOKEN.itemsize for t in found)])
        return pa.array(np.diff(sums[ends]))

    return (tokens.select("doc_id", "n_tokens", likelihood("tokens").alias("log_likelihood"))
            .withColumn("mean_log_probability", F.col("log_likelihood") / F.nullif(F.col("n_tokens"), F.lit(0))))
