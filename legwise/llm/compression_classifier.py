"""Text quality from compression: which of two dictionaries fits a text better.

One zstandard dictionary is built from texts labelled good, one from texts
labelled bad. A text that shrinks more with the good dictionary resembles good
text. The difference of the two compressed sizes, divided by the size without a
dictionary, is turned into a probability by logistic calibration.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legwise.llm.texts import stored

# Bounds of what the classifier is fitted on. Texts are used whole.
DICTIONARY_TEXTS = 600      # labelled texts behind each dictionary
CALIBRATION_TEXTS = 10_000  # labelled texts of each label behind the calibration
DICTIONARY_BYTES = 112_640
LEVEL = 3

# A dictionary helps at the beginning of what is compressed, so a long text is
# compressed in pieces, which keeps its whole length telling.
PIECE_BYTES = 2048

SIZES = ["good", "bad", "plain"]


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where there are too few to train on."""
    pieces = [t[i:i + PIECE_BYTES] for t in texts for i in range(0, len(t), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:]


class SizeMeter:
    """Compressed sizes of texts with the good, the bad and no dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self.dictionaries = good, bad
        self._compressors = None

    def __getstate__(self):
        return {"dictionaries": self.dictionaries, "_compressors": None}

    def sizes(self, text: str | None) -> tuple[int, int, int]:
        if self._compressors is None:
            self._compressors = []
            for content in (*self.dictionaries, b""):
                data = zstandard.ZstdCompressionDict(content) if content else None
                if data:
                    data.precompute_compress(level=LEVEL)
                self._compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False,
                                                                  write_dict_id=False))
        raw = (text or "").encode("utf-8", "surrogatepass")
        pieces = [raw[i:i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
        return tuple(sum(len(c.compress(p)) for p in pieces) for c in self._compressors)


def _sizes(meter: SizeMeter, text: Column) -> Column:
    @F.arrow_udf(T.StructType([T.StructField(s, T.LongType()) for s in SIZES]))
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array((dict(zip(SIZES, meter.sizes(t.as_py()))) for t in texts),
                        pa.struct([(s, pa.int64()) for s in SIZES]))

    return measure(text)


def _difference(sizes: Column) -> Column:
    """Between -1 and 1, above 0 where the good dictionary fits better; 0 for an empty text."""
    return F.coalesce((sizes["bad"] - sizes["good"]) / F.nullif(sizes["plain"], F.lit(0)), F.lit(0.0))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Slope and intercept of a weighted logistic regression, by Newton's method."""
    features, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        gradient = features.T @ (weight * (y - p)) - ridge * beta
        hessian = (features * (weight * p * (1 - p))[:, None]).T @ features + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta += step
        if np.abs(step).max() < 1e-9:
            break
    return beta


@dataclass
class QualityModel:
    meter: SizeMeter
    slope: float
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability of label 1 for a text column."""
        return 1 / (1 + F.exp(-(self.slope * _difference(_sizes(self.meter, text)) + self.intercept)))


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the documents of ``docs`` that ``labels`` marks with quality 1 or 0.

    The texts behind the dictionaries and the calibration are disjoint where
    there are enough; both are chosen by a hash of doc_id, at most
    DICTIONARY_TEXTS and CALIBRATION_TEXTS of each label. With only one label,
    or none, every score is the share of label 1 (0.5 without labels).
    """
    marked = stored(labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
                    .join(docs.filter(F.length("text") > 0).select("doc_id").distinct(), "doc_id")
                    .withColumn("place", F.xxhash64("doc_id")), "quality-labels")

    def texts(quality: int, order: Column, n: int) -> DataFrame:
        """Texts of at most n documents; only their ids are sorted, and sent to where the texts are."""
        chosen = marked.filter(F.col("quality") == quality).orderBy(order, "doc_id").limit(n)
        return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def sample(quality: int) -> list[bytes]:
        rows = texts(quality, F.asc("place"), DICTIONARY_TEXTS).select("place", "text").collect()
        return [r.text.encode("utf-8", "surrogatepass") for r in sorted(rows) if r.text]

    meter = SizeMeter(_dictionary(sample(1)), _dictionary(sample(0)))
    counts = {r.quality: r.n for r in marked.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad:
        share = (good + 1) / (good + bad + 2)
        return QualityModel(meter, 0.0, math.log(share / (1 - share)))
    measured = []
    for quality in (1, 0):
        measured += (texts(quality, F.desc("place"), CALIBRATION_TEXTS)
                     .select("quality", _difference(_sizes(meter, F.col("text"))).alias("x")).collect())
    x, y = np.array([r.x for r in measured]), np.array([r.quality for r in measured], dtype=float)
    weight = np.where(y == 1, good / (y == 1).sum(), bad / (y == 0).sum())
    slope, intercept = fit_logistic(x, y, weight * len(y) / weight.sum())
    return QualityModel(meter, float(slope), float(intercept))


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, from which nothing is learnt."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out and score, the probability of label 1.

    Labels of held-out documents are not used; a document without a doc_id
    counts as held out. Null and empty texts get the score of a text that fits
    both dictionaries alike. Repeated rows score alike, other columns are
    ignored and an empty table gives an empty result.
    """
    held_out = F.coalesce(is_held_out(F.col("doc_id")), F.lit(True))
    model = fit(docs, labels.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
