"""Exact top-k search over quantised vectors by block-at-a-time pruning.

Vectors are dealt to shelves, and queries to batches, of bounded size; every
batch meets every shelf in one task. There the vectors lie in blocks by id
range. From the smallest and largest value of each component in a block follows
the highest score that any of its vectors can reach. Each query visits the
blocks from the most promising one on and stops as soon as no further block can
reach its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legwise.llm.texts import stored

SCALE = 64
SHELF_VECTORS = 32_768
BATCH_QUERIES = 2_048
BLOCK_VECTORS = 512
NOTHING = -2**52  # below every score

HIT = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()),
                    T.StructField("score", T.LongType())])


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and quantised vectors ordered by id; short vectors are filled up with zeros."""
    table = table.sort_by("vec_id")
    vectors = table["vector"].combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False))
    out = np.zeros((len(lengths), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return table["vec_id"].to_numpy(), out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of every row, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=-1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _block_best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """As _best for one block, whose ``ids`` ascend: a score and a position make one number to select by."""
    if scores.shape[1] > k:
        order = np.argpartition(np.arange(scores.shape[1]) - scores * scores.shape[1], k - 1, axis=1)[:, :k]
        scores, ids = np.take_along_axis(scores, order, 1), ids[order]
    else:
        ids = np.broadcast_to(ids, scores.shape)
    return scores, ids


def search_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                  block: int = BLOCK_VECTORS) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the k best vectors for each query; NOTHING fills up short lists.

    Inner products of whole numbers are exact in floating point while they stay
    below 2**52; vectors that could go beyond are refused.
    """
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, vectors))
    highest = np.abs(queries).sum(axis=1).max(initial=0) * np.abs(vectors).max(initial=0)
    if highest >= -NOTHING:
        raise ValueError("vector components are too large for exact scores")
    starts = range(0, len(ids), block)
    low, high = (np.array([f(vectors[s:s + block], axis=0) for s in starts]) for f in (np.min, np.max))
    reach = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-reach, axis=1, kind="stable")
    top = np.full((len(queries), k), NOTHING)
    top_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    searching = np.arange(len(queries))
    for step in range(len(starts)):
        block_of = order[searching, step]
        open_ = reach[searching, block_of] >= top[searching, -1]
        searching, block_of = searching[open_], block_of[open_]
        if not len(searching):
            break
        for b in np.unique(block_of):
            who = searching[block_of == b]
            span = slice(b * block, (b + 1) * block)
            scores = (queries[who] @ vectors[span].T).astype(np.int64)
            own = query_ids[who][:, None] == ids[span]
            scores[own] = NOTHING
            found, found_ids = _block_best(scores, ids[span], k)
            top[who], top_ids[who] = _best(np.hstack([top[who], found]), np.hstack([top_ids[who], found_ids]), k)
    return top, top_ids


def top_k(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The k best other vectors of each query: query_id, rank (from 1), vec_id and score.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on vec_id.
    Components become floor(64 * x); the score is the inner product, ties go to
    the smaller vec_id. Vectors that are null or hold a null or a non-finite
    component, and rows without vec_id, take no part; of rows repeating a
    vec_id none is a result of that id's own query. With fewer vectors than k,
    all are returned; an empty table gives an empty result.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    used = stored(vectors.filter(F.col("vec_id").isNotNull() & fine)
                  .select("vec_id", F.col("embedding").cast("array<double>").alias("vector"),
                          is_query.alias("is_query")), "vectors")
    n, n_queries = used.agg(F.count("*"), F.count_if("is_query")).first()
    shelves, batches = max(1, -(-n // SHELF_VECTORS)), max(1, -(-n_queries // BATCH_QUERIES))

    def dealt(n_groups: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n_groups)).cast("int")

    def all_of(n_groups: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))

    on_shelves = used.select("vec_id", "vector", dealt(shelves).alias("shelf"), all_of(batches).alias("batch"))
    in_batches = (used.filter("is_query").select("vec_id", "vector", dealt(batches).alias("batch"),
                                                 all_of(shelves).alias("shelf")))

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        if not asked.num_rows or not there.num_rows:
            return pa.table({f.name: pa.array([], pa.int64()) for f in HIT})
        query_ids, queries = _matrix(asked)
        scores, ids = search_blocks(query_ids, queries, *_matrix(there), k)
        found = scores != NOTHING
        return pa.table({"query_id": np.repeat(query_ids, found.sum(axis=1)), "vec_id": ids[found],
                         "score": scores[found]})

    hits = (in_batches.groupBy("shelf", "batch").cogroup(on_shelves.groupBy("shelf", "batch"))
            .applyInArrow(search, HIT))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
