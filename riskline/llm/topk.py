"""Exact top-k search by inner product over integer vectors.

Each dimension is a term whose posting list holds a value for every vector.  As
in MaxScore, a query's terms are ordered by how far they can move a score.  The
essential ones are summed over the whole posting lists; the others are only
probed for vectors that can still reach the query's k-th best score.  Queries
and vectors are cut into blocks, every block of queries meets every shard of
vectors in one task, and the shards' results are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FACTOR = 1024
QUERY_BLOCK = 4_096
SHARD = 8_192
STEP = 8


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def as_integers(vector: Column, factor: int = FACTOR) -> Column:
    """Components as whole numbers: ``floor(factor * x)``, with ``x`` as double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row for each vector; shorter vectors are filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, vector in enumerate(vectors):
        out[i, : len(vector)] = vector
    return out


def _one_each(vectors: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row for each id, that with the smallest vector."""
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        _, first = np.unique(ids[order], return_index=True)
        vectors, ids = vectors[order[first]], ids[order[first]]
    return vectors, ids


def search_shard(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The ``k`` best vectors of one shard for each query: query id, vector id, score."""
    order = np.argsort(ids, kind="stable")
    ids, postings = ids[order], np.ascontiguousarray(vectors[order].T)
    low, high = postings.min(1), postings.max(1)
    found = []
    for query, query_id in zip(queries, query_ids):
        most, least = np.maximum(query * low, query * high), np.minimum(query * low, query * high)
        terms = np.argsort(least - most, kind="stable")
        open_after = np.append(np.cumsum(most[terms][::-1])[::-1], 0)
        at = np.flatnonzero(ids != query_id)
        scores = np.zeros(len(at), np.int64)
        floor_ = None
        for first in range(0, len(terms), STEP):
            some = terms[first : first + STEP]
            scores += query[some] @ (postings[some] if len(at) == postings.shape[1] else postings[np.ix_(some, at)])
            if len(at) <= k or first + STEP >= len(terms):
                continue
            if floor_ is None or len(at) > 4 * k:  # exact scores of the leaders bound the k-th best from below
                leaders = np.argpartition(-scores, k - 1)[:k]
                bound = int((query @ postings[:, at[leaders]]).min())
                floor_ = bound if floor_ is None else max(floor_, bound)
            competing = scores + open_after[first + STEP] >= floor_
            at, scores = at[competing], scores[competing]
        best = np.lexsort((ids[at], -scores))[:k]
        found += [(int(query_id), int(ids[at[i]]), int(scores[i])) for i in best]
    return found


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, ties to the smaller id.

    Both inputs have ``vec_id`` and ``vector``, an array of whole numbers.  A
    query's own id is no candidate.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; a query without candidates has no rows.  Rows that
    repeat an id count once; if their vectors differ, the smallest one counts,
    compared component by component.  Scores must fit 64 bits, as they do while
    components stay below a hundred million.
    """
    shape = vectors.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    width = max(shape["width"] or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    shards, blocks = math.ceil(max(shape["rows"], 1) / SHARD), math.ceil(max(queries.count(), 1) / QUERY_BLOCK)
    spread = lambda column, parts: F.pmod(F.xxhash64(column), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = queries.select("vec_id", "vector", spread("vec_id", blocks).cast("int").alias("block"), every(shards).alias("shard"))
    right = vectors.select("vec_id", "vector", spread("vec_id", shards).cast("int").alias("shard"), every(blocks).alias("block"))

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(asked) and len(there):
            wanted, given = (_one_each(_matrix(side["vector"], width), side["vec_id"].to_numpy()) for side in (asked, there))
            rows = search_shard(*wanted, *given, k)
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"], dtype="int64")

    each = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(embeddings: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """:func:`top_k` of all embeddings for those whose ``vec_id`` is divisible by ``every``."""
    vectors = embeddings.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", as_integers(F.col("embedding")).alias("vector"))
    return top_k(vectors.where(F.col("vec_id") % every == 0), vectors, k)
