"""Approximate nearest neighbours by cosine with a forest of sorted hash strings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditspark.llm.vector_search import search_in_blocks, usable_vectors

#: Sorted arrays per block, bits in a hash string, and hits (as a multiple of the block's rows, over all trees)
#: at which a query stops ascending.  On vectors without any structure these find over nine in ten neighbours.
TREES, BITS, HITS_PER_ROW = 48, 24, 1.0


def _hash_strings(vectors: np.ndarray) -> np.ndarray:
    """A ``TREES x rows`` table of bit strings: on which side of seeded random planes each vector lies."""
    planes = np.random.default_rng(11).normal(size=(vectors.shape[1], TREES * BITS))
    side = (vectors @ planes > 0).reshape(len(vectors), TREES, BITS)
    return (side @ (1 << np.arange(BITS - 1, -1, -1))).T


def _search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Descend each tree to the longest prefix shared with the query, then ascend all trees together."""
    strings = _hash_strings(vectors)
    order = np.argsort(strings, axis=1, kind="stable")
    ordered, asked = np.take_along_axis(strings, order, axis=1), _hash_strings(queries)
    low = np.zeros((BITS + 1, TREES, len(queries)), np.int32)
    high = np.full((BITS + 1, TREES, len(queries)), len(vectors), np.int32)
    for length in range(1, BITS + 1):
        for tree in range(TREES):
            prefix, mine = ordered[tree] >> (BITS - length), asked[tree] >> (BITS - length)
            low[length, tree] = np.searchsorted(prefix, mine, side="left")
            high[length, tree] = np.searchsorted(prefix, mine, side="right")
    enough = (high - low).sum(axis=1, dtype=np.int64) >= max(k + 1, HITS_PER_ROW * len(vectors))
    depth = BITS - enough[::-1].argmax(axis=0)  # the longest common length with enough hits; all rows share length 0
    lengths = np.sqrt((vectors ** 2).sum(axis=1))
    found = [], [], []
    for q, query in enumerate(queries):
        others = ids != query_ids[q]
        for length in range(depth[q], -1, -1):  # higher still if the hits were few rows, found by many trees
            near = np.zeros(len(vectors), bool)
            for tree, a, b in zip(order, low[length, :, q], high[length, :, q]):
                near[tree[a:b]] = True
            rows = np.flatnonzero(near & others)
            if len(rows) >= k:
                break
        if not len(rows):
            continue
        scale = lengths[rows] * np.sqrt((query ** 2).sum())
        rough = vectors[rows] @ query / scale
        if len(rows) > k:  # sums of equal vectors must be equal, which a matrix product does not promise
            closest = rough >= np.partition(rough, -k)[-k] - 1e-9
            rows, scale = rows[closest], scale[closest]
        score = (vectors[rows] * query).sum(axis=1) / scale
        top = np.lexsort((ids[rows], -score))[:k]
        for part, x in zip(found, (np.full(len(top), q), rows[top], score[top])):
            part.append(x)
    if not found[0]:
        return (np.zeros(0, np.int64),) * 3
    return tuple(map(np.concatenate, found))


def nearest_by_cosine(table: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                      vector_column: str = "embedding") -> DataFrame:
    """About the ``k`` nearest other rows of each query by cosine, found in a hash-prefix forest over all rows.

    ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (the exact cosine);
    ties go to the smaller id, and copies of a vector are found together.
    ``is_query`` is a condition on the column ``id``.  Vectors that are null,
    empty, all zero or hold a null or non-finite component take no part; a
    repeated id counts once; other columns are not read; an empty table gives no
    rows.
    """
    whole = usable_vectors(table, id_column, vector_column).where(F.exists("vector", lambda x: x != 0))
    return search_in_blocks(whole, is_query, k, _search_block, T.DoubleType())


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest_by_cosine(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("id") % 50 == 0)
