"""A query set against all vectors, block by block: what both vector searches share."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditspark.llm.storage import stored

#: Vectors, and queries, that meet in one task: a few MB of each at common lengths.
BLOCK_ROWS = 8192

#: (vectors, their ids, queries, their ids, k) -> query index, vector index, score of each hit.
BlockSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector)`` in double precision, without rows whose id or vector is null or empty or whose vector holds
    a null or non-finite component.  An id that comes more than once counts once, with its greatest vector."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
            .where("id is not null and size(vector) > 0").where(finite)
            .groupBy("id").agg(F.max("vector").alias("vector")))


def _matrix(table: pa.Table, length: int) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def search_in_blocks(vectors: DataFrame, is_query: Column, k: int, search: BlockSearch, score_type: T.DataType) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best hits of each query over all blocks, ties to the smaller id.

    Rows and queries are dealt into blocks by a hash of their ids, so copies of
    one vector spread evenly; each pair of blocks is one bounded task, and only
    ``k`` hits of each query leave it.  Vectors are compared with queries of
    their own length.
    """
    rows = stored(vectors.withColumn("length", F.size("vector")), "vectors")
    queries = rows.where(is_query)
    row_blocks, query_blocks = (max(1, -(-df.count() // BLOCK_ROWS)) for df in (rows, queries))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["length", "row_block", "query_block"]
    left = rows.withColumn("row_block", block(row_blocks)).withColumn("query_block", every(query_blocks))
    right = queries.withColumn("query_block", block(query_blocks)).withColumn("row_block", every(row_blocks))
    kind = pa.int64() if score_type == T.LongType() else pa.float64()

    def search_block(these: pa.Table, asked: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64),) * 3
        ids = asked_ids = np.zeros(0, np.int64)
        if len(these) and len(asked):
            ids, asked_ids = these.column("id").to_numpy(), asked.column("id").to_numpy()
            length = these.column("length")[0].as_py()
            found = search(_matrix(these, length), ids, _matrix(asked, length), asked_ids, k)
        return pa.table({"query_id": pa.array(asked_ids[found[0]], pa.int64()),
                         "vec_id": pa.array(ids[found[1]], pa.int64()), "score": pa.array(found[2], kind)})

    hits = left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(search_block, T.StructType([
        T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()), T.StructField("score", score_type)]))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
