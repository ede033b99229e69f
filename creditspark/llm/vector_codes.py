"""Short codes for vectors: each part of a vector is named by the nearest entry of a codebook (product quantisation).

The codebooks are fitted by Lloyd's rounds over two trees, one over a block's
vector parts and one over the codebook's entries.  Distance bounds between two
nodes rule out entries for many parts at once; where one entry is left, the
node's stored sum and count stand for all its parts.  All arithmetic is on
integers, so the result does not depend on how the vectors are spread.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditspark.llm.storage import stored
from creditspark.llm.text_batches import ragged_positions

#: Vectors in a block, and parts in a leaf of its trees.
BLOCK_ROWS, LEAF_ROWS = 8192, 32
#: Larger components would overflow the squared distances of 64-bit integers.
LARGEST = 1 << 26


@dataclass
class BoxTree:
    """A balanced tree over integer points.  Level ``l`` has ``2 ** l`` nodes, each a run of ``points``; ``low``,
    ``high`` and ``sums`` hold every level's bounding boxes and sums, ``rows`` the points' places in the input."""

    rows: np.ndarray
    points: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]
    sums: list[np.ndarray]

    def bounds(self, level: int) -> np.ndarray:
        return np.arange((1 << level) + 1) * len(self.rows) >> level

    @property
    def depth(self) -> int:
        return len(self.low) - 1


def build_tree(points: np.ndarray, leaf_rows: int) -> BoxTree:
    """Halve the points again and again at the median of their widest component."""
    rows, depth = np.arange(len(points)), max(0, (len(points) // leaf_rows).bit_length() - 1)
    tree = BoxTree(rows, points.astype(np.int64), [], [], [])
    for level in range(depth + 1):
        starts = tree.bounds(level)[:-1]
        tree.low.append(np.minimum.reduceat(tree.points, starts))
        tree.high.append(np.maximum.reduceat(tree.points, starts))
        tree.sums.append(np.add.reduceat(tree.points, starts))
        if level < depth:
            node = np.repeat(np.arange(1 << level), np.diff(tree.bounds(level)))
            widest = (tree.high[-1] - tree.low[-1]).argmax(axis=1)
            order = np.lexsort((tree.points[np.arange(len(points)), widest[node]], node))
            tree.rows, tree.points = tree.rows[order], tree.points[order]
    return tree


@dataclass
class Assignment:
    """Nodes (level, node) that one entry takes as a whole, and single points with their entries."""

    whole: list[tuple[int, np.ndarray, np.ndarray]]
    points: np.ndarray
    entry: np.ndarray


def nearest_entries(tree: BoxTree, book: np.ndarray) -> Assignment:
    """The nearest entry of ``book`` for every point, ties to the lower index."""
    entries = build_tree(book, 1)
    node = group = np.zeros(1, np.int64)
    level = group_level = 0
    whole = []
    while True:
        low, high = tree.low[level][node], tree.high[level][node]
        entry_low, entry_high = entries.low[group_level][group], entries.high[group_level][group]
        nearest = (np.maximum(0, np.maximum(entry_low - high, low - entry_high)) ** 2).sum(axis=1)
        farthest = (np.maximum(high - entry_low, entry_high - low) ** 2).sum(axis=1)
        first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        pairs = np.diff(np.append(first, len(node)))
        near = nearest <= np.repeat(np.minimum.reduceat(farthest, first), pairs)
        node, group = node[near], group[near]
        if group_level == entries.depth:
            bounds = entries.bounds(group_level)
            alone = (np.bincount(node, minlength=1 << level)[node] == 1) & (np.diff(bounds)[group] == 1)
            whole.append((level, node[alone], entries.rows[bounds[group[alone]]]))
            node, group = node[~alone], group[~alone]
        if not len(node) or (level == tree.depth and group_level == entries.depth):
            break
        if group_level < entries.depth:
            node, group = np.repeat(node, 2), np.stack([2 * group, 2 * group + 1], axis=1).ravel()
            group_level += 1
        if level < tree.depth:
            node, group = np.concatenate([2 * node, 2 * node + 1]), np.concatenate([group, group])
            order = np.argsort(node, kind="stable")
            node, group, level = node[order], group[order], level + 1
    return Assignment(whole, *_compared(tree, entries, book, node, group))


def _compared(tree: BoxTree, entries: BoxTree, book: np.ndarray, leaf: np.ndarray,
              group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the leaves that kept several entries, each with the nearest of those."""
    bounds, own = entries.bounds(entries.depth), np.unique(leaf)
    sizes = np.diff(bounds)[group]
    possible = np.zeros((len(own), len(book)), bool)
    possible[np.repeat(np.searchsorted(own, leaf), sizes), entries.rows[ragged_positions(bounds[group], sizes)]] = True
    starts = tree.bounds(tree.depth)
    lengths = np.diff(starts)[own]
    at, of = ragged_positions(starts[own], lengths), np.repeat(np.arange(len(own)), lengths)
    points = tree.points[at]
    entry, least = np.zeros(len(at), np.int64), np.full(len(at), np.iinfo(np.int64).max)
    for i, centre in enumerate(book):
        asked = np.flatnonzero(possible[of, i])
        distance = ((points[asked] - centre) ** 2).sum(axis=1)
        nearer = distance < least[asked]
        entry[asked[nearer]], least[asked[nearer]] = i, distance[nearer]
    return at, entry


def entry_sums(tree: BoxTree, book: np.ndarray) -> np.ndarray:
    """For each entry: how many points it takes, then their sum."""
    found = nearest_entries(tree, book)
    totals = np.zeros((len(book), 1 + book.shape[1]), np.int64)
    for level, node, entry in found.whole:
        np.add.at(totals, entry, np.column_stack([np.diff(tree.bounds(level))[node], tree.sums[level][node]]))
    np.add.at(totals, found.entry, np.column_stack([np.ones(len(found.points), np.int64), tree.points[found.points]]))
    return totals


def point_entries(tree: BoxTree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of every point, in input order."""
    found = nearest_entries(tree, book)
    entry = np.zeros(len(tree.rows), np.int64)
    for level, node, own in found.whole:
        bounds = tree.bounds(level)
        lengths = bounds[node + 1] - bounds[node]
        entry[ragged_positions(bounds[node], lengths)] = np.repeat(own, lengths)
    entry[found.points] = found.entry
    back = np.argsort(tree.rows)
    return entry[back], ((tree.points - book[entry]) ** 2).sum(axis=1)[back]


def _blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """Rows of up to ``BLOCK_ROWS`` vectors: their other columns, and a tree for each part."""
    kept = T.StructType(vectors.schema[1:])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK_ROWS):
                block = batch.slice(first, BLOCK_ROWS)
                points = block.column(0).flatten().to_numpy().astype(np.int64).reshape(len(block), parts, -1)
                trees = pickle.dumps([build_tree(points[:, part], LEAF_ROWS) for part in range(parts)])
                rows = pa.StructArray.from_arrays(block.columns[1:], kept.names)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(block)], rows), pa.array([trees])],
                                                 ["rows", "trees"])

    return vectors.mapInArrow(build, T.StructType([T.StructField("rows", T.ArrayType(kept)),
                                                   T.StructField("trees", T.BinaryType())]))


def _next_codebooks(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """One of Lloyd's rounds: every used entry becomes the floor of its parts' mean."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trees in batch.column(0):
                totals = np.stack([entry_sums(*pair) for pair in zip(pickle.loads(trees.as_py()), books)]).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["cell", "total"])

    sums = blocks.select("trees").mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
    totals = np.zeros(books.size + books.shape[0] * books.shape[1], np.int64)
    for cell, total in sums.collect():  # one number for each component of the codebooks
        totals[cell] = total
    totals = totals.reshape(*books.shape[:2], -1)
    counts = totals[:, :, :1]
    return np.where(counts > 0, totals[:, :, 1:] // np.maximum(counts, 1), books)


def vector_codes(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", keep: tuple[str, ...] = (),
                 parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """``(codes, codebooks)``: ``id_column``, the columns ``keep``, ``code`` and ``error`` of each vector, and the entries
    as an array of part, entry and component.

    Components become integers ``floor(scale * x)``, and vectors fall into
    ``parts`` of equal length.  A codebook starts as the parts of the vectors
    with the smallest ids.  ``code`` has two hex digits for each part, ``error``
    is the squared distance between the vector and its entries.

    Rows without an id and vectors that are null, empty or hold a null or
    non-finite component take no part.  Neither do vectors whose length differs
    from that of the smallest id's, and such as exceed 2^26 after scaling.  A
    length that ``parts`` does not divide is refused.  Repeated rows count as
    often as they appear; with fewer vectors than ``entries`` the codebooks are
    smaller; an empty table gives no rows.
    """
    scaled = F.transform("vector", lambda x: F.floor(x * scale).cast("long"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < LARGEST))
    names = [f"column_{i}" for i in range(len(keep))]
    vectors = (table.select(F.col(vector_column).cast("array<double>").alias("vector"), F.col(id_column).alias("id"),
                            *(F.col(c).alias(n) for c, n in zip(keep, names)))
               .where("id is not null and size(vector) > 0").where(usable).withColumn("vector", scaled))
    first = [row["vector"] for row in vectors.select("id", "vector").orderBy("id", "vector").limit(entries).collect()]
    length = len(first[0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components do not fall into {parts} equal parts")
    first = [vector for vector in first if len(vector) == length]
    books = np.array(first, np.int64).reshape(len(first), parts, length // parts).swapaxes(0, 1)
    blocks = stored(_blocks(vectors.where(F.size("vector") == length), parts), "vector-trees")
    for _ in range(rounds if first else 0):
        books = _next_codebooks(blocks, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows = batch.column(0).slice(i, 1).flatten()
                found = [point_entries(*pair) for pair in zip(pickle.loads(batch.column(1)[i].as_py()), books)]
                digits = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                codes = [digits[at:at + 2 * parts] for at in range(0, len(digits), 2 * parts)]
                yield pa.RecordBatch.from_arrays(
                    [*rows.flatten(), pa.array(codes, pa.string()), pa.array(sum(error for _, error in found))],
                    ["id", *names, "code", "error"])

    codes = blocks.mapInArrow(encode, T.StructType([*blocks.schema["rows"].dataType.elementType, T.StructField("code", T.StringType()),
                                                    T.StructField("error", T.LongType())]))
    return codes.toDF(id_column, *keep, "code", "error"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code and error, the error of all embeddings of its label, and a digest of the codebooks."""
    codes, books = vector_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet"), keep=("label",))
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
