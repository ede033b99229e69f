"""Exact top-k inner-product search with an M-tree of paged metric nodes."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditspark.llm.vector_search import search_in_blocks, usable_vectors

#: Entries in a leaf page and in an inner page.
PAGE_ROWS, PAGE_CHILDREN = 256, 32


@dataclass
class Page:
    """Entries of one node.  ``radius`` covers everything below an entry and ``to_parent`` is its distance to the
    object that the page hangs from; ``norm`` is the longest vector below it.  A leaf's entries are rows."""

    points: np.ndarray
    radius: np.ndarray
    norm: np.ndarray
    to_parent: np.ndarray
    children: list[Page] | None
    rows: np.ndarray


def _distance(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=1))


def build_tree(vectors: np.ndarray, rows: np.ndarray | None = None, parent: np.ndarray | None = None) -> Page:
    """Bulk-load a tree: rows go to the nearest of some of their number until they fit a page.

    There are only as many pages below a node as its rows fill.
    """
    rows = np.arange(len(vectors)) if rows is None else rows
    points = vectors[rows]
    parent = points[0] if parent is None else parent
    if len(rows) <= PAGE_ROWS:
        return Page(points, np.zeros(len(rows)), np.sqrt((points ** 2).sum(axis=1)), _distance(points, parent), None, rows)
    pages = min(PAGE_CHILDREN, -(-len(rows) // PAGE_ROWS))
    pivots = np.unique(points[np.linspace(0, len(rows) - 1, pages).astype(int)], axis=0)
    own = ((pivots ** 2).sum(axis=1) - 2 * points @ pivots.T).argmin(axis=1)
    if np.bincount(own).max() == len(rows):  # copies of one vector: pages of equal size
        own = np.arange(len(rows)) * pages // len(rows)
        pivots = np.stack([points[own == g][0] for g in range(pages)])
    groups = np.unique(own)
    centres = pivots[groups]
    children = [build_tree(vectors, rows[own == g], pivots[g]) for g in groups]
    radius = np.array([_distance(points[own == g], pivots[g]).max() for g in groups])
    norm = np.array([child.norm.max() for child in children])
    return Page(centres, radius, norm, _distance(centres, parent), children, groups)


class TopScores:
    """The ``k`` highest scores of every query so far, ties to the smaller row number."""

    def __init__(self, queries: int, k: int, kind: np.dtype):
        self.k, self.none = k, -np.inf if kind == float else np.iinfo(kind).min
        self.least = np.full(queries, self.none, kind)
        self.query, self.row, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of ``rows`` (ascending) against ``queries``; those of ``none`` do not count."""
        limit = self.least[queries]
        first = np.flatnonzero(limit == self.none)
        if len(rows) > self.k and len(first):  # no need to sort what the page's own best push out
            limit[first] = np.partition(scores[first], -self.k, axis=1)[:, -self.k]
        query, row = np.nonzero((scores >= limit[:, None]) & (scores > self.none))
        found = (queries[query], rows[row], scores[query, row].astype(np.int64))
        query, row, score = (np.concatenate(pair) for pair in zip((self.query, self.row, self.score), found))
        order = np.lexsort((row, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.row, self.score = query[place < self.k], row[order][place < self.k], score[order][place < self.k]
        last = place == self.k - 1
        self.least[query[last]] = score[order][last]


def search_tree(root: Page, vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> TopScores:
    """The ``k`` highest inner products of every query, best-first.  ``own`` is the row that a query must not find, or -1.

    An inner product is ``(|q|^2 + |x|^2 - distance^2) / 2``, so a page's
    nearest possible distance and its longest vector bound its scores.  Pages
    are opened in the order of the best score they can give any query, each once,
    for all queries that it can still serve.  Stored distances to the parent
    rule entries out before their own distances are computed.
    """
    points = queries.astype(float)
    squared = (points ** 2).sum(axis=1)
    slack = 1e-9 * (squared.max(initial=0) + float(root.norm.max()) ** 2) + 1e-9
    highest = lambda squared, nearest, norm: (squared + norm ** 2 - np.maximum(nearest, 0) ** 2) / 2 + slack
    best = TopScores(len(queries), k, queries.dtype)
    heap, order = [(-np.inf, 0, root, np.arange(len(queries)), None, np.full(len(queries), np.inf))], 0
    while heap:
        _, _, page, asked, to_page, bound = heapq.heappop(heap)
        near = bound >= best.least[asked]
        asked = asked[near]
        if not len(asked):
            continue
        at = np.arange(len(page.points))
        if to_page is not None:
            to_page = to_page[near]
            nearest = np.maximum(page.to_parent - to_page.max(), to_page.min() - page.to_parent) - page.radius
            at = at[highest(squared[asked].max(), nearest, page.norm) >= best.least[asked].min()]
        if page.children is None:
            rows = page.rows[at]
            scores = queries[asked] @ vectors[rows].T
            scores[own[asked][:, None] == rows] = best.none
            best.add(asked, rows, scores)
            continue
        centres = page.points[at]
        distance = np.sqrt(np.maximum(0, squared[asked][:, None] + (centres ** 2).sum(axis=1) - 2 * points[asked] @ centres.T))
        bounds = highest(squared[asked][:, None], distance - page.radius[at], page.norm[at])
        for column, child in enumerate(at):
            useful = bounds[:, column] >= best.least[asked]
            if useful.any():
                order += 1
                heapq.heappush(heap, (-bounds[useful, column].max(), order, page.children[child], asked[useful],
                                      distance[useful, column], bounds[useful, column]))
    return best


def _search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    by_id = np.argsort(ids)
    vectors, ids = vectors[by_id], ids[by_id]
    tree = build_tree(vectors)
    longest = np.sqrt((vectors ** 2).sum(axis=1).max() * (queries ** 2).sum(axis=1).max())
    if longest >= 2 ** 53:  # doubles would not hold every sum exactly
        vectors, queries = vectors.astype(np.int64), queries.astype(np.int64)
    place = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
    best = search_tree(tree, vectors, queries, np.where(ids[place] == query_ids, place, -1), k)
    return best.query, by_id[best.row], best.score


def top_inner_products(table: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows, on components ``floor(scale * x)``.

    ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; ties go to the
    smaller id, and a query with fewer than ``k`` others gets all of them.
    ``is_query`` is a condition on the column ``id``.  Vectors that are null,
    empty or hold a null or non-finite component take no part; a repeated id
    counts once; other columns are not read; an empty table gives no rows.
    """
    whole = usable_vectors(table, id_column, vector_column).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    return search_in_blocks(whole, is_query, k, _search_block, T.LongType())


def embedding_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding."""
    return top_inner_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("id") % 50 == 0)
