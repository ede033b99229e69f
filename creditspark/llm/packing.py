"""Packing token pieces into sequences of fixed length by a configuration linear program.

A configuration is a set of piece lengths that fit one sequence.  The program
chooses how often to use each, so that all pieces are placed in as few sequences
as possible.  It sees only how many pieces have each length, so its size does
not grow with the corpus.
"""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditspark.llm.storage import stored
from creditspark.llm.text_batches import ragged_positions, release_memory, text_blocks
from creditspark.llm.tokens import ENCODE_BYTES, word_encoder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

#: Price updates, how strongly a length's cover moves its price, and the share of the pieces left that one update places.
PASSES, RATE, STEP = 60, 0.5, 0.5


def best_fill(price: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: the highest total price for each room from 0 to ``room``, and the length taken first."""
    value, first = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    lengths = np.flatnonzero(price > 0)
    for space in range(1, room + 1):
        able = lengths[:np.searchsorted(lengths, space, side="right")]
        if len(able):
            totals = value[space - able] + price[able]
            best = totals.argmax()
            value[space], first[space] = totals[best], able[best]
    return value, first


def solve_configurations(counts: np.ndarray, room: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, times)`` of sequences that hold exactly ``counts[length]`` pieces of each length.

    Prices of lengths solve the program's dual by multiplicative weights: they
    start in proportion to length, and a length that is served less than others
    gets dearer.  Each update fills sequences of the highest price, found by the
    knapsack table for every length at once, in whole numbers.  What rounding
    leaves over is packed best-fit, longest first.  Early updates leave more over,
    among it the short pieces that fill gaps, so the rest is packed after the
    first, second, fourth, ... update as well, and the fewest sequences count.
    """
    left = counts.astype(np.int64).copy()
    price = np.arange(room + 1) / room
    used: Counter = Counter()
    fewest, found, least = math.inf, [], -(-int(counts @ np.arange(room + 1)) // room)
    for update in range(PASSES):
        before = left.copy()
        present = np.flatnonzero(left)
        if not len(present):
            break
        value, first = best_fill(np.where(left > 0, price, 0), room)
        total = price[present] + value[room - present]
        first, stock = first.tolist(), left.tolist()  # plain numbers: the walks below take them one at a time
        for length in present[total >= total.max() * (1 - 1e-3)][::-1].tolist():
            need, space = Counter([length]), room - length
            while first[space] and need[first[space]] < stock[first[space]]:
                need[first[space]] += 1
                space -= first[space]
            fits = 0 if first[space] else min(stock[x] // n for x, n in need.items())  # 0: too few pieces left
            if fits:
                times = math.ceil(fits * STEP)
                used[tuple(sorted(need.elements(), reverse=True))] += times
                for x, n in need.items():
                    stock[x] -= times * n
        left = np.array(stock, np.int64)
        served = 1 - left[present] / before[present]
        price[present] *= np.exp(RATE * (served.mean() - served))
        if (update + 1) & update == 0 or update == PASSES - 1 or not left.any():
            whole = [*used.items(), *best_fit(left, room)]
            needed = sum(times for _, times in whole)
            if needed < fewest:
                fewest, found = needed, whole
            if needed == least:
                break
    return found


def best_fit(counts: np.ndarray, room: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over counts: sequences with equal contents are filled together."""
    free: dict[int, Counter] = {}
    done: Counter = Counter()

    def put(pieces: tuple[int, ...], times: int) -> None:
        space = room - sum(pieces)
        held = free.setdefault(space, Counter()) if space else done
        held[pieces] += times

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            space = min((s for s, held in free.items() if s >= length and held), default=None)
            if space is None:
                each = min(room // length, left)
                put((length,) * each, left // each)
                left -= left // each * each
                continue
            pieces, times = next(iter(free[space].items()))
            taken = min(times, left)
            free[space][pieces] -= taken
            free[space] += Counter()
            put((*pieces, length), taken)
            left -= taken
    return [*done.items(), *(item for held in free.values() for item in held.items() if item[1])]


def slots_of(configurations: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go: from the ``lowest``-th of them on, one to each sequence from ``sequence`` on,
    at ``offset``.  Sorted by length and ``lowest``."""
    taken: Counter = Counter()
    rows, sequence = [], 0
    for pieces, times in configurations:
        offset = 0
        for length in pieces:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("length", "lowest", "sequence", "offset"), table.T))


def pack_pieces(pieces: DataFrame, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces.

    ``pieces`` has ``length`` (1 to ``room``), ``part`` and ``nth``: the piece is
    the ``nth`` of its length in its part.  Numbering the pieces of a length
    takes counts by part only, so a length that many pieces share is no burden
    to any task.
    """
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    numbered = pieces.join(by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")),
                           ["length", "part"]).withColumn("nth", F.col("nth") + F.col("before")).drop("before", "part")
    counts = np.zeros(room + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row for each length
        counts[row["length"]] = row["count"]
    slots = slots_of(solve_configurations(counts, room))
    key = slots["length"] << 44 | slots["lowest"]
    kept = [c for c in numbered.columns if c != "nth"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nth = batch.column("nth").to_numpy()
            at = np.searchsorted(key, batch.column("length").to_numpy() << 44 | nth, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(slots["sequence"][at] + nth - slots["lowest"][at]),
                                                   pa.array(slots["offset"][at])], [*kept, "sequence_id", "offset"])

    return numbered.mapInArrow(place, T.StructType([*(numbered.schema[c] for c in kept), T.StructField("sequence_id", T.LongType()),
                                                    T.StructField("offset", T.LongType())]))


def token_pieces(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                 end_id: int = END_OF_DOCUMENT, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each whole text's ids with ``end_id`` behind them, as pieces of at most ``room`` ids.

    Only a longer text is cut, into full pieces behind a shorter first one.
    ``part`` and ``nth`` number the pieces of each length for ``pack_pieces``;
    as they depend on the task, the result must be stored before it is read twice.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(room + 1, np.int64)
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1), ENCODE_BYTES):
                ids, bounds = encoder.encode(data, offsets)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                total = np.diff(bounds)
                many = -(-total // room)
                document = np.repeat(np.arange(len(total)), many)
                piece = ragged_positions(np.zeros(len(total), np.int64), many)
                head = total - (many - 1) * room
                start = np.where(piece == 0, 0, head[document] + (piece - 1) * room)
                length = np.where(piece == 0, head[document], room)
                order = np.argsort(length, kind="stable")
                groups = np.bincount(length, minlength=room + 1)
                nth = np.empty(len(length), np.int64)
                nth[order] = np.arange(len(length)) - (np.cumsum(groups) - groups)[length[order]]
                nth += seen[length]
                seen += groups
                raw, at = memoryview(ids).cast("B"), (bounds[document] + start) * 4
                sums = [zlib.crc32(raw[a:b]) for a, b in zip(at.tolist(), (at + length * 4).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first).take(pa.array(document)), pa.array(piece.astype(np.int32)),
                     *map(pa.array, (start, length)), pa.array(sums, pa.int64()), pa.array(np.full(len(length), part)), pa.array(nth)],
                    ["id", "piece", "start", "length", "ids_crc32", "part", "nth"])
        encoder.forget()  # the worker lives on, and later jobs need its memory
        release_memory()

    long = lambda name: T.StructField(name, T.LongType())
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(pieces, T.StructType([
        T.StructField("id", documents.schema[id_column].dataType), T.StructField("piece", T.IntegerType()), long("start"),
        long("length"), long("ids_crc32"), long("part"), long("nth")])).withColumnRenamed("id", id_column)


def pack_documents(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                   room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all whole texts into as few sequences of ``room`` tokens as possible.

    One row per piece: ``id_column``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset``.  Null and empty texts are one
    end id each; repeated rows are packed as often as they come; other columns
    are not read; an empty table gives no rows.
    """
    placed = pack_pieces(stored(token_pieces(documents, tokenizer, id_column, text_column, room=room), "pieces"), room)
    return placed.select(id_column, "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
