"""Corpora as files of token ids: frequency-ranked, byte-aligned, with separate control bytes.

Each segment of a file holds some documents' ids.  Ids are replaced by their
rank of frequency in the segment, so common ones take one byte; two control
bits per id, kept apart from the data, say how many bytes it takes.  A segment
carries its own rank table and can be read alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditspark.llm.text_batches import text_blocks
from creditspark.llm.tokens import word_encoder
from creditspark.session import scratch_path

END_OF_DOCUMENT = 2
#: Bytes of text whose ids make one segment.
SEGMENT_BYTES = 4 << 20
#: Words a worker remembers: more memory than packing takes, for less work.
WORDS_KEPT = 800_000

#: Control byte -> bytes taken by each of its four ids.
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.uint8)


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Rank table (unsigned 32-bit ids, most frequent first), control bytes and data bytes."""
    count = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    used = np.flatnonzero(count)
    table = used[np.argsort(-count[used], kind="stable")].astype("<u4")
    rank_of = np.zeros(len(count), "<u4")
    rank_of[table] = np.arange(len(table))
    ranks = rank_of[ids]
    more = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = np.pad(more, (0, -len(more) % 4)).reshape(-1, 4)
    control = control[:, 0] | control[:, 1] << 2 | control[:, 2] << 4 | control[:, 3] << 6
    start = np.cumsum(more, dtype=np.int64) - more + np.arange(len(more))
    data = np.empty(len(more) + int(more.sum(dtype=np.int64)), np.uint8)
    data[start] = ranks & 0xFF
    for k in range(1, int(more.max(initial=0)) + 1):
        longer = np.flatnonzero(more >= k)
        data[start[longer] + k] = ranks[longer] >> (8 * k) & 0xFF
    return table.tobytes(), control.astype(np.uint8).tobytes(), data.tobytes()


def decode_ids(table: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids behind ``encode_ids``."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    start = np.cumsum(lengths, dtype=np.int64) - lengths
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    ranks = padded[start].astype(np.uint32)
    for k in range(1, int(lengths.max(initial=1))):
        longer = np.flatnonzero(lengths > k)
        ranks[longer] |= padded[start[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(table, "<u4")[ranks]


def write_token_files(documents: DataFrame, path: str, tokenizer: str, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = END_OF_DOCUMENT) -> None:
    """Write every whole text's ids, each followed by ``end_id``, in ascending order of ``id_column``.

    ``path`` becomes a folder of Parquet files with one row for each segment;
    ``part`` and ``segment`` order the segments.  Null texts are empty and give
    their end id alone.  Null ids come first; repeated rows are written as often
    as they come; other columns are not read.
    """
    ordered = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment = word_encoder(tokenizer, WORDS_KEPT), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1), SEGMENT_BYTES):
                ids, bounds = encoder.encode(data, offsets)
                ids = np.insert(ids, bounds[1:], end_id)
                counts = np.diff(bounds) + 1
                table, control, coded = encode_ids(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part]), pa.array([segment]), pa.array([len(ids)]),
                     pa.ListArray.from_arrays(pa.array([0, end - first], pa.int32()), batch.column(0).slice(first, end - first)),
                     pa.ListArray.from_arrays(pa.array([0, end - first], pa.int32()), pa.array(counts)),
                     *(pa.array([x], pa.binary()) for x in (table, control, coded))],
                    ["part", "segment", "n_ids", "documents", "counts", "ranked", "control", "data"])
                segment += 1

    ordered.mapInArrow(segments, T.StructType([
        T.StructField("part", T.LongType()), T.StructField("segment", T.LongType()), T.StructField("n_ids", T.LongType()),
        T.StructField("documents", T.ArrayType(documents.schema[id_column].dataType)),
        T.StructField("counts", T.ArrayType(T.LongType())), T.StructField("ranked", T.BinaryType()),
        T.StructField("control", T.BinaryType()), T.StructField("data", T.BinaryType())])).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``part, segment, place, doc_id, ids`` for each document.

    ``ids`` holds little-endian unsigned 32-bit ids, and ``place`` says how many
    ids come before them in their segment.
    """
    files = spark.read.parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                counts = row.column("counts").flatten().to_numpy()
                ids = decode_ids(*(row.column(c)[0].as_py() for c in ("ranked", "control", "data")), int(counts.sum()))
                bounds = np.concatenate([[0], np.cumsum(counts)])
                each = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [
                    None, pa.py_buffer(bounds * 4), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), row.column(c)[0].as_py())) for c in ("part", "segment")]
                    + [pa.array(bounds[:-1]), row.column("documents").flatten(), each.cast(pa.binary())],
                    ["part", "segment", "place", "doc_id", "ids"])

    return files.select("part", "segment", "counts", "documents", "ranked", "control", "data").mapInArrow(
        documents, T.StructType([T.StructField("part", T.LongType()), T.StructField("segment", T.LongType()),
                                 T.StructField("place", T.LongType()),
                                 T.StructField("doc_id", files.schema["documents"].dataType.elementType),
                                 T.StructField("ids", T.BinaryType())]))


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """``part, segment, segment_start``: how many ids of the whole corpus come before each segment."""
    sizes = spark.read.parquet(path).select("part", "segment", "n_ids")
    before = lambda window: F.coalesce(F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each part (a task's file), however many documents there are.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", before(Window.orderBy("part")).alias("part_start"))
    inside = sizes.withColumn("before", before(Window.partitionBy("part").orderBy("segment")))
    return inside.join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("before")).alias("segment_start"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``documents`` as token files, read them back, and report each document's place, length and checksum."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    read = read_token_files(spark, path).select(
        "part", "segment", "place", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    return (read.join(segment_starts(spark, path), ["part", "segment"])
            .select("doc_id", (F.col("segment_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"))
