"""Exact removal of long passages that stand earlier in the corpus.

Every window of ``length`` bytes has an anchor: the short string in it whose
hash is smallest.  Equal windows have equal anchors, so windows that follow one
another and share an anchor travel as one segment, and segments meet by anchor.
Of equal segments only the first can hold anything new.  Where an anchor stands
in different segments, these are put into a run-length index, which tells what
each shares with earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditspark.llm.run_length_index import repeats_earlier
from creditspark.llm.shingles import mixed
from creditspark.llm.storage import stored
from creditspark.llm.text_batches import ragged_positions, text_blocks, text_bytes

#: Bytes of an anchor, and of text whose anchors are found at a time (less than 2^22).
ANCHOR_BYTES, PART_BYTES = 20, 1 << 20
#: Bytes of text whose segments meet in one group, and bytes of segments in one index (which takes some 80 times as much memory).
GROUP_BYTES, INDEX_BYTES = 16 << 20, 1 << 20
#: Windows of common anchors in one group: each is a segment, so they can outnumber all others.
GROUP_WINDOWS = 1 << 20
#: A group's anchors are judged in so many parts (a power of two), one after another.
ANCHOR_PARTS = 8
#: Anchors with this many different segments in a sample of so many bytes are common.  The sample has about 1.6 million
#: segments, so at most 100,000 anchors are, and any other has few of all segments.
COMMON_SEGMENTS, SAMPLE_BYTES = 16, 64 << 20

_BASES = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_PLACE = np.uint64((1 << 22) - 1)
_LISTS = ["anchor", "content", "id", "version", "start", "windows"]


def _parts(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(place in the text, bytes, offsets)``: a block of texts, or a very long text in parts that share no window."""
    if len(data) <= 2 * PART_BYTES:
        yield 0, data, offsets
        return
    for first in range(0, len(data) - length + 1, PART_BYTES):
        part = data[first:first + PART_BYTES + length - 1]
        yield first, part, np.array([0, len(part)])


def _hasher(data: np.ndarray, base: int) -> Callable[[np.ndarray | slice, np.ndarray | slice], np.ndarray]:
    """A function that hashes the strings from ``start`` to ``end`` by one sum over all bytes."""
    letter = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))
    power, unpower = (np.cumprod(np.full(len(data) + 1, x, np.uint64)) for x in (base, pow(base, -1, 1 << 64)))
    sums = np.append(np.uint64(0), np.cumsum(letter[data] * power[:-1]))
    return lambda start, end: mixed((sums[end] - sums[start]) * unpower[start])


def segments(data: np.ndarray, offsets: np.ndarray, length: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, start, number of windows, anchor hash and content hash of each segment.

    Each window of a ``common`` anchor is a segment, and its own anchor: many
    texts hold that anchor, but few of them the same window.
    """
    windows = np.maximum(np.diff(offsets) - length + 1, 0)
    at = ragged_positions(offsets[:-1], windows)
    if not len(at):
        return (np.zeros(0, np.int64),) * 5
    hashed, n = _hasher(data, _BASES[0]), len(data)
    grams = hashed(slice(0, n - ANCHOR_BYTES + 1), slice(ANCHOR_BYTES, n + 1))
    least, width, wanted = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), 1, length - ANCHOR_BYTES + 1
    while width < wanted:  # the smallest of each run of ``wanted`` hashes, the first of equals
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    place = (least[at] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    count, start = np.diff(np.append(first, len(at))), at[first]
    anchor = mixed(grams[place[first]] + np.uint64(1))
    content = hashed(start, start + count + length - 1)
    often = np.isin(anchor.view(np.int64), common)
    if often.any():
        single = ragged_positions(start[often], count[often])
        start, count = np.append(start[~often], single), np.append(count[~often], np.ones(len(single), np.int64))
        anchor = np.append(anchor[~often], hashed(single, single + length))
        content = np.append(content[~often], _hasher(data, _BASES[1])(single, single + length))
    text = np.searchsorted(offsets, start, side="right") - 1
    return text, start - offsets[text], count, anchor.view(np.int64), content.view(np.int64)


def _common_anchors(docs: DataFrame, share: float, length: int) -> tuple[np.ndarray, int]:
    """Anchors that stand in many different segments, and about how many windows have them, from a sample of documents.
    They decide how windows are dealt out, never what is found."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(2), PART_BYTES):
                for _, part, bounds in _parts(data, offsets, length):
                    *_, windows, anchor, content = segments(part, bounds, length, np.zeros(0, np.int64))
                    yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(content), pa.array(windows)],
                                                     ["anchor", "content", "windows"])

    draw = F.pmod(F.xxhash64("version", F.lit("sample")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    found = (docs.where(draw < share).mapInArrow(find, "anchor long, content long, windows long")
             .groupBy("anchor", "content").agg(F.sum("windows").alias("windows")))
    rows = (found.groupBy("anchor").agg(F.count("*").alias("segments"), F.sum("windows").alias("windows"))
            .where(F.col("segments") >= COMMON_SEGMENTS).select("anchor", "windows").toArrow())
    return np.sort(rows.column("anchor").to_numpy()), int(rows.column("windows").to_numpy().sum() / min(share, 1))


def _first_of_each(table: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Segments sorted by anchor, content and place, each place once, and which are the first of their content."""
    order = np.lexsort([table[c] for c in ("start", "version", "id", "content", "anchor")])
    table = {name: values[order] for name, values in table.items()}
    differs = lambda *names: np.append(True, np.any([table[c][1:] != table[c][:-1] for c in names], axis=0))[:len(order)]
    new = differs("anchor", "content")
    once = new | differs("id", "version", "start")
    return {name: values[once] for name, values in table.items()}, new[once]


def _joined(table: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Segments that follow one another in a text, as one.  They meet no others, so their place stands for their anchor."""
    order = np.lexsort([table[c] for c in ("start", "version", "id")])
    table = {name: values[order] for name, values in table.items()}
    follows = table["start"][1:] == table["start"][:-1] + table["windows"][:-1]
    for name in ("id", "version"):
        follows &= table[name][1:] == table[name][:-1]
    first = np.flatnonzero(np.append(True, ~follows)[:len(order)])
    joined = {name: values[first] for name, values in table.items()}
    if len(first):
        joined["windows"] = np.add.reduceat(table["windows"], first)
    place = mixed(joined["id"].view(np.uint64) + joined["version"].view(np.uint64)) + joined["start"].view(np.uint64)
    return joined | {"anchor": mixed(place).view(np.int64)}


def _anchored(docs: DataFrame, groups: int, length: int, common: np.ndarray) -> DataFrame:
    """Segments in lists, one row for each group that their anchors belong to.

    Copies within a block of texts are told apart at once (``repeated``) and
    joined, so a very common passage sends its segments once from each block,
    and one more for each copy.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top, end, data, offsets in text_blocks(batch.column(2), PART_BYTES):
                ids, versions = (batch.column(i).slice(top, end - top).to_numpy() for i in (0, 1))
                for place, part, bounds in _parts(data, offsets, length):
                    text, start, windows, anchor, content = segments(part, bounds, length, common)
                    found, new = _first_of_each({"anchor": anchor, "content": content, "id": ids[text], "version": versions[text],
                                                 "start": start + place, "windows": windows})
                    again = _joined({name: values[~new] for name, values in found.items()})
                    found = {name: np.append(values[new], again[name]) for name, values in found.items()}
                    new = np.arange(len(found["id"])) < new.sum()
                    group = (found["anchor"].view(np.uint64) % np.uint64(groups)).astype(np.int64)
                    order = np.lexsort((new, group))
                    group, repeated = group[order], ~new[order]
                    first = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (repeated[1:] != repeated[:-1]))[:len(group)])
                    lists = pa.array(np.append(first, len(group)).astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(group[first]), pa.array(repeated[first]),
                         *(pa.ListArray.from_arrays(lists, pa.array(found[name][order])) for name in _LISTS)],
                        ["group", "repeated", *_LISTS])

    return docs.mapInArrow(find, "group long, repeated boolean, " + ", ".join(f"{name} array<long>" for name in _LISTS))


def _judged(group: pa.Table) -> pa.Table:
    """What is left to do for a group's segments: nothing for those whose anchor stands in no other segment (left out),
    all windows of a later copy go, and the rest (with an ``anchor``) has to be compared."""
    flat = {name: group.column(name).combine_chunks().flatten().to_numpy() for name in _LISTS}
    repeated = np.repeat(group.column("repeated").to_numpy(zero_copy_only=False),
                         group.column("anchor").combine_chunks().value_lengths().to_numpy())
    part = (flat["anchor"].view(np.uint64) >> np.uint64(32)) % np.uint64(ANCHOR_PARTS)

    def judge(of_part: np.ndarray) -> pa.Table:
        first, again = of_part & ~repeated, of_part & repeated
        later = {name: values[again] for name, values in flat.items()}
        found, new = _first_of_each({name: values[first] for name, values in flat.items()})
        start = np.flatnonzero(np.append(True, found["anchor"][1:] != found["anchor"][:-1])[:len(new)])
        compared = new
        if len(new):
            compared = new & np.repeat(np.add.reduceat(new, start, dtype=np.int64) > 1, np.diff(np.append(start, len(new))))
        rows = {name: np.concatenate([later[name], found[name][~new], found[name][compared]]) for name in _LISTS if name != "content"}
        certain = np.arange(len(rows["id"])) < len(rows["id"]) - compared.sum()
        return pa.table({**{name: rows[name] for name in ("id", "version", "start", "windows")},
                         "anchor": pa.array(rows["anchor"], mask=certain)})

    return pa.concat_tables([judge(part == i) for i in range(ANCHOR_PARTS)])


def _segment_texts(docs: DataFrame, judged: DataFrame, length: int) -> DataFrame:
    """The bytes of every segment that has to be compared."""
    wanted = (judged.where("anchor is not null").groupBy("id", "version")
              .agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("wanted")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top, end, data, offsets in text_blocks(batch.column(2), PART_BYTES):
                asked = batch.column(3).slice(top, end - top)
                start, windows, anchor = (column.to_numpy() for column in asked.flatten().flatten())
                text = np.repeat(np.arange(end - top), asked.value_lengths().to_numpy())
                for first in range(0, len(start), 1 << 16):
                    some = slice(first, first + (1 << 16))
                    sizes = windows[some] + length - 1
                    bounds = np.append(0, np.cumsum(sizes)).astype(np.int32)
                    strings = data[ragged_positions((offsets[text] + start)[some], sizes)]
                    own = pa.array(text[some])
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(i).slice(top, end - top).take(own) for i in (0, 1)), pa.array(start[some]),
                         pa.array(anchor[some]), pa.Array.from_buffers(
                             pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(strings)])],
                        ["id", "version", "start", "anchor", "string"])

    return (docs.join(wanted, ["id", "version"]).select("id", "version", "text", "wanted")
            .mapInArrow(cut, "id long, version long, start long, anchor long, string binary"))


def _spans_from_index(length: int) -> Callable[[pa.Table], pa.Table]:
    """A function that finds what a group's segments repeat of one another, as spans of their texts."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("id", "ascending"), ("version", "ascending"), ("start", "ascending")])
        place = np.stack([group.column(c).to_numpy() for c in ("id", "version", "start")])
        group = group.filter(pa.array(np.append(True, (place[:, 1:] != place[:, :-1]).any(axis=0))))
        text, offsets = text_bytes(group.column("string").combine_chunks())
        ends = offsets[1:]
        again = np.flatnonzero(repeats_earlier(text, ends, length))
        own = np.searchsorted(ends, again, side="right")
        new = np.append(True, (np.diff(again) != 1) | (np.diff(own) != 0))[:len(again)]
        first, last = again[new], again[np.append(new[1:], True)[:len(again)]]
        rows = pa.array(own[new])
        start = group.column("start").to_numpy()[own[new]] + first - np.append(0, ends)[own[new]]
        return pa.table({"id": group.column("id").take(rows), "version": group.column("version").take(rows),
                         "start": start, "end": start + last - first + length})
    return compare


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for top, end, data, offsets in text_blocks(batch.column(1), PART_BYTES):
            spans = batch.column(2).slice(top, end - top)
            start, stop = (column.to_numpy() for column in spans.flatten().flatten())
            own = np.repeat(offsets[:-1], spans.value_lengths().to_numpy())
            depth = np.zeros(len(data) + 1, np.int32)
            np.add.at(depth, own + start, 1)
            np.add.at(depth, own + stop, -1)
            removed = np.cumsum(depth[:-1]) > 0
            new = removed.copy()
            new[1:] &= ~removed[:-1]
            border = offsets[:-1][offsets[:-1] < offsets[1:]]
            new[border] = removed[border]
            count = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
            gone = count(removed)
            kept = np.append(0, np.cumsum(np.diff(offsets) - gone)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(top, end - top), pa.array(np.diff(offsets)), pa.array(gone), pa.array(count(new)),
                 pa.Array.from_buffers(pa.binary(), end - top, [None, pa.py_buffer(kept), pa.py_buffer(data[~removed])])],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_text(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          length: int = 100) -> DataFrame:
    """Remove every byte that a ``length``-byte string covers which also starts earlier in the corpus.

    Earlier means in a document with a smaller id or further up in the same one;
    strings never cross documents and are judged on the input.  One row per
    input row: ``id_column``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept``, the bytes that stay (a cut may fall inside a character).

    Null texts count as empty.  A row without an id is neither cut nor compared.
    Rows that share an id and a text count as one document and get the same
    result; rows that share only an id are ordered by a hash of their text.
    Other columns are not read; an empty table gives no rows.  ``length`` must
    exceed ``ANCHOR_BYTES``.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("version"),
                            F.col(text_column).alias("text"))
    told = docs.where("id is not null and octet_length(text) >= " + str(length))
    size = told.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    common, windows = _common_anchors(told, SAMPLE_BYTES / max(size, 1), length)
    groups = max(size // GROUP_BYTES, windows // GROUP_WINDOWS) + 1
    judged = stored(_anchored(told, groups, length, common).groupBy("group").applyInArrow(
        _judged, "id long, version long, start long, windows long, anchor long"), "segments")
    size = judged.where("anchor is not null").agg(F.sum(F.col("windows") + length)).first()[0] or 0
    found = (_segment_texts(told, judged, length)
             .withColumn("group", F.pmod("anchor", F.lit(size // INDEX_BYTES + 1))).drop("anchor")
             .groupBy("group").applyInArrow(_spans_from_index(length), "id long, version long, start long, end long"))
    certain = judged.where("anchor is null").select("id", "version", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))
    spans = certain.union(found).groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    kind = T.StructType([T.StructField("id", T.LongType()), *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
                         T.StructField("kept", T.BinaryType())])
    return (docs.join(spans, ["id", "version"], "left").select("id", "text", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)))
            .mapInArrow(_without_spans, kind).withColumnRenamed("id", id_column))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when passages of 100 bytes and more stay only where they first stand."""
    found = without_repeated_text(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
