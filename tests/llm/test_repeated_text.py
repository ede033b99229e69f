"""Removal of repeated passages, compared with a plain search for every string."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from creditspark.llm import repeated_text
from creditspark.llm.repeated_text import without_repeated_text
from creditspark.llm.run_length_index import build_index, repeats_earlier


def plain(texts, length):
    """``(bytes, removed, spans, kept)`` of each text, in order."""
    seen, results = set(), []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if text[i:i + length] in seen:
                gone[i:i + length] = [True] * length
            seen.add(text[i:i + length])
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        results.append((len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return results


def test_index_against_all_strings():
    random = np.random.default_rng(0)
    for _ in range(100):
        strings = [random.integers(0, random.integers(1, 4), random.integers(1, 40)).astype(np.uint8).tobytes()
                   for _ in range(random.integers(1, 12))]
        length, seen, want = int(random.integers(1, 12)), set(), []
        for s in strings:
            for i in range(len(s)):
                want.append(i + length <= len(s) and s[i:i + length] in seen)
                if i + length <= len(s):
                    seen.add(s[i:i + length])
        text = np.frombuffer(b"".join(strings), np.uint8)
        assert repeats_earlier(text, np.cumsum([len(s) for s in strings]), length).tolist() == want


def test_repetitive_text_has_few_runs():
    text = np.frombuffer(b"a passage that many documents share. " * 50, np.uint8)
    assert len(build_index(text, np.array([len(text)])).heads) < 80


def passages(seed=1):
    random = np.random.default_rng(seed)
    prose = lambda n: " ".join(f"w{x}" for x in random.integers(0, 5000, n))
    shared, line = prose(60), "one line that a great many of the texts hold, word for word."
    texts = [prose(40) + shared + prose(30) for _ in range(12)] + [prose(200)] * 3 + [f"{prose(9)} {line} {prose(9)}" for _ in range(60)]
    texts += [None, "", "short", "x" * 700, shared[5:104], shared[5:105], "é" * 60, "\0" * 120, shared[:150] + shared[3:150]]
    return texts


@pytest.mark.parametrize("part, common", [(1 << 20, 16), (150, 3)])
def test_against_plain_search(spark, monkeypatch, part, common):
    monkeypatch.setattr(repeated_text, "PART_BYTES", part)
    monkeypatch.setattr(repeated_text, "COMMON_SEGMENTS", common)
    texts = passages()
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, id string, version int")
    got = {r[0]: (*r[1:4], bytes(r[4])) for r in without_repeated_text(table.repartition(5)).collect()}
    assert [got[i] for i in range(len(texts))] == plain([(t or "").encode() for t in texts], 100)
    assert without_repeated_text(table.limit(0)).count() == 0


def test_repeated_rows_and_rows_without_an_id(spark):
    text = passages()[0]
    rows = [(1, text), (1, text), (2, text), (None, text), (None, text)]
    got = sorted((r[0] or 0, r["n_removed"]) for r in without_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(0, 0), (0, 0), (1, 0), (1, 0), (2, len(text))]


def peak_of(work):
    """The most bytes that numpy held at once for ``work()``, and its result."""
    tracemalloc.start()
    try:
        result = work()
        return tracemalloc.get_traced_memory()[1], result
    finally:
        tracemalloc.stop()


def test_a_group_is_judged_in_little_memory():
    random, n = np.random.default_rng(3), 200_000
    anchor = random.integers(-2**63, 2**63 - 1, n // 2).repeat(2)
    content = np.where(np.arange(n) // 2 % 2, anchor, np.arange(n))  # every other anchor stands in two different segments
    columns = {"anchor": anchor, "content": content, "id": np.arange(n), "version": np.zeros(n, np.int64),
               "start": np.zeros(n, np.int64), "windows": np.ones(n, np.int64)}
    lists = pa.array([0, n], pa.int32())
    group = pa.table({"group": [0], "repeated": [False],
                      **{name: pa.ListArray.from_arrays(lists, pa.array(values)) for name, values in columns.items()}})
    most, judged = peak_of(lambda: repeated_text._judged(group))
    assert most < 1.5 * n * 8 * len(columns)
    compared = judged.filter(judged["anchor"].is_valid())
    assert sorted(compared["id"].to_pylist()) == [i for i in range(n) if i // 2 % 2 == 0]
    assert sorted(judged.filter(judged["anchor"].is_null())["id"].to_pylist()) == [i for i in range(n) if i // 2 % 2 and i % 2]


def near_copies(spark, n=200):
    """Texts that are alike but for one word each, as a table in one block, and their segments."""
    words = [f"w{x}" for x in np.random.default_rng(5).integers(0, 5000, 300)]
    texts = [" ".join(words[:i] + [f"own{i}"] + words[i + 1:]) for i in range(n)]
    offsets = np.append(0, np.cumsum([len(t) for t in texts]))
    found = repeated_text.segments(np.frombuffer("".join(texts).encode(), np.uint8), offsets, 100, np.zeros(0, np.int64))
    return texts, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), found


def test_copies_within_a_block_travel_as_whole_passages(spark):
    texts, table, (*_, anchor, _) = near_copies(spark)
    docs = table.selectExpr("doc_id id", "xxhash64(text) version", "text")
    sent = repeated_text._anchored(docs, 1, 100, np.unique(anchor)).selectExpr("repeated", "explode(windows) windows").groupBy("repeated").agg(
        {"*": "count", "windows": "sum"}).toPandas().set_index("repeated")
    different = {t[i:i + 100] for t in texts for i in range(len(t) - 99)}
    assert sent["count(1)"][False] == len(different)
    assert sent["count(1)"][True] <= 2 * len(texts)
    assert sent["sum(windows)"].sum() == sum(len(t) - 99 for t in texts)


def test_windows_of_common_anchors_take_groups_of_their_own(spark, monkeypatch):
    texts, table, (_, _, count, anchor, content) = near_copies(spark, 60)
    different = np.unique(np.stack([anchor, content]), axis=1)[0]
    anchors, segments = np.unique(different, return_counts=True)
    windows = count[np.isin(anchor, anchors[segments >= repeated_text.COMMON_SEGMENTS])].sum()
    dealt, anchored = [], repeated_text._anchored
    monkeypatch.setattr(repeated_text, "GROUP_WINDOWS", 100)
    monkeypatch.setattr(repeated_text, "_anchored", lambda docs, groups, *rest: dealt.append(groups) or anchored(docs, groups, *rest))
    got = {r[0]: (*r[1:4], bytes(r[4])) for r in without_repeated_text(table).collect()}
    assert [got[i] for i in range(len(texts))] == plain([t.encode() for t in texts], 100)
    assert dealt == [windows // 100 + 1] and windows > 500


def test_an_index_takes_a_bounded_part_of_a_tasks_memory():
    text = np.random.default_rng(4).integers(97, 123, repeated_text.INDEX_BYTES).astype(np.uint8)
    ends = np.arange(256, len(text) + 1, 256)
    most, _ = peak_of(lambda: repeats_earlier(text, ends, 100))
    assert most < 128 << 20
