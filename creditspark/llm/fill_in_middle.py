"""Fill-in-the-middle training texts: a document's middle moves behind its end, marked by sentinels."""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditspark.llm.text_batches import text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Documents of 100 that stay plain, and of 100 others that start with their suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
#: Characters that one match takes: its repetitions need some 100 bytes each while it runs.
MATCH_CHARS = 1 << 20

_UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*+")
_NOT_A_LETTER = regex.compile(r"[^A-Za-z]")


def unit_ends(text: str, most: int = MATCH_CHARS) -> array:
    """Where each unit of ``text`` ends: a run of ASCII letters, or any other single character.

    One match keeps the end of every repetition of its group.  A longer text is
    matched in pieces that end before a character that is no letter, where a
    unit ends in any case.
    """
    ends, first = array("q"), 0
    while first < len(text):
        border = _NOT_A_LETTER.search(text, first + most)
        last = border.start() if border else len(text)
        ends.extend(_UNITS.fullmatch(text, first, last).ends(1))
        first = last
    return ends


def rearranged(text: str, key: str) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, length of prefix and middle, and the training text of one document, drawn by a hash of ``key``."""
    drawn = hashlib.sha256(key.encode()).digest()
    first, second, plain, order = (int.from_bytes(drawn[i:i + 4], "big") for i in range(0, 16, 4))
    ends = unit_ends(text)
    n = len(ends)
    if not text or plain % 100 >= 100 - PLAIN_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    start, end = (ends[cut - 1] if cut else 0 for cut in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return n, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1) -> DataFrame:
    """``id_column``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every document.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain`` (the text as it is, both lengths null).  Cuts fall
    between units only.  They and the form depend on ``seed`` and the id alone,
    so repeated rows give repeated results; all rows without an id are cut by
    one draw.  Null texts count as empty and, like texts that hold a sentinel,
    stay plain.  Other columns are not read; an empty table gives no rows.
    """
    docs = documents.select(F.col(id_column), F.col(text_column))
    kinds = [T.StructField("n", T.LongType()), T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()),
             T.StructField("middle_chars", T.LongType()), T.StructField("output", T.StringType())]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, _, _ in text_blocks(batch.column(1)):
                ids, texts = (batch.column(i).slice(first, end - first) for i in (0, 1))
                rows = [rearranged(text or "", f"{seed}:{'' if own is None else own}")
                        for own, text in zip(ids.to_pylist(), texts.to_pylist())]
                columns = [pa.array(values, kind) for values, kind in zip(
                    zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()))]
                yield pa.RecordBatch.from_arrays([ids, *columns], [id_column, *(kind.name for kind in kinds)])

    return docs.mapInArrow(rearrange, T.StructType([docs.schema[0], *kinds]))


def original_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged."""
    part = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was cut, with digests of its training text and of the text restored from that."""
    made = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
