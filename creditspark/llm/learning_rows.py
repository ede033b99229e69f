"""Which labelled documents a model may learn from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: More distinct labels than this are refused: the models keep an entry for each.
MOST_LABELS = 1000


def is_held_out(id_column: str = "doc_id") -> Column:
    """A third of all documents, by the CRC-32 of the id's text, stays out of every fit."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def sample_per_label(rows: DataFrame, id_column: str, label: str, most: int) -> tuple[DataFrame, dict]:
    """About ``most`` rows in all, as many for each label, chosen by a hash of the id; and each label's row count.

    A label with fewer rows gives all of them.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().limit(MOST_LABELS + 1).collect()}
    if len(counts) > MOST_LABELS:
        raise ValueError(f"column {label!r} holds more than {MOST_LABELS} labels")
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, most / len(counts) / n))).otherwise(share)
    draw = F.pmod(F.xxhash64(F.col(id_column), F.lit("sample")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return rows.where(draw < share), counts
