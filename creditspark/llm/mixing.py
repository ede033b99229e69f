"""Mixing a corpus to target shares of sources, languages and topics, in built-in expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditspark.llm.storage import stored

#: Shares are raised to these powers: 1 keeps a margin as it is, 0 makes all its values equal.
TEMPERATURES = {"source": 0.8, "lang": 0.8, "topic": 1.0}
#: Passes over the three margins; each brings the weights closer to all of them together.
PASSES = 6
#: The share of all tokens that a sample holds at least.
KEEP = 0.9

#: Topic and the regex that tells it, first match first; other texts are ``prose``.
TOPICS = (("legal", r"(?i)licen[cs]e|copyright|rights reserved"), ("contact", r"\w@[\w.]+\.\w|https?://"), ("table", r" \| "))


def topic_of(text: Column) -> Column:
    """A coarse topic from a text's wording."""
    topic = F.lit("prose")
    for name, pattern in reversed(TOPICS):
        topic = F.when(F.rlike(text, F.lit(pattern)), F.lit(name)).otherwise(topic)
    return topic


def raked_weights(cells: DataFrame, temperatures: dict[str, float], passes: int = PASSES) -> DataFrame:
    """Iterative proportional fitting: add ``weight``, whose sums over each margin meet that margin's target.

    ``cells`` has one row with ``n_tokens`` for each combination that occurs, and
    ``temperatures`` names the margins.  A value's target is its share of tokens
    to the power of its margin's temperature, scaled so that the targets of a
    margin add up to all tokens.
    """
    everything = Window.partitionBy()
    fitted = cells.withColumn("weight", F.col("n_tokens").cast("double"))
    for margin, temperature in temperatures.items():
        own = cells.groupBy(margin).agg(F.pow(F.sum("n_tokens"), F.lit(temperature)).alias("wanted"))
        total = cells.agg(F.sum("n_tokens").alias("all_tokens"))
        scaled = own.withColumn("wanted", F.col("wanted") / F.sum("wanted").over(everything)).crossJoin(total)
        fitted = fitted.join(scaled.select(margin, (F.col("wanted") * F.col("all_tokens")).alias(f"{margin}_target")), margin)
    fitted = stored(fitted, "targets")
    for _ in range(passes):
        for margin in temperatures:
            now = F.sum("weight").over(Window.partitionBy(margin))
            fitted = fitted.withColumn("weight", F.col("weight") * F.col(f"{margin}_target") / now)
    return fitted.select(*cells.columns, "weight")


def _fitted_below(rows: DataFrame, amount: str, limit: str, wanted: Column, margin: list[str]) -> DataFrame:
    """Multiply ``amount`` by one factor for each value of the margin, so that the smaller of ``amount`` and ``limit`` adds
    up to ``wanted``.

    If the rows with the highest ratios are held at their limits, the others
    need the factor (wanted - held limits) / (their amounts).  The right choice
    of held rows is the one whose factor is highest.
    """
    group = Window.partitionBy(*margin)
    so_far = group.orderBy(F.col(amount) / F.col(limit)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = F.sum(limit).over(group) - F.sum(limit).over(so_far)
    return (rows.withColumn("factor", (wanted - held) / F.sum(amount).over(so_far))
            .withColumn(amount, F.col(amount) * F.max("factor").over(group)).drop("factor"))


def sampling_probabilities(weights: DataFrame, margins: list[str], keep: float = KEEP, passes: int = PASSES) -> DataFrame:
    """Add ``probability`` to the cells of ``raked_weights``: a sample without repeats that holds ``keep`` of all tokens.

    A value too rare for its target gives all its tokens, and the other values
    of its margin share the rest in the proportions of their targets.  If more
    than ``keep`` can stay with every target met, it does.
    """
    total = weights.agg(F.sum("n_tokens").alias("all_tokens"), F.max(F.col("weight") / F.col("n_tokens")).alias("highest"))
    size = total.select((F.col("all_tokens") * F.greatest(F.lit(keep), 1 / F.col("highest"))).alias("size"))
    fitted = weights.withColumn("expected", F.col("weight"))
    for margin in margins:
        own = weights.groupBy(margin).agg(F.sum("n_tokens").alias("limit"), F.sum("weight").alias("amount")).crossJoin(size)
        own = _fitted_below(own, "amount", "limit", F.col("size"), [])
        fitted = fitted.join(own.select(margin, F.least("amount", "limit").alias(f"{margin}_target")), margin)
    fitted = stored(fitted, "sample-targets")
    for _ in range(passes):
        for margin in margins:
            fitted = _fitted_below(fitted, "expected", "n_tokens", F.col(f"{margin}_target"), [margin])
    return fitted.select(*weights.columns, F.least(F.lit(1.0), F.col("expected") / F.col("n_tokens")).alias("probability"))


def mix_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  temperatures: dict[str, float] = TEMPERATURES, seed: int = 17, keep: float = KEEP) -> DataFrame:
    """All columns of ``documents`` and ``mix``: ``topic``, ``n_tokens`` (words), ``weight`` and ``probability``, with
    ``sampled``.

    ``weight`` is the share of a document's tokens that the target mix wants,
    relative to the corpus.  Probabilities follow the weights as far as a sample
    without repeats can that holds ``keep`` of all tokens or more: documents of
    values too rare for their target all stay, and the others meet theirs among
    themselves.  A hash of the id draws the sample, so it is repeatable and
    repeated rows stay or go together.  Null sources and languages are values of
    their own; null and empty texts count as one token, so they can be drawn.  An
    empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    name = lambda column: F.coalesce(F.col(column).cast("string"), F.lit("(none)"))
    keys = {"mix_source": name("source"), "mix_lang": name("lang"), "mix_topic": topic_of(text),
            "mix_tokens": F.greatest(F.regexp_count(text, F.lit(r"\S+")), F.lit(1)).cast("long")}
    marked = documents.withColumns(keys)
    cells = stored(documents.select(*(c.alias(k) for k, c in keys.items()))
                   .groupBy("mix_source", "mix_lang", "mix_topic").agg(F.sum("mix_tokens").alias("n_tokens")), "cells")
    margins = {f"mix_{margin}": t for margin, t in temperatures.items()}
    weights = stored(sampling_probabilities(stored(raked_weights(cells, margins), "raked"), list(margins), keep)
                     .select(*margins, (F.col("weight") / F.col("n_tokens")).alias("mix_weight"),
                             F.col("probability").alias("mix_chance")), "weights")
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (marked.join(weights, ["mix_source", "mix_lang", "mix_topic"])
            .select(*(documents[c] for c in documents.columns),
                    F.struct(F.col("mix_topic").alias("topic"), F.col("mix_tokens").alias("n_tokens"),
                             F.col("mix_weight").alias("weight"), F.col("mix_chance").alias("probability"),
                             (draw < F.col("mix_chance")).alias("sampled")).alias("mix")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixing weight and draw of every document."""
    mixed = mix_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", "source", "lang", "mix.*")
