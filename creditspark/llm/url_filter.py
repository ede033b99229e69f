"""URL filtering: host rules first, then the likelihood ratio of two character models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditspark.llm.storage import stored
from creditspark.llm.text_batches import LOWER, text_blocks

#: ``(verdict, host with all its subdomains / start of the path)``.
PAGE_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
              ("block", "net/es/"), ("block", "net/fr/"))

#: Longest context in bytes.
CONTEXT = 4
#: URLs that are scored together, with the counts of just the contexts that they hold.
BLOCK_URLS = 1 << 13
#: How many observations the next shorter context weighs.
BACKOFF = 2.0
#: Resolution of the threshold's calibration, in nats per byte.
SCORE_STEP, SCORE_STEPS = 0.02, 500

#: Letters are lower-cased and all digits alike: page numbers say nothing.
_SYMBOL = np.where((np.arange(256) >= 48) & (np.arange(256) <= 57), 48, LOWER).astype(np.int64)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (between the first ``://`` and ``/``, ``?``, ``#`` or the end; A-Z lower-cased) and path (on to ``?``, ``#``
    or the end).  Both are empty if the URL is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict; null where none fits."""
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        domain, _, start = text.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit("/" + start))
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte and context length: the codes of (context, byte) and of the context, and whether it is whole.

    A code holds the bytes themselves, so different contexts never share one.
    """
    symbol = _SYMBOL[data]
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    pairs, contexts, whole = (np.zeros((CONTEXT + 1, len(data)), kind) for kind in (np.int64, np.int64, bool))
    context = np.zeros(len(data), np.int64)
    for length in range(CONTEXT + 1):
        if length:
            context[length:] |= symbol[:-length] << (8 * length)
        contexts[length] = context | (2 * length) << 40
        pairs[length] = context | symbol | (2 * length + 1) << 40
        whole[length] = place >= length
    return pairs, contexts, whole


def count_grams(urls: DataFrame) -> DataFrame:
    """``gram``, ``accepted`` and ``rejected``: how often each context, and each context with its next byte, stands in URLs
    of either kind (``url`` and ``reject``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reject = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for first, end, data, offsets in text_blocks(batch.column(0), 1 << 20):
                side = np.repeat(reject[first:end], np.diff(offsets))
                pairs, contexts, whole = _grams(data, offsets)
                codes = np.concatenate([pairs[whole], contexts[whole]])
                gram, at = np.unique(codes, return_inverse=True)
                rejected = np.bincount(at[np.tile(np.broadcast_to(side, whole.shape)[whole], 2)], minlength=len(gram))
                accepted = np.bincount(at, minlength=len(gram)) - rejected
                yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(accepted), pa.array(rejected)],
                                                 ["gram", "accepted", "rejected"])

    return (urls.select("url", "reject").mapInArrow(count, "gram long, accepted long, rejected long")
            .groupBy("gram").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")))


def url_scores(urls: pa.Array, gram: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log-likelihood as a rejected URL less that as an accepted one, per byte; 0 for a null or empty URL.

    ``counts`` has a row for accepted and one for rejected URLs; a gram that is
    not among ``gram`` counts 0.
    """
    order = np.argsort(gram)
    gram = np.append(gram[order], np.iinfo(np.int64).max)
    counts = np.hstack([counts[:, order], np.zeros((2, 1))])

    def seen(codes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(gram, codes)
        return np.where(gram[at] == codes, counts[:, at], 0)

    scores = [np.zeros(0)]
    for _, _, data, offsets in text_blocks(urls, 1 << 20):
        pairs, contexts, whole = _grams(data, offsets)
        chance = np.full((2, len(data)), 1 / 256)
        for length in range(CONTEXT + 1):
            longer = (seen(pairs[length]) + BACKOFF * chance) / (seen(contexts[length]) + BACKOFF)
            chance = np.where(whole[length], longer, chance)
        total = np.concatenate([[0.0], np.cumsum(np.log(chance[1]) - np.log(chance[0]))])
        scores.append((total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(np.diff(offsets), 1))
    return np.concatenate(scores)


def score_urls(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """All columns of ``urls`` and ``url_score`` for the column ``url``, by the table of ``count_grams``.

    ``urls`` is a stored table whose ``block`` numbers rows that lie together.
    Each block asks once for every gram that it holds, so a gram that stands in
    all URLs is joined once a block, not once a URL.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)] if len(block) else []
            for start, end in zip(cuts, cuts[1:]):
                for _, _, data, offsets in text_blocks(batch.column(1).slice(start, end - start), 1 << 20):
                    pairs, contexts, whole = _grams(data, offsets)
                    gram = np.unique(np.concatenate([pairs[whole], contexts[whole]]))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(gram), block[start])), pa.array(gram)], ["block", "gram"])

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        gram, found = np.zeros(0, np.int64), np.zeros((2, 0))
        if len(known):
            gram, first = np.unique(known.column("gram").to_numpy(), return_index=True)
            found = np.stack([known.column(side).to_numpy()[first] for side in ("accepted", "rejected")]).astype(float)
        return rows.append_column("url_score", pa.array(url_scores(rows.column("url").combine_chunks(), gram, found)))

    asked = urls.select("block", "url").mapInArrow(ask, "block long, gram long").join(counts, "gram")
    return (urls.groupBy("block").cogroup(asked.groupBy("block"))
            .applyInArrow(score, T.StructType([*urls.schema, T.StructField("url_score", T.DoubleType())])))


def score_limit(scored: DataFrame) -> float:
    """The score above which a URL is rejected: where most URLs of either kind (``reject``) fall on their own side.

    With one kind alone nothing is rejected.
    """
    step = F.greatest(F.lit(-SCORE_STEPS), F.least(F.lit(SCORE_STEPS), F.round(F.col("url_score") / SCORE_STEP))).cast("int")
    steps = scored.groupBy("reject", step.alias("step")).count().toPandas()
    right = np.zeros((2, 2 * SCORE_STEPS + 2))
    for reject, at, n in steps.itertuples(index=False):
        right[int(reject), at + SCORE_STEPS] = n
    if not right.sum(axis=1).all():
        return float("inf")
    share = np.cumsum(right / right.sum(axis=1, keepdims=True), axis=1)
    gain = share[0] - share[1]  # accepted URLs at or below a threshold, less rejected ones
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return float((best[len(best) // 2] - SCORE_STEPS + 0.5) * SCORE_STEP)


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = PAGE_RULES, id_column: str = "page_id",
                url_column: str = "url") -> DataFrame:
    """``id_column, host, path, rule, verdict, url_score`` for every row.

    The longest rule that fits a URL decides.  URLs that no rule fits are
    judged by two character models, learned from the URLs that the rules allow
    and block: four fifths of those, by a hash of their text, are counted in
    full, and the rest sets the limit between the two.  A null or empty URL gives no evidence and is allowed.  Repeated
    rows are judged alike, other columns are not read, and an empty table gives
    no rows.
    """
    host, path = split_url(F.col("url"))
    parts = (pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
             .withColumns({"host": host, "path": path}))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    block = F.floor(F.monotonically_increasing_id() / BLOCK_URLS)
    ruled = stored(parts.withColumns({"rule": rule, "verdict": verdict, "block": block})
                   .withColumn("reject", F.col("verdict") == "block"), "ruled-urls")
    known = F.col("url").isNotNull() & F.col("reject").isNotNull()
    tested = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    counts = stored(count_grams(ruled.where(known & ~tested)), "url-grams")
    scored = stored(score_urls(ruled, counts), "scored-urls")
    judged = F.when((F.length("url") > 0) & (F.col("url_score") > score_limit(scored.where(known & tested))), "block").otherwise("allow")
    return scored.select(F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), "url_score")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every URL of ``pages``."""
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
