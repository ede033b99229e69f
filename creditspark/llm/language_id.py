"""Language identification by the nearest of several TF-IDF centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditspark.llm.learning_rows import is_held_out, sample_per_label
from creditspark.llm.text_batches import LOWER, release_memory, text_blocks

UNKNOWN = "und"
#: Hashed features: the two- and three-byte sequences of a text's letters and word ends.
FEATURES = 4096
#: Documents that a model is fitted on, in all languages together.
SAMPLE_DOCUMENTS = 4000
CENTROIDS_PER_LANGUAGE = 3
#: A text is rejected below this part of the similarity that all but ``OUTLIERS`` of its language's sample reach.
NEAR_ENOUGH, OUTLIERS = 0.8, 0.01

#: Lower-cased letters and all bytes beyond ASCII stay; anything else ends a word.
_LETTERS = np.where((np.arange(256) >= 128) | ((LOWER >= 97) & (LOWER <= 122)), LOWER, 32).astype(np.uint32)


def ngram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A ``texts x FEATURES`` table of how often each hashed byte sequence stands in each whole text."""
    n = len(offsets) - 1
    counts = np.zeros(n * FEATURES, np.float32)
    code = _LETTERS[data]
    text = np.repeat(np.arange(n) * FEATURES, np.diff(offsets))
    for size in (2, 3):
        if len(code) < size:
            continue
        gram = np.zeros(len(code) - size + 1, np.uint32)
        for k in range(size):
            gram = gram * np.uint32(257) + code[k:k + len(gram)]
        inside = (text[:len(gram)] == text[size - 1:]) & ~((code[:len(gram)] == 32) & (code[1:len(gram) + 1] == 32))
        feature = (gram[inside] * np.uint32(2654435761)) >> np.uint32(20)
        counts += np.bincount(text[:len(gram)][inside] + feature, minlength=n * FEATURES)
    return counts.reshape(n, FEATURES)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _has_letter(text: pa.Array, counts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text has a letter of any script; only texts without an ASCII one are decoded."""
    ascii_letter = np.concatenate([[0], np.cumsum((LOWER[data] >= 97) & (LOWER[data] <= 122))])
    found = ascii_letter[offsets[1:]] > ascii_letter[offsets[:-1]]
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(map(str.isalpha, text[int(i)].as_py()))
    return found


@dataclass
class LanguageModel:
    """Centroids of unit TF-IDF vectors; ``least`` is, for each language, the similarity below which a text is rejected."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    least: np.ndarray

    def predict(self, text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Language, confidence (0 to 1) and cosine to the nearest centroid of each text, and whether it is rejected."""
        names, scores, nearest, rejected = [], [], [], []
        labels = np.array([*self.languages, UNKNOWN], object)
        for first, end, data, offsets in text_blocks(text, 1 << 20, 512):
            counts = ngram_counts(data, offsets)
            vectors = _unit(np.log1p(counts) * self.idf)
            similar = np.einsum("nf,lcf->nlc", vectors, self.centroids, optimize=True).max(axis=2)
            known = _has_letter(text.slice(first, end - first), counts, data, offsets)
            weight = np.exp(20 * (similar - similar.max(axis=1, keepdims=True)))
            names.append(labels[np.where(known, similar.argmax(axis=1), len(self.languages))])
            scores.append(np.where(known, weight.max(axis=1) / weight.sum(axis=1), 0.0))
            nearest.append(np.where(known, similar.max(axis=1), 0.0))
            rejected.append(~known | (similar.max(axis=1) < self.least[similar.argmax(axis=1)]))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        return pa.array(join(names, object), pa.string()), join(scores, float), join(nearest, float), join(rejected, bool)


def _centroids(vectors: np.ndarray, k: int, passes: int = 10) -> np.ndarray:
    """Spherical k-means; starts from vectors far from one another, so the result is repeatable."""
    centres = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < k:
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(passes):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.vstack([_unit(vectors[nearest == c].mean(axis=0)) if (nearest == c).any() else centres[c]
                             for c in range(k)])
    return centres


def fit_language_model(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       language_column: str = "lang", sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit centroids on about ``sample_documents`` labelled documents, as many for each language.

    Rows whose language is null and texts without a letter teach nothing.
    Executors turn whole texts into logarithms of counts, which stay small for
    texts of any length; only those vectors reach the driver.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                            F.col(language_column).alias("language")).where("language is not null and text is not null")
    sample, _ = sample_per_label(rows, "id", "language", sample_documents)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1), 1 << 20, 512):
                counts = ngram_counts(data, offsets)
                known = _has_letter(batch.column(1).slice(first, end - first), counts, data, offsets)
                logs = np.log1p(counts[known]).astype(np.float16)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first).filter(pa.array(known)),
                    pa.array([row.tobytes() for row in logs], pa.binary())], ["language", "logs"])

    found = sample.select("language", "text").mapInArrow(vectors, "language string, logs binary").toArrow()
    if not len(found):
        return LanguageModel([], np.ones(FEATURES, np.float32), np.zeros((0, 1, FEATURES), np.float32), np.zeros(0))
    languages = sorted(found["language"].unique().to_pylist())

    def logs_of(language: str) -> np.ndarray:
        rows = found.filter(pc.equal(found["language"], language))["logs"]
        return np.frombuffer(b"".join(x for chunk in rows.chunks for x in chunk.to_pylist()), np.float16).reshape(-1, FEATURES)

    # One language at a time: all vectors together, as numbers to calculate with, take ten times the table's memory.
    used = sum((logs_of(x) > 0).sum(axis=0) for x in languages)
    idf = (np.log((1 + len(found)) / (1 + used)) + 1).astype(np.float32)
    centroids, least = [], []
    for language in languages:
        unit = _unit(logs_of(language).astype(np.float32) * idf)
        centroids.append(_centroids(unit, CENTROIDS_PER_LANGUAGE).astype(np.float32))
        least.append(NEAR_ENOUGH * np.quantile((unit @ centroids[-1].T).max(axis=1), OUTLIERS))
    return LanguageModel(languages, idf, np.stack(centroids), np.array(least))


def identify_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """``id_column``, ``lang_pred``, ``score``, ``similarity`` and ``rejected`` for every row, from its whole text.

    A text that is null or has no letter gets ``und``, score 0 and is rejected;
    so does every text if the model has learned no language.  A text further
    from all centroids than its language's limit keeps its nearest language and is
    marked rejected.  Repeated rows get equal results, other columns are not
    read, and an empty table gives no rows.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *_judged(model, batch.column(1))],
                                             ["id", "lang_pred", "score", "similarity", "rejected"])
        release_memory()

    kind = documents.schema[id_column].dataType
    out = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        identify, T.StructType([T.StructField("id", kind), T.StructField("lang_pred", T.StringType()),
                                T.StructField("score", T.DoubleType()), T.StructField("similarity", T.DoubleType()),
                                T.StructField("rejected", T.BooleanType())]))
    return out.withColumnRenamed("id", id_column)


def _judged(model: LanguageModel, text: pa.Array) -> list[pa.Array]:
    if not model.languages:
        zero = np.zeros(len(text))
        return [pa.array([UNKNOWN] * len(text), pa.string()), pa.array(zero), pa.array(zero), pa.array(zero == 0)]
    language, score, similarity, rejected = model.predict(text)
    return [language, pa.array(score, pa.float64()), pa.array(similarity.astype(float)), pa.array(rejected)]


def in_known_languages(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The rows of ``documents``, all columns unchanged, that ``identify_languages`` does not reject."""
    at = documents.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rejected = _judged(model, batch.column(at))[-1].to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(~rejected))
        release_memory()

    return documents.mapInArrow(keep, documents.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("held_out", is_held_out())
    model = fit_language_model(documents.where("not held_out"))
    return (identify_languages(documents, model)
            .select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "similarity", "rejected"))
