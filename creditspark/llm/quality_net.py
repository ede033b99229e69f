"""Document quality by a small byte-level convolutional network in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditspark.llm.learning_rows import is_held_out, sample_per_label
from creditspark.llm.text_batches import ragged_positions, release_memory, text_blocks, text_bytes

#: Bytes a filter sees, filters, bytes in a chunk, hidden units.
WIDTH, FILTERS, CHUNK, HIDDEN = 6, 16, 256, 16
#: Labelled documents that a model is fitted on, half of each label where there are enough.
SAMPLE_DOCUMENTS = 4000


def chunked(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole texts as chunks of ``CHUNK`` window starts, and each text's first chunk.

    Windows run on into the next chunk, so neighbouring chunks overlap by a
    filter's width.  Zero bytes fill a text's last chunk.
    """
    lengths = np.diff(offsets)
    chunks = np.maximum(1, -(-(lengths + WIDTH - 1) // CHUNK))
    first = np.concatenate([[0], np.cumsum(chunks)])
    padded = np.zeros(int(first[-1]) * CHUNK + WIDTH - 1, np.uint8)
    padded[ragged_positions(first[:-1] * CHUNK, lengths)] = data
    return padded, first


@dataclass
class QualityNet:
    """``filters[k, byte]`` is what a byte at place ``k`` of a window adds to each filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.filters, self.hidden, self.hidden_bias, self.out, self.out_bias]

    def responses(self, padded: np.ndarray) -> np.ndarray:
        """Filter responses as ``chunks x CHUNK x FILTERS``."""
        n = len(padded) - WIDTH + 1
        total = self.filters[0].take(padded[:n], axis=0)
        part = np.empty_like(total)
        for k in range(1, WIDTH):
            total += np.take(self.filters[k], padded[k:k + n], axis=0, out=part, mode="clip")
        return total.reshape(-1, CHUNK, FILTERS)

    def head(self, peaks: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pooled features, hidden layer and logit of each text from its chunks' highest responses."""
        means = np.add.reduceat(peaks, first[:-1], axis=0) / np.diff(first)[:, None]
        pooled = np.hstack([means, np.maximum.reduceat(peaks, first[:-1], axis=0)])
        hidden = np.tanh(pooled @ self.hidden + self.hidden_bias)
        return pooled, hidden, hidden @ self.out + self.out_bias

    def score(self, text: pa.Array) -> np.ndarray:
        """The probability that each whole text is of good quality."""
        scores = [np.zeros(0)]
        for _, _, data, offsets in text_blocks(text, 1 << 19, 2048):
            padded, first = chunked(data, offsets)
            step = 512  # chunks at a time: the responses fit a core's cache
            peaks = np.concatenate([
                np.maximum(self.responses(padded[a * CHUNK:min(a + step, int(first[-1])) * CHUNK + WIDTH - 1]).max(axis=1), 0)
                for a in range(0, int(first[-1]), step)])
            scores.append(1 / (1 + np.exp(-np.clip(self.head(peaks, first)[2].astype(float), -30, 30))))
        return np.concatenate(scores)


def _gradients(net: QualityNet, padded: np.ndarray, first: np.ndarray, label: np.ndarray,
               weight: np.ndarray) -> list[np.ndarray]:
    """Gradients of the weighted log loss; each pooled value passes its share to the window that set it."""
    responses = net.responses(padded)
    peak_at = responses.argmax(axis=1)
    highest = np.take_along_axis(responses, peak_at[:, None], axis=1)[:, 0]
    peaks = np.maximum(highest, 0)
    pooled, hidden, logit = net.head(peaks, first)
    d_logit = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label) * weight / weight.sum()
    d_hidden = np.outer(d_logit, net.out) * (1 - hidden ** 2)
    d_pooled = d_hidden @ net.hidden.T
    text = np.repeat(np.arange(len(label)), np.diff(first))
    d_peaks = d_pooled[text, :FILTERS] / np.diff(first)[text][:, None]
    top = peaks == pooled[text, FILTERS:]
    d_peaks += top * d_pooled[text, FILTERS:] / np.add.reduceat(top, first[:-1], axis=0)[text]
    d_peaks *= highest > 0
    d_filters = np.zeros_like(net.filters)
    window = np.arange(len(peaks))[:, None] * CHUNK + peak_at
    for k in range(WIDTH):
        np.add.at(d_filters[k], (padded[window + k], np.arange(FILTERS)[None, :]), d_peaks)
    d_filters[:, 0] = 0
    return [d_filters, pooled.T @ d_hidden, d_hidden.sum(axis=0), hidden.T @ d_logit, d_logit.sum()]


def fit_network(texts: list[str], labels: np.ndarray, weights: np.ndarray, passes: int = 10, batch: int = 32,
                rate: float = 0.01, seed: int = 7) -> QualityNet:
    """Train on whole texts with Adam; equal rows give equal networks."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    net = QualityNet(draw(WIDTH, 256, FILTERS), draw(2 * FILTERS, HIDDEN), np.zeros(HIDDEN, np.float32), draw(HIDDEN),
                     np.zeros((), np.float32))
    net.filters[:, 0] = 0
    slow, fast = [np.zeros_like(w) for w in net.weights()], [np.zeros_like(w) for w in net.weights()]
    steps, step = passes * -(-len(texts) // batch), 0
    for _ in range(passes):
        order = random.permutation(len(texts))
        for rows in (order[i:i + batch] for i in range(0, len(order), batch)):
            step += 1
            padded, first = chunked(*text_bytes(pa.array([texts[i] for i in rows], pa.large_string())))
            now = rate * (1 - step / (steps + 1))
            for w, g, m, v in zip(net.weights(), _gradients(net, padded, first, labels[rows], weights[rows]), slow, fast):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= (now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return net


def fit_quality_net(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    label_column: str = "quality", sample_documents: int = SAMPLE_DOCUMENTS) -> QualityNet:
    """Fit on about ``sample_documents`` labelled documents, weighted back to the labels' true shares.

    Labels other than 0 and 1, and labels without a document, teach nothing;
    null texts count as empty.  Without any label every score is 0.5 or so.
    """
    marked = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1)")
    sample, counts = sample_per_label(marked, "id", "label", sample_documents)
    # The sample's size is bounded by its parameter, so it may go to every executor.
    rows = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .join(F.broadcast(sample), "id").orderBy("id").toPandas())
    label = rows["label"].to_numpy(np.float32)
    share = {k: counts[k] / max((label == k).sum(), 1) for k in counts}
    weight = np.array([share[x] for x in label], np.float32)
    return fit_network(rows["text"].fillna("").tolist(), label, weight)


def score_quality(documents: DataFrame, net: QualityNet, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) for every row, from its whole text.

    Null and empty texts get the network's score of an empty text.  Repeated
    rows get equal results, other columns are not read, and an empty table gives
    no rows.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = net.score(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                                             ["id", "score", "predicted"])

    out = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        score, T.StructType([T.StructField("id", documents.schema[id_column].dataType),
                             T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]))
    return out.withColumnRenamed("id", id_column)


def of_good_quality(documents: DataFrame, net: QualityNet, text_column: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``documents``, all columns unchanged, whose text scores ``least`` or more."""
    at = documents.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(net.score(batch.column(at)) >= least))
        release_memory()

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled documents that are not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~is_held_out())
    return (score_quality(documents, fit_quality_net(documents, labels))
            .select("doc_id", is_held_out().alias("held_out"), "score", "predicted"))
