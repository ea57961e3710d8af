"""Document quality from a convolutional network over the bytes of whole texts.

Each byte has a small learned vector. Learned filters read overlapping chunks of bytes from
the first to the last, each filter keeps its strongest response in the whole document, and
one logistic unit combines them into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import held_out, labelled_sample, map_batches, read, ship_package, slices

DEPTH, WIDTH, STRIDE, FILTERS = 6, 12, 3, 24
PER_CLASS = 1200        # labelled documents of each class that the fit reads at most
GOOD = 0.7              # lowest score predicted as good
PIECE = 1 << 17         # bytes whose chunks are held at a time


@dataclass
class ByteNetwork:
    """Parameters: byte vectors, filters with their offsets, and the logistic unit."""

    vectors: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int) -> ByteNetwork:
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        return cls(draw(256, DEPTH) * 8, draw(WIDTH * DEPTH, FILTERS), np.zeros(FILTERS, np.float32),
                   draw(FILTERS), np.zeros(1, np.float32))

    def chunks(self, data: np.ndarray) -> np.ndarray:
        """Chunks of ``WIDTH`` bytes, ``STRIDE`` apart, as rows; ``data`` has full chunks."""
        flat = self.vectors[data].ravel()
        count = (len(data) - WIDTH) // STRIDE + 1
        return np.lib.stride_tricks.as_strided(
            flat, (count, WIDTH * DEPTH), (STRIDE * DEPTH * flat.itemsize, flat.itemsize), writeable=False)

    def strongest(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in the document, and the byte it starts at."""
        padded = _padded(data)
        best = np.full(FILTERS, -np.inf, np.float32)
        where = np.zeros(FILTERS, np.int64)
        for start in range(0, len(padded) - WIDTH + 1, PIECE // STRIDE * STRIDE):
            found = self.chunks(padded[start:start + PIECE // STRIDE * STRIDE + WIDTH - STRIDE]) @ self.filters
            at = found.argmax(axis=0)
            top = found[at, np.arange(FILTERS)]
            better = top > best
            best[better], where[better] = top[better], start + at[better] * STRIDE
        return best, where

    def score(self, data: bytes | None) -> float:
        """Probability that the document is good."""
        best, _ = self.strongest(data or b"")
        return float(1 / (1 + np.exp(-(np.maximum(best + self.offsets, 0) @ self.weights + self.bias[0]))))


def _padded(data: bytes) -> np.ndarray:
    """The bytes with zeros behind them up to the end of the last chunk."""
    extra = max(WIDTH - len(data), -(len(data) - WIDTH) % STRIDE)
    return np.frombuffer(data + bytes(extra), np.uint8)


def fit(texts: list[bytes], labels: list[int], epochs: int = 12, seed: int = 7,
        batch: int = 32, rate: float = 0.01) -> ByteNetwork:
    """Fit the network to labelled texts with Adam; the same input gives the same network."""
    net, random = ByteNetwork.fresh(seed), np.random.default_rng(seed)
    values = [net.vectors, net.filters, net.offsets, net.weights, net.bias]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    padded, target, step = [_padded(t) for t in texts], np.array(labels, np.float32), 0
    total = epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for rows in np.array_split(order, -(-len(order) // batch)):
            slopes = [np.zeros_like(v) for v in values]
            for row in rows:
                best, where = net.strongest(texts[row])
                active = np.maximum(best + net.offsets, 0)
                error = 1 / (1 + np.exp(-(active @ net.weights + net.bias[0]))) - target[row]
                slopes[3] += error * active
                slopes[4] += error
                back = error * net.weights * (active > 0)
                taken = padded[row][where[:, None] + np.arange(WIDTH)]
                slopes[1] += (net.vectors[taken].reshape(FILTERS, -1) * back[:, None]).T
                slopes[2] += back
                np.add.at(slopes[0], taken, (net.filters * back).T.reshape(FILTERS, WIDTH, DEPTH))
            step += 1
            pace = rate * (1 - step / (total + 1))
            for value, slope, m, v in zip(values, slopes, first, second):
                slope /= len(rows)
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                value -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ByteNetwork:
    """Fit on at most ``per_class`` labelled documents of each class, none of them held out.

    Without poor examples every document scores 1, without good ones 0.
    """
    rows = labelled_sample(docs, labels, "quality", per_class).select("doc_id", "data", "label").collect()
    rows.sort(key=lambda row: (row.doc_id, row.data))
    found = {row.label for row in rows}
    if len(found) < 2:
        net = ByteNetwork.fresh(0)
        net.weights[:], net.bias[:] = 0, -100 if found == {0} else 100
        return net
    return fit([bytes(row.data) for row in rows], [row.label for row in rows])


def quality_scores(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """(doc_id, score) of every document, from all bytes of its text; null counts as empty.

    No shuffle: each task scores the documents that it reads. Repeated rows are scored
    alike, an empty table gives no rows, and other columns are not read.
    """
    def run(batches):
        for batch in slices(batches, "data"):
            scores = pa.array([net.score(x.as_py()) for x in batch["data"]], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    narrow = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("data"))
    return map_batches(narrow, run, "doc_id bigint, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents: probability, and 1 for those of at least ``GOOD``."""
    docs = read(spark, folder, "documents")
    net = fit_quality(docs, read(spark, folder, "labels"))
    return quality_scores(docs, net).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """The documents that the network predicts as good, with all their columns. No shuffle."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(net.score)

    return docs.where(score(F.coalesce(F.col("text"), F.lit("")).cast("binary")) >= GOOD)
