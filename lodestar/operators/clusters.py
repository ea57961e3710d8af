"""Spherical k-means over a vector table, and an inverted-file (IVF) approximate search.

Clusters come from Spark ML's k-means with cosine distance: seeds are drawn from the whole
table, and iteration ends at a fixed point.

The IVF search reuses the centroids as a coarse quantiser: a request scores only the
documents of the clusters nearest to it, cutting the work by about nprobe / nlist while
keeping exact scores for the documents it does look at.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.vectors import l2_norm, unit
from lodestar.operators.search import (
    BATCH, BLOCK, CANDIDATE_SCHEMA, SCAN_REQUESTS, Best, Vectors, _batches, _matrix, _places, _scans, _union, in_few_tasks, stored)
from lodestar.session import ship_package


def unit_vectors(doc_vectors: DataFrame) -> DataFrame:
    """Distinct documents with a non-NULL, non-zero vector, scaled to unit length."""
    v = doc_vectors.where(F.col("embedding").isNotNull()).dropDuplicates(["document_id"])
    n = l2_norm("embedding")
    return v.where(n > 0).select("document_id", unit("embedding").alias("embedding"))


class NotSettled(RuntimeError):
    """K-means did not reach a fixed point."""


def _assign_kernel(bc):
    def run(batches):
        C = bc.value
        d = C.shape[1]
        for rb in _batches(batches, BLOCK):
            X = _matrix(rb.column("embedding"), d)
            S = X @ C.T
            a = np.argmax(S, axis=1)
            yield pa.RecordBatch.from_pydict({
                "document_id": rb.column("document_id"),
                "cluster": pa.array(a, pa.int32()),
                "similarity": pa.array(S[np.arange(len(a)), a], pa.float64()),
            })
    return run


def spherical_kmeans(vecs: DataFrame, k: int = 16, max_iter: int = 1000, seed: int = 7,
                     tol: float = 1e-14) -> np.ndarray:
    """Unit centroids (at most k rows) of a fixed point of spherical k-means.

    ``vecs`` holds unit vectors in ``embedding``. Fewer than k distinct vectors give fewer
    centroids. Centroids have settled when none moves by more than ``tol`` in cosine distance,
    by default rounding only; not settling within ``max_iter`` rounds is an error.
    """
    if vecs.isEmpty():
        return np.zeros((0, 1))
    rows = vecs.select(array_to_vector(F.col("embedding").cast("array<double>")).alias("features"))
    model = KMeans(k=max(k, 2), distanceMeasure="cosine", tol=tol, maxIter=max_iter, seed=seed).fit(rows)
    if model.summary.numIter >= max_iter:
        raise NotSettled(f"k-means has not settled after {max_iter} rounds")
    centres = np.array(model.clusterCenters())
    return centres / np.linalg.norm(centres, axis=1, keepdims=True)


def assign_clusters(spark: SparkSession, vecs: DataFrame, centroids: np.ndarray) -> DataFrame:
    """document_id, cluster (nearest centroid) and similarity to it."""
    ship_package(spark)
    bc = spark.sparkContext.broadcast(centroids)
    return vecs.select("document_id", "embedding").mapInArrow(
        _assign_kernel(bc), "document_id string, cluster int, similarity double")


def topic_clusters(spark: SparkSession, doc_vectors: DataFrame, k: int = 16, **kw) -> DataFrame:
    vecs = unit_vectors(doc_vectors)
    C = spherical_kmeans(vecs, k, **kw)
    return assign_clusters(spark, vecs, C)


# ---------------------------------------------------------------- IVF search

def _ivf_kernel(bc):
    """Score the documents of each cluster for the requests that probe it; only the best are kept."""

    def run(batches):
        p = bc.value
        best, vectors = Best(p["k"][:, None]), Vectors(p["Q"])
        for rb in _batches(batches, BATCH):
            X = _matrix(rb.column("embedding"), p["Q"].shape[1])
            cl = rb.column("cluster").to_numpy(zero_copy_only=False)
            ids, places = rb.column("document_id").to_numpy(zero_copy_only=False), _places(rb.column("document_id"))
            for c in np.unique(cl):
                # Cluster -1 holds vectors off the unit sphere; every request scans it.
                asking = np.flatnonzero((p["k"] > 0) & (True if c < 0 else p["probes"][:, c]))
                own = np.flatnonzero(cl == c)
                vectors.take(X[own])
                for start in range(0, len(asking), BLOCK):
                    rows = asking[start:start + BLOCK]
                    best.offer(0, rows, vectors.products(rows), vectors.slack(rows),
                               lambda i, j: vectors.exact(rows[i], j), ids[own], places[own])
        yield best.result(p["qids"])

    return run


def _probes(Q: np.ndarray, centroids: np.ndarray, sizes: np.ndarray, k: np.ndarray, nprobe: int) -> np.ndarray:
    """Which clusters each request looks at: the ``nprobe`` nearest, and more until they hold k documents."""
    out = np.zeros((len(Q), len(centroids)), dtype=bool)
    for start in range(0, len(Q), BLOCK):
        rows = slice(start, start + BLOCK)
        order = np.argsort(-(Q[rows] @ centroids.T), axis=1, kind="stable")
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        np.put_along_axis(out[rows], order, (np.arange(len(centroids)) < nprobe) | (before < k[rows, None]), axis=1)
    return out


def ivf_search(spark: SparkSession, questions: DataFrame, index: DataFrame, centroids: np.ndarray,
               sizes: dict[int, int], nprobe: int, default_k: int = 5) -> DataFrame:
    """Approximate top-k per question over an IVF index (document_id, cluster, embedding).

    A question probes its ``nprobe`` nearest clusters, and more in order of nearness
    until the probed clusters hold at least k documents, so it always gets min(k, N)
    rows. Documents in cluster -1 (vectors off the unit sphere, whose dot products are
    not ranked by direction alone) are scanned for every question. Scores are exact dot
    products of the documents looked at.
    """
    ship_package(spark)
    q = questions.select("query_id", "query_vector",
                         F.greatest(F.coalesce("top_k", F.lit(default_k)), F.lit(0)).alias("k"))
    m = len(centroids)
    size_arr = np.array([sizes.get(i, 0) for i in range(m)])
    always = sizes.get(-1, 0)
    parts = []
    for t in _scans(stored(q, "requests"), SCAN_REQUESTS, F.col("k").cast("bigint")):
        Q = _matrix(t.column("query_vector").combine_chunks(), centroids.shape[1])
        kk = t.column("k").to_numpy().astype(np.int64)
        payload = {"qids": t.column("query_id").to_numpy(), "Q": Q, "k": kk,
                   "probes": _probes(Q, centroids, size_arr, kk - always, nprobe)}
        bc = spark.sparkContext.broadcast(payload)
        parts.append(in_few_tasks(index.select("document_id", "cluster", "embedding")).mapInArrow(_ivf_kernel(bc), CANDIDATE_SCHEMA))
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "document_id")
    ranked = _union(spark, parts, CANDIDATE_SCHEMA).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("lim"))
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "document_id", "score")
