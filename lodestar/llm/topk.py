"""Exact top-k inner products by sorted lists that are only read in order.

For every component, a tile of vectors has a list sorted by value; a query reads it from the
end that its own component prefers. What has been read gives each vector a lower and an upper
bound of its score. Reading goes on, deeper each time, until no vector outside the best k can
still reach them; the vectors left then get their final scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import map_batches, read, saved, spread

TILE = 8192             # vectors whose lists are read together
BLOCK = 256             # queries that read them together
ASKING = 2048           # queries that a tile meets each time it is sent to a task
SCALE = 64              # components count in steps of 1 / SCALE
K = 20


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
         k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) of each query's k highest scores among ``rows``, but itself.

    Ties go to the smaller id. All matrices hold whole numbers.
    """
    width = max(queries.shape[1], rows.shape[1])
    queries, rows = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, rows))
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * width
    kind = np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64
    weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(kind)
    lists = np.sort(rows, axis=0)
    place = np.empty_like(rows)  # of each vector in the list of each component
    np.put_along_axis(place, np.argsort(rows, axis=0, kind="stable"), np.arange(len(rows))[:, None], axis=0)
    worst = -np.inf if kind is not np.int64 else np.iinfo(np.int64).min
    depth = max(k + 1, len(rows) // 16)
    while True:
        depth = min(depth, len(lists))
        low, high = lists[depth - 1], lists[-depth]  # last values read from either end
        from_top, from_bottom = place >= len(lists) - depth, place < depth
        bounds = [np.hstack([np.where(from_top, rows, top), np.where(from_bottom, rows, bottom)]).astype(kind)
                  for top, bottom in ((lists[0], lists[-1]), (high, low))]
        own = query_ids[:, None] == ids
        lower = weights @ bounds[0].T
        lower[own] = worst
        if depth == len(lists):
            break
        if len(ids) > k + 1:
            least = np.partition(lower, len(ids) - k, axis=1)[:, len(ids) - k]
            able = ((weights @ bounds[1].T >= least[:, None]) & ~own).any(axis=0)
            rows, ids, place = rows[able], ids[able], place[able]
        depth = len(lists) if len(ids) <= 2 * k * len(queries) // 8 else depth * 4
    out = []
    for row, scores in enumerate(lower):
        least = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) > k else scores.min(initial=0)
        able = np.flatnonzero((scores >= least) & ~own[row])
        first = able[np.argsort(-scores[able], kind="stable")[:k]]
        out.append((np.full(len(first), query_ids[row]), ids[first], scores[first].astype(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*out))


def quantized(vector: Column, scale: int = SCALE) -> Column:
    """Components as whole steps, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _packed(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Vectors in arrays of about ``size``, numbered by ``name`` from 0, and how many arrays there are."""
    parts = max(1, -(-vectors.count() // size))
    packed = vectors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(name)).agg(
        F.collect_list("vec_id").alias(f"{name}_ids"), F.collect_list("steps").alias(f"{name}_rows"))
    return packed, parts


def top_scores(vectors: DataFrame, queries: Column, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other vectors of each query row.

    ``queries`` is a condition on ``vec_id`` that says which rows of ``vectors`` ask. Vectors that are null,
    or hold null or non-finite components, take no part; shorter vectors count as filled up
    with zeros. Scores are whole and exact below 2^63, ties go to the smaller vec_id. Fewer
    than k others give fewer ranks. Rows that share a vec_id count once, with the vector that
    is first in order; rows with the id of the query never answer it. Every
    query meets every vector, in blocks, so the work grows with queries times vectors.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = saved(vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
                  .select(F.col("vec_id").cast("bigint"), quantized(F.col("embedding")).alias("steps"))
                  .groupBy("vec_id").agg(F.min("steps").alias("steps")))
    blocks, asked = _packed(valid.where(queries), ASKING, "block")
    tiles, held = _packed(valid, TILE, "tile")
    tiles = tiles.select("*", F.explode(F.sequence(F.lit(0), F.lit(asked - 1))).alias("block"))

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                ids, asking = (batch[n][row].values.to_numpy() for n in ("tile_ids", "block_ids"))
                tile, block = (_matrix(batch[n][row].values) for n in ("tile_rows", "block_rows"))
                for at in range(0, len(asking), BLOCK):
                    found = best(block[at:at + BLOCK], asking[at:at + BLOCK], tile, ids, k)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    pairs = tiles.join(saved(blocks), "block").select("tile_ids", "tile_rows", "block_ids", "block_rows")
    found = map_batches(spread(pairs, asked * held), run, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best others for each embedding whose id is divisible by 20."""
    return top_scores(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
