"""Keyword search over review documents: an inverted index, corpus statistics and BM25 scores.

Only the terms that requests ask for are looked up, so the index holds these and no others. A
request's filters are applied to its candidates alone: how common a term is, how many documents
there are and how long they are on average always describes the whole collection.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.search import (
    CANDIDATE_SCHEMA, CELLS, SCAN_REQUESTS, SCORE_DECIMALS, TYPE_ORDER, Best, Filters, _batches, _places, _scans, _union,
    in_few_tasks, request_filters, request_limits, search_keys, stored)
from lodestar.session import ship_package

TERM = r"[\p{L}\p{Nd}]+"
SATURATION = 1.2        # how fast further occurrences of a term stop counting
LENGTH_SHARE = 0.75     # how much of a document's length counts
DOCUMENTS = 32768       # documents scored at a time, fewer if they hold very many of the terms
DAMPING = 60            # how little the first places of a ranking stand out when two are merged


def terms(text: Column) -> Column:
    """The runs of letters or decimal digits of the lower-cased text."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM), F.lit(0))


INDEX_SCHEMA = ("document_id string, type_order int, business_id string, city_key string, rating double, sentiment_key string, "
                "{}length int, numbers array<int>, counts array<int>")


def _index_kernel(bc):
    """For each document the terms that were asked for, as numbers, and how often it has them."""

    def run(batches):
        asked = pa.array(bc.value, pa.string())
        for batch in batches:
            found = batch.column("terms")
            numbers = pc.index_in(found.flatten(), value_set=asked)
            rows = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy())
            known = numbers.is_valid().to_numpy(zero_copy_only=False)
            pairs, counts = np.unique(rows[known] * len(asked) + numbers.drop_null().to_numpy(), return_counts=True)
            ends = np.searchsorted(pairs, np.arange(len(found) + 1) * len(asked)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())) for values in (pairs % len(asked), counts)]
            kept = [name for name in batch.schema.names if name != "terms"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *lists], [*kept, "numbers", "counts"])

    return run


def build_index(documents: DataFrame, asked: list[str]) -> tuple[DataFrame, np.ndarray, int, float]:
    """The stored index, how many documents hold each term, the number of documents and their mean length.

    The index has a row for each document: the ``numbers`` of the terms in ``asked`` that it holds,
    their ``counts``, its ``length`` in terms, and what requests filter by. Texts are not shuffled:
    where ``documents`` have an ``ingested_at``, the newest of each id is chosen by its row of the index.
    """
    spark = documents.sparkSession
    ship_package(spark)
    versions = "ingested_at" in documents.columns
    schema = INDEX_SCHEMA.format("ingested_at timestamp, " if versions else "")
    # search_keys carries one column along: here the terms instead of a vector.
    found = documents.withColumn("embedding", terms(F.col("document_text")))
    counted = search_keys(found, ["ingested_at"] if versions else []).withColumnRenamed(
        "embedding", "terms").withColumn("length", F.size("terms"))
    index = counted.mapInArrow(_index_kernel(spark.sparkContext.broadcast(asked)), schema)
    if versions:
        index = index.groupBy("document_id").agg(F.max_by(F.struct(*index.columns), "ingested_at").alias("row")).select(
            "row.*").drop("ingested_at")
    index = stored(index, "term_index")
    number, mean = index.agg(F.count("*"), F.avg("length")).first()
    held = index.select(F.explode("numbers").alias("term")).groupBy("term").count().toArrow()
    holding = np.zeros(len(asked))
    holding[held["term"].to_numpy()] = held["count"].to_numpy()
    return index, holding, number, mean or 1.0


def _score_kernel(bc):
    """Add up the weights of the terms that each request shares with each document."""

    def run(batches):
        p = bc.value
        best, filters = Best(p["limits"]), Filters(p)
        for batch in _batches(batches, DOCUMENTS):
            numbers, counts = (batch.column(name).flatten().to_numpy() for name in ("numbers", "counts"))
            column = np.repeat(np.arange(batch.num_rows), batch.column("numbers").value_lengths().to_numpy())
            length = batch.column("length").to_numpy()[column]
            slowed = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * length / p["mean"])
            weight = p["rarity"][numbers] * (SATURATION + 1) * counts / (counts + slowed)
            held, line = np.unique(numbers, return_inverse=True)
            place = np.full(len(p["rarity"]), -1)
            place[held] = np.arange(len(held))
            width = max(CELLS // max(len(held), 1), 1)
            for start in range(0, batch.num_rows, width):
                part, own = batch.slice(start, width), (column >= start) & (column < start + width)
                weights = np.zeros((len(held), part.num_rows))
                weights[line[own], column[own] - start] = weight[own]
                _offer(best, filters, part, weights, place[p["terms"]], p["requests"])
        yield best.result(p["qids"])

    return run


def _offer(best: Best, filters: Filters, batch: pa.RecordBatch, weights: np.ndarray, line: np.ndarray, request: np.ndarray) -> None:
    """Score documents for the requests whose terms (``line`` of ``weights``, or -1) they hold."""
    review = TYPE_ORDER["review"]
    shared = line >= 0
    line, request = line[shared], request[shared]  # in order of the request, then of the term
    size = np.bincount(request, minlength=len(best.limits))
    first = np.cumsum(size) - size
    asking = filters.take(batch, review)
    asking = asking[size[asking] > 0]
    ids, places = batch.column("document_id").to_numpy(zero_copy_only=False), _places(batch.column("document_id"))
    short = weights.astype(np.float32)
    error = np.finfo(np.float32).eps * weights.max(initial=0)

    def exact(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Weights are added in order of the term, so that reruns agree in the last digit."""
        total = np.zeros(len(rows))
        for term in range(size[rows].max(initial=0)):
            more = np.flatnonzero(size[rows] > term)
            total[more] += weights[line[first[rows[more]] + term], columns[more]]
        return np.round(total, SCORE_DECIMALS)

    for rows, columns in filters.passing(asking):
        rows = rows[np.argsort(-size[rows], kind="stable")]  # those with further terms come first
        own, start = size[rows], np.cumsum(size[rows]) - size[rows]
        used, at = np.unique(line[np.repeat(first[rows] - start, own) + np.arange(own.sum())], return_inverse=True)
        held = short[used] if len(columns) == batch.num_rows else short[np.ix_(used, columns)]
        scores = held[at[start]]
        for term in range(1, own[0]):
            more = np.count_nonzero(own > term)
            scores[:more] += held[at[start[:more] + term]]
        slack = 10.0 ** -SCORE_DECIMALS + error * own * (own + 1)
        if (best.floor[rows, review] <= slack).any():
            np.copyto(scores, -np.inf, where=scores == 0)
        best.offer(review, rows, scores, slack, lambda i, j: exact(rows[i], j), ids, places, columns)


def text_search(questions: DataFrame, routed: DataFrame, documents: DataFrame,
                scan_requests: int = SCAN_REQUESTS) -> DataFrame:
    """(query_id, rank, document_id, score) of the k best reviews of each request by shared terms.

    One scan of the documents serves up to ``scan_requests`` requests. Each task keeps only the
    best documents of each request, so pairs of requests and documents are never stored.
    """
    spark = documents.sparkSession
    wanted = routed.where("searches_review AND k > 0").join(questions.select("query_id", "query_text"), "query_id").select(
        "query_id", F.array_sort(F.array_distinct(terms(F.col("query_text")))).alias("terms"), F.lit(0).alias("lim0"),
        F.col("k").alias("lim1"), F.lower("city_filter").alias("city_filter"), "min_stars_filter",
        F.lower("sentiment_filter").alias("sentiment_filter"), "business_filter").where(F.size("terms") > 0)
    parts = []
    for table in _scans(stored(wanted, "requests"), scan_requests, F.col("lim1").cast("bigint")):
        column = table.column("terms").combine_chunks()
        words = column.flatten().dictionary_encode()
        asked = words.dictionary.to_pylist()
        index, holding, number, mean = build_index(documents, asked)
        payload = request_filters(table) | {
            "limits": request_limits(table, len(TYPE_ORDER)), "mean": mean,
            "terms": words.indices.to_numpy(), "requests": np.repeat(np.arange(len(column)), column.value_lengths().to_numpy()),
            "rarity": np.log(1 + (number - holding + 0.5) / (holding + 0.5))}
        parts.append(in_few_tasks(index).mapInArrow(_score_kernel(spark.sparkContext.broadcast(payload)), CANDIDATE_SCHEMA))
    place = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "document_id")
    return _union(spark, parts, CANDIDATE_SCHEMA).withColumn("rank", F.row_number().over(place)).where(
        F.col("rank") <= F.col("lim")).select("query_id", "rank", "document_id", "score")


def merge_rankings(by_vector: DataFrame, by_text: DataFrame, limits: DataFrame, damping: int = DAMPING) -> DataFrame:
    """(query_id, rank, document_id, vector_rank, text_rank, score) of two rankings merged by place.

    A document scores 1 / (damping + place) in each list that holds it. ``limits`` has the
    number of hits ``k`` of each request.
    """
    places = lambda hits, name: hits.select("query_id", "document_id", F.col("rank").alias(name))
    both = places(by_vector, "vector_rank").join(places(by_text, "text_rank"), ["query_id", "document_id"], "full_outer")
    share = lambda name: F.coalesce(F.lit(1.0) / (damping + F.col(name)), F.lit(0.0))
    scored = both.withColumn("score", F.round(share("vector_rank") + share("text_rank"), 12)).join(limits, "query_id")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vector_rank").asc_nulls_last(), "document_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= F.col("k")).drop("k")
