"""Text, passage and hybrid search against plain Python versions of their rules."""

import math

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from lodestar.operators import search, text_search
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def passes(doc, routed):
    """Whether a document passes the filters of a request."""
    checks = [(routed.city_filter, lambda v: doc.city is not None and doc.city.lower() == v.lower()),
              (routed.min_stars_filter, lambda v: doc.rating is not None and doc.rating >= v)]
    if doc.document_type == "review":
        checks += [(routed.sentiment_filter, lambda v: doc.sentiment.lower() == v.lower()),
                   (routed.business_filter, lambda v: doc.business_id == v)]
    return all(value is None or check(value) for value, check in checks)


def test_one_list_is_enough_to_be_found(spark):
    ranked = lambda *rows: spark.createDataFrame(rows, "query_id long, document_id string, rank int")
    limits = spark.createDataFrame([(1, 3)], "query_id long, k int")
    hits = text_search.merge_rankings(ranked((1, "a", 1), (1, "b", 2)), ranked((1, "b", 1), (1, "c", 2), (1, "d", 1)), limits)
    assert [(r.document_id, r.vector_rank, r.text_rank) for r in hits.orderBy("rank").collect()] == [
        ("b", 2, 1), ("a", 1, None), ("d", None, 1)]


def test_text_search_stores_no_pairs_of_requests_and_documents(spark, small):
    """Every request and every document share a word; a task sends no more than the k best of each request."""
    count, n = 30, 400
    questions = spark.range(count).select(F.col("id").alias("query_id"), F.lit("the food").alias("query_text"))
    routed = questions.selectExpr("query_id", "true AS searches_review", "2 AS k", "string(null) AS city_filter",
                                  "double(null) AS min_stars_filter", "string(null) AS sentiment_filter", "string(null) AS business_filter")
    documents = spark.range(0, n, 1, 4).selectExpr(
        "format_string('d%04d', id) AS document_id", "'review' AS document_type", "'b' AS business_id", "'c' AS city",
        "5.0D AS rating", "'positive' AS sentiment", "concat('The food ', repeat('was ', int(id % 7))) AS document_text")
    index, holding, number, mean = text_search.build_index(documents, ["food", "the"])
    assert index.count() == number == n and holding.tolist() == [n, n]
    hits = text_search.text_search(questions, routed, documents, scan_requests=7).collect()
    assert {(r.query_id, r.rank, r.document_id) for r in hits} == {
        (q, rank, name) for q in range(count) for rank, name in ((1, "d0000"), (2, "d0007"))}


def test_the_newest_version_of_a_review_counts(spark):
    """Versions are told apart by their rows of the index, so that texts need no shuffle."""
    documents = spark.createDataFrame(
        [("a", "good food", 1), ("a", "food food", 2), ("a", "food food", 2), ("b", "good", 1)],
        "document_id string, document_text string, day int").selectExpr(
        "document_id", "document_text", "'review' AS document_type", "'b' AS business_id", "'c' AS city", "5.0D AS rating",
        "'positive' AS sentiment", "timestamp_seconds(day) AS ingested_at")
    index, holding, number, mean = text_search.build_index(documents, ["food", "good"])
    assert (number, mean, holding.tolist()) == (2, 1.5, [1, 1])
    assert {(r.document_id, *r.numbers, *r.counts) for r in index.collect()} == {("a", 0, 2), ("b", 1, 1)}
