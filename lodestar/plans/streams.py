"""Streaming jobs over the raw tables: each drains what has arrived and returns the result.

The stream source is the table location itself, so rows added later (as new files)
become new micro-batches of the same query on the next run from the same checkpoint.
``files_per_trigger`` bounds a micro-batch: streams that merge into a table rewrite it for
each one, so fewer and larger batches cost less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.plans.retrieval import load_collections, stored_collections
from lodestar.session import work_path
from lodestar.sources.tables import read_latest, read_table, table_path
from lodestar.streaming import pipelines as P

FILES_PER_TRIGGER = 1000


def _paths(spark: SparkSession, name: str, out: str | None) -> tuple[str, str]:
    base = out or work_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def streaming_gold_reviews(spark: SparkSession, root: str, out: str | None = None,
                           files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    table, ckpt = _paths(spark, "stream_gold_reviews", out)
    reviews = P.stream_table(spark, table_path(root, "reviews"), "reviews", files_per_trigger=files_per_trigger)
    P._run(P.start_gold_reviews(reviews, read_table(spark, root, "listings"), table, ckpt))
    return spark.read.parquet(table)


def streaming_business_kpis(spark: SparkSession, root: str, out: str | None = None,
                            files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    table, ckpt = _paths(spark, "stream_kpis", out)
    reviews = P.stream_table(spark, table_path(root, "reviews"), "reviews", files_per_trigger=files_per_trigger)
    P._run(P.start_business_kpis(reviews, read_table(spark, root, "listings"), table, ckpt))
    return read_latest(spark, table, P.KPI_SCHEMA)


def streaming_chat_queries(spark: SparkSession, root: str, out: str | None = None,
                           files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    table, ckpt = _paths(spark, "stream_chat", out)
    turns = P.stream_table(spark, table_path(root, "chat_turns"), "chat_turns", files_per_trigger=files_per_trigger)
    P._run(P.start_chat_queries(turns, table, ckpt))
    return spark.read.schema(P.CHAT_OUT).parquet(table)


def streaming_question_retrieval(spark: SparkSession, root: str, out: str | None = None,
                                 files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    table, ckpt = _paths(spark, "stream_hits", out)
    collection = load_collections(spark, stored_collections(spark, root))
    questions = P.stream_table(spark, table_path(root, "questions"), "questions", files_per_trigger=files_per_trigger)
    P._run(P.start_question_retrieval(questions, collection, table, ckpt))
    schema = "query_id long, rank int, document_id string, document_type string, business_id string, score double"
    return P.read_all_versions_once(spark, table, schema)


def streaming_review_embeddings(spark: SparkSession, root: str, encoder=None,
                                out: str | None = None,
                                files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    table, ckpt = _paths(spark, "stream_vectors", out)
    reviews = P.stream_table(spark, table_path(root, "reviews"), "reviews", files_per_trigger=files_per_trigger)
    P._run(P.start_review_embeddings(reviews, read_table(spark, root, "listings"), table, ckpt, encoder))
    return read_latest(spark, table, P.VECTOR_STORE_SCHEMA).select("document_id", "business_id", "embedding")
