"""Conversation rewriting and the request tables of the consumer and owner assistants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def conversation_queries(turns: DataFrame) -> DataFrame:
    """Search query of every user turn: previous user text, a space, this text.

    Repeated rows count once; assistant and system turns neither produce a query nor
    bridge two user turns. Texts are used verbatim.
    """
    users = turns.dropDuplicates(["conv_id", "turn"]).where(F.col("role") == "user")
    w = Window.partitionBy("conv_id").orderBy("turn")
    prev = F.lag("text").over(w)
    return users.select("conv_id", "turn",
                        F.when(prev.isNull(), F.col("text"))
                        .otherwise(F.concat(prev, F.lit(" "), F.col("text"))).alias("search_query"),
                        *[c for c in ("text", "city", "min_rating") if c in turns.columns])


def request_key(*cols: str):
    """A 64-bit request id derived from the columns that identify a request."""
    return F.xxhash64(*cols)


def consumer_requests(queries: DataFrame, k: int = 4) -> DataFrame:
    """Retrieval requests of chat turns: both collections, k hits, the turn's preferences.

    A blank city means no city filter; a rating threshold of 1.0 or less means none.
    """
    if not 1 <= k <= 10:
        raise ValueError("k must be between 1 and 10")
    city = F.nullif(F.trim(F.col("city")), F.lit(""))
    return queries.select(
        request_key("conv_id", "turn").alias("query_id"), "conv_id", "turn",
        F.col("search_query").alias("query_text"), F.lit("all").alias("doc_type"),
        city.alias("city"),
        F.when(F.col("min_rating") > 1.0, F.col("min_rating")).alias("min_stars"),
        F.lit(None).cast("string").alias("sentiment"), F.lit(None).cast("string").alias("business_id"),
        F.lit(k).cast("int").alias("top_k"), "text")


def owner_requests(asks: DataFrame, listings: DataFrame, k: int = 6) -> DataFrame:
    """Retrieval requests of owner questions: the business's reviews, its name prefixed."""
    names = listings.dropDuplicates(["business_id"]).select("business_id", F.col("name").alias("_name"))
    j = asks.join(names, "business_id", "left")
    q = F.when(F.col("_name").isNull(), F.col("question")) \
        .otherwise(F.concat(F.col("_name"), F.lit(" "), F.col("question")))
    return j.select(F.col("ask_id").alias("query_id"), "ask_id", q.alias("query_text"),
                    F.lit("review").alias("doc_type"), F.lit(None).cast("string").alias("city"),
                    F.lit(None).cast("double").alias("min_stars"), F.lit(None).cast("string").alias("sentiment"),
                    "business_id", F.lit(k).cast("int").alias("top_k"))
