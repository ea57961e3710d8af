"""Keeping a stored gold review table current by merging new review rows.

The stored table holds one row per review_id: the gold document of the newest version
seen, with its ``ingested_at`` and the time of the write that produced it. A merge
takes the newest version per review_id of the incoming rows and replaces a stored row
only when the incoming version is newer, so merging the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.documents import latest_review_versions, review_documents

STORED_COLUMNS = ["document_id", "review_id", "business_id", "business_name", "stars", "sentiment",
                  "review_length", "document_text", "ingested_at", "last_updated"]
STORED_SCHEMA = ("document_id string, review_id string, business_id string, business_name string, "
                 "stars double, sentiment string, review_length bigint, document_text string, "
                 "ingested_at timestamp, last_updated timestamp")


def current_documents(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Gold documents of the newest version of each review (one listing row per business)."""
    latest = latest_review_versions(reviews).drop("versions", "copies")
    docs = review_documents(latest, listings, dedup_listings=True)
    return docs.join(latest.select("review_id", "ingested_at"), "review_id") \
        .select(*STORED_COLUMNS[:-1], F.current_timestamp().alias("last_updated"))


def merge_reviews(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored rows replaced by strictly newer incoming versions; new ids inserted."""
    s = stored.alias("s")
    u = updates.alias("u")
    j = s.join(u, F.col("s.review_id") == F.col("u.review_id"), "full_outer")
    take_new = F.col("s.review_id").isNull() | (
        F.col("u.review_id").isNotNull() & (F.col("u.ingested_at") > F.col("s.ingested_at")))
    return j.select(*[F.when(take_new, F.col(f"u.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
                      for c in STORED_COLUMNS])
