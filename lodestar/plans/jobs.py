"""Runnable jobs: each takes a session and the folder holding the raw tables.

A job reads the raw tables it needs with their declared schemas, runs the operators and
returns the result DataFrame. Jobs that persist a table write it under the shared
checkpoint folder of the session (``spark.checkpoint.dir``) and return it read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import chunking, comparisons, documents, insights, quality, sentiment
from lodestar.session import work_path
from lodestar.sources.tables import new_version, read_table, write_and_count, write_table

log = logging.getLogger("lodestar.jobs")


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _gold_business(spark, root, as_of=None) -> DataFrame:
    return documents.business_documents(_t(spark, root, "listings"), as_of)


def _gold_reviews(spark, root, as_of=None) -> DataFrame:
    return documents.review_documents(_t(spark, root, "reviews"), _t(spark, root, "listings"), as_of)


def _newest(spark, root, n, sentiment=None) -> DataFrame:
    """Gold documents of the reviews that can be among the n newest of their business."""
    newest = insights.newest_candidates(_t(spark, root, "reviews"), n, sentiment)
    return documents.review_documents(newest, _t(spark, root, "listings"))


# ---------------------------------------------------------------- gold build

def gold_business_documents(spark: SparkSession, root: str, out: str | None = None,
                            as_of=None) -> DataFrame:
    """Build the gold business table; return it read back.

    Every build is a new snapshot under ``out``, and the newest one is the current table.
    """
    out = new_version(spark, out or work_path(spark, "gold_business"))
    back, n = write_and_count(_gold_business(spark, root, as_of), out, sort_within=["business_id"])
    log.info("gold business rows written: %d", n)
    return back


def gold_review_documents(spark: SparkSession, root: str, out: str | None = None,
                          as_of=None) -> DataFrame:
    """Build the gold review table; return it read back.

    Every build is a new snapshot under ``out``, and the newest one is the current table.
    """
    out = new_version(spark, out or work_path(spark, "gold_review"))
    back, n = write_and_count(_gold_reviews(spark, root, as_of), out, sort_within=["business_id"])
    log.info("gold review rows written: %d", n)
    return back


def business_hours_features(spark: SparkSession, root: str) -> DataFrame:
    return documents.business_hours_features(_t(spark, root, "listings"))


def business_chunks(spark: SparkSession, root: str, size: int = 1000, overlap: int = 200,
                    out: str | None = None) -> DataFrame:
    chunks = chunking.business_chunks(_gold_business(spark, root), size, overlap)
    return write_table(chunks, out or work_path(spark, "business_chunks"))


def review_chunks(spark: SparkSession, root: str, size: int = 1000, overlap: int = 200,
                  out: str | None = None) -> DataFrame:
    chunks = chunking.review_chunks(_gold_reviews(spark, root), size, overlap)
    return write_table(chunks, out or work_path(spark, "review_chunks"))


def chunk_stats(spark: SparkSession, root: str) -> DataFrame:
    return chunking.chunk_stats(_gold_business(spark, root), _gold_reviews(spark, root))


def corpus_stats(spark: SparkSession, root: str) -> DataFrame:
    return quality.corpus_stats(_t(spark, root, "listings"), _t(spark, root, "reviews"))


def document_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return quality.document_preview(_gold_business(spark, root), _gold_reviews(spark, root), n)


# ---------------------------------------------------------------- insights

def business_kpis(spark: SparkSession, root: str) -> DataFrame:
    return insights.review_kpis(_t(spark, root, "reviews"), _t(spark, root, "listings"))


def business_kpis_by_name(spark: SparkSession, root: str) -> DataFrame:
    return insights.review_kpis_by_name(_t(spark, root, "reviews"), _t(spark, root, "listings"))


def sentiment_shares(spark: SparkSession, root: str) -> DataFrame:
    return insights.sentiment_shares(_t(spark, root, "listings"),
                                     business_kpis(spark, root))


def recent_praise(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    return insights.recent_praise(_newest(spark, root, n, "positive"), n=n)


def recent_complaints(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    return insights.recent_complaints(_newest(spark, root, n, "negative"), n=n)


def feedback_archive(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return insights.feedback_archive(_newest(spark, root, n), n=n)


def feedback_archive_by_name(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    named = _gold_reviews(spark, root).where(F.col("business_name").isNotNull())
    return insights.feedback_archive(named, key="business_name", n=n)


def latest_reviews(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return insights.latest_reviews(_newest(spark, root, n), n=n)


def all_business_dashboards(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Precompute and store the dashboard of every listed business."""
    dash = insights.all_business_dashboards(_t(spark, root, "listings"), _gold_reviews(spark, root))
    return write_table(dash, out or work_path(spark, "dashboards"), sort_within=["business_id"])


def chain_dashboards(spark: SparkSession, root: str) -> DataFrame:
    return insights.chain_dashboards(_gold_reviews(spark, root))


def owner_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return insights.owner_dashboard(_t(spark, root, "owner_asks"), _t(spark, root, "listings"),
                                    _gold_reviews(spark, root))


def business_rating_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly and twelve-month ratings of every business, to show if it gets better or worse."""
    return comparisons.rating_trends(_t(spark, root, "reviews"))


def complaint_terms(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The words that mark the complaints about every business."""
    return comparisons.complaint_terms(_t(spark, root, "reviews"), n)


def nearest_competitors(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """For every business, the open ones of its city whose profiles are most like its own."""
    located = comparisons.located_vectors(_t(spark, root, "listings"), _t(spark, root, "doc_vectors"))
    return comparisons.nearest_competitors(write_table(located, work_path(spark, "located")), n)


def business_profile_by_id(spark: SparkSession, root: str) -> DataFrame:
    return insights.business_profile_by_id(_t(spark, root, "owner_asks"), _gold_business(spark, root))


def business_profile_by_name(spark: SparkSession, root: str) -> DataFrame:
    return insights.business_profile_by_name(_gold_business(spark, root))


def top_businesses(spark: SparkSession, root: str, n: int = 300) -> DataFrame:
    return insights.top_businesses(_gold_business(spark, root), n)


def directory_search(spark: SparkSession, root: str, n: int = 300) -> DataFrame:
    return insights.directory_search(_t(spark, root, "search_terms"), _gold_business(spark, root), n)


def resolve_labels(spark: SparkSession, root: str, n: int = 300) -> DataFrame:
    return insights.resolve_labels(directory_search(spark, root, n))


def stored_review_count_drift(spark: SparkSession, root: str) -> DataFrame:
    return insights.stored_review_count_drift(_t(spark, root, "listings"), _t(spark, root, "reviews"))


# ---------------------------------------------------------------- quality

def _split_valid(df: DataFrame, name: str, spark: SparkSession, out: str | None) -> DataFrame:
    base = out or work_path(spark, name)
    df = df.persist()
    write_table(df.where("valid").drop("valid", "reason"), f"{base}/clean")
    write_table(df.where("NOT valid"), f"{base}/quarantine")
    return df


def silver_listing_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate listings; write clean rows and quarantined rows with their reason."""
    checked = quality.validate(_t(spark, root, "listings"), quality.listing_checks())
    checked = _split_valid(checked, "listings_checked", spark, out)
    return checked.select("business_id", "valid", "reason")


def silver_review_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate reviews; write clean rows and quarantined rows with their reason."""
    checked = quality.validate(_t(spark, root, "reviews"), quality.review_checks())
    checked = _split_valid(checked, "reviews_checked", spark, out)
    return checked.select("review_id", "ingested_at", "valid", "reason")


def orphan_review_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    orphans = quality.orphan_reviews(_t(spark, root, "reviews"), _t(spark, root, "listings"))
    orphans = orphans.select("review_id", "business_id", "ingested_at")
    return write_table(orphans, out or work_path(spark, "orphan_reviews"))


def review_latest_versions(spark: SparkSession, root: str) -> DataFrame:
    return documents.latest_review_versions(_t(spark, root, "reviews"))


def review_text_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """The sentiment of every review as its text has it, beside that of its stars."""
    return sentiment.text_sentiment(_t(spark, root, "reviews"))


def approx_distinct_reviewers(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_distinct_reviewers(_t(spark, root, "reviews"))


def approx_review_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_length_quantiles(_gold_reviews(spark, root))


def gold_review_upsert(spark: SparkSession, root: str, cutoff=None, out: str | None = None,
                       rerun: bool = True) -> DataFrame:
    """Initial load of reviews ingested up to ``cutoff``, then a merge of the later rows.

    The cutoff defaults to the approximate 80th percentile of ingested_at. The merge is
    run twice (as after a stop) to show it is idempotent; the final table is returned.
    """
    from lodestar.operators import upsert
    from lodestar.sources.tables import committed_versions, read_latest, write_version

    base = out or work_path(spark, "gold_review_store")
    reviews, listings = _t(spark, root, "reviews"), _t(spark, root, "listings")
    if cutoff is None:
        cutoff = reviews.agg(F.percentile_approx("ingested_at", 0.8)).first()[0]
    cut = F.lit(cutoff).cast("timestamp")
    if not committed_versions(spark, base):
        initial = upsert.current_documents(reviews.where(F.col("ingested_at") <= cut), listings)
        write_version(initial, base, 0)
    later = reviews.where(F.col("ingested_at") > cut)
    for _ in range(2 if rerun else 1):
        version = committed_versions(spark, base)[-1]
        stored = read_latest(spark, base, upsert.STORED_SCHEMA)
        merged = upsert.merge_reviews(stored, upsert.current_documents(later, listings))
        write_version(merged, base, version + 1)
    final = read_latest(spark, base, upsert.STORED_SCHEMA)
    return final.drop("ingested_at")
