"""Data-quality jobs: schema validation with quarantine, orphans, versions and corpus figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.text import nan_to_null


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check whose condition is true, NULL when none is."""
    out = F.lit(None).cast("string")
    for name, cond in reversed(checks):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def _bad_stars(c: str) -> Column:
    s = nan_to_null(c)
    return s.isNotNull() & ((s < 1) | (s > 5))


def listing_checks() -> Column:
    bid = F.col("business_id")
    return _first_failure([
        ("missing_id", bid.isNull() | (bid == "")),
        ("bad_is_open", ~F.coalesce(F.col("is_open").isin(0, 1), F.lit(False))),
        ("bad_stars", _bad_stars("stars")),
        ("bad_coordinates", ((F.col("latitude") < -90) | (F.col("latitude") > 90))
         | ((F.col("longitude") < -180) | (F.col("longitude") > 180))),
    ])


def review_checks() -> Column:
    rid, bid = F.col("review_id"), F.col("business_id")
    return _first_failure([
        ("missing_id", rid.isNull() | (rid == "") | bid.isNull() | (bid == "")),
        ("bad_stars", _bad_stars("stars")),
        # The UTC calendar day of the arrival time, whatever the session time zone.
        ("future_date", F.col("date") > F.date_from_unix_date(
            F.floor(F.unix_seconds(F.col("ingested_at")) / F.lit(86400)).cast("int"))),
    ])


def validate(df: DataFrame, reason: Column) -> DataFrame:
    """All input columns plus ``valid`` and ``reason`` (first failing check)."""
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def orphan_reviews(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Review rows whose business_id matches no listing row (exact comparison)."""
    ids = listings.select("business_id").distinct()
    return reviews.join(ids, "business_id", "left_anti")


def corpus_stats(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Corpus figures in one pass over per-business row counts.

    Listings and reviews are each reduced to one row per business_id (map-side partial
    counts), full-outer-joined on that key and folded into one row, so no table is
    scanned twice and no business ever sits whole in one task.
    """
    lc = listings.groupBy("business_id").agg(F.count(F.lit(1)).alias("lrows"))
    rc = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("rrows"))
    j = lc.join(rc, "business_id", "full_outer")
    listed, reviewed = F.col("lrows").isNotNull(), F.col("rrows").isNotNull()
    agg = j.agg(
        F.coalesce(F.sum("lrows"), F.lit(0)).cast("bigint").alias("business_documents"),
        F.coalesce(F.sum(F.col("rrows") * F.coalesce(F.col("lrows"), F.lit(1))), F.lit(0))
        .cast("bigint").alias("review_documents"),
        F.count_if(listed).alias("businesses"),
        F.count_if(listed & reviewed).alias("businesses_with_reviews"),
        F.coalesce(F.sum(F.when(~listed, F.col("rrows"))), F.lit(0)).cast("bigint").alias("orphan_reviews"),
        F.coalesce(F.sum("rrows"), F.lit(0)).cast("bigint").alias("_reviews"),
    )
    return agg.select("business_documents", "review_documents", "businesses",
                      "businesses_with_reviews", "orphan_reviews",
                      F.try_divide(F.col("_reviews").cast("double"), F.col("businesses"))
                      .alias("reviews_per_business"))


def document_preview(gold_business: DataFrame, gold_reviews: DataFrame, n: int = 5) -> DataFrame:
    """The n smallest document ids of each type with chosen columns."""
    cols = ["document_type", "document_id", "business_name", "document_text"]
    both = gold_business.select(*cols).unionByName(gold_reviews.select(*cols))
    w = Window.partitionBy("document_type").orderBy("document_id")
    ranked = both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(n))
    return ranked.select("document_type", "rank", "document_id", "business_name", "document_text")


def approx_distinct_reviewers(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL reviewers per business.

    The sketch is merged map-side, so the heaviest business costs one sketch per task.
    With ``rsd=0.01`` the relative standard deviation is 1%, keeping estimates well inside
    5% of the exact count; small sets fall in the sketch's linear-counting range, where
    estimates are within one of the exact count in practice (checked in the tests).
    """
    return reviews.groupBy("business_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("reviewers"))


def approx_length_quantiles(gold_reviews: DataFrame, qs=(0.5, 0.9, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate review-length percentiles per sentiment (Greenwald-Khanna sketches).

    ``accuracy`` 10,000 bounds the rank error by 1/10,000 of the rows, far inside the
    allowed 0.01.
    """
    agg = gold_reviews.groupBy("sentiment").agg(
        F.percentile_approx("review_length", list(qs), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return agg.select("sentiment", F.inline(pairs)).select(
        "sentiment", F.col("q").cast("double").alias("q"), F.col("v").cast("bigint").alias("value"))
