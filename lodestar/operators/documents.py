"""Gold documents: listings and reviews rendered as searchable text with metadata.

Both builders are single projections over the raw rows (plus one left join for reviews);
no rows are filtered or de-duplicated, so repeated raw rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.text import NA, fmt_double, nan_to_null, or_default
from lodestar.sources.tables import DAYS, FEATURE_COLUMNS


def _fold(parts: list[tuple[str, str, str]]) -> Column:
    """Concatenate ``prefix + value + sep`` for each non-NULL value; NULL values give nothing.

    A missing last value therefore leaves the previous separator dangling, and all-NULL
    gives an empty string.
    """
    return F.concat(*[F.coalesce(F.concat(F.lit(prefix), F.col(c), F.lit(sep)), F.lit(""))
                      for prefix, c, sep in parts])


def hours_text() -> Column:
    """Monday..Sunday as 'Day: value', each followed by ' | ' except Sunday."""
    return _fold([(f"{d.capitalize()}: ", f"hours_{d}", " | " if d != "sunday" else "")
                  for d in DAYS])


def features_text() -> Column:
    """The seven listing attributes as 'key=value', each followed by ', ' except wifi."""
    return _fold([(f"{key}=", c, ", " if key != "wifi" else "") for key, c in FEATURE_COLUMNS])


def business_hours_features(listings: DataFrame) -> DataFrame:
    """One row per listing row with the folded hours and feature texts."""
    return listings.select("business_id", hours_text().alias("hours"),
                           features_text().alias("business_features"))


def category_list(categories: Column) -> Column:
    """Categories split at ',' with items kept untrimmed."""
    return F.split(categories, ",")


def primary_category(categories: Column) -> Column:
    """First comma item trimmed of spaces; NULL categories give NULL."""
    return F.trim(F.get(F.split(categories, ","), 0))


def _as_of(as_of) -> Column:
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp")


def business_documents(listings: DataFrame, as_of=None) -> DataFrame:
    """The gold business table: metadata plus a ten-line profile text per listing row."""
    stars = nan_to_null("stars")
    cats = F.col("categories")
    primary = primary_category(cats)
    hours = hours_text()
    features = features_text()
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("Business Name: "), or_default("name", "Unknown")),
        F.concat(F.lit("Primary Category: "), F.coalesce(primary, F.lit(NA))),
        F.concat(F.lit("Categories: "), or_default(cats, NA)),
        F.concat(F.lit("Location: "), or_default("address", ""), F.lit(", "),
                 or_default("city", ""), F.lit(", "), or_default("state", ""), F.lit(" "),
                 or_default("postal_code", "")),
        F.concat(F.lit("Coordinates: Lat "), F.coalesce(fmt_double("latitude"), F.lit(NA)),
                 F.lit(", Lon "), F.coalesce(fmt_double("longitude"), F.lit(NA))),
        F.concat(F.lit("Rating: "), F.coalesce(fmt_double(stars), F.lit(NA)), F.lit(" stars ("),
                 F.coalesce(F.col("review_count").cast("string"), F.lit("0")), F.lit(" reviews)")),
        F.concat(F.lit("Price Range: "), or_default("attributes_restaurantspricerange2", NA)),
        F.concat(F.lit("Operating Status: "),
                 F.when(F.col("is_open") == 1, F.lit("Open")).otherwise(F.lit("Closed"))),
        F.concat(F.lit("Hours: "), hours),
        F.concat(F.lit("Features: "), features),
    )
    return listings.select(
        F.concat(F.lit("doc_biz_"), F.col("business_id")).alias("document_id"),
        "business_id",
        F.col("name").alias("business_name"),
        "address", "city", "state", "postal_code", "latitude", "longitude",
        primary.alias("primary_category"),
        category_list(cats).alias("category_list"),
        stars.alias("business_rating"),
        "review_count",
        F.col("attributes_restaurantspricerange2").alias("price_range"),
        "is_open",
        hours.alias("hours"),
        features.alias("business_features"),
        text.alias("document_text"),
        F.lit("business").alias("document_type"),
        _as_of(as_of).alias("last_updated"),
    )


def sentiment_of(stars: Column) -> Column:
    """'positive' for stars >= 4, 'neutral' for exactly 3, 'negative' otherwise (NULL too)."""
    return (F.when(stars >= 4, F.lit("positive"))
            .when(stars == 3, F.lit("neutral"))
            .otherwise(F.lit("negative")))


def listing_dimension(listings: DataFrame) -> DataFrame:
    """The listing columns a review document needs, keyed by business_id."""
    return listings.select("business_id", F.col("name").alias("business_name"), "city",
                           "state", primary_category(F.col("categories")).alias("primary_category"))


def review_documents(reviews: DataFrame, listings: DataFrame, as_of=None,
                     dedup_listings: bool = False, keep: list[str] | None = None) -> DataFrame:
    """The gold review table: every review row left-joined to its listing row(s).

    Orphan reviews stay once with NULL listing fields; a repeated listing row doubles its
    reviews unless ``dedup_listings`` keeps one listing row per business_id (repeated
    listing rows are identical copies). The listing side is a narrow projection, so the
    planner broadcasts it when its measured size allows and otherwise shuffles both
    sides by business_id, with adaptive skew handling for the most-reviewed business.
    ``keep`` names further columns of the reviews to carry along.
    """
    dim = listing_dimension(listings)
    if dedup_listings:
        dim = dim.dropDuplicates(["business_id"])
    joined = reviews.join(dim, "business_id", "left")
    stars = nan_to_null("stars")
    sentiment = sentiment_of(stars)
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("Review for "), or_default("business_name", "Unknown Business"), F.lit(" ("),
                 or_default("city", ""), F.lit(", "), or_default("state", ""), F.lit(")")),
        F.concat(F.lit("Category: "), or_default("primary_category", NA)),
        F.concat(F.lit("Review Rating: "), F.coalesce(fmt_double(stars), F.lit(NA)), F.lit(" stars")),
        F.concat(F.lit("Date: "), F.coalesce(F.date_format("date", "yyyy-MM-dd"), F.lit(NA))),
        F.concat(F.lit("Sentiment: "), sentiment),
        F.concat(F.lit("Content: "), or_default("text", "")),
    )
    return joined.select(
        F.concat(F.lit("doc_rev_"), F.col("review_id")).alias("document_id"),
        "review_id", "business_id", "user_id", "business_name", "city", "state",
        "primary_category",
        F.col("date").alias("review_date"),
        stars.alias("stars"),
        sentiment.alias("sentiment"),
        F.char_length(F.coalesce(F.col("text"), F.lit(""))).cast("bigint").alias("review_length"),
        text.alias("document_text"),
        F.lit("review").alias("document_type"),
        _as_of(as_of).alias("last_updated"),
        *(keep or []),
    )


def latest_review_versions(reviews: DataFrame) -> DataFrame:
    """One row per review_id: the version with the largest ingested_at.

    Whole rows pass through the aggregation, which sorts, as rows hold text. They are spread by
    review_id first, so that they are sorted once, and not by the few tasks that read a large file.
    """
    cols = [c for c in reviews.columns]
    agg = reviews.repartition("review_id").groupBy("review_id").agg(
        F.max_by(F.struct(*cols), F.col("ingested_at")).alias("_row"),
        F.count_distinct("ingested_at").alias("versions"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select(*[F.col("_row")[c].alias(c) for c in cols], "versions", "copies")


def business_collection(listings: DataFrame, as_of=None) -> DataFrame:
    """One gold business document per business_id (repeated listing rows are copies)."""
    return business_documents(listings.dropDuplicates(["business_id"]), as_of)


def review_collection(reviews: DataFrame, listings: DataFrame, as_of=None) -> DataFrame:
    """One gold review document per review_id, from its newest version."""
    latest = latest_review_versions(reviews).drop("versions", "copies")
    return review_documents(latest, listings, as_of, dedup_listings=True)
