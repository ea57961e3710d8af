"""Gold documents on hand-made rows: categories, folded hours and features, defaults."""

from __future__ import annotations

from lodestar.operators import documents
from tests import handmade


def _by(rows, key):
    return {r[key]: r for r in rows}


def test_business_documents_edge_cases(spark):
    docs = _by(documents.business_documents(handmade.listings_df(spark)).collect(), "business_id")
    b1, b2, b3, b4 = docs["b1"], docs["b2"], docs["b3"], docs["b4"]
    assert b1.category_list == ["Noodles", " Soup"] and b1.primary_category == "Noodles"
    assert b4.primary_category == "" and "Primary Category: \n" in b4.document_text
    assert b2.hours == "Saturday: 8:0-13:0 | " and b2.business_features == "pricerange=2, "
    assert b3.hours == "" and b3.business_features == "" and b3.category_list is None
    assert "Operating Status: Closed" in b3.document_text
    assert b3.document_text.splitlines()[0] == "Business Name: Unknown"
    assert "Rating: N/A stars (0 reviews)" in b3.document_text
    assert "Location: , ,  " in b3.document_text
    assert "Coordinates: Lat 40.6884, Lon -75.2207" in b1.document_text
    assert b1.hours.endswith("Sunday: 9:0-17:0") and b1.business_features.endswith("wifi=u'free'")
    assert len(b1.document_text.split("\n")) == 10
    assert b4.business_features == "wifi='no'"


def test_review_documents_edge_cases(spark):
    docs = documents.review_documents(handmade.reviews_df(spark), handmade.listings_df(spark)).collect()
    by = _by(docs, "review_id")
    assert len(docs) == 7
    assert [by[r].sentiment for r in ["r1", "r2", "r3", "r4", "r5"]] == \
        ["positive", "positive", "neutral", "negative", "negative"]
    assert by["r7"].document_text.startswith("Review for Unknown Business (, )")
    assert by["r5"].review_length == 0 and by["r5"].document_text.endswith("Content: ")
    assert "Date: N/A" in by["r5"].document_text and "Review Rating: N/A stars" in by["r5"].document_text
    assert "Review Rating: 3.5 stars" in by["r4"].document_text
    assert by["r1"].primary_category == "Noodles"


def test_repeated_listing_doubles_reviews(spark):
    dup = handmade.listings_df(spark).unionByName(handmade.listings_df(spark).where("business_id = 'b2'"))
    docs = documents.review_documents(handmade.reviews_df(spark), dup)
    assert docs.where("review_id = 'r6'").count() == 2
    assert documents.review_documents(handmade.reviews_df(spark), dup, dedup_listings=True) \
        .where("review_id = 'r6'").count() == 1


def test_nan_stars_are_null(spark):
    import math
    rows = [dict(handmade.REVIEWS_ROWS[0], stars=math.nan)]
    from lodestar.sources.tables import REVIEWS
    d = documents.review_documents(spark.createDataFrame(rows, REVIEWS), handmade.listings_df(spark)).first()
    assert d.stars is None and d.sentiment == "negative" and "Review Rating: N/A stars" in d.document_text
