"""Small hand-made tables (all rows made up for the tests) covering the edge cases.

Four businesses and seven reviews; vectors are 2-dimensional so a row's score against
the query vector (1, 0) is its first component.
"""

from __future__ import annotations

import datetime as dt

from lodestar.sources.tables import DAYS, FEATURE_COLUMNS, LISTINGS, REVIEWS

T0 = dt.datetime(2023, 1, 1)


def listing(business_id, name=None, city=None, state=None, categories=None, stars=None,
            review_count=None, is_open=1, hours=None, attrs=None, **extra):
    row = {"business_id": business_id, "name": name, "address": extra.get("address"),
           "city": city, "state": state, "postal_code": extra.get("postal_code"),
           "latitude": extra.get("latitude"), "longitude": extra.get("longitude"),
           "categories": categories, "stars": stars, "review_count": review_count, "is_open": is_open}
    for d in DAYS:
        row[f"hours_{d}"] = (hours or {}).get(d)
    for key, c in FEATURE_COLUMNS:
        row[c] = (attrs or {}).get(key)
    return row


ALL_HOURS = {d: "9:0-17:0" for d in DAYS}
ALL_ATTRS = {"creditcards": "True", "parking": "{'lot': True}", "pricerange": "2", "delivery": "False",
             "takeout": "True", "outdoorseating": "False", "wifi": "u'free'"}

BUSINESSES = [
    listing("b1", "Corner Noodle", "Easton", "PA", "Noodles, Soup", 4.5, 30, 1, ALL_HOURS, ALL_ATTRS,
            address="1 Main St", postal_code="18042", latitude=40.6884, longitude=-75.2207),
    listing("b2", "Corner Noodle", "Easton", "PA", "Noodles", 3.0, 10, 1, {"saturday": "8:0-13:0"},
            {"pricerange": "2"}),
    listing("b3", is_open=0),
    listing("b4", "100% Juice", "Reno", "NV", "", 5.0, 10, 1, {"sunday": "10:0-14:0"}, {"wifi": "'no'"}),
]

VECTORS = {
    "doc_biz_b1": [1.0, 0.0], "doc_biz_b2": [0.6, 0.8], "doc_biz_b3": [0.0, 1.0], "doc_biz_b4": [-1.0, 0.0],
    "doc_rev_r1": [0.28, 0.96], "doc_rev_r2": [0.0, 1.0], "doc_rev_r3": [-0.6, 0.8],
    "doc_rev_r4": [-0.8, 0.6], "doc_rev_r5": [-1.0, 0.0], "doc_rev_r6": [1.0, 0.0], "doc_rev_r7": [0.8, 0.6],
}


def review(rid, bid, stars, date, text="Good food."):
    return {"review_id": rid, "business_id": bid, "user_id": "u" + rid, "date": date, "stars": stars,
            "text": text, "ingested_at": T0}


REVIEWS_ROWS = [
    review("r1", "b1", 5.0, dt.date(2021, 3, 1)),
    review("r2", "b1", 4.0, dt.date(2021, 3, 1)),
    review("r3", "b1", 3.0, dt.date(2020, 1, 1)),
    review("r4", "b1", 3.5, dt.date(2019, 1, 1)),
    review("r5", "b1", None, None, text=None),
    review("r6", "b2", 1.0, dt.date(2022, 6, 1)),
    review("r7", "missing", 2.0, dt.date(2022, 7, 1)),
]


def listings_df(spark):
    return spark.createDataFrame(BUSINESSES, LISTINGS)


def reviews_df(spark):
    return spark.createDataFrame(REVIEWS_ROWS, REVIEWS)


def vectors_df(spark):
    return spark.createDataFrame([(k, v, T0) for k, v in VECTORS.items()],
                                 "document_id string, embedding array<float>, built_at timestamp")


def questions_df(spark, rows):
    """rows: (query_id, doc_type, top_k, city, min_stars, sentiment, business_id)."""
    data = [(q, "q", dt_, c, m, s, b, k, [1.0, 0.0], T0) for q, dt_, k, c, m, s, b in rows]
    from lodestar.sources.tables import QUESTIONS
    return spark.createDataFrame(data, QUESTIONS)
