"""More edge rules on hand-made rows: owner dashboards, uniform search, evidence rows."""

from __future__ import annotations

import datetime as dt

import pytest

from lodestar.operators import answering, documents, insights, search
from tests import handmade


def test_owner_dashboard_covers_unlisted_ids(spark):
    # Made-up owner questions, one about a business with no listing but with a review.
    asks = spark.createDataFrame([(1, "missing", "why?", handmade.T0), (2, "b4", "why?", handmade.T0),
                                  (3, "b1", "q", handmade.T0), (4, "b1", "q2", handmade.T0)],
                                 "ask_id long, business_id string, question string, asked_at timestamp")
    gold = documents.review_documents(handmade.reviews_df(spark), handmade.listings_df(spark))
    d = {r.business_id: r for r in insights.owner_dashboard(asks, handmade.listings_df(spark), gold).collect()}
    assert set(d) == {"missing", "b4", "b1"}
    m = d["missing"]
    assert m.business_name is None and m.total_reviews == 1 and m.avg_stars == 2.0
    assert m.neg_pct == pytest.approx(100.0) and m.praise == [] and len(m.complaints) == 1
    b4 = d["b4"]
    assert (b4.total_reviews, b4.avg_stars, b4.pos_pct, b4.neg_pct) == (0, 0.0, 0.0, 0.0)
    assert [c.stars for c in d["b1"].complaints] == [3.5, None]


def _collection(spark):
    l, r, v = handmade.listings_df(spark), handmade.reviews_df(spark), handmade.vectors_df(spark)
    return search.with_vectors(search.business_search_docs(l).unionByName(search.review_search_docs(r, l)), v)


def test_uniform_search_defaults_and_filters(spark):
    q = handmade.questions_df(spark, [(1, "all", None, None, None, None, None),
                                      (2, "all", 5, "EASTON", 4.5, None, None),
                                      (3, "all", 10, None, 1.0, None, None),
                                      (4, "bogus", 3, None, None, None, None)])
    res = search.uniform_search(spark, q, _collection(spark))
    got = {}
    for r in res.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    assert [r.document_id for r in got[1]] == ["doc_biz_b1", "doc_rev_r6", "doc_rev_r7"]
    assert [r.document_id for r in got[2]] == ["doc_biz_b1", "doc_rev_r1"]
    ids3 = {r.document_id for r in got[3]}
    assert "doc_biz_b3" not in ids3 and "doc_rev_r5" not in ids3  # missing ratings count as 0
    assert 4 not in got
    assert got[1][0].type == "business" and got[1][1].type == "review"


def test_evidence_rows_width_separator_and_limit(spark):
    hits = spark.createDataFrame(
        [(1, 1, "review", None, "Easton", "", 4.0, "positive", 0.9, "line one\nline two"),
         (1, 2, "business", "Shop", None, "PA", None, None, 0.8, "abc")],
        "query_id long, rank int, document_type string, business_name string, city string, state string, "
        "rating double, sentiment string, score double, document_text string")
    rows = {r.rank: r for r in answering.evidence_rows(hits, width=10, separator=" | ").collect()}
    assert rows[1].excerpt == "line one |..." and rows[1].business_name == "Unknown Business"
    assert rows[1].place == "Easton" and rows[2].place == "PA"
    assert rows[2].rating == 0.0 and rows[2].sentiment is None and rows[2].excerpt == "abc..."
    assert answering.evidence_rows(hits, max_rows=1).count() == 1


def test_context_block_formats(spark):
    hits = spark.createDataFrame(
        [(1, 1, "review", "Cafe", "Reno", "NV", 4.0, "NEGATIVE", dt.date(2021, 3, 1), None, None, "  body \n"),
         (1, 2, "business", None, None, None, None, None, None, None, None, "\tprofile")],
        "query_id long, rank int, document_type string, business_name string, city string, state string, "
        "rating double, sentiment string, review_date date, primary_category string, price_range string, "
        "document_text string")
    b = {r.rank: r.block for r in answering.context_blocks(hits).collect()}
    assert b[1] == ("REVIEW 1\nBusiness: Cafe\nCity: Reno, NV\nRating: 4.0/5\nSentiment: Negative\n"
                    "Date: 2021-03-01\n\nReview:\nbody")
    assert b[2] == ("BUSINESS PROFILE 1\nName: Unknown Business\nCategory: N/A\nLocation: \n"
                    "Rating: N/A/5\nPrice Range: N/A\n\nDescription:\nprofile")
