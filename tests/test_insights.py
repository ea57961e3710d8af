"""KPIs, shares, feeds, profiles and directory search on hand-made rows."""

from __future__ import annotations

import pytest

from lodestar.operators import documents, insights
from tests import handmade


@pytest.fixture()
def gold(spark):
    return documents.review_documents(handmade.reviews_df(spark), handmade.listings_df(spark))


def test_business_kpis_and_shares(spark, gold):
    k = {r.business_id: r for r in insights.business_kpis(gold).collect()}
    b1 = k["b1"]
    assert (b1.total_reviews, b1.pos_cnt, b1.neu_cnt, b1.neg_cnt) == (5, 2, 1, 2)
    assert b1.avg_stars == pytest.approx(3.875)
    assert "missing" in k
    shares = {r.business_id: r for r in insights.sentiment_shares(
        handmade.listings_df(spark), insights.business_kpis(gold)).collect()}
    assert shares["b1"].pos_pct == pytest.approx(40.0) and shares["b1"].neg_pct == pytest.approx(40.0)
    assert (shares["b4"].total_reviews, shares["b4"].avg_stars, shares["b4"].pos_pct) == (0, 0.0, 0.0)
    assert "missing" not in shares


def test_kpis_by_name_pool_chains(gold):
    k = {r.business_name: r for r in insights.business_kpis_by_name(gold).collect()}
    c = k["Corner Noodle"]
    assert (c.total_reviews, c.pos_cnt, c.neu_cnt, c.neg_cnt) == (6, 2, 1, 3)
    assert c.avg_stars == pytest.approx(3.3)


def test_feeds(gold):
    archive = [r.review_id for r in insights.feedback_archive(gold).where("business_id = 'b1'")
               .orderBy("rank").collect()]
    assert archive == ["r1", "r2", "r3", "r4", "r5"]
    praise = [r.rank for r in insights.recent_praise(gold).where("business_id = 'b1'").collect()]
    assert sorted(praise) == [1, 2]
    complaints = insights.recent_complaints(gold, n=1).where("business_id = 'b1'").collect()
    assert len(complaints) == 1 and complaints[0].stars == 3.5


def test_dashboards(spark, gold):
    dash = {r.business_id: r for r in insights.all_business_dashboards(
        handmade.listings_df(spark), gold).collect()}
    assert dash["b4"].praise == [] and dash["b4"].archive_size == 0
    assert [p.stars for p in dash["b1"].praise] == [5.0, 4.0]
    assert dash["b1"].archive_size == 5
    chain = {r.business_name: r for r in insights.chain_dashboards(gold).collect()}
    assert chain["Corner Noodle"].total_reviews == 6 and len(chain["Corner Noodle"].complaints) == 3


def test_labels_resolve_to_most_reviewed(spark):
    gold_b = documents.business_documents(handmade.listings_df(spark))
    terms = spark.createDataFrame([(1, "  noodle "), (2, "100%"), (3, "_uice"), (4, ""), (5, "zzz")],
                                  "term_id long, term string")
    res = insights.directory_search(terms, gold_b)
    by_term = {}
    for r in res.collect():
        by_term.setdefault(r.term_id, []).append(r)
    assert [r.business_id for r in sorted(by_term[1], key=lambda r: r.rank)] == ["b1", "b2"]
    assert [r.business_id for r in by_term[2]] == ["b4"]
    assert [r.business_id for r in by_term[3]] == ["b4"]
    assert len(by_term[4]) == 4 and 5 not in by_term
    labels = {(r.term_id, r.label): r.business_id for r in insights.resolve_labels(res).collect()}
    assert labels[(1, "Corner Noodle (Easton, PA)")] == "b1"


def test_backslash_term_is_literal(spark):
    rows = [handmade.listing("x1", "A\\B Cafe", "C", "S", "Cafe", 4.0, 1)]
    from lodestar.sources.tables import LISTINGS
    gold_b = documents.business_documents(spark.createDataFrame(rows, LISTINGS))
    terms = spark.createDataFrame([(1, "a\\b"), (2, "a\\c")], "term_id long, term string")
    got = {r.term_id for r in insights.directory_search(terms, gold_b).collect()}
    assert got == {1}


def test_profile_by_name_picks_smallest_id(spark):
    gold_b = documents.business_documents(handmade.listings_df(spark))
    p = {r.business_name: r for r in insights.business_profile_by_name(gold_b).collect()}
    assert p["Corner Noodle"].business_id == "b1" and p["Corner Noodle"].locations == 2
    assert None not in p


def test_feed_plan_limits_before_shuffle(gold):
    plan = insights.recent_praise(gold)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
