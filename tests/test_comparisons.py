"""Rating trends, complaint words and competitors on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from lodestar.operators import comparisons
from lodestar.sources.tables import LISTINGS, REVIEWS
from tests.handmade import T0, listing, review


def test_trends_fill_months_and_compare_years(spark):
    day = dt.date
    old = review("r1", "b", 1.0, day(2019, 5, 9))
    rows = [old, old, {**old, "stars": 5.0, "ingested_at": T0 + dt.timedelta(1)},
            review("r2", "b", 2.0, day(2020, 4, 1)), review("r3", "b", float("nan"), day(2020, 5, 31)),
            review("r4", "alone", None, day(2021, 1, 1))]
    got = {(r.business_id, r.month): r for r in comparisons.rating_trends(spark.createDataFrame(rows, REVIEWS)).collect()}
    assert len(got) == 14
    first, empty, last = (got["b", day(*m, 1)] for m in ((2019, 5), (2019, 6), (2020, 5)))
    assert (first.reviews, first.avg_stars, first.reviews_12m, first.change_12m) == (1, 5.0, 1, None)
    assert (empty.reviews, empty.avg_stars, empty.reviews_12m, empty.avg_stars_12m) == (0, None, 1, 5.0)
    assert got["b", day(2020, 4, 1)].avg_stars_12m == 3.5
    assert (last.reviews, last.avg_stars, last.reviews_12m, last.avg_stars_12m, last.change_12m) == (1, None, 2, 2.0, -3.0)
    assert got["alone", day(2021, 1, 1)].avg_stars_12m is None


def test_complaint_terms_count_reviews_not_words(spark):
    day = dt.date(2020, 1, 1)
    rows = [review("r1", "b", 1.0, day, "Slow, SLOW slow service!"), review("r2", "b", 5.0, day, "service"),
            review("r3", "b", None, day, None), review("r4", "b", 3.0, day, "slow"), review("r5", "c", 5.0, day, "fine")]
    got = [tuple(r) for r in comparisons.complaint_terms(spark.createDataFrame(rows, REVIEWS)).orderBy("rank").collect()]
    assert got == [("b", 1, "slow", 1, 0, pytest.approx(1 / 2 - 1 / 3)), ("b", 2, "service", 1, 1, pytest.approx(1 / 2 - 2 / 3))]


@pytest.mark.parametrize("tile", [8192, 1])
def test_competitors_are_open_neighbours(spark, monkeypatch, tile):
    monkeypatch.setattr(comparisons, "TILE", tile)
    places = {"a": ("Reno", 1), "b": (" reno", 1), "c": ("RENO", 1), "shut": ("Reno", 0), "far": ("Easton", 1),
              "nowhere": (None, 1), "zero": ("Reno", 1), "none": ("Reno", 1)}
    rows = [listing(i, i.upper(), city, "NV", stars=None if i == "c" else 4.0, is_open=o) for i, (city, o) in places.items()]
    vectors = {i: [2.0, 0.0] for i in places} | {"b": [1.0, 1.0], "zero": [0.0, 0.0], "none": None}
    stored = spark.createDataFrame([(f"doc_biz_{i}", v) for i, v in vectors.items()], "document_id string, embedding array<float>")
    located = comparisons.located_vectors(spark.createDataFrame(rows + rows[:1], LISTINGS), stored)
    got = {(r.business_id, r.rank): tuple(r)[2:] for r in comparisons.nearest_competitors(located, 1).collect()}
    assert got == {("a", 1): ("c", "C", 1.0, None), ("b", 1): ("a", "A", 0.707107, 0.0),
                   ("c", 1): ("a", "A", 1.0, None), ("shut", 1): ("a", "A", 1.0, 0.0)}
