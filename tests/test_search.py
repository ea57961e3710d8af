"""Exact and over-fetching retrieval on hand-made 2-d vectors, and a law at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodestar.operators import search
from lodestar.sources.tables import read_table
from tests import handmade


@pytest.fixture(scope="module")
def collection(spark):
    l, r, v = handmade.listings_df(spark), handmade.reviews_df(spark), handmade.vectors_df(spark)
    docs = search.business_search_docs(l).unionByName(search.review_search_docs(r, l))
    return search.with_vectors(docs, v).persist()


REQUESTS = [  # (query_id, doc_type, top_k, city, min_stars, sentiment, business_id)
    (1, "all", 2, None, None, None, None),
    (2, "review", 2, None, None, "POSITIVE", None),
    (3, "review", 3, None, None, None, "b1"),
    (4, "review", 2, "Reno", None, None, "b1"),
    (5, "all", 2, None, None, None, "b2"),
    (6, "Review", 2, None, None, None, None),
    (7, "all", None, "easton", 4.0, None, None),
]


def _ids(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.document_id.split("_")[-1])
    return out


def _scores(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.score)
    return out


def test_exact(spark, collection):
    q = handmade.questions_df(spark, REQUESTS)
    got = _ids(search.search_exact(spark, q, collection))
    assert got[1] == ["b1", "r6"]
    assert got[2] == ["r1", "r2"]
    assert got[3] == ["r1", "r2", "r3"]
    assert 4 not in got
    assert got[5] == ["b1", "r6"]
    assert 6 not in got
    assert got[7] == ["b1", "r1", "r2"]


def test_overfetch_with_unit_multipliers(spark, collection):
    q = handmade.questions_df(spark, REQUESTS)
    res = search.search_overfetch(spark, q, collection, business_mult=1, review_mult=1, scoped_mult=1)
    got, scores = _ids(res), _scores(res)
    assert got[1] == ["b1", "r6"]
    assert 2 not in got
    assert got[3] == ["r2", "r3", "r1"] and scores[3] == [0.5, 0.5, 0.28]
    assert got[4] == ["r1", "r2"] and scores[4] == [0.5, 0.5]
    assert got[5] == ["b1", "r6"]
    assert 6 not in got
    backfill = {(r.query_id, r.document_id) for r in res.where("is_backfill").collect()}
    assert (3, "doc_rev_r2") in backfill and (3, "doc_rev_r1") not in backfill


def test_hits_of_requests_without_filters_need_no_second_scan(spark, collection, monkeypatch):
    compared, within_first = set(), search.within_first

    def watched(spark, hits, *rest):
        compared.update(r.query_id for r in hits.collect())
        return within_first(spark, hits, *rest)

    monkeypatch.setattr(search, "within_first", watched)
    q = handmade.questions_df(spark, REQUESTS)
    assert _ids(search.search_overfetch(spark, q, collection))[1] == ["b1", "r6"]
    assert 1 not in compared and {2, 3, 7} <= compared


def test_exact_topk_matches_brute_force(spark, root):
    import numpy as np
    q = read_table(spark, root, "questions")
    v = read_table(spark, root, "doc_vectors")
    got = {(r.query_id, r.rank): (r.document_id, r.score) for r in search.exact_topk(spark, q, v).collect()}
    docs = {}
    for r in v.where("embedding IS NOT NULL").collect():
        docs[r.document_id] = np.array(r.embedding, dtype=np.float64)
    ids = sorted(docs)
    M = np.stack([docs[i] for i in ids])
    for r in q.collect():
        k = 5 if r.top_k is None else max(r.top_k, 0)
        s = np.round(M @ np.array(r.query_vector, dtype=np.float64), 6)
        order = sorted(range(len(ids)), key=lambda i: (-s[i], ids[i]))[:k]
        for rank, i in enumerate(order, 1):
            d, sc = got[(r.query_id, rank)]
            assert d == ids[i] and sc == pytest.approx(s[i], abs=1e-9)
        assert (r.query_id, k + 1) not in got


def test_request_blocks_do_not_change_results(spark, collection):
    q = handmade.questions_df(spark, REQUESTS)
    one = search.search_exact(spark, q, collection).collect()
    many = search.search_exact(spark, q, collection, scan_requests=2).collect()
    assert sorted(one) == sorted(many)
    wide = search.search_overfetch(spark, q, collection, business_mult=1, review_mult=1, scoped_mult=1,
                                   scan_requests=2).collect()
    base = search.search_overfetch(spark, q, collection, business_mult=1, review_mult=1, scoped_mult=1).collect()
    assert sorted(wide) == sorted(base)


def test_kernel_buffer_reduction_is_exact():
    """The per-task kernel gives the exact top-k even when it cuts its buffer often."""
    import numpy as np
    import pyarrow as pa

    class Held:  # stands in for a broadcast variable
        def __init__(self, value):
            self.value = value

    rng = np.random.default_rng(0)
    n, d = 3000, 8
    X = rng.normal(size=(n, d)).astype(np.float32)
    ids = np.array([f"d{i:05d}" for i in range(n)], dtype=object)
    Q = rng.normal(size=(3, d))
    limits = np.array([[5], [7], [1]])
    payload = {"qids": np.array([1, 2, 3]), "Q": Q, "limits": limits,
               "city": [None] * 3, "sentiment": [None] * 3, "business": [None] * 3,
               "min_stars": np.full(3, np.nan)}

    def batch(i):
        m = len(ids[i:i + 100])
        return pa.RecordBatch.from_pydict({
            "document_id": ids[i:i + 100], "type_order": np.zeros(m, np.int32),
            "business_id": [None] * m, "city_key": [None] * m, "rating": np.full(m, np.nan),
            "sentiment_key": [None] * m, "embedding": pa.array(list(X[i:i + 100]), pa.list_(pa.float32()))})

    run = search._kernel(Held(payload), max_rows=50, min_budget=1)
    out = list(run(iter(batch(i) for i in range(0, n, 100))))[0].to_pydict()
    scores = np.round(Q @ X.astype(np.float64).T, 6)
    for qi, q in enumerate([1, 2, 3]):
        want = sorted(range(n), key=lambda j: (-scores[qi, j], ids[j]))[:limits[qi, 0]]
        got = [doc for qq, doc in zip(out["query_id"], out["document_id"]) if qq == q]
        assert sorted(got) == sorted(ids[want])


def test_hits_are_placed_as_by_a_full_count():
    """Counts of better documents equal those of a plain comparison, also for equal vectors."""
    import numpy as np
    import pyarrow as pa

    class Held:  # stands in for a broadcast variable
        def __init__(self, value):
            self.value = value

    rng = np.random.default_rng(1)
    X = np.repeat(rng.normal(size=(500, 8)), 3, axis=0).astype(np.float32)
    ids = np.array([f"d{i:05d}" for i in rng.permutation(len(X))], dtype=object)
    Q, request, hit = rng.normal(size=(4, 8)), np.repeat(np.arange(4), 25), rng.integers(0, len(X), 100)
    scores = np.round(Q @ X.astype(np.float64).T, 6)
    own = scores[request, hit]
    payload = {"qids": np.arange(4), "request": request, "doc": ids[hit], "kind": np.ones(100, int), "score": own,
               "width": np.full(100, len(X)), "Q": Q}
    batch = pa.RecordBatch.from_pydict({"document_id": ids, "type_order": np.ones(len(X), np.int32),
                                        "embedding": pa.array(list(X), pa.list_(pa.float32()))})
    found = next(search._count_kernel(Held(payload))(iter([batch]))).to_pydict()
    got = dict(zip(zip(found["query_id"], found["document_id"]), found["better"]))
    for r, d, s in zip(request, hit, own):
        better = int(((scores[r] > s) | ((scores[r] == s) & (ids < ids[d]))).sum())
        assert got.get((r, ids[d]), 0) == better


def test_far_hits_meet_few_documents(spark, monkeypatch):
    """Made-up vectors. A first share of the documents settles most hits, and the others are counted in full."""
    monkeypatch.setattr(search, "PLACED", 100)
    docs = spark.range(1000).selectExpr("'d' || id AS document_id", "1 AS type_order", "array(float(id)) AS embedding")
    hits = spark.range(0, 1000, 50).selectExpr("id AS query_id", "array(float(1)) AS query_vector", "'d' || id AS document_id",
                                               "1 AS type_order", "double(id) AS score", "120 AS width")
    met, still_within = [], search._still_within

    def watched(spark, hits, *rest):
        met.append(hits.count())
        return still_within(spark, hits, *rest)

    monkeypatch.setattr(search, "_still_within", watched)
    assert sorted(r.query_id for r in search.within_first(spark, hits, docs).collect()) == [900, 950]
    assert len(met) == 2 and met[0] == 20

    monkeypatch.setattr(search, "PLACED", 300)
    near = hits.withColumn("width", F.lit(20))
    assert search.within_first(spark, near, docs).count() == 0
    assert met[2:] == [20, met[3]] and met[3] <= 3


def test_hits_are_joined_without_a_shuffle_of_the_texts(spark, collection):
    hits = spark.range(3, numPartitions=3).selectExpr("id AS query_id", "'doc_rev_r1' AS document_id").groupBy("document_id").count()
    found = search.hydrate(hits, search.stored(collection, "collection"))
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    assert [r.review_id for r in found.collect()] == ["r1"]


def test_what_a_task_keeps_does_not_grow_with_the_documents():
    import numpy as np

    best, seen = search.Best(np.full((10, 1), 3), min_budget=1), []
    rng = np.random.default_rng(2)
    for at in range(200):
        scores, ids = rng.normal(size=(10, 50)), np.array([f"{at:03d}-{i:02d}" for i in range(50)], dtype=object)
        best.offer(0, np.arange(10), scores, 0.0, lambda i, j: scores[i, j], ids, np.arange(50))
        seen.append(sum(len(part[0]) for part in best.kept))
    assert max(seen) <= best.budget == 60
    assert len(best.reduce()[0]) == 30


def test_only_documents_that_pass_are_scored(monkeypatch):
    """Each request names one of ten cities, and is scored against the documents there alone."""
    import numpy as np
    import pyarrow as pa

    class Held:  # stands in for a broadcast variable
        value = {"qids": np.arange(20), "Q": np.ones((20, 4)), "limits": np.full((20, 1), 3), "city": [f"c{i % 10}" for i in range(20)],
                 "sentiment": [None] * 20, "business": [None] * 20, "min_stars": np.full(20, np.nan)}

    pairs, products = [], search.Vectors.products
    monkeypatch.setattr(search.Vectors, "products", lambda *given: pairs.append(products(*given)) or pairs[-1])
    n = 500
    batch = pa.RecordBatch.from_pydict({
        "document_id": [f"d{i:03d}" for i in range(n)], "type_order": np.zeros(n, np.int32), "business_id": [None] * n,
        "city_key": [f"c{i % 10}" for i in range(n)], "rating": np.full(n, np.nan), "sentiment_key": [None] * n,
        "embedding": pa.array([[1.0] * 4] * n, pa.list_(pa.float32()))})
    found = next(search._kernel(Held)(iter([batch]))).to_pydict()
    assert sum(scores.size for scores in pairs) == 20 * n // 10
    assert set(zip(found["query_id"], found["document_id"])) == {(q, f"d{q % 10 + 10 * i:03d}") for q in range(20) for i in range(3)}


def test_requests_without_a_better_document_are_not_sorted(monkeypatch):
    import numpy as np
    import pyarrow as pa

    class Held:  # stands in for a broadcast variable: two hits, of which only the second has better documents here
        value = {"qids": np.arange(2), "request": np.arange(2), "doc": np.array(["x", "y"], object), "kind": np.ones(2, int),
                 "score": np.array([9.0, 0.5]), "width": np.full(2, 50), "Q": np.ones((2, 4))}

    ordered, sort = [], np.sort
    monkeypatch.setattr(np, "sort", lambda a, *more, **named: ordered.append(len(a)) or sort(a, *more, **named))
    batch = pa.RecordBatch.from_pydict({"document_id": ["a", "b", "c"], "type_order": np.ones(3, np.int32),
                                        "embedding": pa.array([[1.0] * 4, [0.5] * 4, [0.0] * 4], pa.list_(pa.float32()))})
    found = next(search._count_kernel(Held)(iter([batch]))).to_pydict()
    assert (found["query_id"], found["document_id"], found["better"]) == ([1], ["y"], [2])
    assert ordered == [1]
