"""Vector table jobs: capped selection, shard merging, refreshes and the review upsert."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.operators import documents, upsert, vectors as vec_ops
from lodestar.plans import jobs, vectors
from lodestar.sources.tables import read_table


def test_smallest_n(spark):
    df = spark.range(0, 500).select(F.format_string("id%05d", F.col("id")).alias("k")).repartition(7)
    want = [f"id{i:05d}" for i in range(37)]
    assert sorted(r.k for r in vec_ops.smallest_n(df, "k", 37).collect()) == want
    assert vec_ops.smallest_n(df, "k", None).count() == 500


def test_merge_shards_rejects_conflicts(spark):
    t = dt.datetime(2023, 1, 1)
    ok = spark.createDataFrame([("doc_biz_a", [1.0, 0.0], t), ("doc_biz_a", [1.0, 0.0], t), ("x", None, t)],
                               "document_id string, embedding array<float>, built_at timestamp")
    rows = {r.document_id: r for r in vec_ops.merge_shards(ok).collect()}
    assert rows["doc_biz_a"].collection == "business" and rows["x"].collection == "other"
    assert rows["x"].embedding is None
    bad = ok.unionByName(spark.createDataFrame([("doc_biz_a", [0.0, 1.0], t)], ok.schema))
    with pytest.raises(vec_ops.ConflictingVectors):
        vec_ops.merge_shards(bad)


def test_capped_build_keeps_smallest_ids(spark, root, tmp_path):
    out = vectors.capped_index_build(spark, root, max_records=5, out=str(tmp_path / "capped"))
    rows = out.collect()
    for coll in ("business", "review"):
        ids = sorted(r.document_id for r in rows if r.collection == coll)
        assert len(ids) == 5
    norms = [np.linalg.norm(np.array(r.embedding, dtype=np.float64)) for r in rows]
    assert all(abs(n - 1) < 1e-5 or n == 0 for n in norms)
    vec = read_table(spark, root, "doc_vectors").where("embedding IS NOT NULL").select("document_id").distinct()
    rev = documents.review_collection(read_table(spark, root, "reviews"), read_table(spark, root, "listings"))
    have = rev.join(vec, "document_id").select("document_id").orderBy("document_id").limit(5).collect()
    assert sorted(r.document_id for r in rows if r.collection == "review") == [r.document_id for r in have]


def test_incremental_refresh_reuses_and_embeds(spark, root, tmp_path):
    out = vectors.incremental_vector_refresh(spark, root, out=str(tmp_path / "refresh")).collect()
    stored = {r.document_id: r.embedding for r in read_table(spark, root, "doc_vectors")
              .where("embedding IS NOT NULL").collect()}
    assert len({r.document_id for r in out}) == len(out)
    for r in out:
        if r.reused:
            assert r.document_id in stored and np.allclose(r.embedding, stored[r.document_id])
        else:
            assert r.document_id not in stored
    assert any(not r.reused for r in out)


def test_upsert_equals_latest_documents_and_is_idempotent(spark, root, tmp_path):
    base = str(tmp_path / "store")
    first = jobs.gold_review_upsert(spark, root, out=base).collect()
    again = jobs.gold_review_upsert(spark, root, out=base).collect()
    key = lambda r: (r.document_id, r.stars, r.document_text)
    assert sorted(map(key, first)) == sorted(map(key, again))
    want = upsert.current_documents(read_table(spark, root, "reviews"), read_table(spark, root, "listings"))
    assert sorted(map(key, first)) == sorted(map(key, want.collect()))
    stamps = {r.document_id: r.last_updated for r in first}
    assert all(stamps[r.document_id] == r.last_updated for r in again)


def test_cluster_search_keeps_the_best_of_all_clusters():
    """A task passes on k documents of each request, not k of every cluster it looks at."""
    import pyarrow as pa

    from lodestar.operators import clusters

    class Held:  # stands in for a broadcast variable
        def __init__(self, value):
            self.value = value

    rng = np.random.default_rng(4)
    X, Q, k = rng.normal(size=(600, 8)).astype(np.float32), rng.normal(size=(3, 8)), np.array([2, 5, 0])
    ids = [f"d{i:04d}" for i in range(600)]
    batch = pa.RecordBatch.from_pydict({"document_id": ids, "cluster": pa.array(np.arange(600) // 60, pa.int32()),
                                        "embedding": pa.array(list(X), pa.list_(pa.float32()))})
    payload = {"qids": np.arange(3), "Q": Q, "k": k, "probes": np.ones((3, 10), bool)}
    found = next(clusters._ivf_kernel(Held(payload))(iter(batch.slice(i, 100) for i in range(0, 600, 100)))).to_pydict()
    scores = Q @ X.astype(np.float64).T
    assert sorted(zip(found["query_id"], found["document_id"])) == sorted(
        (q, ids[i]) for q in range(3) for i in np.argsort(-scores[q])[:k[q]])
