"""Streams resumed from checkpoints, resumable builds, clusters and approximate statistics."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.operators import chat, clusters, documents, insights, quality, search
from lodestar.plans import assistants, vectors
from lodestar.sources.tables import read_latest, read_table
from lodestar.streaming import pipelines as P


def _split(df, cond, folder):
    df.where(cond).write.mode("overwrite").parquet(os.path.join(folder, "part1"))
    df.where(f"NOT ({cond})").write.mode("overwrite").parquet(os.path.join(folder, "part2"))


def _land(folder, part, dest):
    """Move one prepared part into the stream's landing folder (as an arrival)."""
    os.makedirs(dest, exist_ok=True)
    src = os.path.join(folder, part)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.rename(os.path.join(src, f), os.path.join(dest, f"{part}-{f}"))


def _drop_time(rows, name="last_updated"):
    return sorted(tuple(v for k, v in r.asDict().items() if k != name) for r in rows)


def test_gold_and_kpi_streams_resume_without_duplicates(spark, root, tmp_path):
    reviews, listings = read_table(spark, root, "reviews"), read_table(spark, root, "listings")
    stage, land = str(tmp_path / "stage"), str(tmp_path / "land")
    _split(reviews, "ingested_at < timestamp'2021-06-01'", stage)
    gold_t, gold_c = str(tmp_path / "gold"), str(tmp_path / "gold_ck")
    kpi_t, kpi_c = str(tmp_path / "kpi"), str(tmp_path / "kpi_ck")
    for part in ["part1", "part2"]:
        _land(stage, part, land)
        src = P.stream_table(spark, land, "reviews", files_per_trigger=1)
        P._run(P.start_gold_reviews(src, listings, gold_t, gold_c))
        src = P.stream_table(spark, land, "reviews", files_per_trigger=1)
        P._run(P.start_business_kpis(src, listings, kpi_t, kpi_c))
    got = spark.read.parquet(gold_t)
    want = documents.review_documents(reviews, listings).select(*P.GOLD_STREAM_COLUMNS)
    assert _drop_time(got.collect()) == _drop_time(want.collect())
    kpis = read_latest(spark, kpi_t, P.KPI_SCHEMA).collect()
    batch = insights.business_kpis(documents.review_documents(reviews, listings)).collect()
    a = {r.business_id: r for r in kpis}
    b = {r.business_id: r for r in batch}
    assert a.keys() == b.keys()
    for k in b:
        assert (a[k].total_reviews, a[k].pos_cnt, a[k].neu_cnt, a[k].neg_cnt) == \
            (b[k].total_reviews, b[k].pos_cnt, b[k].neu_cnt, b[k].neg_cnt)
        assert (a[k].avg_stars is None) == (b[k].avg_stars is None)
        if b[k].avg_stars is not None:
            assert a[k].avg_stars == pytest.approx(b[k].avg_stars)


def test_chat_stream_drops_repeats_across_batches(spark, root, tmp_path):
    turns = read_table(spark, root, "chat_turns")
    stage, land = str(tmp_path / "stage"), str(tmp_path / "land")
    first = turns.where("turn < 3")
    # The second arrival repeats every first-arrival row (made-up redelivery).
    turns.where("turn < 3").write.parquet(os.path.join(stage, "part1"))
    turns.unionByName(first).where("turn >= 0").write.parquet(os.path.join(stage, "part2"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for part in ["part1", "part2"]:
        _land(stage, part, land)
        P._run(P.start_chat_queries(P.stream_table(spark, land, "chat_turns", 1), out, ck))
    got = sorted(spark.read.schema(P.CHAT_OUT).parquet(out).collect())
    want = sorted(chat.conversation_queries(turns).select("conv_id", "turn", "search_query").collect())
    assert got == want


def test_resumable_embedding_build(spark, root, tmp_path):
    out = str(tmp_path / "build")
    part = vectors.resumable_embedding_build(spark, root, out=out, batches=4, stop_after=2)
    n_part = part.count()
    final = vectors.resumable_embedding_build(spark, root, out=out, batches=4)
    rows = spark.read.parquet(out)
    assert rows.count() == rows.select("document_id").distinct().count() == final.count()
    assert 0 < n_part < final.count()
    want = {r.document_id: r.embedding for r in vectors.hashing_encoder_vectors(spark, root).collect()}
    got = {r.document_id: r.embedding for r in final.collect()}
    assert got.keys() == want.keys() and all(np.allclose(got[k], want[k]) for k in want)


def test_resumable_answers_call_model_once(spark, root, tmp_path):
    log = str(tmp_path / "calls")
    os.makedirs(log)

    def gen(messages, temperature, max_tokens):
        import hashlib
        import uuid
        h = hashlib.sha256(messages[1]["content"].encode()).hexdigest()
        open(os.path.join(log, f"{h}-{uuid.uuid4().hex}"), "w").close()
        return "ok " + h[:8]

    store = str(tmp_path / "store")
    assistants.resumable_answer_generation(spark, root, gen, store=store, stop_after=3).count()
    final = assistants.resumable_answer_generation(spark, root, gen, store=store)
    rows = final.collect()
    calls = [f.split("-")[0] for f in os.listdir(log)]
    assert len(calls) == len(set(calls)) == len({r.prompt_hash for r in rows})
    assert all(r.answer.startswith("ok ") and r.error is None for r in rows)
    assert len(rows) == read_table(spark, root, "questions").count()


def test_topic_clusters_are_a_fixed_point(spark, root):
    dv = read_table(spark, root, "doc_vectors")
    res = {r.document_id: r for r in vectors.vector_topic_clusters(spark, root, k=8).collect()}
    vecs = {r.document_id: np.array(r.embedding, dtype=np.float64)
            for r in clusters.unit_vectors(dv).collect()}
    assert res.keys() == vecs.keys()
    ids = sorted(vecs)
    labels = np.array([res[i].cluster for i in ids])
    X = np.stack([vecs[i] for i in ids])
    C = []
    for c in sorted(set(labels)):
        m = X[labels == c].mean(axis=0)
        C.append(m / np.linalg.norm(m))
    C = np.stack(C)
    order = sorted(set(labels))
    S = X @ C.T
    own = S[np.arange(len(ids)), [order.index(c) for c in labels]]
    assert np.all(own >= S.max(axis=1) - 1e-6)
    assert np.allclose(own, [res[i].similarity for i in ids], atol=1e-6)


def test_approximate_statistics_within_bounds(spark, root):
    reviews = read_table(spark, root, "reviews")
    est = {r.business_id: r.reviewers for r in quality.approx_distinct_reviewers(reviews).collect()}
    exact = {r.business_id: r.n for r in reviews.groupBy("business_id")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    for b, n in exact.items():
        assert abs(est[b] - n) <= max(1, 0.05 * n) if n < 20 else abs(est[b] - n) <= 0.05 * n
    gold = documents.review_documents(reviews, read_table(spark, root, "listings"))
    q = quality.approx_length_quantiles(gold).collect()
    lengths = {}
    for r in gold.select("sentiment", "review_length").collect():
        lengths.setdefault(r.sentiment, []).append(r.review_length)
    for r in q:
        vals = np.sort(lengths[r.sentiment])
        lo = np.quantile(vals, max(r.q - 0.01, 0), method="inverted_cdf")
        hi = np.quantile(vals, min(r.q + 0.01, 1), method="inverted_cdf")
        assert lo <= r.value <= hi


def test_ann_search_recall_and_row_counts(spark, root):
    ann = vectors.ann_review_search(spark, root).collect()
    q = read_table(spark, root, "questions")
    rev = read_table(spark, root, "doc_vectors").where(F.col("document_id").startswith("doc_rev_"))
    exact = search.exact_topk(spark, q, rev).collect()
    got, want = {}, {}
    for r in ann:
        got.setdefault(r.query_id, []).append(r)
    for r in exact:
        want.setdefault(r.query_id, []).append(r)
    assert got.keys() == want.keys()
    recalls = []
    for qid, rows in want.items():
        mine = got[qid]
        assert len(mine) == len(rows)
        assert len({r.document_id for r in mine}) == len(mine)
        assert [r.rank for r in sorted(mine, key=lambda r: r.rank)] == list(range(1, len(mine) + 1))
        kth = min(r.score for r in rows)
        hits = sum(1 for r in mine if r.document_id in {w.document_id for w in rows} or r.score >= kth - 5e-7)
        recalls.append(hits / len(rows))
    assert np.mean(recalls) >= 0.9
