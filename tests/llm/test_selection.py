"""Source mixing and top-k search against laws and brute force, and the whole pipeline."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lodestar.llm import mixing, topk


def test_highest_quotients_win():
    assert mixing.sainte_lague([53, 24, 23], 7) == [3, 2, 2]
    assert mixing.sainte_lague([1, 1], 1) == [1, 0] and mixing.sainte_lague([0, 0], 5) == [0, 0]
    rng = random.Random(1)
    for _ in range(50):
        votes, seats = [rng.randint(0, 99) for _ in range(rng.randint(1, 9))] + [7], rng.randint(0, 200)
        held = [0] * len(votes)
        for _ in range(seats):
            held[max(range(len(votes)), key=lambda i: (votes[i] / (2 * held[i] + 1), -i))] += 1
        assert mixing.sainte_lague(votes, seats) == held


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 900), rng.choice(["a", "b", "c", "d"]), 1) for i in range(400)]
    rows += [(400, "x " * 300, None, 1), (401, None, "empty", 1), (402, "", "a", 1), (403, "w " * 90_000, "long", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mixing.mix(docs).toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 3 * got["size"]).all() and (got["taken"] >= 0).all()
    got = got.merge(docs.select("doc_id", "source").toPandas(), on="doc_id")
    by = got.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "size": "sum", "source_size": "first"})
    assert (by["size"] == by["source_size"]).all()
    assert by["target"].sum() == pytest.approx(by["size"].sum())
    assert (abs(by["taken"] - by["target"]) <= 0.02 * by["target"] + 64).all()
    again = mixing.mix(docs.repartition(7)).toPandas()
    assert sorted(again["taken"]) == sorted(got["taken"])
    assert mixing.mix(docs.where("false")).count() == 0


def test_mixed_texts_hold_the_words_that_targets_ask_for(spark):
    rng = random.Random(4)
    text = lambda i: " " + "".join(f"w{i}.{n}" + rng.choice([" ", "\n", " \t"]) for n in range(rng.randint(1, 500)))
    rows = [(i % 290, text(i), "abc"[i % 3], 0, "x") for i in range(300)] + [(300, None, "a", 0, "x"), (301, " ", None, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, size string")
    got = mixing.mixed_texts(docs).toPandas()
    assert set(got.columns) == {"doc_id", "text", "source", "n_chars", "size", "target", "taken"}
    assert (got["text"].str.split().str.len() == got["taken"]).all() and (got["text"].str.len() == got["n_chars"]).all()
    by = got.groupby("source").agg({"taken": "sum", "target": "first"})
    assert len(by) == 3 and (abs(by["taken"] - by["target"]) <= 0.02 * by["target"] + 64).all()
    texts = {(row[0], row[2]): [] for row in rows}
    for row in rows:
        texts[row[0], row[2]].append(row[1])
    for row in got.itertuples():
        passages = [p.strip("\n") for p in row.text.split("\n\n")]
        assert any(all(p in whole for p in passages) for whole in texts[row.doc_id, row.source])
    taken = mixing.mix(docs).where("taken > 0").toPandas()["taken"]
    assert sorted(taken) == sorted(got["taken"])


def test_top_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "TILE", 60)
    monkeypatch.setattr(topk, "BLOCK", 5)
    monkeypatch.setattr(topk, "ASKING", 9)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.standard_normal(8) * (1 if i % 9 else 0)], 1) for i in range(300)]
    odd = [(300, None, 1), (301, [1.0, None], 1), (302, [float("nan")] * 8, 1), (303, [float("-inf")] * 8, 1), (304, [1.0, 2.0], 1)]
    frame = spark.createDataFrame(rows + rows[:50] + odd, "vec_id long, embedding array<double>, rank int")
    found = {tuple(r) for r in topk.top_scores(frame, F.col("vec_id") % 20 == 0, k=7).collect()}
    steps = {i: np.floor(np.pad(v, (0, 8 - len(v))) * 64) for i, v, _ in rows + odd[4:]}
    want = set()
    for query in (i for i in steps if i % 20 == 0):
        order = sorted((-int(v @ steps[query]), i) for i, v in steps.items() if i != query)[:7]
        want |= {(query, n + 1, i, -score) for n, (score, i) in enumerate(order)}
    assert found == want


def test_no_single_task_gathers_the_vectors(spark):
    frame = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(40)], "vec_id long, embedding array<double>")
    plan = topk.top_scores(frame, F.col("vec_id") % 2 == 0, k=3)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_pipeline_keeps_clean_distinct_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage = docs
    for _, function in corpus_pipeline.STAGES[:-1]:
        stage = function(spark, stage, folder)
        assert stage.columns == docs.columns
    last = corpus_pipeline.run(spark, folder)
    assert 0 < last.count() <= docs.count() and last.where("taken <= 0").isEmpty()
