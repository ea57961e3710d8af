"""Text likelihoods: word frequencies by a plain count, and the attention model by what it must obey."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lodestar.llm import attention, likelihood


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], likelihood.VOCABULARY), "rb") as file:
        return file.read()


def plain(rows):
    """{doc_id: (held_out, n_tokens, n_known, train_tokens, base_score)} by counting all words."""
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + [None] for i, t in rows}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(t for i, ts in tokens.items() if not held[i] for t in ts)
    room = sum(counts.values()) + len(counts) + 1
    return {i: (held[i], len(ts), sum(counts[t] > 0 for t in ts), sum(counts.values()),
                sum(math.log10((counts[t] + 1) / room) for t in ts)) for i, ts in tokens.items()}


@pytest.mark.parametrize("frequent", [1 << 17, 5, 0])
def test_word_frequencies_equal_a_plain_count(spark, monkeypatch, vocabulary, frequent):
    monkeypatch.setattr(likelihood, "FREQUENT", frequent)
    monkeypatch.setattr(likelihood, "PIECE", 50)
    monkeypatch.setattr(attention.fit, "__defaults__", (20, 8, 0.02, 5))
    rng = random.Random(3)
    words = ["One", "two", "thrée", "four five", "x" * 90, "日本", "a\x1cb"]
    texts = [rng.choice(" \t\n").join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)] + [None, "", " \n "]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n long")
    got = likelihood.text_likelihoods(docs, vocabulary).collect()
    expected = plain(rows)
    assert {r.doc_id: (r.held_out, r.n_tokens, r.n_known, r.train_tokens) for r in got} == {i: v[:4] for i, v in expected.items()}
    assert all(math.isclose(r.base_score, expected[r.doc_id][4], rel_tol=1e-9) and r.score < 0 for r in got)
    assert likelihood.text_likelihoods(docs.where("doc_id < 0"), vocabulary).collect() == []


def test_weights_learn_from_every_training_document(spark, monkeypatch, vocabulary):
    """Made-up texts. The start is fitted on one of them at most, yet the others' order of words counts."""
    monkeypatch.setattr(likelihood, "SAMPLE", 1)
    monkeypatch.setattr(likelihood, "STEP", 4)
    monkeypatch.setattr(likelihood, "RATE", 0.02)
    monkeypatch.setattr(attention.fit, "__defaults__", (1, 8, 0.02, 5))
    words = "one two three four five six seven eight nine ten".split()
    texts = [" ".join(words[(i + j) % 10] for j in range(200)) for i in range(150)]
    held = next(i for i in range(1000, 2000) if zlib.crc32(str(i).encode()) % 7 == 2)
    rows = [*enumerate(texts), (held, " ".join(texts[0].split()[::-1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    scores = {r.doc_id: r.score for r in likelihood.text_likelihoods(docs, vocabulary).collect()}
    assert scores[0] > scores[held] + 50


def test_attention_learns_order_and_scores_each_id_once():
    """Made-up ids in which each is followed by the next one."""
    texts = [np.arange(i, i + 100) % 10 for i in range(10)]
    model = attention.fit(texts, np.array([100.0] * 10 + [10]), 10, steps=150)
    score = lambda ids: model.log_probabilities(attention.windows(np.array(ids), 10, 11)).sum()
    assert score(np.arange(50) % 10) > score(np.arange(50)[::-1] % 10) + 50
    rows = attention.windows(np.arange(75), 99, 100)
    assert rows[:, attention.CONTEXT + 1:].ravel()[:75].tolist() == list(range(75))
    # Probabilities of all continuations of a text add up to one, and later ids change none before them.
    ahead = [model.log_probabilities(attention.windows(np.array([3, 4, i]), 10, 11))[0] for i in range(11)]
    assert math.isclose(sum(math.exp(logs[2]) for logs in ahead), 1, rel_tol=1e-3)
    assert np.ptp([logs[1] for logs in ahead]) < 1e-5


def test_slopes_are_those_of_the_loss():
    model = attention.AttentionModel.fresh(np.arange(1.0, 40), 1)
    rows = attention.windows(np.random.default_rng(1).integers(0, 38, 90), 38, 39)
    ids, target = model.places[rows[:, :-1]], rows[:, attention.CONTEXT + 1:].ravel()
    loss = lambda: -(model.log_probabilities(rows).ravel() - model.inside[target])[target != 39].mean()
    slopes = attention._slopes(model, ids, target)
    for weights, slope in ((model.query, slopes[1]), (model.key, slopes[2]), (model.value, slopes[3]), (model.outer, slopes[5])):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, weights[at] = weights[at], weights[at] + 0.02
        above = loss()
        weights[at] = before - 0.02
        assert math.isclose((above - loss()) / 0.04, slope[at], rel_tol=0.05)
        weights[at] = before
