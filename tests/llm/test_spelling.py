"""Spelling variants against a plain comparison of all words."""

import random
from collections import Counter

import pytest

from lodestar.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(words):
    """{word: (form, root, n, n_near, form_n)} from {word: n}."""
    forms, near = {}, {}
    for word, n in words.items():
        others = sorted((-m, other) for other, m in words.items() if one_edit(word, other))
        near[word] = len(others)
        if others and -others[0][0] >= 2 * n:
            forms[word] = others[0][1]

    def root(word):
        return root(forms[word]) if word in forms else word

    return {w: (forms.get(w), root(w), n, near[w], words[forms[w]] if w in forms else None) for w, n in words.items()}


@pytest.mark.parametrize("cell, leaf", [(1 << 14, 32), (20, 2)])
def test_equals_the_plain_version(spark, monkeypatch, cell, leaf):
    monkeypatch.setattr(spelling, "CELL", cell)
    monkeypatch.setattr(spelling, "LEAF", leaf)
    random.seed(cell)
    words = ["".join(random.choices("abcàÿ", k=random.randint(4, 8))) for _ in range(300)]
    words += ["z" * 300, "z" * 299, "z" * 150 + "y" + "z" * 149, "ABCDE", "abcde"]
    often = [1 / (i % 50 + 1) for i in range(len(words))]
    texts = [" ".join(random.choices(words, often, k=60)) + "." for _ in range(80)] + [" ".join(words[-5:])] * 3 + [None, "", "12 ß, x-y"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    lower = lambda w: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w)
    counts = Counter(lower(w) for t in texts if t for w in t.replace(".", "").split() if len(w) >= 5)
    expected = plain({w: n for w, n in counts.items() if n >= 3})
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}
    assert got == expected and sum(v[0] is not None for v in got.values()) > 5


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("abcde",)], "text string")
    assert spelling.spelling_variants(docs).collect() == []


def test_chains_lead_to_the_last_form(spark):
    """Each made-up word is twice as frequent as the one before."""
    words = ["abcde" + "f" * i for i in range(7)]
    docs = spark.createDataFrame([(" ".join([w] * (3 << i)),) for i, w in enumerate(words)], "text string")
    assert {r.root for r in spelling.spelling_variants(docs).collect()} == {words[-1]}
