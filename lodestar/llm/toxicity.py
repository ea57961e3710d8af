"""Toxicity of whole texts from a weighted lexicon, matched after folding disguises.

Homoglyphs and digits that stand for letters are folded first, in terms and texts alike. One
Aho-Corasick automaton then finds all terms at word starts. Words or phrases that hold a term
without being toxic are exceptions, which the same automaton finds. The weights found are
summed and normalised by length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import held_out, labelled_sample, map_batches, read, slices

PER_CLASS = 1000        # labelled documents of each class that the fit reads at most
TERMS = 2000            # terms of the lexicon at most
TOXIC = 0.3             # lowest score predicted as toxic
STEMS = range(3, 9)     # letters of a word start that can be a term
PIECE = 1 << 20         # characters of a text folded at a time

# Characters that look like a Latin letter or stand for one; l and 1 both count as i.
_FOLDS = {
    "a": "4аα", "b": "8вβ", "c": "сϲ", "e": "3еε", "h": "н", "i": "1lіι", "k": "кκ", "m": "м",
    "o": "0оοσ", "p": "рρ", "s": "5ѕ", "t": "7тτ", "u": "υ", "x": "хχ", "y": "уγ",
}
_FOLD = str.maketrans({**{chr(0xFF41 + i): "i" if i == 11 else chr(97 + i) for i in range(26)},
                       **{c: letter for letter, others in _FOLDS.items() for c in others}})
# Marks that stand for a letter do so only inside a word; behind one they are decoration.
_MARKS = {"!": "i", "|": "i", "@": "a", "$": "s"}
_INSIDE = re.compile(r"(?<=\w)[!|@$](?=\w)")
_WORD = re.compile(r"[^\W\d_]+")


def fold(text: str) -> str:
    """Lower-case a text and fold its disguised letters; the length may change by lower-casing only."""
    return _INSIDE.sub(lambda mark: _MARKS[mark[0]], text.lower()).translate(_FOLD)


@dataclass
class Lexicon:
    """Weights of folded terms, exceptions, and the weight by length that scores one half.

    A term that starts with a space matches at word starts, one that also ends with a space
    matches whole words.
    """

    weights: dict[str, float]
    exceptions: frozenset[str]
    half: float

    def __post_init__(self):
        self.automaton = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            self.automaton.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            self.automaton.add_word(phrase, (len(phrase), 0.0))
        if self.weights or self.exceptions:
            self.automaton.make_automaton()

    def density(self, text: str) -> float:
        """Summed weights of the terms found, over the square root of the number of words."""
        total, words, start = 0.0, 0, 0
        while self.weights and start < len(text):
            end = text.find(" ", start + PIECE)
            end = len(text) if end < 0 else end
            tokens = _WORD.findall(fold(text[start:end]))
            start, words = end, words + len(tokens)
            line = f" {' '.join(tokens)} "
            found, spared = {}, []
            for last, (size, weight) in self.automaton.iter(line):
                first = last - size + 1
                if weight:
                    found[first] = max(found.get(first, 0.0), weight)
                else:
                    spared.append((first, last))
            for first, last in spared:
                found = {at: w for at, w in found.items() if not first <= at < last}
            total += sum(found.values())
        return total / math.sqrt(max(words, 1))

    def score(self, text: str | None) -> float:
        """0 without a term, growing towards 1 with the weights found."""
        density = self.density(text or "")
        return density / (density + self.half)


def _features(text: str) -> set[str]:
    words = set(_WORD.findall(fold(text)))
    return {f" {w[:n]}" for w in words for n in STEMS if n <= len(w)} | {f" {w} " for w in words if len(w) > 2}


def fit(texts: list[str], labels: list[int], exceptions: frozenset[str] = frozenset()) -> Lexicon:
    """Learn terms that mark toxic texts, their weights, exceptions, and the scale of scores.

    ``exceptions`` adds harmless phrases to the words that clean texts hold in spite of a term.
    """
    n_toxic, n_clean = sum(labels), len(labels) - sum(labels)
    if not n_toxic or not n_clean:
        return Lexicon({}, frozenset(), 1.0)
    toxic, clean = Counter(), Counter()
    for text in (t for t, label in zip(texts, labels) if label):
        toxic.update(_features(text))
    toxic = Counter({term: n for term, n in toxic.items() if n >= max(3, n_toxic // 200)})
    for text in (t for t, label in zip(texts, labels) if not label):
        clean.update(_features(text) & toxic.keys())
    odds = {t: math.log((n + 0.5) / (n_toxic + 1) * (n_clean + 1) / (clean[t] + 0.5)) for t, n in toxic.items()}
    strong = {t for t, n in toxic.items() if odds[t] - 2 / math.sqrt(n) > 3}
    # Of a word and its starts, the longest that is about as frequent says it best.
    vague = {t[:n] for t in strong for n in range(4, len(t)) if toxic[t] >= 0.95 * toxic[t[:n]]}
    ranked = sorted(strong - vague, key=lambda t: (-odds[t] * toxic[t], t))[:TERMS]
    weights = {term: odds[term] for term in ranked if not any(term[:n] in ranked for n in range(4, len(term)))}
    harmless = set()
    for text in (t for t, label in zip(texts, labels) if not label):
        harmless |= {f" {w} " for w in _WORD.findall(fold(text)) if f" {w} ".startswith(tuple(weights))}
    harmless -= toxic.keys()
    phrases = {f" {' '.join(_WORD.findall(fold(p)))} " for p in exceptions}
    lexicon = Lexicon(weights, frozenset((harmless | phrases) - weights.keys()), 1.0)
    found = sorted((lexicon.density(text), label) for text, label in zip(texts, labels))
    errors, best, cut = n_clean, n_clean + 1, 0.0
    for (density, label), (after, _) in zip(found, [*found[1:], (found[-1][0] * 2, 1)]):
        errors += 1 if label else -1
        if density < after and errors < best:
            best, cut = errors, max((density + after) / 2 if density else after / 2, 1e-9)
    # Without a cut no text holds a term: any positive scale then gives scores of 0.
    return Lexicon(weights, lexicon.exceptions, cut * (1 - TOXIC) / TOXIC or 1.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Lexicon:
    """Learn from at most ``per_class`` labelled documents of each class, none held out.

    Unless both classes have examples, the lexicon is empty and every score 0.
    """
    rows = labelled_sample(docs, labels, "toxic", per_class).select("data", "label").collect()
    return fit([bytes(row.data).decode("utf-8", "replace") for row in rows], [row.label for row in rows])


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score) of every document, from its whole text; null and empty texts score 0.

    No shuffle. Repeated rows are scored alike, an empty table gives no rows, and other
    columns are not read.
    """
    parts = (lexicon.weights, lexicon.exceptions, lexicon.half)

    def run(batches):
        own = Lexicon(*parts)
        for batch in slices(batches, "text"):
            scores = pa.array([own.score(t) for t in batch["text"].to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    narrow = docs.select(F.col("doc_id").cast("bigint"), "text")
    return map_batches(narrow, run, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents: score, and 1 for those of at least ``TOXIC``."""
    docs = read(spark, folder, "documents")
    lexicon = fit_toxicity(docs, read(spark, folder, "labels"))
    return toxicity_scores(docs, lexicon).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))
