"""Corpus operators on tables that also have columns named as those used inside them."""

import pytest
from pyspark.sql import functions as F

from lodestar.llm import (
    decontaminate, language, mixing, quality, secrets, simhash, substrings, toxicity)

NAMES = ["leak", "chosen", "place", "data", "label", "words", "seed", "at", "size", "score", "copy", "item_id",
         "component_id", "fingerprint", "spans", "n", "hash", "bucket", "lang_pred", "shard", "target", "taken"]
PROSE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"{PROSE} number {i}", "en" if i % 2 else "fr", "web") for i in range(40)]
    plain = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return plain.select("*", *(F.lit("x").alias(name) for name in NAMES))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 2, "x") for i in range(40)],
                                 "doc_id long, quality int, toxic int, label string")


def test_all_operators_accept_clashing_columns(spark, docs, labels):
    items = spark.createDataFrame([(1, PROSE, "x")], "item_id long, text string, leak string")
    assert decontaminate.drop_leaks(docs, items).count() == 0
    assert decontaminate.drop_leaks(docs, items.where("item_id = 2")).count() == 40
    assert language.predict_languages(docs, *language.fit_languages(docs)).count() == 40
    assert toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels)).count() == 40
    assert quality.keep_good(docs, quality.fit_quality(docs, labels)).columns == docs.columns
    assert simhash.drop_near_duplicates(docs).columns == docs.columns
    assert secrets.redact_documents(docs).count() == 40
    assert substrings.remove_repeats(docs).count() == 40
    assert mixing.mixed_texts(docs).count() > 0


def test_toxicity_without_a_term_scores_nothing(spark, docs, labels):
    """Toxic and clean documents share all words, so no term tells them apart."""
    lexicon = toxicity.fit_toxicity(docs, labels)
    assert not lexicon.weights
    assert {r.score for r in toxicity.toxicity_scores(docs, lexicon).collect()} == {0.0}
