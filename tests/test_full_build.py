"""The full build, rebuilds of gold tables, and sentiment learned from texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodestar.operators import sentiment
from lodestar.plans import build, jobs
from lodestar.sources.tables import current_folder, read_table
from tests.conftest import data_dir


def rows(report):
    return {r.table_name: (r.row_count, r.characters) for r in report.collect()}


def contents(spark, base):
    return {name: sorted(map(str, table.drop("last_updated").collect())) for name, table in build.current_tables(spark, base).items()}


def test_a_gold_table_can_be_rebuilt_in_place(spark, tmp_path):
    base = str(tmp_path / "gold")
    for scale in ("sf0.01", "sf0.001"):
        built = jobs.gold_business_documents(spark, data_dir(scale), base)
    assert spark.read.parquet(current_folder(spark, base)).count() == built.count() == read_table(
        spark, data_dir("sf0.001"), "listings").count()


def test_sentiment_of_held_out_reviews(spark, root):
    reviews = read_table(spark, root, "reviews")
    found = sentiment.text_sentiment(reviews).collect()
    held = [r for r in found if r.held_out]
    assert len(found) == reviews.select("review_id").distinct().count()
    labelled = sum(r.label is not None for r in found)
    assert 0.1 * labelled < len(held) < 0.3 * labelled
    assert sum(r.label == r.predicted for r in held) >= 0.8 * len(held)
    assert all(r.conflict == (r.label is not None and r.label != r.predicted) for r in found)


def test_stars_of_held_out_reviews_change_no_prediction(spark):
    reviews = read_table(spark, data_dir("sf0.001"), "reviews")
    held = F.pmod(F.xxhash64("review_id"), F.lit(sentiment.HELD_OUT)) == 0
    turned = reviews.withColumn("stars", F.when(held, 6 - F.col("stars")).otherwise(F.col("stars")))
    predicted = lambda table: {r.review_id: r.predicted for r in sentiment.text_sentiment(table).collect()}
    assert predicted(reviews) == predicted(turned)
    assert set(predicted(reviews.withColumn("stars", F.lit(None).cast("double"))).values()) == {"neutral"}


def test_sentiment_reads_texts_once(spark, root):
    """Learning and predicting use the stored counts of terms."""
    found = sentiment.text_sentiment(read_table(spark, root, "reviews").limit(300))
    plan = found._jdf.queryExecution().toString()
    assert "counts#" in plan and "text#" not in plan
