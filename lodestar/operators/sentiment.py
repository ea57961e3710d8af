"""Sentiment learned from review texts, to judge reviews without stars and to find contradictions."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.text import nan_to_null
from lodestar.operators.documents import latest_review_versions, sentiment_of
from lodestar.operators.search import stored

CLASSES = ("negative", "neutral", "positive")
HELD_OUT = 5            # one of so many labelled reviews is never learned from
FEATURES = 1 << 16      # hashed words, and as many word pairs


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """(review_id, text, label, held_out) of the newest version of every review.

    ``label`` comes from the stars and is NULL without them. A hash of the review_id picks the
    labelled reviews that are held out.
    """
    stars = nan_to_null("stars")
    latest = latest_review_versions(reviews).select(
        "review_id", F.coalesce("text", F.lit("")).alias("text"), F.when(stars.isNotNull(), sentiment_of(stars)).alias("label"))
    chosen = F.pmod(F.xxhash64("review_id"), F.lit(HELD_OUT)) == 0
    return latest.withColumn("held_out", F.col("label").isNotNull() & chosen)


def counted_terms(labelled: DataFrame, features: int = FEATURES) -> DataFrame:
    """The reviews with the hashed words and word pairs of their text as ``counts`` in its place."""
    steps = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{Nd}]+"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(numFeatures=2 * features, inputCol="terms", outputCol="counts", binary=True),
    ]
    return PipelineModel(steps).transform(labelled).select("review_id", "label", "held_out", "counts")


def fit_sentiment(counted: DataFrame) -> PipelineModel:
    """A logistic regression on the ``counts`` of reviews with a ``label``."""
    code = F.array_position(F.array(*map(F.lit, CLASSES)), F.col("label")) - 1
    steps = [
        IDF(inputCol="counts", outputCol="features", minDocFreq=2),
        LogisticRegression(labelCol="code", family="multinomial", regParam=0.02, maxIter=40, predictionCol="found"),
    ]
    return Pipeline(stages=steps).fit(counted.select("counts", code.cast("double").alias("code")))


def text_sentiment(reviews: DataFrame) -> DataFrame:
    """(review_id, label, predicted, held_out, conflict) of every review.

    ``predicted`` depends on the text alone and ``conflict`` marks reviews whose label says
    otherwise. Texts without words get the most usual sentiment; without anything to learn
    from, every review is neutral.
    """
    # Stored, as learning reads the terms several times.
    labelled = stored(counted_terms(labelled_reviews(reviews)), "counted_reviews")
    known = labelled.where("label IS NOT NULL AND NOT held_out")
    if known.isEmpty():
        found = labelled.withColumn("predicted", F.lit("neutral"))
    else:
        name = F.get(F.array(*map(F.lit, CLASSES)), F.col("found").cast("int"))
        found = fit_sentiment(known).transform(labelled).withColumn("predicted", name)
    conflict = F.coalesce(F.col("label") != F.col("predicted"), F.lit(False))
    return found.select("review_id", "label", "predicted", "held_out", conflict.alias("conflict"))
