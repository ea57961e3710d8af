"""How businesses develop and compare: monthly ratings, words of complaints, competitors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.text import nan_to_null, strip_ws
from lodestar.operators.documents import sentiment_of
from lodestar.session import ship_package

TILE = 8192             # businesses of one city compared together


def current_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """The named columns of each review's newest version; copies count once."""
    newest = F.max_by(F.struct(*columns), "ingested_at").alias("newest")
    return reviews.groupBy("review_id").agg(newest).select("review_id", "newest.*")


def rating_trends(reviews: DataFrame) -> DataFrame:
    """Reviews and mean stars of every business by month, with a twelve-month view.

    Months without reviews between a business's first and last are rows too. Reviews are
    counted per month before any window, so a window holds a row for each month at most.
    """
    stars = nan_to_null("stars")
    monthly = current_reviews(reviews, "business_id", "date", "stars").groupBy(
        "business_id", F.trunc("date", "month").alias("start")).agg(
        F.count("*").alias("n"), F.count(stars).alias("rated"), F.sum(stars).alias("total"))
    by_month = Window.partitionBy("business_id").orderBy("start")
    until = F.coalesce(F.add_months(F.lead("start").over(by_month), -1), F.col("start"))
    every = monthly.withColumn("until", until).withColumn(
        "month", F.explode(F.expr("sequence(start, until, interval 1 month)")))
    own = F.col("month") == F.col("start")
    filled = every.select("business_id", "month", *(
        F.when(own, F.col(c)).otherwise(F.lit(0)).alias(c) for c in ("n", "rated", "total")))
    months = Window.partitionBy("business_id").orderBy("month")
    year = months.rowsBetween(-11, Window.currentRow)
    view = filled.select(
        "business_id", "month", F.col("n").alias("reviews"), F.try_divide("total", "rated").alias("avg_stars"),
        F.sum("n").over(year).alias("reviews_12m"),
        F.try_divide(F.sum("total").over(year), F.sum("rated").over(year)).alias("avg_stars_12m"))
    return view.withColumn("change_12m", F.col("avg_stars_12m") - F.lag("avg_stars_12m", 12).over(months))


def complaint_terms(reviews: DataFrame, n: int = 10) -> DataFrame:
    """Per business, the ``n`` words that its complaints use far more often than its praise.

    A word counts once for each review that holds it. The score is the difference between
    the smoothed shares of negative and of positive reviews with the word.
    """
    judged = current_reviews(reviews, "business_id", "stars", "text").select(
        "business_id", "text", sentiment_of(nan_to_null("stars")).alias("sentiment")).where("sentiment != 'neutral'")
    counts = [F.count_if(F.col("sentiment") == s) for s in ("negative", "positive")]
    totals = judged.groupBy("business_id").agg(counts[0].alias("all_complaints"), counts[1].alias("all_praise"))
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{Nd}]+"))
    terms = judged.select("business_id", "sentiment", F.explode(words).alias("term")).where("term != ''")
    held = terms.groupBy("business_id", "term").agg(
        counts[0].alias("complaints"), counts[1].alias("praise")).where("complaints > 0")
    share = lambda part, whole: (F.col(part) + 1) / (F.col(whole) + 2)
    score = F.round(share("complaints", "all_complaints") - share("praise", "all_praise"), 9)
    order = Window.partitionBy("business_id").orderBy(F.desc("score"), F.desc("complaints"), "term")
    return held.join(totals, "business_id").withColumn("score", score).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= F.lit(n)).select(
        "business_id", "rank", "term", "complaints", "praise", "score")


def located_vectors(listings: DataFrame, vectors: DataFrame) -> DataFrame:
    """One row for each business with a usable vector: where it is, and what to compare."""
    usable = F.exists("embedding", lambda x: x != 0)  # null for a missing vector
    stored = vectors.where(usable).dropDuplicates(["document_id"]).select("document_id", "embedding")
    businesses = listings.dropDuplicates(["business_id"]).select(
        "business_id", "name", nan_to_null("stars").alias("stars"), (F.col("is_open") == 1).alias("open"),
        F.lower(strip_ws("city")).alias("city"), F.lower(strip_ws("state")).alias("state"),
        F.concat(F.lit("doc_biz_"), "business_id").alias("document_id"))
    return businesses.where("city != '' AND state != ''").join(stored, "document_id").drop("document_id")


def _unit_rows(vectors: pa.ListArray) -> np.ndarray:
    rows = np.array(vectors.to_pylist(), np.float64)  # vectors of different lengths are an error
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def most_similar(asking: list[str], queries: np.ndarray, ids: list[str], rows: np.ndarray, n: int) -> list[tuple]:
    """(asking, id, cosine) of the ``n`` most similar others; ties go to the smaller id."""
    order = np.argsort(np.array(ids, object), kind="stable")
    ids, scores = [ids[i] for i in order], np.round(queries @ rows[order].T, 6)
    found = []
    for own, line in zip(asking, scores):
        keep = min(n + 1, len(line))  # one more, as a business may meet itself
        near = np.flatnonzero(line >= np.partition(line, len(line) - keep)[len(line) - keep])
        best = [i for i in near[np.argsort(-line[near], kind="stable")] if ids[i] != own][:n]
        found += [(own, ids[i], float(line[i])) for i in best]
    return found


def nearest_competitors(located: DataFrame, n: int = 5) -> DataFrame:
    """For every business, the ``n`` open ones of its city most like it, and the rating gap.

    ``located`` comes from :func:`located_vectors`, best stored, as it is read several times.
    The businesses of a city are packed into tiles of bounded size, and pairs of tiles are
    compared, so a large city is spread over many tasks and only ``n`` rows for each
    business leave a comparison.
    """
    ship_package(located.sparkSession)
    sizes = located.groupBy("city", "state").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    tile = F.pmod(F.xxhash64("business_id"), F.col("parts")).alias("tile")
    listed = lambda name: F.collect_list(F.when(F.col("open"), F.col(name)))
    tiles = located.join(sizes, ["city", "state"]).groupBy("city", "state", tile).agg(
        F.collect_list("business_id").alias("asking"), F.collect_list("embedding").alias("queries"),
        listed("business_id").alias("ids"), listed("embedding").alias("rows"))
    pairs = tiles.select("city", "state", "asking", "queries").join(
        tiles.where(F.size("ids") > 0).select("city", "state", "ids", "rows"), ["city", "state"])

    def compare(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                asking, ids = (batch[c][at].as_py() for c in ("asking", "ids"))
                queries, rows = (_unit_rows(batch[c][at].values) for c in ("queries", "rows"))
                found = most_similar(asking, queries, ids, rows, n)
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(shape.names, row)) for row in found], schema=shape)

    shape = pa.schema([("business_id", pa.string()), ("competitor_id", pa.string()), ("similarity", pa.float64())])
    spread = pairs.drop("city", "state").repartition(located.sparkSession.sparkContext.defaultParallelism * 4)
    near = spread.mapInArrow(compare, "business_id string, competitor_id string, similarity double")
    order = Window.partitionBy("business_id").orderBy(F.desc("similarity"), "competitor_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.lit(n))
    own = located.select("business_id", F.col("stars").alias("own_stars"))
    others = located.select(F.col("business_id").alias("competitor_id"), F.col("name").alias("competitor_name"), "stars")
    return ranked.join(own, "business_id").join(others, "competitor_id").select(
        "business_id", "rank", "competitor_id", "competitor_name", "similarity",
        (F.col("own_stars") - F.col("stars")).alias("rating_gap"))
