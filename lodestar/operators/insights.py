"""Owner-dashboard and directory analytics for every business at once.

KPIs are one hash aggregation with map-side partial aggregation, so the most-reviewed
business costs one partial row per map task. Per-business review feeds use
``row_number() <= n`` with a literal n, which Spark plans as a WindowGroupLimit before
the shuffle: each map task forwards at most n rows per business, so a business holding
a third of all reviews never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.text import label, like_literal, nan_to_null, strip_ws
from lodestar.operators.documents import sentiment_of

FEED_ITEM = "struct<stars:double,review_date:date,document_text:string>"


# ---------------------------------------------------------------- KPIs

def kpis_by(gold_reviews: DataFrame, key: str) -> DataFrame:
    """Review count, mean stars and per-sentiment counts per ``key``."""
    s = F.col("sentiment")
    return gold_reviews.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg("stars").alias("avg_stars"),
        F.count_if(s == "positive").alias("pos_cnt"),
        F.count_if(s == "neutral").alias("neu_cnt"),
        F.count_if(s == "negative").alias("neg_cnt"),
    )


def business_kpis(gold_reviews: DataFrame) -> DataFrame:
    """KPIs per business_id, orphans included."""
    return kpis_by(gold_reviews, "business_id")


def review_kpis(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """KPIs per business_id straight from the raw tables.

    Reviews are aggregated before they meet the listings, so partial sums leave the map
    tasks. A review counts once for each listing row of its business, as in gold reviews.
    """
    stars = nan_to_null("stars")
    kpis = business_kpis(reviews.select("business_id", stars.alias("stars"), sentiment_of(stars).alias("sentiment")))
    copies = listings.groupBy("business_id").agg(F.count(F.lit(1)).alias("copies"))
    times = F.coalesce("copies", F.lit(1))
    counts = ("total_reviews", "pos_cnt", "neu_cnt", "neg_cnt")
    return kpis.join(copies, "business_id", "left").select(
        *[(F.col(c) * times).alias(c) if c in counts else c for c in kpis.columns])


def newest_candidates(reviews: DataFrame, n: int, sentiment: str | None = None) -> DataFrame:
    """Raw reviews that can be among the ``n`` newest of their business, ties included.

    The cut needs no listing columns, so it runs in the map tasks before any join.
    """
    if sentiment is not None:
        reviews = reviews.where(sentiment_of(nan_to_null("stars")) == sentiment)
    w = Window.partitionBy("business_id").orderBy(F.col("date").desc_nulls_last(), "review_id")
    return reviews.withColumn("_place", F.rank().over(w)).where(F.col("_place") <= F.lit(n)).drop("_place")


def business_kpis_by_name(gold_reviews: DataFrame) -> DataFrame:
    """KPIs per exact non-NULL business name, pooling a chain's locations."""
    return kpis_by(gold_reviews.where(F.col("business_name").isNotNull()), "business_name")


def review_kpis_by_name(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """As ``business_kpis_by_name``, straight from the raw tables.

    Reviews are reduced to one row for each business before these meet their names.
    """
    stars = nan_to_null("stars")
    sentiment = sentiment_of(stars)
    sums = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("total_reviews"), F.sum(stars).alias("stars"), F.count(stars).alias("rated"),
        *(F.count_if(sentiment == kind).alias(f"{kind[:3]}_cnt") for kind in ("positive", "neutral", "negative")))
    names = listings.where(F.col("name").isNotNull()).groupBy("business_id", F.col("name").alias("business_name")).agg(
        F.count(F.lit(1)).alias("copies"))
    pooled = lambda name: F.sum(F.col(name) * F.col("copies"))
    return sums.join(names, "business_id").groupBy("business_name").agg(
        pooled("total_reviews").alias("total_reviews"), F.try_divide(pooled("stars"), pooled("rated")).alias("avg_stars"),
        *(pooled(name).alias(name) for name in ("pos_cnt", "neu_cnt", "neg_cnt")))


def _pct(part: str, total: str = "total_reviews") -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(total)) * F.lit(100.0),
                      F.lit(0.0))


def sentiment_shares(listings: DataFrame, kpis: DataFrame) -> DataFrame:
    """Headline figures for every listed business; zeros when it has no reviews."""
    ids = listings.select("business_id").distinct()
    j = ids.join(kpis, "business_id", "left")
    return j.select(
        "business_id",
        F.coalesce("total_reviews", F.lit(0)).cast("bigint").alias("total_reviews"),
        F.coalesce("avg_stars", F.lit(0.0)).alias("avg_stars"),
        F.coalesce("pos_cnt", F.lit(0)).cast("bigint").alias("pos_cnt"),
        F.coalesce("neg_cnt", F.lit(0)).cast("bigint").alias("neg_cnt"),
    ).select("*", _pct("pos_cnt").alias("pos_pct"), _pct("neg_cnt").alias("neg_pct"))


# ---------------------------------------------------------------- review feeds

def newest_order() -> list[Column]:
    """Newest review first, undated last; ties by document id, then text."""
    return [F.col("review_date").desc_nulls_last(), F.col("document_id").asc(),
            F.col("document_text").asc()]


def newest_per(gold_reviews: DataFrame, key: str | list[str], n: int,
               sentiment: str | None = None) -> DataFrame:
    """The first ``n`` reviews per key in newest order, with a 1-based ``rank``."""
    keys = [key] if isinstance(key, str) else key
    df = gold_reviews
    if sentiment is not None:
        df = df.where(F.col("sentiment") == sentiment)
    w = Window.partitionBy(*keys).orderBy(*newest_order())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(n))


def recent_praise(gold_reviews: DataFrame, key: str = "business_id", n: int = 6) -> DataFrame:
    return newest_per(gold_reviews, key, n, "positive").select(
        key, "rank", "stars", "review_date", "document_text")


def recent_complaints(gold_reviews: DataFrame, key: str = "business_id", n: int = 6) -> DataFrame:
    return newest_per(gold_reviews, key, n, "negative").select(
        key, "rank", "stars", "review_date", "document_text")


def feedback_archive(gold_reviews: DataFrame, key: str = "business_id", n: int = 100) -> DataFrame:
    cols = [key, "rank", "review_id"] + (["business_id"] if key != "business_id" else []) + [
        "stars", "sentiment", "review_date", "document_text"]
    return newest_per(gold_reviews, key, n).select(*cols)


def latest_reviews(gold_reviews: DataFrame, key: str = "business_id", n: int = 3) -> DataFrame:
    return newest_per(gold_reviews, key, n).select(
        key, "rank", "stars", "sentiment", "review_date", "document_text")


def praise_and_complaints(gold_reviews: DataFrame, key: str, n: int = 6) -> DataFrame:
    """Per key, arrays of the newest ``n`` positive and ``n`` negative reviews, in rank order.

    One window partitioned by (key, sentiment) serves both feeds, so the review rows are
    shuffled once; each array holds at most ``n`` items.
    """
    top = newest_per(gold_reviews.where(F.col("sentiment").isin("positive", "negative")),
                     [key, "sentiment"], n)
    item = F.struct("rank", "stars", "review_date", "document_text")

    def feed(which: str) -> Column:
        arr = F.array_sort(F.collect_list(F.when(F.col("sentiment") == which, item)))
        return F.transform(arr, lambda x: F.struct(x["stars"].alias("stars"),
                                                   x["review_date"].alias("review_date"),
                                                   x["document_text"].alias("document_text")))

    return top.groupBy(key).agg(feed("positive").alias("praise"), feed("negative").alias("complaints"))


def _empty_feed() -> Column:
    return F.expr(f"cast(array() as array<{FEED_ITEM}>)")


# ---------------------------------------------------------------- dashboards

def all_business_dashboards(listings: DataFrame, gold_reviews: DataFrame,
                            archive_n: int = 100, feed_n: int = 6) -> DataFrame:
    """Dashboard row of every listed business: headline KPIs, praise, complaints, archive size.

    Every business goes through the same aggregation and window; the archive size is the
    number of rows the archive keeps, min(rows, archive_n), read off the KPI count.
    """
    shares = sentiment_shares(listings, business_kpis(gold_reviews))
    feeds = praise_and_complaints(gold_reviews, "business_id", feed_n)
    j = shares.join(feeds, "business_id", "left")
    return j.select(
        "business_id", "total_reviews", "avg_stars", "pos_pct", "neg_pct",
        F.coalesce("praise", _empty_feed()).alias("praise"),
        F.coalesce("complaints", _empty_feed()).alias("complaints"),
        F.least(F.col("total_reviews"), F.lit(archive_n)).cast("int").alias("archive_size"),
    )


def chain_dashboards(gold_reviews: DataFrame, feed_n: int = 6) -> DataFrame:
    """Dashboards per exact business name, pooling every location of a chain."""
    named = gold_reviews.where(F.col("business_name").isNotNull())
    k = kpis_by(named, "business_name")
    feeds = praise_and_complaints(named, "business_name", feed_n)
    j = k.join(feeds, "business_name", "left")
    return j.select(
        "business_name", "total_reviews",
        F.coalesce("avg_stars", F.lit(0.0)).alias("avg_stars"),
        "pos_cnt", "neu_cnt", "neg_cnt",
        _pct("pos_cnt").alias("pos_pct"), _pct("neg_cnt").alias("neg_pct"),
        F.coalesce("praise", _empty_feed()).alias("praise"),
        F.coalesce("complaints", _empty_feed()).alias("complaints"),
    )


PROFILE_COLUMNS = ["business_id", "business_name", "address", "city", "state", "postal_code",
                   "primary_category", "business_rating", "review_count", "price_range",
                   "is_open", "hours", "business_features"]


def business_profile_by_id(asks: DataFrame, gold_business: DataFrame) -> DataFrame:
    """Gold profile of every distinct asked business_id that has a listing row."""
    ids = asks.select("business_id").distinct()
    one = gold_business.dropDuplicates(["business_id"])
    return one.join(ids, "business_id", "left_semi").select(*PROFILE_COLUMNS)


def business_profile_by_name(gold_business: DataFrame) -> DataFrame:
    """One profile per exact name: the location with the smallest business_id.

    A single aggregation: the minimum of a struct led by business_id picks that row, and
    the distinct id count gives the number of locations.
    """
    cols = ["business_id", "city", "state", "primary_category", "business_rating",
            "review_count", "is_open"]
    agg = gold_business.where(F.col("business_name").isNotNull()).groupBy("business_name").agg(
        F.min(F.struct(*cols)).alias("_p"), F.count_distinct("business_id").alias("locations"))
    return agg.select("business_name", *[F.col("_p")[c].alias(c) for c in cols], "locations")


def owner_dashboard(asks: DataFrame, listings: DataFrame, gold_reviews: DataFrame,
                    feed_n: int = 6) -> DataFrame:
    """Dashboard of every business an owner asked about (listed or not).

    Reviews are cut to the asked ids first with a semi join, so the aggregation and the
    feed window only see those businesses' rows.
    """
    ids = asks.select("business_id").distinct()
    mine = gold_reviews.join(ids, "business_id", "left_semi")
    k = business_kpis(mine)
    feeds = praise_and_complaints(mine, "business_id", feed_n)
    prof = listings.dropDuplicates(["business_id"]).select(
        "business_id", F.col("name").alias("business_name"), "city", "state", "is_open")
    j = ids.join(prof, "business_id", "left").join(k, "business_id", "left") \
        .join(feeds, "business_id", "left")
    total = F.coalesce("total_reviews", F.lit(0)).cast("bigint")
    return j.select(
        "business_id", "business_name", "city", "state", "is_open",
        total.alias("total_reviews"),
        F.coalesce("avg_stars", F.lit(0.0)).alias("avg_stars"),
        F.coalesce(F.try_divide(F.col("pos_cnt").cast("double"), total) * 100.0, F.lit(0.0)).alias("pos_pct"),
        F.coalesce(F.try_divide(F.col("neg_cnt").cast("double"), total) * 100.0, F.lit(0.0)).alias("neg_pct"),
        F.coalesce("praise", _empty_feed()).alias("praise"),
        F.coalesce("complaints", _empty_feed()).alias("complaints"),
    )


# ---------------------------------------------------------------- directory

LISTING_COLUMNS = ["business_id", "business_name", "city", "state", "primary_category",
                   "review_count"]


def most_reviewed_order() -> list[Column]:
    return [F.col("review_count").desc_nulls_last(), F.col("business_id").asc()]


def top_businesses(gold_business: DataFrame, n: int = 300) -> DataFrame:
    """The n most-reviewed listing rows with a rank and display label.

    ``orderBy().limit(n)`` runs as a per-partition top-n and a merge of n rows per
    partition; only the n kept rows are numbered.
    """
    top = gold_business.select(*LISTING_COLUMNS).orderBy(*most_reviewed_order()).limit(n)
    w = Window.orderBy(*most_reviewed_order())
    return top.select(F.row_number().over(w).alias("rank"), *LISTING_COLUMNS,
                      label("business_name", "city", "state").alias("label"))


def match_terms(terms: DataFrame, gold_business: DataFrame) -> DataFrame:
    """Pairs (term, listing row) where name, city or main category contains the term.

    The term is stripped; a blank term matches every row. Matching ignores case, '%'
    and '_' act as wildcards and a backslash matches itself. The term table is joined
    as the broadcast side of a nested-loop join, so the listings are scanned once
    without a shuffle; only matching pairs are produced.
    """
    t = terms.select("term_id", strip_ws("term").alias("t"))
    t = t.select("term_id", (F.col("t") == "").alias("blank"),
                 F.concat(F.lit("%"), F.lower(like_literal("t")), F.lit("%")).alias("pattern"))
    b = gold_business.select(*LISTING_COLUMNS)

    def has(c: str) -> Column:
        return F.expr(f"coalesce(lower(`{c}`) LIKE pattern, false)")

    cond = F.col("blank") | has("business_name") | has("city") | has("primary_category")
    return b.join(F.broadcast(t), cond, "inner")


def directory_search(terms: DataFrame, gold_business: DataFrame, n: int = 300,
                     max_broadcast_terms: int = 100_000) -> DataFrame:
    """Every search term at once: its first n matches, most-reviewed first.

    Terms are broadcast in blocks of at most ``max_broadcast_terms`` rows; each block is
    one nested-loop join over the listings, and the per-term top-n keeps at most n rows
    per term in every map task before the shuffle. A blank term matches every listing, so
    it only meets the n most reviewed ones.
    """
    blank = strip_ws("term") == ""
    popular = gold_business.orderBy(*most_reviewed_order()).limit(n)
    pairs = match_terms(terms.where(blank), popular)
    blocks = max(1, -(-terms.count() // max_broadcast_terms))
    for i in range(blocks):
        part = terms.where(~blank & (F.pmod(F.xxhash64("term_id"), F.lit(blocks)) == i))
        pairs = pairs.unionByName(match_terms(part, gold_business))
    w = Window.partitionBy("term_id").orderBy(*most_reviewed_order())
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(n))
    return ranked.select("term_id", "rank", *LISTING_COLUMNS,
                         label("business_name", "city", "state").alias("label"))


def resolve_labels(results: DataFrame) -> DataFrame:
    """Per term and non-NULL label, the business of the smallest-rank row carrying it."""
    agg = results.where(F.col("label").isNotNull()).groupBy("term_id", "label").agg(
        F.min(F.struct("rank", "business_id")).alias("_r"))
    return agg.select("term_id", "label", F.col("_r.business_id").alias("business_id"),
                      F.col("_r.rank").alias("rank"))


def stored_review_count_drift(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Stored review_count against distinct review ids present, per listed business."""
    stored = listings.dropDuplicates(["business_id"]).select(
        "business_id", F.col("review_count").alias("stored"))
    # Distinct (business, review) pairs are found with a shuffle on both columns, then
    # counted per business with map-side partial counts: a heavily reviewed business is
    # spread over many tasks instead of sending all of its review ids to one.
    counted = reviews.select("business_id", "review_id").distinct() \
        .groupBy("business_id").agg(F.count("review_id").alias("counted"))
    j = stored.join(counted, "business_id", "left")
    c = F.coalesce("counted", F.lit(0)).cast("bigint")
    return j.select("business_id", "stored", c.alias("counted"),
                    (c - F.col("stored")).alias("drift"))

