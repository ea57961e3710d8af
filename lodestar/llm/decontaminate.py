"""Documents that hold benchmark passages, found by spaced-seed hashing.

A spaced seed hashes the words at fixed places of a span and ignores those between, so a
changed word spoils only the seeds that look at it. Seeds of the documents meet those of the
benchmark in a broadcast join; around each hit, document and item are compared word by word.
All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, saved

# Places that each mask reads in a span of words. Together they find every overlap of 16 words
# with up to three changed, of 13 or 14 with two, and of 10 or more with one.
MASKS = ((0, 1, 2, 3, 4, 7), (0, 1, 2, 6, 8, 9), (0, 3, 4, 6, 8, 9), (1, 4, 5, 6, 7, 9))
SPAN = 10
# Items of 10 to 12 or 15 words may have one more word changed than that; these find the rest.
CLOSE = ((0, 2, 5, 7, 8), (0, 3, 5, 7, 8), (2, 3, 5, 6, 9), (1, 2, 3, 4, 8))
OVERLAP = 16            # words of an overlap, or all of an item that has fewer
EQUAL = 0.8             # share of them that must agree
SENTENCE_END = r"[.!?;:\u3002\uFF01\uFF1F\uFF1B\uFF1A\r\n]+"
SEEDS = 1_000_000       # benchmark seeds broadcast at a time: about 40 MB
# A character of a script that puts no spaces between words, with its marks. The range in front
# spares other letters the slower look-up of their script.
UNSPACED = r"([\x{0E00}-\x{10FFFF}&&[" + "".join(rf"\p{{Is{name}}}" for name in (
    "Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan")) + r"]]\p{M}*)"


def _words(text: Column) -> Column:
    """The lower-cased runs of letters, marks and digits; characters in scripts without spaces."""
    return F.split(F.regexp_replace(F.lower(text), UNSPACED, " $1 "), r"[^\p{L}\p{M}\p{N}]+")


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text."""
    return F.transform(_words(text), lambda word: F.xxhash64(word))


def _item_words(text: Column) -> Column:
    """Hashes of the words of an item or a sentence, without the empty ones at its ends."""
    return F.transform(F.filter(_words(text), lambda word: word != ""), lambda word: F.xxhash64(word))


def masks_of(size: int) -> list[tuple[int, tuple[int, ...]]]:
    """(span, places) of the masks that find every overlap with an item of ``size`` words.

    An item shorter than ``SPAN`` has one mask, which reads all of its words.
    """
    if size < SPAN:
        return [(size, tuple(range(size)))]
    return [(SPAN, mask) for mask in (MASKS + CLOSE if size in (10, 11, 12, 15) else MASKS)]


def _seeds(rows: DataFrame, place: str, masks: dict, own: bool = False) -> DataFrame:
    """One row for each mask and each place of an array of word hashes where its span fits.

    ``masks`` has the sizes of the items that need each mask; with ``own``, rows are items and
    use only theirs. The outer form keeps Spark from computing the hashes twice, once to
    filter rows; rows without a place have a null seed and join nothing.
    """
    size, least = F.size("words"), min(span for span, _ in masks)
    placed = rows.select("*", F.explode_outer(F.when(size >= least, F.sequence(F.lit(0), size - least))).alias(place))
    seeds = []
    for number, ((span, mask), sizes) in enumerate(masks.items()):
        seed = F.xxhash64(F.lit(number), *(F.get("words", F.col(place) + at) for at in mask))
        if span > least:
            seed = F.when(F.col(place) + span <= size, seed)
        seeds.append(F.when(F.least(size, F.lit(OVERLAP)).isin(sizes), seed) if own else seed)
    return placed.select("*", F.explode_outer(F.array(*seeds)).alias("seed"))


def benchmark_overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, at_word, n_words, n_equal) of each document and item that overlap.

    They overlap if ``OVERLAP`` words in a row of the item, or all if it has fewer, stand in
    the document with at least ``EQUAL`` of them unchanged. ``at_word`` is where the item
    starts in the document (negative if its start is missing), ``n_equal`` of its
    ``n_words`` agree there; of several places the fullest counts, then the first. Items
    under ``SPAN`` words must stand unchanged, as a changed one can't be told from chance.
    In scripts without spaces each character counts as a word. Null and empty texts match
    nothing. Repeated rows give the same result once; other columns are not read.
    """
    items = items.select("item_id", _item_words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    masks: dict = {}
    for row in items.select(F.least(F.size("words"), F.lit(OVERLAP)).alias("size")).distinct().orderBy("size").collect():
        for mask in masks_of(row["size"]):
            masks.setdefault(mask, []).append(row["size"])
    masks = masks or {mask: [OVERLAP] for mask in masks_of(OVERLAP)}
    keys = _seeds(items, "at", masks, own=True).where("seed is not null").select(
        "seed", "item_id", "at", F.size("words").alias("n_words")).distinct()
    blocks = -(-keys.count() // SEEDS)
    hashed = _seeds(docs.select("doc_id", word_hashes(F.col("text")).alias("words")), "place", masks)
    found = None
    for block in range(max(1, blocks)):
        part = keys.where(F.pmod("seed", F.lit(max(1, blocks))) == block)
        begin = F.col("place") - F.col("at")
        hits = hashed.join(F.broadcast(part), "seed").select(
            "doc_id", "item_id", begin.alias("at_word"),
            F.slice("words", F.greatest(begin, F.lit(0)) + 1, F.col("n_words")).alias("around"))
        found = hits if found is None else found.unionByName(hits)
    near = found.dropDuplicates(["doc_id", "item_id", "at_word"]).join(items, "item_id")
    before = F.least(F.col("at_word"), F.lit(0))
    equal = F.transform("words", lambda word, i: F.coalesce(
        (F.get("around", i + before) == word).cast("int"), F.lit(0)))
    length = F.least(F.size("words"), F.lit(OVERLAP))
    total = lambda values: F.aggregate(values, F.lit(0), lambda a, b: a + b)
    close = F.exists(F.sequence(F.lit(1), F.size("words") - length + 1),
                     lambda start: total(F.slice("equal", start, length)) >= EQUAL * length)
    checked = near.withColumn("equal", equal).where(close).select(
        "doc_id", "item_id", "at_word", F.size("words").alias("n_words"), total(F.col("equal")).alias("n_equal"))
    best = F.max(F.struct("n_equal", (-F.col("at_word")).alias("early"), "n_words")).alias("best")
    return checked.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.early")).alias("at_word"), "best.n_words", "best.n_equal")


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that overlap a benchmark item, with that item."""
    return benchmark_overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without those that overlap a benchmark item.

    An item under ``SPAN`` words, such as a bare "yes", is common in clean text too. It counts
    only where it is a whole sentence or line of several words, or the whole document.
    Rows that share a doc_id, or have none, are judged each by its own text.
    """
    row = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("copy"))
    # Saved, so that its size is known: Spark broadcasts a small table instead of shuffling all texts.
    found = saved(benchmark_overlaps(docs.select(row.alias("doc_id"), "text"), items).select(
        F.col("doc_id").alias("leak"), "item_id", "n_words"))
    brief = found.where(F.col("n_words") < SPAN).join(
        items.select("item_id", _item_words(F.col("text")).alias("item")).where(F.size("item") < SPAN).distinct(), "item_id")
    brief = brief.groupBy("leak").agg(F.collect_set("item").alias("brief"))
    texts = docs.select(row.alias("place"), "text")
    whole = F.array_contains("brief", _item_words(F.col("text"))) | F.exists(
        F.split("text", SENTENCE_END),
        lambda part: (F.size(_item_words(part)) > 1) & F.array_contains("brief", _item_words(part)))
    stated = texts.join(brief, texts["place"] == brief["leak"]).where(whole).select("leak")
    leaks = saved(found.where(F.col("n_words") >= SPAN).select("leak").unionByName(stated).distinct())
    return docs.join(leaks, row == leaks["leak"], "left_anti")
