"""Mix sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

Targets come from the weights, limited to a multiple of what a source has. Documents are
dealt into shards of bounded size. In each shard, a source's words form one stream of
equal-token blocks, and the shard's blocks go to the sources by highest quotients. Each
source then takes its quota of blocks: whole passes first, then blocks spread evenly over its
documents, which stand in a seeded order.
"""

from __future__ import annotations

import heapq
import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import WORD, read, saved, ship_package

REPEATS = 3             # times that a document may be taken at most
BLOCK = 64              # words in a block, about: small, so that small sources meet their targets
SHARD = 1 << 18         # words in a shard, about
SEED = 11


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def cycled_weights(sources: DataFrame) -> DataFrame:
    """The sources with ``weight`` 1, 2, 3, repeating in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % 3 + 1).cast("double"))


def capped_targets(sources: DataFrame, repeats: float = REPEATS) -> DataFrame:
    """``target`` words of each source: shares of all words by weight, below a limit.

    A source can't exceed ``repeats`` times its ``source_size``; what it can't take goes to
    the others by weight. Sources meet their limit in order of limit over weight, so one
    running sum finds how far that goes. ``sources`` has one row for each source.
    """
    limit = F.col("source_size") * float(repeats)
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = sources.withColumn("level", left / weights)  # words for each unit of weight
    full = F.col("level") * F.col("weight") >= limit
    rest = F.max(F.when(~full, F.col("level"))).over(everything)
    return level.withColumn("target", F.when(full, limit).otherwise(rest * F.col("weight"))).drop("level")


def sainte_lague(votes: list[float], seats: int) -> list[int]:
    """Apportion seats by the highest quotients votes / (2 * seats held + 1).

    Ties go to the earlier entry. Entries without votes get none.
    """
    total = sum(votes)
    if total <= 0:
        return [0] * len(votes)
    # Seats that the final divisor grants for certain; at most one for each entry is left.
    sure = max(0.0, seats - len(votes) / 2) / total
    held = [math.floor(v * sure + 0.5) if v * sure >= 0.5 else 0 for v in votes]
    while sum(held) > seats:  # rounding of the floats
        held[held.index(max(held))] -= 1
    queue = [(-v / (2 * held[i] + 1), i) for i, v in enumerate(votes) if v > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(held)):
        _, i = queue[0]
        held[i] += 1
        heapq.heapreplace(queue, (-votes[i] / (2 * held[i] + 1), i))
    return held


def _quotas(cells: pd.DataFrame) -> pd.DataFrame:
    """Blocks of each source in one shard, and how many of them the mix takes."""
    cells = cells.sort_values("source", na_position="last").reset_index(drop=True)
    blocks = (cells["words"] / BLOCK).round().clip(lower=1).astype("int64")
    votes = (cells["ratio"] * blocks).tolist()
    quota = sainte_lague(votes, round(sum(votes)))
    return cells.assign(blocks=blocks, quota=[min(q, REPEATS * b) for q, b in zip(quota, blocks)])[
        ["shard", "source", "words", "blocks", "quota"]]


def mix(docs: DataFrame, weights=cycled_weights) -> DataFrame:
    """(doc_id, size, source_size, target, taken, ranges) of every document.

    ``ranges`` are the words of the document that the mix takes: those from ``first`` to before
    ``until``, ``times`` times. ``taken`` counts them, repeats included: from none to three
    times its ``size``. ``weights`` turns a table of sources into one with a ``weight`` for
    each. Null texts have no words and a null source is a source of its own. Documents are
    dealt by hashes of doc_id and size, so reruns agree. Repeated rows are documents of their
    own, an empty table gives no rows, other columns are not read.
    """
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return _ranged(sized, sized, weights).select("doc_id", "size", "source_size", "target", "taken", "ranges")


def mixed_texts(docs: DataFrame, weights=cycled_weights) -> DataFrame:
    """The documents with the words that the mix takes, so that each source meets its target.

    ``text`` holds the document as often as it is taken whole, then its chosen passages, all
    divided by blank lines. ``taken`` counts these words, ``size`` those of the whole document
    and ``target`` those that its source should have; ``n_chars`` is counted anew where it
    exists. Other columns stay, documents of which nothing is taken go.
    """
    size = word_count(F.col("text")).alias("size")
    rows = docs.select("doc_id", "source", size, F.struct("*").alias("row"))
    ranged = _ranged(saved(docs.select("doc_id", "source", size)), rows, weights, F.col("row.text"))
    texts = ranged.where("taken > 0").withColumn("passages", _passages(F.col("row.text")))
    changed = {"text": F.col("passages")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("passages").cast(docs.schema["n_chars"].dataType)
    rest = [changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns
            if name not in ("size", "target", "taken")]
    return texts.select(*rest, "size", "target", "taken")


def _ranged(sized: DataFrame, rows: DataFrame, weights, *ties: Column) -> DataFrame:
    """``rows`` with source_size, target, taken and ranges; both tables have doc_id, source and size.

    ``ties`` order rows that agree in doc_id and size.
    """
    ship_package(sized.sparkSession)
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = saved(capped_targets(weights(sizes)))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    shards = max(1, round(total / SHARD))
    place = F.xxhash64("doc_id", F.lit(SEED))
    shard = F.pmod(place, F.lit(shards)).alias("shard")
    cells = sized.groupBy(shard, "source").agg(F.sum("size").alias("words")).where("words > 0")
    ratio = sources.select(F.col("source").alias("name"), F.try_divide("target", "source_size").alias("ratio"))
    known = cells.join(ratio, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    quotas = known.groupBy("shard").applyInPandas(
        _quotas, "shard bigint, source string, words bigint, blocks bigint, quota bigint").select(
        F.col("shard").alias("at"), F.col("source").alias("name"), "words", "blocks", "quota")
    own = Window.partitionBy("shard", "source").orderBy(place, "doc_id", "size", *ties)
    streams = rows.select("*", shard).withColumn(
        "end", F.sum("size").over(own.rowsBetween(Window.unboundedPreceding, 0)))
    dealt = streams.join(quotas, (F.col("shard") == F.col("at")) & F.col("source").eqNullSafe(F.col("name")), "left")
    none = F.array().cast("array<struct<first:bigint,until:bigint,times:bigint>>")
    ranged = dealt.select(*rows.columns, F.when(F.col("size") > 0, _ranges()).otherwise(none).alias("ranges"))
    taken = F.aggregate("ranges", F.lit(0).cast("bigint"), lambda sum, r: sum + (r["until"] - r["first"]) * r["times"])
    named = sources.select(F.col("source").alias("name"), "source_size", "target")
    return ranged.withColumn("taken", taken).join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")


def _ranges() -> Column:
    """The words of a document in the chosen blocks of its source's stream.

    Block b of n spans words b * words / n to (b + 1) * words / n. Every block is taken
    quota / n times; the remainder is spread evenly over the stream, whose order is seeded.
    Chosen blocks in a row make one range.
    """
    words, blocks, quota = F.col("words"), F.col("blocks"), F.col("quota")
    start, end = F.col("end") - F.col("size"), F.col("end")
    edge = lambda b: F.floor(b * words / blocks)
    first = F.greatest(F.floor(start * blocks / words) - 1, F.lit(0)).cast("bigint")
    last = F.least(F.floor(end * blocks / words) + 1, blocks - 1).cast("bigint")
    rest = quota % blocks
    chosen = lambda b: F.floor((b + 1) * rest / blocks) > F.floor(b * rest / blocks)
    near = F.sequence(first, last)
    opening = F.filter(near, lambda b: chosen(b) & ((b == first) | ~chosen(b - 1)))
    closing = F.filter(near, lambda b: chosen(b) & ((b == last) | ~chosen(b + 1)))

    def span(first: Column, until: Column, times: Column) -> Column:
        return F.struct(first.cast("bigint").alias("first"), until.cast("bigint").alias("until"),
                        times.cast("bigint").alias("times"))

    some = F.zip_with(opening, closing, lambda a, b: span(
        F.greatest(edge(a), start) - start, F.least(edge(b + 1), end) - start, F.lit(1)))
    whole = F.array(span(F.lit(0), F.col("size"), F.floor(quota / blocks)))
    return F.filter(F.concat(whole, some), lambda r: (r["until"] > r["first"]) & (r["times"] > 0))


def _passages(text: Column) -> Column:
    """The words in ``ranges``, as often as they are taken; a whole text keeps its ends."""
    whole = lambda r: (r["first"] == 0) & (r["until"] == F.col("size"))
    copies = F.flatten(F.transform(F.filter("ranges", whole), lambda r: F.array_repeat(text, r["times"].cast("int"))))
    parts = F.filter("ranges", lambda r: ~whole(r))
    passage = lambda words, r: F.rtrim(F.array_join(F.slice(
        words, (r["first"] + 1).cast("int"), (r["until"] - r["first"]).cast("int")), ""), F.lit(" \t\n\v\f\r"))
    # An array of one array, so that the text is split once and not for each range.
    split = F.array(F.regexp_extract_all(text, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0)))
    cut = F.flatten(F.transform(split, lambda words: F.transform(parts, lambda r: passage(words, r))))
    return F.array_join(F.when(F.size(parts) > 0, F.concat(copies, cut)).otherwise(copies), "\n\n")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix with weights 1, 2, 3 takes of all documents."""
    return mix(read(spark, folder, "documents")).drop("ranges")
