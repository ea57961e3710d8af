"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint takes the majority of every bit over the hashes of a text's word shingles.
Distinct fingerprints are packed into tiles by their number of set bits. Two fingerprints
whose numbers of set bits differ by more than the radius cannot be within it, so only tiles
close enough in that number meet. Inside a pair of tiles the same bound on the four quarters
of the fingerprints skips most of the rest; what is left is compared with exclusive-or and
bit counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import map_batches, read, saved, slices, spread
from .components import connected_components

SEED = 42
PIECE = 1 << 20        # bytes of a text whose words are held at a time
TILE = 1 << 15         # fingerprints in a tile
BLOCK = 1 << 18        # fingerprint pairs compared at a time
_SPACE = re.compile(rb"[ \t-\r]")
_LANES = np.uint64(0x0101010101010101)
_QUARTERS = np.uint64([0, 16, 32, 48])


def _hashes(data: bytes, width: int) -> Iterator[np.ndarray]:
    """Hashes of the word shingles of a text, piece by piece, repeats included."""
    rest: list[bytes] = []
    hashed, start = False, 0
    while start < len(data):
        end = _SPACE.search(data, start + PIECE)
        end = end.start() if end else len(data)
        words = rest + data[start:end].lower().split()
        start = end
        if len(words) < width:
            rest = words
            continue
        yield _spans(words, width)
        hashed, rest = True, words[len(words) - width + 1:]
    if not hashed and rest:
        yield _spans(rest, len(rest))


def _spans(words: list[bytes], width: int) -> np.ndarray:
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[:len(words) - width + 1].tolist()
    shingles = map(joined.__getitem__, map(slice, starts, ends[width - 1:].tolist()))
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(starts))


def fingerprint(data: bytes | None, width: int) -> int:
    """The 64-bit fingerprint of a text (UTF-8), as an unsigned number; 0 without words."""
    totals, count = np.zeros(64, np.int64), 0
    for hashes in _hashes(data or b"", width):
        count += len(hashes)
        rows = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
        rows[:len(hashes)] = hashes
        rows = rows.reshape(-1, 255)  # a byte holds the count of 255 bits
        for shift in range(8):
            lanes = ((rows >> np.uint64(shift)) & _LANES).sum(axis=1)
            totals[shift::8] += lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * totals > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """(doc_id, copy, fp) of every document; ``fp`` holds the 64 bits as a bigint.

    ``copy`` hashes the text, which tells rows with the same doc_id apart. Letters A-Z are lower-cased first. Null and blank texts get 0, texts with fewer words
    than ``width`` the hash of all their words.
    """
    def run(batches):
        for batch in slices(batches, "data"):
            values = [fingerprint(x.as_py(), width) for x in batch["data"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["copy"], pa.array(np.array(values, np.uint64).view(np.int64))],
                ["doc_id", "copy", "fp"])

    narrow = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("copy"),
                         F.col("text").cast("binary").alias("data"))
    return map_batches(narrow, run, "doc_id bigint, copy bigint, fp bigint")


def _cells(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints in order of the bit counts of their quarters; those counts, and starts."""
    counts = np.bitwise_count((prints[:, None] >> _QUARTERS) & np.uint64(0xFFFF)).astype(np.int64)
    key = counts @ (17 ** np.arange(4))
    order = np.argsort(key, kind="stable")
    _, starts = np.unique(key[order], return_index=True)
    return prints[order], counts[order[starts]], np.append(starts, len(prints))


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        above = parent[parent]
        if np.array_equal(above, parent):
            return parent
        parent = above


def close_links(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """A forest that links what pairs of ``left`` and ``right`` within the radius connect.

    Rows of (fingerprint, root). The pairs within a group of k close fingerprints are k
    squared; only the at most k - 1 links that connect them leave the comparison.
    """
    a, a_counts, a_starts = _cells(left)
    b, b_counts, b_starts = _cells(right)
    parent = np.arange(len(a) + len(b))
    for cell, (low, high) in enumerate(zip(a_starts[:-1], a_starts[1:])):
        near = np.flatnonzero(np.abs(b_counts - a_counts[cell]).sum(axis=1) <= radius)
        if not len(near):
            continue
        others = np.concatenate([np.arange(b_starts[i], b_starts[i + 1]) for i in near])
        values = b[others]
        step = max(1, BLOCK // len(others))
        for at in range(low, high, step):
            rows = a[at:min(high, at + step)]
            i, j = np.nonzero(np.bitwise_count(rows[:, None] ^ values[None, :]) <= radius)
            i, j = i + at, others[j] + len(a)
            while len(i):
                i, j = parent[i], parent[j]
                apart = i != j
                i, j = i[apart], j[apart]
                parent[np.maximum(i, j)] = np.minimum(i, j)
                parent = _roots(parent)
    both = np.concatenate([a, b])
    tied = np.flatnonzero(parent != np.arange(len(both)))
    return np.stack([both[tied], both[parent[tied]]], axis=1)


def _tiles(prints: DataFrame) -> DataFrame:
    """(bits, part, prints): the fingerprints in arrays of about ``TILE`` with equal bit count."""
    prints = prints.select("fp", F.bit_count("fp").cast("int").alias("bits"))
    sizes = dict(prints.groupBy("bits").count().collect())  # 65 rows at most
    parts = F.lit(1)
    for bits, size in sizes.items():
        if size > TILE:
            parts = F.when(F.col("bits") == bits, -(-size // TILE)).otherwise(parts)
    part = F.pmod(F.xxhash64("fp"), parts.cast("bigint")).alias("part")
    return prints.select("fp", "bits", part).groupBy("bits", "part").agg(
        F.collect_list("fp").alias("prints"))


def fingerprint_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` differing bits.

    ``prints`` has one row per distinct fingerprint in ``fp``. The work grows with the
    square of their number, as the comparison is exact; the pairs of tiles are spread over
    all tasks.
    """
    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                left, right = (batch[name][row].values.to_numpy().view(np.uint64) for name in ("left", "right"))
                links = close_links(left, right, radius).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    tiles = saved(_tiles(prints))
    left = tiles.select(F.col("bits").alias("at"), F.col("part").alias("own"), F.col("prints").alias("left"),
                        F.explode(F.sequence(F.col("bits"), F.col("bits") + radius)).alias("bits"))
    pairs = left.join(tiles, "bits").where((F.col("at") < F.col("bits")) | (F.col("own") <= F.col("part")))
    pairs = pairs.select("left", F.col("prints").alias("right"))
    parts = dict(tiles.groupBy("bits").count().collect())  # 65 rows at most
    number = sum(n * sum(parts.get(bits + more, 0) for more in range(radius + 1)) for bits, n in parts.items())
    return map_batches(spread(pairs, number), run, "a bigint, b bigint")


def as_hex(fp: Column) -> Column:
    """A fingerprint as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def _grouped(distinct: DataFrame, radius: int) -> DataFrame:
    """Distinct fingerprints with the ``root`` of their component; other columns stay."""
    groups = connected_components(fingerprint_links(distinct, radius))
    return distinct.join(groups, distinct.fp == groups.node, "left").select(
        distinct["*"], F.coalesce("root", "fp").alias("root"))


def near_duplicates(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest doc_id that links reach. Null and blank texts share
    fingerprint 0. Rows with a repeated doc_id each keep their own fingerprint; a null
    doc_id stays null and gives no component its id, unless all of it is null. An empty
    table gives no rows, and other columns of ``docs`` are not read.
    """
    prints = saved(fingerprints(docs, width))
    distinct = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    grouped = _grouped(distinct, radius)
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = grouped.select("fp", "root").join(lowest, "root").select("fp", "component_id")
    return prints.join(component, "fp").select("doc_id", as_hex(F.col("fp")).alias("fingerprint"), "component_id")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(read(spark, folder, "documents"))


def drop_near_duplicates(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """The documents, with one kept of each near-duplicate group: that of the smallest doc_id.

    A row without a doc_id stays only if its whole group has none. Of rows that repeat both
    doc_id and text one is kept.
    """
    prints = fingerprints(docs, width).groupBy("fp", "doc_id", "copy").agg(F.count("*").alias("rows"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "copy", "rows")).alias("first")
    distinct = saved(prints.groupBy("fp").agg(first))
    kept = saved(_grouped(distinct, radius).groupBy("root").agg(F.min("first").alias("first")).select("first.*"))
    # Saved apart, so that the few repeated rows are broadcast instead of shuffling texts again.
    repeated = saved(kept.where("rows > 1"))

    def rows_of(keys: DataFrame) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(keys["doc_id"]) & (F.xxhash64(docs["text"]) == keys["copy"])
        return docs.join(keys, same, "left_semi")

    return rows_of(kept.where("rows = 1")).unionByName(rows_of(repeated).dropDuplicates(["doc_id", "text"]))
