"""Remove long byte strings that occur more than once in a corpus, with suffix arrays.

Every window of ``LENGTH`` bytes belongs to an anchor: the smallest hashed string of ``GRAM``
bytes inside it. Equal windows have equal anchors at equal places, so only stretches whose
anchor occurs again can repeat. Stretches that are equal as a whole repeat as a whole. The
different ones of an anchor are brought together in shards, and a suffix array of each shard,
refined by doubling until ``LENGTH`` bytes are sorted, shows which windows are equal. Stretches
of very frequent anchors are spread over all shards; their sorted windows are merged across
shards by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import map_batches, read, saved, slices

LENGTH = 200            # bytes of a repeated string
GRAM = 32               # bytes of an anchor
PIECE = 1 << 19         # bytes whose anchors are sought together
SHARD = 2 << 20         # bytes of stretches in a suffix array, about
WIDE = 1000             # different stretches of an anchor that stay in one shard
_CODES = np.random.default_rng(3).integers(1, 2 ** 63, 256, dtype=np.uint64) | np.uint64(1)
_STEPS = np.random.default_rng(4).integers(1, 2 ** 63, 8, dtype=np.uint64) | np.uint64(1)
_PLACE = np.uint64((1 << 24) - 1)


def _units(texts: list[bytes]) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Groups of (row, offset, bytes) of bounded size that hold every window once."""
    rows, offsets, parts, total = [], [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text) - LENGTH + 1, PIECE):
            part = text[at:at + PIECE + LENGTH - 1]
            if total and total + len(part) > PIECE:
                yield rows, offsets, parts
                rows, offsets, parts, total = [], [], [], 0
            rows.append(row)
            offsets.append(at)
            parts.append(part)
            total += len(part)
    if rows:
        yield rows, offsets, parts


def stretches(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """(row, anchor, content, first, last): runs of window starts with the same anchor.

    ``anchor`` hashes the anchor's bytes, ``content`` those of all windows of the run.
    """
    for rows, offsets, parts in _units(texts):
        joined = b"".join(parts)
        hashed = _CODES[np.frombuffer(joined, np.uint8)]
        size = 1
        for step in _STEPS[:GRAM.bit_length() - 1]:
            hashed = hashed[:-size] * step + hashed[size:]
            size *= 2
        hashed ^= hashed >> np.uint64(29)
        hashed *= _STEPS[-1]
        lowest = (hashed & ~_PLACE) | np.arange(len(hashed), dtype=np.uint64)
        span, size = LENGTH - GRAM + 1, 1
        while size * 2 <= span:
            lowest = np.minimum(lowest[:-size], lowest[size:])
            size *= 2
        lowest = np.minimum(lowest[:len(lowest) - span + size], lowest[span - size:]) & _PLACE
        sizes = np.array([len(p) for p in parts])
        starts = np.cumsum(sizes) - sizes
        stops = starts + sizes - LENGTH + 1  # behind the last window of each part
        cuts = np.unique(np.concatenate([np.flatnonzero(np.diff(lowest)) + 1, starts, stops]))
        first, behind = cuts[:-1], cuts[1:]
        part = np.searchsorted(starts, first, side="right") - 1
        inside = first < stops[part]
        first, last, part = first[inside], behind[inside] - 1, part[inside]
        content = np.fromiter(map(xxhash.xxh3_64_intdigest, map(joined.__getitem__, map(
            slice, first.tolist(), (last + LENGTH).tolist()))), np.uint64, len(first))
        shift = np.array(offsets)[part] - starts[part]
        yield (np.array(rows)[part], hashed[lowest[first].astype(np.int64)].view(np.int64),
               content.view(np.int64), first + shift, last + shift)


def equal_windows(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, rank): all places sorted by the ``LENGTH`` bytes that follow, equal ones level.

    Larsson-Sadakane refinement: each round sorts only the groups that are still open, by the
    rank of what follows at the depth reached. Zeros stand behind the end.
    """
    size = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(size, np.uint64)
    for at in range(8):
        key = key << np.uint64(8) | padded[at:at + size]
    order, slots = np.argsort(key), np.arange(size)
    key, rank = key[order], np.empty(size, np.int64)
    depth = 8
    while True:
        new = np.append(True, key[1:] != key[:-1])
        level = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        rank[order[slots]] = level
        if depth == LENGTH:
            return order, rank
        open_ = ~(new & np.append(new[1:], True))
        slots, level = slots[open_], level[open_]
        step = min(depth, LENGTH - depth)
        places = order[slots]
        key = level * np.int64(size + 1) + np.append(rank, -1)[np.minimum(places + step, size)] + 1
        sub = np.argsort(key, kind="stable")
        order[slots], key = places[sub], key[sub]
        depth += step


def _runs(flags: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of set flags within a segment."""
    at = np.flatnonzero(flags)
    split = np.flatnonzero((np.diff(at) > 1) | (np.diff(segment[at]) > 0)) + 1
    return at[np.append(0, split)[:len(at)]], at[np.append(split - 1, len(at) - 1)[:len(at)]]


_FOUND = "anchor bigint, content bigint, first bigint, last bigint"
_SHARED = ("range int, keys array<bigint>, anchors array<bigint>, contents array<bigint>, places array<bigint>")


def _shard_repeats(table: pa.Table, ranges: int) -> tuple[pa.Table, list[dict]]:
    """Repeated windows inside a shard, and the sorted windows that other shards must see."""
    parts = table["data"].to_pylist()
    sizes = np.array([len(p) for p in parts])
    joined = b"".join(parts)
    order, rank = equal_windows(np.frombuffer(joined, np.uint8))
    segment = np.repeat(np.arange(len(parts)), sizes)
    starts = np.cumsum(sizes) - sizes
    window = np.arange(len(joined)) - starts[segment] <= sizes[segment] - LENGTH
    places = order[window[order]]
    level = rank[places]
    same = np.append(False, level[1:] == level[:-1])
    repeated = np.zeros(len(joined), bool)
    repeated[places[same | np.append(same[1:], False)]] = True
    anchors, contents = (table[n].to_numpy() for n in ("anchor", "content"))
    first, last = _runs(repeated, segment)
    owner = segment[first]
    found = pa.table({"anchor": anchors[owner], "content": contents[owner],
                      "first": first - starts[owner], "last": last - starts[owner]})
    wide = np.array(table["wide"].to_pylist(), bool)
    shared = places[wide[segment[places]] & ~same]  # one of each kind of window
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, map(joined.__getitem__, map(
        slice, shared.tolist(), (shared + LENGTH).tolist()))), np.uint64, len(shared))
    by_key = np.argsort(keys)
    keys, shared = keys[by_key], shared[by_key]
    cuts = np.searchsorted(keys, np.arange(1, ranges, dtype=np.uint64) * np.uint64((2 ** 64 - 1) // ranges))
    out = []
    for number, (low, high) in enumerate(zip(np.append(0, cuts), np.append(cuts, len(keys)))):
        if low < high:
            own = segment[shared[low:high]]
            out.append({"range": number, "keys": keys[low:high].view(np.int64), "anchors": anchors[own],
                        "contents": contents[own], "places": shared[low:high] - starts[own]})
    return found, out


def _merge(table: pa.Table) -> pa.Table:
    """Windows of one range of keys that more than one shard holds, by binary search."""
    keys = [k.values.to_numpy().view(np.uint64) for k in table["keys"]]
    merged = np.sort(np.concatenate(keys))
    out = {"anchor": [], "content": [], "first": []}
    for row, own in enumerate(keys):
        elsewhere = np.searchsorted(merged, own, "right") - np.searchsorted(merged, own, "left") > 1
        for name, column in (("anchor", "anchors"), ("content", "contents"), ("first", "places")):
            out[name].append(table[column][row].values.to_numpy()[elsewhere])
    out = {name: np.concatenate(values) for name, values in out.items()}
    return pa.table(out | {"last": out["first"]})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, copy, first, last): window starts whose windows occur again in ``docs``.

    ``docs`` has ``doc_id``, ``copy`` (with doc_id, what tells documents apart) and ``data``.
    """
    def anchors(batches):
        for batch in slices(batches, "data"):
            for rows, *columns in stretches([x.as_py() or b"" for x in batch["data"]]):
                own = [batch[n].take(pa.array(rows)) for n in ("doc_id", "copy")]
                yield pa.RecordBatch.from_arrays([*own, *(pa.array(c) for c in columns)],
                                                 ["doc_id", "copy", "anchor", "content", "first", "last"])

    runs = saved(map_batches(docs, anchors, "doc_id bigint, copy int, " + _FOUND))
    # Saved, so that the join below deals both sides anew and can split a frequent anchor.
    again = saved(runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("low"),
                                             F.max("content").alias("high")).where("n > 1"))
    known = saved(runs.join(again.select("anchor", (F.col("low") == F.col("high")).alias("alike")), "anchor"))
    mixed = known.where("NOT alike").drop("alike")
    kinds = saved(mixed.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "copy", "first", "last")).alias("one")))
    many = kinds.groupBy("anchor").count().where(F.col("count") > WIDE).select("anchor", F.lit(True).alias("wide"))
    single = kinds.join(many, "anchor", "left").select(
        "anchor", "content", F.coalesce("wide", F.lit(False)).alias("wide"), "one.*")
    volume = kinds.agg(F.sum(F.col("one.last") - F.col("one.first") + LENGTH)).first()[0] or 0
    shards = max(1, -(-volume // SHARD))
    key = F.when(F.col("wide"), F.col("content")).otherwise(F.col("anchor"))
    pieces = docs.join(single, (docs.doc_id.eqNullSafe(single.doc_id)) & (docs.copy == single.copy)).select(
        "anchor", "content", "wide", F.pmod(F.xxhash64(key), F.lit(shards)).alias("shard"),
        F.expr(f"substring(data, int(first + 1), int(last - first + {LENGTH}))").alias("data"))

    def refine(table):
        found, shared = _shard_repeats(table, shards)
        own = {"range": -1, "keys": found["anchor"].to_numpy(), "anchors": found["content"].to_numpy(),
               "contents": found["first"].to_numpy(), "places": found["last"].to_numpy()}
        return pa.Table.from_pylist([own, *shared], schema=shape)

    longs = pa.list_(pa.int64())
    shape = pa.schema([("range", pa.int32()), ("keys", longs), ("anchors", longs), ("contents", longs), ("places", longs)])
    refined = saved(pieces.groupBy("shard").applyInArrow(refine, _SHARED))
    inside = refined.where("range = -1").select(F.inline(F.arrays_zip("keys", "anchors", "contents", "places"))).toDF(
        "anchor", "content", "from", "to")
    across = refined.where("range >= 0").groupBy("range").applyInArrow(_merge, _FOUND).select(
        "anchor", "content", F.col("first").alias("from"), F.col("last").alias("to"))
    whole = kinds.where("n > 1").select("anchor", "content", F.lit(0).cast("bigint").alias("from"),
                                        (F.col("one.last") - F.col("one.first")).alias("to"))
    parts = mixed.join(whole.unionByName(inside).unionByName(across), ["anchor", "content"]).select(
        "doc_id", "copy", (F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to")).alias("last"))
    return known.where("alike").select("doc_id", "copy", "first", "last").unionByName(parts)


def cut(data: bytes, firsts: np.ndarray, lasts: np.ndarray) -> tuple[bytes, int]:
    """What is left without the windows that start in the given ranges; how many runs went."""
    order = np.argsort(firsts, kind="stable")
    starts, stops = firsts[order], np.maximum.accumulate(lasts[order] + LENGTH)
    new = np.append(True, starts[1:] > stops[:-1])
    begins, ends = starts[new], np.append(stops[:-1][new[1:]], stops[-1])
    edges = np.concatenate([[0], np.stack([begins, ends], axis=1).ravel(), [len(data)]]).tolist()
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), len(begins)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_spans, kept) of every document; ``kept`` are the bytes left.

    A byte goes if any string of ``LENGTH`` bytes around it starts somewhere else too, in the
    same document or another. Strings don't cross documents and are judged on the input. A null
    text counts as empty; repeated rows are documents of their own, so long ones go whole. An
    empty table gives no rows, and other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text"), F.lit("")).alias("text")).select(
        "doc_id", F.hash("text").alias("copy"), F.col("text").cast("binary").alias("data"))
    spans = repeated_spans(texts).groupBy("doc_id", "copy").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    spans = spans.select(F.col("doc_id").alias("of"), F.col("copy").alias("which"), "spans.first", "spans.last")
    joined = texts.join(spans, texts.doc_id.eqNullSafe(spans.of) & (texts.copy == spans.which), "left")

    def run(batches):
        for batch in slices(batches, "data"):
            rows = []
            for data, first, last in zip(*(batch[n] for n in ("data", "first", "last"))):
                data = data.as_py()
                rows.append(cut(data, first.values.to_numpy(), last.values.to_numpy()) if first.is_valid else (data, 0))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.binary_length(batch["data"]).cast("int64"),
                 pa.array([r[1] for r in rows], pa.int64()), pa.array([r[0] for r in rows], pa.binary())],
                ["doc_id", "n_bytes", "n_spans", "kept"])

    return map_batches(joined.select("doc_id", "data", "first", "last"), run,
                       "doc_id bigint, n_bytes bigint, n_spans bigint, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings of 200 bytes leaves of all documents."""
    left = remove_repeats(read(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
