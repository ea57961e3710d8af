"""A Merkle manifest of documents: one root digest, and for every document a proof that it belongs.

The documents of a language, in order of doc_id, are the leaves of a tree, and the roots of the
languages those of one more tree. Trees are built in aligned blocks of leaves. The builder of a
block appends nodes in the order in which they complete, which is postorder, so the place of any
node in that log follows from the sizes of the subtrees before it. Proofs find siblings by these
places. The tops of the blocks are the leaves of the next tier, so no task sees a whole tree.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import map_batches, saved

HEIGHT = 10             # levels of a block: 1024 leaves
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ALONE = ""              # step of a proof where a node had no sibling


def digest(*parts: str) -> str:
    """Lowercase hex SHA-256 of the parts together."""
    return sha256("".join(parts).encode()).hexdigest()


def field(value: Column) -> Column:
    """A value with its length in bytes in front; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document's fields, with some of them replaced."""
    return F.sha2(F.concat(*(field(changed.get(name, F.col(name))) for name in FIELDS)).cast("binary"), 256)


def position(level: int, index: int, leaves: int) -> int:
    """Where the node ``index`` of a level stands in the log of a block with so many leaves.

    When e leaves are in, 2e - popcount(e) nodes are complete; those above this one that the
    same leaf completes follow it. Nodes cut off by the end of the leaves come last, by level.
    """
    end = (index + 1) << level
    if end <= leaves:
        return 2 * end - end.bit_count() - ((end & -end).bit_length() - 1 - level) - 1
    return 2 * leaves - leaves.bit_count() + sum(leaves % (1 << below) > 0 for below in range(level))


def build_log(leaves: list[str], height: int) -> list[str]:
    """All nodes of a block in the order in which they complete; the last one is its top."""
    log: list[str] = []
    for end, leaf in enumerate(leaves, 1):
        log.append(leaf)
        for level in range(min((end & -end).bit_length() - 1, height)):
            log.append(digest(log[position(level, (end >> level) - 2, end)], log[-1]))
    for level in range(height):
        last = (len(leaves) - 1) >> level
        if len(leaves) % (2 << level):
            pair = [log[position(level, last - 1, len(leaves))]] if last & 1 else []
            log.append(digest(*pair, log[position(level, last, len(leaves))]))
    return log


def steps(log: list[str], leaf: int, leaves: int, height: int) -> list[str]:
    """The siblings of a leaf up to the top of its block: ``<`` before left ones, ``>`` before right ones."""
    found = []
    for level in range(height):
        index = leaf >> level
        if index & 1:
            found.append("<" + log[position(level, index - 1, leaves)])
        elif (index + 1) << level < leaves:
            found.append(">" + log[position(level, index + 1, leaves)])
        else:
            found.append(ALONE)
    return found


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path give."""
    def step(node: Column, other: Column) -> Column:
        name = F.substring(other, 2, 64)
        pair = F.when(other.startswith("<"), F.concat(name, node)).otherwise(F.concat(node, name))
        return F.sha2(pair.cast("binary"), 256)

    return F.aggregate(path, leaf, step)


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in their tree, from 0, and the ``total`` of its rows.

    Rows are sorted by ranges, so a tree may span many tasks; only the number of its rows in
    each range is summed.
    """
    keys = ["tree", *order]
    row = F.monotonically_increasing_id()
    ranges = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", row).withColumn(
        "range", F.shiftright("row", 33)))
    own = Window.partitionBy("tree")
    runs = ranges.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    runs = runs.withColumn("total", F.sum("n").over(own)).withColumn(
        "skip", F.sum("n").over(own.orderBy("range")) - F.col("n") - F.col("first"))
    return ranges.join(runs.select("tree", "range", "total", "skip"), ["tree", "range"]).withColumn(
        "place", F.col("row") + F.col("skip")).drop("row", "range", "skip")


_LEAF = "struct<id:bigint,leaf:string,other:string>"


def _blocks(placed: DataFrame) -> DataFrame:
    """The blocks of a tier, each with its leaves and its log."""
    def run(batches):
        for batch in batches:
            logs, heights = [], []
            for leaves, total in zip(batch["leaves"], batch["total"].to_pylist()):
                heights.append(min((total - 1).bit_length(), HEIGHT))
                logs.append(build_log(leaves.values.field("leaf").to_pylist(), heights[-1]))
            added = [pa.array(heights, pa.int32()), pa.array(logs, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "height", "log"])

    block = F.shiftright("place", HEIGHT).alias("block")
    sorted_rows = F.array_sort(F.collect_list(F.struct("place", "id", "leaf", "other")))
    grouped = placed.groupBy("tree", block, "total").agg(F.transform(
        sorted_rows, lambda r: F.struct(*(r[name].alias(name) for name in ("id", "leaf", "other")))).alias("leaves"))
    return saved(map_batches(grouped, run, f"tree string, block bigint, total bigint, leaves array<{_LEAF}>, "
                                           "height int, log array<string>"))


def _tiers(placed: DataFrame) -> list[DataFrame]:
    """The blocks of all tiers: the tops of one are the leaves of the next, until each tree has one."""
    tiers = [_blocks(placed)]
    while True:
        open_trees = tiers[-1].where(F.col("total") > 1 << HEIGHT)
        if open_trees.isEmpty():
            return tiers
        tiers.append(_blocks(open_trees.select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("total") / (1 << HEIGHT)).alias("total"),
            F.element_at("log", -1).alias("leaf"), F.lit(None).cast("bigint").alias("id"),
            F.lit(None).cast("string").alias("other"))))


def _finished(tier: DataFrame) -> DataFrame:
    """The blocks of a tier that hold the root of their tree."""
    return tier.where(F.col("total") <= 1 << HEIGHT)


def _roots(tiers: list[DataFrame]) -> DataFrame:
    """(tree, root) of every tree."""
    return reduce(DataFrame.unionByName, (
        _finished(tier).select("tree", F.element_at("log", -1).alias("root")) for tier in tiers))


def _proofs(tiers: list[DataFrame], ends: DataFrame) -> DataFrame:
    """(tree, place, id, leaf, other, path, roots) of every leaf of the lowest tier.

    ``ends`` has, for each tree, the ``path`` that goes on behind its root, and ``roots``.
    """
    def run(batches):
        for batch in batches:
            columns = (batch[name] for name in ("tree", "block", "leaves", "height", "log", "path", "roots"))
            for tree, block, leaves, height, log, path, roots in zip(*columns):
                rows, first = leaves.values, block.as_py() << HEIGHT
                size, nodes, rest = len(rows), log.as_py(), path.as_py()
                paths = [steps(nodes, i, size, height.as_py()) + rest for i in range(size)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree.as_py()] * size), pa.array(range(first, first + size), pa.int64()),
                     *(rows.field(name) for name in ("id", "leaf", "other")),
                     pa.array(paths, pa.list_(pa.string())), pa.array([roots.as_py()] * size, pa.list_(pa.string()))],
                    ["tree", "place", "id", "leaf", "other", "path", "roots"])

    found = None
    for tier in reversed(tiers):
        blocks = _finished(tier).join(ends, "tree")
        if found is not None:
            above = saved(found.select("tree", F.col("place").alias("block"), "path", "roots"))
            blocks = blocks.unionByName(tier.join(above, ["tree", "block"]))
        found = map_batches(blocks, run, "tree string, place bigint, id bigint, leaf string, other string, "
                                         "path array<string>, roots array<string>")
    return found


def prove(leaves: DataFrame) -> DataFrame:
    """(id, leaf, other, path, subroot, root) of every leaf.

    ``leaves`` has ``tree``, ``id``, ``leaf`` and ``other``, a digest that is carried along.
    Leaves of a tree are ordered by id, then by digest, and the roots of the trees by tree.
    ``path`` holds the siblings from the leaf to the root of all.
    """
    tiers = _tiers(_placed(leaves, "id", "leaf"))
    subroots = _roots(tiers).select(F.lit("").alias("tree"), F.col("tree").alias("other"), F.col("root").alias("leaf"),
                                    F.lit(None).cast("bigint").alias("id"))
    top = _tiers(_placed(subroots, "other"))
    end = _roots(top).select("tree", F.array().cast("array<string>").alias("path"), F.array("root").alias("roots"))
    ends = saved(_proofs(top, end).select(
        F.col("other").alias("tree"), "path", F.concat(F.array("leaf"), "roots").alias("roots")))
    return _proofs(tiers, ends).select("id", "leaf", "other", "path", F.col("roots")[0].alias("subroot"),
                                       F.col("roots")[1].alias("root"))


def manifest(docs: DataFrame, present: Column | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, path, proof_sha256, folded_root, verified) of every document.

    ``leaf`` digests the document's fields, ``subroot`` is the root of its language and ``root``
    that of all documents; ``proof_sha256`` digests the siblings on the path between them.
    ``present`` is the digest of a document as it is now, null if it has not changed; the
    document is ``verified`` if that digest still leads to the root.

    Null fields have a digest of their own, and documents without a language are a tree of
    their own, which comes first. Repeated rows are leaves side by side, a lone document is the
    root itself and an empty table gives no rows. Other columns are not read.
    """
    changed = F.lit(None).cast("string") if present is None else present
    leaves = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-")).alias("tree"),
                         leaf_digest().alias("leaf"), changed.alias("other"))
    # Saved, as sorting by ranges reads its input twice.
    found = prove(saved(leaves.withColumn("other", F.coalesce("other", "leaf")))).withColumn(
        "folded_root", folded(F.col("other"), F.col("path")))
    siblings = F.array_join(F.transform("path", lambda step: F.substring(step, 2, 64)), "")
    return found.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", "path",
                        F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
