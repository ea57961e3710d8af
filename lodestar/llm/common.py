"""Helpers shared by the corpus operators: inputs, saved steps, bounded batches, samples."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, ship_package, work_path

# What separates words: the space and the characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
MOST_TASKS = 100_000    # tasks of one stage; beyond it each takes several pairs


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Write a step to the shared work folder and return it read back.

    This cuts the lineage: a lost executor costs one reread, not a recomputation.
    """
    path = work_path(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def spread(pairs: DataFrame, number: int) -> DataFrame:
    """Deal pairs of blocks, ``number`` in all, to as many tasks as the work needs."""
    return pairs.repartition(min(max(64, number), MOST_TASKS))


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``max_bytes`` in each.

    A single longer value stays whole, in a batch of its own.
    """
    for batch in batches:
        sizes = [n or 0 for n in pc.binary_length(batch[column]).to_pylist()]
        start = total = 0
        for row, size in enumerate(sizes):
            if row > start and total + size > max_bytes:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def smallest_hashes(rows: DataFrame, group: str, per_group: int, seed: str = "") -> DataFrame:
    """Of each value of ``group``, the ``per_group`` rows whose doc_id has the smallest hash.

    ``group`` has few values, none null. Their counts give a bound on the hash that about four
    times the rows wanted stay under, so that only these reach the ranking, however many rows
    and tasks there are.
    """
    counts = {row[group]: row["n"] for row in rows.groupBy(group).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return rows
    order = F.xxhash64("doc_id", F.lit(seed))
    bounds = {value: min(4 * (per_group + 25) * 2 ** 64 // n, 2 ** 64 - 1) - 2 ** 63 for value, n in counts.items()}
    bound = F.create_map(*(F.lit(x) for pair in bounds.items() for x in pair))[F.col(group)]
    place = F.row_number().over(Window.partitionBy(group).orderBy(order, "doc_id"))
    return rows.where(order <= bound).withColumn("place", place).where(F.col("place") <= per_group).drop("place")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    max_bytes: int = 65536) -> DataFrame:
    """(data, label) of at most ``per_class`` training documents of each 0/1 label.

    The documents with the smallest hashes of their ids are taken, without the held-out
    quarter and without texts over ``max_bytes``, so the sample is bounded and the same
    on every run. Of rows that share a doc_id one text counts, the first in byte order.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("data")).where(
        (F.octet_length("data") <= max_bytes) & (F.length("text") > 0))
    marks = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        ~held_out(F.col("doc_id")) & F.col("label").isin(0, 1)).groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = smallest_hashes(marks, "label", per_class, label)
    return texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("data").alias("data"))


__all__ = ["WORD", "checkpoint_root", "held_out", "labelled_sample", "map_batches", "read",
           "saved", "ship_package", "slices", "smallest_hashes", "spread"]
