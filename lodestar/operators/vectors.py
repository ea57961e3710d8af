"""Vector tables: audit, normalisation, shard merging, capped builds and refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.vectors import collection_of, l2_norm, unit
from lodestar.session import checkpoint_root


def vector_audit(doc_vectors: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Counts, dimensions, norms and zero or missing vectors per collection."""
    norm = l2_norm("embedding")
    v = doc_vectors.select(collection_of("document_id").alias("collection"), "document_id", "embedding",
                           norm.alias("norm"), F.size("embedding").alias("dim"))
    has = F.col("embedding").isNotNull()
    return v.groupBy("collection").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("document_id").alias("distinct_documents"),
        F.count_if(~has).alias("null_vectors"),
        F.min(F.when(has, F.col("dim"))).cast("int").alias("min_dimension"),
        F.max(F.when(has, F.col("dim"))).cast("int").alias("max_dimension"),
        F.min("norm").alias("min_norm"), F.max("norm").alias("max_norm"),
        F.count_if(has & (F.abs(F.col("norm") - 1.0) > tolerance)).alias("non_unit"),
        F.count_if(has & (F.col("norm") == 0)).alias("zero_vectors"),
    )


def normalize_vectors(doc_vectors: DataFrame) -> DataFrame:
    """Every row scaled to unit length, with its original norm."""
    norm = l2_norm("embedding")
    return doc_vectors.select("document_id", norm.alias("norm"), unit("embedding", norm).alias("embedding"))


class ConflictingVectors(ValueError):
    """One document id carries two different embeddings across shards."""


def merge_shards(shards: DataFrame) -> DataFrame:
    """One row per document id from the union of shard outputs.

    Fails when an id carries different embeddings (NULL against non-NULL included); the
    check is a count over the same aggregation, so only a number reaches the driver.
    """
    agg = shards.groupBy("document_id").agg(
        F.min("embedding").alias("_lo"), F.max("embedding").alias("_hi"),
        F.count("embedding").alias("_n"), F.count(F.lit(1)).alias("_rows"),
        F.max("built_at").alias("built_at")).persist()
    bad = agg.where((F.col("_lo") != F.col("_hi")) | ((F.col("_n") > 0) & (F.col("_n") < F.col("_rows")))).count()
    if bad:
        raise ConflictingVectors(f"{bad} document ids carry conflicting embeddings")
    return agg.select("document_id", collection_of("document_id").alias("collection"),
                      F.col("_lo").alias("embedding"), "built_at")


def smallest_n(df: DataFrame, key: str, n: int | None) -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (unique); all rows when n is None or 0.

    The keys are range-partitioned and checkpointed, partition sizes give each partition's
    offset, and each key's rank is its offset plus its position, so no task ever holds more
    than one partition. Only keys are sorted; the rows of those kept are joined to them.
    """
    if not n:
        return df
    checkpoint_root(df.sparkSession)
    sorted_df = df.select(key).repartitionByRange(key).sortWithinPartitions(key) \
        .withColumn("_p", F.spark_partition_id()).checkpoint()
    sorted_df = sorted_df.withColumn("_pos", F.monotonically_increasing_id() - (F.col("_p").cast("bigint") * F.lit(2 ** 33)))
    sizes = sorted_df.groupBy("_p").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_p", (F.sum("_size").over(Window.orderBy("_p")) - F.col("_size")).alias("_off"))
    ranked = sorted_df.join(F.broadcast(offsets), "_p")
    return df.join(ranked.where(F.col("_off") + F.col("_pos") < F.lit(n)).select(key), key, "left_semi")
