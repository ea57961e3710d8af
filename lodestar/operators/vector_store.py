"""A store of text vectors, keyed by encoder and text, so that each text is encoded once.

The store is a versioned table to which every run adds one snapshot, with the texts that were
new to it. Vectors of other encoders may lie in the same store and are never used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.embedding import embed_documents
from lodestar.sources.tables import committed_folders, new_version, write_table

STORE_SCHEMA = "text_hash string, embedding array<float>, encoder string, dimension int"


def text_hash(text: str) -> Column:
    """SHA-256 of the UTF-8 bytes of a text; NULL counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def stored_vectors(spark: SparkSession, store: str, encoder) -> DataFrame:
    """(text_hash, embedding, encoder, dimension) of the texts that this encoder has encoded."""
    parts = [spark.read.schema(STORE_SCHEMA).parquet(folder) for folder in committed_folders(spark, store)]
    table = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], STORE_SCHEMA)
    own = table.where((F.col("encoder") == encoder.name) & (F.col("dimension") == encoder.dim))
    # Two runs at a time may both have added a text; their vectors are the same.
    return own.dropDuplicates(["text_hash"])


def add_texts(texts: DataFrame, encoder, store: str, text_col: str = "text") -> DataFrame:
    """Encode the texts that the store lacks, add them, and return its vectors as ``stored_vectors``."""
    spark = texts.sparkSession
    known = stored_vectors(spark, store, encoder).select("text_hash")
    new = texts.select(text_hash(text_col).alias("text_hash"), F.col(text_col).alias("text")).join(
        known, "text_hash", "left_anti").dropDuplicates(["text_hash"])
    write_table(embed_documents(new, encoder, text_col="text", keep=["text_hash"]), new_version(spark, store),
                sort_within=["text_hash"])
    return stored_vectors(spark, store, encoder)


def embed_stored(docs: DataFrame, encoder, store: str, text_col: str = "document_text",
                 keep: list[str] | None = None) -> DataFrame:
    """As ``embed_documents``, with vectors from the store; texts that are new are added to it."""
    keep = keep or ["document_id"]
    vectors = add_texts(docs, encoder, store, text_col)
    keyed = docs.select(*keep, text_hash(text_col).alias("text_hash"))
    return keyed.join(vectors, "text_hash").select(*keep, "embedding", "encoder", "dimension")


def text_uses(texts: DataFrame, encoder, store: str) -> DataFrame:
    """(text_hash, uses, embedding, encoder, dimension) of every distinct text, from the store."""
    uses = texts.groupBy(text_hash("text").alias("text_hash")).agg(F.count(F.lit(1)).alias("uses"))
    return uses.join(add_texts(texts, encoder, store), "text_hash").select(
        "text_hash", "uses", "embedding", "encoder", "dimension")
