"""The full build: everything that search reads, from the raw tables, in one run.

All tables of a run are written to one new snapshot folder, which becomes current when they are
complete. A run that stops leaves the tables before it as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import chunking, documents, quality
from lodestar.operators.embedding import HashingEncoder, embed_documents
from lodestar.session import work_path
from lodestar.sources.tables import (
    commit_version, current_folder, new_version, read_table, write_table)

# The stored tables, and the column of each whose characters the report counts.
TABLES = {
    "listing_quarantine": None, "review_quarantine": None,
    "business_documents": "document_text", "review_documents": "document_text",
    "business_chunks": "chunk_text", "review_chunks": "chunk_text",
    "business_vectors": None, "review_vectors": None,
}


class MissingVectors(RuntimeError):
    """A document of the build has no vector."""


def current_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The tables of the newest complete build under ``base``; none before the first."""
    folder = current_folder(spark, base)
    return {name: spark.read.parquet(f"{folder}/{name}") for name in TABLES} if folder else {}


def _build(spark: SparkSession, root: str, folder: str, encoder, as_of) -> None:
    """Write all tables of one build into a new folder."""
    put = lambda table, name, **how: write_table(table, f"{folder}/{name}", **how)
    valid = {}
    for name, checks in (("listing", quality.listing_checks()), ("review", quality.review_checks())):
        checked = quality.validate(read_table(spark, root, f"{name}s"), checks)
        put(checked.where("NOT valid").drop("valid"), f"{name}_quarantine")
        valid[name] = checked.where("valid").drop("valid", "reason")
    made = {
        "business": documents.business_collection(valid["listing"], as_of),
        "review": documents.review_collection(valid["review"], valid["listing"], as_of),
    }
    chunks = {"business": chunking.business_chunks, "review": chunking.review_chunks}
    for name, docs in made.items():
        docs = put(docs, f"{name}_documents", sort_within=["business_id"])
        put(chunks[name](docs), f"{name}_chunks")
        vectors = put(embed_documents(docs, encoder, keep=["document_id", "business_id"]), f"{name}_vectors",
                      sort_within=["business_id"])
        without = docs.join(vectors.where("embedding IS NOT NULL"), "document_id", "left_anti").first()
        if without is not None:
            raise MissingVectors(f"{without.document_id} and maybe others have no vector")


def full_corpus_build(spark: SparkSession, root: str, out: str | None = None, encoder=None, as_of=None) -> DataFrame:
    """Validate, build documents, chunks and vectors, store them all, and report what was stored.

    Invalid rows go to quarantine with their reason; of the valid ones each business and the
    newest version of each review counts once. One row for each stored table: its rows, and the
    characters of its texts. Under ``out`` the tables of the newest complete run are current.
    """
    base = out or work_path(spark, "corpus")
    folder = new_version(spark, base)
    _build(spark, root, folder, encoder or HashingEncoder(), as_of)
    commit_version(spark, folder)

    def figures(name: str, table: DataFrame) -> DataFrame:
        text = TABLES[name]
        characters = F.coalesce(F.sum(F.length(text)), F.lit(0)) if text else F.lit(None)
        return table.agg(F.count("*").alias("row_count"), characters.cast("bigint").alias("characters")).select(
            F.lit(name).alias("table_name"), "row_count", "characters")

    return reduce(DataFrame.unionByName, (figures(*item) for item in current_tables(spark, base).items()))
