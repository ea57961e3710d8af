"""Shared fixtures: one local Spark session, the test data folder, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from lodestar.operators import documents
from lodestar.sources.tables import read_table

TABLES = ["listings", "reviews", "doc_vectors", "questions", "chat_turns", "owner_asks", "search_terms"]


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="lodestar-test-ckpt-")
    s = (SparkSession.builder.master("local[*]").appName("lodestar-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(ckpt)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(spark, root, tmp_path_factory):
    """The raw tables, and the gold documents as the library builds them, as DuckDB views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    listings, reviews = (read_table(spark, root, t) for t in ("listings", "reviews"))
    gold = {"gold_business": documents.business_documents(listings),
            "gold_review": documents.review_documents(reviews, listings),
            "business_docs": documents.business_collection(listings),
            "review_docs": documents.review_collection(reviews, listings)}
    folder = tmp_path_factory.mktemp("gold")
    for name, table in gold.items():
        table.write.parquet(f"{folder}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}/*.parquet')")
    yield con
    con.close()
