"""Raw table schemas, typed readers and table writers.

Every raw table is read with a declared schema, so a column whose stored type differs
fails the read instead of flowing on with an inferred type. Parquet is the storage
format throughout; each table is one folder (or file) of Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]

# Listing attribute columns in document order, with the short key each gets in the
# folded feature text.
FEATURE_COLUMNS = [
    ("creditcards", "attributes_businessacceptscreditcards"),
    ("parking", "attributes_businessparking"),
    ("pricerange", "attributes_restaurantspricerange2"),
    ("delivery", "attributes_restaurantsdelivery"),
    ("takeout", "attributes_restaurantstakeout"),
    ("outdoorseating", "attributes_outdoorseating"),
    ("wifi", "attributes_wifi"),
]

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
VECTOR = T.ArrayType(T.FloatType())

LISTINGS = T.StructType(
    [T.StructField("business_id", S)]
    + [T.StructField(c, S) for c in ["name", "address", "city", "state", "postal_code"]]
    + [T.StructField("latitude", D), T.StructField("longitude", D),
       T.StructField("categories", S), T.StructField("stars", D),
       T.StructField("review_count", L), T.StructField("is_open", I)]
    + [T.StructField(f"hours_{d}", S) for d in DAYS]
    + [T.StructField(c, S) for _, c in FEATURE_COLUMNS]
)

REVIEWS = T.StructType([
    T.StructField("review_id", S), T.StructField("business_id", S),
    T.StructField("user_id", S), T.StructField("date", T.DateType()),
    T.StructField("stars", D), T.StructField("text", S),
    T.StructField("ingested_at", T.TimestampType()),
])

DOC_VECTORS = T.StructType([
    T.StructField("document_id", S), T.StructField("embedding", VECTOR),
    T.StructField("built_at", T.TimestampType()),
])

QUESTIONS = T.StructType([
    T.StructField("query_id", L), T.StructField("query_text", S),
    T.StructField("doc_type", S), T.StructField("city", S),
    T.StructField("min_stars", D), T.StructField("sentiment", S),
    T.StructField("business_id", S), T.StructField("top_k", I),
    T.StructField("query_vector", VECTOR), T.StructField("asked_at", T.TimestampType()),
])

CHAT_TURNS = T.StructType([
    T.StructField("conv_id", L), T.StructField("turn", L), T.StructField("role", S),
    T.StructField("text", S), T.StructField("city", S), T.StructField("min_rating", D),
    T.StructField("sent_at", T.TimestampType()),
])

OWNER_ASKS = T.StructType([
    T.StructField("ask_id", L), T.StructField("business_id", S),
    T.StructField("question", S), T.StructField("asked_at", T.TimestampType()),
])

SEARCH_TERMS = T.StructType([T.StructField("term_id", L), T.StructField("term", S)])

SCHEMAS = {
    "listings": LISTINGS,
    "reviews": REVIEWS,
    "doc_vectors": DOC_VECTORS,
    "questions": QUESTIONS,
    "chat_turns": CHAT_TURNS,
    "owner_asks": OWNER_ASKS,
    "search_terms": SEARCH_TERMS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


class MissingColumns(ValueError):
    """A stored table lacks columns that its declaration names."""


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema.

    A missing column is an error, as is a stored type that can't be read as declared.
    """
    path, declared = table_path(root, name), SCHEMAS[name]
    missing = set(declared.names) - set(spark.read.parquet(path).columns)
    if missing:
        raise MissingColumns(f"{path} lacks {', '.join(sorted(missing))}")
    return spark.read.schema(declared).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                sort_within: list[str] | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write a Parquet table to a new path and return it read back from storage.

    Existing data is never replaced: a path that is taken is an error, and stays as it is.
    ``sort_within`` orders rows inside each file so Parquet min/max
    statistics let later filters on those columns skip row groups.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_count(df: DataFrame, path: str, **kwargs) -> tuple[DataFrame, int]:
    """Write a table to a new path, read it back and report the rows written."""
    back = write_table(df, path, **kwargs)
    return back, back.count()


# ---------------------------------------------------------------- versioned tables
#
# A versioned table is a folder of complete snapshots ``v=<number>``; readers take the
# highest committed one (a snapshot is committed once its ``_SUCCESS`` marker exists).
# Writers never modify a snapshot that readers may be using, so an upsert writes the
# next snapshot from the current one, and rewriting a snapshot number (a replayed
# streaming batch) reproduces the same content.

def file_system(spark: SparkSession, path: str):
    """(Hadoop file system, Hadoop path, JVM view) for a path, whatever its scheme."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _version_dirs(spark: SparkSession, base: str) -> list[tuple[int, str, bool]]:
    """(number, folder name, committed) of every snapshot folder of a versioned table."""
    fs, hbase, jvm = file_system(spark, base)
    if not fs.exists(hbase):
        return []
    out = []
    for st in fs.listStatus(hbase):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            number = int(name[2:].split("-")[0])
            marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            out.append((number, name, bool(fs.exists(marker))))
    return sorted(out)


def committed_versions(spark: SparkSession, base: str) -> list[int]:
    """Snapshot numbers of a versioned table that finished writing, ascending."""
    return sorted({n for n, _, ok in _version_dirs(spark, base) if ok})


def committed_folders(spark: SparkSession, base: str) -> list[str]:
    """The folder of each finished snapshot, whichever attempt wrote it, in order."""
    found = {n: f"{base}/{name}" for n, name, ok in _version_dirs(spark, base) if ok}
    return [found[n] for n in sorted(found)]


def _committed_folder(spark: SparkSession, base: str, version: int) -> str | None:
    for n, name, ok in _version_dirs(spark, base):
        if n == version and ok:
            return f"{base}/{name}"
    return None


def read_latest(spark: SparkSession, base: str, schema: T.StructType | str,
                before: int | None = None) -> DataFrame:
    """The newest committed snapshot (older than ``before`` if given), or an empty table."""
    vs = [v for v in committed_versions(spark, base) if before is None or v < before]
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_committed_folder(spark, base, vs[-1]))


def write_version(df: DataFrame, base: str, version: int, **kwargs) -> DataFrame:
    """Write snapshot ``version`` once.

    A snapshot that is already committed (a replayed streaming batch, whose content is
    the same) is kept as it is; an unfinished one from a failed attempt is left alone and
    the new attempt is written beside it under a fresh name. Nothing is deleted.
    """
    spark = df.sparkSession
    done = _committed_folder(spark, base, version)
    if done is not None:
        return spark.read.schema(df.schema).parquet(done)
    taken = {name for _, name, _ in _version_dirs(spark, base)}
    name = f"v={version}"
    if name in taken:
        name = f"v={version}-{uuid.uuid4().hex[:12]}"
    return write_table(df, f"{base}/{name}", **kwargs)


def new_version(spark: SparkSession, base: str) -> str:
    """The folder for the next snapshot of a versioned table, behind all that were begun."""
    return f"{base}/v={max((n for n, _, _ in _version_dirs(spark, base)), default=-1) + 1}"


def commit_version(spark: SparkSession, folder: str) -> None:
    """Make a snapshot that holds several tables current, once all of them are written."""
    fs, path, jvm = file_system(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"), True).close()


def current_folder(spark: SparkSession, base: str) -> str | None:
    """The folder of the current snapshot of a versioned table; None before the first."""
    return next(reversed(committed_folders(spark, base)), None)
