"""Vector-table jobs: embedding builds, refreshes, merges, audits and capped collections.

Jobs take an encoder; the default is the model-free hashing encoder. Documents are
the collections: one business document per business_id and one review document per
review_id (its newest version), rendered as in the gold tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import chat, chunking, documents, search, vector_store, vectors
from lodestar.operators.embedding import HashingEncoder, embed_documents
from lodestar.functions.vectors import l2_norm, unit
from lodestar.session import work_path
from lodestar.sources.tables import path_exists, read_table, write_table


def _collections(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    listings = read_table(spark, root, "listings")
    reviews = read_table(spark, root, "reviews")
    return (documents.business_collection(listings),
            documents.review_collection(reviews, listings))


def _all_documents(spark: SparkSession, root: str) -> DataFrame:
    b, r = _collections(spark, root)
    cols = ["document_id", "document_type", "business_id", "document_text"]
    return b.select(*cols).unionByName(r.select(*cols))


class CountMismatch(RuntimeError):
    """A written vector table does not hold one row per collection document."""


def _write_checked(vecs: DataFrame, expected: DataFrame, path: str) -> DataFrame:
    back = write_table(vecs, path, sort_within=["business_id"])
    written, size = back.count(), expected.count()
    if written != size:
        raise CountMismatch(f"wrote {written} vectors for {size} documents at {path}")
    return back


def embed_business_documents(spark: SparkSession, root: str, encoder=None,
                             out: str | None = None) -> DataFrame:
    """Embed every business document, write the business vector table and check its size."""
    enc = encoder or HashingEncoder()
    b, _ = _collections(spark, root)
    vecs = embed_documents(b, enc, keep=["document_id", "business_id"])
    return _write_checked(vecs, b, out or work_path(spark, "business_vectors"))


def embed_review_documents(spark: SparkSession, root: str, encoder=None,
                           out: str | None = None) -> DataFrame:
    """Embed every review document (orphans too), write the review vector table, check its size."""
    enc = encoder or HashingEncoder()
    _, r = _collections(spark, root)
    vecs = embed_documents(r, enc, keep=["document_id", "business_id"])
    return _write_checked(vecs, r, out or work_path(spark, "review_vectors"))


def embed_queries(spark: SparkSession, root: str, encoder=None) -> DataFrame:
    enc = encoder or HashingEncoder()
    q = read_table(spark, root, "questions")
    return embed_documents(q, enc, text_col="query_text", keep=["query_id"]).select("query_id", "embedding")


def hashing_encoder_vectors(spark: SparkSession, root: str, dim: int = 64) -> DataFrame:
    docs = _all_documents(spark, root)
    return embed_documents(docs, HashingEncoder(dim), keep=["document_id", "document_type"]) \
        .select("document_id", "document_type", "embedding")


def _searched_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every text that search encodes: documents, their passages, questions and chat queries."""
    docs = search.stored(_all_documents(spark, root), "documents")
    chats = chat.conversation_queries(read_table(spark, root, "chat_turns"))
    asks = chat.owner_requests(read_table(spark, root, "owner_asks"), read_table(spark, root, "listings"))
    texts = [(docs, "document_text"), (chunking.chunk_documents(docs, []), "chunk_text"),
             (read_table(spark, root, "questions"), "query_text"), (chats, "search_query"), (asks, "query_text")]
    return reduce(DataFrame.unionByName, (table.select(F.col(text).alias("text")) for table, text in texts))


def text_vector_store(spark: SparkSession, root: str, encoder=None, store: str | None = None) -> DataFrame:
    """Encode the texts that search uses and the store lacks; return all of them with their vectors."""
    texts = search.stored(_searched_texts(spark, root), "texts")
    return vector_store.text_uses(texts, encoder or HashingEncoder(), store or work_path(spark, "text_vectors"))


def vector_audit(spark: SparkSession, root: str) -> DataFrame:
    return vectors.vector_audit(read_table(spark, root, "doc_vectors"))


def normalize_vectors(spark: SparkSession, root: str) -> DataFrame:
    return vectors.normalize_vectors(read_table(spark, root, "doc_vectors"))


def merge_vector_shards(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge shard outputs into one vector per document and write the merged table."""
    merged = vectors.merge_shards(read_table(spark, root, "doc_vectors"))
    return write_table(merged, out or work_path(spark, "merged_vectors"), sort_within=["document_id"])


def capped_index_build(spark: SparkSession, root: str, max_records: int | None = 50_000,
                       out: str | None = None) -> DataFrame:
    """Capped collections: per collection the max_records smallest ids that have a vector."""
    base = out or work_path(spark, "capped")
    from lodestar.operators.search import vector_table
    stored = vector_table(read_table(spark, root, "doc_vectors"))
    b, r = _collections(spark, root)
    parts = []
    for name, docs in (("business", b), ("review", r)):
        kept = docs.select("document_id", "business_id").join(stored, "document_id")
        kept = vectors.smallest_n(kept, "document_id", max_records)
        table = kept.select(F.lit(name).alias("collection"), "document_id", "business_id",
                            unit("embedding").alias("embedding"))
        parts.append(write_table(table, f"{base}/{name}", sort_within=["business_id"]))
    return parts[0].unionByName(parts[1])


def incremental_vector_refresh(spark: SparkSession, root: str, encoder=None,
                               out: str | None = None) -> DataFrame:
    """Keep stored vectors, embed documents lacking one, drop vectors of vanished documents.

    The refreshed table is written to a new path; the stored one stays as it is.
    """
    enc = encoder or HashingEncoder()
    docs = _all_documents(spark, root)
    stored = read_table(spark, root, "doc_vectors").where(F.col("embedding").isNotNull()) \
        .dropDuplicates(["document_id"]).select("document_id", F.col("embedding").alias("_stored"))
    j = docs.join(stored, "document_id", "left")
    reuse = j.where(F.col("_stored").isNotNull()).select(
        "document_id", F.lit(True).alias("reused"), F.col("_stored").alias("embedding"))
    fresh = embed_documents(j.where(F.col("_stored").isNull()), enc, keep=["document_id"]).select(
        "document_id", F.lit(False).alias("reused"), "embedding")
    return write_table(reuse.unionByName(fresh), out or work_path(spark, "refreshed_vectors"))


def resumable_embedding_build(spark: SparkSession, root: str, encoder=None, out: str | None = None,
                              batches: int = 8, stop_after: int | None = None) -> DataFrame:
    """Embed both collections in committed batches; a rerun skips committed documents.

    Documents are split into ``batches`` by a hash of their id. Each batch is one append
    job: its files become visible only when the job commits, so a stop loses at most the
    batch in flight. A restart reads what is committed, embeds only missing documents,
    and the final table is audited against the collections. ``stop_after`` ends the run
    after that many batches (to exercise restarts).
    """
    enc = encoder or HashingEncoder()
    path = out or work_path(spark, "vector_build")
    docs = write_table(_all_documents(spark, root), work_path(spark, "documents"))  # built once for all batches
    schema = "document_id string, document_type string, embedding array<float>, batch int"
    done_any = path_exists(spark, path)
    for i in range(batches):
        if stop_after is not None and i >= stop_after:
            return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else \
                spark.createDataFrame([], schema)
        todo = docs.where(F.pmod(F.xxhash64("document_id"), F.lit(batches)) == i)
        if done_any:
            committed = spark.read.schema(schema).parquet(path).select("document_id")
            todo = todo.join(committed, "document_id", "left_anti")
        vecs = embed_documents(todo, enc, keep=["document_id", "document_type"]).select(
            "document_id", "document_type", "embedding", F.lit(i).alias("batch"))
        vecs.write.mode("append").parquet(path)
        done_any = True
    final = spark.read.schema(schema).parquet(path).drop("batch")
    have, want = final.count(), docs.count()
    if have != want:
        raise CountMismatch(f"vector build holds {have} rows for {want} documents")
    return final


def vector_topic_clusters(spark: SparkSession, root: str, k: int = 16) -> DataFrame:
    """Spherical k-means topics of every stored document vector (a fixed point)."""
    from lodestar.operators.clusters import topic_clusters
    return topic_clusters(spark, read_table(spark, root, "doc_vectors"), k)


def build_ivf_index(spark: SparkSession, vecs: DataFrame, nlist: int | None = None,
                    out: str | None = None):
    """Coarse centroids and the stored index table (document_id, cluster, embedding).

    Vectors whose length is not 1 (zero or unnormalised) get cluster -1, which every
    search scans: their dot products do not follow their direction, so a coarse
    quantiser would misplace them.
    """
    import math

    from lodestar.operators.clusters import _assign_kernel, spherical_kmeans, unit_vectors
    n = vecs.count()
    nlist = nlist or max(2, int(math.sqrt(n)))
    centroids = spherical_kmeans(unit_vectors(vecs), nlist, tol=1e-2)  # coarse cells are enough
    bc = spark.sparkContext.broadcast(centroids)
    assigned = vecs.select("document_id", "embedding").mapInArrow(
        _assign_kernel(bc), "document_id string, cluster int, similarity double")
    norm = l2_norm("embedding")
    off_sphere = F.abs(norm - F.lit(1.0)) > F.lit(1e-3)
    index = assigned.join(vecs.select("document_id", "embedding"), "document_id") \
        .select("document_id", F.when(off_sphere, F.lit(-1)).otherwise(F.col("cluster")).alias("cluster"),
                "embedding")
    index = write_table(index, out or work_path(spark, "ivf_index"), sort_within=["cluster"])
    sizes = {r.cluster: r.n for r in index.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    return centroids, index, sizes


def ann_review_search(spark: SparkSession, root: str, nlist: int | None = None,
                      nprobe: int | None = None) -> DataFrame:
    """Approximate nearest reviews of every question through an IVF index."""
    from lodestar.operators.clusters import ivf_search
    vecs = read_table(spark, root, "doc_vectors").where(
        F.col("document_id").startswith("doc_rev_") & F.col("embedding").isNotNull()) \
        .dropDuplicates(["document_id"]).select("document_id", "embedding")
    centroids, index, sizes = build_ivf_index(spark, vecs, nlist)
    probe = nprobe or max(1, -(-len(centroids) // 6))
    return ivf_search(spark, read_table(spark, root, "questions"), index, centroids, sizes, probe)
