"""Structured Streaming versions of the gold build, KPIs, chat rewriting, retrieval and embedding.

Every stream keeps its progress in a checkpoint folder, so a stopped query restarts
where it stopped. Sinks are either the exactly-once Parquet file sink (append) or
``foreachBatch`` writes of versioned snapshots named by the batch id, so a batch that
is replayed after a failure rewrites the same snapshot instead of adding rows twice.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from lodestar.operators import documents, search
from lodestar.operators.embedding import HashingEncoder, embed_documents
from lodestar.session import ship_package
from lodestar.sources.tables import SCHEMAS, file_system, read_latest, write_version


def stream_table(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a table folder, or over a single-file table.

    A single file is addressed through a one-file glob so the stream's base path stays
    its folder; new files dropped into a folder are picked up as new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    fs, hpath, _ = file_system(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


# ---------------------------------------------------------------- gold reviews

GOLD_STREAM_COLUMNS = ["document_id", "review_id", "business_id", "business_name", "city", "state",
                       "primary_category", "review_date", "stars", "sentiment", "review_length",
                       "document_text", "last_updated"]


def gold_review_stream(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Gold review rows of a review stream joined to the static listings.

    A stream-static join keeps no state, so late rows are never dropped; last_updated is
    the processing time of the row's micro-batch.
    """
    return documents.review_documents(reviews, listings).select(*GOLD_STREAM_COLUMNS)


def start_gold_reviews(reviews: DataFrame, listings: DataFrame, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append gold review rows to a Parquet table (exactly once through the file sink log)."""
    w = gold_review_stream(reviews, listings).writeStream.format("parquet") \
        .option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    return (w.trigger(availableNow=True) if available_now else w).start()


# ---------------------------------------------------------------- KPIs

KPI_SCHEMA = ("business_id string, total_reviews bigint, avg_stars double, pos_cnt bigint, "
              "neu_cnt bigint, neg_cnt bigint")


def kpi_stream(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Running KPI state per business: counts, star sum and star count (update mode)."""
    gold = documents.review_documents(reviews, listings)
    s = F.col("sentiment")
    return gold.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.sum("stars").alias("_sum"), F.count("stars").alias("_n"),
        F.count_if(s == "positive").alias("pos_cnt"),
        F.count_if(s == "neutral").alias("neu_cnt"),
        F.count_if(s == "negative").alias("neg_cnt"))


def start_business_kpis(reviews: DataFrame, listings: DataFrame, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Upsert changed businesses into a versioned KPI table after each micro-batch."""

    def upsert(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        rows = changed.select("business_id", "total_reviews",
                              F.try_divide(F.col("_sum"), F.col("_n")).alias("avg_stars"),
                              "pos_cnt", "neu_cnt", "neg_cnt")
        old = read_latest(spark, table, KPI_SCHEMA, before=batch_id)
        merged = old.join(rows.select("business_id"), "business_id", "left_anti").unionByName(rows)
        write_version(merged, table, batch_id)

    w = kpi_stream(reviews, listings).writeStream.outputMode("update") \
        .option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return (w.trigger(availableNow=True) if available_now else w).start()


# ---------------------------------------------------------------- chat queries

CHAT_OUT = "conv_id long, turn long, search_query string"
CHAT_STATE = "last_turn long, last_text string"


def _rewrite_group(key, pdfs, state):
    """Emit the search query of each new user turn of one conversation, in turn order."""
    conv_id = key[0]
    last_turn, last_text = (state.get if state.exists else (-1, None))
    rows = pd.concat(list(pdfs), ignore_index=True)
    users = rows[rows["role"] == "user"].drop_duplicates(subset=["turn"]).sort_values("turn")
    out = []
    for turn, text in zip(users["turn"].tolist(), users["text"].tolist()):
        if turn <= last_turn:
            continue
        out.append((conv_id, turn, text if last_text is None else f"{last_text} {text}"))
        last_turn, last_text = turn, text
    state.update((last_turn, last_text))
    yield pd.DataFrame(out, columns=["conv_id", "turn", "search_query"])


def chat_query_stream(turns: DataFrame) -> DataFrame:
    """Search queries of user turns as they arrive; state holds each conversation's last user turn.

    A repeated row (a turn at or before the remembered one) yields nothing.
    """
    ship_package(turns.sparkSession)
    return turns.select("conv_id", "turn", "role", "text").groupBy("conv_id").applyInPandasWithState(
        _rewrite_group, CHAT_OUT, CHAT_STATE, "append", GroupStateTimeout.NoTimeout)


def start_chat_queries(turns: DataFrame, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    w = chat_query_stream(turns).writeStream.format("parquet").option("path", out) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    return (w.trigger(availableNow=True) if available_now else w).start()


# ---------------------------------------------------------------- retrieval

HIT_STREAM_COLUMNS = ["query_id", "rank", "document_id", "document_type", "business_id", "score"]


def start_question_retrieval(questions: DataFrame, collection: DataFrame, table: str,
                             checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Exact filtered search of each micro-batch of questions; hits written once per batch.

    Each batch's hits go to their own snapshot ``v=<batch id>``; a replayed batch
    rewrites that snapshot, so no question's hits appear twice.
    """

    def answer(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        routed = search.route_requests(batch)
        ranked = search.search_exact(spark, batch, collection, routed)
        hits = search.hydrate(ranked, collection).select(*HIT_STREAM_COLUMNS)
        write_version(hits, table, batch_id)

    w = questions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(answer)
    return (w.trigger(availableNow=True) if available_now else w).start()


# ---------------------------------------------------------------- embeddings

VECTOR_STORE_SCHEMA = "document_id string, business_id string, embedding array<float>, ingested_at timestamp"


def start_review_embeddings(reviews: DataFrame, listings: DataFrame, table: str, checkpoint: str,
                            encoder=None, available_now: bool = True) -> StreamingQuery:
    """Embed arriving reviews and upsert them; an older version never replaces a newer one."""
    enc = encoder or HashingEncoder()

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = documents.latest_review_versions(batch).drop("versions", "copies")
        docs = documents.review_documents(latest, listings, dedup_listings=True) \
            .join(latest.select("review_id", "ingested_at"), "review_id")
        old = read_latest(spark, table, VECTOR_STORE_SCHEMA, before=batch_id)
        newer = docs.join(old.select("document_id", F.col("ingested_at").alias("_old")), "document_id", "left") \
            .where(F.col("_old").isNull() | (F.col("ingested_at") > F.col("_old")))
        vecs = embed_documents(newer, enc, keep=["document_id", "business_id", "ingested_at"]) \
            .select("document_id", "business_id", "embedding", "ingested_at")
        merged = old.join(vecs.select("document_id"), "document_id", "left_anti").unionByName(vecs)
        write_version(merged, table, batch_id)

    w = reviews.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return (w.trigger(availableNow=True) if available_now else w).start()


def read_all_versions_once(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Union of every committed snapshot of an append-by-batch table (retrieval hits)."""
    from lodestar.sources.tables import committed_folders
    folders = committed_folders(spark, table)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

