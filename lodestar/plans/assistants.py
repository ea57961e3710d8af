"""Consumer chat and business-owner assistant jobs, and resumable answer generation.

Both assistants turn their inputs into a request table, encode requests and documents with
the caller's encoder (the hashing encoder by default), retrieve with the over-fetching
retriever, and answer through the caller's generator. Document vectors stored by the
embedding jobs can be given as ``vectors``; those of another encoder are refused. With a vector
``store``, only texts that are new to it are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import answering, chat, search
from lodestar.operators.embedding import HashingEncoder, embed_documents
from lodestar.operators.vector_store import embed_stored
from lodestar.plans.retrieval import encoded_collection, questions_and_collection
from lodestar.session import work_path
from lodestar.sources.tables import read_table, write_table

NOT_FOUND = ('No businesses matching "{text}" were found. Try adjusting your city filter '
             'or star rating threshold.')


def conversation_queries(spark: SparkSession, root: str) -> DataFrame:
    return chat.conversation_queries(read_table(spark, root, "chat_turns")).select(
        "conv_id", "turn", "search_query")


def _with_query_vectors(spark: SparkSession, requests: DataFrame, encoder, store: str | None = None) -> DataFrame:
    """The requests with their vectors, stored so that each is encoded once."""
    if store is None:
        encoded = embed_documents(requests, encoder, text_col="query_text", keep=requests.columns)
    else:
        encoded = embed_stored(requests, encoder, store, text_col="query_text", keep=requests.columns)
    return write_table(encoded.withColumnRenamed("embedding", "query_vector").drop("encoder", "dimension"),
                       work_path(spark, "requests"))


def _check_unique(requests: DataFrame) -> None:
    n, d = requests.agg(F.count(F.lit(1)), F.count_distinct("query_id")).first()
    if n != d:
        raise ValueError("request ids collide; choose other identifying columns")


def _answer(spark, requests: DataFrame, collection: DataFrame, generator,
            without_hits: bool = True) -> DataFrame:
    """Over-fetching retrieval, context, prompt and answer for every request.

    Answers are stored before use, so the model is asked once for each; requests
    ``without_hits`` can be left unasked.
    """
    routed = search.route_requests(requests)
    ranked = search.search_overfetch(spark, requests, collection, routed)
    hits = search.hydrate(ranked, collection)
    ctx = search.stored(answering.assemble_context(requests, answering.context_blocks(hits)), "contexts")
    prompts = answering.build_prompts(requests, ctx)
    if not without_hits:
        prompts = prompts.join(ctx.where("hits > 0").select("query_id"), "query_id", "left_semi")
    answers = write_table(answering.generate_answers(prompts, generator), work_path(spark, "generated"))
    return ctx.join(answers, "query_id", "left")


def consumer_chat_answers(spark: SparkSession, root: str, encoder=None, generator=None,
                          k: int = 4, vectors: DataFrame | None = None, store: str | None = None) -> DataFrame:
    """Reply to every user chat turn from both collections, with the turn's preferences."""
    enc = encoder or HashingEncoder()
    turns = read_table(spark, root, "chat_turns")
    collection = encoded_collection(spark, root, enc, vectors=vectors, store=store)
    requests = _with_query_vectors(spark, chat.consumer_requests(chat.conversation_queries(turns), k), enc, store)
    _check_unique(requests)
    out = _answer(spark, requests, collection, generator, without_hits=False)
    reply = F.when(F.col("hits") == 0, F.format_string(NOT_FOUND.replace("{text}", "%s"), F.col("text"))) \
        .otherwise(F.col("answer"))
    return requests.select("query_id", "conv_id", "turn", F.col("query_text").alias("search_query"), "text") \
        .join(out, "query_id").select("conv_id", "turn", "search_query", "hits", reply.alias("reply"))


def owner_copilot_answers(spark: SparkSession, root: str, encoder=None, generator=None,
                          k: int = 6, vectors: DataFrame | None = None, store: str | None = None) -> DataFrame:
    """Answer every owner question from that business's own reviews (k pieces of evidence)."""
    enc = encoder or HashingEncoder()
    requests = chat.owner_requests(read_table(spark, root, "owner_asks"),
                                   read_table(spark, root, "listings"), k)
    collection = encoded_collection(spark, root, enc, "review", vectors, store)
    requests = _with_query_vectors(spark, requests, enc, store)
    out = _answer(spark, requests, collection, generator)
    return requests.select("query_id", "ask_id", F.col("query_text").alias("search_query")) \
        .join(out, "query_id").select("ask_id", "search_query", "hits", "context", "answer")


def resumable_answer_generation(spark: SparkSession, root: str, generator=None,
                                store: str | None = None, stop_after: int | None = None) -> DataFrame:
    """Answers for every question, persisted by prompt hash so reruns never re-ask the model."""
    questions, collection = questions_and_collection(spark, root)
    routed = search.route_requests(questions)
    hits = search.hydrate(search.search_exact(spark, questions, collection, routed), collection)
    ctx = answering.assemble_context(questions, answering.context_blocks(hits))
    # Stored, so that the search runs once and not again for every batch of answers.
    prompts = write_table(answering.build_prompts(questions, ctx), work_path(spark, "prompts"))
    return answering.generate_resumable(prompts, store or work_path(spark, "answer_store"), generator,
                                        stop_after=stop_after)
