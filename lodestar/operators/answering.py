"""Evidence blocks, contexts, prompts and batch answer generation.

Everything up to the prompt is built-in Spark expressions. Generation calls a
caller-supplied model once per prompt inside ``mapInPandas``, so prompts are spread
over tasks in Arrow batches and a failing call becomes an ``error`` value on its row.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.text import NA, capitalize, excerpt, fmt_double, place, strip_ws
from lodestar.session import ship_package

# Divider between evidence blocks: two newlines, 60 box-drawing horizontals, two newlines.
DIVIDER = "\n\n" + "─" * 60 + "\n\n"
NO_EVIDENCE = "No relevant information was found for this query."
SYSTEM_PROMPT = (
    "You answer questions about local businesses using only the evidence supplied with "
    "the question: customer reviews and business profiles. Do not use outside knowledge. "
    "Cite the evidence you rely on. If the evidence is missing or too thin to answer, say "
    "so plainly instead of guessing.")

Generator = Callable[[list, float, int], str]


def number_hits(hits: DataFrame) -> DataFrame:
    """Add ``type_rank``: 1-based position among the request's hits of the same type."""
    w = Window.partitionBy("query_id", "document_type").orderBy("rank")
    return hits.withColumn("type_rank", F.row_number().over(w))


def _na(c: Column) -> Column:
    return F.coalesce(c, F.lit(NA))


def block_text() -> Column:
    """The evidence block of a numbered hit (review block or business profile block)."""
    name = F.coalesce(F.col("business_name"), F.lit("Unknown Business"))
    where = place("city", "state")
    body = strip_ws(F.coalesce(F.col("document_text"), F.lit("")))
    n = F.col("type_rank").cast("string")
    review = F.concat_ws(
        "\n", F.concat(F.lit("REVIEW "), n), F.concat(F.lit("Business: "), name),
        F.concat(F.lit("City: "), where), F.concat(F.lit("Rating: "), _na(fmt_double("rating")), F.lit("/5")),
        F.concat(F.lit("Sentiment: "), _na(capitalize("sentiment"))),
        F.concat(F.lit("Date: "), _na(F.date_format("review_date", "yyyy-MM-dd"))),
        F.lit(""), F.lit("Review:"), body)
    business = F.concat_ws(
        "\n", F.concat(F.lit("BUSINESS PROFILE "), n), F.concat(F.lit("Name: "), name),
        F.concat(F.lit("Category: "), _na(F.col("primary_category"))),
        F.concat(F.lit("Location: "), where),
        F.concat(F.lit("Rating: "), _na(fmt_double("rating")), F.lit("/5")),
        F.concat(F.lit("Price Range: "), _na(F.col("price_range"))),
        F.lit(""), F.lit("Description:"), body)
    return (F.when(F.col("document_type") == "review", review)
            .when(F.col("document_type") == "business", business))


def context_blocks(hits: DataFrame) -> DataFrame:
    """One evidence block per hit; hits of unknown type are skipped."""
    return number_hits(hits).select("query_id", "rank", block_text().alias("block")) \
        .where(F.col("block").isNotNull())


def assemble_context(requests: DataFrame, blocks: DataFrame,
                     no_evidence: str = NO_EVIDENCE) -> DataFrame:
    """Per request: number of blocks and the blocks joined in rank order by the divider.

    Each request holds at most k blocks, so collecting them per request is bounded.
    """
    agg = blocks.groupBy("query_id").agg(
        F.count(F.lit(1)).cast("int").alias("hits"),
        F.array_sort(F.collect_list(F.struct("rank", "block"))).alias("_b"))
    j = requests.select("query_id").join(agg, "query_id", "left")
    ctx = F.array_join(F.transform("_b", lambda x: x["block"]), DIVIDER)
    return j.select("query_id", F.coalesce("hits", F.lit(0)).cast("int").alias("hits"),
                    F.when(F.col("_b").isNull(), F.lit(no_evidence)).otherwise(ctx).alias("context"))


def build_prompts(requests: DataFrame, contexts: DataFrame, question_col: str = "query_text",
                  system_prompt: str = SYSTEM_PROMPT, key: str = "query_id") -> DataFrame:
    """A two-message chat prompt per request: the instruction, then question and evidence."""
    j = requests.select(key, question_col).join(contexts.select(key, "context"), key)
    user = F.concat(F.lit("QUESTION:\n"), F.col(question_col), F.lit("\n\nEVIDENCE:\n"), F.col("context"))
    msgs = F.array(F.struct(F.lit("system").alias("role"), F.lit(system_prompt).alias("content")),
                   F.struct(F.lit("user").alias("role"), user.alias("content")))
    return j.select(key, msgs.alias("messages"))


def prompt_hash(messages: str | Column = "messages") -> Column:
    """SHA-256 of the prompt messages in their JSON form, the key of stored answers."""
    m = F.col(messages) if isinstance(messages, str) else messages
    return F.sha2(F.to_json(m), 256)


# ---------------------------------------------------------------- generation

_EVIDENCE = re.compile(r"EVIDENCE:\n(.*)", re.S)


def extractive_generator(messages: list, temperature: float, max_tokens: int) -> str:
    """Deterministic model-free answer: the openings of all evidence, best first.

    Each piece gets an equal share of ``max_tokens`` words.

    Used when no language model is supplied; it answers only from the evidence and says
    so when there is none.
    """
    user = next((m["content"] for m in messages if m["role"] == "user"), "")
    found = _EVIDENCE.search(user)
    evidence = found.group(1) if found else ""
    if not evidence or evidence.strip() == NO_EVIDENCE:
        return "The evidence is too thin to answer this question."
    blocks = evidence.split(DIVIDER)
    parts = []
    for block in blocks:
        lines = block.strip("\n").split("\n")
        body = " ".join(x for x in lines[lines.index("") + 2:] if x) if "" in lines else block
        words = body.split()[:max(1, max_tokens // len(blocks))]
        parts.append(f"According to {lines[0].title()}: {' '.join(words)}")
    return "\n".join(parts)


def _call(generator: Generator, messages: list, temperature: float, max_tokens: int,
          retries: int, backoff: float) -> tuple[str | None, str | None]:
    err = None
    for attempt in range(retries + 1):
        try:
            out = generator(messages, temperature, max_tokens)
            return (None if out is None else str(out).strip()), None
        except Exception as e:  # the model's failure becomes the row's error
            err = f"{type(e).__name__}: {e}"
            if attempt < retries and backoff > 0:
                time.sleep(backoff * (2 ** attempt))
    return None, err


def generate_answers(prompts: DataFrame, generator: Generator | None = None,
                     temperature: float = 0.3, max_tokens: int = 800, retries: int = 2,
                     backoff: float = 0.0, key: str = "query_id") -> DataFrame:
    """One completion per prompt: ``key``, answer (stripped) and error.

    The model is called once per row inside ``mapInPandas``; after ``retries`` failed
    attempts the answer is NULL and ``error`` holds the failure message.
    """
    gen = generator or extractive_generator
    key_type = dict(prompts.dtypes)[key]
    ship_package(prompts.sparkSession)

    def run(batches):
        for pdf in batches:
            answers, errors = [], []
            for raw in pdf["_m"]:
                a, e = _call(gen, json.loads(raw), temperature, max_tokens, retries, backoff)
                answers.append(a)
                errors.append(e)
            yield pd.DataFrame({key: pdf[key], "answer": answers, "error": errors})

    src = prompts.select(key, F.to_json("messages").alias("_m"))
    # Model calls wait on a model server, not on the CPU; spread the prompts over every
    # core so calls run in parallel even when the prompt table is small (an explicit
    # partition count is not merged away by adaptive coalescing).
    spark = prompts.sparkSession
    src = src.repartition(max(spark.sparkContext.defaultParallelism,
                              int(spark.conf.get("spark.sql.shuffle.partitions", "1")), 1))
    return src.mapInPandas(run, f"{key} {key_type}, answer string, error string")


def evidence_rows(hits: DataFrame, width: int = 300, separator: str = " ",
                  max_rows: int | None = None) -> DataFrame:
    """Display rows of hits: name, place, rating, sentiment, score and an excerpt."""
    df = hits if max_rows is None else hits.where(F.col("rank") <= F.lit(max_rows))
    return df.select(
        "query_id", "rank",
        F.coalesce(F.col("business_name"), F.lit("Unknown Business")).alias("business_name"),
        place("city", "state").alias("place"),
        F.coalesce(F.col("rating"), F.lit(0.0)).alias("rating"),
        F.when(F.col("document_type") == "review", F.col("sentiment")).alias("sentiment"),
        "score", excerpt("document_text", width, separator).alias("excerpt"))


# ---------------------------------------------------------------- stored answers

ANSWER_STORE_SCHEMA = "prompt_hash string, answer string, error string, answered_at timestamp"


def best_stored_answers(stored: DataFrame) -> DataFrame:
    """Per prompt hash the answer to use: the newest success, else the newest failure."""
    pick = F.max_by(F.struct("answer", "error"),
                    F.struct(F.col("error").isNull(), F.col("answered_at")))
    return stored.groupBy("prompt_hash").agg(pick.alias("_a")).select(
        "prompt_hash", F.col("_a.answer").alias("answer"), F.col("_a.error").alias("error"))


def generate_resumable(prompts: DataFrame, store_path: str, generator: Generator | None = None,
                       batches: int = 8, stop_after: int | None = None, **gen_kwargs) -> DataFrame:
    """Answers that survive stops and task retries without asking the model twice.

    Prompts are keyed by the hash of their messages; identical prompts share one answer.
    Hashes with a stored success are skipped; the rest are generated in ``batches``
    groups, each appended to the store as one committed job before the next starts, so
    an answer is persisted before anything uses it. Rows that failed are retried on the
    next run. ``stop_after`` stops after that many batches.
    """
    from lodestar.sources.tables import path_exists

    spark = prompts.sparkSession
    keyed = prompts.select("query_id", "messages", prompt_hash("messages").alias("prompt_hash"))
    unique = keyed.dropDuplicates(["prompt_hash"]).select("prompt_hash", "messages")
    for i in range(batches):
        if stop_after is not None and i >= stop_after:
            break
        todo = unique.where(F.pmod(F.xxhash64("prompt_hash"), F.lit(batches)) == i)
        if path_exists(spark, store_path):
            ok = spark.read.schema(ANSWER_STORE_SCHEMA).parquet(store_path).where(F.col("error").isNull())
            todo = todo.join(ok.select("prompt_hash"), "prompt_hash", "left_anti")
        out = generate_answers(todo, generator, key="prompt_hash", **gen_kwargs)
        out.select("prompt_hash", "answer", "error", F.current_timestamp().alias("answered_at")) \
            .write.mode("append").parquet(store_path)
    if path_exists(spark, store_path):
        stored = best_stored_answers(spark.read.schema(ANSWER_STORE_SCHEMA).parquet(store_path))
    else:
        stored = spark.createDataFrame([], "prompt_hash string, answer string, error string")
    return keyed.join(stored, "prompt_hash", "left").select("query_id", "prompt_hash", "answer", "error")
