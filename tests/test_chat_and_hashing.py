"""Conversation rewriting, the hashing encoder and answer generation."""

from __future__ import annotations

import datetime as dt
import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from lodestar.operators import answering, chat

T0 = dt.datetime(2023, 1, 1)


def hashed(text, dim=64):
    """The hashing encoder in plain Python."""
    v = np.zeros(dim)
    for token in re.findall(r"[^\W_]+", (text or "").lower()):
        h = int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16)
        v[h % dim] += -1.0 if h >= 2 ** 31 else 1.0
    return v / max(np.linalg.norm(v), 1e-9)


def test_conversation_queries(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "x"), (1, 2, "user", "b"), (1, 2, "user", "b"),
            (1, 3, "system", "s"), (1, 4, "user", "c"), (2, 0, "user", " "), (2, 1, "user", "Z")]
    turns = spark.createDataFrame([(c, t, r, x, None, None, T0) for c, t, r, x in rows],
                                  "conv_id long, turn long, role string, text string, city string, "
                                  "min_rating double, sent_at timestamp")
    got = {(r.conv_id, r.turn): r.search_query for r in chat.conversation_queries(turns).collect()}
    assert got == {(1, 0): "a", (1, 2): "a b", (1, 4): "b c", (2, 0): " ", (2, 1): "  Z"}


def test_generation_records_errors(spark):
    prompts = spark.createDataFrame(
        [(1, [("system", "s"), ("user", "QUESTION:\nq\n\nEVIDENCE:\nctx")]), (2, [("system", "s"), ("user", "fail")])],
        "query_id long, messages array<struct<role:string,content:string>>")

    def gen(messages, temperature, max_tokens):
        if messages[1]["content"] == "fail":
            raise RuntimeError("model down")
        return f"  answer t={temperature} m={max_tokens}  "

    got = {r.query_id: r for r in answering.generate_answers(prompts, gen).collect()}
    assert got[1].answer == "answer t=0.3 m=800" and got[1].error is None
    assert got[2].answer is None and "model down" in got[2].error


def test_context_and_prompt_shapes(spark):
    blocks = spark.createDataFrame([(1, 2, "B2"), (1, 1, "B1")], "query_id long, rank int, block string")
    reqs = spark.createDataFrame([(1, "q1"), (2, "q2")], "query_id long, query_text string")
    ctx = {r.query_id: r for r in answering.assemble_context(reqs, blocks).collect()}
    assert ctx[1].context == "B1" + answering.DIVIDER + "B2" and ctx[1].hits == 2
    assert ctx[2].context == answering.NO_EVIDENCE and ctx[2].hits == 0
    p = answering.build_prompts(reqs, answering.assemble_context(reqs, blocks)).where("query_id = 2").first()
    assert [m.role for m in p.messages] == ["system", "user"]
    assert p.messages[1].content == "QUESTION:\nq2\n\nEVIDENCE:\n" + answering.NO_EVIDENCE
