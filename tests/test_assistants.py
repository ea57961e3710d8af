"""Both assistants end to end, on conversations and reviews made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from lodestar.plans import assistants, vectors
from lodestar.sources.tables import SCHEMAS
from tests.handmade import T0, listing, review


def answer(messages, temperature, max_tokens):
    return "answered"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("assistants"))
    day = dt.date(2021, 1, 1)
    rows = {
        "listings": [listing("b1", "Corner Noodle", "Easton", "PA", "Noodles", 4.5), listing("b2", "Tyre Shop", "Reno", "NV", "Cars", 4.0)],
        "reviews": [review("r1", "b1", 5.0, day, "wonderful broth and dumplings"), review("r2", "b1", 1.0, day, "parking was terrible"),
                    review("r3", "b2", 5.0, day, "wonderful broth? no, tyres")],
        "chat_turns": [{"conv_id": 1, "turn": 0, "role": "user", "text": "wonderful broth and dumplings", "city": "Easton", "min_rating": 1.0, "sent_at": T0},
                       {"conv_id": 2, "turn": 0, "role": "user", "text": "pizza", "city": "Nowhere", "min_rating": None, "sent_at": T0}],
        "owner_asks": [{"ask_id": 1, "business_id": "b1", "question": "terrible parking?", "asked_at": T0},
                       {"ask_id": 2, "business_id": "b9", "question": "anything?", "asked_at": T0}],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def test_chat_finds_documents_of_its_own_encoder(spark, folder):
    got = {r.conv_id: r for r in assistants.consumer_chat_answers(spark, folder, generator=answer).collect()}
    assert (got[1].hits, got[1].reply) == (3, "answered")  # the listing and both reviews in Easton
    assert got[2].hits == 0 and got[2].reply.startswith('No businesses matching "pizza" were found.')


def test_owner_reads_reviews_of_the_own_business(spark, folder):
    stored = vectors.embed_review_documents(spark, folder)
    for given in (None, stored):
        got = {r.ask_id: r for r in assistants.owner_copilot_answers(spark, folder, generator=answer, vectors=given).collect()}
        assert (got[1].search_query, got[1].hits, got[2].hits) == ("Corner Noodle terrible parking?", 2, 0)
        assert got[1].context.index("parking was terrible") < got[1].context.index("wonderful broth and dumplings")
        assert "tyres" not in got[1].context
