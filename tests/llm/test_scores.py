"""Classifiers by accuracy on documents held out, and scans of texts made for the tests."""

import base64
import json
import os
import random
import time
import zlib

import pytest
from tokenizers import Tokenizer

from lodestar.llm import language, quality, secrets, tokens, toxicity

ODD = [None, "", " ", "1234", "ß", "İ �", "word " * 40_000]


def held(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def corpus(spark, kinds, count=160):
    """Rows of made-up texts: kinds[i % len(kinds)](random) writes document i."""
    rows = [(i, kinds[i % len(kinds)](random.Random(i)), "en" if i % 2 else "fr", 0.5) for i in range(count)]
    odd = [(count + i, t, None, 0.5) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")


def prose(letters):
    return lambda rng: " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(40))


def labels(spark, column, count=160):
    return spark.createDataFrame([(i, i % 2) for i in range(count)], f"doc_id long, {column} int")


def test_quality_learns_and_scores_odd_texts(spark):
    junk = lambda rng: prose("abcdef")(rng).replace(" ", "### ")
    docs = corpus(spark, [junk, prose("abcdef")])
    net = quality.fit_quality(docs, labels(spark, "quality"))
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, net).collect()}
    assert all((scores[i] >= quality.GOOD) == i % 2 for i in range(160) if held(i))
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    kept = quality.keep_good(docs, net)
    assert kept.columns == docs.columns and kept.count() == sum(s >= quality.GOOD for s in scores.values())
    plain = quality.fit_quality(docs, labels(spark, "quality").where("quality = 1"))
    assert quality.keep_good(docs, plain).count() == docs.count()


def test_languages_are_told_apart(spark):
    docs = corpus(spark, [prose("aeioulmn"), prose("krtzpsaé")])
    found = {r.doc_id: r for r in language.predict_languages(docs, *language.fit_languages(docs)).collect()}
    assert all(found[i].lang_pred == ("en" if i % 2 else "fr") for i in range(160) if held(i))
    assert [found[160 + i].lang_pred for i in range(4)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in found.values())
    none = docs.where("lang = 'xx'")
    assert {r.lang_pred for r in language.predict_languages(docs, *language.fit_languages(none)).collect()} == {"und"}


def test_language_of_a_long_text_does_not_depend_on_its_pieces(monkeypatch):
    text = prose("krtzps")(random.Random(1)) * 5
    whole = language.ngram_counts([text])
    monkeypatch.setattr(language, "PIECE", 100)
    assert (language.ngram_counts([text]) == whole).all()


def test_toxicity_folds_disguises_and_spares_exceptions(spark):
    """The insult is mild and the texts are made up."""
    toxic = lambda rng: prose("abcdef")(rng) + " you numskull"
    docs = corpus(spark, [prose("abcdef"), toxic])
    lexicon = toxicity.fit_toxicity(docs, labels(spark, "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, lexicon).collect()}
    assert all((scores[i] >= toxicity.TOXIC) == i % 2 for i in range(160) if held(i))
    assert scores[160] == scores[161] == 0
    assert lexicon.score("NUM5KU11!!") == lexicon.score("numskull") >= toxicity.TOXIC
    assert lexicon.score("numskull " + "fine " * 100_000) < toxicity.TOXIC
    spared = toxicity.Lexicon(lexicon.weights, frozenset({" the numskuii cap "}), lexicon.half)
    assert spared.score("the numskull cap") == 0 < spared.score("a numskull cap")
    assert toxicity.fit([], []).score("numskull") == 0


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)
    texts = [*ODD, "Hello, world's <|endoftext|>end", "été  x y\x1cz", "don't 123", "a\r\nb\tc"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    with open(path, encoding="utf-8") as file:
        got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in tokens.token_counts(docs, file.read()).collect()}
    want = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert got == {i: (len((t or "").encode()), len(e.ids), len(e.ids) > 2048)
                   for i, (t, e) in enumerate(zip(texts, want))}


def made_up_key():
    """Bytes with the structure of a private key; the numbers are made up."""
    parts = b"\x02\x01\x00" + b"".join(b"\x02\x10" + bytes([n] * 16) for n in range(1, 9))
    return b"\x30\x81" + bytes([len(parts)]) + parts


def test_secrets_are_confirmed_by_structure():
    """All credentials here are made up."""
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    other = base64.urlsafe_b64encode(json.dumps({"color": "red"}).encode()).decode().rstrip("=")
    key = base64.b64encode(made_up_key()).decode()
    kinds = lambda text: [k for _, _, k in secrets.find_secrets(text)]
    assert kinds(f"see {header}.abcd.efgh") == ["token"] and kinds(f"see {other}.abcd.efgh") == []
    assert kinds(f"é {key} x") == ["key"] and kinds(f"{key[:60]}AAAA{key[64:-8]}") == []
    assert kinds(made_up_key().hex()) == ["hex", "key"]
    assert kinds("password = abc") == [] and kinds("API_KEY: 'abcdef'") == ["assign"]
    assert secrets.find_secrets("token=token:abcdefgh") == []
    assert secrets.find_secrets("é AKIA" + "A" * 16) == [(2, 22, "access")]


def test_keys_are_found_whole_however_their_lines_end():
    """All keys here are made up."""
    field = lambda data: len(data).to_bytes(4, "big") + data
    openssh = b"openssh-key-v1\0" + field(b"none") + field(b"none") + field(b"") + b"\0\0\0\1" + field(b"p" * 51) + field(b"s" * 136)
    for data in (made_up_key(), openssh):
        key = base64.b64encode(data).decode()
        for end in ("\n", "\r\n", "\\n", "\\r\\n", "\\\\n", "\n    ", "\n\t"):
            body = end.join(key[i:i + 64] for i in range(0, len(key), 64))
            for after in (f"{end}-----END", f"{end}Then words follow", '"'):
                text = f"-----BEGIN{end}{body}{after}"
                spans = [(a, b) for a, b, kind in secrets.find_secrets(text) if kind == "key"]
                assert [text[a:b] for a, b in spans] == [body]
                bare = text.replace("=", "")
                assert [bare[a:b] for a, b, kind in secrets.find_secrets(bare) if kind == "key"] == [body.rstrip("=")]
                assert secrets.redact(text) == f"-----BEGIN{end}[secret]{after}"


def test_secrets_are_found_behind_what_looks_like_one():
    """All credentials here are made up."""
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256", "jwk": {"a": [1]}}).encode()).decode().rstrip("=")
    spans = lambda text, kind: [text[a:b] for a, b, k in secrets.find_secrets(text) if k == kind]
    key = made_up_key().hex()
    for before in ("30", "3082", "0", "30820300020100", "f" * 31):
        assert spans(before + key + "00", "key") == [key]
    assert spans(key + key.upper(), "key") == [key, key.upper()]
    for before in ("", "ey", "eyJ_", "id-", "abcdefghij.", "eyJhbGciOi.ab."):
        assert spans(f"{before}{header}.abcd.efgh x", "token") == [f"{header}.abcd.efgh"]


@pytest.mark.parametrize("unit", ["eyJ", "eyJhbGciOi.", "b3BlbnNzaC1rZXktdjEA", "MIIEpAIBAA", "MIM////wIBAA", "3082ffff020100"])
def test_time_to_find_secrets_grows_with_the_text(unit):
    """Four times the text takes far less than 16 times as long, even if it repeats the mark of a secret."""
    def seconds(size):
        text, times = unit * (size // len(unit)), []
        for _ in range(3):
            start = time.process_time()
            secrets.find_secrets(text)
            times.append(time.process_time() - start)
        return min(times)

    assert seconds(800_000) < 9 * seconds(200_000) + 0.05


def test_secrets_of_documents(spark):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate([*ODD, "a secret: abcdefg b"])],
                                 "doc_id long, text string, n_chars long")
    assert {r.doc_id: len(r.spans) for r in secrets.secret_spans(docs).collect()} == {i: int(i == 7) for i in range(8)}
    clean = {r.doc_id: r for r in secrets.redact_documents(docs).collect()}
    assert (clean[7].text, clean[7].n_chars, clean[0].text) == ("a [secret] b", 12, None)
