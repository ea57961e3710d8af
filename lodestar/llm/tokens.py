"""Token counts of whole texts, as a word-level BPE tokenizer gives them.

White space ends every token of such a tokenizer, so a text has as many tokens as its words
have together. The words that the vocabulary holds whole are proved once, by encoding them
alone; in texts they count as one token without any merging. Only the other words are
merged, each distinct one once.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import map_batches, read, slices

VOCABULARY = "word_bpe_49k.json"
LIMIT = 2048            # tokens that a context holds
PIECE = 1 << 20         # characters of a text whose words are held at a time
REMEMBERED = 1 << 19    # merged words kept before the memory starts afresh


def whole_words(definition: str) -> frozenset[str]:
    """Vocabulary strings that the tokenizer encodes alone as one token."""
    tokenizer = Tokenizer.from_str(definition)
    plain = [w.removesuffix("</w>") for w in tokenizer.get_vocab() if w.endswith("</w>")]
    plain = [w for w in plain if w and w.isascii()]
    encoded = tokenizer.encode_batch(plain, add_special_tokens=False)
    return frozenset(w for w, e in zip(plain, encoded) if len(e.ids) == 1)


class TokenCounter:
    """Counts tokens of texts; remembers the counts of words that had to be merged."""

    def __init__(self, definition: str, whole: frozenset[str]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder().values()
        if any(" " in t.content or t.lstrip or t.rstrip for t in added):
            raise ValueError("an added token takes in white space; words cannot be counted apart")
        self.whole = dict.fromkeys(whole, 1)
        self.known = {"": 0, **self.whole}

    def count(self, text: str) -> int:
        total = start = 0
        while start < len(text):
            end = text.find(" ", start + PIECE)
            end = len(text) if end < 0 else end
            words = text[start:end].replace("\n", " ").split(" ")
            start = end
            if len(self.known) > len(self.whole) + REMEMBERED:
                self.known = {"": 0, **self.whole}
            new = [word for word in set(words) if word not in self.known]
            if new:
                merged = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
                self.known.update(zip(new, (len(e.ids) for e in merged)))
            total += sum(map(self.known.__getitem__, words))
        return total


@lru_cache(maxsize=1)
def _counter(definition: str, whole: frozenset[str]) -> TokenCounter:
    """One counter per Python worker, so its memory serves all tasks there."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
    return TokenCounter(definition, whole)


def token_counts(docs: DataFrame, definition: str, limit: int = LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every document's whole text.

    ``definition`` is the JSON of a tokenizer whose tokens never cross white space; a null
    text counts as empty. No shuffle. Repeated rows count alike, an empty table gives no
    rows, and other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_words(definition)))

    def run(batches):
        counter = _counter(*shared.value)
        for batch in slices(batches, "data"):
            texts = (x.as_py() or b"" for x in batch["data"])
            rows = [(len(t), counter.count(t.decode("utf-8", "replace"))) for t in texts]
            sizes, tokens = (pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, tokens], ["doc_id", "n_bytes", "n_tokens"])

    narrow = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("data"))
    counted = map_batches(narrow, run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents; ``vocabulary`` defaults to that in ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    return token_counts(read(spark, folder, "documents"), definition)
