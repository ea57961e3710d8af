"""How likely whole texts are: by a self-attention model of subwords, and by word frequencies.

The words of all training documents are counted. Their counts give each subword its frequency,
which the attention model builds on. The model's weights start from a fit on a few of these
documents, and then learn from every one. Texts are cut into overlapping windows that score each subword once. Subwords are those of a public
vocabulary and never cross white space.
"""

from __future__ import annotations

import base64
import os
from copy import deepcopy
from uuid import uuid4

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import attention
from .common import WORD, map_batches, read, saved, slices, smallest_hashes

VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SAMPLE = 3000           # training documents that give the attention weights their start
SAMPLE_BYTES = 32768    # longest text among them
STEP = 256              # windows that the weights learn from at a time
RATE = 0.002            # how far they move then
FREQUENT = 1 << 17      # words whose counts every task has at hand; the others are joined
LONGEST = 64            # letters of such a word at most
PIECE = 1 << 20         # bytes of a text whose words are held at a time
REMEMBERED = 1 << 20    # words whose subwords a worker remembers


def in_training(doc_id: Column) -> Column:
    """Whether the model learns from a document: six of seven, by a hash of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 != 2, F.lit(True))


def lowered(text: Column) -> Column:
    """A text with A-Z in lower case; null counts as empty."""
    return F.coalesce(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def pieces(data: bytes):
    """The words of a text, in lists of bounded size. White space is the space and tab to carriage return."""
    start = 0
    while start < len(data):
        end = start + PIECE
        while end < len(data) and data[end] not in b" \t\n\v\f\r":
            end += 1
        yield data[start:end].split()
        start = end


class Words(dict):
    """Numbers of words. Each new word is cut into subwords once, and its count looked up."""

    def __init__(self, vocabulary: bytes, counts: dict[bytes, int]):
        super().__init__()
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoder = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end, self.counts = len(ranks), counts
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0
        self.known = np.zeros((1 << 16, 3), np.int64)  # of each word: first subword, number of them, count

    def __missing__(self, word: bytes) -> int:
        ids = self.encoder.encode_ordinary(" " + word.decode("utf-8", "replace"))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        number = len(self)
        if number == len(self.known):
            self.known = np.concatenate([self.known, np.zeros_like(self.known)])
        self.known[number] = self.used, len(ids), self.counts.get(word, -1)
        self.used += len(ids)
        self[word] = number
        return number

    def look(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The subwords of words in a row, and the count of each word; -1 if it isn't at hand."""
        if len(self) > REMEMBERED:
            self.forget()
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        starts, sizes, seen = self.known[numbers].T
        skipped = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(starts - skipped, sizes) + np.arange(sizes.sum())], seen


_MEMORY: dict[str, Words] = {}


def _memory(run: str, vocabulary: bytes, counts: dict[bytes, int]) -> Words:
    """The words that this worker remembers, kept from task to task of a run."""
    if run not in _MEMORY:
        _MEMORY.clear()
        _MEMORY[run] = Words(vocabulary, counts)
    return _MEMORY[run]


def subword_counts(words: DataFrame, vocabulary: bytes) -> np.ndarray:
    """How often each subword occurs in the counted words."""
    shared = words.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        own = Words(shared.value, {})
        total = np.zeros(own.end, np.int64)
        for batch in batches:
            for word, n in zip(batch["data"].to_pylist(), batch["n"].to_pylist()):
                np.add.at(total, own.encoder.encode_ordinary(" " + word.decode("utf-8", "replace")), n)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    found = map_batches(words.select(F.col("word").cast("binary").alias("data"), "n"), run, "id bigint, n bigint")
    table = found.groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(vocabulary.splitlines()) + 1)
    counts[table["id"].to_numpy(np.int64)] = table["n"]
    return counts


def _frequent(words: DataFrame) -> tuple[int, dict[bytes, int]]:
    """The count from which on words are at hand, and these words: at most ``FREQUENT``."""
    level = F.floor(F.log2("n") * 16)
    left, least = FREQUENT, None
    for row in words.groupBy(level.alias("level")).agg(F.count("*").alias("n"), F.min("n").alias("least")).orderBy(F.desc("level")).collect():
        left -= row["n"]
        if left < 0:
            break
        least = row["least"]
    if least is None:
        return 1 << 62, {}
    rows = words.where((F.col("n") >= least) & (F.length("word") <= LONGEST)).select(F.col("word").cast("binary").alias("data"), "n").toArrow()
    return least, dict(zip(rows["data"].to_pylist(), rows["n"].to_pylist()))


def learn(texts: DataFrame, start: attention.AttentionModel, memory) -> attention.AttentionModel:
    """The model after it has learned from all ``texts`` (a column ``data``).

    Each task goes once through every text that it has, from the same start. The weights that the
    tasks end with are averaged by the number of their windows. ``memory`` gives a worker's ``Words``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(start)

    def run(batches):
        learner, words, random, total = attention.Learner(deepcopy(shared.value)), memory(), np.random.default_rng(5), 0
        for batch in slices(batches, "data"):
            rows = []
            for text in batch["data"]:
                ids = [words.look(part)[0] for part in pieces(text.as_py())]
                rows.append(attention.windows(np.concatenate([*ids, [words.end]]), words.end, words.end + 1))
            rows = np.concatenate(rows)
            for some in np.array_split(random.permutation(len(rows)), -(-len(rows) // STEP)):
                learner.step(rows[some], RATE)
            total += len(rows)
        if total:
            weights = np.concatenate([value.ravel() for value in learner.values]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array([weights]), pa.array([float(total)])], ["weights", "n"])

    few = texts.coalesce(2 * texts.sparkSession.sparkContext.defaultParallelism)  # each sends all weights
    found = map_batches(few, run, "weights array<double>, n double")
    mean = found.groupBy(F.lit("all")).agg(Summarizer.mean(array_to_vector("weights"), F.col("n")).alias("mean")).first()
    return start.with_weights(mean["mean"].toArray()) if mean else start


def text_likelihoods(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every document.

    Tokens are the lower-cased words of a text and one end. ``n_known`` of them occur in training
    documents, which have ``train_tokens`` in all. ``base_score`` is the log10 probability by
    smoothed frequency of the tokens, ``score`` that by the attention model; both are sums over
    the text. A null text counts as empty, a row without doc_id as training. Repeated rows are
    scored alike, an empty table gives no rows, and other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    training = docs.where(in_training(F.col("doc_id")))
    found = training.select(F.explode(F.regexp_extract_all(lowered(F.col("text")), F.lit(WORD), F.lit(0))).alias("word"))
    words = saved(found.groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    ends = training.count()
    distinct, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, room = total + ends, total + ends + distinct + (ends > 0) + 1

    counts = subword_counts(words, vocabulary)
    counts[-1] = ends
    short = training.where(F.octet_length("text").between(1, SAMPLE_BYTES)).withColumn("group", F.lit(0))
    chosen = smallest_hashes(short, "group", SAMPLE).select(lowered(F.col("text")).cast("binary").alias("data")).toArrow()
    own = Words(vocabulary, {})
    texts = [np.append(own.look(text.as_py().split())[0], own.end) for text in chosen["data"]]
    start = attention.fit(sorted(texts, key=lambda ids: ids.tolist()), counts, own.end)

    least, frequent = _frequent(words)
    known_words, name = docs.sparkSession.sparkContext.broadcast((vocabulary, frequent)), uuid4().hex
    worker_memory = lambda: _memory(name, *known_words.value)
    model = learn(training.select(lowered(F.col("text")).cast("binary").alias("data")), start, worker_memory)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model, memory = shared.value, worker_memory()
        for batch in slices(batches, "data"):
            rows, cuts, result = [], [], {column: [] for column in ("n_tokens", "n_known", "weight", "others")}
            for text in batch["data"]:
                ids, size, known, weight, others = [], 1, int(ends > 0), np.log10(ends + 1), []
                for words in pieces(text.as_py()):
                    found, seen = memory.look(words)
                    ids.append(found)
                    size += len(words)
                    known += int((seen > 0).sum())
                    weight += np.log10(seen[seen > 0] + 1.0).sum()
                    others += [words[i] for i in np.flatnonzero(seen < 0)]
                cuts.append(sum(map(len, rows)))
                rows.append(attention.windows(np.concatenate([*ids, [memory.end]]), memory.end, memory.end + 1))
                for column, value in zip(result.values(), (size, known, weight, others)):
                    column.append(value)
            logs = model.log_probabilities(np.concatenate(rows)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(result["n_tokens"], pa.int64()), pa.array(result["n_known"], pa.int64()),
                 pa.array(result["weight"], pa.float64()), pa.array(np.add.reduceat(logs, cuts) / np.log(10)),
                 pa.array(result["others"], pa.list_(pa.binary()))],
                ["doc_id", "n_tokens", "n_known", "weight", "score", "others"])

    scored = map_batches(docs.select(F.col("doc_id").cast("bigint"), lowered(F.col("text")).cast("binary").alias("data")), run,
                         "doc_id bigint, n_tokens bigint, n_known bigint, weight double, score double, others array<binary>")
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()))
    rare = words.where((F.col("n") < least) | (F.length("word") > LONGEST))
    others = scored.select("row", F.explode(F.col("others").cast("array<string>")).alias("word")).join(rare, "word").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("heavier"))
    return scored.join(others, "row", "left").select(
        "doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("weight") + F.coalesce("heavier", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(room))).alias("base_score"), "score")


def document_likelihoods(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Scores of all documents; ``vocabulary`` defaults to that in ``TOKENIZER_DIR``."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return text_likelihoods(read(spark, folder, "documents"), file.read())
