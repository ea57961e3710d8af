"""Language of whole texts by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import held_out, map_batches, read, saved, slices, smallest_hashes

SIZES = (1, 2, 3)       # characters in an n-gram
BUCKETS = 1 << 16
PER_LANGUAGE = 500      # documents that the fit reads at most of each language
MAX_CHARS = 65536       # longest text that the fit reads
PIECE = 1 << 19         # characters whose n-grams are held at a time
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")


def _units(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of (row, characters) of bounded size; each unit has two characters behind it."""
    rows, parts, total = [], [], 0
    for row, text in enumerate(texts):
        text = text.lower() + "  "
        for at in range(0, len(text) - 2, PIECE):
            part = text[at:at + PIECE + 2]
            if total and total + len(part) > PIECE:
                yield rows, parts
                rows, parts, total = [], [], 0
            rows.append(row)
            parts.append(part)
            total += len(part)
    if rows:
        yield rows, parts


def _buckets(parts: list[str]) -> Iterator[np.ndarray]:
    """For each n-gram size, the bucket of the n-gram that starts at every character."""
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    hashed = codes.astype(np.uint32)
    for size in SIZES:
        if size > 1:
            hashed[:1 - size] = hashed[:1 - size] * np.uint32(0x9E3779B1) + codes[size - 1:]
        mixed = (hashed + np.uint32(size)) * np.uint32(0x85EBCA6B)
        yield mixed >> np.uint32(16)


def ngram_counts(texts: list[str]) -> np.ndarray:
    """How often each bucket occurs in the texts together."""
    counts = np.zeros(BUCKETS, np.int64)
    for _, parts in _units(texts):
        inside = np.concatenate([np.arange(len(p)) < len(p) - 2 for p in parts])
        for buckets in _buckets(parts):
            counts += np.bincount(buckets[inside], minlength=BUCKETS)
    return counts


def log_likelihoods(texts: list[str], matrix: np.ndarray) -> np.ndarray:
    """Rows of texts, columns of languages: summed log-probabilities of the n-grams."""
    out = np.zeros((len(texts), matrix.shape[1]))
    for rows, parts in _units(texts):
        ends = np.cumsum([len(p) for p in parts])
        cuts = np.stack([np.append(0, ends[:-1]), ends - 2], axis=1).ravel()
        for buckets in _buckets(parts):
            for language in range(matrix.shape[1]):
                sums = np.add.reduceat(matrix[:, language][buckets], cuts, dtype=np.float64)[::2]
                np.add.at(out[:, language], rows, sums)
    return out


def fit_languages(docs: DataFrame, per_language: int = PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages, and the matrix of log-probabilities with one column for each.

    Reads at most ``per_language`` texts of each language, those of the smallest id hashes;
    held-out documents, and those without language, text or over ``MAX_CHARS``, are left
    out. The n-grams are counted on the executors.
    """
    usable = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).where(
        F.length("text").between(1, MAX_CHARS)).select("doc_id", "lang")
    # Saved, so that its size is known and the few ids are broadcast instead of shuffling texts.
    chosen = saved(smallest_hashes(usable, "lang", per_language).select("doc_id").distinct())
    sample = docs.select("doc_id", "lang", "text").join(chosen, "doc_id").select("lang", "text")

    def run(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            rows = batch.to_pydict()
            for language in set(rows["lang"]):
                texts = [t for t, l in zip(rows["text"], rows["lang"]) if l == language]
                counts[language] = counts.get(language, 0) + ngram_counts(texts)
        for language, values in counts.items():
            used = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(used)), pa.array(used), pa.array(values[used])], ["lang", "bucket", "n"])

    counted = map_batches(sample.where("lang IS NOT NULL AND text IS NOT NULL"), run,
                          "lang string, bucket bigint, n bigint")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    matrix = np.full((BUCKETS, len(languages)), 0.5)
    columns = table["lang"].map({l: i for i, l in enumerate(languages)}).to_numpy(np.int64)
    np.add.at(matrix, (table["bucket"].to_numpy(np.int64), columns), table["n"].to_numpy(np.float64))
    return languages, np.asfortranarray(np.log(matrix / matrix.sum(axis=0)), np.float32)


def predict_languages(docs: DataFrame, languages: list[str], matrix: np.ndarray) -> DataFrame:
    """(doc_id, lang_pred, score) of every document, from its whole text.

    A null text, or one without a letter, is ``und`` with score 0, as is every text when no
    language was learned. Equal scores go to the language first in code-point order. No
    shuffle; other columns are not read, repeated rows are predicted alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast((languages, matrix))

    def run(batches):
        names, table = shared.value
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch["text"].to_pylist()]
            known = np.array([bool(names) and _LETTER.search(t) is not None for t in texts])
            found, score = np.array([UNDETERMINED] * len(texts), object), np.zeros(len(texts))
            if known.any():
                likely = log_likelihoods([t for t, k in zip(texts, known) if k], table)
                best = likely.argmax(axis=1)
                found[known] = np.array(names, object)[best]
                score[known] = 1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    narrow = docs.select(F.col("doc_id").cast("bigint"), "text")
    return map_batches(narrow, run, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of all documents."""
    docs = read(spark, folder, "documents")
    return predict_languages(docs, *fit_languages(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
