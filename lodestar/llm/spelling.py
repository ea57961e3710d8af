"""Groups of spelling variants: words one edit apart, each led to its more frequent form.

Words are points: how often each letter occurs in them. An inserted or deleted letter moves the
point by one, a replaced one by two at most, so words one edit apart are found by a range search
around each point. The space is cut into cells by a k-d tree for every word length. A word
travels to the cells whose box is near enough, where a finer tree prunes by tight boxes and the
order of the letters is compared for the few words that are left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import map_batches, saved, ship_package

RUN = r"[A-Za-zÀ-ÿ]+"
SHORTEST = 5            # letters of a word at least
RAREST = 3              # occurrences of a word at least
LEADS = 2               # times that a form must be as frequent as its variant
AXES = 32               # letters share the counts of an axis if their codes agree in the last five bits
CELL = 1 << 14          # words in a cell, about
SAMPLED = 1 << 17       # words that the cells are fitted on at most; all words are dealt to them
LEAF = 256              # words in a leaf of the finer tree
PAIRS = 1 << 16         # pairs whose letters are compared at a time


def words_of(text: Column) -> Column:
    """The runs of Latin letters in a text, with A-Z lower-cased."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit(RUN), F.lit(0))


def word_counts(docs: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST) -> DataFrame:
    """(word, n) of the words that are long and frequent enough."""
    runs = docs.select(F.explode(words_of(F.col("text"))).alias("word")).where(F.length("word") >= shortest)
    return runs.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= rarest)


def letters(words: list[str]) -> np.ndarray:
    """Codes of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def points(codes: np.ndarray) -> np.ndarray:
    """How often each axis occurs in each word."""
    rows, size = codes.shape
    flat = (codes & (AXES - 1)) + AXES * np.arange(rows)[:, None]
    counts = np.bincount(flat.ravel(), minlength=rows * AXES).reshape(rows, AXES)
    return counts.astype(np.int8 if size < 128 else np.int32)


def marks(at: np.ndarray) -> np.ndarray:
    """Two bits for each axis: whether it is above 0 and above 1. Points differ in at most as many bits as they are apart."""
    bits = np.stack([at > 0, at > 1], axis=2).reshape(len(at), 2 * AXES)
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


def halves(at: np.ndarray) -> tuple[int, int] | None:
    """The axis and the highest count of the lower half that split points most evenly; None if all agree."""
    low, high = at.min(axis=0), at.max(axis=0)
    best, found = 0, None
    for axis in np.flatnonzero(high > low):
        values = at[:, axis]
        cut = min(int(np.median(values)), int(high[axis]) - 1)
        even = min((below := int((values <= cut).sum())), len(at) - below)
        if even > best:
            best, found = even, (int(axis), cut)
    return found


def fit_cells(at: np.ndarray, size: float) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest counts of boxes that share out all space, with about ``size`` of the points in each."""
    everywhere = np.full(AXES, -1, np.int32), np.full(AXES, np.iinfo(np.int32).max, np.int32)
    lows, highs, todo = [], [], [(at, *everywhere)]
    while todo:
        inside, low, high = todo.pop()
        split = halves(inside) if len(inside) > size else None
        if split is None:
            lows.append(low)
            highs.append(high)
            continue
        axis, cut = split
        below, above = high.copy(), low.copy()
        below[axis], above[axis] = cut, cut + 1
        lower = inside[:, axis] <= cut
        todo += [(inside[lower], low, below), (inside[~lower], above, high)]
    return np.array(lows), np.array(highs)


def distances(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How far points are from a box, along the axes."""
    return np.maximum(np.maximum(low - at, at - high), 0).sum(axis=1, dtype=np.int32)


def one_edit(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs of rows differ by one replaced letter, or by one that only ``right`` has."""
    size = left.shape[1]
    if right.shape[1] == size:
        return (left != right).sum(axis=1) == 1
    front = np.logical_and.accumulate(left == right[:, :-1], axis=1).sum(axis=1)
    back = np.logical_and.accumulate((left == right[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return front + back >= size


def near_pairs(left: np.ndarray, right: np.ndarray):
    """Pairs of rows of ``left`` and ``right`` one edit apart, in parts of bounded size.

    ``right`` holds letters of words as long as those of ``left``, or one longer.
    """
    radius = 2 if left.shape[1] == right.shape[1] else 1
    a, b = points(left), points(right)
    wide = np.promote_types(a.dtype, b.dtype)
    a, b = a.astype(wide), b.astype(wide)
    a_marks, b_marks = marks(a), marks(b)
    todo = [(np.arange(len(a)), np.arange(len(b)))]
    while todo:
        near, inside = todo.pop()
        box = b[inside]
        near = near[distances(a[near], box.min(axis=0), box.max(axis=0)) <= radius]
        if not len(near):
            continue
        split = halves(box) if len(inside) > LEAF else None
        if split is not None:
            lower = box[:, split[0]] <= split[1]
            todo += [(near, inside[lower]), (near, inside[~lower])]
            continue
        for start in range(0, len(near), max(1, PAIRS // len(inside))):
            rows = near[start:start + max(1, PAIRS // len(inside))]
            i, j = np.nonzero(np.bitwise_count(a_marks[rows][:, None] ^ b_marks[inside]) <= radius)
            i, j = rows[i], inside[j]
            same = one_edit(left[i], right[j])
            yield i[same], j[same]


class _Best:
    """For each of some words: how many near words were seen, and the most frequent of them."""

    def __init__(self, size: int):
        self.seen = np.zeros(size, np.int64)
        self.best = np.full(size, -1, np.int64)

    def add(self, rows: np.ndarray, others: np.ndarray, rank: np.ndarray) -> None:
        """``rank`` orders the other words, the best first."""
        self.seen += np.bincount(rows, minlength=len(self.seen))
        order = np.lexsort((rank[others], rows))
        rows, others = rows[order], others[order]
        first = np.append(True, rows[1:] != rows[:-1])[:len(rows)]
        rows, others = rows[first], others[first]
        better = (self.best[rows] < 0) | (rank[others] < rank[self.best[rows]])
        self.best[rows[better]] = others[better]


def _ranks(codes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Places of words by falling count, then in code-point order."""
    order = np.lexsort((codes.view(f"S{codes.shape[1]}").ravel(), -n))
    ranks = np.empty(len(codes), np.int64)
    ranks[order] = np.arange(len(codes))
    return ranks


def _search(table: pa.Table) -> pa.Table:
    """Near words of the words that met in a cell: (word, n_near, form, form_n) of each that has some.

    Those that live in the cell all have its length; guests are as long, or one letter shorter.
    """
    size = table["length"][0].as_py()
    rows = table.to_pydict()
    found = {name: [] for name in ("word", "n_near", "form", "form_n")}
    live = [i for i, home in enumerate(rows["home"]) if home]
    for length in (size, size - 1):
        guests = [i for i, word in enumerate(rows["word"]) if len(word) == length]
        if not live or not guests:
            continue
        words = [[rows["word"][i] for i in part] for part in (guests, live)]
        counts = [np.array([rows["n"][i] for i in part], np.int64) for part in (guests, live)]
        codes = [letters(part) for part in words]
        ranks = [_ranks(w, n) for w, n in zip(codes, counts)]
        best = [_Best(len(part)) for part in words]
        for i, j in near_pairs(*codes):
            best[0].add(i, j, ranks[1])
            if length < size:  # words of one length meet both ways, as each is a guest of the other's cell
                best[1].add(j, i, ranks[0])
        for side in (0, 1):
            for i in np.flatnonzero(best[side].seen):
                form = best[side].best[i]
                for name, value in zip(found, (words[side][i], best[side].seen[i], words[1 - side][form], counts[1 - side][form])):
                    found[name].append(value)
    return pa.table(found, pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())]))


def _by_length(words: list[str]):
    """(length, rows, points) of the words of each length."""
    lengths = np.array([len(word) for word in words], np.int64)
    for size in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == size)
        yield size, rows, points(letters([words[i] for i in rows])).astype(np.int32)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) of the words that have others one edit apart.

    ``words`` has distinct ``word``s of Latin letters with their count ``n``. ``form`` is the
    most frequent near word, ties going to the first in code-point order.
    """
    ship_package(words.sparkSession)
    sizes = {row["length"]: row["count"] for row in words.groupBy(F.length("word").alias("length")).count().collect()}
    share = min(1.0, SAMPLED / max(sum(sizes.values()), 1))
    bound = min(int(share * 2 ** 64), 2 ** 64 - 1) - 2 ** 63

    def locate(batches):
        for batch in batches:
            for size, _, at in _by_length(batch["word"].to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array([size] * len(at)), pa.array(list(at))], ["length", "at"])

    sample = map_batches(words.where(F.xxhash64("word") <= bound).select("word"), locate, "length bigint, at array<int>").toPandas()
    cells = {length: fit_cells(np.stack(some["at"]), CELL * len(some) / sizes[length]) for length, some in sample.groupby("length")}
    everything = fit_cells(np.zeros((0, AXES), np.int32), 1)
    shared = words.sparkSession.sparkContext.broadcast({length: cells.get(length, everything) for length in sizes})

    def deal(batches):
        for batch in batches:
            found = []
            for size, rows, at in _by_length(batch["word"].to_pylist()):
                for target, radius in ((size, 2), (size + 1, 1)):
                    for cell, (low, high) in enumerate(zip(*shared.value.get(target, ((), ())))):
                        far = distances(at, low, high)
                        near = np.flatnonzero(far <= radius)
                        home = (far[near] == 0) & (target == size)
                        found.append(np.stack([rows[near], np.full(len(near), target), np.full(len(near), cell), home]))
            row, target, cell, home = np.concatenate([np.zeros((4, 0), np.int64), *found], axis=1)
            dealt = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [pa.array(target, pa.int32()), pa.array(cell, pa.int32()), pa.array(home.astype(bool)), *dealt.columns],
                ["length", "cell", "home", "word", "n"])

    dealt = map_batches(words.select("word", "n"), deal, "length int, cell int, home boolean, word string, n bigint")
    found = dealt.groupBy("length", "cell").applyInArrow(_search, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def with_roots(words: DataFrame) -> DataFrame:
    """``words`` with the ``root`` where following ``form`` from word to word ends.

    Each round doubles the steps that are known. Forms grow in frequency, so chains are short
    and have no cycles.
    """
    roots = saved(words.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = saved(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST, leads: int = LEADS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of all words of the documents.

    Words are runs of Latin letters of at least ``shortest`` letters that occur ``rarest`` times or
    more. ``form`` is the most frequent of the ``n_near`` words one edit apart, if it is at least
    ``leads`` times as frequent as the word, else null like ``form_n``; ``root`` is the last of the
    forms that follow from there, the word itself if there is none. Null and empty texts have no
    words, repeated rows count each, and other columns are not read.
    """
    words = saved(word_counts(docs, shortest, rarest))
    near = words.join(near_words(words), "word", "left")
    leading = F.col("form_n") >= leads * F.col("n")
    formed = saved(near.select("word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), *(
        F.when(leading, F.col(name)).alias(name) for name in ("form", "form_n"))))
    return with_roots(formed).select("word", "form", "root", "n", "n_near", "form_n")
