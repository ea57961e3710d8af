"""Filtered exact top-k vector search for whole tables of requests.

Plan shape
----------
* Requests are normalised once (``route_requests``): collections searched, k, and the
  active filters. They are stored with their query vectors, so an encoder runs once.
* One scan of the collection answers up to ``SCAN_REQUESTS`` requests, which are broadcast
  (a bounded size). Each task scores its Arrow batches against the requests in blocks with
  NumPy matrix products, applies the filters as vectorised masks, and keeps only a tie-exact
  top-k per (request, collection). Only ids and scores leave the task.
* A final window per (request, collection) merges the per-task candidates, and hits are
  joined back to the collection for their metadata.

Two modes reproduce the two retrieval semantics:
* ``exact``: filters are applied before ranking, so every request gets its true top-k
  among the documents passing its filters.
* ``overfetch``: only hits among a fixed multiple of k best documents of the whole
  collection count. The candidates are never fetched: the filtered top-k is found first,
  then a second scan counts how many documents rank before each hit. Business-scoped
  review requests are then topped up (backfill).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.vectors import dot
from lodestar.operators.documents import business_collection, review_collection, review_documents
from lodestar.session import ship_package, work_path
from lodestar.sources.tables import write_table

SCORE_DECIMALS = 6
TYPE_ORDER = {"business": 0, "review": 1}
BACKFILL_SCORE = 0.5
SCAN_REQUESTS = 32_768  # requests (or hits to place) that one scan of the collection serves
BLOCK = 1024            # of them, how many are scored at a time
BATCH = 8192            # documents scored at a time, more if their vectors are short
FIRST = 2048            # of them, how many are scored before the others while nothing is known of a request
COMPONENTS = 1 << 22    # components of vectors that a task then holds at a time
CELLS = 1 << 23         # scores that a task holds at a time
SCAN_HITS = 1 << 20     # hits that the requests of one scan may ask for in all
PLACED = 1 << 18        # documents that hits are compared with before all others
SHARES = 1 << 20        # parts that a collection can be divided into then


# ---------------------------------------------------------------- requests

def _active_str(c: str) -> Column:
    return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(None).cast("string")).otherwise(F.col(c))


def route_requests(questions: DataFrame, default_k: int = 5,
                   null_doc_type: str | None = None,
                   collections: tuple[str, ...] | None = None) -> DataFrame:
    """Collections searched, k and active filters of every request.

    ``doc_type`` must be exactly 'all', 'business' or 'review'; anything else searches
    nothing. A filter is off when NULL or '' (0 for min_stars); values stay verbatim.
    ``null_doc_type`` substitutes for a NULL doc_type where a caller has a default;
    ``collections`` fixes the collections searched and ignores doc_type.
    """
    dt = F.col("doc_type")
    if null_doc_type is not None:
        dt = F.coalesce(dt, F.lit(null_doc_type))
    k = F.coalesce(F.col("top_k"), F.lit(default_k)).cast("int")
    mins = F.col("min_stars")
    sb = F.coalesce(dt.isin("all", "business"), F.lit(False))
    sr = F.coalesce(dt.isin("all", "review"), F.lit(False))
    if collections is not None:
        sb, sr = F.lit("business" in collections), F.lit("review" in collections)
    return questions.select(
        "query_id",
        sb.alias("searches_business"),
        sr.alias("searches_review"),
        k.alias("k"),
        _active_str("city").alias("city_filter"),
        F.when(mins.isNull() | (mins == 0), F.lit(None).cast("double")).otherwise(mins).alias("min_stars_filter"),
        _active_str("sentiment").alias("sentiment_filter"),
        _active_str("business_id").alias("business_filter"),
        ((~sb & ~sr) | (k <= 0)).alias("no_hits"),
    )


# ---------------------------------------------------------------- collections

def vector_table(doc_vectors: DataFrame) -> DataFrame:
    """One stored vector per document id (repeats are copies), NULL vectors left out."""
    return doc_vectors.where(F.col("embedding").isNotNull()).select("document_id", "embedding") \
        .repartition("document_id").dropDuplicates(["document_id"])  # sorted once, behind the shuffle


HIT_COLUMNS = ["document_id", "document_type", "business_id", "business_name", "city", "state",
               "primary_category", "rating", "price_range", "sentiment", "review_date",
               "review_id", "document_text"]


def business_search_docs(listings: DataFrame, as_of=None) -> DataFrame:
    b = business_collection(listings, as_of)
    return b.select("document_id", "document_type", "business_id", "business_name", "city", "state",
                    "primary_category", F.col("business_rating").alias("rating"), "price_range",
                    F.lit(None).cast("string").alias("sentiment"),
                    F.lit(None).cast("date").alias("review_date"),
                    F.lit(None).cast("string").alias("review_id"), "document_text")


def review_search_docs(reviews: DataFrame, listings: DataFrame, as_of=None, versions: bool = False) -> DataFrame:
    """One search document for each review, or with ``versions`` one for each row, with its ``ingested_at``."""
    r = review_documents(reviews, listings, as_of, dedup_listings=True, keep=["ingested_at"]) if versions \
        else review_collection(reviews, listings, as_of)
    return r.select("document_id", "document_type", "business_id", "business_name", "city", "state",
                    "primary_category", F.col("stars").alias("rating"),
                    F.lit(None).cast("string").alias("price_range"), "sentiment", "review_date",
                    "review_id", "document_text", *(["ingested_at"] if versions else []))


def with_vectors(docs: DataFrame, doc_vectors: DataFrame) -> DataFrame:
    """Documents that have a stored vector, with it attached."""
    return docs.join(vector_table(doc_vectors), "document_id", "inner")


def search_keys(collection: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The narrow projection the scoring kernel reads: ids, filter keys and the vector, and columns to ``keep``."""
    type_order = F.when(F.col("document_type") == "business", F.lit(0)).otherwise(F.lit(1))
    return collection.select(
        "document_id", type_order.cast("int").alias("type_order"), "business_id",
        F.lower(F.col("city")).alias("city_key"), F.col("rating").cast("double").alias("rating"),
        F.lower(F.col("sentiment")).alias("sentiment_key"), "embedding", *(keep or []))


# ---------------------------------------------------------------- scoring kernel

CANDIDATE_SCHEMA = "query_id long, document_id string, type_order int, score double, lim int"


def _codes(values, table: dict) -> np.ndarray:
    """Integer codes of values under ``table``; unknown and NULL give -1."""
    if not table:
        return np.full(len(values), -1, dtype=np.int64)
    return pd.Series(values, dtype=object).map(table).fillna(-1).to_numpy(dtype=np.int64)


def _matrix(arr: pa.ListArray, dim: int) -> np.ndarray:
    """Dense float64 matrix from a list<float> column, of vectors with ``dim`` components.

    A null vector counts as zeros; one of another length is an error.
    """
    n = len(arr)
    if n == 0:
        return np.zeros((0, dim))
    if arr.null_count:
        arr = pc.fill_null(arr, pa.scalar([], type=arr.type))
    offsets = arr.offsets.to_numpy()
    offsets = offsets - offsets[0]
    lengths = np.diff(offsets)
    values = arr.flatten().fill_null(0.0).to_numpy(zero_copy_only=False).astype(np.float64)
    if np.all(lengths == dim):
        return values.reshape(n, dim)
    if not np.all((lengths == dim) | (lengths == 0)):
        raise ValueError(f"vectors must have {dim} components, found {sorted(set(lengths.tolist()))}")
    out = np.zeros((n, dim))
    out[lengths == dim] = values.reshape(-1, dim)
    return out


def _places(documents) -> np.ndarray:
    """The place of each document id in the order of the ids; equal ids share one."""
    coded = pa.array(documents, pa.string()).dictionary_encode()
    places = np.empty(len(coded.dictionary), np.int64)
    places[pc.sort_indices(coded.dictionary).to_numpy()] = np.arange(len(places))
    return places[coded.indices.to_numpy()]


def _positions(group: np.ndarray) -> np.ndarray:
    """The position of each entry among those of its group, which are in a row."""
    start = np.flatnonzero(np.diff(group, prepend=-1))
    return np.arange(len(group)) - np.repeat(start, np.diff(np.append(start, len(group))))


class Best:
    """The best documents of many requests, found batch by batch.

    ``limits`` has how many each request (row) wants of each collection (column). What was found is
    cut back whenever it outgrows a few times their total, so memory does not grow with the documents.
    ``floor`` is the score that a further document needs. With ``parts``, documents come in parts,
    and the best one counts.
    """

    def __init__(self, limits: np.ndarray, min_budget: int = 100_000, parts: bool = False):
        self.limits, self.parts = limits, parts
        self.floor = np.full(limits.shape, -np.inf)
        self.budget, self.kept, self.buffered = max(2 * int(limits.sum()), min_budget), [], 0

    def _cut(self, request: np.ndarray, kind: np.ndarray, place: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Which entries are among the best of their request and collection, ties by place."""
        group = request * self.limits.shape[1] + kind
        order = np.lexsort((place, -score, group))
        if self.parts:
            by_document = order[np.lexsort((place[order], group[order]))]
            same = (np.diff(group[by_document], prepend=-1) == 0) & (np.diff(place[by_document], prepend=-1) == 0)
            first = np.ones(len(order), bool)
            first[by_document[same]] = False
            order = order[first[order]]
        position, limit = _positions(group[order]), self.limits.ravel()[group[order]]
        last = order[position == limit - 1]
        self.floor.ravel()[group[last]] = np.maximum(self.floor.ravel()[group[last]], score[last])
        return order[position < limit]

    def offer(self, kind: int, rows: np.ndarray, scores: np.ndarray, slack, exact, ids: np.ndarray, places: np.ndarray,
              columns: np.ndarray | None = None) -> None:
        """Take the documents of a batch that are among the best of the requests ``rows``.

        ``scores`` (requests x documents) are at most ``slack`` off and -inf where a document does not
        count; ``exact`` gives the right scores of the few pairs that can matter. With ``columns``, only
        these documents of the batch are scored.
        """
        columns = np.arange(len(ids)) if columns is None else columns
        limit, floor = self.limits[rows, kind], self.floor[rows, kind]
        least = floor - slack
        new = np.flatnonzero(np.isneginf(floor))
        new = new[np.count_nonzero(scores[new] > -np.inf, axis=1) > limit[new]]
        if len(new):
            found = scores[new]
            if self.parts:  # in order of their documents
                found = np.maximum.reduceat(found, np.flatnonzero(np.diff(places[columns], prepend=-1)), axis=1)
            at = np.maximum(found.shape[1] - limit[new], 0)
            found.partition(np.unique(at), axis=1)
            reached = found[np.arange(len(new)), at] - 2 * np.broadcast_to(slack, floor.shape)[new]
            least[new] = np.where(found.shape[1] >= limit[new], reached, -np.inf)
        least = np.maximum(least, np.finfo(scores.dtype).min).astype(scores.dtype)
        i, j = np.divmod(np.flatnonzero(scores >= least[:, None]), scores.shape[1])
        if not len(i):
            return
        j = columns[j]
        score = exact(i, j)
        good = np.isfinite(score) & (score >= floor[i])
        i, j, score = i[good], j[good], score[good]
        best = self._cut(rows[i], np.full(len(i), kind), places[j], score)
        self.kept.append((rows[i[best]], np.full(len(best), kind), ids[j[best]], score[best]))
        self.buffered += len(best)
        if self.buffered > self.budget:
            self.reduce()

    def reduce(self) -> tuple[np.ndarray, ...]:
        """Requests, collections, documents and scores of the best so far."""
        if not self.kept:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, object), np.zeros(0)
        request, kind, ids, score = map(np.concatenate, zip(*self.kept))
        best = self._cut(request, kind, _places(ids), score)
        self.kept, self.buffered = [(request[best], kind[best], ids[best], score[best])], len(best)
        return self.kept[0]

    def result(self, query_ids: np.ndarray) -> pa.RecordBatch:
        """The best documents as rows of ``CANDIDATE_SCHEMA``."""
        request, kind, ids, score = self.reduce()
        return pa.RecordBatch.from_pydict({
            "query_id": pa.array(query_ids[request], pa.int64()), "document_id": pa.array(ids, pa.string()),
            "type_order": pa.array(kind, pa.int32()), "score": pa.array(score, pa.float64()),
            "lim": pa.array(self.limits[request, kind], pa.int32())})


class Filters:
    """The different filters of many requests, each checked once for a batch of documents."""

    def __init__(self, payload: dict):
        names = ("city", "sentiment", "business")
        self.tables = {c: {v: i for i, v in enumerate(sorted(set(payload[c]) - {None}))} for c in names}
        wanted = [np.array([-2 if v is None else self.tables[c][v] for v in payload[c]], np.float64) for c in names]
        least = np.where(np.isnan(payload["min_stars"]), -np.inf, payload["min_stars"])
        # Of businesses, requests filter only city and rating.
        off = np.full(len(least), -2.0)
        self.kinds = [np.unique(np.stack(keys), axis=1, return_inverse=True)
                      for keys in ([wanted[0], off, off, least], [*wanted, least])]

    def take(self, batch: pa.RecordBatch, kind: int) -> np.ndarray:
        """Look at a batch of documents of one collection. Returns which requests some of them may pass."""
        (*wanted, least), group = self.kinds[kind]
        self.wanted, self.least, self.group = wanted, least, group.ravel()
        self.codes = [_codes(batch.column(name).to_numpy(zero_copy_only=False), self.tables[c]).astype(np.float64)
                      for c, name in (("city", "city_key"), ("sentiment", "sentiment_key"), ("business", "business_id"))]
        self.rating = batch.column("rating").to_numpy(zero_copy_only=False).astype(np.float64)
        some = np.isneginf(least) | (least <= np.fmax.reduce(self.rating, initial=-np.inf))
        for w, code in zip(wanted, self.codes):
            some &= (w == -2) | np.isin(w, code)
        rows = np.flatnonzero(some[self.group])
        return rows[np.argsort(self.group[rows], kind="stable")]  # like ones together

    def passing(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Requests with the same filter, and the documents that pass it, for all of ``rows``.

        So many requests come at a time that their pairs with these documents stay within ``CELLS``.
        """
        start = np.flatnonzero(np.diff(self.group[rows], prepend=-1))
        for own in np.split(rows, start[1:]):
            group = self.group[own[0]]
            fits = np.isneginf(self.least[group]) | (self.rating >= self.least[group])
            for wanted, code in zip(self.wanted, self.codes):
                if wanted[group] != -2:
                    fits &= code == wanted[group]
            columns = np.flatnonzero(fits)
            if len(columns):
                size = min(max(CELLS // len(columns), 1), BLOCK)
                for at in range(0, len(own), size):
                    yield own[at:at + size], columns


class Vectors:
    """Query vectors, and their products with those of a batch: fast ones within a known error, and exact ones."""

    def __init__(self, Q: np.ndarray):
        self.Q, self.short, self.norms = Q, Q.astype(np.float32), np.linalg.norm(Q, axis=1)

    def take(self, D: np.ndarray) -> None:
        norms = np.linalg.norm(D, axis=1)
        self.D, self.longest = D, norms[np.isfinite(norms)].max(initial=0)
        self.fast = max(norms.max(initial=0), 1) * max(self.norms.max(initial=0), 1) < 1e30  # not so with a NaN
        self.used = (self.short, D.astype(np.float32)) if self.fast else (self.Q, D)

    def products(self, rows: np.ndarray, columns: np.ndarray | None = None) -> np.ndarray:
        some = self.used[1] if columns is None or len(columns) == len(self.D) else self.used[1].take(columns, axis=0)
        found = self.used[0][rows] @ some.T
        return found if self.fast else np.where(np.isfinite(found), found, -np.inf)

    def slack(self, rows: np.ndarray) -> np.ndarray:
        """How far a product may be from the rounded exact one."""
        error = np.finfo(self.used[0].dtype).eps * (self.Q.shape[1] + 8)
        return error * self.norms[rows] * self.longest + 10.0 ** -SCORE_DECIMALS

    def exact(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        out = np.empty(len(rows))
        for at in range(0, len(rows), BATCH):
            part = slice(at, at + BATCH)
            out[part] = np.einsum("ij,ij->i", self.Q[rows[part]], self.D[columns[part]])
        return out


def _batches(batches: Iterator[pa.RecordBatch], max_rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``max_rows``, the last of which may be shorter."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= max_rows:
            table = pa.Table.from_batches(waiting).combine_chunks()
            full = rows - rows % max_rows
            yield from table.slice(0, full).to_batches(max_chunksize=max_rows)
            waiting, rows = table.slice(full).to_batches(), rows - full
    if rows:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches(max_chunksize=max_rows)


def _by_kind(batch: pa.RecordBatch, kinds: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The documents of each collection in a batch."""
    kind = batch.column("type_order").to_numpy(zero_copy_only=False)
    for t in range(kinds):
        some = np.flatnonzero(kind == t)
        if len(some):
            yield t, batch if len(some) == len(kind) else batch.take(pa.array(some))


def _kernel(bc, max_rows: int | None = None, min_budget: int = 100_000, passages: bool = False):
    """Build the per-partition scoring function for ``mapInArrow``.

    With ``passages``, rows are parts of documents, and a document scores as its best part.
    """

    def run(batches):
        p = bc.value
        best, filters, vectors = Best(p["limits"], min_budget, passages), Filters(p), Vectors(p["Q"])
        for whole in _batches(batches, max_rows or max(BATCH, COMPONENTS // p["Q"].shape[1])):
            for t, b in _by_kind(whole, p["limits"].shape[1]):
                places = _places(b.column("document_id"))
                if passages:
                    order = np.argsort(places, kind="stable")
                    b, places = b.take(pa.array(order)), places[order]
                asking = filters.take(b, t)
                asking = asking[p["limits"][asking, t] > 0]
                if not len(asking):
                    continue
                ids = b.column("document_id").to_numpy(zero_copy_only=False)
                vectors.take(_matrix(b.column("embedding"), p["Q"].shape[1]))
                for rows, passing in filters.passing(asking):
                    # A few documents first tell which scores the many others need.
                    first = FIRST if np.isneginf(best.floor[rows, t]).any() else len(passing)
                    for columns in np.split(passing, [first, 4 * first]):
                        if len(columns):
                            best.offer(t, rows, vectors.products(rows, columns), vectors.slack(rows),
                                       lambda i, j: np.round(vectors.exact(rows[i], j), SCORE_DECIMALS), ids, places, columns)
        yield best.result(p["qids"])

    return run


def request_filters(requests: pa.Table) -> dict:
    """The ids and filter values of a block of requests."""
    least = [np.nan if v is None else v for v in requests.column("min_stars_filter").to_pylist()]
    return {"qids": requests.column("query_id").to_numpy(), "min_stars": np.array(least, dtype=np.float64),
            **{name: requests.column(f"{name}_filter").to_pylist() for name in ("city", "sentiment", "business")}}


def request_limits(requests: pa.Table, ntypes: int) -> np.ndarray:
    """How many documents of each collection a block of requests wants."""
    return np.stack([requests.column(f"lim{t}").to_numpy().astype(np.int64) for t in range(ntypes)], axis=1)


def _payload(requests: pa.Table, ntypes: int) -> dict:
    """A block of requests as arrays: ids, vectors, limits and filter values."""
    vectors = requests.column("query_vector").combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    return request_filters(requests) | {"Q": _matrix(vectors, int(sizes.max(initial=1))), "limits": request_limits(requests, ntypes)}


def stored(df: DataFrame, name: str) -> DataFrame:
    """A step that several scans use, written to the shared work folder and read back."""
    return write_table(df, work_path(df.sparkSession, name))


def _scans(table: DataFrame, size: int, hits: Column | None = None) -> Iterator[pa.Table]:
    """A stored table in parts of about ``size`` rows, those of a request together.

    The ``hits`` that the rows of a part ask for are about ``SCAN_HITS`` in all.
    """
    rows, asked = table.agg(F.count("*"), F.sum(hits if hits is not None else F.lit(0))).first()
    parts = max(-(-rows // size), -(-(asked or 0) // SCAN_HITS))
    for part in range(parts):
        rows = table.where(F.pmod(F.xxhash64("query_id"), F.lit(parts)) == part).toArrow()
        if rows.num_rows:
            yield rows


def in_few_tasks(df: DataFrame) -> DataFrame:
    """Rows read by a few tasks for each core, as each sends hits for every request."""
    return df.coalesce(2 * df.sparkSession.sparkContext.defaultParallelism)


def _union(spark: SparkSession, parts: list[DataFrame], schema: str) -> DataFrame:
    out = parts[0] if parts else spark.createDataFrame([], schema)
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def score_candidates(spark: SparkSession, plan: DataFrame, keys: DataFrame, ntypes: int = 2,
                     scan_requests: int = SCAN_REQUESTS, passages: bool = False) -> DataFrame:
    """Per (request, collection) the top-``lim{t}`` documents of ``keys`` passing its filters.

    ``plan`` holds one row per request: query_id, query_vector, lim0..lim{ntypes-1} and
    the filter columns of ``route_requests``. ``rn`` ranks inside each (request, collection).
    With ``passages``, ``keys`` has a row for each part of a document, and the best one counts.
    """
    ship_package(spark)
    limits = [f"lim{t}" for t in range(ntypes)]
    # Text filters are lower-cased here, by the same function as the document keys.
    plan = plan.where(" OR ".join(f"{limit} > 0" for limit in limits)).select(
        "query_id", "query_vector", *limits, F.lower("city_filter").alias("city_filter"), "min_stars_filter",
        F.lower("sentiment_filter").alias("sentiment_filter"), "business_filter")
    keys, asked = in_few_tasks(keys), sum(F.col(limit).cast("bigint") for limit in limits)
    parts = [keys.mapInArrow(_kernel(spark.sparkContext.broadcast(_payload(requests, ntypes)), passages=passages), CANDIDATE_SCHEMA)
             for requests in _scans(stored(plan, "requests"), scan_requests, asked)]
    # Partition the (few) candidates by request once: the per-collection ranking here and
    # the per-request merge that follows both reuse this partitioning.
    candidates = _union(spark, parts, CANDIDATE_SCHEMA).repartition("query_id")
    if passages:  # those of one document may come from several tasks
        candidates = candidates.groupBy("query_id", "document_id", "type_order", "lim").agg(F.max("score").alias("score"))
    w = Window.partitionBy("query_id", "type_order").orderBy(F.col("score").desc(), F.col("document_id"))
    return candidates.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= F.col("lim"))


BETTER_SCHEMA = "query_id long, document_id string, better long"


def _below(ordered: np.ndarray, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many entries of a sorted row are below a value, for many rows and values."""
    low, high = np.zeros(len(rows), np.int64), np.full(len(rows), ordered.shape[1])
    while (low < high).any():
        middle = (low + high) // 2
        under = (low < high) & (ordered[rows, np.minimum(middle, ordered.shape[1] - 1)] < values)
        low, high = np.where(under, middle + 1, low), np.where(under, high, middle)
    return low


def _count_kernel(bc):
    """For every hit, count the documents of its collection that rank before it.

    Each request is scored once for all of its hits. A hit with ``width`` documents before it is
    out, and needs no further count.
    """

    def run(batches):
        p = bc.value
        score, doc, width, better = p["score"], p["doc"], p["width"], np.zeros(len(p["doc"]), np.int64)
        vectors = Vectors(p["Q"])
        for whole in _batches(batches, BATCH):
            for t, b in _by_kind(whole, len(TYPE_ORDER)):
                left = np.flatnonzero((p["kind"] == t) & (better < width))  # in order of their requests
                if not len(left):
                    continue
                ids = b.column("document_id").to_numpy(zero_copy_only=False)
                vectors.take(_matrix(b.column("embedding"), p["Q"].shape[1]))
                asking, starts = np.unique(p["request"][left], return_index=True)
                starts = np.append(starts, len(left))
                for start in range(0, len(asking), BLOCK):
                    rows = asking[start:start + BLOCK]
                    hits = left[starts[start]:starts[start + len(rows)]]
                    row = np.searchsorted(rows, p["request"][hits])
                    scores, slack = vectors.products(rows), vectors.slack(rows)[row]
                    kind = scores.dtype.type
                    low, high = (score[hits] - slack).astype(kind), (score[hits] + slack).astype(kind)
                    # Most requests have no document here that comes near their hits.
                    near = scores.max(axis=1) >= np.minimum.reduceat(low, np.flatnonzero(np.diff(row, prepend=-1)))
                    some = near[row]
                    if not some.any():
                        continue
                    rows, scores, row = rows[near], scores[near], (np.cumsum(near) - 1)[row[some]]
                    hits, low, high = hits[some], low[some], high[some]
                    ordered = np.sort(scores, axis=1)
                    above = _below(ordered, row, np.nextafter(high, kind(np.inf)))
                    better[hits] += len(ids) - above
                    close = np.flatnonzero(above > _below(ordered, row, low))
                    for at in range(0, len(close), BLOCK):  # too close to tell without exact scores
                        some = close[at:at + BLOCK]
                        found = scores[row[some]]
                        i, j = np.divmod(np.flatnonzero((found >= low[some, None]) & (found <= high[some, None])), len(ids))
                        own, hit = np.round(vectors.exact(rows[row[some[i]]], j), SCORE_DECIMALS), hits[some[i]]
                        before = (own > score[hit]) | ((own == score[hit]) & (ids[j] < doc[hit]))
                        np.add.at(better, hit[before], 1)
        some = better > 0  # few hits have better documents in every task
        yield pa.RecordBatch.from_pydict({
            "query_id": pa.array(p["qids"][p["request"][some]], pa.int64()), "document_id": pa.array(doc[some], pa.string()),
            "better": pa.array(better[some], pa.int64())})

    return run


def within_first(spark: SparkSession, hits: DataFrame, keys: DataFrame,
                 scan_requests: int = SCAN_REQUESTS) -> DataFrame:
    """The hits that are among the ``width`` best documents of their whole collection.

    ``hits`` holds query_id, query_vector, document_id, type_order, score and width. Only
    counts leave the tasks, however wide the candidate list is. Most hits are far behind: a small
    share of the documents already has ``width`` better ones, and they never meet the others.
    """
    for start, end in _shares(keys.count()):
        place = F.pmod(F.xxhash64("document_id"), F.lit(SHARES))
        some = keys if end - start == SHARES else keys.where((place >= start) & (place < end))
        hits = _still_within(spark, hits, some, scan_requests)
    return hits.drop("width", "query_vector")


def _shares(documents: int) -> list[tuple[int, int]]:
    """Parts of the documents, in ``SHARES``: about ``PLACED`` of them first, then ever more."""
    ends = [0, max(SHARES * PLACED // max(documents, 1), 1)]
    while 2 * ends[-1] < SHARES:
        ends.append(8 * ends[-1])
    return list(zip(ends, [*ends[1:-1], SHARES]))


def _still_within(spark: SparkSession, hits: DataFrame, keys: DataFrame, scan_requests: int) -> DataFrame:
    """The hits with fewer than ``width`` better documents among ``keys``. These are taken off their width."""
    hits, keys, parts = stored(hits, "hits"), in_few_tasks(keys), []
    for table in _scans(hits, 8 * scan_requests):
        table = table.sort_by("query_id")
        column = lambda name: table.column(name).combine_chunks()
        qids, first, request = np.unique(column("query_id").to_numpy(), return_index=True, return_inverse=True)
        vectors = column("query_vector").take(pa.array(first))
        payload = {"qids": qids, "request": request, "doc": column("document_id").to_numpy(zero_copy_only=False),
                   "kind": column("type_order").to_numpy(), "score": column("score").to_numpy(), "width": column("width").to_numpy(),
                   "Q": _matrix(vectors, int(np.diff(vectors.offsets.to_numpy()).max(initial=1)))}
        parts.append(keys.mapInArrow(_count_kernel(spark.sparkContext.broadcast(payload)), BETTER_SCHEMA))
    counts = _union(spark, parts, BETTER_SCHEMA).groupBy("query_id", "document_id").agg(F.sum("better").alias("better"))
    return hits.join(counts, ["query_id", "document_id"], "left") \
        .withColumn("width", F.col("width") - F.coalesce("better", F.lit(0))).where("width > 0").drop("better")


# ---------------------------------------------------------------- retrieval modes

def _rank(df: DataFrame, order: list[Column], limit_col: str = "k") -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col(limit_col))


def _hit_order() -> list[Column]:
    return [F.col("score").desc(), F.col("source"), F.col("document_id")]


def _plan(questions: DataFrame, routed: DataFrame) -> DataFrame:
    """Requests with their vectors, and k as the limit of each collection searched."""
    limit = lambda searched: F.when(F.col(searched) & ~F.col("no_hits"), F.col("k")).otherwise(0).cast("int")
    return routed.join(questions.select("query_id", "query_vector"), "query_id").select(
        "*", limit("searches_business").alias("lim0"), limit("searches_review").alias("lim1"))


def search_exact(spark: SparkSession, questions: DataFrame, collection: DataFrame,
                 routed: DataFrame | None = None, scan_requests: int = SCAN_REQUESTS) -> DataFrame:
    """Filters first, then the k best passing documents per request.

    Returns query_id, rank, document_id, source (0 business, 1 review), score.
    """
    routed = routed if routed is not None else route_requests(questions)
    found = score_candidates(spark, _plan(questions, routed), search_keys(collection), 2, scan_requests)
    hits = found.select("query_id", "document_id", F.col("type_order").alias("source"), "score", F.col("lim").alias("k"))
    return _rank(hits, _hit_order()).select("query_id", "rank", "document_id", "source", "score")


def search_passages(spark: SparkSession, questions: DataFrame, passages: DataFrame, routed: DataFrame,
                    scan_requests: int = SCAN_REQUESTS) -> DataFrame:
    """The k best documents of each request, each by its best passage.

    ``passages`` has vectors and the filter columns of their documents. Returns query_id, rank,
    document_id, score, and the chunk_id and chunk_number of the passage: the first of the best.
    """
    plan = _plan(questions, routed)
    found = score_candidates(spark, plan, search_keys(passages), 2, scan_requests, passages=True)
    ranked = _rank(found.select("query_id", "document_id", F.col("type_order").alias("source"), "score",
                                F.col("lim").alias("k")), _hit_order())
    hits = stored(ranked.join(plan.select("query_id", "query_vector"), "query_id"), "passage_hits")
    # The few hits look up which of their passages it was.
    near = F.round(dot(F.col("query_vector"), F.col("embedding")), SCORE_DECIMALS)
    parts = hits.join(passages.select("document_id", "chunk_id", "chunk_number", "embedding"), "document_id")
    best = F.min(F.struct((-near).alias("far"), "chunk_number", "chunk_id")).alias("best")
    return parts.groupBy("query_id", "rank", "document_id", "score").agg(best).select(
        "query_id", "rank", "document_id", "score", "best.chunk_id", "best.chunk_number")


def _narrowed(spark: SparkSession, plan: DataFrame, keys: DataFrame, business_width: Column,
              review_width: Column, scan_requests: int) -> DataFrame:
    """The k best passing documents per collection, of those among its ``width`` best at all.

    The candidates are a prefix of the ranking, so the filtered top-k holds every hit that
    can reach the final k. Where no filter is active, the place of a hit is known already, and
    only the others are compared with the whole collection.
    """
    found = score_candidates(spark, plan, keys, 2, scan_requests)
    width = F.when(F.col("type_order") == TYPE_ORDER["business"], business_width).otherwise(review_width)
    filtered = F.col("city_filter").isNotNull() | F.col("min_stars_filter").isNotNull() | (
        (F.col("type_order") == TYPE_ORDER["review"]) & (F.col("sentiment_filter").isNotNull() | F.col("business_filter").isNotNull()))
    asked = plan.select("query_id", "query_vector", "k", "city_filter", "min_stars_filter", "sentiment_filter", "business_filter")
    hits = stored(found.join(asked, "query_id").select(
        "query_id", "query_vector", "document_id", "type_order", "score", "k", width.alias("width"), "rn",
        filtered.alias("filtered")), "found")
    placed = hits.where(~F.col("filtered") & (F.col("rn") <= F.col("width"))).drop("query_vector", "width", "rn", "filtered")
    compared = within_first(spark, hits.where("filtered").drop("rn", "filtered"), keys, scan_requests)
    return placed.unionByName(compared).withColumnRenamed("type_order", "source")


def search_overfetch(spark: SparkSession, questions: DataFrame, collection: DataFrame,
                     routed: DataFrame | None = None, business_mult: int = 3,
                     review_mult: int = 10, scoped_mult: int = 500,
                     backfill: bool = True, scan_requests: int = SCAN_REQUESTS) -> DataFrame:
    """Hits among a multiple of k candidates; business-scoped review requests are topped up.

    Business candidates are the ``business_mult * k`` best businesses of the whole
    collection, review candidates the ``review_mult * k`` best reviews
    (``scoped_mult * k`` when a business is named), before any filter. A scoped review
    request left with fewer than k hits (both types counted) is topped up with that
    business's other reviews passing the rating and sentiment filters, in document id
    order, at score 0.5. Returns query_id, rank, document_id, source (0 business,
    1 review, 2 backfill), score, is_backfill.
    """
    routed = routed if routed is not None else route_requests(questions)
    plan, keys = stored(_plan(questions, routed), "plan"), search_keys(collection)
    scoped = F.when(F.col("business_filter").isNotNull(), F.lit(scoped_mult)).otherwise(F.lit(review_mult))
    hits = _narrowed(spark, plan, keys, F.col("k") * business_mult, F.col("k") * scoped, scan_requests) \
        .withColumn("is_backfill", F.lit(False))
    if backfill:
        hits = stored(hits, "narrowed")
        hits = hits.unionByName(_backfill(spark, hits, plan, keys, scan_requests))
    return _rank(hits, _hit_order()).select("query_id", "rank", "document_id", "source", "score",
                                            "is_backfill")


def _backfill(spark: SparkSession, hits: DataFrame, plan: DataFrame, keys: DataFrame,
              scan_requests: int) -> DataFrame:
    """Top-up rows for scoped review requests that are short of k hits.

    A search with a zero vector scores all documents alike, so it returns the first k
    passing ones in document id order; a business with very many reviews sends k rows
    from each task.
    """
    got = hits.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_hits"))
    short = plan.where(F.col("business_filter").isNotNull() & (F.col("lim1") > 0)).join(got, "query_id", "left") \
        .withColumn("need", F.col("k") - F.coalesce("n_hits", F.lit(0))).where(F.col("need") > 0)
    flat = short.withColumn("lim0", F.lit(0)).withColumn("city_filter", F.lit(None).cast("string")) \
        .withColumn("query_vector", F.transform("query_vector", lambda x: F.lit(0).cast("float")))
    pool = score_candidates(spark, flat, keys, 2, scan_requests) \
        .join(hits.select("query_id", "document_id"), ["query_id", "document_id"], "left_anti") \
        .join(short.select("query_id", "k", "need"), "query_id")
    w = Window.partitionBy("query_id").orderBy("document_id")
    return pool.withColumn("place", F.row_number().over(w)).where(F.col("place") <= F.col("need")).select(
        "query_id", "document_id", F.lit(2).alias("source"), F.lit(BACKFILL_SCORE).alias("score"), "k",
        F.lit(True).alias("is_backfill"))


def hydrate(hits: DataFrame, collection: DataFrame) -> DataFrame:
    """Attach document metadata and text to ranked hits (a join on document_id).

    The hits are stored first. Their size is known then, so few hits are broadcast, and the texts of
    the collection stay where they are.
    """
    return stored(hits, "ranked").join(collection.select(*HIT_COLUMNS), "document_id", "inner")


RETRIEVE_COLUMNS = ["query_id", "rank", "document_id", "document_type", "business_id",
                    "business_name", "city", "state", "primary_category", "rating", "price_range",
                    "sentiment", "review_date", "score"]


def exact_topk(spark: SparkSession, questions: DataFrame, doc_vectors: DataFrame,
               default_k: int = 5, scan_requests: int = SCAN_REQUESTS) -> DataFrame:
    """Unfiltered exact inner-product top-k of every question over every stored vector."""
    no_text = F.lit(None).cast("string")
    keys = vector_table(doc_vectors).select(
        "document_id", F.lit(0).alias("type_order"), no_text.alias("business_id"), no_text.alias("city_key"),
        F.lit(None).cast("double").alias("rating"), no_text.alias("sentiment_key"), "embedding")
    k = F.coalesce(F.col("top_k"), F.lit(default_k)).cast("int")
    plan = questions.select(
        "query_id", "query_vector", F.greatest(k, F.lit(0)).alias("lim0"), no_text.alias("city_filter"),
        F.lit(None).cast("double").alias("min_stars_filter"), no_text.alias("sentiment_filter"),
        no_text.alias("business_filter"))
    found = score_candidates(spark, plan, keys, 1, scan_requests)
    return found.select("query_id", F.col("rn").cast("int").alias("rank"), "document_id", "score")


def uniform_search(spark: SparkSession, questions: DataFrame, collection: DataFrame,
                   default_k: int = 3, mult: int = 5, scan_requests: int = SCAN_REQUESTS) -> DataFrame:
    """Hits among ``mult * k`` candidates of each searched collection, by city and rating only.

    A missing rating counts as 0; a NULL city fails an active city filter.
    """
    no_text = F.lit(None).cast("string")
    routed = route_requests(questions, default_k=default_k) \
        .withColumn("sentiment_filter", no_text).withColumn("business_filter", no_text)
    keys = search_keys(collection).withColumn("rating", F.coalesce("rating", F.lit(0.0)))
    width = F.col("k") * mult
    plan = stored(_plan(questions, routed), "plan")
    ranked = _rank(_narrowed(spark, plan, keys, width, width, scan_requests), _hit_order())
    h = hydrate(ranked, collection)
    return h.select("query_id", F.col("rank").cast("int").alias("rank"), "document_id",
                    F.col("document_type").alias("type"), F.col("business_name").alias("name"), "city",
                    F.coalesce(F.col("rating"), F.lit(0.0)).alias("rating"),
                    F.col("document_text").alias("text"), "score")
