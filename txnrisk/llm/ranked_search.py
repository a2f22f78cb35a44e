"""Ranked lexical search of many items among all documents, by impact vectors in order of length.

A document's impact vector holds what each term adds to the score of an item with that term, so a
score is an inner product.  As in LEMP (Teflioudi et al., "LEMP: fast retrieval of large entries in
a matrix product", 2015), vectors are kept in buckets by length.  By the Cauchy-Schwarz inequality
a bucket can hold nothing for an item whose best results already score more than the lengths of
item and longest vector allow.  Inside a bucket the rarer coordinates are added up, the common ones
are bounded in the same way, and only pairs that can still reach the best are scored whole.  All
scores are integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.words import byte_slices, hash_words, text_buffer
from txnrisk.runtime import checkpoint

ITEM_BYTES = 4 << 20  # of item text searched at once, which every worker holds
BUCKET_CELLS = 1 << 18  # documents times items in one bucket
LONGEST = 0.01  # share of the vectors, the longest, that are searched first
SLACK = 1 + 1e-9  # for rounding in lengths and bounds

# Terms are runs of letters, digits and bytes beyond ASCII.
_IS_BORDER = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


@dataclass
class ItemTerms:
    """The terms of some items, and by which of them each item is found."""

    item_ids: pa.Array
    terms: np.ndarray  # sorted hashes
    starts: np.ndarray  # of each term's items
    items: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    common: np.ndarray = field(default_factory=lambda: np.zeros(0, bool))  # per term

    @property
    def widths(self) -> np.ndarray:
        """How many terms each item has."""
        return np.bincount(self.items, minlength=len(self.item_ids))

    def weigh(self, documents: int, frequency: np.ndarray) -> None:
        """Set the terms' weights by the number of documents that hold each, and choose the common ones.

        These are the most frequent terms that make up half of all matches between documents and items.
        """
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
        order = np.argsort(-frequency, kind="stable")
        matches = np.cumsum((frequency * np.diff(self.starts))[order])
        self.common = np.zeros(len(self.terms), bool)
        self.common[order[matches <= matches[-1] / 2]] = True


def item_terms(item_ids: pa.Array, texts: pa.Array) -> ItemTerms:
    """The distinct terms of each item."""
    data, offsets = text_buffer(texts)
    hashes, places = hash_words(data, offsets, _IS_BORDER)
    owners = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(places, offsets)))
    terms, term_of = np.unique(hashes, return_inverse=True)
    pairs = np.unique(term_of * max(len(texts), 1) + owners)
    starts = np.searchsorted(pairs, np.arange(len(terms) + 1) * max(len(texts), 1))
    return ItemTerms(item_ids, terms, starts, pairs % max(len(texts), 1))


def _lists(starts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values))


def count_terms(items: ItemTerms, texts: pa.Array) -> list[pa.Array]:
    """Per text: how many terms it has, which of the items' terms are among them, and how often each."""
    data, offsets = text_buffer(texts)
    hashes, places = hash_words(data, offsets, _IS_BORDER)
    lengths = np.diff(np.searchsorted(places, offsets))
    found = np.minimum(np.searchsorted(items.terms, hashes), len(items.terms) - 1)
    known = items.terms[found] == hashes
    keys, counts = np.unique(np.repeat(np.arange(len(texts)), lengths)[known] * len(items.terms) + found[known], return_counts=True)
    starts = np.searchsorted(keys, np.arange(len(texts) + 1) * len(items.terms))
    return [pa.array(lengths), _lists(starts, (keys % len(items.terms)).astype(np.int32)), _lists(starts, counts)]


def _impacts(items: ItemTerms, batch: pa.RecordBatch, documents: int, all_terms: int) -> pa.RecordBatch:
    """Impact vectors of counted documents, with their length."""
    lists = batch.column("terms")
    starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    terms, counts = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
    sizes = np.array([50 + 50 * n * documents // all_terms for n in batch.column("n_terms").to_pylist()], np.int64)
    impacts = items.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(sizes, np.diff(starts))))
    squares = np.append(0, np.cumsum(impacts.astype(np.float64) ** 2))
    # Taken from a running sum, so the slack is that of the sum.
    length = np.sqrt(np.diff(squares[starts]) + 1e-12 * squares[-1])
    return pa.record_batch([batch.column("doc_id"), pa.array(length), lists, _lists(starts, impacts)], ["doc_id", "length", "terms", "impacts"])


class _Best:
    """The best documents so far of each item, and the score that a further one must reach."""

    def __init__(self, items: ItemTerms, keep: int, least: np.ndarray):
        self._items, self._keep, self.least = items, keep, least.copy()
        self._held: list[pa.Table] = []
        self._rows = 0

    def add(self, doc_ids: pa.Array, items: np.ndarray, scores: np.ndarray) -> None:
        self._held.append(pa.table({"doc_id": doc_ids, "item": items, "score": scores}))
        self._rows += len(items)
        if self._rows > 4 * self._keep * len(self._items.item_ids) + 10_000:
            self.settle()

    def settle(self) -> pa.Table | None:
        """Drop all but the best; of equal scores, the smaller doc_id is better."""
        if not self._held:
            return None
        rows = pa.concat_tables(self._held).sort_by([("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
        items, scores = rows["item"].to_numpy(), rows["score"].to_numpy()
        place = np.arange(len(items)) - np.searchsorted(items, items)
        last = np.flatnonzero(place == self._keep - 1)
        self.least[items[last]] = np.maximum(self.least[items[last]], scores[last])
        rows = rows.filter(pa.array(place < self._keep))
        self._held, self._rows = [rows], len(rows)
        return rows


def search_bucket(items: ItemTerms, bucket: pa.RecordBatch, best: _Best) -> None:
    """Score a bucket of vectors, longest first, and keep what can be among the best."""
    width = items.widths
    alive = np.sqrt(width) * bucket.column("length")[0].as_py() * SLACK >= best.least
    if not alive.any():
        return
    lists = bucket.column("terms")
    starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    terms, impacts = lists.flatten().to_numpy(), bucket.column("impacts").flatten().to_numpy()
    rows = np.repeat(np.arange(len(bucket)), np.diff(starts))

    # The rarer coordinates, whole.
    rare = np.flatnonzero(~items.common[terms])
    sizes = np.diff(items.starts)[terms[rare]]
    at = np.repeat(items.starts[terms[rare]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    scores = np.zeros(len(bucket) * len(width), np.int64)
    np.add.at(scores, np.repeat(rows[rare] * len(width), sizes) + items.items[at], np.repeat(impacts[rare], sizes))
    scores = scores.reshape(len(bucket), len(width))

    # The common ones, bounded by the lengths of both sides in them.
    shared = np.flatnonzero(items.common[terms])
    columns = np.cumsum(items.common) - 1
    dense = np.zeros((len(bucket), int(items.common.sum())), np.int64)
    dense[rows[shared], columns[terms[shared]]] = impacts[shared]
    held = np.zeros((dense.shape[1], len(width)), bool)
    held[np.repeat(columns, np.diff(items.starts) * items.common), items.items[np.repeat(items.common, np.diff(items.starts))]] = True
    rest = np.sqrt((dense.astype(np.float64) ** 2).sum(1))[:, None] * np.sqrt(held.sum(0))
    documents, wanted = np.nonzero(alive & ((scores + rest) * SLACK >= best.least) & (scores + rest > 0))

    # What is left is scored exactly.
    total = scores[documents, wanted]
    for column in range(dense.shape[1]):
        total += dense[documents, column] * held[column, wanted]
    good = (total >= best.least[wanted]) & (total > 0)
    best.add(bucket.column("doc_id").take(pa.array(documents[good])), wanted[good], total[good])


def _search(vectors: DataFrame, items: ItemTerms, keep: int, least: np.ndarray) -> DataFrame:
    """The best documents of each item in each task: item, doc_id and score."""
    shared = vectors.sparkSession.sparkContext.broadcast(items)
    bucket_rows = max(BUCKET_CELLS // len(items.item_ids), 16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(shared.value, keep, least)
        for batch in batches:
            for start in range(0, len(batch), bucket_rows):
                search_bucket(shared.value, batch.slice(start, bucket_rows), best)
        if (rows := best.settle()) is not None:
            yield from rows.select(["item", "doc_id", "score"]).to_batches()

    id_type = vectors.schema["doc_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"item long, doc_id {id_type}, score long")


def _item_parts(items: DataFrame) -> Iterator[ItemTerms]:
    """The terms of all items with a text, in parts of about ITEM_BYTES at most."""
    items = items.select("item_id", "text").filter(F.length("text") > 0)
    parts = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES) + 1
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow().combine_chunks()
        found = item_terms(*(rows[c].chunk(0) if rows[c].num_chunks else pa.array([], rows[c].type) for c in ("item_id", "text")))
        if len(found.terms):
            yield found


def _rank(found: DataFrame, keep: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def rank_documents(docs: DataFrame, items: DataFrame, keep: int = 50) -> DataFrame:
    """The ``keep`` highest-scoring documents of each item: item_id, rank (from 1), doc_id and score.

    Terms are runs of letters and digits, where A-Z count as a-z and every character beyond ASCII is
    a letter.  A document scores, for each different term of the item that it holds tf times,
    w * (10^9 tf div (1000 tf + 20 m)).  Here w is 1000 ln((2N + 2) / (2 df + 1)), rounded down, for
    df of N documents that hold the term, and m is 50 plus 50 times the document's number of terms
    over the mean.  Equal scores are ranked by doc_id, nulls last.

    Only scores above 0 count, so an item can have fewer results, and one without terms has none.
    Null texts have no terms, and documents without terms are left out of N.  Rows that repeat are
    documents, or items, of their own; other columns are ignored; without documents or items there
    are no rows.  Items are searched in parts of bounded size, each among all documents.
    """
    id_types = [frame.schema[name].dataType.simpleString() for frame, name in ((items, "item_id"), (docs, "doc_id"))]
    ranked = docs.sparkSession.createDataFrame([], f"item_id {id_types[0]}, rank int, doc_id {id_types[1]}, score long")
    for part in _item_parts(items):
        ranked = ranked.unionByName(_rank_part(docs, part, keep, id_types))
    return ranked


def _rank_part(docs: DataFrame, items: ItemTerms, keep: int, id_types: list[str]) -> DataFrame:
    spark = docs.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_buffer(batch.column("text"))
            for start, end in byte_slices(offsets):
                part = batch.slice(start, end - start)
                columns = [part.column("doc_id"), *count_terms(items, part.column("text"))]
                yield pa.record_batch(columns, ["doc_id", "n_terms", "terms", "counts"])

    counted = checkpoint(
        docs.select("doc_id", "text")
        .mapInArrow(count, f"doc_id {id_types[1]}, n_terms long, terms array<int>, counts array<long>")
        .filter("n_terms > 0")
    )
    documents, all_terms = counted.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    frequency = np.zeros(len(items.terms), np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = holders  # a row for each term of the items at most
    items.weigh(documents, frequency)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _impacts(items, batch, documents, all_terms)

    # Copies have equal lengths, so their ids help to spread them.
    vectors = checkpoint(
        counted.filter(F.size("terms") > 0)
        .mapInArrow(weigh, f"doc_id {id_types[1]}, length double, terms array<int>, impacts array<long>")
        .repartitionByRange(F.desc("length"), F.xxhash64("doc_id"))
        .sortWithinPartitions(F.desc("length"))
    )
    # The longest vectors show what the best score at least.
    least = np.zeros(len(items.item_ids), np.int64)
    longest = vectors.agg(F.percentile_approx("length", 1 - LONGEST)).first()[0] or 0.0
    first_found = _rank(_search(vectors.filter(F.col("length") >= longest), items, keep, least), keep)
    for item, score in first_found.filter(F.col("rank") == keep).select("item", "score").collect():
        least[item] = score
    shortest = float((least / np.sqrt(np.maximum(items.widths, 1))).min()) / SLACK
    found = _rank(_search(vectors.filter(F.col("length") >= shortest), items, keep, least), keep)
    names = spark.createDataFrame(pa.table({"item": np.arange(len(items.item_ids)), "item_id": items.item_ids}))
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
