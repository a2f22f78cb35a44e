"""Documents whose sets of word n-grams overlap, joined by a blocked sparse matrix product.

The document by n-gram matrix times its transpose holds the overlap of every two documents.  It
is computed only in blocks that can hold a link.  Equal sets are one row of the matrix.  To find
the blocks, each set is also sampled: its smallest hashes.  Two linked sets share most of their
samples, so each has one of the other's among its rarest ones (the prefix filter of set joins),
and sets connected that way form a block.  Blocks of many sets are cut into pairs of parts.
Within a block, overlaps are added up exactly, over all n-grams of the whole texts, and pairs whose
sizes alone rule out a link are never multiplied.

Linked sets of up to EXACT_SIZE n-grams always meet in a block.  Larger ones fail to with a chance
below one in a billion per link, as 48 samples, of which at least 36 are expected to be shared,
would have to share fewer than 16.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.words import byte_slices, combine, hash_words, mix, text_buffer
from txnrisk.operators.graph import connected_components
from txnrisk.runtime import checkpoint

WORDS = 5
LEAST_PERCENT = 75
SAMPLES = 48
EXACT_SIZE = 36  # a linked set has at most 48 n-grams, so both samples are the whole sets
SHARED_SAMPLES = 16
PART_SETS = 1000
PART_NGRAMS = 2_000_000
FILTER_BITS_PER_SET = 16
MOST_FILTER_BITS = 1 << 30  # 128 MB
_PAGE_BITS = 15  # a bitmap that Spark builds holds this power of two of bits
_TILE_ROWS, _TILE_COLUMNS = 256, 2048


def ngram_sets(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct n-gram hashes in order; a shorter text is one n-gram, an empty one has none."""
    hashes, places = hash_words(data, offsets)
    firsts = np.searchsorted(places, offsets)
    ngrams = combine(hashes, words)
    for a, b in zip(firsts[:-1], firsts[1:], strict=True):
        yield np.unique(ngrams[a : b - words + 1]) if b - a >= words else combine(hashes[a:b], b - a) if b > a else hashes[:0]


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Iterator[np.ndarray]]]:
    """Small parts of the batches with the n-gram sets of their texts."""
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        for a, b in byte_slices(offsets):
            yield batch.slice(a, b - a), ngram_sets(data, offsets[a : b + 1])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, digest and samples of each document's set."""
    for batch, sets in _with_sets(batches):
        rows = [
            (len(s), int(s.sum().astype(np.int64)), int(mix(s).sum().astype(np.int64)), s[:SAMPLES].astype(np.int64))
            for s in sets
        ]
        sizes, highs, lows, samples = zip(*rows, strict=True)
        columns = [pa.array(x, pa.int64()) for x in (sizes, highs, lows)] + [pa.array(samples, pa.list_(pa.int64()))]
        yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "high", "low", "samples"])


def _candidate_edges(sets: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all sets with a rare sample in common."""
    samples = sets.select("node", "n_shingles", F.explode("samples").alias("sample"))
    frequent = checkpoint(samples.groupBy("sample").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1"))
    # A linked set shares at least this many samples, so one of them is among the set's rarest
    # ones when that many less one are left out.  Samples of no other set need no place.
    shared = F.when(F.col("n_shingles") <= EXACT_SIZE, F.ceil(F.col("n_shingles") * LEAST_PERCENT / 100)).otherwise(SHARED_SAMPLES)
    by_rarity = F.array_sort(F.collect_list(F.struct("sets", "sample")))
    rare = checkpoint(
        samples.join(frequent, "sample")
        .groupBy("node", "n_shingles")
        .agg(by_rarity.alias("found"))
        .select("node", F.explode(F.slice("found", F.lit(1), F.greatest(F.size("found") - shared.cast("int") + 1, F.lit(0)))).alias("rare"))
        .select("node", "rare.sample")
    )
    first = checkpoint(rare.groupBy("sample").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("sets")).filter("sets > 1"))
    return rare.join(first, "sample").filter("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()


def find_links(sets: list[np.ndarray]) -> np.ndarray:
    """Whether each two sets are linked: the sparse product, in tiles of rows and columns."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns, sharing = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    # Only n-grams of several sets can overlap.
    number = np.cumsum(sharing > 1) - 1
    kept = sharing[columns] > 1
    rows, columns = rows[kept], number[columns[kept]]
    by_column = np.argsort(columns, kind="stable")
    rows, columns = rows[by_column], columns[by_column]
    overlap = np.zeros((len(sets), len(sets)))
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, _TILE_COLUMNS):
        a, b = np.searchsorted(columns, [first, first + _TILE_COLUMNS])
        tile = np.zeros((len(sets), _TILE_COLUMNS), np.float32)
        tile[rows[a:b], columns[a:b] - first] = 1
        for top in range(0, len(sets), _TILE_ROWS):
            # Rows are in order of size; larger sets than these cannot reach the least similarity.
            bottom = min(top + _TILE_ROWS, len(sets))
            end = np.searchsorted(sizes * LEAST_PERCENT, sizes[bottom - 1] * 100, side="right")
            overlap[top:bottom, top:end] += tile[top:bottom] @ tile[top:end].T
    union = sizes[:, None] + sizes - overlap
    links = (overlap * 100 >= union * LEAST_PERCENT) & (overlap > 0)
    links |= links.T
    back = np.argsort(order)
    return links[np.ix_(back, back)]


def _connect(links: np.ndarray) -> np.ndarray:
    """The first member of each row's connected component."""
    labels = np.arange(len(links))
    while True:
        lowest = np.minimum(labels, np.where(links, labels, len(links)).min(axis=1, initial=len(links)))
        lowest = lowest[lowest]
        if (lowest == labels).all():
            return labels
        labels = lowest


def _drop_others(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose node is in ``members``, and at most one in 16 of the others.

    Most documents are in no block, and their texts need no shuffle.  The filter grows with the number
    of members and is always small enough to broadcast.  Above 67 million members it has reached its
    full size and lets more of the others through; no member is ever dropped.
    """
    bits = min(max(members.count(), 1) * FILTER_BITS_PER_SET, MOST_FILTER_BITS)
    place = F.pmod(F.xxhash64("node"), F.lit(bits))
    page, bit = F.shiftright(place, _PAGE_BITS).alias("page"), place.bitwiseAND((1 << _PAGE_BITS) - 1).alias("bit")
    pages = members.select(page, bit).groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright("bit", 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = texts.select("*", page, bit).join(F.broadcast(pages), "page")
    return found.filter(F.getbit(byte, F.col("bit").bitwiseAND(7).cast("int")) == 1).select(texts.columns)


def _linked_edges(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all linked sets, from the texts of one document per set."""
    blocks = candidates.groupBy("component").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / PART_SETS), F.ceil(F.sum("n_shingles") / PART_NGRAMS)).alias("parts")
    )
    members = checkpoint(candidates.join(checkpoint(blocks), "component").select("node", "component", "parts"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _with_sets(batches):
            ngrams = pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.record_batch([*(batch.column(c) for c in ("node", "component", "parts")), ngrams], ["node", "component", "parts", "ngrams"])

    def multiply(block: pa.Table) -> pa.Table:
        nodes, firsts = np.unique(block["node"].to_numpy(), return_index=True)
        ngrams = block["ngrams"]
        labels = _connect(find_links([np.frombuffer(ngrams[int(i)].as_buffer(), np.uint64) for i in firsts]))
        linked = labels != np.arange(len(nodes))
        return pa.table({"a": nodes[linked], "b": nodes[labels[linked]]})

    texts = _drop_others(docs.select(F.col("doc_id").alias("node"), "text"), members).join(members, "node")
    sets = texts.mapInArrow(gather, "node long, component long, parts long, ngrams binary")
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    pairs = sets.withColumn("own", own).withColumn("other", other)
    return (
        pairs.withColumn("upper", F.least("own", "other"))
        .withColumn("lower", F.greatest("own", "other"))
        .select("component", "upper", "lower", "node", "ngrams")
        .groupBy("component", "upper", "lower")
        .applyInArrow(multiply, "a long, b long")
    )


def find_near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    A document's set holds its distinct runs of five lower-cased words, or all its words if it has
    fewer.  Two documents are linked when their sets' Jaccard similarity is at least 0.75, and
    ``component_id`` is the smallest doc_id that links lead to, the document itself included.

    Null, empty and blank texts have no set and are linked with nothing.  doc_id must be an integer
    that names one text: rows that repeat both get the same result, and rows without doc_id link
    nothing.  Other columns are ignored; an empty table gives no rows.
    """
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    described = checkpoint(
        docs.select("doc_id", "text").mapInArrow(
            _describe, "doc_id long, n_shingles long, high long, low long, samples array<long>"
        )
    )
    digest = ["high", "low", "n_shingles"]
    sets = checkpoint(
        described.filter("n_shingles > 0 and doc_id is not null")
        .groupBy(digest)
        .agg(F.min("doc_id").alias("node"), F.first("samples").alias("samples"))
    )
    candidate_edges = checkpoint(_candidate_edges(sets))
    nodes = sets.select("node", "n_shingles")
    members = candidate_edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    candidates = checkpoint(connected_components(members, candidate_edges).join(nodes, "node"))
    edges = checkpoint(_linked_edges(docs, candidates))
    # Written out, so that Spark can split the join when copies are a large part of all rows.
    components = checkpoint(connected_components(sets.select("node"), edges).join(sets.drop("samples"), "node"))
    return described.drop("samples").join(components, digest, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that are near copies of a document with a smaller doc_id."""
    dropped = checkpoint(find_near_copies(docs).filter("component_id != doc_id").select("doc_id").distinct())
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
