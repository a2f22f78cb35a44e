"""Finding benchmark items in training text with a BM25 index of the items.

The items are indexed, and every passage of every training text is a query.  Terms are pairs of
neighbouring words, which clean text seldom shares with an item.  Scores are relative to what the
item scores against itself, so one threshold fits all items, and all items above it are wanted,
not only the best.  As in block-max WAND, upper bounds decide what is looked at: first a bound for
the passage over all items, then one for each block of items, and only blocks that can reach the
threshold are scored (Ding and Suel, "Faster top-k document retrieval using block-max indexes",
2011).  A hit counts if some window of the passage, twice as long as the item itself, reaches the
threshold alone and holds half of the item's text, and half of its answer if the item has a separate one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.words import byte_slices, combine, hash_words, text_buffer

INDEX_BYTES = 16 << 20  # of item text in one index, which every worker holds
BLOCK_ITEMS = 32
LEAST_SCORE = 0.5
LEAST_OVERLAP = 0.5
_K1, _B = 1.2, 0.75
_FILTER_BITS = 20


@dataclass
class ItemIndex:
    """Postings sorted by term, with the best weight of each term over all items and per block."""

    item_ids: list[int]
    terms: np.ndarray  # sorted hashes
    filter: np.ndarray  # whether any term has these leading bits
    starts: np.ndarray  # of each term's postings
    items: np.ndarray
    weights: np.ndarray  # an item's weights add up to 1
    in_answer: np.ndarray
    question_terms: np.ndarray  # per item
    answer_terms: np.ndarray
    bounds: np.ndarray
    block_starts: np.ndarray  # of each term's blocks
    blocks: np.ndarray
    block_bounds: np.ndarray
    lengths: np.ndarray  # words of each item

    @property
    def width(self) -> int:
        """Words of the longest item."""
        return int(self.lengths.max(initial=1))


def build_index(items: list[tuple[int, str, str | None]]) -> ItemIndex:
    """Index (item_id, text, answer) rows; an item without two neighbouring words has no terms and is never found.

    An item without an answer, or with one of a single word, is judged by all of its text alone.
    """
    data, offsets = text_buffer(pa.array([part for _, *parts in items for part in parts], pa.string()))
    hashes, places = hash_words(data, offsets)
    pairs, firsts = combine(hashes, 2), np.searchsorted(places, offsets)
    rows = []
    for item, (a, b, c) in enumerate(zip(firsts[:-1:2], firsts[1::2], firsts[2::2], strict=True)):
        inside = np.concatenate([pairs[a : max(b - 1, a)], pairs[b : max(c - 1, b)]])  # none from text to answer
        found, first_seen, counts = np.unique(inside, return_index=True, return_counts=True)
        answer = first_seen >= max(b - 1 - a, 0)
        rows.append((found, np.full(len(found), item), counts, answer, np.full(len(found), max(c - a, 1))))
    terms, owners, counts, answer, lengths = (np.concatenate(c) if rows else np.zeros(0, np.int64) for c in (zip(*rows, strict=True) if rows else [[]] * 5))
    terms, answer = terms.astype(np.uint64), answer.astype(bool)
    order = np.lexsort((owners, terms))
    terms, owners, counts, answer, lengths = (x[order] for x in (terms, owners, counts, answer, lengths))
    unique, starts = np.unique(terms, return_index=True)
    starts = np.append(starts, len(terms))
    frequency = np.repeat(np.diff(starts), np.diff(starts))
    rarity = np.log1p((len(items) - frequency + 0.5) / (frequency + 0.5))
    mean = lengths.mean() if len(lengths) else 1
    weights = rarity * counts * (_K1 + 1) / (counts + _K1 * (1 - _B + _B * lengths / mean))
    weights /= np.bincount(owners, weights, minlength=len(items))[owners]
    term_of = np.repeat(np.arange(len(unique)), np.diff(starts))
    blocks = owners // BLOCK_ITEMS
    new_block = np.flatnonzero(np.diff(term_of, prepend=-1).astype(bool) | np.diff(blocks, prepend=-1).astype(bool))
    in_filter = np.zeros(1 << _FILTER_BITS, bool)
    in_filter[unique >> np.uint64(64 - _FILTER_BITS)] = True
    return ItemIndex(
        item_ids=[item_id for item_id, *_ in items],
        terms=unique,
        filter=in_filter,
        starts=starts,
        items=owners,
        weights=weights,
        in_answer=answer,
        question_terms=np.bincount(owners[~answer], minlength=len(items)),
        answer_terms=np.bincount(owners[answer], minlength=len(items)),
        bounds=np.maximum.reduceat(weights, starts[:-1]) if len(unique) else np.zeros(0),
        block_starts=np.searchsorted(new_block, starts),
        blocks=blocks[new_block],
        block_bounds=np.maximum.reduceat(weights, new_block) if len(unique) else np.zeros(0),
        lengths=np.diff(firsts[::2]),
    )


def _gather(starts: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Positions of all entries of the given terms."""
    sizes = starts[terms + 1] - starts[terms]
    return np.repeat(starts[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _score_window(index: ItemIndex, item: int, places: np.ndarray, postings: np.ndarray) -> tuple[float, float, float] | None:
    """Score, question and answer overlap in the best window that is twice as long as the item.

    ``places`` are where the text has terms of the item, in order, and ``postings`` the entries of
    these terms.  None if no window contains the item.
    """
    best, first, inside, score, answered = None, 0, {}, 0.0, 0
    for place, posting in zip(places.tolist(), postings.tolist(), strict=True):
        if posting not in inside:
            score, answered = score + index.weights[posting], answered + index.in_answer[posting]
        inside[posting] = inside.get(posting, 0) + 1
        while place - places[first] >= 2 * index.lengths[item]:
            gone = int(postings[first])
            inside[gone], first = inside[gone] - 1, first + 1
            if not inside[gone]:
                del inside[gone]
                score, answered = score - index.weights[gone], answered - index.in_answer[gone]
        if score >= LEAST_SCORE and (best is None or score > best[0]):
            question = (len(inside) - answered) / index.question_terms[item] if index.question_terms[item] else 1.0
            answer = answered / index.answer_terms[item] if index.answer_terms[item] else 1.0
            if min(question, answer) >= LEAST_OVERLAP:
                best = float(score), float(question), float(answer)
    return best


def _score_passage(index: ItemIndex, terms: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, float, float, float]]:
    """item, score, question and answer overlap of the items that the passage contains.

    ``terms`` are the passage's terms that the index has, and ``places`` where they stand.
    """
    distinct = np.unique(terms)
    at_block = _gather(index.block_starts, distinct)
    bounds = np.bincount(index.blocks[at_block], index.block_bounds[at_block])
    at = _gather(index.starts, distinct)
    at = at[bounds[index.items[at] // BLOCK_ITEMS] >= LEAST_SCORE]
    if not len(at):
        return
    items = index.items[at]
    for item in np.flatnonzero(np.bincount(items, index.weights[at]) >= LEAST_SCORE):
        postings = at[items == item]  # in the order of their terms
        found = np.searchsorted(index.starts, postings, side="right") - 1
        entry = np.minimum(np.searchsorted(found, terms), len(found) - 1)
        of_item = found[entry] == terms
        figures = _score_window(index, int(item), places[of_item], postings[entry[of_item]])
        if figures:
            yield int(item), *figures


def find_items(index: ItemIndex, data: np.ndarray, offsets: np.ndarray) -> list[dict[int, tuple[float, float, float]]]:
    """For each text, the items that it contains with their best passage's figures.

    Passages are twice as long as the longest item and overlap by half, so each item lies whole
    in one of them.  What counts is the best window of a passage, sized by the item itself.
    """
    found: list[dict[int, tuple[float, float, float]]] = [{} for _ in range(len(offsets) - 1)]
    hashes, places = hash_words(data, offsets)
    pairs, firsts = combine(hashes, 2), np.searchsorted(places, offsets)
    hits = np.flatnonzero(index.filter[pairs >> np.uint64(64 - _FILTER_BITS)])
    terms = np.searchsorted(index.terms, pairs[hits])
    known = terms < len(index.terms)
    known[known] = index.terms[terms[known]] == pairs[hits[known]]
    hits, terms = hits[known], terms[known]
    texts = np.searchsorted(firsts, hits, side="right") - 1
    inside = hits + 1 < firsts[texts + 1]  # not a pair over the border of two texts
    hits, terms, texts = hits[inside], terms[inside], texts[inside]
    # Steps of half a passage, numbered so that neighbouring numbers are neighbours in one text.
    steps = (hits - firsts[texts]) // index.width
    first_step = np.concatenate([[0], np.cumsum(np.diff(firsts) // index.width + 2)])
    steps += first_step[texts]
    bounds = np.bincount(steps, index.bounds[terms], minlength=first_step[-1] + 1)
    for step in np.flatnonzero(bounds[:-1] + bounds[1:] >= LEAST_SCORE):
        a, b = np.searchsorted(steps, [step, step + 2])
        for item, *figures in _score_passage(index, terms[a:b], hits[a:b]):
            best = found[texts[a]].get(item)
            if best is None or best[0] < figures[0]:
                found[texts[a]][item] = tuple(figures)
    return found


def _indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over all items, each of about INDEX_BYTES of text at most."""
    answer = F.col("answer").cast("string") if "answer" in items.columns else F.lit(None).cast("string")
    items = items.select("item_id", "text", answer.alias("answer")).dropna(subset=["item_id", "text"])
    size = items.agg(F.sum(F.octet_length(F.concat("text", F.coalesce("answer", F.lit("")))))).first()[0] or 0
    parts = int(size // INDEX_BYTES) + 1
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield build_index(sorted(map(tuple, rows), key=lambda row: (row[0], row[1], row[2] or "")))


def _search(index: ItemIndex, batch: pa.RecordBatch) -> list[dict[int, tuple[float, float, float]]]:
    data, offsets = text_buffer(batch.column("text"))
    return [found for a, b in byte_slices(offsets) for found in find_items(index, data, offsets[a : b + 1])]


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains: doc_id, item_id, score and overlaps.

    ``items`` has item_id, text and, if answers are kept apart, answer; items without item_id or text
    are left out.  ``answer_overlap`` is 1 where there is no answer to look for, and
    ``question_overlap`` is then that of the whole item.  Null and empty texts contain nothing, repeated rows give repeated results, other columns are ignored, and without documents
    or items there are no rows.  Items are indexed in parts of bounded size, and every text is
    searched for each part.
    """
    names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
    types = [docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString(), *["double"] * 3]
    leaks = None
    for index in _indexes(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(i, item, *v) for i, found in enumerate(_search(shared.value, batch)) for item, v in found.items()]
                if rows:
                    places, found, *figures = zip(*rows, strict=True)
                    ids = pa.array([shared.value.item_ids[i] for i in found])
                    yield pa.record_batch([batch.column("doc_id").take(pa.array(places)), ids, *map(pa.array, figures)], names)

        part = docs.select("doc_id", "text").mapInArrow(run, ", ".join(map(" ".join, zip(names, types, strict=True))))
        leaks = part if leaks is None else leaks.unionByName(part)
    return leaks


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, unchanged."""
    for index in _indexes(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not found for found in _search(shared.value, batch)], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
