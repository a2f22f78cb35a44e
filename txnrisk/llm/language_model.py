"""Trigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts the training text; the counts end up as sorted arrays of hashes in a folder that all
workers share, and scoring tasks map those files into memory, so that a worker reads only the
pages it needs and the machine keeps one copy for all of its workers.  See Chen and Goodman, "An
empirical study of smoothing techniques for language modeling", 1998, for the estimates.

Words are the lower-cased words of ``words.py``; an end token closes each text, and two start tokens
stand before it.  Each word of the training text has a number, and frequent words have small ones.

Counts move between tasks as columns of numbers in ascending order, written as differences and
compressed byte by byte, which takes 3 to 5 bytes for a sequence of three words.  The stored tables
keep 32 bits of a key besides those that its place tells, so one look-up in 400 million takes an
absent sequence for another one.  Single words are compared by their whole hash.
"""

from __future__ import annotations

import functools
import itertools
import mmap
import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.words import byte_slices, hash_words, mix, text_buffer
from txnrisk.runtime import fresh_dir

SHARD_BYTES = 16 << 20  # of training text
COUNTED_TOKENS = 4_000_000  # that a task holds before it passes on their counts
SLICE_BYTES = 4 << 20

START, UNKNOWN = 0, 1  # the numbers below those of words
FIRST_WORD = 2

_END = np.uint64(0xC2B2AE3D27D4EB4F)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_LAST = np.uint64(0x9FB21C651E98DF25)
_HALF = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)

# The tables by name, and how many counts a key has.
# words: count of a word.  triples: count of a word after two others.  pairs and singles: different
# words before a pair or word; then the sum of the counts in triples or pairs that begin with it, and
# how many of them are 1, 2 and more.
_TABLES = {"words": 1, "triples": 1, "pairs": 5, "singles": 5}
_PACKED = "table string, shard int, entries long, columns array<binary>, summary array<double>"
_NAMES = ["table", "shard", "entries", "columns", "summary"]


def _compress(numbers: np.ndarray) -> bytes:
    """64-bit numbers with all their first bytes together, then all second bytes and so on."""
    return pa.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _expand(packed: pa.Buffer, entries: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, entries * 8, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


def _pack(table: str, keys: np.ndarray, columns: list[np.ndarray], shard_bits: int) -> pa.RecordBatch:
    """One row per shard with its part of the columns, by ascending first column; a key's leading bits name its shard."""
    shards = (keys >> np.uint64(64 - shard_bits)).astype(np.min_scalar_type(1 << shard_bits))
    order = np.argsort(columns[0])
    order = order[np.argsort(shards[order], kind="stable")]
    limits = np.append(np.flatnonzero(np.diff(shards[order], prepend=shards[order[0]] + 1)), len(order))
    parts = list(itertools.pairwise(map(int, limits)))
    packed: list[list[bytes]] = [[] for _ in parts]
    for place, column in enumerate(columns):
        ordered = column[order]
        for row, (a, b) in zip(packed, parts, strict=True):
            row.append(_compress(ordered[a:b] if place else np.diff(ordered[a:b], prepend=np.uint64(0))))
    rows = [
        pa.array([table] * len(parts), pa.string()),
        pa.array([int(shards[order[a]]) for a, _ in parts], pa.int32()),
        pa.array([b - a for a, b in parts], pa.int64()),
        pa.array(packed, pa.list_(pa.binary())),
        pa.nulls(len(parts), pa.list_(pa.float64())),
    ]
    return pa.record_batch(rows, _NAMES)


def _unpack(batches: pa.Table, place: int) -> np.ndarray:
    """One column of all rows of a shard."""
    parts = [_expand(row[place].as_buffer(), n) for row, n in zip(batches["columns"], batches["entries"].to_pylist(), strict=True)]
    return np.concatenate(parts if place else [np.cumsum(part, dtype=np.uint64) for part in parts])


def _group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the keys, and where each distinct one begins in it."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All tokens, and where each text's tokens begin."""
    hashes, places = hash_words(data, offsets)
    ends = np.searchsorted(places, offsets)
    return np.insert(hashes, ends[1:], _END), ends + np.arange(len(ends))


def _before(tokens: np.ndarray, firsts: np.ndarray, start: int | np.ndarray) -> np.ndarray:
    """What stands before each token; ``start`` before the first of a text."""
    before = np.roll(tokens, 1, axis=0)
    before[firsts[:-1]] = start
    return before


def _triple_keys(pairs: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """A 64-bit hash of a pair and the word after it."""
    return mix(pairs * _SPREAD + tokens * _LAST)


def _begin_with(table: str, contexts: np.ndarray, ends: np.ndarray, counts: np.ndarray, shard_bits: int) -> pa.RecordBatch:
    """Counts for the next lower table: what sequences begin with (``contexts``), and what is left without their first word."""
    numbers = np.concatenate([ends, contexts])
    order, firsts = _group(numbers)
    nothing = np.zeros(len(counts), np.uint64)
    columns = [numbers[order[firsts]]]
    for end, context in ((nothing + np.uint64(1), nothing), *((nothing, c) for c in (counts, counts == 1, counts == 2, counts > 2))):
        columns.append(np.add.reduceat(np.concatenate([end, context.astype(np.uint64)])[order], firsts))
    return _pack(table, mix(columns[0]), columns, shard_bits)


def _store(folder: str, table: str, shard: int, shard_bits: int, keys: np.ndarray, columns: list[np.ndarray]) -> None:
    """Write a shard's file; a repeated task replaces it with the same content.

    It holds where each run of keys with equal leading bits begins, the keys' next bits, a number for
    each key, and the counts that the number stands for.
    """
    if table == "words":  # numbered by falling count
        ranked = np.argsort(columns[0], kind="stable")[::-1]
        numbers, marks = np.empty(len(keys), np.int64), keys
        numbers[ranked] = np.arange(len(keys))
    else:
        alike = functools.reduce(lambda h, column: mix(h + column), columns, np.zeros(len(keys), np.uint64))
        _, ranked, numbers = np.unique(alike, return_index=True, return_inverse=True)
        marks = None
    run_bits = max(1, len(keys).bit_length() - 4)
    runs = keys << np.uint64(shard_bits) >> np.uint64(64 - run_bits)
    if marks is None:
        marks = (keys << np.uint64(shard_bits + run_bits) >> _HALF).astype(np.uint32)
    counts = np.column_stack([column[ranked] for column in columns])
    arrays = [
        np.searchsorted(runs, np.arange((1 << run_bits) + 1, dtype=np.uint64)).astype(np.uint32),
        marks,
        numbers.astype(np.min_scalar_type(len(ranked))),
        counts.astype(np.min_scalar_type(int(counts.max()))),
    ]
    part = f"{folder}/{uuid.uuid4().hex}.part"
    with open(part, "wb") as file:
        for array in arrays:
            file.write(b"\0" * (-file.tell() % 64))
            np.save(file, array)
    os.replace(part, f"{folder}/{table}-{shard}")


def _map(path: str) -> list[np.ndarray]:
    """A shard's arrays mapped into memory without keeping the file open, as a model can have thousands."""
    arrays = []
    with open(path, "rb") as file:
        content = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False)
        while file.tell() < len(content):
            file.seek(-file.tell() % 64, os.SEEK_CUR)
            np.lib.format.read_magic(file)
            shape, by_column, kind = np.lib.format.read_array_header_1_0(file)
            arrays.append(np.ndarray(shape, kind, content, file.tell(), order="F" if by_column else "C"))
            file.seek(arrays[-1].nbytes, os.SEEK_CUR)
    return arrays


class ShardedTable:
    """Read access to one table of a model through memory-mapped files."""

    def __init__(self, folder: str, table: str, shard_bits: int):
        self._folder, self._table, self._bits = folder, table, shard_bits
        self._open: dict[int, list[np.ndarray] | None] = {}

    def _shard(self, shard: int) -> list[np.ndarray] | None:
        if shard not in self._open:
            path = f"{self._folder}/{self._table}-{shard}"
            self._open[shard] = _map(path) if os.path.exists(path) else None
        return self._open[shard]

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The counts of each key, 0 where it is absent, and its number among all shards' keys, or -1."""
        found, numbers = np.zeros((len(keys), _TABLES[self._table])), np.full(len(keys), -1)
        order = np.argsort(keys)
        ordered = keys[order]
        shards = ordered >> np.uint64(64 - self._bits)
        limits = np.append(np.flatnonzero(np.append(True, shards[1:] != shards[:-1])), len(keys))
        for a, b in itertools.pairwise(limits):
            shard = int(shards[a])
            if stored := self._shard(shard):
                places, hits = self._places(stored, ordered[a:b])
                number = stored[2][places[hits]].astype(np.int64)
                found[order[a:b][hits]] = stored[3][number]
                numbers[order[a:b][hits]] = (number << self._bits) + shard
        return found, numbers

    def _places(self, stored: list[np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key would stand in its run, by binary search, and whether it does."""
        starts, marks = stored[:2]
        run_bits = (len(starts) - 1).bit_length() - 1
        runs = (keys << np.uint64(self._bits) >> np.uint64(64 - run_bits)).astype(np.int64)
        wanted = keys if marks.dtype == np.uint64 else (keys << np.uint64(self._bits + run_bits) >> _HALF).astype(np.uint32)
        low, stop = starts[runs].astype(np.int64), starts[runs + 1].astype(np.int64)
        high, last = stop, len(marks) - 1
        for _ in range(int((stop - low).max()).bit_length()):
            middle = (low + high) >> 1
            below = (low < high) & (marks[np.minimum(middle, last)] < wanted)
            low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
        return low, (low < stop) & (marks[np.minimum(low, last)] == wanted)


@functools.cache
def _tables_of(folder: str, shard_bits: int) -> dict[str, ShardedTable]:
    return {name: ShardedTable(folder, name, shard_bits) for name in _TABLES}


def _how_many(counts: np.ndarray) -> list[float]:
    """Entries, sum of the counts, and how many counts are 1, 2, 3 and 4."""
    return [float((counts > 0).sum()), float(counts.sum()), *(float((counts == n).sum()) for n in (1, 2, 3, 4))]


def discounts(ones: float, twos: float, threes: float, fours: float) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, from the counts of counts."""
    if not (ones and twos and threes):
        return np.array([0, 0.5, 0.75, 0.9])
    share = ones / (ones + 2 * twos)
    plain = [0, 1 - 2 * share * twos / ones, 2 - 3 * share * threes / twos, 3 - 4 * share * fours / threes]
    return np.clip(plain, [0, 0.1, 0.1, 0.1], [0, 0.99, 1.99, 2.99])


@dataclass
class LanguageModel:
    """Where the tables are, and the figures that hold for the whole training text."""

    folder: str
    shard_bits: int
    tokens: int
    vocabulary: int
    triple_discounts: np.ndarray | None = None
    pair_discounts: np.ndarray | None = None
    ending_discounts: np.ndarray | None = None
    endings: float = 0.0
    ending_rest: float = 1.0  # share of the lowest level that goes to all words alike

    def find_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts and numbers of words.  Beyond 2**32 words, the rarest ones share numbers."""
        counts, places = _tables_of(self.folder, self.shard_bits)["words"].look_up(words)
        numbers = np.where(places < 0, UNKNOWN, places + FIRST_WORD).astype(np.uint64)
        return counts[:, 0], np.where(numbers > _LOW, numbers & _LOW | np.uint64(1 << 31), numbers)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, log10 probability by smoothed word counts, and by the model."""
        counts_in = lambda table, keys: _tables_of(self.folder, self.shard_bits)[table].look_up(keys)[0]
        tokens, firsts = tokens_of(data, offsets)
        words, word_of = np.unique(tokens, return_inverse=True)
        counts, numbers = self.find_words(words)
        base = np.log10((counts + 0.1) / (self.tokens + 0.1 * (self.vocabulary + 1)))
        singles = counts_in("singles", mix(np.append(numbers, np.uint64(START))))
        ending = singles[:-1, 0]
        taken = self.ending_discounts[np.minimum(ending, 3).astype(int)]
        lowest = (ending - taken) / max(self.endings, 1) + self.ending_rest / (self.vocabulary + 1)

        last = numbers[word_of]
        before = _before(last, firsts, START)
        ends = before << _HALF | last
        pairs = counts_in("pairs", mix(np.append(ends, np.uint64(START))))  # the last one is two start tokens
        triples = counts_in("triples", _triple_keys(_before(ends, firsts, START), last))[:, 0]
        after_word = _before(singles[word_of, 1:], firsts, singles[-1, 1:])
        after_pair = _before(pairs[:-1, 1:], firsts, pairs[-1, 1:])
        chance = _refine(pairs[:-1, 0], after_word, self.pair_discounts, lowest[word_of])
        chance = _refine(triples, after_pair, self.triple_discounts, chance)
        starts = firsts[:-1]
        return (
            np.diff(firsts),
            np.add.reduceat((counts > 0).astype(np.int64)[word_of], starts),
            np.add.reduceat(base[word_of], starts),
            np.add.reduceat(np.log10(chance), starts),
        )


def _refine(counts: np.ndarray, followers: np.ndarray, discount: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Chances by a longer context, which passes on what is taken off its counts to the ``lower`` ones."""
    kept = counts - discount[np.minimum(counts, 3).astype(int)]
    refined = (kept + followers[:, 1:] @ discount[1:] * lower) / np.maximum(followers[:, 0], 1)
    return np.where(followers[:, 0] > 0, refined, lower)


def model_folder(spark: SparkSession) -> str:
    """A new folder for a model under the shared work folder, as a path that workers can open."""
    location = urlparse(fresh_dir(spark, "language-model"))
    if location.scheme not in ("", "file"):
        raise ValueError("pass a folder on a file system that all workers mount; spark.checkpoint.dir is not on one")
    os.makedirs(location.path)
    return location.path


def _held_tokens(
    batches: Iterator[pa.RecordBatch], arrays_of: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]
) -> Iterator[tuple[np.ndarray, ...]]:
    """What ``arrays_of`` makes of the tokens of all texts, joined to arrays of about COUNTED_TOKENS."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        for a, b in byte_slices(offsets):
            held.append(arrays_of(*tokens_of(data, offsets[a : b + 1])))
            if sum(len(h[0]) for h in held) >= COUNTED_TOKENS:
                yield tuple(map(np.concatenate, zip(*held, strict=True)))
                held.clear()
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def train(docs: DataFrame, folder: str) -> LanguageModel:
    """Count the texts of ``docs`` and store the model's tables in ``folder``.

    ``folder`` must be new, empty and mounted under the same path on the driver and all workers.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_bits = max(3, int(text_bytes // SHARD_BYTES).bit_length())

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (tokens,) in _held_tokens(batches, lambda tokens, _: (tokens,)):
            words, counts = np.unique(tokens, return_counts=True)
            yield _pack("words", words, [words, counts], shard_bits)

    def merge(batches: pa.Table) -> pa.Table:
        table, shard = batches["table"][0].as_py(), batches["shard"][0].as_py()
        if table not in _TABLES:  # the totals of a higher table
            return batches
        numbers = _unpack(batches, 0)
        lasts = _unpack(batches, 1) if table == "triples" else None
        keys = {"words": lambda: numbers, "triples": lambda: _triple_keys(numbers, lasts)}.get(table, lambda: mix(numbers))()
        order, firsts = _group(keys)
        chosen, skipped = order[firsts], 1 if lasts is None else 2
        columns = [np.add.reduceat(_unpack(batches, i + skipped)[order], firsts) for i in range(_TABLES[table])]
        _store(folder, table, shard, shard_bits, keys[chosen], columns)
        counts, numbers = columns[0], numbers[chosen]
        summary = [[f"{table} in all"], pa.array([shard], pa.int32()), [len(counts)], pa.nulls(1, pa.list_(pa.binary()))]
        made = [pa.record_batch([*summary, pa.array([_how_many(counts)], pa.list_(pa.float64()))], _NAMES)]
        if table == "triples":
            made.append(_begin_with("pairs", numbers, numbers << _HALF | lasts[chosen], counts, shard_bits))
        elif table == "pairs" and (counts > 0).any():
            numbers, counts = numbers[counts > 0], counts[counts > 0]
            made.append(_begin_with("singles", numbers >> _HALF, numbers & _LOW, counts, shard_bits))
        return pa.Table.from_batches(made)

    def merged(counted: DataFrame) -> DataFrame:
        return counted.groupBy("table", "shard").applyInArrow(merge, _PACKED)

    def totals(summaries: DataFrame) -> dict[str, list[float]]:
        sums = F.array(*(F.sum(F.col("summary")[i]) for i in range(6)))
        return {row["table"]: row["sums"] for row in summaries.groupBy("table").agg(sums.alias("sums")).collect()}

    texts = docs.select("text")
    words = totals(merged(texts.mapInArrow(count_words, _PACKED))).get("words in all", [0.0] * 6)
    model = LanguageModel(folder, shard_bits, int(words[1]), int(words[0]))

    def triples_of(tokens: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words, word_of = np.unique(tokens, return_inverse=True)
        last = model.find_words(words)[1][word_of]
        before = _before(last, firsts, START)
        return _before(before, firsts, START) << _HALF | before, last

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs, lasts in _held_tokens(batches, triples_of):
            keys = _triple_keys(pairs, lasts)
            order, firsts = _group(keys)
            chosen, counts = order[firsts], np.diff(firsts, append=len(order))
            yield _pack("triples", keys[chosen], [pairs[chosen], lasts[chosen], counts], shard_bits)

    # Each merge stores its tables and passes on the counts for the next lower ones.
    found = totals(merged(merged(merged(texts.mapInArrow(count_triples, _PACKED)))))
    triples, pairs, endings = (found.get(f"{name} in all", [0.0] * 6) for name in ("triples", "pairs", "singles"))
    model.triple_discounts, model.pair_discounts, taken = (discounts(*t[2:]) for t in (triples, pairs, endings))
    model.ending_discounts, model.endings = taken, endings[1]
    if endings[1]:
        model.ending_rest = (taken[1:] @ [endings[2], endings[3], endings[0] - endings[2] - endings[3]]) / endings[1]
    return model


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every whole text.

    ``score`` is the log10 probability of the text, end included, and ``base_score`` that by single
    words with 0.1 added to each count.  Null and empty texts hold the end token alone.  Repeated
    rows give repeated results, other columns are ignored, and an empty table gives no rows.
    """
    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for a, b in byte_slices(offsets, SLICE_BYTES):
                tokens, known, base, score = model.score(data, offsets[a : b + 1])
                total = np.full(b - a, model.tokens)
                columns = [batch.column("doc_id").slice(a, b - a), *map(pa.array, (tokens, known, total, base, score))]
                yield pa.record_batch(columns, names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
