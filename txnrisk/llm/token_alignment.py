"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenizers cut a text's bytes into runs, so each gives a sorted list of byte offsets where its
tokens end.  Merging the two lists shows which tokens overlap: every stretch between neighbouring
ends lies in one token of each.  The merge is cut into independent pieces of equal work by binary
searches along diagonals (Odeh et al., "Merge path: parallel merging made simple", 2012).  Each
piece gives its overlaps, and groups that reach over a border are put together afterwards.

Tokens are then linked to the tokens that they overlap, and links are rated by how many documents
of the whole corpus hold them, which shows the usual counterpart of each token.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.token_counts import split_at_safe_borders
from txnrisk.llm.tokenizing import BATCH_BYTES, load_tokenizer, tokenizer_path
from txnrisk.llm.words import byte_slices, text_buffer
from txnrisk.runtime import checkpoint

BLOCK_BYTES = 4 << 20
PIECE_ENDS = 1 << 18
MAX_REMEMBERED = 400_000
# A block is a row of many MB, and a row group is read into memory at once.  Parquet is therefore told to look at
# the size after every row, not only after 100, and to end the row group at about each.
BLOCK_TABLE_OPTIONS = {"parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1, "parquet.block.size": 1 << 20}
_SEPARATORS = ",|;"

# Byte-level vocabularies write visible Latin-1 characters as they are, and the other bytes, in order, from U+0100.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = sorted(set(range(256)).difference(_VISIBLE))
_BYTE_OF = {chr(b): b for b in _VISIBLE} | {chr(0x100 + i): b for i, b in enumerate(_HIDDEN)}


def merge_path(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first ``diagonals`` entries of the merge of ``a`` and ``b`` come from ``a``.

    Both are sorted; of equal entries, that of ``a`` comes first.  One binary search along each
    diagonal, all at once.
    """
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        first = a[middle] <= b[diagonals[open_] - middle - 1]
        low[open_] = np.where(first, middle + 1, low[open_])
        high[open_] = np.where(first, high[open_], middle)
    return low


def overlaps(a: np.ndarray, b: np.ndarray, piece_ends: int = PIECE_ENDS) -> Iterator[tuple[np.ndarray, ...]]:
    """Overlapping tokens by the sorted ends of both sides, piece by piece.

    Each piece gives the places in ``a`` and in ``b`` of its overlapping tokens, and those of the
    tokens that end together.
    """
    diagonals = np.append(np.arange(0, len(a) + len(b), piece_ends), len(a) + len(b))
    from_a = merge_path(a, b, diagonals)
    from_b = diagonals - from_a
    for a0, a1, b0, b1 in zip(from_a[:-1], from_a[1:], from_b[:-1], from_b[1:], strict=True):
        # An end of a closes an overlap with the token of b that goes on there or ends with it.
        partners = b0 + np.searchsorted(b[b0:b1], a[a0:a1])
        around = a0 + np.searchsorted(a[a0:a1], b[b0:b1])
        # An end that both share closes one overlap, which is that of a's end; a may have it in the piece before.
        shared = a[np.minimum(around, len(a) - 1)] == b[b0:b1]
        if b1 > b0 and a0 and a[a0 - 1] == b[b0]:
            shared[0], around[0] = True, a0 - 1
        yield (
            np.concatenate([np.arange(a0, a1), around[~shared]]),
            np.concatenate([partners, np.arange(b0, b1)[~shared]]),
            around[shared],
            np.arange(b0, b1)[shared],
        )


def _entries(starts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Places of all entries of the chosen lists, which lie one after another from ``starts``."""
    sizes = starts[chosen + 1] - starts[chosen]
    return np.repeat(starts[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class _Ids:
    """Ids of pieces under one tokenizer, one piece after another."""

    def __init__(self) -> None:
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def add(self, lists: list[list[int]]) -> None:
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in lists for i in ids), np.int32, int(sizes.sum()))])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def of(self, pieces: np.ndarray) -> np.ndarray:
        return self.ids[_entries(self.starts, pieces)]


class TokenizerPair:
    """Token ids of texts under a byte-level tokenizer (a) and a sentencepiece model (b).

    Neither has tokens that hold a space after another character, so texts are cut there and each
    distinct piece is encoded once.
    """

    def __init__(self, a_path: str, b_path: str):
        self._a = load_tokenizer(a_path)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        self.a_bytes = [b""] * self._a.get_vocab_size()
        for token, i in self._a.get_vocab().items():
            self.a_bytes[i] = bytes(map(_BYTE_OF.__getitem__, token)) if _BYTE_OF.keys() >= set(token) else token.encode()
        self.b_bytes = [self._bytes_of_piece(i) for i in range(self._b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, t), np.int64, len(t)) for t in (self.a_bytes, self.b_bytes))
        self._space = self._b.piece_to_id("▁")
        self._forget()

    def _bytes_of_piece(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._a_ids, self._b_ids, self._whole = _Ids(), _Ids(), np.zeros(0, bool)

    def _learn(self, pieces: list[str]) -> None:
        a = [e.ids for e in self._a.encode_batch_fast(pieces, add_special_tokens=False)]
        # The model itself adds the space that each piece begins with.
        b = self._b.encode([p[1:] for p in pieces], num_threads=1)
        b = [ids or [self._space] for ids in b]
        whole = [
            b"".join(map(self.a_bytes.__getitem__, x)) == b"".join(map(self.b_bytes.__getitem__, y)) == p.encode()
            for p, x, y in zip(pieces, a, b, strict=True)
        ]
        self._known.update(zip(pieces, range(len(self._known), len(self._known) + len(pieces)), strict=True))
        self._a_ids.add(a)
        self._b_ids.add(b)
        self._whole = np.append(self._whole, whole)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts under a and b, and how many of each belong to each text.

        A text that either side does not give back byte for byte has none.
        """
        if len(self._known) > MAX_REMEMBERED:
            self._forget()
        texts_pieces = [split_at_safe_borders(f" {t}") if t else [] for t in texts]
        batch, size = [], 0
        for piece in set().union(*texts_pieces).difference(self._known, [""]):
            batch.append(piece)
            size += len(piece)
            if size >= BATCH_BYTES:
                self._learn(batch)
                batch, size = [], 0
        if batch:
            self._learn(batch)
        numbers = [np.fromiter((self._known[p] for p in pieces if p), np.int64) for pieces in texts_pieces]
        numbers = [n if self._whole[n].all() else n[:0] for n in numbers]
        pieces = np.concatenate([np.zeros(0, np.int64), *numbers])
        firsts = np.cumsum([0, *map(len, numbers)])
        counts = []
        for side in (self._a_ids, self._b_ids):
            before = np.concatenate([[0], np.cumsum(np.diff(side.starts)[pieces])])
            counts.append(np.diff(before[firsts]))
        return self._a_ids.of(pieces), self._b_ids.of(pieces), *counts


@functools.cache
def tokenizer_pair(a_path: str, b_path: str) -> TokenizerPair:
    """The worker's tokenizers, which remember pieces for all tasks that it runs."""
    return TokenizerPair(a_path, b_path)


@functools.cache
def _decimals(largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Every id followed by each separator, as rows of bytes filled up with zeros, and their lengths."""
    texts = np.array([f"{i}{s}".encode() for i in range(largest + 1) for s in _SEPARATORS])
    return texts.view(np.uint8).reshape(len(texts), -1), np.char.str_len(texts)


def write_groups(a: np.ndarray, b: np.ndarray, a_lasts: np.ndarray, b_lasts: np.ndarray, texts: np.ndarray) -> list[bytes]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``: ids of a, then of b.

    ``a_lasts`` and ``b_lasts`` are the places of each group's last tokens, and ``texts`` how many
    groups each text has.
    """
    if not len(a):
        return [b""] * len(texts)
    a_groups, b_groups = (np.repeat(np.arange(len(x)), np.diff(x, prepend=-1)) for x in (a_lasts, b_lasts))
    codes = np.zeros(len(a) + len(b), np.int64)
    a_places = np.arange(len(a)) + np.append(0, b_lasts + 1)[a_groups]
    b_places = np.arange(len(b)) + (a_lasts + 1)[b_groups]
    codes[a_places], codes[b_places] = a * len(_SEPARATORS), b * len(_SEPARATORS)
    codes[a_places[a_lasts]] += 1
    codes[b_places[b_lasts]] += 2
    rows, lengths = _decimals(int(max(a.max(), b.max())))
    letters = rows[codes].reshape(-1)
    written = memoryview(letters[letters != 0])
    ends = np.append(0, np.cumsum(lengths[codes])[b_places[b_lasts]])[np.append(0, np.cumsum(texts))]
    return [bytes(written[s : e - 1]) if e > s else b"" for s, e in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


_NOTHING = np.zeros(0, np.int64)
_DOCUMENT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
_BLOCK = "block long, documents array<struct<doc_id:{id_type},n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string>>, pairs array<long>, holders array<int>, link_documents array<int>, link_times array<int>"


def _lists(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def align_block(tokenizers: TokenizerPair, doc_ids: pa.Array, texts: list[str | None], block: int) -> pa.RecordBatch:
    """One row for a block of documents: their figures, and the links between tokens that they hold.

    ``pairs`` are the block's distinct links (id of a in the upper half, id of b in the lower) and
    ``holders`` how many documents hold each.  ``link_documents`` names these documents, one list
    after another, and ``link_times`` how often each holds the link.
    """
    a, b, a_counts, b_counts = tokenizers.encode(texts)
    pieces = list(overlaps(np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b])))
    a_linked, b_linked, a_lasts, b_lasts = map(np.concatenate, zip(*pieces, strict=True)) if pieces else [_NOTHING] * 4
    document_of = np.repeat(np.arange(len(texts)), a_counts)
    documents = document_of[a_linked]
    groups = np.bincount(document_of[a_lasts], minlength=len(texts))
    hashes = [hashlib.sha256(w).hexdigest() if w else "" for w in write_groups(a, b, a_lasts, b_lasts, groups)]
    columns = [doc_ids, a_counts, b_counts, groups, np.bincount(documents, minlength=len(texts)), hashes]
    rows = pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], _DOCUMENT)

    links = a[a_linked].astype(np.int64) << 32 | b[b_linked]
    order = np.lexsort((documents, links))
    links, documents = links[order], documents[order]
    new_link = np.diff(links, prepend=-1) != 0
    runs = np.flatnonzero(new_link | (np.diff(documents, prepend=-1) != 0))
    firsts = np.flatnonzero(new_link[runs])
    return pa.record_batch(
        [
            pa.array([block]),
            pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
            _lists(links[runs][firsts]),
            _lists(np.diff(np.append(firsts, len(runs))).astype(np.int32)),
            _lists(documents[runs].astype(np.int32)),
            _lists(np.diff(np.append(runs, len(links))).astype(np.int32)),
        ],
        ["block", "documents", "pairs", "holders", "link_documents", "link_times"],
    )


def _rate_documents(block: pa.Table, rated: pa.Table) -> pa.Table:
    """The block's documents with the figures that need the counts of the whole corpus."""
    block = block.combine_chunks()
    documents = block["documents"].chunk(0).flatten()
    holders, link_documents, times = (block[c].chunk(0).flatten().to_numpy() for c in ("holders", "link_documents", "link_times"))
    order = np.argsort(rated["place"].to_numpy())
    counts = np.repeat(rated["count"].to_numpy()[order], holders)
    best = np.repeat(rated["best"].to_numpy()[order], holders)
    sums = np.zeros((2, len(documents)), np.int64)
    np.add.at(sums[0], link_documents[best], times[best])
    np.add.at(sums[1], link_documents, times * counts)
    columns = dict(zip(documents.type.names, documents.flatten(), strict=True)) | {"n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])}
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return pa.table({name: columns[name] for name in names})


def align_tokens(docs: DataFrame, a_vocabulary: str | None = None, b_vocabulary: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document.

    ``a_vocabulary`` is the path of a byte-level tokenizer file on the workers and ``b_vocabulary``
    that of a sentencepiece model, by default byte_bpe_50k.json and piece_bpe_32k.model in
    TOKENIZER_DIR.  Both read the text with a space before it.  Returns per document: doc_id; the
    numbers of tokens n_a and n_b, of n_groups (cut where both sides end a token) and of n_links
    (overlapping tokens); n_best, the links that no other link of their token of a exceeds by the
    number of documents that hold it; count_sum, the sum of those numbers over all links; and
    groups_sha256, the hash of the groups as ``write_groups`` writes them.

    Null and empty texts, and texts that a tokenizer does not give back byte for byte, have no
    tokens, zeros and an empty hash.  Rows that repeat are documents of their own, rows without
    doc_id keep their null, other columns are ignored, and an empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizer_pair(
            a_vocabulary or tokenizer_path("byte_bpe_50k.json"), b_vocabulary or tokenizer_path("piece_bpe_32k.model")
        )
        made = 0
        for batch in batches:
            _, offsets = text_buffer(batch.column("text"))
            for start, end in byte_slices(offsets, BLOCK_BYTES):
                part = batch.slice(start, end - start)
                number = (part.column("task")[0].as_py() << 32) + made
                yield align_block(tokenizers, part.column("doc_id"), part.column("text").to_pylist(), number)
                made += 1

    blocks = checkpoint(
        docs.select("doc_id", "text", F.spark_partition_id().alias("task")).mapInArrow(align, _BLOCK.format(id_type=id_type)),
        BLOCK_TABLE_OPTIONS,
    )
    links = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "link")).select("block", "place", "link.*")
    counts = checkpoint(links.groupBy("pairs").agg(F.sum("holders").alias("count")))
    token = F.shiftright("pairs", 32)
    highest = counts.groupBy(token.alias("token")).agg(F.max("count").alias("highest"))  # a row for each token of the vocabulary at most
    rated = counts.join(F.broadcast(highest), token == F.col("token")).select("pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = links.join(rated, "pairs").select(F.col("block").alias("of_block"), "place", "count", "best")
    return blocks.groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(
        _rate_documents,
        f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    )
