"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label.  Every passage is encoded,
a gated attention network weighs the passages, and the weighted mean of their codes gives the
score (Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning", 2018).  All
weights are learned together from document labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.words import byte_slices, hash_words, text_buffer

PASSAGE_BYTES = 512
SLICE_BYTES = 1 << 20
MAX_TRAINING_DOCS = 4000
HIDDEN = 12
STEPS = 300
DECAY = 1e-3
WORD_SCALE = 3.0  # rare words stay faint
MAX_PASSAGES = 32

# Kinds of bytes whose share describes a passage; all others are the last kind.
_KINDS = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,;:?'\"-()",
    b"!",
    b"|",
    b"#$%&*+/<=>@[\\]^_`{}~",
]
_COUNT_BITS = 10  # holds PASSAGE_BYTES
_PER_WORD = 6
_SHAPES = len(_KINDS) + 2
WORD_CELLS = 128
FEATURES = _SHAPES + WORD_CELLS


def _kind_tables() -> list[np.ndarray]:
    """Per group of kinds, a table that turns a byte into a one in its kind's bits."""
    tables = [np.zeros(256, np.uint64) for _ in range(-(-len(_KINDS) // _PER_WORD))]
    for i, members in enumerate(_KINDS):
        tables[i // _PER_WORD][list(members)] = 1 << (_COUNT_BITS * (i % _PER_WORD))
    return tables


_TABLES = _kind_tables()


def encode_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of every text, and the first passage of each text.

    A passage is a run of PASSAGE_BYTES bytes (the last one is shorter); an empty text has one
    passage of zeros.  Features are the shares of the kinds of bytes, words per byte, the share of
    words equal to the word before, and how often words of each of WORD_CELLS hash cells occur,
    relative to the square root of the number of words.
    """
    passages = np.maximum(-(-np.diff(offsets) // PASSAGE_BYTES), 1)
    firsts = np.concatenate([[0], np.cumsum(passages)])
    within = np.arange(firsts[-1]) - np.repeat(firsts[:-1], passages)
    begins = np.repeat(offsets[:-1], passages) + within * PASSAGE_BYTES
    lengths = np.minimum(np.repeat(offsets[1:], passages) - begins, PASSAGE_BYTES)
    features = np.zeros((len(begins), FEATURES), np.float32)
    filled = np.flatnonzero(lengths)
    step = SLICE_BYTES // PASSAGE_BYTES
    for i in range(0, len(filled), step):
        rows = filled[i : i + step]
        start, stop = begins[rows[0]], begins[rows[-1]] + lengths[rows[-1]]
        for t, table in enumerate(_TABLES):
            sums = np.add.reduceat(table[data[start:stop]], begins[rows] - start)
            for k in range(t * _PER_WORD, min(len(_KINDS), (t + 1) * _PER_WORD)):
                features[rows, k] = (sums >> np.uint64(_COUNT_BITS * (k % _PER_WORD))) & np.uint64((1 << _COUNT_BITS) - 1)
    hashes, places = hash_words(data, offsets)
    owner = np.searchsorted(begins, places, side="right") - 1
    repeats = np.concatenate([[False], hashes[1:] == hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
    words = np.bincount(owner, minlength=len(begins))
    features /= np.maximum(lengths, 1)[:, None]
    features[:, _SHAPES - 2] = words / np.maximum(lengths, 1)
    features[:, _SHAPES - 1] = np.bincount(owner[repeats], minlength=len(begins)) / np.maximum(words, 1)
    cells = np.bincount(owner * WORD_CELLS + (hashes % np.uint64(WORD_CELLS)).astype(np.int64), minlength=len(begins) * WORD_CELLS)
    features[:, _SHAPES:] = cells.reshape(-1, WORD_CELLS) / np.sqrt(np.maximum(words, 1))[:, None]
    return features, firsts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class QualityModel:
    """Learned weights; without both labels to learn from, a constant score."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    constant: float | None = None

    def forward(self, features: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, ...]:
        encoder, offset, tanh_gate, sigmoid_gate, attention, output, bias = self.weights
        owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        codes = np.tanh((features - self.centre) / self.scale @ encoder + offset)
        left, right = np.tanh(codes @ tanh_gate), _sigmoid(codes @ sigmoid_gate)
        logits = (left * right) @ attention
        shares = np.exp(logits - np.maximum.reduceat(logits, firsts[:-1])[owner])
        shares /= np.add.reduceat(shares, firsts[:-1])[owner]
        bags = np.add.reduceat(shares[:, None] * codes, firsts[:-1])
        return _sigmoid(bags @ output + bias[0]), bags, shares, codes, left, right, owner

    def score(self, features: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(firsts) - 1, self.constant)
        return self.forward(features, firsts)[0].astype(np.float64)


def _gradients(model: QualityModel, features: np.ndarray, firsts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Of the mean log loss, by the weights."""
    _, _, tanh_gate, sigmoid_gate, attention, output, _ = model.weights
    scores, bags, shares, codes, left, right, owner = model.forward(features, firsts)
    error = (scores - labels) / len(labels)
    by_bag = error[:, None] * output
    by_share = (by_bag[owner] * codes).sum(axis=1)
    by_logit = shares * (by_share - np.add.reduceat(shares * by_share, firsts[:-1])[owner])
    by_left = by_logit[:, None] * attention * right * (1 - left**2)
    by_right = by_logit[:, None] * attention * left * right * (1 - right)
    by_code = shares[:, None] * by_bag[owner] + by_left @ tanh_gate.T + by_right @ sigmoid_gate.T
    before = by_code * (1 - codes**2)
    scaled = (features - model.centre) / model.scale
    return [
        scaled.T @ before,
        before.sum(axis=0),
        codes.T @ by_left,
        codes.T @ by_right,
        (left * right).T @ by_logit,
        bags.T @ error,
        error.sum(keepdims=True),
    ]


def train(features: np.ndarray, firsts: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 7) -> QualityModel:
    """Fit all weights with Adam on the whole sample."""
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(0), np.zeros(0), [], float(labels.mean()) if len(labels) else 0.5)
    draw = np.random.default_rng(seed)
    shapes = [(FEATURES, HIDDEN), (HIDDEN,), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN,), (1,)]
    weights = [draw.normal(0, 0.3, shape).astype(np.float32) for shape in shapes]
    model = QualityModel(features.mean(axis=0), features.std(axis=0) + 1e-3, weights)
    model.scale[_SHAPES:] = np.maximum(model.scale[_SHAPES:], WORD_SCALE)
    weights[0][_SHAPES:] *= 0.1  # what single words mean has to be learned
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        for w, g, m, v in zip(weights, _gradients(model, features, firsts, labels), means, squares, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w *= 1 - DECAY
            w -= 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS, max_passages: int = MAX_PASSAGES) -> QualityModel:
    """Learn from the labelled documents: ``labels`` has doc_id and quality (1 good, 0 bad).

    At most ``max_docs`` of them are used, chosen by a hash of doc_id, and at most ``max_passages`` of
    each, evenly spread, so what reaches the driver is bounded.  Rows without doc_id or label are left out, and of several labels the lowest holds.
    """
    chosen = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.min("quality").cast("float").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, firsts = encode_passages(*text_buffer(batch.column("text")))
            spread = lambda a, b: np.linspace(a, b - 1, min(b - a, max_passages)).round().astype(np.int64)
            packed = [features[spread(a, b)].tobytes() for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
            columns = [batch.column("doc_id"), batch.column("label"), pa.array(packed, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "label", "features"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = sample.mapInArrow(encode, f"doc_id {id_type}, label float, features binary").collect()
    rows.sort(key=lambda row: (row["doc_id"], bytes(row["features"])))
    bags = [np.frombuffer(row["features"], np.float32).reshape(-1, FEATURES) for row in rows]
    features = np.concatenate([np.zeros((0, FEATURES), np.float32), *bags])
    firsts = np.cumsum([0] + [len(bag) for bag in bags])
    return train(features, firsts, np.array([row["label"] for row in rows], np.float32))


def _batch_scores(model: QualityModel, batch: pa.RecordBatch) -> np.ndarray:
    data, offsets = text_buffer(batch.column("text"))
    parts = [model.score(*encode_passages(data, offsets[a : b + 1])) for a, b in byte_slices(offsets)]
    return np.concatenate([np.zeros(0), *parts])


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score, from 0 to 1 and higher for better text, of every whole text.

    Null reads as empty, and an empty text has the score of a passage without content.  Repeated
    rows give repeated results, other columns are ignored, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array(_batch_scores(model, batch))], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, unchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_batch_scores(model, batch) >= least))

    return docs.mapInArrow(run, docs.schema)
