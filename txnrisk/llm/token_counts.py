"""Token counts of whole texts under a byte-level tokenizer.

Counting happens in an Arrow function that returns lengths only.  Texts are taken in batches of
about equal bytes, and each is cut before a space that follows other text: a byte-level
pre-token may begin with a space but never holds one after another character, so the pieces
have exactly the tokens of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.tokenizing import piece_lengths, tokenizer_path
from txnrisk.llm.words import byte_slices, text_buffer

SLICE_BYTES = 2 << 20

# White space before a space: the two may belong to one pre-token.
_SPACES = re.compile(r"\s ")
_SAFE_BORDER = re.compile(r"(?<=\S)(?= )")


def split_at_safe_borders(text: str) -> list[str]:
    """Pieces that tokenize alone as they do in the text; together they are the text."""
    if _SPACES.search(text):
        return _SAFE_BORDER.split(text)
    first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)]


def count_tokens(docs: DataFrame, limit: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) per document.

    ``vocabulary`` is the path of a byte-level tokenizer file on the workers, by default
    byte_bpe_50k.json in TOKENIZER_DIR.  No begin, end or other tokens are added and nothing is
    cut off.  Null and empty texts have no tokens.  Repeated rows give repeated results, other
    columns are ignored, and an empty table gives no rows.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_lengths(vocabulary or tokenizer_path("byte_bpe_50k.json"))
        for batch in batches:
            counts: list[int] = []
            _, offsets = text_buffer(batch.column("text"))
            for start, end in byte_slices(offsets, SLICE_BYTES):
                texts = batch.column("text").slice(start, end - start).to_pylist()
                counts += encoder.count([split_at_safe_borders(t or "") for t in texts])
            columns = [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(counts, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(lengths, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
