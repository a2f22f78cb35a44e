"""Token ids of documents as Parquet files that can be read in part.

Each row holds one document's ids as a list column.  Ids are dictionary-encoded (a vocabulary
fits a dictionary page, so an id takes about two bytes before compression), row groups and pages
have a set size, and Parquet's page indexes let a reader skip to some documents or read the
metadata without the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.tokenizing import piece_ids, tokenizer_path
from txnrisk.llm.words import byte_slices, text_buffer
from txnrisk.runtime import checkpoint

END_ID = 1
SLICE_BYTES = 2 << 20
WRITER_OPTIONS = {
    "parquet.block.size": 64 << 20,
    "parquet.page.size": 256 << 10,
    "parquet.dictionary.page.size": 1 << 20,
    "parquet.enable.dictionary": "true",
    "compression": "zstd",
}


def split_words(text: str) -> list[str]:
    """Pieces for a tokenizer that lower-cases and drops white space: the text cut at spaces.

    Line ends count as spaces and A-Z as a-z, as they do for the tokenizer, so that more pieces
    are equal.  A text that may hold special tokens, whose case matters, keeps its letters.
    """
    if "<|" not in text:
        text = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    return text.replace("\n", " ").split(" ")


def write_tokens(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Write doc_id, shard, first_id, n_tokens and tokens per document, in ascending doc_id order.

    ``vocabulary`` is the path of a tokenizer file on the workers that lower-cases and drops
    white space, by default word_bpe_49k.json in TOKENIZER_DIR.  ``end_id`` closes each document.
    ``shard`` numbers the tasks' outputs in doc_id order and ``first_id`` counts the ids before
    the document within its shard.  Null and empty texts hold the end id alone; rows without
    doc_id come first; rows with equal doc_id are in the order of their texts; repeated rows are written each time; other columns are left out.  An
    empty table gives a table without rows.
    """
    end = np.int32(end_id).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, written = piece_ids(vocabulary or tokenizer_path("word_bpe_49k.json")), 0
        for batch in batches:
            _, offsets = text_buffer(batch.column("text"))
            for start, stop in byte_slices(offsets, SLICE_BYTES):
                part = batch.slice(start, stop - start)
                texts = part.column("text").to_pylist()
                encoded = [b"".join(map(ids.__getitem__, split_words(t or ""))) + end for t in texts]
                ends = np.cumsum([0] + [len(e) // 4 for e in encoded])
                tokens = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32))
                )
                yield pa.record_batch(
                    [part.column("doc_id"), part.column("shard"), pa.array(ends[:-1] + written), pa.array(np.diff(ends)), tokens],
                    ["doc_id", "shard", "first_id", "n_tokens", "tokens"],
                )
                written += int(ends[-1])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(encode, f"doc_id {id_type}, shard int, first_id long, n_tokens long, tokens array<int>")
        .write.options(**WRITER_OPTIONS)
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """What ``write_tokens`` wrote, with ``start``: the ids of all documents before this one."""
    files = spark.read.parquet(path)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per task's output
    starts = checkpoint(shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start")))
    return files.join(F.broadcast(starts), "shard").withColumn("start", F.col("shard_start") + F.col("first_id")).drop("shard_start")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32, the CRC-32 of the ids as little-endian 32-bit integers."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            offsets = lists.offsets.to_numpy() * 4
            ids = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.record_batch(
                [batch.column(c) for c in ("doc_id", "start")]
                + [pa.array(np.diff(offsets) // 4, pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "start", "tokens").mapInArrow(
        checksums, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long"
    )
