"""Token alignment against a plain walk along both sides, on small made-up texts with odd rows."""

import base64
import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from txnrisk import runtime
from txnrisk.llm import token_alignment
from txnrisk.llm.tables import share_package

TEXTS = [
    "The unbelievable tokenizers of 1984 disagree.", "the the the", "a  b   c ", " leading", "tab\tand\nline \n end", None, "", " ", "   ",
    "<|endoftext|> <s> </s> <0x41>", "naïve café é 日本語 🙂", "holds the mark ▁ itself", "nul \x00 byte", "x" * 5_000, "the the the",
    "word " * 40_000,
]


def test_alignment_equals_a_plain_walk(spark):
    share_package(spark)
    schema = "doc_id long, text string, block string, pairs string, n_a string"
    docs = spark.createDataFrame([(i, t, "x", "x", "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x", "x", "x")], schema)
    found = {row["doc_id"]: tuple(row)[1:] for row in token_alignment.align_tokens(docs.repartition(3)).collect()}

    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as ranks:  # the same vocabulary as bytes
        a_size = {int(rank): len(base64.b64decode(token)) for token, rank in map(bytes.split, ranks)}
    b_size = [1 if b_side.is_byte(i) else len(b_side.id_to_piece(i).replace("▁", " ").encode()) for i in range(len(b_side))]
    plain, holders = {}, Counter()
    for i, text in [*enumerate(TEXTS), (None, "no id")]:
        links, groups = [], []
        if text and "▁" not in text:
            a, b = a_side.encode(f" {text}", add_special_tokens=False).ids, b_side.encode(text)
            a_end, b_end, x, y, a0, b0 = a_size[a[0]], b_size[b[0]], 0, 0, 0, 0
            while x < len(a):
                links.append((a[x], b[y]))
                step_a, step_b = a_end <= b_end, b_end <= a_end
                if step_a and step_b:
                    groups.append(",".join(map(str, a[a0 : x + 1])) + "|" + ",".join(map(str, b[b0 : y + 1])))
                    a0, b0 = x + 1, y + 1
                x, y = x + step_a, y + step_b
                a_end += a_size[a[x]] if step_a and x < len(a) else 0
                b_end += b_size[b[y]] if step_b and y < len(b) else 0
            digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
            plain[i] = (len(a), len(b), links, len(groups), digest)
        else:
            plain[i] = (0, 0, [], 0, "")
        holders.update(set(links))
    highest = {a: max(n for (x, _), n in holders.items() if x == a) for a, _ in holders}
    assert found == {
        i: (n_a, n_b, groups, len(links), sum(holders[x] == highest[x[0]] for x in links), sum(holders[x] for x in links), digest)
        for i, (n_a, n_b, links, groups, digest) in plain.items()
    }
    assert token_alignment.align_tokens(docs.limit(0)).count() == 0


@pytest.mark.parametrize("piece_ends", [1, 2, 3, 7, 1000])
def test_pieces_give_the_overlaps_of_the_whole(piece_ends):
    draw = np.random.default_rng(piece_ends)
    a, b = (np.unique(np.append(draw.integers(1, 200, 90), 200)) for _ in range(2))
    pieces = list(token_alignment.overlaps(a, b, piece_ends))
    found = sorted((int(i), int(j)) for p in pieces for i, j in zip(p[0], p[1], strict=True))
    starts_a, starts_b = np.append(0, a[:-1]), np.append(0, b[:-1])
    assert found == [(i, j) for i in range(len(a)) for j in range(len(b)) if starts_a[i] < b[j] and starts_b[j] < a[i]]
    shared = [(int(i), int(j)) for p in pieces for i, j in zip(p[2], p[3], strict=True)]
    assert shared == [(i, j) for i in range(len(a)) for j in range(len(b)) if a[i] == b[j]]
    assert max(len(p[0]) for p in pieces) <= piece_ends  # no piece has more work than another


def test_the_tokenizers_forget_and_learn_again(monkeypatch):
    monkeypatch.setattr(token_alignment, "MAX_REMEMBERED", 2)
    folder = os.environ["TOKENIZER_DIR"]
    pair = token_alignment.TokenizerPair(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    first, _, last = (pair.encode([text]) for text in ("one two three four", "five six seven", "one two three four"))
    assert all(np.array_equal(x, y) for x, y in zip(first, last, strict=True))


def test_a_task_never_holds_many_blocks_before_it_writes_them(spark, monkeypatch):
    share_package(spark)
    paths = []

    def recording(df, options=None):
        frame, path = runtime.stage(df, options=options)
        paths.append(path)
        return frame

    monkeypatch.setattr(token_alignment, "checkpoint", recording)
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 64 << 10)
    monkeypatch.setattr(token_alignment, "BLOCK_TABLE_OPTIONS", token_alignment.BLOCK_TABLE_OPTIONS | {"parquet.block.size": 16 << 10})
    docs = spark.range(4000).selectExpr("id as doc_id", "concat_ws(' ', transform(sequence(1, 150), i -> hash(id, i) % 5000)) as text")
    assert token_alignment.align_tokens(docs.coalesce(1)).count() == 4000
    footers = [pq.read_metadata(f"{paths[0]}/{name}") for name in os.listdir(paths[0]) if name.endswith(".parquet")]
    groups = [footer.row_group(i).num_rows for footer in footers for i in range(footer.num_row_groups)]
    assert sum(groups) > 30
    assert max(groups) < 5
