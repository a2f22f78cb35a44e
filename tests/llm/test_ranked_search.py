"""Ranked search against scoring every document for every item, on made-up texts with odd rows."""

import math
import random
import re
from collections import Counter

import pytest

from txnrisk.llm import ranked_search
from txnrisk.llm.tables import share_package

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(A_TO_Z))


def plain_ranking(docs, items, keep):
    counted = [(i, Counter(terms(text))) for i, text in docs if terms(text)]
    n = len(counted)
    total, holders = sum(c.total() for _, c in counted), Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in holders.items()}
    ranked = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 50 + 50 * c.total() * n // total
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c), i is None, i))
        best = sorted(s for s in scores if s[0] < 0)[:keep]
        ranked += [(item, place, i, -score) for place, (score, _, i) in enumerate(best, 1)]
    return sorted(ranked, key=str)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    vocabulary = ["".join(draw.choices("aeinorst", k=draw.randint(1, 6))) for _ in range(300)]
    sentence = lambda n: " ".join(draw.choices(vocabulary, [1 / (k + 1) for k in range(300)], k=n))
    docs = [sentence(draw.randint(1, 200)) for _ in range(150)]
    odd = [None, "", "...", "ÉTÉ été Été", "rare-word, RARE word", sentence(30_000), "it's 5x [a]{b}"]
    return docs + docs[:3] * 40 + odd, [sentence(draw.randint(1, 40)) for _ in range(12)] + ["rare word été", "unheard", None, "", "!?"]


@pytest.mark.parametrize("cells", [1, 1 << 18])
def test_ranking_equals_scoring_everything(spark, texts, monkeypatch, cells):
    share_package(spark)
    monkeypatch.setattr(ranked_search, "BUCKET_CELLS", cells)
    docs, items = (list(enumerate(t)) for t in texts)
    docs.append((None, docs[0][1]))
    frame = spark.createDataFrame([(i, t, "x", "x") for i, t in docs], "doc_id long, text string, length string, item string").repartition(4)
    asked = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    found = ranked_search.rank_documents(frame, asked, keep=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, items, 10)
    assert ranked_search.rank_documents(frame.limit(0), asked).count() == ranked_search.rank_documents(frame, asked.limit(0)).count() == 0


def test_items_in_several_parts_are_ranked_alike(spark, texts, monkeypatch):
    docs, items = (list(enumerate(t)) for t in texts)
    frame, asked = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 500)
    assert sorted(map(tuple, ranked_search.rank_documents(frame, asked, keep=5).collect()), key=str) == plain_ranking(docs, items, 5)
