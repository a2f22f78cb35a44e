"""Text operators against plain versions of themselves, on small made-up tables with odd rows."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import (
    benchmark_leaks,
    exact_dedup,
    language_model,
    main_text,
    near_copies,
    quality_model,
    source_mix,
    token_counts,
    token_files,
    url_rules,
)
from txnrisk.llm.tables import share_package
from txnrisk.llm.tokenizing import load_tokenizer, tokenizer_path
from txnrisk.llm.words import CHUNK_BYTES, hash_words, text_buffer
from txnrisk.runtime import fresh_dir

# Extra columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, size string, digest string, shard string, chance string"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def made_up_texts():
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("aeinorst", k=draw.randint(1, 9))) for _ in range(400)]
    sentence = lambda n: " ".join(draw.choices(vocabulary, k=n))
    texts = [sentence(draw.randint(1, 120)) for _ in range(60)]
    for text in texts[:12]:  # near copies, some just above and some below the least similarity
        for changes in (1, 2, 4):
            copy = text.split()
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    odd = [None, "", "", "   \n", "one", "ONE", "one two  three\tfour", "A b c d e", "a b c d e", "ñandú  Ñ <|endoftext|> x", sentence(30_000)]
    return texts + texts[:5] + odd


@pytest.fixture(scope="module")
def rows():
    return [(i, text, [None, "b", "a", "z"][i % 4], "x", "x", "x", "x") for i, text in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    share_package(spark)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def test_word_hashes_agree_with_words_across_chunks():
    texts = ["Some words", "", "x" * (CHUNK_BYTES + 5) + " some WORDS", "some words " * (CHUNK_BYTES // 8)]
    data, offsets = text_buffer(pa.array([None, *texts]))
    hashes, places = hash_words(data, offsets)
    found = [w for t in texts for w in words(t)]
    assert len(hashes) == len(found) == len(places)
    assert len(set(hashes.tolist())) == len(set(found)) == len(set(zip(hashes.tolist(), found, strict=True)))


def test_token_counts_equal_those_of_whole_texts(docs, rows, empty):
    tokenizer = load_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    found = by_id(token_counts.count_tokens(docs, limit=100))
    for i, text, *_ in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert found[i][1:] == (len((text or "").encode()), n, n > 100)
    assert token_counts.count_tokens(empty).count() == 0


@pytest.mark.parametrize("text", ["a  b", " x ", "\n\n a", "a\n b\t c   \n", "it's 'll 5x", "\x1c a\x1cb", "<|endoftext|> a", "x　 z"])
def test_pieces_tokenize_as_the_whole_text(text):
    tokenizer = load_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    pieces = token_counts.split_at_safe_borders(text)
    assert "".join(pieces) == text
    assert sum((tokenizer.encode(p).ids for p in pieces), []) == tokenizer.encode(text).ids


def test_token_files_hold_the_ids_of_whole_texts(spark, docs, rows, empty):
    tokenizer = load_tokenizer(tokenizer_path("word_bpe_49k.json"))
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(docs, path)
    found, start = by_id(token_files.token_checksums(token_files.read_tokens(spark, path))), 0
    for i, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert found[i][1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(empty, path)
    assert token_files.read_tokens(spark, path).count() == 0


def test_exact_copies_within_and_across_runs(spark, docs, rows, empty):
    index = "test_digests_" + fresh_dir(spark, "x")[-32:]
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for i, text, *_ in rows}
    found = by_id(exact_dedup.deduplicate(docs, index))
    for i, text in normal.items():
        same = [j for j, other in normal.items() if other == text]
        assert found[i][1:] == (min(same), len(same), i == min(same), hashlib.sha256(text.encode()).hexdigest())
    later = spark.createDataFrame([(900, "one"), (901, "never seen"), (902, "never  seen")], "doc_id long, text string")
    for _ in range(2):  # a repeated run finds the same
        assert {i: row["keep_id"] for i, row in by_id(exact_dedup.deduplicate(later, index)).items()} == {
            900: next(i for i, text in normal.items() if text == "one"), 901: 901, 902: 901
        }
    assert exact_dedup.deduplicate(empty, index).count() == 0
    for parts in (2, 5):
        in_parts = exact_dedup.deduplicate(docs, f"{index}_{parts}", parts)
        assert by_id(in_parts) == found
        assert exact_dedup.deduplicate(empty, f"{index}_{parts}_empty", parts).count() == 0


def test_near_copies_equal_brute_force(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        w = words(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        before = dict(component)
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if component == before:
            break
    found = by_id(near_copies.find_near_copies(docs))
    assert {i: row[1:] for i, row in found.items()} == {i: (len(sets[i]), component[i]) for i in sets}
    assert {row["doc_id"] for row in near_copies.keep_first_copies(docs).collect()} == set(component.values())
    assert near_copies.find_near_copies(empty).count() == 0


def test_large_blocks_are_cut_into_parts(docs, monkeypatch):
    whole = {i: row["component_id"] for i, row in by_id(near_copies.find_near_copies(docs)).items()}
    monkeypatch.setattr(near_copies, "PART_SETS", 2)
    assert {i: row["component_id"] for i, row in by_id(near_copies.find_near_copies(docs)).items()} == whole


@pytest.mark.parametrize("members", [1, 1000, 300_000])
def test_few_texts_outside_blocks_are_shuffled_at_any_size(spark, members):
    texts = spark.range(members * 10).select(F.col("id").alias("node"), F.lit("some text").alias("text"))
    texts = texts.unionByName(spark.createDataFrame([(None, "no id")], "node long, text string"))
    kept = near_copies._drop_others(texts, texts.filter("node % 10 = 3").select("node"))
    assert kept.columns == ["node", "text"]
    assert kept.filter("node % 10 = 3").count() == members
    assert kept.filter("node % 10 != 3").count() <= members * 9 * 0.07 + 1


def test_benchmark_items_are_found_and_other_texts_kept(spark, docs, empty):
    item = "which river runs past the old mill near the northern gate the answer is the silver river of course"
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "word")], "item_id long, text string")
    texts = [("before " * 300) + item.upper() + " after" * 300, item[: len(item) // 3], None, item]
    leaky = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.find_leaks(leaky, items).collect()} == {(0, 7), (3, 7)}
    assert {r["doc_id"] for r in benchmark_leaks.drop_leaks(leaky, items).collect()} == {1, 2}
    assert benchmark_leaks.find_leaks(docs, items).count() == benchmark_leaks.find_leaks(leaky, items.limit(0)).count() == 0
    assert benchmark_leaks.find_leaks(empty, items).count() == 0


def test_benchmark_items_cut_off_before_their_end_are_found(spark):
    item = "which river runs past the old mill near the northern gate and turns east behind the last house of town"
    answer = "the silver river of course"
    texts = [item[: int(len(item) * 0.74)], item, f"{item} so they asked and the answer was {answer}"]
    leaky = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert {r["doc_id"] for r in benchmark_leaks.find_leaks(leaky, whole).collect()} == {0, 1, 2}
    assert benchmark_leaks.drop_leaks(leaky, whole).count() == 0
    apart = spark.createDataFrame([(7, item, answer), (8, item, None), (9, item, "silver")], "item_id long, text string, answer string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.find_leaks(leaky, apart).collect()}
    assert found == {(2, 7), *((doc, i) for doc in range(3) for i in (8, 9))}


def test_mix_meets_targets_and_repeats(docs, rows, empty):
    mix = source_mix.mix_sources(docs, block_rows=7)
    found = by_id(mix)
    assert found == by_id(source_mix.mix_sources(docs.repartition(5), block_rows=7))
    sizes, names = Counter(), sorted({row[2] for row in rows}, key=lambda s: (s is None, s or ""))
    for row in rows:
        assert found[row[0]]["size"] == len(words(row[1]))
        sizes[row[2]] += found[row[0]]["size"]
    weights, targets, left, free = dict(zip(names, (3, 1, 2, 3), strict=True)), {}, 1.5 * sum(sizes.values()), list(names)
    while free:
        level = left / sum(weights[s] for s in free)
        full = [s for s in free if level * weights[s] >= 2 * sizes[s]]
        for s in full or free:
            targets[s] = 2.0 * sizes[s] if full else level * weights[s]
            left -= targets[s] if full else 0
        free = [s for s in free if s not in full] if full else []
    for s in names:
        mine = [row for row in found.values() if row["source"] == s]
        assert mine[0]["target"] == pytest.approx(targets[s])
        taken = sum(row["copies"] * row["size"] for row in mine)
        # No document can be taken in part, so the last one to land may miss by half its size.
        assert abs(taken - targets[s]) <= max(row["size"] for row in mine) / 2
        assert all(0 <= row["copies"] <= 2 for row in mine)
    assert source_mix.take_mix(docs, mix).count() == sum(row["copies"] for row in found.values())
    assert source_mix.mix_sources(empty).count() == 0


def test_balancing_keeps_the_sums():
    draw = random.Random(3)
    sizes = [draw.randint(1, 50) for _ in range(500)]
    settled = source_mix.balance([0.3] * 500, sizes, draw)
    assert sum(0 < p < 1 for p in settled) <= 2
    assert sum(settled) == pytest.approx(150) and sum(map(float.__mul__, settled, map(float, sizes))) == pytest.approx(0.3 * sum(sizes))


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.org", "/x/pa", "block"), (None, "/", "block")], "host string, path string, verdict string"
    )
    cases = {
        "https://A.net/en/1?q": ("a.net", "/en/1", "a.net/en/", "allow"),
        "http://x.a.net/de": ("x.a.net", "/de", "net/", "block"),
        "http://b.org/x/path/y#z": ("b.org", "/x/path/y", "b.org/x/pa", "block"),
        "http://b.org/x/other": ("b.org", "/x/other", None, "allow"),
        "http://anet/": ("anet", "/", None, "allow"),
        "http://q.net": ("q.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(cases)], "page_id long, url string, host string")
    found = {row["page_id"]: row for row in url_rules.judge_urls(pages, rules).collect()}
    assert [found[i][1:] for i in range(len(cases))] == list(cases.values())
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert [row["rule"] for row in url_rules.judge_urls(pages, rules.limit(0)).collect()] == [None] * len(cases)


def test_url_rules_equal_trying_every_rule(spark):
    draw = random.Random(6)
    host = lambda: ".".join(draw.choices(["a", "b", "ab", ""], k=draw.randint(1, 4)))
    path = lambda: "".join(draw.choices(["/", "x", "y", "/x/"], k=draw.randint(0, 6)))
    rules = [(host(), draw.choice(["/", "/x/", "/x/y", "/x//", "/y/x/x/"]), draw.choice(["allow", "block"])) for _ in range(40)]
    urls = [(f"s://{host()}{'/' if draw.random() < 0.9 else ''}{path()}") for _ in range(300)] + ["s://a.b/" + "x/" * 20_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect():
        where, _, rest = urls[row["page_id"]][4:].partition("/")
        whole = "/" + rest if "/" in urls[row["page_id"]][4:] else ""
        fits = [
            (len(h + p), len(h), v == "block", h + p, v)
            for h, p, v in rules
            if where and (where == h or where.endswith("." + h)) and whole.startswith(p)
        ]
        best = max(fits, default=(0, 0, False, None, "allow"))
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (where, whole, *best[3:]), urls[row["page_id"]]


def test_main_text_of_made_up_pages(spark):
    share_package(spark)
    story = "The mill by the river was sold last week after many years without an owner or a tenant."
    pages = [
        (f"<html><head><title>t</title><script>var a='</p><p>x';</script></head><body><nav><a href=/>Home</a></nav><article><h1>Mill &amp; river</h1>"
         f"<p>{story}<br>Soon&nbsp;open.<p><b>Why?</b></article><div class='ad'>Buy one of our fine new boats today</div><footer>&copy; us</footer>",
         f"Mill & river\n\n{story} Soon open.\n\nWhy?"),
        (f"<body><div id=cookie-notice>We use cookies to make this page better for all of you.</div><main><p>{story}</p>"
         f"<section class=comments><p>{story}</p></section><form>Your name</form></main></body>", story),
        ("", ""), (None, ""), ("<p", ""),
    ]
    frame = spark.createDataFrame([(i, "u", page, 1) for i, (page, _) in enumerate(pages)], "page_id long, url string, html string, n_chars int")
    found = {row["page_id"]: row for row in main_text.extract_main_text(frame).collect()}
    assert [found[i]["text"] for i in range(len(pages))] == [text for _, text in pages]
    assert all(row["n_chars"] == len(row["text"]) for row in found.values())
    assert main_text.extract_main_text(frame.limit(0)).count() == 0


def main_texts(spark, pages):
    tree = main_text.train_tree(spark)
    return [main_text.main_text(page, tree) for page in pages]


def test_wrappers_named_like_furniture_keep_the_article(spark):
    story = "The mill by the river was sold last week after many years without an owner or a tenant."
    text, aside = f"<h1>Mill and river</h1><p>{story}</p><p>{story}</p>", "<div class=sidebar><p>Buy one of our fine new boats today</p></div>"
    kept = f"Mill and river\n\n{story}\n\n{story}"
    long = f"<p>{story * 9}</p>"
    pages = [
        f"<div class='content-sidebar-wrap'><main>{text}</main>{aside}</div>",
        f"<div class='content-sidebar-wrap'><article>{text}</article>{aside}</div><div id=comments>{long}</div>",
        f"<article class='post tag-social'>{text}</article>{aside}",
        f"<article class='tag-social'>{text}</article>{aside}",
        f"<form id=aspnetForm><nav><a>Home</a></nav><div class=body>{text}</div>{aside}</form>",
        f"<article>{text}</article><section class=comments><article>{long}</article></section><div class=related><article><p>{story}</p></article></div>",
        f"<article>{text}<div class=comments>{long}</div></article><footer>{long}</footer><div hidden><main>{long}</main></div>",
    ]
    assert main_texts(spark, pages) == [kept] * len(pages)


def test_links_and_headings_inside_an_article_stay(spark):
    story = "The mill by the river was sold last week after many years without an owner or a tenant."
    menu, foot = "<nav><a>Home</a> <a>News</a></nav>", "<footer><a>About us</a></footer>"
    linked = [f"<p><a>{story}</a></p>", "<h2><a>Who bought it</a></h2>", "<ul><li><a>Ann Miller</a></li><li><a>Bob</a></li></ul>", "<p><a>The new owner of the mill</a> is here.</p>"]
    texts = [story, "Who bought it", "Ann Miller\n\nBob", "The new owner of the mill is here."]
    for tag in ("article", "main"):
        for _ in range(len(linked)):
            linked, texts = linked[1:] + linked[:1], texts[1:] + texts[:1]
            page = f"{menu}<{tag}><h1>Mill sold</h1>{''.join(linked)}<p>{story}</p></{tag}>{foot}"
            assert main_texts(spark, [page]) == ["\n\n".join(["Mill sold", *texts, story])]
    plain = [f"<div><h1>Mill sold</h1></div><div><p>{story * 3}</p></div>", "<div><h1>Mill sold</h1></div>"]
    assert main_texts(spark, plain) == [f"Mill sold\n\n{story * 3}", "Mill sold"]


def test_only_the_content_of_skipped_elements_is_dropped(spark):
    story = "The mill by the river was sold last week after many years without an owner or a tenant."
    opened = ["<svg viewBox='0 0 1 1'/>", "<svg/>", "<math/>", "<button>", "<object data=x>", "<svg><svg/><text>no</text></svg>", "<object><object>no</object>no</object>"]
    pages = [f"<article><p>{story}</p>{tag}<p>{story}</p><button>no</button><p>{story}</p></article>" for tag in opened]
    assert main_texts(spark, pages) == ["\n\n".join([story] * 3)] * len(pages)
    formula = "<math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation>a=2</annotation></semantics></math>"
    assert main_texts(spark, [f"<article><p>{story} So {formula} holds.</p></article>", f"<article><p>{story}</p><script>no<p>no</p>"]) == [
        f"{story} So a=2 holds.", story
    ]


def test_quality_on_held_out_documents(spark, data_dir, docs, empty):
    tables = f"{data_dir}/sf0.01"
    texts, labels = spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_model.fit(texts, labels.filter(~held_out))
    scored = quality_model.score_documents(texts, model).join(labels.filter(held_out), "doc_id").collect()
    assert sum((row["score"] >= 0.3) == (row["quality"] == 1) for row in scored) >= 0.95 * len(scored) > 0
    assert all(0 <= row["score"] <= 1 for row in quality_model.score_documents(docs, model).collect())
    assert quality_model.keep_good(docs, model).columns == docs.columns
    assert quality_model.score_documents(empty, quality_model.fit(empty, labels)).count() == 0


def test_quality_gradients_agree_with_differences():
    draw = np.random.default_rng(1)
    firsts, labels = np.array([0, 3, 4, 8]), np.array([1.0, 0.0, 1.0])
    features = draw.normal(size=(8, quality_model.FEATURES))
    model = quality_model.train(features, firsts, labels, steps=1)
    model.weights = [w.astype(float) for w in model.weights]
    scores = lambda: model.forward(features, firsts)[0]
    loss = lambda: -np.mean(labels * np.log(scores()) + (1 - labels) * np.log(1 - scores()))
    for weights, gradient in zip(model.weights, quality_model._gradients(model, features, firsts, labels), strict=True):
        place = np.unravel_index(weights.size // 2, weights.shape)
        weights[place] += 1e-5
        above = loss()
        weights[place] -= 2e-5
        assert gradient[place] == pytest.approx((above - loss()) / 2e-5, rel=1e-3, abs=1e-8)
        weights[place] += 1e-5


def test_language_model_equals_a_plain_one(spark, docs, rows, empty):
    model = language_model.train(docs.filter("doc_id % 10 != 0"), language_model.model_folder(spark))
    tokens = {i: ["<s>", "<s>", *words(text), "</s>"] for i, text, *_ in rows}
    triples = Counter(triple for i, t in tokens.items() if i % 10 for triple in zip(t, t[1:], t[2:]))
    counts = Counter(w for i, t in tokens.items() if i % 10 for w in t[2:])
    pairs = Counter(triple[1:] for triple in triples)
    endings = Counter(w for _, w in pairs)
    of = lambda c: [sum(n == k for n in c.values()) for k in (1, 2, 3, 4)]
    lower = language_model.discounts(*of(endings))
    rest = sum(lower[min(n, 3)] for n in endings.values()) / len(pairs)
    levels = []
    for grams in (pairs, triples):
        taken, follow = language_model.discounts(*of(grams)), {}
        for gram, n in grams.items():
            total, spare = follow.get(gram[:-1], (0, 0))
            follow[gram[:-1]] = total + n, spare + taken[min(n, 3)]
        levels.append((grams, taken, follow))
    found = by_id(language_model.score_documents(docs, model))
    for i, t in tokens.items():
        score = base = 0.0
        for triple in zip(t, t[1:], t[2:]):
            w = triple[-1]
            chance = (endings[w] - lower[min(endings[w], 3)]) / len(pairs) + rest / (len(counts) + 1)
            for gram, (grams, taken, follow) in zip((triple[1:], triple), levels, strict=True):
                if gram[:-1] in follow:
                    total, spare = follow[gram[:-1]]
                    chance = (grams[gram] - taken[min(grams[gram], 3)] + spare * chance) / total
            score += np.log10(chance)
            base += np.log10((counts[w] + 0.1) / (sum(counts.values()) + 0.1 * (len(counts) + 1)))
        row = found[i]
        assert (row["n_tokens"], row["n_known"]) == (len(t) - 2, sum(w in counts for w in t[2:]))
        assert row["train_tokens"] == sum(counts.values())
        assert (row["base_score"], row["score"]) == (pytest.approx(base), pytest.approx(score, rel=1e-4))
    nothing = language_model.train(empty, language_model.model_folder(spark))
    assert language_model.score_documents(empty, nothing).count() == 0
    assert language_model.score_documents(docs, nothing).count() == len(rows)


def test_words_with_half_a_hash_in_common_do_not_share_counts(spark):
    names = [f"w{i}" for i in range(300_000)]
    halves = hash_words(*text_buffer(pa.array(names)))[0] >> np.uint64(32)
    order = np.argsort(halves, kind="stable")
    place = np.flatnonzero(np.diff(halves[order]) == 0)[0]
    seen, unseen = names[order[place]], names[order[place + 1]]
    share_package(spark)
    texts = spark.createDataFrame([(i, f"{seen} {word}") for i, word in enumerate(["one", "two", "two"])], "doc_id long, text string")
    model = language_model.train(texts, language_model.model_folder(spark))
    asked = spark.createDataFrame(list(enumerate([f"{seen} two", f"{unseen} two", "other two"])), "doc_id long, text string")
    found = by_id(language_model.score_documents(asked, model))
    assert found[0]["score"] > found[1]["score"] == found[2]["score"]


def test_scattered_words_are_no_leak_whatever_the_other_items(spark):
    draw = random.Random(9)
    filler = lambda n: " ".join("".join(draw.choices("bcdfgklm", k=6)) for _ in range(n))
    short = "what is the capital of the small country"
    pairs = [" ".join(p) for p in zip(short.split(), short.split()[1:])]
    scattered = " ".join(f"{pair} {filler(300)}" for pair in pairs)
    items = spark.createDataFrame([(1, short), (2, filler(3_000))], "item_id long, text string")
    texts = [scattered, f"{scattered} {short}", f"{filler(50)} {short.replace('capital', 'main city')} {filler(50)}"]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 1), (2, 1)}


def test_leaks_equal_scoring_every_window_of_every_text(monkeypatch):
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("aeinorst", k=4)) for _ in range(60)]
    sentence = lambda n: " ".join(draw.choices(vocabulary, k=n))
    items = [(i, sentence(draw.choice([3, 8, 15, 60])), None) for i in range(80)]
    index = benchmark_leaks.build_index(items)
    texts = [sentence(20) + " " + " ".join(w if draw.random() < 0.9 else "x" for w in items[i][1].split()) + " " + sentence(90) for i in range(80)]
    found = benchmark_leaks.find_items(index, *text_buffer(pa.array(texts)))
    hash_pairs = lambda text: benchmark_leaks.combine(hash_words(*text_buffer(pa.array([text])))[0], 2).tolist()
    postings = [dict() for _ in items]
    for term, a, b in zip(index.terms.tolist(), index.starts[:-1], index.starts[1:], strict=True):
        for p in range(a, b):
            postings[index.items[p]][term] = index.weights[p]
    for text, hits in zip(texts, found, strict=True):
        pairs, best = hash_pairs(text), {}
        for item, weights in enumerate(postings):
            size = 2 * len(items[item][1].split())
            for start in range(len(pairs)):
                inside = set(pairs[start : start + size]) & weights.keys()
                score = sum(weights[t] for t in inside)
                if score >= 0.5 and len(inside) >= len(weights) / 2:
                    best[item] = max(best.get(item, 0), score)
        assert {item: figures[0] for item, figures in hits.items()} == pytest.approx(best)


def test_mix_keeps_large_ids_beside_a_null(spark):
    rows = [(2**53 + 1, "a b c", "s"), (None, "d e", "s"), (2**53 + 3, "f", "s")]
    mix = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {row["doc_id"] for row in mix.collect()} == {None, 2**53 + 1, 2**53 + 3}


def test_ids_of_random_pieces_with_marks():
    path, draw = tokenizer_path("word_bpe_49k.json"), random.Random(2)
    tokenizer, ids = load_tokenizer(path), token_files.piece_ids(path)
    letters = ["İ", "ı", "ß", "é", "é", "̇", "a", "B", ".", ",", "'", "5", "<|endoftext|>", "日", "-", "\t", "Ǆ", " "]
    for _ in range(5_000):
        text = "".join(draw.choices(letters, k=draw.randint(1, 6)))
        found = b"".join(map(ids.__getitem__, token_files.split_words(text)))
        assert np.frombuffer(found, np.int32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_token_files_order_rows_with_equal_ids_by_text(spark):
    rows = [(1, "b b b"), (1, "a"), (1, "c c"), (0, "z")]
    starts = []
    for order in (rows, rows[::-1]):
        path = fresh_dir(spark, "tokens")
        token_files.write_tokens(spark.createDataFrame(order, "doc_id long, text string").repartition(3), path)
        starts.append(sorted((r["start"], r["n_tokens"]) for r in token_files.token_checksums(token_files.read_tokens(spark, path)).collect()))
    assert starts[0] == starts[1] == [(0, 2), (2, 2), (4, 4), (8, 3)]


def test_quality_learns_what_words_mean():
    draw = random.Random(1)
    words_of = ["".join(draw.choices("aeinorst", k=6)) for _ in range(300)]  # the same letters in good and bad texts

    def sample(count):
        labels = np.array([draw.random() < 0.5 for _ in range(count)], np.float32)
        texts = [" ".join(draw.choices(words_of[:150] if good else words_of[150:], k=draw.randint(40, 200))) for good in labels]
        return *quality_model.encode_passages(*text_buffer(pa.array(texts))), labels

    model = quality_model.train(*sample(600))
    features, firsts, labels = sample(300)
    assert ((model.score(features, firsts) > 0.5) == labels).mean() > 0.95


def test_quality_learns_from_a_bounded_part_of_long_texts(spark):
    texts = spark.createDataFrame([(i, ("good words here. " if i % 2 else "BAD! | ") * (20_000 if i < 4 else 30)) for i in range(40)], "doc_id long, text string")
    labels = texts.selectExpr("doc_id", "cast(doc_id % 2 as int) AS quality")
    model = quality_model.fit(texts, labels, max_passages=3)
    assert all((r["score"] > 0.5) == (r["doc_id"] % 2 == 1) for r in quality_model.score_documents(texts, model).collect())
