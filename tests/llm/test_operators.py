"""Corpus operators on small made-up texts: brute force, round trips, odd rows, held-out accuracy.

All texts, addresses and numbers below are made up for the tests.
"""

from __future__ import annotations

import os
import pickle
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import (
    contamination,
    jaccard,
    jobs,
    mixing,
    perplexity,
    personal_data,
    quality,
    rendering,
    resharding,
    token_files,
    urls,
    word_model,
)
from farebox.llm.words import split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, shard string, id string"


def rows_with_oddities():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 90))) for _ in range(60)]
    for i in range(25):  # near copies with a few words changed, and exact copies
        words = texts[i % 6].split(" ")
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [None, "", "  \n ", "Word", "word", "A b\tc D", "x " * 3000, "ab  c\n\n d \n d"]
    rows = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "s3", None]), "old", "clash")
            for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows_with_oddities(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return WORD.findall(text or "")


def test_links_equal_brute_force(docs, nothing):
    sets = {}
    for d, text, *_ in rows_with_oddities():
        w = words_of("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        sets[d] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link_similar(docs).collect()}
    assert got == {d: (len(sets[d]), group[d]) for d in sets}
    assert len(group) - len(set(group.values())) >= 10  # the texts do hold copies
    assert jaccard.link_similar(nothing).count() == 0
    kept = jaccard.keep_one_of_each(docs.unionByName(docs.where("doc_id < 3")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_mix_meets_targets(docs, nothing):
    plan = mixing.plan_mix(docs).collect()
    again = mixing.plan_mix(docs.repartition(7)).collect()
    assert sorted(map(str, plan)) == sorted(map(str, again))
    sizes = {d: len(words_of(t)) for d, t, *_ in rows_with_oddities()}
    assert {r.id: r.size for r in plan} == sizes
    total = sum(sizes.values())
    assert sum({r.source: r.target for r in plan}.values()) == pytest.approx(total)
    taken = Counter()
    for r in plan:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * sizes[r.id]
    for source, target in {r.source: r.target for r in plan}.items():
        assert abs(taken[source] - target) <= 0.5 * max(s for r in plan if r.source == source for s in [r.size])
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)
    assert mixing.mix_sources(nothing).count() == 0


def test_excess_over_the_cap_is_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 10), ("c", 1000)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, [1, 1, 1], 3).collect()}
    assert got == {"a": 30.0, "b": 30.0, "c": 960.0}


def test_transfers_move_the_fewest_bytes():
    old = {"a": 100, "b": 60, "c": 20}
    flow = resharding.transfers(old, [45.0] * 4)
    assert all(sum(v for (o, _), v in flow.items() if o == s) == pytest.approx(old[s]) for s in old)
    assert all(sum(v for (_, n), v in flow.items() if n == j) == pytest.approx(45) for j in range(4))
    stays = sum(max((v for (o, n), v in flow.items() if o == s), default=0) for s in old)
    assert stays == pytest.approx(45 + 45 + 20)


def test_shards_hold_every_row_once(docs, nothing):
    placed = resharding.read_shards(docs, resharding.reshard(docs, shards=5)).collect()
    texts = {d: t for d, t, *_ in rows_with_oddities()}
    assert {r.doc_id: r.text for r in placed} == texts and len(placed) == len(texts)
    for shard in range(5):
        slots = sorted(r.slot for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert resharding.read_shards(nothing, resharding.reshard(nothing)).count() == 0


def test_rules_count_as_defined(docs, nothing):
    got = {r.doc_id: r for r in perplexity.apply_rules(docs).collect()}
    for d, text, *_ in rows_with_oddities():
        w = words_of(text)
        windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        inside = {i + k for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        r = got[d]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(inside))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(w) < 10 or 100 * len(inside) > 20 * len(w))
        assert not (r.kept and r.base_failed)
    assert perplexity.apply_rules(nothing).count() == 0


def test_words_in_no_order_are_harder(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(300)]
    follows = {w: rng.sample(vocabulary, 3) for w in vocabulary}

    def prose():
        words = [rng.choice(vocabulary)]
        while len(words) < 120:
            words.append(rng.choice(follows[words[-1]]))
        return words
    texts = [prose() for _ in range(300)]
    shuffled = [rng.sample(t, len(t)) for t in texts[:5]]  # made-up junk of real words
    rows = [(i, " ".join(t), "en") for i, t in enumerate(texts + shuffled)]
    got = {r.doc_id: r for r in perplexity.apply_rules(
        spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)).collect()}
    assert all(got[i].kept for i in range(300))
    assert not any(got[i].kept for i in range(300, 305))


def test_word_losses_equal_brute_force_kneser_ney(spark):
    rng = random.Random(4)
    texts = ["a b a b c", "b a b d", "a b", "語語 a b", "a b", ""]
    texts += [" ".join(rng.choices("abcdefgh", range(1, 9), k=rng.randint(1, 30))) for _ in range(40)]
    texts = list(dict.fromkeys(texts))
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string").repartition(3)
    split = [t.replace("語語", "語 語").split() for t in texts]
    pairs = [Counter(zip([None, *t], t, strict=False)) for t in split]
    total = sum(pairs, Counter())
    cut = word_model.discounts(np.array(list(total.values())))
    corpus = word_model.corpus_counts(docs, "text")
    assert (corpus.texts, corpus.n_words) == (len(texts) - 1, sum(map(len, split)))
    vocabulary = sorted({w for t in split for w in t})
    data = np.frombuffer(" ".join(vocabulary).encode(), np.uint8)
    slots = word_model.slot_of(split_words(data, np.array([0, len(data)])).hashes())
    share = dict(zip(vocabulary, corpus.ending_share[slots], strict=True))
    for w in vocabulary:  # estimates of how many different words come before w
        assert corpus.endings[slots[vocabulary.index(w)]] == pytest.approx(sum(x == w for _, x in total), rel=0.6, abs=1)

    got = {r.key: r.word_loss for r in word_model.word_losses(docs, "key", "text").collect()}
    for i, own in enumerate(pairs):
        others, loss = total - own, 0
        for (v, w), times in own.items():
            after = [n for (x, _), n in others.items() if x == v]
            mass = max(sum(cut[min(n, 3)] for n in after), cut[1])
            q = np.exp(-round(-2 * np.log(share[w])) / 2)
            n = others[v, w]
            loss -= times * np.log((n - cut[min(n, 3)] + mass * q) / max(sum(after), mass))
        assert got.get(i, 0) == pytest.approx(loss, rel=1e-4, abs=1e-3)


def test_frequent_words_and_pairs_are_judged_alike(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = ["so it goes " + " ".join(rng.choices(words, [1 / (i + 1) for i in range(300)], k=60)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string").repartition(3)
    ranges, tables = ({r.key: r.word_loss for r in word_model.word_losses(docs, "key", "text", least).collect()}
                      for least in (1 << 20, 150))
    assert len(tables) == 400
    for key, loss in ranges.items():
        assert tables[key] == pytest.approx(loss, rel=0.06)


def test_gram_probabilities_add_up():
    rng = np.random.default_rng(1)
    grams, counts = np.unique(rng.integers(0, 1 << 24, 5000).astype(np.uint32) & np.uint32(0x0F3CF3), return_counts=True)
    model = perplexity.estimate(grams, counts)
    for context in (0, int(grams[0] >> 6), int(grams[-1] >> 6)):
        after = (np.uint32(context) << np.uint32(6)) | np.arange(64, dtype=np.uint32)
        assert np.exp(model.log_probabilities(after)).sum() == pytest.approx(1, abs=1e-3)


def test_passages_are_found_at_the_end_of_very_long_texts():
    items = ["a passage to look for", "another one that is not there"]
    index = contamination.build_index([7, 8], items, 0.07)
    for filler in (b"plain filler text. ", "wörter ".encode()):
        text = filler * (20_000_000 // len(filler)) + items[0].encode()
        data = np.frombuffer(text, np.uint8)
        assert contamination.find_regions(data, np.array([0, len(data)]), index) == [
            (0, 0, len(text) - len(items[0]), len(text), 0)]


def test_passages_are_found_with_edits(spark, docs, nothing):
    item = "the quick brown fox jumps over the lazy dog and then sleeps under an old tree until noon"
    edited = item.replace("lazy", "lazzy").replace("old ", "odd ").upper()
    texts = [(1, f"é {item} x"), (2, f"before\n{edited} after"), (3, item[:40]), (4, None), (5, ""), (6, "clean text")]
    corpus = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "tiny"), (10, "")], "item_id long, text string")
    found = {r.doc_id: r for r in contamination.find_passages(corpus, bench).collect()}
    assert set(found) == {1, 2} and found[1].edits == 0 and found[2].edits == 2
    assert texts[0][1][found[1].start_char:found[1].end_char] == item
    assert sorted(r.doc_id for r in contamination.remove_contaminated(corpus, bench).collect()) == [3, 4, 5, 6]
    assert contamination.find_passages(nothing, bench).count() == 0
    assert contamination.find_passages(corpus, bench.limit(0)).count() == 0


def test_quality_on_held_out_rows(spark, tables_dir, nothing):
    scored = jobs.score_document_quality(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held = scored.join(labels, "doc_id").where("held_out")
    right, n = held.agg(F.count_if(F.col("predicted") == F.col("quality")), F.count(F.lit(1))).first()
    assert n > 0 and right / n >= 0.9
    unlabelled = quality.score_quality(spark.createDataFrame([(1, None)], "doc_id long, text string"), labels.limit(0))
    assert unlabelled.first().score == 0.5
    assert quality.score_quality(nothing, labels).count() == 0


@pytest.mark.parametrize(("page", "text"), [
    ("<pre>return <b>x</b></pre>", "return x"),
    ("a<pre>\n<span>def</span> <i><u><em>foo</em></u></i>():\n\n\n    pass\n</pre>b", "a\n\ndef foo():\n\n\n    pass\n\nb"),
    ("<table><tr><td colspan=2>ab<td>c<tr><td>1<td>2<td>3</table>", "ab     c\n1   2  3"),
])
def test_code_and_wide_cells_keep_their_places(page, text):
    assert rendering.render(page) == text


def test_deeply_nested_pages_render_in_linear_time():
    page = "<b>x " * 100_000 + "<p>y " * 20_000 + "<div>" * 50_000 + "z"
    text = rendering.render(page)
    assert text.count("x") == 100_000 and text.count("y") == 20_000 and text.endswith("z")


def test_pages_render_as_seen(spark):
    page = ("<title>t</title><h1>A  b</h1><p>one<p>two<br>three<ul><li>x<li>y</ul><p hidden>no</p>"
            "<table><tr><th>Name<th>N<tr><td>longer<td>1</table>&amp; end")
    assert rendering.render(page) == "A b\n\none\n\ntwo\nthree\n\n- x\n- y\n\nName    N\nlonger  1\n\n& end"
    assert [rendering.render(h) for h in (None, "", "plain  text", "<td>a</td><td>b")] == ["", "", "plain text", "a  b"]
    pages = spark.createDataFrame([(1, "<p>a", "old"), (2, None, "old")], "page_id long, html string, text string")
    assert [tuple(r) for r in rendering.render_pages(pages).orderBy("page_id").collect()] == [(1, "a"), (2, "")]


@pytest.mark.parametrize(("page", "text"), [
    ("<head><title>t</title><p>Text", "Text"),
    ("<html><head><meta charset=utf-8>\n loose <b>text</b>", "loose text"),
    ("<head><style>a</style></head><body>b", "b"),
    ("<body>a <svg width=1 /> b<p>c", "a b\n\nc"),
    ("a <svg><path/><text>no</text></svg>b", "a b"),
    ("<p>so <math><mi>x</mi><mspace/><mo>=</mo><mn>1</mn></math> holds", "so x=1 holds"),
    ("<select><option>one<option>two</select>", "one\ntwo"),
    ("<span aria-hidden='true'>seen</span>", "seen"),
    ("<span class=katex><span class=katex-mathml><math><semantics><mi>y</mi><annotation>y</annotation></semantics></math>"
     "</span><span class=katex-html aria-hidden=true>y</span></span>", "y"),
])
def test_visible_text_is_kept(page, text):
    assert rendering.render(page) == text


def test_addresses_are_judged(spark):
    addresses = ["https://WWW.a.net/x", "http://b.example.net/en/1", "http://example.net/fr/1", "http://q.com/Bad/?utm_source=z",
                 "http://q.com/good", None, "no address", "http://notnet/x", "http://example.com/de"]
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    listed = spark.createDataFrame([("https://www.q.com/Bad",), (None,)], "url string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in urls.judge_urls(pages, listed).collect()}
    assert got == {0: ("www.a.net", "net/", "block"), 1: ("b.example.net", "example.net/en/", "allow"),
                   2: ("example.net", "net/", "block"), 3: ("q.com", None, "block"), 4: ("q.com", None, "allow"),
                   5: ("", None, "allow"), 6: ("", None, "allow"), 7: ("notnet", None, "allow"),
                   8: ("example.com", None, "allow")}
    assert {r.verdict for r in urls.judge_urls(pages, listed.limit(0)).collect()} == {"allow", "block"}


def test_filter_never_misses_a_listed_address(spark):
    listed = spark.range(2000).select(F.concat(F.lit("h/"), "id").alias("address"))
    table = urls.build_filter(listed, max_bytes=1024)
    hashes = listed.select(F.xxhash64("address"), F.xxhash64("address", F.lit(1))).toPandas().to_numpy()
    assert urls.may_contain(table, hashes[:, 0], hashes[:, 1]).all()


def test_models_are_sent_compressed():
    grams = np.arange(0, 64 ** 4, 4099, dtype=np.uint32)
    model = perplexity.estimate(grams, np.arange(len(grams)) % 7 + 1)
    counts = word_model.CorpusCounts(9, *(np.arange(word_model.SLOTS) % k for k in (5, 6, 7)))
    for sent in (model, counts):
        data = pickle.dumps(sent)
        got, arrays = pickle.loads(data), {k: v for k, v in vars(sent).items() if isinstance(v, np.ndarray)}
        assert len(data) < sum(v.nbytes for v in arrays.values()) / 4
        assert all(np.array_equal(getattr(got, k), v) and getattr(got, k).dtype == v.dtype for k, v in arrays.items())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_token_files_give_the_tokenizer_ids(docs, nothing):
    path = token_files.default_tokenizer()
    got = {r.doc_id: r for r in token_files.read_token_files(docs, token_files.write_token_files(docs, path)).collect()}
    tokenizer, start = token_files.Tokenizer.from_file(path), 0
    for d, text, *_ in rows_with_oddities():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[d].start, got[d].n_tokens, got[d].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_token_files(nothing, token_files.write_token_files(nothing, path)).count() == 0
    texts = ["end <|endoftext|> of it", "<|endoftext|>", "a  b <|endof text|>", "plain words again"]
    ids, counts = token_files.PieceEncoder(path).encode(token_files.pa.array(texts, "large_string"))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids.tolist() == sum(expected, []) and counts.tolist() == [len(e) for e in expected]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_words_are_encoded_once_whatever_follows_them(monkeypatch):
    encoder = token_files.PieceEncoder(token_files.default_tokenizer())
    encoder.encode(token_files.pa.array(["a word, a word. a word; a word"], "large_string"))
    assert set(encoder.known) == {"a", " a", " word", ",", ".", ";"}
    encoder.encode(token_files.pa.array(["one word"], "large_string"))
    monkeypatch.setattr(token_files, "MAX_CACHED_PIECES", 6)
    rng = random.Random(11)
    parts = ["a", "don't", " ", " ", "  ", "\n", "\t", ".", "'", "'s", "é", "\u00a0", "\u3000", "\x1c", "12", "中", "<|endoftext|>", "|"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    for at in range(0, len(texts), 1000):
        some = texts[at:at + 1000]
        ids, counts = encoder.encode(token_files.pa.array(some, "large_string"))
        expected = [e.ids for e in encoder.tokenizer.encode_batch(some, add_special_tokens=False)]
        assert ids.tolist() == sum(expected, []) and counts.tolist() == [len(e) for e in expected]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_frequent_pieces_outlive_a_full_cache(monkeypatch):
    encoder = token_files.PieceEncoder(token_files.default_tokenizer())
    for text in ("often", "often seldom", "often rare odd scarce"):
        ids, _ = encoder.encode(token_files.pa.array([text], "large_string"))
    monkeypatch.setattr(token_files, "MAX_CACHED_PIECES", 4)
    again, _ = encoder.encode(token_files.pa.array([text], "large_string"))
    assert list(encoder.known)[0] == "often" and " seldom" not in encoder.known and again.tolist() == ids.tolist()


def test_any_range_of_ids_can_be_read():
    counts = np.array([500, 1, 2000])
    ids = np.tile(np.arange(7, dtype=np.uint32), 400)[:counts.sum()]
    rules, symbols, left = token_files.compress(ids, counts, 10)
    assert len(symbols) < len(ids) / 5
    lengths = [1] * 10
    for a, b in rules.tolist():
        lengths.append(lengths[a] + lengths[b])
    block = token_files.TokenBlock(10, rules.astype(np.int64), np.array(lengths[10:]), symbols.astype(np.int64), counts, left)
    third = ids[501:]
    for a, b in ((0, 2000), (13, 14), (700, 1999), (5, 5)):
        assert block.ids(2, a, b).tolist() == third[a:b].tolist()


@pytest.mark.parametrize("first_rule", [40, 70_000])
def test_pairs_are_replaced_until_none_pays_for_its_rule(first_rule):
    rng = np.random.default_rng(first_rule)
    counts = np.array([3000, 0, 9000])
    ids = np.minimum(rng.geometric(0.2, counts.sum()), 39).astype(np.uint32)
    rules, symbols, left = token_files.compress(ids, counts, first_rule)
    pairs = Counter(pair for own in np.split(symbols, np.cumsum(left)[:-1]) for pair in zip(own[:-1:2].tolist(), own[1::2].tolist()))
    assert len(rules) and max(pairs.values()) <= 10
    lengths = {s: 1 for s in range(40)}
    for r, (a, b) in enumerate(rules.tolist()):
        lengths[first_rule + r] = lengths[a] + lengths[b]
    assert [sum(lengths[s] for s in own.tolist()) for own in np.split(symbols, np.cumsum(left)[:-1])] == counts.tolist()


def test_plain_identifiers_equal_their_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices("ab1.@_- ", k=rng.randint(0, 40)))
        for kind, pattern in patterns.items():
            assert list(personal_data._matches(kind, text)) == [m.span() for m in re.finditer(pattern, text)]


def test_long_runs_are_read_once():
    for run in ("x", "7", " "):
        text = run * 1_000_000 + " jo [at] example [dot] org @ a@b.example"
        plain = personal_data.plain_spans(text)
        found = plain + personal_data.disguised_spans(text, plain)
        assert [text[a:b] for a, _, b in found] == ["a@b.example", "jo [at] example [dot] org"]


def test_identifiers_and_disguises(docs, nothing):
    def found(text):
        plain = personal_data.plain_spans(text)
        return [(personal_data.KINDS[k], text[a:b]) for a, k, b in plain + personal_data.disguised_spans(text, plain)]
    assert found("to a.b@c.example or 10.0.0.1, not 300.1.1.1") == [("email", "a.b@c.example"), ("ip", "10.0.0.1")]
    assert found("card 4111 1111 1111 1111, phone +1 (555) 010-9999") == [
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert found("write jo [at] example [dot] org today") == [("email", "jo [at] example [dot] org")]
    assert found("call plus one two one two five five five one two three four ok") == [
        ("phone", "plus one two one two five five five one two three four")]
    assert found("jо@exаmple.org") == [("email", "jо@exаmple.org")]
    assert found("look at example.org, at one or two") == []
    for disguised in ("max at firma punkt de", "eva at mail punto firma punto es", "luc at exemple point fr"):
        assert found(f"an {disguised}, bitte") == [("email", disguised)]
    assert found("(four 111 1111 1111 1111)") == [("card", "four 111 1111 1111 1111")]
    assert found("FİVE one two three") == found("look at this point in time, der punkt ist, at one point we") == []
    assert personal_data.find_identifiers(docs).where("size(spans) > 0").count() == 0
    assert personal_data.find_identifiers(nothing).count() == 0


def test_cheap_test_never_changes_the_spans(monkeypatch):
    rng = random.Random(7)
    parts = ["max", "firma", "de", "at", "dot", "punkt", "punto", "point", "fr", "four", "(one", "plus", "zwei", "111", "1111",
             "[at]", "(dot", ")", "[", ",", "-", "@", ".", "10", "4111 1111 1111", "\u200b"]
    texts = ["".join(p + rng.choice([" ", " ", " ", "", "\n"]) for p in rng.choices(parts, k=rng.randint(3, 14)))
             for _ in range(40_000)]
    quick = [personal_data.disguised_spans(t, []) for t in texts]
    monkeypatch.setattr(personal_data, "_worth_rewriting", lambda text: True)
    assert sum(map(bool, quick)) > 100
    assert [t for t, q in zip(texts, quick, strict=True) if q != personal_data.disguised_spans(t, [])] == []
