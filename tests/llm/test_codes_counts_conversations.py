"""Vector codes, token counts and conversation repair against brute-force versions.

All texts, vectors and conversations below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm import conversations, token_counts, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string, id string"
TURNS = "conv_id long, turn long, role string, text string, audit string, position int"


@pytest.mark.parametrize(("entries", "width", "size"), [(256, 16, 300), (256, 2, 300), (70, 3, 2), (1, 1, 4)])
def test_nearest_entry_equals_measuring_all(entries, width, size):
    rng = np.random.default_rng(entries + width)
    book = rng.integers(-size, size, (entries, width)).astype(float)
    points = rng.integers(-size - 3, size + 3, (500, width)).astype(float)
    distances = np.square(points[:, None] - book[None]).sum(axis=2)
    found, distance = vector_codes.NearestEntry(book).find(points)
    assert (found == distances.argmin(axis=1)).all()
    assert (distance == distances.min(axis=1)).all()


def plain_codes(rows, parts=4, entries=256, rounds=4):
    kept = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    points = {i: np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int).reshape(parts, -1) for i, v, _ in kept}
    books = np.array([points[i] for i in sorted(points)[:entries]]).transpose(1, 0, 2)

    def nearest(point, part):
        return min((int(np.square(e - point[part]).sum()), i) for i, e in enumerate(books[part]))
    for _ in range(rounds):
        joined = {(p, e): [] for p in range(parts) for e in range(books.shape[1])}
        for point in points.values():
            for p in range(parts):
                joined[p, nearest(point, p)[1]].append(point[p])
        books = np.array([[np.sum(joined[p, e], axis=0) // len(joined[p, e]) if joined[p, e] else books[p, e]
                           for e in range(books.shape[1])] for p in range(parts)])
    found = {i: [nearest(point, p) for p in range(parts)] for i, point in points.items()}
    codes = {i: ("".join(f"{e:02x}" for _, e in of), sum(d for d, _ in of)) for i, of in found.items()}
    return {i: (*codes[i], sum(codes[j][1] for j, _, other in kept if other == label)) for i, _, label in kept}, books


def test_vector_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(0, 0.2, 8).astype(np.float32).tolist(), int(i % 3) or None) for i in range(400)]
    rows[7] = (7, rows[300][1], 2)
    rows[8], rows[9], rows[10] = (8, None, 1), (9, [None] + [0.1] * 7, 1), (10, [float("nan")] + [0.1] * 7, 1)
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], VECTORS)
    codes, books = vector_codes.compress_vectors(df)
    expected, plain_books = plain_codes(rows)
    assert {r["vec_id"]: tuple(r)[1:] for r in codes.collect()} == expected
    assert (books == plain_books).all()


def test_vectors_that_fit_no_codebook_keep_their_row(spark):
    rows = [(1, [0.5] * 4, 1), (1, [0.5] * 4, 1), (2, [0.5] * 8, 1), (3, [1e30] * 4, None), (4, [], None)]
    codes, _ = vector_codes.compress_vectors(spark.createDataFrame([(*r, "x", "y") for r in rows], VECTORS))
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in codes.collect()) == [
        (1, "00000000", 0), (1, "00000000", 0), (2, None, None), (3, None, None), (4, None, None)]
    codes, books = vector_codes.compress_vectors(spark.createDataFrame([], VECTORS))
    assert codes.count() == 0 and books is None


@pytest.fixture(scope="module")
def word_tokenizer() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return token_counts.default_tokenizer()


def test_prefix_counts_equal_the_tokenizer_for_every_prefix(spark, word_tokenizer):
    rng = random.Random(2)
    texts = ["Hello, I'm here. don't we'll we're 've", "a<|endoftext|>b!!<|startoftext|> <|ENDOFTEXT|> <|endoft",
             "É İstanbul ΑΣ ΣΑΣ\n\n\tzwei  drei ", "aaaaaaaaaaaaaaaaaaaaaaaa 12345 1a2b", "日本語 한국어 ''s x'S", "", None,
             *(" ".join("".join(rng.choices("etaoinsé'!7", k=rng.randint(1, 12))) for _ in range(20)) for _ in range(20))]
    tokenizer = Tokenizer.from_file(word_tokenizer)
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts + texts[:2])],
                               "doc_id long, text string, n_bytes string, prefix_tokens int")
    found = token_counts.count_prefixes(df, word_tokenizer)
    cut = found.withColumn("kept", token_counts.fitting_chars(F.col("prefix_tokens"), 5)).withColumn(
        "first_9", token_counts.tokens_of(F.col("prefix_tokens"), 9))
    rows = {r["doc_id"]: r for r in cut.collect()}
    assert len(rows) == len(texts) + 2
    for i, text in enumerate(texts):
        text = text or ""
        counts = [len(tokenizer.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        assert rows[i]["prefix_tokens"] == counts
        assert rows[i]["kept"] == max(n for n, c in enumerate(counts) if c <= 5)
        assert (rows[i]["first_9"], rows[i]["n_bytes"]) == (counts[min(9, len(text))], len(text.encode()))


def test_token_counts_of_odd_tables(spark, word_tokenizer):
    schema = "doc_id long, text string"
    assert token_counts.count_prefixes(spark.createDataFrame([], schema), word_tokenizer).count() == 0
    long = "many words, again and again. " * 40_000
    decomposed = "café x"
    found = token_counts.count_prefixes(spark.createDataFrame([(1, long), (2, decomposed)], schema), word_tokenizer)
    rows = {r["doc_id"]: r["prefix_tokens"] for r in found.collect()}
    tokenizer = Tokenizer.from_file(word_tokenizer)
    assert rows[1][-1] == 40_000 * len(tokenizer.encode(long[:29], add_special_tokens=False).ids)
    assert rows[2][-1] == len(tokenizer.encode(decomposed, add_special_tokens=False).ids)
    assert len(rows[2]) == len(decomposed) + 1


def cheapest_repair(turns):
    """Try all edits of a short conversation; returns (cost, audit, repaired lines)."""
    seen, faults = set(), []
    for role, text in turns:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("bad" if not body or (role, text) in seen else "" if body[-1] in ".!?" else "cut")
        seen.add((role, text))
    found = []
    for edits in itertools.product("DKR", repeat=len(turns)):
        for inserts in itertools.product(range(3), repeat=len(turns) + 1):
            lines, roles, cost, audit = [], "", 0, ""
            for i in range(len(turns) + 1):
                for _ in range(inserts[i]):
                    new = "assistant" if roles[-1:] == "u" else "user"
                    lines, roles, cost, audit = [*lines, f"{new}:"], roles + new[0], cost + 3, audit + "I"
                if i == len(turns):
                    break
                (role, text), edit = turns[i], edits[i]
                audit += edit
                if edit == "D":
                    cost += 4
                    continue
                if faults[i] == "bad":
                    cost = 999
                cost += 3 * (faults[i] == "cut") + 3 * (edit == "R")
                role = role if edit == "K" else "assistant" if roles[-1:] == "u" else "user"
                lines, roles = [*lines, f"{role}:{text}"], roles + role[0]
            pairs = roles.removeprefix("s")
            if pairs == "ua" * (len(pairs) // 2) and (pairs or not roles):
                found.append((cost, audit, lines))
    return min(found)


def test_repairs_equal_trying_all_edits(spark):
    rng = random.Random(4)
    texts = ["Hello.", "Fine!", "And then", "", "  ", "Why?", "Yes."]
    talks = {c: [(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(texts)) for _ in range(rng.randint(1, 4))]
             for c in range(60)}
    rows = [(c, t, *turn, "x", 1) for c, turns in talks.items() for t, turn in enumerate(turns)]
    df = spark.createDataFrame(rows, TURNS).repartition(5)
    audits = conversations.audit_conversations(df).cache()
    found = {r["conv_id"]: r for r in audits.collect()}
    repaired = conversations.repair_conversations(df, audits)
    digests = {r["conv_id"]: r["repaired_sha256"] for r in conversations.digest_conversations(repaired).collect()}
    lines: dict = {}
    for r in sorted(repaired.collect(), key=lambda r: r["position"]):
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for c, turns in talks.items():
        cost, audit, expected = cheapest_repair(turns)
        assert (found[c]["cost"], found[c]["audit"], lines.get(c, [])) == (cost, audit, expected)
        if expected:
            assert digests[c] == hashlib.sha256("\n".join(expected).encode()).hexdigest()


def test_a_long_conversation_is_repaired_alike_in_one_or_many_chunks(spark):
    rng = random.Random(6)
    rows = [(1, None if i < 3 else i, rng.choice(["user", "assistant", "system", None]),
             rng.choice([f"Turn {i}.", f"Turn {i}", None, "Again."]), "x", 1) for i in range(3000)]
    df = spark.createDataFrame(rows, TURNS)
    whole = conversations.audit_conversations(df.coalesce(1)).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    try:
        chunks = conversations.cut_chunks(df)
        assert chunks.count() > 100
        assert conversations.audit_conversations(df).collect() == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_conversations_of_odd_rows(spark):
    empty = spark.createDataFrame([], TURNS)
    audits = conversations.audit_conversations(empty)
    assert audits.count() == 0 and conversations.repair_conversations(empty, audits).count() == 0
    rows = [(1, 4, "user", "Same.", "x", 1)] * 3 + [(1, 9, "assistant", "word " * 200_000 + ".", "x", 1), (None, 1, "user", "No.", "x", 1)]
    audit, = conversations.audit_conversations(spark.createDataFrame(rows, TURNS)).collect()
    assert audit.asDict() == {"conv_id": 1, "gaps": 4, "blank": 0, "duplicate": 2, "truncated": 0, "illegal": 2, "cost": 8,
                              "audit": "KDDK"}
