"""Quality rules with n-gram language models of the corpus itself.

A text's perplexity is that of its words under the Kneser-Ney word-pair model of all other texts
(``word_model``), which grows with the corpus. It tells prose from words in an order
that nobody writes.

A second model judges spelling. Spark counts the character 4-grams of all texts by
language. From the counts, a modified Kneser-Ney model is estimated per language and
kept in sorted arrays: grams in ascending order with their log probabilities, found by
rank. It tells prose from junk in both directions: garbled text is hard to predict,
repetitive text too easy. For it, characters are reduced to 64 classes (letters a to z, one class
each for capitals, digits, spaces and line breaks, some for punctuation and for all
other letters).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored
from farebox.llm.word_model import Squeezed, discounts, word_losses
from farebox.llm.words import Words, shingle_sets, window_hashes, words_of

_CLASS = np.zeros(256, np.uint8)
_CLASS[:33] = 1
_CLASS[10] = 2
_CLASS[33:128] = 31 + np.arange(95) % 17
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123] = 3, 4, np.arange(5, 31)
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
WINDOW = 5
# Half the width of a perplexity band, in robust standard deviations.
BAND_WIDTH = 6.0
# Variance of a word's loss, by character: what chance adds to a text's mean is this over its characters.
WORD_VARIANCE = 4.0
# Characters scored together, and how much harder than usual they must be for a language's model
# before the other languages are tried.
STRETCH = 256
HARD = 1.1


def character_classes(data: np.ndarray, text_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of every character and the first character of each text (last entry: the end).

    A run of one mark or space counts as one character: its rest is easy to predict
    and would hide how odd it is where it stands.
    """
    lead = (data & 0xC0) != 0x80
    classes = _CLASS[data]
    wide = np.flatnonzero(data >= 0xC0)
    after = data[np.minimum(wide + 1, len(data) - 1)]
    classes[wide] = 48 + (data[wide] * np.uint8(7) + after * np.uint8(13)) % 16
    classes, first = classes[lead], np.searchsorted(np.flatnonzero(lead), text_start)
    kept = np.ones(len(classes), bool)
    kept[1:] = (classes[1:] != classes[:-1]) | ((classes[1:] > 2) & (classes[1:] < 31)) | (classes[1:] > 47)
    kept[first[first < len(classes)]] = True
    return classes[kept], np.concatenate([[0], np.cumsum(kept)])[first]


def grams_of(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The 4-gram that ends at each character; class 0 stands before a text's start."""
    grams = classes.astype(np.uint32)
    place = np.full(len(classes), 3, np.uint8)
    for k in (2, 1, 0):  # characters with fewer than three before them in their text
        at = first[:-1] + k
        place[at[at < first[1:]]] = k
    for back in (1, 2, 3):
        older = np.zeros(len(classes), np.uint32)
        older[back:] = classes[:-back]
        grams |= np.where(place >= back, older, 0).astype(np.uint32) << np.uint32(6 * back)
    return grams


def count_grams(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """(lang, gram, n): how often each 4-gram occurs in the texts of a language."""
    def counts(batches):
        held: dict[str | None, list] = {}

        def merged(parts):
            grams, n = (np.concatenate(x) for x in zip(*parts, strict=True))
            grams, where = np.unique(grams, return_inverse=True)
            return grams, np.bincount(where, n).astype(np.int64)
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for at, to, words in words_of(batch.column(1)):
                if not len(words.data):
                    continue
                classes, first = character_classes(words.data, words.text_start)
                grams = grams_of(classes, first)
                own = langs[at:to]
                for lang in dict.fromkeys(own):
                    mine = np.repeat(own == lang if lang is not None else np.equal(own, None), np.diff(first))
                    parts = held.setdefault(lang, [])
                    parts.append(np.unique(grams[mine], return_counts=True))
                    if len(parts) >= 32:
                        held[lang] = [merged(parts)]
        for lang, parts in held.items():
            grams, n = merged(parts)
            yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int32)),
                                   pa.array(n)], ["lang", "gram", "n"])
    return (docs.select(F.col(lang_col).cast("string"), text_col)
            .mapInArrow(counts, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def _discounted(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts less the modified Kneser-Ney discounts, and the discounts taken."""
    cut = discounts(counts)[np.minimum(counts, 3)]
    return counts - cut, cut


@dataclass
class GramModel(Squeezed):
    """Log probabilities of the seen 4-grams in ascending order, and what unseen ones fall back to.

    ``followers[c]`` has a bit per class seen after context c, ``start[c]`` the
    place of the context's first gram. ``usual`` is the mean loss per character of
    the texts it was made from.
    """

    start: np.ndarray
    followers: np.ndarray
    seen: np.ndarray
    backoff: np.ndarray
    lower: np.ndarray
    usual: float

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        context, bit = grams >> np.uint32(6), np.uint64(1) << (grams & np.uint32(63)).astype(np.uint64)
        after = self.followers[context]
        place = self.start[context] + np.bitwise_count(after & (bit - np.uint64(1)))
        known = (after & bit) != 0
        out = self.seen[np.where(known, place, 0)]
        rest = np.flatnonzero(~known)
        out[rest] = self.backoff[context[rest]] + self.lower[grams[rest] & np.uint32(0x3FFFF)]
        return out


def estimate(grams: np.ndarray, counts: np.ndarray) -> GramModel:
    """Modified Kneser-Ney estimates from ascending distinct grams and their counts."""
    lower = np.full(64, 1 / 64)
    for order in (1, 2, 3):  # lower orders count the different classes seen before a gram
        size = 64 ** order
        kinds = np.unique(grams & np.uint32(64 ** (order + 1) - 1))
        seen_before = np.bincount(kinds & np.uint32(size - 1), minlength=size)
        kept, cut = (x.reshape(-1, 64) for x in _discounted(seen_before))
        total = seen_before.reshape(-1, 64).sum(1, keepdims=True)
        below = np.tile(lower.reshape(-1, 64), (len(total) // max(1, len(lower) // 64), 1))
        share = np.where(total > 0, (kept + cut.sum(1, keepdims=True) * below) / np.maximum(total, 1), below)
        lower = share.ravel()
    kept, cut = _discounted(counts)
    context = grams >> np.uint32(6)
    total = np.bincount(context, counts, 64 ** 3)
    backoff = np.where(total > 0, np.bincount(context, cut, 64 ** 3) / np.maximum(total, 1), 1.0)
    seen = kept / total[context] + backoff[context] * lower[grams & np.uint32(0x3FFFF)]
    followers = np.zeros(64 ** 3, np.uint64)
    np.bitwise_or.at(followers, context, np.uint64(1) << (grams & np.uint32(63)).astype(np.uint64))
    return GramModel(np.searchsorted(context, np.arange(64 ** 3)).astype(np.int32), followers,
                     np.log(seen).astype(np.float32), np.log(np.maximum(backoff, 1e-9)).astype(np.float32),
                     np.log(lower).astype(np.float32), -float(np.average(np.log(seen), weights=counts)))


def train_models(counts: DataFrame) -> dict[str | None, GramModel]:
    """One model per language; each has at most 64**4 grams."""
    def packed(table: pa.Table) -> pa.Table:
        order = np.argsort(table["gram"].to_numpy())
        return pa.table({"lang": table["lang"][:1],
                         "grams": pa.array([table["gram"].to_numpy()[order].astype(np.uint32).tobytes()], pa.binary()),
                         "counts": pa.array([table["n"].to_numpy()[order].tobytes()], pa.binary())})
    rows = counts.groupBy("lang").applyInArrow(packed, "lang string, grams binary, counts binary").collect()
    return {r["lang"]: estimate(np.frombuffer(r["grams"], np.uint32), np.frombuffer(r["counts"], np.int64))
            for r in rows}


def text_losses(grams: np.ndarray, first: np.ndarray, langs: np.ndarray, models: dict[str | None, GramModel]) -> np.ndarray:
    """Mean loss per character of each text, 0 for empty ones.

    A stretch that is hard for the text's own language counts with the language
    that predicts it best, so a text that changes language isn't taken for junk.
    """
    n = np.diff(first)
    if not len(grams):
        return np.zeros(len(n))
    text = np.repeat(np.arange(len(n)), n)
    begin = np.flatnonzero((np.arange(len(grams)) - first[:-1][text]) % STRETCH == 0)
    size, text = np.diff(np.append(begin, len(grams))), text[begin]

    def score(model, chosen):
        losses = -model.log_probabilities(grams[np.repeat(chosen, size)])
        return np.add.reduceat(losses, np.cumsum(size[chosen]) - size[chosen], dtype=np.float64)
    own, loss, hard = langs[text], np.zeros(len(size)), np.zeros(len(size), bool)
    for lang in dict.fromkeys(own):
        chosen = own == lang if lang is not None else np.equal(own, None)
        loss[chosen] = score(models[lang], chosen)
        hard |= chosen & (loss > HARD * models[lang].usual * size)
    if hard.any():
        for model in models.values():
            loss[hard] = np.minimum(loss[hard], score(model, hard))
    return np.bincount(text, loss, len(n)) / np.maximum(n, 1)


def repeated_words(words: Words, size: int = WINDOW) -> np.ndarray:
    """Per text, the words inside ``size``-word windows that occur twice or more in it."""
    out = np.zeros(len(words.counts), np.int64)
    distinct = np.diff(shingle_sets(words, size, lower=False)[1])
    hashes = words.hashes()
    for t in np.flatnonzero((words.counts >= size) & (distinct < words.counts - size + 1)):
        windows = window_hashes(hashes[words.first[t]:words.first[t + 1]], size)
        _, where, n = np.unique(windows, return_inverse=True, return_counts=True)
        edge = np.zeros(len(windows) + size, np.int64)
        again = np.flatnonzero(n[where] > 1)
        np.add.at(edge, again, 1)
        np.add.at(edge, again + size, -1)
        out[t] = (np.cumsum(edge) > 0).sum()
    return out


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def text_rules(words: Words) -> dict[str, np.ndarray]:
    """The counts that the base rules look at, per text."""
    lead = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    length = np.concatenate([[0], np.cumsum(lead[words.end] - lead[words.start])])
    cuts = words.text_start
    return {"n_words": words.counts, "word_chars": np.diff(length[words.first]),
            "n_symbols": np.diff(np.searchsorted(np.flatnonzero(_SYMBOL[words.data]), cuts)),
            "n_dup_lines": np.array([repeated_lines(words.data[a:b].tobytes())
                                     for a, b in zip(cuts[:-1], cuts[1:], strict=True)], np.int64),
            "n_repeat_words": repeated_words(words)}


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                least_words: int = 10, most_repeated: int = 20, band_width: float = BAND_WIDTH) -> DataFrame:
    """Count, score and judge every text.

    Returns ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer than
    ``least_words`` words, or more than ``most_repeated`` percent of them in
    repeated windows), ``kept``, ``lang`` and ``log_perplexity`` (of the words, per
    character). A text that passes is kept if its spelling loss lies in its language's
    band: the median of the texts that pass, and ``band_width`` times their robust spread
    to either side, wider for short texts, whose mean varies more. Its log perplexity has
    such a bound above only, because copies of other texts are easy to predict.

    Null and empty texts have no words and fail; texts without a language share a
    model; repeated rows stay repeated; extra columns are not looked at; an empty
    table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                       F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    models = docs.sparkSession.sparkContext.broadcast(train_models(count_grams(docs, "text", "lang")))

    def scores(batches):
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for at, to, words in words_of(batch.column(2)):
                columns = text_rules(words)
                loss, n = np.zeros(to - at), np.zeros(to - at, np.int64)
                if len(words.data):
                    classes, first = character_classes(words.data, words.text_start)
                    grams, n = grams_of(classes, first), np.diff(first)
                    loss = text_losses(grams, first, langs[at:to], models.value)
                yield pa.record_batch(
                    [batch.column(0).slice(at, to - at), batch.column(1).slice(at, to - at)]
                    + [pa.array(v.astype(np.int64)) for v in columns.values()]
                    + [pa.array(n), pa.array(loss), batch.column(3).slice(at, to - at)],
                    ["id", "lang", *columns, "n_chars", "spelling_loss", "text_hash"])
    kind = docs.schema["id"].dataType.simpleString()
    scored = docs.mapInArrow(
        scores, f"id {kind}, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                "n_repeat_words long, n_chars long, spelling_loss double, text_hash long")
    scored = stored(scored.join(word_losses(docs, "text_hash", "text"), "text_hash", "left").withColumn(
        "log_perplexity", F.coalesce(F.col("word_loss") / F.greatest(F.col("word_chars") + F.col("n_words"), F.lit(1)), F.lit(0.0)))
        .drop("text_hash", "word_loss"), "scored-texts")
    scored = scored.withColumn("base_failed", (F.col("n_words") < least_words)
                               | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75], 10_000).alias(q)
                 for c, q in (("spelling_loss", "q"), ("log_perplexity", "w"))]
    bands = scored.where("not base_failed").groupBy(F.col("lang").alias("l")).agg(*quartiles)
    chance = 1 / F.greatest("n_chars", F.lit(1))
    spread = F.sqrt(F.pow((F.col("q")[2] - F.col("q")[0]) / 1.35, 2) + chance)
    above = F.sqrt(F.pow((F.col("w")[2] - F.col("w")[1]) / 0.675, 2) + WORD_VARIANCE * chance)
    inside = ((F.abs(F.col("spelling_loss") - F.col("q")[1]) <= band_width * spread)
              & (F.col("log_perplexity") - F.col("w")[1] <= band_width * above))
    return (scored.join(F.broadcast(bands), F.col("lang").eqNullSafe(F.col("l")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "kept", "lang", "log_perplexity"))
