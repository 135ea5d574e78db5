"""Quality classifier: an additive model of lookup tables with pairwise terms.

Every text is described by a handful of shape features. Fitting goes round the
features in turn and boosts each with a shallow tree on what the others leave
unexplained; the trees of a feature add up to one lookup table over its bins.
Then the feature pairs with the largest remaining interaction get small tables
of their own. A score is the sum of the table entries a text falls into, so each
feature's part in it can be read off.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored
from farebox.llm.words import Words, shingle_sets, words_of
from farebox.operators.joins import broadcast_if_small

FEATURES = ["words", "word_length", "capitals", "digits", "symbols", "marks", "stops", "line_breaks",
            "same_as_previous", "different_words", "different_runs", "short_words"]
BINS = 32
_KINDS = np.zeros(256, np.uint8)  # 1 capitals, 2 digits, 3 symbols, 4 ! and ?, 5 . and comma, 6 line break
_KINDS[65:91], _KINDS[48:58] = 1, 2
_KINDS[list(b"#*$%&|<>~^_=+@{}[]\\/")] = 3
_KINDS[list(b"!?")], _KINDS[list(b".,;:")], _KINDS[10] = 4, 5, 6


def shape_features(words: Words) -> np.ndarray:
    """One row of ``FEATURES`` per text; texts without words get zeros."""
    n = words.counts.astype(float)
    some = np.maximum(n, 1)
    kinds = _KINDS[words.data]
    per_kind = [np.diff(np.searchsorted(np.flatnonzero(kinds == k), words.text_start)) for k in range(1, 7)]
    length = words.end - words.start
    before = np.concatenate([[0], np.cumsum(length)])
    letters = before[words.first[1:]] - before[words.first[:-1]]
    hashes, owner = words.hashes(), words.text_of_word
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    short = np.bincount(owner[length <= 2], minlength=len(n))
    single = np.diff(shingle_sets(words, 1)[1])
    runs = np.diff(shingle_sets(words, 3)[1])
    size = np.maximum(letters, 1)
    columns = [np.log1p(n), letters / some, *(k / size for k in per_kind[:5]), per_kind[5] / some,
               np.bincount(owner[same], minlength=len(n)) / some, single / some ** 0.9,
               runs / np.maximum(n - 2, 1), short / some]
    return np.where(n[:, None] > 0, np.stack(columns, axis=1), 0.0)


def text_features(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, features) per document; null texts count as empty."""
    def features(batches):
        for batch in batches:
            for at, to, found in words_of(batch.column(1)):
                values = shape_features(found).astype(np.float32)
                ends = np.arange(to - at + 1, dtype=np.int32) * len(FEATURES)
                yield pa.record_batch([batch.column(0).slice(at, to - at),
                                       pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))],
                                      ["id", "features"])
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(features, f"id {kind}, features array<float>")


@dataclass
class AdditiveModel:
    """``cuts[f]`` bound the bins of feature f; tables hold log-odds by bin or pair of bins."""

    base: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, f], "right") for f, c in enumerate(self.cuts)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row."""
        b = self.bins(x)
        total = np.full(len(x), self.base)
        for f, table in enumerate(self.tables):
            total += table[b[:, f]]
        for (f, g), table in self.pairs.items():
            total += table[b[:, f], b[:, g]]
        return 1 / (1 + np.exp(-total))


def _leaves(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Step per bin of a tree of ``depth`` levels over the ordered bins."""
    step = np.full(len(gradient), gradient.sum() / (weight.sum() + 1.0))
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = g ** 2 / (w + 1) + (gradient.sum() - g) ** 2 / (weight.sum() - w + 1)
        cut = int(np.argmax(gain)) + 1
        step[:cut] = _leaves(gradient[:cut], weight[:cut], depth - 1)
        step[cut:] = _leaves(gradient[cut:], weight[cut:], depth - 1)
    return step


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Best cut of a pair's bins into four: (gain over no cut, step per bin pair)."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def parts(a):
        low, left, top, all_ = a[:-1, :-1], a[:-1, -1:], a[-1:, :-1], a[-1, -1]
        return np.stack([low, left - low, top - low, all_ - left - top + low])
    steps = parts(g) / (parts(w) + 1.0)
    gain = (parts(g) * steps).sum(0)
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    out = np.empty_like(gradient)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = steps[:, i, j]
    return float(gain[i, j] - g[-1, -1] ** 2 / (w[-1, -1] + 1)), out


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 60, pairs: int = 6, rate: float = 0.2) -> AdditiveModel:
    """Boost lookup tables on rows ``x`` with labels ``y`` (0 or 1).

    Without rows the model gives 0.5; with one label only it leans to that label.
    """
    features = x.shape[1]
    model = AdditiveModel(float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))),
                          [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x)
                           else np.zeros(0) for f in range(features)], [], {})
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
    if not len(x):
        return model
    b, total = model.bins(x), np.full(len(x), model.base)

    def residual():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)
    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            r, w = residual()
            step = rate * _leaves(np.bincount(b[:, f], r, len(table)), np.bincount(b[:, f], w, len(table)), 2)
            table += step
            total += step[b[:, f]]

    def pair_tree(f, g):
        shape = len(model.tables[f]), len(model.tables[g])
        at, (r, w) = b[:, f] * shape[1] + b[:, g], residual()
        n = shape[0] * shape[1]
        return _quadrants(np.bincount(at, r, n).reshape(shape), np.bincount(at, w, n).reshape(shape))
    able = [p for p in combinations(range(features), 2) if all(len(model.tables[f]) > 1 for f in p)]
    chosen = sorted(able, key=lambda p: -pair_tree(*p)[0])[:pairs]
    model.pairs = {p: np.zeros((len(model.tables[p[0]]), len(model.tables[p[1]]))) for p in chosen}
    for _ in range(rounds if chosen else 0):
        for (f, g), table in model.pairs.items():
            step = rate * pair_tree(f, g)[1]
            table += step
            total += step[b[:, f], b[:, g]]
    return model


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_training_rows: int = 20_000, held_out_share: int = 5) -> DataFrame:
    """Score every text with a model fitted on labelled ones.

    Returns ``id_col``, ``held_out`` (crc32 of the id's text modulo
    ``held_out_share`` is 0: never trained on) and ``score`` (0 to 1, higher: label
    1 likelier). The model is fitted on at most ``max_training_rows`` labelled
    documents, those with the lowest id hash; only text features are inputs.

    Null and empty texts are scored like texts without words; null labels and ids
    are not trained on; repeated rows stay repeated; without labels every score
    is 0.5. Extra columns are not looked at.
    """
    found = stored(text_features(docs, id_col, text_col), "text-features").withColumn(
        "held_out", F.crc32(F.col("id").cast("string")) % held_out_share == 0)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("label in (0, 1)")
    sample = (found.where("not held_out").join(known, "id").select("id", "features", "label")
              .orderBy(F.xxhash64("id"), "id").limit(max_training_rows).toArrow())
    x = np.array(sample["features"].combine_chunks().flatten(), np.float64).reshape(-1, len(FEATURES))
    model = fit(x, np.array(sample["label"], np.float64))

    def score(batches):
        for batch in batches:
            values = np.array(batch.column(1).flatten(), np.float64).reshape(-1, len(FEATURES))
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(model.score(values))],
                                  ["id", "held_out", "score"])
    kind = docs.schema[id_col].dataType.simpleString()
    return found.mapInArrow(score, f"id {kind}, held_out boolean, score double").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, labels: DataFrame, cut: float = 0.3, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those scored below ``cut``; rows without an id stay."""
    low = stored(score_quality(docs, labels, id_col=id_col, **options).where(F.col("score") < cut)
                 .select(id_col).distinct(), "low-quality")
    return docs.join(broadcast_if_small(low), id_col, "left_anti").select(*docs.columns)
