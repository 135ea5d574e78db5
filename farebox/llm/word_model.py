"""Kneser-Ney model of word pairs over a whole corpus, held in parts by hash range.

After a word v, w has the modified Kneser-Ney probability

    (c(vw) - D(c(vw)) + mass(v) q(w)) / c(v)

where D are the discounts of pairs seen once, twice and more often, mass(v) is what they
took from all pairs of v, and q(w) is the share of different pairs that end in w. A text
is judged by what the other texts say: its own words are taken out of the counts first,
or text that is like nothing else would predict itself.

The counts grow with the corpus, so they are never brought together. Texts send the hash
of every pair to the range that its first word belongs to, where one sorted array holds all
pairs of that word, and get back their share of the loss. Two things keep ranges even:

* A frequent word's pairs are dealt to as many ranges as it needs, by their second word.
  c(v) then comes from the table of frequent words, and mass(v) from the range's share of pairs.
* Frequent pairs are not sent at all: their counts are in a table too.

The tables have ``SLOTS`` slots of hashes. A word or pair counts as frequent only if nearly
all of its slot is its own. q(w) is that of w's slot, from sketches of the pairs that end there.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import Words, mix, words_of

SLOTS = 1 << 20
# Registers of a slot's sketch, which tells how many different pairs end in the slot's words.
REGISTERS = 16
# A word or pair is frequent if its slot holds this many times the mean, and at least ``LEAST_FREQUENT``.
FREQUENT, LEAST_FREQUENT = 64, 4096
# Hashes of first words keep so many bits more than the corpus's number of words has, and those of second words more
# than the pairs of one range of a first word. Packs number their texts with TEXT_BITS.
SPARE_BITS, TEXT_BITS = 4, 15
PACK_WORDS = 1 << 21
RANGE_WORDS = 1 << 21
# Logarithms of q are sent in steps of a half, from ``-TOP_SHARE`` on, and losses come back in ``LOSS_STEPS`` to one.
STEPS, TOP_SHARE, LOSS_STEPS = 2, 8, 1024
_U64 = np.uint64
_BEFORE_TEXT = _U64(0x5851F42D4C957F2D)


def model_words(words: Words) -> Words:
    """The words, with every character of scripts written without spaces a word of its own."""
    data = words.data
    after = data[np.minimum(np.arange(1, len(data) + 1), len(data) - 1)] if (data >= 0xE0).any() else data
    alone = ((data >= 0xE3) & (data <= 0xE9)) | (data == 0xF0) | ((data == 0xE0) & (after >= 0xB8) & (after < 0xBC))
    alone |= (data == 0xE1) & ((after <= 0x82) | (after == 0x9E) | (after == 0x9F))
    at = np.flatnonzero(alone)
    if not len(at):
        return words
    ends = at + np.where(data[at] == 0xF0, 4, 3)
    start = np.unique(np.concatenate([words.start, at, np.setdiff1d(ends, words.end)]))
    end = np.unique(np.concatenate([words.end, ends, np.setdiff1d(at, words.start)]))
    return Words(data, words.text_start, start, end, np.searchsorted(start, words.text_start))


def squeeze(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, all first bytes first, then all second ones."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize).T
    return len(values).to_bytes(4, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unsqueeze(data: bytes, kind: type | np.dtype) -> np.ndarray:
    n, width = int.from_bytes(data[:4], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[4:], n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


class Squeezed:
    """Pickles its arrays compressed: every machine keeps what is broadcast on its disk."""

    def __getstate__(self) -> dict:
        return {name: (value.dtype.str, squeeze(value)) if isinstance(value, np.ndarray) else value
                for name, value in vars(self).items()}

    def __setstate__(self, state: dict):
        for name, value in state.items():
            setattr(self, name, unsqueeze(value[1], np.dtype(value[0])) if isinstance(value, tuple) else value)


@dataclass
class CorpusCounts(Squeezed):
    """What all tasks know of the corpus: its size and the counts per slot of hashes."""

    texts: int
    words: np.ndarray
    pairs: np.ndarray
    endings: np.ndarray
    least_frequent: int = LEAST_FREQUENT

    @cached_property
    def n_words(self) -> int:
        return int(self.words.sum())

    @cached_property
    def frequent(self) -> int:
        """Words and pairs above this count are frequent."""
        return max(self.least_frequent, FREQUENT * self.n_words // SLOTS)

    @cached_property
    def ending_share(self) -> np.ndarray:
        """q: the share of different pairs that end in a slot's words."""
        return np.maximum(self.endings, 1) / max(1.0, self.endings.sum())

    @property
    def bits(self) -> tuple[int, int]:
        """Bits of a first and of a second word in the key of a pair."""
        second = self.frequent.bit_length() + SPARE_BITS
        return min(63 - second, self.n_words.bit_length() + SPARE_BITS), second


def slot_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> _U64(44)).astype(np.int64)


def pair_hashes(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word, word before it, their pair, whether it opens its text), all but the last as hashes."""
    hashes = words.hashes()
    before, opens = np.roll(hashes, 1), np.zeros(len(hashes), bool)
    opens[words.first[:-1][words.counts > 0]] = True
    before[opens] = _BEFORE_TEXT
    return hashes, before, mix(before * _U64(0xD6E8FEB86659FD93) + hashes), opens


def distinct_in(registers: np.ndarray) -> np.ndarray:
    """Estimated number of different entries of HyperLogLog sketches, one per row."""
    rough = 0.673 * REGISTERS ** 2 / np.exp2(-registers.astype(np.float32)).sum(1)
    empty = (registers == 0).sum(1)
    few = REGISTERS * np.log(REGISTERS / np.maximum(empty, 1))
    return np.where((empty > 0) & (rough <= 2.5 * REGISTERS), few, rough)


def corpus_counts(docs: DataFrame, text_col: str, least_frequent: int = LEAST_FREQUENT) -> CorpusCounts:
    """Count the words and pairs of all texts by slot. The tables have the same size for every corpus."""
    piece = 1 << 14

    def count(batches):
        n, pairs = np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64)
        registers, texts = np.zeros(SLOTS * REGISTERS, np.uint8), 0
        for batch in batches:
            for _, _, words in words_of(batch.column(0)):
                words = model_words(words)
                if not len(words.start):
                    continue
                hashes, _, pair, opens = pair_hashes(words)
                slots, texts = slot_of(hashes), texts + int(opens.sum())
                n += np.bincount(slots, minlength=SLOTS)
                pairs += np.bincount(slot_of(pair), minlength=SLOTS)
                rest = pair >> _U64(4) | _U64(1 << 40)
                rank = np.bitwise_count((rest & (~rest + _U64(1))) - _U64(1)) + np.uint8(1)
                np.maximum.at(registers, slots * REGISTERS + (pair & _U64(REGISTERS - 1)).astype(np.int64), rank)
        yield pa.record_batch([pa.array(["texts"]), pa.array([0], pa.int32()),
                               pa.array([squeeze(np.array([texts]))], pa.binary())], ["kind", "part", "counts"])
        for kind, table in (("words", n), ("pairs", pairs), ("endings", registers)):
            for part, own in enumerate(table.reshape(SLOTS // piece, -1)):  # in pieces, so that many tasks add them up
                if own.any():
                    yield pa.record_batch([pa.array([kind]), pa.array([part], pa.int32()),
                                           pa.array([squeeze(own)], pa.binary())], ["kind", "part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        if table["kind"][0].as_py() == "endings":
            total = np.zeros(piece * REGISTERS, np.uint8)
            for c in table["counts"]:
                np.maximum(total, unsqueeze(c.as_py(), np.uint8), out=total)
            total = distinct_in(total.reshape(piece, REGISTERS)).astype(np.int64)
        else:
            total = sum(unsqueeze(c.as_py(), np.int64) for c in table["counts"])
        return pa.table({"kind": table["kind"][:1], "part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})
    found = {kind: np.zeros(SLOTS, np.int64) for kind in ("texts", "words", "pairs", "endings")}
    schema = "kind string, part int, counts binary"
    for row in docs.select(text_col).mapInArrow(count, schema).groupBy("kind", "part").applyInArrow(add, schema).collect():
        own = np.frombuffer(row["counts"], np.int64)
        found[row["kind"]][row["part"] * piece:row["part"] * piece + len(own)] = own
    return CorpusCounts(int(found.pop("texts")[0]), **found, least_frequent=least_frequent)


def discounts(counts: np.ndarray) -> np.ndarray:
    """The modified Kneser-Ney discounts of things seen 0, 1, 2 and more times."""
    n1, n2, n3, n4 = (max(1, int((counts == k).sum())) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    steps = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(steps, [0, 0.1, 0.1, 0.1], [0, 0.9, 1.9, 2.9])


def pairs_of(words: Words, corpus: CorpusCounts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(key, q, text) of every pair that ranges judge, and the part of each text's loss that the tables tell.

    A key has the first word in its upper bits, the last of which tells whether the word is frequent.
    """
    hashes, before, pair, opens = pair_hashes(words)
    text = words.text_of_word
    slots, n_texts = slot_of(hashes), len(words.counts)
    count_before = np.where(opens, corpus.texts, corpus.words[slot_of(before)])
    count_pair, split = corpus.pairs[slot_of(pair)], count_before > corpus.frequent
    loss = np.zeros(n_texts)
    for counts, values, chosen, sign in ((count_before, before, split, 1),
                                         (count_pair, pair, split & (count_pair > corpus.frequent), -1)):
        at = np.flatnonzero(chosen)
        if len(at):
            own, first, times = np.unique(mix(values[at] + text[at].astype(np.uint64)), return_index=True, return_counts=True)
            of = at[first]
            # A text that holds nearly all of them leaves too little to tell; one is the least.
            loss += np.bincount(text[of], sign * times * np.log(np.maximum(counts[of] - times, 1)), n_texts)
    sent = ~(split & (count_pair > corpus.frequent))
    before, hashes, slots, split, count_before = (x[sent] for x in (before, hashes, slots, split, count_before))
    ranges = np.where(split, count_before // corpus.frequent + 1, 1).astype(np.uint64)
    first_bits, second_bits = corpus.bits
    second = mix(hashes)
    first = mix(before + second % ranges * _U64(0x9E3779B97F4A7C15)) >> _U64(64 - first_bits)
    first = first & ~_U64(1) | split.astype(np.uint64)
    share = np.log(corpus.ending_share[slots] * ranges)
    return (first << _U64(second_bits) | second >> _U64(64 - second_bits),
            np.clip(np.round(STEPS * (TOP_SHARE - share)), 0, 255).astype(np.uint8), text[sent], loss)


def packed(keys: np.ndarray, share: np.ndarray, text: np.ndarray, ranges: int, key_bits: int) -> list[tuple[int, list[bytes]]]:
    """By range: [keys, their texts, times in the text, q of each different key], each key once per text, in ascending order."""
    order = np.argsort(keys, kind="stable")  # texts come in ascending order
    keys, text = keys[order], text[order]
    fresh = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])])[:len(keys)])
    times = np.diff(np.append(fresh, len(keys))).astype(np.uint32)
    keys, text, share = keys[fresh], text[fresh].astype(np.uint16), share[order[fresh]]
    cuts = np.searchsorted(keys, np.array([(r << key_bits) // ranges for r in range(ranges)] + [1 << key_bits], np.uint64))
    return [(r, [squeeze(np.diff(keys[a:b], prepend=_U64(0))), squeeze(text[a:b]), squeeze(times[a:b]),
                 squeeze(share[a:b][changes(keys[a:b])])])
            for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    return np.concatenate([[True], values[1:] != values[:-1]])


def _sums(groups: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """For every entry, the sum of each of ``values`` over the entries of its group."""
    _, where = np.unique(groups, return_inverse=True)
    return [np.bincount(where, v)[where] for v in values]


def range_losses(packs: list[tuple[bytes, bytes, bytes, bytes]], second_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For the packs of one range: (texts, loss of each) by the counts of all other texts.

    A first word whose pairs are cut by the range's edge is judged by those on either side.
    """
    keys = [np.cumsum(unsqueeze(p[0], np.uint64), dtype=np.uint64) for p in packs]
    steps = [unsqueeze(p[3], np.uint8)[np.cumsum(changes(k)) - 1] for p, k in zip(packs, keys, strict=True)]
    cuts = np.cumsum([0, *map(len, keys)])
    order = np.argsort(np.concatenate(keys), kind="stable")
    keys = np.concatenate(keys)[order]
    text = np.concatenate([unsqueeze(p[1], np.uint16) for p in packs])
    times = np.concatenate([unsqueeze(p[2], np.uint32) for p in packs]).astype(np.int64)[order]
    share = np.exp(TOP_SHARE - np.concatenate(steps)[order] / STEPS)
    fresh = changes(keys)
    pair = np.cumsum(fresh) - 1
    total = np.bincount(pair, times).astype(np.int64)
    cut = discounts(total)
    taken = cut[np.minimum(total, 3)]
    first = keys >> _U64(second_bits)
    word = np.cumsum(changes(first)) - 1
    count, mass = np.bincount(word, times), np.bincount(word[fresh], taken)
    others = total[pair] - times
    # What the text itself adds to its first words' counts and masses.
    pack = np.searchsorted(cuts, order, "right") - 1
    own, own_mass = _sums((word << 32) + (pack << TEXT_BITS) + text[order], times, taken[pair] - cut[np.minimum(others, 3)])
    # Where no other text has the first word, only q is left.
    mass = np.maximum(mass[word] - own_mass, cut[1])
    chance = others - cut[np.minimum(others, 3)] + mass * share
    loss = np.empty(len(keys))
    loss[order] = times * (np.where((first & _U64(1)) == 1, 0, np.log(np.maximum(count[word] - own, mass))) - np.log(chance))
    out = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        sums = np.bincount(text[a:b], loss[a:b])
        seen = np.unique(text[a:b])
        out.append((seen, sums[seen]))
    return out


def word_losses(docs: DataFrame, key_col: str, text_col: str, least_frequent: int = LEAST_FREQUENT) -> DataFrame:
    """(``key_col``, word_loss): the loss of each text, all its words together.

    ``key_col`` is a long that tells different texts apart; equal texts give one row.
    Texts without words have a loss of 0 or no row. Words and pairs found more than
    ``least_frequent`` times may be judged by the tables of frequent ones.
    """
    corpus = corpus_counts(docs, text_col, least_frequent)
    ranges = corpus.n_words // RANGE_WORDS + 1
    (first_bits, second_bits), shared = corpus.bits, docs.sparkSession.sparkContext.broadcast(corpus)

    def send(batches):
        pack, held, texts, n = TaskContext.get().partitionId() << 32, [], [], 0

        def rows():
            *pairs, loss = (np.concatenate(x) for x in zip(*held, strict=True))
            found, ids = packed(*pairs, ranges, first_bits + second_bits), np.concatenate(texts)
            found.insert(0, (-1, [squeeze(ids), b"", squeeze(loss), b""]))
            # The list of a pack's texts travels with one of the ranges.
            return pa.record_batch(
                [pa.array([r if r >= 0 else pack % ranges for r, _ in found], pa.int32()),
                 pa.array([pack] * len(found), pa.int64()), pa.array([r < 0 for r, _ in found]),
                 *[pa.array([p[k] for _, p in found], pa.binary()) for k in range(4)]],
                ["range", "pack", "is_list", "keys", "texts", "times", "shares"])
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for at, to, words in words_of(batch.column(1)):
                if not len(words.start):
                    continue
                words = model_words(words)
                for a in range(0, to - at, 1 << TEXT_BITS):  # a slice of very short texts fills several packs
                    b = min(to - at, a + (1 << TEXT_BITS))
                    if held and (n > PACK_WORDS or sum(map(len, texts)) + b - a > 1 << TEXT_BITS):
                        yield rows()
                        pack, held, texts, n = pack + 1, [], [], 0
                    low, high = words.first[a], words.first[b]
                    part = Words(words.data, words.text_start[a:b + 1], words.start[low:high], words.end[low:high],
                                 words.first[a:b + 1] - low)
                    if low < high:
                        keys, share, text, loss = pairs_of(part, shared.value)
                        held.append((keys, share, text + sum(map(len, texts)), loss))
                        texts.append(ids[at + a:at + b])
                        n += high - low
        if held:
            yield rows()

    def judge(table: pa.Table) -> pa.Table:
        lists = table.filter(table["is_list"])
        rest = table.filter(pc.invert(table["is_list"]))
        packs = list(zip(*(rest[c].to_pylist() for c in ("keys", "texts", "times", "shares")), strict=True))
        found = range_losses(packs, second_bits) if packs else []
        texts = [squeeze(np.diff(t, prepend=0).astype(np.uint16)) for t, _ in found]
        losses = [squeeze(np.round(LOSS_STEPS * x).astype(np.int64)) for _, x in found]
        return pa.table({
            "pack": pa.array([*lists["pack"].to_pylist(), *rest["pack"].to_pylist()], pa.int64()),
            "ids": pa.array([*lists["keys"].to_pylist(), *[None] * len(found)], pa.binary()),
            "texts": pa.array([None] * len(lists) + texts, pa.binary()),
            "losses": pa.array(lists["times"].to_pylist() + losses, pa.binary())})

    def gather(table: pa.Table) -> pa.Table:
        at = next(i for i, x in enumerate(table["ids"].to_pylist()) if x is not None)
        ids = unsqueeze(table["ids"][at].as_py(), np.int64)
        total = unsqueeze(table["losses"][at].as_py(), np.float64).copy()
        for texts, losses in zip(table["texts"].to_pylist(), table["losses"].to_pylist(), strict=True):
            if texts is not None:
                total[np.cumsum(unsqueeze(texts, np.uint16), dtype=np.int64)] += unsqueeze(losses, np.int64) / LOSS_STEPS
        return pa.table({"key": ids, "word_loss": total})
    return (docs.select(key_col, text_col)
            .mapInArrow(send, "range int, pack long, is_list boolean, keys binary, texts binary, times binary, shares binary")
            .groupBy("range").applyInArrow(judge, "pack long, ids binary, texts binary, losses binary")
            .groupBy("pack").applyInArrow(gather, "key long, word_loss double")
            .groupBy(F.col("key").alias(key_col)).agg(F.avg("word_loss").alias("word_loss")))
