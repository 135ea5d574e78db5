"""Exact token counts of every prefix of a text, for tokenizers that mark word ends.

Stored counts answer how many tokens a text has, how many its first characters
have, and how much of it fits a budget, without encoding anything again.

Words never share tokens, so a text's counts are those of its words added up. In a
word, counts follow from shorter prefixes: the last token of a prefix is the one
token that ends there and stays apart from the last token of what precedes it; the
prefix has one token more than what precedes it. Two neighbouring tokens stay apart
if no merge across their border gets its turn while both its halves exist.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from farebox.llm.words import text_column

SLICE_BYTES = 1 << 20
NEVER = 1 << 60
DECIDED_BITS = 20
# What stands between spaces is kept from earlier texts; more of it is forgotten and counted again.
MAX_KNOWN = 600_000


def slices(texts: pa.LargeStringArray) -> Iterator[pa.LargeStringArray]:
    """The texts in runs of about ``SLICE_BYTES``; a single text is never cut."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE_BYTES, "right"))
        to = min(max(to, at + 1), len(texts))
        yield texts.slice(at, to - at)
        at = to


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable characters of Latin-1 stand for themselves, other bytes follow from 256 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class SortedMap:
    """Integer keys in a sorted array with a value each; keys that are not in it give ``missing``."""

    def __init__(self, found: dict[int, int], missing: int):
        self.keys = np.array([*sorted(found), np.iinfo(np.int64).max], np.int64)
        self.values = np.array([*(found[k] for k in sorted(found)), missing], np.int64)
        self.missing = missing

    def get(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.values[at], self.missing)


class Merges:
    """A byte-pair vocabulary as arrays: which tokens end where, and which can be neighbours.

    While a token is merged from its symbols, ever larger parts stand at its edges.
    ``left`` and ``right`` list them for each token, with the merge that ends each one.
    """

    def __init__(self, merges: list, end: str):
        pairs = [tuple(m if isinstance(m, list) else m.split(" ")) for m in merges]
        symbols = byte_symbols()
        tokens = [*symbols, *(s + end for s in symbols), *(a + b for a, b in pairs)]
        ids = {t: i for i, t in enumerate(tokens)}
        if len(ids) < len(tokens):
            raise ValueError("two merges give the same token")
        self.pair_ranks = SortedMap({ids[a] << 32 | ids[b]: r for r, (a, b) in enumerate(pairs)}, NEVER)

        edges = [([(i, NEVER)], [(i, NEVER)]) for i in range(len(tokens))]
        for r, (a, b) in enumerate(pairs):
            a, b, whole = ids[a], ids[b], 2 * len(symbols) + r
            edges[whole] = ([*edges[a][0][:-1], (a, r), (whole, NEVER)], [*edges[b][1][:-1], (b, r), (whole, NEVER)])
        self.left, self.right = (np.array([e for of in edges for e in of[side]], np.int64).T for side in (0, 1))
        self.left_start, self.right_start = (
            np.cumsum([0, *(len(of[side]) for of in edges[:-1])]) for side in (0, 1))

        # Tokens read backwards: which bytes can stand before those read so far, and which tokens begin there.
        byte_of = {s: b for b, s in enumerate(symbols)}
        states, steps, begins = {"": 0}, {}, {}
        for i, token in enumerate(tokens):
            closed = token.endswith(end) and token != end
            body = token.removesuffix(end) if closed else token
            for at in range(len(body) - 1, -1, -1):
                steps[states[body[at + 1:]] << 8 | byte_of[body[at]]] = states.setdefault(body[at:], len(states))
            begins[states[body], int(closed)] = i
        self.steps = SortedMap(steps, -1)
        self.token_at = np.full((2, len(states)), -1)
        for (state, closed), i in begins.items():
            self.token_at[closed, state] = i
        self.decided = np.full(1 << DECIDED_BITS, -1)

    def stay_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each two tokens, side by side, are left alone by all merges across their border.

        Recent decisions are remembered, as the same pairs come again and again.
        """
        pair = first << 20 | second
        slot = (pair * 0x9E3779B97F4A7C1 >> 20) & ((1 << DECIDED_BITS) - 1)
        held = self.decided[slot]
        unknown = np.flatnonzero(held >> 1 != pair)
        if len(unknown):
            apart = self._decide(first[unknown], second[unknown])
            held[unknown] = pair[unknown] << 1 | apart
            self.decided[slot[unknown]] = held[unknown]
        return held & 1 == 1

    def _decide(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        apart = np.ones(len(first), bool)
        open_ = np.arange(len(first))
        i, j = self.right_start[first], self.left_start[second]
        while len(open_):
            (a, a_until), (b, b_until) = self.right[:, i], self.left[:, j]
            rank = self.pair_ranks.get(a << 32 | b)
            merged = (rank < a_until) & (rank <= b_until)  # of two equal merges the left one goes first
            apart[open_[merged]] = False
            on = ~merged & ((a_until != NEVER) | (b_until != NEVER))
            left_first = (a_until <= b_until)[on]
            open_, i, j = open_[on], i[on] + left_first, j[on] + ~left_first
        return apart


class PrefixCounter:
    """Token counts of all prefixes of texts, as the tokenizer of a file gives them.

    The file must hold a byte-pair vocabulary with end marks, and a tokenizer that
    ignores case and white space.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        if spec["model"]["type"] != "BPE" or not spec["model"]["end_of_word_suffix"] or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{path} is no lower-case byte-pair tokenizer with end marks")
        self.merges = Merges(spec["model"]["merges"], spec["model"]["end_of_word_suffix"])
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        self.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        self.clear()

    def clear(self):
        self.known: dict[str, int] = {}
        self.flat, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def word_counts(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Token counts of words, each of their prefixes taken as a whole word.

        Word ``i`` is ``data[start[i]:end[i]]``; the result has at each byte's place
        the tokens of its word up to there. All words advance by one byte at a time,
        and equal prefixes are worked out once.
        """
        counts = np.zeros(len(data), np.int32)
        order = np.argsort(start - end, kind="stable")
        start, length = start[order], (end - start)[order]
        size = int(length.sum()) + 1
        parent, byte = np.zeros(size, np.int64), np.zeros(size, np.int64)
        last, tokens, closed_tokens = np.zeros(size, np.int64), np.zeros(size, np.int32), np.zeros(size, np.int32)
        prefix, made = np.zeros(len(start), np.int64), 1  # prefix 0 is the empty one
        for at in range(int(length[0]) if len(length) else 0):
            active = int(np.searchsorted(-length, -at, "left"))
            where = start[:active] + at
            kinds, which = np.unique(prefix[:active] << 8 | data[where], return_inverse=True)
            new = np.arange(made, made + len(kinds))
            parent[new], byte[new] = kinds >> 8, kinds & 255
            made += len(kinds)
            # Go back from each prefix's end through all tokens that end there.
            own, before, state = new, new, np.zeros(len(new), np.int64)
            while len(own):
                state = self.merges.steps.get(state << 8 | byte[before])
                goes_on = (state >= 0) & ((tokens[own] == 0) | (closed_tokens[own] == 0))
                own, before, state = own[goes_on], parent[before[goes_on]], state[goes_on]
                for found, ends in ((tokens, 0), (closed_tokens, 1)):
                    token = self.merges.token_at[ends][state]
                    some = np.flatnonzero((token >= 0) & (found[own] == 0))
                    token = token[some]
                    fits = (before[some] == 0) | self.merges.stay_apart(last[before[some]], token)
                    some, token = some[fits], token[fits]
                    found[own[some]] = tokens[before[some]] + 1
                    if not ends:
                        last[own[some]] = token
                on = before > 0
                own, before, state = own[on], before[on], state[on]
            prefix[:active] = new[which]
            counts[where] = closed_tokens[prefix[:active]]
        return counts

    def plain_counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(counts of all prefixes of all texts in turn, number of prefixes per text), without special strings.

        The texts hold no spaces; special strings count as ordinary text.
        """
        normal = self.normalizer.normalize_str(" ".join(texts))
        words = self.splitter.pre_tokenize_str(normal)
        spans = np.fromiter(chain.from_iterable([span for _, span in words]), np.int64, 2 * len(words)).reshape(-1, 2)
        data = np.frombuffer(normal.encode(), np.uint8)
        chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # where each character begins
        start, end = chars[spans[:, 0]], chars[spans[:, 1]]
        of_byte = self.word_counts(data, start, end)
        # A cut through a short form such as 're leaves two words.
        short = np.flatnonzero((end - start == 3) & (data[np.minimum(start, len(data) - 1)] == 39))
        short = short[[normal[a + 1].isalpha() for a in spans[short, 0]]] if len(short) else short
        of_byte[start[short] + 1] = 2
        counts = np.zeros(len(chars), np.int32)
        counts[1:] = of_byte[chars[1:] - 1]
        # Add the tokens of all words before, counted from the text's own beginning.
        before = np.zeros(len(chars) + 1, np.int32)
        before[spans[:, 1] + 1] = of_byte[end - 1]
        counts += np.cumsum(before, dtype=np.int32)[:-1]
        begin = np.concatenate([[0], chars[:-1].searchsorted(np.flatnonzero(data == 32)) + 1])
        lengths = np.diff(np.append(begin, len(chars)))
        counts -= np.repeat(counts[begin], lengths)
        given = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        if np.array_equal(given, lengths) and (normal.isascii() or unicodedata.is_normalized("NFC", " ".join(texts))):
            return counts, lengths
        parts = np.split(counts, begin[1:])
        for i, text in enumerate(texts):
            if given[i] != lengths[i] or not (text.isascii() or unicodedata.is_normalized("NFC", text)):
                parts[i] = parts[i][self._normal_lengths(text)]
        return np.concatenate(parts), given

    def _normal_lengths(self, text: str) -> list[int]:
        """Length of each prefix after normalization; a cut within a composed character takes it whole."""
        groups: list[str] = []
        for c in text:
            joins = groups and (unicodedata.combining(c) or unicodedata.normalize("NFC", groups[-1][-3:] + c)
                                != unicodedata.normalize("NFC", groups[-1][-3:]) + c)
            if joins:
                groups[-1] += c
            else:
                groups.append(c)
        lengths, total = [0], 0
        for group in groups:
            total += len(self.normalizer.normalize_str(group))
            lengths += [total] * len(group)
        return lengths

    def _special_counts(self, text: str) -> np.ndarray:
        """The counts of one text, with each special string one token."""
        counts, base, at = [np.zeros(1, np.int64)], 0, 0
        for found in self.special.finditer(text):
            inside = self.plain_counts([text[at:found.end()]])[0]
            counts.append(base + inside[1:-1])
            base += self.plain_counts([text[at:found.start()]])[0][-1] + 1
            counts.append(np.array([base]))
            at = found.end()
        return np.concatenate([*counts, base + self.plain_counts([text[at:]])[0][1:]])

    def count(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """(counts of all prefixes of all texts in turn, number of prefixes per text).

        A text of n characters has n + 1 prefixes. What stands between spaces is
        counted once, however often it occurs.
        """
        if len(self.known) > MAX_KNOWN or len(self.flat) > 16 * MAX_KNOWN:
            self.clear()
        chunks = pc.split_pattern(texts, " ")
        first = chunks.offsets.to_numpy().astype(np.int64)
        coded = chunks.flatten().dictionary_encode()
        names, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        new = [name for name in names if name not in self.known]
        if new:
            counts, lengths = self.plain_counts(new)
            ends = np.cumsum(lengths)
            for i, name in enumerate(new):
                if "<" in name and self.special and self.special.search(name):
                    counts[ends[i] - lengths[i]:ends[i]] = self._special_counts(name)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.flat, self.lengths = np.concatenate([self.flat, counts]), np.concatenate([self.lengths, lengths])

        at = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))[codes]
        starts = np.concatenate([[0], np.cumsum(self.lengths)])
        kept = pa.LargeListArray.from_arrays(pa.array(starts), pa.array(self.flat))
        found = kept.take(pa.array(at)).flatten().to_numpy()
        # A chunk's counts go on from those of the chunks before it in its text.
        totals = np.concatenate([[0], np.cumsum(self.flat[starts[at + 1] - 1])])
        before = (totals[:-1] - np.repeat(totals[first[:-1]], np.diff(first))).astype(np.int32)
        ends = np.concatenate([[0], np.cumsum(self.lengths[at])])
        return found + np.repeat(before, self.lengths[at]), ends[first[1:]] - ends[first[:-1]]


@lru_cache(maxsize=1)
def counter_of(path: str) -> PrefixCounter:
    """The counter of a tokenizer file, kept while a worker lives, with the words it knows."""
    return PrefixCounter(path)


def count_prefixes(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` and ``prefix_tokens`` of every text.

    ``prefix_tokens`` holds the number of tokens of the text's first 0, 1, 2, ...
    characters, all of them last. Null texts count as empty, which have the one
    prefix without tokens. Very long texts are counted whole, repeated rows each get
    a row, an empty table gives none, and other columns are not looked at.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def count(batches):
        counter = counter_of(tokenizer_path)
        for batch in batches:
            texts, at = text_column(batch.column(1)), 0
            for part in slices(texts):
                part = pa.concat_arrays([part])
                counts, lengths = counter.count(part)
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                yield pa.record_batch(
                    [batch.column(0).slice(at, len(part)), pc.binary_length(part).cast(pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(counts))],
                    [id_col, "n_bytes", "prefix_tokens"])
                at += len(part)
    return docs.select(id_col, text_col).mapInArrow(count, f"`{id_col}` {kind}, n_bytes long, prefix_tokens array<int>")


def tokens_of(prefix_tokens: Column, chars: Column | int | None = None) -> Column:
    """Number of tokens of a text, or of its first ``chars`` characters."""
    if chars is None:
        return F.element_at(prefix_tokens, -1)
    chars = F.lit(chars) if isinstance(chars, int) else chars
    return F.get(prefix_tokens, F.least(chars, F.size(prefix_tokens) - 1))


def fitting_chars(prefix_tokens: Column, budget: int) -> Column:
    """How many characters a text may keep so that it has at most ``budget`` tokens."""
    fits = F.transform(prefix_tokens, lambda n, chars: F.when(n <= budget, chars))
    return F.when(tokens_of(prefix_tokens) <= budget, F.size(prefix_tokens) - 1).otherwise(F.array_max(fits))


def default_tokenizer() -> str:
    """The tokenizer file with word ends in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
