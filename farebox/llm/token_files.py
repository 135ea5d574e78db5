"""Token ids of a corpus in grammar-compressed files with random access.

Documents are put in id order, tokenized, and packed in blocks. In a block,
frequent pairs of neighbouring ids are replaced by new symbols, again and again
(Re-Pair). A block stores its rules, the symbols that are left, and how many ids
each rule expands to, so that any range of ids is found by adding up lengths and
decoded without the rest. Pairs never reach across documents.

The files are Parquet, one row per block (see ``BLOCK_SCHEMA``); integers are
little-endian arrays, 16 bits wide where the symbols allow.
"""

from __future__ import annotations

import os
import zlib
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from farebox.llm.storage import shuffle_partitions
from farebox.llm.words import text_column
from farebox.operators.joins import broadcast_if_small
from farebox.workspace import fresh_dir

BLOCK_TEXT_BYTES = 4 << 20
# Different pieces kept between blocks, their bytes, and how many texts are encoded at a time: they bound a task's memory.
MAX_CACHED_PIECES = 900_000
MAX_CACHED_BYTES = 64 << 20
ENCODED_AT_ONCE = 4096
BLOCK_SCHEMA = ("part int, seq int, n_ids long, ids {id}, id_counts binary, symbol_counts binary, "
                "first_rule int, rules binary, lengths binary, symbols binary, symbol_bytes int")

# Plain letters; bytes that end a word of them; and bytes that surely don't start white space.
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_ENDS_WORD = ~_LETTER & (np.arange(256) < 128)
_ENDS_WORD[ord("'")] = False
_SOLID = np.ones(256, bool)
_SOLID[[*range(33), 0xC2, 0xE1, 0xE2, 0xE3]] = False
# Pieces without white space but for a space in front.
_PLAIN = r"^ ?[^\s\x0b\x1c-\x1f\x{85}\p{Z}]+$"


def ragged_take(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[start[i]:start[i] + length[i]]``."""
    end = np.cumsum(length)
    if not len(end) or not end[-1]:
        return flat[:0]
    return flat[np.repeat(start - end + length, length) + np.arange(end[-1])]


class PieceEncoder:
    """Encodes texts piece by piece, where that gives the same ids as whole texts.

    Byte-level tokenizers first split a text into words, numbers, marks and white space.
    Texts are cut at such splits, before a space that leads a word and where a word of
    plain letters ends, and each different piece needs encoding only once. Texts that hold
    the string of a special token, and all texts of tokenizers that split in other ways,
    are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        split = self.tokenizer.pre_tokenizer
        line = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.line = line[0] if len(line) == 1 else None
        self.splits = (self.line is not None and isinstance(split, ByteLevel) and split.use_regex
                       and not split.add_prefix_space and self.tokenizer.normalizer is None)
        self.clear()

    def clear(self):
        self.known: dict[str, int] = {}
        self.flat, self.lengths, self.blocks = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.known_bytes = 0

    def forget(self):
        """Keep only the pieces that several blocks had, or none if these are too many as well."""
        kept = self.blocks > 1
        names = [name for name, keep in zip(self.known, kept.tolist(), strict=True) if keep]
        size = sum(map(len, names))
        if 2 * len(names) > MAX_CACHED_PIECES or 2 * size > MAX_CACHED_BYTES:
            return self.clear()
        starts = np.cumsum(self.lengths) - self.lengths
        self.flat, self.lengths = ragged_take(self.flat, starts[kept], self.lengths[kept]), self.lengths[kept]
        self.known, self.known_bytes = dict(zip(names, range(len(names)), strict=True)), size
        self.blocks = np.ones(len(names), np.int64)

    def _has_special(self, texts: pa.LargeStringArray) -> np.ndarray:
        found = np.zeros(len(texts), bool)
        for content in self.special:
            found |= pc.match_substring(texts, content).to_numpy(zero_copy_only=False)
        return found

    def _pieces(self, texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
        """(pieces of all texts in turn, first piece of each text and the end)."""
        whole = self._has_special(texts) if self.splits else np.ones(len(texts), bool)
        if whole.all():
            return texts, np.arange(len(texts) + 1)
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        cut = np.zeros(len(data) + 1, bool)
        solid = _SOLID[data]
        solid[offsets[:-1][offsets[:-1] < len(data)]] = False
        cut[:-2] = (data[:-1] == 32) & solid[1:]
        cut[1:-1] |= _LETTER[data[:-1]] & _ENDS_WORD[data[1:]]
        for t in np.flatnonzero(whole):
            cut[offsets[t]:offsets[t + 1]] = False
        cut[offsets] = True
        starts = np.flatnonzero(cut)
        return (pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)),
                np.searchsorted(starts, offsets))

    def _encode(self, pieces: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all pieces in turn, number of ids per piece)."""
        found, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        plain = pc.match_substring_regex(pieces, _PLAIN).to_numpy(zero_copy_only=False) & ~self._has_special(pieces)
        plain &= self.splits
        names = pieces.to_pylist()
        for at in range(0, len(names), ENCODED_AT_ONCE):
            some, joined = names[at:at + ENCODED_AT_ONCE], plain[at:at + ENCODED_AT_ONCE]
            # Plain pieces make one text with a line each, since a line break between them is always an id of its own.
            text = "\n".join([*(some[i] for i in np.flatnonzero(joined)), ""])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            breaks = ids == self.line
            size = np.zeros(len(some), np.int64)
            size[joined] = np.diff(np.flatnonzero(breaks), prepend=-1) - 1
            ids = ids[~breaks]
            rest = np.flatnonzero(~joined)
            if len(rest):
                odd = [e.ids for e in self.tokenizer.encode_batch_fast([some[i] for i in rest], add_special_tokens=False)]
                start = np.cumsum(size) - size
                size[rest] = list(map(len, odd))
                start[rest] = len(ids) + np.cumsum(size[rest]) - size[rest]
                ids = ragged_take(np.concatenate([ids, np.fromiter(chain.from_iterable(odd), np.uint32)]), start, size)
            found.append(ids)
            lengths.append(size)
        return np.concatenate(found), np.concatenate(lengths)

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in turn, number of ids per text)."""
        if len(self.known) > MAX_CACHED_PIECES or self.known_bytes > MAX_CACHED_BYTES:
            self.forget()
        pieces, first = self._pieces(texts)
        coded = pieces.dictionary_encode()
        names, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        at = np.fromiter((self.known.get(name, -1) for name in names), np.int64, len(names))
        new = np.flatnonzero(at < 0)
        if len(new):
            ids, lengths = self._encode(coded.dictionary.take(pa.array(new)))
            at[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update((names[i], k) for i, k in zip(new.tolist(), at[new].tolist(), strict=True))
            self.flat, self.lengths = np.concatenate([self.flat, ids]), np.concatenate([self.lengths, lengths])
            self.blocks = np.concatenate([self.blocks, np.zeros(len(new), np.int64)])
            self.known_bytes += sum(len(names[i]) for i in new.tolist())
        self.blocks[at] += 1
        starts = np.cumsum(self.lengths) - self.lengths
        length = self.lengths[at][codes]
        ends = np.concatenate([[0], np.cumsum(length)])
        return ragged_take(self.flat, starts[at][codes], length), np.diff(ends[first])


def compress(ids: np.ndarray, counts: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rules, symbols, symbols per document) of documents with ``counts`` ids each.

    Each round replaces all pairs within a factor of the most frequent one, from
    left to right; rule ``r`` stands for symbol ``first_rule + r``. Rounds go on until no
    pair is frequent enough to pay for its rule. Where the ids fit 16 bits, rules do too:
    when these symbols are used up, wider ones would cost more than rarer pairs save.
    """
    width = 2 if first_rule < 1 << 16 else 4
    least_paying = (2 * width + 4) // width + 1  # a rule stores two symbols and a length
    room = (1 << 8 * width) - first_rule
    symbols = ids.astype(np.uint64)
    document = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    rules: list[np.ndarray] = []
    made = 0
    while len(symbols) > 1 and made < room:
        pairs = (symbols[:-1] << np.uint64(32)) | symbols[1:]
        slots = (pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)
        inside = document[1:] == document[:-1]
        crowd = np.bincount(slots[inside].astype(np.int64), minlength=1 << 18)
        least = max(least_paying, int(crowd.max()) // 16)
        some = np.flatnonzero((crowd >= least)[slots] & inside)
        kinds, where, n = np.unique(pairs[some], return_inverse=True, return_counts=True)
        good = n >= least
        if not good.any():
            if least == least_paying:
                break
            # Different pairs shared a slot, so the most frequent one is rarer than it seemed.
            least = max(least_paying, int(n.max(initial=0)))
            good = n >= least
            if not good.any():
                break
        if good.sum() > room - made:
            good = np.zeros(len(n), bool)
            good[np.argsort(-n, kind="stable")[:room - made]] = True
        code = np.cumsum(good) - 1 + first_rule + made
        hit = good[where]
        at, code = some[hit], code[where[hit]]
        run = np.concatenate([[True], np.diff(at) > 1])  # in a run of overlapping pairs, every other one goes
        odd = (np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 1
        at, code = at[~odd], code[~odd]
        symbols[at] = code.astype(np.uint64)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, document = symbols[keep], document[keep]
        rules.append(np.stack([kinds[good] >> np.uint64(32), kinds[good] & np.uint64(0xFFFFFFFF)], axis=1))
        made += int(good.sum())
    table = np.concatenate(rules).astype(np.uint32) if rules else np.zeros((0, 2), np.uint32)
    return table, symbols.astype(np.uint32), np.bincount(document, minlength=len(counts))


@dataclass
class TokenBlock:
    """One block of documents as read from a file."""

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    id_counts: np.ndarray
    symbol_counts: np.ndarray

    @classmethod
    def from_row(cls, row: dict) -> TokenBlock:
        kind = np.uint16 if row["symbol_bytes"] == 2 else np.uint32
        return cls(row["first_rule"], np.frombuffer(row["rules"], kind).reshape(-1, 2).astype(np.int64),
                   np.frombuffer(row["lengths"], np.uint32).astype(np.int64),
                   np.frombuffer(row["symbols"], kind).astype(np.int64),
                   np.frombuffer(row["id_counts"], np.uint32).astype(np.int64),
                   np.frombuffer(row["symbol_counts"], np.uint32).astype(np.int64))

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol expands to."""
        rule = symbols - self.first_rule
        return np.where(rule >= 0, self.lengths[np.maximum(rule, 0)] if len(self.lengths) else 1, 1)

    @cached_property
    def expansions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(flat ids, start and length per symbol); plain ids stand for themselves."""
        texts: list[bytes] = []
        plain = np.arange(self.first_rule, dtype="<u4")
        known = plain.tobytes()
        for a, b in self.rules.tolist():
            texts.append(b"".join(known[4 * s:4 * s + 4] if s < self.first_rule else texts[s - self.first_rule]
                                  for s in (a, b)))
        lengths = np.concatenate([np.ones(self.first_rule, np.int64), np.array([len(t) // 4 for t in texts], np.int64)])
        return np.frombuffer(known + b"".join(texts), "<u4"), np.cumsum(lengths) - lengths, lengths

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids of some symbols."""
        flat, start, length = self.expansions
        return ragged_take(flat, start[symbols], length[symbols])

    def ids(self, document: int, start: int = 0, end: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``end`` of one document, decoding only the symbols they lie in."""
        before = int(self.symbol_counts[:document].sum())
        own = self.symbols[before:before + int(self.symbol_counts[document])]
        ends = np.cumsum(self.sizes(own))
        end = int(self.id_counts[document]) if end is None else min(end, int(self.id_counts[document]))
        if start >= end:
            return np.zeros(0, np.uint32)
        low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left") + 1
        skipped = int(ends[low - 1]) if low else 0
        return self.expand(own[low:high])[start - skipped:end - skipped]


@lru_cache(maxsize=1)
def encoder_of(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file, kept while a worker lives, with the pieces it knows."""
    return PieceEncoder(path)


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> str:
    """Tokenize all texts and write them in ascending id order; returns the folder.

    ``tokenizer_path`` names a byte-level tokenizer file, by default in a folder
    that all machines have. ``end_id`` closes every document. Null and empty texts
    consist of ``end_id`` alone, null ids come first, repeated rows are all
    written, extra columns are not looked at, and an empty table gives no blocks.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches):
        encoder, seq = encoder_of(tokenizer_path), 0
        for batch in batches:
            first_rule = encoder.tokenizer.get_vocab_size()
            texts = text_column(batch.column(1))
            sizes = np.cumsum(pc.binary_length(texts).to_numpy())
            at = 0
            while at < len(texts):
                to = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BLOCK_TEXT_BYTES, "right"))
                to = min(max(to, at + 1), len(texts))
                ids, counts = encoder.encode(pa.concat_arrays([texts.slice(at, to - at)]))
                ends = np.cumsum(counts)
                ids, counts = np.insert(ids, ends, end_id), counts + 1
                rules, symbols, left = compress(ids, counts, first_rule)
                lengths = np.ones(first_rule + len(rules), np.int64)
                for r, (a, b) in enumerate(rules.tolist()):
                    lengths[first_rule + r] = lengths[a] + lengths[b]
                width = np.uint16 if first_rule + len(rules) <= 1 << 16 else np.uint32
                yield pa.record_batch(
                    [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([seq], pa.int32()),
                     pa.array([len(ids)], pa.int64()),
                     pa.ListArray.from_arrays(pa.array([0, to - at], pa.int32()), batch.column(0).slice(at, to - at)),
                     *[pa.array([x.tobytes()], pa.binary()) for x in (counts.astype(np.uint32), left.astype(np.uint32))],
                     pa.array([first_rule], pa.int32()),
                     *[pa.array([x.tobytes()], pa.binary()) for x in (
                         rules.astype(width), lengths[first_rule:].astype(np.uint32), symbols.astype(width))],
                     pa.array([np.dtype(width).itemsize], pa.int32())],
                    ["part", "seq", "n_ids", "ids", "id_counts", "symbol_counts", "first_rule", "rules", "lengths",
                     "symbols", "symbol_bytes"])
                seq, at = seq + 1, to
    path = fresh_dir(docs.sparkSession, "token-files")
    (docs.select(id_col, text_col).repartitionByRange(shuffle_partitions(docs), id_col).sortWithinPartitions(id_col)
     .mapInArrow(encode, BLOCK_SCHEMA.format(id=f"array<{kind}>")).write.parquet(path))
    return path


def read_token_files(docs: DataFrame, path: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the files.

    ``start`` counts the ids of all documents before it. ``docs`` gives the session
    and the id's type.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    blocks = docs.sparkSession.read.schema(BLOCK_SCHEMA.format(id=f"array<{kind}>")).parquet(path)

    def decode(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names if name != "ids"}
                block = TokenBlock.from_row(row)
                flat = block.expand(block.symbols)
                ends = np.cumsum(block.id_counts)
                begins = ends - block.id_counts
                sums = [zlib.crc32(flat[a:b]) for a, b in zip(begins, ends, strict=True)]
                n = len(sums)
                yield pa.record_batch(
                    [pa.array([row["part"]] * n, pa.int32()), pa.array([row["seq"]] * n, pa.int32()),
                     batch.column("ids").slice(at, 1).flatten(), pa.array(begins), pa.array(block.id_counts),
                     pa.array(sums, pa.int64())], ["part", "seq", "id", "begin", "n_tokens", "ids_crc32"])
    found = blocks.mapInArrow(decode, f"part int, seq int, id {kind}, begin long, n_tokens long, ids_crc32 long")
    # Offsets in two steps, so that no task orders all blocks: parts first, then blocks within a part.
    sizes = blocks.select("part", "seq", "n_ids")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sizes.join(parts, "part").select(
        "part", "seq", (F.col("before") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("offset")))
    return found.join(broadcast_if_small(offsets), ["part", "seq"]).select(
        F.col("id").alias(id_col), (F.col("offset") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
