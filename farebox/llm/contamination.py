"""Find benchmark passages in a corpus, small edits included.

The q-gram lemma: a region within ``k`` edits of a passage of ``m`` characters
shares at least ``m - q + 1 - k * q`` of its q-grams, and they lie on nearby
diagonals (place in the text less place in the passage). So per text and passage,
shared q-grams are counted in bands of diagonals, each overlapping the next by
half so that no region is split. Bands with enough of them are aligned
with the passage inside the band, and regions within the budget are reported.

Passages go to the tasks as one index; texts are never shuffled. A benchmark
larger than ``BLOCK_BYTES`` is searched for in several passes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored
from farebox.llm.words import mix, slices
from farebox.operators.joins import broadcast_if_small

Q = 12
BLOCK_BYTES = 16 << 20
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32
_FILTER_BITS = 24


def q_grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` bytes from each place on."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    eight = np.empty(n + Q - 8, np.uint64)
    for k in range(8):
        part = data[k:k + (len(eight) - k + 7) // 8 * 8]
        eight[k::8] = np.frombuffer(part.tobytes(), np.uint64)[:len(eight[k::8])]
    return mix(eight[:n] + eight[Q - 8:] * np.uint64(0x9E3779B97F4A7C15))


def edit_budget(length: int, share: float) -> int:
    """Edits allowed for a passage: its share, but few enough to leave ``Q`` shared q-grams."""
    return max(0, min(int(length * share), (length - 2 * Q + 1) // Q))


@dataclass
class PassageIndex:
    """The q-grams of all passages in hash order, with a bitmap to skip most others."""

    ids: list
    passages: list[bytes]
    budgets: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    bitmap: np.ndarray


def build_index(ids: list, texts: list[str], edit_share: float) -> PassageIndex:
    """Index passages of at least ``Q`` bytes; shorter ones are left out."""
    folded = [_FOLD[np.frombuffer((t or "").strip().encode(), np.uint8)] for t in texts]
    keep = [i for i, f in enumerate(folded) if len(f) >= Q]
    folded = [folded[i] for i in keep]
    grams = [q_grams(f) for f in folded]
    budgets = np.array([edit_budget(len(f), edit_share) for f in folded], np.int64)
    lengths = np.array([len(g) for g in grams], np.int64)
    owner = np.repeat(np.arange(len(grams)), lengths)
    place = np.concatenate([np.arange(n) for n in lengths] or [np.zeros(0, np.int64)])
    flat = np.concatenate(grams or [np.zeros(0, np.uint64)])
    order = np.argsort(flat, kind="stable")
    bitmap = np.zeros(1 << _FILTER_BITS, bool)
    bitmap[flat >> np.uint64(64 - _FILTER_BITS)] = True
    return PassageIndex([ids[i] for i in keep], [f.tobytes() for f in folded], budgets,
                        lengths - budgets * Q, flat[order], owner[order], place[order], bitmap)


def align_in_band(passage: bytes, text: bytes, first: int, last: int, budget: int) -> tuple[int, int, int] | None:
    """Best region of ``text`` on diagonals ``first`` to ``last``: (edits, start, end).

    None if it needs more than ``budget`` edits. Costs one short row per byte of
    the passage. Among equally good regions the first and shortest start wins.
    """
    m, width = len(passage), last - first + 1
    at = text.find(passage, max(0, first), max(0, last + m))
    if at >= 0:
        return 0, at, at + m
    padded = np.full(m + width, 256, np.int64)
    lo, hi = max(0, first), min(len(text), first + m + width)
    padded[lo - first:hi - first] = np.frombuffer(text[lo:hi], np.uint8)
    edit = 1 << 32  # costs carry the starting diagonal in their low half
    slots = np.arange(width, dtype=np.int64)
    row = slots.copy()
    for i, byte in enumerate(passage):
        step = row + (padded[i:i + width] != byte) * edit
        step[:-1] = np.minimum(step[:-1], row[1:] + edit)
        row = np.minimum.accumulate(step - slots * edit) + slots * edit
    best = int(np.argmin(row))
    edits, start = int(row[best] >> 32), int(row[best] & 0xFFFFFFFF) + first
    if edits > budget:
        return None
    return edits, max(0, start), min(len(text), first + best + m)


def find_regions(data: np.ndarray, text_start: np.ndarray, index: PassageIndex) -> list[tuple[int, int, int, int, int]]:
    """(text, passage, start byte, end byte, edits) for every region in a slice of texts."""
    folded = _FOLD[data]
    grams = q_grams(folded)
    at = np.flatnonzero(index.bitmap[grams >> np.uint64(64 - _FILTER_BITS)])
    low = np.searchsorted(index.grams, grams[at], "left")
    n = np.searchsorted(index.grams, grams[at], "right") - low
    text = np.searchsorted(text_start, at, "right") - 1
    n[at + Q > text_start[text + 1]] = 0  # a q-gram across two texts
    if not n.sum():
        return []
    entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    owner = index.owner[entry]
    sizes = np.array([len(p) for p in index.passages])[owner]
    width = index.budgets[owner] + 1
    diagonal = np.repeat(at - text_start[text], n) - index.place[entry] + sizes
    band = diagonal // width
    # Every hit counts for its band and for the one before, which overlaps it.
    pair = np.repeat(text, n) * len(index.passages) + owner
    pair, band = np.concatenate([pair[band > 0], pair]), np.concatenate([band[band > 0] - 1, band])
    order = np.lexsort((band, pair))
    pair, band = pair[order], band[order]
    fresh = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (band[1:] != band[:-1])]))
    hits = np.diff(np.append(fresh, len(pair)))
    enough = fresh[hits >= index.needed[pair[fresh] % len(index.passages)]]
    found = set()
    for t, p, band_no in zip((pair[enough] // len(index.passages)).tolist(), (pair[enough] % len(index.passages)).tolist(),
                             band[enough].tolist(), strict=True):
        wide, passage = int(index.budgets[p]) + 1, index.passages[p]
        first = band_no * wide - len(passage)
        body = folded[text_start[t]:text_start[t + 1]].tobytes()
        region = align_in_band(passage, body, first, first + 2 * wide - 1, int(index.budgets[p]))
        if region:
            found.add((t, p, region[1], region[2], region[0]))
    return sorted(found)


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", edit_share: float = 0.07) -> DataFrame:
    """Regions of ``docs`` that hold a benchmark text within ``edit_share`` edits per byte.

    Returns ``id_col``, ``item_col``, ``start_char``, ``end_char`` and ``edits``,
    one row per region. Case (A-Z) and the kind of white space do not count;
    edits are counted in UTF-8 bytes.

    Null and empty texts hold nothing; null, empty and very short items (under
    12 bytes, which many clean texts hold) are not looked for; very long texts are searched whole; repeated documents and items are each
    reported; extra columns are not looked at.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text_col))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    kinds = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"id {kinds[0]}, item {kinds[1]}, start_char long, end_char long, edits int"
    item_type = pa.schema(benchmark.select(item_col).limit(0).toArrow().schema).field(0).type

    def search(index):
        def run(batches):
            for batch in batches:
                for at, _, data, text_start in slices(batch.column(1)):
                    rows = find_regions(data, text_start, index.value)
                    lead = (data & 0xC0) != 0x80

                    def chars(t, byte, lead=lead, text_start=text_start):
                        return int(lead[text_start[t]:text_start[t] + byte].sum())
                    if rows:
                        yield pa.record_batch(
                            [batch.column(0).take(pa.array([at + r[0] for r in rows])),
                             pa.array([index.value.ids[r[1]] for r in rows], item_type),
                             pa.array([chars(r[0], r[2]) for r in rows], pa.int64()),
                             pa.array([chars(r[0], r[3]) for r in rows], pa.int64()),
                             pa.array([r[4] for r in rows], pa.int32())],
                            ["id", "item", "start_char", "end_char", "edits"])
        return run
    found = []
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64(item_text_col), F.lit(blocks)) == block)
        items = part.select(item_col, item_text_col).collect()
        index = docs.sparkSession.sparkContext.broadcast(
            build_index([r[0] for r in items], [r[1] for r in items], edit_share))
        found.append(docs.select(id_col, text_col).mapInArrow(search(index), schema))
    return reduce(DataFrame.unionByName, found).withColumnsRenamed({"id": id_col, "item": item_col})


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that hold a benchmark passage; rows with a null id stay."""
    hit = stored(find_passages(docs, benchmark, id_col=id_col, **options).select(id_col).distinct(), "contaminated")
    return docs.join(broadcast_if_small(hit), id_col, "left_anti").select(*docs.columns)
