"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

The nearest entry is found exactly without measuring the distance to all entries. For
every dimension a codebook keeps its entries' coordinates in sorted order, and for each
place in that order a bit mask of the entries before it. An initial radius, the distance
to the closest of a few probed entries, cuts a range out of every dimension; the masks at
a range's two ends give the entries inside it, and the masks of all dimensions ANDed
leave the only entries that can be as near. Just these are measured.

Coordinates are integers (``floor(SCALE * x)``), so results do not depend on the order
of additions.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored
from farebox.operators.joins import broadcast_if_small

SCALE = 1024
SLICE_ROWS = 2048
PROBES = 4


class NearestEntry:
    """Exact search for the nearest of some integer points, the first of equally near ones."""

    def __init__(self, entries: np.ndarray):
        n, width = entries.shape
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, axis=0)
        bits = np.zeros((n, -(-n // 64)), np.uint64)
        bits[np.arange(n), np.arange(n) // 64] = np.uint64(1) << (np.arange(n, dtype=np.uint64) % np.uint64(64))
        #: before[d, k]: the entries at the first k places of dimension d.
        self.before = np.zeros((width, n + 1, bits.shape[1]), np.uint64)
        for d in range(width):
            np.bitwise_or.accumulate(bits[self.order[:, d]], axis=0, out=self.before[d, 1:])

    def _distances(self, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
        apart = points - self.entries[entries]
        return np.einsum("ij,ij->i", apart, apart)

    def _candidates(self, points: np.ndarray) -> np.ndarray:
        """Which entries (columns) can be the nearest ones of each point."""
        n, width = self.entries.shape
        reach = np.full(len(points), np.inf)
        for d in range(0, width, max(1, width // PROBES)):  # probe the entry next to the point in some dimensions
            place = np.minimum(np.searchsorted(self.sorted[:, d], points[:, d]), n - 1)
            np.minimum(reach, self._distances(points, self.order[place, d]), out=reach)
        radius = np.ceil(np.sqrt(reach)) + 1
        inside = np.full((len(points), self.before.shape[2]), np.iinfo(np.uint64).max, np.uint64)
        for d in range(width):
            low = np.searchsorted(self.sorted[:, d], points[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], points[:, d] + radius, "right")
            inside &= self.before[d, high] ^ self.before[d, low]
        return np.unpackbits(inside.astype("<u8").view(np.uint8), axis=1, bitorder="little", count=n).view(bool)

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the nearest entry, squared distance to it) of each point."""
        if not len(points):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        inside = self._candidates(points)
        if np.count_nonzero(inside) * 16 > inside.size:
            # Parts of many dimensions leave most entries; one matrix product measures them faster than one by one.
            distance = np.square(self.entries).sum(axis=1) - 2 * (points @ self.entries.T)
            distance[~inside] = np.inf
            nearest = distance.argmin(axis=1)
            return nearest, self._distances(points, nearest).astype(np.int64)
        point, entry = np.nonzero(inside)
        distance = self._distances(points[point], entry)
        first = np.searchsorted(point, np.arange(len(points)))  # each point has a candidate: the nearest one probed
        least = np.minimum.reduceat(distance, first)
        hit = np.flatnonzero(distance == least[point])  # candidates come in order of their index
        return entry[hit[np.searchsorted(point[hit], np.arange(len(points)))]], least.astype(np.int64)


def largest_coordinate(width: int) -> float:
    """Up to this size, squared distances of vectors of ``width`` coordinates are exact in double precision."""
    return 2.0 ** 25 / math.sqrt(max(1, width)) / SCALE


def _usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector holds numbers only."""
    def is_number(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vectors.where(F.col(vector_col).isNotNull() & F.forall(vector_col, is_number))


def _points(column: pa.Array, width: int) -> np.ndarray:
    """The scaled coordinates of equally long vectors: whole numbers, kept as doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).reshape(-1, width)


def _slices(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def train_codebooks(vectors: DataFrame, id_col: str, vector_col: str, parts: int = 4, entries: int = 256,
                    rounds: int = 4) -> np.ndarray | None:
    """Codebooks of ``parts`` consecutive parts, as an array (part, entry, position); None without vectors.

    They start as the vectors of the smallest ids. In each round every part joins its
    nearest entry, which then moves to the rounded-down mean of its parts; entries that
    no part joins stay. Tasks add up their vectors per entry, so what is shuffled and
    collected depends on the size of the codebooks, not on the number of vectors.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    first = [r["v"] for r in rows.orderBy("id", "v").limit(entries).collect()]
    if not first:
        return None
    width = len(first[0])
    if width == 0 or width % parts:
        raise ValueError(f"vectors of {width} coordinates cannot be cut into {parts} equal parts")
    of_part = width // parts
    books = np.floor(np.array(first) * SCALE).reshape(-1, parts, of_part).transpose(1, 0, 2).copy()

    def summed(books: np.ndarray):
        def add(batches):
            search = [NearestEntry(book) for book in books]
            sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for batch in _slices(batches):
                points = _points(batch.column(0), width)
                for p in range(parts):
                    own = points[:, p * of_part:(p + 1) * of_part]
                    nearest, _ = search[p].find(own)
                    order = np.argsort(nearest, kind="stable")
                    used, begin = np.unique(nearest[order], return_index=True)
                    sums[p, used] += np.add.reduceat(own[order].astype(np.int64), begin, axis=0)
                    counts[p] += np.bincount(nearest, minlength=books.shape[1])
            part, entry = np.nonzero(counts)
            found = np.column_stack([sums[part, entry], counts[part, entry]])  # the count stands last
            places = np.tile(np.arange(of_part + 1), len(part))
            yield pa.record_batch([pa.array(np.repeat(x, of_part + 1).astype(np.int32)) for x in (part, entry)]
                                  + [pa.array(places.astype(np.int32)), pa.array(found.ravel())],
                                  ["part", "entry", "place", "total"])
        return rows.select("v").mapInArrow(add, "part int, entry int, place int, total long")

    for _ in range(rounds):
        totals = (summed(books).groupBy("part", "entry").pivot("place", list(range(of_part + 1)))
                  .agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect())
        for part, entry, *total in totals:
            books[part, entry] = [int(t) // int(total[-1]) for t in total[:-1]]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, id_col: str, vector_col: str,
                   label_col: str) -> DataFrame:
    """``id_col``, ``label_col``, ``code`` (two hex digits per part) and ``error``, the squared distance."""
    parts, _, of_part = books.shape
    types = {f.name: f.dataType.simpleString() for f in vectors.schema}

    def encode(batches):
        search = [NearestEntry(book) for book in books]
        for batch in _slices(batches):
            points = _points(batch.column(2), parts * of_part)
            found = [s.find(points[:, p * of_part:(p + 1) * of_part]) for p, s in enumerate(search)]
            digits = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            codes = [digits[at:at + 2 * parts] for at in range(0, len(digits), 2 * parts)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(codes, pa.string()),
                                   pa.array(sum(distance for _, distance in found))],
                                  [id_col, label_col, "code", "error"])
    return vectors.select(id_col, label_col, F.col(vector_col).cast("array<double>").alias("v")).mapInArrow(
        encode, f"`{id_col}` {types[id_col]}, `{label_col}` {types[label_col]}, code string, error long")


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label", parts: int = 4) -> tuple[DataFrame, np.ndarray | None]:
    """(codes and errors of all usable vectors, the codebooks they refer to).

    Returns ``id_col``, ``code``, ``error`` and ``label_error``, the errors of all
    vectors with the same label (null labels together). Vectors that are null or hold a
    null or a value that is no finite number are left out. Vectors that no codebook of
    the smallest id's width fits, or with values beyond ``largest_coordinate``, keep
    their row with a null code and error. Repeated rows each get their row, equally near
    entries give the smallest index, an empty table gives no rows and no codebooks, and
    other columns are not looked at.
    """
    rows = _usable(vectors.select(id_col, label_col, vector_col), vector_col)
    first = rows.orderBy(id_col, vector_col).select(F.size(vector_col)).first()
    width = first[0] if first else parts
    fits = (F.size(vector_col) == width) & F.forall(vector_col, lambda x: F.abs(x) <= largest_coordinate(width))
    books = train_codebooks(rows.where(fits), id_col, vector_col, parts)
    left = rows.where(~fits).select(id_col, label_col, F.lit(None).cast("string").alias("code"),
                                    F.lit(None).cast("long").alias("error"))
    coded = left if books is None else encode_vectors(rows.where(fits), books, id_col, vector_col, label_col).union(left)
    coded = stored(coded, "vector-codes")
    sums = coded.groupBy(F.col(label_col).alias("__label")).agg(F.sum("error").alias("label_error"))
    same = F.col(label_col).eqNullSafe(F.col("__label"))
    return coded.join(broadcast_if_small(sums), same, "left").select(id_col, "code", "error", "label_error"), books
