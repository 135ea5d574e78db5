"""Similarity join of documents by their word shingles, exact at any size.

``link_similar`` finds every pair of shingle sets with a Jaccard similarity at
or above a threshold, by size-aware candidate search, and groups documents by
the links. The steps:

1. **Sets.** Each text becomes its set of shingle hashes. Texts with equal sets
   share one fingerprint and count as one set from here on.
2. **Sets that can link.** In hash order, the first few common shingles of two
   linked sets lie in the first part of both. Only those parts are shuffled, in
   packed arrays, to count how many of a set's shingles another set has. Most
   sets fail and are done.
3. **Keys.** For the rest, shingles are put in order of rarity. A large set is
   listed under each shingle of its rarest part, and finds partners by scanning
   those inverted lists. A small set instead enumerates the pairs of shingles in
   its rarest part, since two different linked sets share at least two there.
   The size at which to change over is the one with the least total cost.
4. **Links.** Each key's sets are compared with the key's smallest set (its hub),
   then hubs with each other. Jaccard distance is a metric, so the distances
   known by then rule out most other pairs; what they leave open is compared in
   full. A group of near copies thus costs a few comparisons per member.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.graph import connected_components
from farebox.llm.storage import shuffle_partitions, stored
from farebox.llm.words import mix, shingle_sets, words_of
from farebox.operators.joins import broadcast_if_small

# Share of a set's shingles that the first filter wants to find in other sets.
FILTER_SHARE = 0.06
# Bins of a set's outline: how many of its shingles fall in each, by hash.
OUTLINE_BINS = 256
# Cost of a list entry, in enumerated pairs: it is compared with the list's hub once.
SCAN_COST = 4
# Sets above this size always use inverted lists: their pairs are far too many.
LARGEST_SMALL_SET = 256


def _overlap_needed(n, threshold: float):
    """Smallest overlap of a set of ``n`` with any partner (numpy or number)."""
    return np.ceil(np.round(n * threshold, 6)).astype(np.int64)


def _fingerprints(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint per set, independent of order; 0 for the empty set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(0x51ED)), dtype=np.uint64)])
    n = np.diff(first)
    out = mix(total[first[1:]] - total[first[:-1]] + n.astype(np.uint64))
    return np.where(n > 0, out, 0).view(np.int64)


def shingle_profiles(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """(id, n_shingles, set_id) per document; equal sets have equal ids, the empty set 0."""
    def profile(batches):
        for batch in batches:
            for at, to, found in words_of(batch.column(1)):
                grams, first = shingle_sets(found, words)
                yield pa.record_batch([batch.column(0).slice(at, to - at), pa.array(np.diff(first)),
                                       pa.array(_fingerprints(grams, first))],
                                      ["id", "n_shingles", "set_id"])
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        profile, f"id {kind}, n_shingles long, set_id long")


def _shared_counts(docs: DataFrame, text_col: str, words: int, threshold: float) -> DataFrame:
    """(set_id, shared): first-part shingles of each set that occur in another set's first part.

    A task sends one entry for a shingle that several of its own sets have, so
    a shingle found in every document costs one entry per task.
    """
    buckets = shuffle_partitions(docs)
    bounds = np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)

    def packed(bucket, grams, ids, seen, counts):
        return pa.record_batch([pa.array([bucket], pa.int32())] + [
            pa.array([x.tobytes()], pa.binary()) for x in (grams, ids, seen, counts)],
            ["bucket", "grams", "ids", "seen", "counts"])

    def spread(batches):
        for batch in batches:
            parts, owners, set_ids = [], [], []
            base = 0
            for _, _, found in words_of(batch.column(0)):
                grams, first = shingle_sets(found, words)
                n = np.diff(first)
                take = n - _overlap_needed(n, threshold) + np.maximum(
                    1, np.ceil(n * FILTER_SHARE / threshold)).astype(np.int64)
                owner = np.repeat(np.arange(len(n)), n)
                early = np.arange(len(grams)) - first[:-1][owner] < take[owner]
                parts.append(grams[early])
                owners.append(owner[early] + base)
                set_ids.append(_fingerprints(grams, first))
                base += len(n)
            if not base:
                continue
            grams, owner, ids = map(np.concatenate, (parts, owners, set_ids))
            once = np.zeros(len(ids), bool)  # equal sets of this batch count once
            once[np.unique(ids, return_index=True)[1]] = True
            grams, owner = grams[once[owner]], owner[once[owner]]
            if not len(grams):
                continue
            order = np.argsort(grams)
            grams, owner = grams[order], owner[order]
            start = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
            size = np.diff(np.concatenate([start, [len(grams)]]))
            local = np.bincount(owner[np.repeat(size > 1, size)], minlength=len(ids))
            token, holder = grams[start], np.where(size > 1, 0, ids[owner[start]])
            cut = np.concatenate([np.searchsorted(token, bounds), [len(token)]])
            known = np.flatnonzero(local)
            none = np.zeros(0, np.int64)
            home = int(ids[once][0] % buckets)
            for b in range(buckets):
                s = slice(cut[b], cut[b + 1])
                if cut[b] < cut[b + 1] or b == home:
                    yield packed(b, token[s], holder[s], *((ids[known], local[known]) if b == home else (none, none)))

    def count(table: pa.Table) -> pa.Table:
        def joined(name, kind):
            return np.concatenate([np.frombuffer(x.as_py(), kind) for x in table[name]])
        grams, ids = joined("grams", np.uint64), joined("ids", np.int64)
        order = np.argsort(grams)
        grams, ids = grams[order], ids[order]
        twin = np.zeros(len(grams), bool)
        same = grams[1:] == grams[:-1]
        twin[1:] |= same
        twin[:-1] |= same
        grams, ids = grams[twin], ids[twin]
        order = np.lexsort((ids, grams))
        grams, ids = grams[order], ids[order]
        fresh = np.ones(len(grams), bool)
        fresh[1:] = (grams[1:] != grams[:-1]) | (ids[1:] != ids[:-1])
        grams, ids = grams[fresh], ids[fresh]
        twin = np.zeros(len(grams), bool)
        same = grams[1:] == grams[:-1]
        twin[1:] |= same
        twin[:-1] |= same
        found, n = np.unique(ids[twin & (ids != 0)], return_counts=True)
        return pa.table({"set_id": np.concatenate([found, joined("seen", np.int64)]),
                         "shared": np.concatenate([n, joined("counts", np.int64)])})

    return (docs.select(text_col)
            .mapInArrow(spread, "bucket int, grams binary, ids binary, seen binary, counts binary")
            .groupBy("bucket").applyInArrow(count, "set_id long, shared long")
            .groupBy("set_id").agg(F.sum("shared").alias("shared")))


def _shingles_of(docs: DataFrame, text_col: str, words: int) -> DataFrame:
    """(set_id, n, shingles, outline) of each text."""
    def shingles(batches):
        for batch in batches:
            for _, _, found in words_of(batch.column(0)):
                grams, first = shingle_sets(found, words)
                n = np.diff(first)
                bins = (grams % np.uint64(OUTLINE_BINS)).astype(np.int64) + np.repeat(np.arange(len(n)), n) * OUTLINE_BINS
                outline = np.bincount(bins, minlength=len(n) * OUTLINE_BINS).astype(np.int32)
                edges = np.arange(len(n) + 1, dtype=np.int32) * OUTLINE_BINS
                yield pa.record_batch(
                    [pa.array(_fingerprints(grams, first)), pa.array(n),
                     pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(grams.view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(edges), pa.array(outline))],
                    ["set_id", "n", "shingles", "outline"])
    return docs.select(text_col).mapInArrow(
        shingles, "set_id long, n long, shingles array<long>, outline array<int>")


def size_boundary(sets_by_size: dict[int, int], threshold: float) -> int:
    """Set size from which scanning lists is cheaper than enumerating shingle pairs.

    ``sets_by_size`` counts sets up to ``LARGEST_SMALL_SET``. Lists are only compared
    with their hubs, so an entry's cost does not depend on a list's length.
    """
    def rare(n):
        return n - math.ceil(round(n * threshold, 6)) + 1

    def cost(boundary):
        small = sum(c * math.comb(rare(n) + 1, 2) for n, c in sets_by_size.items() if n < boundary)
        large = sum(c * rare(n) * SCAN_COST for n, c in sets_by_size.items() if n >= boundary * threshold)
        return small + large
    return min(range(3, LARGEST_SMALL_SET + 2), key=cost)


def _candidate_keys(sets: DataFrame, threshold: float) -> DataFrame:
    """(key, set_id, n, own): two sets that can link share a key, whatever their sizes.

    ``own`` is the share of a set's shingles that no other set has.
    """
    entries = sets.select("set_id", "n", F.explode("shingles").alias("shingle"))
    lists = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    by_rarity = Window.partitionBy("set_id").orderBy("holders", "shingle")
    shared = F.count(F.lit(1)).over(Window.partitionBy("set_id"))
    rare = F.col("n") - F.ceil(F.round(F.col("n") * threshold, 6)) + 1
    ranked = stored(entries.join(lists, "shingle")
                    .withColumn("alone", F.col("n") - shared)
                    .withColumn("place", F.col("alone") + F.row_number().over(by_rarity))
                    .where(F.col("place") <= rare + 1)
                    .withColumn("own", F.col("alone") / F.col("n")).withColumn("rare", rare), "rare-shingles")
    sizes = {r["n"]: r["count"] for r in
             sets.where(F.col("n") <= LARGEST_SMALL_SET).groupBy("n").count().collect()}
    boundary = size_boundary(sizes, threshold)
    scanned = (ranked.where((F.col("place") <= F.col("rare")) & (F.col("n") >= boundary * threshold))
               .select(F.col("shingle").alias("key"), "set_id", "n", "own"))
    few = (ranked.where(F.col("n") < boundary).groupBy("set_id", "n", "own")
           .agg(F.array_sort(F.collect_list("shingle")).alias("s")))
    pairs = F.flatten(F.transform("s", lambda x, i: F.transform(
        F.slice("s", i + 2, F.size("s")), lambda y: F.xxhash64(x, y))))
    return scanned.unionByName(few.select(F.explode(pairs).alias("key"), "set_id", "n", "own"))


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``distance`` (1 - Jaccard similarity) to pairs (a, b) of set ids."""
    left = sets.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("s_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("s_b"))
    both = F.size(F.array_intersect("s_a", "s_b"))
    return (pairs.join(left, "a").join(right, "b").withColumn("both", both)
            .withColumn("either", F.col("n_a") + F.col("n_b") - F.col("both"))
            .select("a", "b", "both", "either", (1 - F.col("both") / F.col("either")).alias("distance")))


def _may_share_enough(a: str, b: str, sizes: Column, threshold: float) -> Column:
    """Whether two outlines leave room for a link: no more than a bin's lower count can be common."""
    most = F.aggregate(F.zip_with(a, b, lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    return most * (1 + threshold) >= sizes * threshold - 1e-6


def _least_distance(n_a: str, own_a: str, n_b: str, own_b: str):
    """What the distance of two sets is at least, from their sizes and the shingles only they have."""
    common = F.least(F.col(n_a) * (1 - F.col(own_a)), F.col(n_b) * (1 - F.col(own_b)))
    return 1 - common / (F.col(n_a) + F.col(n_b) - common)


def _linked_groups(keys: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """(node, component) for the sets with keys: what any links connect has one component."""
    linked = F.expr(f"both >= either * {threshold!r}D - 1e-9")
    central = F.min(F.struct("own", "set_id"))["set_id"]
    hubs = keys.groupBy("key").agg(central.alias("a"), F.count(F.lit(1)).alias("members")).where("members > 1")
    keys = stored(keys.join(hubs, "key"), "candidate-keys")
    to_hub = stored(_compare(keys.where("a != set_id").select("a", F.col("set_id").alias("b")).distinct(), sets),
                    "hub-distances")
    links = to_hub.where(linked)
    # Each set leans on its nearest linked hub; a hub that leans on another one passes its sets on.
    lean = links.groupBy("b").agg(F.min_by("a", F.struct("distance", "a")).alias("hub"),
                                  F.min(F.struct("distance", "a"))["distance"].alias("radius"))
    onward = lean.select(F.col("b").alias("hub"), F.col("hub").alias("next"), F.col("radius").alias("more"))
    for _ in range(2):
        lean = (lean.join(onward, "hub", "left")
                .select("b", F.coalesce("next", "hub").alias("hub"),
                        (F.col("radius") + F.coalesce("more", F.lit(0.0))).alias("radius")))
    traits = stored(keys.select("set_id", "n", "own").distinct(), "set-traits")
    placed = stored(traits.join(lean.withColumnRenamed("b", "set_id"), "set_id", "left")
                    .withColumn("hub", F.coalesce("hub", "set_id")).withColumn("radius", F.coalesce("radius", F.lit(0.0)))
                    .join(traits.select(F.col("set_id").alias("hub"), F.col("n").alias("hub_n"),
                                        F.col("own").alias("hub_own")), "hub"), "hubs-of-sets")
    listed = stored(keys.select("key", "set_id").join(placed, "set_id"), "placed-sets")
    groups = listed.groupBy("key", "hub", "hub_n", "hub_own").agg(F.max("radius").alias("reach"))
    crossed = groups.groupBy("key").agg(F.count(F.lit(1)).alias("hubs")).where("hubs > 1").select("key")
    groups = groups.join(crossed, "key")
    one, two = ({c: f"{c}_{x}" for c in ("hub_n", "hub_own", "reach")} | {"hub": x} for x in "ab")
    slack = 1 - threshold + 1e-9
    apart = _least_distance("hub_n_a", "hub_own_a", "hub_n_b", "hub_own_b")
    hub_pairs = (groups.withColumnsRenamed(one).join(groups.withColumnsRenamed(two), "key").where("a < b")
                 .withColumn("reach", F.col("reach_a") + F.col("reach_b"))
                 .where(apart - F.col("reach") <= slack).groupBy("a", "b").agg(F.max("reach").alias("reach")))
    hub_pairs = stored(hub_pairs, "hub-pairs")
    between = stored(_compare(hub_pairs.select("a", "b"), sets).join(hub_pairs, ["a", "b"]), "hub-pair-distances")
    links = links.select("a", "b").unionByName(between.where(linked).select("a", "b"))
    # Members of two hubs' groups can link only if the hubs are near enough for it.
    groups = stored(traits.select(F.col("set_id").alias("node")).join(connected_components(links), "node", "left")
                    .select("node", F.coalesce("component", "node").alias("component")), "linked-groups")
    members = (placed.join(groups.withColumnsRenamed({"node": "set_id", "component": "group"}), "set_id")
               .join(sets.select("set_id", "outline"), "set_id")
               .select("set_id", "n", "own", "hub", "radius", "group", "outline"))
    sizes = placed.groupBy("hub").agg(F.count(F.lit(1)).alias("members"))
    open_hubs = between.where(~linked & (F.col("distance") - F.col("reach") <= slack)).select("a", "b", "distance")
    for side in "ab":
        open_hubs = open_hubs.join(sizes.withColumnsRenamed({"hub": side, "members": f"members_{side}"}), side)
    swap = F.col("members_b") > F.col("members_a")  # the smaller group is spread out first
    open_hubs = open_hubs.select(F.when(swap, F.col("b")).otherwise(F.col("a")).alias("hub_a"),
                                 F.when(swap, F.col("a")).otherwise(F.col("b")).alias("hub_b"),
                                 F.col("distance").alias("apart"))
    one, two = ({c: f"{c}_{x}" for c in ("n", "own", "hub", "radius", "group", "outline")} | {"set_id": x}
                for x in "ab")
    left_open = (open_hubs.join(members.withColumnsRenamed(two), "hub_b").join(members.withColumnsRenamed(one), "hub_a")
                 .where("group_a != group_b and (a != hub_a or b != hub_b)")
                 .where(F.col("apart") - F.col("radius_a") - F.col("radius_b") <= slack)
                 .where(_least_distance("n_a", "own_a", "n_b", "own_b") <= slack)
                 .where(_may_share_enough("outline_a", "outline_b", F.col("n_a") + F.col("n_b"), threshold))
                 .select("a", "b", "group_a", "group_b"))
    left_open = stored(left_open, "open-pairs")
    late = stored(_compare(left_open.select("a", "b"), sets).where(linked).join(left_open, ["a", "b"])
                  .select("group_a", "group_b").distinct(), "late-links")
    if late.isEmpty():
        return groups
    joined = connected_components(late, "group_a", "group_b").select(
        F.col("node").alias("component"), F.col("component").alias("wider"))
    return groups.join(joined, "component", "left").select("node", F.coalesce("wider", "component").alias("component"))


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = 5, threshold: float = 0.75) -> DataFrame:
    """Group documents whose shingle sets link, directly or through others.

    Words are lower-cased (A-Z) runs of non-space characters; a set holds the
    distinct ``words``-word shingles, or the whole sequence of a shorter text.
    Two sets link at a Jaccard similarity of at least ``threshold`` (0.5 to 1).
    Returns ``id_col``, ``n_shingles``, ``component_id`` (smallest id in the
    group) and ``set_id`` (equal for equal sets), one row per input row.

    Null, empty and blank texts have an empty set and are linked with nothing;
    repeated rows stay repeated; other columns of ``docs`` are not looked at; an
    empty table gives an empty result.
    """
    profiles = stored(shingle_profiles(docs, id_col, text_col, words), "shingle-profiles")
    full = profiles.where("set_id != 0")
    firsts = full.groupBy("set_id").agg(F.min("id").alias("first_id"), F.first("n_shingles").alias("n"))
    wanted = F.greatest(F.lit(1), F.floor(F.col("n") * FILTER_SHARE))
    able = stored(_shared_counts(docs, text_col, words, threshold).join(firsts, "set_id")
                  .where(F.col("shared") >= wanted)
                  .select("set_id", F.col("first_id").alias(id_col)), "sets-that-can-link")
    texts = (docs.select(id_col, text_col).join(broadcast_if_small(able), id_col))
    sets = stored(_shingles_of(texts, text_col, words).dropDuplicates(["set_id"]), "shingle-sets")
    groups = _linked_groups(_candidate_keys(sets, threshold), sets, threshold)
    named = (firsts.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = named.join(lowest, "component").select("set_id", "component_id")
    return (profiles.join(ids, "set_id", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component_id", "id").alias("component_id"), "set_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     words: int = 5, threshold: float = 0.75) -> DataFrame:
    """``docs`` with one document of each group of ``link_similar``, the one with the smallest id.

    Of rows that repeat an id one stays. Rows without an id all stay.
    """
    groups = stored(link_similar(docs, id_col, text_col, words, threshold).select(id_col, "component_id"), "groups")
    surplus = groups.where(F.col("component_id") != F.col(id_col)).select(id_col).distinct()
    kept = docs.join(broadcast_if_small(surplus), id_col, "left_anti").select(*docs.columns)
    repeated = (groups.where(F.col("component_id") == F.col(id_col)).groupBy(id_col).count()
                .where("count > 1").select(id_col))
    if repeated.isEmpty():
        return kept
    repeated = broadcast_if_small(repeated)
    single = kept.join(repeated, id_col, "left_anti").select(*docs.columns)
    return single.unionByName(kept.join(repeated, id_col, "left_semi").select(*docs.columns).dropDuplicates([id_col]))
