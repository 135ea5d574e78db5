"""Mix sources to target weights by pivotal rounding, in DataFrame operations only.

A source whose target is 1.4 times its words needs every document once and 40 %
of them twice. Choosing those 40 % one by one at random misses the target by
chance. Pivotal rounding instead pairs two documents' fractions and moves words
from one to the other, in a random direction whose odds keep every document's
expected copies, until one fraction is 0 or 1. The words taken never change on
the way, so a source ends within one document of its target.

The pairing runs as a reduction tree: blocks of a few dozen documents of like
size are settled in parallel, each leaves at most one open fraction, and those
meet in the next level's blocks. No task sees more than a block, however large a
source is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import stored
from farebox.operators.joins import broadcast_if_small

BLOCK_ROWS = 64


def word_count(text: Column) -> Column:
    """Words (runs of characters other than space and tab to carriage return); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: float) -> DataFrame:
    """Add ``target`` to (source, source_size): a share of all words by weight.

    Sources in code-point order (null last) get the weights in turn, repeating.
    A target above ``most_copies`` times its source stops there, and the excess
    goes to the others by weight. In order of cap per weight, the capped sources
    come first, so running sums over the small source table give the common
    level of all the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = (sizes.withColumn("weight", F.get(turn, (F.row_number().over(by_name) - 1) % len(weights)))
              .withColumn("cap", F.col("source_size") * F.lit(float(most_copies)))
              .withColumn("room", F.col("cap") / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everything)
                                    - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                          / (F.sum("weight").over(everything)
                             - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
              .withColumn("capped", F.col("room") <= F.col("level")))
    level = F.max(F.when(~F.col("capped"), F.col("level"))).over(everything)  # it falls after the first
    return ranked.withColumn("shared", level).select(
        "source", "source_size",
        F.when(F.col("capped"), F.col("cap")).otherwise(F.col("weight") * F.col("shared")).alias("target"))


def _let(value: Column, use) -> Column:
    """Use a computed value several times without computing it anew each time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _meet(state: Column, unit: Column, seed: int, nearest: bool) -> Column:
    """One pairing: the open unit of ``state`` and the next one; one of them is settled.

    ``nearest`` moves words towards the open unit's nearer side, not by chance.
    """
    held = state["open"]
    chance = F.pmod(F.xxhash64(F.lit(seed), held["id"], unit["id"]), F.lit(1 << 40)) / float(1 << 40)
    ratio = held["size"] / unit["size"]

    def moved(m):
        up = held["part"] >= 0.5 if nearest else chance * (m["up"] + m["down"]) < m["down"]
        first = F.when(up, held["part"] + m["up"]).otherwise(held["part"] - m["down"])
        second = F.when(up, unit["part"] - m["up"] * ratio).otherwise(unit["part"] + m["down"] * ratio)
        return F.struct(_snap(first).alias("first"), _snap(second).alias("second"))

    def settled(m):
        one = _with_part(held, m["first"])
        two = _with_part(unit, m["second"])
        done = (m["first"] == 0) | (m["first"] == 1)
        return F.struct(F.when(done, two).otherwise(one).alias("open"),
                        F.concat(state["done"], F.array(F.when(done, one).otherwise(two))).alias("done"))

    room = F.struct(F.least(1 - held["part"], unit["part"] / ratio).alias("up"),
                    F.least(held["part"], (1 - unit["part"]) / ratio).alias("down"))
    return _let(_let(room, moved), settled)


def _snap(part: Column) -> Column:
    return F.when(part < 1e-9, 0.0).when(part > 1 - 1e-9, 1.0).otherwise(part)


def _with_part(unit: Column, part: Column) -> Column:
    return F.struct(unit["size"].alias("size"), unit["id"].alias("id"), part.alias("part"))


def _settle_blocks(units: DataFrame, keys: list[str], seed: int, nearest: bool = False) -> DataFrame:
    """One row per block: ``open`` (its last unit) and ``done`` (all others, settled)."""
    listed = units.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("size", "id", "part")), asc=False).alias("units"))
    start = F.struct(F.get("units", F.lit(0)).alias("open"), F.slice("units", 1, 0).alias("done"))
    rest = F.slice("units", F.lit(2), F.size("units"))
    return (listed.withColumn("state", F.aggregate(rest, start, lambda s, u: _meet(s, u, seed, nearest)))
            .select(*keys, "state.open", "state.done"))


def round_copies(units: DataFrame, seed: int = 0) -> DataFrame:
    """Settle ``part`` (0 to 1) of (source, id, size, part) to 0 or 1.

    Per source, the sum of ``size * part`` stays as it is but for the very last
    open unit, which goes to the nearer side. The last level has one unit per
    size class left; it closes the largest first, towards the nearer side, so
    that this last unit is a short document. ``size`` must be above 0 and (source,
    id) unique; the outcome depends on the rows and the seed alone.
    """
    like = F.floor(F.log2("size") * 2)
    classes = (units.groupBy("source", like.alias("class")).agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("blocks", F.ceil(F.col("rows") / BLOCK_ROWS)))
    classes = stored(classes, "mix-classes")
    most = classes.agg(F.max("blocks")).first()[0] or 1
    known = broadcast_if_small(classes.select(F.col("source").alias("s"), F.col("class").alias("c"), "blocks"))
    level = (units.withColumn("class", like)
             .join(known, F.col("source").eqNullSafe(F.col("s")) & (F.col("class") == F.col("c")))
             .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "id"), F.col("blocks"))).drop("s", "c", "blocks"))
    settled = []
    for _ in range(1 + math.ceil(math.log(max(most, 1), BLOCK_ROWS) - 1e-9)):
        step = stored(_settle_blocks(level, ["source", "class", "block"], seed), "mix-level")
        settled.append(step.select("source", F.explode("done").alias("u")))
        level = (step.select("source", "class", F.floor(F.col("block") / BLOCK_ROWS).alias("block"), "open.*"))
    last = stored(_settle_blocks(level, ["source"], seed, nearest=True), "mix-level")
    settled.append(last.select("source", F.explode(F.concat("done", F.array("open"))).alias("u")))
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select("source", "u.id", F.round("u.part").cast("long").alias("part"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3,
             id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
             seed: int = 0) -> DataFrame:
    """How often the mix takes each document: one row per (source, id).

    Returns ``source``, ``id``, ``rows`` (input rows with that id), ``size``
    (words of one row, the mean if they differ), ``source_size``, ``target`` and
    ``copies`` (0 to ``most_copies``).

    Null texts have 0 words; null sources are one source, null ids one document;
    rows that repeat an id are taken together; documents without words are taken
    once if their source is. An empty table gives an empty plan.
    """
    units = stored(docs.select(F.col(source_col).alias("source"), F.col(id_col).alias("id"),
                               word_count(F.col(text_col)).alias("size"))
                   .groupBy("source", "id").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("words")),
                   "mix-units")
    sizes = units.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = stored(source_targets(sizes, weights, most_copies), "mix-targets")
    named = broadcast_if_small(targets.withColumnRenamed("source", "s"))
    rate = F.least(F.lit(float(most_copies)), F.col("target") / F.nullif("source_size", F.lit(0)))
    rated = (units.join(named, F.col("source").eqNullSafe(F.col("s"))).drop("s")
             .withColumn("rate", F.coalesce(rate, F.lit(1.0)))
             .withColumn("whole", F.floor("rate")))
    open_units = rated.where("words > 0").select(
        "source", "id", F.col("words").alias("size"), (F.col("rate") - F.col("whole")).alias("part"))
    rounded = round_copies(open_units, seed).select(F.col("source").alias("s"), F.col("id").alias("i"), "part")
    same = F.col("source").eqNullSafe(F.col("s")) & F.col("id").eqNullSafe(F.col("i"))
    return (rated.join(rounded, same, "left")
            .select("source", "id", "rows", (F.col("words") / F.col("rows")).alias("size"), "source_size", "target",
                    F.when(F.col("words") == 0, F.least(F.lit(1), F.ceil("rate")))
                    .otherwise(F.col("whole") + F.coalesce("part", F.lit(0))).cast("long").alias("copies")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                seed: int = 0) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as ``plan_mix`` takes it."""
    plan = plan_mix(docs, weights, most_copies, id_col, source_col, text_col, seed).where("copies > 0")
    plan = broadcast_if_small(stored(plan.select(
        F.col("source").alias("__source"), F.col("id").alias("__id"), F.col("copies").alias("__copies")), "mix-plan"))
    same = docs[source_col].eqNullSafe(F.col("__source")) & docs[id_col].eqNullSafe(F.col("__id"))
    return (docs.join(plan, same)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(*docs.columns))
