"""Judge page addresses by host rules and by a list of blocked addresses.

The list can be far larger than a broadcast allows, yet few pages are on it. A
blocked Bloom filter of the listed addresses, bounded in size, goes to every
task and lets possible hits through; only those are joined with the list itself,
which removes the filter's false positives. A fuller filter only sends more
addresses to the join, so results don't depend on its size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored

# A block is eight 64-bit words, one cache line; an address sets one bit in each.
WORDS = 8
MAX_FILTER_BYTES = 64 << 20
LISTED_PER_BLOCK = 32
# (host, path start, verdict); the longest fitting rule wins.
DEFAULT_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
                 ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page: host without ``www.`` and standard port, then the
    path without a closing slash, then the query without tracking parameters. Scheme and fragment go."""
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^www\.", ""), r":(80|443)$", "")
    query = F.coalesce(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), F.lit(""))
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|gclid|fbclid)=")))
    return F.concat(host, F.regexp_replace(path_of(url), "/+$", ""),
                    F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def build_filter(listed: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> np.ndarray:
    """Blocks x 8 words of the filter over the column ``address``; at most ``max_bytes``."""
    wanted = max(1, -(-listed.count() // LISTED_PER_BLOCK))
    blocks = min(wanted, max(1, max_bytes // (8 * WORDS)))
    rows = (listed.select(F.pmod(F.xxhash64("address"), F.lit(blocks)).alias("block"),
                          F.xxhash64("address", F.lit(1)).alias("__spread")))
    words = [F.bit_or(F.expr(f"shiftleft(1L, cast(shiftright(__spread, {7 * w}) & 63 as int))")).alias(f"w{w}")
             for w in range(WORDS)]
    found = rows.groupBy("block").agg(*words).toArrow()
    table = np.zeros((blocks, WORDS), np.uint64)
    at = found["block"].to_numpy()
    for w in range(WORDS):
        table[at, w] = found[f"w{w}"].to_numpy().view(np.uint64)
    return table


def may_contain(table: np.ndarray, first: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Whether addresses with these two hashes may be listed."""
    block = table[np.mod(first, len(table))]
    shifts = (np.right_shift(spread[:, None], 7 * np.arange(WORDS)) & 63).astype(np.uint64)
    return ((block >> shifts) & np.uint64(1)).all(axis=1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule whose host, or a parent of it, and path start fit; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, listed: DataFrame, id_col: str = "page_id", url_col: str = "url",
               listed_col: str = "url", rules: Sequence[tuple[str, str, str]] = DEFAULT_RULES) -> DataFrame:
    """A verdict on every page's address.

    Returns ``id_col``, ``host``, ``path``, ``rule`` (the longest fitting one, or
    null), ``verdict`` (the rule's; else ``block`` for listed addresses and
    ``allow`` for others) and ``listed``.

    Null addresses and those without ``://`` have an empty host and path and are
    never listed; repeated rows stay repeated, repeated list entries count once;
    an empty list allows what no rule blocks; extra columns are not looked at.
    """
    blocked = stored(listed.select(canonical_url(F.col(listed_col)).alias("address"))
                     .where("address is not null and address != ''").distinct(), "listed-addresses")
    table = pages.sparkSession.sparkContext.broadcast(build_filter(blocked))
    rows = (pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"),
                         path_of(F.col(url_col)).alias("path"),
                         F.coalesce(canonical_url(F.col(url_col)), F.lit("")).alias("address"))
            .withColumn("first", F.xxhash64("address")).withColumn("spread", F.xxhash64("address", F.lit(1))))

    def probe(batches):
        for batch in batches:
            hit = may_contain(table.value, batch.column("first").to_numpy(), batch.column("spread").to_numpy())
            yield pa.record_batch([*batch.columns[:4], pa.array(hit)], ["id", "host", "path", "address", "possible"])
    kind = pages.schema[id_col].dataType.simpleString()
    probed = stored(rows.mapInArrow(probe, f"id {kind}, host string, path string, address string, possible boolean"),
                    "probed-addresses")
    certain = probed.where("possible").join(blocked.withColumn("on_list", F.lit(True)), "address", "left")
    checked = certain.select("id", "host", "path", F.coalesce("on_list", F.lit(False)).alias("listed")).unionByName(
        probed.where("not possible").select("id", "host", "path", F.lit(False).alias("listed")))
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    return (checked.withColumn("found", rule).select(
        F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed"))
