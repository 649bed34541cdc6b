"""URL filtering: rules on host and path, then exact membership in a large host list.

The host list is encoded as a cascade of Bloom filters.  Level 1 holds the listed
keys; level 2 holds the unlisted keys of the corpus that level 1 takes for
listed; level 3 the listed keys that level 2 takes for false positives, and so
on until a level makes no error.  The levels are built against *every* key that the
corpus holds, so a probe of any of these is exact, at a few bits a key and
without a join.

Keys are dealt by hash into shards of bounded size, each with a cascade of its own.
Probing ships a bounded number of shards to the executors at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.textops import pick
from shelfcast.session import cut_lineage, join_path, ship_by_value

#: (rule, verdict): a host, which stands for its subdomains too, and the start of a path.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
KEYS_PER_SHARD = 200_000
BITS_PER_KEY, PROBES = 14, 8
#: Bytes of filters that executors hold at a time.
BROADCAST_BYTES = 64 << 20
#: A host is listed when more than this share of the characters it serves are symbols such as ``***``.
SYMBOL_SHARE = 0.05

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), F.lit("")),
                       _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both NULL if none does."""
    rule = verdict = F.lit(None).cast("string")
    for text, outcome in sorted(rules, key=lambda r: len(r[0])):
        at, _, start = text.partition("/")
        fits = ((host == at) | host.endswith("." + at)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, outcome).otherwise(verdict)
    return rule, verdict


def _places(h1: np.ndarray, h2: np.ndarray, level: int, bits: int) -> np.ndarray:
    """Bit positions of each key in a level, one row per probe."""
    step = (h2 ^ np.uint64((level * 0x9E3779B97F4A7C15) % 2**64)) | np.uint64(1)
    return np.stack([((h1 + np.uint64(k + 1) * step) >> np.uint64(11)) % np.uint64(bits) for k in range(PROBES)])


def _passes(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return ((bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def build_levels(h1: np.ndarray, h2: np.ndarray, listed: np.ndarray) -> list[np.ndarray]:
    """The bitmaps of one cascade over all its keys."""
    levels: list[np.ndarray] = []
    inside, outside = np.flatnonzero(listed), np.flatnonzero(~listed)
    while len(inside):
        bits = max(64, len(inside) * BITS_PER_KEY)
        bitmap = np.zeros(bits // 8 + 1, np.uint8)
        places = _places(h1[inside], h2[inside], len(levels), bits).ravel()
        np.bitwise_or.at(bitmap, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))
        levels.append(np.concatenate([np.frombuffer(np.uint64(bits).tobytes(), np.uint8), bitmap]))
        wrong = outside[_passes(bitmap, _places(h1[outside], h2[outside], len(levels) - 1, bits))]
        inside, outside = wrong, inside
    return levels


def probe_levels(levels: Sequence[np.ndarray], h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """Is each key listed?  The first level that refuses a key decides: an odd one says no, an even one yes."""
    out = np.full(len(h1), len(levels) % 2 == 1)
    open_ = np.arange(len(h1))
    for k, level in enumerate(levels):
        bits = int(level[:8].view(np.uint64)[0])
        passed = _passes(level[8:], _places(h1[open_], h2[open_], k, bits))
        out[open_[~passed]] = k % 2 == 1
        open_ = open_[passed]
    return out


def _key_hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(key, F.lit(1)).alias("h2")]


def build_cascade(keys: DataFrame, key: str, listed: str) -> tuple[DataFrame, int]:
    """Shards (``shard``, ``level``, ``bits``) over the distinct ``key`` values, and how many there are.

    ``listed`` says whether a key is on the list; a key with both answers is listed.
    """
    ship_by_value("shelfcast.llm")
    distinct = cut_lineage(keys.groupBy(*_key_hashes(F.col(key))).agg(F.max(F.coalesce(F.col(listed), F.lit(False))).alias("listed")))
    shards = max(1, math.ceil(distinct.count() / KEYS_PER_SHARD))

    def encode(group: tuple, table: pa.Table) -> pa.Table:
        h1, h2 = (table[c].to_numpy().view(np.uint64) for c in ("h1", "h2"))
        levels = build_levels(h1, h2, table["listed"].to_numpy())
        return pa.table({"shard": pa.array([group[0].as_py()] * len(levels), pa.int32()),
                         "level": pa.array(range(len(levels)), pa.int32()),
                         "bits": pa.array([x.tobytes() for x in levels], pa.binary())})

    coded = distinct.withColumn("shard", F.pmod(F.col("h2"), F.lit(shards)).cast("int"))
    return cut_lineage(coded.groupBy("shard").applyInArrow(encode, "shard int, level int, bits binary")), shards


def in_cascade(df: DataFrame, key: str, cascade: DataFrame, shards: int, name: str) -> DataFrame:
    """``df`` with the boolean ``name``: is the row's ``key`` listed?

    The filters go to the executors in groups of at most ``BROADCAST_BYTES``; each row is
    probed once, against the group that holds its shard.
    """
    ship_by_value("shelfcast.llm")
    spark, groups, room = df.sparkSession, [[0, 0]], BROADCAST_BYTES
    sizes = {r[0]: r[1] for r in cascade.groupBy("shard").agg(F.sum(F.length("bits"))).toLocalIterator()}
    for shard in range(shards):
        if sizes.get(shard, 0) > room and groups[-1][1] > groups[-1][0]:
            groups.append([shard, shard])
            room = BROADCAST_BYTES
        room -= sizes.get(shard, 0)
        groups[-1][1] = shard + 1
    coded = df.select("*", *[h.alias(f"_{n}") for n, h in zip(("h1", "h2"), _key_hashes(F.col(key)), strict=True)])
    shard = F.pmod(F.col("_h2"), F.lit(shards))
    kept = [f for f in df.schema.fields if f.name != name]

    def probe_with(levels):
        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                h1, h2 = (batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False).view(np.uint64)
                          for c in ("_h1", "_h2"))
                at, hit = (h2.view(np.int64) % shards), np.zeros(len(h1), bool)
                for s in np.unique(at):
                    mine = at == s
                    hit[mine] = probe_levels(levels.value.get(int(s), []), h1[mine], h2[mine])
                columns = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(hit)], names=[*[f.name for f in kept], name])
        return probe

    parts = []
    for lo, hi in groups:
        levels: dict[int, list] = {}
        for r in cascade.filter(F.col("shard").between(lo, hi - 1)).orderBy("shard", "level").collect():
            levels.setdefault(r.shard, []).append(np.frombuffer(r.bits, np.uint8))
        own = coded if len(groups) == 1 else coded.filter((shard >= lo) & (shard < hi))
        schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], f"`{name}` boolean"])
        parts.append(own.mapInArrow(probe_with(spark.sparkContext.broadcast(levels)), schema))
    return reduce(DataFrame.unionAll, parts)


def filter_urls(pages: DataFrame, listed_hosts: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``).

    ``listed_hosts`` has ``host``; other columns of either table are ignored.  The longest
    fitting rule decides; where none fits, a page is blocked if its host is
    listed.  A NULL url or one without ``://`` has an empty host and path, fits no
    rule and is allowed unless the empty host is listed.  Repeated rows each get their verdict.
    """
    urls = pick(pages, "page_id", "url").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    universe = urls.select("host", F.lit(False).alias("listed")).unionAll(
        pick(listed_hosts, "host").select("host", F.lit(True)))
    cascade, shards = build_cascade(universe, "host", "listed")
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = in_cascade(urls, "host", cascade, shards, "host_listed")
    return judged.select("page_id", "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, F.when(F.col("host_listed"), "block").otherwise("allow")).alias("verdict"),
                         "host_listed")


def symbol_hosts(pages: DataFrame, share: float = SYMBOL_SHARE) -> DataFrame:
    """Hosts whose pages, taken together, consist of ``#*$%`` to more than ``share``."""
    size = F.length("html")
    found = pick(pages, "url", "html").groupBy(url_host(F.col("url")).alias("host")).agg(
        F.sum(size - F.length(F.translate("html", "#*$%", ""))).alias("symbols"), F.sum(size).alias("size"))
    return found.filter((F.col("symbols") > share * F.col("size")) & (F.col("host") != "")).select("host")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's url, with the corpus's own symbol-ridden hosts as the host list."""
    pages = spark.read.parquet(join_path(tables_dir, "pages.parquet"))
    return filter_urls(pages, symbol_hosts(pages))
