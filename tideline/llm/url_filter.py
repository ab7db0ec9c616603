"""Judging URLs against a list of host and path rules with cascaded Bloom filters.

A URL is looked up by keys: the last labels of its host followed by the start
of its path, one key for each combination of lengths that the rules use. A
cascade tells exactly which keys are rules: its first Bloom filter holds the
rules, the second those corpus keys that the first one lets through by mistake,
the third the rules that the second lets through, and so on until no mistake is
left. The cascade is built over every key of the corpus, so its answers are
exact for that corpus, and judging is a plain expression without any join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import written

# Largest filter of a cascade, in bits: every task gets a copy (16 MB).
MAX_BITS = 1 << 27


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null URL or one without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


@dataclass
class BloomFilter:
    """Bits set for a set of keys, as 64-bit words; ``seed`` sets its hashes apart."""

    bits: int
    hashes: int
    seed: int
    words: str = ""

    def positions(self, key: Column) -> Column:
        start = F.pmod(F.xxhash64(F.lit(self.seed), key), F.lit(self.bits))
        step = F.pmod(F.xxhash64(key, F.lit(self.seed)), F.lit(self.bits - 1)) + 1
        return F.transform(F.sequence(F.lit(0), F.lit(self.hashes - 1)),
                           lambda i: F.pmod(start + i * step, F.lit(self.bits)))

    def fill(self, keys: DataFrame) -> BloomFilter:
        """Set the bits of ``keys`` (column ``key``): at most ``bits / 64`` words reach the driver."""
        set_bits = keys.select(F.explode(self.positions(F.col("key"))).alias("p")).groupBy(
            F.floor(F.col("p") / 64).alias("word")
        ).agg(F.bit_or(F.expr("shiftleft(1L, cast(p % 64 as int))")).alias("set"))
        words = [0] * (self.bits // 64 + 1)
        for row in set_bits.toLocalIterator():
            words[row["word"]] = row["set"]
        self.words = ",".join(map(str, words))
        return self

    def may_hold(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")
        return F.forall(self.positions(key), lambda p: F.getbit(
            F.get(words, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1)


@dataclass
class Cascade:
    """Exact membership of the keys it was built over."""

    levels: list[BloomFilter] = field(default_factory=list)

    def holds(self, key: Column) -> Column:
        found = F.lit(False)
        for level in reversed(self.levels):
            found = level.may_hold(key) & ~found
        return found


def _sized(n: int, error: float, seed: int) -> BloomFilter:
    hashes = max(1, round(-math.log2(error)))
    bits = max(64, math.ceil(n * hashes / math.log(2)))
    if bits > MAX_BITS:
        raise ValueError(f"{n} keys need a filter of {bits} bits; split the list, {MAX_BITS} is the limit")
    return BloomFilter(bits, hashes, seed)


def build_cascade(listed: DataFrame, keys_passing, universe_size: int) -> Cascade:
    """A cascade that holds the keys in ``listed`` (column ``key``).

    ``keys_passing(test)`` returns the corpus keys (column ``key``) for which the
    column function ``test`` is true; it is called once. The first filter errs so
    rarely that its mistakes are about as few as the listed keys; every later
    filter halves what is left.
    """
    listed = written(listed.select("key").distinct(), "listed-keys")
    n = listed.count()
    if not n:
        return Cascade()
    first = _sized(n, min(0.5, n / max(2 * universe_size, 1)), 0).fill(listed)
    passed = keys_passing(first.may_hold).select("key").distinct()
    inside, outside, levels = listed, written(passed.subtract(listed), "mistaken-keys"), [first]
    while n := outside.count():
        level = _sized(n, 0.25, len(levels)).fill(outside)
        levels.append(level)
        inside, outside = outside, written(inside.where(level.may_hold(F.col("key"))), "mistaken-keys")
    return Cascade(levels)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (replaced if present).

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A
    rule fits its host and all subdomains if the URL's path starts with the
    rule's; the longest fitting rule decides and ``rule`` is its host and path.
    A URL that no rule fits has a null ``rule`` and gets ``default``. A rule
    listed with both verdicts blocks; rules with a null part are ignored.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.lower("host").alias("host"), "path", "verdict", F.concat(F.lower("host"), "path").alias("key"))
    shapes = rules.select(F.size(F.split("host", r"\.")), F.length("path")).distinct().collect()
    host, path = host_and_path(F.col(url_col))
    pages = pages.withColumns({"host": host, "path": path, "rule": F.lit(None).cast("string")})
    keys = _lookup_keys(F.col("host"), F.col("path"), shapes)

    def passing(test):
        return pages.select(F.explode(F.filter(keys, test)).alias("key"))

    listed = build_cascade(rules, passing, pages.count() * len(shapes))
    blocked = build_cascade(rules.where("verdict = 'block'"), lambda test: rules.where(test(F.col("key"))),
                            rules.count())
    fitting = F.transform(F.filter(keys, listed.holds), lambda k: F.struct(F.length(k).alias("n"), k.alias("key")))
    return pages.withColumn("rule", F.array_max(fitting)["key"]).withColumn(
        "verdict", F.when(F.col("rule").isNull(), default)
        .when(blocked.holds(F.col("rule")), "block").otherwise("allow"))


def _lookup_keys(host: Column, path: Column, shapes: Sequence) -> Column:
    """The keys of a URL: for each (labels, path length) that its host and path can fill."""
    if not shapes:
        return F.array().cast("array<string>")
    labels = F.size(F.split(host, r"\."))
    return F.array_compact(F.array(*[
        F.when((labels >= n) & (F.length(path) >= m),
               F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, m)))
        for n, m in shapes]))
