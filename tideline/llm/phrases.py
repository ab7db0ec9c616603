"""Phrases whose words stand together more often than chance, by language.

Counting every phrase exactly would take memory for each one that occurs, and nearly
all occur once. So two passes are made. The first gives each phrase a 64-bit key, deals
the keys to hash partitions and keeps a Misra-Gries summary of each: a few counters
that no frequent phrase can miss. The second counts exactly, but only phrases whose key
is in a filter made from the summaries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.common import written
from tideline.llm.words import Words, byte_kinds, slices, split_words
from tideline.session import ship_package

KINDS = byte_kinds(b" \t", b".,;:!?\n\v\f\r")
NO_LANGUAGE = "und"
# Bytes of text for each hash partition; it has at most as many phrases of one to three words, mostly a third.
PARTITION_BYTES = 4 << 20
# Bytes of text whose phrases are held at a time. Python keeps much of what its largest arrays took.
SLICE_BYTES = 2 << 20
# Counters of a summary for each that mass / threshold asks for: more let fewer rare phrases through.
SPARE = 4
# Bits of the filter for each key, its largest size (32 MB) and how many bits a key sets.
BITS_PER_KEY, MAX_BITS, PROBES = 16, 1 << 28, 3
# Parts in which a language's phrases are ranked before the best of all are.
SHARES = 64
PHRASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
PROBE_SALTS = np.arange(1, PROBES + 1, dtype=np.uint64) * PHRASE


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * MIX
    return keys ^ (keys >> np.uint64(29))


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The hash partition of each key, by its leading bits."""
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def phrase_keys(words: Words, languages: np.ndarray, longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For phrases of 1 to ``longest`` words: where they start, and their keys, which differ by language."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.vocabulary), np.uint64, len(words.vocabulary))
    word = hashes[words.ids]
    at, keys = np.arange(len(word)), _mixed(word + languages[words.text])
    found = [(at, keys)]
    for n in range(1, longest):
        whole = at + n < len(word)
        at, keys = at[whole], keys[whole]
        whole = words.stretch[at] == words.stretch[at + n]
        at, keys = at[whole], keys[whole]
        keys = _mixed(keys * PHRASE + word[at + n])
        found.append((at, keys))
    return found


def _slices_with_languages(batches, text_col: str, lang_col: str):
    """Each slice's words, the languages in it, and each text's place among them."""
    for batch in batches:
        for part in slices(batch, text_col, SLICE_BYTES):
            langs = part.column(lang_col).fill_null(NO_LANGUAGE).dictionary_encode()
            yield split_words(part.column(text_col), KINDS), langs.dictionary.to_pylist(), langs.indices.to_numpy()


class MisraGries:
    """Counters for at most ``capacity`` keys. A key's count is too low by ``error`` at most, and
    ``error`` stays below the whole mass divided by the capacity, however many parts were merged."""

    def __init__(self, capacity: int):
        self.capacity, self.error, self.waiting, self.parts = capacity, 0, 0, []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.waiting += len(keys)
        if self.waiting > 2 * self.capacity:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([k for k, _ in self.parts] or [np.zeros(0, np.uint64)])
        counts = np.concatenate([c for _, c in self.parts] or [np.zeros(0, np.int64)])
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        keys, counts = keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts
        if len(keys) > self.capacity:
            cut = np.partition(counts, -self.capacity - 1)[-self.capacity - 1]
            self.error += int(cut)
            keys, counts = keys[counts > cut], counts[counts > cut] - cut
        self.parts, self.waiting = [(keys, counts)], 0
        return keys, counts


def frequent_keys(docs: DataFrame, threshold: int, longest: int, text_col: str, lang_col: str) -> DataFrame:
    """``part`` and ``keys`` (``n`` 64-bit numbers in a row) for each of ``parts`` hash partitions: the
    keys of all phrases that occur ``threshold`` times in a language, and of some that occur a little less often."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = max(1, math.ceil(size / PARTITION_BYTES))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, langs, lang_of in _slices_with_languages(batches, text_col, lang_col):
            salts = np.array([xxhash.xxh3_64_intdigest(x) for x in langs], np.uint64)[lang_of]
            keys = np.sort(np.concatenate([k for _, k in phrase_keys(words, salts, longest)]))
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
            counts = np.diff(np.r_[starts, len(keys)]).astype("<u4")
            keys = keys[starts]
            # Sorted keys fall into partitions by their leading bits.
            part = part_of(keys, parts)
            ends = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            rows = [(p, keys[a:b].tobytes(), counts[a:b].tobytes(), int(counts[a:b].sum()))
                    for p, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary(), pa.int64()))],
                    ["part", "keys", "counts", "mass"])

    def summarize(dealt: pa.Table) -> pa.Table:
        mass = pc.sum(dealt["mass"]).as_py()
        summary = MisraGries(SPARE * mass // threshold + 1)
        for keys, counts in zip(dealt["keys"], dealt["counts"]):
            summary.add(np.frombuffer(keys.as_buffer(), "<u8"), np.frombuffer(counts.as_buffer(), "<u4").astype(int))
        keys, counts = summary.merge()
        keys = keys[counts + summary.error >= threshold]
        return pa.table({"part": dealt["part"][:1], "parts": [parts], "n": [len(keys)], "keys": [keys.tobytes()]})

    ship_package(docs.sparkSession)
    dealt = docs.select(text_col, lang_col).mapInArrow(deal, "part bigint, keys binary, counts binary, mass bigint")
    return dealt.groupBy("part").applyInArrow(summarize, "part bigint, parts bigint, n bigint, keys binary")


class KeyFilter:
    """A Bloom filter of bounded size, with a stretch of bits for each hash partition.

    The fuller it is, the more other keys pass."""

    def __init__(self, parts: int, stretch: int):
        self.parts, self.stretch = parts, stretch
        self.bits = np.zeros(parts * stretch // 8, np.uint8)

    def places(self, keys: np.ndarray, probe: int, parts: int) -> np.ndarray:
        inside = _mixed(keys ^ PROBE_SALTS[probe]) >> np.uint64(32)
        return part_of(keys, parts) * np.uint64(self.stretch) + ((inside * np.uint64(self.stretch)) >> np.uint64(32))

    def holding(self, keys: np.ndarray) -> np.ndarray:
        """Places in ``keys`` of those that pass."""
        left = np.arange(len(keys))
        for probe in range(PROBES):
            places = self.places(keys[left], probe, self.parts)
            left = left[(self.bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        return left


def key_filter(frequent: DataFrame) -> KeyFilter:
    """The filter of all keys. Each hash partition fills its own stretch, and only those are collected."""
    n, parts = frequent.agg(F.sum("n"), F.max("parts")).first()
    parts = parts or 1
    stretch = math.ceil(min(MAX_BITS, max(64, BITS_PER_KEY * (n or 0))) / parts / 8) * 8
    empty = KeyFilter(1, stretch)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, keys in zip(batch["part"], batch["keys"]):
                held, keys = np.zeros(stretch // 8, np.uint8), np.frombuffer(keys.as_buffer(), "<u8")
                for probe in range(PROBES):
                    at = empty.places(keys, probe, 1)
                    np.bitwise_or.at(held, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
                yield pa.RecordBatch.from_arrays([pa.array([part.as_py()]), pa.array([held.tobytes()])], ["part", "bits"])

    whole = KeyFilter(parts, stretch)
    for row in frequent.select("part", "keys").mapInArrow(fill, "part bigint, bits binary").toLocalIterator():
        at = row["part"] * stretch // 8
        whole.bits[at:at + stretch // 8] = np.frombuffer(row["bits"], np.uint8)
    return whole


def phrase_counts(docs: DataFrame, held: KeyFilter, longest: int, text_col: str, lang_col: str) -> DataFrame:
    """How often each phrase that passes the filter occurs: ``lang``, ``phrase``, ``words`` and ``a``.
    A row without a phrase has the number of all words of its language."""
    shared = docs.sparkSession.sparkContext.broadcast(held)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, langs, lang_of in _slices_with_languages(batches, text_col, lang_col):
            salts = np.array([xxhash.xxh3_64_intdigest(x) for x in langs], np.uint64)[lang_of]
            lang = lang_of[words.text]
            columns = [langs, [None] * len(langs), [0] * len(langs), np.bincount(lang, minlength=len(langs)).tolist()]
            for n, (at, keys) in enumerate(phrase_keys(words, salts, longest), 1):
                at = at[shared.value.holding(keys)]
                code = lang[at]
                for i in range(n):  # numbers phrases without ever comparing hashes
                    code = np.unique(code, return_inverse=True)[1] * len(words.vocabulary) + words.ids[at + i]
                _, first, times = np.unique(code, return_index=True, return_counts=True)
                spelled = [[words.vocabulary[w] for w in words.ids[at[first] + i].tolist()] for i in range(n)]
                columns[0] = columns[0] + [langs[x] for x in lang[at[first]].tolist()]
                columns[1] += map(b" ".join, zip(*spelled))
                columns[2] += [n] * len(first)
                columns[3] += times.tolist()
            yield pa.RecordBatch.from_arrays([
                pa.array(columns[0], pa.string()), pa.array(columns[1], pa.binary()).cast(pa.string()),
                pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.int64())], ["lang", "phrase", "words", "a"])

    return docs.select(text_col, lang_col).mapInArrow(
        count, "lang string, phrase string, words int, a bigint").groupBy("lang", "phrase", "words").agg(
        F.sum("a").alias("a"))


def collocations(docs: DataFrame, threshold: int = 10, longest: int = 3, contained_percent: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur ``threshold`` times in a language, with their score.

    Returns ``lang``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of the two
    parts it is cut into), ``n`` (all words of the language) and ``score``, a million times
    a * a / (l * r), rounded down. Of several cuts the one with the lowest score counts, then
    the first. Phrases go that occur in a longer one ``contained_percent`` of the time or more.

    Words are split at blanks and tabs with A-Z lower-cased; phrases do not reach across
    ``. , ; : ! ?`` or line ends. Null texts are empty and a null language is "und". Rows
    that repeat count each time, and no documents give no phrases. Texts of any length are
    taken whole; one text with its arrays must fit in a worker's memory.
    """
    docs = docs.select(text_col, lang_col)
    held = key_filter(written(frequent_keys(docs, threshold, longest, text_col, lang_col), "frequent-keys"))
    counts = written(phrase_counts(docs, held, longest, text_col, lang_col).where(
        F.col("phrase").isNull() | (F.col("a") >= threshold)), "phrase-counts")
    found = counts.where("words > 1").withColumn("word", F.split("phrase", " "))
    part = lambda start, n: F.array_join(F.slice("word", start, n), " ")

    cuts = found.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"), "word",
                        "words")
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"),
                       part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("rest"))
    known = lambda phrase, times: counts.where("words > 0").select("lang", F.col("phrase").alias(phrase), F.col("a").alias(times))
    scored = cuts.join(known("first", "l"), ["lang", "first"]).join(known("rest", "r"), ["lang", "rest"]).withColumn(
        "score", F.expr("1000000 * cast(a as decimal(19)) * a div (cast(l as decimal(19)) * r)"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))

    inner = [found.where(F.col("words") > n).select("lang", "a", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("words") - n + 1), lambda start: part(start, F.lit(n)))).alias("phrase"))
        for n in range(2, longest)]
    if inner:
        longer = reduce(DataFrame.unionByName, inner).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
        lowest = lowest.join(longer, ["lang", "phrase"], "left").where(
            F.coalesce(100 * F.col("longer") < contained_percent * F.col("a"), F.lit(True)))
    totals = counts.where("words = 0").select("lang", F.col("a").alias("n"))
    return lowest.join(totals, "lang").select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")


def best_phrases(found: DataFrame, n: int) -> DataFrame:
    """Each language's first ``n`` phrases: highest score, most occurrences, then in byte order.

    A language is first cut down in ``SHARES`` parts, so that no task ranks all its phrases."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    return found.withColumn("rank", rank("lang", share)).where(F.col("rank") <= n).withColumn(
        "rank", rank("lang")).where(F.col("rank") <= n)
