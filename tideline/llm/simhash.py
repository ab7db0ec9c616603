"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A text's fingerprint has a bit set where most of its word shingles' hashes have
it set, so similar texts differ in few bits. A vantage-point tree splits all
fingerprints by their distance from chosen points. By the triangle inequality, a
fingerprint within ``radius`` of another can lie across a split only if it is
itself within ``radius`` of the border, so each one is looked up in its own
leaf and the leaves beyond near borders, and no pair is missed. In a leaf it is
compared only with those that have one of ``radius + 1`` bands of bits in common.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import tiles, written
from tideline.session import ship_package

SHINGLE_WORDS = 4
RADIUS = 4
# Fingerprints per leaf (comparing within a leaf costs less than copying into many), and how
# many per leaf the tree is drawn from.
LEAF_ROWS = 32_768
SAMPLE_PER_LEAF = 32
# The tree never has more leaves; every task gets a copy of it (16 bytes per leaf).
MAX_LEAVES = 4_096


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, as a signed integer; zero without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = (ends - sizes).tolist(), ends[min(shingle_words, len(words)) - 1:].tolist()
    digest, n, ones = xxhash.xxh64_intdigest, len(ends), np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        hashes = np.array([digest(joined[a:b], 42) for a, b in
                           zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of each text as a long. Words are split at ASCII white space, A-Z lower-cased."""
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(F.coalesce(text, F.lit("")))


class VantageTree:
    """A complete binary tree over 64-bit fingerprints; node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A fingerprint goes left if it differs from the node's point in at most the node's ``limit`` bits."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.points, self.limits = np.zeros(2**depth - 1, np.uint64), np.zeros(2**depth - 1, np.int64)
        random = np.random.default_rng(0)
        groups = [sample]
        for node in range(2**depth - 1):
            group = groups[node]
            self.points[node] = random.choice(group if len(group) else sample)
            distance = self.distance(group, np.full(len(group), node))
            self.limits[node] = np.median(distance) if len(group) else 32
            groups += [group[distance <= self.limits[node]], group[distance > self.limits[node]]]
            groups[node] = None

    def distance(self, prints: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.bitwise_count(prints ^ self.points[nodes]).astype(np.int64)

    def leaves(self, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``prints`` and the leaves that may hold neighbours within ``radius``."""
        row, node = np.arange(len(prints)), np.zeros(len(prints), np.int64)
        for _ in range(self.depth):
            distance, limit = self.distance(prints[row], node), self.limits[node]
            left, right = distance <= limit + radius, distance > limit - radius
            row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
        return row, node


def _roots(pairs: np.ndarray) -> np.ndarray:
    """Each member of ``pairs`` beside the smallest one that chains of pairs connect it to."""
    members, ends = np.unique(pairs, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    root = np.arange(len(members))
    while True:
        lower, lowest = root.copy(), np.minimum(root[a], root[b])
        np.minimum.at(lower, a, lowest)
        np.minimum.at(lower, b, lowest)
        lower = lower[lower]
        if (lower == root).all():
            return np.stack([members, members[root]], axis=1)
        root = lower


def _links(radius: int):
    # Of ``radius + 1`` bands of bits, fingerprints within ``radius`` have at least one in common.
    borders = np.linspace(0, 64, radius + 2).astype(int).tolist()
    bands = [np.uint64(2**end - 2**start) for start, end in zip(borders, borders[1:])]

    def search(key, stored: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        """Enough links to connect all within ``radius``: each to the smallest member of its group."""
        members, guests = stored["print"].to_numpy().view(np.uint64), visitors["visitor"].to_numpy().view(np.uint64)
        found = []
        for band in bands if len(members) else ():
            # In order of the band, those that share it with a block of visitors lie side by side.
            members, guests = members[np.argsort(members & band)], guests[np.argsort(guests & band)]
            shared = members & band
            for at in range(0, len(guests), 256):
                asked = guests[at:at + 256]
                first = np.searchsorted(shared, asked[0] & band)
                inside = members[first:np.searchsorted(shared, asked[-1] & band, side="right")]
                apart = np.bitwise_count(asked[:, None] ^ inside[None, :])
                near = (apart > 0) & (apart <= radius)
                rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
                near = near[np.ix_(rows, columns)]
                label, none = np.arange(len(columns)), len(columns)
                while len(columns):
                    lowest = np.where(near, label, none).min(axis=1)
                    lower = np.where(near, lowest[:, None], none).min(axis=0)
                    if (lower == label).all():
                        break
                    label = lower
                if len(columns):
                    found.append(np.stack([asked[rows], inside[columns[lowest]]], axis=1))
                    found.append(np.stack([inside[columns], inside[columns[label]]], axis=1))
        pairs = _roots(np.concatenate(found).view(np.int64)) if found else np.zeros((0, 2), np.int64)
        return pd.DataFrame(pairs[pairs[:, 0] != pairs[:, 1]], columns=["a", "b"])

    return search


def near_links(prints: DataFrame, radius: int = RADIUS, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all of ``prints`` (distinct longs in column
    ``print``) which chains of steps of at most ``radius`` bits connect."""
    n = prints.count()
    depth = min(max(0, math.ceil(math.log2(max(n, 1) / leaf_rows))), int(math.log2(MAX_LEAVES)))
    sample = prints.orderBy(F.xxhash64("print")).limit(SAMPLE_PER_LEAF * 2**depth).toPandas()["print"]
    tree = VantageTree(sample.to_numpy(np.int64).view(np.uint64), depth)

    def placed(batches):
        for batch in batches:
            values = batch["print"].to_numpy()
            home = np.zeros(len(values), np.int64)
            row, leaf = tree.leaves(values.view(np.uint64), 0)
            home[row] = leaf
            row, leaf = tree.leaves(values.view(np.uint64), radius)
            # Of two leaves' members, those of the higher leaf visit the lower one.
            once = leaf <= home[row]
            row, leaf = row[once], leaf[once]
            yield pd.DataFrame({"leaf": leaf, "print": values[row], "home": leaf == home[row]})

    visits = written(prints.select("print").mapInPandas(placed, "leaf bigint, print bigint, home boolean"), "tree-visits")
    return tiles(visits.where("home").select("leaf", "print"), visits.select("leaf", F.col("print").alias("visitor")),
                 ["leaf"], "print", "visitor", leaf_rows, 4 * leaf_rows).applyInPandas(
        _links(radius), "a bigint, b bigint").distinct()


def connected(links: DataFrame) -> DataFrame:
    """The smallest member (``root``) reachable from each linked ``node``.

    Alternates two steps until nothing changes: hang every node's larger neighbours
    on its smallest one, then its smaller neighbours too. Each round is a table."""
    edges = written(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges
        seen = state
        both = edges.union(edges.select("root", "node"))
        lowest = both.groupBy(F.col("node").alias("at")).agg(F.least("at", F.min("root")).alias("lowest"))
        hung = edges.join(lowest, F.col("root") == F.col("at")).select("node", F.col("lowest").alias("root")).distinct()
        hung = written(hung, "links")
        lowest = hung.groupBy(F.col("node").alias("at")).agg(F.min("root").alias("lowest"))
        moved = hung.join(lowest, F.col("node") == F.col("at"))
        edges = written(
            moved.where("root != lowest").select(F.col("root").alias("node"), F.col("lowest").alias("root"))
            .union(lowest.select("at", "lowest")).distinct(), "links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = (),
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per input row: ``id_col``, the columns in ``keep``,
    ``fingerprint`` (a long) and ``component_id``, the smallest id of the group
    (null if all its ids are null). Texts under ``shingle_words`` words count as one
    shingle; null texts and texts without words have fingerprint zero and are linked
    like any other.
    """
    ship_package(docs.sparkSession)
    marked = written(docs.select(id_col, *keep, fingerprints(F.col(text_col), shingle_words).alias("fingerprint")),
                     "fingerprints")
    prints = written(marked.groupBy(F.col("fingerprint").alias("print")).agg(F.min(id_col).alias("first")), "prints")
    roots = connected(near_links(prints, radius))
    rooted = prints.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("group"))
    groups = rooted.groupBy("group").agg(F.min("first").alias("component_id"))
    named = written(rooted.join(groups, "group").select("print", "component_id"), "components")
    return marked.join(named, F.col("fingerprint") == F.col("print")).drop("print")
