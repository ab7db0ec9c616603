"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns the unit vectors by its own pseudo-random rotation (sign flips
and fast Hadamard transforms, three times) and puts a vector into the bucket of
the signed axis nearest to it. A query looks into the buckets of its several
nearest axes in every table, and everything found there is ranked by its exact
distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import first_per_key, tiles, usable_vectors, written
from tideline.session import ship_package

SLICE_ROWS = 16_384
BLOCK_QUERIES = 16_384


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row (a power of two long), scaled to keep lengths."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
        half *= 2
    return rows / np.sqrt(width)


def axis_scores(vectors: np.ndarray, seed: list[int]) -> np.ndarray:
    """How near each unit vector lies to every signed axis after the rotation named by ``seed``."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), width))
    turned[:, :vectors.shape[1]] = vectors
    flips = np.random.default_rng(seed)
    for _ in range(3):
        turned = hadamard(turned * flips.choice([-1.0, 1.0], width))
    return np.concatenate([turned, -turned], axis=1)


def nearest_buckets(vectors: np.ndarray, table: int, axes: int, probes: int) -> np.ndarray:
    """The ``probes`` best buckets of each vector in ``table``, best first.

    A bucket is named by one signed axis for each of ``axes`` rotations."""
    rows = np.arange(len(vectors))[:, None]
    buckets, sums = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
    for axis in range(axes):
        scores = axis_scores(vectors, [table, axis])
        top = np.argsort(-scores, axis=1, kind="stable")[:, :probes]
        all_sums = (sums[:, :, None] + scores[rows, top][:, None, :]).reshape(len(vectors), -1)
        all_buckets = (buckets[:, :, None] * scores.shape[1] + top[:, None, :]).reshape(len(vectors), -1)
        best = np.argsort(-all_sums, axis=1, kind="stable")[:, :probes]
        buckets, sums = all_buckets[rows, best], all_sums[rows, best]
    return buckets


def _hasher(tables: int, axes: int, probes: int):
    @F.pandas_udf("array<struct<table:int,bucket:bigint>>")
    def hashed(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), index=vectors.index, dtype=object)
        for _, same in vectors.groupby(vectors.map(len)):
            rows = np.stack(same)
            rows = rows / np.abs(rows).max(axis=1, keepdims=True)
            rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
            found = [nearest_buckets(rows, table, axes, probes) for table in range(tables)]
            for i, at in enumerate(same.index):
                out[at] = [{"table": t, "bucket": int(b)} for t in range(tables) for b in found[t][i]]
        return out

    return hashed


def _bucket_search(k: int):
    def search(key, stored: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        asked, found, scores = [], [], []
        if len(stored) and len(queries):
            first, matrix = stored["first_id"].to_numpy(), np.stack(stored["vector"])
            for query_id, query in zip(queries["query_class"], queries["query"]):
                distance = np.sqrt(((matrix - query) ** 2).sum(axis=1))
                near = np.arange(len(distance))
                if len(near) > k:
                    near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
                near = near[np.lexsort((first[near], distance[near]))[:k]]
                asked.append(np.full(len(near), query_id))
                found.append(near)
                scores.append(distance[near])
        if not asked:
            return pd.DataFrame(columns=["query_class", "first_id", "ids", "score"])
        near = np.concatenate(found)
        return pd.DataFrame({"query_class": np.concatenate(asked), "first_id": first[near],
                             "ids": stored["ids"].to_numpy()[near], "score": np.concatenate(scores)})

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id",
                       vector_col: str = "embedding", tables: int = 12, axes: int = 1, probes: int = 8) -> DataFrame:
    """For each query row of ``vectors`` the ``k`` nearest other rows found, by Euclidean distance.

    ``is_query`` is a condition on ``id_col`` (a long). Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score`` (the distance, in double
    precision, of the vectors as given); ties go to the smaller id. More
    ``tables`` or ``probes`` find more; more ``axes`` make smaller buckets, for
    larger collections. Equal vectors are hashed and compared once. Only vectors
    of equal length are compared. Rows with a null id or vector, null or
    non-finite components or only zeros take no part; a repeated id counts once,
    with its smallest vector. A query whose buckets hold fewer than ``k`` others is
    compared with all vectors, so it gets fewer only if there are no more.
    """
    ship_package(vectors.sparkSession)
    usable = written(usable_vectors(vectors, id_col, vector_col).where(F.exists("vector", lambda x: x != 0)),
                     "search-vectors")
    # A query needs at most k + 1 ids of equal vectors: its own and the k smallest others.
    classes = first_per_key(usable, ["vector"], [F.asc("id")], k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list("id")).alias("ids"))
    index = written(classes.select(
        "vector", "ids", F.col("ids")[0].alias("first_id"), F.size("vector").alias("length"),
        _hasher(tables, axes, 1)("vector").alias("buckets")), "search-index")
    asked = usable.withColumnRenamed("id", id_col).where(is_query).select(F.col(id_col).alias("query_id"), "vector")
    query_classes = asked.groupBy("vector").agg(F.min("query_id").alias("query_class"))
    probed = written(query_classes.select(
        "query_class", F.col("vector").alias("query"), F.size("vector").alias("length"),
        _hasher(tables, axes, probes)("vector").alias("buckets")), "search-probes")

    stored = index.select("vector", "ids", "first_id", "length", F.inline("buckets"))

    def nearest(stored: DataFrame, queries: DataFrame, keys: list[str]) -> DataFrame:
        found = tiles(stored, queries, keys, "first_id", "query_class", SLICE_ROWS, BLOCK_QUERIES).applyInPandas(
            _bucket_search(k + 1), "query_class bigint, first_id bigint, ids array<bigint>, score double")
        return first_per_key(found.dropDuplicates(["query_class", "first_id"]), ["query_class"],
                             [F.asc("score"), F.asc("first_id")], k + 1)

    near = written(nearest(stored, probed.select("query_class", "query", "length", F.inline("buckets")),
                           ["length", "table", "bucket"]), "search-answers")
    enough = near.groupBy("query_class").agg(F.sum(F.size("ids")).alias("n")).where(F.col("n") > k)
    short = written(probed.drop("buckets").join(enough, "query_class", "left_anti"), "short-answers")
    best = near.join(short, "query_class", "left_anti").unionByName(
        nearest(index.drop("buckets"), short, ["length"]))
    members = asked.join(query_classes, "vector").select("query_id", "query_class")
    answers = members.join(best, "query_class").select("query_id", "score", F.explode("ids").alias("vec_id"))
    return first_per_key(answers.where("vec_id != query_id"), ["query_id"], [F.asc("score"), F.asc("vec_id")], k) \
        .select("query_id", "rank", "vec_id", "score")
