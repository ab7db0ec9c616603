"""Exact search for the largest inner products by tiled matrix products.

Queries and stored vectors are dealt into blocks and slices; each pairing is one
matrix product in one task, which keeps only the best few scores per query.
These short lists are then merged in rounds, like a tree.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import first_per_key, tiles, usable_vectors, written
from tideline.session import ship_package

SLICE_ROWS = 16_384
BLOCK_QUERIES = 16_384
# Lists merged into one in each round.
FAN_IN = 32
# Products beyond this are no longer exact in double precision.
EXACT = 2.0**53


def inner_products(queries: np.ndarray, stored: np.ndarray) -> np.ndarray:
    """Exact inner products of integer-valued rows, held to the range of a long."""
    if not queries.size or not stored.size:
        return np.zeros((len(queries), len(stored)), np.int64)
    if np.abs(queries).max() * np.abs(stored).max() * queries.shape[1] < EXACT:
        return (queries @ stored.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    exact = whole(queries) @ whole(stored).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def best_per_query(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` best scores, ties to the smaller id, without the row's own id."""
    rows, columns = [], []
    for i, line in enumerate(scores):
        keep = np.flatnonzero(ids != own[i])
        if len(keep) > k:
            values = line[keep]
            keep = keep[values >= np.partition(values, len(values) - k)[len(values) - k]]
        keep = keep[np.lexsort((ids[keep], ~line[keep]))[:k]]
        rows.append(np.full(len(keep), i))
        columns.append(keep)
    return np.concatenate(rows), np.concatenate(columns)


def _tile_search(k: int):
    def search(key, stored: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(stored):
            ids, matrix = stored["id"].to_numpy(), np.stack(stored["vector"])
            for at in range(0, len(queries), 256):
                part = queries.iloc[at:at + 256]
                own = part["query_id"].to_numpy()
                scores = inner_products(np.stack(part["query"]), matrix)
                row, column = best_per_query(scores, ids, own, k)
                out.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[column], "score": scores[row, column],
                                         "part": key[1]}))
        return pd.concat(out) if out else pd.DataFrame(columns=["query_id", "vec_id", "score", "part"])

    return search


def largest_products(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id",
                     vector_col: str = "embedding", slice_rows: int = SLICE_ROWS) -> DataFrame:
    """For each query row of ``vectors`` the ``k`` other rows with the largest inner product.

    ``vector_col`` holds arrays of whole numbers; ``is_query`` is a condition on
    ``id_col`` (a long). Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score`` (long); ties go to the smaller id. Only vectors of equal length are
    compared. Rows with a null id or vector or with null or non-finite components
    take no part; a repeated id counts once, with its smallest vector. Products
    outside the range of a long are held at its ends.
    """
    ship_package(vectors.sparkSession)
    usable = written(usable_vectors(vectors.where(F.col(id_col).isNotNull()), id_col, vector_col)
                     .withColumn("length", F.size("vector")), "search-vectors")
    queries = usable.withColumnRenamed("id", id_col).where(is_query).select(
        "length", F.col(id_col).alias("query_id"), F.col("vector").alias("query"))
    lists = tiles(usable, queries, ["length"], "id", "query_id", slice_rows, BLOCK_QUERIES).applyInPandas(
        _tile_search(k), "query_id bigint, vec_id bigint, score bigint, part bigint")
    parts = math.ceil(usable.count() / slice_rows)
    best = [F.desc("score"), F.asc("vec_id")]
    while parts > FAN_IN:
        parts = math.ceil(parts / FAN_IN)
        lists = first_per_key(lists.withColumn("part", F.floor(F.col("part") / FAN_IN)), ["query_id", "part"], best, k)
    return first_per_key(lists, ["query_id"], best, k).select("query_id", "rank", "vec_id", "score")
