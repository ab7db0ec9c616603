"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.session import run_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    Later steps start from the stored table: nothing is computed twice, the
    table survives lost executors, its size is known to the optimizer, and
    scans read only the columns they need.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tiles(stored: DataFrame, queries: DataFrame, keys: list[str], stored_id: str, query_id: str,
          stored_rows: int, query_rows: int):
    """Pair each key's queries with all stored rows of that key, in bounded tiles.

    Stored rows of a key are dealt into slices of about ``stored_rows`` and its
    queries into blocks of about ``query_rows``; each block meets each slice in
    one group, so a hot key becomes many groups. Returns the cogrouped frame;
    stored rows come first. Groups without a query are dropped before the shuffle.
    """
    sizes = written(
        stored.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / stored_rows).alias("_slices")).join(
            queries.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / query_rows).alias("_blocks")), keys),
        "tile-sizes")
    upto = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    left = stored.join(sizes, keys).withColumns({
        "_slice": F.pmod(F.xxhash64(stored_id), F.col("_slices")), "_block": upto("_blocks")})
    right = queries.join(sizes, keys).withColumns({
        "_block": F.pmod(F.xxhash64(query_id), F.col("_blocks")), "_slice": upto("_slices")})
    # Both sides may stem from one table; new names keep their keys apart.
    at = {k: f"_of_query_{k}" for k in [*keys, "_slice", "_block"]}
    right = right.drop("_slices", "_blocks")
    right = right.select(*[F.col(c).alias(at.get(c, c)) for c in right.columns])
    return left.drop("_slices", "_blocks").groupBy(*at).cogroup(right.groupBy(*at.values()))


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared.

    Rows with a null id or vector, or with null, NaN or infinite components, are
    left out. An id that repeats keeps its smallest vector."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & vector.isNotNull() & finite).groupBy(
        F.col(id_col).alias("id")).agg(F.min(vector).alias("vector"))


def first_per_key(df: DataFrame, keys: list[str], order: list, n: int) -> DataFrame:
    """The first ``n`` rows of each key in the given order, with ``rank`` from 1.

    Every task first cuts its own rows down to ``n`` per key, so a hot key stays small."""
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(
        F.col("rank") <= n)
