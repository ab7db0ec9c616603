"""Compare a Spark DataFrame with a DuckDB statement over the same feeds."""

from __future__ import annotations

import decimal

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

FEEDS = [
    "user_behavior", "behavior_lines", "click_log", "order_events", "payment_events",
    "login_events", "sensor_readings", "url_rules", "text_lines", "keyed_lines",
    "login_transitions", "slot_auctions",
]


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` over views named after the feeds; timestamps as epoch microseconds."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    table = con.execute(sql).to_arrow_table()
    cols = {}
    for field, column in zip(table.schema, table.columns):
        if pa.types.is_timestamp(field.type):
            column = pc.cast(pc.cast(column, pa.timestamp("us", tz="UTC")), pa.int64())
        cols[field.name] = column
    return pa.table(cols).to_pandas(integer_object_nulls=True)


def spark_rows(df) -> pd.DataFrame:
    """Collect ``df`` with timestamps as epoch microseconds (any year)."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    table = df.select(*cols).toArrow()
    return table.to_pandas(integer_object_nulls=True)


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_float_dtype(s):
            out[c] = s.round(9)
    out = out.astype(object).where(out.notna(), None)
    for c in out.columns:
        out[c] = out[c].map(_plain)
    return out.sort_values(list(out.columns), key=lambda col: col.map(repr)).reset_index(drop=True)


def _plain(v):
    """Plain Python scalars, so equal values print alike whatever engine made them."""
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 9)
    if hasattr(v, "item") and not isinstance(v, (list, dict, str, bytes)):
        v = v.item()
    if isinstance(v, float):
        return round(v, 9)
    return v


def assert_same(spark_df, folder: str, sql: str, float_cols=()) -> int:
    got = spark_rows(spark_df)
    want = duck(folder, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _normal(got), _normal(want)
    assert len(g) == len(w), (len(g), len(w))
    diff = (g.map(repr) != w.map(repr)).any(axis=1)
    assert not diff.any(), pd.concat([g[diff].head(5), w[diff].head(5)])
    return len(g)
