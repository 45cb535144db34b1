"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = [
    "fda_products", "fda_packages", "nadac_prices", "rxn_atoms", "rxn_rels", "rxn_attrs",
    "spl_labels", "responses", "unii_substances", "hcris_reports", "hcris_alpha", "hcris_nmrc", "lineitem",
]


def canon(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        text = format(value.normalize(), "f")
        return "0" if text in ("-0", "0") else text
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((canon(k), canon(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value)
    return value


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    columns = list(rel.columns)
    rows = rel.fetchall()
    return columns, sorted((tuple(canon(v) for v in r) for r in rows), key=sort_key)


def spark_rows(df):
    rows = df.collect()
    return list(df.columns), sorted((tuple(canon(v) for v in r) for r in rows), key=sort_key)


def assert_same(df, folder: str, sql: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    if s_rows != d_rows:
        only_spark = [r for r in s_rows if r not in set(d_rows)][:5]
        only_duck = [r for r in d_rows if r not in set(s_rows)][:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows\nonly spark: {only_spark}\nonly sql: {only_duck}"
        )
