"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["stage_files", "model_answers", "invoice_lines", "royalty_lines", "type_labels",
          "label_cues", "glossary", "stop_words"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return decimal.Decimal(v).normalize()
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    got = rel.columns
    idx = [got.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same(df, data_dir, sql):
    columns = df.columns
    expected = rows_of_sql(duck(data_dir), sql, columns)
    actual = rows_of_spark(df)
    ca, ce = Counter(map(repr, actual)), Counter(map(repr, expected))
    missing = list((ce - ca).elements())[:5]
    extra = list((ca - ce).elements())[:5]
    assert not missing and not extra, (
        f"{len(actual)} rows vs {len(expected)} expected\nmissing: {missing}\nextra: {extra}")
    return len(actual)
