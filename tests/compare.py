"""Row-multiset comparison of a Spark DataFrame with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        raise TypeError("timestamps must be converted to epoch micros before comparing")
    return v


def spark_rows(df: DataFrame, digits: int = 6) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm(x, digits) for x in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names = rel.columns
    types = [str(t) for t in rel.types]
    exprs = [
        f'epoch_us("{n}") AS "{n}"' if t.startswith("TIMESTAMP") else f'"{n}"' for n, t in zip(names, types)
    ]
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return names, [tuple(_norm(x, digits) for x in r) for r in rows]


def assert_same(df: DataFrame, con, sql: str, digits: int = 6) -> int:
    names, expected = duck_rows(con, sql, digits)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df, digits)
    cg, ce = Counter(got), Counter(expected)
    if cg != ce:
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected\nmissing: {missing}\nextra: {extra}"
        )
    return len(got)
