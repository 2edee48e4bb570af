"""Approximate aggregates: distinct counts and frequent items."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.snapshots import ensure_checkpoint_dir


def approx_distinct(column: str, relative_sd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count with the given relative standard deviation."""
    return F.approx_count_distinct(column, rsd=relative_sd)


def _misra_gries(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            vc = pdf["value"][~pdf["missing"]].value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > 4 * counters:
                counts = _reduce(counts, counters)
        if counts is None:
            counts = pd.Series(dtype="int64")
        counts = _reduce(counts, counters)
        out = pd.DataFrame({"value": counts.index.astype("int64"), "count": counts.values.astype("int64")})
        # One extra row carries the partition's row count (NULL value).
        total = pd.DataFrame({"value": [None], "count": [rows]}).astype({"value": "Int64"})
        yield pd.concat([out.astype({"value": "Int64"}), total], ignore_index=True)

    return summarize


def _reduce(counts: pd.Series, counters: int) -> pd.Series:
    """Misra-Gries reduction: keep the top ``counters``, subtract the next count."""
    if len(counts) <= counters:
        return counts
    ordered = counts.sort_values(ascending=False, kind="stable")
    cut = ordered.iloc[counters]
    kept = ordered.iloc[:counters] - cut
    return kept[kept > 0]


def heavy_hitters(df: DataFrame, column: str, report_share: float = 0.01, counters: int = 1000) -> DataFrame:
    """Values of ``column`` whose share of all rows is at least ``report_share``.

    Each partition summarizes itself in a Misra-Gries sketch of at most
    ``counters`` entries; the per-partition sketches are summed by value. An
    estimate undercounts the true count by at most ``N / (counters + 1)`` for
    ``N`` rows in total, never overcounts. A value is reported when its
    estimate reaches ``report_share - 1/(counters+1)``, so every value at or
    above ``report_share`` is found, and its share estimate adds half the
    error bound back. NULL values count in the total but are never reported.
    """
    schema = T.StructType([T.StructField("value", T.LongType()), T.StructField("count", T.LongType())])
    # A flag stands for NULL, so that values stay whole numbers with all their digits.
    value = F.col(column).cast("long")
    given = df.select(F.coalesce(value, F.lit(0)).alias("value"), value.isNull().alias("missing"))
    sketches = given.mapInPandas(_misra_gries(counters), schema)
    err = 1.0 / (counters + 1)
    # One aggregate holds both the per-value estimates and (under NULL) the row total.
    ensure_checkpoint_dir(df.sparkSession)
    # Small, and read twice below: written out so that the rows are scanned once.
    merged = sketches.groupBy("value").agg(F.sum("count").alias("estimate")).checkpoint(eager=True)
    total = merged.where(F.col("value").isNull()).select(F.sum("estimate")).scalar()
    share = F.col("estimate") / total
    return merged.where(F.col("value").isNotNull() & (share >= F.lit(report_share - err))).select(
        F.col("value").alias(column), (share + F.lit(err / 2)).alias("share_estimate")
    )
