"""Lookups of buyer attributes: region by prefecture and age band by age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import age_decade, parse_number


def region_lookup(df: DataFrame, state_regions: DataFrame, state_col: str = "state_name") -> DataFrame:
    """Add ``region_name`` by matching the state, trimmed of U+0020 on both sides.

    Left join: an unknown, NULL or foreign state gives NULL. The region table is
    a small dimension; Spark broadcasts it when its size is under the
    broadcast threshold and falls back to a shuffle join otherwise.
    """
    regions = state_regions.select(
        F.trim(F.col("todofukenn")).alias("_state_key"), F.col("region_name").alias("_region_name")
    )
    joined = df.join(regions, F.trim(F.col(state_col)) == F.col("_state_key"), "left")
    return joined.drop("_state_key").withColumnRenamed("_region_name", "region_name")


def age_band_join(df: DataFrame, bands: DataFrame, age_col: str = "age_value") -> DataFrame:
    """Add ``age_category`` by a left range join, inclusive at both ends.

    ``bands`` is the eight-row band table: tiny and of fixed size, so it is
    broadcast explicitly and every row is checked against it locally. A NULL
    or out-of-range age gives NULL.
    """
    b = bands.select(
        F.col("age_lower_limit").alias("_lo"), F.col("age_upper_limit").alias("_hi"), F.col("gene").alias("_gene")
    )
    joined = df.join(F.broadcast(b), F.col(age_col).between(F.col("_lo"), F.col("_hi")), "left")
    return joined.drop("_lo", "_hi").withColumnRenamed("_gene", "age_category")


def buyer_age_columns(age_text: Column | str) -> list[Column]:
    """``age_value`` and ``age_decade`` parsed from the raw age text."""
    value = parse_number(age_text)
    return [value.alias("age_value"), age_decade(value).alias("age_decade")]
