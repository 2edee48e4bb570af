"""Small fixed lookup tables and a loader for lookup CSV files.

The age bands are part of the ledger's definition, so they ship with the
library. Prefecture-to-region pairs arrive as the ``state_regions`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Age bands (inclusive lower limit, inclusive upper limit, band label):
# under 20, each decade from 20 to 79, and 80 or more (up to 999).
AGE_BANDS: list[tuple[int, int, str]] = [
    (0, 19, "20歳未満"),
    (20, 29, "20代"),
    (30, 39, "30代"),
    (40, 49, "40代"),
    (50, 59, "50代"),
    (60, 69, "60代"),
    (70, 79, "70代"),
    (80, 999, "80歳以上"),
]

AGE_BAND_SCHEMA = T.StructType(
    [
        T.StructField("age_lower_limit", T.DecimalType(38, 0), False),
        T.StructField("age_upper_limit", T.DecimalType(38, 0), False),
        T.StructField("gene", T.StringType(), False),
    ]
)


def age_bands(spark: SparkSession, bands: list[tuple[int, int, str]] | None = None) -> DataFrame:
    """The age-band table as a DataFrame (eight rows by default)."""
    from decimal import Decimal

    rows = [(Decimal(lo), Decimal(hi), name) for lo, hi, name in (bands or AGE_BANDS)]
    return spark.createDataFrame(rows, AGE_BAND_SCHEMA)


def load_lookup_csv(spark: SparkSession, path: str, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Load a UTF-8 lookup CSV with a header row.

    A header-only file gives an empty table and a trailing blank line is
    ignored. With ``strict`` a value that does not fit its declared type fails
    the read instead of turning into NULL, as a lookup table must be exact.
    """
    reader = spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
    if strict:
        reader = reader.option("mode", "FAILFAST")
    df = reader.csv(path)
    # A blank line parses as a row of NULLs; drop only rows with no value at all.
    return df.where(F.coalesce(*[F.col(c).cast("string") for c in schema.fieldNames()]).isNotNull())


def age_bands_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Age bands from a CSV with header ``age_lower_limit,age_upper_limit,gene``.

    The limits are read as text and cast strictly: a limit that is not a
    number fails the job, whatever the session's ANSI setting, rather than
    silently dropping a band.
    """
    raw_schema = T.StructType([T.StructField(n, T.StringType()) for n in AGE_BAND_SCHEMA.fieldNames()])
    raw = load_lookup_csv(spark, path, raw_schema)

    def strict(name: str) -> F.Column:
        value = F.trim(F.col(name)).try_cast("decimal(38,0)")
        bad = F.col(name).isNotNull() & value.isNull()
        return F.when(bad, F.raise_error(F.concat(F.lit(f"bad {name}: "), F.col(name)))).otherwise(value).cast(
            "decimal(38,0)"
        ).alias(name)

    return raw.select(strict("age_lower_limit"), strict("age_upper_limit"), "gene")
