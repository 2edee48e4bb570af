"""Reading raw tables with their declared column types.

Every table is one Parquet dataset ``<source_dir>/<name>.parquet``. Reading with
an explicit schema keeps column types stable whatever the writer chose, and lets
Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.schemas import SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class SourceTables:
    """Lazy access to the raw tables of one source directory.

    ``tables.purchases`` reads ``purchases.parquet`` on first use. Each access
    returns the same DataFrame, so a plan that uses a table twice scans one
    relation and Spark can reuse its exchanges.
    """

    def __init__(self, spark: SparkSession, source_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name)
        return self._cache[name]

    def with_tables(self, **frames: DataFrame) -> "SourceTables":
        """A copy in which the named tables are replaced by the given frames."""
        merged = dict(self._cache)
        merged.update(frames)
        return SourceTables(self.spark, self.source_dir, merged)


def catalog_tables(spark: SparkSession, schema: str) -> SourceTables:
    """The raw tables that the catalog holds under their own names in ``schema``, with declared types."""
    held = {table.name for table in spark.catalog.listTables(schema)}

    def typed(name: str) -> DataFrame:
        columns = [F.col(field.name).cast(field.dataType).alias(field.name) for field in SCHEMAS[name]]
        return spark.table(f"{schema}.{name}").select(*columns)

    return SourceTables(spark, schema, {name: typed(name) for name in SCHEMAS if name in held})
