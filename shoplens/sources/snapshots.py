"""Publishing model outputs as tables that are replaced whole, atomically.

A model run writes its rows to a new version folder ``<root>/<name>/v-<id>``.
Only after that write has committed does it add one row (name, version, path)
to the small manifest table ``<root>/_manifest``, as its own entry folder, so
concurrent publishers never share a commit folder. Readers take the newest
manifest entry. A run that stops half way therefore leaves the previous
version current and complete; rerunning writes a fresh version. Old versions
stay readable by path and are left to the storage's retention policy.

The root defaults to ``<spark.sql.warehouse.dir>/shoplens`` and can be set with
the session option ``shoplens.output.dir``. On a cluster it must be on storage that all
machines share; that can be a mounted folder with a plain path.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_DIR_OPTION = "shoplens.output.dir"

_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)


def output_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder under which published tables live."""
    if root:
        return root.rstrip("/")
    configured = spark.conf.get(OUTPUT_DIR_OPTION, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shoplens"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a folder.

    Uses the session's ``spark.checkpoint.dir`` when the cluster names one;
    only when nothing is set does it fall back to a folder under the output
    root (shared storage on a cluster, a local folder in tests).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_version() -> str:
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, name: str, root: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new current version of table ``name`` and return it read back."""
    spark = df.sparkSession
    base = output_root(spark, root)
    version = new_version()
    path = f"{base}/{name}/v-{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _record(spark, base, name, version, path)
    return spark.read.parquet(path)


def _record(spark: SparkSession, base: str, name: str, version: str, path: str) -> None:
    entry = spark.createDataFrame([(name, version, path, _dt.datetime.now(_dt.timezone.utc))], _MANIFEST_SCHEMA)
    entry.coalesce(1).write.mode("errorifexists").parquet(f"{base}/_manifest/entry-{version}")


def current_path(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    """Path of the current version of ``name``, or None if it was never published."""
    base = output_root(spark, root)
    try:
        manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{base}/_manifest/entry-*")
        row = (
            manifest.where(F.col("table_name") == name)
            .orderBy(F.col("version").desc())
            .select("path")
            .first()
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row["path"] if row else None


def read_published(spark: SparkSession, name: str, root: str | None = None) -> DataFrame | None:
    """The current version of a published table, or None."""
    path = current_path(spark, name, root)
    return spark.read.parquet(path) if path else None


def publish_set(frames: dict[str, DataFrame], name: str, root: str | None = None) -> dict[str, DataFrame]:
    """Write several frames as one version of ``name``, made current together.

    Each frame goes to ``<version>/<part>``; the single manifest entry is
    appended only after every part has been written, so readers see either
    the previous set or the new one, never a mix.
    """
    first = next(iter(frames.values()))
    spark = first.sparkSession
    base = output_root(spark, root)
    version = new_version()
    path = f"{base}/{name}/v-{version}"
    for part, df in frames.items():
        df.write.mode("errorifexists").parquet(f"{path}/{part}")
    _record(spark, base, name, version, path)
    return {part: spark.read.parquet(f"{path}/{part}") for part in frames}


def read_published_set(spark: SparkSession, name: str, parts: list[str], root: str | None = None) -> dict[str, DataFrame] | None:
    """The current version of a set written by :func:`publish_set`, or None."""
    path = current_path(spark, name, root)
    if not path:
        return None
    return {part: spark.read.parquet(f"{path}/{part}") for part in parts}


_PARTS_SCHEMA = "part string, path string"


def publish_parts(
    spark: SparkSession,
    name: str,
    frames: dict[str, DataFrame],
    kept: dict[str, str],
    partitioned: dict[str, str] | None = None,
    root: str | None = None,
) -> dict[str, str]:
    """Make a new version of ``name`` from newly written frames and parts ``kept`` from earlier versions.

    Returns the path of every part. A frame named in ``partitioned`` gives one part per value
    of that integer column, named ``<frame>/<value>``. The version becomes current only once
    everything is written, and parts of earlier versions stay where they are.
    """
    base = output_root(spark, root)
    version = new_version()
    path = f"{base}/{name}/v-{version}"
    parts = dict(kept)
    for part, df in frames.items():
        column = (partitioned or {}).get(part)
        if column is None:
            df.write.parquet(f"{path}/{part}")
            parts[part] = f"{path}/{part}"
            continue
        df.repartition(column).write.partitionBy(column).parquet(f"{path}/{part}")
        found = spark.read.schema(df.schema).parquet(f"{path}/{part}").select(column).distinct().collect()
        parts |= {f"{part}/{r[0]}": f"{path}/{part}/{column}={r[0]}" for r in found}
    spark.createDataFrame(list(parts.items()), _PARTS_SCHEMA).coalesce(1).write.parquet(f"{path}/_parts")
    _record(spark, base, name, version, path)
    return parts


def published_parts(spark: SparkSession, name: str, root: str | None = None) -> dict[str, str] | None:
    """The path of every part of the current version, or None if :func:`publish_parts` didn't write it."""
    path = current_path(spark, name, root)
    try:
        return {r["part"]: r["path"] for r in spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/_parts").collect()} if path else None
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
