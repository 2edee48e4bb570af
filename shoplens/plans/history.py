"""History of a master table over successive deliveries, each of which overwrites the last.

A version is a row with the deliveries from which and up to which it arrived unchanged. Applying
a delivery compares it with the open versions only. What has ended is written once, to a
folder of its own, and never read or written by later deliveries; so the work follows the
size of the master, not the length of its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources import snapshots

_PARTS = ["open", "closed", "deliveries"]


def apply_delivery(delivery: DataFrame, number: int, name: str) -> DataFrame:
    """Apply the whole master table as delivery ``number`` to the stored history ``name``.

    Returns the history: the columns of the master, ``from_delivery`` and ``to_delivery`` (null
    while the version is open). A row that is missing from the delivery ends, and begins anew
    when it returns. Equality is exact over all columns; nulls are equal; a row that arrives several
    times in one delivery counts once. A number that is not above the last one applied changes
    nothing, so a restarted run can apply its deliveries again.
    """
    spark, columns = delivery.sparkSession, delivery.columns
    stored = snapshots.read_published_set(spark, name, _PARTS)
    applied = [tuple(r) for r in stored["deliveries"].orderBy("number").collect()] if stored else []
    if applied and number <= applied[-1][0]:
        return read_history(spark, name)
    arrived = delivery.select(*columns, F.lit(None).cast("int").alias("_from"), F.lit(True).alias("_here"))
    if stored:
        held = stored["open"].select(*columns, F.col("from_delivery").alias("_from"), F.lit(False).alias("_here"))
        arrived = held.unionByName(arrived)
    # Grouping treats nulls as equal and combines within tasks before the only shuffle.
    compared = arrived.groupBy(*columns).agg(F.max("_from").alias("_from"), F.max("_here").alias("_here"))
    snapshots.ensure_checkpoint_dir(spark)
    compared = compared.checkpoint(eager=True)
    still = compared.where("_here").select(*columns, F.coalesce("_from", F.lit(number)).alias("from_delivery"))
    last = F.lit(applied[-1][0] if applied else None).cast("int")
    ended = compared.where("NOT _here").select(*columns, F.col("_from").alias("from_delivery"), last.alias("to_delivery"))
    # Each delivery remembers the folder of the set before it, where that one's ended versions are.
    before = snapshots.current_path(spark, name)
    deliveries = [*applied[:-1], *([(applied[-1][0], before)] if applied else []), (number, None)]
    log = spark.createDataFrame(deliveries, "number int, path string")
    snapshots.publish_set({"open": still, "closed": ended, "deliveries": log.coalesce(1)}, name)
    return read_history(spark, name)


def read_history(spark: SparkSession, name: str) -> DataFrame | None:
    """All versions of the stored history, or None if no delivery has been applied."""
    stored = snapshots.read_published_set(spark, name, _PARTS)
    if stored is None:
        return None
    earlier = [f"{r['path']}/closed" for r in stored["deliveries"].where("path IS NOT NULL").collect()]
    closed = stored["closed"]
    if earlier:
        closed = closed.unionByName(spark.read.schema(closed.schema).parquet(*earlier))
    return stored["open"].withColumn("to_delivery", F.lit(None).cast("int")).unionByName(closed)
