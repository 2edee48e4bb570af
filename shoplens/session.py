"""Session settings sized for the data, for running the jobs on a cluster.

The jobs never change session settings themselves. ``recommended_settings``
derives values from the input size and the cluster shape, and ``apply_settings``
sets the ones that can change at run time.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024


def recommended_settings(input_bytes: int, executor_cores: int, target_partition_mb: int = 200) -> dict[str, str]:
    """Settings for inputs of ``input_bytes`` on ``executor_cores`` cores in total.

    * shuffle partitions: enough for about ``target_partition_mb`` per
      partition (the ledger's joins shuffle roughly the size of the line
      table), at least two per core, so tasks fit executor memory without
      spilling; adaptive execution coalesces them when data is smaller;
    * input splits of 256 MB, so a scan yields roughly one task per split;
    * adaptive execution with skew-join handling, which splits a hot key's
      partition (one product holding a tenth of all lines);
    * a broadcast threshold that keeps broadcasts below 64 MB per executor.
    """
    shuffle = max(2 * executor_cores, math.ceil(input_bytes / (target_partition_mb * MB)))
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(256 * MB),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * MB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * MB),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MB),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set run-time SQL settings on the session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
