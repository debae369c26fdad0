"""Spark settings suited to these jobs on a cluster.

The library never changes a session's configuration; pass these to the session builder
(``SparkSession.builder.config(map=recommended_settings(...))``) or to spark-submit.

* Adaptive execution re-plans joins from measured sizes (broadcasting a small catalogue),
  coalesces small shuffle partitions, and splits the partitions of hot movies in
  shuffle joins.
* The streams here keep no state in Spark; for stateful ones of your own, RocksDB keeps it on
  executor disks instead of the JVM heap.
"""

from __future__ import annotations


def recommended_settings(shuffle_partitions: int, checkpoint_dir: str | None = None) -> dict[str, str]:
    """Settings for a cluster; ``shuffle_partitions`` of about 2-3x the total cores works well."""
    if shuffle_partitions <= 0:
        raise ValueError("shuffle_partitions must be positive")
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    return settings
