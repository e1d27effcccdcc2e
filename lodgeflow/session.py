"""Session helpers: the shared work folder for checkpoints and staged tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in `spark.checkpoint.dir`.

    On a cluster this must be shared storage that survives executor loss. When
    the setting is absent (a local session, as in tests) a fresh folder is
    made once and registered as this session's checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError(f"{CHECKPOINT_KEY} must name a folder that all machines of the cluster share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lodgeflow-"))
    return sc.getCheckpointDir().rstrip("/")


def input_bytes(spark: SparkSession, paths) -> int:
    """Total size of the files under `paths`, from file-system metadata only."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        if fs.exists(hpath):
            total += fs.getContentSummary(hpath).getLength()
    return total


def scale_settings(total_bytes: int, partition_bytes: int = 128 * 1024 * 1024,
                   min_partitions: int = 200) -> dict[str, str]:
    """Session settings sized to the input.

    Shuffle partitions are chosen so that a partition of the largest shuffle
    (at most the size of the input) is about `partition_bytes`; adaptive
    execution then coalesces small ones and splits skewed join partitions.
    The adaptive broadcast limit applies to sizes measured at run time, so a
    small side such as the per-resort latest run is broadcast only once its
    real size is known to be under the limit, and shuffled otherwise.
    """
    partitions = max(min_partitions, -(-total_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def apply_scale_settings(spark: SparkSession, paths, partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Size the session to the files under `paths` and return what was set."""
    settings = scale_settings(input_bytes(spark, paths), partition_bytes)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
