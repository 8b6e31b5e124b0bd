"""Session helpers: where jobs keep tables, checkpoints and stream state."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write tables or keep stream state put them under this folder,
    which every executor can reach.  When the setting is absent on a local
    session (tests, a laptop), a fresh temporary folder is made and set as the
    checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    # The configured folder is stable across sessions (the context's own
    # checkpoint folder adds a per-session subfolder), so prefer it.
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="vigil-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


# Bumped whenever a job's stored layout or stream state changes, so a new
# version never resumes state written by an older one.
LAYOUT_VERSION = "v4"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` run over the data at ``source``.

    The same job over the same input reuses its folder, so a rerun resumes
    (streams) or replaces (tables) what an earlier run left.
    """
    name = source if "://" in source else os.path.abspath(source)
    digest = hashlib.sha1(name.encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "vigil", LAYOUT_VERSION, job, digest)


def spread(df: DataFrame, *by: str) -> DataFrame:
    """Deal the rows out over all shuffle partitions, by ``by`` when given.

    For stages that do much work per row, such as decoding uploaded files or testing
    checks against saved views: their work then never follows the splits of the scan.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *by)


def recommended_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Session settings sized for a log of ``input_bytes`` on ``cores`` cores.

    Shuffle partitions aim at about 128 MB of shuffled data each (adaptive
    execution coalesces them further and splits skewed ones); scan splits
    stay at 256 MB; Arrow batches to Python are bounded in bytes so whole
    uploaded files cannot swell a batch; stream state lives in RocksDB.
    """
    target = 128 * 1024 * 1024
    partitions = max(2 * cores, -(-input_bytes // target))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(2 * target),
        "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
