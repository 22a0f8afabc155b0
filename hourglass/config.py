"""Session-level settings: shared work folder, checkpointing and size limits."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Largest number of rows a model or lookup table may have before joins against it
# stop using a broadcast and fall back to a shuffle join.  Overridable per session
# through the ``hourglass.broadcast.maxRows`` setting.
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000

_LOCAL_FALLBACK: dict[str, str] = {}


def broadcast_max_rows(spark: SparkSession) -> int:
    value = spark.conf.get("hourglass.broadcast.maxRows", None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_ROWS


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present: a machine-local folder would not be
    visible to other executors.  In local mode an unset value falls back to a
    private temporary folder, created once per process.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root and sc.getCheckpointDir():
        root = sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = _LOCAL_FALLBACK.get("root")
        if root is None:
            root = tempfile.mkdtemp(prefix="hourglass-")
            _LOCAL_FALLBACK["root"] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    checkpoint_root(spark)


def work_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """A stable output folder for ``job`` under the shared checkpoint folder.

    ``keys`` (typically input paths and parameters) are hashed into the folder
    name, so a rerun on the same input finds the same folder.
    """
    digest = hashlib.sha1("\x1f".join(keys).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/hourglass/{job}/{digest}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for ``job`` under the shared checkpoint folder."""
    import uuid

    return f"{checkpoint_root(spark)}/hourglass/{job}/run-{uuid.uuid4().hex}"


def recommended_settings(input_bytes: int, executor_cores: int, target_partition_bytes: int = 256 << 20) -> dict:
    """Session settings sized for an input of ``input_bytes`` on ``executor_cores`` cores in total.

    Scan splits of about 256 MB and one shuffle partition per ~256 MB of input
    (at least two waves of tasks) keep every task's working set well inside
    executor memory.  Adaptive execution then coalesces small shuffle
    partitions and splits skewed ones (a product or user holding a large share
    of the rows).  At 100 TB this gives ~400,000 shuffle partitions.
    """
    partitions = max(2 * executor_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
    }
