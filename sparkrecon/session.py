"""Session helpers: a tuned local session and the shared work folder.

Jobs that persist intermediate tables (history, snapshots, stream progress)
write them under the folder the cluster names in ``spark.checkpoint.dir``, so
every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "sparkrecon") -> SparkSession:
    """A local session configured as the jobs expect (UTC clock, AQE, no UI)."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where it is unset, a local session gets a new temporary folder. On a cluster
    that folder would lie on each machine's own disk, so the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="sparkrecon-checkpoints-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/sparkrecon/{purpose}-{uuid.uuid4().hex[:12]}"


def scale_settings(
    input_bytes: int,
    executor_cores: int,
    target_partition_bytes: int = 256 << 20,
    shuffled_fraction: float = 0.1,
) -> dict[str, str]:
    """Session settings sized for an input volume and cluster.

    Scans split files into ``target_partition_bytes`` pieces. The line-level
    shuffles (documents, duplicate lines, the ledger self-join) carry a few
    columns, about ``shuffled_fraction`` of the input bytes; shuffles get
    enough partitions for those to stay near the target size, and adaptive execution
    coalesces the much smaller post-aggregation shuffles and splits skewed join
    partitions. Broadcasts stay limited to tables under the threshold.
    """
    partitions = max(executor_cores * 2, int(input_bytes * shuffled_fraction) // target_partition_bytes)
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
