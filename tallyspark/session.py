"""Session defaults and the shared folders that jobs write to.

Jobs never pick a machine-local scratch folder.  Lineage cuts
(``DataFrame.checkpoint``) and landed tables go under the folder named by
``spark.checkpoint.dir`` (or ``tallyspark.output.dir`` for landed tables),
which on a cluster is a shared file system.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "tallyspark.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC for calendar arithmetic on timestamps,
# adaptive execution for runtime coalescing, skew splitting and broadcast
# conversion from measured sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "tallyspark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a local master gets a fresh temporary folder, which
    all of its threads share; on a cluster this raises, because a folder of
    one machine would lose data.
    """
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_DIR_CONF) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError(f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="tallyspark-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession, *parts: str, source: str | None = None) -> str:
    """Folder for a landed table: ``tallyspark.output.dir`` or a subfolder of
    the checkpoint folder, followed by ``parts``.

    ``source`` names the input the table is derived from; its hash is added
    to the last part, so tables that keep state between runs (merges,
    per-month landings) never mix two different inputs.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = posixpath.join(checkpoint_dir(spark), "tables")
    else:
        checkpoint_dir(spark)
    if source is not None:
        tag = hashlib.sha1(source.encode()).hexdigest()[:12]
        parts = (*parts[:-1], f"{parts[-1]}-{tag}")
    return posixpath.join(root, *parts)


def shuffle_partitions(spark: SparkSession) -> int:
    """Configured shuffle parallelism, used to size range partitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
