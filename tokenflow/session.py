"""Session construction and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC session clock, adaptive execution (runtime
# coalescing of small shuffle partitions, skew-join splitting, broadcast
# conversion from measured sizes) and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are sized to about this much data; adaptive execution
    # merges smaller neighbours at run time.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Landed bytes per shuffle partition.  Jobs shuffle only the columns they
# read, a fraction of the landed bytes, so a partition then holds a few
# hundred megabytes: sorts and windows fit in executor memory, and the count
# of shuffle blocks (map tasks times partitions) stays manageable.
INPUT_BYTES_PER_PARTITION = 2 * 1024**3


def shuffle_partitions_for(input_bytes: int, bytes_per_partition: int = INPUT_BYTES_PER_PARTITION) -> int:
    """Shuffle partitions for a job over ``input_bytes`` of landed tables;
    adaptive execution coalesces the partitions of smaller stages."""
    return max(8, -(-input_bytes // bytes_per_partition))


def build_session(
    master: str | None = None,
    app_name: str = "tokenflow",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
    expected_input_bytes: int | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``shuffle_partitions`` sets the partition count directly; otherwise
    ``expected_input_bytes`` sizes it with ``shuffle_partitions_for`` (about
    50,000 partitions for 100 TB of landed tables).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if not shuffle_partitions and expected_input_bytes:
        shuffle_partitions = shuffle_partitions_for(expected_input_bytes)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; times in the tables are UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and stream checkpoints.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder of its own, which is then
    registered as the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for "
            "checkpoints and intermediate tables"
        )
    folder = tempfile.mkdtemp(prefix="tokenflow-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work folder for one run."""
    base = shared_work_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def stored(spark: SparkSession, rows: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``rows`` written once to the shared work folder and read back, so that several
    later steps start from stored rows."""
    path = os.path.join(fresh_subdir(spark, name), "rows")
    rows.write.parquet(path, compression=compression)
    return spark.read.parquet(path)
