"""Spark session settings and the shared work folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package relies on.  Times are computed from epoch
# seconds without the session zone, but UTC keeps printed values unambiguous.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "hothouse", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_conf(total_cores: int, input_bytes: int, partition_bytes: int = 128 * 1024 * 1024) -> dict:
    """Session settings sized for a cluster with ``total_cores`` task slots reading ``input_bytes``.

    * Shuffle partitions: enough for about one ``partition_bytes`` partition per
      shuffle of the whole input, and at least three waves of tasks; adaptive
      execution coalesces them when a stage turns out small.
    * Scan splits of ``partition_bytes`` keep each task's input bounded.
    * Skew splitting: a shuffle partition five times the median and above
      256 MB is split (the hot sensor's partition in a sort-merge join).
    * Broadcast only sides measured under 64 MB at run time.
    """
    shuffle = max(3 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or ``setCheckpointDir``).

    Jobs that write tables, ledgers or streaming checkpoints put them below this
    folder, which on a cluster is shared storage that survives executor loss.
    Only a local-mode session without a setting gets a fresh scratch folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = None
    if not root:
        try:
            sc = spark.sparkContext
            root = sc.getCheckpointDir()
        except Exception:  # Spark Connect has no SparkContext
            root = None
    if not root and sc is not None and sc.master.startswith("local"):
        # A single-machine session may work in a fresh scratch folder; a cluster must name shared storage.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir or call SparkContext.setCheckpointDir")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/hothouse/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever storage Spark can read."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def empty_table(spark: SparkSession, schema) -> DataFrame:
    """A table without rows. Spark knows that it is empty and leaves joins with it out of the plan."""
    return spark.createDataFrame([], schema).limit(0)


def list_in_few_tasks(spark: SparkSession) -> None:
    """Have the session list folders with a few tasks for each core, unless it has a setting of its own.

    By default Spark starts a task for each folder, up to 10,000, which takes far
    longer than the listing where a table has thousands of folders.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, str(4 * spark.sparkContext.defaultParallelism))


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Remove a catalog entry that points at external files; the files stay.

    A managed table of the same name would take its data with it, so that case
    raises instead of dropping.
    """
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind not in ("EXTERNAL", "VIEW", "TEMPORARY"):
        raise RuntimeError(f"{name} is a {kind} table; refusing to drop it")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
