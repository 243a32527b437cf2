"""Session settings and shared storage locations.

Jobs that write intermediate tables (cleaned lines, fold predictions, stream
progress) put them under the shared folder that the cluster names in
``spark.checkpoint.dir``.  The setting is read from the running session and is
never replaced when it is present.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings a data team would put in spark-defaults for these jobs.  AQE coalesces
# small shuffle partitions, splits skewed join partitions (one bestseller item
# holds a large share of all lines) and turns joins against small runtime
# results into broadcast joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "retcast", driver_memory: str = "8g") -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", driver_memory))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stage tables of this session.

    ``spark.checkpoint.dir`` when the cluster names one; otherwise the SQL
    warehouse folder, which is shared storage on a cluster as well.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_retcast_stages"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` only when unset."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.conf.set(CHECKPOINT_KEY, fallback)
        root = fallback
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A fresh folder for one job's output under the shared checkpoint folder."""
    run_id = run_id or uuid.uuid4().hex[:12]
    return f"{checkpoint_root(spark)}/retcast/{name}/{run_id}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself earlier in the same run."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory on its file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())
