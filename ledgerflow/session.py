"""Session helpers: a configured SparkSession and the shared folder for intermediate data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for.  Adaptive execution re-plans shuffles at
# run time (coalescing small partitions, splitting skewed join partitions);
# UTC keeps dates independent of the machine's zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def sizing_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings that keep every task's share of the data near ``partition_bytes``.

    The first shuffle of a job can carry up to the whole input (before partial
    aggregation shrinks it), so the initial shuffle partition count follows the
    input size, never below two waves of tasks; adaptive execution then
    coalesces the partitions that turn out small.  Scan splits use the same
    target size.
    """
    partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }


def build_session(app_name: str = "ledgerflow", master: str | None = None, **conf: str) -> SparkSession:
    """A SparkSession with the settings above plus ``conf``; ``master`` only when given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    ``spark.checkpoint.dir`` is used when the context has no checkpoint folder
    yet.  Only a local-mode session without either gets a fresh local folder;
    on a cluster the setting is required, since executors must share it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run's intermediate tables."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, path: str):
    """Write ``df`` as Parquet at ``path`` (a new folder) and return it read back.

    Cuts the lineage like ``checkpoint()`` but computes the data once: a
    reliable checkpoint runs the plan a second time to write its files.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (an intermediate table no longer read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
