"""Session helpers: building a session and finding the shared work folder.

Jobs that persist tables write them below the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by every executor, so written
tables and checkpoints survive the loss of any executor.  Only when the setting
is missing on a local master (as in unit tests) do we pick a fresh scratch
folder ourselves.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "tunestar",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
    driver_memory: str | None = None,
) -> SparkSession:
    """Return a session configured for the jobs in this package.

    AQE stays on so Spark coalesces small shuffle partitions, converts joins to
    broadcast when a side proves small at run time and splits skewed join
    partitions.  The web UI is disabled: batch jobs do not need a server.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # A task commit must not publish files before the job commits, so a
        # failed write adds nothing to a table.
        "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "1",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Partitioned writes keep a few files open instead of sorting rows first.
        "spark.sql.maxConcurrentOutputFileWriters": "4",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the master is local, a fresh scratch folder is made and
    registered as the checkpoint folder.  On a cluster without the setting we
    refuse to guess: a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach (HDFS, S3, ...)"
            )
        root = tempfile.mkdtemp(prefix="tunestar-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared root for one job run."""
    return f"{shared_root(spark)}/tunestar/{label}-{uuid.uuid4().hex[:12]}"


def ship_python_code() -> None:
    """Send this package's Python functions to workers by value.

    Pandas UDFs and ``mapInPandas`` functions defined here then run on
    executors that do not have the package installed (no ``--py-files``).
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["tunestar"])
