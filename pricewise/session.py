"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC dates, adaptive execution (runtime join
# strategy, partition coalescing and skew splitting), and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "pricewise", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  On
    a cluster this must be set to a shared file system path; only a
    local-mode session without one gets a fresh local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and spark.sparkContext.master.startswith("local"):
        # a local-mode session runs on one machine, so a fresh local folder is shared by all its tasks
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running jobs that write tables or checkpoints")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{checkpoint_root(spark)}/pricewise/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df: DataFrame, job: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    This cuts the lineage in one pass (a reliable checkpoint computes its
    input twice unless it is also cached), survives the loss of executors,
    and gives later joins real file sizes to plan with.
    """
    path = new_output_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def stable_dir(spark: SparkSession, job: str) -> str:
    """A stable folder for a job that resumes across runs (landing, streams)."""
    return f"{checkpoint_root(spark)}/pricewise/{job}"


def source_key(spark: SparkSession, folder: str) -> str:
    """A folder name for what belongs to the present files of one input folder.

    Two inputs never share a landing table or model, and neither do the old
    and the new files of one folder.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    state = []
    while files.hasNext():
        file = files.next()
        state.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join([folder.rstrip("/"), *sorted(state)]).encode()).hexdigest()[:16]
