"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins at run
# time: it turns a join into a broadcast once the smaller side has measured
# small, and it splits skewed partitions (a fleet policy can hold a large share
# of all claims) into several tasks.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # checkpoint files go once no DataFrame refers to them any more
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "claimscope",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming progress, lineage cuts and job outputs without an explicit path
    go here, so they survive the loss of any executor.  The setting is read
    from the session and never invented: a job that needs it fails clearly
    when the cluster does not provide one.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that write working data")
    return value.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared folder; ``unique`` appends a fresh id."""
    segments = [shared_dir(spark), "claimscope", *parts]
    if unique:
        segments.append(uuid.uuid4().hex)
    return "/".join(s.strip("/") if i else s for i, s in enumerate(segments))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's RDD checkpoints at ``spark.checkpoint.dir``."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "rdd"))


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df`` from a copy in the shared folder, so they are computed once."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


ROWS_PER_TASK = 250_000


def task_count(rows: DataFrame) -> int:
    """How many tasks a table's rows fill, to repartition it by a key that many rows don't share.

    Spark would join partitions until a task reads 64 MB of compressed rows, which
    may be millions that take gigabytes to sort or group.
    """
    return 1 + rows.count() // ROWS_PER_TASK


def saved(df: DataFrame) -> DataFrame:
    """A small table written to the shared folder and read back.

    Spark then knows its size, so joins with it need no shuffle of the other side.
    """
    path = work_path(df.sparkSession, "saved", unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_shared: dict[str, tempfile.TemporaryDirectory] = {}


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Python functions run on the executors import it from there, so the package
    need not be installed on every machine.
    """
    application = spark.sparkContext.applicationId
    if application not in _shared:
        folder = _shared[application] = tempfile.TemporaryDirectory(prefix="claimscope-")
        package = os.path.dirname(os.path.abspath(__file__))
        archive = shutil.make_archive(os.path.join(folder.name, "claimscope"), "zip",
                                      os.path.dirname(package), os.path.basename(package))
        spark.sparkContext.addPyFile(archive)


def prepare_python(spark: SparkSession) -> None:
    """Ready a session for jobs that hand whole texts to Python on the executors.

    Sends this package along and keeps the batches that JVM and Python exchange
    at 16 MB, since both hold a few of them at a time.
    """
    share_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")
