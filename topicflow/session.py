"""Session helpers: the shared work folder and writing intermediate tables.

Jobs write their outputs and lineage cuts under the folder that the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent (a local session, a test) does
the library create a folder of its own and register it as the checkpoint folder; on a
cluster it stops instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs, creating one only if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="topicflow-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one output of one run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back from storage.

    Reading back cuts the lineage: later stages start from the written files, so a lost
    executor re-reads them instead of recomputing the whole plan.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_output(
    df: DataFrame,
    spark: SparkSession,
    name: str,
    out_dir: str | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write a job result to ``out_dir`` (default: a fresh folder in the work folder)."""
    path = out_dir or fresh_path(spark, name)
    return write_table(df, path, partition_by=partition_by)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Rows go to Python workers in batches of about so many bytes at most, unless the session has a limit of its own.
BATCH_BYTES = 4_000_000
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``topicflow`` importable by Python workers (once per application), and keep their batches small.

    Spark limits a batch by its number of rows alone, so a worker's memory would grow with the rows of a
    partition and the length of its texts.

    The Arrow-batched UDFs of this package run code from ``topicflow`` on the executors.
    When the package was not itself loaded from an archive given with ``--py-files``, a
    zip of it (under a name of its own) is added with ``addPyFile``, which Spark copies to
    every executor.
    """
    import os
    import zipfile

    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    if not os.path.isdir(pkg_dir):
        # Imported from an archive given with --py-files: the executors already have it.
        _shipped.add(app)
        return
    zip_dir = tempfile.mkdtemp(prefix="topicflow-pkg-")
    zip_path = os.path.join(zip_dir, f"topicflow-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.join("topicflow", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(zip_path)
    _shipped.add(app)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists and is a folder, in whatever store it lies."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(store.exists(place)) and bool(store.getFileStatus(place).isDirectory())


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, in whatever store it lies; none if it doesn't exist."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in store.listStatus(place)] if store.exists(place) else []


def path_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` completed (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))
