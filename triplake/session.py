"""Session construction and shared working folders.

Jobs write intermediate and final data only under folders that every executor
can reach.  The cluster names such a folder in ``spark.checkpoint.dir``; the
helpers here read it from the session and fall back to a private temporary
folder only when Spark runs in local mode (tests and laptops).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Start with many shuffle partitions and let adaptive execution coalesce
    # them to the advisory size; skewed partitions are split.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Parquet and plain-text splits of 256 MB: about 400,000 scan tasks per
    # 100 TB, each small enough for one executor core's memory.
    "spark.sql.files.maxPartitionBytes": "256m",
}


def build_session(app_name: str = "triplake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    ``master`` is left to the submitter unless given.  Shuffle partitions are
    left to the cluster configuration; adaptive execution then coalesces them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder shared by the cluster for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``.  When it is unset and Spark runs in
    local mode, a private temporary folder is made and registered; on a cluster
    an unset value is an error, because a machine-local folder is not visible to
    executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="triplake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder path under the shared root."""
    root = shared_root(spark)
    path = os.path.join(root, "triplake", f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet in the cluster's shared folder.

    The table survives lost executors, later steps read only the columns they use, and its
    file sizes tell the optimizer how large it is.
    """
    path = fresh_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable in executor Python workers.

    Zips ``package_dir`` (default: this package) into the shared root and adds
    it with ``addPyFile``, as ``spark-submit --py-files`` would.  Done once per
    Spark application and package; jobs that run Python on executors call it
    before they start.
    """
    import io
    import zipfile

    package_dir = os.path.abspath(package_dir or os.path.dirname(__file__))
    key = (spark.sparkContext.applicationId, package_dir)
    if key in _SHIPPED:
        return
    base = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    target = os.path.join(fresh_dir(spark, "pyfiles"), os.path.basename(package_dir) + ".zip")
    if "://" in target and not target.startswith("file:"):
        from pyarrow import fs as pafs

        filesystem, path = pafs.FileSystem.from_uri(target)
        filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with filesystem.open_output_stream(path, compression=None) as out:
            out.write(buffer.getvalue())
    else:
        local = target[len("file:"):] if target.startswith("file:") else target
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local, "wb") as out:
            out.write(buffer.getvalue())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
