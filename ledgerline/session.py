"""Spark session helpers shared by the command line and the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "ledgerline.warehouse.dir"
STORE_CONF = "ledgerline.store.dir"


def get_spark(app: str = "ledgerline", master: str | None = None,
              shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings every job assumes (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            # In local mode the driver JVM runs every task; give it room.
            builder = builder.config("spark.driver.memory",
                                     os.environ.get("LEDGERLINE_DRIVER_MEMORY", "12g"))
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present (it names storage every executor can
    reach). Only a local session without it gets a fresh folder of its own.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="ledgerline-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run's written tables, under the warehouse setting or the
    checkpoint folder. Each call gets a fresh folder, so runs never overwrite each other."""
    base = spark.conf.get(WAREHOUSE_CONF, None)
    if not base:
        base = os.path.join(checkpoint_dir(spark), "ledgerline")
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def store_dir(spark: SparkSession, name: str) -> str:
    """The folder of a stored table that later runs go on with.

    It lies under the setting ``ledgerline.store.dir``. Without that setting each call starts a new store.
    """
    base = spark.conf.get(STORE_CONF, None)
    return f"{base.rstrip('/')}/{name}" if base else work_dir(spark, name)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new text file, on any file system that Spark writes."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, False)
    out.write(bytearray(text.encode()))
    out.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there, on any file system that Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def move_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder that this run wrote; fails if ``target`` is there."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path(target)) or not files.rename(path(source), path(target)):
        raise FileExistsError(f"{source} can't be moved to {target}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would).

    Steps that run Python on executors (CSV record splitting, XLSX reading, block
    nearest-neighbour search) call this once per Spark application.
    """
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg)
    archive = os.path.join(tempfile.mkdtemp(prefix="ledgerline-pyfiles-"), "ledgerline.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, names in os.walk(pkg):
            for n in names:
                if n.endswith(".py") or n.endswith(".sql"):
                    full = os.path.join(folder, n)
                    z.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def stream_path(path: str) -> str:
    """Path for a streaming file source.

    A folder is watched as it is. A single file is given as a one-file glob
    pattern, since the file source treats a plain path as its partition base and
    a base must be a folder.
    """
    clean = path.rstrip("/")
    name = os.path.basename(clean)
    if os.path.isdir(clean) or "." not in name:
        return path
    return f"{os.path.dirname(clean)}/[{name[0]}]{name[1:]}"


def reuse(df):
    """Materialize ``df`` once in the shared checkpoint folder and cut its lineage.

    Used where one expensive input (parsed CSV records) feeds several branches of
    a plan, so it is computed once and a lost executor does not recompute it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
