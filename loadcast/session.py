"""Session helpers: a local session for tests and tools, and work folders.

Jobs that must write intermediate tables (quarantine folders, stream
checkpoints, versioned stores) put them under the folder the cluster names in
``spark.checkpoint.dir``.  Where that setting is absent (local runs), a folder
under the session's warehouse directory is used and registered as the
checkpoint directory, so later ``checkpoint()`` calls land in the same place.
"""

from __future__ import annotations

import os
import shutil
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured as the tests and tools expect."""
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("loadcast")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from the session settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_loadcast"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Location of one Parquet table in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Grouped and mapped pandas functions are pickled by reference to their
    module, so workers must be able to import ``loadcast``.  On a cluster the
    usual route is ``spark-submit --py-files``; this does the same from a
    running session by zipping the package into the shared work folder and
    adding it with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = new_work_dir(spark, "pyfiles")
    local = target[len("file:"):] if target.startswith("file:") else target
    if "://" in local:
        # A remote work folder cannot take a local archive; a cluster ships
        # the package with --py-files instead.
        _SHIPPED.add(app)
        return
    os.makedirs(local, exist_ok=True)
    archive = shutil.make_archive(os.path.join(local, "loadcast"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="loadcast")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
