"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every tidewatch job relies on: UTC wall clock and adaptive execution.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings tidewatch needs to an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tidewatch") -> SparkSession:
    """A local session for tests and small runs; clusters bring their own."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """A folder that the driver and every executor can read and write.

    This is ``spark.checkpoint.dir`` where the cluster names one.  Where it is unset, a
    single-machine session gets a new temporary folder, and a cluster the user's home
    folder in Hadoop's default file system.  Either is then registered with the context,
    so that ``DataFrame.checkpoint()`` uses the same place.
    """
    context = spark.sparkContext
    known = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if known:
        return known.rstrip("/")
    if re.fullmatch(r"local(\[[^\]]*\])?", context.master):
        folder = tempfile.mkdtemp(prefix="tidewatch-")
    else:
        hadoop = context._jvm.org.apache.hadoop.fs.FileSystem.get(context._jsc.hadoopConfiguration())
        folder = f"{hadoop.getHomeDirectory()}/tidewatch"
    context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder."""
    return f"{shared_folder(spark)}/tidewatch/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would).

    Needed only by the few operators that run Python on executors (stateful
    streaming functions).  A cluster that installs the package on its executors
    sets ``tidewatch.shipPackage=false`` to skip it.
    """
    key = id(spark.sparkContext)
    if key in _SHIPPED or spark.conf.get("tidewatch.shipPackage", "true").lower() == "false":
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="tidewatch-pkg-")
    archive = shutil.make_archive(os.path.join(folder, "tidewatch"), "zip", os.path.dirname(pkg), os.path.basename(pkg))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
