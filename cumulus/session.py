"""Session helpers: a local session for development and the shared work folder.

Jobs that write tables (datasets, models, stream sinks) place them under the
folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that folder
is shared storage; the library never picks a machine-local folder there.  Only a
``local[...]`` session without the setting gets a fresh temporary folder, which
is what tests and single-machine runs need.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "cumulus") -> SparkSession:
    """A local session tuned for small data: AQE on, UI off, UTC time."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up locally when missing."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf_root = spark.conf.get("spark.checkpoint.dir", None)
    if conf_root:
        sc.setCheckpointDir(conf_root)
        return sc.getCheckpointDir() or conf_root
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local_root = tempfile.mkdtemp(prefix="cumulus-")
    sc.setCheckpointDir(local_root)
    return sc.getCheckpointDir() or local_root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job`` under the checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package when it is not installed on them.

    Jobs that run Python on executors call this first.  Where the checkpoint
    folder is on the local file system (single-machine sessions and tests), the
    package is zipped there once per application and added with ``addPyFile``.
    On a cluster with shared storage the package is expected to be installed,
    or passed with ``--py-files`` at submit time, and nothing is done.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    folder = work_dir(spark, "pyfiles")
    if "://" in folder and not folder.startswith("file:"):
        _SHIPPED.add(sc.applicationId)
        return
    local = folder.removeprefix("file:")
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(local, "cumulus.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
