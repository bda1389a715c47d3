"""Spark session helpers and the shared working folder.

Jobs that write intermediate tables, checkpoints or archives need a folder that
every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced.  Only
when it is unset (local runs, tests) is a fresh local folder created and set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "loglens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution on.

    ``master`` is only set when given, so that ``spark-submit`` decides it on a
    cluster.  Extra ``conf`` entries override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide working folder, from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a new folder is
    made under the system temporary directory and registered as the session's
    checkpoint folder.  On a cluster without the setting this raises, because a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="loglens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared working folder for one run."""
    base = shared_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make the loglens package importable by executor Python workers.

    Needed only by jobs that run library Python code on the executors (the
    per-row archive writer and the keyed-state fold).  In local mode the
    package is zipped once per session into the run folder and added with
    ``addPyFile``; on a cluster the package is expected to be shipped with
    ``spark-submit --py-files``, and nothing is done here.
    """
    import shutil

    if not spark.sparkContext.master.startswith("local"):
        return
    conf = spark.sparkContext.getConf()
    if conf.get("spark.loglens.shipped", "false") == "true" or spark.conf.get(
            "spark.loglens.shipped", "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = run_dir(spark, "pyfiles").removeprefix("file:")
    archive = shutil.make_archive(os.path.join(target, "loglens"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="loglens")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("spark.loglens.shipped", "true")
