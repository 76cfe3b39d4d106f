"""Session settings the jobs rely on, and the shared work folder.

``prepare`` is called at the start of every job. It only sets options whose
value changes results:

* the session time zone is UTC, so dates and hours are UTC dates and hours;
* repeated JSON object keys keep the last value (for both ``parse_json`` and
  JSON-to-map parsing), as the source systems' parser does;
* adaptive execution is on, so shuffle partitions coalesce and skewed joins split.

It also registers the shared folder (:func:`shared_dir`) as the checkpoint folder,
which ``DataFrame.checkpoint`` needs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RESULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per Spark application.

    Operators that run Python on the executors (``mapInArrow``) refer to functions of
    this package; the package is zipped and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="lakeshore-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "lakeshore"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="lakeshore")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def prepare(spark: SparkSession) -> SparkSession:
    ship_package(spark)
    shared_dir(spark)
    for key, value in RESULT_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in SCALE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "lakeshore", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings above; used by the command line and tests."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**SCALE_SETTINGS, **RESULT_SETTINGS}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return prepare(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged tables.

    It is read from ``spark.checkpoint.dir``. Only when the session has none
    (a local run or a test) is a fresh folder made and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="lakeshore-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    base = shared_dir(spark)
    path = f"{base}/lakeshore/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path
