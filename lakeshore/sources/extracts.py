"""Catalog extracts: daily partitions (``dt``) of customer, farm and sales-rep tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def refresh_partitions(spark: SparkSession, table: str) -> None:
    """Make new ``dt`` partition folders of a catalog table visible before a scan.

    ``recoverPartitions`` runs synchronously, so the scan that follows sees them.
    A path (not a catalog table) only needs its cached listing refreshed.
    """
    if "/" in table:
        spark.catalog.refreshByPath(table)
    else:
        spark.catalog.recoverPartitions(table)


def read_extract(spark: SparkSession, source: str, recurse: bool = False) -> DataFrame:
    """Scan an extract: a catalog table name, or a folder/file of Parquet files.

    With ``recurse`` the folder is read through subdirectories; Spark then skips
    partition discovery, so ``dt`` is taken from the ``dt=...`` folder in each
    file's path when the files do not carry it.
    """
    if "/" not in source:
        return spark.table(source)
    if not recurse:
        return spark.read.parquet(source)
    df = spark.read.option("recursiveFileLookup", "true").parquet(source)
    if "dt" not in df.columns:
        df = df.withColumn("dt", F.regexp_extract(F.col("_metadata.file_path"), r"dt=([^/]+)", 1))
    return df
