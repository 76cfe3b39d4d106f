"""Reading the lake's tables from a folder of Parquet files (``<dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_bodies(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table whose long texts are to be parsed, in at least one partition for each core.

    A file with a single row group is read by one task, which would then parse every text. Its rows are dealt out
    right after the scan; a table with enough splits is left as it is. Only file metadata decides, no job runs.
    """
    df = read_table(spark, tables_dir, name)
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
