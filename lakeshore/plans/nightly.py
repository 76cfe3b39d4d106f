"""Nightly import of new extract partitions into lasting tables.

A run first writes down which partitions it is going to import, then their rows into a new folder. As its last step for an extract it adds
a line to that extract's ``runs`` table: the folder, the partitions in it and the number of rows. Only folders named there belong to the target,
so a run that dies leaves nothing behind that a reader sees, and the next run imports its partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators import masking as X
from lakeshore.plans.extracts import customer_rows, farm_rows, salesrep_rows
from lakeshore.session import prepare, run_dir
from lakeshore.sources.tables import read_table

#: For each target: the extract it is read from, its masking policy and its row rules.
EXTRACTS = {"customer": ("customer_extract", "customer", customer_rows), "farm": ("farm_extract", "farm_extract", farm_rows),
            "salesrep": ("salesrep_extract", "salesrep", salesrep_rows)}
RUNS = "run int, folder string, partitions array<string>, rows long"


def finished_runs(spark: SparkSession, base: str, target: str) -> DataFrame:
    try:
        return spark.read.schema(RUNS).parquet(f"{base}/{target}/runs")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RUNS)


def imported(spark: SparkSession, base: str, target: str) -> DataFrame:
    """The target table: the rows of all finished runs."""
    return spark.read.parquet(*[r["folder"] for r in finished_runs(spark, base, target).select("folder").collect()])


def import_partitions(extract: DataFrame, to_rows: Callable[[DataFrame], DataFrame], base: str, target: str, run: int) -> None:
    """Append what ``to_rows`` makes of all partitions that no finished run has imported.

    The list of new partitions stays in Spark. It has one row for each day, so it is broadcast, and a scan of an extract kept in ``dt`` folders
    opens only the new ones (dynamic partition pruning).
    """
    spark, name = extract.sparkSession, uuid.uuid4().hex
    folder, plans = f"{base}/{target}/rows/{name}", f"{base}/{target}/planned"
    done = finished_runs(spark, base, target).select(F.explode("partitions").alias("dt"))
    new = extract.select(F.col("dt").cast("string")).distinct().join(done, "dt", "left_anti")
    new.select(F.lit(name).alias("folder"), "dt").coalesce(1).write.mode("append").parquet(plans)
    planned = spark.read.schema("folder string, dt string").parquet(plans).where(F.col("folder") == name).select(F.col("dt").cast(extract.schema["dt"].dataType))
    to_rows(new_rows(extract, planned)).write.parquet(folder)
    counted = spark.read.parquet(folder).agg(F.count(F.lit(1)).alias("rows"))
    listed = planned.agg(F.array_sort(F.collect_list(F.col("dt").cast("string"))).alias("partitions"))
    listed.join(counted).select(F.lit(run).alias("run"), F.lit(folder).alias("folder"), "partitions", "rows").coalesce(1).write.mode("append").parquet(f"{base}/{target}/runs")


def new_rows(extract: DataFrame, planned: DataFrame) -> DataFrame:
    """The rows of the planned partitions."""
    return extract.join(F.broadcast(planned), "dt", "left_semi")


def import_new_partitions(spark: SparkSession, tables_dir: str, base: str, run: int, before: str | None = None, now=None) -> None:
    """One night's run over all three extracts, with the partitions below ``before`` if given.

    An extract that fails does not stop the others; the run raises at the end.
    """
    stamp = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    failed: dict[str, Exception] = {}
    for target, (table, policy, to_rows) in EXTRACTS.items():
        try:
            extract = read_table(spark, tables_dir, table)
            if before is not None:
                extract = extract.where(F.col("dt").cast("string") < before)
            rules = X.load_policy(read_table(spark, tables_dir, "mask_rules"), policy)
            import_partitions(extract, lambda rows: to_rows(rows, rules, stamp), base, target, run)
        except Exception as error:
            failed[target] = error
    if failed:
        raise RuntimeError(f"extracts not imported: {failed}") from next(iter(failed.values()))


def nightly_extract_import(spark: SparkSession, tables_dir: str, cut: str = "2021-01-01", out_dir: str | None = None,
                           now=None) -> DataFrame:
    """What three nights add to empty targets: the first sees partitions below ``cut``, the others all.

    Returns for each extract and run the partitions and rows it added and the rows in the target after it.
    """
    base = out_dir or run_dir(prepare(spark), "nightly_extract_import")
    for run, before in enumerate((cut, None, None), 1):
        import_new_partitions(spark, tables_dir, base, run, before, now)
    report = None
    for target in EXTRACTS:
        runs = finished_runs(spark, base, target).select("run", "partitions", "rows")
        rows = runs.select(F.lit(target).alias("extract"), "run", F.size("partitions").cast("long").alias("partitions"), F.col("rows").alias("rows_added"),
                           F.sum("rows").over(Window.orderBy("run")).alias("target_rows"))
        report = rows if report is None else report.unionByName(rows)
    return report
