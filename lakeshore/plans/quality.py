"""How full the columns of the daily extracts are, and how many different values they have had.

Each partition is summed up once: counts and, for each column, a sketch of its different values. The summaries are kept, so
a later run reads new partitions only. Sketches can be merged, which gives the values up to any day without reading an extract again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.plans.nightly import import_partitions, imported
from lakeshore.session import prepare, run_dir
from lakeshore.sources.tables import read_table

EXTRACTS = ("customer_extract", "farm_extract", "salesrep_extract")
#: A sketch holds up to 2^14 hashes. Fewer different values are counted exactly, more with a standard error of 0.8 %.
SKETCH_BITS = 14


def day_summaries(extract: DataFrame) -> DataFrame:
    """For each ``dt`` and column: rows, values that are more than spaces, and the sketch of those values.

    Text compares byte by byte. One pass over the extract serves all its columns, and each task hands on one row for each of its days.
    """
    names = [c for c in extract.columns if c != "dt"]
    values = [F.when(F.trim(F.col(f"`{c}`").cast("string")) != "", F.col(f"`{c}`").cast("string")) for c in names]
    days = extract.groupBy(F.col("dt").cast("string").alias("dt")).agg(
        F.count(F.lit(1)).alias("row_count"), *[F.count(v).alias(f"filled_{i}") for i, v in enumerate(values)],
        *[F.theta_sketch_agg(v, SKETCH_BITS).alias(f"sketch_{i}") for i, v in enumerate(values)])
    columns = [F.struct(F.lit(c).alias("column_name"), F.col(f"filled_{i}").alias("filled"), F.col(f"sketch_{i}").alias("sketch"))
               for i, c in enumerate(names)]
    return days.select("dt", "row_count", F.inline(F.array(*columns)))


def profile_by_day(summaries: DataFrame) -> DataFrame:
    """Estimates for each day, and for all days up to it, from one extract's summaries."""
    up_to_day = Window.partitionBy("column_name").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    return summaries.select("column_name", "dt", "row_count", "filled", F.theta_sketch_estimate("sketch").alias("distinct_values"),
                            F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS).over(up_to_day)).alias("distinct_so_far"))


def extract_quality_by_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None, run: int = 1) -> DataFrame:
    """Daily profile of the three extracts. With the ``out_dir`` of an earlier run only partitions new since then are read.

    A partition is final once it was summed up; rows added to it later do not count.
    """
    base = out_dir or run_dir(prepare(spark), "extract_quality_by_day")
    report = None
    for name in EXTRACTS:
        import_partitions(read_table(spark, tables_dir, name), day_summaries, base, name, run)
        profile = profile_by_day(imported(spark, base, name)).select(F.lit(name).alias("extract_name"), "*")
        report = profile if report is None else report.unionByName(profile)
    return report


# Reference SQL (DuckDB dialect) with exact numbers of different values, which small tables have too.
EXTRACT_QUALITY_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS extract_name, d.column_name, d.dt, d.row_count, d.filled, d.distinct_values,
       (SELECT count(DISTINCT v) FROM {name}_v e WHERE e.column_name = d.column_name AND e.dt <= d.dt AND trim(v, ' ') <> '') AS distinct_so_far
FROM (SELECT column_name, dt, count(*) AS row_count, count(*) FILTER (WHERE trim(v, ' ') <> '') AS filled,
             count(DISTINCT v) FILTER (WHERE trim(v, ' ') <> '') AS distinct_values FROM {name}_v GROUP BY ALL) d""" for name in EXTRACTS)
EXTRACT_QUALITY_SQL = "WITH " + ",\n".join(
    f"{name}_v AS (FROM {name} UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE dt))))" for name in EXTRACTS) + EXTRACT_QUALITY_SQL
