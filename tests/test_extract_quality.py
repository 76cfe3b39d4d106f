"""Daily profiles of extracts, over made-up partitions."""

from pyspark.sql import functions as F

from lakeshore.plans import nightly, quality


def _write(spark, folder, rows):
    df = spark.createDataFrame(rows, "dt string, a string, `b c` string")
    for name in quality.EXTRACTS:
        df.write.mode("append").partitionBy("dt").parquet(f"{folder}/{name}.parquet")


def test_later_runs_read_new_partitions_only(spark, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    _write(spark, tables, [("2020-01-01", "x", None), ("2020-01-01", "X", ""), ("2020-01-01", " x", "  "), ("2020-01-03", "x", "1"), ("2020-01-03", "x", "1")])

    def profile(run):
        rows = quality.extract_quality_by_day(spark, tables, out, run).where("extract_name = 'farm_extract'").drop("extract_name").collect()
        return sorted((r.column_name, str(r.dt), *r[2:]) for r in rows)

    first = [("a", "2020-01-01", 3, 3, 3, 3), ("a", "2020-01-03", 2, 2, 1, 3), ("b c", "2020-01-01", 3, 0, 0, 0), ("b c", "2020-01-03", 2, 2, 1, 1)]
    assert profile(1) == first
    # Rows added to a day that is summed up are not read again; those of a new day are.
    _write(spark, tables, [("2020-01-01", "late", "late"), ("2020-01-04", "y", "2")])
    assert profile(2) == sorted([*first, ("a", "2020-01-04", 1, 1, 1, 4), ("b c", "2020-01-04", 1, 1, 1, 2)])
    assert profile(3) == profile(2)


def test_estimates_stay_near_the_true_number(spark):
    rows = spark.range(200_000).select(F.lit("d").alias("dt"), F.concat(F.lit("v"), F.col("id") % 90_000).alias("many"), (F.col("id") % 99).cast("string").alias("few"))
    got = {r.column_name: r.distinct_so_far for r in quality.profile_by_day(quality.day_summaries(rows)).collect()}
    assert got["few"] == 99 and abs(got["many"] - 90_000) < 4_500


def test_scan_opens_only_planned_partitions(spark, tmp_path):
    spark.range(20).select("id", F.concat(F.lit("d"), F.col("id") % 5).alias("dt")).write.partitionBy("dt").parquet(str(tmp_path / "extract"))
    spark.createDataFrame([("f", "d1"), ("g", "d2")], "folder string, dt string").write.parquet(str(tmp_path / "planned"))
    planned = spark.read.parquet(str(tmp_path / "planned")).where("folder = 'f'").select("dt")
    found = nightly.new_rows(spark.read.parquet(str(tmp_path / "extract")), planned)
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.id for r in found.collect()) == [1, 6, 11, 16]
