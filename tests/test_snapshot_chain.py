"""Full snapshots against the former ones and the changes in between, on made-up records."""

from lakeshore.plans import chain

ROOT = "s3://lake-demo-landing/internal/"


def test_each_full_is_checked_against_the_one_before(spark, tmp_path):
    files = {
        "farm/r/FULL_12-01-2019.json": '[{"Id": 1, "a": 1}, {"Id": 2, "a": 1}, {"Id": 3, "a": 1}, {"Id": null}, 7]',
        "farm/r/DELTA_11-30-2019.json": '[{"Id": 9}]',
        "farm/r/UPDATE_12-05-2019.json": '[{"Id": 2, "a": 3}]',
        "farm/r/DELTA_12-05-2019.json": '[{"Id": 2, "a": 2}, {"Id": 4, "a": 1}]',
        "farm/r/FULL_12-31-2019.json": '{"Id": 1}',
        "farm/r/FULL_01-02-2020.json": '[{"a": 1e0, "Id": 1}, {"Id": 2, "a": 2}, {"Id": 4, "a": 5}, {"Id": 4, "a": 1.0}, {"Id": 5}]',
        "farm/r/FULL_02-02-2020.json": "[]",
        "user/r/FULL_01-02-2020.json": '[{"Eid": "u"}]',
    }
    df = spark.createDataFrame([(ROOT + p, b) for p, b in files.items()], "path string, body string")
    df.write.parquet(str(tmp_path / "snapshot_files.parquet"))
    got = {(r.path[-15:-5], r.id): (r.problem, r.source_file and r.source_file.rsplit("/", 1)[1])
           for r in chain.verify_snapshot_chain(spark, str(tmp_path)).collect()}
    second = "FULL_01-02-2020.json"
    assert got == {
        ("01-02-2020", "2"): ("differs", "UPDATE_12-05-2019.json"), ("01-02-2020", "3"): ("missing", "FULL_12-01-2019.json"),
        ("01-02-2020", "5"): ("unexpected", None), **{("02-02-2020", i): ("missing", second) for i in "1245"}}


def test_records_are_not_sent_to_every_task(spark, tmp_path):
    files = [(f"{ROOT}farm/r/FULL_0{month}-01-2020.json", '[{"Id": 1}]') for month in (1, 2)]
    spark.createDataFrame(files, "path string, body string").write.parquet(str(tmp_path / "snapshot_files.parquet"))
    plan = chain.verify_snapshot_chain(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "path#" in line]
    assert joins and "ShuffledHashJoin" in joins[0] and "BuildRight" in joins[0]
