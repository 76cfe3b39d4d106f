"""Work on fields by year, on made-up documents."""

import json

from pyspark.sql import functions as F

from lakeshore.plans import seasons


def test_seasons_count_current_work_only(spark, tmp_path):
    def work(entity, doc_id, at, crop="corn", field=7):
        return entity, json.dumps({entity: {"id": doc_id, "field_id": field, "occurred_at": at, "crop": crop}})

    docs = [
        work("planting", "p1", "2020-01-01T00:30:00+01:00", "rye"),
        work("planting", "p2", "2019-05-01T10:00:00Z", "old"), work("planting", "p2", "2019-05-02T10:00:00Z", "corn"),
        work("harvest", "h1", "2019-09-01T10:00:00.5Z", 5), work("application", "a1", "2020-02-01T00:00:00Z"),
        work("scouting_observation", "s1", "2020-02-01T00:00:00"), work("harvest", "h2", "2020-02-01", field=None),
        work("harvest", "h3", "2021-02-01T00:00:00Z", "oats", "8"),
        ("field", '{"field": {"id": 7, "name": 4, "Acres": 1.5}}'), ("other", '{"other": {"id": 7}}'),
    ]
    rows = [(f"s3://lake-demo-landing/ingest/raw/{e}/{i:02}.json", i, body) for i, (e, body) in enumerate(docs)]
    df = spark.createDataFrame(rows, "path string, s long, body string").withColumn("modified_at", F.timestamp_seconds("s"))
    df.write.parquet(str(tmp_path / "lake_files.parquet"))
    got = seasons.field_season_report(spark, str(tmp_path)).withColumns(
        {c: F.date_format(c, "MM-dd HH:mm") for c in ("first_planted_at", "last_harvested_at")}).collect()
    assert sorted(map(tuple, got)) == [
        ("7", 2019, None, 1.5, ["corn", "rye"], 2, 0, 0, 1, "05-02 10:00", "09-01 10:00"),
        ("7", 2020, None, 1.5, [], 0, 1, 0, 0, None, None),
        ("8", 2021, None, None, ["oats"], 0, 0, 0, 1, None, "02-01 00:00")]
