"""Rows of the document and notification reports, stated by hand for a small made-up lake."""

import datetime as dt
import json

import pytest

from lakeshore.plans import  keyed

LAKE = "s3://lake-demo-landing/"
FILES = [  # key, day of July 2020, body
    ("ingest/raw/a/1.json", 1, '{"a": {"id": "1", "name": "Ann", "State": "X"}}'), ("ingest/raw/a/sub/2.json", 2, '{"a": {"id": 2, "name": 5}}'),
    ("ingest/raw/a/again 1.json", 3, '{"a": {"id": "1", "name": "Bea"}}'), ("ingest/raw/a/empty.json", 4, '""'), ("ingest/raw/a/bad.json", 4, '{"a":'),
    ("ingest/raw/a/noid.json", 4, '{"A": {"id": 3}}'), ("ingest/raw/b/x.json", 5, '{"b": {"id": "9", "o": {"k": 1}, "n": 1.5}}'), ("ingest/raw/b/x.csv", 5, "n"),
    ("ingest/raw/b/too/deep/x.json", 5, '{"b": {"id": "8"}}'), ("ingest/raw/top.json", 5, "{}"), ("elsewhere/b/x.json", 5, "{}"),
    ("ingest/masked/a/1.json", 1, '{"a": {"id": "1", "name": "Ann", "State": "hidden"}}'), ("ingest/masked/a/gone.json", 1, '{"a": {"id": "1", "name": "Ann"}}')]


def day(n, **more):
    return dt.datetime(2020, 7, n, **more)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("lake"))

    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    table("lake_files", [(LAKE + key, len(body), day(d), body) for key, d, body in FILES], "path string, size long, modified_at timestamp, body string")
    table("keyed_documents", [("a", "1", "{}", day(1), None, None, None, None), ("b", "8", "{}", day(2), None, None, None, None), ("z", "1", "{}", day(3), None, None, None, None)],
          "entity string, id string, json string, appended_at timestamp, updated_at timestamp, master_id string, reconciled_at timestamp, is_rejected boolean")
    table("lake_entities", [("a", True, False, True), ("b", False, False, False)], "entity string, tracked boolean, sensitive boolean, nested boolean")
    table("file_manifest", [("a", n, 5, day(1), day(1)) for n in ("again 1.json", "1.json", "sub/2.json", "empty.json", "gone.json")],
          "entity string, fname string, size long, date timestamp, updated_at timestamp")
    table("listing_lines", [(line,) for line in ("2020-01-02 03:04   17  s3://bucket/x/a b/c.json", "2020-01-02 03:04   17  s3://bucket/x/a b/c.json", "2020-01-02 03:04 0 s3://bucket/c.json",
                                                 "2020-01-02 03:04 5 s3://bucket/x/c.csv", "      DIR  s3://bucket/x/", "", "total 3", "2020-01-02 03:04 5")], "line string")

    def told(*keys):
        return json.dumps({"Records": [{"eventTime": "2020-07-01T00:00:00.000Z", "s3": {"bucket": {"name": "lake-demo-landing"}, "object": {"key": k, "size": 1}}} for k in keys]})

    start = int(dt.datetime(2020, 7, 1, tzinfo=dt.timezone.utc).timestamp()) * 1000
    two, other = told("ingest/raw/a/again+1.json", "ingest/raw/a/1.json"), told("ingest/raw/b/x.json")
    table("notifications", [("m1", "h1", two, (str(start + 1500), "1", ""), day(1)), ("m1", "h1", two, (str(start + 1500), "1", ""), day(1)),
                            ("m1", "h2", two, (str(start + 1500), "2", ""), day(2)), ("m2", "h3", other, (str(start + 60_000), "1", ""), day(1)),
                            ("m3", "h4", '{"Event": "test"}', (str(start), "1", ""), day(3))],
          "message_id string, receipt_handle string, body string, attributes struct<ApproximateFirstReceiveTimestamp: string, ApproximateReceiveCount: string, SentTimestamp: string>, received_at timestamp")
    return folder


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=str)


def test_keys_missing_on_either_side(spark, lake):
    assert rows(keyed.verify_written(spark, lake)) == [("a", "2", 1, day(2)), ("b", "9", 1, day(5))]
    assert rows(keyed.orphan_table_rows(spark, lake)) == [("b", "8", day(2), False), ("z", "1", day(3), None)]
