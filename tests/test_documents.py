import datetime as dt

from lakeshore.operators import documents as D

RAW = "s3://lake-demo-landing/ingest/raw/"


def _triage(spark, rows):
    df = spark.createDataFrame(rows, "path string, body string")
    return {r.path: (r.status, r.id) for r in D.triage(D.raw_documents(df)).collect()}


def test_status_and_id(spark):
    # Bodies are made up for the test; some are deliberately broken.
    rows = [
        (RAW + "a/1.json", '{"a":{"id":7}}'),
        (RAW + "a/2.json", '""'),
        (RAW + "a/3.json", ""),
        (RAW + "a/4.json", '{"a":'),
        (RAW + "a/5.json", '{"b":{}}'),
        (RAW + "a/6.json", '﻿{"a":{"id":"x"}}'),
        (RAW + "a/7.json", '{"a":{"id":"x"}} trailing'),
        (RAW + "a/8.json", '{"a":{"id":"x"}}\n}'),
        (RAW + "a/9.json", '{"a":{"id":"first","id":"last"}}'),
        (RAW + "a/10.json", '  {"a":{"id":"0101"}}\n'),
        (RAW + "a/11.json", '{"A":{"id":"x"}}'),
        (RAW + "a/12.json", '{"a":{"id":null}}'),
        (RAW + "a/13.json", '{"a":"not an object"}'),
        (RAW + "a/14.json", '{"a":{"id":1}}, {"b":2}'),
        (RAW + "a/15.json", '{"a":{"id":1}}],null]'),
        (RAW + "a/s/16.json", '{"a":{"id":{"k":1}}}'),
    ]
    got = _triage(spark, rows)
    assert got[RAW + "a/1.json"] == ("ok", "7")
    assert got[RAW + "a/2.json"] == ("empty", None)
    assert got[RAW + "a/3.json"] == ("empty", None)
    assert got[RAW + "a/4.json"] == ("malformed", None)
    assert got[RAW + "a/5.json"] == ("missing_id", None)
    assert got[RAW + "a/6.json"] == ("malformed", None)
    assert got[RAW + "a/7.json"] == ("malformed", None)
    assert got[RAW + "a/8.json"] == ("malformed", None)
    assert got[RAW + "a/9.json"] == ("ok", "last")
    assert got[RAW + "a/10.json"] == ("ok", "0101")
    assert got[RAW + "a/11.json"] == ("missing_id", None)
    assert got[RAW + "a/12.json"] == ("missing_id", None)
    assert got[RAW + "a/13.json"] == ("missing_id", None)
    assert got[RAW + "a/14.json"] == ("malformed", None)
    assert got[RAW + "a/15.json"] == ("malformed", None)
    assert got[RAW + "a/s/16.json"] == ("ok", '{"k":1}')


def test_document_selection_by_depth_and_suffix(spark):
    rows = [(p, '{"a":{"id":1}}') for p in (
        RAW + "a/x.json", RAW + "a/s/x.json", RAW + "x.json", RAW + "a/s/t/x.json",
        RAW + "a/batch7xjson", RAW + "a/x.json.tmp", "s3://lake-demo-landing/ingest/masked/a/x.json")]
    got = _triage(spark, rows)
    assert set(got) == {RAW + "a/x.json", RAW + "a/s/x.json", RAW + "a/batch7xjson"}


def test_latest_and_first_per_id(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [
        (RAW + "a/1.json", '{"a":{"id":"k","v":1}}', t),
        (RAW + "a/2.json", '{"a":{"id":"k","v":2}}', t),
        (RAW + "a/3.json", '{"a":{"id":"k","v":3}}', t - dt.timedelta(days=1)),
        (RAW + "a/4.json", '{"a":{"id":101}}', t),
        (RAW + "a/5.json", '{"a":{"id":"101"}}', t - dt.timedelta(days=1)),
    ]
    df = spark.createDataFrame(rows, "path string, body string, modified_at timestamp")
    ok = D.triage(D.raw_documents(df)).where("status = 'ok'")
    latest = {(r.id): (r.fname, r.versions) for r in D.latest_per_id(ok).collect()}
    assert latest["k"] == ("2.json", 3)
    assert latest["101"] == ("4.json", 2)
    first = {r.id: r.json for r in D.first_per_id(ok).collect()}
    assert first["k"] == '{"a":{"id":"k","v":3}}'
    dups = {r.id: (r.files, r.distinct_bodies, r.last_path) for r in D.duplicate_ids(ok).collect()}
    assert dups["k"] == (3, 3, RAW + "a/2.json")


def test_merged_schema_types(spark):
    rows = [(RAW + "a/1.json", '{"a":{"id":1,"x":null,"y":[1],"z":"s"}}'),
            (RAW + "a/2.json", '{"a":{"id":"2","y":{"q":1},"z":"t"}}')]
    df = spark.createDataFrame(rows, "path string, body string")
    ok = D.triage(D.raw_documents(df)).where("status = 'ok'")
    got = {r.field: (r.docs, r.types, r.mixed) for r in D.merged_schema(ok).collect()}
    assert got["id"] == (2, ["number", "string"], True)
    assert got["x"] == (1, ["null"], False)
    assert got["y"] == (2, ["array", "object"], True)
    assert got["z"] == (2, ["string"], False)


def test_ids_keep_the_spelling_of_numbers(spark):
    rows = [(RAW + "a/1.json", '{"a":{"sub":{"id":2.5},"id": 7.0}}'), (RAW + "a/2.json", '{"a":{"id":1e3}}'),
            (RAW + "a/3.json", '{"a":{"id":1.50}}'), (RAW + "a/4.json", '{"a":{"id":12345678901234567890}}')]
    assert [v[1] for _, v in sorted(_triage(spark, rows).items())] == ["7.0", "1e3", "1.50", "12345678901234567890"]


def test_distinct_ids_and_one_parse_for_each_body(spark):
    rows = [(RAW + f"a/{i}.json", '{"a":{"id":%d}}' % (i % 3)) for i in range(7)]
    df = spark.createDataFrame(rows, "path string, body string")
    ok = D.triage(D.raw_documents(df)).where("status = 'ok'")
    assert [tuple(r) for r in D.distinct_ids(ok).collect()] == [("a", 7, 3)]
    plan = ok.select("id")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
