import json

from lakeshore.operators import snapshots as S
from lakeshore.plans import snapshots as P

ROOT = "s3://lake-demo-landing/internal/farm/r1/"


def _series(spark, names):
    df = spark.createDataFrame([(ROOT + n, "[]") for n in names], "path string, body string")
    return S.series_files(df)


def _names(df):
    return sorted(r.path.rsplit("/", 1)[1] for r in df.collect())


def test_selection_by_date_and_compat(spark):
    names = ["FULL_09-01-2019.json", "FULL_10-09-2019.json", "FULL_SAP_11-01-2019.json", "DELTA_10-08-2019.json",
             "DELTA_10-09-2019.json", "UPDATE_10-09-2019.json", "UPDATE_10-10-2019.json"]
    expected = ["DELTA_10-09-2019.json", "FULL_10-09-2019.json", "UPDATE_10-09-2019.json", "UPDATE_10-10-2019.json"]
    assert _names(S.select_files(_series(spark, names))) == expected
    assert _names(S.select_files_compat(_series(spark, names))) == expected


def test_year_rollover_and_missing_delta_date(spark):
    s = _series(spark, ["FULL_12-01-2019.json", "FULL_01-05-2020.json"])
    assert _names(S.select_files(s)) == ["FULL_01-05-2020.json"]
    assert _names(S.select_files_compat(s)) == ["FULL_12-01-2019.json"]
    s = _series(spark, ["FULL_10-09-2019.json", "DELTA_10-10-2019.json", "DELTA_02-30-2020.json"])
    assert _names(S.select_files(s)) == ["DELTA_10-10-2019.json", "FULL_10-09-2019.json"]
    assert _names(S.select_files_compat(s)) == ["FULL_10-09-2019.json"]


def test_array_elements_and_validity(spark):
    rows = [("p1", '[{"Eid":"u"}, null, 3, []]'), ("p2", '{"x":1}'), ("p3", "[]"), ("p4", "[1] x")]
    el = S.array_elements(spark.createDataFrame(rows, "path string, body string"))
    got = sorted((r.path, r.pos, S.variant_object is not None and r.value is not None) for r in el.collect())
    assert [(p, pos) for p, pos, _ in got] == [("p1", 0), ("p1", 1), ("p1", 2), ("p1", 3)]
    objs = S.object_fields(el).collect()
    assert [(r.path, r.pos) for r in objs] == [("p1", 0)]


def test_numbers_keep_their_spelling(spark):
    body = '[{"Acres": 502.0, "Id": 12, "Name": "x", "Active": true, "County": null}]'
    el = S.object_fields(S.array_elements(spark.createDataFrame([("p", body)], "path string, body string")))
    f = el.collect()[0].fields
    assert (f["Acres"], f["Id"], f["Name"], f["Active"], f["County"]) == ("502.0", "12", "x", "true", None)


def test_numbers_keep_every_digit_also_when_nested(spark):
    body = r'[{"a": 1.50, "b": {"n": [1e5, 1234567890123456789.120]}, "c": "say \"7.0\", 8.0"}, -0.10]'
    rows = S.array_elements(spark.createDataFrame([("p", body)], "path string, body string")).orderBy("pos").collect()
    assert rows[1].text == "-0.10"
    f = S.object_fields(S.array_elements(spark.createDataFrame([("p", body)], "path string, body string"))).first().fields
    assert f == {"a": "1.50", "b": '{"n":[1e5,1234567890123456789.120]}', "c": 'say "7.0", 8.0'}


def test_user_hierarchy_tables(spark):
    def user(eid, orgs):
        base = {k: "v" for k in S.USER_FIELDS}
        base.update({"Eid": eid, "PhoneNumbers": [{"Type": "Mobile", "Number": "1"}]})
        if orgs is not None:
            base["Organizations"] = orgs
        return base

    acct = {k: "a" for k in S.ACCOUNT_FIELDS}
    acct["Eid"] = "a1"
    o1 = {"Name": "O", "Eid": "o1", "ManagingUserEid": "u1", "Relationship": "Owner", "Accounts": [acct]}
    users = [user("u1", [o1]), user("u2", [o1]), user("u3", []), user("u1", [o1])]
    body = json.dumps(users)
    df = spark.createDataFrame([("p", "r1", body)], "path string, region string, body string")
    objs = S.object_fields(S.array_elements(df)).withColumn("file_date", S.F.lit(None).cast("date"))
    assert P.user_table(objs).count() == 3
    orgs = P.organization_table(objs).collect()
    assert sorted(r.user_eid for r in orgs) == ["u1", "u2"]
    assert P.account_table(objs).count() == 1


def test_distinct_records_ignore_key_order(spark):
    rows = [("p", '[{"a":1,"b":2},{"b":2,"a":1},{"a":"1","b":2}]')]
    objs = S.object_fields(S.array_elements(spark.createDataFrame(rows, "path string, body string")))
    assert objs.select(S.canonical(S.F.col("obj")).alias("k")).distinct().count() == 2


def test_required_fields_report_first_missing(spark):
    rec = {k: 1 for k in S.FARM_FIELDS if k not in ("Name", "State")}
    body = json.dumps([rec, "text"])
    df = spark.createDataFrame([(ROOT + "FULL_01-01-2020.json", body)], "path string, body string")
    rows = sorted((r.pos, r.reason, r.field) for r in P._snapshot_rejects(df, S.FARM_FIELDS).collect())
    assert rows == [(0, "missing_field", "Name"), (1, "not_object", None)]


def test_records_are_compared_by_value(spark):
    # Made-up records: the first three are equal.
    bodies = ['{"Eid": "u", "n": 100, "x": 1.5}', '{"n": 1e2, "x": 1.50, "Eid": "u"}', '{"x":15e-1,"Eid":"u","n":100.0}', '{"Eid": "u", "n": "100", "x": 1.5}']
    objects = S.object_fields(S.array_elements(spark.createDataFrame([("p", f"[{','.join(bodies)}]")], "path string, body string")))
    keys = [r.k for r in objects.orderBy("pos").select(S.canonical(objects.obj).alias("k")).collect()]
    assert keys[0] == keys[1] == keys[2] != keys[3]
