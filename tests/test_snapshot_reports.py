"""Rows of the snapshot reports, stated by hand for a few made-up array files."""

import datetime as dt
import json

import pytest

from lakeshore.operators import snapshots as S
from lakeshore.plans import snapshots

ROOT = "s3://lake-demo-landing/internal/"


def record(names, **values):
    return {n: None for n in names} | values


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("exports"))
    farm = lambda **v: record(S.FARM_FIELDS, **v)
    field = lambda **v: record(S.FIELD_FIELDS, **v)
    user = lambda **v: record(S.USER_FIELDS, **v)
    short = farm(Id=3)
    del short["County"], short["country"]
    files = {
        "farm/north/FULL_01-01-2020.json": [farm(Id=1, Name="old", Acres=1.5, AccountId=7, Active=True), farm(Id="2", Acres="52.5", AccountId="x")],
        "farm/north/DELTA_02-01-2020.json": [farm(Id=1, Name="new", Acres="3", Active="yes", ModifiedTimestamp="t"), None, short],
        "farm/north/FULL_02-30-2020.json": [], "farm/north/UPDATE_03-01-2020.json": {},
        "field/north/FULL_01-01-2020.json": [field(Id=7, FarmId="1"), field(Id=8, FarmId=99), field(Id=8, FarmId=99)],
        "user/north/FULL_01-01-2020.json": [
            user(Eid="u1") | {"Organizations": [{"Eid": "o1", "Name": "Org", "Accounts": [{"Eid": "k1", "AccountNumber": "5"}, None]}, {"Eid": "o2", "Accounts": []}]},
            user(Eid="u2") | {"Organizations": [{"Eid": "o1", "Name": "Org", "Accounts": None}]}, user(Eid="u3") | {"Organizations": None}]}
    rows = [(ROOT + name, len(json.dumps(body)), dt.datetime(2020, 5, 1), json.dumps(body)) for name, body in files.items()]
    spark.createDataFrame(rows, "path string, size long, modified_at timestamp, body string").write.parquet(f"{folder}/snapshot_files.parquet")
    return folder


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=str)


def test_rejects_name_each_problem(spark, exports):
    farms = ROOT + "farm/north/"
    assert rows(snapshots.snapshot_rejects(spark, exports)) == sorted([
        (farms + "FULL_02-30-2020.json", None, "bad_date", None), (farms + "UPDATE_03-01-2020.json", None, "not_array", None),
        (farms + "DELTA_02-01-2020.json", 1, "not_object", None), (farms + "DELTA_02-01-2020.json", 2, "missing_field", "County")], key=str)


def test_later_records_win(spark, exports):
    assert rows(snapshots.snapshot_current_farms(spark, exports)) == [
        ("north", "1", "new", 3.0, None, "t", ROOT + "farm/north/DELTA_02-01-2020.json", 2),
        ("north", "2", None, 52.5, None, None, ROOT + "farm/north/FULL_01-01-2020.json", 1)]


def test_fields_of_unknown_farms(spark, exports):
    assert rows(snapshots.orphan_fields(spark, exports)) == [("north", "8", "99")]


def test_organizations_of_several_users(spark, exports):
    assert rows(snapshots.shared_organizations(spark, exports)) == [("north", "o1", 2, 1)]
    assert rows(snapshots.organization_account_links(spark, exports)) == [("north", "o1", "Org", "k1", "5")]


def test_mixed_types_are_split(spark, exports):
    assert rows(snapshots.resolve_choice(spark, exports), "pos", "acres_double", "acres_string", "accountid_long", "accountid_string") == sorted([
        (0, 1.5, None, 7, None), (1, None, "52.5", None, "x"), (0, None, "3", None, None), (2, None, None, None, None)], key=str)


def test_series_summary(spark, exports):
    columns = "entity", "files", "full_files", "delta_files", "update_files", "bad_names", "full_date", "selected"
    first = dt.date(2020, 1, 1)
    assert rows(snapshots.snapshot_series_summary(spark, exports), *columns) == [
        ("farm", 4, 1, 1, 1, 1, first, 3), ("field", 1, 1, 0, 0, 0, first, 1), ("user", 1, 1, 0, 0, 0, first, 1)]
