"""Masked copies compared with originals, on made-up documents."""

import json

from lakeshore.plans import masked

ROOT = "s3://lake-demo-landing/ingest/"


def _files(spark, files):
    return spark.createDataFrame([(ROOT + path, body) for path, body in files.items()], "path string, body string")


def test_changes_bring_copies_in_line_with_originals(spark):
    good = '{"farm": {"name": "farm_x", "AccountId": 1.50, "Acres": 2.0, "id": null}, "more": [1]}'
    copy = '{"more": [1], "farm": {"Acres": 2, "id": null, "AccountId": 1.5, "name": "name_for_id_1.50"}}'
    files = _files(spark, {
        "raw/farm/same.json": good, "masked/farm/same.json": copy,
        "raw/farm/new.json": good,
        "raw/farm/sub/old.json": '{"farm": {"State": null, "name": 3}}', "masked/farm/sub/old.json": '{"farm": {"State": null, "name": 3}}',
        "raw/farm/broken.json": '{"farm": {"name": "x"}', "masked/farm/broken.json": copy,
        "masked/farm/gone.json": "", "masked/farm/readme.txt": "x",
        "raw/open/a.json": '{"open": {"name": "x"}}', "masked/open/b.json": "{}",
    })
    entities = spark.createDataFrame([("farm", True), ("open", False)], "entity string, sensitive boolean")
    changes, unmaskable = masked.masked_root_changes(files, entities)
    found = {r.path.removeprefix(ROOT + "masked/farm/"): (r.action, r.record and json.loads(r.record)) for r in changes.collect()}
    assert found == {
        "new.json": ("create", json.loads(copy)),
        "sub/old.json": ("rewrite", {"farm": {"State": "State_for_id_None", "name": "name_for_id_None"}}),
        "broken.json": ("delete", None), "gone.json": ("delete", None)}
    assert [r.path for r in unmaskable.collect()] == [ROOT + "raw/farm/broken.json"]
    again = masked.masked_root_changes(masked.apply_changes(files, changes), entities)[0]
    assert again.count() == 0
