"""Array files read in blocks, against Python's JSON reader. All contents are made up."""

import json

import pytest

from lakeshore.plans import snapshots
from lakeshore.sources.arrays import array_file_elements

ARRAYS = [
    [], [1], [[]], [[], {}, "", None, True], ["a,b", "[", "]", "{\"x\": 1}", "\\", "\\\"", "\\\\\"", "\\" * 9 + "\"],["],
    [{"id": i, "note": "a \"quoted\" [text], é " * (i % 4), "nested": [[i, {"deep": [",", i]}]]} for i in range(40)],
    ["long " * 200, {"k": ["x" * 300]}, 1.50, "end"],
]
BROKEN = ["", "  \n ", "{}", "1", "\"[1]\"", "[1", "[1,", "[1,]", "[,1]", "[1] 2", "[1][2]", "[1]]", "[1}", "[\"a]", "[{]", "﻿[1]", "]", "[1 2]", "x[1]"]


@pytest.mark.parametrize("block_bytes", [3, 64, 1 << 20])
def test_blocks_of_any_size_give_the_same_elements(spark, tmp_path, block_bytes):
    texts = [json.dumps(a, ensure_ascii=False) for a in ARRAYS] + ["\n " + json.dumps(a, indent=3) + " \n\t " for a in ARRAYS]
    rows = []
    for i, text in enumerate(texts + BROKEN):
        path = tmp_path / f"{i} file.json"
        path.write_bytes(text.encode())
        rows.append((str(path), path.stat().st_size))
    found, rejected = array_file_elements(spark.createDataFrame(rows, "path string, size long"), block_bytes)
    expected = {(rows[i][0], pos): value for i, array in enumerate(ARRAYS * 2) for pos, value in enumerate(array)}
    got = found.collect()
    assert len(got) == len(expected) and {(r.path, r.pos): json.loads(r.element) for r in got} == expected
    assert {r.path for r in rejected.collect()} == {path for path, _ in rows[len(texts):]}


def test_files_of_a_store_give_the_rows_of_stored_bodies(spark, tmp_path):
    rows = []
    for i, text in enumerate([json.dumps(a) for a in ARRAYS] + BROKEN):
        path = tmp_path / f"{i}.json"
        path.write_bytes(text.encode())
        rows.append((str(path), path.stat().st_size, text))
    spark.createDataFrame(rows, "path string, size long, body string").write.parquet(str(tmp_path / "snapshot_files.parquet"))
    stored, read = (sorted((r.path, r.pos, json.dumps(json.loads(r.element), sort_keys=True), r.is_object)
                           for r in snapshots.read_json_arrays(spark, str(tmp_path), from_store=s).collect()) for s in (False, True))
    assert stored == read and len(read) == sum(map(len, ARRAYS))
