"""Nightly imports into lasting tables."""

import pytest

from lakeshore.plans import nightly
from lakeshore.sources.tables import read_table


@pytest.mark.parametrize("cut", ["2000-01-01", "2020-06-01"])
def test_targets_hold_every_row_once_whatever_the_cut(spark, data_root, out_dir, cut):
    tables = f"{data_root}/sf0.001"
    report = nightly.nightly_extract_import(spark, tables, cut, out_dir).collect()
    assert len(report) == 9
    for target, (table, _, _) in nightly.EXTRACTS.items():
        extract = read_table(spark, tables, table)
        early = extract.where(extract["dt"] < cut)
        runs = {r.run: (r.partitions, r.rows_added, r.target_rows) for r in report if r.extract == target}
        days, rows = extract.select("dt").distinct().count(), extract.count()
        first = early.select("dt").distinct().count(), early.count()
        assert runs == {1: (*first, first[1]), 2: (days - first[0], rows - first[1], rows), 3: (0, 0, rows)}
        assert nightly.imported(spark, out_dir, target).count() == rows


def test_a_failing_extract_does_not_stop_the_others(spark, data_root, out_dir, monkeypatch):
    monkeypatch.setitem(nightly.EXTRACTS, "customer", ("no_such_table", "customer", nightly.customer_rows))
    with pytest.raises(RuntimeError, match="customer"):
        nightly.import_new_partitions(spark, f"{data_root}/sf0.001", out_dir, 1)
    assert nightly.imported(spark, out_dir, "farm").count() > 0
    assert nightly.finished_runs(spark, out_dir, "customer").count() == 0
