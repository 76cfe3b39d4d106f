import datetime as dt
from lakeshore.operators import cleaning as K
from lakeshore.operators import masking as X
from lakeshore.plans import extracts as P

NOW = dt.datetime(2024, 1, 1)


def test_blanks_to_null_only_empty_strings(spark):
    df = spark.createDataFrame([("", 0), (" ", 1), ("0", 2)], "s string, n int")
    assert [r.s for r in K.blanks_to_null(df).orderBy("n").collect()] == [None, " ", "0"]


def test_salesrep_rows_null_before_mask(spark):
    cols = P.SALESREP_COLUMNS
    row = {c: "x" for c in cols}
    row.update({"employeeid": "", "workaddressline1": "1 Main St", "firstname": "Ann"})
    df = spark.createDataFrame([tuple(row[c] for c in cols) + ("2020-01-01",)],
                               ", ".join(f"{c} string" for c in cols + ["dt"]))
    out = P.salesrep_rows(df, [X.MaskRule("firstname", "employeeid", "firstname")], NOW).collect()[0]
    assert out.firstname == "firstname_for_id_None"
    assert out.workaddressline1 == "1 Main St" and out.employeeid is None and out.rowloadedat == NOW
    assert "dt" not in out.asDict()


def test_customer_rows_mask_before_blanks(spark):
    cols = P.CUSTOMER_COLUMNS
    row = {c: "" for c in cols}
    row.update({"legacycustomerid": "", "customername": "Farm"})
    df = spark.createDataFrame([tuple(row[c] for c in cols) + ("2020-01-02",)],
                               ", ".join(f"{c} string" for c in cols + ["dt"]))
    out = P.customer_rows(df, [X.MaskRule("customername", "legacycustomerid", "customername")], NOW).collect()[0]
    assert out.customername == "customername_for_id_" and out.legacycustomerid is None
    assert out.sourcefile == "2020-01-02" and out.nickname is None
