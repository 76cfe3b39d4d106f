import json

from pyspark.sql import functions as F

from lakeshore.operators import masking as X
from lakeshore.operators import snapshots as S


def test_mask_columns_id_suffixes(spark):
    rules = [X.MaskRule("billingcity", "legacycustomerid", "custcity")]
    df = spark.createDataFrame([("5", "Town"), ("", "Town"), (None, None)], "legacycustomerid string, billingcity string")
    got = sorted(r.billingcity for r in X.mask_columns(df, rules).collect())
    assert got == ["custcity_for_id_", "custcity_for_id_5", "custcity_for_id_None"]


def test_mask_record_adds_fields_and_keeps_numbers(spark):
    rules = [X.MaskRule(f, "AccountId", f) for f in ("Name", "AccountName", "State", "County")]
    body = '[{"AccountId":"9","Name":null,"Acres":2}]'
    el = S.object_fields(S.array_elements(spark.createDataFrame([("p", body)], "path string, body string")))
    rec = json.loads(el.select(X.mask_record(F.col("obj"), F.col("text"), rules).alias("r")).collect()[0].r)
    assert rec == {"AccountId": "9", "Acres": 2, "Name": "Name_for_id_9", "AccountName": "AccountName_for_id_9",
                   "State": "State_for_id_9", "County": "County_for_id_9"}


def test_mask_record_numeric_and_absent_ids(spark):
    rules = [X.MaskRule("Name", "AccountId", "Name")]
    body = '[{"AccountId":12,"Name":"x"},{"Name":"y"}]'
    el = S.object_fields(S.array_elements(spark.createDataFrame([("p", body)], "path string, body string")))
    recs = [json.loads(r.r) for r in el.orderBy("pos").select(X.mask_record(F.col("obj"), F.col("text"), rules).alias("r")).collect()]
    assert recs[0]["Name"] == "Name_for_id_12" and recs[1]["Name"] == "Name_for_id_None"
