"""Tabular extract jobs: masked imports and extract reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.text import blank_to_null, plain_decimal
from lakeshore.operators import cleaning as K
from lakeshore.operators import masking as X
from lakeshore.session import prepare, run_dir
from lakeshore.sinks import tables as sink
from lakeshore.sources.extracts import read_extract, refresh_partitions
from lakeshore.sources.tables import read_table, table_path

CUSTOMER_COLUMNS = [
    "legacycustomerid", "customerstatus", "customergroup", "customergroupdescription", "customergroup1",
    "customergroup1description", "customergroup2", "customergroup2description", "customergroup3",
    "customergroup3description", "sapcustomercompanycodes", "sapcustomercompanycodedescription", "customername",
    "sapcustomerid", "customerbillingaddressline1", "customerbillingaddressline2", "billingcity",
    "billingstateprovince", "billingpostal", "billingcounty", "billingcountry", "billingphonenumber",
    "cellphonenumber", "currentcreditlimit", "homebranch", "defaultsalesrepid", "nickname", "legalflag",
    "legalflagdescription", "baddebt", "creditstatus", "extractdate", "extractedsystem",
]
FARM_COLUMNS = [
    "customerid", "status", "country", "farmid", "totalfarmarea", "totalfarmareauom",
    "totalfarmareauomdescription", "sourcesystemid", "sourcesystem", "extractdate", "extractedsystem",
    "farmname", "customername", "state", "county",
]
SALESREP_COLUMNS = [
    "firstname", "lastname", "employeeid", "status", "employeeemailid", "salesrepphone", "salesrepcell",
    "jobdescription", "workphonenmbr", "workaddressline2", "workaddressline1", "workcity", "workstate",
    "workpostal", "workcountry", "workcounty", "defaultlocationid", "defaultlocationname", "legacysalesrepid",
    "extractdate", "extractedsystem",
]


def _now(now):
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def _rules(spark: SparkSession, tables_dir: str, policy: str) -> list[X.MaskRule]:
    return X.load_policy(read_table(spark, tables_dir, "mask_rules"), policy)


def customer_rows(extract: DataFrame, rules: list[X.MaskRule], loaded_at) -> DataFrame:
    """Customer import row rules: mask, then '' to NULL, then stamp load time and ``dt``."""
    masked = X.mask_columns(extract, rules)
    cleaned = K.blanks_to_null(masked.select(*CUSTOMER_COLUMNS, "dt"))
    stamped = K.stamp_lineage(cleaned, loaded_at, "rowloadedat", F.col("dt"), "sourcefile")
    return K.apply_mapping(stamped, K.identity_mapping(CUSTOMER_COLUMNS + ["rowloadedat", "sourcefile"],
                                                       {"rowloadedat": "timestamp"}))


def farm_rows(extract: DataFrame, rules: list[X.MaskRule], loaded_at) -> DataFrame:
    """Farm import row rules: mask, '' to NULL, area as a plain decimal, stamp load time and ``dt``."""
    masked = X.mask_columns(extract, rules)
    cleaned = K.blanks_to_null(masked.select(*FARM_COLUMNS, "dt"))
    typed = cleaned.withColumn("totalfarmarea", plain_decimal(F.col("totalfarmarea")))
    stamped = K.stamp_lineage(typed, loaded_at, "rowloadedat", F.col("dt"), "sourcefile")
    return K.apply_mapping(stamped, K.identity_mapping(FARM_COLUMNS + ["rowloadedat", "sourcefile"],
                                                       {"rowloadedat": "timestamp", "totalfarmarea": "double"}))


def salesrep_rows(extract: DataFrame, rules: list[X.MaskRule], loaded_at) -> DataFrame:
    """Sales-rep import row rules: '' to NULL first, then mask, then stamp load time."""
    cleaned = K.blanks_to_null(extract.select(*SALESREP_COLUMNS))
    masked = X.mask_columns(cleaned, rules)
    stamped = K.stamp_lineage(masked, loaded_at, "rowloadedat")
    return K.apply_mapping(stamped, K.identity_mapping(SALESREP_COLUMNS + ["rowloadedat"],
                                                       {"rowloadedat": "timestamp"}))


def _append_counted(spark: SparkSession, rows: DataFrame, read_obs: Observation, target: str,
                    name: str) -> DataFrame:
    """Append ``rows`` to ``target`` and record rows read and written in ``<target>_audit``.

    Both counts are observed on the write itself (``df.observe``), so the extract is
    scanned once.
    """
    wrote = Observation(f"{name}_written")
    sink.append(rows.observe(wrote, F.count(F.lit(1)).alias("rows")), target)
    audit = spark.createDataFrame([(name, read_obs.get["rows"], wrote.get["rows"])],
                                  "job string, rows_read long, rows_written long")
    sink.append(audit.withColumn("run_at", F.current_timestamp()), f"{target}_audit")
    return sink.read_back(spark, target)


def _observed(extract: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    seen = Observation(f"{name}_read")
    return extract.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def import_customers(spark: SparkSession, tables_dir: str, now=None, out_dir: str | None = None) -> DataFrame:
    """Import every ``dt`` partition of the customer extract into the customer target table."""
    prepare(spark)
    source = table_path(tables_dir, "customer_extract")
    refresh_partitions(spark, source)
    extract, seen = _observed(read_extract(spark, source), "import_customers")
    rows = customer_rows(extract, _rules(spark, tables_dir, "customer"), _now(now))
    out = out_dir or run_dir(spark, "import_customers")
    return _append_counted(spark, rows, seen, f"{out}/customer", "import_customers")


def import_farms(spark: SparkSession, tables_dir: str, now=None, out_dir: str | None = None) -> DataFrame:
    """Import the farm extract (all partitions and subfolders) into the farm target table."""
    prepare(spark)
    extract, seen = _observed(read_extract(spark, table_path(tables_dir, "farm_extract"), recurse=True),
                              "import_farms")
    rows = farm_rows(extract, _rules(spark, tables_dir, "farm_extract"), _now(now))
    out = out_dir or run_dir(spark, "import_farms")
    return _append_counted(spark, rows, seen, f"{out}/farm", "import_farms")


def import_salesreps(spark: SparkSession, tables_dir: str, now=None, out_dir: str | None = None) -> DataFrame:
    """Import the sales-rep extract into the sales-rep target table."""
    prepare(spark)
    extract, seen = _observed(read_extract(spark, table_path(tables_dir, "salesrep_extract")), "import_salesreps")
    rows = salesrep_rows(extract, _rules(spark, tables_dir, "salesrep"), _now(now))
    out = out_dir or run_dir(spark, "import_salesreps")
    return _append_counted(spark, rows, seen, f"{out}/salesrep", "import_salesreps")


def _has_text(c) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def latest_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest extract state of each customer id, first and last ``dt`` and number of versions."""
    prepare(spark)
    ext = read_table(spark, tables_dir, "customer_extract").where(_has_text("legacycustomerid"))
    return ext.groupBy("legacycustomerid").agg(
        F.max("dt").alias("dt"), F.min("dt").alias("first_dt"), F.count(F.lit(1)).alias("versions"),
        F.max_by(F.struct("customerstatus", "customername"), F.struct("dt", "extractdate")).alias("w"),
    ).select("legacycustomerid", "dt", "first_dt", "versions", "w.customerstatus", "w.customername")


# Columns that tell nothing about a customer's state, or that identify a person.
NOT_IN_HISTORY = {"legacycustomerid", "extractdate", "customername", "customerbillingaddressline1",
                  "customerbillingaddressline2", "billingcity", "billingpostal", "billingphonenumber", "cellphonenumber"}


def customer_state() -> F.Column:
    """The attributes of a customer row whose changes count, '' as NULL."""
    return F.struct(*[blank_to_null(F.col(c)).alias(c) for c in CUSTOMER_COLUMNS if c not in NOT_IN_HISTORY])


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each customer and period in which no attribute changed: ``valid_from`` up to before ``valid_to``.

    A day's state is its row with the latest extract date, ties to the greatest attributes. Days without a row change
    nothing. Days are reduced to one row before the window, which then holds one customer's days.
    """
    prepare(spark)
    days = read_table(spark, tables_dir, "customer_extract").where(_has_text("legacycustomerid")).groupBy(
        "legacycustomerid", F.col("dt").cast("string").alias("valid_from")).agg(
        F.max(F.struct("extractdate", customer_state().alias("state")))["state"].alias("state"))
    by_day = Window.partitionBy("legacycustomerid").orderBy("valid_from")
    starts = days.withColumn("before", F.lag("state").over(by_day)).where(~F.col("state").eqNullSafe(F.col("before")))
    return starts.select("legacycustomerid", "valid_from", F.lead("valid_from").over(by_day).alias("valid_to"), "state.*")


def latest_farms(farm_extract: DataFrame, *period: str) -> DataFrame:
    """``customerid``, ``area`` and ``uom`` of each farm's latest row, for each ``period`` if given.

    The latest row is one ``max_by`` aggregate (greatest ``dt``, then area, customer and unit), which combines map-side
    instead of ranking in a window.
    """
    farms = farm_extract.where(_has_text("farmid")).withColumn("area", plain_decimal(F.col("totalfarmarea")))
    return farms.groupBy("farmid", *period).agg(F.max_by(
        F.struct("customerid", "area", "totalfarmareauom"),
        F.struct("dt", "area", "customerid", "totalfarmareauom")).alias("w")).select(
        "farmid", *period, "w.customerid", "w.area",
        blank_to_null(F.upper(F.trim(F.col("w.totalfarmareauom")))).alias("uom"))


def farm_area_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total current farm area per customer and area unit from each farm's latest extract row."""
    prepare(spark)
    latest = latest_farms(read_table(spark, tables_dir, "farm_extract"))
    customers = read_table(spark, tables_dir, "customer_extract").where(F.col("legacycustomerid").isNotNull()).select(
        F.col("legacycustomerid").alias("customerid")).distinct().withColumn("_known", F.lit(True))
    return latest.join(customers, "customerid", "left").groupBy("customerid", "uom").agg(
        F.count(F.lit(1)).alias("farms"), F.sum("area").alias("total_area"),
        F.count_if(F.col("area").isNull()).alias("unparsed"),
        F.coalesce(F.max("_known"), F.lit(False)).alias("known_customer"))


def customers_per_salesrep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per default sales rep, and whether the rep is in the sales-rep extract.

    The distinct count first groups by (rep, customer), so the house rep that
    carries a large share of customers is spread over many tasks.
    """
    prepare(spark)
    ext = read_table(spark, tables_dir, "customer_extract").where(
        _has_text("legacycustomerid") & _has_text("defaultsalesrepid"))
    reps = read_table(spark, tables_dir, "salesrep_extract").select(
        F.col("legacysalesrepid").alias("salesrep_id")).where(F.col("salesrep_id").isNotNull()).distinct().withColumn(
        "known", F.lit(True))
    counts = ext.groupBy(F.col("defaultsalesrepid").alias("salesrep_id")).agg(
        F.count_distinct("legacycustomerid").alias("customers"), F.count(F.lit(1)).alias("row_count"))
    return counts.join(reps, "salesrep_id", "left").select(
        "salesrep_id", "customers", "row_count", F.coalesce("known", F.lit(False)).alias("known"))


def customers_without_farms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of the customer extract that no farm extract row points to."""
    prepare(spark)
    cust = read_table(spark, tables_dir, "customer_extract").where(_has_text("legacycustomerid")).groupBy(
        "legacycustomerid").agg(F.max("dt").alias("last_dt"), F.count(F.lit(1)).alias("row_count"))
    links = read_table(spark, tables_dir, "farm_extract").select(F.col("customerid").alias("legacycustomerid")).where(
        F.col("legacycustomerid").isNotNull())
    return cust.join(links, "legacycustomerid", "left_anti")


def profile_extract(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Row count and an ``n``-row preview of the customer extract in a fixed order.

    The preview is a top-``n`` sort (each task keeps ``n`` rows); the count is one
    more aggregate joined on a constant key.
    """
    prepare(spark)
    ext = read_table(spark, tables_dir, "customer_extract")
    rest = [c for c in ext.columns if c not in ("dt", "legacycustomerid")]
    order = [F.col("dt").asc_nulls_first(), F.col("legacycustomerid").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in rest]
    top = ext.orderBy(*order).limit(n).select("dt", "legacycustomerid", "customername", "extractdate",
                                              F.lit(1).alias("_k"))
    total = ext.agg(F.count(F.lit(1)).alias("total_rows")).withColumn("_k", F.lit(1))
    return top.join(F.broadcast(total), "_k").drop("_k")


def empty_extract_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every column of the three extracts: rows, NULLs, blanks, spaces-only values, all-empty."""
    prepare(spark)
    out = None
    for name in ("customer_extract", "farm_extract", "salesrep_extract"):
        prof = K.emptiness_profile(read_table(spark, tables_dir, name), name)
        out = prof if out is None else out.unionByName(prof)
    return out


# Reference SQL (DuckDB dialect) for the extract reports.
CUSTOMERS_PER_SALESREP_SQL = """
SELECT defaultsalesrepid AS salesrep_id, count(DISTINCT legacycustomerid) AS customers, count(*) AS row_count,
       defaultsalesrepid IN (SELECT legacysalesrepid FROM salesrep_extract WHERE legacysalesrepid IS NOT NULL)
         AS known
FROM customer_extract
WHERE legacycustomerid IS NOT NULL AND legacycustomerid <> ''
  AND defaultsalesrepid IS NOT NULL AND defaultsalesrepid <> ''
GROUP BY defaultsalesrepid
"""

CUSTOMERS_WITHOUT_FARMS_SQL = """
SELECT legacycustomerid, max(dt) AS last_dt, count(*) AS row_count
FROM customer_extract
WHERE legacycustomerid IS NOT NULL AND legacycustomerid <> ''
  AND legacycustomerid NOT IN (SELECT customerid FROM farm_extract WHERE customerid IS NOT NULL)
GROUP BY legacycustomerid
"""
