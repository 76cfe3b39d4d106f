"""Sales territories month by month, as they were known at the time."""

from __future__ import annotations

import calendar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.plans.extracts import CUSTOMER_COLUMNS, NOT_IN_HISTORY, customer_state, latest_farms
from lakeshore.session import prepare
from lakeshore.sources.tables import read_table

MONTHS = tuple(f"{year}-{month:02}" for year in (2019, 2020, 2021) for month in range(1, 13))


def first_month(dt: Column, months: tuple[str, ...]) -> Column:
    """Index of the first of ``months`` whose last day is not before ``dt``, compared as text; their number if there is none."""
    ends = F.array(*[F.lit(f"{m}-{calendar.monthrange(*map(int, m.split('-')))[1]}") for m in months])
    return F.size(F.filter(ends, lambda end: end < dt))


def every_month(states: DataFrame, key: str, months: tuple[str, ...]) -> DataFrame:
    """Repeat each state (``key``, ``month``) in the months up to the key's next one."""
    following = F.lead("month", 1, len(months)).over(Window.partitionBy(key).orderBy("month"))
    return states.withColumn("following", following).withColumn("month", F.explode(F.sequence(F.col("month"), F.col("following") - 1))).drop("following")


def salesrep_territories(spark: SparkSession, tables_dir: str, months: tuple[str, ...] = MONTHS) -> DataFrame:
    """Farms, customers and farm area of each sales rep and area unit in each month.

    A month knows the extracts up to its last day. A farm belongs to the rep of its customer's latest state; farms without a known customer
    have none. Farms are added up for each customer before they meet the customers, so a customer with very many farms is one row.
    """
    prepare(spark)

    def known(name: str) -> DataFrame:
        extract = read_table(spark, tables_dir, name)
        return extract.withColumn("dt", F.col("dt").cast("string")).withColumn("month", first_month(F.col("dt"), months)).where(F.col("month") < len(months))

    farms = every_month(latest_farms(known("farm_extract"), "month"), "farmid", months).groupBy("month", "customerid", "uom").agg(
        F.count(F.lit(1)).alias("farms"), F.sum("area").alias("area"))
    customers = known("customer_extract").where("legacycustomerid <> ''").groupBy(F.col("legacycustomerid").alias("customerid"), "month").agg(
        F.max(F.struct("dt", "extractdate", customer_state().alias("state")))["state"]["defaultsalesrepid"].alias("salesrep_id"))
    # One row for each customer and month is far more than the extract's size lets expect, so it must not be broadcast.
    reps = every_month(customers, "customerid", months).hint("merge")
    names = F.array(*map(F.lit, months))
    return farms.join(reps, ["customerid", "month"], "left").groupBy("month", "salesrep_id", "uom").agg(
        F.sum("farms").alias("farms"), F.count_if(F.col("customerid") != "").alias("customers"), F.sum("area").alias("total_area")).withColumn(
        "month", names[F.col("month")])


# Reference SQL (DuckDB dialect): every month ranks all rows known by then.
_STATE_ORDER = ", ".join(f"nullif({c}, '') DESC NULLS LAST" for c in CUSTOMER_COLUMNS if c not in NOT_IN_HISTORY)
SALESREP_TERRITORIES_SQL = f"""
WITH m AS (SELECT strftime(d, '%Y-%m') AS month, strftime(last_day(d), '%Y-%m-%d') AS until
           FROM (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2021-12-01', INTERVAL 1 MONTH)) AS d)),
f AS (SELECT month, farmid, customerid, area, nullif(upper(trim(totalfarmareauom, ' ')), '') AS uom
      FROM m JOIN (SELECT *, CASE WHEN regexp_full_match(totalfarmarea, '\\s*[+-]?\\d+(\\.\\d+)?\\s*') THEN CAST(trim(totalfarmarea) AS DOUBLE) END AS area
                   FROM farm_extract WHERE farmid <> '') ON CAST(dt AS VARCHAR) <= until
      QUALIFY row_number() OVER (PARTITION BY month, farmid ORDER BY dt DESC, area DESC NULLS LAST, customerid DESC NULLS LAST, totalfarmareauom DESC NULLS LAST) = 1),
c AS (SELECT month, legacycustomerid AS customerid, nullif(defaultsalesrepid, '') AS salesrep_id
      FROM m JOIN (SELECT * FROM customer_extract WHERE legacycustomerid <> '') ON CAST(dt AS VARCHAR) <= until
      QUALIFY row_number() OVER (PARTITION BY month, legacycustomerid ORDER BY dt DESC, extractdate DESC NULLS LAST, {_STATE_ORDER}) = 1)
SELECT month, salesrep_id, uom, count(*) AS farms, count(DISTINCT nullif(customerid, '')) AS customers, sum(area) AS total_area
FROM f LEFT JOIN c USING (month, customerid) GROUP BY ALL
"""
