"""Farms of the internal snapshots and of the farm extract that are probably the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text import blank_to_null
from lakeshore.layout import DEFAULT_LAYOUT, LakeLayout
from lakeshore.plans.snapshots import current_farms
from lakeshore.session import prepare
from lakeshore.sources.tables import read_table

PLACE = ["state", "county"]


def folded(text: Column) -> Column:
    """Text without outer spaces and in lower case; NULL if nothing is left."""
    return blank_to_null(F.lower(F.trim(text)))


def shortened(name: Column, most: int) -> Column:
    """``name`` and all texts left of it without up to ``most`` of its characters.

    Two names at most that many edits apart have one of them in common.
    """
    found = last = F.array(name)
    for _ in range(most):
        last = F.array_distinct(F.flatten(F.transform(last, lambda text: F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))))))
        found = F.array_union(found, last)
    return found


def near_names(left: DataFrame, right: DataFrame, most: int) -> DataFrame:
    """Pairs of names (``name``, ``other``) of one state and county that are at most ``most`` edits apart, and their ``distance``.

    Only names that share a shortened form meet, so a county with very many farms does not compare all of them with each other.
    """
    forms = [names.select(*PLACE, "name").distinct().withColumn("form", F.explode(shortened(F.col("name"), most))) for names in (left, right)]
    pairs = forms[0].join(forms[1].withColumnRenamed("name", "other"), [*PLACE, "form"]).select(*PLACE, "name", "other").distinct()
    return pairs.withColumn("distance", F.levenshtein("name", "other")).where(F.col("distance") <= most)


def match_farms(spark: SparkSession, tables_dir: str, most: int = 1, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """For each current snapshot farm the extract farm with the nearest name in its state and county, and how many come into question.

    Names may be ``most`` edits apart. Among equally near ones the least ``farmid`` is proposed. Farms without a match, or without name, state or
    county as text, are left out.
    """
    prepare(spark)

    def text(field: str) -> Column:
        value = F.try_element_at(F.col("obj"), F.lit(field))
        return folded(F.when(F.schema_of_variant(value) == "STRING", value.cast("string")))

    farms = current_farms(spark, tables_dir, layout, name=text("Name"), state=text("State"), county=text("County")).drop("versions").dropna().checkpoint()
    offered = read_table(spark, tables_dir, "farm_extract").where("farmid <> ''").select(
        "farmid", folded(F.col("farmname")).alias("name"), *[folded(F.col(c)).alias(c) for c in PLACE]).dropna().distinct()
    pairs = near_names(farms, offered, most)
    best = pairs.join(offered.withColumnRenamed("name", "other"), [*PLACE, "other"]).groupBy(*PLACE, "name").agg(
        F.min(F.struct("distance", "farmid")).alias("best"), F.count_distinct("farmid").alias("candidates"))
    return farms.join(best, [*PLACE, "name"]).select("region", "id", "best.farmid", "best.distance", "candidates")
