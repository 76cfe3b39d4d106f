"""What was done on each field in each year, from the current work documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.json import json_type, variant_text
from lakeshore.layout import DEFAULT_LAYOUT, LakeLayout
from lakeshore.operators import documents as D
from lakeshore.session import prepare
from lakeshore.sources.tables import read_bodies

#: Work documents and the columns that count them.
WORK = {"planting": "plantings", "application": "applications", "scouting_observation": "observations", "harvest": "harvests"}
#: An ISO 8601 date and time with its zone.
ZONED = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}([.]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def _string(field: str) -> Column:
    value = F.try_element_at(F.col("record"), F.lit(field))
    return F.when(json_type(value) == "string", variant_text(value))


def field_season_report(spark: SparkSession, tables_dir: str, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per field and UTC year: plantings, applications, observations and harvests, their crops and first and last dates.

    Documents are reduced to the few values needed before the current one of each id is chosen, so bodies are not
    shuffled. Work without a field or a zoned date is left out; a field without a document keeps its rows.
    """
    prepare(spark)
    files = D.raw_documents(read_bodies(spark, tables_dir, "lake_files").select("path", "modified_at", "body"), layout)
    docs = D.triage(files.where(F.col("entity").isin("field", *WORK)), keep_record=True).where(F.col("status") == "ok")
    acres = F.try_element_at(F.col("record"), F.lit("Acres"))
    at = _string("occurred_at")
    values = docs.select("entity", "id", F.struct("modified_at", "path").alias("order"), F.struct(
        D.record_text("field_id").alias("field_id"), F.when(at.rlike(ZONED), at.try_cast("timestamp")).alias("at"),
        _string("crop").alias("crop"), _string("name").alias("name"),
        F.when(json_type(acres) == "number", acres.try_cast("double")).alias("acres")).alias("value"))
    now = values.groupBy("entity", "id").agg(F.max_by("value", "order").alias("value")).select("entity", "id", "value.*")

    def of(*entities: str) -> Column:
        return F.col("entity").isin(*entities)

    seasons = now.where(of(*WORK) & F.col("field_id").isNotNull() & F.col("at").isNotNull()).groupBy(
        "field_id", F.year("at").alias("season")).agg(
        F.array_sort(F.collect_set(F.when(of("planting", "harvest"), F.col("crop")))).alias("crops"),
        *[F.count_if(of(entity)).alias(column) for entity, column in WORK.items()],
        F.min(F.when(of("planting"), F.col("at"))).alias("first_planted_at"),
        F.max(F.when(of("harvest"), F.col("at"))).alias("last_harvested_at"))
    fields = now.where(of("field")).select(F.col("id").alias("field_id"), "name", "acres")
    return seasons.join(fields, "field_id", "left").select(
        "field_id", "season", "name", "acres", "crops", *WORK.values(), "first_planted_at", "last_harvested_at")
