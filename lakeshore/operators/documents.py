"""Entity documents: selection, triage, keys and document-level reports.

A document is one object-store file holding ``{"<entity>": {"id": ..., ...}}``.
Every function here is a plain DataFrame transformation; bodies never leave the
executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.json import (
    field_texts,
    is_single_json,
    json_type,
    number_as_written,
    once,
    variant_is_null,
    variant_object,
    variant_text,
)
from lakeshore.functions.paths import below, entity_and_file
from lakeshore.layout import DEFAULT_LAYOUT, LakeLayout

STATUSES = ("ok", "empty", "malformed", "missing_id")


def entity_files(files: DataFrame, root: str, suffix: str = "json") -> DataFrame:
    """Files ``<root><entity>/<file>`` or ``<root><entity>/<subfolder>/<file>`` ending in ``suffix``.

    Adds ``entity`` and ``fname`` (the part below the entity folder). Files directly
    under the root or two folders down are left out; case is kept.
    """
    entity, fname, parts = entity_and_file(F.col("_rest"))
    return (
        files.withColumn("_rest", below(F.col("path"), root))
        .where(F.col("_rest").isNotNull())
        .withColumns({"entity": entity, "fname": fname, "_parts": parts})
        .where(F.col("_parts").isin(2, 3) & F.col("fname").endswith(suffix))
        .drop("_rest", "_parts")
    )


def raw_documents(lake_files: DataFrame, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Raw-root entity documents with ``entity`` and ``fname``."""
    return entity_files(lake_files, layout.raw_root)


def empty_body(body: Column) -> Column:
    """An empty file: no bytes, or the two characters ``""``."""
    return (body == "") | (body == '""')


def with_record(docs: DataFrame, body: str = "body", entity: str = "entity") -> DataFrame:
    """Add ``single_value`` (the body is exactly one JSON value) and ``record``, the fields under the entity's key.

    ``record`` is a ``map<string,variant>``, NULL when the key is absent or holds no object. A variant holds about
    100 MB, so a longer body is split into its fields first and only each field becomes a variant.
    """
    b, e = F.col(body), F.col(entity)
    parsed = once(docs, single_value=is_single_json(b), _v=F.try_parse_json(b))
    whole = variant_object(F.try_element_at(variant_object(F.col("_v")), e))
    split = F.from_json(F.try_element_at(field_texts(b), e), "map<string,variant>")
    record = F.when(F.col("single_value"), F.when(F.col("_v").isNull(), split).otherwise(whole))
    return once(parsed, record=record).drop("_v")


def record_text(field: str, body: str = "body") -> Column:
    """Text of a field of ``record``: a string as is, a number as written in the body, other values as JSON."""
    value = F.try_element_at(F.col("record"), F.lit(field))
    fraction = (json_type(value) == "number") & (F.schema_of_variant(value) != "BIGINT")
    return F.when(fraction, number_as_written(F.col(body), field, value)).otherwise(variant_text(value))


def triage(docs: DataFrame, body: str = "body", entity: str = "entity", keep_record: bool = False) -> DataFrame:
    """Add ``status`` (ok, empty, malformed, missing_id) and ``id`` (set for ok only).

    * empty: body ``''`` or ``""``;
    * malformed: not exactly one JSON value (a byte-order mark, truncation or
      trailing text count; repeated keys keep the last value);
    * missing_id: no object under the key equal to the entity (case-sensitive),
      or its ``id`` is absent or null;
    * ok: ``id`` is the string as is, a number as written, other values as JSON.

    With ``keep_record`` the record's fields stay as the column ``record``.
    """
    b, value = F.col(body), F.try_element_at(F.col("record"), F.lit("id"))
    has_id = F.coalesce(value.isNotNull() & ~variant_is_null(value), F.lit(False))
    status = (
        F.when(empty_body(b), F.lit("empty"))
        .when(~F.col("single_value"), F.lit("malformed"))
        .when(~has_id, F.lit("missing_id"))
        .otherwise(F.lit("ok"))
    )
    out = with_record(docs, body, entity).withColumn("status", status).withColumn(
        "id", F.when(F.col("status") == "ok", record_text("id", body))).drop("single_value")
    return out if keep_record else out.drop("record")


def key_documents(triaged: DataFrame) -> DataFrame:
    """ok documents keyed by id: ``entity, fname, id, json`` (the whole body)."""
    return triaged.where(F.col("status") == "ok").select(
        "entity", "fname", "id", F.col("body").alias("json")
    )


def ok_documents(lake_files: DataFrame, layout: LakeLayout = DEFAULT_LAYOUT, keep_record: bool = False) -> DataFrame:
    """ok raw-root documents with ``path, entity, fname, id, body, modified_at``."""
    docs = raw_documents(lake_files.select("path", "modified_at", "body"), layout)
    return triage(docs, keep_record=keep_record).where(F.col("status") == "ok").drop("status")


def latest_per_id(ok_docs: DataFrame) -> DataFrame:
    """Per (entity, id) the file with the greatest ``modified_at`` (ties: greater path).

    ``max_by`` aggregates map-side, so an id repeated in many files shuffles one row
    per partition, not one per file.
    """
    order = F.struct("modified_at", "path")
    winner = F.max_by(F.struct("fname", "modified_at", F.col("body").alias("json")), order)
    return (
        ok_docs.groupBy("entity", "id")
        .agg(winner.alias("w"), F.count(F.lit(1)).alias("versions"))
        .select("entity", "id", "w.fname", "w.modified_at", "w.json", "versions")
    )


def first_per_id(ok_docs: DataFrame) -> DataFrame:
    """Per (entity, id) the file with the least ``modified_at`` (ties: lesser path)."""
    order = F.struct("modified_at", "path")
    return (
        ok_docs.groupBy("entity", "id")
        .agg(F.min_by(F.struct(F.col("body").alias("json")), order).alias("w"))
        .select("entity", "id", "w.json")
    )


def duplicate_ids(ok_docs: DataFrame) -> DataFrame:
    """Ids carried by two or more ok files, with their count of distinct bodies.

    Bodies are compared through their SHA-256 digest, so only 32 bytes per file
    take part in the distinct count.
    """
    return (
        ok_docs.groupBy("entity", "id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_distinct(F.sha2(F.col("body"), 256)).alias("distinct_bodies"),
            F.min("modified_at").alias("first_modified"),
            F.max("modified_at").alias("last_modified"),
            F.max_by("path", F.struct("modified_at", "path")).alias("last_path"),
        )
        .where(F.col("files") >= 2)
    )


def status_counts(triaged: DataFrame, keys: list[str]) -> list[Column]:
    """Aggregates: files per status and distinct ids among ok files."""
    return [
        F.count(F.lit(1)).alias("offered"),
        *[F.count_if(F.col("status") == s).alias(s) for s in ("empty", "malformed", "missing_id", "ok")],
        F.count_distinct(F.when(F.col("status") == "ok", F.col("id"))).alias("written"),
    ]


def load_audit(triaged: DataFrame) -> DataFrame:
    """Per entity: files offered, per status, and distinct ids that would be written."""
    return triaged.groupBy("entity").agg(*status_counts(triaged, ["entity"])).select(
        "entity", "offered", "empty", "malformed", "missing_id", "ok", "written"
    )


def record_fields(ok_docs: DataFrame) -> DataFrame:
    """One row per (document, top-level field of its record): ``entity, field, type``."""
    docs = ok_docs if "record" in ok_docs.columns else with_record(ok_docs)
    return docs.select("entity", F.explode("record").alias("field", "value")).select(
        "entity", "field", json_type(F.col("value")).alias("type"))


def merged_schema(ok_docs: DataFrame) -> DataFrame:
    """Per (entity, field): documents holding it, its sorted JSON types, and whether mixed."""
    return (
        record_fields(ok_docs)
        .groupBy("entity", "field")
        .agg(F.count(F.lit(1)).alias("docs"), F.array_sort(F.collect_set("type")).alias("types"))
        .withColumn("mixed", F.size(F.array_remove("types", "null")) > 1)
    )


def distinct_ids(ok_docs: DataFrame) -> DataFrame:
    """Per entity: ok files and distinct ids.

    Files are counted per id first, so an entity with a large share of all files is spread over many tasks.
    """
    per_id = ok_docs.groupBy("entity", "id").agg(F.count(F.lit(1)).alias("files"))
    return per_id.groupBy("entity").agg(F.sum("files").alias("ok_files"), F.count(F.lit(1)).alias("approx_ids"))
