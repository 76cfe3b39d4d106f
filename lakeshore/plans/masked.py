"""Keeping the masked document folders in line with the raw ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.json import equal_by_value, variant_object
from lakeshore.layout import DEFAULT_LAYOUT, LakeLayout
from lakeshore.operators import documents as D
from lakeshore.operators.masking import masked_value
from lakeshore.plans.documents import WATCHED_FIELDS
from lakeshore.session import prepare, run_dir
from lakeshore.sinks.loads import Load
from lakeshore.sources.tables import read_bodies, read_table


def _masked_copy(fields: tuple[str, ...]) -> Column:
    """The whole document with the personal fields of its record replaced, as JSON text."""
    account = D.record_text("AccountId")
    personal = F.array(*map(F.lit, fields))
    record = F.transform_values("record", lambda name, value: F.when(
        F.array_contains(personal, name), F.concat(name, masked_value("", account)).cast("variant")).otherwise(value))
    others = F.map_filter(variant_object(F.try_parse_json("body")), lambda key, _: key != F.col("entity"))
    return equal_by_value(F.map_concat(others, F.create_map("entity", F.try_parse_json(equal_by_value(record)))))


def _as_value(body: Column, entity: Column) -> Column:
    """A stored copy in the form of :func:`_masked_copy`; NULL when it is no document of its entity."""
    whole = variant_object(F.try_parse_json(body))
    others = F.map_filter(whole, lambda key, _: key != entity)
    return equal_by_value(F.map_concat(others, F.create_map(entity, F.try_parse_json(equal_by_value(F.col("record"))))))


def masked_root_changes(files: DataFrame, entities: DataFrame, fields: tuple[str, ...] = WATCHED_FIELDS,
                        layout: LakeLayout = DEFAULT_LAYOUT) -> tuple[DataFrame, DataFrame]:
    """What the masked folders of sensitive entities need, and the originals that cannot be masked.

    Changes have ``entity``, ``path`` (in the masked root), ``action`` (``create``, ``rewrite`` or ``delete``) and ``record``, the
    new content. Copies are compared through digests, so only new content is shuffled whole.
    """
    sensitive = entities.where("sensitive").select("entity").distinct()

    def documents(root: str) -> DataFrame:
        return D.with_record(D.entity_files(files.select("path", "body"), root).join(sensitive, "entity", "left_semi"))

    valid = F.col("record").isNotNull()
    raw = documents(layout.raw_root).select("path", "entity", "fname", valid.alias("original"), F.when(valid, _masked_copy(fields)).alias("record"))
    stored = documents(layout.masked_root).select("entity", "fname", F.lit(True).alias("stored"), F.when(
        F.col("record").isNotNull(), F.sha2(_as_value(F.col("body"), F.col("entity")), 256)).alias("digest"))
    raw = raw.checkpoint(eager=True)
    both = raw.where("original").drop("path").join(stored, ["entity", "fname"], "full_outer")
    # An original too long to be masked leaves its copy as it is.
    action = (F.when(F.col("original").isNull(), "delete").when(F.col("record").isNull(), None).when(F.col("stored").isNull(), "create")
              .when(~F.sha2("record", 256).eqNullSafe(F.col("digest")), "rewrite"))
    path = F.concat(F.lit(layout.masked_root), "entity", F.lit("/"), "fname")
    changes = both.select("entity", path.alias("path"), action.alias("action"), "record").where(F.col("action").isNotNull())
    return changes, raw.where(F.col("record").isNull()).select("entity", "path")


def apply_changes(files: DataFrame, changes: DataFrame) -> DataFrame:
    """``path`` and ``body`` of all ``files`` after the changes."""
    kept = files.select("path", "body").join(changes, "path", "left_anti")
    return kept.unionByName(changes.where(F.col("action") != "delete").select("path", F.col("record").alias("body")))


def sync_masked_root(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every masked copy that must be created, rewritten or deleted, with its new content.

    The masked folders as they should be are written as table ``masked_files``, which replaces that of the former
    run; an entity that cannot be written keeps its former files. Originals that are no documents are never
    copied, and are listed in table ``unmaskable``.
    """
    prepare(spark)
    files = read_bodies(spark, tables_dir, "lake_files").select("path", "body")
    changes, unmaskable = masked_root_changes(files, read_table(spark, tables_dir, "lake_entities"), layout=layout)
    changes = changes.checkpoint(eager=True)
    load = Load(spark, out_dir or run_dir(spark, "sync_masked_root"))
    stored = files.where(F.col("path").startswith(layout.masked_root))
    load.write_entities("masked_files", D.entity_files(apply_changes(stored, changes), layout.masked_root))
    load.write("unmaskable", unmaskable)
    load.finish()
    return changes.select("path", "action", "record")
