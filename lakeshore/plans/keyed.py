"""Jobs that merge stored documents into the keyed tables or compare against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.layout import DEFAULT_LAYOUT, LakeLayout
from lakeshore.operators import documents as D
from lakeshore.operators import merge as M
from lakeshore.session import prepare
from lakeshore.sources.tables import read_bodies, read_table


def _changes(spark: SparkSession, tables_dir: str, layout: LakeLayout) -> DataFrame:
    """Latest ok document per key (greatest ``modified_at``, ties to the greater path)."""
    return D.latest_per_id(D.ok_documents(read_bodies(spark, tables_dir, "lake_files"), layout)).select(
        "entity", "id", "json"
    )


def upsert_documents(spark: SparkSession, tables_dir: str, now=None,
                     layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Keyed tables after merging every ok raw document, last write wins, tracking kept."""
    prepare(spark)
    target = read_table(spark, tables_dir, "keyed_documents")
    return M.upsert(target, _changes(spark, tables_dir, layout), now)


def upsert_tracked_documents(spark: SparkSession, tables_dir: str, now=None,
                             layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """As :func:`upsert_documents`, restarting reconciliation on changed rows of tracked entities."""
    prepare(spark)
    target = read_table(spark, tables_dir, "keyed_documents")
    entities = read_table(spark, tables_dir, "lake_entities").select("entity", "tracked")
    return M.upsert_tracked(target, _changes(spark, tables_dir, layout), entities, now)


def insert_documents_if_absent(spark: SparkSession, tables_dir: str, now=None,
                               layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Keyed tables plus the first ok document of every key they lack."""
    prepare(spark)
    target = read_table(spark, tables_dir, "keyed_documents")
    firsts = D.first_per_id(D.ok_documents(read_bodies(spark, tables_dir, "lake_files"), layout))
    return M.insert_if_absent(target, firsts, now)


def verify_written(spark: SparkSession, tables_dir: str, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """ok document keys that have no row in the keyed tables."""
    prepare(spark)
    ok = D.ok_documents(read_bodies(spark, tables_dir, "lake_files"), layout)
    ids = ok.groupBy("entity", "id").agg(F.count(F.lit(1)).alias("files"),
                                         F.max("modified_at").alias("last_modified"))
    target = read_table(spark, tables_dir, "keyed_documents")
    return M.missing_keys(ids, target, M.KEY)


def orphan_table_rows(spark: SparkSession, tables_dir: str, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Keyed-table rows whose key no ok stored document carries any more."""
    prepare(spark)
    ok = D.ok_documents(read_bodies(spark, tables_dir, "lake_files"), layout).select("entity", "id")
    target = read_table(spark, tables_dir, "keyed_documents").select("entity", "id", "appended_at")
    entities = read_table(spark, tables_dir, "lake_entities").select("entity", "tracked")
    return M.missing_keys(target, ok, M.KEY).join(entities, "entity", "left").select(
        "entity", "id", "appended_at", "tracked"
    )


def reconciliation_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tracked entity: rows, unreconciled, reconciled, rejected and the oldest unreconciled."""
    prepare(spark)
    entities = read_table(spark, tables_dir, "lake_entities").where(F.col("tracked")).select("entity")
    rows = read_table(spark, tables_dir, "keyed_documents").join(entities, "entity", "left_semi")
    unrec = F.col("master_id").isNull()
    return rows.groupBy("entity").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(unrec).alias("unreconciled"),
        F.count_if(F.col("master_id").isNotNull() & F.col("reconciled_at").isNotNull()).alias("reconciled"),
        F.count_if(F.coalesce(F.col("is_rejected"), F.lit(False))).alias("rejected"),
        F.min(F.when(unrec, F.col("appended_at"))).alias("oldest_unreconciled"),
    )


# Reference SQL (DuckDB dialect) for the reconciliation backlog.
RECONCILIATION_BACKLOG_SQL = """
SELECT k.entity, count(*) AS row_count,
       count(*) FILTER (WHERE master_id IS NULL) AS unreconciled,
       count(*) FILTER (WHERE master_id IS NOT NULL AND reconciled_at IS NOT NULL) AS reconciled,
       count(*) FILTER (WHERE coalesce(is_rejected, false)) AS rejected,
       min(appended_at) FILTER (WHERE master_id IS NULL) AS oldest_unreconciled
FROM keyed_documents k JOIN lake_entities e ON e.entity = k.entity AND e.tracked
GROUP BY k.entity
"""
