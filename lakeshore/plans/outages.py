"""Periods in which the loader could read nothing from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.session import prepare
from lakeshore.sources.tables import read_table

#: Batches whose order is found in one task. The blocks then need one row each.
BLOCK = 10_000


def outage_batches(batches: DataFrame, block: int = BLOCK) -> DataFrame:
    """Add to each batch without a successful read (``up`` false) the last batch before it that had one, as ``since``.

    Batches with the same ``since`` are one outage. It is looked up within blocks of batches, then among the last ones of earlier blocks,
    so no task orders all batches.
    """
    placed = batches.withColumn("block", F.floor(F.col("batch_id") / block))
    good = F.max(F.when(F.col("up"), F.col("batch_id")))
    here = good.over(Window.partitionBy("block").orderBy("batch_id"))
    earlier = placed.groupBy("block").agg(good.alias("last")).select(
        "block", F.max("last").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    return placed.withColumn("here", here).where(~F.col("up")).join(earlier, "block").withColumn(
        "since", F.coalesce("here", "earlier", F.lit(-1))).drop("block", "here", "earlier", "up")


def read_outages(spark: SparkSession, tables_dir: str, min_reads: int = 10) -> DataFrame:
    """Longest runs of batches in which every read failed, with at least ``min_reads`` reads, and the messages that never recovered.

    Objects that are not in storage don't count, since they can never be read. Where a batch ran twice, the last attempt at an object counts.
    """
    prepare(spark)
    stored = read_table(spark, tables_dir, "lake_files").select("path")
    reads = read_table(spark, tables_dir, "fetch_attempts").join(stored, "path", "left_semi").groupBy("message_id", "batch_id", "path").agg(
        F.max(F.struct("attempted_at", "fetched")).alias("last"))
    polls = reads.groupBy("message_id", "batch_id").agg(
        F.min("last.fetched").alias("all_read"), F.max("last.fetched").alias("up"), F.count(F.lit(1)).alias("reads"),
        F.min("last.attempted_at").alias("started_at"), F.max("last.attempted_at").alias("ended_at")).checkpoint()
    batches = polls.groupBy("batch_id").agg(F.max("up").alias("up"), F.sum("reads").alias("reads"), F.min("started_at").alias("started_at"),
                                            F.max("ended_at").alias("ended_at"))
    down = outage_batches(batches)
    outages = down.groupBy("since").agg(
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"), F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"), F.count(F.lit(1)).alias("batches"), F.sum("reads").alias("reads")).where(F.col("reads") >= min_reads)
    recovered = polls.where("all_read").groupBy("message_id").agg(F.max("batch_id").alias("recovered"))
    hit = polls.select("message_id", "batch_id").join(down.select("batch_id", "since"), "batch_id").select("since", "message_id").distinct()
    lost = F.count_if(F.col("recovered").isNull() | (F.col("recovered") <= F.col("last_batch")))
    messages = hit.join(recovered, "message_id", "left").join(outages.select("since", "last_batch"), "since").groupBy("since").agg(
        F.count(F.lit(1)).alias("messages"), lost.alias("unrecovered"))
    return outages.join(messages, "since").drop("since")


# Reference SQL (DuckDB dialect): outages as runs of equal difference between two row numbers.
READ_OUTAGES_SQL = """
WITH r AS (
  SELECT message_id, batch_id, path, max(attempted_at) AS at_time, arg_max(fetched, attempted_at) AS ok
  FROM fetch_attempts WHERE path IN (SELECT path FROM lake_files) GROUP BY ALL),
b AS (SELECT batch_id, bool_or(ok) AS up, row_number() OVER (ORDER BY batch_id) AS n FROM r GROUP BY batch_id),
d AS (SELECT batch_id, n - row_number() OVER (ORDER BY batch_id) AS run FROM b WHERE NOT up),
m AS (SELECT DISTINCT run, message_id FROM r JOIN d USING (batch_id)),
g AS (SELECT message_id, max(batch_id) AS recovered FROM (SELECT message_id, batch_id FROM r GROUP BY ALL HAVING bool_and(ok)) GROUP BY ALL),
o AS (SELECT run, min(batch_id) AS first_batch, max(batch_id) AS last_batch, min(at_time) AS started_at, max(at_time) AS ended_at,
             count(DISTINCT batch_id) AS batches, count(*) AS reads FROM r JOIN d USING (batch_id) GROUP BY run HAVING count(*) >= 10)
SELECT first_batch, last_batch, started_at, ended_at, batches, reads, count(*) AS messages,
       count(*) FILTER (WHERE recovered IS NULL OR recovered <= last_batch) AS unrecovered
FROM o JOIN m USING (run) LEFT JOIN g USING (message_id) GROUP BY ALL
"""
