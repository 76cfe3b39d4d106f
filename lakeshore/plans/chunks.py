"""Chunk-layout jobs over the file manifest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.layout import BULK_CHUNK_LIMIT, COMPACT_CHUNK_LIMIT
from lakeshore.operators import chunking as C
from lakeshore.session import prepare
from lakeshore.sources.tables import read_table


def assign_chunks(spark: SparkSession, tables_dir: str, limit: int = BULK_CHUNK_LIMIT) -> DataFrame:
    """Exact output chunk of every manifest file (files in name order, close once past ``limit``)."""
    prepare(spark)
    return C.assign_chunks(read_table(spark, tables_dir, "file_manifest"), limit)


def assign_chunks_approx(spark: SparkSession, tables_dir: str, limit: int = BULK_CHUNK_LIMIT) -> DataFrame:
    """A cheaper chunk layout by prefix sums: consecutive runs, each at most ``limit`` bytes beyond its
    largest file and, but for an entity's last, above half the limit."""
    prepare(spark)
    ordered = C.in_blocks(read_table(spark, tables_dir, "file_manifest"))
    return C.lay_out_in_parallel(ordered, limit).select("entity", "fname", "chunk_id")


def chunk_stats(spark: SparkSession, tables_dir: str, limit: int = BULK_CHUNK_LIMIT) -> DataFrame:
    """Per chunk: files, bytes, largest, smallest and truncated mean size."""
    prepare(spark)
    return C.chunk_stats(C.assign_chunks(read_table(spark, tables_dir, "file_manifest"), limit))


def compaction_plan_by_size(spark: SparkSession, tables_dir: str,
                            limits: tuple[int, ...] = (50_000, 1_000_000, BULK_CHUNK_LIMIT, COMPACT_CHUNK_LIMIT)) -> DataFrame:
    """For each entity and chunk limit: files, bytes, and number and largest size of the chunks under the exact and the parallel layout.

    The manifest is put in order once for all of them.
    """
    prepare(spark)
    ordered = C.in_blocks(read_table(spark, tables_dir, "file_manifest"))

    def totals(lay_out, limit: int, kind: str) -> DataFrame:
        return C.chunk_stats(lay_out(ordered, limit)).groupBy("entity").agg(
            F.sum("files").alias("files"), F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias(f"{kind}_chunks"), F.max("bytes").alias(f"{kind}_max_bytes")
        ).withColumn("limit_bytes", F.lit(limit).cast("long"))

    exact = reduce(DataFrame.unionByName, [totals(C.lay_out, limit, "exact") for limit in limits])
    parallel = reduce(DataFrame.unionByName, [totals(C.lay_out_in_parallel, limit, "parallel") for limit in limits])
    return exact.join(parallel.drop("files", "bytes"), ["entity", "limit_bytes"]).select(
        "entity", "limit_bytes", "files", "bytes", "exact_chunks", "exact_max_bytes", "parallel_chunks", "parallel_max_bytes")
