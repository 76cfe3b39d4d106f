"""The operators applied to whole tables: ``query(spark, tables_dir)``."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import chat, html_text, mixing, packing, pattern_packing, pii, piecewise, quality, shards, simhash, source_terms, value_codes, vector_search
from lakeshore.llm.common import staged
from lakeshore.session import prepare
from lakeshore.sources.tables import read_table


def rotated_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dialogue once from each participant's side."""
    return chat.rotate_perspectives(read_table(prepare(spark), tables_dir, "conversations"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page."""
    return html_text.extract_main_text(read_table(prepare(spark), tables_dir, "pages"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piecewise fingerprints, and how they change when a third of the text does."""
    return piecewise.fingerprint_documents(read_table(prepare(spark), tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.nearest_by_score(read_table(prepare(spark), tables_dir, "embeddings"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return simhash.near_duplicates(read_table(prepare(spark), tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(read_table(prepare(spark), tables_dir, "documents"))
    base = [r.kind for r in pii.BASE]

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    return found.select("doc_id", *map(count, base),
                        F.sha2(places(F.filter("findings", lambda f: f["kind"].isin(base))), 256).alias("base_sha256"),
                        places(F.col("findings")).alias("spans"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    placed = shards.shard_documents(read_table(prepare(spark), tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of sources takes from every document."""
    return mixing.mix_sources(read_table(prepare(spark), tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score of every document."""
    prepare(spark)
    return quality.score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 4,096."""
    return packing.pack_documents(read_table(prepare(spark), tables_dir, "documents"))


def pattern_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in as few sequences of 1,024 as length patterns need."""
    return pattern_packing.pack_by_patterns(read_table(prepare(spark), tables_dir, "documents"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A short code for every vector, its error, and the error of all vectors with its label."""
    found, books = value_codes.compress_vectors(read_table(prepare(spark), tables_dir, "embeddings"))
    codes = staged(found, "vector_codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    errors = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which words."""
    return source_terms.compare_sources(read_table(prepare(spark), tables_dir, "documents"))
