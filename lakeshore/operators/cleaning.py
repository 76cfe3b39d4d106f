"""Cleaning of tabular extracts: blanks, mappings, choice columns, empty columns, lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.text import blank_to_null


def blanks_to_null(df: DataFrame) -> DataFrame:
    """'' becomes NULL in every string column; other types are left alone (no trimming)."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: blank_to_null(F.col(c)) for c in strings})


def apply_mapping(df: DataFrame, mappings: list[tuple[str, str, str]]) -> DataFrame:
    """Select, rename, order and type columns from ``(source, target, type)``; others go.

    The cast starts from the column's actual type and is a ``try_cast``, so text
    that does not convert gives NULL instead of failing the job.
    """
    return df.select(*[F.col(src).try_cast(typ).alias(dst) for src, dst, typ in mappings])


def identity_mapping(columns: list[str], types: dict[str, str] | None = None) -> list[tuple[str, str, str]]:
    types = types or {}
    return [(c, c, types.get(c, "string")) for c in columns]


def drop_null_type_fields(df: DataFrame) -> DataFrame:
    """Drop columns of ``NullType`` (no value in any row by construction); rows are kept."""
    return df.select(*[f.name for f in df.schema.fields if not isinstance(f.dataType, T.NullType)])


def stamp_lineage(df: DataFrame, loaded_at: Column, loaded_col: str,
                  source: Column | None = None, source_col: str | None = None) -> DataFrame:
    """Add the load time and, when given, the row's origin."""
    stamp = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at)
    out = df.withColumn(loaded_col, stamp.cast("timestamp"))
    if source is not None and source_col:
        out = out.withColumn(source_col, source)
    return out


def emptiness_profile(df: DataFrame, name: str) -> DataFrame:
    """Per column of ``df``: rows, NULLs, '' values, spaces-only values, and all-empty.

    One pass over the table computes every column's counts; the wide row is then
    unpivoted to one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        v = F.col(c).cast("string")
        aggs += [F.count_if(v.isNull()).alias(f"{c}__n"), F.count_if(v == "").alias(f"{c}__b"),
                 F.count_if((v != "") & (F.rtrim(v) == "")).alias(f"{c}__s")]
    wide = df.agg(*aggs)
    cols = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("nulls"),
                              F.col(f"{c}__b").alias("blanks"), F.col(f"{c}__s").alias("spaces"))
                     for c in df.columns])
    return wide.select(F.col("_rows").alias("row_count"), F.explode(cols).alias("c")).select(
        F.lit(name).alias("extract_name"), "c.column_name", "row_count", "c.nulls", "c.blanks", "c.spaces",
        ((F.col("c.nulls") + F.col("c.blanks")) == F.col("row_count")).alias("all_empty"))
