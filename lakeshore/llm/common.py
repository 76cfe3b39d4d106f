"""Helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.session import run_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then start from files that survive lost executors, and expensive
    columns are not computed again for each use.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null and empty text.

    A word starts wherever white space, or the start of the text, is followed by
    something else, so counting needs no array of words.
    """
    starts = F.regexp_count(text, F.lit(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]"))
    return F.coalesce(starts, F.lit(0)).cast("long")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(sizes: Column, block: int = 256) -> Column:
    """The sum of each element of ``array<bigint>`` and all before it.

    An array that grows in ``aggregate`` is copied at every step, so sums are first made within blocks, then over the blocks.
    """
    def add(sums: Column, n: Column) -> Column:
        return F.concat(sums, F.array(F.element_at(sums, -1) + n))

    zero = F.array(F.lit(0).cast("bigint"))

    def of_blocks(sizes: Column) -> Column:
        # Elements are read one by one, as a slice would copy the whole array.
        last = F.size(sizes) - 1
        firsts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(block))).otherwise(F.array().cast("array<int>"))
        return F.transform(firsts, lambda at: F.aggregate(F.sequence(at, F.least(at + block - 1, last)), zero, lambda sums, i: add(sums, F.get(sizes, i))))

    shifted = lambda sums, before: F.transform(F.slice(sums, F.lit(2), F.size(sums) - 1), lambda n: n + before)
    return bound(bound(sizes, of_blocks), lambda blocks: bound(
        F.aggregate(blocks, zero, lambda sums, b: add(sums, F.element_at(b, -1))),
        lambda before: F.flatten(F.transform(blocks, lambda b, i: shifted(b, F.get(before, i))))))


def numbered(df: DataFrame, group: list[str], order: list[str], rows_per_cell: int = 100_000) -> DataFrame:
    """Adds ``slot``: 0, 1, 2, ... without gaps within each ``group``.

    Rows are dealt into cells by a hash of ``order``; each cell is numbered on its own
    and starts where the cells before it end, so a group of any size is numbered by
    many tasks. Rows equal in ``order`` are interchangeable.
    """
    cells = df.count() // rows_per_cell + 1
    dealt = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    before = F.sum("n").over(_window(group).orderBy("_cell").rowsBetween(_UNBOUNDED, -1))
    starts = (dealt.groupBy(*group, "_cell").agg(F.count("*").alias("n"))
              .select(*group, "_cell", F.coalesce(before, F.lit(0)).alias("_start")))
    rank = F.row_number().over(_window([*group, "_cell"]).orderBy(*order))
    return (dealt.withColumn("_rank", rank).join(starts, [*group, "_cell"])
            .withColumn("slot", (F.col("_start") + F.col("_rank") - 1).cast("long"))
            .drop("_cell", "_rank", "_start"))


def _window(columns: list[str]):
    from pyspark.sql import Window

    return Window.partitionBy(*columns)


_UNBOUNDED = -(1 << 63)
