"""Object inventories: stored-object tables, folder scans and text listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# ``YYYY-MM-DD HH:MM``, spaces, a size of digits, spaces, then ``s3://<bucket>/<key>`` to the end.
LISTING_LINE = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}) +(\d+) +(s3://[^/]+/(.*))$"


def inventory(files: DataFrame, root: str, suffix: str = "json") -> DataFrame:
    """Objects whose path starts with ``root`` and ends with ``suffix``, at any depth.

    Zero-byte and ``_``-prefixed objects are included; ``root`` ends in ``/`` so a
    look-alike folder (``grower_archive``) is not taken in.
    """
    return files.where(F.col("path").startswith(root) & F.col("path").endswith(suffix)).select(
        "path", "size", "modified_at"
    )


def scan_folder(spark: SparkSession, root: str, suffix: str = "json") -> DataFrame:
    """Inventory of a real folder: ``path, size, modified_at`` of every file under ``root``.

    Spark's ``binaryFile`` source lists the folder in parallel; the file content is
    never read because only metadata columns are selected. Spark skips zero-byte
    files and names starting with ``_`` or ``.``; a listing table (see
    :func:`parse_listing`) or the notification stream covers those.
    """
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
          .option("pathGlobFilter", f"*{suffix}").load(root))
    return df.select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified_at"))


def parse_listing(lines: DataFrame, suffix: str = "json") -> DataFrame:
    """Typed rows from the text output of a command-line object lister.

    Identical lines count once. DIR lines, lines without a key, blank, error and
    summary lines give nothing. ``fname`` is the last two ``/``-separated parts of the key.
    """
    m = F.regexp_extract
    parsed = lines.select("line").distinct().select(
        F.try_to_timestamp(m("line", LISTING_LINE, 1), F.lit("yyyy-MM-dd HH:mm")).alias("modified_at"),
        m("line", LISTING_LINE, 2).alias("_size"),
        m("line", LISTING_LINE, 3).alias("uri"),
        m("line", LISTING_LINE, 4).alias("object_key"),
    )
    parts = F.split("object_key", "/")
    return (
        parsed.where((F.col("uri") != "") & F.col("modified_at").isNotNull() & F.col("object_key").endswith(suffix))
        .select(
            "modified_at",
            F.col("_size").cast("bigint").alias("size"),
            "uri",
            "object_key",
            F.when(F.size(parts) < 2, F.col("object_key"))
            .otherwise(F.array_join(F.slice(parts, -2, 2), "/")).alias("fname"),
        )
    )
