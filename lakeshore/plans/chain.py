"""Whether each full snapshot follows from the one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.json import equal_by_value
from lakeshore.layout import DEFAULT_LAYOUT, LakeLayout
from lakeshore.operators import snapshots as S
from lakeshore.session import prepare
from lakeshore.sources.tables import read_bodies

#: The field that identifies a record, for each entity.
KEYS = {"farm": "Id", "field": "Id", "user": "Eid"}


def file_uses(files: DataFrame) -> DataFrame:
    """For each full snapshot with one before it, ``checked``, the files that take part: ``path`` and ``actual``.

    ``actual`` is true for the checked snapshot itself, false for the former one and the changes dated from that one's date to
    the checked one's.
    """
    by_date = Window.partitionBy("entity", "region").orderBy("file_date")
    fulls = files.where(F.col("kind") == "FULL").select(
        "entity", "region", F.col("path").alias("checked"), F.col("file_date").alias("upto"),
        F.lag("path").over(by_date).alias("former"), F.lag("file_date").over(by_date).alias("since"))
    changes = (F.col("kind") != "FULL") & F.col("file_date").between(F.col("since"), F.col("upto"))
    taken = files.join(fulls.where(F.col("former").isNotNull()), ["entity", "region"]).where(
        changes | F.col("path").isin(F.col("checked"), F.col("former")))
    return taken.select("checked", "path", (F.col("path") == F.col("checked")).alias("actual"))


def verify_snapshot_chain(spark: SparkSession, tables_dir: str, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Records in which a full snapshot differs from the one before it with the changes in between applied.

    ``problem`` is ``missing`` (only expected), ``unexpected`` (only in the snapshot) or ``differs``. Records are compared through digests
    of their values. One aggregate finds both states, and combines rows before the shuffle.

    Files are few and records many, but Spark would judge the records by the size of the compressed files and send all of them to every
    task. So they are dealt out by file, and only the uses of files are held in memory.
    """
    prepare(spark)
    files = S.series_files(read_bodies(spark, tables_dir, "snapshot_files").select("path", "body"), layout).where(
        F.col("kind").isNotNull() & F.col("file_date").isNotNull() & F.col("entity").isin(*KEYS))
    arrays = files.where(S.is_array_file(F.col("body"))).select("entity", "region", "path", "kind", "file_date").checkpoint(eager=True)
    key = F.create_map(*[F.lit(x) for pair in KEYS.items() for x in pair])[F.col("entity")]
    rank = F.when(F.col("kind") == "UPDATE", 2).when(F.col("kind") == "DELTA", 1).otherwise(0)
    records = S.object_fields(S.array_elements(files)).select(
        "path", F.try_element_at("fields", key).alias("id"), F.sha2(equal_by_value(F.col("obj")), 256).alias("digest"),
        F.struct("file_date", rank.alias("rank"), "pos").alias("order")).where(F.col("id").isNotNull())
    actual = F.col("actual")
    states = records.join(file_uses(arrays).hint("shuffle_hash"), "path").groupBy("checked", "id").agg(
        F.max_by(F.struct("digest", "path"), F.when(~actual, F.col("order"))).alias("expected"),
        F.max_by("digest", F.when(actual, F.col("order"))).alias("found"))
    problem = (F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "unexpected")
               .when(F.col("found") != F.col("expected.digest"), "differs"))
    return states.select(F.col("checked").alias("path"), "id", problem.alias("problem"),
                         F.col("expected.path").alias("source_file")).where(F.col("problem").isNotNull())
