"""Mixing sources to target weights by thresholds on a hash of each document.

Every document draws a fixed ticket from its content. A source's budget becomes a threshold: documents
with tickets below it are taken. A larger budget has a larger threshold, so selections nest. The threshold comes from a
histogram of words by source and ticket range, of which only the range holding the budget is looked at
more closely. Nothing is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import staged, word_count

#: Tickets are 36 bits: three histograms of 4,096 ranges, each within one range of the last.
STEP_BITS, STEPS = 12, 3


def ticket(doc_id: Column, text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - STEP_BITS * STEPS)


def measured(documents: DataFrame) -> DataFrame:
    """Columns ``doc_id``, ``source``, ``size`` (words) and ``ticket`` of each document."""
    return documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                            ticket(F.col("doc_id"), F.col("text")).alias("ticket"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Per source its ``source_size`` and its ``target``: a share of all words by weight, at most ``most`` times its size.

    Sources take the weights in turn, ordered by code point with null last. What a source cannot use goes to the others by weight. So
    every target is ``min(most * size, level * weight)`` for one common level, found by going through the sources in the order
    in which a rising level fills them.
    """
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (by_name % len(weights) + 1).cast("int"))
    full_at = Window.orderBy("full_level", F.col("source").asc_nulls_last())
    filled, open_ = full_at.rowsBetween(Window.unboundedPreceding, -1), full_at.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("all_words") - F.coalesce(F.sum("most_words").over(filled), F.lit(0))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight)
            .withColumn("most_words", F.col("source_size") * most)
            .withColumn("full_level", F.col("most_words") / F.col("weight"))
            .withColumn("all_words", F.sum("source_size").over(everything))
            .withColumn("level", left / F.sum("weight").over(open_))
            .withColumn("level", F.min_by("level", F.when(F.col("level") <= F.col("full_level"), F.col("full_level"))).over(everything))
            .select("source", "source_size",
                    F.least(F.col("most_words").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("most_words").cast("double"))).alias("target")))


def thresholds(sizes: DataFrame, targets: DataFrame, most: int = 3) -> DataFrame:
    """``targets`` with ``rounds`` (how often each document is taken) and ``below`` (tickets under it are taken once more)."""
    rounds = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(most))).otherwise(0)
    plan = (targets.withColumn("rounds", rounds.cast("long"))
            .withColumn("left", F.col("target") - F.col("rounds") * F.col("source_size"))
            .withColumn("below", F.lit(0).cast("long")))
    for step in range(1, STEPS + 1):
        width = STEP_BITS * (STEPS - step)
        within = F.shiftright("ticket", width + STEP_BITS) == F.col("below")
        so_far = Window.partitionBy("source").orderBy("range")
        ranges = (_with_plan(sizes, plan.select("source", "below")).filter(within)
                  .groupBy("source", F.shiftright("ticket", width).alias("range")).agg(F.sum("size").alias("words"))
                  .withColumn("before", F.sum("words").over(so_far) - F.col("words")))
        # The range in which the budget ends is the last that starts within it.
        ends = (_with_plan(ranges, plan.select("source", "left")).filter((F.col("before") <= F.col("left")))
                .groupBy("source").agg(F.max(F.struct("range", "before", "words")).alias("end")))
        plan = staged(_with_plan(plan, ends, how="left")
                      .withColumn("below", F.coalesce("end.range", F.shiftleft("below", STEP_BITS)))
                      .withColumn("left", F.col("left") - F.coalesce("end.before", F.lit(0)))
                      .withColumn("words", F.coalesce("end.words", F.lit(0))).drop("end"), "mixing_plan")
        last = plan
        plan = plan.drop("words")
    nearer = (F.col("left") * 2 >= F.col("words")) & (F.col("left") > 0)
    return last.select("source", "source_size", "target", "rounds", (F.col("below") + nearer.cast("long")).alias("below"))


def _with_plan(rows: DataFrame, plan: DataFrame, how: str = "inner") -> DataFrame:
    """Joined by source, where null equals null. One row per source on the right."""
    plan = plan.withColumnRenamed("source", "_source")
    return rows.join(plan, rows["source"].eqNullSafe(plan["_source"]), how).drop("_source")


def repeats(ticket_: Column) -> Column:
    return F.col("rounds") + (ticket_ < F.col("below")).cast("long")


def mix_sources(documents: DataFrame) -> DataFrame:
    """How many words the mix takes from each document: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``.

    ``taken`` is a whole multiple of ``size``. The target of a source is met up to about half a document. Equal rows share a ticket
    and are taken alike. Null and empty texts have size 0; a null source is a source. An empty table gives no rows.
    """
    sizes = staged(measured(documents), "mixing_sizes")
    plan = thresholds(sizes, source_targets(sizes))
    return _with_plan(sizes, plan).select("doc_id", "size", "source_size", "target", (F.col("size") * repeats(F.col("ticket"))).alias("taken"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """``documents`` as the mix takes them: left out, once, or several times. Documents without words are left out."""
    sizes = staged(measured(documents), "mixing_sizes")
    plan = thresholds(sizes, source_targets(sizes)).select(F.struct("source", "rounds", "below").alias("_plan"))
    times = F.col("_plan.rounds") + (ticket(F.col("doc_id"), F.col("text")) < F.col("_plan.below")).cast("long")
    copies = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]") & (times > 0), F.sequence(F.lit(1).cast("long"), times)).otherwise(F.array().cast("array<long>"))
    return (documents.join(plan, documents["source"].eqNullSafe(plan["_plan.source"]))
            .withColumn("_copy", F.explode(copies)).select(*[documents[c] for c in documents.columns]))
