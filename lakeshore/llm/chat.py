"""Chat formatting: every participant of a dialogue in turn becomes the assistant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import running_totals

START, END = "<|im_start|>", "<|im_end|>\n"


def rotate_perspectives(turns: DataFrame, narrator: str = "system", turns_per_part: int | None = None) -> DataFrame:
    """One training example per dialogue and participant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``; other columns are
    ignored. In each example the chosen speaker is ``assistant``, the others are users
    under their own names, and the narrator stays ``system``.

    Returns ``conv_id``, ``part``, ``perspective``, ``n_turns``, ``messages`` (role, name, content),
    ``rendered`` and ``loss_spans``: the code point ranges of ``rendered`` to learn from, which are the
    assistant's words with the end marker that follows them.

    * Each example holds the whole dialogue, and ``part`` is 0. With ``turns_per_part``, dialogues are cut after so many turn
      numbers, and a participant has a row for each part in which they speak.
    * A turn delivered twice with equal number, speaker and text is said once. Different rows with one turn number
      follow each other by speaker, then text. Turns without a number follow at the end, each of them; if dialogues are cut, as a part of their own.
    * A null or empty text is an empty message. A null speaker is a user without a name and gets no example.
    * Rows without ``conv_id`` are dialogues of one turn each. A dialogue of the narrator alone has no row.
    """
    part = F.floor(F.col("turn") / turns_per_part) if turns_per_part else F.lit(0)
    said = turns.select(
        "conv_id", part.cast("long").alias("part"),
        F.struct(F.col("turn").isNull().alias("unplaced"), F.col("turn").alias("turn"), F.col("role").cast("string").alias("speaker"),
                 F.coalesce("text", F.lit("")).alias("content")).alias("said"))
    unplaced = F.col("said.unplaced")
    dialogues = (said.filter(F.col("conv_id").isNotNull()).groupBy("conv_id", "part")
                 .agg(F.collect_set(F.when(~unplaced, F.col("said"))).alias("placed"), F.collect_list(F.when(unplaced, F.col("said"))).alias("unplaced"))
                 .select("conv_id", "part", F.array_sort(F.concat("placed", "unplaced")).alias("said")))
    alone = said.filter(F.col("conv_id").isNull()).select("conv_id", "part", F.array("said").alias("said"))
    speakers = F.array_distinct(F.transform("said", lambda t: t["speaker"]))
    return (dialogues.unionByName(alone)
            .withColumn("perspective", F.explode(F.filter(speakers, lambda s: s.isNotNull() & (s != narrator))))
            .withColumn("messages", F.transform("said", lambda t: _message(t, F.col("perspective"), narrator)))
            .withColumn("pieces", F.transform("messages", _piece))
            .select("conv_id", "part", "perspective", F.size("said").cast("long").alias("n_turns"), "messages",
                    F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("rendered"),
                    _loss_spans(F.col("pieces")).alias("loss_spans")))


def _message(turn: Column, perspective: Column, narrator: str) -> Column:
    speaker = turn["speaker"]
    role = F.when(speaker == perspective, "assistant").when(speaker == narrator, "system").otherwise("user")
    return F.struct(role.alias("role"), F.when(role == "user", speaker).alias("name"), turn["content"].alias("content"))


def _piece(message: Column) -> Column:
    name = F.coalesce(F.concat(F.lit(" name="), message["name"]), F.lit(""))
    return F.struct(F.concat(F.lit(START), message["role"], name, F.lit("\n")).alias("head"),
                    F.concat(message["content"], F.lit(END)).alias("body"),
                    (message["role"] == "assistant").alias("learn"))


def _loss_spans(pieces: Column) -> Column:
    """Code point ranges of the bodies to learn from."""
    ends = running_totals(F.transform(pieces, lambda p: (F.length(p["head"]) + F.length(p["body"])).cast("bigint")))
    spans = F.zip_with(pieces, ends, lambda p, end: F.struct((end - F.length(p["body"])).alias("start"), end.alias("end"), p["learn"].alias("learn")))
    return F.transform(F.filter(spans, lambda s: s["learn"]), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
