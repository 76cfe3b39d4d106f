"""Masking of personal fields by policy.

A masked value is ``<label>_for_id_<id>``, whatever the old value was (NULL
included). The id is the record's id field as text; a NULL id gives ``None``.
This is pseudonymisation: fields outside the policy stay readable, so callers
may add fields to a policy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.json import field_texts, variant_object

NULL_ID = "None"


@dataclass(frozen=True)
class MaskRule:
    field: str
    id_field: str
    label: str


def load_policy(mask_rules: DataFrame, policy: str) -> list[MaskRule]:
    """The rules of one policy: at most one for each column it masks, read here to become column expressions."""
    rows = (mask_rules.where(F.col("policy") == policy).select("field", "id_field", "label")
            .distinct().orderBy("field").collect())
    return [MaskRule(r["field"], r["id_field"], r["label"]) for r in rows]


def masked_value(label: str, id_text: Column) -> Column:
    return F.concat(F.lit(f"{label}_for_id_"), F.coalesce(id_text, F.lit(NULL_ID)))


def mask_columns(df: DataFrame, rules: list[MaskRule]) -> DataFrame:
    """Replace each rule's column with its masked value (one projection, no UDF)."""
    return df.withColumns({r.field: masked_value(r.label, F.col(r.id_field).cast("string")) for r in rules})


def mask_record(obj: Column, text: Column, rules: list[MaskRule]) -> Column:
    """A JSON object (``map<string,variant>``) with each rule's field set to its masked value.

    The field is added when absent. ``text`` is the record as written, so the id
    keeps its source spelling (a number as written). Returns the record as JSON text.
    """
    if not rules:
        return F.to_json(obj)
    fields = field_texts(text)
    names = F.array(*[F.lit(r.field) for r in rules])
    kept = F.map_filter(obj, lambda k, v: ~F.array_contains(names, k))
    masked = F.create_map(*[x for r in rules for x in (
        F.lit(r.field), masked_value(r.label, fields[r.id_field]).cast("variant"))])
    return F.to_json(F.map_concat(kept, masked))


def masked_object(value: Column, text: Column, rules: list[MaskRule]) -> Column:
    return mask_record(variant_object(value), text, rules)
