"""Snapshot series: file selection, array reading and record projection.

A series is ``internal/<entity>/<region>/``. Its files are JSON arrays named
``FULL_``, ``DELTA_`` or ``UPDATE_`` + ``MM-DD-YYYY.json``: a FULL holds every
live record, a DELTA those new or changed since, an UPDATE a few changes. A load
reads the latest FULL and every DELTA and UPDATE dated on or after it; deltas
are appended, not merged by key.

Selection runs on file names before any body is parsed, so superseded snapshots
are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.json import (
    element_texts,
    equal_by_value,
    field_texts,
    is_single_json,
    variant_array,
    variant_object,
)
from lakeshore.functions.paths import below
from lakeshore.layout import DEFAULT_LAYOUT, LakeLayout

# Required record fields, in the order the target tables list them.
FARM_FIELDS = ("InternalId", "Id", "Name", "AccountName", "AccountId", "AccountActive", "Acres", "State",
               "County", "Active", "CreatedTimestamp", "ModifiedTimestamp", "country")
FIELD_FIELDS = ("InternalId", "Id", "Name", "AccountId", "AccountActive", "AccountName", "Locale", "Acres",
                "State", "County", "Municipality", "Active", "FarmName", "FarmId", "Section", "Township",
                "Range", "Quarter", "CreatedTimestamp", "ModifiedTimestamp", "country")
USER_FIELDS = ("FirstName", "LastName", "Email", "PhoneNumber", "Eid", "DefaultAccountNumber",
               "DefaultAccountSetByUser", "DefaultBranchId", "DefaultBranchSetByUser", "DefaultZipPostalCode",
               "DefaultZipPostalCodeSetByUser", "DefaultCropConsultant", "PhoneNumbers")
ORGANIZATION_FIELDS = ("Name", "Eid", "ManagingUserEid", "Relationship")
ACCOUNT_FIELDS = ("AccountNumber", "Eid", "Name", "ActiveStatus", "DebtStatus", "CreditStatus", "LocationCode",
                  "ZipPostalCode", "CustomerType")
REQUIRED_FIELDS = {"farm": FARM_FIELDS, "field": FIELD_FIELDS, "user": USER_FIELDS}

SNAPSHOT_NAME = r"^(FULL|DELTA|UPDATE)_(\d{2}-\d{2}-\d{4})\.json$"


def series_files(files: DataFrame, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Objects ``internal/<entity>/<region>/<name>`` with ``entity, region, name, kind, file_date``.

    ``kind`` is set for names ``<KIND>_<MM-DD-YYYY>.json`` (``FULL_SAP_`` is not a
    FULL); ``file_date`` is NULL for impossible dates such as ``02-30-2020``.
    """
    rest = below(F.col("path"), layout.internal_root)
    parts = F.split(rest, "/", 3)
    named = files.withColumn("_parts", parts).where(rest.isNotNull() & (F.size("_parts") == 3))
    name = F.col("_parts")[2]
    kind = F.regexp_extract(name, SNAPSHOT_NAME, 1)
    return named.withColumns({
        "entity": F.col("_parts")[0],
        "region": F.col("_parts")[1],
        "name": name,
        "kind": F.when(kind != "", kind),
        "file_date": F.try_to_date(F.regexp_extract(name, SNAPSHOT_NAME, 2), "MM-dd-yyyy"),
    }).drop("_parts")


def select_files(series: DataFrame) -> DataFrame:
    """Files a load reads: per series the FULL with the greatest date, then every DELTA
    and UPDATE dated on or after it (dates compared as dates). Series without a FULL
    give nothing. Adds ``full_date``."""
    dated = series.where(F.col("kind").isNotNull() & F.col("file_date").isNotNull())
    fulls = dated.where(F.col("kind") == "FULL").groupBy("entity", "region").agg(
        F.max("file_date").alias("full_date")
    )
    return dated.join(fulls, ["entity", "region"]).where(
        ((F.col("kind") == "FULL") & (F.col("file_date") == F.col("full_date")))
        | ((F.col("kind") != "FULL") & (F.col("file_date") >= F.col("full_date")))
    )


def select_files_compat(series: DataFrame) -> DataFrame:
    """Selection by the original text-order rule.

    FULL files are names holding ``FULL_`` but not ``FULL_SAP``; the last in text
    order wins and D is the text between ``FULL_`` and ``.json``. Among names holding
    ``DELTA_`` (and separately ``UPDATE_``), the first in text order that contains D
    and every later one are selected; if none contains D, none is. Adds ``kind``.
    """
    name = F.col("name")
    kind = (F.when(name.contains("FULL_") & ~name.contains("FULL_SAP"), F.lit("FULL"))
            .when(name.contains("DELTA_"), F.lit("DELTA"))
            .when(name.contains("UPDATE_"), F.lit("UPDATE")))
    typed = series.withColumn("kind", kind).where(F.col("kind").isNotNull())
    full = typed.where(F.col("kind") == "FULL").groupBy("entity", "region").agg(F.max("name").alias("full_name"))
    full = full.withColumn("_d", F.regexp_extract("full_name", r"FULL_(.*)\.json", 1))
    with_full = typed.join(full, ["entity", "region"])
    starts = (with_full.where((F.col("kind") != "FULL") & F.col("name").contains(F.col("_d")))
              .groupBy("entity", "region", "kind").agg(F.min("name").alias("_start")))
    picked = with_full.join(starts, ["entity", "region", "kind"], "left")
    return picked.where(
        ((F.col("kind") == "FULL") & (F.col("name") == F.col("full_name")))
        | ((F.col("kind") != "FULL") & (F.col("name") >= F.col("_start")))
    ).drop("_d", "_start")


def array_elements(files: DataFrame) -> DataFrame:
    """One row per element of each file whose body is exactly one JSON array.

    Adds ``pos`` (0-based), ``value`` (variant) and ``text`` (the element as written:
    objects as JSON text, strings unquoted, JSON null as NULL). Other files give no rows.
    Each element is a variant of its own, so a file may be longer than one variant can be.
    """
    body = F.col("body")
    zipped = F.arrays_zip(F.from_json(body, "array<variant>").alias("value"), element_texts(body).alias("text"))
    return files.where(is_array_file(body)).select(*[c for c in files.columns if c != "body"], F.posexplode(zipped).alias("pos", "_e")).select(
        "*", F.col("_e.value").alias("value"), F.col("_e.text").alias("text")
    ).drop("_e")


def is_array_file(body: Column) -> Column:
    """True when the body is exactly one JSON value and that is an array."""
    return is_single_json(body) & F.json_array_length(body).isNotNull()


def object_fields(elements: DataFrame) -> DataFrame:
    """Keep object elements and add ``obj`` (fields as variants) and ``fields`` (fields as written)."""
    return elements.withColumn("obj", variant_object(F.col("value"))).where(F.col("obj").isNotNull()).withColumn(
        "fields", field_texts(F.col("text"))
    )


def has_fields(names: tuple[str, ...]) -> Column:
    """All ``names`` present in the record (a JSON null counts as present)."""
    cond = F.lit(True)
    for n in names:
        cond = cond & F.map_contains_key(F.col("obj"), F.lit(n))
    return cond


def first_missing(names: tuple[str, ...]) -> Column:
    """The first of ``names`` the record lacks, in list order."""
    expr = F.lit(None).cast("string")
    for n in reversed(names):
        expr = F.when(~F.map_contains_key(F.col("obj"), F.lit(n)), F.lit(n)).otherwise(expr)
    return expr


def project(names: tuple[str, ...], source: str = "fields") -> list[Column]:
    """Required fields as lower-case text columns, values as written."""
    return [F.col(source)[n].alias(n.lower()) for n in names]


def flat_records(elements: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Object elements holding every required field, projected to text columns."""
    return object_fields(elements).where(has_fields(names)).select(
        "*", *project(names)
    )


def drop_nested(obj: Column, keep: tuple[str, ...] = ()) -> Column:
    """The object without its array and object fields, except those named in ``keep``."""
    keep_arr = F.array(*[F.lit(k) for k in keep]) if keep else F.array().cast("array<string>")
    return F.map_filter(obj, lambda k, v: F.array_contains(keep_arr, k) | ~(
        F.schema_of_variant(v).startswith("OBJECT") | F.schema_of_variant(v).startswith("ARRAY")))


def canonical(obj: Column) -> Column:
    """JSON text of an object with sorted keys: equal for records equal as JSON values, so ``1e2`` equals ``100``."""
    return F.coalesce(equal_by_value(obj), F.to_json(obj))


def nested_objects(parent: DataFrame, field: str, text_col: str = "fields", obj_col: str = "obj") -> DataFrame:
    """Explode the object elements of an array field of each parent record.

    A missing or null array gives no rows. Adds ``child_obj`` and ``child_fields``.
    """
    arr_v = variant_array(F.try_element_at(F.col(obj_col), F.lit(field)))
    arr_t = element_texts(F.col(text_col)[field])
    zipped = F.arrays_zip(arr_v.alias("value"), arr_t.alias("text"))
    return (
        parent.select("*", F.explode(zipped).alias("_c"))
        .withColumn("child_obj", variant_object(F.col("_c.value")))
        .where(F.col("child_obj").isNotNull())
        .withColumn("child_fields", field_texts(F.col("_c.text")))
        .drop("_c")
    )
