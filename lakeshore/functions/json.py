"""JSON column expressions.

Document bodies are checked with Spark's own JSON readers, all JVM-side:

* ``parse_json`` builds a variant (structure and types). It accepts text after
  the first value, so :func:`is_single_json` adds two ``json_array_length``
  checks: the body wrapped as ``[body]`` must hold one element and wrapped as
  ``[body,null]`` two. Together they reject trailing text, a second value and
  a stray closing bracket, while white space around the value stays allowed.
* :func:`field_texts` gives each field's value as written: strings unquoted, numbers
  in their source spelling (``1.50`` stays ``1.50``, which a variant would print as
  ``1.5``), nested values as JSON text.

Repeated object keys keep their last value; :func:`lakeshore.session.prepare`
sets the two options that make both readers do so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_TYPES = ("array", "boolean", "null", "number", "object", "string")


def is_single_json(body: Column) -> Column:
    """True when ``body`` is exactly one JSON value (white space around it allowed), however long it is."""
    one = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), body, F.lit(",null]")))
    return F.coalesce((one == 1) & (two == 2), F.lit(False))


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once for each row.

    Spark copies a plain column into every filter and column that uses it. A generator's output is not copied, so
    a text is parsed once however often the result is used.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def variant_object(value: Column) -> Column:
    """A variant object as ``map<string,variant>``; NULL for any other value."""
    return value.try_cast("map<string,variant>")


def variant_array(value: Column) -> Column:
    """A variant array as ``array<variant>``; NULL for any other value."""
    return value.try_cast("array<variant>")


def variant_is_null(value: Column) -> Column:
    """True for a JSON null; NULL when the value is absent."""
    return F.is_variant_null(value)


def variant_text(value: Column) -> Column:
    """Text of a variant value: a string as is, other values as JSON text, JSON null as NULL.

    Numbers print in variant form (``40.0`` as ``40``); use :func:`field_texts` where the
    source spelling matters.
    """
    return F.when(~F.is_variant_null(value), value.cast("string"))


def json_type(value: Column) -> Column:
    """JSON type name of a variant value: array, boolean, null, number, object or string."""
    schema = F.schema_of_variant(value)
    return (
        F.when(F.is_variant_null(value), F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "STRING", F.lit("string"))
        .when(value.isNotNull(), F.lit("number"))
    )


#: Stands before a number while it passes through ``from_json`` as a string. A private-use character, which texts do not hold.
NUMBER_MARK = "\ue000"
NUMBERS = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\(?s:.))*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _marked(json_text: Column) -> Column:
    """``json_text`` with each number as a marked string. ``from_json`` would spell numbers anew (``1.50`` as ``1.5``)."""
    return F.regexp_replace(json_text, NUMBERS, f'$1"{NUMBER_MARK}$2"')


def _unmarked(text: Column) -> Column:
    return F.when(text.contains(NUMBER_MARK), F.regexp_replace(text, f'"?{NUMBER_MARK}([0-9.eE+-]++)"?', "$1")).otherwise(text)


def field_texts(json_text: Column) -> Column:
    """``map<string,string>`` of an object's fields, each value as written (NULL for JSON null)."""
    return F.transform_values(F.from_json(_marked(json_text), "map<string,string>"), lambda _, v: _unmarked(v))


def element_texts(json_text: Column) -> Column:
    """``array<string>`` of an array's elements, each as written (objects as JSON text)."""
    return F.transform(F.from_json(_marked(json_text), "array<string>"), _unmarked)


def _plain(value: Column) -> Column:
    """A variant whose number, if it has an exponent, is a plain decimal where that is exact."""
    number = value.try_cast("double")
    exact = number.try_cast("decimal(38,10)")
    return F.when((F.schema_of_variant(value) == "DOUBLE") & (exact.cast("double") == number), exact.cast("variant")).otherwise(value)


def equal_by_value(fields: Column) -> Column:
    """JSON text of a ``map<string,variant>``, equal for equal objects: ``1e2`` as ``100``, keys in order."""
    return F.to_json(F.try_parse_json(F.to_json(F.transform_values(fields, lambda _, v: _plain(v)))))


def value_texts(fields: Column) -> Column:
    """JSON text of each value of a ``map<string,variant>``, equal for equal values. A JSON null is the text ``null``."""
    return F.transform_values(fields, lambda _, v: F.when(F.is_variant_null(v), F.lit("null")).otherwise(F.to_json(F.try_parse_json(F.to_json(_plain(v))))))


def document_value(body: Column, entity: Column) -> Column:
    """Text that is equal for documents ``{"<entity>": {...}}`` of equal value, whatever the order of keys, white space and spelling of numbers.

    Numbers with an exponent inside nested fields keep their own spelling. Bodies too long for a variant are compared as they are.
    """
    fields = variant_object(F.try_parse_json(body))
    record = variant_object(F.try_element_at(fields, entity))
    others = F.map_filter(fields, lambda k, _: k != entity)
    return F.coalesce(F.concat(equal_by_value(record), equal_by_value(others)), body)


def number_as_written(text: Column, field: str, value: Column) -> Column:
    """The number ``value`` of ``field`` as ``text`` spells it (``7.0``, ``1.50``, ``1e3``); a variant keeps only its value."""
    spelled = F.regexp_extract_all(text, F.lit(rf'"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(spelled, lambda s: s.try_cast("double") == value.try_cast("double"))
    return F.coalesce(F.try_element_at(same, F.lit(-1)), value.cast("string"))
