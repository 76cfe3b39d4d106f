"""Object-key expressions: bucket, key, entity and file name of a URI."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_of(uri: Column) -> Column:
    """``b`` of ``s3://b/key``."""
    return F.regexp_extract(uri, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/]*)/", 1)


def key_of(uri: Column) -> Column:
    """``key`` of ``s3://b/key`` (everything after the bucket)."""
    return F.regexp_extract(uri, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/(.*)$", 1)


def below(uri: Column, root: str) -> Column:
    """The part of ``uri`` after ``root``, or NULL when ``uri`` does not start with it."""
    return F.when(uri.startswith(root), F.substring(uri, len(root) + 1, 1 << 30))


def entity_and_file(rest: Column) -> tuple[Column, Column, Column]:
    """Split ``<entity>/<file>`` or ``<entity>/<subfolder>/<file>``.

    Returns ``(entity, fname, parts)``; ``fname`` is everything after the entity
    folder and ``parts`` the number of ``/``-separated parts of ``rest``.
    """
    entity = F.substring_index(rest, "/", 1)
    fname = F.substring(rest, F.length(entity) + 2, 1 << 30)
    parts = F.size(F.split(rest, "/"))
    return entity, fname, parts


def url_decode_key(key: Column) -> Column:
    """URL-decode an announced object key (``+`` is a space, ``%XX`` are UTF-8 bytes).

    A key that does not decode is kept as sent.
    """
    return F.coalesce(F.try_url_decode(key), key)
