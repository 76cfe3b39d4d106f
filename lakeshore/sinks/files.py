"""Exact-name file output: one JSON array file per target path.

Spark's writers choose their own file names, so files that must keep a given
name are written by the executors: rows are partitioned by target path and
sorted by position, and each task streams its files element by element through
``pyarrow.fs``. Memory stays at one Arrow batch however long a file is.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_target(uri: str, base_dir: str) -> str:
    """Map ``scheme://bucket/key`` to ``<base_dir>/bucket/key`` for runs without the object store."""
    rest = uri.split("://", 1)[-1]
    return f"{base_dir.rstrip('/')}/{rest}"


def _writer(base_dir: str | None):
    def run(batches):
        current, stream, fs, count, written = None, None, None, 0, 0
        out = {"path": [], "elements": [], "bytes": []}

        def close():
            nonlocal stream
            if stream is not None:
                stream.write(b"]")
                stream.close()
                out["path"].append(current)
                out["elements"].append(count)
                out["bytes"].append(written + 1)
                stream = None

        for batch in batches:
            paths = batch.column(0).to_pylist()
            records = batch.column(2).to_pylist()
            for p, rec in zip(paths, records):
                if p != current:
                    close()
                    current, count, written = p, 0, 1
                    target = p if base_dir is None else local_target(p, base_dir)
                    fs, rel = pafs.FileSystem.from_uri(target) if "://" in target else (pafs.LocalFileSystem(), target)
                    fs.create_dir(rel.rsplit("/", 1)[0], recursive=True)
                    stream = fs.open_output_stream(rel)
                    stream.write(b"[")
                if rec is None:
                    continue
                data = (b"," if count else b"") + rec.encode("utf-8")
                stream.write(data)
                written += len(data)
                count += 1
        close()
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
            [("path", pa.string()), ("elements", pa.int64()), ("bytes", pa.int64())]))
    return run


def write_json_arrays(elements: DataFrame, base_dir: str | None = None) -> DataFrame:
    """Write one JSON array per ``path`` from rows ``path, pos, record`` (records as JSON text).

    A row without a record only opens its file, so that an empty array is written too.
    Returns one report row per written file: ``path, elements, bytes``. With
    ``base_dir`` the URIs are written below that folder instead of the object store.
    """
    ordered = elements.select("path", F.col("pos").cast("long"), "record").repartition("path").sortWithinPartitions(
        "path", "pos")
    return ordered.mapInArrow(_writer(base_dir), "path string, elements long, bytes long")
