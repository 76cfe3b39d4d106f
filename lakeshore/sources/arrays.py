"""Reading JSON array files of any size, a large one by many tasks at once.

A file is cut into blocks at any byte. Where a block's text belongs, inside a string or not and how deep in brackets, depends on all text before it.
So each block first states what it does to both: whether it holds an odd number of quotes, and how it changes the depth for
either case. These statements, one short row for each block, are summed up along the file. Then each block knows where it starts and gives
the elements that begin in it. An element that goes on in the next block is read to its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.json import is_single_json
from lakeshore.sources.objects import store_files

BLOCK_BYTES = 16 << 20
WHITE = b" \t\r\n"
#: What brackets do to the depth. Commas count as marks that leave it as it is.
STEPS = {"[": 1, "{": 1, "]": -1, "}": -1, ",": 0}
STEP, MARK = np.zeros(256, np.int64), np.zeros(256, bool)
for _mark, _step in STEPS.items():
    STEP[ord(_mark)], MARK[ord(_mark)] = _step, True


def unescaped(file: pa.NativeFile, at: int, size: int) -> int:
    """The first place from ``at`` on that does not follow a backslash, where a file can be cut."""
    while 0 < at < size:
        file.seek(at - 1)
        ahead = file.read(4096)
        run = len(ahead) - len(ahead.lstrip(b"\\"))
        at += run
        if run < len(ahead):
            break
    return min(at, size)


def read_block(file: pa.NativeFile, start: int, size: int, block_bytes: int) -> tuple[bytes, int]:
    """The text from ``start`` to the next cut, and the place of that cut."""
    first, end = unescaped(file, start, size), unescaped(file, start + block_bytes, size)
    file.seek(first)
    return file.read(end - first), end


def marks(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Places of brackets and commas, whether an odd number of quotes precedes each, and the number of quotes in all."""
    codes = np.frombuffer(text, np.uint8)
    quotes = np.flatnonzero(codes == ord('"'))
    if b"\\" in text:
        # A quote is part of a string if an odd number of backslashes stands right before it.
        others = np.flatnonzero(codes != ord("\\"))
        before = np.searchsorted(others, quotes) - 1
        last = np.where(before >= 0, others[before], -1)
        quotes = quotes[(quotes - last) % 2 == 1]
    at = np.flatnonzero(MARK[codes])
    return at, np.searchsorted(quotes, at) % 2 == 1, len(quotes)


def depths(text: bytes, inside: bool, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
    """For brackets and commas outside strings: place, step and depth after it. Last, whether the text ends inside a string."""
    at, odd, quotes = marks(text)
    at = at[odd == inside]
    step = STEP[np.frombuffer(text, np.uint8)[at]]
    return at, step, depth + np.cumsum(step), inside ^ (quotes % 2 == 1)


def block_effects(text: bytes) -> tuple[bool, bool, list[int], list[list[tuple[int, int]]]]:
    """Is the block blank, does it switch between inside and outside of strings; for a start outside and inside: change of depth, and commas by depth."""
    change, commas, switches = [], [], False
    for inside in (False, True):
        _, step, depth, ends_inside = depths(text, inside, 0)
        change.append(int(step.sum()))
        levels, counts = np.unique(depth[step == 0], return_counts=True)
        commas.append(list(zip(levels.tolist(), counts.tolist())))
        switches = ends_inside != inside
    return not text.strip(WHITE), switches, change, commas


def block_elements(file: pa.NativeFile, start: int, size: int, block_bytes: int, fresh: bool, inside: bool, depth: int,
                   before: int) -> Iterator[tuple[int, bytes | None]]:
    """Position and text of each element that begins in the block; text None for a fault that makes the file no array.

    ``fresh``: only white space precedes the block. ``before``: commas between elements before it.
    """
    text, end = read_block(file, start, size, block_bytes)
    blank = not text.strip(WHITE)
    if depth <= 0 and (blank or not fresh):
        if not blank or fresh and end == size:
            yield -1, None
        return
    if fresh and not text.lstrip(WHITE).startswith(b"["):
        yield -1, None
        return
    at, step, after, inside = depths(text, inside, depth)
    borders = ((after == 1) & (step == 0)) | ((after == 0) & (step == -1))
    if fresh:
        borders[0] = True
    places, closes = at[borders].tolist(), (after[borders] == 0).tolist()
    pos = before if fresh else before + 1
    depth = int(after[-1]) if len(after) else depth
    for i, place in enumerate(places):
        if closes[i]:
            if text[place:place + 1] != b"]" or text[place + 1:].strip(WHITE):
                yield -1, None
            return
        if i + 1 < len(places):
            element, last = text[place + 1:places[i + 1]], closes[i + 1]
        else:
            parts, last = [text[place + 1:]], None
            while last is None and end < size:
                more, end = read_block(file, end, size, block_bytes)
                at, step, after, inside = depths(more, inside, depth)
                found = np.flatnonzero(((after == 1) & (step == 0)) | (after == 0))
                if len(found):
                    last = bool(after[found[0]] == 0)
                    more = more[:at[found[0]]]
                elif len(after):
                    depth = int(after[-1])
                parts.append(more)
            element = b"".join(parts)
            if last is None:
                yield -1, None
                return
        if pos or not last or element.strip(WHITE):
            yield pos, element.strip(WHITE)
        pos += 1


def array_file_elements(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, DataFrame]:
    """Elements of all files (``path``, ``size``) that are exactly one JSON array, and the paths of those that are not.

    Elements have ``path``, ``pos`` (from 0) and ``element``, its text as written. An empty array has none. Files are read twice, by
    tasks of one block each; elements are kept in the checkpoint folder, since one broken element rejects its file. A file that cannot be opened fails the job.
    """
    blocks = files.select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(block_bytes).cast("long"))).alias("start"))
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, blocks.count() // 16)

    def effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_file = store_files()
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                with open_file(row["path"]) as file:
                    blank, switches, change, commas = block_effects(read_block(file, row["start"], row["size"], block_bytes)[0])
                found.append((blank, switches, change, commas))
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.bool_(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.map_(pa.int64(), pa.int64()))))]
            if columns:
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "blank", "switches", "change", "commas"])

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_file = store_files()
        for batch in batches:
            for row in batch.to_pylist():
                path = row.pop("path")
                with open_file(path) as file:
                    found = list(block_elements(file, block_bytes=block_bytes, **row))
                texts = [None if text is None else text.decode("utf-8", errors="replace") for _, text in found]
                yield pa.record_batch([pa.array([path] * len(found), pa.string()), pa.array([pos for pos, _ in found], pa.int64()), pa.array(texts, pa.string())],
                                      ["path", "pos", "element"])

    stated = blocks.repartition(tasks, "path", "start").mapInArrow(
        effects, "path string, size long, start long, blank boolean, switches boolean, change array<long>, commas array<map<long,long>>")
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    starts = (stated.withColumn("inside", (total(F.col("switches").cast("long")) % 2).cast("int"))
              .withColumn("fresh", F.coalesce(F.min("blank").over(earlier), F.lit(True)))
              .withColumn("depth", total(F.col("change")[F.col("inside")]))
              .withColumn("before", total(F.coalesce(F.try_element_at(F.col("commas")[F.col("inside")], 1 - F.col("depth")), F.lit(0)))))
    found = starts.select("path", "size", "start", "fresh", F.col("inside").cast("boolean").alias("inside"), "depth", "before").repartition(
        tasks, "path", "start").mapInArrow(elements, "path string, pos long, element string")
    kept = found.withColumn("valid", F.col("element").isNotNull() & is_single_json(F.col("element"))).checkpoint()
    rejected = kept.where(~F.col("valid")).select("path").distinct()
    return kept.join(rejected, "path", "left_anti").drop("valid"), rejected
