"""Document fingerprints by context-triggered piecewise hashing.

A hash of the last 8 bytes decides where a chunk ends, so the ends move with the text when something is
inserted before them. Each chunk gives one character of the signature, and an edit changes only the
characters of the chunks that it touches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
SMALLEST, MOST_CHUNKS, SEGMENT = 3, 64, 1 << 20
#: Powers 1, 2 and 4 of an odd factor, each for adding a window twice as long as the last.
FACTORS = [(1 << i, np.uint32(pow(0x01000193, 1 << i, 1 << 32))) for i in range(3)]


def _triggers(text: bytes, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Places after which a chunk of about ``block`` bytes may end, and their hashes, which are below 2**32 / ``block``."""
    places, values = [], []
    for start in range(0, len(text), SEGMENT):
        lead = min(start, 7)
        h = np.frombuffer(text, np.uint8, min(SEGMENT, len(text) - start) + lead, start - lead).astype(np.uint32)
        for reach, factor in FACTORS:
            h[reach:] += h[:-reach] * factor
        h = h[lead:] * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x85EBCA77)
        found = np.flatnonzero(h < np.uint32((1 << 32) // block - 1))
        places.append(found + start + 1)
        values.append(h[found])
    return np.concatenate(places), np.concatenate(values)


def _signature(text: bytes, ends: list[int]) -> str:
    if not ends or ends[-1] != len(text):
        ends = [*ends, len(text)]
    view = memoryview(text)
    return "".join([LETTERS[crc32(view[a:b]) & 63] for a, b in zip([0, *ends], ends)])


def fingerprint(text: bytes) -> str:
    """``block:signature:signature at twice the block``. The block is the smallest at which at most 64 places end a chunk.

    Equal texts have equal fingerprints. The empty text has ``3::``.
    """
    if not text:
        return f"{SMALLEST}::"
    block = SMALLEST
    while block * MOST_CHUNKS * 4 < len(text):
        block *= 2
    places, values = _triggers(text, block)
    while len(places) <= MOST_CHUNKS and block > SMALLEST:
        block //= 2
        places, values = _triggers(text, block)
    at_most = lambda size: values < (1 << 32) // size - 1
    while at_most(block).sum() > MOST_CHUNKS:
        block *= 2
    return ":".join([str(block), *(_signature(text, places[at_most(size)].tolist()) for size in (block, 2 * block))])


def edit_distance(a: str, b: str) -> int:
    """Insertions, deletions and replacements between two strings, a column of the table at a time as bits of a number."""
    if not a or not b:
        return len(a or b)
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = every, 0, len(a)
    for c in b:
        same = where.get(c, 0)
        vertical = same | down
        across = (((same & up) + up) ^ up) | same
        rise, fall = down | (every & ~(across | up)), up & across
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 | 1, fall << 1
        up, down = (fall | ~(vertical | rise)) & every, rise & vertical & every
    return distance


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, less by the share of characters to edit, 0 where the blocks are too different to compare."""
    if a == b:
        return 1.0
    (m, a1, a2), (n, b1, b2) = a.split(":"), b.split(":")
    pair = {int(m) == int(n): (a1, b1), int(m) == 2 * int(n): (a1, b2), 2 * int(m) == int(n): (a2, b1)}.get(True)
    return 1 - edit_distance(*pair) / max(len(pair[0]), len(pair[1]), 1) if pair else 0.0


RESULT = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
MISSING = -(1 << 63)


def _heads(keys: DataFrame, parts: int, per_part: int = 40) -> list[int]:
    """At most ``parts`` ids, descending, that start ranges of about as many rows. The first is the largest id.

    The ids are picked from a sample of bounded size; every row falls into a range whatever the sample holds.
    """
    rows, largest = keys.agg(F.count("*"), F.max("key")).first()
    if not rows:
        return []
    picked = keys.sample(min(1.0, parts * per_part / rows), seed=7).distinct().orderBy(F.desc("key")).limit(2 * parts * per_part).collect()
    step = max(1, len(picked) // parts)
    return sorted({largest, *(r[0] for r in picked[step::step])}, reverse=True)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """The fingerprint of each text, and how near it is to that of an edited text and of the next document.

    The next document is the one with the next smaller ``doc_id``; after the last comes the first. In the edited text the last third
    is replaced by the start of the next document. Rows without id come last. Rows with one id follow each other by text. Null texts
    are empty. A single document is its own next. Other columns are ignored.

    Rows are dealt by ranges of ids, so each text moves once. The first row of a range also goes to the range before it, whose last row needs it.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    keyed = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING)).alias("key"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heads = _heads(keyed.select("key"), parts)
    ascending = np.array(heads[::-1], dtype=np.int64)

    @F.pandas_udf("array<int>")
    def ranges(keys):
        at = len(heads) - 1 - np.searchsorted(ascending, keys.to_numpy(), side="left")
        first = ascending[np.minimum(len(heads) - 1 - at, len(heads) - 1)] == keys.to_numpy()
        return type(keys)([[r, (r - 1) % len(heads)] if f else [r] for r, f in zip(at.tolist(), first.tolist())])

    rows = (keyed.select("key", "doc_id", "text", F.posexplode(ranges("key")).alias("extra", "range"))
            .repartitionById(max(1, len(heads)), "range").sortWithinPartitions("range", "extra", F.desc("key"), "text"))
    return rows.select("range", "extra", "doc_id", "text").mapInArrow(_compare, f"doc_id {kind}, {RESULT}")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with the one after it. Rows are sorted; a range ends with the first row of the next, marked ``extra``."""
    before = None
    for batch in batches:
        rows = []
        for at, extra, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            if before and before[0] != at:
                before = None
            now = None if extra and not before else (at, extra, doc_id, text, fingerprint(text.encode()))
            if before:
                rows.append(_pair(before, now))
            before = None if extra else now
        names = ["doc_id", *(x.split()[0] for x in RESULT.split(", "))]
        columns = list(zip(*rows)) or [[]] * len(names)
        kinds = [batch.schema.field("doc_id").type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _pair(row: tuple, following: tuple) -> tuple:
    _, _, doc_id, text, own = row
    cut = len(text) // 3
    edited = (text[:len(text) - cut] + following[3][:cut]).encode()
    changed = fingerprint(edited)
    return doc_id, len(text), hashlib.sha256(edited).hexdigest(), own, changed, likeness(own, changed), likeness(own, following[4])
