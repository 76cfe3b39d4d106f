"""Compression of vectors to short codes: one byte for each part, by codebooks learnt over all vectors.

Components are small whole numbers, so a dimension has few different values. Vectors are stored in blocks with a dictionary of
the values of each dimension. To compare a block with a codebook, the squared differences of every value to all entries are
tabulated once; the distance of a part is then a sum of table rows picked by its dictionary codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import staged

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Numbers in a block of vectors, and rows whose distances are added up together.
BLOCK_CELLS, STEP_ROWS = 1 << 22, 2_048


def sound(vector: Column) -> Column:
    """Whether a vector is neither null nor holds a null or non-finite component."""
    return vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def coded_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """``vectors`` (``vec_id``, ``label``, ``v``) in blocks: ids and labels, the ``values`` of each dimension, and their ``codes`` row by row."""
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            rows = max(1, min(BLOCK_CELLS // width, 1 << 16))
            for at in range(0, len(whole), rows):
                batch = whole.slice(at, rows)
                cells = np.zeros((len(batch), width), np.int64)
                sizes = np.diff(batch["v"].offsets.to_numpy())
                cells[np.arange(width) < sizes[:, None]] = batch["v"].flatten().to_numpy()
                found = [np.unique(column, return_inverse=True) for column in cells.T]
                codes = np.stack([c for _, c in found], axis=1).astype("<u2")
                one = lambda column: pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), pa.concat_arrays([column]))
                yield pa.record_batch([one(batch["vec_id"]), one(batch["label"]), pa.array([[v.tolist() for v, _ in found]], pa.list_(pa.list_(pa.int64()))),
                                       pa.array([codes.tobytes()])], ["vec_id", "label", "values", "codes"])

    return vectors.mapInArrow(run, f"vec_id array<{kinds['vec_id']}>, label array<{kinds['label']}>, values array<array<bigint>>, codes binary")


def nearest_entries(values: list[list[int]], codes: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry nearest to each part of each row, ties to the lower index, and the squared distances. ``books`` has axes part, entry, position."""
    parts, _, span = books.shape
    nearest, error = np.zeros((len(codes), parts), np.int64), np.zeros((len(codes), parts), np.int64)
    for part, book in enumerate(books):
        tables = [(np.array(values[part * span + i], np.int64)[:, None] - book[:, i]) ** 2 for i in range(span)]
        for at in range(0, len(codes), STEP_ROWS):
            step = codes[at:at + STEP_ROWS, part * span:(part + 1) * span]
            distance = tables[0][step[:, 0]]
            for i in range(1, span):
                distance += tables[i][step[:, i]]
            best = distance.argmin(axis=1)
            nearest[at:at + STEP_ROWS, part] = best
            error[at:at + STEP_ROWS, part] = distance[np.arange(len(best)), best]
    return nearest, error


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[list[int]], np.ndarray]]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            yield row, row["values"][0].as_py(), np.frombuffer(row["codes"][0].as_py(), "<u2").reshape(-1, width)


def moved_books(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them. Entries without parts stay."""
    parts, entries, span = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One more position than the parts have: the number of parts.
        sums = np.zeros((parts, entries, span + 1), np.int64)
        for _, values, codes in _blocks(batches, parts * span):
            nearest, _ = nearest_entries(values, codes, books)
            for part in range(parts):
                sums[part, :, span] += np.bincount(nearest[:, part], minlength=entries)
                for i in range(span):
                    dimension = part * span + i
                    np.add.at(sums[part, :, i], nearest[:, part], np.array(values[dimension], np.int64)[codes[:, dimension]])
        yield pa.record_batch([pa.array([sums.ravel().tolist()], pa.list_(pa.int64()))], ["sums"])

    found = (blocks.select("values", "codes").mapInArrow(run, "sums array<bigint>").select(F.posexplode("sums").alias("at", "n"))
             .groupBy("at").agg(F.sum("n")).collect())
    sums = np.zeros(parts * entries * (span + 1), np.int64)
    for at, n in found:
        sums[at] = n
    sums = sums.reshape(parts, entries, span + 1)
    count = sums[:, :, span:]
    return np.where(count > 0, sums[:, :, :span] // np.maximum(count, 1), books)


def compress_vectors(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks they refer to (axes part, entry, position).

    The codes have ``vec_id``, ``label``, ``code`` (one byte a part) and ``error``, the squared distance to what the code stands for. A component x counts as floor(``scale`` * x).
    Codebooks start as the parts of the vectors with the smallest ids, and move to the means of their parts in each round.

    * Null vectors and those with null or non-finite components are left out. Squared distances must fit 64 bits.
    * Shorter vectors, and a width that the parts do not divide, count as filled up with zeros.
    * Repeated ids and rows are vectors of their own; null ids come last when codebooks start. With fewer vectors than ``entries``, codebooks are smaller.
    * Other columns are ignored. An empty table has no codes and empty codebooks.
    """
    kept = embeddings.filter(sound(F.col("embedding"))).select(
        "vec_id", "label", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("v"))
    longest = kept.agg(F.max(F.size("v"))).first()[0] or 1
    span = max(1, -(-longest // parts))
    first = [r.v for r in kept.orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).collect()]
    start = np.array([v + [0] * (parts * span - len(v)) for v in first], np.int64).reshape(len(first), parts, span)
    books = start.transpose(1, 0, 2)
    blocks = staged(coded_blocks(kept, parts * span), "coded_vectors")
    for _ in range(rounds if len(first) else 0):
        books = moved_books(blocks, books)
    kinds = {f.name: f.dataType.simpleString() for f in kept.schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, values, codes in _blocks(batches, parts * span):
            nearest, error = nearest_entries(values, codes, books)
            code = pa.array([r.tobytes() for r in nearest.astype(np.uint8)], pa.binary())
            yield pa.record_batch([row["vec_id"].flatten(), row["label"].flatten(), code, pa.array(error.sum(axis=1))], ["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error bigint"), books
