"""Packing documents by length patterns whose repeat counts are fitted to the histogram of lengths.

A pattern is a few lengths that fill a sequence exactly. Non-negative least squares finds how often each pattern is
used so that together they need as many pieces of each length as there are. The counts are rounded, and what is left over
is packed by best fit, all pieces of one length at a time.

Only the histogram, one count for each length, decides. So its size and that of the plan depend on the
window alone, and one plan holds for all documents. The pieces of each length are numbered, and a piece finds its place by its number.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import numbered, staged

WINDOW, END_ID = 1024, 2
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARK = "<|endoftext|>"


def length_patterns(window: int) -> np.ndarray:
    """All ways to fill a window exactly with one to three lengths, in falling order. Absent lengths are 0."""
    first, second = np.meshgrid(np.arange(1, window + 1), np.arange(window), indexing="ij")
    third = window - first - second
    fits = (first >= second) & (second >= third) & (third >= 0)
    return np.stack([first[fits], second[fits], third[fits]], axis=1)


def fit_counts(patterns: np.ndarray, wanted: np.ndarray, rounds: int = 500) -> np.ndarray:
    """How often to use each pattern: non-negative least squares by coordinate descent.

    ``wanted[n]`` is the number of pieces of length n. A piece missed or invented weighs as much as it is long. Patterns without a
    common length do not disturb each other, so each round takes those whose best counts lower the error most, no two with
    a common length, and sets them all. Most patterns are never taken, which keeps rounding cheap.
    """
    size = len(wanted)
    weight = np.sqrt(np.arange(size, dtype=float))
    parts, squares = weight[patterns], weight ** 2
    norm = (parts ** 2).sum(axis=1)
    for i, j in ((0, 1), (1, 2), (0, 2)):
        norm += 2 * (patterns[:, i] == patterns[:, j]) * parts[:, i] ** 2
    counts, left = np.zeros(len(patterns)), wanted.astype(float)
    enough = 1e-8 * float(squares @ left ** 2)
    for _ in range(rounds):
        slope = (squares * left)[patterns].sum(axis=1)
        change = np.maximum(slope / norm, -counts)
        gain = change * (2 * slope - change * norm)
        first = np.argpartition(-gain, min(8 * size, len(gain) - 1))[:8 * size]
        first = first[np.argsort(-gain[first], kind="stable")]
        best = np.full(size, len(first))
        for place in patterns[first].T:
            np.minimum.at(best, place, np.arange(len(first)))
        best[0] = len(first)
        taken = first[((best[patterns[first]] == np.arange(len(first))[:, None]) | (patterns[first] == 0)).all(axis=1) & (gain[first] > 0)]
        if float(gain[taken].sum()) <= enough:
            break
        counts[taken] += change[taken]
        for place in patterns[taken].T:
            np.subtract.at(left, place, change[taken])
    return counts


@dataclass(frozen=True)
class Run:
    """Where the pieces of one length from number ``first`` to ``last`` go: ``each`` of them into one sequence after the other."""

    length: int
    first: int
    last: int
    sequence: int
    each: int
    offset: int


def plan_sequences(histogram: dict[int, int], window: int = WINDOW) -> list[Run]:
    """A place for every piece of a histogram (length to count).

    Short pieces that the patterns leave over fill gaps beside long ones. So a few shares of the fitted counts are tried, and the plan
    with the fewest sequences is the result.
    """
    wanted = np.zeros(window + 1, np.int64)
    for length, count in histogram.items():
        wanted[length] = count
    patterns = length_patterns(window)
    counts = fit_counts(patterns, wanted)
    return min((_filled(patterns, share * counts, wanted.copy(), window) for share in (1.0, 0.9, 0.75, 0.5)), key=lambda plan: plan[0])[1]


def _filled(patterns: np.ndarray, counts: np.ndarray, left: np.ndarray, window: int) -> tuple[int, list[Run]]:
    """Number of sequences and plan with rounded ``counts`` of the patterns, and best fit for the pieces ``left``."""
    taken, sequences, runs = np.zeros(window + 1, np.int64), 0, []

    def put(length: int, count: int, sequence: int, each: int, offset: int) -> None:
        runs.append(Run(length, int(taken[length]), int(taken[length]) + count - 1, sequence, each, offset))
        taken[length] += count
        left[length] -= count

    for p in np.argsort(-counts, kind="stable")[:np.count_nonzero(counts >= 0.5)]:
        parts = defaultdict(int)
        for length in patterns[p][patterns[p] > 0].tolist():
            parts[length] += 1
        repeats = int(min([round(float(counts[p])), *(left[n] // each for n, each in parts.items())]))
        offset = 0
        for length, each in parts.items():
            if repeats:
                put(length, repeats * each, sequences, each, offset)
            offset += length * each
        sequences += repeats

    rooms: list[int] = []
    with_room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room: first sequence and number of sequences

    def reopen(room: int, sequence: int, count: int) -> None:
        if room and count:
            if not with_room[room]:
                insort(rooms, room)
            with_room[room].append((sequence, count))

    for length in range(window, 0, -1):
        while count := int(left[length]):
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                sequence, free = with_room[room].pop()
                if not with_room[room]:
                    rooms.pop(at)
            else:
                room, sequence, free = window, sequences, -(-count // (window // length))
                sequences += free
            each = min(room // length, count)
            full = min(free, count // each)
            put(length, full * each, sequence, each, window - room)
            reopen(room - each * length, sequence, full)
            reopen(room, sequence + full, free - full)
    return sequences, runs


@lru_cache(1)
def _encoder(ranks: str):
    """The tokenizer, kept for the next task in the same Python worker."""
    import tiktoken

    known = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=known, special_tokens={MARK: len(known)})


def tokenized_pieces(documents: DataFrame, vocabulary_dir: str | None = None, window: int = WINDOW) -> DataFrame:
    """The pieces of each document: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``. Only the first may be shorter than the window if there are more."""
    with open(os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="ascii") as f:
        ranks = documents.sparkSession.sparkContext.broadcast(f.read())
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                text = text or ""
                ids = encoder.encode(text, allowed_special="all") if MARK in text else encoder.encode_ordinary(text)
                ids = np.array([*ids, END_ID], dtype="<u4")
                ends = range((len(ids) - 1) % window + 1, len(ids) + 1, window)
                for piece, end in enumerate(ends):
                    start = max(0, end - window)
                    rows.append((doc_id, piece, start, end - start, crc32(ids[start:end].tobytes())))
            kinds = [batch.schema.field("doc_id").type, pa.int32(), *[pa.int64()] * 3]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_by_patterns(documents: DataFrame, vocabulary_dir: str | None = None, window: int = WINDOW) -> DataFrame:
    """Where each piece of each document lies: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    Sequences hold at most ``window`` ids. Each document's ids end with id 2, so a null or empty text is that id alone. Documents that fit are never
    cut; longer ones are cut into full pieces, and only the first may be shorter. Every row is packed, repeated rows and
    null ids included. Other columns are ignored.
    """
    pieces = staged(tokenized_pieces(documents, vocabulary_dir, window), "pieces")
    histogram = dict(pieces.groupBy("length").count().collect())
    plan = documents.sparkSession.createDataFrame([astuple(r) for r in plan_sequences(histogram, window)],
                                                  "length long, first long, last long, sequence long, each long, begin long")
    order = ["doc_id", "piece", "start", "ids_crc32"]
    place = (F.col("p.length") == F.col("r.length")) & F.col("slot").between(F.col("first"), F.col("last"))
    nth = F.col("slot") - F.col("first")
    # The plan's size depends on the window alone.
    return (numbered(pieces, ["length"], order).alias("p").join(F.broadcast(plan.alias("r")), place)
            .select("doc_id", "piece", "start", "p.length", "ids_crc32", (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                    (F.col("begin") + nth % F.col("each") * F.col("p.length")).alias("offset")))
