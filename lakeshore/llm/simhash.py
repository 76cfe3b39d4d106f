"""Near-duplicates by SimHash and the generalised pigeonhole principle.

Two fingerprints that differ in at most 2 of 64 bits are linked. If the bits are cut into parts with thresholds t, and
the sum of all t + 1 is 3, then in at least one part such a pair differs by no more than that part's threshold (a threshold of -1 leaves
a part out). Bits that go together share a part, and the thresholds are those with the fewest expected candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import staged
from lakeshore.llm.components import components

BITS, DISTANCE, SHINGLE, SEED = 64, 2, 3, 42
WHITE = b" \t\n\x0b\x0c\r"

#: For each byte, its bits in eight lanes of one byte, so that up to 255 rows can be added at once.
LANES = np.ascontiguousarray(np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")).view("<u8")[:, 0]


def _blocks(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of ``text`` in blocks, so that long texts need no more memory than a block."""
    start = 0
    while start < len(text):
        end = start + size
        while end < len(text) and text[end] not in WHITE:
            end += 1
        yield text[start:end].split()
        start = end


def _hashes(words: list[bytes]) -> np.ndarray:
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(SHINGLE, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    pairs = zip(starts[: len(words) - width].tolist(), ends[width:].tolist())
    return np.array([digest(joined[a:b], SEED) for a, b in pairs], dtype="<u8")


def simhash(text: bytes | None) -> int:
    """Majority of each bit over the XXH64 of all 3-word shingles, lower-cased in ASCII, as a signed number.

    Shorter texts are one shingle. Null, empty and blank texts give 0.
    """
    counts, total, carried = np.zeros(BITS, np.int64), 0, []
    for words in _blocks((text or b"").lower()):
        words = carried + words
        if len(words) >= SHINGLE:
            h = _hashes(words)
            counts, total = counts + _bit_counts(h), total + len(h)
            words = words[1 - SHINGLE:]
        carried = words
    if not total and carried:
        h = _hashes(carried)
        counts, total = _bit_counts(h), 1
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        lanes = LANES[hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8)]
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
        counts += sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return counts


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = [simhash(t) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(fp, pa.int64())], ["doc_id", "fp"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fp long")


def _together(fps: DataFrame) -> np.ndarray:
    """Correlation of each pair of bits over all fingerprints."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            fp = np.asarray(batch["fp"]).astype("<i8")
            bits = np.unpackbits(fp.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            n, both = n + len(bits), both + bits.T @ bits
        yield pa.record_batch([pa.array([[n, *both.ravel().astype(np.int64).tolist()]], pa.list_(pa.int64()))], ["sums"])

    rows = (fps.select("fp").mapInArrow(run, "sums array<long>").select(F.posexplode("sums").alias("at", "n"))
            .groupBy("at").agg(F.sum("n").alias("n")).collect())
    sums = np.zeros(1 + BITS * BITS)
    for at, n in rows:
        sums[at] = n
    both = sums[1:].reshape(BITS, BITS) / max(sums[0], 1)
    ones = np.diag(both)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    return np.abs((both - np.outer(ones, ones)) / np.outer(spread, spread))


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of near equal size; each grows by the bit that goes best with those it has."""
    free, groups = set(range(BITS)), []
    for i in range(parts):
        size = len(free) // (parts - i)
        left = sorted(free)
        pair = np.array([[correlation[a, b] if a != b else -1 for b in left] for a in left])
        group = [left[pair.max(axis=1).argmax()]]
        while len(group) < size:
            rest = sorted(free - {*group})
            group.append(rest[correlation[np.ix_(rest, group)].sum(axis=1).argmax()])
        groups.append(sorted(group))
        free -= {*group}
    return groups


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: list[int], most: int) -> list[int]:
    return [_signed(c) for n in range(most + 1) for c in combinations(bits, n)]


def thresholds(costs: list[list[float]], distance: int = DISTANCE) -> tuple[float, list[int]]:
    """The cheapest thresholds, one a part, whose sum of t + 1 is ``distance + 1``; ``costs[part][t + 1]`` is what t costs there."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for steps in range(distance + 2 - used):
                new = (total + cost[steps], [*chosen, steps - 1])
                if used + steps not in reached or new < reached[used + steps]:
                    reached[used + steps] = new
        best = reached
    return best[distance + 1]


def _keys(layout: list[list[int]], most: list[int], flips: bool) -> Column:
    """For each part in use, the fingerprint's bits there; with ``flips`` also all values within the part's threshold."""
    def of(part: int, bits: list[int], t: int) -> Column:
        own = F.col("fp").bitwiseAND(F.lit(_signed(bits)))
        changes = F.array(*map(F.lit, _flips(bits, t if flips else 0)))
        return F.transform(changes, lambda x: F.struct(F.lit(part).alias("part"), own.bitwiseXOR(x).alias("bits")))

    return F.inline(F.concat(*[of(i, bits, t) for i, (bits, t) in enumerate(zip(layout, most)) if t >= 0]))


def plan_search(fps: DataFrame, part_counts: tuple[int, ...] = (2, 3)) -> tuple[list[list[int]], list[int]]:
    """Parts and thresholds with the fewest expected keys and candidates, counted over all fingerprints.

    Pairs that agree in a part are counted; for a threshold above 0 that count grows as it would if bits differed independently.
    """
    correlation = _together(fps)
    layouts = [group_bits(correlation, n) for n in part_counts]
    every = [bits for layout in layouts for bits in layout]
    equal = dict(fps.select(_keys(every, [0] * len(every), False)).groupBy("part", "bits").count()
                 .groupBy("part").agg(F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2)).collect())
    rows = fps.count()
    plans, at = [], 0
    for layout in layouts:
        costs = []
        for bits in layout:
            pairs = max(equal.get(at, 0.0), rows * rows / 2 / 2 ** len(bits))
            keys = [len(_flips(bits, t)) for t in range(DISTANCE + 1)]
            costs.append([0.0, *(rows * (k + 1) + pairs * k for k in keys)])
            at += 1
        cost, most = thresholds(costs)
        plans.append((cost, layout, most))
    return min(plans)[1:]


def links(fps: DataFrame, crowd: int = 5_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``fp``) within 2 bits of each other.

    Candidates from all parts are compared in full. Where more than ``crowd`` fingerprints agree in a part, comparing them all
    would grow with the square of their number. Two fingerprints are within 2 bits exactly if one value is within 1 bit of both, so those who
    meet in a crowded part are linked through such values instead, each of which has at most 65 fingerprints around it.
    """
    layout, most = plan_search(fps)
    own = fps.select("fp", _keys(layout, most, False))
    probes = fps.select("fp", _keys(layout, most, True))
    crowded = own.groupBy("part", "bits").count().filter(F.col("count") > crowd).select("part", "bits")
    probes_near = probes.join(crowded, ["part", "bits"], "left_anti").withColumnRenamed("fp", "a")
    pairs = (own.withColumnRenamed("fp", "b").join(probes_near, ["part", "bits"])
             .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE)).select("a", "b"))
    flips = F.array(*[F.lit(x) for x in _flips(list(range(BITS)), 1)])
    around = (probes.join(crowded, ["part", "bits"], "left_semi").select("fp").distinct()
              .select("fp", F.explode(F.transform(flips, lambda x: F.col("fp").bitwiseXOR(x))).alias("middle"))
              .groupBy("middle").agg(F.collect_set("fp").alias("near")).filter(F.size("near") > 1)
              .select(F.array_min("near").alias("a"), F.explode("near").alias("b")).filter("a != b"))
    return pairs.unionByName(around)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id among all documents it is linked to.

    Links join documents over any number of steps. Documents without words have fingerprint zero and are linked like others.
    Each row has a result, so equal rows have equal results. A null id is never a component's id unless
    no document there has one. Other columns are ignored.
    """
    rows = staged(fingerprints(documents), "fingerprints")
    distinct = staged(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    roots = components(links(distinct.select("fp")))
    found = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    ids = found.groupBy("root").agg(F.min("first").alias("component_id"))
    return (rows.join(found.join(ids, "root").select("fp", "component_id"), "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each group of near-duplicates: the one with the smallest id.

    Of several rows with that id one stays. Rows without id cannot be told apart by it and stay as they are.
    """
    kept = near_duplicates(documents).filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    named = documents.join(kept, "doc_id", "left_semi")
    return named.dropDuplicates(["doc_id"]).unionByName(documents.filter(F.col("doc_id").isNull()))
