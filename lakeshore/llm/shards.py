"""Shards of near equal bytes that keep equal texts together: a minimax contiguous partition.

Groups of equal texts are put in the order of a hash. The smallest capacity for which filling shard after
shard works is found by binary search, and the order is cut where those shards end. The
search runs on sums over hash ranges; only ranges in which a shard ends are split further, until each is one group.
The result is that of a search over all groups, and the sums fit any machine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import numbered, staged

SPLIT_BITS = 12


@dataclass(frozen=True, order=True)
class Range:
    """All groups whose hash starts with ``prefix``, of ``bits`` bits."""

    first: int
    prefix: int
    bits: int
    size: int
    groups: int


def fill(sizes: np.ndarray, capacity: int, shards: int) -> tuple[bool, list[int]]:
    """Whether ``sizes`` in this order fit into shards of that capacity, and the index at which each shard but the first starts."""
    ends, at, starts = np.cumsum(sizes), 0, []
    for _ in range(shards):
        before = int(ends[at - 1]) if at else 0
        upto = int(np.searchsorted(ends, before + capacity, side="right"))
        if upto == len(ends):
            return True, starts
        starts.append(upto)
        if upto == at:
            break
        at = upto
    return False, starts


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    low, high = max(int(sizes.max()), -(-int(sizes.sum()) // shards)), int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fill(sizes, middle, shards)[0] else (middle + 1, high)
    return low


def _ranges(groups: DataFrame, bits: int, within: list[Range]) -> list[Range]:
    if within:
        old = within[0].bits
        groups = groups.filter(F.shiftright("hash", 64 - old).isin([r.prefix for r in within]))
    found = groups.groupBy(F.shiftright("hash", 64 - bits).alias("p")).agg(F.sum("size"), F.count("*")).collect()
    return [Range(p << (64 - bits), p, bits, int(size), n) for p, size, n in found]


def cuts(groups: DataFrame, shards: int) -> list[int]:
    """The hashes at which shards 1, 2, ... start. ``groups`` has ``hash`` and ``size``, one row for each hash."""
    ranges = sorted(_ranges(groups, SPLIT_BITS, []))
    while ranges:
        sizes = np.array([r.size for r in ranges], dtype=np.int64)
        capacity = smallest_capacity(sizes, shards)
        starts = fill(sizes, capacity, shards)[1]
        # One byte less must fail with single groups at all ends, or a finer cut could do better.
        ends = {*starts, *fill(sizes, capacity - 1, shards)[1]}
        coarse = [ranges[i] for i in ends if ranges[i].groups > 1]
        if not coarse:
            return [ranges[i].first for i in starts]
        bits = min(r.bits for r in coarse)
        coarse = [r for r in coarse if r.bits == bits]
        ranges = sorted({*ranges} - {*coarse} | {*_ranges(groups, min(64, bits + SPLIT_BITS), coarse)})
    return []


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """The place of each document: ``doc_id``, ``size`` (UTF-8 bytes of the text and 1), ``text_crc32``, ``shard`` and ``slot``.

    Equal texts share a shard, and the largest shard is as small as that allows. A group of copies larger than
    an even share gets a shard to itself, and the rest is dealt evenly over the others. Slots count from 0 without gaps.
    Null texts count as empty. Rows with equal or null ids are placed by their text like any other. Fewer groups than
    shards leave shards empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                   F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("hash")), "shard_rows")
    groups = staged(rows.groupBy("hash").agg(F.sum("size").alias("size")), "shard_groups")
    left, alone = groups.agg(F.sum("size")).first()[0] or 0, []
    for h, size in groups.orderBy(F.desc("size"), "hash").limit(shards).collect():
        if size * (shards - len(alone)) <= left:
            break
        if shards - len(alone) == 1:
            break
        alone.append(h)
        left -= size
    rest = groups.filter(~F.col("hash").isin(alone)) if alone else groups
    shard = _place(cuts(rest, shards - len(alone)), alone, shards)
    return numbered(rows.withColumn("shard", shard), ["shard"], ["doc_id", "hash", "size"]).drop("hash")


def _place(starts: list[int], alone: list[int], shards: int) -> Column:
    shard = F.lit(0)
    for start in starts:
        shard = shard + (F.col("hash") >= start).cast("int")
    for i, h in enumerate(alone):
        shard = F.when(F.col("hash") == h, shards - 1 - i).otherwise(shard)
    return shard.cast("int")
