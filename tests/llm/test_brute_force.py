"""Building blocks of the operators against plain versions that try everything. All inputs are random."""

import random
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest

from lakeshore.llm import packing, piecewise, quality, shards, simhash
from lakeshore.llm.components import components


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_fingerprint(text):
    """Each place's hash is a sum over the 8 bytes up to it; chunks end where it is small."""
    hashes = []
    for i in range(len(text)):
        h = sum(text[i - j] * pow(0x01000193, j, 1 << 32) for j in range(min(i + 1, 8))) % (1 << 32)
        h = h * 0x9E3779B1 % (1 << 32)
        hashes.append((h ^ h >> 15) * 0x85EBCA77 % (1 << 32))
    ends = lambda block: [i + 1 for i, h in enumerate(hashes) if h < (1 << 32) // block - 1]
    block = 3
    while len(ends(block)) > 64:
        block *= 2

    def signature(size):
        cuts = [0, *(e for e in ends(size) if e < len(text)), len(text)]
        return "".join(piecewise.LETTERS[crc32(text[a:b]) & 63] for a, b in zip(cuts, cuts[1:]) if text)

    return f"{block}:{signature(block)}:{signature(2 * block)}"


def test_fingerprints_and_their_distance():
    pick = random.Random(1)
    for n in (0, 1, 2, 9, 60, 61, 200):
        a, b = ("".join(pick.choices("abcd", k=pick.randint(max(n - 3, 0), n))) for _ in "ab")
        assert piecewise.edit_distance(a, b) == piecewise.edit_distance(b, a) == plain_distance(a, b)
    for n in (0, 1, 7, 8, 9, 500, 5_000, 30_000):
        text = bytes(pick.choices(b"some words ", k=n))
        assert piecewise.fingerprint(text) == plain_fingerprint(text)
    a, b = piecewise.fingerprint(text), piecewise.fingerprint(text[:20_000] + bytes(pick.choices(b"other ", k=10_000)))
    if a.split(":")[0] == b.split(":")[0]:
        x, y = a.split(":")[1], b.split(":")[1]
        assert piecewise.likeness(a, b) == 1 - plain_distance(x, y) / max(len(x), len(y))


def test_largest_shard_is_as_small_as_any_cuts_allow(spark):
    pick = random.Random(2)
    for groups, parts in ((1, 3), (3, 3), (12, 4), (14, 3)):
        rows = sorted((pick.getrandbits(64) - (1 << 63), pick.choice((1, 2, 5, 40))) for _ in range(groups))
        sizes = [size for _, size in rows]
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *cut), (*cut, groups))) for n in range(parts) for cut in combinations(range(1, groups), n))
        starts = shards.cuts(spark.createDataFrame(rows, "hash long, size long"), parts)
        filled = [0] * parts
        for h, size in rows:
            filled[sum(h >= s for s in starts)] += size
        assert max(filled) == best


def test_scores_are_sums_over_tables():
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(400, 5)).round(1)
    model = quality.fit(rows, (rows[:, 0] * rows[:, 1] > rows[:, 2]).astype(float))
    assert model.pairs
    for row, score in zip(rows, model.score(rows)):
        total = model.base + sum(table[sum(e <= x for e in edges)] for x, edges, table in zip(row, model.edges, model.tables))
        for (f, g), table in zip(model.pairs, model.pair_tables):
            total += table[sum(e <= row[f] for e in model.coarse[f]), sum(e <= row[g] for e in model.coarse[g])]
        assert score == pytest.approx(1 / (1 + np.exp(-total)))


@pytest.mark.parametrize("window", [1, 7, 100, 4096])
def test_pieces_go_where_the_least_room_is(window):
    pick = random.Random(window)
    sizes = [pick.randint(1, window) for _ in range(500)]
    sequence, offset = packing.best_fit_decreasing(sizes, window)
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [r for r in rooms if r >= size]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else window) - size)
    used = [0] * (max(sequence) + 1)
    for s, o, size in sorted(zip(sequence, offset, sizes)):
        assert o == used[s]
        used[s] += size
    assert sorted(window - u for u in used) == sorted(rooms)


@pytest.mark.parametrize("crowd", [1, 5_000])
def test_crowded_parts_lose_no_link(spark, crowd):
    pick, found = random.Random(4), set()
    for _ in range(12):
        at = pick.getrandbits(64)
        for _ in range(12):
            found.add(at)
            for bit in pick.sample(range(64), pick.randint(1, 3)):
                at ^= 1 << bit
    fps = sorted(f - (1 << 64) if f >> 63 else f for f in found)
    group = {f: {f} for f in fps}
    for a, b in combinations(fps, 2):
        if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2 and group[a] is not group[b]:
            group[a] |= group[b]
            for f in group[b]:
                group[f] = group[a]
    roots = {r.node: r.root for r in components(simhash.links(spark.createDataFrame([(f,) for f in fps], "fp long"), crowd)).collect()}
    parts = {}
    for f in fps:
        parts.setdefault(roots.get(f, f), set()).add(f)
    assert sorted(map(sorted, parts.values())) == sorted(map(list, {tuple(sorted(g)) for g in group.values()}))
