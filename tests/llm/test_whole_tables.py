"""Operators on whole tables against plain single-machine versions of the same rules."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from lakeshore.llm import queries


@pytest.fixture(scope="module")
def tables(sf001):
    read = lambda name: pq.read_table(os.path.join(sf001, f"{name}.parquet")).to_pylist()
    return {n: read(n) for n in ("documents", "embeddings", "labels", "pages", "conversations")}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_personal_data(spark, sf001, tables):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    expected = {}
    for row in tables["documents"]:
        found = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, row["text"] or "") if ok(m[0])] for k, (p, ok) in kinds.items()}
        expected[row["doc_id"]] = (*map(len, found.values()), hashlib.sha256(",".join(sum(found.values(), [])).encode()).hexdigest())
    got = queries.personal_data(spark, sf001).collect()
    assert {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in got} == expected
    assert all(sum(x[i] for x in expected.values()) for i in range(4))


def test_duplicate_groups(spark, sf001, tables):
    def simhash(text):
        w = [x.encode() for x in words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
        h = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), seed=42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    fps = {r["doc_id"]: simhash(r["text"]) for r in tables["documents"]}
    root = {i: i for i in fps}
    for a in sorted(fps):
        for b in fps:
            if b > a and (fps[a] ^ fps[b]).bit_count() <= 2 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.duplicate_groups(spark, sf001).collect()}
    assert got == {i: (f"{fps[i]:016x}", root[i]) for i in fps}
    assert len(set(root.values())) < len(root)


def test_nearest_vectors(spark, sf001, tables):
    ids = np.array([r["vec_id"] for r in tables["embeddings"]])
    v = np.floor(np.array([r["embedding"] for r in tables["embeddings"]], dtype=float) * 256).astype(np.int64)
    expected = []
    for q in sorted(ids[ids % 50 == 0]):
        scores = v @ v[ids == q][0]
        best = sorted((-int(s), int(i)) for s, i in zip(scores, ids) if i != q)[:5]
        expected += [(int(q), rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, sf001).collect())) == expected


def test_document_fingerprints(spark, sf001, tables):
    rows = sorted(tables["documents"], key=lambda r: -r["doc_id"])
    edited = {}
    for row, following in zip(rows, rows[1:] + rows[:1]):
        text, cut = row["text"] or "", len(row["text"] or "") // 3
        edited[row["doc_id"]] = (len(text), hashlib.sha256((text[:len(text) - cut] + (following["text"] or "")[:cut]).encode()).hexdigest())
    got = queries.document_fingerprints(spark, sf001).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in got} == edited and len(got) == len(rows)
    assert np.mean([r.near_edited for r in got]) > 0.6 and np.mean([r.near_next for r in got]) < 0.1


def test_document_shards(spark, sf001, tables):
    got = {r.doc_id: r for r in queries.document_shards(spark, sf001).collect()}
    sizes, slots, of_text = Counter(), defaultdict(list), defaultdict(set)
    for row in tables["documents"]:
        data, r = (row["text"] or "").encode(), got[row["doc_id"]]
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, crc32(data), "bytes", None)
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        of_text[data].add(r.shard)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in of_text.values())


def test_source_mix(spark, sf001, tables):
    size, taken, target, of_source = Counter(), Counter(), {}, {r["doc_id"]: r["source"] for r in tables["documents"]}
    for r in tables["documents"]:
        size[r["source"]] += len(words(r["text"]))
    names = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    goal, open_, left = {}, set(names), sum(size.values())
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > 3 * size[s]}
        for s in full or open_:
            goal[s] = 3 * size[s] if full else share * weight[s]
        left -= sum(goal[s] for s in full)
        open_ = open_ - full if full else set()
    largest = max(len(words(r["text"])) for r in tables["documents"])
    for r in queries.source_mix(spark, sf001).collect():
        s = of_source[r.doc_id]
        taken[s] += r.taken
        target[s] = r.target
        assert r.source_size == size[s] and r.taken <= 3 * r["size"] and (not r["size"] or r.taken % r["size"] == 0)
    assert target == pytest.approx(goal) and all(abs(taken[s] - target[s]) <= largest for s in names)


def test_document_quality(spark, sf001, tables):
    labels = {r["doc_id"]: r["quality"] for r in tables["labels"]}
    got = queries.document_quality(spark, sf001).collect()
    assert len(got) == len(tables["documents"]) and all(r.held_out == (crc32(str(r.doc_id).encode()) % 3 == 1) for r in got)
    unseen = [(r.score, labels[r.doc_id]) for r in got if r.held_out and r.doc_id in labels]
    good, bad = [s for s, y in unseen if y], [s for s, y in unseen if not y]
    assert np.mean([g > b for g in good for b in bad]) > 0.95


def test_packed_documents(spark, sf001, tables):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {r["doc_id"]: [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2] for r in tables["documents"]}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, sf001).collect():
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == crc32(np.array(part, dtype="<u4").tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts, whole in [*((p, len(ids[i])) for i, p in pieces.items()), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
        assert at == whole if whole else at <= 4096
    assert pieces.keys() == ids.keys() and sum(map(len, ids.values())) > 0.97 * 4096 * len(sequences)


def test_page_texts(spark, sf001, tables):
    import html

    got = {r.page_id: r.text for r in queries.page_texts(spark, sf001).collect()}
    for row in tables["pages"]:
        article = re.sub(r"<[^>]*$", "", re.search(r"<article>(.*?)(</article>|$)", row["html"], re.S)[1])
        assert got[row["page_id"]] == " ".join(html.unescape(re.sub("<[^>]+>", " ", re.sub("</?b>", "", article))).split())


def test_rotated_chats(spark, sf001, tables):
    dialogues = defaultdict(list)
    for r in tables["conversations"]:
        dialogues[r["conv_id"]].append((r["turn"], r["role"], r["text"] or ""))
    got = queries.rotated_chats(spark, sf001).collect()
    assert len(got) == sum(len({t[1] for t in d} - {"system"}) for d in dialogues.values())
    for r in got:
        turns = sorted(dialogues[r.conv_id])
        assert [m.content for m in r.messages] == [t[2] for t in turns]
        learnt = [r.rendered[s.start:s.end] for s in r.loss_spans]
        assert learnt == [f"{t[2]}<|im_end|>\n" for t in turns if t[1] == r.perspective]


def test_pattern_packed_documents(spark, sf001, tables):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {r["doc_id"]: [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2] for r in tables["documents"]}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.pattern_packed_documents(spark, sf001).collect():
        assert r.ids_crc32 == crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], dtype="<u4").tobytes())
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, parts in pieces.items():
        first = (len(ids[doc_id]) - 1) % 1024 + 1
        assert sorted(parts) == [(i, max(0, first + (i - 1) * 1024), 1024 if i else first) for i in range(-(-len(ids[doc_id]) // 1024))]
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert pieces.keys() == ids.keys() and len(sequences) <= 1.01 * sum(map(len, ids.values())) / 1024


def test_vector_codes(spark, sf001, tables):
    rows = sorted(tables["embeddings"], key=lambda r: r["vec_id"])
    v = np.floor(np.array([r["embedding"] for r in rows], dtype=float) * 256).astype(np.int64).reshape(len(rows), 16, -1)
    books = v[:64].copy()

    def assign():
        distance = ((v[:, None] - books[None]) ** 2).sum(axis=3)
        return distance.argmin(axis=1), distance.min(axis=1).sum(axis=1)

    for _ in range(2):
        nearest = assign()[0]
        for part in range(16):
            for entry in {*nearest[:, part].tolist()}:
                mine = v[nearest[:, part] == entry, part]
                books[entry, part] = [int(s) // len(mine) for s in mine.sum(axis=0)]
    nearest, error = assign()
    of_label = Counter()
    for r, e in zip(rows, error):
        of_label[r["label"]] += int(e)
    digest = hashlib.sha256(",".join(str(x) for part in range(16) for entry in range(64) for x in books[entry, part]).encode()).hexdigest()
    expected = {(r["vec_id"], bytes(c.astype(np.uint8)).hex(), int(e), of_label[r["label"]], digest) for r, c, e in zip(rows, nearest, error)}
    got = queries.vector_codes(spark, sf001).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(rows)


def plain_divergence(documents):
    """Rows of the comparison of sources by its definition, with Python's integers. ``documents`` holds lang, source and text."""
    counts, found_in, expected = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in documents):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(terms)
        found_in[lang].update({*terms})
    for lang in found_in.keys() | {lang for lang, _ in counts}:
        kept = [t for t, n in found_in[lang].items() if n >= 3]
        of = {s: {t: c[t] for t in kept} for (l, s), c in counts.items() if l == lang}
        whole = {t: sum(c[t] for c in of.values()) for t in kept}
        p = {s: {t: 1 + 10 ** 9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept} for s, c in [*of.items(), (None, whole)]}
        f = lambda a, b: (a - b) * (a - b) // b
        for s in of:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in of if o != s]
            best = [(-f(p[s][t], p[None][t]), t.encode(), t) for t in kept if of[s][t] and p[s][t] > p[None][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(best)[:200])):
                expected |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return expected


def test_source_divergence(spark, sf001, tables):
    got = [tuple(r) for r in queries.source_divergence(spark, sf001).select("lang", "source", "part", "item", "value", "rank").collect()]
    assert {*got} == plain_divergence((r["lang"], r["source"], r["text"]) for r in tables["documents"]) and len({*got}) == len(got)
