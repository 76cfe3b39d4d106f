"""Packing documents into sequences of fixed length by best-fit decreasing.

A text longer than a window is first cut into full windows, which are sequences of their own. What remains is
packed: the longest pieces first, each into the open sequence with the least room that still holds it.
A segment tree over the room left, 0 to the window length, finds that sequence.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW, END_ID = 4096, 2
VOCABULARY = "word_bpe_49k.json"
#: Bytes of text packed together, on average. The last sequences of each such group are less full.
GROUP_BYTES = 32 << 20
#: Rows whose texts and ids a task holds as Python values at a time.
ROWS_AT_ONCE = 500
#: Words, and pieces of words, whose ids a task remembers at a time.
REMEMBERED = 450_000
#: Python takes these control characters for white space; the vocabulary has ids for them.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WORD = re.compile(rf"[\S{SEPARATORS}]+")
#: Words of Latin letters, whose lower case and kinds of characters are written out in the vocabulary's pattern below.
LATIN = re.compile("[\0-\u017f]+")
PIECE = re.compile("'(?:s|t|re|ve|m|ll|d)|[a-zªµºÀ-ÖØ-öø-\u017f]+|[0-9²³¹¼½¾]|[^a-zªµºÀ-ÖØ-öø-\u017f0-9²³¹¼½¾]+")

#: The vocabulary spells bytes as characters: visible ones as they are in Latin-1, the others in order from U+0100 on.
SHOWN = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


class OpenSequences:
    """Open sequences by room left. Leaves are rooms; a node tells whether any sequence below it is open."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.at[room].append(sequence)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The room and number of the tightest open sequence with room for ``size``, which is then no longer open."""
        node = size + self.leaves
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.at[room].pop()

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += by
            node >>= 1


def best_fit_decreasing(sizes: list[int], window: int = WINDOW) -> tuple[list[int], list[int]]:
    """The sequence and the offset in it of each piece. Sizes are 1 to ``window``; sequences count from 0."""
    tree, sequence, offset, used = OpenSequences(window), [0] * len(sizes), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, number = tree.take(sizes[i]) or (window, used)
        used = max(used, number + 1)
        sequence[i], offset[i] = number, window - room
        if room > sizes[i]:
            tree.add(room - sizes[i], number)
    return sequence, offset


class WordIds:
    """Token ids of texts as little-endian bytes.

    The vocabulary works on pieces of words: runs of letters, single digits and runs of signs, in lower case. It never joins
    characters across them. So words are cut into pieces once and remembered, and each piece is encoded once.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model, self.marks = self.tokenizer.model, [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        if any(mark in text for mark in self.marks):
            return self._whole(text)
        words = WORD.findall(text) if any(c in text for c in SEPARATORS) else text.split()
        try:
            return b"".join([self.words[w] for w in words])
        except KeyError:
            if len(self.words) > REMEMBERED:
                self.words.clear()
            if len(self.pieces) > REMEMBERED:
                self.pieces.clear()
            for w in {*words}.difference(self.words):
                self.words[w] = self._word(w)
            return b"".join([self.words[w] for w in words])

    def _word(self, word: str) -> bytes:
        if not LATIN.fullmatch(word):
            return self._whole(word)
        found = []
        for piece in PIECE.findall(word.lower()):
            ids = self.pieces.get(piece)
            if ids is None:
                ids = self.pieces[piece] = _bytes([t.id for t in self.model.tokenize(piece.encode().decode("latin-1").translate(SHOWN))])
            found.append(ids)
        return b"".join(found)

    def _whole(self, text: str) -> bytes:
        return _bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)


def _bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes() if sys.byteorder == "little" else np.array(ids, "<u4").tobytes()


@lru_cache(1)
def _word_ids(vocabulary: str) -> WordIds:
    """Kept for the next task in the same Python worker."""
    return WordIds(vocabulary)


def _short(ids: bytes) -> bytes:
    return np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def tokenized_pieces(documents: DataFrame, vocabulary_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Full windows and the rest of each document: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, and ``ids`` (little-endian, 2 bytes each) if asked for."""
    path = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as f:
        vocabulary = documents.sparkSession.sparkContext.broadcast(f.read())
    kind = documents.schema["doc_id"].dataType.simpleString()
    names = ["start", "length", "ids_crc32", "doc_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids_of = _word_ids(vocabulary.value)
        end = END_ID.to_bytes(4, "little")
        for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, max(len(whole), 1), ROWS_AT_ONCE)):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = ids_of(text or "") + end
                for at in range(0, len(ids), 4 * WINDOW):
                    piece = ids[at:at + 4 * WINDOW]
                    rows.append((doc_id, at // 4, len(piece) // 4, crc32(piece), len(ids) // 4, *[_short(piece)] * with_ids))
            kinds = [batch.schema.field("doc_id").type, *[pa.int64()] * 4, *[pa.binary()] * with_ids]
            columns = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", *names, *["ids"] * with_ids])

    schema = ", ".join([f"doc_id {kind}", *(f"{n} long" for n in names), *["ids binary"] * with_ids])
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def pack_documents(documents: DataFrame, vocabulary_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Where each piece of each document lies: its ``start`` and ``length`` in the document, its ``sequence_id`` and the ``offset`` there.

    Sequences hold at most 4,096 ids. Each document's ids end with id 2, so a null or empty text is that id alone. Every row is packed, repeated rows and null ids
    included. With ``with_ids`` the pieces carry their ids. Other columns are ignored.

    Pieces are packed in groups of bounded size, dealt by what they hold, so groups are packed at the same time and no piece waits for all others.
    """
    pieces = tokenized_pieces(documents, vocabulary_dir, with_ids)
    groups = (documents.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0) // GROUP_BYTES + 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit_decreasing(group["length"].tolist())
        first = int(group["group"].iloc[0]) << 32
        return group.drop(columns="group").assign(sequence_id=[first + s for s in sequence], offset=offset)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    # The row's place in its partition also spreads copies.
    spread = F.pmod(F.xxhash64("doc_id", "start", F.monotonically_increasing_id()), F.lit(groups))
    return pieces.withColumn("group", spread).repartition(groups, "group").groupBy("group").applyInPandas(pack, f"{columns}, sequence_id long, offset long")
