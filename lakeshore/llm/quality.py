"""Quality of documents by a generalised additive model with pairwise interactions.

Boosting goes round the features; each turn fits a shallow tree to one of them and adds it to that feature's
table of one value a bin. Then the pairs with the most left to explain get tables of their own in the same way. A score is the sum of the
table entries a document falls into, so each part of it can be read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import staged

FEATURES = ("log_bytes", "log_words", "word_length", "longest_word", "upper", "digits", "beyond_ascii", "stops", "commas", "exclamations", "bars",
            "signs", "quotes_brackets", "lines", "distinct_words", "distinct_lines", "last_word", "symbol_kinds")

#: The classifier learns from at most this many labelled documents, those with the smallest hashes of their ids.
MOST_LABELLED = 40_000
BINS, PAIR_BINS, PAIRS, ROUNDS, PAIR_ROUNDS, RATE, CALM = 48, 8, 8, 120, 40, 0.1, 4.0


def _classes() -> np.ndarray:
    """For each byte, the number of its class below; 0 for others."""
    table = np.zeros(256, np.uint8)
    for i, chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", bytes(range(128, 256)), b".", b",", b"!", b"|", b"#$%&*+=@^_~<>/\\", b"\"'()[]{}`", b"\n"), 1):
        table[list(chars)] = i
    return table


CLASSES = _classes()


def features(text: str | None) -> list[float]:
    """Numbers that describe the form of a whole text, in the order of ``FEATURES``. Null counts as empty."""
    data = (text or "").encode()
    counts = np.zeros(256, np.int64)
    for at in range(0, len(data), 1 << 20):
        counts += np.bincount(np.frombuffer(data, np.uint8, min(1 << 20, len(data) - at), at), minlength=256)
    of = np.bincount(CLASSES, weights=counts, minlength=11) / max(len(data), 1)
    words, lines = data.split(), data.split(b"\n")
    n, different = max(len(words), 1), set(words)
    sample = max(different, key=len, default=b"")
    return [np.log1p(len(data)), np.log1p(len(words)), (len(data) - len(words)) / n, min(len(sample), 1000), *of[1:10], len(lines) / n,
            len(different) / n ** 0.9, len(set(lines)) / len(lines), words.count(words[-1]) / n if words else 0.0, float((counts[33:48] > 0).sum())]


@dataclass
class Model:
    """``tables[f]`` has a value for each bin of feature f; ``pair_tables`` one for each pair of coarser bins."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        for f, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[f], rows[:, f], side="right")]
        for (f, g), table in zip(self.pairs, self.pair_tables):
            total += table[np.searchsorted(self.coarse[f], rows[:, f], side="right"), np.searchsorted(self.coarse[g], rows[:, g], side="right")]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _best_cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of the last axis in two."""
    g, h = np.cumsum(slope), np.cumsum(weight)
    gain = g[:-1] ** 2 / (h[:-1] + CALM) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + CALM) - g[-1] ** 2 / (h[-1] + CALM)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A step for each bin: the bins are cut in two where that explains most, then each side again."""
    gain, cut = _best_cut(slope, weight) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(slope), -slope.sum() / (weight.sum() + CALM))
    return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The same over two features: a cut of the one, then of the other on each side."""
    best = (-1.0, np.zeros_like(slope))
    for turned in (False, True):
        g, h = (slope.T, weight.T) if turned else (slope, weight)
        for cut in range(1, len(g)):
            sides = [(g[:cut].sum(axis=0), h[:cut].sum(axis=0), cut), (g[cut:].sum(axis=0), h[cut:].sum(axis=0), len(g) - cut)]
            steps = [_tree(a, b, 1) for a, b, _ in sides]
            gain = sum(float(-(2 * a * s + (b + CALM / len(b)) * s * s).sum()) for (a, b, _), s in zip(sides, steps))
            if gain > best[0]:
                table = np.concatenate([np.tile(s, (n, 1)) for s, (_, _, n) in zip(steps, sides)])
                best = (gain, table.T if turned else table)
    return best[1]


def fit(rows: np.ndarray, labels: np.ndarray) -> Model:
    """Learns from ``rows`` (one column a feature) and labels 0 and 1. Without labels every score is 0.5."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    n = rows.shape[1]
    if not len(rows):
        return Model(0.0, [np.array([])] * n, [np.zeros(1)] * n, [np.array([])] * n, [], [])
    edges, coarse = [_edges(rows[:, f], BINS) for f in range(n)], [_edges(rows[:, f], PAIR_BINS) for f in range(n)]
    model = Model(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], coarse, [], [])
    bins = [np.searchsorted(e, rows[:, f], side="right") for f, e in enumerate(edges)]
    total = np.full(len(rows), model.base)

    def left() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return p - labels, p * (1 - p)

    for _ in range(ROUNDS):
        for f in range(n):
            slope, weight = left()
            size = len(model.tables[f])
            step = RATE * _tree(np.bincount(bins[f], slope, size), np.bincount(bins[f], weight, size))
            model.tables[f] += step
            total += step[bins[f]]

    wide = [np.searchsorted(e, rows[:, f], side="right") for f, e in enumerate(coarse)]
    width = [len(e) + 1 for e in coarse]
    cell = {(f, g): wide[f] * width[g] + wide[g] for f, g in combinations(range(n), 2)}
    slope, weight = left()
    gains = {(f, g): (np.bincount(c, slope, width[f] * width[g]) ** 2 / (np.bincount(c, weight, width[f] * width[g]) + CALM)).sum() for (f, g), c in cell.items()}
    model.pairs = sorted(gains, key=lambda p: (-gains[p], p))[:PAIRS]
    model.pair_tables = [np.zeros((width[f], width[g])) for f, g in model.pairs]
    for _ in range(PAIR_ROUNDS):
        for (f, g), table in zip(model.pairs, model.pair_tables):
            slope, weight = left()
            shape = table.shape
            c = cell[f, g]
            step = RATE * _pair_tree(np.bincount(c, slope, table.size).reshape(shape), np.bincount(c, weight, table.size).reshape(shape))
            table += step
            total += step.ravel()[c]
    return model


def held_out(doc_id: Column) -> Column:
    """A third of all ids, which the classifier never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _described(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()) for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(found, pa.list_(pa.float64()))], ["doc_id", "features"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, features array<double>")


def _learn(described: DataFrame, labels: DataFrame, most: int) -> Model:
    marked = labels.select("doc_id", F.col("quality").alias("label")).filter(F.col("label").isin(0, 1))
    rows = (described.filter(~held_out(F.col("doc_id"))).join(marked, "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most).select("features", "label").toPandas())
    return fit(np.array(rows["features"].tolist(), dtype=float).reshape(len(rows), len(FEATURES)), rows["label"].to_numpy(dtype=float))


def train_quality_model(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Model:
    """A model from the labelled documents that are not held out, ``most`` at the most."""
    marked = documents.join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    return _learn(_described(marked), labels, most)


def score_quality(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on) of every document.

    Scores depend on the text alone, so equal texts have equal scores; null texts count as empty. Labels other than 0 and 1 are ignored. Without
    labels every score is 0.5. Other columns of both tables are ignored.
    """
    described = staged(_described(documents), "text_features")
    model = _learn(described, labels, most)

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows.to_numpy())) if len(rows) else [], dtype=float)

    return (described.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("features").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def good_documents(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """``documents`` without the rows whose text scores below 0.5. Columns stay as they are."""
    model = train_quality_model(documents, labels, most)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(t) for t in texts])) if len(texts) else [], dtype=float)

    return documents.filter(score("text") >= 0.5)
