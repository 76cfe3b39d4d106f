"""How the sources of a language differ in their words.

Each task folds whole documents into stripes: for each term, the documents and occurrences it has in each source. Stripes that no longer fit are
written out; Spark merges them by term. The merged stripes give the frequencies of a term in all sources at once, and
so the divergences between them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import staged

LEAST_DOCUMENTS, TOP_TERMS, UNIT = 3, 200, 1_000_000_000
#: Stripes a task holds at a time, and entries of merged stripes compared together.
STRIPES, BLOCK_ENTRIES = 200_000, 500_000

#: ASCII letters in lower case; all other ASCII characters separate terms.
LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def term_counts(text: str, size: int = 1 << 20) -> Counter[bytes]:
    """Occurrences of each term of a text: runs of letters and of characters beyond ASCII. Long texts are read in blocks."""
    data, found, start = text.encode().translate(LETTERS), Counter(), 0
    while start < len(data):
        end = data.find(b" ", start + size)
        end = len(data) if end < 0 else end
        found.update(data[start:end].split())
        start = end
    return found


def term_stripes(documents: DataFrame, most: int = STRIPES) -> DataFrame:
    """Partial stripes of ``documents`` (``lang``, ``source``, ``text``), a row for each source: ``lang``, ``term``, ``source``, ``documents``, ``n``."""
    names = ["lang", "term", "source", "documents", "n"]

    def rows(stripes: dict[str, dict[bytes, dict[str, list[int]]]]) -> Iterator[pa.RecordBatch]:
        for lang, terms in stripes.items():
            flat = [(term, source, *counts) for term, stripe in terms.items() for source, counts in stripe.items()]
            for at in range(0, len(flat), 50_000):
                term, source, found, n = zip(*flat[at:at + 50_000])
                yield pa.record_batch([pa.array([lang] * len(term)), pa.array(term, pa.binary()).cast(pa.string()), pa.array(source), pa.array(found), pa.array(n)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes, held = {}, 0
        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
                terms = stripes.setdefault(lang, {})
                held -= len(terms)
                for term, n in term_counts(text).items():
                    stripe = terms.get(term)
                    if stripe is None:
                        terms[term] = {source: [1, n]}
                    elif source in stripe:
                        counts = stripe[source]
                        counts[0] += 1
                        counts[1] += n
                    else:
                        stripe[source] = [1, n]
                held += len(terms)
                if held > most:
                    yield from rows(stripes)
                    stripes, held = {}, 0
        yield from rows(stripes)

    return documents.select("lang", "source", "text").mapInArrow(run, "lang string, term string, source string, documents long, n long")


def share(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 1) / (total + terms)), by long division so that no step leaves 64 bits."""
    whole, rest = np.divmod(count + 1, total + terms)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + terms)
        whole = whole * 1000 + digits
    return whole + 1


def _divergences(top: int):
    """Compares the sources of a language on one block of its terms."""
    def run(key: tuple, entries: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values("source")
        sources, total, kept = groups["source"].to_numpy(object), groups["total"].to_numpy(np.int64), int(groups["terms"].iloc[0])
        number, terms = pd.factorize(entries["term"])
        place = pd.Index(sources).get_indexer(entries["source"])
        order = np.argsort(number, kind="stable")
        number, place, n = number[order], place[order], entries["n"].to_numpy(np.int64)[order]
        pairs, found = np.zeros((len(sources), len(sources)), np.int64), []
        rows = max(1, BLOCK_ENTRIES // len(sources))
        for at in range(0, len(terms), rows):
            low, high = np.searchsorted(number, [at, at + rows])
            counts = np.zeros((min(rows, len(terms) - at), len(sources)), np.int64)
            counts[number[low:high] - at, place[low:high]] = n[low:high]
            p = share(counts, total, kept)
            for i in range(len(sources)):
                pairs[i] += ((p[:, i:i + 1] - p) ** 2 // p).sum(axis=0)
            q = share(counts.sum(axis=1), total.sum(), kept)[:, None]
            row, source = np.nonzero((counts > 0) & (p > q))
            value = (p[row, source] - q[row, 0]) ** 2 // q[row, 0]
            found.append(pd.DataFrame({"source": sources[source], "item": terms.to_numpy(object)[at + row], "value": value}))
        first, second = np.nonzero(~np.eye(len(sources), dtype=bool))
        result = [pd.DataFrame({"source": sources[first], "part": "pair", "item": sources[second], "value": pairs[first, second]})]
        if found:
            # Terms that are not among the first here cannot be among the first of all.
            best = pd.concat(found).sort_values(["value", "item"], ascending=[False, True]).groupby("source", sort=False).head(top)
            result.append(best.assign(part="term"))
        return pd.concat(result).assign(lang=key[0])[["lang", "source", "part", "item", "value"]]

    return run


def compare_sources(documents: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Divergence of each source of a language from the others, and the terms that set it apart: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Terms count if at least ``least`` documents of the language have them. In part ``pair``, ``item`` is another source and ``value`` the sum of
    (p - q)^2 / q over all terms, where p and q are the term's smoothed frequencies in 10^9 words. In part ``term``, ``item`` is one of the ``top`` terms that
    are more frequent in the source than in the language, ranked by the same measure against the language.

    Null languages, sources and texts count as empty. A source without terms is compared like any other; repeated rows are documents of their
    own. Other columns are ignored. An empty table has no rows.
    """
    read = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    merged = (term_stripes(read).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))
              .groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("sources")))
    stripes = staged(merged.filter(F.col("documents") >= least).select("lang", "term", "sources"), "term_stripes")
    entries = stripes.select("lang", "term", F.inline("sources"))
    terms = stripes.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = (read.select("lang", "source").distinct().join(entries.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(terms, "lang", "left").fillna(0, ["total", "terms"]))
    blocks = entries.count() // BLOCK_ENTRIES + 1
    found = (entries.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int")).groupBy("lang", "block")
             .cogroup(groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1).cast("int")))).groupBy("lang", "block"))
             .applyInPandas(_divergences(top), "lang string, source string, part string, item string, value long"))
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", rank).filter((F.col("part") == "pair") | (F.col("rank") <= top))
