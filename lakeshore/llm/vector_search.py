"""Exact top-k search by inner product with MaxScore.

A vector is a document whose terms are its components. A term's contribution to a score has a least and a
greatest value in a shard. The terms whose greatest contributions together cannot lift a document into the top k are
non-essential: the essential ones are added up for all documents, and the others only for those that are still competitive.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS, QUERY_ROWS = 16_384, 2_048


def top_k(query: np.ndarray, vectors: np.ndarray, least: np.ndarray, greatest: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``vectors`` with the k highest scores, ties to the earlier row, and the scores.

    ``least`` and ``greatest`` bound each component over all rows; rows in ``own`` are no candidates.
    """
    low, high = np.minimum(query * least, query * greatest), np.maximum(query * least, query * greatest)
    order = np.argsort(low - high, kind="stable")
    gain = np.concatenate([np.cumsum((high - low)[order][::-1])[::-1], [0]])  # what the terms from each on can add at most
    floor = int(low.sum())
    rows = np.arange(len(vectors))
    # A first threshold: the scores of a few rows.
    few = vectors[:64 * k] @ query
    few[own[own < len(few)]] = floor - 1
    entry = int(np.partition(few, -k)[-k]) if len(few) >= k else floor - 1
    essential = int(np.argmax(floor + gain < entry)) if (floor + gain < entry).any() else len(query)
    scores = vectors[:, order[:essential]] @ query[order[:essential]] + int(low[order[essential:]].sum())
    at = essential
    while at < len(query):
        competitive = scores + gain[at] >= entry
        rows, scores = rows[competitive], scores[competitive]
        step = order[at:at + 8]
        scores = scores + vectors[rows][:, step] @ query[step] - int(low[step].sum())
        at += 8
    keep = ~np.isin(rows, own)
    rows, scores = rows[keep], scores[keep]
    best = np.lexsort((rows, -scores))[:k]
    return rows[best], scores[best]


def _search(k: int):
    def run(shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(queries):
            shard = shard.sort_values("vec_id", kind="stable")
            ids, width = shard["vec_id"].to_numpy(), max(map(len, [*shard["v"], *queries["v"]]))
            vectors = np.array([np.pad(v, (0, width - len(v))) for v in shard["v"]], dtype=np.int64).reshape(len(shard), width)
            least, greatest = vectors.min(axis=0), vectors.max(axis=0)
            for query_id, v in zip(queries["vec_id"], queries["v"]):
                own = np.flatnonzero(ids == query_id)
                rows, scores = top_k(np.pad(v, (0, width - len(v))).astype(np.int64), vectors, least, greatest, own, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return run


def nearest_by_score(embeddings: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest scores of each vector whose id is divisible by ``every``: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    A component x counts as floor(``scale`` * x), and the score is the inner product. Ties go to the smaller id. A vector is no match for itself.
    Vectors without id, null vectors and those with null or non-finite components take no part. Of rows that repeat an id, the one with the smallest vector
    counts. Shorter vectors count as filled up with zeros. Scores must fit 64 bits.

    Vectors are dealt into shards and queries into blocks, both of bounded size; each block meets each shard once.
    """
    x = F.col("embedding")
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    vectors = (embeddings.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & x.isNotNull() & sound)
               .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("v"))
               .groupBy("vec_id").agg(F.min("v").alias("v")))
    rows = embeddings.count()
    shards, blocks = rows // SHARD_ROWS + 1, rows // every // QUERY_ROWS + 1
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    stored = vectors.withColumn("shard", deal(shards)).withColumn("block", numbers(blocks))
    asked = vectors.filter(F.col("vec_id") % every == 0).withColumn("block", deal(blocks)).withColumn("shard", numbers(shards))
    found = (stored.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInPandas(_search(k), "query_id long, vec_id long, score long"))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
