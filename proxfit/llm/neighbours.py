"""Nearest neighbours by cross-polytope hashing.

Each table rotates unit vectors with three rounds of random signs and a fast Hadamard transform
and hashes a vector to the signed axis nearest to it. A query looks into the buckets of its
``probes`` nearest axes in every table, and what it finds there is ranked by exact distance.

Buckets are cut into blocks of bounded size, so that a large bucket takes more tasks, not longer ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxfit.llm.frames import settle

BLOCK = 8192


def usable(vector: Column) -> Column:
    """Whether a vector is neither null, empty nor zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotate(units: np.ndarray, table: int) -> np.ndarray:
    """The pseudo-random rotation of ``table``, with zeros added up to a power of two."""
    n, dims = units.shape
    size = 1 << max(dims - 1, 1).bit_length()
    out = np.zeros((n, size), np.float32)
    out[:, :dims] = units
    signs = np.random.default_rng([table, size]).choice(np.array([-1, 1], np.float32), (3, size))
    for flip in signs:
        out *= flip
        half = 1
        while half < size:
            pairs = out.reshape(n, -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, size)
            half *= 2
        out /= np.sqrt(size)
    return out


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """For each vector its ``probes`` nearest signed axes, nearest first; axis i is i or, negated, size + i."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = rotate(units, table)
    both = np.concatenate([-turned, turned], 1)  # ascending order puts the nearest axes first
    return np.argsort(both, axis=1, kind="stable")[:, :probes]


def _search(queries: DataFrame, rows: DataFrame, k: int, tables: list[int], probes: int) -> DataFrame:
    """(query_id, vec_id, score): the ``k`` nearest rows of each probed bucket block."""
    bucket = ["dims", "tab", "axis"]
    size = F.count(F.lit(1))

    def vectors(batches: Iterator[pd.DataFrame], count: int) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, part in batch.groupby(batch["vector"].map(len)):
                data = np.stack(part["vector"].to_numpy()).astype(np.float64)
                for table in tables:
                    axes = nearest_axes(data, table, count)
                    again = np.repeat(np.arange(len(part)), axes.shape[1])
                    yield pd.DataFrame({"id": part["id"].to_numpy()[again], "dims": dims, "tab": table,
                                        "axis": axes.reshape(-1), "vector": part["vector"].to_numpy()[again]})

    schema = f"id long, dims int, tab int, axis int, vector {rows.schema['vector'].dataType.simpleString()}"
    left = queries.mapInPandas(lambda b: vectors(b, probes), schema)
    right = rows.mapInPandas(lambda b: vectors(b, 1), schema)
    # One row per bucket: at most 2 x dimensions x tables.
    blocks = lambda side, name: side.groupBy(*bucket).agg(F.ceil(size / BLOCK).cast("int").alias(name))
    cuts = F.broadcast(settle(blocks(left, "left_blocks").join(blocks(right, "right_blocks"), bucket)))
    one = lambda n: F.array(F.pmod(F.xxhash64("id"), F.col(n)).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)

    def dealt(side: DataFrame, i: Column, j: Column) -> DataFrame:
        cut = side.join(cuts, bucket).withColumn("i", F.explode(i)).withColumn("j", F.explode(j))
        return cut.select(*bucket, "i", "j", "id", "vector")

    def nearest(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            data, ids = np.stack(rows["vector"].to_numpy()).astype(np.float64), rows["id"].to_numpy()
            norms = (data**2).sum(1)
            for at in range(0, len(queries), 256):
                part = queries.iloc[at : at + 256]
                asked = np.stack(part["vector"].to_numpy()).astype(np.float64)
                near = norms - 2 * asked @ data.T  # squared distance less the query's own norm
                near[part["id"].to_numpy()[:, None] == ids] = np.inf
                least = np.partition(near, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                slack = 1e-9 * (1 + norms.max() + (asked**2).sum(1))  # rounding must not decide between ties
                for q, vector, row, limit in zip(part["id"], asked, near, least + slack):
                    of = np.nonzero((row <= limit) & (row < np.inf))[0]
                    score = np.sqrt(((data[of] - vector) ** 2).sum(1))
                    best = np.lexsort((ids[of], score))[:k]
                    out.append(pd.DataFrame({"query_id": q, "vec_id": ids[of][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    key = [*bucket, "i", "j"]
    found = dealt(left, one("left_blocks"), every("right_blocks")).groupBy(*key).cogroup(
        dealt(right, every("left_blocks"), one("right_blocks")).groupBy(*key))
    return found.applyInPandas(nearest, "query_id long, vec_id long, score double")


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 10, tables: int = 12, probes: int = 8,
                       vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for each query, by Euclidean distance.

    A query is not its own neighbour. Ties go to the smaller id. Vectors that are null, empty,
    zero or not finite take no part, and vectors of unlike length are never compared. A query for
    which the probed buckets hold fewer than ``k`` others looks into all buckets of one table,
    which hold every row once; so ``k`` are always found where the table has them.
    """
    clean = lambda df: df.select(df[f"`{vec_id}`"].cast("long").alias("id"), df[f"`{vector}`"].alias("vector")).where(
        usable(F.col("vector")) & F.col("id").isNotNull())
    # Of equal vectors only those with the k + 1 smallest ids can be among a query's k nearest.
    copies = Window.partitionBy("vector").orderBy("id")
    rows = settle(clean(vectors).withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1).drop("n"))
    asked = settle(clean(queries))
    found = settle(_search(asked, rows, k, list(range(tables)), probes).distinct())
    enough = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    short = settle(asked.join(enough, asked["id"] == enough["query_id"], "left_anti"))
    if not short.isEmpty():
        found = found.unionByName(_search(short, rows, k, [0], 1 << 30)).distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
