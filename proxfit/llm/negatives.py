"""Hard-negative mining with a secondary-sort shuffle.

A hard negative of an anchor and one of its positives has another label and a score a little below
that of the positive. Scores are packed into (anchor, descending score, id) keys, dealt by anchor
and sorted within the partitions. An iterator then reads each anchor's scores from the highest down:
a positive opens a window, and negatives that fall into an open window are returned at once. So no
anchor's scores are ever held together.

What is shuffled is small: from each block of rows, an anchor gets only the scores that can be among
the first of a window. Anchors and rows meet as blocks, so that no task depends on how rows are spread.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxfit.llm.frames import settle

ANCHORS, ROWS = 16_384, 8_192  # in a block
NONE = np.iinfo(np.int64).min  # the score of a pair that does not count
LONGS = 1 << 63


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component; Python integers where doubles would round."""
    done = np.floor(vectors * scale)
    if np.abs(done).max(initial=0) < 2**53:
        return done
    return np.array([[int(x) * scale if abs(x) >= 2**53 else math.floor(x * scale) for x in v] for v in vectors.tolist()], object)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows; those that no long can hold count as the nearest long."""
    if a.dtype != object and b.dtype != object:
        if np.abs(a).sum(1).max(initial=0) * np.abs(b).max(initial=0) < 2**53:
            return (a @ b.T).astype(np.int64)
    exact = [[int(x) for x in v] for v in a.tolist()], [[int(x) for x in v] for v in b.tolist()]
    return np.array([[min(max(sum(map(int.__mul__, x, y)), 1 - LONGS), LONGS - 1) for y in exact[1]] for x in exact[0]],
                    np.int64).reshape(len(a), len(b))


def _at_most(k: int, scores: np.ndarray, least: np.ndarray, most: np.ndarray | int) -> np.ndarray:
    """Marks the scores of each row from ``least`` to ``most``; where over ``k`` are, as some equal ``least``, the lower columns of these."""
    marked = (scores >= least) & (scores <= most)
    counts = np.count_nonzero(marked, axis=1)
    for row in np.nonzero(counts > k)[0]:
        tied = np.nonzero(scores[row] == least[row])[0]
        marked[row, tied[k - counts[row] :]] = False
    return marked


def first_of_each(scores: np.ndarray, k: int) -> np.ndarray:
    """Marks the ``k`` highest scores of each row that count, ties by the lower column."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, [scores.shape[1] - k]]
    return _at_most(k, scores, np.maximum(least, NONE + 1), LONGS - 1)


def first_in_windows(scores: np.ndarray, windows: list[list[tuple[int, int]]], k: int) -> np.ndarray:
    """Marks the ``k`` highest scores in each of a row's ``windows`` (least, greatest), ties by the lower column.

    Each row is sorted once, and the windows then find their ends in it.
    """
    ordered, found, rows = np.sort(scores, axis=1), np.zeros(scores.shape, bool), np.arange(len(scores))
    for n in range(max(map(len, windows))):
        least, most = np.array([own[n] if n < len(own) else (1, 0) for own in windows], np.int64).T
        end = np.array([np.searchsorted(row, top, "right") for row, top in zip(ordered, most)])
        least = np.maximum(least, ordered[rows, np.maximum(end - k, 0)])
        found |= _at_most(k, scores, least[:, None], most[:, None])
    return found


def _bounds(score: int, low: int, high: int) -> tuple[int, int]:
    """The least and the greatest score between ``low`` and ``high`` per cent of ``score``."""
    return -(-low * score // 100), high * score // 100


def _scored(anchors: DataFrame, rows: DataFrame, keep, scale: int) -> DataFrame:
    """(anchor, score, id) of the pairs that ``keep`` marks in each pair of blocks of anchors and rows."""
    count = lambda df, size: max(1, -(-df.count() // size))
    n_left, n_right = count(anchors, ANCHORS), count(rows, ROWS)
    block = lambda n: F.array(F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    dealt = lambda df, i, j: df.withColumn("i", F.explode(i)).withColumn("j", F.explode(j)).groupBy("dims", "i", "j")

    def matrix(table: pa.Table) -> np.ndarray:
        column = table["vector"].combine_chunks()
        return whole_numbers(column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(table), -1), scale)

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list = [[], [], []]
        if len(left) and len(right):
            right = right.sort_by("id")
            own, data, ids, labels = matrix(left), matrix(right), right["id"].to_numpy(), right["label"].to_numpy()
            for at in range(0, len(left), 256):
                part = left.slice(at, 256)
                scores = inner_products(own[at : at + 256], data)
                scores[part["id"].to_numpy()[:, None] == ids] = NONE
                row, col = np.nonzero(keep(part, scores, part["label"].to_numpy()[:, None] == labels))
                for out, new in zip(found, (part["id"].to_numpy()[row], scores[row, col], ids[col])):
                    out.append(new)
        return pa.table([np.concatenate([np.zeros(0, np.int64), *x]) for x in found], names=["anchor", "score", "id"])

    return dealt(anchors, block(n_left), every(n_right)).cogroup(dealt(rows, every(n_left), block(n_right))).applyInArrow(
        meet, "anchor long, score long, id long")


def hard_negatives(vectors: DataFrame, asked: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """Hard negatives of the rows for which ``asked`` holds, the anchors.

    A row's score is its inner product with the anchor, each component x taken as
    ``floor(scale * x)``. Higher scores come first, ties by the smaller id. An anchor's positives are
    its first ``positives`` other rows with its label. For each, the first ``negatives`` rows with
    another label and a score from ``low`` to ``high`` per cent of the positive's are returned:
    (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Labels are whole numbers. Rows with a null id, label, vector or component, or one that is not
    finite, take no part. Vectors of unlike length are never compared. Rows that share an id are
    separate candidates, of which none is compared with an anchor of that id; such anchors count once.
    """
    if not 0 <= low <= high <= 100:
        raise ValueError("low and high are percentages, low not above high")
    values = vectors[f"`{vector}`"]
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    columns = {"id": vectors[f"`{vec_id}`"].cast("long"), "label": vectors[f"`{label}`"].cast("long"),
               "vector": values.cast("array<double>"), "dims": F.size(values), "asked": F.coalesce(asked, F.lit(False))}
    rows = settle(vectors.where(finite).select(*[c.alias(n) for n, c in columns.items()]).dropna(subset=["id", "label"]))
    once = rows.where("asked").groupBy("id").agg(F.min(F.struct("label", "vector", "dims")).alias("r")).select(F.col("id").alias("id"), "r.*")
    anchors, rows = settle(once), rows.drop("asked")

    def alike(part: pa.Table, scores: np.ndarray, same: np.ndarray) -> np.ndarray:
        return first_of_each(np.where(same, scores, NONE), positives)

    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    opened = settle(_scored(anchors, rows, alike, scale).withColumn("n", F.row_number().over(order)).where(
        F.col("n") <= positives).drop("n"))
    scores = opened.groupBy("anchor").agg(F.sort_array(F.collect_set("score")).alias("scores"))
    waiting = settle(anchors.join(scores, anchors["id"] == scores["anchor"]).drop("anchor"))

    def in_window(part: pa.Table, scores: np.ndarray, same: np.ndarray) -> np.ndarray:
        windows = [[_bounds(s, low, high) for s in own] for own in part["scores"].to_pylist()]
        return first_in_windows(np.where(same, NONE, scores), windows, negatives)

    events = opened.withColumn("kind", F.lit(0)).unionByName(
        _scored(waiting, rows, in_window, scale).withColumn("kind", F.lit(1)))

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for of, score, row, kind in zip(*(batch.column(c).to_pylist() for c in ("anchor", "score", "id", "kind"))):
                if of != anchor:
                    anchor, windows = of, []
                if kind == 0:
                    windows.append([row, score, *_bounds(score, low, high), 0])
                    continue
                for window in windows:
                    if window[2] <= score <= window[3] and window[4] < negatives:
                        window[4] += 1
                        out.append((anchor, window[0], window[4], row, window[1], score))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), FOUND.types)], schema=FOUND)

    # Positives come before negatives of the same score, so that their windows are open.
    keys = events.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "kind", "id")
    return keys.mapInArrow(stream, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                                   "negative_score long")


FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("rank", pa.int32()), ("negative_id", pa.int64()),
                   ("positive_score", pa.int64()), ("negative_score", pa.int64())])
