"""Removing lines that many documents share, with an index of line hashes kept as levelled sorted runs.

Every line is reduced to a key (white space stripped at both ends, A-Z lower-cased) and the key
to a 64-bit hash. Documents arrive in batches. For each batch the index

1. counts the documents of each hash and anti-joins the settled runs, which hold the hashes
   already known to be common, so that those are not stored again;
2. writes the remaining counts as a new run sorted by hash;
3. when a level holds ``fanout`` runs, merges them into one run of the next level, and moves
   hashes that have reached the limit to a settled run.

All of it is DataFrame functions, and no line is shuffled as text. Two different keys share a
hash with a chance of 2^-64, so among 10^12 lines and 10^8 common ones about five lines are
expected to be taken for common by mistake.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxfit.llm.frames import packed, stored

WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineRuns:
    """Document counts of line hashes as sorted runs on levels, merged ``fanout`` at a time."""

    def __init__(self, min_docs: int, fanout: int = 2):
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[DataFrame]] = [[]]
        self.settled: list[DataFrame] = []

    def add(self, hashes: DataFrame) -> None:
        """Count one batch: ``hashes`` has a row ``h`` for each document and distinct line of it."""
        new = hashes.groupBy("h").agg(F.count(F.lit(1)).alias("n"))
        for run in self.settled:
            new = new.join(run.hint("merge"), "h", "left_anti")
        self.levels[0].append(stored(new.sortWithinPartitions("h")))
        level = 0
        while len(self.levels[level]) >= self.fanout:
            self._compact(level)
            level += 1

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("h").agg(F.sum("n").alias("n"))

    def _compact(self, level: int) -> None:
        run = stored(self._merged(self.levels[level]).sortWithinPartitions("h"))
        self.levels[level] = []
        if level + 1 == len(self.levels):
            self.levels.append([])
        self.settled.append(run.where(F.col("n") >= self.min_docs).select("h"))
        self.levels[level + 1].append(run.where(F.col("n") < self.min_docs))

    def common(self) -> DataFrame:
        """The hashes ``h`` of lines found in at least ``min_docs`` documents of all batches, each once."""
        left = self._merged([run for level in self.levels for run in level])
        return reduce(DataFrame.unionByName, [*self.settled, left.where(F.col("n") >= self.min_docs).select("h")])


def line_hashes(text: Column, min_chars: int = 1) -> Column:
    """The hash of each line's key; null where the key has fewer than ``min_chars`` code points."""
    bare = F.transform(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE)))
    plain = F.octet_length(text) == F.char_length(text)
    keys = F.when(plain, F.transform(bare, F.lower)).otherwise(
        F.transform(bare, lambda line: F.translate(line, UPPER, LOWER)))
    return F.transform(keys, lambda key: F.when(F.char_length(key) >= min_chars, F.xxhash64(key)))


def without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the ascending 0-based positions ``dropped``: the stretches between them, joined."""
    def stretches(bound: Column) -> Column:
        ends, whole = bound["ends"], bound["lines"]
        return F.array_join(F.flatten(F.transform(
            F.sequence(F.lit(1), F.size(ends) - 1),
            lambda i: F.slice(whole, F.get(ends, i - 1) + 2, F.get(ends, i) - F.get(ends, i - 1) - 1))), "\n")

    ends = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    # Binding both lists as one lambda variable keeps them from being built anew for each stretch.
    return F.transform(F.array(F.struct(ends.alias("ends"), lines.alias("lines"))), stretches)[0]


def drop_common_lines(docs: DataFrame, text: str = "text", min_docs: int = 10, min_chars: int = 1,
                      batches: int = 4) -> DataFrame:
    """Remove from every document the lines whose key stands in at least ``min_docs`` documents.

    Returns one row per input row: ``row`` (the input row as a struct), ``kept_text``, ``n_lines``
    (before dropping) and ``n_dropped``. A text is split at ``\\n``; a null or empty text is one
    empty line. Keys shorter than ``min_chars`` code points are never dropped. Each row counts as
    one document, also when rows repeat; a line that a document repeats counts once for it.
    ``batches`` is the number of parts in which the documents join the index; the result is the
    same for any number. An empty table gives an empty result.
    """
    whole = packed(docs, text=F.coalesce(docs[f"`{text}`"], F.lit(""))).withColumn("id", F.xxhash64("row"))
    keyed = stored(whole.select("id", line_hashes(F.col("text"), min_chars).alias("hashes"),
                                F.pmod("id", F.lit(batches)).cast("int").alias("batch")), "batch")
    index = LineRuns(min_docs)
    for batch in range(batches):
        part = keyed.where(F.col("batch") == batch)
        index.add(part.select(F.explode(F.array_distinct("hashes")).alias("h")).where("h is not null"))
    places = keyed.select("id", F.posexplode("hashes").alias("at", "h")).where("h is not null")
    # Rows that are equal share an id and so have the same places.
    dropped = places.join(index.common(), ["h"]).groupBy("id").agg(
        F.array_sort(F.collect_set("at")).alias("dropped"))
    lines = F.split("text", "\n", -1)
    return whole.join(dropped, "id", "left").select(
        "row",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(without(lines, F.col("dropped"))).alias("kept_text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
