"""Passages that documents share, found by pairs of anchors.

In every stretch of a quarter of a passage, the shingle with the smallest hash is an anchor
(Schleimer et al., "Winnowing: local algorithms for document fingerprinting", 2003), so equal
stretches have equal anchors. Two anchors of a document that stand at least a quarter of a passage
apart, and less than a whole one, are a key. Documents that share a passage share a key, also
where words between its anchors were changed, inserted or deleted; texts that have only one
common phrase share none. Documents with a common key are compared word by word, first with the
smallest id that has it, then with others until all their shared passages are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxfit.llm.frames import packed, settle, stored, with_texts
from proxfit.llm.nearcopies import MIX, SHINGLE, WORD, shingles, word_hashes

GAP = 2 * SHINGLE  # unmatched shingles that a passage may hold in one place: up to two changed words


def anchors(found: np.ndarray, reach: int) -> np.ndarray:
    """Places of shingles so that any ``reach`` in a row hold one with the smallest hash among them."""
    ranks = (found ^ found >> np.uint64(32)) * MIX
    rows = np.lib.stride_tricks.sliding_window_view(ranks, reach)[:, ::-1]
    least = np.arange(len(rows)) + reach - 1 - rows.argmin(1)
    ends = np.append(np.nonzero(np.diff(least))[0], len(least) - 1)
    at = least[ends]
    if (ranks[at][1:] != ranks[at][:-1]).all():
        return at
    kept = [0]  # text that repeats itself needs few of its equal shingles
    for i in range(1, len(at)):
        if ranks[at[i]] != ranks[at[kept[-1]]] or at[kept[-1]] < ends[i]:
            kept.append(i)
    return at[kept]


def anchor_table(docs: DataFrame, width: int) -> DataFrame:
    """(key, id, at): the anchors of ``docs`` (id, text) that have at least ``width`` shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, places = [], [], []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                found = shingles(word_hashes(text.as_py()))
                if len(found) >= width:
                    at = anchors(found, -(-width // 4))
                    ids.append(np.full(len(at), doc))
                    keys.append(found[at].view(np.int64))
                    places.append(at.astype(np.int32))
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (keys, ids, places)], names=["key", "id", "at"])

    return docs.mapInArrow(run, "key bigint, id bigint, at int")


def _near_anchors(batch: pa.RecordBatch, width: int) -> Iterator[tuple]:
    """For each document of ``batch`` (id, anchors): id, places, keys and first holders of its anchors, their places there, and the pairs (lo, hi) that can stand in one passage."""
    for doc, held in zip(batch.column("id").to_pylist(), batch.column("anchors")):
        at, keys, first, there = (held.values.field(i).to_numpy() for i in range(4))
        order = np.argsort(at)
        at, keys, first, there = at[order], keys[order], first[order], there[order]
        start, end = np.searchsorted(at, at + width // 4), np.searchsorted(at, at + width)
        lo = np.repeat(np.arange(len(at)), end - start)
        hi = np.arange(len(lo)) + np.repeat(end - np.cumsum(end - start), end - start)
        yield doc, at, keys, first, there, lo, hi


def first_holders(found: DataFrame, width: int) -> DataFrame:
    """(a, b): each document of ``found`` (id, anchors) with those that are the first to hold both anchors of a pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc, _, _, first, there, lo, hi in _near_anchors(batch, width):
                apart = there[hi] - there[lo]  # a pair is one in both documents
                near = (apart >= width // 4) & (apart < width)
                partners = np.unique(first[lo][near & (first[lo] == first[hi]) & (first[lo] < doc)])
                parts.append((np.full(len(partners), doc), partners))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], names=["a", "b"])

    return found.select("id", "anchors").mapInArrow(run, "a bigint, b bigint")


def anchor_pairs(found: DataFrame, width: int, asking: bool = False) -> DataFrame:
    """(key, id, lo, hi, asks, ends): the pairs of anchors of ``found`` (id, anchors, spans) that can stand in one passage.

    A pair asks if smaller ids have both its anchors and it lies in none of the known ``spans``; with
    ``asking`` only such pairs are returned. ``ends`` has the keys of both anchors.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for (doc, at, keys, first, _, lo, hi), spans in zip(_near_anchors(batch, width), batch.column("spans").to_pylist()):
                asks = (first[lo] < doc) & (first[hi] < doc)
                if spans:
                    begin, size = np.array(sorted((s["word"], s["n_words"]) for s in spans)).T
                    reach = np.concatenate([[-1], np.maximum.accumulate(begin + size)])
                    asks &= reach[np.searchsorted(begin, at[lo], side="right")] < at[hi] + SHINGLE
                if asking:
                    lo, hi, asks = lo[asks], hi[asks], asks[asks]
                ends = keys[lo], keys[hi]
                both = (ends[0].view(np.uint64) * MIX ^ ends[1].view(np.uint64)) * MIX
                parts.append(((both ^ both >> np.uint64(32)).view(np.int64), np.full(len(lo), doc), at[lo], at[hi], asks, *ends))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)],
                                                 names=["key", "id", "lo", "hi", "asks", "key_lo", "key_hi"])

    return found.select("id", "anchors", "spans").mapInArrow(
        run, "key bigint, id bigint, lo int, hi int, asks boolean, key_lo bigint, key_hi bigint").select(
        "key", "id", "lo", "hi", "asks", F.array("key_lo", "key_hi").alias("ends"))


def _by_document(found: DataFrame) -> DataFrame:
    """(id, anchors) of ``found`` (key, id, at, first, there)."""
    return found.groupBy("id").agg(F.collect_list(F.struct("at", "key", "first", "there")).alias("anchors"))


def longest_stretches(at: np.ndarray, width: int, similarity: float) -> Iterator[tuple[int, int]]:
    """The longest stretch (first, last) of at least ``width`` places of which ``similarity`` are in ``at``, then those beside it.

    It begins and ends in ``at``, and never cuts through an unbroken part of it.
    """
    todo = [at]
    while todo:
        at = todo.pop()
        if not len(at) or at[-1] - at[0] + 1 < width:
            continue
        # Places i to j reach the similarity where the surplus of matches does not fall by more than this.
        surplus = np.arange(len(at)) - similarity * at
        first = np.searchsorted(-np.minimum.accumulate(surplus), similarity - 1 - surplus - 1e-9)
        last = int((at - at[first]).argmax())
        first = int(first[last])
        if at[last] - at[first] + 1 >= width:
            yield int(at[first]), int(at[last])
            todo += at[:first], at[last + 1 :]


def shared_runs(found: np.ndarray, other: np.ndarray, min_words: int, similarity: float) -> list[tuple[int, int]]:
    """The stretches of words, as (first, last), of at least ``min_words`` whose shingles ``other`` has too.

    ``similarity`` is the share of a stretch that must match.
    """
    at = np.nonzero(np.isin(found, other))[0]
    runs = np.split(at, np.nonzero(np.diff(at) > GAP)[0] + 1)
    return [(i, j + SHINGLE - 1) for r in runs for i, j in longest_stretches(r, min_words - SHINGLE + 1, similarity)]


def verified(pairs: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """The passages of ``text_a`` that ``text_b`` has too, with their places in characters and their first word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(16)(lambda text: shingles(word_hashes(text)))
        for batch in batches:
            out = []
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                text = row["text_a"]
                runs = shared_runs(known(text), known(row["text_b"]), min_words, similarity)
                if runs:
                    places = [m.span() for m in WORD.finditer(text)]
                    out += [(row["a"], places[i][0], places[j][1], j - i + 1, row["b"], i) for i, j in runs]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)],
                                                 names=["doc_id", "start", "end", "n_words", "first_doc_id", "word"])

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(
        run, "doc_id bigint, start bigint, end bigint, n_words bigint, first_doc_id bigint, word bigint")


def _partners(held: DataFrame, count: int) -> DataFrame:
    """(key, partners): up to ``count`` new ids of each key, of which each is smaller than one that still asks."""
    part = F.pmod(F.xxhash64("id"), F.lit(count))
    least = held.groupBy("key").agg(F.max(F.when(F.col("asks"), F.col("id"))).alias("last"), *[
        F.min(F.when(F.col("new") & (part == i), F.col("id"))).alias(f"p{i}") for i in range(count)])
    smaller = F.filter(F.array(*[f"p{i}" for i in range(count)]), lambda p: p < F.col("last"))
    return least.select("key", smaller.alias("partners")).where(F.size("partners") > 0)


def _spans(found: DataFrame) -> DataFrame:
    """(id, spans): the words of each document that are part of the passages ``found``."""
    return found.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("word", "n_words")).alias("spans"))


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 50,
                      similarity: float = 0.8) -> DataFrame:
    """(doc_id, start, end, n_words, first_doc_id): passages that a document with a smaller id has too.

    ``start`` and ``end`` are places in the text in characters, so ``text[start:end]`` is the
    passage. It has at least ``min_words`` words, and at least ``similarity`` of its shingles of
    five words stand in ``first_doc_id`` as well; case and punctuation do not count. The document
    with the smallest id that holds a passage has no row for it. Repeats within one document do
    not count.

    A passage that is word for word the same is always found. Only where most of it is already
    part of another row may less than a quarter of ``min_words`` be missing at its ends.

    Rows without an id are left out; rows that repeat an id are one document, by their first
    text. Null and empty texts have no passages.
    """
    source = docs.select(docs[f"`{doc_id}`"].cast("long").alias("id"), docs[f"`{text}`"].alias("text")).dropna()
    width = max(min_words - SHINGLE + 1, 1)
    found = stored(anchor_table(source, width))
    # Most anchors occur in one document; only the others can be shared.
    common = settle(found.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last"))
    there = F.min(F.when(F.col("id") == F.col("first"), F.col("at"))).over(Window.partitionBy("key"))
    shared = stored(found.join(common, "key").withColumn("there", there))
    # Most passages stand in the first document that has their anchors, which needs no table of pairs.
    whole = stored(_by_document(shared))
    tried = settle(first_holders(whole, width))
    more = settle(verified(with_texts(source, tried), min_words, similarity))
    passages = more.drop("word")
    spans = _spans(more)
    # Pairs are only written for keys that some document still asks for.
    asked = stored(anchor_pairs(whole.join(spans, "id", "left"), width, asking=True).select("key", "ends").distinct())
    ends = asked.select(F.explode("ends").alias("key")).distinct()
    held = anchor_pairs(_by_document(shared.join(ends, "key", "left_semi")).join(spans, "id", "left"), width).drop("ends")
    # A pair of anchors asks until it lies in a known passage, and its document is new until the others have met it.
    held = stored(held.join(asked.select("key").distinct(), "key", "left_semi").withColumn("new", F.lit(True)))
    count = 1
    while True:
        partners = settle(_partners(held, count))
        if partners.isEmpty():
            break
        met = stored(held.join(partners, ["key"]))
        pairs = met.where("asks").select(F.col("id").alias("a"), F.explode("partners").alias("b")).where("b < a").distinct()
        pairs = settle(pairs.join(tried, ["a", "b"], "left_anti"))
        tried = tried.unionByName(pairs)
        more = settle(verified(with_texts(source, pairs), min_words, similarity))
        passages = passages.unionByName(more.drop("word"))
        inside = F.exists("spans", lambda s: (s["word"] <= F.col("lo")) & (F.col("hi") + SHINGLE <= s["word"] + s["n_words"]))
        # No document asks for larger ids than its own, and keys for which none asks any more are done.
        asks = F.col("asks") & (F.col("id") > F.array_min("partners")) & ~F.coalesce(inside, F.lit(False))
        held = stored(met.join(_spans(more), "id", "left").select(
            "key", "id", "lo", "hi", asks.alias("asks"),
            (F.col("new") & ~F.array_contains("partners", F.col("id"))).alias("new")).where("asks or new"))
        held = held.join(stored(held.where("asks").select("key").distinct()), "key", "left_semi")
        count = min(8 * count, 64)
    return passages.groupBy("doc_id", "start", "end", "n_words").agg(F.min("first_doc_id").alias("first_doc_id"))


def cut_passages(docs: DataFrame, found: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Take the passages of :func:`repeated_passages` out of the texts.

    Returns one row per input row: ``row`` (the input row as a struct) and ``kept_text``, which is
    null where the text is. Passages that overlap are cut as one.
    """
    spans = found.groupBy(F.col("doc_id").alias("id")).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))

    @F.pandas_udf("string")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def cut(text, spans):
            if text is None or spans is None:
                return text
            kept, at = [], 0
            for span in spans:
                kept.append(text[at : max(at, span["start"])])
                at = max(at, span["end"])
            return "".join([*kept, text[at:]])

        return pd.Series([cut(t, s) for t, s in zip(texts, spans)], dtype=object)

    whole = packed(docs, id=F.col(f"`{doc_id}`").cast("long"), text=text)
    return whole.join(spans, "id", "left").select(
        "row", F.when(F.col("spans").isNull(), F.col("text")).otherwise(without("text", "spans")).alias("kept_text"))
