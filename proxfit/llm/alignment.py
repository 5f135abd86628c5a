"""Aligning the tokens of two tokenizers over the same bytes.

Where a token of A and a token of B end at the same byte, a group of tokens that cover the same
bytes closes. A byte range of a text gives a fragment: an open prefix (tokens up to the first
common end, which may belong to a group begun before the range), closed groups, and an open suffix.
Two neighbouring fragments make one: the left suffix and the right prefix close a group. This is
associative, so very long texts are cut into ranges that different tasks encode, and a tree of
joins puts their fragments together.

A stream of aligned tokens is an array of codes ``id * 4 + last * 2 + side``: within a group A's
tokens (side 0) come before B's (side 1), and ``last`` marks the last of either.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proxfit.llm.chunks import ChunkEncoder, library_encode, pieces, spelled, worker_value
from proxfit.llm.frames import settle, stored
from proxfit.llm.wordpieces import MARK, load_model, piece_encode, stops_apart

BROKEN = np.uint32(2**32 - 1)  # stands for a chunk whose tokens do not spell its bytes
RANGE = 1 << 16  # longer texts are cut into ranges of about so many characters
FAN_IN = 8  # fragments joined by one task of the tree


class Fragment(NamedTuple):
    """What a byte range knows of its groups. ``closed`` is None where no A and B token end together."""

    head_a: np.ndarray
    head_b: np.ndarray
    closed: np.ndarray | None
    tail_a: np.ndarray
    tail_b: np.ndarray


NOTHING = np.zeros(0, np.uint32)
EMPTY = Fragment(NOTHING, NOTHING, None, NOTHING, NOTHING)


def group(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The stream of one group."""
    codes = np.concatenate([a.astype(np.uint32) * 4, b.astype(np.uint32) * 4 + 1])
    codes[[len(a) - 1, len(codes) - 1]] += 2
    return codes


def joined(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    if right.closed is None and left.closed is None:
        return Fragment(*(np.concatenate([x, y]) for x, y in ((left.head_a, right.head_a), (left.head_b, right.head_b))),
                        None, NOTHING, NOTHING)
    if right.closed is None:
        return left._replace(tail_a=np.concatenate([left.tail_a, right.head_a]), tail_b=np.concatenate([left.tail_b, right.head_b]))
    if left.closed is None:
        return right._replace(head_a=np.concatenate([left.head_a, right.head_a]), head_b=np.concatenate([left.head_b, right.head_b]))
    bridge = group(np.concatenate([left.tail_a, right.head_a]), np.concatenate([left.tail_b, right.head_b]))
    return Fragment(left.head_a, left.head_b, np.concatenate([left.closed, bridge, right.closed]), right.tail_a, right.tail_b)


def whole(fragment: Fragment) -> np.ndarray:
    """The stream of a text, given its fragment."""
    if fragment.closed is None:
        return group(fragment.head_a, fragment.head_b) if len(fragment.head_a) else NOTHING
    return np.concatenate([group(fragment.head_a, fragment.head_b), fragment.closed])


def aligned(a: np.ndarray, ends_a: np.ndarray, b: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stream of tokens that end at the given bytes, and the byte at which each one's group closes.

    Tokens after the last common end are left out.
    """
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    of = np.concatenate([np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)])
    side = np.repeat(np.array([0, 1]), [len(a), len(b)])
    codes = np.concatenate([a, b]).astype(np.uint32) * 4 + np.isin(np.concatenate([ends_a, ends_b]), common) * 2 + side
    order = np.argsort(of * 2 + side, kind="stable")
    order = order[of[order] < len(common)]
    return codes[order].astype(np.uint32), common[of[order]]


def fragment_of(stream: np.ndarray) -> Fragment:
    """The fragment of a range whose last byte ends a group: its first group may have begun before it."""
    if not len(stream):
        return EMPTY
    first = int(np.argmax(stream & 3 == 3)) + 1
    ids, side = stream[:first] >> 2, stream[:first] & 1
    return Fragment(ids[side == 0], ids[side == 1], stream[first:], NOTHING, NOTHING)


class Aligner:
    """Streams of texts with the ``tokenizers`` file ``byte_level`` (A) and the ``sentencepiece`` model ``marked`` (B).

    Both put a space in front of the text. No token of either crosses from one word into the space
    before the next, so distinct words are aligned once.
    """

    def __init__(self, byte_level: str, marked: str):
        from tokenizers import Tokenizer

        model = load_model(marked)
        self.a, self.b = library_encode(byte_level, special_as_text=True), piece_encode(model)
        of = {i: s for s, i in Tokenizer.from_file(byte_level).get_vocab().items()}
        byte = {c: i for i, c in enumerate(byte_characters())}
        self.bytes_a = [bytes(byte[c] for c in of.get(i, "") if c in byte) for i in range(max(of) + 1)]
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace(MARK, " ").encode()
                        for i, p in ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))]
        self.lengths = [np.array([len(x) for x in table], np.int64) for table in (self.bytes_a, self.bytes_b)]
        self.names = [f"{i}{end}" for i in range(max(map(len, self.lengths))) for end in (",", ",", "|", ";")]
        self.encoder = ChunkEncoder(self.encode, limit=300_000, stops=stops_apart(model), spaced=True, piece=1 << 20)

    def encode(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        chunks = [spelled(c) for c in new]
        (a, n_a), (b, n_b) = self.a(new), self.b(new)
        len_a, len_b = self.lengths[0][a], self.lengths[1][b]
        at_a, at_b = (np.concatenate([[0], np.cumsum(n)]) for n in (n_a, n_b))
        sizes = np.fromiter((len(c) if c.isascii() else len(c.encode()) for c in chunks), np.int64, len(chunks))
        good = np.ones(len(chunks), bool)
        for lengths, at in ((len_a, at_a), (len_b, at_b)):
            good &= np.diff(np.concatenate([[0], np.cumsum(lengths)])[at]) == sizes
        for i in [i for i, c in enumerate(chunks) if not c.isascii()]:  # plain characters are never changed for others
            for table, ids, at in ((self.bytes_a, a, at_a), (self.bytes_b, b, at_b)):
                good[i] &= b"".join(map(table.__getitem__, ids[at[i] : at[i + 1]].tolist())) == chunks[i].encode()
        keep_a, keep_b = np.repeat(good, n_a), np.repeat(good, n_b)
        a, len_a, b, len_b = a[keep_a], len_a[keep_a], b[keep_b], len_b[keep_b]
        stream, ends = aligned(a, np.cumsum(len_a), b, np.cumsum(len_b))
        sizes = np.where(good, sizes, 0)
        counts = np.diff(np.concatenate([[0], np.searchsorted(ends, np.cumsum(sizes), side="right")]))
        counts = np.where(good, counts, 1)
        out = np.full(int(counts.sum()), BROKEN, np.uint32)
        out[np.repeat(good, counts)] = stream
        return out, counts


def byte_characters() -> list[str]:
    """The character that byte-level vocabularies write for each byte: itself where it can be printed, else one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(i if i in shown else next(rest)) for i in range(256)]


def pairs(stream: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every pair of an A and a B token that share a group: the ``doc`` of the A token, and both ids."""
    closes, side = stream & 3 == 3, stream & 1
    of = np.cumsum(closes) - closes
    sizes = [np.bincount(of[side == s], minlength=int(of[-1]) + 1 if len(of) else 0) for s in (0, 1)]
    first_b = np.cumsum(sizes[0] + sizes[1]) - sizes[1]
    at = np.flatnonzero(side == 0)
    times = sizes[1][of[at]]
    within = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
    return np.repeat(doc[at], times), np.repeat(stream[at] >> 2, times), stream[np.repeat(first_b[of[at]], times) + within] >> 2


def _add_up(docs: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (doc, a, b) and how often each occurs."""
    n_a, n_b = int(a.max(initial=0)) + 1, int(b.max(initial=0)) + 1
    keys, times = np.unique((docs * n_a + a) * n_b + b, return_counts=True)
    return keys // n_b // n_a, keys // n_b % n_a, keys % n_b, times


def _spelled_streams(texts: pa.Array, aligner: Aligner) -> Iterator[tuple[int, list[bytes]]]:
    """For runs of texts, the index of the first and their streams; a text that its tokens do not spell has none."""
    for first, stream, counts in aligner.encoder(texts):
        own = np.split(stream, np.cumsum(counts)[:-1])
        empty = pc.equal(texts.slice(first, len(own)), "").to_pylist()
        yield first, [b"" if none or (x == BROKEN).any() else x.astype("<u4").tobytes() for x, none in zip(own, empty)]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with their streams on end and the length of each."""
    for batch in batches:
        counts = pc.binary_length(batch.column("stream")).to_numpy().astype(np.int64) // 4
        run = np.cumsum(counts) >> 18  # about 260,000 tokens at a time, which bounds memory
        for first, end in zip(starts := np.flatnonzero(np.diff(run, prepend=-1)).tolist(), [*starts[1:], len(counts)]):
            rows = batch.slice(first, end - first)
            yield rows, np.frombuffer(b"".join(rows.column("stream").to_pylist()), "<u4"), counts[first:end]


def _long_streams(docs: DataFrame, make) -> DataFrame:
    """(row, stream) of long texts (row, key, text): ranges are encoded by tasks of their own and joined as a tree."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                for part, piece in enumerate(pieces(text, RANGE)):
                    yield pa.RecordBatch.from_pydict({"key": [key], "part": pa.array([part], pa.int32()), "text": [piece]})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = make()
        for batch in batches:
            for first, stream, counts in aligner.encoder(batch.column("text")):
                own = np.split(stream, np.cumsum(counts)[:-1])
                broken = [bool((x == BROKEN).any()) for x in own]
                yield rows_of(batch.column("key").slice(first, len(own)), batch.column("part").slice(first, len(own)),
                              [EMPTY if b else fragment_of(x) for x, b in zip(own, broken)], broken)

    def rows_of(keys, parts, fragments: list[Fragment], broken: list[bool]) -> pa.RecordBatch:
        data = [[None if x is None else x.astype("<u4").tobytes() for x in side] for side in zip(*fragments)]
        return pa.RecordBatch.from_arrays([keys, parts, *[pa.array(x, pa.binary()) for x in data], pa.array(broken)],
                                          names=["key", "part", *Fragment._fields, "broken"])

    def join(table: pa.Table) -> pa.Table:
        done = EMPTY
        for row in table.sort_by("part").to_pylist():
            done = joined(done, Fragment(*(None if row[c] is None else np.frombuffer(row[c], "<u4") for c in Fragment._fields)))
        part = pa.array([table["part"][0].as_py() // FAN_IN], pa.int32())
        return pa.Table.from_batches([rows_of(table["key"].combine_chunks().slice(0, 1), part, [done], [any(table["broken"].to_pylist())])])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            streams = [NOTHING if r["broken"] else whole(Fragment(*(None if r[c] is None else np.frombuffer(r[c], "<u4") for c in Fragment._fields)))
                       for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([x.tobytes() for x in streams], pa.binary())], names=["key", "stream"])

    schema = "key long, part int, " + ", ".join(f"{c} binary" for c in Fragment._fields) + ", broken boolean"
    parts = docs.select("key", "text").mapInArrow(cut, "key long, part int, text string")
    fragments = settle(parts.repartition("key", "part").mapInArrow(encode, schema))
    while (fragments.agg(F.max("part")).first()[0] or 0) > 0:
        fragments = settle(fragments.groupBy("key", F.expr(f"part div {FAN_IN}").alias("above")).applyInArrow(join, schema))
    return docs.select("row", F.col("key").alias("of")).join(
        fragments.mapInArrow(finish, "key long, stream binary"), F.col("of") == F.col("key")).select("row", "stream")


def align_tokens(docs: DataFrame, byte_level: str, marked: str, text: str = "text", most_pairs: int = 8_000_000) -> DataFrame:
    """Align the tokens that two tokenizers give each whole text with a space in front.

    ``byte_level`` (A) is the path of a byte-level ``tokenizers`` file, ``marked`` (B) that of a
    ``sentencepiece`` model. Returns one row per input row: ``row`` (the input row without its text
    as a struct), ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``), ``n_links`` (pairs of an A and a B token that share a group), ``n_best``
    (links whose ids are linked in as many documents as any pair with that A id) and ``count_sum``
    (over all links, the documents in which their ids are linked). Special tokens in texts are plain text. A text
    that is null or empty, or that either side's tokens do not spell, has zeros and empty groups.

    The document counts of id pairs go to the tasks as a broadcast where there are at most
    ``most_pairs`` distinct ones; beyond that links and counts are joined. Both give the same result.
    """
    others = [docs[f"`{c}`"] for c in docs.columns if c != text] or [F.lit(None).cast("string").alias(text)]
    source = docs.select(F.struct(*others).alias("row"), F.coalesce(docs[f"`{text}`"], F.lit("")).alias("text"))
    is_long = F.length("text") > RANGE
    make = lambda: worker_value(f"aligner {byte_level} {marked}", lambda: Aligner(byte_level, marked))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, streams in _spelled_streams(batch.column("text"), make()):
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(first, len(streams)), pa.array(streams, pa.binary())],
                                                 names=["row", "stream"])

    row = source.schema["row"]
    short = source.where(~is_long).mapInArrow(encode, T.StructType([row, T.StructField("stream", T.BinaryType())]))
    long = settle(source.where(is_long)).withColumn("key", F.monotonically_increasing_id())
    streams = stored(short.unionByName(_long_streams(long, make))).withColumn("key", F.monotonically_increasing_id())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, stream, counts in _runs(batches):
            _, a, b, _ = _add_up(*pairs(stream, np.repeat(np.arange(len(rows)), counts)))
            _, a, b, n = _add_up(np.zeros_like(a), a, b)  # each document counts once
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (a, b, n)], names=["a", "b", "n"])

    found = stored(streams.select("stream").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")))
    most = found.groupBy("a").agg(F.max("n").alias("most"))  # at most one row for each id
    known = found.join(most, "a").select("a", "b", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    small = found.count() <= most_pairs
    if small:
        table = known.orderBy("a", "b").toArrow()
        a, b, n, best = (table[c].to_numpy() for c in ("a", "b", "n", "best"))
        sent = docs.sparkSession.sparkContext.broadcast((a << 32 | b, n.astype(np.uint32 if n.max(initial=0) < 2**32 else np.uint64), best.astype(bool)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names_of = make().names
        for rows, stream, counts in _runs(batches):
            size, doc = len(rows), np.repeat(np.arange(len(rows)), counts)
            total = lambda mark: np.bincount(doc[mark], minlength=size)
            of, a, b = pairs(stream, doc)
            n_best = count_sum = np.zeros(size, np.int64)
            if small:
                keys, back = np.unique(a.astype(np.int64) << 32 | b, return_inverse=True)
                at = np.searchsorted(sent.value[0], keys)
                n_best = np.bincount(of[sent.value[2][at][back]], minlength=size)
                ends = np.concatenate([[0], np.cumsum(sent.value[1][at].astype(np.int64)[back])])
                count_sum = np.diff(ends[np.searchsorted(of, np.arange(size + 1))])
            names = list(map(names_of.__getitem__, ((stream >> 2) * 4 + (stream & 1) + (stream & 2)).tolist()))
            bounds = np.concatenate([[0], np.cumsum(counts)]).tolist()
            groups = ["".join(names[i:j])[:-1] for i, j in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), rows.column("key"), *[pa.array(x.astype(np.int64)) for x in (
                    total(stream & 1 == 0), total(stream & 1 == 1), total(stream & 3 == 3), np.bincount(of, minlength=size),
                    n_best, count_sum)], pa.array(groups, pa.string())], names=[f.name for f in schema.fields])

    schema = T.StructType([row, *[T.StructField(c, T.LongType()) for c in (
        "key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")], T.StructField("groups", T.StringType())])
    measured = streams.mapInArrow(measure, schema)
    if small:
        return measured.drop("key")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, stream, counts in _runs(batches):
            of, a, b, times = _add_up(*pairs(stream, np.repeat(np.arange(len(rows)), counts)))
            yield pa.RecordBatch.from_arrays([rows.column("key").take(pa.array(of)), *[pa.array(x.astype(np.int64)) for x in (a, b, times)]],
                                             names=["key", "a", "b", "times"])

    sums = streams.select("key", "stream").mapInArrow(links, "key long, a long, b long, times long").join(known, ["a", "b"]).groupBy("key").agg(
        F.sum(F.col("best") * F.col("times")).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum"))
    found = measured.drop("n_best", "count_sum").join(sums, "key", "left").drop("key")
    return found.na.fill(0, ["n_best", "count_sum"])
