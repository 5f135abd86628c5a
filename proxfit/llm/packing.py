"""Packing documents into fixed-length training sequences along a space-filling curve.

Each document's token ids are hashed into a signed count vector, which fixed random directions
project to a few dimensions. The point's place on a Hilbert curve is the sort key, so documents
with similar words become neighbours, and neighbours are packed into the same sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proxfit.llm.chunks import library_encoder
from proxfit.llm.frames import stored

HASHED, DIMS, BITS = 64, 3, 16


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place on the Hilbert curve of each row of ``points``, whole numbers below ``2 ** bits``.

    After Skilling, "Programming the Hilbert curve" (2004): undo the rotations and reflections of
    each level from the top, Gray-encode across dimensions, then interleave the bits.
    """
    x = points.T.astype(np.int64).copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(dims):
            flip = (x[i] >> level) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            key = key << 1 | (x[i] >> level) & 1
    return key


def curve_keys(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The curve place of each document, given the ids of all on end and how many each has."""
    mixed = ids.astype(np.uint32) * np.uint32(2654435761)
    slot = (mixed >> np.uint32(26)).astype(np.int64) + np.repeat(np.arange(len(counts)) * HASHED, counts)
    sign = 1.0 - 2.0 * ((mixed >> np.uint32(25)) & np.uint32(1))
    vectors = np.bincount(slot, sign, len(counts) * HASHED).reshape(-1, HASHED)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    directions = np.linalg.qr(np.random.default_rng(0).normal(size=(HASHED, DIMS)))[0]
    cells = np.clip((vectors @ directions + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1)
    return hilbert_key(cells)


def pack_documents(docs: DataFrame, tokenizer: str, text: str = "text", length: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Cut documents into pieces and lay these into sequences of at most ``length`` tokens.

    Returns one row per piece: ``row`` (the input row without its
    text as a struct), ``start`` (the document's ids
    before the piece), ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``
    (ids of the document with its end id), ``sequence_id`` and ``offset`` (the place in the
    sequence, without gaps). ``tokenizer`` is the path of a ``tokenizers`` file that splits texts
    at white space. A null or empty text has the end id only.

    Every sequence is full, except that what is left at the end of a partition is laid into
    sequences whose lengths are powers of two. These need no padding when batched by length.
    """
    # The text itself goes no further than the tokenizer.
    source = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != text] or [F.lit(None).cast("string").alias(text)]).alias("row"),
                         F.coalesce(docs[f"`{text}`"], F.lit("")).alias("text"))
    row = source.schema["row"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        for batch in batches:
            for first, ids, counts in encoder(batch.column("text")):
                ends = np.cumsum(counts)
                own = [np.append(ids[e - n : e], end_id).astype("<u4").tobytes() for e, n in zip(ends, counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(first, len(own)), pa.array(own, pa.binary()),
                     pa.array(curve_keys(ids, counts))], names=["row", "ids", "place"])

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, used = TaskContext.get().partitionId() << 40, 0
        waiting: list = []  # pieces of the sequence that is not full yet

        def out(pieces: list) -> pa.RecordBatch:
            rows, *rest = zip(*pieces)
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(rows), *map(pa.array, rest[:2]), pa.array(rest[2], pa.binary()),
                 *map(pa.array, rest[3:])], names=[f.name for f in schema.fields])

        for batch in batches:
            full: list = []
            for i, ids in enumerate(batch.column("ids")):
                data, own = ids.as_py(), batch.column("row").slice(i, 1)
                total, start = len(data) // 4, 0
                while start < total:
                    n = min(total - start, length - used)
                    waiting.append((own, start, n, data[4 * start : 4 * (start + n)], total, sequence, used))
                    start, used = start + n, used + n
                    if used == length:
                        full += waiting
                        waiting, used, sequence = [], 0, sequence + 1
            if full:
                yield out(full)
        if waiting:
            yield out(split_by_powers(waiting, used, sequence))

    schema = T.StructType([row, *[T.StructField(n, T.LongType()) for n in ("start", "length")],
                           T.StructField("ids", T.BinaryType()),
                           *[T.StructField(n, T.LongType()) for n in ("doc_tokens", "sequence_id", "offset")]])
    encoded = stored(source.mapInArrow(encode, T.StructType([
        row, T.StructField("ids", T.BinaryType()), T.StructField("place", T.LongType())])))
    ordered = encoded.repartitionByRange("place", F.xxhash64("row")).sortWithinPartitions("place", F.xxhash64("row"))
    return ordered.mapInArrow(lay, schema)


def split_by_powers(pieces: list, used: int, sequence: int) -> list:
    """Lay the pieces of an unfinished sequence into sequences whose lengths are powers of two."""
    out, room, offset = [], 0, 0
    for own, start, n, data, total, _, _ in pieces:
        done = 0
        while done < n:
            if offset == room:
                sequence, offset, room = sequence + bool(out), 0, 1 << (used.bit_length() - 1)
                used -= room
            k = min(n - done, room - offset)
            out.append((own, start + done, k, data[4 * done : 4 * (done + k)], total, sequence, offset))
            done, offset = done + k, offset + k
    return out
