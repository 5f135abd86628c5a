"""Token ids of a corpus in patched frame-of-reference blocks.

A segment holds the ids of consecutive documents as one byte string (all numbers little-endian)::

    n_ids, n_blocks                       2 x uint32
    start of each block's packed bits     n_blocks x uint32, counted from the first
    start of each block's exceptions      (n_blocks + 1) x uint32, counted in exceptions
    minimum of each block                 n_blocks x uint32
    bits per id of each block             n_blocks x uint8
    packed bits                           BLOCK ids less the minimum, highest bit first
    exception places, exception values    n x uint8, n x uint32

A block's width is the one that fits ``PERCENTILE`` of its ids less the minimum. Ids that need
more bits are exceptions: their packed place holds 0, and the value stands in the list. The last
block is filled up with its own last id. The index of block starts lets a reader unpack one block.

Segments are rows of a Parquet table, so that Spark's writers commit them and any store will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proxfit.llm.chunks import library_encoder

BLOCK = 256
PERCENTILE = 90
SEGMENT = 1 << 20  # a segment is closed when it holds so many ids
SEGMENT_SCHEMA = "part int, segment int, n_tokens bigint, doc_ids binary, doc_nulls binary, lengths binary, payload binary"


def pack(ids: np.ndarray) -> bytes:
    """The segment of ``ids`` (unsigned 32-bit)."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    if not n:
        return np.zeros(2, "<u4").tobytes() + np.zeros(1, "<u4").tobytes()
    filled = np.concatenate([ids, np.repeat(ids[-1:], blocks * BLOCK - n)]).astype(np.uint32).reshape(blocks, BLOCK)
    low = filled.min(1)
    rest = filled - low[:, None]
    fits = np.partition(rest, BLOCK * PERCENTILE // 100, axis=1)[:, BLOCK * PERCENTILE // 100]
    widths = np.frexp(fits.astype(np.float64))[1].astype(np.uint8)  # bit length; 0 for a constant block
    over = rest >> np.minimum(widths, 31)[:, None].astype(np.uint32) != 0
    over &= (widths < 32)[:, None]
    where, place = np.nonzero(over)
    values = rest[over]
    rest[over] = 0
    sizes = widths.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for width in np.unique(widths[widths > 0]):
        of = np.nonzero(widths == width)[0]
        bits = np.unpackbits(rest[of].astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width :]
        packed[starts[of][:, None] + np.arange(sizes[of[0]])] = np.packbits(bits).reshape(len(of), -1)
    exceptions = np.searchsorted(where, np.arange(blocks + 1))
    return b"".join([np.array([n, blocks], "<u4").tobytes(), starts.astype("<u4").tobytes(),
                     exceptions.astype("<u4").tobytes(), low.astype("<u4").tobytes(), widths.tobytes(),
                     packed.tobytes(), place.astype(np.uint8).tobytes(), values.astype("<u4").tobytes()])


def unpack(data: bytes) -> np.ndarray:
    """The ids of a segment."""
    n, blocks = (int(x) for x in np.frombuffer(data, "<u4", 2))
    if not n:
        return np.zeros(0, np.uint32)
    at = 8
    starts = np.frombuffer(data, "<u4", blocks, at).astype(np.int64)
    exceptions = np.frombuffer(data, "<u4", blocks + 1, at := at + 4 * blocks)
    low = np.frombuffer(data, "<u4", blocks, at := at + 4 * (blocks + 1))
    widths = np.frombuffer(data, np.uint8, blocks, at := at + 4 * blocks)
    at += blocks
    size = int(widths.sum(dtype=np.int64)) * (BLOCK // 8)
    packed = np.frombuffer(data, np.uint8, size, at)
    out = np.zeros((blocks, BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        of = np.nonzero(widths == width)[0]
        bytes_ = packed[starts[of][:, None] + np.arange(int(width) * (BLOCK // 8))]
        bits = np.zeros((len(of) * BLOCK, 32), np.uint8)
        bits[:, 32 - width :] = np.unpackbits(bytes_).reshape(-1, width)
        out[of] = np.packbits(bits).view(">u4").reshape(len(of), BLOCK)
    n_over = int(exceptions[-1])
    if n_over:
        place = np.frombuffer(data, np.uint8, n_over, at := at + size)
        block = np.repeat(np.arange(blocks), np.diff(exceptions.astype(np.int64)))
        out[block, place] = np.frombuffer(data, "<u4", n_over, at + n_over)
    return (out + low[:, None]).reshape(-1)[:n]


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, doc_id: str = "doc_id", text: str = "text",
                 end_id: int = 1) -> None:
    """Encode every whole text and write the ids to a new table ``folder`` in ascending order of ``doc_id``.

    ``tokenizer`` is the path of a ``tokenizers`` file that splits texts at white space. Each
    document ends with ``end_id``; a null or empty text has that id only. Null ids come first, and
    rows that share an id are ordered by their text.
    """
    source = docs.select(docs[f"`{doc_id}`"].cast("long").alias("doc_id"),
                         F.coalesce(docs[f"`{text}`"], F.lit("")).alias("text"))
    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment = library_encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, lengths, held = [], [], []

        def close() -> pa.RecordBatch:
            of = pd.Series(pd.array([x for ids in doc_ids for x in ids], "Int64"))
            ids = np.concatenate(held)
            row = {"part": part, "segment": segment, "n_tokens": len(ids),
                   "doc_ids": of.fillna(0).to_numpy("<i8").tobytes(), "doc_nulls": of.isna().to_numpy(np.uint8).tobytes(),
                   "lengths": np.concatenate(lengths).astype("<u4").tobytes(), "payload": pack(ids)}
            return pa.RecordBatch.from_pylist([row], schema=SEGMENT_ARROW)

        for batch in batches:
            ids_of = batch.column("doc_id").to_pylist()
            for first, ids, counts in encoder(batch.column("text")):
                held.append(np.insert(ids, np.cumsum(counts), end_id))
                lengths.append(counts + 1)
                doc_ids.append(ids_of[first : first + len(counts)])
                if sum(map(len, held)) >= SEGMENT:
                    yield close()
                    segment += 1
                    doc_ids, lengths, held = [], [], []
        if held:
            yield close()

    ordered.mapInArrow(run, SEGMENT_SCHEMA).write.option("compression", "none").parquet(folder)


SEGMENT_ARROW = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()),
                           ("doc_ids", pa.binary()), ("doc_nulls", pa.binary()), ("lengths", pa.binary()),
                           ("payload", pa.binary())])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a table of :func:`write_tokens`: (doc_id, start, n_tokens, ids_crc32), one row per document.

    ``start`` counts the ids of all documents before it in the file order, ``n_tokens`` includes
    the end id, and ``ids_crc32`` is the unsigned CRC-32 of the document's ids as little-endian
    unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(folder)
    sizes = segments.select("part", "segment", "n_tokens")
    # Only one row per partition goes through the window without a key; segments are summed within theirs.
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_tokens")
    starts = sizes.withColumn("within", within).join(parts, "part").select(
        "part", "segment", (F.col("before") + F.col("within")).alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["payload"]).astype("<u4")
                counts = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
                ends = np.cumsum(counts)
                crc = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends, counts)]
                null = np.frombuffer(row["doc_nulls"], np.uint8).astype(bool)
                k = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(k, row["part"], np.int32)), pa.array(np.full(k, row["segment"], np.int32)),
                     pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=null), pa.array(ends - counts),
                     pa.array(counts), pa.array(crc, pa.int64())],
                    names=["part", "segment", "doc_id", "offset", "n_tokens", "ids_crc32"])

    docs = segments.drop("n_tokens").mapInArrow(
        run, "part int, segment int, doc_id bigint, offset bigint, n_tokens bigint, ids_crc32 bigint")
    return docs.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
