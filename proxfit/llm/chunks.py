"""Encoding many texts with a table of their distinct chunks.

A tokenizer that splits texts at white space gives a chunk the same ids wherever it stands. Most
chunks of natural text repeat. So a batch of texts is cut at its spaces, each distinct chunk is
looked up once, only new ones are handed to the tokenizer, and the ids are joined back to the
texts by position. Arrow cuts and counts, NumPy joins; all of it runs inside tasks, to which Spark
deals out the texts.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Callable, Iterator
from itertools import chain
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proxfit.llm.frames import packed

# Texts are cut at each space, except one at the start or after white space or U+2581, the mark
# that some tokenizers use for a space. Such spaces belong to the chunk around them.
HELD_SPACE = re.compile(r"(?:^|(?<=[\s\u2581])) ")
HAS_HELD = (r"^ |[\s\v\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}"
            r"\x{205f}\x{2581}\x{3000}] |\x{fdd0}")
# How a held space is written while a text is cut, and U+FDD0 itself where a text has it.
HOLD, LITERAL = "\ufdd0\ufdd2", "\ufdd0\ufdd1"
CUT = re.compile(r"(?<=[^\s\u2581])(?= )")
# Marks a chunk that begins a text, so that no space stands in front.
BARE = "\ufdd0\ufdd3"
# Marks a full stop or comma that ends a chunk after a plain letter.
STOP = "\ufdd0\ufdd4"
STOPPED = r"[A-Za-z][.,]\z"
# Bytes of text that are encoded together.
PIECE = 1 << 22


def spelled(chunk: str) -> str:
    """The characters that ``chunk`` stands for."""
    if "\ufdd0" not in chunk:
        return " " + chunk
    front, chunk = ("", chunk[2:]) if chunk.startswith((BARE, STOP)) else (" ", chunk)
    return front + chunk.replace(HOLD, " ").replace(LITERAL, "\ufdd0")


def _held(text: str) -> str:
    return HELD_SPACE.sub(HOLD, text.replace("\ufdd0", LITERAL))


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters that end where a chunk ends; the space between two is left out."""
    start = 0
    while len(text) - start > size:
        cut = CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start() + 1
    yield text[start:]


def on_end(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all ``lists`` on end, and how many each has."""
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, lengths.sum()), lengths


def places(wanted: pa.Array, among: pa.Array) -> np.ndarray:
    """Where each value of ``wanted`` stands in ``among``, -1 for those that do not."""
    return pc.fill_null(pc.index_in(wanted, among), -1).to_numpy().astype(np.int64)


class Bank:
    """The ids of many chunks on end, with the place of each chunk. Chunks are kept as an Arrow array, in a tenth of a dict's memory."""

    def __init__(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 14, np.int64)  # where a chunk's ids end; entry 0 is 0

    def add(self, new: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Take in chunks that are not known yet, and return their numbers."""
        n = len(self.known)
        start, end = self.ends[n], self.ends[n] + len(ids)
        while n + len(new) + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        while end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ends[n + 1 : n + 1 + len(new)] = start + np.cumsum(lengths)
        self.ids[start:end] = ids
        self.known = pa.concat_arrays([self.known, new])
        return np.arange(n, n + len(new))

    def find(self, wanted: pa.Array) -> np.ndarray:
        """The numbers of chunks, -1 for those not known."""
        return places(wanted, self.known)

    def at(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the chunks with these numbers on end, and how many each has."""
        starts, lengths = self.ends[at], self.ends[at + 1] - self.ends[at]
        before = np.cumsum(lengths) - lengths
        total = int(lengths.sum())
        return self.ids[np.arange(total) + np.repeat(starts - before, lengths)], lengths


class ChunkEncoder:
    """Ids of texts from ``encode``, which maps a list of new chunks to all their ids on end and how many each has.

    Chunks are kept in a young and an old bank. A chunk that is met again moves to the young one.
    When that holds ``limit`` chunks it becomes the old one, and what was not met since goes. This
    bounds memory and does not change any id. With ``stops`` a full stop or comma that ends a chunk
    after a plain letter is encoded apart, so that "end" and "end." share their ids. With ``spaced``
    texts are encoded with a space put in front of each. Texts are taken together up to ``piece``
    bytes, and longer ones are cut, which also bounds memory.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 500_000, stops: bool = True,
                 spaced: bool = False, piece: int = PIECE):
        self.encode, self.limit, self.stops, self.spaced, self.piece = encode, limit, stops, spaced, piece
        self.young, self.old = Bank(), Bank()

    def _learn(self, wanted: pa.Array) -> np.ndarray:
        """The numbers in the young bank of distinct chunks; new ones are taken over from the old bank or encoded."""
        at = self.young.find(wanted)
        missing = np.flatnonzero(at < 0)
        before = self.old.find(wanted.take(pa.array(missing)))
        again, new = missing[before >= 0], missing[before < 0]
        if len(again):
            at[again] = self.young.add(wanted.take(pa.array(again)), *self.old.at(before[before >= 0]))
        if len(new):
            chunks = wanted.take(pa.array(new))
            at[new] = self.young.add(chunks, *self.encode(chunks.to_numpy(zero_copy_only=False).tolist()))
        return at

    def _know(self, wanted: pa.Array) -> np.ndarray:
        """The numbers of distinct chunks in the young bank, which then holds them all."""
        if len(self.young.known) > self.limit:
            self.young, self.old = Bank(), self.young
        if not self.stops:
            return self._learn(wanted)
        at = self.young.find(wanted)
        missing = np.flatnonzero(at < 0)
        chunks = wanted.take(pa.array(missing))
        stopped = pc.match_substring_regex(chunks, STOPPED).to_numpy(zero_copy_only=False)
        ended = chunks.filter(pa.array(stopped))
        stems, stops = pc.utf8_slice_codeunits(ended, 0, -1), pc.binary_join_element_wise(STOP, pc.utf8_slice_codeunits(ended, -1), "")
        parts = pc.unique(pa.concat_arrays([chunks.filter(pa.array(~stopped)), stems, stops]))
        of = self._learn(parts)
        at[missing[~stopped]] = of[places(chunks.filter(pa.array(~stopped)), parts)]
        if len(ended):
            both = np.stack([of[places(stems, parts)], of[places(stops, parts)]], 1)
            ids, lengths = self.young.at(both.reshape(-1))
            at[missing[stopped]] = self.young.add(ended, ids, lengths.reshape(-1, 2).sum(1))
        return at

    def _piece(self, texts: pa.Array, bare: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts on end, and how many each has. Without ``bare`` a space stood before each text."""
        if pc.any(held := pc.match_substring_regex(texts, HAS_HELD)).as_py():
            texts = pa.array([_held(t) if h else t for t, h in zip(texts.to_pylist(), held.to_pylist())], texts.type)
        cut = pc.split_pattern(texts, " ")
        chunks = cut.flatten().dictionary_encode()
        codes = chunks.indices.to_numpy().astype(np.int64)
        names = chunks.dictionary
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(cut).to_numpy())])
        if bare:  # the first chunk of a text has a name of its own
            first, codes[starts[:-1]] = np.unique(codes[starts[:-1]], return_inverse=True)
            codes[starts[:-1]] += len(names)
            names = pa.concat_arrays([names, pc.binary_join_element_wise(BARE, names.take(pa.array(first)), "")])
        at = self._know(names)[codes]
        ids, lengths = self.young.at(at)
        return ids, np.diff(np.concatenate([[0], np.cumsum(lengths)])[starts])

    def __call__(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For runs of texts, none of them null: index of the first, their ids on end, and how many ids each has."""
        sizes, start = pc.binary_length(texts).to_numpy().astype(np.int64), 0
        ends = np.cumsum(sizes)
        while start < len(texts):
            if sizes[start] > self.piece:
                parts = [self._piece(pa.array([p]), not (i or self.spaced))[0] for i, p in enumerate(pieces(texts[start].as_py(), self.piece))]
                yield start, (ids := np.concatenate(parts)), np.array([len(ids)])
                start += 1
                continue
            before = ends[start] - sizes[start]
            end = start + max(1, int(np.searchsorted(ends[start:], before + self.piece, side="right")))
            yield start, *self._piece(texts.slice(start, end - start), not self.spaced)
            start = end


def worker_value(key: str, make: Callable[[], object]):
    """What ``make`` returned for ``key`` in this Python process, where it runs once.

    It is kept under a module name of its own rather than in a global of this module: code that
    is sent to executors by value gets new globals in every task.
    """
    held = sys.modules.setdefault("_proxfit_worker_values", ModuleType("_proxfit_worker_values")).__dict__
    if key not in held:
        held[key] = make()
    return held[key]


def library_encode(path: str, special_as_text: bool = False) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """The ids of chunks with the ``tokenizers`` file at ``path``, as :class:`ChunkEncoder` wants them.

    The file's truncation and padding are not used, and no special tokens are added. With
    ``special_as_text`` the strings of special tokens are plain text where a chunk holds them.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path)
    whole.no_truncation()
    whole.no_padding()
    whole.encode_special_tokens = special_as_text
    model = whole.model
    # How the file's rules write a word of plain letters; the model alone then gives its ids, in a third of the time.
    sample = whole.normalizer.normalize_str(" Ab") if whole.normalizer else " Ab"
    words = [w for w, _ in whole.pre_tokenizer.pre_tokenize_str(sample)] if whole.pre_tokenizer else []
    known = len(words) == 1 and words[0][-2:] in ("Ab", "ab")
    front, lower = (words[0][:-2], words[0][-2:] == "ab") if known else ("", False)

    def encode(new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = [known and c.isascii() and c.isalpha() for c in new]
        rest = iter(whole.encode_batch_fast([spelled(c) for c, p in zip(new, plain) if not p], add_special_tokens=False))
        return on_end([[t.id for t in model.tokenize(front + (c.lower() if lower else c))] if p else next(rest).ids
                       for c, p in zip(new, plain)])

    return encode


def library_encoder(path: str) -> ChunkEncoder:
    """An encoder with the ``tokenizers`` file at ``path``, kept for the life of the Python worker."""
    return worker_value(f"library {path}", lambda: ChunkEncoder(library_encode(path)))


def encode_and_decode(docs: DataFrame, key: str, make: Callable[[], object], text: str = "text") -> DataFrame:
    """Encode every whole text with the codec that ``make`` returns, and decode the ids again.

    A codec has an ``encoder`` (a :class:`ChunkEncoder`), the ids ``front`` and ``back`` that stand
    around those of a text, and ``decode``, which maps lists of ids to texts. It is made once for
    ``key`` in each worker. Returns one row per input row: ``row`` (the input row as a struct),
    ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers, binary) and ``decoded``. A null
    text counts as empty.
    """
    source = packed(docs, text=F.coalesce(docs[f"`{text}`"], F.lit("")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_value(key, make)
        for batch in batches:
            for first, ids, counts in codec.encoder(batch.column("text")):
                ends = np.cumsum(counts)
                own = [np.concatenate([codec.front, ids[e - n : e], codec.back]).astype("<u4") for e, n in zip(ends, counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(first, len(own)), pa.array(map(len, own), pa.int64()),
                     pa.array([x.tobytes() for x in own], pa.binary()),
                     pa.array(codec.decode([x.tolist() for x in own]), pa.string())],
                    names=["row", "n_tokens", "ids", "decoded"])

    return source.mapInArrow(run, T.StructType([
        source.schema["row"], T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("decoded", T.StringType())]))
