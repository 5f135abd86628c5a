"""SentencePiece encoding and decoding with a table of distinct marked words.

SentencePiece writes a space as the mark U+2581 and puts one in front of each text. Where no piece
of a model has a mark behind another character, no merge can cross from one marked word into the
next. Each distinct marked word is then segmented once, and its ids are joined back to the texts by
position (see :mod:`proxfit.llm.chunks`).
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from proxfit.llm import chunks
from proxfit.llm.chunks import BARE, STOP, ChunkEncoder, on_end, spelled

MARK = "\u2581"


def load_model(path: str):
    """The model at ``path``; raises where words can't be segmented one by one."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    if any(MARK in model.id_to_piece(i).lstrip(MARK) for i in range(model.get_piece_size())):
        raise ValueError(f"{path} has pieces that cross a space")
    if model.encode("a  b ") != [*model.encode("a"), *model.encode(" b"), model.piece_to_id(MARK)]:
        raise ValueError(f"{path} changes white space")
    plain = "".join(map(chr, range(128)))
    if model.decode(model.encode(plain)) != plain:
        raise ValueError(f"{path} changes plain characters")
    return model


def stops_apart(model) -> bool:
    """Whether a full stop or comma after a plain letter is always a piece of its own."""
    joined = re.compile(r"[A-Za-z][.,]")
    return model.unk_id() not in (model.piece_to_id("."), model.piece_to_id(",")) and not any(
        joined.search(model.id_to_piece(i)) for i in range(model.get_piece_size()))


def piece_encode(model) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """The ids of chunks with ``model``, as :class:`~proxfit.llm.chunks.ChunkEncoder` wants them."""
    alone = {"": [model.piece_to_id(MARK)], BARE: [], STOP + ".": [model.piece_to_id(".")], STOP + ",": [model.piece_to_id(",")]}

    def encode(new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The model puts the mark in front itself, so the space there is left out.
        ids = model.encode(["" if c in alone else spelled(c)[not c.startswith(BARE) :] for c in new], num_threads=1)
        return on_end([alone.get(c, x) for c, x in zip(new, ids)])

    return encode


class PieceCodec:
    """Encodes and decodes texts as the ``sentencepiece`` model at ``path`` does, with its begin and end ids."""

    def __init__(self, path: str):
        self.model = load_model(path)
        self.encoder = ChunkEncoder(piece_encode(self.model), stops=stops_apart(self.model))
        self.front = np.array([self.model.bos_id()], np.uint32)
        self.back = np.array([self.model.eos_id()], np.uint32)

    def decode(self, texts: list[list[int]]) -> list[str]:
        return self.model.decode(texts, num_threads=1) if texts else []


def encode_and_decode(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Encode every whole text with the ``sentencepiece`` model at ``path``, and decode the ids again.

    Returns what :func:`proxfit.llm.chunks.encode_and_decode` does. A null or empty text has the
    begin and end ids only. Raises for a model whose pieces cross spaces or that changes white space.
    """
    return chunks.encode_and_decode(docs, f"pieces {path}", lambda: PieceCodec(path), text)
