"""BPE encoding and decoding with a tokenization automaton compiled from the merge list.

The automaton reads tokens. It starts with one state and an arc back to it for every byte symbol,
and each merge ``u + v -> w`` adds a gadget: after the arc ``u`` the arc ``v`` is removed, and an
arc ``w`` is added that leads where ``u`` then ``v`` led. After the last merge a token sequence
has a path exactly if BPE would produce it. A state is named by the arc that led to it.

The gadgets are kept as a table from ``(u, v)`` to the merge's rank. The arcs of a state follow
from them and are worked out when first needed, then read from a transition table: writing all
49,000 x 49,000 arcs out beforehand would fill gigabytes.
"""

from __future__ import annotations

import json
import re

import numpy as np
from pyspark.sql import DataFrame

from proxfit.llm import chunks
from proxfit.llm.chunks import ChunkEncoder, on_end, spelled


class Automaton:
    """Encodes words with the vocabulary, merges and word-end mark of a BPE ``tokenizers`` file."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.vocab, self.word_end = vocab, word_end
        self.gadgets: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank: dict[int, int] = {}
        for rank, (u, v) in enumerate(merges):
            pair = vocab[u], vocab[v]
            self.gadgets.setdefault(pair, rank)
            w = vocab[u + v]
            if w not in self.parts:
                self.parts[w], self.rank[w] = pair, rank
        self.table: dict[tuple[int, int], bool] = {}
        # Tokens that BPE never produces, because an earlier merge breaks their own parts up.
        self.unreachable: set[int] = set()
        for w, (u, v) in self.parts.items():
            if u in self.unreachable or v in self.unreachable or not self._arc(u, v, self.rank[w]):
                self.unreachable.add(w)
        self.longest = max(map(len, vocab), default=1)

    def _arc(self, state: int, token: int, time: int) -> bool:
        """Whether the state after the arc ``state`` has an arc ``token`` before merge ``time``."""
        while True:
            if self.gadgets.get((state, token), time) < time:
                return False
            a, b = self.rank.get(state, -1), self.rank.get(token, -1)
            if a < 0 and b < 0:
                return True
            # The later of the two arcs was copied from those of its parts when its merge came.
            if a > b:
                state, time = self.parts[state][1], a
            else:
                token, time = self.parts[token][0], b + 1

    def follows(self, state: int, token: int) -> bool:
        """Whether the finished automaton has the arc ``token`` in the state after ``state``."""
        key = state, token
        if key not in self.table:
            if len(self.table) > 2_000_000:
                self.table.clear()
            self.table[key] = self._arc(state, token, len(self.gadgets) + 1)
        return self.table[key]

    def encode(self, word: str) -> list[int]:
        """The ids of one word of byte symbols.

        Each prefix of the word is read by exactly one path. Its last arc is found by trying the
        tokens that end there on the states of the shorter prefixes.
        """
        n, end = len(word), self.word_end
        last, length = [-1] * (n + 1), [0] * (n + 1)
        for i in range(1, n + 1):
            for j in range(max(0, i - self.longest), i):
                token = self.vocab.get(word[j:i] + end if i == n else word[j:i])
                if token is None or token in self.unreachable or j and last[j] < 0:
                    continue
                if j == 0 or self.follows(last[j], token):
                    last[i], length[i] = token, i - j
                    break
        ids = []
        while n > 0 and length[n]:
            ids.append(last[n])
            n -= length[n]
        return ids[::-1]


class AutomatonCodec:
    """Encodes and decodes texts as the ``tokenizers`` file at ``path`` does.

    The file's own rules normalise a text and split it into words; the automaton does the rest.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = Automaton(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.rules = Tokenizer.from_file(path)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_at = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        labels = {i: s for s, i in [*model["vocab"].items(), *self.added.items()]}
        self.labels = [labels.get(i, "") for i in range(max(labels) + 1)]
        self.words: dict[str, list[int]] = {}
        self.encoder = ChunkEncoder(lambda new: on_end([self._chunk(spelled(c)) for c in new]))
        self.front = self.back = np.zeros(0, np.uint32)

    def _chunk(self, chunk: str) -> list[int]:
        ids: list[int] = []
        for part in self.added_at.split(chunk) if self.added_at and "<" in chunk else [chunk]:
            if part in self.added:
                ids.append(self.added[part])
                continue
            if self.rules.normalizer:
                part = self.rules.normalizer.normalize_str(part)
            for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(part) if part else []:
                if word not in self.words:
                    if len(self.words) > 200_000:
                        self.words.clear()
                    self.words[word] = self.automaton.encode(word)
                ids += self.words[word]
        return ids

    def decode(self, texts: list[list[int]]) -> list[str]:
        """The labels of the arcs, joined by spaces, as a file without a decoder has it."""
        return [" ".join(map(self.labels.__getitem__, ids)) for ids in texts]


def encode_and_decode(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Encode every whole text with the automaton of the file at ``path``, and decode the ids again.

    Returns what :func:`proxfit.llm.chunks.encode_and_decode` does. A null or empty text has no
    ids. The file must split texts at white space, have a word-end mark or a byte-level vocabulary,
    and no decoder. Each worker reads it once.
    """
    return chunks.encode_and_decode(docs, f"automaton {path}", lambda: AutomatonCodec(path), text)
