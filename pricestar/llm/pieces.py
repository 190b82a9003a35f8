"""Segmentations of words into the pieces of a published vocabulary, shared between words with a common prefix.

The distinct words of a slice of texts form a trie. Its nodes are numbered by depth, so that a dynamic program
over segmentations handles a whole level with a few numpy operations and each shared prefix once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from pricestar.llm.textbatch import random_words, text_buffer


def read_vocabulary(path: str | None = None) -> bytes:
    """The content of a piece model, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class Pieces:
    """A vocabulary that finds all its pieces which end at given places. Every single byte is a piece too."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        self.size = self.model.vocab_size()
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.size)])
        unused = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i) for i in range(self.size)]
        numbers: dict[bytes, int] = {}
        for i in np.argsort(self.is_byte, kind="stable").tolist():
            piece = self.model.id_to_piece(i)
            if not unused[i]:
                numbers.setdefault(bytes([int(piece[3:5], 16)]) if self.is_byte[i] else piece.replace("▁", " ").encode(), i)
        self.longest = max(map(len, numbers))
        self.byte_values = random_words(256, 11)
        self.powers = np.cumprod(np.full(self.longest, 0x9E3779B97F4A7C15, np.uint64))
        ends = {piece[k:] for piece in numbers for k in range(len(piece))}
        keys = np.array([self._key(end) for end in ends], np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.numbers = np.array([numbers.get(end, -1) for end in ends], np.int64)[order]

    def _key(self, piece: bytes) -> int:
        data = np.frombuffer(piece, np.uint8)[::-1]
        return int((self.byte_values[data] * self.powers[: len(data)]).sum())

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether a piece ends in these bytes, and the number of the piece that equals them, or -1."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys, self.numbers[at]


@lru_cache(maxsize=2)
def loaded(model: bytes) -> Pieces:
    return Pieces(model)


class Trie:
    """The prefixes of distinct words, each with a leading space. Node 0 is the empty prefix; `terminal` has each word's node."""

    def __init__(self, words: pa.Array):
        order = pc.sort_indices(words).to_numpy()
        data, offsets = text_buffer(words.take(pa.array(order)))
        length = np.diff(offsets)
        word = np.repeat(np.arange(len(words)), length)
        place = np.arange(len(data)) - offsets[word]
        # In sorted order, a prefix is new from the first byte on that differs from the word before.
        before = np.where(word > 0, length[word - 1], 0)
        other = np.minimum(place, np.maximum(before - 1, 0)) + offsets[np.maximum(word - 1, 0)]
        differs = (place >= before) | (data != data[other])
        common = np.minimum.reduceat(np.where(differs, place, length[word]), offsets[:-1]) if len(words) else length
        new = np.flatnonzero(place >= common[word])
        new = new[np.argsort(place[new], kind="stable")]
        # Node 1 is the space that all words begin with; the others follow by depth, then by word.
        keys = place[new] * len(words) + word[new]
        self.parent = np.zeros(len(new) + 1 + (len(words) > 0), np.int64)
        self.parent[2:] = np.where(place[new] > 0, 1 + np.searchsorted(keys, keys - len(words), side="right"), 1)
        self.byte = np.zeros(len(self.parent), np.uint8)
        self.byte[1:2] = 0x20
        self.byte[2:] = data[new]
        self.level_ends = np.concatenate([[1], [2] * (len(words) > 0), 2 + np.cumsum(np.bincount(place[new]))]).astype(np.int64)
        self.terminal = np.zeros(len(words), np.int64)
        self.terminal[order] = 2 + np.searchsorted(keys, (length - 1) * len(words) + np.arange(len(words)))

    def levels(self, pieces: Pieces) -> Iterator[tuple[slice, Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]]:
        """Level by level, the nodes and the pieces that end there, by length: places in the level, nodes before the piece, pieces."""
        for start, end in zip(self.level_ends[:-1], self.level_ends[1:], strict=True):
            yield slice(start, end), self._endings(pieces, np.arange(start, end))

    def _endings(self, pieces: Pieces, node: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        place, key = np.arange(len(node)), np.zeros(len(node), np.uint64)
        for power in pieces.powers:
            key = key + pieces.byte_values[self.byte[node]] * power
            node = self.parent[node]
            alive, number = pieces.find(key)
            whole = alive & (number >= 0)
            yield place[whole], node[whole], number[whole]
            alive &= node > 0
            place, node, key = place[alive], node[alive], key[alive]
            if not len(place):
                return
