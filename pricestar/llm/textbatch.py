"""Vectorised handling of whole Arrow text columns: words, word hashes and n-gram hashes.

Texts are worked on as one UTF-8 byte buffer per slice of documents, so the cost per word is a few
numpy operations and memory is bounded by the slice, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer document forms a slice of its own.
SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_words(n: int, seed: int) -> np.ndarray:
    """A fixed table of 64-bit values, the same in every process."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + mix(np.array([seed], np.uint64)))


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows with about `limit` bytes of text."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // limit
    edges = np.flatnonzero(np.diff(block)) + 1
    for start, end in zip([0, *edges], [*edges, batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its texts; null is an empty text."""
    column = pc.fill_null(column, b"" if pa.types.is_large_binary(column.type) else "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]] if len(offsets) else data[:0], offsets - offsets[0]


def without_ranges(column: pa.Array, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts without the given ranges of the column's bytes, which must be in order and apart. Null stays null."""
    data, offsets = text_buffer(column)
    edge = np.zeros(len(data) + 1, np.int8)
    np.add.at(edge, start, 1)
    np.add.at(edge, end, -1)
    keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
    offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
    texts = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(data[keep].tobytes()))
    return pc.if_else(column.is_null(), pa.scalar(None, pa.large_string()), texts).cast(pa.string())


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct white-space separated words of non-null texts, the number of each word in order, and the n + 1 offsets of the texts in it."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    offsets, words = lists.offsets.to_numpy(), lists.flatten()
    offsets = offsets - offsets[0]
    filled = pc.not_equal(pc.binary_length(words), 0)
    words = words.filter(filled).dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])[offsets]


class Words:
    """The white-space separated words of several texts.

    `start` and `end` are byte positions in `data`; `first[i]` to `first[i + 1]` are the words of text i,
    whose bytes are `offsets[i]` to `offsets[i + 1]`.
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        data, offsets = text_buffer(column)
        self.offsets = offsets
        self.data = _LOWER[data] if lower else data
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~_SPACE[data]
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        starts[edges] |= inside[1:-1][edges]
        ends[edges - 1] |= inside[1:-1][edges - 1]
        self.start = np.flatnonzero(starts)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, seed: int = 1) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self):
            return np.zeros(0, np.uint64)
        length = self.end - self.start
        at = np.cumsum(length) - length
        place = np.arange(length.sum()) - np.repeat(at, length)
        values = random_words(256, seed)[self.data[place + np.repeat(self.start, length)]]
        factor = np.cumprod(np.full(int(length.max()), 0x9E3779B97F4A7C15 + 2 * seed, np.uint64))
        return mix(np.add.reduceat(values * factor[place], at) + length.astype(np.uint64))


def ngrams(words: np.ndarray, n: int, seed: int = 7) -> np.ndarray:
    """Hashes of every n consecutive values; shorter input gives one hash of all of it, or none if empty."""
    if not len(words):
        return words
    n = min(n, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k, factor in enumerate(random_words(n, seed) | np.uint64(1)):
        total += words[k : len(words) - n + 1 + k] * factor
    return mix(total + np.uint64(n))
