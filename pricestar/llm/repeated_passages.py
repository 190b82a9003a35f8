"""Removal of passages that an earlier document has already, found by recompression.

The words of a document are the first symbols. In each round, runs of one symbol and then pairs of a left and a
right symbol are replaced by new symbols. A new symbol's name is a hash of what it replaces, so all tasks give the
same passage the same names without asking each other; only near a passage's ends can they differ.
Each symbol carries the range of words that decided on it. Every window of words is represented by the
largest symbol that was decided within it: windows whose symbol occurs in no other text are unique. For the rest,
hashes of the windows themselves decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from pricestar.llm.joins import free_disk, side
from pricestar.llm.textbatch import Words, mix, ngrams, random_words, slices, without_ranges
from pricestar.session import checkpointed

#: Words in a window; shorter repeats stay.
WINDOW = 50

#: After more rounds, symbols depend on so many words around them that windows have none of their own.
ROUNDS = 4


class Symbols:
    """Symbols in text order: name, text, words [start, end), and words [low, high) that decided on them.

    The range goes beyond the text where its end played a part, so that no window holds it.
    """

    def __init__(self, names: np.ndarray, text: np.ndarray):
        self.names, self.text = names, text
        self.start = self.low = np.arange(len(names))
        self.end = self.high = self.start + 1

    def _joined(self, first: np.ndarray, last: np.ndarray, names: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        self.names, self.text, self.start, self.end, self.low, self.high = names, self.text[first], self.start[first], self.end[last], low, high

    def _around(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The deciding range of a symbol that depends on its neighbours, too."""
        before, after = np.maximum(first - 1, 0), np.minimum(last + 1, len(self.names) - 1)
        has_before = (first > 0) & (self.text[before] == self.text[first])
        has_after = (last < len(self.names) - 1) & (self.text[after] == self.text[last])
        return np.where(has_before, self.low[before], self.start[first] - 1), np.where(has_after, self.high[after], self.end[last] + 1)

    def name_runs(self) -> None:
        """Replaces each run of one symbol by a symbol for it and its number."""
        new = np.ones(len(self.names), bool)
        new[1:] = (self.names[1:] != self.names[:-1]) | (self.text[1:] != self.text[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(self.names)) - 1
        count = (last - first + 1).astype(np.uint64)
        names = np.where(count > 1, mix(self.names[first] + count * np.uint64(0x9E3779B97F4A7C15)), self.names[first])
        self._joined(first, last, names, *self._around(first, last))

    def name_pairs(self, turn: int) -> None:
        """Replaces each left symbol and the right one after it; a hash of its name makes a symbol left or right."""
        left = mix(self.names ^ random_words(1, turn)[0]) >> np.uint64(63) == 0
        pair = np.zeros(len(self.names), bool)
        pair[:-1] = left[:-1] & ~left[1:] & (self.text[1:] == self.text[:-1])
        first = np.flatnonzero(~np.append(False, pair[:-1]))
        last = first + pair[first]
        low, high = self._around(first, last)
        # A pair is decided by itself, a lone left symbol also by the one after it, a lone right one by that before.
        low = np.where(pair[first] | left[first], self.low[first], np.minimum(low, self.low[first]))
        high = np.where(pair[first] | ~left[first], self.high[last], np.maximum(high, self.high[last]))
        factors = random_words(2, 99) | np.uint64(1)
        names = np.where(pair[first], mix(self.names[first] * factors[0] + self.names[last] * factors[1]), self.names[first])
        self._joined(first, last, names, low, high)


def representatives(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of window starts with the same largest symbol: first start, last start, and the symbol's name.

    A window without a symbol of its own is named by its words.
    """
    n = len(names) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    symbols = Symbols(names, text)
    for turn in range(ROUNDS):
        symbols.name_runs()
        symbols.name_pairs(turn)
    # Symbols decided within a window follow each other: from the first that is decided after its start on.
    low, high = np.maximum.accumulate(symbols.low), np.maximum.accumulate(symbols.high)
    windows = np.arange(n)
    first = np.searchsorted(low, windows)
    last = np.searchsorted(high, windows + WINDOW, side="right")
    size = np.minimum(symbols.end - symbols.start, 255).astype(np.uint64)
    best = [size << np.uint64(56) | symbols.names >> np.uint64(8)]
    while 2 ** len(best) <= WINDOW:
        step = 2 ** (len(best) - 1)
        best.append(np.maximum(best[-1][: len(best[-1]) - step], best[-1][step:]) if len(best[-1]) > step else best[-1][:0])
    count = last - first
    name = np.zeros(n, np.uint64)
    for level, values in enumerate(best):
        here = np.flatnonzero((count >= 2**level) & ((count < 2 ** (level + 1)) | (level == len(best) - 1)))
        name[here] = np.maximum(values[first[here]], values[last[here] - 2**level])
    bare = np.flatnonzero(count <= 0)
    if len(bare):
        name[bare] = ngrams(names, WINDOW)[bare]
    inside = text[:n] == text[WINDOW - 1 :]
    new = np.ones(n, bool)
    new[1:] = (name[1:] != name[:-1]) | (inside[1:] != inside[:-1]) | (text[1:n] != text[: n - 1])
    start = np.flatnonzero(new)
    end = np.append(start[1:], n) - 1
    return start[inside[start]], end[inside[start]], name[start[inside[start]]]


def described(documents: DataFrame) -> DataFrame:
    """(doc_id, text_id, places) of every text with a window: a digest of its words, and (symbol, start, end) of runs of windows."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            words = Words(part.column("text"))
            names = words.hashes()
            long = words.per_text >= WINDOW
            start, end, symbol = representatives(names, np.repeat(np.arange(part.num_rows), words.per_text))
            first = words.first[:-1]
            owner = np.searchsorted(words.first, start, side="right") - 1
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=part.num_rows))]).astype(np.int32)
            places = pa.StructArray.from_arrays(
                [pa.array(symbol.view(np.int64)), pa.array((start - first[owner]).astype(np.int32)), pa.array((end - first[owner]).astype(np.int32))], ["symbol", "start", "end"])
            spans = zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)
            digests = pa.array([hashlib.blake2b(names[a:b].tobytes(), digest_size=16).digest() for a, b in spans], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), digests, pa.ListArray.from_arrays(ends, places)], ["doc_id", "text_id", "places"]).filter(pa.array(long))

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(parsed, f"doc_id {kind}, text_id binary, places array<struct<symbol: long, start: int, end: int>>")


def window_hashes(documents: DataFrame) -> DataFrame:
    """(one, two, doc_id, at) for the windows that start in the `ranges` of each text: two hashes of its words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            words = Words(part.column("text"))
            both = [ngrams(words.hashes(seed), WINDOW, seed) for seed in (1, 2)]
            ranges = part.column("ranges")
            row = np.repeat(np.arange(part.num_rows), np.diff(ranges.offsets.to_numpy()))
            start, end = (ranges.flatten().field(k).to_numpy() for k in ("start", "end"))
            length = end - start + 1
            at = np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)
            row = np.repeat(row, length)
            place = at + words.first[row]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(values[place].view(np.int64)) for values in both), part.column("doc_id").take(pa.array(row)), pa.array(at.astype(np.int32))], ["one", "two", "doc_id", "at"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", "ranges").mapInArrow(hashed, f"one long, two long, doc_id {kind}, at int")


def suspect_ranges(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(doc_id) of texts that an earlier document equals; for the others, (doc_id, ranges) of windows whose symbol another one has."""
    texts = checkpointed(described(documents))
    first = texts.groupBy("text_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = side(texts.select("doc_id", "text_id").join(first, "text_id").where("doc_id > first").select("doc_id").distinct())
    places = texts.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("places").alias("place")).select("doc_id", "place.*")
    shared = places.groupBy("symbol").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("symbol")
    return copies, checkpointed(places.join(shared, "symbol").groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges")))


def _run_ends(column: str, step: int) -> Column:
    """Of a sorted array of distinct numbers, those whose neighbour on one side doesn't follow them directly."""
    numbers = F.col(column)
    return F.filter(numbers, lambda number, at: ~F.coalesce(F.get(numbers, at + step) == number + step, F.lit(False)))


def repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, whole, ranges): texts that an earlier document equals, or the starts of windows that an earlier one has."""
    copies, ranges = suspect_ranges(documents)
    free_disk(documents.sparkSession)
    windows = checkpointed(window_hashes(documents.select("doc_id", "text").join(ranges, "doc_id")))
    free_disk(documents.sparkSession)
    earliest = windows.groupBy("one", "two").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    later = windows.join(earliest, ["one", "two"]).where("doc_id > first").groupBy("doc_id").agg(F.sort_array(F.collect_set("at")).alias("at"))
    parts = later.select("doc_id", F.arrays_zip(_run_ends("at", -1).alias("start"), _run_ends("at", 1).alias("end")).alias("ranges"))
    return parts.select("doc_id", F.lit(False).alias("whole"), "ranges").unionByName(
        copies.select("doc_id", F.lit(True).alias("whole"), F.array().cast("array<struct<start: int, end: int>>").alias("ranges")))


def remove_repeats(documents: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """(doc_id, text, n_words, n_removed): each text without the words in windows that a document with a smaller id has.

    The white space after a removed word goes with it. Null stays null, with no words. Rows with one id must be equal;
    those without an id stay as they are. The columns named in `carried` are added as a struct of that name.
    """
    others = [F.struct(*carried).alias("carried")] if carried else []
    rows = documents.select("doc_id", "text", *others).join(checkpointed(repeats(documents)), "doc_id", "left")
    free_disk(documents.sparkSession)

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            column = part.column("text")
            words = Words(column)
            ranges = part.column("ranges")
            before = np.repeat(words.first[:-1], ranges.value_lengths().fill_null(0).to_numpy())
            start, end = (ranges.flatten().field(k).to_numpy() for k in ("start", "end"))
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, before + start, 1)
            np.add.at(depth, before + end + WINDOW, -1)
            gone = np.cumsum(depth)[:-1] > 0
            gone |= np.repeat(part.column("whole").fill_null(False).to_numpy(zero_copy_only=False), words.per_text)
            total = np.concatenate([[0], np.cumsum(gone)])
            text_end = np.repeat(words.offsets[1:], words.per_text)
            next_word = np.minimum(np.append(words.start[1:], len(words.data))[: len(words)], text_end)
            texts = without_ranges(column, words.start[gone], next_word[gone])
            columns = {"doc_id": part.column("doc_id"), "text": texts, "n_words": pa.array(words.per_text), "n_removed": pa.array(np.diff(total[words.first]))}
            yield pa.RecordBatch.from_pydict(columns | ({"carried": part.column("carried")} if carried else {}))

    kind = StructType([rows.schema["doc_id"]]).add("text", "string").add("n_words", "long").add("n_removed", "long")
    return rows.mapInArrow(removed, kind.add(rows.schema["carried"]) if carried else kind)


def removal_report(documents: DataFrame) -> DataFrame:
    """Per document: its words, how many were removed, and a digest of the others joined by spaces."""
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
