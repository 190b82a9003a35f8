"""Passages that repeat themselves: runs of words with a period, each at its greatest extent.

A run that repeats its period of q words often enough holds several equal words at multiples of q. Such places on the
grids of all periods are the only candidates. How far words go on being equal from two places on (their common extension) then tells each run's
extent, forwards and, on the reversed words, backwards.

Extensions are looked up. Only suffixes at places of a difference cover are sorted: within COVER_STEP - 1 words from any
two places, both reach a sorted suffix at once. So a few words are compared, and what the two suffixes have in common is the least of the common
lengths of neighbours between them in sorted order, which a sparse table has ready.

All documents of a slice are handled together, with a word of its own after each, so that no run goes beyond a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from pricestar.llm.textbatch import distinct_words, slices

#: A run has so many words, and so many times its period, at least.
LEAST_WORDS, LEAST_PERIODS = 6, 4

#: Every difference of two places modulo COVER_STEP is one of two numbers of the cover.
COVER_STEP, COVER = 13, np.array([0, 1, 3, 9])

#: Pairs of places whose extensions are looked up at once.
PAIRS = 1 << 18

#: For two places modulo COVER_STEP, the words to the next places where both are in the cover.
_STEPS = np.array([[min(k for k in range(COVER_STEP) if {(a + k) % COVER_STEP, (b + k) % COVER_STEP} <= {*COVER.tolist()}) for b in range(COVER_STEP)] for a in range(COVER_STEP)])


class Extensions:
    """How many words from two places on are equal. The numbers of the words must end with one that occurs nowhere else."""

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.full(COVER_STEP, -1, words.dtype)])
        periods = -(-len(words) // COVER_STEP)
        places = (np.arange(periods)[:, None] * COVER_STEP + COVER).ravel()
        self.places = places = places[places < len(words)]
        order = np.lexsort([self.words[places + k] for k in reversed(range(COVER_STEP))])
        blocks = self.words[places[order, None] + np.arange(COVER_STEP)]
        ranks = [self._ranked(order, (blocks[1:] != blocks[:-1]).any(axis=1))]
        # The suffix after COVER_STEP words is sorted too; its number is greater by the size of the cover.
        step = len(COVER)
        while ranks[-1].max(initial=0) + 1 < len(places):
            after = np.append(ranks[-1][step:], np.full(min(step, len(places)), -1))
            order = np.lexsort([after, ranks[-1]])
            ranks.append(self._ranked(order, (np.diff(ranks[-1][order]) != 0) | (np.diff(after[order]) != 0)))
            step *= 2
        self.rank = ranks[-1]
        self.number = np.full(len(self.words) + 1, -1)
        self.number[places] = np.arange(len(places))
        self.table = [self._neighbours(order, ranks)]
        while 2 ** len(self.table) < len(order):
            last, width = self.table[-1], 2 ** (len(self.table) - 1)
            self.table.append(np.minimum(last[:-width], last[width:]))

    @staticmethod
    def _ranked(order: np.ndarray, new: np.ndarray) -> np.ndarray:
        rank = np.empty(len(order), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(new)])[: len(order)]
        return rank

    def _neighbours(self, order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """The words that each sorted suffix has in common with the next one."""
        one, two = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(one), np.int64)
        for level, rank in reversed([*enumerate(ranks)]):
            within = np.maximum(one, two) < len(rank)
            same = within & (rank[np.where(within, one, 0)] == rank[np.where(within, two, 0)])
            one, two = one + same * len(COVER) * 2**level, two + same * len(COVER) * 2**level
            common += same * COVER_STEP * 2**level
        return common + self._compared(self.places[order[:-1]] + common, self.places[order[1:]] + common, np.full(len(one), COVER_STEP))

    def _compared(self, one: np.ndarray, two: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from the places on, up to a number, found by comparing them."""
        common = np.zeros(len(one), np.int64)
        left = np.arange(len(one))
        for k in range(COVER_STEP):
            left = left[(most[left] > k)]
            left = left[self.words[one[left] + k] == self.words[two[left] + k]]
            common[left] += 1
        return common

    def __call__(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """The equal words from each of the places `one` and the different places `two` on."""
        steps = _STEPS[one % COVER_STEP, two % COVER_STEP]
        common = self._compared(one, two, steps)
        on = np.flatnonzero(common == steps)
        a, b = (self.rank[self.number[x[on] + steps[on]]] for x in (one, two))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            here = level == k
            common[on[here]] += np.minimum(self.table[k][low[here]], self.table[k][high[here] - 2**k])
        return common


def candidates(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of words that recur on the grid of a period as often as those in a run do, in parts.

    `longest` is the number of words in the longest text.
    """
    places, periods, size = [], [], 0
    for period in range(1, longest // LEAST_PERIODS + 1):
        grid = words[::period]
        same = grid[1:] == grid[:-1]
        count = LEAST_PERIODS - 1
        found = np.flatnonzero(np.logical_and.reduce([same[k : len(same) - count + 1 + k] for k in range(count)])) if len(same) >= count else []
        if len(found):
            places.append(found * period)
            periods.append(np.full(len(found), period))
            size += len(found)
        if size > PAIRS:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, size = [], [], 0
    if size:
        yield np.concatenate(places), np.concatenate(periods)


def runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start, then period."""
    found = [np.zeros((0, 3), np.int64)]
    ahead = None
    for places, periods in candidates(words, longest):
        if ahead is None:
            # Reversed, the words need an end of their own, too.
            ahead, behind = Extensions(words), Extensions(np.append(words[::-1], words.max() + 1))
        for part in range(0, len(places), PAIRS):
            place, period = places[part : part + PAIRS], periods[part : part + PAIRS]
            start = place - behind(len(words) - place, len(words) - place - period)
            length = place + period + ahead(place, place + period) - start
            long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            found.append(np.unique(np.stack([start, length, period], axis=1)[long], axis=0))
    # A run is found for multiples of its period, too.
    every = np.unique(np.concatenate(found), axis=0)
    every = every[np.append(True, (every[1:, :2] != every[:-1, :2]).any(axis=1))[: len(every)]]
    return every[np.lexsort([every[:, 2], every[:, 0]])]


def find(documents: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of every row: runs (start, length, period) by start and period, and the text with each run reduced to its first period.

    A run is a stretch of words with its smallest period that no neighbouring word extends, of at least LEAST_WORDS words and LEAST_PERIODS
    periods. Words are separated by ASCII white space and numbered from 0; collapsed texts have single spaces. Null and
    empty texts have no run and collapse to an empty text. Repeated rows stay repeated.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            terms, numbers, first = distinct_words(pc.fill_null(part.column("text"), ""))
            size = np.diff(first)
            # After each text comes a number of its own.
            words = np.insert(numbers.astype(np.int64), first[1:], len(terms) + np.arange(len(size)))
            start, length, period = runs(words, int(size.max(initial=0))).T
            begins = first + np.arange(len(first))
            text = np.searchsorted(begins, start, side="right") - 1
            dropped = np.zeros(len(words) + 1, np.int64)
            np.add.at(dropped, start + period, 1)
            np.add.at(dropped, start + length, -1)
            kept = np.delete(np.cumsum(dropped[:-1]) == 0, begins[1:] - 1)
            ends = np.concatenate([[0], np.cumsum(kept)])[first]
            found = pa.StructArray.from_arrays([pa.array(x) for x in (start - begins[text], length, period)], ["start", "length", "period"])
            counts = np.searchsorted(text, np.arange(len(size) + 1)).astype(np.int32)
            rest = pa.LargeListArray.from_arrays(pa.array(ends), terms.take(pa.array(numbers[kept])))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(counts, found), pc.binary_join(rest, pa.scalar(" ", terms.type)).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(searched, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def report(documents: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"], -run["start"], -run["period"], run.alias("run"))))["run"]
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return find(documents).select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "longest.*", F.call_function("div", 1000 * F.col("longest.length"), F.col("longest.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
