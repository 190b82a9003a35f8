"""Token counts of texts under a unigram model, without tokenizing every text.

A text's pre-tokens are its white-space separated words, however long, each with a leading space. The count of
a pre-token is the number of pieces in its likeliest segmentation; of equally likely ones, the shortest counts.
Piece probabilities follow Zipf's law over the order of the published vocabulary; bytes that stand in for unknown
characters are less likely than any piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from pricestar.llm.pieces import Pieces, Trie, loaded
from pricestar.llm.textbatch import distinct_words, slices

SLICE_BYTES = 8 << 20


def piece_scores(pieces: Pieces) -> np.ndarray:
    """Log-probabilities up to a constant: minus the logarithm of a piece's place in the vocabulary."""
    scores = -np.log(np.arange(pieces.size) + 1.0)
    scores[pieces.is_byte] = -2 * np.log(pieces.size)
    return scores


def word_counts(words: pa.Array, pieces: Pieces) -> np.ndarray:
    """Tokens in each of the distinct words, from one forward pass over their trie."""
    trie, scores = Trie(words), piece_scores(pieces)
    best = np.zeros(len(trie.parent))
    count = np.zeros(len(trie.parent), np.int64)
    for level, endings in trie.levels(pieces):
        top, fewest = np.full(level.stop - level.start, -np.inf), np.zeros(level.stop - level.start, np.int64)
        for place, before, piece in endings:
            score, tokens = best[before] + scores[piece], count[before] + 1
            better = (score > top[place]) | ((score == top[place]) & (tokens < fewest[place]))
            top[place[better]], fewest[place[better]] = score[better], tokens[better]
        best[level], count[level] = top, fewest
    return count[trie.terminal]


def count_tokens(documents: DataFrame, vocabulary: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, n_tokens) of every text; both are 0 for null, empty and blank texts. Repeated rows stay repeated."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(shared.value)
        for part in (p for batch in batches for p in slices(batch, "text", SLICE_BYTES)):
            words, used, offsets = distinct_words(pc.fill_null(part.column("text"), ""))
            total = np.concatenate([[0], np.cumsum(word_counts(words, pieces)[used])])
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(offsets)), pa.array(np.diff(total[offsets]))], ["id", "n_words", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"id {kind}, n_words long, n_tokens long").withColumnRenamed("id", id_column)
