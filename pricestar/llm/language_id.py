"""Language identification with unigram pieces, summed over all segmentations of a word.

Each language has a probability for every piece of a published vocabulary, counted on labelled texts. A word's
likelihood is the sum over all its segmentations (the forward algorithm over a trie of the distinct words), and
a text's is the product over its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from pricestar.llm.pieces import Trie, loaded
from pricestar.llm.textbatch import distinct_words, slices

#: Labelled documents per language that piece counts are learned from, about.
TRAINING_ROWS = 3000

#: Added to every piece's count.
SMOOTHING = 0.1

SLICE_BYTES = 8 << 20
UNDETERMINED = "und"


def _letters(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    return distinct_words(pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\PL+", " "))


def train(labelled: DataFrame, vocabulary: bytes) -> dict[str, np.ndarray]:
    """Piece probabilities per language from rows of (lang, text), a bounded sample of each language."""
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    share = {lang: min(1.0, TRAINING_ROWS / n) for lang, n in rows.groupBy("lang").count().collect()}
    sample = rows.sampleBy("lang", share, seed=7) if min(share.values(), default=1) < 1 else rows
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(shared.value)
        for part in (p for batch in batches for p in slices(batch, "text", SLICE_BYTES)):
            for lang in part.column("lang").unique().to_pylist():
                words, used, _ = _letters(part.filter(pc.equal(part.column("lang"), lang)).column("text"))
                encoded = pieces.model.encode(words.to_pylist(), num_threads=1)
                weight = np.repeat(np.bincount(used, minlength=len(words)), [len(ids) for ids in encoded])
                count = np.bincount([i for ids in encoded for i in ids], weight, pieces.size)
                seen = np.flatnonzero(count)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(count[seen])], ["lang", "piece", "count"])

    counts = sample.mapInArrow(counted, "lang string, piece long, count double").groupBy("lang", "piece").agg(F.sum("count").alias("count"))
    model = {lang: np.full(loaded(vocabulary).size, SMOOTHING) for lang in sorted(share)}
    for lang, piece, count in counts.collect():
        model[lang][piece] += count
    return {lang: count / count.sum() for lang, count in model.items()}


def text_likelihoods(texts: pa.Array, vocabulary: bytes, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each text in each language (the columns of `chances`), and each text's number of words."""
    pieces = loaded(vocabulary)
    words, used, offsets = _letters(texts)
    trie = Trie(words)
    # Logarithms, as the chances of a long word's pieces multiply to less than the smallest float.
    chances = np.log(chances)
    forward = np.zeros((len(trie.parent), chances.shape[1]))
    for level, endings in trie.levels(pieces):
        total = np.full((level.stop - level.start, chances.shape[1]), -np.inf)
        for place, before, piece in endings:
            total[place] = np.logaddexp(total[place], forward[before] + chances[piece])
        forward[level] = total
    n_words = np.diff(offsets)
    text = np.repeat(np.arange(len(texts)), n_words)
    by_word = forward[trie.terminal]
    return np.stack([np.bincount(text, column[used], len(texts)) for column in by_word.T], axis=1), n_words


def predict(documents: DataFrame, model: dict[str, np.ndarray], vocabulary: bytes) -> DataFrame:
    """(doc_id, lang_pred, score) of every row; the score is the language's probability if all are equally common.

    A text that is null or has no letter is `und` with score 0.
    """
    languages = sorted(model)
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, np.stack([model[lang] for lang in languages], axis=1) if model else np.ones((1, 0))))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages, UNDETERMINED], object)
        for part in (p for batch in batches for p in slices(batch, "text", SLICE_BYTES)):
            if languages:
                likelihood, n_words = text_likelihoods(part.column("text"), *shared.value)
                best = np.where(n_words > 0, likelihood.argmax(axis=1), -1)
                score = np.where(n_words > 0, 1 / np.exp(likelihood - likelihood.max(axis=1, keepdims=True)).sum(axis=1), 0.0)
            else:
                best, score = np.full(part.num_rows, -1), np.zeros(part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(predicted, f"doc_id {kind}, lang_pred string, score double")


def held_out(fold: int, folds: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def identify(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out quarter."""
    model = train(documents.where(~held_out(2, 4)), vocabulary)
    return predict(documents, model, vocabulary).select("doc_id", held_out(2, 4).alias("held_out"), "lang_pred", "score")
