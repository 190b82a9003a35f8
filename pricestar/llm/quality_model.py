"""A quality classifier that compares how well a text compresses with good and with bad text as context.

Two zstandard dictionaries are built from labelled texts. Every text is compressed with both, in blocks, so that
its later parts are judged like its first; the normalised difference of the sizes is turned into a probability
by a logistic curve fitted on labelled texts that are in neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from pricestar.llm.textbatch import slices, text_buffer

#: Labelled documents of each class that the model is fitted on, about; half for the dictionaries.
TRAINING_ROWS = 2000

#: Blocks of each class in its dictionary's sample, and bytes in a block.
DICTIONARY_BLOCKS = 2000
BLOCK_BYTES = 2048
DICTIONARY_BYTES = 110_000
LEVEL = 3

#: Scores from this one on count as good.
THRESHOLD = 0.3


@dataclass(frozen=True)
class Model:
    good: bytes
    bad: bytes
    weights: tuple[float, ...] = ()


def _dictionary(blocks: list[bytes]) -> bytes:
    """A trained dictionary, or the blocks themselves where there are too few to train on."""
    if len(blocks) >= 100:
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
        except zstandard.ZstdError:
            pass
    return b"".join(blocks)[-DICTIONARY_BYTES:]


def compressed_sizes(texts: pa.Array, model: Model) -> np.ndarray:
    """Bytes of each text when compressed with good and with bad context, and before; all 0 for null and empty texts."""
    data, offsets = text_buffer(texts)
    content = data.tobytes()
    size = np.zeros((3, len(texts)), np.int64)
    size[2] = np.diff(offsets)
    for k, dictionary in enumerate((model.good, model.bad)):
        context = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        if context:
            context.precompute_compress(level=LEVEL)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=context, write_content_size=False, write_dict_id=False)
        for text, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            size[k, text] = sum(len(compressor.compress(content[at : min(at + BLOCK_BYTES, end)])) for at in range(start, end, BLOCK_BYTES))
    return size


def features(documents: DataFrame, model: Model) -> DataFrame:
    """Replaces `text` by `features`: the normalised difference of the two sizes, and how far the text shrinks at all.

    The second tells texts that repeat themselves, which leave little to compare. Both are 0 for empty texts.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    others = [f for f in documents.schema if f.name != "text"]

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            sizes = compressed_sizes(part.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in others), *map(pa.array, sizes)], [*(f.name for f in others), "_good", "_bad", "_size"])

    rows = documents.mapInArrow(sized, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "_good long, _bad long, _size long"]))
    both = F.col("_good") + F.col("_bad")
    values = F.array((F.col("_bad") - F.col("_good")) / F.greatest(both, F.lit(1)), F.log2((both / 2 + 20) / (F.col("_size") + 20)))
    return rows.select(*(f.name for f in others), values.alias("features"))


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a lightly regularised logistic regression, by Newton's method; the last is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights, penalty = np.zeros(x.shape[1]), 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = x.T @ (x * (p * (1 - p))[:, None]) + penalty * np.eye(x.shape[1])
        weights += np.linalg.solve(curvature, x.T @ (y - p) - penalty * weights)
    return weights


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """Fits the model on a bounded sample of the documents that have a quality label of 0 or 1."""
    labels = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    share = {label: min(1.0, TRAINING_ROWS / n) for label, n in labels.groupBy("quality").count().collect()}
    # The sample has a few thousand ids whatever the size of the corpus, so it is safe to broadcast.
    sample = F.broadcast(labels.sampleBy("quality", share, seed=11))
    texts = documents.select("doc_id", "text").where("text <> ''").join(sample, "doc_id").withColumn("fits", F.xxhash64("doc_id") % 2 == 0).persist()
    block = F.explode(F.filter(F.transform(F.sequence(F.lit(0), F.length("text"), F.lit(BLOCK_BYTES)), lambda at: F.substring(F.col("text"), at + 1, F.lit(BLOCK_BYTES))), lambda b: b != ""))
    blocks = texts.where("fits").select("quality", "doc_id", block.alias("block"))
    parts = {label: [row.block.encode() for row in blocks.where(F.col("quality") == label).orderBy(F.xxhash64("block"), "doc_id").limit(DICTIONARY_BLOCKS).collect()] for label in (0, 1)}
    model = Model(_dictionary(parts[1]), _dictionary(parts[0]))
    rows = features(texts.where("NOT fits").select("quality", "text"), model).collect()
    texts.unpersist()
    weights = _logistic(np.array([row.features for row in rows], float).reshape(-1, 2), np.array([row.quality for row in rows], float))
    # The sample may have another share of bad texts than the labels; the intercept makes up for that.
    weights[-1] += np.log(share.get(0, 1.0) / share.get(1, 1.0))
    return Model(model.good, model.bad, tuple(weights.tolist()))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Replaces `text` by `score`, the probability that it is good. Null and empty texts get the score of no evidence."""
    *weights, intercept = model.weights
    total = sum((F.col("features")[k] * weight for k, weight in enumerate(weights)), F.lit(intercept))
    return features(documents, model).withColumn("score", 1 / (1 + F.exp(-total))).drop("features")


def held_out() -> Column:
    """Whether a document's label is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def assess(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The quality score of every document, learned from the labels outside the held-out fifth."""
    model = train(documents, labels.where(~held_out()))
    scored = score(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
