"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

The distinct words of a slice of documents are encoded together: their symbols lie in one flat numpy array,
and every round looks up all adjacent pairs by binary search over the sorted pair keys and applies each
word's lowest-ranked merge. The cost follows the distinct words, and no data is shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from pricestar.llm.textbatch import distinct_words, slices, text_buffer

#: Bytes of text whose distinct words are encoded together.
SLICE_BYTES = 8 << 20

_NO_RANK = np.iinfo(np.int64).max

#: Text of these characters alone is its own canonical composition, and its classes and lower case are the same
#: in every Unicode version.
_PLAIN = r"^[\t\n\r\x20-\x7E\x{A1}-\x{12F}\x{131}-\x{24F}\x{2010}-\x{2027}]*$"
_PLAIN_LOWER = r"^[\x21-\x40\x5B-\x7E\x{A1}-\x{12F}\x{131}-\x{24F}\x{2010}-\x{2027}]*$"


class WordBpe:
    """The merges of a tokenizer file whose words end in a suffix and whose symbols are single bytes."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocabulary = dict(model["vocab"])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        library = Tokenizer.from_str(definition)
        self.normalize = library.normalizer.normalize_str
        self.pretokenize = library.pre_tokenizer.pre_tokenize_str
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.lines = regex.compile(split["pattern"]["Regex"] + "|\n")
        self.special = special
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

        suffix = model["end_of_word_suffix"] or ""
        alphabet = _byte_alphabet()
        self.characters = {c: b for b, c in enumerate(alphabet)}
        self.inner = np.array([vocabulary[c] for c in alphabet], np.int64)
        self.last = np.array([vocabulary[c + suffix] for c in alphabet], np.int64)

        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right, merged = (np.array([vocabulary[x] for x in side], np.int64) for side in ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        rank = np.arange(len(pairs))
        first_use = np.full(max(vocabulary.values()) + 1, _NO_RANK)
        np.minimum.at(first_use, left, rank)
        np.minimum.at(first_use, right, rank)
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.rank, self.merged = keys[order], rank[order], merged
        #: Merges after which no better pair can arise, so that all their places in a word merge at once.
        self.settled = first_use[merged] > rank

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of non-empty words in one array, and the n + 1 offsets of the words in it."""
        data, offsets = text_buffer(words)
        ends = offsets[1:]
        symbols = self.inner[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        word = np.repeat(np.arange(len(words)), np.diff(offsets))
        rank = self._ranks(symbols, word, np.arange(len(symbols)))
        done_words, done_symbols = [word[:0]], [symbols[:0]]
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            open_ = best != _NO_RANK
            done_words.append(word[~open_])
            done_symbols.append(symbols[~open_])
            symbols, word, rank, best = symbols[open_], word[open_], rank[open_], best[open_]
            chosen = self._apart(np.flatnonzero(rank == best), word, best)
            symbols[chosen] = self.merged[rank[chosen]]
            keep = np.ones(len(symbols), bool)
            keep[chosen + 1] = False
            place = np.cumsum(keep) - 1
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            changed = np.concatenate([place[chosen], np.maximum(place[chosen] - 1, 0)])
            rank[changed] = self._ranks(symbols, word, changed)
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        order = np.argsort(word, kind="stable")
        return symbols[order].astype(np.int32), np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(words)))])

    def _ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The ranks of the pairs that start at the given places; no rank where a word ends or no merge fits."""
        rank = np.full(len(at), _NO_RANK)
        inside = np.flatnonzero(word[at] == np.append(word, -1)[at + 1])
        keys = symbols[at[inside]] << 32 | symbols[at[inside] + 1]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        rank[inside] = np.where(self.keys[found] == keys, self.rank[found], _NO_RANK)
        return rank

    def _apart(self, chosen: np.ndarray, word: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Drops pairs that overlap the one before them, and all but a word's first where the merge isn't settled."""
        run_start = np.maximum.accumulate(np.where(np.diff(chosen, prepend=-2) != 1, np.arange(len(chosen)), 0))
        keep = (np.arange(len(chosen)) - run_start) % 2 == 0
        first = np.diff(word[chosen], prepend=-1) != 0
        return chosen[keep & (first | self.settled[best[chosen]])]

    def normalized(self, text: str) -> str:
        """The text as its words are taken from it; a special token in it becomes `S` and its id.

        Normalised text has no upper-case letter, so nothing else looks like that.
        """
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        return " ".join(f"S{self.special[part]}" if part in self.special else self.normalize(part) if part else "" for part in parts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' token ids in one array, and the n + 1 offsets of the texts in it; null is an empty text."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        plain = pc.match_substring_regex(texts, _PLAIN)
        if self.special_pattern:
            plain = pc.and_not(plain, pc.match_substring_regex(texts, self.special_pattern.pattern))
        lower = pc.utf8_lower(texts)
        if not pc.all(plain).as_py():
            others = [self.normalized(text) for text in texts.filter(pc.invert(plain)).to_pylist()]
            lower = pc.replace_with_mask(lower, pc.invert(plain), pa.array(others, pa.large_string()))
        chunks, in_order, in_text = distinct_words(lower)
        ids, ends = self._encode_chunks(chunks)
        return _gathered(ids, ends, in_order, in_text)

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Splits distinct chunks into words, all plain ones with one call, and encodes the distinct words."""
        plain = pc.match_substring_regex(chunks, _PLAIN_LOWER).to_numpy(zero_copy_only=False)
        found = pa.array(self.lines.findall("\n".join(chunks.filter(pa.array(plain)).to_pylist())), pa.large_string())
        line = pc.equal(found, "\n").to_numpy(zero_copy_only=False)
        owner = [np.flatnonzero(plain)[np.cumsum(line)[~line]]]
        words = [found.filter(pa.array(~line)).cast(pa.large_binary())]
        special = {}
        for k in np.flatnonzero(~plain).tolist():
            chunk = chunks[k].as_py()
            if chunk[0] == "S":
                special[k] = int(chunk[1:])
                pieces = [b"\0"]
            else:
                pieces = [bytes(map(self.characters.__getitem__, piece)) for piece, _ in self.pretokenize(chunk)]
            owner.append(np.full(len(pieces), k))
            words.append(pa.array(pieces, pa.large_binary()))
        owner = np.concatenate(owner)
        order = np.argsort(owner, kind="stable")
        distinct = pa.chunked_array(words).combine_chunks().dictionary_encode()
        ids, ends = self.encode_words(distinct.dictionary)
        in_chunk = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(chunks)))])
        ids, ends = _gathered(ids, ends, distinct.indices.to_numpy()[order], in_chunk)
        for k, number in special.items():
            ids[ends[k]] = number
        return ids, ends


def _gathered(values: np.ndarray, ends: np.ndarray, picks: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Joins the value runs named by `picks`; `groups` are offsets into picks, returned as offsets into the result."""
    length = np.diff(ends)[picks]
    to = np.concatenate([[0], np.cumsum(length)])
    return values[np.arange(to[-1]) + np.repeat(ends[:-1][picks] - to[:-1], length)], to[groups]


def _byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself if visible in Latin-1, else the next free one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(0x100 + hidden.index(b)) for b in range(256)]


@lru_cache(maxsize=2)
def _loaded(definition: str) -> WordBpe:
    return WordBpe(definition)


@lru_cache(maxsize=2)
def token_strings(definition: str) -> np.ndarray:
    """The string of each token id."""
    spec = json.loads(definition)
    numbers = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = np.full(max(numbers.values(), default=0) + 1, "", object)
    for token, number in numbers.items():
        tokens[number] = token
    return tokens


def read_vocabulary(path: str | None = None) -> str:
    """The text of a tokenizer file, by default the word-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    model = _loaded(vocabulary)
    for part in (p for batch in batches for p in slices(batch, "text", SLICE_BYTES)):
        ids, offsets = model.encode(part.column("text"))
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(offsets.astype(np.int32), ids)], ["id", "token_ids"])


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    tokens = token_strings(vocabulary)
    for batch in batches:
        lists = batch.column("token_ids")
        ids, ends = lists.flatten().to_numpy(), np.cumsum(pc.fill_null(lists.value_lengths(), 0).to_numpy()).tolist()
        texts = [" ".join(tokens[ids[start:end]]) for start, end in zip([0, *ends], ends, strict=False)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])


def encode(documents: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", decoded: bool = False) -> DataFrame:
    """Token ids of every text: (id, token_ids), and with `decoded` also the text they decode to.

    A null or empty text has no tokens; repeated rows stay repeated.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _encoded(batches, shared.value)
        return _decoded(found, shared.value) if decoded else found

    schema = f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>" + ", decoded string" * decoded
    return rows.mapInArrow(mapped, schema).withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds `decoded` to rows with `token_ids`: the tokens joined by spaces, as the tokenizers library does for a file without a decoder.

    A null or empty list gives an empty text. An older column of that name is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    rows = encoded.drop("decoded")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", decoded string"
    return rows.mapInArrow(lambda batches: _decoded(batches, shared.value), schema)


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    return encode(documents, vocabulary, decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
