"""Byte-pair encoding and decoding with the vocabulary file of a public tokenizer.

A word is a doubly linked list of symbols and a priority queue of possible merges. The
lowest rank is merged first; entries whose symbols have changed since are skipped. Text is
made of few distinct words, so each task keeps the words that it has met.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.hashing import slices, text_bytes

KNOWN_WORDS = 200_000  # words that a task keeps; beyond, it starts anew
KNOWN_BYTES = 64  # longer words are seldom met again and aren't kept
TEXT_AT_ONCE = 2 << 20  # bytes
DECODED_AT_ONCE = 1 << 20  # ids
POSITION = (1 << 32) - 1
UNICODE_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters, other = {b: chr(b) for b in plain}, 256
    for b in range(256):
        if b not in letters:
            letters[b], other = chr(other), other + 1
    return [letters[b] for b in range(256)]


class WordBpe:
    """A byte-level BPE vocabulary with word ends, lower case and no white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or spec["decoder"]:
            raise ValueError(f"{path}: not a lower-case word-end BPE vocabulary")
        end, vocab = model["end_of_word_suffix"], model["vocab"]
        letters = byte_letters()
        self.path, self.library, self.letters = path, None, {c: byte for byte, c in enumerate(letters)}
        self.inner = [vocab[c] for c in letters]
        self.last = [vocab[c + end] for c in letters]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        # The stated pattern, with white space spelled out: libraries disagree on what \s holds.
        self.pieces = regex.compile(split["pattern"]["Regex"].replace(r"[^\s", "[^" + UNICODE_SPACES))
        self.known: dict[bytes, tuple[int, ...]] = {}
        names = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge neighbouring symbols, lowest rank first and leftmost among equals."""
        n, ranks, merged = len(symbols), self.ranks, self.merged
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [
            rank << 32 | i for i in range(n - 1) if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None
        ]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i, rank = entry & POSITION, entry >> 32
            j = after[i]
            if j == n or ranks.get((symbols[i], symbols[j])) != rank:
                continue  # stale: one of the two has been merged since
            symbols[i], symbols[j] = merged[rank], -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                    heappush(queue, rank << 32 | i)
            if (h := before[i]) >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
                heappush(queue, rank << 32 | h)
        return [s for s in symbols if s >= 0]

    def encode_word(self, word: str) -> list[int]:
        """Token ids of a text without white space, special tokens included."""
        ids: list[int] = []
        for part in self.specials.split(word) if "<|" in word else [word]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            if not part.isascii() and any(unicodedata.category(c) == "Cn" for c in part):
                for piece in self.library_pieces(part):
                    ids += self.encode_piece(piece)
                continue
            part = unicodedata.normalize("NFC", part)
            # Letter by letter where a sigma would take its form from its place in the word.
            part = "".join(map(str.lower, part)) if "Σ" in part else part.lower()
            for piece in self.pieces.findall(part):
                ids += self.encode_piece(piece.encode())
        return ids

    def library_pieces(self, text: str) -> list[bytes]:
        """Pieces of a text with characters newer than Python's tables, by the library's own tables."""
        if self.library is None:
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_file(self.path)
        pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes(map(self.letters.__getitem__, piece)) for piece, _ in pieces]

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece; those of the pieces met before are kept."""
        ids = self.known.get(piece)
        if ids is None:
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            ids = tuple(self.merge([*map(self.inner.__getitem__, piece[:-1]), self.last[piece[-1]]]))
            if len(piece) <= KNOWN_BYTES:
                self.known[piece] = ids
        return ids


def encode_by_word(text: bytes, known: dict[bytes, bytes], learn: Callable[[list[bytes]], list[bytes]]) -> bytes:
    """Ids of a text as little-endian 32-bit integers, put together from those of its words.

    ``learn`` gives the ids of words that aren't ``known`` yet. White space ends every token,
    so a word's ids don't depend on its neighbours. Letter case doesn't count; it is dropped
    early where that can't change how accents are composed.
    """
    if text.isascii() and b"<|" not in text:
        text = text.lower()
    words = text.split()
    ids = [*map(known.get, words)]
    if None in ids:
        new = list({w for w, i in zip(words, ids, strict=True) if i is None})
        if len(known) > KNOWN_WORDS:
            known.clear()
        found = dict(zip(new, learn(new), strict=True))
        known.update((w, i) for w, i in found.items() if len(w) <= KNOWN_BYTES)
        ids = [found[w] if i is None else i for w, i in zip(words, ids, strict=True)]
    return b"".join(ids)


def id_lists(ids: list[bytes]) -> pa.Array:
    """A column of integer lists from packed 32-bit ids."""
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


_loaded: dict[str, tuple[WordBpe, dict[bytes, bytes]]] = {}


def _vocabulary(path: str) -> tuple[WordBpe, dict[bytes, bytes]]:
    """The vocabulary and its known words, loaded once in each Python worker."""
    if path not in _loaded:
        _loaded[path] = WordBpe(path), {}
    return _loaded[path]


def _decoded(ids: pa.Array, names: pa.Array) -> pa.Array:
    """The text of each list of ids: their names, parted by spaces."""
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
    flat, texts = ids.flatten(), [pa.array([], pa.string())]
    for row, end in slices(ends, DECODED_AT_ONCE):
        part = flat.slice(ends[row], ends[end] - ends[row])
        known = pc.and_(pc.greater_equal(part, 0), pc.less(part, len(names)))
        words = names.take(pc.if_else(known, part, None))
        lists = pa.ListArray.from_arrays(pa.array(ends[row : end + 1] - ends[row], pa.int32()), words)
        if words.null_count:
            texts.append(pa.array([" ".join(w for w in x if w is not None) for x in lists.to_pylist()], pa.string()))
        else:
            texts.append(pc.binary_join(lists, " "))
    return pa.concat_arrays(texts)


def bpe_encode(docs: DataFrame, vocabulary: str, column: str = "text", into: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add the token ids of a text column as an array of integers.

    ``vocabulary`` is the path of a tokenizer file that every executor can open. No special
    token is added; those written in a text get their id. A null, empty or blank text gives
    an empty array. With ``decoded``, a column of that name gets the text that the ids stand
    for, as ``bpe_decode`` gives it. All other columns are kept; those named like a new one are
    replaced.
    """
    new = [into, decoded] if decoded else [into]
    keep = [c for c in docs.columns if c == column or c not in new]
    out = [c for c in keep if c not in new]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, known = _vocabulary(vocabulary)
        learn = lambda words: [np.array(bpe.encode_word(w.decode()), np.int32).tobytes() for w in words]
        for batch in batches:
            for row, end in slices(text_bytes(batch[column])[1], TEXT_AT_ONCE):
                part = batch.slice(row, end - row)
                texts = part[column].cast(pa.large_binary())
                ids = id_lists([encode_by_word(t.as_py() or b"", known, learn) for t in texts])
                added = [ids, _decoded(ids, bpe.names)] if decoded else [ids]
                yield pa.RecordBatch.from_arrays([*part.select(out).columns, *added], [*out, *new])

    rows = docs.select(*keep)
    kinds = {into: T.ArrayType(T.IntegerType()), decoded: T.StringType()}
    return rows.mapInArrow(encode, T.StructType([*(rows.schema[c] for c in out), *(T.StructField(c, kinds[c]) for c in new)]))


def bpe_decode(docs: DataFrame, vocabulary: str, column: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text of a column of token ids: their vocabulary strings, parted by spaces.

    Special tokens are written out and unknown ids skipped. A null or empty array gives an
    empty text. All other columns are kept; one named ``into`` is replaced.
    """
    keep = [c for c in docs.columns if c != into]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = _vocabulary(vocabulary)[0].names
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _decoded(batch[column], names)], [*keep, into])

    rows = docs.select(*keep)
    return rows.mapInArrow(decode, T.StructType([*rows.schema, T.StructField(into, T.StringType())]))


def word_vocabulary() -> str:
    """The word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of BPE tokens, and digests of its ids and of the decoded text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return bpe_encode(docs, word_vocabulary(), decoded="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
