"""Token ids as bit-packed files: encode, write in document order, read back.

Each id takes the fewest bits that hold the vocabulary's largest id. A file is Parquet with
one row for each block of documents: the packed ids, and where each document ends in them.
With one width for all ids, the bits of any document are found by multiplication, and numpy
unpacks a block or a part of it without a loop over ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.bpe import KNOWN_WORDS, byte_letters, encode_by_word, word_vocabulary
from blotter.session import scratch_path

BLOCK_IDS = 1 << 18
BLOCKS = "part int, block int, first long, width int, doc_ids array<long>, ends array<long>, packed binary"
#: A word of its own in any text, set between words that are encoded together.
BREAK = "\x01"
# Letters of ASCII and Latin-1, then maybe marks, which are a piece of their own. Apostrophes
# and "<" are left out: they can begin a suffix or a special token.
PLAIN_WORD = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([!-&(-/:;=-@\[-`{-~]*)")
BYTE_LETTERS = dict(enumerate(byte_letters()))
END_ID = 1


def pack(ids: np.ndarray, width: int) -> bytes:
    """Unsigned integers as ``width`` bits each, lowest bit first, in whole 64-bit words."""
    rows = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    rows.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(rows), width), np.uint64)  # 64 ids fill exactly ``width`` words
    for k in range(64):
        word, shift = divmod(k * width, 64)
        out[:, word] |= rows[:, k] << np.uint64(shift)
        if shift + width > 64:
            out[:, word + 1] |= rows[:, k] >> np.uint64(64 - shift)
    return out.astype("<u8").tobytes()


def unpack(packed: bytes, width: int, start: int, end: int) -> np.ndarray:
    """The ids [start, end) of a packed block; only their part of it is touched."""
    low, high = start // 64, -(-end // 64)
    words = np.frombuffer(packed, "<u8", (high - low) * width, low * width * 8).reshape(-1, width)
    out = np.empty((high - low, 64), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for k in range(64):
        word, shift = divmod(k * width, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | words[:, word + 1] << np.uint64(64 - shift)
        out[:, k] = value & mask
    return out.reshape(-1)[start - low * 64 : end - low * 64]


def small(letters: bytes) -> bytes:
    return letters.lower() if letters.isascii() else letters.decode().lower().encode()


class LibraryEncoder:
    """Encodes words with the tokenizers library, many in one call."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.width = max(1, (self.tokenizer.get_vocab_size(with_added_tokens=True) - 1).bit_length())
        (self.stop,) = self.encode([BREAK])[0]
        self.known: dict[bytes, bytes] = {}
        self.pieces: dict[bytes, bytes] = {}

    def piece(self, piece: bytes) -> bytes:
        """Ids of a piece in small letters, which the tokenizer doesn't split before its model sees it."""
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) > KNOWN_WORDS:
                self.pieces.clear()
            text = piece.decode() if piece.isascii() else piece.decode("latin-1").translate(BYTE_LETTERS)
            tokens = self.tokenizer.model.tokenize(text)
            ids = self.pieces[piece] = b"".join([t.id.to_bytes(4, "little") for t in tokens])
        return ids

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[bytes]) -> list[bytes]:
        """Ids of words: plain ones straight from the library's model, others through all its steps."""
        plain = [PLAIN_WORD.fullmatch(w) for w in words]
        others = iter(self.learn_any([w for w, m in zip(words, plain, strict=True) if not m]))
        return [self.piece(small(m[1])) + (self.piece(m[2]) if m[2] else b"") if m else next(others) for m in plain]

    def learn_any(self, words: list[bytes]) -> list[bytes]:
        texts = [w.decode() for w in words]
        if any(BREAK in t for t in texts):
            return [np.array(i, np.int32).tobytes() for i in self.encode(texts)]
        out: list[bytes] = []
        groups = [texts[k : k + 256] for k in range(0, len(texts), 256)]
        for group, ids in zip(groups, self.encode([f" {BREAK} ".join(g) for g in groups]), strict=True):
            ids = np.array(ids, np.int32)
            stops = np.flatnonzero(ids == self.stop)
            starts, ends = [0, *(stops + 1).tolist()], [*stops.tolist(), len(ids)]
            if len(starts) != len(group):
                raise ValueError("the vocabulary doesn't keep the word break apart")
            out += [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
        return out


_encoders: dict[str, LibraryEncoder] = {}


def write_token_ids(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Encode every text and write the packed ids to ``path`` in ascending order of doc_id.

    ``end_id`` is appended to each document. A null or empty text holds that id alone. Rows
    without a doc_id come first, and rows that share one stand side by side. A document is
    never split, so a block holds ``block_ids`` ids or one longer document.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _encoders:
            _encoders[vocabulary] = LibraryEncoder(vocabulary)
        encoder, end = _encoders[vocabulary], np.int32(end_id).tobytes()
        part, number, first = 0, 0, 0
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        held = 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(i) // 4 for i in ids])
            packed = pack(np.frombuffer(b"".join(ids), np.int32).astype(np.uint64), encoder.width)
            row = [part, number, first, encoder.width, doc_ids, ends.tolist(), packed]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = [c.split()[0] for c in BLOCKS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

        for batch in batches:
            for doc_id, text, p in zip(batch["doc_id"], batch["text"].cast(pa.large_binary()), batch["part"], strict=True):
                doc_ids.append(doc_id.as_py())
                ids.append(encode_by_word(text.as_py() or b"", encoder.known, encoder.learn) + end)
                part, held = p.as_py(), held + len(ids[-1]) // 4
                if held >= block_ids:
                    yield block()
                    number, first, held, doc_ids, ids = number + 1, first + held, 0, [], []
        if ids:
            yield block()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The text's hash spreads rows that share an id.
    ranged = rows.repartitionByRange(n, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    ranged.withColumn("part", F.spark_partition_id()).mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of a folder of packed ids.

    ``start`` counts the ids of all documents before this one. ``ids`` are little-endian
    unsigned 32-bit integers, for ``numpy.frombuffer(ids, "<u4")``.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row for each written partition: small enough to be summed up in order by one task.
    sizes = blocks.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: batch[name][row] for name in batch.schema.names}
                ends = np.array(value["ends"].values.to_numpy(), np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                ids = unpack(value["packed"].as_py(), value["width"].as_py(), 0, int(ends[-1])).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [
                        value["doc_ids"].values,
                        pa.array(starts + value["first"].as_py() + value["offset"].as_py()),
                        pa.array(ends - starts),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.join(offsets, "part").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids and report, from the files, each one's place and checksum."""
    path = scratch_path(spark, "token-ids")
    write_token_ids(spark.read.parquet(f"{data_dir}/documents.parquet"), path, word_vocabulary())
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
