"""Alignment of the tokens that two tokenizers cut the same text into.

Groups are the smallest stretches of bytes at whose ends both tokenizations have a cut. Every
token points to its farthest-right overlapping token. Following all pointers at once, and
doubling them each time, leads every token to the last one of its group, which names the group.

No token of either vocabulary goes from a letter or mark on to a space, so a text falls into
cells there that are tokenized alike everywhere. Each bucket of documents aligns its distinct
cells, and shuffles distinct pairs of ids with their counts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.bpe import byte_letters
from blotter.llm.buckets import deal
from blotter.session import cut_lineage

# A space, all white space after it, and what follows up to the next space behind another character.
CELL = re.compile(r" \s*+(?:\S++|[^\S ]\s*+)*+")
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CELLS_TOGETHER = 1 << 13
BUCKET_BYTES = 4 << 20
Key = tuple[pa.Scalar, ...]


class ByteTokens:
    """Byte-level BPE of a tokenizer file, run by a faster library that gives the same ids."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        special = {t["id"] for t in spec["added_tokens"]}
        value = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(map(value.__getitem__, token)): i for token, i in vocab.items() if i not in special}
        joined = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or joined != sorted(joined):
            raise ValueError(f"{path}: not a byte-level vocabulary with ids in the order of its merges")
        self.encode = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.pieces = [b""] * (max(vocab.values()) + 1)
        for token, i in ranks.items():
            self.pieces[i] = token


class PieceTokens:
    """A sentence-piece vocabulary, which puts a space before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError(f"{path}: tokens go on behind a space")
        self.pieces = [
            bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        ]
        space = [model.piece_to_id("▁")]
        self.encode = lambda text: model.encode(text[1:]) if text != " " else space


def _numbers(items: Iterable[int], kind=np.int64) -> np.ndarray:
    return np.fromiter(items, kind)


def _sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sum of the values between neighbouring cuts."""
    return np.diff(np.append(0, np.cumsum(values))[cuts])


class Cells:
    """The tokens of distinct cells, in a row, and how they align.

    ``whole`` tells the cells whose tokens give back their bytes; the others have no tokens.
    """

    def __init__(self, cells: list[str], first: ByteTokens, second: PieceTokens):
        self.first, self.second = first, second
        self.whole = np.zeros(len(cells), bool)
        parts = [[], []]
        order = []
        # A cell that ends in white space, the last one of its text, can't stand before another one.
        plain = [k for k, cell in enumerate(cells) if not cell[-1].isspace()]
        groups = [plain[k : k + CELLS_TOGETHER] for k in range(0, len(plain), CELLS_TOGETHER)]
        groups += [[k] for k, cell in enumerate(cells) if cell[-1].isspace()]
        while groups:
            group = groups.pop()
            text = "".join([cells[k] for k in group])
            ids = [side.encode(text) for side in (first, second)]
            if all(b"".join(map(side.pieces.__getitem__, i)) == text.encode() for side, i in zip((first, second), ids, strict=True)):
                order += group
                for part, i in zip(parts, ids, strict=True):
                    part.append(np.array(i, np.int64))
            elif len(group) > 1:
                groups += [group[: len(group) // 2], group[len(group) // 2 :]]
        self.order = np.array(order, np.int64)
        self.whole[self.order] = True
        self.a, self.b = (np.concatenate([np.zeros(0, np.int64), *part]) for part in parts)
        a_size, b_size = (_numbers(map(len, side.pieces)) for side in (first, second))
        self.a_end, self.b_end = np.cumsum(a_size[self.a]), np.cumsum(b_size[self.b])
        self.end = np.cumsum(_numbers(len(cells[k].encode()) for k in order))
        self._align()

    def _align(self) -> None:
        """The group of every token, and every pair of tokens that share a byte."""
        a, b = len(self.a), len(self.b)
        # The token of the other side that holds a token's last byte is its farthest-right neighbour.
        to_b = np.searchsorted(self.b_end, self.a_end)
        to_a = np.searchsorted(self.a_end, self.b_end)
        last = self.a_end[to_a] == self.b_end
        pointer = np.concatenate([a + to_b, np.where(last, a + np.arange(b), to_a)])
        while not np.array_equal(pointer, further := pointer[pointer]):
            pointer = further
        number = np.cumsum(last) - 1
        self.group = number[pointer - a]
        self.group_end = self.b_end[last]
        # Between two neighbouring cuts of either side lies one token of each.
        cuts = np.union1d(self.a_end, self.b_end)
        self.link_end = cuts
        self.links = self.a[np.searchsorted(self.a_end, cuts)] << 32 | self.b[np.searchsorted(self.b_end, cuts)]

    def per_cell(self, ends: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        """Number, or sum of values, of the tokens, groups or links with these ends, for each cell."""
        out = np.zeros(len(self.whole), np.int64)
        cuts = np.append(0, np.searchsorted(ends, self.end, "right"))
        out[self.order] = np.diff(cuts) if values is None else _sums(values, cuts)
        return out

    def descriptions(self) -> list[bytes]:
        """``a1,a2|b1;`` for each group of a cell: its ids on both sides."""
        marks = [[str(i).encode() + mark for i in range(max(len(self.first.pieces), len(self.second.pieces)))] for mark in (b",", b"|", b";")]
        side = np.repeat([0, 1], [len(self.a), len(self.b)])
        order = np.argsort(self.group * 2 + side, kind="stable")
        ids, key = np.concatenate([self.a, self.b])[order], (self.group * 2 + side)[order]
        closing = np.append(key[1:] != key[:-1], True)[: len(key)]
        mark = np.where(closing, 1 + key % 2, 0)
        words = [marks[m][i] for m, i in zip(mark.tolist(), ids.tolist(), strict=True)]
        cuts = np.append(0, np.searchsorted(self.group_end, self.end, "right")) * 2
        cuts = np.searchsorted(key, cuts).tolist()
        out = [b""] * len(self.whole)
        for k, low, high in zip(self.order.tolist(), cuts[:-1], cuts[1:], strict=True):
            out[k] = b"".join(words[low:high])
        return out


_tokenizers: dict[str, ByteTokens | PieceTokens] = {}


def _loaded(path: str) -> ByteTokens | PieceTokens:
    """A vocabulary, loaded once in each Python worker."""
    if path not in _tokenizers:
        _tokenizers[path] = PieceTokens(path) if path.endswith(".model") else ByteTokens(path)
    return _tokenizers[path]


def _cells(table: pa.Table, first: str, second: str) -> tuple[Cells, list[np.ndarray]]:
    """The distinct cells of a bucket, and each document's cells as numbers."""
    known: dict[str, int] = {}
    docs = []
    for text in table["text"]:
        found = CELL.findall(f" {text}") if (text := text.as_py()) else []
        docs.append(_numbers((known.setdefault(cell, len(known)) for cell in found), np.int32))
    return Cells(list(known), _loaded(first), _loaded(second)), docs


def align_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Align the tokens of two tokenizers in each text of ``docs`` (doc_id, text).

    ``first`` is the path of a byte-level tokenizer file, ``second`` that of a sentence-piece
    model, which reads a space before each text; so does the first one here. Special tokens
    written in a text are plain text. Returns one row for each input row: doc_id, n_a and n_b
    (tokens), n_groups, n_links (pairs of tokens that share a byte), n_best (links whose pair
    of ids is, in the corpus, the most frequent one of its second id, ties included),
    count_sum (over links, how often the corpus links the two ids) and groups, the bytes
    ``a1,a2|b1;a3|b2,b3`` of ids in order.

    Null and empty texts have no tokens, nor have those whose tokens don't give back their
    bytes, such as texts with U+2581. They count zeros. Repeated rows are counted each, and
    may lack a doc_id. Other columns are ignored.
    """

    def whole(cells: Cells, doc: np.ndarray) -> bool:
        return bool(len(doc)) and bool(cells.whole[doc].all())

    def pairs(key: Key, table: pa.Table) -> pa.Table:
        cells, found = _cells(table, first, second)
        times = np.zeros(len(cells.whole), np.int64)
        for doc in found:
            if whole(cells, doc):
                times += np.bincount(doc, minlength=len(times))
        ids, place = np.unique(cells.links, return_inverse=True)
        weight = np.repeat(times[cells.order], cells.per_cell(cells.link_end)[cells.order])
        count = np.zeros(len(ids), np.int64)
        np.add.at(count, place, weight)
        return pa.table({"bucket": pa.array(np.full(len(ids), key[0].as_py(), np.int32)), "pair": ids, "n": count}).filter(pa.array(count > 0))

    def documents(key: Key, table: pa.Table, counted: pa.Table) -> pa.Table:
        cells, found = _cells(table, first, second)
        counted = counted.sort_by("pair")
        known = counted["pair"].to_numpy()
        at = np.minimum(np.searchsorted(known, cells.links), max(len(known) - 1, 0))
        # Pairs that stand in unused cells alone have no count; no document asks for them.
        total, best = (counted[c].to_numpy()[at] if len(known) else np.zeros(len(at), np.int64) for c in ("total", "best"))
        columns = {
            "n_a": cells.per_cell(cells.a_end), "n_b": cells.per_cell(cells.b_end), "n_groups": cells.per_cell(cells.group_end),
            "n_links": cells.per_cell(cells.link_end), "n_best": cells.per_cell(cells.link_end, best),
            "count_sum": cells.per_cell(cells.link_end, total),
        }
        texts = cells.descriptions()
        found = [doc if whole(cells, doc) else doc[:0] for doc in found]
        cuts, everything = np.append(0, np.cumsum([len(d) for d in found])), np.concatenate([np.zeros(0, np.int32), *found])
        groups = [b"".join(map(texts.__getitem__, doc.tolist()))[:-1] for doc in found]
        return pa.table({
            "doc_id": table["doc_id"],
            **{name: _sums(values[everything], cuts) for name, values in columns.items()},
            "groups": pa.array(groups, pa.binary()),
        })

    dealt = deal(docs, BUCKET_BYTES)
    seen = cut_lineage(dealt.groupBy("bucket").applyInArrow(pairs, "bucket int, pair long, n long"), "pairs")
    totals = seen.groupBy("pair").agg(F.sum("n").alias("total"))
    second_id = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).alias("second")
    highest = totals.groupBy(second_id).agg(F.max("total").alias("highest"))
    ranked = totals.withColumn("second", second_id).join(highest, "second")
    ranked = ranked.select("pair", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    answers = seen.select("bucket", "pair").join(ranked, "pair")
    out = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups binary"
    return dealt.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(documents, out)


def token_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece vocabulary align in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    rows = align_tokens(
        spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    )
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return rows.select(*[c for c in rows.columns if c != "groups"], digest.alias("groups_sha256"))
