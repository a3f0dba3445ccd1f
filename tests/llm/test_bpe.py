import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from blotter.llm.bpe import bpe_decode, bpe_encode, word_vocabulary
from blotter.llm.token_files import pack, read_token_ids, unpack, write_token_ids
from blotter.session import scratch_path
from tests.llm.rows import documents, repeating_texts

TEXTS = [
    "Don't stop: I'LL be 42nd, it's 3.14% <|endoftext|>end <|ENDOFTEXT|> x<|startoftext|>y",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ J̌azz ǰazz été ÉTÉ  nbsp em\x1csep\x85nel",
    "newer than Python's tables: a\u0c5cb A\u1c89B \ua7cb1 \ua7cb\u0301É",
    "日本語のテキスト 🙂🙂🏽 naïve—dash … ½ ²",
    "a\x01b \x01 c", "\x01", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 50, "'s 't ''' 'll'd",
    *repeating_texts(n=20),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(word_vocabulary())


def test_equals_the_library(spark, library):
    docs = documents(spark, TEXTS)
    rows = {r.doc_id: r for r in bpe_decode(bpe_encode(docs, word_vocabulary()), word_vocabulary()).collect()}
    assert len(rows) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[k].ids == ids, text
        assert rows[k].decoded == library.decode(ids, skip_special_tokens=False)


def test_decode_skips_unknown_ids(spark):
    ids = spark.createDataFrame([(1, [320, -5, 999999, 320]), (2, None), (3, [])], "k int, ids array<int>")
    out = {r.k: r.decoded for r in bpe_decode(ids, word_vocabulary()).collect()}
    assert len(set(out[1].split(" "))) == 1 and len(out[1].split(" ")) == 2 and out[2] == out[3] == ""


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1000).astype(np.uint64)
    packed = pack(ids, width)
    assert len(packed) == -(-1000 // 64) * 8 * width
    assert (unpack(packed, width, 0, 1000) == ids).all()
    assert (unpack(packed, width, 123, 777) == ids[123:777]).all()


def test_files_hold_the_ids_in_order(spark, library):
    doc_ids = [7 * k % 101 if k % 9 else None for k in range(len(TEXTS))]
    path = scratch_path(spark, "test-ids")
    write_token_ids(documents(spark, TEXTS, doc_ids), path, word_vocabulary(), block_ids=200)
    rows = sorted(read_token_ids(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(doc_ids, key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    want = {}
    for i, text in zip(doc_ids, TEXTS, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.setdefault(i, []).append(zlib.crc32(ids.tobytes()))
    got = {}
    for r in rows:
        got.setdefault(r.doc_id, []).append(zlib.crc32(r.ids))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_empty_table(spark):
    path = scratch_path(spark, "test-ids")
    write_token_ids(documents(spark, []), path, word_vocabulary())
    assert read_token_ids(spark, path).count() == 0
    assert bpe_encode(documents(spark, []), word_vocabulary()).count() == 0


def test_encode_and_decode_in_one_step(spark):
    docs = documents(spark, TEXTS).withColumnRenamed("source", "back").withColumnRenamed("lang", "ids")
    once = {r.doc_id: r for r in bpe_encode(docs, word_vocabulary(), decoded="back").collect()}
    twice = bpe_decode(bpe_encode(docs.drop("back"), word_vocabulary()), word_vocabulary()).collect()
    assert all(once[r.doc_id].ids == r.ids and once[r.doc_id].back == r.decoded for r in twice)
    replaced = bpe_encode(docs, word_vocabulary(), into="text")
    assert replaced.columns == ["doc_id", "ids", "back", "n_chars", "text"]
    assert {r.doc_id: r.text for r in replaced.collect()} == {k: r.ids for k, r in once.items()}
