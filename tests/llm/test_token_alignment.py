import os
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from blotter.llm.bpe import byte_letters
from blotter.llm.token_alignment import align_tokens
from tests.llm.rows import documents, repeating_texts

# Made up for the test: odd white space, special tokens as text, rare characters, a broken-off bar.
TEXTS = [
    "a  b\n c\tdﬁ é é  x <s> </s> <unk> <0x0A> <|endoftext|> end", " lead and trail \n ", "  \n ", "\n", " ", "x▁y never comes back",
    "\x00 y\x85z\x1c w;\r\n});\r\n  it's 'll", "日本語のテキスト 🙂🙂🏽 naïve—dash … ½ ²", "a" * 3000, "word \n\n  word  \n", "0x1f 3.14  ",
    *repeating_texts(n=30),
]


def brute_force(texts, byte_path, piece_path):
    """Tokens of whole texts, compared pair by pair."""
    first, second = Tokenizer.from_file(byte_path), SentencePieceProcessor(model_file=piece_path)
    first.encode_special_tokens = True
    value = {letter: byte for byte, letter in enumerate(byte_letters())}
    rows, counts = [], Counter()
    for text in texts:
        spans = [], []
        if text:
            a = first.encode(" " + text, add_special_tokens=False).ids
            b = second.encode(text)
            pieces = [bytes(value[c] for c in first.id_to_token(i)) for i in a], [
                bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
            if all(b"".join(p) == (" " + text).encode() for p in pieces):
                for side, ids, parts in zip(spans, (a, b), pieces, strict=True):
                    end = 0
                    for i, part in zip(ids, parts, strict=True):
                        side.append((end, end := end + len(part), i))
        links, start = [], 0
        for low, high, i in spans[0]:
            while spans[1][start][1] <= low:
                start += 1
            k = start
            while k < len(spans[1]) and spans[1][k][0] < high:
                links.append((i, spans[1][k][2]))
                k += 1
        ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups, low = [], 0
        for high in ends:
            groups.append("|".join(",".join(str(i) for s, e, i in side if low <= s and e <= high) for side in spans) if len(ends) < 400 else "")
            low = high
        counts.update(links)
        rows.append((len(spans[0]), len(spans[1]), len(ends), links, ";".join(groups)))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (a, b, g, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), text)
        for a, b, g, links, text in rows
    ]


def test_equals_brute_force(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    texts = [t for t in TEXTS if t is None or len(t) < 5000]
    want = brute_force(texts, *paths)
    rows = {r.doc_id: r for r in align_tokens(documents(spark, texts), *paths).collect()}
    assert len(rows) == len(texts)
    for k, (text, row) in enumerate(zip(texts, want, strict=True)):
        got = rows[k]
        assert tuple(got)[1:7] == row[:6], text
        if row[2] < 400:
            assert got.groups.decode() == row[6], text
    assert rows[texts.index("x▁y never comes back")].n_a == 0 and rows[texts.index(" ")].n_a > 0


def test_repeated_ids_and_empty_table(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    rows = align_tokens(documents(spark, ["one two", "one two", None], [1, 1, None]), *paths).collect()
    assert sorted((r.doc_id or 0, r.n_links > 0) for r in rows) == [(0, False), (1, True), (1, True)]
    assert align_tokens(documents(spark, []), *paths).count() == 0
