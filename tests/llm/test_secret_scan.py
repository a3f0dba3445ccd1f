import random

from blotter.llm.secret_scan import MASK, find_secrets, mask_secrets
from tests.llm.rows import documents


def texts():
    """Made-up credentials and harmless codes within ordinary words; none is real."""
    rng = random.Random(6)
    pick = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    upper, hexa = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "0123456789abcdef"
    secret, harmless = [], []
    for _ in range(30):
        secret += [f"the AKIA{pick(upper, 16)} of", f"set password=7{pick(hexa, 17)} now", f'a token = "4{pick(hexa, 39)}" here']
        harmless += [f"card {pick('0123456789', 16)} is", "see src/main/test2/file/config/value.txt there", "user_table_update_value_2 and"]
    return secret, harmless


def test_secrets_are_told_from_other_codes(spark):
    secret, harmless = texts()
    odd = [None, "", "plain words", secret[0] + " " + secret[0]]
    docs = documents(spark, secret + harmless + odd)
    found = find_secrets(docs)
    ids = [r.doc_id for r in found.collect()]
    n = len(secret)
    assert sum(i in ids for i in range(n)) >= 0.97 * n
    assert not [i for i in ids if n <= i < 2 * n]
    assert ids.count(2 * n + 3) == 2
    masked = {r.doc_id: r for r in mask_secrets(docs, found).collect()}
    assert len(masked) == n * 2 + 4 and masked[0].text == f"the {MASK} of"
    assert masked[2 * n].text is None and masked[n].text == harmless[0] and masked[1].text == f"set password={MASK} now"


def test_values_assigned_to_a_credential(spark):
    secret, harmless = texts()
    # Made-up passwords: short, without a digit, broken by marks, quoted with spaces, a common word.
    values = ["Summer2024", "hunter", "a!b?c$d%e9&f(g", "blue horse, red barn", "so"]
    short = [f"so we set password={v} today" for v in values[:3]] + [f'so the "api_key": "{v}" is so' for v in values[3:]]
    prose = ["The secret: never give up", "author: Smith wrote it", "password: required for all", "secretary: Jane Doe"] * 3
    docs = documents(spark, short + prose + secret + harmless)
    found = find_secrets(docs)
    rows = {(r.doc_id, r.secret, r.place) for r in found.collect() if r.doc_id < len(short + prose)}
    assert rows == {(k, v, 3) for k, v in enumerate(values)}
    masked = {r.doc_id: r.text for r in mask_secrets(docs, found).collect()}
    assert [masked[k] for k in range(5)] == [f"so we set password={MASK} today"] * 3 + [f'so the "api_key": "{MASK}" is so'] * 2


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["only words", None])
    assert find_secrets(docs).count() == 0
    assert mask_secrets(docs, find_secrets(docs)).count() == 2
