"""Secrets in small texts.  All passwords, tokens and keys here are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest

from tabsight.llm.queries import document_secrets
from tabsight.llm.secrets import find_secrets, secrets

KEY = "AKIA" + "Q7" * 8
HEX = "0123456789abcdef" * 2


def _named(text):
    return [(text[s.start : s.end], s.name) for s in secrets(text) if s.kind == "named"]


@pytest.mark.parametrize(("text", "value", "name"), [
    ('db_password = "tr0ub4dor&3x"', "tr0ub4dor&3x", "db_password"),
    ("  passphrase: 9fX!kk2_pQ\n", "9fX!kk2_pQ", "passphrase"),
    ('{"clientSecret": "zR4-77-qLmW"}', "zR4-77-qLmW", "clientSecret"),
    ("export SIGNING_KEY=mK92hhQ1zzPw", "mK92hhQ1zzPw", "SIGNING_KEY"),
    ('config["db_pwd"] = \'h7$Kd02mNx\'', "h7$Kd02mNx", "db_pwd"),
    ('pwd: str = "uY6#ee81Lp"', "uY6#ee81Lp", "pwd"),
    ("<dbPassword>k3Jx98aaQ2</dbPassword>", "k3Jx98aaQ2", "dbPassword"),
    ('credentials = os.environ.get_value || "p0Lq_x7Rt2"', "p0Lq_x7Rt2", "credentials"),
])
def test_assigned_literals_of_telling_names(text, value, name):
    assert _named(text) == [(value, name)]


def test_constants_reach_telling_names_later():
    text = 'a = "xK81mmQz"\nb = a + "77Lp0Wq2"\nx = "unrelated 12345"\nlogin(secret_key=b)\n'
    assert _named(text) == [("xK81mmQz", "secret_key"), ("77Lp0Wq2", "secret_key")]
    text = 'part = "Qm28xxZpL1"\nauthorization = f"Bearer {part}"\n'
    assert ("Qm28xxZpL1", "authorization") in _named(text)
    assert _named('p = "f93kXm2Lq"\np += "Zz81mK0pq"\npassphrase = p') == [("f93kXm2Lq", "passphrase"), ("Zz81mK0pq", "passphrase")]


def test_harmless_names_placeholders_and_prose_are_left_alone():
    for text in ('password_field = "login-form-3"', 'pwd = "changeme"', 'pwd = "********"', "Pass: the ball went wide, and then",
                 'color = "f93kXm2Lq"', "a key: information", "pwd == 'f93kXm2Lq'", "see https://pass://x9K2mmLq"):
        assert _named(text) == []


def _by_hand(text):
    telling = re.compile("""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
    found = [(m.start(), 0, m.end(), "assign") for m in telling.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(k, a, b) for a, _, b, k in sorted(found)]


def test_plain_patterns_of_odd_texts(spark, tmp_path):
    texts = [
        None, "", "nothing here", f"é😀 token = '{HEX}' {KEY}", "password = token = abcdefgh", "API_KEY:xſecret=abcdefg", f"{HEX}g{HEX[:23]}",
        f"AKIAAKIA{KEY}", "toKen = abcdefgh", "secret" + " " * 50_000 + "=abcdef", "=" * 50_000, '="' * 30_000, "a." * 50_000 + "=x", "x=x+" * 20_000,
    ]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, KEY)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = document_secrets(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        plain = _by_hand((KEY if r["doc_id"] is None else texts[r["doc_id"]]) or "")
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[0] == k for s in plain) for k in ("assign", "access", "hex")]
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in plain)
        assert r["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert [s for s in r["spans"].split(",") if s and not s.startswith("named")] == [s for s in joined.split(",") if s]
    assert find_secrets(docs.limit(0)).count() == 0
