"""License, secret and quality scans against plain-Python statements of their rules."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tests.llm.test_decontaminate import words as plain_words
from tunestar.llm import license_scan, quality_rules, secret_scan

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def test_license_phrases(documents):
    texts = [
        None, "", "no licence", "MIT License", "the mit-license MIT  license; Mit\nLicense", "mit licenses", "cc by cc by-sa, CC/BY",
        "Apache License and GNU General Public License", "gnu general public", "x " * 3000 + "mit license", "é mit license é",
    ]
    rows = []
    for i, text in enumerate(texts):
        w, starts, labels = plain_words(text), [], set()
        for phrase, label in PHRASES.items():
            p = phrase.split()
            at = [k for k in range(len(w)) if w[k : k + len(p)] == p]
            starts += at
            labels |= {label} if at else set()
        rows.append((i, len(w), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))))
    result = sorted(license_scan.scan(documents(texts)).collect())
    assert [tuple(r)[:6] for r in result] == rows
    assert all(r.labels == r.base_labels and r.score == (r.n_base > 0) for r in result)
    assert license_scan.scan(documents([])).collect() == []


def test_license_texts_are_found_by_containment(documents):
    notice = license_scan.TEMPLATES["bsd"]
    words = notice.split()
    texts = [f"{prose(1, 20)}\n\n{notice}\n\n{prose(2, 9)}", " ".join(words[: len(words) // 2]), " ".join(words[4:]), prose(3, 500)]
    result = sorted(license_scan.scan(documents(texts)).collect())
    assert [r.labels for r in license_scan.scan(documents([notice, "MIT license"]), templates={}).sort("doc_id").collect()] == ["", "mit"]
    distinct = set(plain_words(notice))
    for row, text in zip(result, texts, strict=True):
        share = max(len(distinct & set(plain_words(block))) / len(distinct) for block in re.split(r"\n\s*\n", text))
        assert row.labels == ("bsd" if share >= 0.8 else "")
        assert abs(row.score - (share if share >= 0.8 else 0)) < 1e-9


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_quality_measures_and_verdict(documents):
    good = prose(1, 80)
    texts = [
        None, "", " \n\t", "a b c", "a a a a", "a b a b a b", good, " ".join(chr(65 + i % 26) * (2 + i // 26) for i in range(80)), good.replace(" ", "! "), good.replace(" ", " # "),
        "spam spam " * 60, "same line\n" * 30 + good, prose(2, 60) + " " + prose(2, 20), "é ü " * 40, "z" * 9000,
    ]
    docs = documents(texts)
    result = sorted(quality_rules.quality_report(docs).collect())
    assert [tuple(r)[:7] for r in result] == [(i, *measures(t)) for i, t in enumerate(texts)]
    assert [r.doc_id for r in result if r.kept] == [6, 11, 12]
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [6, 11, 12]
    assert quality_rules.quality_report(documents([])).collect() == []


def test_long_texts_are_counted_exactly(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(4_000_000)), lambda i: i.cast("string"))
    assert spark.range(1).select(quality_rules.repeated_words(F.concat(words, F.array(F.lit("1"), F.lit("2"), F.lit("3"))))).first()[0] == 6


# All credentials below are made up for the tests.
def test_secret_forms_are_those_of_the_plain_patterns():
    forms = {
        "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"AKIA[A-Z0-9]+",
        "hex": r"[0-9a-f]+",
    }
    least = {"assign": lambda m: len(m[2]) >= 12, "access": lambda m: len(m[0]) >= 18, "hex": lambda m: len(m[0]) >= 16}
    rng = random.Random(6)
    parts = ["password", "PassWd", "secret", "toKen", "api_key", "APIKEY", "AKIA", '"', "'", " ", ":", "=", "0123456789abcdef", "ABCDEFGH12", "é", "x-/", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        wanted = sorted((m.start(), list(forms).index(k), m.end()) for k, form in forms.items() for m in re.finditer(form, text) if least[k](m))
        found = [(a, secret_scan.KINDS.index(k), b) for k, a, b in secret_scan.find_secrets(text) if k != "literal"]
        assert found == wanted, text


def test_names_of_any_length_and_long_texts():
    name = "pwd_" + "of_the_service_" * 20
    code = f'{name} = "Qz81mKw20pLd"\n'
    assert [code[a:b] for _, a, b in secret_scan.find_secrets(code)] == ["Qz81mKw20pLd"]
    start = time.perf_counter()
    assert len(secret_scan.find_secrets(code + "x" * 300_000 + "".join(f'\npwd{i} = "Qz81mKw{i}pLd" 0123456789abcdef' for i in range(9000)))) == 18001
    assert time.perf_counter() - start < 5


def test_secret_forms():
    text = 'é password = "abcdefghijkl" Token: short, api_key=ABCDEFGHIJKLMNOP AKIAABCDEFGHIJKLMN AKIA123 0123456789abcdef 0123'
    found = [(kind, text[a:b]) for kind, a, b in secret_scan.find_secrets(text) if kind != "literal"]
    assert found == [
        ("assign", 'password = "abcdefghijkl'),
        ("assign", "api_key=ABCDEFGHIJKLMNOP"),
        ("access", "AKIAABCDEFGHIJKLMN"),
        ("hex", "0123456789abcdef"),
    ]
    # A short value uses up the text that a later match could have begun in.
    assert secret_scan.find_secrets("token: secret: abcdefghijklmnop") == []


def test_literals_are_followed_to_sensitive_names():
    code = 'x = "Qz81mKw20pLd"\ncolour = "Bx72nRt45vYe"\ny = x\nconfig.dbPassphrase = y\n{"auth": {"passphrase": "Vn39sHf60jTc"}}\n'
    assert [code[a:b] for kind, a, b in secret_scan.find_secrets(code) if kind == "literal"] == ["Qz81mKw20pLd", "Vn39sHf60jTc"]
    assert secret_scan.find_secrets("The key: a long walk. private = true; auth: 'required'") == []


def test_values_are_read_whole():
    def literals(text):
        return [text[a:b] for kind, a, b in secret_scan.find_secrets(text) if kind == "literal"]

    token = ".".join(f"eyJ{i}hbG-ci{i * 7}_Oi" for i in range(60))
    assert literals('password = "aB3;xY9,kL2!"') == ["aB3;xY9,kL2!"]
    assert literals(r"{'pwd': 'aB3\'}xY9)kL2', 'id': 'Qz81mKw20pLd'}") == [r"aB3\'}xY9)kL2"]
    assert literals(f'auth_jwt = "{token}"; x = 1') == literals(f"auth_jwt={token}\n") == [token]
    assert literals('dsn = "host=db, pwd=Qz81mKw20pLd"') == ["Qz81mKw20pLd"]
    assert literals("note: don't, passphrase = 'Vn39sHf60jTc'") == ["Vn39sHf60jTc"]
    assert literals("auth = sign(user1, request2)\nprivate = rows[index1]") == []
    assert secret_scan.redact(f'auth_jwt = "{token}"') == 'auth_jwt = "[secret]"'


def test_all_joined_literals_reach_the_name():
    parts = [f"Qz81mKw20pL{i}" for i in range(40)]
    direct = "passphrase = " + " + ".join(f'"{p}"' for p in parts)
    stepwise = 's = ""\n' + "".join(f's = s + "{p}"\n' for p in parts) + "passphrase = s"
    for code in (direct, stepwise):
        assert [code[a:b] for kind, a, b in secret_scan.find_secrets(code) if kind == "literal"] == parts


def test_secret_scan_and_redaction(documents):
    texts = [None, "", "plain", "pw AKIAABCDEFGHIJKLMN end", "secret=0123456789abcdef0 x"]
    docs = documents(texts)
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.scan(docs).collect()}
    assert spans == {0: [], 1: [], 2: [], 3: [("access", 3, 21)], 4: [("assign", 0, 24), ("hex", 7, 24)]}
    clean = secret_scan.without_secrets(docs)
    assert clean.columns == docs.columns
    assert [r.text for r in sorted(clean.collect())] == [None, "", "plain", "pw [secret] end", "[secret] x"]
    assert secret_scan.scan(documents([])).collect() == []
