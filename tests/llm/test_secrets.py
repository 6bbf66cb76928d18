"""Patterns hold their rules; inferred formats find credentials that no pattern covers. All credentials here are made up."""

import hashlib
import random
import re
import string

from pingwise.llm import jobs, secrets


def test_pattern_rules():
    text = 'Token = "abcdefghijkl" api_key:short AKIAABCDEFGHIJKLMN 0123456789abcdef secret: token: abcdefghijklmnop'
    got = [(secrets.KINDS[k], text[a:b]) for a, k, b in secrets.pattern_spans(text)]
    assert got == [("assign", 'Token = "abcdefghijkl'), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0123456789abcdef")]


def test_formats_are_recognised_without_a_pattern():
    draw = random.Random(1)
    key = lambda: "".join(draw.choices(string.ascii_letters + string.digits, k=32))
    word = lambda: "".join(draw.choices(["the", "ing", "and", "tion", "er", "re"], k=7))
    scanner = secrets.Scanner({"assign": [key() for _ in range(300)], "ordinary": [word() for _ in range(300)]})
    assert sum(bool(scanner.spans(f"see {key()} here")) for _ in range(100)) >= 95
    assert sum(bool(scanner.spans(f"see {word()} here")) for _ in range(100)) == 0


def test_many_keys_without_a_label_are_found(spark):
    """Made-up keys: a few have a label, and most long strings of the corpus are keys of the same format without one."""
    draw = random.Random(2)
    for size in (12, 32):
        key = lambda: "".join(draw.choices(string.ascii_letters + string.digits, k=size))
        word = lambda: "".join(draw.choices(["the", "ing", "and", "tion", "er", "re"], k=7))
        texts = [f"token={key()}" for _ in range(200)] + [f"see {key()} here" for _ in range(2000)] + [f"{word()} and {word()}.html" for _ in range(2000)]
        texts += ["from " + ".".join(str(draw.randint(100, 255)) for _ in range(4)) for _ in range(50)]
        docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
        found = {r["id"]: r["spans"] for r in secrets.find_secrets(docs, secrets.label_examples(docs)).collect()}
        assert sum(bool(found[i]) for i in range(200, 2200)) >= 1900
        assert not any(found[i] for i in range(2200, 4250))


def test_odd_documents(spark, odd_docs, no_docs):
    examples = secrets.label_examples(odd_docs)
    rows = secrets.find_secrets(odd_docs, examples).collect()
    assert len(rows) == odd_docs.count() and all(not r["pattern_spans"] for r in rows)
    assert secrets.find_secrets(no_docs, secrets.label_examples(no_docs)).count() == 0
    docs = spark.createDataFrame([(1, "a password=0123456789abcdef0 b"), (2, None), (3, "plain")], "id long, text string")
    clean = secrets.redact(docs, secrets.label_examples(docs))
    assert sorted(map(tuple, clean.collect())) == [(1, "a [secret] b"), (2, None), (3, "plain")]


def test_digest_of_stored_documents(spark, sf0001):
    rules = {"assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I),
             "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}
    texts = {r["doc_id"]: r["text"] or "" for r in jobs._documents(spark, sf0001, "doc_id", "text").collect()}
    total = 0
    for r in jobs.secret_spans(spark, sf0001).collect():
        found = {k: [m for m in rule.finditer(texts[r["doc_id"]]) if len(m.group(2 if k == "assign" else 0)) >= least]
                 for (k, rule), least in zip(rules.items(), (12, 18, 16))}
        assert [r[f"n_{k}"] for k in rules] == [len(v) for v in found.values()]
        ordered = sorted((m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, v) in enumerate(found.items()) for m in v)
        assert r["base_sha256"] == hashlib.sha256(",".join(x for _, _, x in ordered).encode()).hexdigest()
        total += len(ordered)
    assert total > 0
