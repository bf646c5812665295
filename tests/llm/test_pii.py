"""Personal data against the plain patterns, matched one by one."""

import hashlib
import re

from pyspark.sql import functions as F

from atelier.llm.pii import find_personal_data, masked, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, reversed(digits))))
    return total % 10 == 0


def plain_spans(text):
    out = {}
    for kind, pattern in PLAIN.items():
        out[kind] = []
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if ok:
                out[kind].append(f"{kind}:{m.start()}:{m.end()}")
    return out


# Addresses, numbers and accounts below are made up for the test.
TEXTS = [
    None,
    "",
    "no personal data here. 12 of 13",
    "é́ mail a.b+c@x-y.example.com, then a@b.c@d.e and a@b.c_d@e.f ü",
    "@x.y a@ b@c d@e. @@ f@g..h",
    "ips 1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 01.002.3.0255 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 41111111111111111111 4111  1111 1111 1111 1111",
    "x4111111111111111 4111111111111111-5 4 4111 1111 1111 1111",
    "call +1 (555) 010-1234 or +49.30.1234567- now +1 2 +12345678901234567 ++44 20 7946 0000",
    "7" * 50_000 + " " + "a" * 50_000 + "." * 20_000,
    "a@b.c " * 300 + "\n" + "1.1.1.1\t" * 300,
]


def test_base_kinds_match_the_plain_patterns(corpus):
    rows = {r.doc_id: r for r in personal_data(corpus(TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        expected, row = plain_spans(text), rows[10 + i]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [len(v) for v in expected.values()], text and text[:60]
        joined = ",".join(s for v in expected.values() for s in v)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), text and text[:60]
        assert row.spans.startswith(joined)


def test_given_documents(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    rows = {r.doc_id: r for r in personal_data(docs).collect()}
    for doc in docs.collect():
        joined = ",".join(s for v in plain_spans(doc.text).values() for s in v)
        assert rows[doc.doc_id].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()


def test_checksums_and_context_decide_on_the_other_kinds(corpus):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32.", "IBAN GB82 WEST 1234 5698 7654 33.", "my ssn is 123-45-6789", "part 123-45-6789"]
    found = [r.spans for r in personal_data(corpus(texts)).orderBy("doc_id").collect()]
    assert found == ["iban:5:32", "", "ssn:10:21", ""]


def test_masking_replaces_whole_spans(corpus):
    docs = find_personal_data(corpus(["ü mail a@b.example or +1 555 010 1234!", "none", ""]).withColumn("found", F.lit(1)))
    out = [r[0] for r in docs.orderBy("doc_id").select(masked(F.col("text"), F.col("found"))).collect()]
    assert out == ["ü mail [email] or [phone]!", "none", ""]


def test_thousands_of_matches_in_one_text(corpus):
    """Made-up log lines, some with a number that counts only after a context word."""
    lines = [f"10.0.{i % 256}.{i % 199} ü user{i}@host.example {'ssn' if i % 3 else 'part'} 123-45-{1000 + i % 9000}\n" for i in range(30_000)]
    text = "".join(lines)
    row = personal_data(corpus([text])).first()
    expected = [s for v in plain_spans(text).values() for s in v]
    assert row.n_ip == row.n_email == len(lines)
    assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
    assert row.spans.count("ssn:") == sum(i % 3 > 0 for i in range(len(lines)))
    docs = find_personal_data(corpus([text]))
    out = docs.select(masked(F.col("text"), F.col("found"))).first()[0]
    assert out == "".join(f"[ip] ü [email] {'ssn [ssn]' if i % 3 else line.split(' ', 3)[3].strip()}\n" for i, line in enumerate(lines))


def test_overlapping_spans_are_masked_once(spark):
    found = [(i, i + 3) for i in range(0, 40, 2)] + [(50, 52), (50, 60), (55, 70)]
    docs = spark.createDataFrame([("x" * 80, [("k", a, b, 1.0) for a, b in found])], "text string, found array<struct<kind: string, start: int, end: int, score: double>>")
    out = docs.select(masked(F.col("text"), F.col("found"))).first()[0]
    expected, at = "", 0
    for start, end in sorted(found, key=lambda s: (s[0], -s[1])):
        if start >= at:
            expected += "x" * (start - at) + "[k]"
        at = max(at, end)
    assert out == expected + "x" * (80 - at)


def test_empty_table(corpus):
    assert personal_data(corpus([])).collect() == []
