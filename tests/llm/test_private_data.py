"""All personal data in these tests is made up."""

import re

import pytest

from tessera.llm.private_data import personal_data, redacted

from .rows import documents, odd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "Write to ann.lee@mail.example.org, or bob@x.y%z@q.example.com today",
    "é𝄞 host 10.0.0.256 or 10.0.0.25 and 1.2.3.4.5.6.7.8 and 0001.2.3.4 999.1.1.1",
    "card 4539 1488 0343 6467, not 4539 1488 0343 6468; 4539148803436467 5 4539-1488-0343-6467",
    "call +1 (555) 010-9999 or +44 20 7946 0958. +12 +1-2-3 +123456789012345678",
    "account GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33",
    "a@b a@b. a@b.c. @x.y " + "x" * 50_000 + " " + "7" * 50_000 + " " + "1." * 5000,
    "0" * 14 + " " + "0 " * 30 + "1--2 3 - 4",
]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def fits(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 10 <= len(digits) <= 15


def expected(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if fits(kind, m.group())]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_spans_equal_a_plain_search(spark):
    rows = list(enumerate(TEXTS)) + odd()
    found = {r["doc_id"]: r["found"] for r in personal_data(documents(spark, rows)).collect()}
    for doc_id, text in rows:
        assert [(s["start"], s["end"], s["kind"]) for s in found[doc_id] if s["kind"] in PLAIN] == expected(text or ""), doc_id
    assert [s["kind"] for s in found[4] if s["kind"] == "iban"] == ["iban"]


def test_account_numbers_end_where_their_country_says(spark):
    numbers = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"]
    after = ["", " Please", " PLEASE PAY", " 2024", ", then", " A"]
    rows = list(enumerate(f"to {number}{more}" for number in numbers for more in after))
    masked = {r["doc_id"]: r["text"] for r in redacted(documents(spark, rows)).collect()}
    assert [masked[i] for i, _ in rows] == [f"to <IBAN>{more}" for _ in numbers for more in after]


def test_nearby_words_change_the_score(spark):
    found = personal_data(documents(spark, [(0, "my phone +1 555 010 9999"), (1, "version +1 555 010 9999"), (2, "see +1 555 010 9999")])).collect()
    scores = {r["doc_id"]: r["found"][0]["score"] for r in found}
    assert scores[0] == pytest.approx(0.8) and scores[1] == pytest.approx(0.5) and scores[2] == pytest.approx(0.7)


def test_redaction_masks_confirmed_matches_and_nothing_else(spark):
    docs = documents(spark, [*enumerate(TEXTS), *odd()])
    after = {r["doc_id"]: r["text"] for r in redacted(docs).collect()}
    assert after[0] == "Write to <EMAIL>, or <EMAIL><EMAIL> today"
    assert after[4].startswith("account <IBAN> and GB82 WEST")
    assert all(after[i] == text for i, text in odd())
    assert redacted(docs).schema.names == docs.schema.names
