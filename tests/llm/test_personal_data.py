import re

from ledgerflow.llm.personal_data import find_personal_data
from tests.llm.texts import frame, odd_texts

# Made up for the tests; no address, number or account is real.
CASES = {
    20: "write to a.b@mail.example.org, or x@y. c@d.e_f@g.h 🙂 z@q.r",
    21: "hosts 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5 and 010.000.0001.9",
    22: "card 4111 1111 1111 1111, not 4111 1111 1111 1112; 0000-0000-0000",
    23: "call +49 (30) 123-4567 or +1 2, or +123456789012345678",
    24: "iban GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32",
    25: "ssn 123-45-6789; order 123-45-6789",
    26: "a@b.c " * 3000,
    27: "a" * 200_000 + "@", 28: "1" * 200_000, 29: "a@b" + ".c" * 50_000,
}
BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def confirmed(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": lambda: True, "ip": lambda: all(int(x) <= 255 for x in match.split(".")),
            "card": lambda: 12 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def test_base_kinds_equal_plain_search(spark):
    texts = odd_texts() | CASES
    got = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans if s.kind in BASE]
           for r in find_personal_data(frame(spark, texts)).collect()}
    for i in texts.keys() - {27, 28}:
        want = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern) in enumerate(BASE.items())
                for m in re.finditer(pattern, texts[i] or "") if confirmed(kind, m.group())]
        assert got[i] == [(start, end, kind) for start, _, end, kind in sorted(want)], i
    assert got[27] == got[28] == []


def test_ibans_before_capitals_and_digits(spark):
    # Made up for the test, from the usual specimen numbers.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    texts = dict(enumerate([f"{german} BIC COBADEFF", f"to {german} Please pay", f"{german} 12 May", f"{german} {british} A",
                            f"{german.replace(' ', '')} X", f"{german}1 BIC"]))
    got = {r.doc_id: [s.match for s in r.spans if s.kind == "iban"] for r in find_personal_data(frame(spark, texts)).collect()}
    assert got == {0: [german], 1: [german], 2: [german], 3: [german, british], 4: [german.replace(" ", "")], 5: []}


def test_checksums_and_context(spark):
    spans = {r.doc_id: [s.match for s in r.spans] for r in find_personal_data(frame(spark, CASES)).collect()}
    assert spans[24] == ["GB82 WEST 1234 5698 7654 32"]
    far = "ssn 123-45-6789" + " word" * 30 + " 123-45-6780"
    assert [s.match for s in find_personal_data(frame(spark, {1: far})).first().spans] == ["123-45-6789"]
    assert find_personal_data(frame(spark, CASES).limit(0)).count() == 0
