"""Find personal data in texts: patterns propose, checksums confirm, context scores.

Patterns propose spans; validators (octet range, digit count, Luhn, mod 97)
confirm them; words near a span raise its score.  E-mail addresses, IP
addresses, card and phone numbers with a confirmed form are always reported.
IBANs have their country's length and need a valid mod-97 remainder.  Social security numbers have no checksum,
so they need a context word nearby.

Offsets count code points and ends are exclusive.  A null or empty text has no
spans.  Columns other than the id and the text are ignored, and repeated rows are
each reported.  Every pattern advances through a text in linear time, so very long
texts are scanned whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import bound, read_corpus

SPAN = "struct<start:int,rank:int,end:int,kind:string,match:string,score:double>"
CONTEXT_CHARS = 40
CHUNK = 128


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _octets(match: Column) -> Column:
    """Four numbers of at most 255, leading zeros allowed."""
    return F.forall(F.split(match, "[.]"),
                    lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike(
                        "^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _luhn(match: Column) -> Column:
    """12 to 19 digits whose Luhn sum is a multiple of ten."""
    def total(backwards):
        def digit(i):
            d = F.substring(backwards, i, F.lit(1)).cast("int")
            return F.when(i % 2 == 1, d).when(d > 4, d * 2 - 9).otherwise(d * 2)
        return F.aggregate(F.sequence(F.lit(1), F.length(backwards)), F.lit(0),
                           lambda acc, i: acc + digit(i))
    return bound(_digits(match), lambda d: F.when(
        F.length(d).between(12, 19), total(F.reverse(d)) % 10 == 0).otherwise(False))


def _phone_length(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _mod97(match: Column) -> Column:
    """The ISO 13616 check: country and check digits moved last, letters as 10 to 35."""
    def remainder(code):
        turned = F.concat(F.substr(code, F.lit(5)), F.substring(code, 1, 4))

        def step(rest, char):
            letter = F.ascii(char) - 55
            return F.when(char.rlike("[0-9]"), (rest * 10 + F.ascii(char) - 48) % 97).otherwise(
                (rest * 100 + letter) % 97)
        return F.aggregate(F.sequence(F.lit(1), F.length(code)), F.lit(0), lambda rest, i: step(
            rest, F.substring(turned, i, F.lit(1))))
    return bound(F.replace(match, F.lit(" "), F.lit("")), lambda code: F.when(
        F.length(code).between(15, 34), remainder(code) == 1).otherwise(False))


#: Characters of an IBAN by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """As many characters as the country's IBANs have, so that words behind one stay out; else any run."""
    known = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}+"
                     for length, countries in IBAN_LENGTHS.items())
    any_run = r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{known}|{any_run})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    hint is a cheap pattern that every text with a match also matches.  score is
    the confidence without context; a context word adds 0.3, and spans below the
    threshold of find_personal_data are dropped.
    """

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column] | None
    score: float
    context: str


# A match can only begin where the run of characters it starts with begins, or
# where the previous match ended; saying so keeps long runs linear.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", None, 0.9, r"mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         r"[0-9]\.[0-9]", _octets, 0.7, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         r"[0-9][\x20-]?[0-9]", _luhn, 0.8, r"card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         r"\+[0-9]", _phone_length, 0.7, r"phone|call|tel|mobile|fax"),
    Kind("iban", _iban_pattern(),
         r"[A-Z]{2}[0-9]{2}", _mod97, 0.9, r"iban|bank|account|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         r"[0-9]-[0-9]", None, 0.3, r"ssn|social security|tax id"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _starts(steps: Column) -> Column:
    """Running sums of steps, by chunks, so that thousands of matches stay cheap."""
    def within(chunks, before):
        return lambda _, i: before[(i / CHUNK).cast("int")] + F.aggregate(
            F.slice(chunks[(i / CHUNK).cast("int")], F.lit(1), i % CHUNK + 1), F.lit(0),
            lambda a, b: a + b)

    chunked = F.transform(
        F.sequence(F.lit(0), ((F.size(steps) - 1) / CHUNK).cast("int")),
        lambda c: F.slice(steps, c * CHUNK + 1, F.lit(CHUNK)))

    def sums(chunks):
        totals = F.transform(chunks, lambda c: F.aggregate(c, F.lit(0), lambda a, b: a + b))
        before = bound(totals, lambda t: F.transform(t, lambda _, i: F.aggregate(
            F.slice(t, F.lit(1), i), F.lit(0), lambda a, b: a + b)))
        return bound(before, lambda b: F.transform(steps, within(chunks, b)))
    return bound(chunked, sums)


def _spans(text: Column, rank: int, kind: Kind, threshold: float) -> Column:
    """The confirmed spans of one kind, in text order."""
    def placed(matches, gaps):
        steps = F.transform(matches, lambda m, i: F.length(gaps[i]) + F.when(
            i > 0, F.length(matches[F.greatest(i - 1, F.lit(0))])).otherwise(0))
        return bound(bound(steps, _starts), lambda starts: F.transform(matches, lambda m, i: F.struct(
            starts[i].alias("start"), F.lit(rank).alias("rank"),
            (starts[i] + F.length(m)).alias("end"), F.lit(kind.name).alias("kind"),
            m.alias("match"))))

    def scored(span):
        around = F.lower(F.substring(
            text, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
            span["end"] - span["start"] + 2 * CONTEXT_CHARS))
        score = F.lit(kind.score) + F.when(around.rlike(kind.context), 0.3).otherwise(0.0)
        return F.struct(*[span[c].alias(c) for c in ("start", "rank", "end", "kind", "match")],
                        F.least(score, F.lit(1.0)).alias("score"))

    found = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
    spans = bound(found, lambda m: F.when(F.size(m) > 0, bound(
        F.split(text, kind.pattern, -1), lambda gaps: placed(m, gaps))))
    if kind.valid:
        spans = F.filter(spans, lambda s: kind.valid(s["match"]))
    spans = F.transform(spans, scored)
    if kind.name not in BASE_KINDS:
        spans = F.filter(spans, lambda s: s["score"] >= threshold)
    return F.when(text.rlike(kind.hint), spans)


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """doc_id and spans, an array ordered by start and then kind, of every row of docs."""
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast(f"array<{SPAN}>")
    kinds = [F.coalesce(_spans(text, rank, kind, threshold).cast(f"array<{SPAN}>"), none)
             for rank, kind in enumerate(KINDS)]
    return docs.select("doc_id", F.array_sort(F.concat(*kinds)).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by kind, all spans, and a digest of the e-mail, IP, card and phone spans, per document."""
    found = find_personal_data(read_corpus(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
