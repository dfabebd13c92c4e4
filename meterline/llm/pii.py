"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is a column expression, so whole texts stay in Spark's own engine. A
pattern splits the text into matches and the gaps between them; positions follow
from their lengths. The end of the gap before a match is its context, and a match
close behind another of its kind shares that one's context, as in lists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 40
LEAST_SCORE = 0.5
_BLOCK = 256


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    pattern must start a match only where no earlier start could give a longer one,
    so that failed starts cost no second scan. A text without `needs` is not scanned.
    score is that of a confirmed span without context; near words add `boost`.
    """

    name: str
    pattern: str
    needs: str | None
    score: float
    near: str
    boost: float = 0.4


EMAIL = Kind(
    "email",
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "@", 0.9, r"mail|contact|write to|schreib|courriel|correo", 0.1,
)
IP = Kind(
    "ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", 0.6, r"\bip\b|address|server|host|login"
)
# A whole run of digits with single separators, of 16 to 19 digits.
CARD = Kind(
    "card",
    r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    None, 0.8, r"card|visa|credit|karte|carte|tarjeta", 0.2,
)
PHONE = Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", 0.6, r"phone|call|tel|mobil|fax|anruf|llam")
# Characters of an account number by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 33: "RU",
}


def _iban_pattern() -> str:
    """Groups of four, with or without spaces, of each country's length; countries not listed may have any."""
    sized = [
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (rf"\x20?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
        for length, countries in IBAN_LENGTHS.items()
    ]
    listed = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    other = rf"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}+(?:\x20?[A-Z0-9]{{1,3}})?+"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*sized, other])})(?![A-Za-z0-9])"


IBAN = Kind(
    "iban", _iban_pattern(), None, 0.9, r"iban|account|konto|compte|cuenta", 0.1,
)
# Social security numbers have no checksum: only words nearby confirm them.
SSN = Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", 0.2, r"social security|\bssn\b|tax id")
KINDS = (EMAIL, IP, CARD, PHONE, IBAN, SSN)


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number (letters and digits, country and check digits first) leaves 1 modulo 97."""
    turned = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))

    def add(rest: Column, character: Column) -> Column:
        code = F.ascii(character)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), add) == 1


def _confirmed(kind: Kind, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind is IP:
        return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)
    if kind is CARD:
        return luhn(digits)
    if kind is PHONE:
        return F.length(digits).between(8, 15)
    if kind is IBAN:
        return mod97(F.regexp_replace(match, " ", ""))
    return F.lit(True)


def _before(lengths: Column) -> Column:
    """For each of some lengths, the sum of those before it. Works in blocks, so long arrays cost no square."""
    block = lambda b: F.slice(lengths, b * _BLOCK + 1, F.lit(_BLOCK))
    empty = F.array().cast("array<bigint>")

    def scan(values: Column, start: Column) -> Column:
        first = F.struct(start.alias("total"), empty.alias("seen"))
        step = lambda s, v: F.struct((s["total"] + v).alias("total"), F.concat(s["seen"], F.array(s["total"])).alias("seen"))
        return F.aggregate(values, first, step, lambda s: s["seen"])

    numbers = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _BLOCK).cast("int"))
    zero = F.lit(0).cast("bigint")
    starts = scan(F.transform(numbers, lambda b: F.aggregate(block(b), zero, lambda t, v: t + v)), zero)
    return F.flatten(F.transform(starts, lambda start, b: scan(block(b), start)))


def _with_matches(docs: DataFrame, kinds: tuple[Kind, ...], text: str) -> DataFrame:
    """Add the matches of each kind, and the gaps around them where there are any."""
    none = F.array().cast("array<string>")
    for kind in kinds:
        found = F.regexp_extract_all(F.col(text), F.lit(kind.pattern), F.lit(0))
        wanted = F.col(text).contains(kind.needs) if kind.needs else F.col(text).isNotNull()
        docs = docs.withColumn(f"_m_{kind.name}", F.when(wanted, found).otherwise(none))
    gaps = {f"_g_{k.name}": F.when(F.size(f"_m_{k.name}") > 0, F.split(text, k.pattern, -1)) for k in kinds}
    return docs.withColumns(gaps)


def _scores(kind: Kind) -> Column:
    """The score of each match, and one more for the text after the last."""
    matches, gaps = F.col(f"_m_{kind.name}"), F.col(f"_g_{kind.name}")

    def mark(gap: Column, i: Column) -> Column:
        near = F.lower(F.right(gap, F.lit(CONTEXT_CHARACTERS))).rlike(kind.near)
        close = (i > 0) & (F.length(F.get(matches, i - 1)) + F.length(gap) < CONTEXT_CHARACTERS)
        return F.when(near, "N").when(close, "c").otherwise("-")

    # Each run of close matches behind a near one becomes near.
    marks = F.regexp_replace(F.array_join(F.transform(gaps, mark), ""), r"(?<=N)c|(?!^)\Gc", "N")
    return F.transform(F.split(marks, ""), lambda m: F.lit(kind.score) + F.when(m == "N", F.lit(kind.boost)).otherwise(F.lit(0.0)))


def _spans(kind: Kind) -> Column:
    """Confirmed spans of a kind: kind, start, end (code points, end exclusive) and score, in text order."""
    matches, gaps = F.col(f"_m_{kind.name}"), F.col(f"_g_{kind.name}")
    lengths = F.transform(matches, lambda m, i: (F.length(m) + F.length(F.get(gaps, i))).cast("bigint"))

    def span(known: Column, i: Column) -> Column:
        match = F.get(matches, i)
        start = known["before"] + F.length(F.get(gaps, i))
        return F.struct(
            F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"),
            known["score"].alias("score"), _confirmed(kind, match).alias("ok"),
        )

    known = F.zip_with(_before(lengths), F.slice(_scores(kind), F.lit(1), F.size(matches)), lambda b, s: F.struct(b.alias("before"), s.alias("score")))
    found = F.filter(F.transform(known, span), lambda s: s["ok"] & (s["score"] >= LEAST_SCORE))
    slim = F.transform(found, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score")))
    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,score:double>>")
    return F.when(F.size(matches) > 0, slim).otherwise(empty)


def personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """doc_id and one array of spans per kind, named after it; see `_spans`.

    Whole texts are scanned. Null and empty texts have no spans; spans of
    different kinds may overlap. Only doc_id and text are read.
    """
    found = _with_matches(docs.select("doc_id", "text"), kinds, "text")
    return found.select("doc_id", *(_spans(kind).alias(kind.name) for kind in kinds))


def _without(kind: Kind) -> Column:
    """The text with the kind's confirmed spans replaced."""
    matches, gaps = F.col(f"_m_{kind.name}"), F.col(f"_g_{kind.name}")

    def part(score: Column, i: Column) -> Column:
        match = F.get(matches, i)
        hit = _confirmed(kind, match) & (score >= LEAST_SCORE)
        return F.concat(F.get(gaps, i), F.when(match.isNull(), "").when(hit, f"<{kind.name.upper()}>").otherwise(match))

    return F.when(F.size(matches) > 0, F.array_join(F.transform(F.slice(_scores(kind), F.lit(1), F.size(gaps)), part), "")).otherwise(F.col("text"))


def redacted(docs: DataFrame, kinds: tuple[Kind, ...] = (EMAIL, PHONE, CARD, IBAN, SSN, IP)) -> DataFrame:
    """The documents with each confirmed span replaced by its kind in angle brackets.

    Kinds are replaced one after the other, each in what the last left, so
    overlapping spans leave nothing behind. Null texts stay null and all other
    columns stay as they are.
    """
    columns = docs.columns
    for kind in kinds:
        found = _with_matches(docs, (kind,), "text")
        docs = found.select(*(_without(kind).alias(c) if c == "text" else F.col(f"`{c}`") for c in columns))
    return docs
