"""Find and mask personal data.

Regular expressions propose spans, validators confirm them (Luhn for card numbers,
mod 97 for bank accounts, ranges and digit counts for the others), and words just
before a span adjust its score.  All steps are built-in expressions; each text is
handled where it is read, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwave.sources import read_table

#: Length of an international bank account number by country code.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in ACCOUNT_LENGTHS.items())

#: Patterns by kind.  Possessive repeats and the look-behind only save time: a
#: match never starts within a run that an earlier start has already failed on.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=({_ACCOUNT})(?![A-Za-z0-9]))[A-Z]{{2}}[0-9]{{2}}",
}
#: Kinds whose pattern takes only so many characters and looks ahead for the whole span,
#: its first group, so that a false start doesn't hide a span that begins within it.
TAKEN = {"iban": 4}
#: What a text must contain for a pattern to be tried at all.
NEEDS = {"email": "@", "phone": "+"}
#: Words that make a kind more likely when they come just before a span.
CONTEXT = {
    "email": "e-?mail|contact|write", "ip": "ip|address|server|host", "card": "card|visa|credit|payment",
    "phone": "phone|call|tel|mobile|fax", "iban": "iban|account|bank|transfer",
}
#: Characters before a span that are searched for context words.
NEARBY = 40
#: Score of a confirmed span without and with context.
PLAIN, SUPPORTED = 0.7, 0.95


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an international bank account number has valid check digits."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(plain, 5, 1000), F.substring(plain, 1, 4)), "")
    step = lambda rest, c: F.when(c == "", rest).when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97)
    return F.aggregate(turned, F.lit(0), step) == 1


VALID = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|(?<=0))(?:\.|$)){4}$"),
    "card": lambda m: F.char_length(_digits(m)).between(12, 19) & luhn(_digits(m)),
    "phone": lambda m: F.char_length(_digits(m)).between(9, 15),
    "iban": mod97,
}


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and in whatever loop it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of an array's integers, all up to it combined (such as their sum).

    An array that grows by one element at a time is copied each time.  This one grows in
    blocks of about the square root of its length, so long arrays take no quadratic time.
    """
    none = F.array().cast("array<int>")

    def within(block: Column) -> Column:
        return F.aggregate(block, none, lambda done, x: F.concat(done, F.array(F.when(F.size(done) == 0, x).otherwise(combine(F.get(done, F.size(done) - 1), x)))))

    def join(state: Column, block: Column) -> Column:
        moved = F.when(state["last"].isNull(), block).otherwise(F.transform(block, lambda x: combine(state["last"], x)))
        return bound(moved, lambda m: F.struct(F.element_at(m, -1).alias("last"), F.concat(state["all"], F.array(m)).alias("all")))

    def whole(v: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(v))).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), F.size(v) - 1, size), lambda at: within(F.slice(v, at + 1, size)))
        start = F.struct(F.lit(None).cast("int").alias("last"), F.array().cast("array<array<int>>").alias("all"))
        return F.when(F.size(v) == 0, none).otherwise(F.flatten(F.aggregate(blocks, start, join)["all"]))

    return bound(values, whole)


def _spans(text: Column, found: Column, kind: str) -> Column:
    """Confirmed spans of one kind.  The pieces between the matches give their places."""
    pieces = F.split(text, PATTERNS[kind], -1)
    taken = lambda m: F.lit(TAKEN[kind]) if kind in TAKEN else F.char_length(m)
    ends = running(F.zip_with(found, F.slice(pieces, 1, F.size(found)), lambda m, p: F.char_length(p) + taken(m)), lambda a, b: a + b)
    placed = F.zip_with(found, ends, lambda m, end: F.struct(m.alias("match"), (end - taken(m)).alias("start"), (end - taken(m) + F.char_length(m)).alias("end")))
    valid = F.filter(placed, lambda s: VALID[kind](s["match"]))
    if kind in TAKEN:
        none = F.array().cast("array<struct<match: string, start: int, end: int>>")
        apart = lambda kept, s: F.coalesce(F.get(kept, F.size(kept) - 1)["end"] <= s["start"], F.lit(True))
        valid = F.aggregate(valid, none, lambda kept, s: F.when(apart(kept, s), F.concat(kept, F.array(s))).otherwise(kept))

    def scored(s: Column) -> Column:
        near = F.substr(text, F.greatest(s["start"] - NEARBY + 1, F.lit(1)), F.least(s["start"], F.lit(NEARBY)))
        score = F.when(near.rlike(rf"(?i)\b(?:{CONTEXT[kind]})\b"), SUPPORTED).otherwise(PLAIN)
        return F.struct(s["start"].alias("start"), F.lit(list(PATTERNS).index(kind)).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"), score.alias("score"))

    return F.transform(valid, scored)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with an array ``personal``: ``start``, ``order`` (of the kind),
    ``end``, ``kind`` and ``score`` of each span, by start and kind.

    Places are code points and the end is exclusive.  Spans of one kind don't
    overlap; those of different kinds may.  A null or empty text has none.
    Repeated rows are handled alike, an existing column ``personal`` is replaced,
    and an empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<string>")
    found = docs.withColumns({f"_found_{k}": F.when(F.contains(body, F.lit(NEEDS[k])), F.regexp_extract_all(body, F.lit(p), F.lit(0))).otherwise(none) if k in NEEDS
                              else F.regexp_extract_all(body, F.lit(p), F.lit(int(k in TAKEN))) for k, p in PATTERNS.items()})
    empty = F.array().cast("array<struct<start: int, order: int, end: int, kind: string, score: double>>")
    spans = [F.when(F.size(f"_found_{k}") > 0, _spans(body, F.col(f"_found_{k}"), k)).otherwise(empty) for k in PATTERNS]
    return found.withColumn("personal", F.sort_array(F.concat(*spans))).drop(*(f"_found_{k}" for k in PATTERNS))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets,
    such as ``[email]``.  Of overlapping spans the first gives the name."""
    body = F.coalesce(F.col(text), F.lit(""))
    covered = running(F.transform("personal", lambda s: s["end"]), F.greatest)
    # What lies before each span that starts beyond all earlier ones, and its name.
    before = F.zip_with("personal", F.concat(F.array(F.lit(0)), covered), lambda s, at: F.when(
        s["start"] >= at, F.concat(F.substr(body, at + 1, s["start"] - at), F.lit("["), s["kind"], F.lit("]"))))
    masked = F.concat(F.array_join(before, ""), F.substr(body, F.array_max(F.transform("personal", lambda s: s["end"])) + 1))
    found = find_personal_data(docs, text)
    return found.withColumn(text, F.when(F.size("personal") > 0, masked).otherwise(F.col(text))).select(*(F.col(f"`{c}`") for c in docs.columns if c != "personal"))


def documents_with_personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts and places of personal data in all ``documents``."""
    found = find_personal_data(read_table(spark, table_dir, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("personal", lambda s: s["kind"] != "iban")
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("personal")).alias("spans"), count("iban"))
