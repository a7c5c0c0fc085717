"""Quality rules as a ledger of bits.

Every rule is evaluated once per document.  The ledger keeps each measurement and
one integer in which bit ``i`` says that rule ``i`` failed.  Filtering policies are
masks over those bits, so a new policy version, or a report of what each rule
costs, needs no second look at the texts.  Everything runs as built-in
expressions: no text leaves the JVM, and building the ledger shuffles nothing.

Which words mark a text as abusive differs by language and corpus, so their weights
are fitted on a bounded sample of labelled documents (``fit_word_weights``).
"""

from __future__ import annotations

import functools
import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwave.sources import read_table

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
#: Words in a window; a window found again in the same text is a repeat.
WINDOW = 5
#: Insults that mark a text as abusive when they are frequent.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

#: Labelled documents, about, and first characters of each that word weights are fitted on.
SAMPLE, SAMPLE_CHARS = 5000, 4000
#: Letters of the word starts that can get a weight, so that endings don't matter.
STARTS = (4, 10)
#: A weighted start occurs in so many toxic texts of the sample at least, and is so
#: many times as frequent in toxic texts as in others.  The strongest ones are kept.
SUPPORT, RATIO, MOST_STARTS = 5, 10, 64

#: Measurements of the ledger, all long.  ``toxic_evidence`` is in thousandths.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_insults", "n_toxic_words", "toxic_evidence", "n_symbol_words")

#: Name and failure test of every rule, in bit order.  New rules go to the end, so
#: that a stored ledger keeps its meaning.
RULES = {
    "short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
    "symbols": "2 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
    "duplicate_lines": "n_dup_lines >= 3 AND 20 * n_dup_lines > n_words",
    "capitals": "2 * n_capitals > word_chars",
    "abusive": "n_insults >= 2 AND 200 * n_insults > n_words",
    "toxic": "n_toxic_words >= 2 AND toxic_evidence > 0",
    # The highest share that found as many bad documents as any lower one, on the labelled
    # documents with even ids of a table of 10,000; symbols that stand alone aren't words here.
    "symbol_share": "10 * n_symbols > n_words - n_symbol_words",
}

#: Versioned policies: the rules whose failure removes a document.
POLICIES = {
    "base": ("short", "repetitive"),
    "v1": ("short", "repetitive", "symbols", "word_length", "duplicate_lines", "capitals"),
    "v2": ("short", "repetitive", "symbols", "word_length", "duplicate_lines", "capitals", "abusive"),
    "v3": ("short", "repetitive", "symbols", "word_length", "duplicate_lines", "capitals", "abusive", "toxic", "symbol_share"),
}


class WordWeights(NamedTuple):
    """Evidence for a toxic text, as logarithms of likelihood ratios in thousandths:
    of each word with one of the ``starts``, of each ``other`` word, and ``before`` any word."""

    starts: dict[str, int]
    other: int
    before: int


#: Weights under which no text is toxic.
NO_WEIGHTS = WordWeights({}, 0, 0)


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(rules))


def label_sample(labels: DataFrame) -> DataFrame:
    """About SAMPLE of the ``labels`` (``doc_id``, ``toxic``), chosen by a hash of the id."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    share = min(1.0, SAMPLE / max(known.count(), 1))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))


def fit_word_weights(docs: DataFrame, labels: DataFrame) -> WordWeights:
    """Weights of the word starts that tell toxic documents from others, in any language.

    A naive Bayes model of the words in a sample of the labelled ``docs``, in which all
    words without a telling start count as one.  Equal texts count once.  A sample
    without toxic or without other texts gives no weights.
    """
    body = F.lower(F.substring("text", 1, SAMPLE_CHARS))
    texts = (docs.select("doc_id", body.alias("body")).join(F.broadcast(label_sample(labels)), "doc_id")
             .groupBy("body").agg(F.max("toxic").alias("toxic")).where("body IS NOT NULL"))
    words = texts.select("toxic", F.xxhash64("body").alias("id"), F.regexp_extract_all("body", F.lit(r"\p{L}+"), F.lit(0)).alias("words"))
    sizes = {row["toxic"]: row for row in words.groupBy("toxic").agg(F.count("*").alias("texts"), F.sum(F.size("words")).alias("words")).collect()}
    if len(sizes) < 2 or not all(row["words"] for row in sizes.values()):
        return NO_WEIGHTS
    least, most = STARTS
    word = words.select("toxic", "id", F.explode("words").alias("word")).where(F.char_length("word") >= least)
    start = F.explode(F.transform(F.sequence(F.lit(least), F.least(F.char_length("word"), F.lit(most))), lambda n: F.substr("word", F.lit(1), n)))
    counted = word.select("toxic", "id", start.alias("start")).groupBy("start", "toxic", "id").agg(F.count("*").alias("n"))
    found = counted.groupBy("start").agg(
        F.count_if("toxic").alias("toxic_texts"), F.count_if(~F.col("toxic")).alias("other_texts"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"), F.sum(F.when(F.col("toxic"), 0).otherwise(F.col("n"))).alias("other"),
    ).where(f"toxic_texts >= {SUPPORT} AND 2 * toxic_texts >= other_texts").collect()

    n_toxic, n_other = sizes[True]["words"], sizes[False]["words"]
    weight = {row["start"]: math.log((row["toxic"] + 0.5) / n_toxic * n_other / (row["other"] + 0.5)) for row in found}
    count = {row["start"]: (row["toxic"], row["other"]) for row in found}
    chosen: list[str] = []
    for s in sorted((s for s in weight if weight[s] >= math.log(RATIO)), key=lambda s: (-count[s][0] * weight[s], -len(s), s)):
        if len(chosen) < MOST_STARTS and not any(s.startswith(c) or c.startswith(s) for c in chosen):
            chosen.append(s)
    rest = [1 - sum(count[s][k] for s in chosen) / n for k, n in enumerate((n_toxic, n_other))]
    return WordWeights({s: round(1000 * weight[s]) for s in chosen}, round(1000 * math.log(max(rest[0], 0.01) / max(rest[1], 0.01))),
                       round(1000 * math.log(sizes[True]["texts"] / sizes[False]["texts"])))


def _chars_besides(text: Column, others: str) -> Column:
    """Code points of ``text`` left when all matches of ``others`` are taken out."""
    return F.char_length(F.regexp_replace(text, others, "")).cast("long")


def add_ledger(docs: DataFrame, text: str = "text", weights: WordWeights = NO_WEIGHTS) -> DataFrame:
    """``docs`` with a struct ``ledger``: ``failed`` (rule bits) and the measurements.

    A null text counts as empty; both have no words and fail as ``short``.
    Repeated rows are judged alike, a column already named ``ledger`` is replaced,
    and an empty table gives an empty result.  Without ``weights`` no text fails as ``toxic``.

    Repeated windows are found by sorting their hashes with their positions, so
    that equal ones are neighbours; each marked position then covers the words up
    to the next one, WINDOW at most.  The sort only runs for texts that have
    fewer distinct windows than windows.
    """
    body, c = F.coalesce(F.col(text), F.lit("")), {n: f"_ledger_{n}" for n in ("words", "lines", "windows", "sorted", "at", "toxic")}
    words, lines, windows, placed, at, toxic = (F.col(n) for n in c.values())
    staged = docs.withColumns({
        c["words"]: F.split(F.btrim(body, F.lit(" \t\n\x0b\f\r")), SPACE),
        c["lines"]: F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD)),
    }).withColumn(c["windows"], F.when(F.size(words) > WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))))
    staged = staged.withColumn(c["sorted"], F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda w, k: F.coalesce(F.get(placed, k)["h"] == w["h"], F.lit(False))
    staged = staged.withColumn(c["at"], F.sort_array(F.transform(
        F.filter(placed, lambda w, k: same(w, k + 1) | ((k > 0) & same(w, F.greatest(k - 1, F.lit(0))))), lambda w: w["i"])))
    covered = F.aggregate(F.transform(at, lambda p, k: F.least(F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))),
                          F.lit(0), lambda total, n: total + n)
    starts = "|".join(sorted(weights.starts, key=len, reverse=True))
    staged = staged.withColumn(c["toxic"], F.regexp_extract_all(F.lower(body), F.lit(rf"(?<!\p{{L}})(?:{starts})"), F.lit(0)) if starts else F.array().cast("array<string>"))
    weight = F.create_map(*(F.lit(x) for item in weights.starts.items() for x in item)) if starts else F.lit(None).cast("map<string, int>")
    n_words = F.when(F.get(words, F.lit(0)) == "", 0).otherwise(F.size(words))
    measures = {
        "n_words": n_words,
        "word_chars": _chars_besides(body, SPACE),
        "n_symbols": _chars_besides(body, rf"[^{SYMBOL[1:]}+"),
        "n_symbol_words": F.size(F.filter(words, lambda w: w.rlike(rf"^{SYMBOL}+$"))),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_capitals": _chars_besides(body, r"\P{Lu}+"),
        "n_insults": F.regexp_count(body, F.lit(rf"(?i)\b(?:{'|'.join(INSULTS)})s?\b")),
        "n_toxic_words": F.size(toxic),
        "toxic_evidence": F.aggregate(toxic, F.lit(weights.before) + weights.other * (n_words - F.size(toxic)), lambda total, w: total + F.coalesce(weight[w], F.lit(0))),
    }
    # Measurements are columns of their own until the rules have read them, so that each is computed once.
    measured = staged.withColumns({f"_ledger_{n}": m.cast("long") for n, m in measures.items()})
    tests = [re.sub(rf"\b({'|'.join(MEASURES)})\b", r"_ledger_\1", test) for test in RULES.values()]
    failed = functools.reduce(Column.bitwiseOR, [F.when(F.expr(test), F.lit(1 << bit)).otherwise(0).cast("long") for bit, test in enumerate(tests)])
    # A filter on the bits must not be pushed down: it would repeat every measurement
    # in each rule that reads it.  A term that is always 0 but not constant holds it here.
    failed = failed.bitwiseOR(F.when(F.monotonically_increasing_id() < 0, 1).otherwise(0).cast("long"))
    return measured.withColumn("ledger", F.struct(failed.alias("failed"), *(F.col(f"_ledger_{n}").alias(n) for n in MEASURES))).drop(
        *c.values(), *(f"_ledger_{n}" for n in MEASURES))


def fails(policy: str) -> Column:
    """Whether a document with a ledger fails a policy."""
    return F.col("ledger.failed").bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``rule``, ``n_failed`` documents, and
    ``n_only`` that it alone removes, which would stay if the rule were dropped."""
    own = F.col("ledger.failed").bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long"))
    names = POLICIES[policy]
    counted = ledger.agg(*(F.count_if(own.bitwiseAND(F.lit(mask((r,))).cast("long")) != 0).alias(f"{r}_failed") for r in names),
                         *(F.count_if(own == mask((r,))).alias(f"{r}_only") for r in names))
    return counted.select(F.inline(F.array(*(
        F.struct(F.lit(r).alias("rule"), F.col(f"{r}_failed").alias("n_failed"), F.col(f"{r}_only").alias("n_only")) for r in names))))


def judged_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Measurements and verdicts of all ``documents``: ``base_failed`` by the base
    policy, ``kept`` by the newest one, and the ``failed`` bits."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    judged = add_ledger(docs, weights=fit_word_weights(docs, read_table(spark, table_dir, "labels")))
    return judged.select("doc_id", *(f"ledger.{m}" for m in MEASURES[:5]), fails("base").alias("base_failed"), (~fails("v3")).alias("kept"), "ledger.failed")


def keep_good(docs: DataFrame, policy: str = "v3", weights: WordWeights = NO_WEIGHTS) -> DataFrame:
    """The documents that pass a policy, with their own columns."""
    return add_ledger(docs, weights=weights).where(~fails(policy)).select(*(F.col(f"`{c}`") for c in docs.columns if c != "ledger"))
