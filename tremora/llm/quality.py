"""Document quality from rules that vote or abstain, in DataFrame operations only.

No single rule decides.  Each says that a document is good, that it is bad, or
nothing.  Expectation-maximisation over all documents estimates how often each
rule is right without any labels, and a document's quality is the probability
that it is good, given all votes.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.storage import stored
from tremora.llm.texts import whole_row

SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once even where ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _words_in_repeats(words: Column) -> Column:
    """Words that lie in a run of three words found twice or more.

    Runs are compared by 64-bit hashes.  Sorted with their places, equal runs are
    neighbours, so the work grows little faster than the text.  Texts whose runs
    all differ are settled before that.
    """
    def total(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(places, start, lambda acc, at: F.struct(
            (acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n"), at.alias("last")))["n"]

    def repeated(runs: Column) -> Column:
        # get() gives null beyond either end
        twice = F.filter(runs, lambda run, i: F.coalesce(run["hash"] == F.get(runs, i - 1)["hash"], F.lit(False))
                         | F.coalesce(run["hash"] == F.get(runs, i + 1)["hash"], F.lit(False)))
        return total(F.sort_array(F.transform(twice, lambda run: run["at"])))

    def settle(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda run, i: F.struct(run.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(F.sort_array(placed), repeated))

    hashes = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                         lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    return let(hashes, settle)


def _counts() -> Column:
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, f"{SPACE}+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                      _words_in_repeats(w).cast("long").alias("n_repeat_words"))).alias("words"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                      (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
        (F.length(text) - _count(text, SPACE)).alias("word_chars"),
        _count(text, "[#*$%&|<>]").alias("n_symbols"),
        _count(text, r"\p{Lu}").alias("n_capitals"),
        _count(text, "[.,;:?]").alias("n_stops"))


def measure(documents: DataFrame) -> DataFrame:
    """``documents`` with a column ``verdict`` that holds the counts for the rules; a null text counts as empty.

    A column of theirs that is named ``verdict`` is replaced.
    """
    return documents.withColumn("verdict", _counts())


# each rule's conditions for a good and for a bad document; between them it abstains
RULES = {
    "symbols": ("50 * n_symbols <= n_words", "10 * n_symbols > n_words"),
    "repeated_words": ("5 * n_repeat_words <= n_words", "10 * n_repeat_words > 4 * n_words"),
    "repeated_lines": ("n_dup_lines = 0", "2 * n_dup_lines > n_lines"),
    "capitals": ("5 * n_capitals <= word_chars", "2 * n_capitals > word_chars"),
    "length": ("n_words >= 100", "n_words < 20"),
    "word_length": ("word_chars BETWEEN 3 * n_words AND 9 * n_words", "word_chars NOT BETWEEN 2 * n_words AND 14 * n_words"),
    "punctuation": ("40 * n_stops >= n_words", "200 * n_stops < n_words"),
}


# how often a rule speaks for good and for bad, given a good and given a bad document, before any round
_FIRST_GUESS = {"good": {1: 0.8, -1: 0.002}, "bad": {1: 0.7, -1: 0.2}}
# rules are set so that they speak against at most this share of good documents
FALSE_ALARMS = 0.002


def _quality(good: float, rates: dict[str, dict]) -> Column:
    """Probability that a document is good, given its votes; a rule that abstains leaves it as it is."""
    odds = F.lit(log(good / (1 - good)))
    for rule, rate in rates.items():
        weight = {vote: log(rate["good"][vote] / rate["bad"][vote]) for vote in (1, -1)}
        vote = F.col(f"votes.{rule}")
        odds += F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def fit_rules(votes: DataFrame, rounds: int = 20) -> tuple[float, dict[str, dict]]:
    """The share of good documents, and how often each rule votes either way on good and on bad ones.

    Documents are counted by their ``votes`` first, so a round reads at most 3
    to the power of the number of rules rows and returns a few numbers per rule.
    Votes for bad stay rare on good documents, which keeps good and bad from
    changing places, and lets a single rule speak for a defect that no other sees.
    """
    patterns = stored(votes.groupBy("votes").agg(F.count("*").alias("n")), "votes")
    good, rates = 0.8, dict.fromkeys(RULES, _FIRST_GUESS)
    share = {"good": F.col("n") * F.col("p"), "bad": F.col("n") * (1 - F.col("p"))}
    for _ in range(rounds):
        sums = patterns.withColumn("p", _quality(good, rates)).agg(
            *(F.sum(part).alias(kind) for kind, part in share.items()),
            *(F.sum(F.when(F.col(f"votes.{rule}") == vote, part)).alias(f"{kind} {rule} {vote}")
              for kind, part in share.items() for rule in RULES for vote in (1, -1))).first()
        # one document with each vote is added on both sides, so nothing becomes certain
        size = {kind: (sums[kind] or 0) + 3 for kind in share}
        good = size["good"] / (size["good"] + size["bad"])
        rates = {rule: {kind: {vote: ((sums[f"{kind} {rule} {vote}"] or 0) + 1) / size[kind] for vote in (1, -1)}
                        for kind in share} for rule in RULES}
        for rate in rates.values():
            rate["good"][-1] = min(rate["good"][-1], rate["bad"][-1], FALSE_ALARMS)
    return good, rates


def judge(measured: DataFrame, least: float = 0.5) -> DataFrame:
    """``measured`` with ``verdict`` holding the counts, ``base_failed``, ``quality`` and ``kept``.

    Texts of fewer than 50 words, null ones too, and texts with over half of
    their words in repeated runs fail at once.  Of the others those are kept whose
    quality is at least ``least``.  Repeated rows are judged alike, and an empty
    table stays empty.  ``measured`` comes from ``measure`` and is read twice, so
    store it first.
    """
    counts = ["verdict.words.*", "verdict.lines.*", "verdict.word_chars", "verdict.n_symbols", "verdict.n_capitals", "verdict.n_stops"]
    names = ["n_words", "n_repeat_words", "n_lines", "n_dup_lines", "word_chars", "n_symbols", "n_capitals", "n_stops"]
    rest = [F.col(f"`{name}`") for name in measured.columns if name != "verdict"]
    rows = measured.select(F.struct(*rest).alias("document"), *counts).withColumn("votes", F.struct(*(
        F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0).alias(rule) for rule, (good, bad) in RULES.items())))
    good, rates = fit_rules(rows)
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    rows = rows.withColumn("quality", _quality(good, rates)).withColumn("base_failed", failed)
    return rows.select("document.*", F.struct(*names, "votes", "quality", "base_failed",
                                              (~F.col("base_failed") & (F.col("quality") >= least)).alias("kept")).alias("verdict"))


def keep_good(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that ``judge`` keeps, with all of their columns whatever their names."""
    measured = stored(documents.select(whole_row(documents), _counts().alias("verdict")), "measured-documents")
    return judge(measured, least).where("verdict.kept").select("document.*")
