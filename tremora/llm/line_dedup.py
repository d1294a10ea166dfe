"""Removal of passages that an earlier document already holds.

Texts are reflowed: a line of ``NOISE`` words begins at every word, so passages are
found wherever line breaks stand.  Few of these lines are selected: pairs of words
with a low hash are marks, and from each mark back to the one before, a line is
selected every ``SURE - NOISE + 1`` words.  Where marks lie so far apart that ``SURE``
words in a row may hold none, the lines at all words between are selected too.  So
documents that share a run of ``SURE`` words select a common line of it.  Each
selected line is joined with its first place in the corpus.  Lines that match the
same place in a row form a run, which is extended to both sides word by word and
deleted at the later place.

Every deleted word equals one at an earlier place, in the same surroundings, so
the first occurrence of each passage stays.  Runs below ``NOISE`` words always stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.llm.quality import let
from tremora.storage import stored
from tremora.llm.texts import whole_row

NOISE, SURE = 40, 50

_SPACE, _WORD, _INDENT = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]", r"[\x20\x09\x0B-\x0D]"


def has_words(text: Column) -> Column:
    """Whether ``text`` holds anything but white space."""
    return text.rlike(_WORD)


def _place() -> Column:
    """What tells documents apart; rows that agree in both are treated as one document."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def _selected(pairs: Column, noise: int, sure: int) -> Column:
    """The words at which the selected lines of a text begin; ``pairs`` are hashes of each word with the next."""
    n, step = F.size(pairs), sure - noise + 1
    # 4.5 marks among ``sure`` words on average select the fewest lines
    limit = min(int(4.5 / sure * 2 ** 64), 2 ** 64 - 1) - 2 ** 63
    marks = F.filter(F.sequence(F.lit(0), n - 1), lambda i: (F.get(pairs, i) < limit) | (i == n - 1))

    def lines(marks: Column) -> Column:
        def back(mark: Column, k: Column) -> Column:
            start = F.when(k == 0, 0).otherwise(F.get(marks, k - 1) + 1)
            steps = F.sequence(mark, start, F.lit(-step))
            return F.when(mark - start < sure - 1, steps).otherwise(F.concat(steps, F.sequence(start, mark - (sure - 1))))
        return F.flatten(F.transform(marks, back))

    return F.array_distinct(F.concat(let(marks, lines), F.array(F.greatest(n - noise, F.lit(0)))))


def _lines(documents: DataFrame, noise: int, sure: int) -> DataFrame:
    """``place``, ``i`` (the first word) and ``hash`` of each selected line."""
    words = F.split(F.trim("text", F.lit(" \t\n\x0b\f\r")), f"{_SPACE}+")
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda word, following: F.xxhash64(word, *[following][:noise - 1]))
    # each step is a column of its own, so it is computed once
    starts = (documents.select(_place().alias("place"), words.alias("words")).select("place", pairs.alias("pairs"))
              .select("place", "pairs", F.explode(_selected(F.col("pairs"), noise, sure)).alias("i")))
    return starts.where(F.col("i") <= F.size("pairs") - noise).select(
        "place", "i", F.xxhash64(F.slice("pairs", F.col("i") + 1, max(noise - 1, 1))).alias("hash"))


def _matches(lines: DataFrame, noise: int) -> DataFrame:
    """``first`` and ``last`` word of each run at ``place`` whose lines first stand ``shift`` words earlier in ``source``.

    The first place of a line is found by partial minima, and its matches may be
    split among tasks, so a passage that very many documents share does not pile up.
    """
    first = lines.groupBy("hash").agg(F.min(F.struct("place", "i")).alias("at"), F.count("*").alias("n")).where("n > 1")
    later = lines.join(first, "hash").where("struct(place, i) > at")
    runs = later.groupBy("place", F.col("at.place").alias("source"), (F.col("i") - F.col("at.i")).alias("shift")).agg(
        F.sort_array(F.collect_list("i")).alias("starts"))

    def ends(starts: Column) -> Column:
        # lines that overlap or touch belong to one run
        firsts = F.filter(starts, lambda i, k: (k == 0) | (i - F.get(starts, k - 1) > noise))
        lasts = F.filter(starts, lambda i, k: (k == F.size(starts) - 1) | (F.get(starts, k + 1) - i > noise))
        return F.arrays_zip(firsts.alias("first"), F.transform(lasts, lambda i: i + noise - 1).alias("last"))

    return runs.select("place", "source", "shift", F.explode(ends(F.col("starts"))).alias("run")).select("place", "source", "shift", "run.*")


def _around(words: Column, first: Column, last: Column, near: int) -> tuple[Column, Column]:
    """Hashes of up to ``near`` words before ``first``, nearest first, and after ``last``."""
    def hashes(some: Column) -> Column:
        return F.transform(some, lambda word: F.hash(F.rtrim(word, F.lit(" \t\n\x0b\f\r"))))

    before = F.slice(words, F.greatest(first - near, F.lit(0)) + 1, F.least(first, F.lit(near)))
    return hashes(F.reverse(before)), hashes(F.slice(words, last + 2, near))


def _split(text: Column) -> Column:
    """The words of ``text``, each with the white space behind it."""
    return F.regexp_extract_all(text, F.lit(f"{_WORD}+{_SPACE}*"), F.lit(0))


def repeated_runs(documents: DataFrame, noise: int = NOISE, sure: int = SURE) -> DataFrame:
    """``place`` and ``runs`` of the passages that an earlier place holds.

    Places are ordered by document, then by word.  A run has its ``first`` and
    ``last`` word and hashes of the words ``before`` and ``after`` its earlier
    place.  A passage that goes on for more than ``sure - noise`` words beyond a run
    holds another selected line there, so no more words are needed to extend it.
    """
    matches = stored(_matches(stored(_lines(documents, noise, sure), "lines"), noise), "matches").withColumns(
        {"source_first": F.col("first") - F.col("shift"), "source_last": F.col("last") - F.col("shift")})
    wanted = matches.groupBy(F.col("source").alias("place")).agg(
        F.collect_set(F.struct("source_first", "source_last")).alias("wanted"))

    def surroundings(words: Column) -> Column:
        def describe(run: Column) -> Column:
            before, after = _around(words, run["source_first"], run["source_last"], sure - noise)
            return F.struct(run["source_first"].alias("source_first"), run["source_last"].alias("source_last"),
                            before.alias("before"), after.alias("after"))
        return F.transform("wanted", describe)

    sources = (documents.select(_place().alias("place"), "text").join(wanted, "place")
               .select(F.col("place").alias("source"), F.explode(let(_split(F.col("text")), surroundings)).alias("run"))
               .select("source", "run.*").dropDuplicates(["source", "source_first", "source_last"]))
    return (matches.join(sources, ["source", "source_first", "source_last"]).groupBy("place")
            .agg(F.collect_set(F.struct("first", "last", "before", "after")).alias("runs")))


def _agreeing(a: Column, b: Column) -> Column:
    """How many words agree from the start of both arrays."""
    first = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(first > 0, first - 1).otherwise(F.size(a)).cast("int")


def _extended(words: Column, runs: Column, near: int) -> Column:
    """``runs`` with the words on both sides that also stand beside their earlier places."""
    def extend(run: Column) -> Column:
        before, after = _around(words, run["first"], run["last"], near)
        return F.struct((run["first"] - _agreeing(before, run["before"])).alias("first"),
                        (run["last"] + _agreeing(after, run["after"])).alias("last"))

    return F.transform(runs, extend)


def _merged(runs: Column) -> Column:
    """``runs`` in order, those that overlap or touch as one."""
    def add(merged: Column, run: Column) -> Column:
        last = F.get(merged, F.size(merged) - 1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], run["last"]).alias("last"))
        return F.when(run["first"] <= last["last"] + 1, F.concat(F.slice(merged, 1, F.size(merged) - 1), F.array(longer))).otherwise(
            F.concat(merged, F.array(run)))

    return F.aggregate(F.sort_array(runs), F.array().cast("array<struct<first:int,last:int>>"), add)


def _close(left: Column, cut: Column, at_end: Column) -> Column:
    """``left`` as it goes on after ``cut`` is deleted behind it.

    Lines that are deleted whole go with their line breaks.  What is left of a
    line keeps its white space to the left and stays a line of its own.
    """
    line_starts = left.rlike(rf"(?:^|\n){_INDENT}*\z")
    line_ends = at_end | cut.rlike(rf"\n{_SPACE}*\z")
    rest = F.regexp_extract(cut, rf"({_SPACE}*)\z", 1)
    outer = F.regexp_replace(left, rf"{_INDENT}+\z", "")
    return (F.when(line_starts & line_ends & rest.contains("\n"), F.concat(outer, F.regexp_replace(rest, r"\A[^\n]*\n", "")))
            .when(line_starts & line_ends, F.regexp_replace(outer, r"\n\z", ""))
            .when(line_starts, left)
            .when(line_ends, F.concat(outer, rest))
            .when(cut.contains("\n"), F.concat(outer, F.lit("\n")))
            .otherwise(left))


def _without(text: Column, runs: Column, near: int) -> Column:
    """``text`` without the words of ``runs``, extended by up to ``near`` words on each side."""
    def assemble(words: Column) -> Column:
        def part(first: Column, end: Column) -> Column:
            return F.array_join(F.slice(words, first + 1, end - first), "")

        def add(acc: Column, run: Column) -> Column:
            left = F.concat(acc["text"], part(acc["next"], run["first"]))
            end = run["last"] + 1
            return F.struct(_close(left, part(run["first"], end), end == F.size(words)).alias("text"), end.alias("next"))

        start = F.struct(F.regexp_extract(text, rf"\A({_SPACE}*)", 1).alias("text"), F.lit(0).alias("next"))
        return F.aggregate(_merged(_extended(words, runs, near)), start, add, lambda acc: F.concat(acc["text"], part(acc["next"], F.size(words))))

    return let(_split(text), assemble)


def dedup_lines(documents: DataFrame, noise: int = NOISE, sure: int = SURE) -> DataFrame:
    """``documents`` without the passages that an earlier document, or the same one further up, holds.

    Documents rank by ``doc_id``, null first.  Passages may start and end within
    lines.  Lines that are deleted whole go with their line breaks and the blank
    lines between them.  A text without repeated passages stays as it is, null
    too, and one that is deleted whole becomes empty.  Rows that agree in
    ``doc_id`` and text keep the same words.  An empty table stays empty.
    """
    runs = repeated_runs(documents, noise, sure)
    rows = documents.select(whole_row(documents), _place().alias("own")).join(runs, F.col("own") == F.col("place"), "left")
    given = F.col("document.text")
    text = F.when(F.col("runs").isNull(), given).otherwise(_without(given, F.col("runs"), sure - noise))
    return rows.select(*((text if name == "text" else F.col(f"document.`{name}`")).alias(name) for name in documents.columns))
