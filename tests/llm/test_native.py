"""Quality rules and line dedup against plain Python, on invented documents."""

import random
import re
from collections import Counter

import pytest

from tremora.llm import line_dedup, quality

WORD = r"[^\x20\x09-\x0D]+"


def counts(text):
    words = re.findall(WORD, text)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall("[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


def judged(spark, texts):
    rows = [(i, text, "own") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, quality string").repartition(3)
    return {row.doc_id: row for row in quality.judge(quality.measure(documents)).collect()}


def test_counts_match_plain_python(spark):
    dice = random.Random(1)
    texts = [None, "", " ", "a", "a b", "a b c a b c", "x\nx\n\nx \n\t\n", "a a a a a", "é# \U0001f600 |\x0b<b>\r\n a", "no break next line"]
    texts += ["".join(dice.choice(["a", "b", "c", " ", " ", "\n", "#", "  "]) for _ in range(dice.randrange(200))) for _ in range(200)]
    texts += [" ".join(str(dice.randrange(3000)) for _ in range(60_000))]
    rows = judged(spark, texts)
    for i, text in enumerate(texts):
        want = counts(text or "")
        assert {k: rows[i].verdict[k] for k in want} == want, text
        assert rows[i].quality == "own"
        assert rows[i].verdict.base_failed == (want["n_words"] < 50 or 2 * want["n_repeat_words"] > want["n_words"])


def test_rules_learn_to_tell_junk_from_prose(spark):
    dice = random.Random(2)
    def prose(n):
        return "\n".join(" ".join("".join(dice.choices("aeiourtnslkd", k=dice.randrange(2, 9))) for _ in range(12)).capitalize() + "." for _ in range(n))
    good = [prose(dice.randrange(6, 30)) for _ in range(400)]
    junk = [re.sub(" ", "$$ ## ", prose(9)) for _ in range(30)] + [prose(9).upper() for _ in range(30)]
    rows = judged(spark, good + junk)
    kept = [rows[i].verdict.kept for i in range(len(rows))]
    assert sum(kept[:400]) >= 396 and sum(kept[400:]) <= 2
    assert judged(spark, []) == {}


def earlier_runs(documents):
    """(document, line numbers) of every longest run of lines that stands at an earlier place too; blank lines don't count."""
    lines = {i: [(at, line) for at, line in enumerate((text or "").split("\n")) if line.strip()] for i, text in documents}
    for i, own in lines.items():
        for j, other in lines.items():
            for shift in range(1 - len(other) if j < i else 1, len(own) if j <= i else 0):
                run = []
                for k, (at, line) in enumerate(own + [(None, None)]):
                    if 0 <= k - shift < len(other) and line == other[k - shift][1]:
                        run.append(at)
                    elif run:
                        yield i, run
                        run = []


def test_line_dedup_deletes_later_copies(spark):
    dice = random.Random(3)
    def line(n):
        return " ".join("".join(dice.choices("abcdefgh", k=5)) for _ in range(n))
    shared = [[line(dice.randrange(1, 6)) for _ in range(5)] + ["", line(7)] for _ in range(4)]
    long_line, short = line(14), line(3)
    rows = []
    for i in range(60):
        parts = [[line(dice.randrange(1, 9)) for _ in range(3)]]
        parts += [dice.choice([shared[i % 4], [long_line], [short], [""], [line(4)]]) for _ in range(dice.randrange(4))]
        dice.shuffle(parts)
        rows.append((i, "\n".join(sum(parts, []))))
    rows += [(60, None), (61, ""), (62, "\n\n"), (63, rows[5][1]), (64, long_line), (65, "\n".join([long_line] * 3))]
    documents = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, _x string").repartition(3)
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(documents, noise=8, sure=12).collect()}
    assert got[60] is None and got[63] == got[64] == got[65] == "" and got[62] == "\n\n"
    texts = dict(rows)
    may_go, must_lose = {i: set() for i in texts}, []
    for i, run in earlier_runs(rows):
        n = sum(len(texts[i].split("\n")[at].split()) for at in run)
        if n >= 8:
            may_go[i] |= set(range(run[0], run[-1] + 1))
        if n >= 12:
            must_lose.append((i, run))
    assert len(must_lose) > 30
    for i, text in texts.items():
        lines = (text or "").split("\n")
        # what stays whatever is selected is still there, in order
        rest = iter((got[i] or "").split("\n"))
        assert all(line in rest for at, line in enumerate(lines) if at not in may_go[i])
    for i, run in must_lose:
        lines, left = texts[i].split("\n"), Counter((got[i] or "").split("\n"))
        assert any(left[lines[at]] < Counter(lines)[lines[at]] for at in run)
    assert line_dedup.dedup_lines(documents.limit(0)).count() == 0


def test_line_dedup_selects_a_common_line_of_every_shared_run(spark):
    dice = random.Random(5)
    # invented words; few different ones leave long stretches without a mark
    runs = [[" ".join(dice.choices([f"w{k}" for k in range(kinds)], k=n)) for n in (dice.randrange(30), 50, dice.randrange(30))]
            for kinds in (1, 2, 5, 20, 1000) for _ in range(40)]
    rows = [(i, " ".join(parts)) for i, (head, run, tail) in enumerate(runs) for parts in ((head, run), (run, tail))]
    lines = line_dedup._lines(spark.createDataFrame(rows, "doc_id long, text string"), 40, 50)
    assert "Python" not in lines._jdf.queryExecution().toString() and "InArrow" not in lines._jdf.queryExecution().toString()
    found = {}
    for row in lines.collect():
        found.setdefault((row.place.doc_id, row.place.text), set()).add(row.hash)
    by_id = {}
    for (i, _), hashes in found.items():
        by_id.setdefault(i, []).append(hashes)
    assert len(by_id) == len(runs)
    assert all(len(sides) == 1 or sides[0] & sides[1] for sides in by_id.values())


def test_line_dedup_of_repeated_rows_and_null_ids(spark):
    text = "one two three four\nfive six"
    documents = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text), (2, None)], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.text or "") for r in line_dedup.dedup_lines(documents, noise=5, sure=6).collect()))
    assert got == [(0, text), (1, ""), (1, ""), (2, ""), (2, "")]


def test_line_dedup_finds_passages_within_lines(spark):
    dice = random.Random(4)
    def words(n):
        return ["".join(dice.choices("abcdefgh", k=6)) for _ in range(n)]
    rows, want = [], []
    for i in range(0, 120, 2):
        # invented texts that share a run of 12 words or more, broken into lines elsewhere in each
        shared, own, head, tail = words(dice.randrange(12, 40)), words(30), words(dice.randrange(9)), words(dice.randrange(9))
        at = dice.randrange(1, len(shared))
        rows += [(i, " ".join(own + shared[:at]) + "\n" + " ".join(shared[at:] + words(5))), (i + 1, " ".join(head + shared + tail))]
        want += [rows[-2], (i + 1, " ".join(head + tail))]
    got = line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), noise=8, sure=12)
    assert sorted(map(tuple, got.collect())) == want


def test_line_dedup_keeps_separators(spark):
    copy = "a b c d e f"
    texts = [copy, f"g  {copy}\th", f"i\n {copy} j", f"k {copy}\n\nl", f"m\n\n {copy} \n\nn", f"o {copy}", f"\n{copy}\n", f"p\n{copy}",
             "q a b c\nd e f r"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in line_dedup.dedup_lines(documents, noise=5, sure=6).orderBy("doc_id").collect()]
    assert got == [copy, "g  h", "i\n j", "k\n\nl", "m\n\n\nn", "o", "\n", "p", "q\nr"]


def test_line_dedup_finds_passages_beyond_their_first_part(spark):
    first, second = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 45), ("b", 30)))
    texts = [first, f"{first}\n{second}", f"{first}\n{second}"]
    got = line_dedup.dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.text for r in got.orderBy("doc_id").collect()] == [first, second, ""]
