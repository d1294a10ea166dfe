"""Filter interactions against a plain walk through every order, on invented documents."""

import random
from itertools import permutations

from tremora.llm import filter_audit

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def walked(rows, labels):
    """(part, order, step) -> counts, by applying the filters one after another."""
    fails = []
    for doc_id, text, lang in rows:
        text, words = text or "", (text or "").split()
        fails.append((lang or "", doc_id, {letter for letter, failed in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": any(other is not None and doc_id is not None and other < doc_id and (found or "") == text for other, found, _ in rows),
        }.items() if failed}))
    out, removed_in_all = {}, {}
    for part in {part for part, _, _ in fails}:
        for order in map("".join, permutations("ABCDE")):
            left = [(doc_id, failed) for own, doc_id, failed in fails if own == part]
            total = left
            for step, letter in enumerate(order, 1):
                removed = [row for row in left if letter in row[1]]
                left = [row for row in left if letter not in row[1]]
                every = [row for row in total if letter in row[1]]
                out[part, order, step] = [
                    len(left), len(removed), len(every) - len(removed), sum(failed == {letter} for _, failed in total),
                    *(sum(labels.get(doc_id, (0, 0))[k] == 1 for doc_id, _ in removed) for k in (0, 1))]
                removed_in_all[part, letter] = removed_in_all.get((part, letter), 0) + len(removed)
    return {key: counts + [removed_in_all[key[0], key[1][key[2] - 1]]] for key, counts in out.items()}


def test_all_orders_match_a_walk_through_them(spark):
    dice = random.Random(7)
    def text(n, signs):
        return " ".join("".join(dice.choices("abcdeXY" + signs, k=3)) for _ in range(n))
    texts = [text(dice.choice([5, 99, 100, 101, 140]), dice.choice(["", "", "#|", "ABCD"])) for _ in range(40)] + ["", " \n", "A"]
    rows = [(i, dice.choice(texts), dice.choice(["en", "fr", "", None])) for i in range(150)]
    rows += [(None, texts[0], "en"), (None, texts[0], "en"), (200, None, None), (201, None, "de"), (20, texts[1], "en"), (20, texts[2], "en"), rows[3]]
    labels = {i: (dice.choice([0, 1, None]), dice.choice([0, 1, None])) for i in range(0, 150, 2)}
    documents = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, lang string, hash string").repartition(4)
    known = spark.createDataFrame([(i, *pair) for i, pair in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(filter_audit.failed_filters(documents), known).collect()
    assert {(r.part, r.filter_order, r.step): [r[name] for name in COLUMNS] for r in got} == walked(rows, labels)
    assert len(got) == 4 * 120 * 5


def test_sketch_never_misses_a_repeat(spark):
    hashes = spark.range(40_000).selectExpr("xxhash64(id div 2 * 2 + if(id < 20000, 0, id % 2)) AS hash")
    may_repeat = filter_audit.repeat_sketch(hashes)
    counts = hashes.groupBy("hash").count()
    found = counts.withColumn("may", may_repeat(counts["hash"])).groupBy("count", "may").count().collect()
    by_count = {(r[0], r.may): r[2] for r in found}
    assert by_count[2, True] == 10_000 and (2, False) not in by_count
    assert by_count[1, False] > 0.9 * 20_000
    # a sketch that is far too small clears nothing, but misses nothing either
    small = filter_audit.repeat_sketch(hashes, most=1 << 16)
    assert counts.where("count = 2").where(~small(counts.where("count = 2")["hash"])).count() == 0


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.failed_filters(none), labels).count() == 0
