"""Language identification: accuracy on documents held out, and odd texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from tremora.llm import jobs, language_id


def test_held_out_documents_are_recognised(spark, sf001):
    found = jobs.identify_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    rows = found.join(truth, "doc_id").where("held_out AND lang IS NOT NULL AND text RLIKE '[a-z]'").agg(
        F.avg((F.col("lang_pred") == F.col("lang")).cast("double")).alias("right"), F.avg(F.col("is_far").cast("double")).alias("far")).first()
    assert rows.right > 0.97 and rows.far < 0.05
    assert found.count() == truth.count()


def test_odd_texts(spark):
    dice = random.Random(8)
    def text(letters, n=60):
        return " ".join("".join(dice.choices(letters, k=5)) for _ in range(n))
    labelled = [(i, text("abcde" if i % 2 else "fghij"), "one" if i % 2 else "two", "x") for i in range(60)]
    labelled += [(None, "abc", "one", "x"), (99, None, "one", "x"), (98, "abc", None, "x"), (97, "12 !", "none", "x"), labelled[0]]
    names = "doc_id long, text string, lang string, score string"
    model = language_id.fit(spark.createDataFrame(labelled, names).repartition(3))
    assert set(model.languages) == {"one", "two"}
    texts = [None, "", "123 !?", text("abcde"), text("fghij").upper(), text("абвгд"), text("abcde", 300_000), "a"]
    rows = spark.createDataFrame([(i, value, None, "x") for i, value in enumerate([*texts, texts[3]])], names).repartition(2)
    got = {r.doc_id: r for r in language_id.identify(rows, model).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["und", "und", "und", "one", "two"] and got[6].lang_pred == got[8].lang_pred == "one"
    assert [got[i].is_far for i in (0, 3, 5)] == [True, False, True]
    assert all(0 <= r.score <= 1 for r in got.values())
    none = language_id.fit(rows.limit(0))
    assert {r.lang_pred for r in language_id.identify(rows, none).collect()} == {"und"}


def test_long_texts_are_counted_whole(monkeypatch):
    text = "Some words, each counted once. " * 40
    whole = language_id.gram_counts(text)
    monkeypatch.setattr(language_id, "_SLICE", 7)
    assert np.array_equal(whole, language_id.gram_counts(text)) and whole.sum() == sum(map(str.isalpha, text))
