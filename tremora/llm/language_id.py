"""Language of texts by the nearest of several centroids per language.

A text is a vector of its letters, each with the characters on both sides, weighed
by how rare they are.  One language may hold several kinds of text, so its vectors
are grouped into clusters.  A text takes the language of the centroid with the
largest cosine, and is marked if it lies much farther from it than that cluster's own texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremora.llm.texts import map_texts

# entries of a vector; n-grams share them by hash
SIZE = 1 << 14
# texts per language from which centroids are made, and centroids per language
SAMPLE, CLUSTERS = 1000, 4
UNKNOWN = "und"
# characters looked at in one go, so memory doesn't grow with the text
_SLICE = 1 << 20
# a text is far from a centroid if its cosine is below this share of what is usual in the cluster
_USUAL = 0.5


class Model(NamedTuple):
    """``rarity`` of each n-gram, and of each centroid its language, its entries and the least cosine of a text that isn't far."""

    rarity: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> np.ndarray:
    """How often each n-gram of ``text`` occurs; all zero if it has no letter."""
    text, counts = f" {text.lower()} ", np.zeros(SIZE, np.int64)
    for start in range(0, len(text) - 2, _SLICE):
        codes = np.frombuffer(text[start:start + _SLICE + 2].encode("utf-32-le"), "<u4")
        letter = _is_letter()[codes]
        codes = np.where(letter, codes, 0).astype(np.uint64)
        grams = (codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77) + codes[2:] * np.uint64(0xC2B2AE3D))[letter[1:-1]]
        counts += np.bincount((grams >> np.uint64(11)) % np.uint64(SIZE), minlength=SIZE)
    return counts


def _weights(text: str, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's vector, whose length is 1."""
    counts = gram_counts(text)
    places = np.flatnonzero(counts)
    values = ((1 + np.log(counts[places])) * rarity[places]).astype(np.float32)
    return places, values / (np.linalg.norm(values) or 1)


def _rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of each n-gram, over all ``texts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(SIZE, np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found += gram_counts(text) > 0
                n += 1
        places = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"gram": np.append(places, -1), "n": np.append(found[places], n)})

    rows = texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    found = dict(zip(rows["gram"], rows["n"]))
    return np.log((1 + found.get(-1, 0)) / (1 + np.array([found.get(gram, 0) for gram in range(SIZE)]))) + 1


def _clusters(vectors: np.ndarray, n: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids of at most ``n`` clusters and the cluster of each row; each new seed is the row farthest from the others."""
    seeds = [int(np.argmax(vectors @ vectors.sum(0)))]
    while len(seeds) < min(n, len(vectors)):
        seeds.append(int(np.argmin((vectors @ vectors[seeds].T).max(1))))
    centroids = vectors[seeds]
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[own == k].sum(0) if (own == k).any() else centroids[k] for k in range(len(centroids))])
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids, (vectors @ centroids.T).argmax(1)


def _sample(labelled: DataFrame, sample: int) -> DataFrame:
    """``sample`` documents of each language, chosen by a hash of their id, whatever their number."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = labelled.select("lang", "doc_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= sample)
    # a few ids per language are sent to all tasks, so texts stay where they are
    return labelled.join(F.broadcast(ids.select("lang", "doc_id")), ["lang", "doc_id"], "left_semi").dropDuplicates(["lang", "doc_id"])


def fit(labelled: DataFrame, sample: int = SAMPLE, clusters: int = CLUSTERS) -> Model:
    """A model of the languages in ``labelled`` (``doc_id``, ``text``, ``lang``).

    Rarity counts all labelled texts.  Centroids come from at most ``sample`` texts
    per language.  Rows without an id, a language or a text are left out, as are
    texts without a letter.  A table without any other rows gives a model that
    answers ``und`` to everything.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    rarity = _rarity(labelled)

    def cluster(texts: pd.DataFrame) -> pd.DataFrame:
        vectors = np.zeros((len(texts), SIZE), np.float32)
        for row, text in zip(vectors, texts.sort_values("doc_id")["text"]):
            places, values = _weights(text, rarity)
            row[places] = values
        vectors = vectors[vectors.any(1)]
        if not len(vectors):
            return pd.DataFrame(columns=["lang", "centroid", "least"])
        centroids, own = _clusters(vectors, clusters)
        near = np.einsum("ij,ij->i", vectors, centroids[own])
        least = [_USUAL * np.median(near[own == k]) if (own == k).any() else 1.0 for k in range(len(centroids))]
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "centroid": list(centroids), "least": least})

    rows = _sample(labelled, sample).groupBy("lang").applyInPandas(cluster, "lang string, centroid array<float>, least double")
    found = sorted(rows.collect(), key=lambda row: (row.lang, row.centroid))
    return Model(rarity, [row.lang for row in found], np.array([row.centroid for row in found], np.float32).reshape(-1, SIZE).T.copy(),
                 np.array([row.least for row in found]))


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (the cosine) and ``is_far`` of every whole text.

    ``is_far`` marks texts that lie beyond the limit of their nearest centroid, such
    as those in a language that the model hasn't seen.  Texts that are null or have
    no letter are ``und`` with score 0, and far.  Repeated rows each keep their row.
    Other columns are not carried over.
    """
    def nearest(text: str) -> tuple:
        places, values = _weights(text, model.rarity)
        if not len(places) or not model.languages:
            return UNKNOWN, 0.0, True
        cosines = values @ model.centroids[places]
        best = int(cosines.argmax())
        return model.languages[best], float(min(max(cosines[best], 0.0), 1.0)), bool(cosines[best] < model.least[best])

    return map_texts(documents, lambda: nearest, "lang_pred string, score double, is_far boolean")
