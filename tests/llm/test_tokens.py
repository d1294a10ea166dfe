"""Token ids, files, packing, counts and mixing against the tokenizer libraries and plain Python."""

import os
import re
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tremora.llm import mixing, packing, token_counts, token_files
from tremora.llm.wordwise import tokenizer
from tremora.session import fresh_dir

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
# invented texts with odd spacing, marks, case and special strings
TEXTS = [None, "", " ", "\n", "one", "Two  words", "a\nb", "a \n b", " lead", "trail ", "tab\tbed", "no break",
         "é café ΑΣ ΣΑ", "<|endoftext|> x<|endoftext|>y", "<s> </s>", "▁ low ▁", "don't won't's",
         "12345 678", "日本 語", "\U0001f600 \U0001f600", "a\0b c", "x y z", "long " * 3000 + "end",
         "İ, a İ. b", "Éa,b.c <|EndOfText|>, d"]


def path_of(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name):
    if name.endswith(".model"):
        import sentencepiece
        return sentencepiece.SentencePieceProcessor(model_file=path_of(name)).encode
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(path_of(name))
    return lambda text: model.encode(text, add_special_tokens=False).ids


def library_ids(name, text):
    return library(name)(text)


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, "x") for i, text in enumerate(TEXTS)]
    rows.append(rows[-1])
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids string").repartition(3)


def test_ranked_ids_are_those_of_the_same_vocabulary():
    ranked = tokenizer(path_of("byte_bpe_50k.tiktoken"))
    for text in [*filter(None, TEXTS), " " * 2_500_000]:
        assert np.frombuffer(ranked.encode(text), "<u4").tolist() == library_ids(FILES[1], text), text[:80]
    assert ranked.encode(None) == ranked.encode("") == b""


@pytest.mark.parametrize("name", FILES)
def test_wordwise_ids_are_those_of_the_library(name):
    for text in filter(None, TEXTS):
        assert np.frombuffer(tokenizer(path_of(name)).encode(text), "<u4").tolist() == library_ids(name, text), text


@settings(max_examples=300, deadline=None)
@given(st.sampled_from(FILES), st.text(st.one_of(st.sampled_from(" \n'▁é́Σs."), st.characters(codec="utf-8")), max_size=30))
def test_wordwise_ids_of_any_text(name, text):
    known = tokenizer(path_of(name))
    want = np.asarray(known._encode(text) if text else [], "<u4").tobytes()
    assert known.encode(text) == want


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=50))
def test_packed_values_round_trip(values):
    control, data = token_files.pack(np.array(values, np.uint32))
    assert len(control) == -(-len(values) // 4)
    assert token_files.unpack(control, data, len(values)).tolist() == values


def test_token_files_round_trip(spark, documents):
    path = fresh_dir(spark, "files")
    token_files.write_token_files(documents, path, path_of(FILES[0]), end_id=2, parts=4)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in documents.collect())
    start = 0
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert ids == library_ids(FILES[0], TEXTS[row.doc_id] or "") + [2]
        start += len(ids)


def test_token_files_of_an_empty_table_and_null_id(spark, documents):
    for rows, want in ((documents.limit(0), []), (spark.createDataFrame([(5, "b"), (None, "a")], "doc_id long, text string"), [None, 5])):
        path = fresh_dir(spark, "files")
        token_files.write_token_files(rows, path, path_of(FILES[0]), end_id=2)
        assert [r.doc_id for r in token_files.read_token_files(spark, path).orderBy("start").collect()] == want


@given(st.lists(st.integers(0, 16), max_size=80))
def test_best_fit_takes_the_tightest_open_sequence(lengths):
    sequence, offset = packing.best_fit(np.array(lengths, np.int64), 16)
    room = {}
    for i in np.argsort(-np.array(lengths, np.int64), kind="stable"):
        fits = [r for r in room.values() if r >= lengths[i]]
        known = room.get(sequence[i])
        assert known == (min(fits) if fits else None)
        assert offset[i] == (16 - known if fits else 0)
        room[sequence[i]] = (known if fits else 16) - lengths[i]


def test_pieces_fill_sequences_without_gaps(spark, documents):
    pieces = packing.token_pieces(documents, path_of(FILES[1]), 2, 64).cache()
    packed = packing.pack_pieces(pieces, 64, group_size=20).collect()
    assert len(packed) == pieces.count()
    by_document, by_sequence = {}, {}
    for row in packed:
        by_document.setdefault(row.doc_id, {})[row.start] = row
        by_sequence.setdefault(row.sequence_id, []).append(row)
    for doc_id, text in enumerate(TEXTS):
        parts = [row for _, row in sorted(by_document[doc_id].items())]
        assert [r.piece for r in parts] == list(range(len(parts)))
        assert all(r.length == 64 for r in parts[1:]) and parts[0].length <= 64
        ids = np.frombuffer(b"".join(r.ids for r in parts), "<u4").tolist()
        assert ids == library_ids(FILES[1], text or "") + [2]
    for rows in by_sequence.values():
        end = 0
        for row in sorted(rows, key=lambda r: r.offset):
            assert row.offset == end
            end += row.length
        assert end <= 64
    assert packing.pack_pieces(pieces.limit(0), 64).count() == 0


def test_counts_come_from_the_cache(spark, documents):
    counts = fresh_dir(spark, "counts")
    got = token_counts.count_tokens(documents, path_of(FILES[2]), counts)
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in got.collect()) == sorted(
        (r.doc_id, len((r.text or "").encode()), len(library_ids(FILES[2], r.text or ""))) for r in documents.collect())
    stored = spark.read.parquet(counts).count()
    assert stored == len({text or "" for text in TEXTS})
    assert token_counts.count_tokens(documents, path_of(FILES[2]), counts).count() == documents.count()
    assert spark.read.parquet(counts).count() == stored
    token_counts.count_tokens(documents, path_of(FILES[1]), counts)
    assert spark.read.parquet(counts).count() == 2 * stored


def water_fill(sizes, weights, share, most):
    """Targets by resharing the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        rest = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / free for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_comes_near_its_targets(spark):
    # invented sources of uneven size, one of them null and one without words
    rows = [(i, "w " * (i % 50), source) for i, source in enumerate(
        ["a"] * 3000 + ["b"] * 900 + ["c"] * 300 + [None] * 2000 + ["B"] * 1500)] + [(9000, None, "z"), (9001, "", "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(documents, [5, 2, 1], 1.5, 2.0)
    got = plan.collect()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(mixing.WORD, text or ""))
    want = water_fill(sizes, [5, 2, 1], 1.5, 2.0)
    taken = dict.fromkeys(sizes, 0)
    for row in got:
        assert row.mix.target == pytest.approx(want[row.source]) and row.mix.source_size == sizes[row.source]
        assert row.mix.copies <= 2
        taken[row.source] += row.mix.copies * row.mix.size
    assert all(taken[s] == pytest.approx(want[s], rel=0.06) for s in sizes)
    copies = mixing.mixed(plan)
    assert copies.columns == documents.columns and copies.count() == sum(r.mix.copies for r in got)
    assert mixing.mix_plan(documents.limit(0), [5, 2, 1], 1.5, 2.0).count() == 0
