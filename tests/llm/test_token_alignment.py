"""Token alignment against sets of byte offsets, with ids from the tokenizer libraries."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tremora.llm import token_alignment

# invented texts with odd spacing, marks and special strings
TEXTS = [None, "", " ", "\n", "one", "Two  words", " lead", "trail ", "tab\tbed", "no break", "é café ΑΣ", "<|endoftext|> x<|endoftext|>y",
         "<s> </s>", "▁ low", "don't won't", "12345 678", "日本 語", "\U0001f600 \U0001f600", "a\0b c", "= " * 50 + "=" * 500, " , a", "\r\n x"]


def path_of(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected(rows):
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    a_model, b_model = Tokenizer.from_file(path_of("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=path_of("piece_bpe_32k.model"))
    a_model.encode_special_tokens = True
    out, links = {}, {}
    for doc_id, text in rows:
        spaced = " " + (text or "")
        encoding = a_model.encode(spaced, add_special_tokens=False)
        a, b = encoding.ids, b_model.encode(text or "")
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_model.id_to_piece(i)]]
        if not text or b"".join(b_bytes) != spaced.encode():
            out[doc_id], links[doc_id] = [0, 0, 0, 0, ""], []
            continue
        # each character of a byte-level token stands for one byte
        a_ends = np.cumsum([len(token) for token in encoding.tokens]).tolist()
        b_ends = np.cumsum(list(map(len, b_bytes))).tolist()
        assert decoders.ByteLevel().decode(encoding.tokens) == spaced
        groups, i, j = [], 0, 0
        links[doc_id] = []
        for cut in sorted(set(a_ends) & set(b_ends)):
            i2, j2 = a_ends.index(cut) + 1, b_ends.index(cut) + 1
            groups.append(",".join(map(str, a[i:i2])) + "|" + ",".join(map(str, b[j:j2])))
            links[doc_id].append((a[i2 - 1], b[j2 - 1]))
            i, j = i2, j2
        out[doc_id] = [len(a), len(b), len(groups), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()]
    counts = Counter(pair for pairs in links.values() for pair in pairs)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return {i: row + [sum(counts[p] == best[p[1]] for p in links[i]), sum(counts[p] for p in links[i])] for i, row in out.items()}


def test_groups_and_links(spark):
    dice = random.Random(9)
    words = ["".join(dice.choices("etaoinshrdlué", k=dice.randrange(1, 12))) for _ in range(80)]
    texts = TEXTS + [" ".join(dice.choices(words, k=dice.randrange(1, 90))) for _ in range(60)] + [" ".join(dice.choices(words, k=9000))]
    rows = list(enumerate(texts))
    documents = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, links string").repartition(3)
    got = token_alignment.align_tokens(documents, path_of("byte_bpe_50k.json"), path_of("piece_bpe_32k.model")).collect()
    assert {r.doc_id: [r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum] for r in got} == expected(rows)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(none, path_of("byte_bpe_50k.json"), path_of("piece_bpe_32k.model")).count() == 0


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_shared_cuts(a, b):
    a, b = (np.array(sorted(ends | {61})) for ends in (a, b))
    assert a[token_alignment.shared_cuts(a, b)].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
