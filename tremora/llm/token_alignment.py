"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes.  Where tokens of both end together, the text
has a shared cut, and the tokens between two neighbouring cuts form a group.  Cuts
are found by halving: a shared cut near the middle is sought by bisection, then the
ranges on both sides are treated alike, all ranges of a text at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.storage import stored
from tremora.llm.texts import map_texts
from tremora.llm.wordwise import tokenizer

# words whose ids each of the two tokenizers remembers per worker
_REMEMBERED = 200_000


def _byte_level_bytes(path: str) -> list[bytes]:
    """Bytes of each token of a byte-level ``.json`` vocabulary.

    In it, printable characters of Latin-1 stand for their own byte, and the
    characters from U+0100 on stand for the other bytes in order.
    """
    from tokenizers import Tokenizer

    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(0x100) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}
    model = Tokenizer.from_file(path)
    return [bytes(byte_of[c] for c in model.id_to_token(i)) for i in range(model.get_vocab_size())]


def _piece_bytes(path: str) -> list[bytes]:
    """Bytes of each token of a ``.model`` vocabulary, in which ``▁`` is a space."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())]


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in the ascending ends ``a`` whose values are also in ``b``; the last ends must be equal.

    From the middle of each open range the search leaps to the next end of the
    other side until both agree.  The part before the middle and the part after the
    cut stay open.  A range without a cut behind its middle keeps its first half only.
    """
    cuts = []
    first, last = np.array([0]), np.array([len(a)])
    while len(first):
        middle = (first + last) // 2
        at, cut = middle.copy(), last.copy()
        seeking = np.arange(len(at))
        while len(seeking):
            ends = a[at[seeking]]
            others = b[np.searchsorted(b, ends)]
            agree = others == ends
            cut[seeking[agree]] = at[seeking[agree]]
            seeking = seeking[~agree]
            at[seeking] = np.searchsorted(a, others[~agree])
            seeking = seeking[at[seeking] < last[seeking]]
        cuts.append(cut[cut < last])
        first, last = np.concatenate([first, cut + 1]), np.concatenate([middle, last])
        is_open = first < last
        first, last = first[is_open], last[is_open]
    return np.sort(np.concatenate(cuts)) if cuts else np.array([], int)


class _Aligner:
    """Groups and links of a text for a pair of tokenizer files."""

    def __init__(self, a_path: str, b_path: str):
        self._encode = [tokenizer(path, remembered=_REMEMBERED, plain=True).encode for path in (a_path, b_path)]
        self._bytes = _byte_level_bytes(a_path), _piece_bytes(b_path)
        self._lengths = [np.array([len(token) for token in tokens]) for tokens in self._bytes]
        self.kind = pair_type(*map(len, self._bytes))
        # what each id adds to the written groups: within a group, and at its end
        self._written = [f"{i}{sign}" for tokens, signs in zip(self._bytes, (",|", ",;")) for i in range(len(tokens)) for sign in signs]

    def describe(self, text: str) -> tuple:
        """Tokens of both kinds, groups, the digest of the groups, and a number for each linked pair of ids."""
        spaced = f" {text}"
        a, b = (np.frombuffer(encode(part), "<u4").astype(np.int64) for encode, part in zip(self._encode, (spaced, text)))
        wanted = spaced.encode()
        if not text or any(b"".join(map(tokens.__getitem__, ids.tolist())) != wanted for tokens, ids in zip(self._bytes, (a, b))):
            return 0, 0, 0, "", b""
        a_ends, b_ends = (np.cumsum(lengths[ids]) for lengths, ids in zip(self._lengths, (a, b)))
        a_cuts = shared_cuts(a_ends, b_ends)
        b_cuts = np.searchsorted(b_ends, a_ends[a_cuts])
        pairs = a[a_cuts] * len(self._bytes[1]) + b[b_cuts]
        return len(a), len(b), len(a_cuts), hashlib.sha256(self._write(a, b, a_cuts, b_cuts).encode()).hexdigest(), pairs.astype(self.kind).tobytes()

    def _write(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3``: ids of both sides, group by group."""
        sizes = [np.diff(cuts, prepend=-1) for cuts in (a_cuts, b_cuts)]
        signs = np.empty(len(a) + len(b), np.int64)
        # tokens of one side move back by those of the other side that are written before them
        a_at = np.arange(len(a)) + np.repeat(b_cuts + 1 - sizes[1], sizes[0])
        b_at = np.arange(len(b)) + np.repeat(a_cuts + 1, sizes[1])
        signs[a_at], signs[b_at] = 2 * a, 2 * (b + len(self._bytes[0]))
        signs[a_at[a_cuts]] += 1
        signs[b_at[b_cuts]] += 1
        return "".join(map(self._written.__getitem__, signs.tolist()))[:-1]


def pair_type(a_size: int, b_size: int) -> np.dtype:
    """The smallest type that can number all pairs of ids."""
    return np.min_scalar_type(a_size * b_size - 1)


@cache
def _aligner(a_path: str, b_path: str) -> _Aligner:
    return _Aligner(a_path, b_path)


def _pair_counts(links: DataFrame, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All linked pairs of ids in order, and how many links hold each.

    Of two tokens that end together, one ends with the whole other.  So there are
    at most as many pairs as both vocabularies have bytes, whatever the corpus holds.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": pairs.astype(np.int64), "n": n})

    rows = links.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    order = np.argsort(rows["pair"].to_numpy())
    return rows["pair"].to_numpy()[order], rows["n"].to_numpy()[order]


def align_tokens(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Groups and links between the tokens of every whole text by two tokenizers.

    ``a_path`` is a byte-level ``.json`` vocabulary, ``b_path`` a ``.model`` one.  Both see
    the text with a space before it, and special strings as plain text.  Columns:
    ``doc_id``; the tokens ``n_a`` and ``n_b``; ``n_groups``; ``n_links`` between tokens that
    end together; ``n_best``, links whose pair of ids is the most frequent one of its
    second id; ``count_sum``, the frequencies of all links' pairs; and ``groups_sha256``.
    Null and empty texts, and texts that a tokenizer changes, have zeros and an empty
    digest.  Repeated rows each keep their row.  Other columns are not carried over.
    """
    aligned = stored(map_texts(documents, lambda: _aligner(a_path, b_path).describe,
                               "n_a long, n_b long, n_groups long, groups_sha256 string, links binary"), "aligned-tokens")
    n_b_ids = len(_piece_bytes(b_path))
    kind = pair_type(len(_byte_level_bytes(a_path)), n_b_ids)
    pairs, counts = _pair_counts(aligned, kind)
    best = np.zeros(n_b_ids, np.int64)
    np.maximum.at(best, pairs % n_b_ids, counts)
    shared = documents.sparkSession.sparkContext.broadcast((pairs, counts, counts == best[pairs % n_b_ids]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, is_best = shared.value
        for batch in batches:
            places = [np.searchsorted(pairs, np.frombuffer(links, kind).astype(np.int64)) for links in batch.column("links").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups")), pa.array(map(len, places), pa.int64()),
                 pa.array((int(is_best[at].sum()) for at in places), pa.int64()),
                 pa.array((int(counts[at].sum()) for at in places), pa.int64()), batch.column("groups_sha256")],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    doc_id = aligned.schema["doc_id"].dataType.simpleString()
    return aligned.mapInArrow(weigh, f"doc_id {doc_id}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                     "count_sum long, groups_sha256 string")
