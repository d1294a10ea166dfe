"""Tokenizer files applied word by word, remembering words already encoded.

Both supported libraries cut a text at white space before they merge
characters.  Where every space or line break stands alone between two other
characters, the ids of a text are therefore the ids of its words in order, and
a word needs encoding only once per worker.  A text with any other spacing is
handed to the library whole, unless its vocabulary ignores white space.  The ids
are the library's own in all cases.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np

# words remembered per tokenizer and worker, about 200 MB; later words are encoded each time they occur
REMEMBERED_WORDS = 900_000

# how byte-level vocabularies split a text before they merge bytes
_BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ODD_SPACES = re.compile("[\0" + "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n") + "]")
_LETTERS = "".join(c for c in map(chr, range(0x100)) if c.isalpha() and c not in "ªµº")
_WORD_OF_LETTERS = re.compile(f" ?[{_LETTERS}]+")
_SIGN_NOT_AFTER_LETTER = re.compile(r"[,.](?<![0-9A-Za-zÀ-ÖØ-öø-įı-ɏ][,.])")


def _is_uneven(text: str) -> bool:
    """Whether any white space is not a single space or line break between other characters."""
    return (text[0] == "\n" or text[-1] in " \n" or "  " in text or "\n\n" in text or " \n" in text or "\n " in text
            or _ODD_SPACES.search(text) is not None)


def _split_lines_and_words(text: str) -> list[str]:
    """Words with the space before them, line breaks, and commas and stops where they end a word."""
    if not _SIGN_NOT_AFTER_LETTER.search(text):
        text = text.replace(",", "\0,").replace(".", "\0.")
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


def _has_odd_spaces(text: str) -> bool:
    return _ODD_SPACES.search(text) is not None


def _split_words(text: str) -> list[str]:
    """Words without the white space around them, and commas and stops where they end a word."""
    if not _SIGN_NOT_AFTER_LETTER.search(text):
        text = text.replace(",", " ,").replace(".", " .")
    return text.split()


def _is_uneven_for_pieces(text: str) -> bool:
    return text[0] == " " or text[-1] == " " or "  " in text or "▁" in text


def _word_encoder(model, encode):
    """A function like ``encode`` for single words, faster where a word has Latin letters only, with or without a space before it.

    Such a word goes straight to the merges of ``model``.  What they see for each
    letter is asked of the library's normalising and splitting once, not per word.
    """
    def pieces(text: str) -> list[str]:
        text = model.normalizer.normalize_str(text) if model.normalizer else text
        return [piece for piece, _ in model.pre_tokenizer.pre_tokenize_str(text)]

    seen = {ord(letter): "".join(pieces(letter)) for letter in f" {_LETTERS}"}
    if any(pieces(word) != [word.translate(seen)] for word in (_LETTERS, f" {_LETTERS}")):  # a word of letters is not one piece
        return encode
    merge, is_plain = model.model.tokenize, _WORD_OF_LETTERS.fullmatch
    return lambda word: [token.id for token in merge(word.translate(seen))] if is_plain(word) else encode(word)


class _Words(dict):
    """Ids of each word as little-endian unsigned 32-bit bytes, encoded on first use."""

    def __init__(self, encode, limit: int):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, word: str) -> bytes:
        ids = np.asarray(self.encode(word), dtype="<u4").tobytes()
        if len(self) < self.limit:
            self[word] = ids
        return ids


class WordwiseTokenizer:
    """Token ids of whole texts from a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file.

    No special tokens are added, and nothing is truncated or padded.  Special
    strings inside a text are treated as the library treats them by default, or as
    ordinary text if ``plain``.  The ids of ``remembered`` words are kept.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS, plain: bool = False):
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = encode_word = model.encode
            self._is_uneven, self._split = _is_uneven_for_pieces, lambda text: text.split(" ")
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            model.encode_special_tokens = plain
            self._encode = lambda text: model.encode(text, add_special_tokens=False).ids
            encode_word = _word_encoder(model, self._encode)
            self._is_uneven, self._split = _is_uneven, _split_lines_and_words
            if self._encode(" a\n") == self._encode("a"):  # white space only separates words
                self._is_uneven, self._split = _has_odd_spaces, _split_words
        self._words = _Words(encode_word, remembered)

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit bytes; none for null or empty text."""
        if not text:
            return b""
        if self._is_uneven(text):
            return np.asarray(self._encode(text), dtype="<u4").tobytes()
        return b"".join(map(self._words.__getitem__, self._split(text)))


class RankedTokenizer:
    """Token ids of whole texts from a ``.tiktoken`` file of byte strings and their ranks.

    The ids are those of the same byte-level vocabulary in a ``.json`` file, where
    ``<|endoftext|>`` follows the last rank, but they take a third of the time.
    That ``.json`` file must stand beside it for texts with millions of spaces in
    a row, on which this library gives up.
    """

    def __init__(self, path: str):
        import tiktoken

        self._path = path
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks,
                                           special_tokens={"<|endoftext|>": len(ranks)})

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit bytes; none for null or empty text."""
        try:
            return np.asarray(self._encoding.encode(text or "", allowed_special="all"), dtype="<u4").tobytes()
        except ValueError:
            return tokenizer(self._path.removesuffix(".tiktoken") + ".json").encode(text)


@lru_cache(maxsize=2)
def tokenizer(path: str, **settings) -> WordwiseTokenizer | RankedTokenizer:
    """The tokenizer at ``path``, loaded once per Python worker; ``settings`` are those of its class."""
    return (RankedTokenizer if path.endswith(".tiktoken") else WordwiseTokenizer)(path, **settings)
