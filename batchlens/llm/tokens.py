"""Token ids of whole texts, remembering each distinct word.

Byte-pair encoding treats every pre-token on its own, so a text's ids are the
ids of its pre-tokens in a row. Natural text repeats its words, so a worker
that remembers the ids of words it has seen encodes most of a text by lookup.
Ids are returned as packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from functools import cache

import numpy as np

#: Words remembered per worker; the table is emptied when it is full.
REMEMBERED_WORDS = 700_000

#: Split pattern of the byte-level vocabularies kept as rank files.
RANK_FILE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def pack(ids) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.asarray(ids, dtype="<u4").tobytes()


class _Remember(dict):
    """Word -> packed ids, filled by ``encode`` on first use."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= 64:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class WordEncoder:
    """A ``tokenizers`` vocabulary that lower-cases and drops white space.

    Texts of plain Latin letters, digits and punctuation are cut into
    pre-tokens here and looked up one by one. Any other text is cut at spaces
    only, and its parts go through the tokenizer's own normalisation.
    """

    #: Characters that lower-casing and composition treat one by one.
    PLAIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")
    PRE_TOKEN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\s0-9a-zß-öø-ÿ]+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer = Tokenizer.from_file(path)
        model = tokenizer.model
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

        def one_pre_token(word: str) -> bytes:
            if not word.isascii():
                word = to_bytes.pre_tokenize_str(word)[0][0]
            return pack([t.id for t in model.tokenize(word)])

        self.pre_tokens = _Remember(one_pre_token)
        self.parts = _Remember(lambda part: pack(tokenizer.encode(part, add_special_tokens=False).ids))

    def __call__(self, text: str) -> bytes:
        if self.PLAIN.fullmatch(text) and "<|" not in text:
            return b"".join(map(self.pre_tokens.__getitem__, self.PRE_TOKEN.findall(text.lower())))
        return b"".join(map(self.parts.__getitem__, text.split(" ")))


#: A run of white space and the text after it. No pre-token of a byte-level
#: vocabulary reaches from a character that isn't white space into white space.
SPACED_PART = re.compile(r"\s*\S+|\s+")
#: Control characters that Python takes for white space and tokenizers don't.
_SEPARATORS = re.compile(r"[\x1c-\x1f]")


def spaced_parts(text: str) -> list[str]:
    """``text`` cut where its encoding never depends on the other side."""
    if _SEPARATORS.search(text):
        return [text]
    return SPACED_PART.findall(text)


class ByteEncoder:
    """A byte-level vocabulary read from a file of ranks; loses no character."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            os.path.basename(path), pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.parts = _Remember(lambda part: pack(self.encoding.encode_ordinary(part)))
        # Words after a space, kept without it; those after a line break keep the break.
        self.words = _Remember(lambda word: self.parts.encode(word if word[0] == "\n" else " " + word))

    def __call__(self, text: str) -> bytes:
        # Most texts have one space or line break between words, and are cut there without a pattern.
        if text and " ".join(text.split()) == text.replace("\n", " "):
            first, *words = text.replace("\n", " \n").split(" ")
            return self.parts[first] + b"".join(map(self.words.__getitem__, words))
        return b"".join(map(self.parts.__getitem__, spaced_parts(text)))


@cache
def encoder(path: str) -> WordEncoder | ByteEncoder:
    """The encoder of a vocabulary file, one per worker process."""
    if sys.byteorder != "little":
        raise RuntimeError("token ids are packed on little-endian machines only")
    return ByteEncoder(path) if path.endswith(".tiktoken") else WordEncoder(path)


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of vocabulary file ``name``; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
