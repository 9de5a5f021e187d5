"""Byte-level BPE ids of texts, with a public vocabulary."""

from __future__ import annotations

import base64
import re
import sys
from array import array
from functools import cached_property

import tiktoken
from tokenizers import Tokenizer

from panelstats.llm.texts import tokenizer_file

#: Split pattern that belongs to the public vocabulary file.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
VOCABULARY, FULL_VOCABULARY = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
END_OF_TEXT = "<|endoftext|>"
#: White space in one run that the split pattern can still match.
LONGEST_SPACE = 10_000
LONG_SPACE = re.compile(rf"\s{{{LONGEST_SPACE}}}")


def read_ranks(folder: str | None = None, name: str = VOCABULARY) -> dict[bytes, int]:
    """Byte strings of the vocabulary with their ids."""
    with open(tokenizer_file(name, folder), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes whole texts, with the same ids as the vocabulary's file for ``tokenizers``.

    Where a text holds the name of the end-of-text token, that is ordinary text, or one
    id if ``special_names``. Runs of white space that are too long for the split pattern
    are left to ``tokenizers``, which is slower.
    """

    def __init__(self, folder: str | None = None, special_names: bool = False):
        ranks = read_ranks(folder)
        self.folder, self.special_names = folder, special_names
        self.bpe = tiktoken.Encoding("public", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})

    @cached_property
    def unlimited(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(tokenizer_file(FULL_VOCABULARY, self.folder))
        tokenizer.encode_special_tokens = not self.special_names
        return tokenizer

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if len(text) >= LONGEST_SPACE and LONG_SPACE.search(text):
            ids = array("I", self.unlimited.encode(text, add_special_tokens=False).ids)
        elif self.special_names:
            ids = array("I", self.bpe.encode(text, allowed_special="all"))
        else:
            ids = array("I", self.bpe.encode_ordinary(text))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()
