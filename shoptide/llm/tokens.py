"""Byte-pair encoding of whole texts, with the ids of repeated words remembered."""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache

# How the vocabulary's authors split text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space between two characters that aren't white space always begins a token, so texts may be cut there.
_UNCUT = re.compile(r" \s|\s |^\s|\s$")


class WordEncoder:
    """Encode texts with a file of byte-level ranks; a special token's string in a text is ordinary text.

    Natural text repeats its words, so each word's ids are kept, as bytes, and
    most words of a text are looked up instead of encoded.  limit bounds the
    words kept; when they are full, the encoder starts anew.
    """

    def __init__(self, path: str, limit: int = 500_000):
        import tiktoken
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode_ids = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.limit = limit
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The text's token ids as unsigned 32-bit numbers in the machine's order."""
        if not text:
            return b""
        # Where white space stands together, only single spaces between other characters are cut.
        first, *rest = re.split(r"(?<=\S) (?=\S)", text) if _UNCUT.search(text) else text.split(" ")
        return array("I", self.encode_ids(first)).tobytes() + self._lookup(rest)

    def _lookup(self, words: list[str]) -> bytes:
        missing = set(words).difference(self.known)
        if missing:
            if len(self.known) + len(missing) > self.limit:
                self.known = {}
                missing = set(words)
            for word in missing:
                self.known[word] = array("I", self.encode_ids(" " + word)).tobytes()
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process, kept for the tasks that follow."""
    return WordEncoder(path)
