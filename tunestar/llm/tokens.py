"""Token ids of texts, inside tasks."""

from __future__ import annotations

import json
from functools import cache

import tiktoken

# How byte-level BPE tokenizers cut a text before merging.  Possessive repeats match the
# same pieces as greedy ones here, without keeping places to return to.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The vocabulary of a byte-level BPE file as bytes, and its added tokens.  The
    file writes bytes that don't print as the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    added = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    return {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in added}, added


class Encoder:
    """Encodes texts with a byte-level BPE file of the `tokenizers` library.

    `tiktoken` does the work: with the same vocabulary it gives the same ids in
    a fraction of the time.  As there, an added token's string in a text is that token.
    """

    def __init__(self, path: str):
        ranks, added = read_vocabulary(path)
        self.encoding = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        return [self.encoding.encode_to_numpy(t, allowed_special="all").astype("<u4").tobytes() for t in texts]


@cache
def encoder(path: str) -> Encoder:
    """One encoder per file and worker process."""
    return Encoder(path)
