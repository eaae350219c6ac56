"""Byte-level BPE token ids of whole texts from a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json

import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies print the 68 bytes without a visible character as code points from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; special tokens in a text keep their ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        byte = _byte_of_character()
        ranks = {bytes(byte[c] for c in token): i
                 for token, i in described["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens=special)

    def encode(self, text: str) -> bytes:
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()
