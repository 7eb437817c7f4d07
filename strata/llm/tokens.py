"""Token ids of whole texts from a public byte-level BPE vocabulary.

A text is cut before every space that stands between two other characters; the
vocabulary's own split never crosses such a place, so the parts can be encoded
one by one and common ones remembered.
"""

from __future__ import annotations

import base64
import os
import re
from array import array

import numpy as np
import tiktoken

RANKS = "byte_bpe_50k.tiktoken"
END = 0  # the id that closes each document
REMEMBERED = 400_000
# How the vocabulary splits a text into pieces, as its publisher states it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_RUN_OF_SPACE = re.compile(r" (?:\s|(?<=\s\s))")  # begins with a plain space, which is found fast


def tokenizer_dir(path: str | None = None) -> str:
    """The folder with the vocabulary files: the argument, or TOKENIZER_DIR."""
    return path or os.environ["TOKENIZER_DIR"]


class Encoder(dict):
    """Maps a part of a text to its ids, as little-endian unsigned 16-bit bytes."""

    def __init__(self, folder: str):
        super().__init__()
        with open(os.path.join(folder, RANKS), "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self._ranks = ranks
        self._encoding = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, part: str) -> bytes:
        ids = array("H", self._encoding.encode_ordinary(part)).tobytes()
        if len(part) < 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = ids
        return ids

    def pieces(self) -> list[bytes]:
        """The bytes of every id, in order."""
        return sorted(self._ranks, key=self._ranks.get)

    def document(self, text: str | None) -> np.ndarray:
        """The ids of a text, NULL as empty, and the closing id."""
        text = text or ""
        whole = "\0" in text or text[:1] == " " or text[-1:].isspace() or _RUN_OF_SPACE.search(text)
        parts = [text] if whole else text.replace(" ", "\0 ").split("\0")
        return np.frombuffer(b"".join(map(self.__getitem__, parts)) + END.to_bytes(2, "little"), "<u2")
