"""Byte-pair token ids of whole texts, from a file of token ranks."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import cache

import numpy as np
import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The vocabulary's own mark, which has the id after the last rank.
END_OF_TEXT = "<|endoftext|>"
#: How the vocabulary's texts are split before byte pairs are merged.
_WORDS = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: From this length on, white space is encoded apart: the pattern looks ahead behind
#: it, which takes a step back for each character and fails after a million.
_LONG = 50_000
_LONG_SPACE = re.compile(
    r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % _LONG
)


def default_ranks_path() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@cache
def _encoding(path: str, pattern: str = _WORDS) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def encoder(path: str, marks: bool = False) -> Callable[[str], np.ndarray]:
    """Function from a text to its ids, by the ranks in the file at ``path``.

    With ``marks``, ``<|endoftext|>`` in a text is the vocabulary's mark; otherwise it
    is text like any other.
    """
    words = _encoding(path).encode_to_numpy
    allowed = {END_OF_TEXT} if marks else set()

    def encode(text: str) -> np.ndarray:
        if len(text) < _LONG:
            return words(text, allowed_special=allowed, disallowed_special=())
        parts, done = [], 0
        for space in _LONG_SPACE.finditer(text):
            end = space.end()
            if end < len(text) and not (marks and text.startswith(END_OF_TEXT, end)):
                end -= 1  # the last space goes with the word behind it
            parts.append(words(text[done : space.start()], allowed_special=allowed, disallowed_special=()))
            parts.append(_encoding(path, r"[\s\S]+").encode_to_numpy(text[space.start() : end]))
            done = end
        parts.append(words(text[done:], allowed_special=allowed, disallowed_special=()))
        return np.concatenate(parts)

    return encode


def decoder(path: str) -> Callable[[np.ndarray], str]:
    """Function from the ids of a text, as ``encoder`` gives them, back to it."""
    to_bytes = _encoding(path).decode_bytes
    return lambda ids: to_bytes(ids.tolist()).decode("utf-8")
