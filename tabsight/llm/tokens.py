"""Byte-level BPE token ids of whole texts, from a vocabulary file of ranks."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import numpy as np

#: How the vocabulary's authors split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: White space as the pattern means it, in runs too long for the pattern's engine, which goes back step by step.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def default_vocabulary() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoder(ranks: bytes) -> Callable[[str | None], np.ndarray]:
    """A function from a text to its ids (uint32), given the contents of a rank file.

    The end-of-text marker is recognised inside texts and gets the id after the last rank.
    """
    import tiktoken

    table = {base64.b64decode(word): int(rank) for word, rank in (line.split() for line in ranks.splitlines() if line)}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})

    def ids(text: str | None) -> np.ndarray:
        text, at, parts = text or "", 0, []
        for run in _LONG_SPACE.finditer(text):
            # All but the last space form one piece, unless the text ends with them.
            end = run.end() - (run.end() < len(text))
            parts += [encoding.encode_to_numpy(text[at : run.start()], allowed_special="all"),
                      np.array(encoding._encode_single_piece(text[run.start() : end]))]
            at = end
        parts.append(encoding.encode_to_numpy(text[at:], allowed_special="all"))
        return np.concatenate(parts).astype("<u4")

    return ids
