"""Token ids of texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re
from functools import lru_cache
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

#: How texts are split before pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder can't hold longer gaps.
_LONG_GAP = re.compile(r"\s{100000}")


def _bytes_of_symbols() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary: printable ones for themselves, the rest from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = (b for b in range(256) if b not in shown)
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


class TextEncoder:
    """Encodes texts to the ids of a ``tokenizers`` file, which also reads names of special tokens as such."""

    def __init__(self, model: str):
        content, symbols = json.loads(model), _bytes_of_symbols()
        special = {t["content"] for t in content["added_tokens"]}
        self._special = re.compile("|".join(map(re.escape, sorted(special))) or r"(?!)")
        ranks = {bytes(symbols[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self._fast = tiktoken.Encoding("text", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._plain = Tokenizer.from_str(model)

    def __call__(self, text: str) -> list[int]:
        if self._special.search(text) or len(text) >= 100_000 and _LONG_GAP.search(text):
            return self._plain.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


@lru_cache(maxsize=2)
def text_encoder(model: str) -> TextEncoder:
    """The encoder for the content of a tokenizer file, kept for the life of a Python worker."""
    return TextEncoder(model)


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file, to be sent to tasks, which need not see the file."""
    return Path(path).read_text(encoding="utf-8")
