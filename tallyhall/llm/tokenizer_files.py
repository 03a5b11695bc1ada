"""Load tokenizer files on the executors, once in each Python process."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies with 50,257 ids.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def in_folder(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def plain_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def word_pattern(path: str) -> regex.Pattern:
    """The expression by which a tokenizer file picks its words out of a text."""
    with open(path, encoding="utf-8") as f:
        steps = json.load(f)["pre_tokenizer"]["pretokenizers"]
    return regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))


def _byte_of_character() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable bytes are written as themselves, the others, in order, as the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer file, as an encoding over bytes."""
    with open(path, encoding="utf-8") as f:
        parts = json.load(f)
    special = {t["content"]: t["id"] for t in parts["added_tokens"] if t["special"]}
    byte = _byte_of_character()
    ranks = {bytes(byte[c] for c in token): n for token, n in parts["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def word_encoding(path: str) -> tiktoken.Encoding:
    """The BPE with word ends of a tokenizer file, as an encoding of words that each end in a space.

    The file marks a word's last token with a suffix.  No word has a space in it, so a space can
    stand for that suffix, and the merges stay the same.
    """
    with open(path, encoding="utf-8") as f:
        parts = json.load(f)
    special = {t["content"] for t in parts["added_tokens"]}
    byte, end = _byte_of_character(), parts["model"]["end_of_word_suffix"]
    ranks = {}
    for token, n in parts["model"]["vocab"].items():
        if token not in special:
            word = token.removesuffix(end)
            ranks[bytes(byte[c] for c in word) + (b"" if word == token else b" ")] = n
    return tiktoken.Encoding("word-ends", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
