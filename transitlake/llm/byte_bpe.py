"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex
import tiktoken

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD = regex.compile(PATTERN)
_LONG_RUN = regex.compile(r"\s{10000,}")


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the file."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


@lru_cache(maxsize=4)
def load(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes with their ids (merges come in the order of the ids), and added tokens with theirs."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte = _byte_characters()
    return {bytes(byte[c] for c in token): k for token, k in spec["model"]["vocab"].items() if token not in added}, added


@lru_cache(maxsize=4)
def encoder(path: str) -> tiktoken.Encoding:
    """An encoder that gives the ids of the ``tokenizers`` library, several times as fast."""
    ranks, added = load(path)
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=4)
def _blanks_encoder(path: str) -> tiktoken.Encoding:
    """An encoder that takes white space as one word, whatever comes after it."""
    return tiktoken.Encoding(f"{path} blanks", pat_str=r"\s+", mergeable_ranks=load(path)[0], special_tokens={})


def forget() -> None:
    """Drop the vocabularies that are held; the next use reads them again."""
    for held in (_blanks_encoder, encoder, load):
        held.cache_clear()


def encode(text: str, path: str) -> np.ndarray:
    """The ids of ``text``, whatever it consists of; added tokens in it count as such.

    The encoder's pattern gives up on very long runs of white space.  Such a run is a word of its
    own but for its last character, which goes with the word behind it, so the text is cut there.
    """
    coder = encoder(path)
    parts, at = [], 0
    for run in _LONG_RUN.finditer(text):
        ends = run.end() == len(text) or any(text.startswith(token, run.end()) for token in coder.special_tokens_set)
        end = run.end() if ends else run.end() - 1
        parts.append(coder.encode_to_numpy(text[at : run.start()], allowed_special="all"))
        parts.append(_blanks_encoder(path).encode_to_numpy(text[run.start() : end]))
        at = end
    rest = coder.encode_to_numpy(text[at:], allowed_special="all")
    return np.concatenate([*parts, rest]) if parts else rest
