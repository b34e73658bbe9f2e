"""Byte-level BPE tokenizers read from their JSON files."""

import json
import os
from functools import lru_cache

import tiktoken

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes to ids, and the special tokens' texts to ids."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = byte_letters()
    return {bytes(letters[c] for c in token): n for token, n in spec["model"]["vocab"].items()
            if token not in special}, special


@lru_cache(maxsize=2)
def encoder(path: str) -> tiktoken.Encoding:
    """A fast encoder with the file's ids; ids follow the order of merges in such files."""
    ranks, special = vocabulary(path)
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def merges(path: str) -> list[tuple[bytes, bytes]]:
    """The pairs of token bytes that byte-pair encoding merges, first merge first."""
    with open(path, encoding="utf-8") as file:
        pairs = json.load(file)["model"]["merges"]
    letters = byte_letters()
    read = lambda token: bytes(letters[c] for c in token)
    return [tuple(map(read, p.split(" ") if isinstance(p, str) else p)) for p in pairs]
