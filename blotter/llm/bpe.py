"""Byte-level BPE of whole texts through a cache of their space-separated parts.

A byte-level BPE tokenizer splits text into pre-tokens before merging, and a
space followed by a visible character always begins a new pre-token.  So the
parts of a text between such spaces are encoded independently of each other,
and a cached part gives exactly the ids the library gives in context.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable

import tiktoken
from tokenizers import Tokenizer

SPACE_THEN_BLANK = re.compile(r" \s")
PART_START = re.compile(r" (?=\S)")
#: Characters whose classes all Unicode versions agree on; parts with others are left to the tokenizers library.
SETTLED = re.compile(r"[\x20-\x7e\n\xa1-ɏ]*")
#: Longer texts are left to the library too: ranked merging overflows its stack on a long run of white space.
LONGEST_RANKED = 10_000
#: Longer parts hardly recur, and are encoded each time.
LONGEST_KEPT = 64
#: Bytes that a worker's cache may take.
CACHE_BYTES = 128 << 20
#: The pre-token pattern of byte-level tokenizers.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def split_parts(text: str) -> list[str]:
    """The text's parts; all but the first had a space before them."""
    return PART_START.split(text) if SPACE_THEN_BLANK.search(text) else text.split(" ")


def byte_symbols() -> dict[str, int]:
    """The visible character that stands for each byte in a byte-level vocabulary, and that byte."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Encoder:
    """Encodes short texts as a tokenizers JSON file does, without added begin or end tokens."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        content = json.loads(definition)
        self.added = [t["content"] for t in content["added_tokens"]]
        vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
        made = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in merges]
        pre = content["pre_tokenizer"]
        self.ranked = None
        # Ranked merging is several times faster, and the same where ids follow the order of the merges.
        if pre["type"] == "ByteLevel" and pre["use_regex"] and not pre["add_prefix_space"] and content["normalizer"] is None:
            if [vocabulary[m] for m in made] == list(range(256, 256 + len(made))):
                symbols = byte_symbols()
                ranks = {bytes(symbols[c] for c in entry): i for entry, i in vocabulary.items() if i < 256 + len(made)}
                self.ranked = tiktoken.Encoding("ranked", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> list[int]:
        if self.ranked and len(text) <= LONGEST_RANKED and SETTLED.fullmatch(text) and not any(t in text for t in self.added):
            return self.ranked.encode_ordinary(text)
        return self.library.encode(text, add_special_tokens=False).ids


class PartCache(dict):
    """Maps a part that follows a space to `measure(ids)`; short parts are kept until they take `limit` bytes, then dropped."""

    def __init__(self, encoder: Encoder, measure: Callable, frequent: dict | None = None, limit: int = CACHE_BYTES):
        super().__init__()
        self.encoder, self.measure, self.frequent, self.limit = encoder, measure, frequent or {}, limit
        self.size = 0

    def __missing__(self, part: str):
        value = self.frequent.get(part)
        if value is None:
            value = self.measure(self.encoder.ids(" " + part))
        if len(part) <= LONGEST_KEPT:
            # The dictionary itself takes up to about 100 bytes for each entry.
            self.size += sys.getsizeof(part) + sys.getsizeof(value) + 100
            if self.size > self.limit:
                self.clear()
                self.size = 0
            self[part] = value
        return value

    def values_of(self, text: str) -> list:
        """The measure of each part of `text`, in order."""
        first, *rest = split_parts(text)
        return [self.measure(self.encoder.ids(first)), *map(self.__getitem__, rest)]


#: One cache per tokenizer and measure for the life of a Python worker, shared by its tasks.
_CACHES: dict[tuple, PartCache] = {}


def worker_cache(definition: str, measure: Callable, frequent: dict | None = None) -> PartCache:
    key = (hash(definition), measure)
    if key not in _CACHES:
        _CACHES[key] = PartCache(Encoder(definition), measure, frequent)
    return _CACHES[key]
