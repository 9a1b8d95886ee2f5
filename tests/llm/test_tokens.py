"""Token counts and packing against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotter.llm import packing, token_counts
from blotter.llm.bpe import Encoder, PartCache
from blotter.sources.tables import read_table

ODD_TEXTS = [
    None, "", " ", "  ", "a  b   c", "a \n \n b", "\n\n a", "it's 'sblue <|endoftext|>x <|endoftext|>", "x" * 5000,
    "naïve Ünï cödé 中文 👩‍💻 ՘ \x85 a  b", "tab\t\tend \r\n", "a \x1c b \x85 c", "don't  WON'T 12³ ²",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def test_counts_match_the_library(spark, sf001, library, documents, write_tables):
    for folder in (sf001, write_tables(documents=documents(list(enumerate(ODD_TEXTS))))):
        texts = {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").collect()}
        counts = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
        rows = token_counts.document_token_counts(spark, folder).collect()
        assert {r.doc_id: r.n_tokens for r in rows} == counts
        assert all(r.n_bytes == len(texts[r.doc_id].encode()) and r.over_limit == (r.n_tokens > 512) for r in rows)


def test_long_runs_of_one_kind(tokenizer_file, library):
    with open(tokenizer_file, encoding="utf-8") as file:
        cache = PartCache(Encoder(file.read()), len)
    for text in ("\n" * 2_000_000, "a" + "\n" * 1_001_000 + "b c", "é" * 100_000 + " x", "-" * 100_000):
        assert sum(cache.values_of(text)) == len(library.encode(text, add_special_tokens=False).ids)


def test_cache_keeps_to_its_bytes(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        cache = PartCache(Encoder(file.read()), len, limit=100_000)
    for i in range(3000):
        cache.values_of(f"x w{i} {'中文' * 50}{i}")
        assert sum(len(k.encode()) for k in cache) < 100_000 and all(len(k) <= 64 for k in cache)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from(" \n\t'\x85\xa0.a1é²ªstre"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_parts_encode_as_the_whole_text(text):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        cache = _shared_cache(file.read())
    assert [i for ids in cache.values_of(text) for i in ids] == cache.encoder.library.encode(text, add_special_tokens=False).ids


_CACHE = []


def _shared_cache(definition):
    if not _CACHE:
        _CACHE.append(PartCache(Encoder(definition), tuple, limit=5000))
    return _CACHE[0]


def check_pieces(rows, texts, library, capacity=2048):
    """Every id lies in one piece, offsets have no gaps, and sequences are full or a power of two."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        at = 0
        for r in sorted(pieces.pop(i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    assert not pieces
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at == capacity or at < capacity and at & (at - 1) == 0


def test_packed_documents(spark, sf001, library, documents, write_tables):
    rows = packing.packed_documents(spark, sf001).collect()
    check_pieces(rows, {r.doc_id: r.text for r in read_table(spark, sf001, "documents").collect()}, library)
    odd = documents([*enumerate(ODD_TEXTS), (99, "long words " * 30_000)])
    texts = {r.doc_id: r.text for r in odd.collect()}
    check_pieces(packing.packed_documents(spark, write_tables(documents=odd)).collect(), texts, library)
    assert packing.packed_digest(documents([])).count() == 0
    assert packing.packed_digest(documents([(None, "a"), (2, "b"), (2, "b")])).count() == 3


def test_only_the_last_sequences_of_a_task_are_short(spark, documents, tokenizer_file, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK", 4)
    docs = documents([(i, "word " * (7 * i % 50)) for i in range(41)]).coalesce(1)
    lengths, found = defaultdict(int), defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_file, capacity=64).collect():
        lengths[r.sequence_id] += r.length
        found[r.doc_id, r.doc_tokens].append((r.start, r.length))
    total = sum(lengths.values())
    assert [n for _, n in sorted(lengths.items())][: total // 64] == [64] * (total // 64)
    assert len(lengths) == total // 64 + (total % 64).bit_count()
    assert len(found) == 41
    for (_, tokens), pieces in found.items():
        pieces.sort()
        assert [s for s, _ in pieces] + [tokens] == [0] + [s + n for s, n in pieces]


def test_differencing_balances_and_keeps_every_item():
    assert [w[0] for w in packing.differencing([8, 7, 6, 5, 4], 2)] == [16, 14]
    random.seed(1)
    sizes = [random.randrange(2048) for _ in range(512)]
    windows = packing.differencing(sizes, 300)
    assert sorted(i for _, items in windows for i in items) == list(range(512))
    assert all(total == sum(sizes[i] for i in items) for total, items in windows)


@given(sizes=st.lists(st.integers(0, 16), max_size=30))
def test_packs_are_full_or_a_power_of_two(sizes):
    seen = defaultdict(list)
    for window in packing.pack(sizes, 16):
        length = sum(n for _, _, n in window)
        assert length == 16 or length & (length - 1) == 0
        for item, start, n in window:
            seen[item].append((start, n))
    for item, size in enumerate(sizes):
        at = 0
        for start, n in sorted(seen[item]):
            assert start == at
            at += n
        assert at == size
