"""Splitting texts into words inside Python tasks, on UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

#: A-Z become a-z; every other byte stays.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: As LOWER, and ASCII characters other than letters and digits become spaces.
LOWER_ALNUM = bytes(
    c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER
)

#: As LOWER_ALNUM, and digits become spaces too.
LOWER_LETTERS = bytes(32 if 48 <= b <= 57 else c for b, c in enumerate(LOWER_ALNUM))


def utf8(text: str | None) -> bytes:
    """The text's UTF-8 bytes; a null text has none."""
    return text.encode("utf-8", "surrogatepass") if text else b""


def byte_blocks(texts: Sequence[str | None], limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of `texts` of about `limit` characters each, so that one batch of long texts stays small."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text) if text else 0
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def word_runs(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The space-separated words of `data`, about `size` bytes of them at a time."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + size)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end
