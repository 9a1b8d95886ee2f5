"""Packing tokenised documents into training windows of equal length."""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.bpe import PartCache, worker_cache
from blotter.llm.store import prepare_workers
from blotter.sources.tables import read_table

#: Document ends that are balanced against each other at a time.
BLOCK = 512


def packed_ids(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if packed.itemsize != 4:
        packed = array("L", ids)
    return packed.tobytes()


def differencing(sizes: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """Near-equal (total, items) windows by Karmarkar-Karp multiway differencing.

    Every item starts as a partition of its own with all other windows empty.
    The two partitions with the largest spread between windows are merged,
    the fullest windows of one with the emptiest of the other, until one is left.
    """
    heap = [(-size, i, [(size, [i])] + [(0, [])] * (windows - 1)) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    count = len(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        merged = [(x + y, p + q) for (x, p), (y, q) in zip(a, reversed(b))]
        merged.sort(key=lambda window: -window[0])
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], count, merged))
        count += 1
    return heap[0][2]


def pack(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of (item, start, length) that hold every token of the items (none above `capacity`) once.

    The number of windows rises until differencing keeps all within capacity.
    The emptiest windows are then taken apart, and their items cut, to fill the
    others to the brim; what is left becomes windows of capacity or a power of
    two, which need no padding.
    """
    total = sum(sizes)
    if not total:
        return []
    count = -(-total // capacity)
    while (windows := differencing(sizes, count))[0][0] > capacity:
        count = max(count + 1, -(-count * windows[0][0] // capacity))
    loose: list[tuple[int, int, int]] = []
    content, gaps = 0, count * capacity - total
    while content < gaps:
        size, items = windows.pop()
        loose += [(i, 0, sizes[i]) for i in items]
        content, gaps = content + size, gaps - (capacity - size)
    loose.reverse()

    def take(length: int) -> Iterator[tuple[int, int, int]]:
        while length:
            item, start, size = loose.pop()
            used = min(size, length)
            yield item, start, used
            if used < size:
                loose.append((item, start + used, size - used))
            length -= used

    packed = [[(i, 0, sizes[i]) for i in items if sizes[i]] + list(take(capacity - size)) for size, items in windows]
    content -= gaps
    while content:
        length = min(capacity, 1 << (content.bit_length() - 1))
        packed.append(list(take(length)))
        content -= length
    return packed


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The pieces of packed sequences, each with its token ids.

    A document's tokens are its text's ids by `tokenizer_file` and `end_id`; a
    null or empty text has only that id.  Whole windows are cut from long
    documents at once, and the rest is balanced within a task, so nothing is
    shuffled and a task holds few documents at a time.  What doesn't fill a window
    goes on to the task's next documents; only its last ones end in shorter
    sequences.  Columns: doc_id, start
    (tokens of the document before the piece), length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id, offset (place in the sequence).
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    prepare_workers(docs.sparkSession)
    end = packed_ids([end_id])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = worker_cache(shared.value, packed_ids)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []
        left: list[tuple] = []
        for batch in batches:
            for key, content in zip(batch[doc_id], batch[text]):
                ids = _document_ids(cache, content) + end
                waiting.append((key, ids, 0, len(ids) // 4))
                if len(waiting) == BLOCK:
                    rows, left = _sequences(left + waiting, capacity, sequence)
                    sequence = rows[-1][5] + 1 if rows else sequence
                    waiting = []
                    yield pd.DataFrame(rows, columns=names).astype({doc_id: "Int64"} if whole else {})
        if left or waiting:
            rows, _ = _sequences(left + waiting, capacity, sequence, last=True)
            yield pd.DataFrame(rows, columns=names).astype({doc_id: "Int64"} if whole else {})

    id_type = docs.schema[doc_id].dataType.simpleString()
    whole = id_type in ("bigint", "int")
    names = [doc_id, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = f"`{doc_id}` {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    id_column = F.col(doc_id)
    return docs.select(id_column, text).mapInPandas(run, schema)


def _document_ids(cache: PartCache, text: str | None) -> bytes:
    return b"".join(cache.values_of(text)) if text else b""


def _sequences(parts: list[tuple], capacity: int, sequence: int, last: bool = False) -> tuple[list[tuple], list[tuple]]:
    """Rows for the pieces of some (key, id bytes of the document, start, stop) parts, and the parts left over unless `last`."""
    rows, rests, left = [], [], []
    for key, ids, begin, stop in parts:
        cut = stop - (stop - begin) % capacity
        for start in range(begin, cut, capacity):
            rows.append((key, start, capacity, ids[4 * start : 4 * (start + capacity)], len(ids) // 4, sequence, 0))
            sequence += 1
        rests.append((cut, stop - cut))
    for window in pack([size for _, size in rests], capacity):
        if not last and sum(length for _, _, length in window) < capacity:
            for item, start, length in window:
                (key, ids, *_), begin = parts[item], rests[item][0] + start
                # Short windows may have cut a part that can stay whole.
                if left and left[-1][1] is ids and left[-1][3] == begin:
                    begin = left.pop()[2]
                left.append((key, ids, begin, rests[item][0] + start + length))
            continue
        offset = 0
        for item, start, length in window:
            (key, ids, *_), begin = parts[item], rests[item][0] + start
            rows.append((key, begin, length, ids[4 * begin : 4 * (begin + length)], len(ids) // 4, sequence, offset))
            offset += length
        sequence += 1
    return rows, left


def packed_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; pieces are told apart by a CRC-32 of their ids."""
    return packed_digest(read_table(spark, tables, "documents"), tokenizer_dir)


def packed_digest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """`pack_documents` with byte_bpe_50k.json of `tokenizer_dir` (default: TOKENIZER_DIR), ids as a checksum."""
    pieces = pack_documents(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
