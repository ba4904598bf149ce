"""Pack tokenized documents into training windows by Karmarkar-Karp differencing.

A document fills whole windows as far as it goes. What is left of it, in pieces of at most
``piece`` tokens, is spread over windows by multiway differencing: partial partitions with
opposing imbalances are merged until one is left, which makes the windows nearly equal. If one
exceeds the capacity, the window count rises and the differencing runs again.

Every task packs the documents of its own partition, in groups of bounded size, so nothing is
shuffled and the result depends on the partition's rows alone.
"""

from __future__ import annotations

import base64
import heapq
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

WINDOW = 1024
END_OF_TEXT = 0
#: Leftovers packed together: enough for windows to come out nearly full, and a bound on memory.
GROUP = 1024
#: Largest piece of a leftover.
PIECE = 256
#: Chunks whose ids a task remembers; beyond that it starts afresh.
REMEMBERED = 400_000

#: How byte-level BPE splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def partition(sizes: list[int], bins: int) -> list[list[int]]:
    """Indices of ``sizes`` in ``bins`` groups of nearly equal sum, by largest differencing.

    A partial partition is a descending list of (sum, indices) for its non-empty bins, less what
    all bins have in common.
    """
    heap = [(-size, k, [(size, [k])]) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    order = len(sizes)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        free = bins - len(a)
        merged = a + b[:free]  # the largest of one meet the empty or smallest bins of the other
        for k, (size, members) in enumerate(b[free:], 1):
            here = len(a) - k
            merged[here] = (merged[here][0] + size, merged[here][1] + members)
        merged.sort(key=lambda x: -x[0])
        least = merged[-1][0] if len(merged) == bins else 0
        if least:
            merged = [(size - least, members) for size, members in merged]
        heapq.heappush(heap, (-(merged[0][0] - (merged[-1][0] if len(merged) == bins else 0)), order, merged))
        order += 1
    return [members for _, members in heap[0][2]] if heap else []


def windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Nearly equal groups within ``capacity``, as few as the differencing gives."""
    bins = -(-sum(sizes) // capacity)
    while True:
        groups = partition(sizes, bins)
        if max((sum(sizes[k] for k in g) for g in groups), default=0) <= capacity:
            return groups
        bins += 1


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Token ids of texts as little-endian 32-bit integers, with repeated chunks encoded once.

    Byte-level BPE never merges across a space that a visible character follows, so a text may be
    cut before such spaces and its chunks encoded apart.
    """

    cut = re.compile(r" (?=[^\s\x1c-\x1f\x85])")

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        # special tokens' names in a text are ordinary text
        self.encode = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.after_space: dict[str, bytes] = {}

    def __call__(self, texts: list[str | None]) -> Iterator[bytes]:
        for text in texts:
            first, *rest = self.cut.split(text or "")
            if len(self.after_space) > REMEMBERED:
                self.after_space = {}
            for x in set(rest):
                if x not in self.after_space:
                    self.after_space[x] = as_bytes(self.encode(" " + x))
            yield as_bytes(self.encode(first)) + b"".join(map(self.after_space.__getitem__, rest))


def pack(docs: DataFrame, tokenizer: str, *, window: int = WINDOW, piece: int = PIECE, group: int = GROUP) -> DataFrame:
    """Pieces of all documents with their place in the training sequences.

    One row per piece: ``doc_id``, ``start`` and ``length`` in the document's tokens,
    ``doc_tokens`` (with the closing end-of-text id), ``sequence_id``, ``offset`` in the sequence,
    and ``ids``, the tokens as little-endian 32-bit integers. ``tokenizer`` is the path of a
    byte-level BPE vocabulary as ranks.

    A null or empty text is its end-of-text token. Repeated rows are packed each. An empty table
    gives no rows. Other columns are ignored.
    """
    end = as_bytes([END_OF_TEXT])
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                        ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 40
        rows, left = [], []

        def close() -> None:
            nonlocal sequence, left
            for members in windows([x[2] for x in left], window):
                offset = 0
                for k in sorted(members):
                    doc, start, length, tokens, ids = left[k]
                    rows.append((doc, start, length, tokens, sequence, offset, ids))
                    offset += length
                sequence += 1
            left = []

        def taken() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 7, schema)], schema=schema)
            rows.clear()
            return batch

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())):
                ids += end
                tokens = len(ids) // 4
                full = tokens - tokens % window
                for start in range(0, full, window):
                    rows.append((doc, start, window, tokens, sequence, 0, ids[4 * start:4 * (start + window)]))
                    sequence += 1
                for start in range(full, tokens, piece):
                    part = ids[4 * start:4 * min(start + piece, tokens)]
                    left.append((doc, start, len(part) // 4, tokens, part))
                if len(left) >= group:
                    close()
                if len(rows) >= 4096:
                    yield taken()
        close()
        yield taken()

    return docs.select("doc_id", "text").mapInArrow(packed, SCHEMA)
