"""Packing documents into training windows by Karmarkar-Karp multiway differencing.

Tokens fill windows of a fixed capacity with hardly any padding. A document's
full windows are cut off first. The remainders are divided over the fewest
windows that can hold them: partial partitions are merged, those of the largest
differences first and the fullest part of one with the emptiest of the other,
which leaves windows of nearly equal length. What a window has over its
capacity is cut off and fills the room in others. The count of windows follows
from the sum of all lengths, and rises with it, so there is always room.
"""

from __future__ import annotations

import heapq
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.encoding import encoder


def even_parts(sizes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each item so that the parts' sums are nearly equal (largest differencing method)."""
    if parts == 1 or len(sizes) < 2:
        return np.zeros(len(sizes), np.int64)
    sums = {i: np.concatenate([[size], np.zeros(parts - 1, np.int64)]) for i, size in enumerate(sizes.tolist())}
    heap = [(-size, i) for i, size in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    merged = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = sums.pop(a) + sums.pop(b)[::-1]
        order = np.argsort(-both, kind="stable")
        both = both[order]
        name = len(sizes) + len(merged)
        merged.append((a, b, order))
        sums[name] = both - both[-1]
        heapq.heappush(heap, (-int(both[0] - both[-1]), name))
    part_of = {heap[0][1]: np.arange(parts)}
    out = np.empty(len(sizes), np.int64)
    for name in range(len(sizes) + len(merged) - 1, -1, -1):
        slots = part_of.pop(name)
        if name < len(sizes):
            out[name] = slots[0]
        else:
            a, b, order = merged[name - len(sizes)]
            back = np.empty(parts, np.int64)
            back[order] = slots
            part_of[a], part_of[b] = back, back[::-1]
    return out


def pack(sizes: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, window, offset) that hold every token once."""
    pieces, window = [], 0
    whole = sizes // capacity
    for document in np.flatnonzero(whole):
        for i in range(whole[document]):
            pieces.append((int(document), i * capacity, capacity, window, 0))
            window += 1
    rest = np.flatnonzero(sizes % capacity)
    left = (sizes % capacity)[rest]
    windows = -(-int(left.sum()) // capacity)
    if not windows:
        return pieces
    parts = even_parts(left, windows)
    filled, over = [0] * windows, []
    for document, start, size, part in zip(rest.tolist(), (whole * capacity)[rest].tolist(), left.tolist(), parts.tolist()):
        taken = min(size, capacity - filled[part])
        if taken:
            pieces.append((document, start, taken, window + part, filled[part]))
            filled[part] += taken
        if taken < size:
            over.append((document, start + taken, size - taken))
    roomy = sorted((i for i in range(windows) if filled[i] < capacity), key=filled.__getitem__, reverse=True)
    for document, start, size in over:
        while size:
            part = roomy[-1]
            taken = min(size, capacity - filled[part])
            pieces.append((document, start, taken, window + part, filled[part]))
            filled[part], start, size = filled[part] + taken, start + taken, size - taken
            if filled[part] == capacity:
                roomy.pop()
    return pieces


def pack_documents(
    documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False
) -> DataFrame:
    """Per piece: id, start, length, ids_crc32, doc_tokens, sequence_id, offset; with_ids adds the ids.

    Every document ends with ``end_id``, so an empty or null text is one token.
    Each task packs runs of a few megabytes of text by themselves, without a
    shuffle. A window's id is the task's number and a count within it. Rows
    without an id or with a repeated one are packed like any other.
    """

    def run(batches):
        encode, window = encoder(tokenizer), TaskContext.get().partitionId() << 36
        for batch in batches:
            for first, end, ids, bounds in encode.encode(batch.column(1)):
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                sizes = np.diff(bounds)
                piece = np.array(pack(sizes, capacity), np.int64).T
                starts = bounds[piece[0]] + piece[1]
                runs = [ids[a:b] for a, b in zip(starts, starts + piece[2])]
                columns = [
                    batch.column(0).slice(first, end - first).take(pa.array(piece[0])), pa.array(piece[1]), pa.array(piece[2]),
                    pa.array([zlib.crc32(r) for r in runs], pa.int64()), pa.array(sizes[piece[0]]), pa.array(window + piece[3]), pa.array(piece[4]),
                ]
                if with_ids:
                    columns.append(pa.array([r.astype(np.int32) for r in runs], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=names)
                window += int(piece[3].max()) + 1
        encode.forget()

    names = [id_column, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids
    schema = ", ".join(f"`{n}` long" for n in names[:7]) + ", ids array<int>" * with_ids
    return documents.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(run, schema)
