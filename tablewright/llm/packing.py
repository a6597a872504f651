"""Packing documents into training windows of a fixed number of tokens.

A document longer than a window first fills whole windows. What is left is cut
into pieces and spread over windows by multiway Karmarkar-Karp differencing: the two
partial partitions that are least even are merged again and again, the fullest window
of one with the emptiest of the other, until one remains. Its windows are nearly
equal. If the fullest is over capacity, the differencing is repeated with one window more.

Windows are packed within a task from documents that lie together, so no text is
shuffled. Window ids and contents depend only on the order of rows in the input's
partitions; give a table in files, not the output of an unordered shuffle, so that a
repeated task yields the same rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tokens import MEMO_WORDS, as_bytes, text_encoder

#: Windows that are balanced against each other, and the longest piece cut from what doesn't fill a window.
GROUP_WINDOWS, PIECE_TOKENS = 128, 512
#: The last documents of a group, worth so many windows, are cut into small pieces that even out the rest.
CHANGE_WINDOWS, CHANGE_TOKENS = 2, 16
#: Tokens per window left free when a group is closed, for the differencing to succeed at once.
SLACK = 12


def differencing(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, int]:
    """The window of each size, and the fullest window's total, by largest-differencing."""
    n = len(sizes)
    left, right = np.full(2 * n + windows, -1), np.full(2 * n + windows, -1)
    heap, free = [], n
    for i, size in enumerate(sizes):
        totals, nodes = np.zeros(windows, np.int64), np.full(windows, -1)
        totals[0], nodes[0] = size, i
        heap.append((-int(size) if windows > 1 else 0, i, totals, nodes))
    heapq.heapify(heap)
    serial = n
    while len(heap) > 1:
        _, _, totals, nodes = heapq.heappop(heap)
        _, _, other_totals, other_nodes = heapq.heappop(heap)
        totals, other_nodes = totals + other_totals[::-1], other_nodes[::-1]
        both = np.flatnonzero((nodes >= 0) & (other_nodes >= 0))
        merged = np.maximum(nodes, other_nodes)
        if len(both):
            if free + len(both) > len(left):
                left, right = (np.concatenate([x, np.full(len(x), -1)]) for x in (left, right))
            new = np.arange(free, free + len(both))
            left[new], right[new], merged[both] = nodes[both], other_nodes[both], new
            free += len(both)
        order = np.argsort(-totals, kind="stable")
        totals = totals[order]
        heapq.heappush(heap, (int(totals[-1] - totals[0]), serial, totals, merged[order]))
        serial += 1
    _, _, totals, nodes = heap[0]
    window = np.full(free, -1)
    window[nodes[nodes >= 0]] = np.flatnonzero(nodes >= 0)
    for node in range(free - 1, n - 1, -1):  # parents have higher numbers than their parts
        window[left[node]] = window[right[node]] = window[node]
    return window[:n], int(totals[0])


def balanced_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size (none over ``capacity``), with as few nearly equal windows as differencing reaches."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window, fullest = differencing(sizes, windows)
        if fullest <= capacity:
            return window
        windows += 1


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", memo_words: int = MEMO_WORDS) -> DataFrame:
    """Pieces of documents in windows: (id, start, length, ids, doc_tokens, sequence_id, offset).

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit integers. Each
    document ends with ``end_id``, so an empty or NULL text gives one piece of one
    token. Repeated rows are packed once each. Other columns are ignored.
    ``memo_words`` are the words whose ids a worker keeps; with fewer it needs less memory and more time.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder, end = text_encoder(tokenizer_path, memo_words), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 32
        names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        slack = min(SLACK, capacity // 8)

        def table(pieces: list, places: list) -> "pa.RecordBatch":
            columns = [*zip(*pieces), *zip(*places)]
            kinds = [id_arrow, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        def balance(pieces: list) -> "pa.RecordBatch":
            nonlocal sequence
            window = balanced_windows(np.array([p[2] for p in pieces]), capacity)
            order = np.argsort(window, kind="stable")
            filled, places, last = 0, [], -1
            for i in order:
                if window[i] != last:
                    filled, last, sequence = 0, window[i], sequence + 1
                places.append((sequence, filled))
                filled += pieces[i][2]
            return table([pieces[i] for i in order], places)

        waiting, tokens, id_arrow = [], 0, None
        for batch in batches:
            id_arrow = batch.column("id").type
            full, places = [], []
            for key, ids in zip(batch.column("id").to_pylist(), encoder.ids(as_bytes(batch.column("text")))):
                ids += end
                total = len(ids) // 4
                start = 0
                while total - start >= capacity:
                    sequence += 1
                    full.append((key, start, capacity, ids[4 * start:4 * (start + capacity)], total))
                    places.append((sequence, 0))
                    start += capacity
                while start < total:
                    size = min(PIECE_TOKENS if tokens < (GROUP_WINDOWS - CHANGE_WINDOWS) * capacity else CHANGE_TOKENS, total - start)
                    if tokens + size > GROUP_WINDOWS * (capacity - slack) and waiting:
                        yield balance(waiting)
                        waiting, tokens = [], 0
                    waiting.append((key, start, size, ids[4 * start:4 * (start + size)], total))
                    tokens += size
                    start += size
                if len(full) >= 1000:
                    yield table(full, places)
                    full, places = [], []
            if full:
                yield table(full, places)
        if waiting:
            yield balance(waiting)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    packed = rows.mapInArrow(pack, f"id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)
