"""Best-fit decreasing packing of tokenized documents into training sequences.

Pieces of equal length are interchangeable, so the packing is decided on the
number of pieces of each length, a table that never has more rows than a
sequence has tokens, however many documents there are. It places runs of equal
pieces into runs of equally filled sequences. Each piece then finds its place
from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm import text_arrays as A
from logtally.llm.storage import written
from logtally.llm.tokens import encoder

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, task_rank long"


class Placement(NamedTuple):
    """Pieces ``first_rank`` on of one length go to the sequences from ``first_sequence`` on, ``per_sequence`` to each."""

    length: int
    first_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


class OpenSequences:
    """Sequences by remaining capacity, with a segment tree over the capacities to find the tightest fit."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._used = [False] * (2 * self._leaves)
        self._runs: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, room: int, used: bool) -> None:
        node = room + self._leaves
        self._used[node] = used
        while node > 1:
            node //= 2
            self._used[node] = self._used[2 * node] or self._used[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self._runs.setdefault(room, []).append((first, count))
            self._mark(room, True)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Remove a run of sequences with the least room for ``length``: room, first sequence, count."""
        node = length + self._leaves
        while not self._used[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._used[2 * node])
        room = node - self._leaves
        first, count = self._runs[room].pop()
        if not self._runs[room]:
            self._mark(room, False)
        return room, first, count


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Place ``counts[length]`` pieces of each length, longest first, each into the fullest sequence that has room."""
    open_sequences, placements, opened = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"a piece of {length} tokens does not fit into {capacity}")
        rank, left = 0, counts[length]
        while left:
            # The tightest sequence stays the tightest while it has room, so it is filled up at once.
            found = open_sequences.take_tightest(length)
            if found is None:
                room, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            else:
                room, first, count = found
            each = room // length
            full, rest = min(count, left // each), 0
            if full < count and left > full * each:
                rest = left - full * each
            placements += [Placement(length, rank, first, each, capacity - room)] if full else []
            placements += [Placement(length, rank + full * each, first + full, each, capacity - room)] if rest else []
            open_sequences.add(room - each * length, first, full)
            open_sequences.add(room - rest * length, first + full, bool(rest))
            open_sequences.add(room, first + full + bool(rest), count - full - bool(rest))
            rank, left = rank + full * each + rest, left - full * each - rest
    return placements


def token_pieces(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids and the end id, cut only if longer than ``capacity``; then the first piece takes the odd rest.

    ``task_rank`` numbers the pieces of one length within the task that made them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = encoder(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in A.slices_by_bytes(batch, "text"):
                ids, offsets = tokenizer.ids(part.column("text"))
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                offsets = offsets + np.arange(len(offsets))
                sizes = np.diff(offsets)
                pieces = -(-sizes // capacity)
                first = np.concatenate([[0], np.cumsum(pieces)])
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(first[-1]) - first[row]
                head = sizes - (pieces - 1) * capacity
                start = np.where(piece > 0, head[row] + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, head[row])
                begin, raw = (offsets[row] + start) * 4, memoryview(ids.tobytes())
                crc = [zlib.crc32(raw[a:b]) for a, b in zip(begin.tolist(), (begin + length * 4).tolist(), strict=True)]
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                rank = np.empty(len(order), np.int64)
                rank[order] = np.arange(len(order)) - np.searchsorted(ranked, ranked) + seen[ranked]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64()), pa.array(np.full(len(row), task)), pa.array(rank)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "task", "task_rank"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES_SCHEMA)


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens by best-fit decreasing.

    Returns a row for each piece of a document: ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``. A null text is empty and still has its end
    id; repeated rows are packed each; an empty table gives no rows; other columns
    are not read.
    """
    pieces = written(token_pieces(documents, tokenizer_path, end_id, capacity), "token-pieces")
    by_task = written(pieces.groupBy("length", "task").agg(F.count("*").alias("pieces")), "piece-lengths")
    # At most one row for each length from 1 to capacity.
    counts = {r["length"]: r["pieces"] for r in by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plan = np.array(best_fit_decreasing(counts, capacity), np.int64).reshape(-1, len(Placement._fields))
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    keys = plan[:, 0] << 48 | plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            chosen = plan[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
            ahead = rank - chosen[:, 1]
            sequence = chosen[:, 2] + ahead // chosen[:, 3]
            offset = chosen[:, 4] + ahead % chosen[:, 3] * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:-1], "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ahead = by_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("ahead"))
    ranked = pieces.join(ahead, ["length", "task"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("ahead") + F.col("task_rank")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
