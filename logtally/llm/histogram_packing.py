"""Packing of tokenized documents by a least-squares fit of length combinations to the length histogram.

Documents are packed in groups that fit into a task's memory. A group's lengths
are counted in ``BINS`` steps of the window, and all combinations of up to
``PARTS`` steps that fill a window are enumerated once. Non-negative least squares
finds how often each combination must be used to use up the histogram. Rounded
down, these counts place the longer documents of each window; the shortest place
of each is then given to the document that fits it to the token, and what is left
is packed greedily. A document is cut only where no whole one fits.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm import text_arrays as A
from logtally.llm.tokens import encoder

BINS = 64
PARTS = 4
#: Tokens packed at once, with four bytes each; a longer document is packed alone.
GROUP_TOKENS = 1 << 23


class Piece(NamedTuple):
    """``length`` ids of one document from its id number ``start`` on."""

    length: int
    document: int
    start: int


@lru_cache(maxsize=1)
def window_combinations(bins: int = BINS, parts: int = PARTS) -> np.ndarray:
    """Column by column, how often each of the lengths 1 to ``bins`` is used in a combination that fills the window."""

    def fill(room: int, longest: int, left: int) -> Iterator[list[int]]:
        if not room:
            yield []
        elif left:
            for length in range(min(room, longest), -(-room // left) - 1, -1):
                yield from ([length, *rest] for rest in fill(room - length, length, left - 1))

    return np.array([np.bincount(c, minlength=bins + 1)[1:] for c in fill(bins, bins, parts)], float).T


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray, tolerance: float = 1e-6) -> np.ndarray:
    """The ``x >= 0`` with the least ``|matrix @ x - target|``, by the active-set method.

    Columns enter one at a time where the error falls fastest. When a solution
    over the chosen columns turns negative, it is cut back to the border and the
    columns that reach zero leave.
    """
    x, chosen = np.zeros(matrix.shape[1]), np.zeros(matrix.shape[1], bool)
    for _ in range(3 * matrix.shape[1]):
        slope = np.where(chosen, -np.inf, matrix.T @ (target - matrix @ x))
        best = int(slope.argmax())
        if slope[best] <= tolerance * max(1.0, float(target.max(initial=0))):
            break
        chosen[best] = True
        while True:
            columns = np.flatnonzero(chosen)
            solved = np.linalg.lstsq(matrix[:, columns], target, rcond=None)[0]
            if (solved > 0).all():
                x[columns] = solved
                break
            now, low = x[columns], solved <= 0
            step = (now[low] / np.maximum(now[low] - solved[low], 1e-300)).min()
            x[columns] = np.maximum(now + step * (solved - now), 0)
            x[columns[low & (x[columns] <= tolerance)]] = 0
            chosen &= x > 0
            if not chosen.any():
                return x
    return x


def _planned_windows(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Take from ``pieces`` the windows that the rounded combinations ask for, each without its shortest place."""
    bins: list[list[Piece]] = [[] for _ in range(BINS)]
    for piece in pieces:
        bins[(piece.length * BINS - 1) // capacity].append(piece)
    combinations = window_combinations()
    wanted = non_negative_least_squares(combinations, np.array([len(b) for b in bins], float))
    windows = []
    for column in np.flatnonzero(wanted >= 1):
        lengths = np.repeat(np.arange(BINS), combinations[:, column].astype(int))[::-1].tolist()
        for _ in range(int(wanted[column])):
            if any(len(bins[b]) < lengths.count(b) for b in lengths):
                break
            windows.append([bins[b].pop() for b in lengths[: max(1, len(lengths) - 1)]])
    pieces[:] = sorted(p for b in bins for p in b)
    return windows


def pack_group(sizes: list[int], capacity: int) -> list[list[Piece]]:
    """Windows of at most ``capacity`` tokens that hold every token of documents with these sizes once.

    All windows are full but those made of the last one, whose sizes are powers of two.
    """
    windows, pieces = [], []
    for document, size in enumerate(sizes):
        whole = size - size % capacity
        windows += [[Piece(capacity, document, start)] for start in range(0, whole, capacity)]
        pieces += [Piece(size - whole, document, whole)] if size > whole else []
    pieces.sort()
    planned = _planned_windows(pieces, capacity)
    while planned or pieces:
        window = planned.pop() if planned else [pieces.pop()]
        room = capacity - sum(p.length for p in window)
        while room and (pieces or planned):
            if not pieces:
                pieces = sorted(planned.pop())
            fitting = bisect_left(pieces, (room + 1,)) - 1
            piece = pieces.pop(max(fitting, 0))
            if piece.length > room:
                insort(pieces, Piece(piece.length - room, piece.document, piece.start + room))
                piece = piece._replace(length=room)
            window.append(piece)
            room -= piece.length
        windows += [window] if not room else _powers_of_two(window)
    return windows


def _powers_of_two(window: list[Piece]) -> list[list[Piece]]:
    """Cut a window into windows whose sizes are the powers of two that add up to its size."""
    left, parts = window[::-1], []
    size = sum(p.length for p in window)
    for power in (1 << k for k in range(size.bit_length() - 1, -1, -1) if size >> k & 1):
        parts.append([])
        while power:
            piece = left.pop()
            taken = min(power, piece.length)
            parts[-1].append(piece._replace(length=taken))
            if taken < piece.length:
                left.append(Piece(piece.length - taken, piece.document, piece.start + taken))
            power -= taken
    return parts


def pack_by_histogram(documents: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens, nearly all of them full.

    Returns a row for each piece: ``doc_id, start, doc_tokens, sequence_id, offset``
    and ``ids``, the piece's ids as unsigned 32-bit little-endian numbers.
    ``doc_tokens`` counts the end id that closes each document. A null text is
    empty and has its end id alone; repeated rows are packed each; an empty table
    gives no rows; other columns are not read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, sequence = encoder(tokenizer_path), TaskContext.get().partitionId() << 40
        doc_ids, ids, sizes = [], [], []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, doc_ids, ids, sizes
            if not ids:
                return
            names, lengths = pa.concat_arrays(doc_ids), np.concatenate(sizes)
            first = np.cumsum(lengths) - lengths
            windows = pack_group(lengths.tolist(), capacity)
            pieces = np.array([p for window in windows for p in window], np.int64)
            length, document, start = pieces.T
            number = np.repeat(np.arange(len(windows)), [len(window) for window in windows])
            end = np.cumsum(length)
            begin = np.concatenate([[0], np.cumsum(np.bincount(number, length).astype(np.int64))])[number]
            raw, low = memoryview(np.concatenate(ids).tobytes()), (first[document] + start) * 4
            values = [bytes(raw[a:b]) for a, b in zip(low.tolist(), (low + length * 4).tolist(), strict=True)]
            columns = [names.take(pa.array(document)), start, lengths[document], sequence + number, end - length - begin]
            for at in range(0, len(values), 4096):
                rows = slice(at, at + 4096)
                yield pa.RecordBatch.from_arrays([*[pa.array(c[rows]) for c in columns], pa.array(values[rows], pa.binary())], ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence += len(windows)
            doc_ids, ids, sizes = [], [], []

        held = 0
        for batch in batches:
            for part in A.slices_by_bytes(batch, "text"):
                found, offsets = tokenizer.ids(part.column("text"))
                if held and held + len(found) > GROUP_TOKENS:
                    yield from packed()
                    held = 0
                ids.append(np.insert(found, offsets[1:], end_id).astype("<u4"))
                sizes.append(np.diff(offsets) + 1)
                doc_ids.append(part.column("doc_id"))
                held += len(ids[-1])
        yield from packed()

    schema = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, schema)
