"""Remove passages that stand word for word more than once in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere
else. To find these strings without sorting every suffix of the corpus, each
window of that length is assigned to its anchor, the 64-byte string in it with
the smallest hash. Equal windows have equal anchors, so only windows whose anchor
comes more than once can repeat. Neighbouring windows with one anchor form a run:

* runs that come more than once as a whole are repeated throughout;
* different runs with a common anchor are cut out and their suffixes sorted by
  polynomial prefix hashes; neighbours in this order that agree in their first
  ``length`` bytes, checked byte for byte, are repeated.

Runs of words are found in the same way, in texts whose words are replaced by
64-bit hashes, so that the length of the words and the space between them do not matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.llm import text_arrays as A
from logtally.llm.storage import written

LENGTH = 400
#: Words of the shortest passage that may stand only once.
PASSAGE_WORDS = 51
ANCHOR_BYTES = 64
#: Different runs of one anchor that one task sorts; those of commoner anchors are dealt out by the windows' hashes.
SORTED_RUNS = 20_000

#: Bytes of a word's hash.
WORD_BYTES = 8

ROW = "row struct<doc_id:long,text_key:long>"


def _row_key() -> Column:
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"))


def _word_codes(texts: pa.Array) -> pa.Array:
    """Each text as the hashes of its words, one after another."""
    data, offsets = A.text_bytes(texts)
    starts, ends, first = A.word_spans(data, offsets)
    places = np.ascontiguousarray(first, np.int64) * WORD_BYTES
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(places), pa.py_buffer(A.word_hashes(data, starts, ends))])


def _runs(data: np.ndarray, offsets: np.ndarray, length: int, every: int = 1) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, anchor hash and content hash of each run.

    With ``every``, only windows and anchors that start at a multiple of it are looked at; those between count as part of the run.
    """
    windows = np.maximum((np.diff(offsets) - length) // every + 1, 0)
    if not windows.sum():
        return (np.zeros(0, np.int64),) * 5
    hashes = A.PrefixHashes(data)
    grams = hashes.of_length(ANCHOR_BYTES, every)
    # The smallest hash wins, of equal ones the leftmost.
    smallest = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    width, reach = 1, (length - ANCHOR_BYTES) // every + 1
    while width < reach:
        step = min(width, reach - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    text = np.repeat(np.arange(len(windows)), windows)
    start = np.arange(len(text)) + np.repeat(offsets[:-1] // every - np.cumsum(windows) + windows, windows)
    anchor = (smallest[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(anchor, prepend=-1) != 0))
    count = (np.diff(first, append=len(text)) - 1) * every + 1
    start, text = start[first] * every, text[first]
    return text, start - offsets[text], count, grams[anchor[first]], hashes.of(start, start + count + length - 1)


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    same = np.ones(len(a), bool)
    for k in range(length):
        same &= data[a + k] == data[b + k]
    return same


def _repeated_windows(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """The windows within the parts of ``data`` that agree with another one, as places in ``data``."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    start = np.arange(counts.sum()) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
    prefix = A.PrefixHashes(data).of_length(length)[start]
    order = np.argsort(prefix, kind="stable")
    alike = np.flatnonzero(np.diff(prefix[order]) == 0)
    a, b = start[order[alike]], start[order[alike + 1]]
    # Windows that follow an equal pair need a look at their last byte only.
    by_place = np.lexsort((b, a))
    a, b = a[by_place], b[by_place]
    follows = (np.diff(a, prepend=-2) == 1) & (np.diff(b, prepend=-2) == 1)
    same = np.zeros(len(a), bool)
    same[~follows] = _same_bytes(data, a[~follows], b[~follows], length)
    same[follows] = data[a[follows] + length - 1] == data[b[follows] + length - 1]
    lead = np.maximum.accumulate(np.where(same & follows, -1, np.arange(len(a)))) if len(a) else np.zeros(0, np.int64)
    same &= same[lead]
    return np.unique(np.concatenate([a[same], b[same]]))


def _spans(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each row of successive numbers."""
    if not len(places):
        return places, places
    cut = np.flatnonzero(np.diff(places) != 1)
    return places[np.append(0, cut + 1)], places[np.append(cut, len(places) - 1)]


def _sorted_groups(length: int):
    """Finds repeated windows among the cut-out runs of each anchor; rows come ordered by anchor."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def results(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            rows = rows.combine_chunks()
            if not rows.num_rows:
                return
            batch = rows.to_batches()[0]
            data, offsets = A.text_bytes(batch.column("part"))
            first, last = _spans(_repeated_windows(data, offsets, length))
            # Spans can't pass the end of a part, as its last bytes start no window.
            row = np.searchsorted(offsets, first, side="right") - 1
            yield pa.RecordBatch.from_arrays([batch.column("run").take(pa.array(row)), pa.array(first - offsets[row]), pa.array(last - offsets[row]), batch.column("anchor").take(pa.array(row))], ["run", "low", "high", "anchor"])

        for batch in batches:
            for part in A.slices_by_bytes(batch, "part"):
                anchors = part.column("anchor").to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))
                if cut or (held and held[-1].column("anchor")[0].as_py() != anchors[0]):
                    yield from results(pa.Table.from_batches([*held, part.slice(0, cut)]))
                    held = []
                held.append(part.slice(cut))
        if held:
            yield from results(pa.Table.from_batches(held))

    return find


def repeated_spans(documents: DataFrame, length: int = LENGTH, in_words: bool = False) -> DataFrame:
    """``row, spans`` of documents with repeated strings: the first and last start of successive ones, in bytes.

    With ``in_words``, strings are ``length`` words long and the bytes are those of the words' hashes.
    """
    least_bytes = 2 * length - 1 if in_words else length
    length = length * WORD_BYTES if in_words else length
    coded = _word_codes if in_words else lambda texts: texts.cast(pa.binary())

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in A.slices_by_bytes(batch, "text"):
                text, start, count, anchor, run = _runs(*A.text_bytes(coded(part.column("text"))), length, WORD_BYTES if in_words else 1)
                columns = [part.column("row").take(pa.array(text)), pa.array(start), pa.array(count), pa.array(anchor.view(np.int64)), pa.array(run.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "start", "windows", "anchor", "run"])

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in A.slices_by_bytes(batch, "text"):
                rows = []
                for text, wanted in zip(coded(texts.column("text")).to_pylist(), texts.column("wanted").to_pylist(), strict=True):
                    rows += [(x["anchor"], x["run"], x["runs"], text[x["start"] : x["start"] + x["windows"] + length - 1]) for x in wanted]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)], ["anchor", "run", "runs", "part"])

    def hashed_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parts in A.slices_by_bytes(batch, "part"):
                data, offsets = A.text_bytes(parts.column("part"))
                counts = np.diff(offsets) - length + 1
                row = np.repeat(np.arange(len(counts)), counts)
                place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                window = A.PrefixHashes(data).of_length(length)[offsets[row] + place]
                columns = [parts.column("run").take(pa.array(row)), pa.array(place), pa.array(window.view(np.int64)), parts.column("anchor").take(pa.array(row))]
                yield pa.RecordBatch.from_arrays(columns, ["run", "low", "window", "anchor"])

    texts = documents.select(_row_key().alias("row"), "text")
    every = texts.where(F.octet_length("text") >= least_bytes).mapInArrow(runs, f"{ROW}, start long, windows long, anchor long, run long")
    # Most anchors come once. Counting them first costs a second look at the texts, but only runs that may repeat are kept and moved.
    repeated_anchors = written(every.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    found = written(every.join(repeated_anchors, "anchor", "left_semi").select("row", "start", "windows", "anchor", "run"), "text-runs")
    kinds = found.groupBy("anchor", "run").agg(F.count("*").alias("copies"), F.min(F.struct("row", "start", "windows")).alias("first"))
    kinds = written(kinds.join(kinds.groupBy("anchor").agg(F.count("*").alias("runs")), "anchor"), "repeated-anchors")

    wanted = kinds.where("runs > 1").groupBy("first.row").agg(F.collect_list(F.struct("anchor", "run", "runs", "first.start", "first.windows")).alias("wanted"))
    wanted = wanted.select(F.col("row").alias("of"), "wanted")
    parts = texts.join(wanted, F.col("row") == F.col("of")).select("text", "wanted").mapInArrow(cut_out, "anchor long, run long, runs long, part binary")
    parts = written(parts, "text-parts")
    few = parts.where(F.col("runs") <= SORTED_RUNS).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted_groups(length), "run long, low long, high long, anchor long")
    windows = parts.where(F.col("runs") > SORTED_RUNS).mapInArrow(hashed_windows, "run long, low long, window long, anchor long")
    many = windows.join(windows.groupBy("window").count().where("count > 1").select("window"), "window").select("run", "low", F.col("low").alias("high"), "anchor")

    whole = kinds.where("copies > 1").select("run", F.lit(0).cast("long").alias("low"), (F.col("first.windows") - 1).alias("high"), "anchor")
    single = few.unionByName(many).join(kinds.where("copies = 1").select("anchor", "run"), ["anchor", "run"], "left_semi")
    repeated = whole.unionByName(single).distinct()
    spans = found.select("row", "start", "anchor", "run").join(repeated, ["anchor", "run"]).select("row", F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")).alias("span"))
    return spans.groupBy("row").agg(F.collect_set("span").alias("spans"))


def _kept_parts(text: bytes, cuts: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left of a text without the bytes from start to end of each cut, and how many pieces went."""
    kept, end, removed = [], 0, 0
    for low, high in sorted(cuts):
        if low > end or not removed:
            kept.append(text[end:low])
            removed += 1
        end = max(end, high)
    return b"".join([*kept, text[end:]]), removed


def _text_of(text: bytes | None, kept: bytes, removed: int) -> str | None:
    return None if text is None else text.decode() if not removed else kept.decode("utf-8", "ignore")


def _word_cuts(texts: pa.Array, spans: list[list[dict] | None], words: int) -> list[list[tuple[int, int]]]:
    """The bytes of each text that its repeated runs of words take."""
    if not any(spans):
        return [[]] * len(spans)
    data, offsets = A.text_bytes(texts)
    starts, ends, first = A.word_spans(data, offsets)
    cuts = []
    for of_text, word, offset in zip(spans, first[:-1], offsets[:-1], strict=True):
        # Only strings that start with a whole hash are runs of words.
        runs = [(-(-x["low"] // WORD_BYTES), x["high"] // WORD_BYTES) for x in of_text or ()]
        cuts.append([(int(starts[word + low] - offset), int(ends[word + high + words - 1] - offset)) for low, high in runs if low <= high])
    return cuts


def remove_repeats(documents: DataFrame, length: int = LENGTH, words: int | None = None, words_column: str | None = None) -> DataFrame:
    """``documents`` without the bytes that lie in a string of ``length`` bytes that also starts elsewhere.

    Adds ``n_bytes`` (before), ``n_removed``, ``n_spans`` (pieces removed) and
    ``kept_sha256``. Strings within one document count, overlapping ones too, and
    none crosses documents; repeated rows are copies of each other. A character
    that is cut in half is left out of ``text`` but its bytes count for the hash.
    Null texts count as empty and stay null.

    With ``words``, runs of that many words that also start elsewhere go too, however short they are in bytes.
    With ``words_column``, they only go from a second text, which that column adds; ``text`` and the measures keep them.
    """
    fields = [f for f in documents.schema.fields]
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256", *([words_column] if words_column else [])]

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in A.slices_by_bytes(batch, "text"):
                texts = part.column("text").cast(pa.binary()).to_pylist()
                cuts = [[(x["low"], x["high"] + length) for x in s or ()] for s in part.column("_spans").to_pylist()]
                all_cuts = cuts
                if words:
                    all_cuts = [a + b for a, b in zip(cuts, _word_cuts(part.column("text"), part.column("_word_spans").to_pylist(), words), strict=True)]
                results = [_kept_parts(t or b"", c) for t, c in zip(texts, cuts if words_column else all_cuts, strict=True)]
                new = [_text_of(t, *r) for t, r in zip(texts, results, strict=True)]
                sizes = np.array([len(t or b"") for t in texts], np.int64)
                left = np.array([len(k) for k, _ in results], np.int64)
                columns = [pa.array(new, pa.string()) if f.name == "text" else part.column(f.name) for f in fields]
                measures = [pa.array(sizes), pa.array(sizes - left), pa.array([n for _, n in results], pa.int64()), pa.array([hashlib.sha256(k).hexdigest() for k, _ in results])]
                if words_column:
                    measures.append(pa.array([_text_of(t, *_kept_parts(t or b"", c)) for t, c in zip(texts, all_cuts, strict=True)], pa.string()))
                yield pa.RecordBatch.from_arrays([*columns, *measures], [*[f.name for f in fields], *added])

    spans = repeated_spans(documents, length).select(F.col("row").alias("_of"), F.col("spans").alias("_spans"))
    if words:
        word_spans = repeated_spans(documents, words, in_words=True).select(F.col("row").alias("_of"), F.col("spans").alias("_word_spans"))
        spans = spans.join(word_spans, "_of", "full")
    joined = documents.withColumn("_row", _row_key()).join(spans, F.col("_row") == F.col("_of"), "left").drop("_row", "_of")
    schema = T.StructType([*fields, *[T.StructField(n, T.LongType()) for n in added[:3]], *[T.StructField(n, T.StringType()) for n in added[3:]]])
    return joined.mapInArrow(cleaned, schema)
