"""Token ids and token counts of whole texts by a public tokenizer file.

Texts are cut at white space where the tokenizer always ends a token, so each
distinct word is encoded once and its ids are looked up for every repetition.
The result equals encoding the whole texts, as the tests check.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm import text_arrays as A

#: Words a Python worker remembers; beyond it, it starts afresh. At about 30 bytes each.
REMEMBERED_WORDS = 2_000_000
#: Bytes of distinct words encoded by one call of the tokenizer.
ENCODED_BYTES = 1 << 20

#: Lead bytes of characters among which there are white-space characters beyond ASCII.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)

_loaded: dict[str, WordEncoder] = {}


class WordEncoder:
    """A tokenizer with the ids of the words that it has met."""

    def __init__(self, path: str) -> None:
        if not path.endswith(".json"):
            raise ValueError(f"a tokenizers .json file is needed, not {path}")
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            added = json.load(file)["added_tokens"]
        self._may_cut_before = ~A.IS_SPACE
        self._may_cut_before[list(_WIDE_SPACE_LEADS)] = False
        self._may_cut_before[[x["content"].encode()[0] for x in added]] = False
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int64)
        self._ends = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the parts to encode on their own, and the texts' n + 1 offsets in them.

        A part begins with the last white space before a word; there no token goes on.
        """
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            cut[: len(data) - 1] = A.IS_SPACE[data[:-1]] & self._may_cut_before[data[1:]]
            ends = offsets[1:][offsets[1:] > 0] - 1
            cut[ends] = False
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut[: len(data)])
        return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)

    def rows_of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each part among the remembered words; new ones are encoded first."""
        distinct, first, which = np.unique(A.word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self._known, distinct)
        new = at == len(self._known)
        new[~new] = self._known[at[~new]] != distinct[~new]
        if new.any():
            self._learn(distinct[new], data, starts[first[new]], ends[first[new]])
            at = np.searchsorted(self._known, distinct)
        return self._rows[at][which]

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw, lengths, ids = data.tobytes(), [], []
        groups = np.flatnonzero(np.diff(np.cumsum(ends - starts) // ENCODED_BYTES, prepend=0, append=np.iinfo(np.int64).max))
        for a, b in zip(np.concatenate([[0], groups[:-1]]), groups, strict=True):
            words = [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist(), strict=True)]
            for found in self._tokenizer.encode_batch_fast(words, add_special_tokens=False):
                lengths.append(len(found))
                ids.extend(found.ids)
        rows = np.concatenate([self._rows, len(self._known) + np.arange(len(hashes))])
        known = np.concatenate([self._known, hashes])
        order = np.argsort(known, kind="stable")
        self._known, self._rows = known[order], rows[order]
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(lengths)])
        self._ids = np.concatenate([self._ids, np.array(ids, np.uint32)])

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        data, offsets = A.text_bytes(texts)
        starts, ends, first = self.units(data, offsets)
        if not len(starts):
            return np.zeros(len(texts), np.int64)
        rows = self.rows_of(data, starts, ends)
        total = np.concatenate([[0], np.cumsum(self._ends[rows + 1] - self._ends[rows])])
        return total[first[1:]] - total[first[:-1]]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the texts' n + 1 offsets in them."""
        data, offsets = A.text_bytes(texts)
        starts, ends, first = self.units(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        rows = self.rows_of(data, starts, ends)
        lengths = self._ends[rows + 1] - self._ends[rows]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return self._ids[np.repeat(self._ends[rows] - total[:-1], lengths) + np.arange(total[-1])], total[first]


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _loaded:
        _loaded[path] = WordEncoder(path)
    return _loaded[path]


def token_counts(documents: DataFrame, tokenizer_path: str, max_tokens: int = 2048) -> DataFrame:
    """Tokens of every whole text: ``doc_id, n_bytes, n_tokens, over_limit``.

    Only the lengths leave the Python workers. A null text counts as empty; repeated
    rows are counted each; other columns of ``documents`` are not read. Special
    tokens are not added, but their strings inside a text count as the tokenizer has them.

    :param tokenizer_path: a ``tokenizers`` .json file that every executor can read.
    :param max_tokens: texts with more tokens are marked ``over_limit``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(tokenizer_path)
        for batch in batches:
            for part in A.slices_by_bytes(batch, "text"):
                n_bytes = np.diff(A.text_bytes(part.column("text"))[1])
                n_tokens = tokenizer.counts(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n_bytes), pa.array(n_tokens)], ["doc_id", "n_bytes", "n_tokens"])

    counted = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
