"""Hard negatives for embedding training, found by rotated one-bit codes.

Vectors are rotated and written as one-bit codes: the signs of the rotated
vector, then the signs of what the first code leaves over, and so on, each with
half the weight. Their alignment with the vector is stored, the factor that brings
the code closest. Differing bits, counted for each two codes, estimate an inner
product, and by Cauchy and Schwarz the parts left over bound the error. This
interval is certain, so only pairs whose interval reaches into the wanted range
are scored, exactly and in whole numbers.

Anchors meet all other rows in blocks. From each pair of blocks only the best few
rows of an anchor go on.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.storage import written

#: Weights of a vector's one-bit codes. What these leave over is about a tenth of its length.
WEIGHTS = (8, 4, 2, 1)
#: Width of the steps that the codes tell apart, in mean component sizes; this leaves the least over for 16 steps.
STEP = 0.335
#: Rows of a block, so that their vectors and codes take some 100 MB at the peak; smaller tables are still cut into LEAST_BLOCKS.
BLOCK_ROWS = 1 << 16
LEAST_BLOCKS = 8
ANCHOR_ROWS = 1 << 12
#: Pairs whose intervals are computed at once.
PAIRS = 1 << 21


def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation; it spreads a vector's length evenly over its components."""
    q, r = np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


class CodedVectors:
    """Whole-number vectors with their one-bit codes, alignment and the length that the codes leave over."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        turned = vectors @ rotation(vectors.shape[1])
        self.length = np.linalg.norm(turned, axis=1)
        left = turned / np.maximum(self.length * STEP / np.sqrt(vectors.shape[1]), 1e-300)[:, None]
        self.bits, code = [], np.zeros_like(left)
        for weight in WEIGHTS:
            signs = left >= code
            packed = np.packbits(signs, axis=1)
            self.bits.append(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64))
            code += np.where(signs, weight / 2, -weight / 2)
        self.alignment = (turned * code).sum(axis=1) / (code * code).sum(axis=1)
        self.left_over = np.linalg.norm(turned - self.alignment[:, None] * code, axis=1)

    def intervals(self, rows: slice, other: CodedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible inner product of some rows with each of the other vectors."""
        product = np.zeros((len(self.length[rows]), len(other.length)), np.int32)
        for bits, weight in zip(self.bits, WEIGHTS, strict=True):
            for other_bits, other_weight in zip(other.bits, WEIGHTS, strict=True):
                for k in range(bits.shape[1]):
                    product -= np.bitwise_count(bits[rows, None, k] ^ other_bits[:, k]) * np.int32(2 * weight * other_weight)
        product += self.vectors.shape[1] * sum(WEIGHTS) ** 2
        estimate = product * (self.alignment[rows, None] / 2) * (other.alignment / 2)
        # x.y - x'.y' = (x - x').y + x'.(y - y'), and x' is no longer than x; one more unit covers rounding.
        error = self.left_over[rows, None] * other.length + self.length[rows, None] * other.left_over + 1
        return estimate - error, estimate + error


def _nth_largest(values: np.ndarray, n: int) -> np.ndarray:
    """The nth largest value of each row, or minus infinity if there are fewer."""
    if values.shape[1] < n:
        return np.full(len(values), -np.inf)
    return np.partition(values, values.shape[1] - n, axis=1)[:, values.shape[1] - n]


def _best(anchor: np.ndarray, score: np.ndarray, row_id: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` best pairs of each anchor: higher scores first, then smaller ids."""
    order = np.lexsort((row_id, -score, anchor))
    ranked = anchor[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < n]


def _vectors(table: pa.Table, dimensions: int) -> CodedVectors:
    lists = table.column("vector").combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    vectors = np.zeros((len(sizes), dimensions))
    vectors[np.arange(dimensions) < sizes[:, None]] = lists.flatten().to_numpy()
    return CodedVectors(vectors)


def _exact(anchors: CodedVectors, rows: CodedVectors, anchor: np.ndarray, row: np.ndarray) -> np.ndarray:
    parts = [np.einsum("ij,ij->i", anchors.vectors[anchor[k : k + 65536]], rows.vectors[row[k : k + 65536]]) for k in range(0, len(anchor), 65536)]
    return np.concatenate([np.zeros(0), *parts]).astype(np.int64)


def _positives(wanted: int, dimensions: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best rows of the anchor's own label in a pair of blocks."""

    def find(anchor_rows: pa.Table, other_rows: pa.Table) -> pa.Table:
        anchors, rows = _vectors(anchor_rows, dimensions), _vectors(other_rows, dimensions)
        (anchor_id, anchor_label), (row_id, row_label) = ([t.column(c).to_numpy() for c in ("vec_id", "label")] for t in (anchor_rows, other_rows))
        found = [np.zeros((3, 0), np.int64)]
        step = max(1, PAIRS // max(1, len(row_id)))
        for at in range(0, len(anchor_id) if len(row_id) else 0, step):
            some = slice(at, at + step)
            low, high = anchors.intervals(some, rows)
            fits = (anchor_label[some, None] == row_label) & (anchor_id[some, None] != row_id)
            enough = _nth_largest(np.where(fits, low, -np.inf), wanted)
            anchor, row = np.nonzero(fits & (high >= enough[:, None]))
            score = _exact(anchors, rows, anchor + at, row)
            best = _best(anchor, score, row_id[row], wanted)
            found.append(np.stack([anchor_id[anchor[best] + at], row_id[row[best]], score[best]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), np.concatenate(found, axis=1), strict=True)))

    return find


def _negatives(wanted: int, least: int, most: int, dimensions: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best rows of other labels in a pair of blocks whose score lies in each positive's range."""

    def find(anchor_rows: pa.Table, other_rows: pa.Table) -> pa.Table:
        anchors, rows = _vectors(anchor_rows, dimensions), _vectors(other_rows, dimensions)
        (anchor_id, anchor_label), (row_id, row_label) = ([t.column(c).to_numpy() for c in ("vec_id", "label")] for t in (anchor_rows, other_rows))
        positives = anchor_rows.column("positives").combine_chunks()
        count = positives.value_lengths().to_numpy()
        slots = int(count.max(initial=0))
        positive_id, positive_score = (np.zeros((len(count), slots), np.int64) for _ in range(2))
        filled = np.arange(slots) < count[:, None]
        positive_id[filled], positive_score[filled] = (positives.flatten().field(k).to_numpy() for k in ("positive_id", "positive_score"))
        bottom, top = -(-least * positive_score // 100), most * positive_score // 100
        # Ranges without a whole number, as for negative scores, are left out.
        filled &= bottom <= top
        lowest, highest = np.where(filled, bottom, np.inf).min(axis=1, initial=np.inf), np.where(filled, top, -np.inf).max(axis=1, initial=-np.inf)
        under_all = np.where(filled, top, np.inf).min(axis=1, initial=np.inf)
        found = [np.zeros((5, 0), np.int64)]
        step = max(1, PAIRS // max(1, len(row_id)))
        for at in range(0, len(anchor_id) if len(row_id) else 0, step):
            some = slice(at, at + step)
            low, high = anchors.intervals(some, rows)
            differs = anchor_label[some, None] != row_label
            # Rows that surely score below the top of every range: the best of them bound what a range can still take.
            enough = _nth_largest(np.where(differs & (high <= under_all[some, None]), low, -np.inf), wanted)
            anchor, row = np.nonzero(differs & (high >= np.maximum(enough, lowest[some])[:, None]) & (low <= highest[some, None]))
            score = _exact(anchors, rows, anchor + at, row)
            for slot in range(slots):
                place = anchor + at
                inside = np.flatnonzero(filled[place, slot] & (score >= bottom[place, slot]) & (score <= top[place, slot]))
                inside = inside[_best(anchor[inside], score[inside], row_id[row[inside]], wanted)]
                place = place[inside]
                found.append(np.stack([anchor_id[place], positive_id[place, slot], positive_score[place, slot], row_id[row[inside]], score[inside]]))
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.table(dict(zip(names, np.concatenate(found, axis=1), strict=True)))

    return find


def _in_blocks(anchors: DataFrame, rows: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], schema: str, n_anchors: int, n_rows: int) -> DataFrame:
    """``find`` for every block of anchors with every block of rows."""
    row_blocks = max(LEAST_BLOCKS, -(-n_rows // BLOCK_ROWS))
    anchor_blocks = -(-n_anchors // ANCHOR_ROWS)
    block = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = anchors.withColumn("anchor_block", block(anchor_blocks).cast("int")).withColumn("row_block", every(row_blocks))
    right = rows.withColumn("row_block", block(row_blocks).cast("int")).withColumn("anchor_block", every(anchor_blocks))
    return left.groupBy("anchor_block", "row_block").cogroup(right.groupBy("anchor_block", "row_block")).applyInArrow(find, schema)


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95
) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives.

    A component ``x`` counts as ``floor(scale * x)`` and a score is the inner
    product with the anchor; ties go to the smaller ``vec_id``. An anchor's
    positives are its best other rows of the same label. For each of them, the best
    rows of other labels are returned whose score is from ``least_percent`` to
    ``most_percent`` of the positive's: ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    Rows without an id, label or vector or with a component that is null or not
    finite take no part, nor do anchors without another row of their label. Of rows
    with one id the smallest (by label, then vector) counts. Shorter vectors are
    filled up with zeros. An empty table gives no rows; other columns are not read
    but by ``is_anchor``.
    """
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = whole.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"))
    rows = written(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "coded-vectors")
    size = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("dimensions")).first()
    schema = "anchor_id long, positive_id long, positive_score long"
    if not size["anchors"] or not size["dimensions"]:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    anchors, others = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = _in_blocks(anchors, others, _positives(positives, size["dimensions"]), schema, size["anchors"], size["rows"])
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    found = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = written(anchors.join(found, "vec_id"), "anchors-with-positives")

    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    find = _negatives(negatives, least_percent, most_percent, size["dimensions"])
    found = _in_blocks(anchors, others, find, f"{schema}, negative_id long, negative_score long", size["anchors"], size["rows"])
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
